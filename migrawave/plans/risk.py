"""Rejection risk: learn from past acknowledgements which subscribers the target tends to reject.

Features are computed per subscriber from the inventory, the CRM accounts and
the names feed with DataFrame aggregations; the label is whether the target
ever rejected one of the subscriber's service rows. A logistic regression
(Spark ML, trained on the executors) scores every live subscriber, so the
riskiest can be held back from the next wave until their data is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.llm.tables import written
from migrawave.operators.relational import hashed
from migrawave.plans import eligibility as elig
from migrawave.sources.tables import Sources

FEATURES = [
    "product_rows",
    "internet",
    "suspended",
    "active",
    "missing_address",
    "placeholder_address",
    "text_address",
    "dsl_paths",
    "vdsl",
    "customers",
    "no_customer",
    "business",
    "residential",
    "unknown_account",
    "government",
    "odd_account_code",
    "names_rows",
    "names_missing",
    "no_names",
    "customer_fanout",
]


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, 1.0).otherwise(0.0))


def subscriber_features(src: Sources, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """One row of numeric features per live subscriber id (non-NULL)."""
    products = elig.subscriber_products(src, rules).where(F.col("subscriber_id").isNotNull())
    address = src.attribute(rules.address_attr).groupBy(F.col("prod_ident").alias("__addr_prod")).agg(
        F.max(F.col("val").isNull()).alias("__addr_null"),
        F.max(~F.col("val").rlike("^[0-9]+$")).alias("__addr_text"),
    )
    p = products.join(hashed(address), products["ident"] == address["__addr_prod"], "left")
    per_sub = p.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).cast("double").alias("product_rows"),
        _flag(F.col("prod_num") == F.lit(rules.internet_code)).alias("internet"),
        _flag(F.col("status") == F.lit(rules.suspended_status)).alias("suspended"),
        _flag(F.col("status") == F.lit(rules.active_status)).alias("active"),
        _flag(F.col("__addr_prod").isNull()).alias("missing_address"),
        _flag(F.col("__addr_null")).alias("placeholder_address"),
        _flag(F.col("__addr_text")).alias("text_address"),
    )

    dsl = elig.dsl_profiles(src, rules).groupBy(F.col("subscriber_id").alias("__dsl_sub")).agg(
        F.count(F.lit(1)).cast("double").alias("dsl_paths"),
        _flag(F.col("technology") == F.lit("VDSL")).alias("vdsl"),
    )

    roles = src.scan(
        "party_role", F.col("involve_role") == F.lit(rules.customer_role), columns=["prod_ident", "ref_party_ident"]
    )
    pairs = (
        products.join(roles, products["ident"] == roles["prod_ident"], "inner")
        .select("subscriber_id", F.col("ref_party_ident").alias("customer_id"))
        .distinct()
    )
    accounts = src.scan("account", columns=["integration_id", "accnt_type_cd"]).groupBy("integration_id").agg(
        _flag(F.col("accnt_type_cd").startswith("B2B")).alias("business"),
        _flag(F.col("accnt_type_cd").startswith("B2C")).alias("residential"),
        _flag(F.col("accnt_type_cd").startswith("GOV")).alias("government"),
        _flag(
            F.col("accnt_type_cd").isNull()
            | ~(F.col("accnt_type_cd").startswith("B2B") | F.col("accnt_type_cd").startswith("B2C") | F.col("accnt_type_cd").startswith("GOV"))
        ).alias("odd_account_code"),
    )
    names = src.table("remote_names").groupBy(F.col("customer_id").alias("__n_customer")).agg(
        F.count(F.lit(1)).cast("double").alias("names_rows"),
        _flag(F.col("first_name").isNull() | F.col("family_name").isNull()).alias("names_missing"),
    )
    fanout = pairs.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("__f_customer")).agg(
        F.log1p(F.count(F.lit(1))).alias("customer_fanout")
    )
    cust = pairs.join(hashed(accounts), pairs["customer_id"] == accounts["integration_id"], "left")
    cust = cust.join(hashed(names), cust["customer_id"] == names["__n_customer"], "left")
    cust = cust.join(hashed(fanout), cust["customer_id"] == fanout["__f_customer"], "left")
    per_cust = cust.groupBy(F.col("subscriber_id").alias("__c_sub")).agg(
        F.count("customer_id").cast("double").alias("customers"),
        _flag(F.col("customer_id").isNull()).alias("no_customer"),
        F.max(F.coalesce(F.col("business"), F.lit(0.0))).alias("business"),
        F.max(F.coalesce(F.col("residential"), F.lit(0.0))).alias("residential"),
        _flag(F.col("integration_id").isNull()).alias("unknown_account"),
        F.max(F.coalesce(F.col("government"), F.lit(0.0))).alias("government"),
        F.max(F.coalesce(F.col("odd_account_code"), F.lit(0.0))).alias("odd_account_code"),
        F.sum(F.coalesce(F.col("names_rows"), F.lit(0.0))).alias("names_rows"),
        F.max(F.coalesce(F.col("names_missing"), F.lit(0.0))).alias("names_missing"),
        _flag(F.col("__n_customer").isNull()).alias("no_names"),
        F.max(F.coalesce(F.col("customer_fanout"), F.lit(0.0))).alias("customer_fanout"),
    )
    out = per_sub.join(hashed(dsl), per_sub["subscriber_id"] == dsl["__dsl_sub"], "left")
    out = out.join(hashed(per_cust), out["subscriber_id"] == per_cust["__c_sub"], "left")
    return out.select("subscriber_id", *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in FEATURES])


def rejection_labels(acks: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(subscriber_id, label): 1.0 when the target ever rejected the subscriber's service row."""
    return (
        acks.where((F.col("entity") == F.lit(rules.service_entity)) & F.col("instance_id").isNotNull())
        .groupBy(F.col("instance_id").alias("subscriber_id"))
        .agg(_flag(F.col("mig_status_flg") == F.lit(rules.rejected_status)).alias("label"))
    )


def train_rejection_model(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Logistic regression on the feature columns of `labelled` (with a `label` column)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[assembler, lr]).fit(labelled)


@dataclass(frozen=True)
class HeldOutScore:
    auc: float
    accuracy: float
    base_rate_accuracy: float


def evaluate_rejection_model(src: Sources, seed: int = 7, rules: WaveRules = DEFAULT_RULES) -> HeldOutScore:
    """Train on 80% of the labelled subscribers and score the other 20%."""
    labelled = subscriber_features(src, rules).join(rejection_labels(src.scan("target_ack", F.col("entity") == F.lit(rules.service_entity)), rules), "subscriber_id")
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = train_rejection_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("rate"),
    ).first()
    base = max(stats["rate"], 1 - stats["rate"])
    return HeldOutScore(auc=auc, accuracy=stats["accuracy"], base_rate_accuracy=base)


def _scored(src: Sources, lift: float, rules: WaveRules) -> tuple[DataFrame, PipelineModel]:
    """Features, rejection risk and hold-back decision of every live subscriber, and the model."""
    labels = rejection_labels(src.scan("target_ack", F.col("entity") == F.lit(rules.service_entity)), rules)
    # Written once: training, the rejection rate and the scores each read the features again.
    features = written(subscriber_features(src, rules).join(labels, "subscriber_id", "left"))
    labelled = features.where(F.col("label").isNotNull())
    model = train_rejection_model(labelled)
    base_rate = labelled.select(F.avg("label").alias("rate"))
    prob = vector_to_array(F.col("probability"))[1]
    scored = model.transform(features).select(
        "subscriber_id",
        *FEATURES,
        prob.alias("rejection_risk"),
        (prob >= F.lit(lift) * base_rate.scalar()).alias("hold_back"),
    )
    return scored, model


def score_rejection_risk(src: Sources, lift: float = 1.5, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Rejection probability of every live subscriber, and whether to hold it back.

    A subscriber is held back when its predicted risk is at least `lift` times
    the observed rejection rate, so the rule adapts to how often the target
    rejects at all.
    """
    scored, _ = _scored(src, lift, rules)
    return scored.select("subscriber_id", "rejection_risk", "hold_back")


def risk_drivers(model: PipelineModel, means: dict[str, float], top: int = 3) -> Column:
    """Names of the features raising a subscriber's rejection log-odds most above the average
    subscriber, largest first.

    A feature's share is its coefficient times how far the subscriber's value is
    from the mean over all scored subscribers; only features that raise the risk
    are named, at most `top`. The coefficients and means (one number per
    feature) are the only values brought to the driver.
    """
    coefficients = model.stages[-1].coefficients.toArray()
    shares = F.array(
        *[
            F.struct(
                ((F.col(name) - F.lit(float(means[name] or 0.0))) * F.lit(float(coef))).alias("share"),
                F.lit(name).alias("feature"),
            )
            for name, coef in zip(FEATURES, coefficients)
        ]
    )
    raising = F.filter(shares, lambda s: s["share"] > 0)
    ranked = F.reverse(F.array_sort(raising))
    return F.slice(F.transform(ranked, lambda s: s["feature"]), 1, top)


def held_back_subscribers(src: Sources, lift: float = 1.5, top: int = 3, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Subscribers the rejection-risk model holds back, with the features that drive their risk.

    This is the work list for the data team before the next wave: each row names
    up to `top` features (address, account code, names, fan-out ...) whose
    values raise the subscriber's predicted rejection most compared with the
    average subscriber, and the values of all features.
    """
    scored, model = _scored(src, lift, rules)
    means = scored.agg(*[F.avg(c).alias(c) for c in FEATURES]).first().asDict()
    drivers = risk_drivers(model, means, top)
    return scored.where(F.col("hold_back")).select(
        "subscriber_id",
        "rejection_risk",
        drivers.alias("risk_drivers"),
        *[F.col(c) for c in FEATURES],
    )


def ack_rejection_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every live subscriber's risk of rejection by the target, learned from past acknowledgements."""
    return score_rejection_risk(Sources(spark, source_dir))


def held_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subscribers to hold back from the next wave and why, learned from past acknowledgements."""
    return held_back_subscribers(Sources(spark, source_dir))
