"""Which attributes of a subscriber go together with rejection by the target."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.sources.tables import Sources

FIELDS = ("prod_num", "status", "sales_channel", "installation_address", "tariff", "accnt_type_cd")


def service_outcomes(acks: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(subscriber_id, rejected) for every subscriber whose service the target accepted or ever rejected."""
    decided = acks.where(
        (F.col("entity") == rules.service_entity) & F.col("mig_status_flg").isin(rules.accepted_status, rules.rejected_status) & F.col("instance_id").isNotNull()
    )
    return decided.groupBy(F.col("instance_id").alias("subscriber_id")).agg(F.bool_or(F.col("mig_status_flg") == rules.rejected_status).alias("rejected"))


def subscriber_values(src: Sources, dsl: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(subscriber_id, field, value): product codes, statuses, sales channels, addresses, tariffs and account types of subscribers."""
    carried = src.attribute(rules.subscriber_attr).where("val is not null").select("prod_ident", F.col("val").alias("subscriber_id")).distinct()
    products = src.scan("product", columns=["ident", "prod_num", "status"]).withColumnRenamed("ident", "prod_ident")
    attributes = src.scan("product_attr", F.col("prod_spec_char_ident").isin("sales_channel", rules.address_attr))
    accounts = src.scan("account", columns=["integration_id", "accnt_type_cd"]).distinct()
    roles = src.scan("party_role", F.col("involve_role") == rules.customer_role, columns=["prod_ident", "ref_party_ident"])
    customers = carried.join(roles, "prod_ident").select("subscriber_id", F.col("ref_party_ident").alias("integration_id")).distinct()
    return (
        carried.join(products.unpivot("prod_ident", ["prod_num", "status"], "field", "value"), "prod_ident").select("subscriber_id", "field", "value")
        .unionByName(carried.join(attributes, "prod_ident").select("subscriber_id", F.col("prod_spec_char_ident").alias("field"), F.col("val").alias("value")))
        .unionByName(dsl.select("subscriber_id", F.lit("tariff").alias("field"), F.col("tariff").alias("value")))
        .unionByName(customers.join(accounts, "integration_id").select("subscriber_id", F.lit("accnt_type_cd").alias("field"), F.col("accnt_type_cd").alias("value")))
    )


def _subsets(items: Column, largest: int) -> Column:
    """All subsets of an array with 1 to `largest` items, each in the array's order."""
    sets = F.transform(items, lambda x: F.array(x))
    every = [sets]
    for _ in range(largest - 1):
        longer = lambda s: F.transform(F.filter(items, lambda x: x > F.element_at(s, -1)), lambda x: F.array_append(s, x))
        every.append(F.flatten(F.transform(every[-1], longer)))
    return reduce(F.concat, every)


def rejection_patterns(outcomes: DataFrame, values: DataFrame, fields: tuple[str, ...] = FIELDS, percent: int = 5, largest: int = 3) -> DataFrame:
    """Sets of 1 to `largest` items that at least `percent` of the rejected subscribers share, with how often they go with rejection.

    An item is `field=value`, or the field's name alone for a subscriber without a value in it. Items too rare by themselves
    are dropped before sets are formed, so each subscriber adds few sets, and these are counted before they are shuffled.
    """
    known = values.where("value is not null").distinct()
    expected = outcomes.select("subscriber_id", F.explode(F.array(*map(F.lit, fields))).alias("field"))
    missing = expected.join(known, ["subscriber_id", "field"], "left_anti").select("subscriber_id", F.col("field").alias("item"))
    named = known.select("subscriber_id", F.concat_ws("=", "field", "value").alias("item"))
    items = named.unionByName(missing).join(outcomes, "subscriber_id").checkpoint()
    totals = F.broadcast(outcomes.agg(F.count("*").alias("all"), F.count_if("rejected").alias("all_rejected")))
    often = (F.col("rejected_ones") * 100 >= F.col("all_rejected") * percent) & (F.col("all_rejected") > 0)
    rejected_ones = F.count_if("rejected").alias("rejected_ones")
    frequent = items.groupBy("item").agg(rejected_ones).join(totals).where(often).select("item")
    per_subscriber = items.join(frequent, "item", "left_semi").groupBy("subscriber_id", "rejected").agg(F.sort_array(F.collect_list("item")).alias("items"))
    patterns = per_subscriber.select("rejected", F.explode(_subsets(F.col("items"), largest)).alias("items"))
    counted = patterns.groupBy("items").agg(F.count("*").alias("subscribers"), rejected_ones).join(totals).where(often)
    lift = (F.col("rejected_ones") / F.col("subscribers")) / (F.col("all_rejected") / F.col("all"))
    return counted.select("items", "subscribers", F.col("rejected_ones").alias("rejected"), lift.alias("lift"))
