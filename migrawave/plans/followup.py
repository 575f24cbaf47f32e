"""Work around the waves: planning them, and following up on what the target did with them.

A customer's acceptance flags all its subscribers in the ledger, which shuts those not yet
staged out of later waves. `plan_waves` therefore keeps related customers together. The
other plans deal with deliveries that went wrong: rows held back by the error report,
subscribers accepted only in part, and acceptances that came late.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.operators.graph import connected_components

UNIT_BUCKETS = 4_096
"""Parts in which the running total over units is taken."""


def entity_flags(rules: WaveRules = DEFAULT_RULES) -> dict[str, str]:
    """The ledger flag of each acknowledged entity."""
    return {
        rules.service_entity: "service_flg",
        rules.attr_entity: "service_attr_flg",
        rules.point_entity: "service_point_flg",
        rules.customer_entity: "customer_flg",
    }


def plan_waves(subscribers: DataFrame, base: DataFrame, parties: DataFrame, waves: int = 5) -> DataFrame:
    """Spread subscribers evenly over waves, related ones together.

    `subscribers` has the distinct subscriber_id values, `base` their rows with parties in any
    role, `parties` the groups (party_id, group_id) of related parties. Subscribers chained by
    common party groups form a unit, named by its smallest subscriber. Units are laid end to
    end in an order drawn from their names, and the wave is the one in whose equal share a
    unit begins; so a wave exceeds its share by less than one unit.
    """
    links = (
        base.select("subscriber_id", "ref_party_ident")
        .distinct()
        .join(parties, F.col("ref_party_ident") == F.col("party_id"))
        .select(F.col("subscriber_id").alias("node"), F.col("group_id").alias("group"))
    )
    linked = connected_components(links).withColumnRenamed("node", "subscriber_id")
    named = subscribers.join(linked, "subscriber_id", "left").select("subscriber_id", F.coalesce("component", "subscriber_id").alias("unit_id"))

    units = named.groupBy("unit_id").agg(F.count("*").alias("unit_size")).withColumn("bucket", F.pmod(F.xxhash64("unit_id"), F.lit(UNIT_BUCKETS)))
    before = lambda size: F.coalesce(F.sum(size).over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = units.groupBy("bucket").agg(F.sum("unit_size").alias("size"))
    # One row for each bucket, so this window without a partition stays small for any input.
    offsets = buckets.select("bucket", before("size").alias("offset"), F.sum("size").over(Window.partitionBy(F.lit(0))).alias("total"))
    within = F.sum("unit_size").over(Window.partitionBy("bucket").orderBy("unit_id")) - F.col("unit_size")
    planned = units.withColumn("within", within).join(offsets, "bucket")
    wave = F.floor((F.col("offset") + F.col("within")) * waves / F.col("total")).cast("int") + 1
    return named.join(planned.select("unit_id", "unit_size", wave.alias("planned_wave")), "unit_id").select(
        "subscriber_id", "unit_id", "unit_size", "planned_wave"
    )


def customer_master_audit(staged: DataFrame, names: DataFrame) -> DataFrame:
    """Staged customers that the target lacks, or holds with another code or account type.

    Compares the sorted distinct non-NULL values of each field. A customer that the target
    lacks gives one row with the field 'missing' and two empty lists.
    """
    fields = ("customer_code", "account_type")

    def values(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.where("customer_id is not null").select("customer_id", *fields).distinct()
        return rows.groupBy("customer_id").agg(*(F.sort_array(F.collect_set(f)).alias(f"{side}_{f}") for f in fields))

    both = values(staged, "staged").join(values(names, "target").withColumn("known", F.lit(True)), "customer_id", "left")
    none = F.array().cast("array<string>")
    row = lambda name, ours, theirs: F.struct(F.lit(name).alias("field"), ours.alias("staged_values"), theirs.alias("target_values"))
    compared = F.array(*(row(f, F.col(f"staged_{f}"), F.col(f"target_{f}")) for f in fields))
    differing = F.filter(compared, lambda x: x["staged_values"] != x["target_values"])
    found = F.when(F.col("known"), differing).otherwise(F.array(row("missing", none, none)))
    return both.select("customer_id", F.inline(found))


def missing_parts(status: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(subscriber_id, customer_id, entity) for each part that the target has not accepted, of
    subscribers of whom it accepted some part."""
    flags = entity_flags(rules)
    missing = F.filter(
        F.array(*(F.when(F.col(flag) == rules.no, F.lit(entity)) for entity, flag in flags.items())), lambda x: x.isNotNull()
    )
    parts = status.withColumn("missing", missing).where(F.size("missing").between(1, len(flags) - 1))
    return parts.select("subscriber_id", "customer_id", F.explode("missing").alias("entity"))


def rows_of_missing_parts(staged: Mapping[str, DataFrame], missing: DataFrame, rules: WaveRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Of the staged rows of each entity, those whose part is missing."""
    kept = {}
    for entity, rows in staged.items():
        key, owner = ("customer_id", "customer_id") if entity == rules.customer_entity else ("service_instance_id", "subscriber_id")
        wanted = missing.where(F.col("entity") == entity).select(F.col(owner).alias("__owner"))
        kept[entity] = rows.join(wanted, rows[key] == wanted["__owner"], "left_semi")
    return kept


def repaired_parts(kept: Mapping[str, DataFrame], missing: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Rows staged for each missing part; 0 where the sources give none."""
    counts = None
    for entity, rows in kept.items():
        key = "customer_id" if entity == rules.customer_entity else "service_instance_id"
        part = rows.groupBy(F.col(key).alias("owner")).agg(F.count("*").alias("n")).withColumn("entity", F.lit(entity))
        counts = part if counts is None else counts.unionByName(part)
    owner = F.when(F.col("entity") == rules.customer_entity, F.col("customer_id")).otherwise(F.col("subscriber_id"))
    return (
        missing.withColumn("owner", owner)
        .join(counts, ["owner", "entity"], "left")
        .select("subscriber_id", "entity", F.coalesce("n", F.lit(0)).cast("long").alias("staged_rows"))
    )


def turned_flags(ledger: DataFrame, accepted: DataFrame, was: Mapping[str, str], rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Ledger parts whose flag turned to 'Y', with the first acceptance of each.

    `was` names the column that holds each flag's earlier value; `accepted` has the
    acceptances of all waves (entity, instance_id, received).
    """
    turned: list[Column] = []
    for entity, flag in entity_flags(rules).items():
        owner = F.col("customer_id" if entity == rules.customer_entity else "subscriber_id")
        hit = (F.col(was[flag]) == rules.no) & (F.col(flag) == rules.yes)
        turned.append(F.when(hit, F.struct(F.lit(entity).alias("entity"), owner.alias("instance_id"))))
    parts = (
        ledger.where("subscriber_id is not null")
        .select("subscriber_id", F.explode(F.filter(F.array(*turned), lambda x: x.isNotNull())).alias("part"))
        .select("subscriber_id", "part.*")
        .distinct()
    )
    first = accepted.groupBy("entity", "instance_id").agg(F.min("received").alias("received"))
    return parts.join(first, ["entity", "instance_id"]).groupBy("subscriber_id", "entity").agg(F.min("received").alias("first_received"))
