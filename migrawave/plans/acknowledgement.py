"""Acknowledgement: record the target system's acceptances of a wave in the progress ledger.

An acceptance is a row of the target's feed for this wave with status 'S'.
Flags only ever move to 'Y', so acknowledging twice equals acknowledging once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.operators.mutations import merge_update, update_where_in
from migrawave.operators.relational import hashed
from migrawave.sources.tables import Sources, read_remote


def accepted_acknowledgements(src: Sources, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (entity, instance_id) the target accepted in the wave."""
    return acceptances(src, wave, rules).distinct()


def acceptances(src: Sources, wave: int, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """(entity, instance_id) of every acceptance of the wave, repeats kept.

    The wave and status filters are pushed into the remote read.
    """
    acks = read_remote(
        src,
        "target_ack",
        F.col("mig_load_num") == F.lit(wave),
        F.col("mig_status_flg") == F.lit(rules.accepted_status),
    )
    return acks.select("entity", "instance_id")


def backfill_customer(progress: DataFrame, surrogate: DataFrame) -> DataFrame:
    """Ledger rows without a customer take the mapped customer of their subscriber (any wave).

    Identical map rows count once; two different customers for a subscriber that
    needs one fail the job. Rows with a customer or without a map row are unchanged.
    """
    return merge_update(
        progress,
        surrogate,
        "subscriber_id",
        "subscriber_id",
        "customer_id",
        "customer_id",
        when_target=F.col("customer_id").isNull(),
        what="subscriber to customer map",
    )


def apply_acceptances(progress: DataFrame, accepted: DataFrame, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Set ledger flags from acceptances: service, attribute and point flags by subscriber,
    the customer flag by customer id.

    The three subscriber-keyed entities are pivoted into one row per instance, so
    the ledger is joined once per key column instead of once per entity.
    """
    by_subscriber = (
        accepted.where(F.col("entity").isin(rules.service_entity, rules.attr_entity, rules.point_entity))
        .groupBy(F.col("instance_id").alias("__ack_sub"))
        .agg(
            F.max(F.col("entity") == F.lit(rules.service_entity)).alias("__ack_service"),
            F.max(F.col("entity") == F.lit(rules.attr_entity)).alias("__ack_attr"),
            F.max(F.col("entity") == F.lit(rules.point_entity)).alias("__ack_point"),
        )
    )
    joined = progress.join(hashed(by_subscriber), progress["subscriber_id"] == by_subscriber["__ack_sub"], "left")
    yes = F.lit(rules.yes)
    flagged = joined.withColumns(
        {
            "service_flg": F.when(F.col("__ack_service"), yes).otherwise(F.col("service_flg")),
            "service_attr_flg": F.when(F.col("__ack_attr"), yes).otherwise(F.col("service_attr_flg")),
            "service_point_flg": F.when(F.col("__ack_point"), yes).otherwise(F.col("service_point_flg")),
        }
    ).drop("__ack_sub", "__ack_service", "__ack_attr", "__ack_point")
    customers = accepted.where(F.col("entity") == F.lit(rules.customer_entity))
    return update_where_in(flagged, "customer_id", customers, "instance_id", {"customer_flg": yes}, many=True)


def ack_one_entity(progress: DataFrame, accepted: DataFrame, entity: str, flag: str, key: str, rules: WaveRules = DEFAULT_RULES) -> DataFrame:
    """Set one ledger flag where `key` equals an accepted instance of one entity."""
    keys = accepted.where(F.col("entity") == F.lit(entity))
    return update_where_in(progress, key, keys, "instance_id", {flag: F.lit(rules.yes)})


def acknowledge(
    progress: DataFrame, surrogate: DataFrame, accepted: DataFrame, rules: WaveRules = DEFAULT_RULES
) -> DataFrame:
    """Backfill customers, then apply the wave's acceptances."""
    return apply_acceptances(backfill_customer(progress, surrogate), accepted, rules)
