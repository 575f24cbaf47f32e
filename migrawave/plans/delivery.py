"""Hand a validated wave to the target: what is complete is loaded, the rest is held back with its reasons.

Every staged row of the wave goes to exactly one of two sets of tables, `load_*` and `quarantine_*`.
Rows of a subscriber named in the error report are held back. A customer belongs to all subscribers
who bring it in, so it is held back only if all of these are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBSCRIBER_TABLES = ("service", "service_attr", "service_point")


def failed_subscribers(errors: DataFrame, wave: int) -> DataFrame:
    """(subscriber_id, reasons): the tables in which a wave's report names each subscriber, sorted."""
    named = errors.where((F.col("mig_wave") == wave) & F.col("subscriber_id").isNotNull())
    return named.groupBy("subscriber_id").agg(F.sort_array(F.collect_set("table_name")).alias("reasons"))


def split_by_subscriber(staged: DataFrame, failed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows to load, and those of failed subscribers with their reasons."""
    held = failed.withColumnRenamed("subscriber_id", "__failed")
    same = staged["service_instance_id"] == held["__failed"]
    return staged.join(held, same, "left_anti"), staged.join(held, same).drop("__failed")


def split_customers(staged: DataFrame, kept: DataFrame, parties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged customers to load, and the others with the reasons of the subscribers behind them.

    `kept` has the customers that the remaining subscribers bring in, `parties` the parties of failed
    subscribers (ref_party_ident, ref_busn_ident, reasons).
    """
    columns = ("customer_id", "customer_code", "account_type")
    kept = kept.select(*(F.col(c).alias(f"__{c}") for c in columns)).distinct()
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns))
    reasons = (
        parties.select("ref_party_ident", "ref_busn_ident", F.explode("reasons").alias("reason"))
        .groupBy("ref_party_ident", "ref_busn_ident")
        .agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    )
    behind = F.col("customer_id").eqNullSafe(F.col("ref_party_ident")) & F.col("customer_code").eqNullSafe(F.col("ref_busn_ident"))
    held = staged.join(kept, same, "left_anti").join(reasons, behind, "left")
    return staged.join(kept, same, "left_semi"), held.drop("ref_party_ident", "ref_busn_ident")


def delivery_report(staged: dict[str, DataFrame], failed: DataFrame) -> DataFrame:
    """Per subscriber with a staged service: whether it was delivered, why not, and its staged rows by table."""
    counted = lambda table: staged[table].groupBy(F.col("service_instance_id").alias("subscriber_id")).agg(F.count("*").alias(f"{table}_rows"))
    joined = reduce(lambda df, table: df.join(counted(table), "subscriber_id", "left"), SUBSCRIBER_TABLES[1:], counted("service"))
    number = lambda table: F.coalesce(f"{table}_rows", F.lit(0)).cast("long").alias(f"{table}_rows")
    return joined.join(failed, "subscriber_id", "left").select(
        "subscriber_id",
        F.col("reasons").isNull().alias("delivered"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
        *map(number, SUBSCRIBER_TABLES),
    )
