"""Table mutations expressed as DataFrame transformations.

Parquet tables cannot be updated in place, so each mutation returns the
table as it stands afterwards; the state store then publishes it. Updates
never change the row count: lookups are reduced to one row per key before
they are joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawave.operators.relational import SINGLE_VALUE_COLUMNS, guarded_value, hashed, lookup_one, single_value_per_key


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT ... SELECT: add rows by column name, keeping duplicates."""
    return target.unionByName(rows.select(*target.columns))


def update_where(df: DataFrame, cond: Column, values: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE cond. A NULL condition leaves the row alone."""
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in values.items()})


def update_where_in(
    df: DataFrame,
    key: str,
    keys: DataFrame,
    keys_col: str,
    values: Mapping[str, Column],
    scope: Column | None = None,
    many: bool = False,
) -> DataFrame:
    """UPDATE ... WHERE key IN (subquery) [AND scope].

    The subquery is reduced to its distinct non-NULL keys and left-joined with a
    marker, so the row count never changes and NULL keys never match. `many` says
    that the keys grow with `df`, too many to be broadcast.
    """
    k = keys.select(F.col(keys_col).alias("__in_key")).where(F.col("__in_key").isNotNull()).distinct()
    k = k.withColumn("__in_hit", F.lit(True))
    joined = df.join(hashed(k) if many else k, df[key] == k["__in_key"], "left")
    cond = F.col("__in_hit").isNotNull()
    if scope is not None:
        cond = cond & scope
    return update_where(joined, cond, values).drop("__in_key", "__in_hit")


def update_from(
    df: DataFrame,
    source: DataFrame,
    key: str,
    source_key: str,
    source_value: str,
    target_col: str,
    what: str = "update",
) -> DataFrame:
    """UPDATE (target LEFT JOIN source) SET target_col = source_value.

    Unmatched rows become NULL. Identical source rows count once; a key with
    two different values fails the job.
    """
    out = lookup_one(df, source, key, source_key, source_value, "__upd_value", what)
    return out.withColumn(target_col, F.col("__upd_value")).drop("__upd_value")


def merge_insert_rows(target: DataFrame, source: DataFrame, on: Sequence[tuple[str, Column]]) -> DataFrame:
    """The rows MERGE ... WHEN NOT MATCHED THEN INSERT would add.

    `on` pairs a target column with the source expression it must equal. Source
    rows matching no row of the target *as it was before the merge* are kept,
    source duplicates included; NULLs never match.
    """
    tcols = [t for t, _ in on]
    existing = target.select(*[F.col(t).alias(f"__m_{t}") for t in tcols]).distinct()
    cond = None
    for t, s in on:
        c = s == existing[f"__m_{t}"]
        cond = c if cond is None else cond & c
    return source.join(hashed(existing), cond, "left_anti")


def merge_update(
    target: DataFrame,
    source: DataFrame,
    key: str,
    source_key: str,
    source_value: str,
    target_col: str,
    when_target: Column | None = None,
    what: str = "merge",
) -> DataFrame:
    """MERGE ... WHEN MATCHED THEN UPDATE SET target_col = source value.

    Matched rows (optionally only those satisfying `when_target`) take the source
    value, NULL included; unmatched rows keep theirs. Identical source rows count
    once; two different values for a key fail the job, but only when a row that
    would be updated matches that key.
    """
    agg = single_value_per_key(source, source_key, source_value)
    joined = target.join(hashed(agg), target[key] == agg["__sv_key"], "left")
    cond = F.col("__sv_key").isNotNull()
    if when_target is not None:
        cond = cond & when_target
    new_value = F.when(cond, guarded_value(what)).otherwise(F.col(target_col))
    return joined.withColumn(target_col, new_value).drop(*SINGLE_VALUE_COLUMNS)
