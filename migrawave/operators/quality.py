"""Data-quality operators: rule violations and per-key count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawave.functions.text import concat_text, label_if


def violations(
    df: DataFrame,
    key: Column,
    table_label: str,
    where: Column,
    labels: Sequence[tuple[Column, str]],
    wave: int,
) -> DataFrame:
    """Rows breaking a data-quality rule, as (subscriber_id, table_name, failed_columns, mig_wave).

    `where` selects the offending rows; each (condition, label) pair adds its
    label to the failed-column list when the condition holds. Labels are
    concatenated in order, skipping absent ones, and the list is NULL when none
    applies. The rule's row filter is separate from its labels on purpose: a
    row can be reported with an empty list. Distinct rows only.
    """
    return (
        df.where(where)
        .select(
            key.alias("subscriber_id"),
            F.lit(table_label).alias("table_name"),
            concat_text(*[label_if(cond, label) for cond, label in labels]).alias("failed_columns"),
            F.lit(wave).cast("int").alias("mig_wave"),
        )
        .distinct()
    )


def reconcile_counts(parts: Sequence[tuple[str, DataFrame]], key: str = "subscriber_id") -> DataFrame:
    """Per-key row counts in several tables, for keys present in all of them.

    Each part is (count column name, DataFrame with `key` and a `rows` column
    holding partial counts). One shuffle on the key, after a map-side reduction,
    brings the parts together, instead of one join per table. Keys missing from any part are dropped, and so is a NULL key, which equals nothing.
    """
    tagged = None
    for i, (_, df) in enumerate(parts):
        t = df.where(F.col(key).isNotNull()).select(key, "rows", F.lit(i).alias("__part"))
        tagged = t if tagged is None else tagged.unionByName(t)
    aggs = [F.sum(F.when(F.col("__part") == i, F.col("rows"))).cast("bigint").alias(name) for i, (name, _) in enumerate(parts)]
    out = tagged.groupBy(key).agg(*aggs)
    present = None
    for name, _ in parts:
        c = F.col(name).isNotNull()
        present = c if present is None else present & c
    return out.where(present)


def counted(df: DataFrame, key_expr: Column, key: str = "subscriber_id") -> DataFrame:
    """(key, rows=1) per input row, ready for `reconcile_counts`."""
    return df.select(key_expr.alias(key), F.lit(1).cast("bigint").alias("rows"))
