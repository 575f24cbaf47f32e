"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawave.llm.tables import written

BLOCK_ROWS = 10_000
"""Rows that a block of a running sum holds on average."""


def blocks_for(rows: int) -> int:
    return max(1, -(-rows // BLOCK_ROWS))


def hash_block(key: Column, blocks: int) -> Column:
    """Blocks of equal width over the range of a 64-bit hash, in its order."""
    return F.least(F.floor((key / 2.0**64 + 0.5) * blocks), F.lit(blocks - 1)).cast("long")


def running_sum(df: DataFrame, group: str | None, block: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the group's rows up to this one; rows equal in `order` share it.

    `block` must rise with `order`. Blocks are summed first, so that only one block of one
    group is ever sorted in a task; a group that holds most rows is spread over its blocks.
    """
    keys = [group] if group else []
    totals = df.groupBy(*keys, block).agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = written(totals.withColumn("__before", F.coalesce(F.sum("__total").over(earlier), F.lit(0))).drop("__total"))
    same = F.lit(True)
    for k in (*keys, block):
        before = before.withColumnRenamed(k, f"__{k}")
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    within = Window.partitionBy(*keys, block).orderBy(*order)
    return (
        df.join(before, same)
        .withColumn(out, F.col("__before") + F.sum(value).over(within))
        .drop("__before", *(f"__{k}" for k in (*keys, block)))
    )
