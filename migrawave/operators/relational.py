"""Relational operators the migration steps are composed from.

Each is a plain DataFrame-to-DataFrame function built from joins and
aggregations, so Catalyst plans it: shuffles on the join keys, partial
(map-side) aggregation before every shuffle, and adaptive skew splitting
for hot keys. Nothing here collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(
    df: DataFrame, key: str, keys: DataFrame, keys_col: str | None = None, keys_may_be_null: bool = True
) -> DataFrame:
    """Rows of `df` whose `key` is NOT IN the `keys` column, with SQL's NULL rules.

    An empty `keys` keeps every row, NULL keys included. Otherwise a NULL key is
    dropped, and a NULL anywhere in `keys` drops every row. Written as an anti
    join plus two uncorrelated EXISTS subqueries, so the key list is shuffled
    like any other join side rather than broadcast whatever its size (which is
    what Spark's null-aware anti join does). Pass `keys_may_be_null=False` when
    the key list is known to hold no NULL, which saves one subquery.
    """
    keys_col = keys_col or key
    k = keys.select(F.col(keys_col).alias("__not_in_key"))
    kept = df.join(k, df[key] == k["__not_in_key"], "left_anti")
    keep = F.col(key).isNotNull()
    if keys_may_be_null:
        keep = keep & ~k.where(F.col("__not_in_key").isNull()).exists()
    return kept.where(~k.exists() | keep)


def hashed(keys: DataFrame) -> DataFrame:
    """A large join side with few rows for each key, to be looked up in a hash table.

    Without the hint, Spark sorts both sides of a large join. Don't use it where a key
    may have many rows, since a hash table can't be spilled to disk, or where the side is
    small enough to be broadcast.
    """
    return keys.hint("shuffle_hash")


SINGLE_VALUE_COLUMNS = ("__sv_key", "__sv_min", "__sv_max", "__sv_any_null", "__sv_any_value")


def single_value_per_key(dim: DataFrame, key: str, value: Column | str) -> DataFrame:
    """One row per key of `dim` with what is needed to take its single value.

    Built from min/max/any aggregates only, so the reduction is partial
    (map-side) before the shuffle, however many rows a hot key has. A table that has
    been reduced before is returned as it is.
    """
    if "__sv_key" in dim.columns:
        return dim
    value = F.col(value) if isinstance(value, str) else value
    return (
        dim.select(F.col(key).alias("__sv_key"), value.alias("__sv_val"))
        .groupBy("__sv_key")
        .agg(
            F.min("__sv_val").alias("__sv_min"),
            F.max("__sv_val").alias("__sv_max"),
            F.max(F.col("__sv_val").isNull()).alias("__sv_any_null"),
            F.max(F.col("__sv_val").isNotNull()).alias("__sv_any_value"),
        )
    )


def guarded_value(what: str) -> Column:
    """The key's single value, or a job failure when the key has two different values."""
    conflict = (F.col("__sv_min") != F.col("__sv_max")) | (F.col("__sv_any_null") & F.col("__sv_any_value"))
    message = F.concat(F.lit(f"{what}: several different values for key "), F.col("__sv_key").cast("string"))
    return F.when(conflict, F.raise_error(message)).otherwise(F.col("__sv_min"))


def lookup_one(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    value: Column | str,
    name: str,
    what: str = "lookup",
) -> DataFrame:
    """Attach the single `value` of `dim` whose `dim_key` equals `left_key`, as column `name`.

    No matching row gives NULL. Identical repeated rows count once; two
    different values (NULL counts as a value) for a key that `df` looks up fail
    the job with an error naming the key. The dimension is first reduced to one
    row per key, so the join never multiplies rows.
    """
    agg = single_value_per_key(dim, dim_key, value)
    joined = df.join(agg, df[left_key] == agg["__sv_key"], "left")
    return joined.withColumn(name, guarded_value(what)).drop(*SINGLE_VALUE_COLUMNS)


def descend(
    roots: DataFrame,
    root_key: str,
    nodes: DataFrame,
    level_filters: Sequence[Callable[[DataFrame], DataFrame] | None],
    prefix: str = "level",
) -> DataFrame:
    """Walk a parent/child tree downwards a fixed number of levels.

    `nodes` has `ident` and `parent_ident`. Level i joins the nodes (after
    `level_filters[i]`, if any) whose parent is the previous level's node. The
    result keeps the root columns and adds `<prefix>_<i>` with each level's
    ident: one row per path, so repeated node rows multiply paths. Each level
    is one equi-join on the node key; there is no recursion.
    """
    out = roots
    current = root_key
    for i, level_filter in enumerate(level_filters, start=1):
        level = nodes if level_filter is None else level_filter(nodes)
        col = f"{prefix}_{i}"
        step = level.select(F.col("ident").alias(col), F.col("parent_ident").alias(f"__{col}_parent"))
        out = out.join(step, out[current] == step[f"__{col}_parent"], "inner").drop(f"__{col}_parent")
        current = col
    return out


def duplicate_keys(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Keys with more than one row (NULL keys form one group), with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def to_attributes(
    df: DataFrame,
    id_cols: Sequence[str],
    attributes: Sequence[tuple[str, Column]],
    name_col: str = "name",
    value_col: str = "value",
) -> DataFrame:
    """Turn each row into one (name, value) row per attribute, NULL values kept.

    Plans as a single Expand over the input, not one scan per attribute.
    """
    tmp = [f"__attr_{i}" for i in range(len(attributes))]
    wide = df.select(*id_cols, *[expr.cast("string").alias(t) for t, (_, expr) in zip(tmp, attributes)])
    long = wide.unpivot(list(id_cols), tmp, name_col, value_col)
    names = F.col(name_col)
    label = None
    for t, (attr_name, _) in zip(tmp, attributes):
        label = F.when(names == t, F.lit(attr_name)) if label is None else label.when(names == t, F.lit(attr_name))
    return long.withColumn(name_col, label)
