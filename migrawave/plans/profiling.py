"""Load the source extracts: check their schemas, write a typed snapshot, profile them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawave.plans.pipeline import concurrently
from migrawave.sources.schemas import SOURCE_SCHEMAS
from migrawave.sources.store import checkpoint_root
from migrawave.sources.tables import Sources


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, row_count, null_count) for every column, in one pass over the table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot(["__rows"], cols, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__rows").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def snapshot_sources(src: Sources, snapshot_dir: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Write every source table with its declared types and '' stored as NULL; return them read back.

    Fails before writing anything when a file's schema differs from the declared one.
    """
    tables = tables or list(SOURCE_SCHEMAS)
    for name in tables:
        src.check(name)

    def write(name: str) -> DataFrame:
        path = f"{snapshot_dir.rstrip('/')}/{name}"
        src.table(name).write.mode("errorifexists").parquet(path)
        return src.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)

    # The tables are independent, so their writes are submitted together.
    written = concurrently(*[lambda name=name: write(name) for name in tables])
    return dict(zip(tables, written))


def load_sources(spark: SparkSession, source_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Check, snapshot and profile the twelve source extracts.

    One row per (table, column): all rows of the table, repeats included, and the
    rows where the column is NULL or, for text, exactly ''. The snapshot goes to
    `snapshot_dir` (default: a fresh folder under the session's checkpoint folder).
    """
    snapshot_dir = snapshot_dir or f"{checkpoint_root(spark)}/sources-{uuid.uuid4().hex[:12]}"
    tables = snapshot_sources(Sources(spark, source_dir), snapshot_dir)
    out = None
    for name, df in tables.items():
        p = profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out
