"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawave.sources.store import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters outside blank, tab, line feed, vertical tab, form feed, carriage return."""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame) -> DataFrame:
    """Write df to a new folder under the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the reading of some files, not the
    work behind them. Only the columns that a later step uses are read again.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: F.Column) -> F.Column:
    """Number of words of a text, as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
