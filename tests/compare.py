"""Compare a Spark result with a DuckDB statement over the same extracts, as multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(source_dir: str, sql: str, **tables: DataFrame) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, table in tables.items():
        con.register(name, table.toArrow())
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df: DataFrame, source_dir: str, sql: str, **tables: DataFrame) -> int:
    """Spark rows equal DuckDB rows as multisets (column order as in the DataFrame); `tables` are further tables of the SQL."""
    got = multiset(tuple(r) for r in df.collect())
    cols, rows = duckdb_rows(source_dir, sql, **tables)
    assert len(cols) == len(df.columns), (cols, df.columns)
    want = multiset(rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: spark-only {extra}; reference-only {missing}")
    return sum(want.values())
