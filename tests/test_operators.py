"""Operators on small rows built here, including NULL keys and repeated rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from migrawave.functions.text import concat_text, empty_as_null, map_prefix
from migrawave.operators import (
    lookup_one,
    merge_insert_rows,
    merge_update,
    not_in,
    reconcile_counts,
    to_attributes,
    update_where_in,
    violations,
)
from migrawave.plans.eligibility import dsl_profiles
from migrawave.sources.tables import Sources


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def subs(spark):
    return spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "sid string, n int")


def test_not_in_empty_keys_keep_everything(spark, subs):
    keys = spark.createDataFrame([], "sid string")
    assert rows(not_in(subs, "sid", keys)) == rows(subs)


def test_not_in_drops_null_keys_and_members(spark, subs):
    keys = spark.createDataFrame([("a",), ("c",)], "sid string")
    assert rows(not_in(subs, "sid", keys)) == Counter({("b", 2): 1})


def test_not_in_null_in_list_drops_all(spark, subs):
    keys = spark.createDataFrame([("c",), (None,)], "sid string")
    assert not_in(subs, "sid", keys).count() == 0


def test_not_in_matches_spark_sql_semantics(spark, subs):
    keys = spark.createDataFrame([("a",)], "sid string")
    subs.createOrReplaceTempView("s")
    keys.createOrReplaceTempView("k")
    expected = spark.sql("SELECT * FROM s WHERE sid NOT IN (SELECT sid FROM k)")
    assert rows(not_in(subs, "sid", keys)) == rows(expected)


def test_lookup_one_absent_repeated_and_conflicting(spark, subs):
    dim = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("b", None)], "k string, v string")
    ok = lookup_one(subs.where(F.col("sid") == "a"), dim, "sid", "k", "v", "v")
    assert {r.v for r in ok.collect()} == {"x"}
    missing = lookup_one(subs.where(F.col("sid").isNull()), dim, "sid", "k", "v", "v")
    assert [r.v for r in missing.collect()] == [None]
    with pytest.raises(PySparkException):
        lookup_one(subs.where(F.col("sid") == "b"), dim, "sid", "k", "v", "v").collect()


def test_update_where_in_keeps_row_count(spark, subs):
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "sid string")
    out = update_where_in(subs, "sid", keys, "sid", {"n": F.lit(0)})
    assert rows(out) == Counter({("a", 0): 2, ("b", 2): 1, (None, 3): 1})


def test_merge_insert_keeps_source_duplicates_and_null_never_matches(spark):
    target = spark.createDataFrame([("a",)], "sid string")
    source = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "sid string")
    out = merge_insert_rows(target, source, [("sid", F.col("sid"))])
    assert rows(out) == Counter({("b",): 2, (None,): 1})


def test_merge_update_overwrites_with_null_and_guards_only_updated_rows(spark):
    target = spark.createDataFrame([("a", None), ("b", "keep"), ("c", None)], "sid string, cust string")
    source = spark.createDataFrame([("a", None), ("b", "x"), ("b", "y")], "sid string, cust string")
    out = merge_update(target, source, "sid", "sid", "cust", "cust", when_target=F.col("cust").isNull())
    assert rows(out) == Counter({("a", None): 1, ("b", "keep"): 1, ("c", None): 1})
    conflicting = spark.createDataFrame([("a", "x"), ("a", "y")], "sid string, cust string")
    with pytest.raises(PySparkException):
        merge_update(target, conflicting, "sid", "sid", "cust", "cust", when_target=F.col("cust").isNull()).collect()


def test_text_functions(spark):
    df = spark.createDataFrame([("", None, "B2Bx"), ("a", "b", "b2b"), (" ", None, None)], "x string, y string, t string")
    out = df.select(
        empty_as_null(F.col("x")).alias("e"),
        concat_text(F.lit("CZ-"), F.col("y")).alias("c"),
        concat_text(F.col("y")).alias("only_null"),
        map_prefix(F.col("t"), [("B2B", "Business"), ("B2C", "Residential")]).alias("m"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (None, "CZ-", None, "Business"),
        ("a", "CZ-b", "b", None),
        (" ", "CZ-", None, None),
    ]


def test_to_attributes_keeps_nulls(spark):
    df = spark.createDataFrame([("s1", None, "DSLA20")], "sid string, tech string, tariff string")
    out = to_attributes(df, ["sid"], [("Medium", F.lit("Metallic")), ("Technology Type", F.col("tech")), ("Class", F.col("tariff"))])
    assert rows(out) == Counter({("s1", "Medium", "Metallic"): 1, ("s1", "Technology Type", None): 1, ("s1", "Class", "DSLA20"): 1})


def test_reconcile_counts_keeps_keys_present_everywhere(spark):
    a = spark.createDataFrame([("s1", 1), ("s1", 1), ("s2", 1)], "subscriber_id string, rows bigint")
    b = spark.createDataFrame([("s1", 3)], "subscriber_id string, rows bigint")
    out = reconcile_counts([("a_rows", a), ("b_rows", b)])
    assert rows(out) == Counter({("s1", 2, 3): 1})


def test_violations_labels_in_order_and_null_when_none(spark):
    df = spark.createDataFrame([("s1", None, None), ("s1", None, None), ("s2", "x", None), ("s3", "x", "y")], "sid string, a string, b string")
    out = violations(
        df, F.col("sid"), "t", F.col("a").isNull() | F.col("b").isNull() | (F.col("sid") == "s3"),
        [(F.col("a").isNull(), "a, "), (F.col("b").isNull(), "b, ")], 7,
    )
    assert rows(out) == Counter({("s1", "t", "a, b, ", 7): 1, ("s2", "t", "b, ", 7): 1, ("s3", "t", None, 7): 1})


def test_reconciled_counts_drop_null_keys(spark):
    part = spark.createDataFrame([("a", 1), ("a", 2), (None, 1)], "subscriber_id string, rows long")
    assert [tuple(r) for r in reconcile_counts([("x", part), ("y", part)]).collect()] == [("a", 3, 3)]


def test_status_filter_of_profiles_reaches_the_scan(spark, small_dir):
    plan = dsl_profiles(Sources(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,active)" in plan
