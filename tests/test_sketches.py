"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from migrawave import jobs
from migrawave.sources.tables import Sources


def test_distinct_subscribers_within_five_percent(spark, check_dir):
    src = Sources(spark, check_dir)
    products = src.scan("product", columns=["ident", "status"])
    subs = src.attribute("subscriber_id")
    exact = {
        r.status: r.n
        for r in products.join(subs, products["ident"] == subs["prod_ident"]).groupBy("status").agg(F.count_distinct("val").alias("n")).collect()
    }
    got = {r.status: r.subscribers for r in jobs.approx_distinct_subscribers_by_status(spark, check_dir).collect()}
    for status, n in exact.items():
        if n:
            assert abs(got[status] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, check_dir):
    profiles = Sources(spark, check_dir).attribute("mmo_profile")
    n = profiles.count()
    exact = {r.val: r["count"] for r in profiles.groupBy("val").count().collect()}
    got = {r.value: r.approx_rows for r in jobs.approx_profile_heavy_hitters(spark, check_dir).collect()}
    for value, c in exact.items():
        if c >= 0.02 * n:
            assert value in got
        if c < 0.015 * n:
            assert value not in got
    for value, a in got.items():
        assert abs(a - exact[value]) <= 0.005 * n


def test_latency_quantiles_within_bounds(spark, check_dir):
    acks = Sources(spark, check_dir).table("target_ack").where(F.col("received").isNotNull() & F.col("mig_load_num").isNotNull())
    starts = {r.mig_load_num: r.s for r in acks.groupBy("mig_load_num").agg(F.min("received").alias("s")).collect()}
    per_entity = {}
    for r in acks.where(F.col("entity").isNotNull()).select("entity", "mig_load_num", "received").collect():
        per_entity.setdefault(r.entity, []).append((r.received - starts[r.mig_load_num]).total_seconds() / 3600)
    got = {r.entity: r for r in jobs.approx_ack_latency_quantiles(spark, check_dir).collect()}
    for entity, values in per_entity.items():
        values.sort()
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            k = 0
            while (k + 1) / len(values) < q:
                k += 1
            exact = values[k]
            assert abs(got[entity][col] - exact) <= max(0.02 * abs(exact), 0.1)
