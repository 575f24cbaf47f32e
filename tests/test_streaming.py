"""Streaming jobs: final results equal their batch definitions, and restarts do not double count."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from migrawave.plans import eligibility as elig
from migrawave.sources.schemas import SOURCE_SCHEMAS
from migrawave.sources.tables import Sources
from migrawave.streaming import jobs as stream_jobs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ack_stream_status_equals_batch(spark, small_dir):
    got = stream_jobs.ack_stream_status(spark, small_dir)
    acks = Sources(spark, small_dir).table("target_ack")
    expected = acks.groupBy("entity", "instance_id", "mig_load_num").agg(
        F.coalesce(F.bool_or(F.col("mig_status_flg") == "S"), F.lit(False)).alias("accepted"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received").alias("first_received"),
    )
    assert rows(got) == rows(expected)


def test_ack_arrival_windows_equals_batch(spark, small_dir):
    got = stream_jobs.ack_arrival_windows(spark, small_dir)
    acks = Sources(spark, small_dir).table("target_ack").where(F.col("received").isNotNull())
    expected = acks.groupBy(F.date_trunc("hour", "received").alias("w"), "entity").agg(
        F.count(F.lit(1)), F.count_if(F.col("mig_status_flg") == "S")
    )
    assert rows(got) == rows(expected)


def test_open_item_stream_watch_equals_batch(spark, small_dir):
    got = stream_jobs.open_item_stream_watch(spark, small_dir)
    assert rows(got) == rows(elig.open_item_subscribers(Sources(spark, small_dir)))


def _ack(entity, instance, wave, status, minute):
    return (entity, instance, wave, status, dt.datetime(2025, 3, 1, 10, minute))


def test_ack_stream_restart_does_not_double_count(spark):
    # Made-up acknowledgement rows for this test.
    folder = tempfile.mkdtemp(prefix="acks-")
    table = f"{folder}/target_ack.parquet"
    schema = SOURCE_SCHEMAS["target_ack"]
    first = [_ack("service", "S1", 1, "E", 5), _ack("service", "S1", 1, "S", 7), _ack("service", None, 1, "S", 8)]
    second = [_ack("service", "S1", 1, "E", 9), _ack("service", "S2", 1, "", 1), _ack("service", "S1", 1, "E", 2)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(table)
    state = f"{folder}/state"
    stream_jobs.ack_stream_status(spark, folder, state_dir=state)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(table)
    got = {(r.instance_id): (r.accepted, r.deliveries, r.first_received) for r in stream_jobs.ack_stream_status(spark, folder, state_dir=state).collect()}
    assert got == {
        "S1": (True, 4, dt.datetime(2025, 3, 1, 10, 2)),
        None: (True, 1, dt.datetime(2025, 3, 1, 10, 8)),
        "S2": (False, 1, dt.datetime(2025, 3, 1, 10, 1)),
    }
    # Running again with nothing new changes nothing.
    again = stream_jobs.ack_stream_status(spark, folder, state_dir=state)
    assert {(r.instance_id): (r.accepted, r.deliveries, r.first_received) for r in again.collect()} == got


def _names(customer, wave, family):
    return (customer, "First", family, "Residential", "BN1", "Y", wave, dt.datetime(2025, 1, 1), None)


def test_names_stream_sync_inserts_first_batch_of_a_key_only(spark):
    # Made-up customer names rows for this test.
    folder = tempfile.mkdtemp(prefix="names-")
    table = f"{folder}/remote_names.parquet"
    schema = SOURCE_SCHEMAS["remote_names"]
    first = [_names("C1", 1, "A"), _names("C1", 1, "A"), _names("C2", 1, "B")]
    second = [_names("C1", 1, "later"), _names("C1", 2, "next wave"), _names(None, 1, "no id"), _names("", 1, "empty id")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(table)
    state = f"{folder}/state"
    stream_jobs.names_stream_sync(spark, folder, state_dir=state)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(table)
    got = Counter((r.customer_id, r.mig_load_num, r.family_name) for r in stream_jobs.names_stream_sync(spark, folder, state_dir=state).collect())
    assert got == Counter(
        {("C1", 1, "A"): 2, ("C2", 1, "B"): 1, ("C1", 2, "next wave"): 1, (None, 1, "no id"): 1, (None, 1, "empty id"): 1}
    )


def test_names_stream_sync_merges_whole_batches_without_python_per_key(spark, monkeypatch):
    # Made-up customer names rows for this test.
    folder = tempfile.mkdtemp(prefix="names-")
    batches = [[_names("C1", 1, "A")], [_names("C1", 1, "later"), _names("C2", 1, "B")], [_names("C2", 1, "later"), _names("C2", 2, "C")]]
    monkeypatch.delattr("pyspark.sql.pandas.group_ops.PandasGroupedOpsMixin.applyInPandasWithState")
    for batch in batches:
        spark.createDataFrame(batch, SOURCE_SCHEMAS["remote_names"]).coalesce(1).write.mode("append").parquet(f"{folder}/remote_names.parquet")
        got = stream_jobs.names_stream_sync(spark, folder, state_dir=f"{folder}/state")
    assert Counter(r.family_name for r in got.collect()) == Counter("ABC")


def test_replayed_names_batch_counts_once(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    schema = SOURCE_SCHEMAS["remote_names"]
    for batch_id, attempt in ((0, 1), (0, 2), (1, 3)):
        spark.createDataFrame([_names("C1", batch_id, "A")] * 2, schema).write.parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
    assert Counter(r.batch_id for r in stream_jobs.inserted_rows(spark, folder, schema).collect()) == {0: 2, 1: 2}
