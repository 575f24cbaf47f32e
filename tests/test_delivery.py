"""Delivery of a validated wave, and removal of state that later stages replaced."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from migrawave import jobs
from migrawave.operators.mutations import update_where_in
from migrawave.plans import delivery
from migrawave.plans.pipeline import WavePipeline
from migrawave.sources.schemas import STAGED_TABLES, STATE_SCHEMAS
from migrawave.sources.store import StateStore


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def delivered(spark, check_dir):
    p = jobs._validated(spark, check_dir, 1, "test_delivery")
    before = {t: p.store.locations(t) for t in STATE_SCHEMAS}
    return p, before, p.deliver(1).collect()


def test_each_staged_row_is_loaded_or_held_back(delivered):
    p, before, _ = delivered
    for table in STAGED_TABLES:
        load, held = rows(p.state(f"load_{table}")), rows(p.state(f"quarantine_{table}").drop("reasons"))
        assert load and held and load + held == rows(p.state(table))
        assert not load.keys() & held.keys()
        assert p.state(f"quarantine_{table}").where("coalesce(size(reasons), 0) = 0").isEmpty()
        assert before[table] == p.store.locations(table)
    assert before["whitelist"] == p.store.locations("whitelist")


def test_load_set_is_what_staging_without_failed_subscribers_gives(delivered):
    p, _, _ = delivered
    whitelist = update_where_in(p.state("whitelist"), "subscriber_id", p.state("errors"), "subscriber_id", {"mig_status_flg": F.lit("N")})
    w = p.store.begin(1, "never_published")
    for table, build in p.staged_rows(w, 1, whitelist).items():
        assert rows(p.state(f"load_{table}")) == rows(build().select(*STATE_SCHEMAS[table].names))


def test_report_names_reasons_and_counts(delivered):
    p, _, report = delivered
    reasons = {}
    for r in p.state("errors").collect():
        reasons.setdefault(r["subscriber_id"], set()).add(r["table_name"])
    counts = {t: Counter(r[0] for r in p.state(t).select("service_instance_id").collect()) for t in delivery.SUBSCRIBER_TABLES}
    assert len(report) == len(counts["service"]) and {r["delivered"] for r in report} == {True, False}
    for r in report:
        name = r["subscriber_id"]
        assert (r["delivered"], r["reasons"]) == (name not in reasons, sorted(reasons.get(name, [])))
        assert [r[f"{t}_rows"] for t in counts] == [counts[t][name] for t in counts]


def test_delivering_again_replaces_the_sets_together(delivered):
    p, _, report = delivered
    tables = [t for t in STATE_SCHEMAS if t.startswith(("load_", "quarantine_"))]
    once = {t: rows(p.state(t)) for t in tables}
    again = p.deliver(1).collect()
    assert sorted(map(str, again)) == sorted(map(str, report))
    assert {t: rows(p.state(t)) for t in tables} == once


def test_customers_are_held_back_only_with_all_their_subscribers(spark):
    schema = "customer_id string, customer_code string, account_type string"
    staged = spark.createDataFrame([("C1", "B1", "Business"), ("C2", None, None), ("C2", None, None), ("C3", "B3", "Business")], schema)
    kept = spark.createDataFrame([("C1", "B1", "Business")], schema)
    held_back = spark.createDataFrame(
        [("C1", "B1", ["service"]), ("C2", None, ["service", "service_point"]), ("C2", None, ["customer_names"]), ("C3", "B3", ["service"])],
        "ref_party_ident string, ref_busn_ident string, reasons array<string>",
    )
    load, quarantine = delivery.split_customers(staged, kept, held_back)
    assert rows(load) == Counter([("C1", "B1", "Business")])
    every = ("customer_names", "service", "service_point")
    assert rows(quarantine) == Counter({("C2", None, None, every): 2, ("C3", "B3", "Business", ("service",)): 1})


def folders(store, table):
    return [e.path for e in store.log() if e.table == table and e.mode == "replace"]


def exists(spark, path):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def test_superseded_state_goes_and_live_tables_stay(spark, small_dir, monkeypatch):
    p = jobs.wave_state(spark, small_dir, 2, "test_removal")
    straight = jobs.wave_state(spark, small_dir, 3, "test_removal_straight")
    live = {t: rows(p.state(t)) for t in STATE_SCHEMAS}
    reports = rows(p.store.read_versions("errors"))
    stale = p.store.superseded()
    assert folders(p.store, "whitelist")[0] in stale and any("_scratch_" in x for x in stale)

    # A store opened by someone else didn't write these folders, so it removes nothing.
    assert StateStore(spark, p.store.root).remove_superseded() == []

    # The removal stops after two folders: every table stays readable, and the next removal finishes.
    delete, deleted = StateStore._delete, []

    def stopping(store, path):
        if len(deleted) == 2:
            raise OSError("stopped")
        deleted.append(path)
        delete(store, path)

    monkeypatch.setattr(StateStore, "_delete", stopping)
    with pytest.raises(OSError):
        p.store.remove_superseded()
    assert {t: rows(p.state(t)) for t in STATE_SCHEMAS} == live
    assert p.store.read_versions("whitelist").count() == len(p.store.locations("whitelist")) * sum(live["whitelist"].values())
    monkeypatch.setattr(StateStore, "_delete", delete)
    assert set(p.store.remove_superseded()) == set(stale) - set(deleted)

    assert not any(exists(spark, x) for x in stale)
    assert {t: rows(p.state(t)) for t in STATE_SCHEMAS} == live
    assert rows(p.store.read_versions("errors")) == reports
    assert p.store.remove_superseded() == []

    # A further wave, also on the store opened again, runs as if nothing had been removed.
    WavePipeline(p.src, StateStore(spark, p.store.root)).run_wave(3)
    reopened = StateStore(spark, p.store.root)
    assert all(rows(reopened.read(t)) == rows(straight.state(t)) for t in STATE_SCHEMAS)
