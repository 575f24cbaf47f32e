"""The staged pipeline: atomic stages, resumption, several waves, and properties of the ledger."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from migrawave import jobs
from migrawave.plans import acknowledgement as ack
from migrawave.plans import eligibility as elig
from migrawave.plans import staging as stg
from migrawave.plans import validation as val
from migrawave.plans.pipeline import STAGES, WavePipeline, concurrently
from migrawave.sources.store import StateStore
from migrawave.sources.tables import Sources

FLAGS = ("service_flg", "service_attr_flg", "service_point_flg", "customer_flg")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def lazy_waves(src, waves):
    """The same waves computed as one lazy composition of the plans, without the store."""
    spark = src.spark
    wl, progress = elig.empty_whitelist(spark), elig.empty_progress(spark)
    service = attrs = points = customers = None
    names = src.table("remote_names").limit(0)
    for wave in waves:
        wl, progress = elig.select_wave(src, wave, wl, progress)
        wl, progress = wl.checkpoint(), progress.checkpoint()
        base = stg.staging_base(elig.subscriber_products(src), wl, src)
        adds = stg.add_items_per_product(src)
        parts = (
            stg.stage_service(base, src, wave),
            stg.stage_service_attr(base, elig.dsl_profiles(src), wave),
            stg.stage_service_point(base, adds, stg.installation_points(src), wave),
            stg.stage_customer(base, adds, src, wave),
        )
        if service is None:
            service, attrs, points, customers = parts
        else:
            service, attrs, points, customers = (a.unionByName(b) for a, b in zip((service, attrs, points, customers), parts))
        service, attrs, points, customers = (d.checkpoint() for d in (service, attrs, points, customers))
        names = names.unionByName(val.new_customer_names(names, src.table("remote_names"), wave)).checkpoint()
        surrogate = val.subscriber_customer_map(src, wl).checkpoint()
        progress = ack.acknowledge(progress, surrogate, ack.accepted_acknowledgements(src, wave)).checkpoint()
    return wl, progress, service, attrs, points, customers, names


def test_series_matches_lazy_composition(spark, small_dir):
    src = Sources(spark, small_dir)
    p = WavePipeline(src, StateStore.new_under_checkpoint_dir(spark, "series-test"))
    p.run_waves([1, 2, 3])
    wl, progress, service, attrs, points, customers, names = lazy_waves(src, [1, 2, 3])
    assert rows(p.state("whitelist")) == rows(wl)
    assert rows(p.state("progress")) == rows(progress)
    assert rows(p.state("service")) == rows(service)
    assert rows(p.state("service_attr")) == rows(attrs)
    assert rows(p.state("service_point")) == rows(points)
    assert rows(p.state("customer_stage")) == rows(customers)
    assert rows(p.state("customer_names")) == rows(names)
    # Staging tables only grow, and every staged row carries its wave.
    assert {r.mig_load_num for r in p.state("service").select("mig_load_num").distinct().collect()} <= {1, 2, 3}


def test_ledger_flags_never_return_to_n_and_acknowledging_twice_is_once(spark, small_dir):
    src = Sources(spark, small_dir)
    p = WavePipeline(src, StateStore.new_under_checkpoint_dir(spark, "ledger-test"))
    p.run_wave(1)
    before = p.state("progress")
    yes_before = {tuple(r) for r in before.collect() if any(r[f] == "Y" for f in FLAGS)}
    p.run_wave(2)
    after = p.state("progress")
    after_rows = {tuple(r) for r in after.collect()}
    subs_yes = {(r[0], f) for r in before.collect() for f in FLAGS if r[f] == "Y"}
    for sub, flag in subs_yes:
        assert all(r[flag] == "Y" for r in after.collect() if r.subscriber_id == sub)
    assert yes_before and after_rows
    once = ack.apply_acceptances(after, ack.accepted_acknowledgements(src, 2))
    twice = ack.apply_acceptances(once, ack.accepted_acknowledgements(src, 2))
    assert rows(once) == rows(twice)
    assert once.count() == after.count()


def test_wave_two_excludes_acknowledged_subscribers(spark, small_dir):
    src = Sources(spark, small_dir)
    p = WavePipeline(src, StateStore.new_under_checkpoint_dir(spark, "exclude-test"))
    p.run_wave(1)
    p.select(2)
    migrated = {r.subscriber_id for r in p.state("progress").collect() if any(r[f] == "Y" for f in FLAGS)}
    wl = p.state("whitelist").collect()
    assert migrated
    assert all(r.mig_status_flg == "N" for r in wl if r.subscriber_id in migrated)


def test_failed_stage_publishes_nothing(spark, small_dir):
    src = Sources(spark, small_dir)
    store = StateStore.new_under_checkpoint_dir(spark, "guard-test")
    p = WavePipeline(src, store)
    p.select(1)
    # Made-up conflicting catalogue for this test: two names for the internet product code.
    spec = spark.createDataFrame([("SUBI000", "Internet"), ("SUBI000", "Other")], "prod_num string, name string")
    bad = WavePipeline(Sources(spark, small_dir, frames={"product_spec": spec}), StateStore(spark, store.root))
    with pytest.raises(PySparkException):
        bad.stage(1)
    assert [s for _, s in StateStore(spark, store.root).completed()] == ["select"]
    assert StateStore(spark, store.root).read("service").count() == 0


def test_state_survives_write_and_reload(spark, small_dir):
    p = jobs.pipeline(spark, small_dir, "reload-test")
    p.run_wave(1)
    reopened = StateStore(spark, p.store.root)
    assert rows(reopened.read("progress")) == rows(p.state("progress"))
    assert WavePipeline(p.src, reopened).pending(1) == []
    assert [s for _, s in reopened.completed()] == list(STAGES)


def test_wave_summary_and_status_agree_with_state(spark, small_dir):
    summary = {r.mig_load_num: r for r in jobs.wave_summary(spark, small_dir, waves=2).collect()}
    assert set(summary) == {1, 2}
    p = jobs.wave_state(spark, small_dir, 2, "summary-test")
    wl = p.state("whitelist")
    for wave in (1, 2):
        assert summary[wave].whitelist_rows == wl.where(F.col("mig_load_num") == wave).count()
        assert summary[wave].service_rows == p.state("service").where(F.col("mig_load_num") == wave).count()
    status = jobs.subscriber_migration_status(spark, small_dir, waves=2)
    assert status.count() == p.state("progress").where(F.col("subscriber_id").isNotNull()).select("subscriber_id").distinct().count()


def test_derived_table_is_written_once_when_requested_concurrently(spark, small_dir):
    src = Sources(spark, small_dir)
    p = WavePipeline(src, StateStore.new_under_checkpoint_dir(spark, "derived"))
    first, second, third = concurrently(p.dsl_profiles, p.dsl_profiles, p.dsl_profiles)
    assert first is second is third
    assert rows(first) == rows(elig.dsl_profiles(src))


def test_selecting_again_starts_a_new_pass(spark, small_dir):
    p = jobs.pipeline(spark, small_dir, "new_pass")
    p.run_wave(1)
    assert p.pending(1) == []
    p.select(1)
    assert p.pending(1) == ["stage", "validate", "acknowledge"]


def test_later_waves_do_not_read_the_inventory_again(spark, small_dir, monkeypatch):
    p = jobs.pipeline(spark, small_dir, "read_once")
    p.run_wave(1)
    scan, read = p.src.scan, set()
    monkeypatch.setattr(p.src, "scan", lambda name, *args, **kwargs: read.add(name) or scan(name, *args, **kwargs))
    p.run_wave(2)
    assert read == {"product_spec", "remote_names", "target_ack"}


def test_customer_map_is_kept_until_subscribers_join_the_whitelist(spark, small_dir):
    src = Sources(spark, small_dir)
    store = StateStore.new_under_checkpoint_dir(spark, "map-test")
    p = WavePipeline(src, store)
    p.select(1)
    p.map_customers(1)
    made = store.locations("surrogate")
    p.select(2)
    assert rows(p.map_customers(2)) == rows(val.subscriber_customer_map(src, p.state("whitelist")))
    assert store.locations("surrogate") == made

    other = WavePipeline(src, StateStore(spark, store.root))
    other.select(3)
    store.log(refresh=True)
    p.map_customers(3)
    assert store.locations("surrogate") != made


def test_every_selection_seeds_rows_without_a_subscriber(spark, small_dir):
    # Made up for this test: one internet product with an empty subscriber id, and no open items, so that it is eligible.
    frames = {
        "product": spark.createDataFrame([(1, None, "SUBI000", "active")], "ident long, parent_ident long, prod_num string, status string"),
        "product_attr": spark.createDataFrame([(1, "subscriber_id", "")], "prod_ident long, prod_spec_char_ident string, val string"),
        "open_order_item": spark.createDataFrame([], "busn_inter_ident long, prod_ident long, inter_status string"),
    }
    src = Sources(spark, small_dir, frames=frames)
    p = WavePipeline(src, StateStore.new_under_checkpoint_dir(spark, "seed-test"))
    whitelist = progress = None
    for wave, ledger_rows in ((1, 1), (2, 3)):
        p.select(wave)
        whitelist, progress = elig.select_wave(src, wave, whitelist, progress)
        assert rows(p.state("progress")) == rows(progress)
        assert progress.count() == ledger_rows
