"""Runnable migration jobs: each takes a Spark session and the folder of source extracts.

Every job reads the whole source tables from `source_dir` (one
`<table>.parquet` per extract) and returns a DataFrame without collecting
it. Jobs that need a wave default to wave 1. Jobs that run pipeline stages
keep their state in a fresh store under the session's `spark.checkpoint.dir`
and return the published table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES
from migrawave.plans import acknowledgement as ack
from migrawave.plans import eligibility as elig
from migrawave.plans import arrivals, customers, followup, patterns
from migrawave.plans import staging as stg
from migrawave.plans import validation as val
from migrawave.plans.pipeline import WavePipeline
from migrawave.sources.schemas import STATE_SCHEMAS
from migrawave.sources.store import StateStore
from migrawave.sources.tables import Sources

R = DEFAULT_RULES


def sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def pipeline(spark: SparkSession, source_dir: str, name: str) -> WavePipeline:
    """A pipeline on the extracts in `source_dir`, with a fresh state store."""
    return WavePipeline(sources(spark, source_dir), StateStore.new_under_checkpoint_dir(spark, name))


# Eligibility -------------------------------------------------------------------


def subscriber_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live products with a subscriber id and no provisioning marker."""
    return elig.subscriber_products(sources(spark, source_dir))


def open_item_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers blocked by an open order item."""
    return elig.open_item_subscribers(sources(spark, source_dir))


def open_order_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers on an order whose header is still open."""
    return elig.open_order_subscribers(sources(spark, source_dir))


def dsl_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every DSL profile path below a product carrying a subscriber id."""
    return elig.dsl_profiles(sources(spark, source_dir))


def multi_profile_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers with more than one DSL profile path."""
    return elig.multi_profile_subscribers(elig.dsl_profiles(sources(spark, source_dir)))


def _eligible(src: Sources, wave: int) -> DataFrame:
    return elig.eligible_subscribers(elig.subscriber_products(src), elig.open_item_subscribers(src), wave)


def eligible_subscribers(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Candidate whitelist rows of a wave."""
    return _eligible(sources(spark, source_dir), wave)


def exclude_multi_profile(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The wave's candidates with multi-profile subscribers set to 'N'."""
    src = sources(spark, source_dir)
    return elig.exclude_multi_profile(_eligible(src, wave), elig.multi_profile_subscribers(elig.dsl_profiles(src)))


def exclude_open_orders(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The wave's candidates with open-order subscribers set to 'N'."""
    src = sources(spark, source_dir)
    return elig.exclude_open_orders(_eligible(src, wave), elig.open_order_subscribers(src), wave)


def seed_progress(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The ledger seeded from an empty one by a wave's whitelist."""
    src = sources(spark, source_dir)
    wl, progress = elig.select_wave(src, wave)
    return progress


def _selected(spark: SparkSession, source_dir: str, name: str, *waves: int) -> WavePipeline:
    """A pipeline that has selected the waves, in order, from empty state."""
    p = pipeline(spark, source_dir, name)
    for wave in waves:
        p.select(wave)
    return p


def wave_reset(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The whitelist after selecting waves W and W+1, with wave W's rows reset to 'N'."""
    return elig.wave_reset(_selected(spark, source_dir, "wave_reset", wave, wave + 1).state("whitelist"), wave)


def select_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Select a wave from empty state; returns the published whitelist."""
    p = pipeline(spark, source_dir, "select_wave")
    p.select(wave)
    return p.state("whitelist")


def rerun_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Select a wave twice; returns the whitelist after the second selection."""
    p = pipeline(spark, source_dir, "rerun_wave")
    p.select(wave)
    p.select(wave)
    return p.state("whitelist")


def exclude_migrated(spark: SparkSession, source_dir: str, wave: int = 2) -> DataFrame:
    """After a whole wave W-1, the whitelist once wave W is reset and appended, with every
    subscriber that has an accepted part set to 'N'."""
    p = pipeline(spark, source_dir, "exclude_migrated")
    p.run_wave(wave - 1)
    wl = elig.wave_reset(p.state("whitelist"), wave).unionByName(
        elig.eligible_subscribers(p.subscriber_products(), p.open_item_subscribers(), wave)
    )
    wl = elig.exclude_multi_profile(wl, p.multi_profile_subscribers())
    wl = elig.exclude_open_orders(wl, p.open_order_subscribers(), wave)
    return elig.exclude_migrated(wl, p.state("progress"))


def exclusion_reasons(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """For every internet subscriber: whitelisted with 'Y' in the wave, and every reason it is not."""
    from migrawave.plans.reports import exclusion_reasons as reasons

    p = _selected(spark, source_dir, "exclusion_reasons", wave)
    blocked = {
        "open_item": p.open_item_subscribers(),
        "multi_profile": p.multi_profile_subscribers(),
        "open_order": p.open_order_subscribers(),
    }
    return reasons(p.src, p.state("whitelist"), blocked)


# Staging -------------------------------------------------------------------------


def _staged(spark: SparkSession, source_dir: str, wave: int, name: str, *tables: str) -> WavePipeline:
    """A pipeline that has selected a wave from empty state and staged it, or only some of its tables."""
    if not tables:
        p = pipeline(spark, source_dir, name)
        p.run_wave(wave, until="stage")
        return p
    p = _selected(spark, source_dir, name, wave)
    p.stage_tables(wave, *tables)
    return p


def staging_base(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Whitelisted subscriber products joined to their party roles."""
    p = _selected(spark, source_dir, "staging_base", wave)
    return stg.staging_base(p.subscriber_products(), p.state("whitelist"), p.src)


def stage_service(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Service rows of a wave selected from empty state, appended to their table."""
    return _staged(spark, source_dir, wave, "stage_service", "service").state("service")


def stage_service_attr(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Characteristic rows of a wave, appended to their table in write order."""
    return _staged(spark, source_dir, wave, "stage_service_attr", "service_attr").state("service_attr")


def stage_service_point(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Service point rows of a wave, appended to their table."""
    return _staged(spark, source_dir, wave, "stage_service_point", "service_point").state("service_point")


def stage_customer(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Customer rows of a wave, appended to their table."""
    return _staged(spark, source_dir, wave, "stage_customer", "customer_stage").state("customer_stage")


def stage_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Select and stage a wave from empty state; returns the published service rows of the wave."""
    p = pipeline(spark, source_dir, "stage_wave")
    p.run_wave(wave, until="stage")
    return p.state("service").where(F.col("mig_load_num") == wave)


def account_type_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM account row with the target's account type."""
    return stg.account_types(sources(spark, source_dir))


# Validation ----------------------------------------------------------------------


def sync_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The names table after merging the remote names for wave 1 and then wave 2."""
    src = sources(spark, source_dir)
    remote = src.table("remote_names")
    names = spark.createDataFrame([], remote.schema)  # the local names table starts empty
    for wave in (1, 2):
        names = names.unionByName(val.new_customer_names(names, remote, wave))
    return names


def rule_service_required(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Service rows of the wave lacking status or customer."""
    p = _staged(spark, source_dir, wave, "rule_service_required", "service")
    return val.rule_service_required(p.state("service"), wave)


def rule_business_name(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Business customers of the wave with an incomplete names row."""
    p = _staged(spark, source_dir, wave, "rule_business_name", "service")
    return val.rule_business_name(p.src.table("remote_names"), p.state("service"), wave)


def rule_residential_name(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Residential customers of the wave with an incomplete names row."""
    p = _staged(spark, source_dir, wave, "rule_residential_name", "service")
    return val.rule_residential_name(p.src.table("remote_names"), p.state("service"), wave)


def rule_point_placeholder(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Service points of the wave holding only the bare prefix."""
    p = _staged(spark, source_dir, wave, "rule_point_placeholder", "service_point")
    return val.rule_point_placeholder(p.state("service_point"), wave)


def rule_point_required(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Service points of the wave with a missing id or access number."""
    p = _staged(spark, source_dir, wave, "rule_point_required", "service_point")
    return val.rule_point_required(p.state("service_point"), wave)


def error_report(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Validate a wave selected and staged from empty state; returns the published error report."""
    p = _staged(spark, source_dir, wave, "error_report", "service", "service_attr", "service_point")
    p.report_errors(wave)
    return p.state("errors")


def _snapshot(p: WavePipeline, wave: int) -> DataFrame:
    """Replace the check table by the wave's whitelist rows, and return it."""
    p.publish(wave, lambda w: w.replace("whitelist_check", val.snapshot_whitelist(p.state("whitelist"), wave)))
    return p.state("whitelist_check")


def snapshot_whitelist(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The check table with wave W's rows, after selecting waves W and W+1."""
    return _snapshot(_selected(spark, source_dir, "snapshot_whitelist", wave, wave + 1), wave)


def subscriber_customer_map(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The published subscriber-to-customer map over the whitelist of a wave selected from empty state."""
    return _selected(spark, source_dir, "subscriber_customer_map", wave).map_customers(wave)


def attach_customer(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The wave's check rows with customers from the map."""
    p = _selected(spark, source_dir, "attach_customer", wave)
    return val.attach_customer(_snapshot(p, wave), p.map_customers(wave))


def _validated(spark: SparkSession, source_dir: str, wave: int, name: str) -> WavePipeline:
    p = pipeline(spark, source_dir, name)
    p.run_wave(wave, until="validate")
    return p


def staged_row_counts(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Per subscriber, the wave's staged service, characteristic, point and names rows."""
    p = _staged(spark, source_dir, wave, "staged_row_counts")
    names = p.src.table("remote_names")
    surrogate = val.subscriber_customer_map(p.src, p.state("whitelist"))
    return val.staged_row_counts(
        p.state("service"), p.state("service_attr"), p.state("service_point"), names, surrogate, wave
    )


def flag_count_mismatch(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The wave's check rows, 'X' where staged row counts are wrong."""
    p = _validated(spark, source_dir, wave, "flag_count_mismatch")
    return p.state("whitelist_check")


def validate_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Select, stage and validate a wave from empty state; returns the published check table."""
    p = _validated(spark, source_dir, wave, "validate_wave")
    return p.state("whitelist_check")


def customer_subscriber_fanout(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Customers mapped to more than one subscriber."""
    m = _selected(spark, source_dir, "customer_subscriber_fanout", wave).map_customers(wave)
    return (
        m.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("subscriber_id").alias("subscribers"))
        .where(F.col("subscribers") > 1)
    )


# Acknowledgement -------------------------------------------------------------------


def accepted_acknowledgements(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Distinct (entity, instance) the target accepted in the wave."""
    return ack.accepted_acknowledgements(sources(spark, source_dir), wave)


def _backfilled(spark: SparkSession, source_dir: str, wave: int) -> tuple[Sources, DataFrame]:
    p = _selected(spark, source_dir, "backfill_customer", wave)
    return p.src, ack.backfill_customer(p.state("progress"), p.map_customers(wave))


def backfill_customer(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """The seeded ledger with customer ids filled from the map."""
    return _backfilled(spark, source_dir, wave)[1]


def _ack_entity(spark, source_dir, wave, entity, flag, key) -> DataFrame:
    src, ledger = _backfilled(spark, source_dir, wave)
    return ack.ack_one_entity(ledger, ack.accepted_acknowledgements(src, wave), entity, flag, key)


def ack_service(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Ledger with the service flag set from the wave's acceptances."""
    return _ack_entity(spark, source_dir, wave, R.service_entity, "service_flg", "subscriber_id")


def ack_service_attr(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Ledger with the characteristic flag set from the wave's acceptances."""
    return _ack_entity(spark, source_dir, wave, R.attr_entity, "service_attr_flg", "subscriber_id")


def ack_service_point(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Ledger with the service point flag set from the wave's acceptances."""
    return _ack_entity(spark, source_dir, wave, R.point_entity, "service_point_flg", "subscriber_id")


def ack_customer(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Ledger with the customer flag set, by customer id, from the wave's acceptances."""
    return _ack_entity(spark, source_dir, wave, R.customer_entity, "customer_flg", "customer_id")


def acknowledge_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Select a wave from empty state, map customers and acknowledge; returns the published ledger."""
    src = sources(spark, source_dir)
    p = WavePipeline(src, StateStore.new_under_checkpoint_dir(spark, "acknowledge_wave"))
    p.select(wave)
    w = p.store.begin(wave, "acknowledge")
    surrogate = w.replace("surrogate", val.subscriber_customer_map(src, p.state("whitelist")))
    w.replace("progress", ack.acknowledge(p.state("progress"), surrogate, ack.accepted_acknowledgements(src, wave)))
    w.commit()
    return p.state("progress")


# Whole waves -------------------------------------------------------------------------


def run_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Run one whole wave from empty state; returns the final ledger."""
    return pipeline(spark, source_dir, "run_wave").run_wave(wave)


def run_wave_series(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """Run waves 1..n in order on carried state; returns the final whitelist."""
    return pipeline(spark, source_dir, "run_wave_series").run_waves(range(1, waves + 1))


def wave_state(spark: SparkSession, source_dir: str, waves: int = 5, name: str = "wave_state") -> WavePipeline:
    """A pipeline that has run waves 1..n from empty state."""
    p = pipeline(spark, source_dir, name)
    p.run_waves(range(1, waves + 1))
    return p


def wave_summary(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """After waves 1..n, per wave the whitelist, staging and acceptance totals."""
    from migrawave.plans import reports

    p = wave_state(spark, source_dir, waves, "wave_summary")
    wave_numbers = spark.range(1, waves + 1).select(F.col("id").cast("int").alias("mig_load_num"))
    return reports.wave_summary(
        wave_numbers,
        p.state("whitelist"),
        p.state("service"),
        p.state("service_attr"),
        p.state("service_point"),
        p.state("customer_stage"),
        p.src.table("target_ack"),
    )


def subscriber_migration_status(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """After waves 1..n, one status row per ledger subscriber."""
    from migrawave.plans import reports

    p = wave_state(spark, source_dir, waves, "subscriber_migration_status")
    return reports.subscriber_migration_status(p.state("progress"), p.state("whitelist"))


def wave_error_trend(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """After waves 1..n, per wave and rule the errors that wave's validation reported, with the
    previous wave's count, to see whether data fixes between waves work."""
    from pyspark.sql.types import IntegerType, StructField, StructType

    from migrawave.plans import reports

    p = wave_state(spark, source_dir, waves, "wave_error_trend")
    # The publication list is the store's commit log, a few rows per stage, already on the driver.
    pubs = [(e.wave, e.seq) for e in p.store.log() if e.table == "errors"]
    schema = StructType([StructField("published_wave", IntegerType()), StructField("published_seq", IntegerType())])
    return reports.wave_error_trend(p.store.read_versions("errors"), spark.createDataFrame(pubs, schema))


def customer_wave_split(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """After waves 1..n, customers whose subscribers are whitelisted 'Y' in different sets of waves."""
    from migrawave.plans import reports

    p = wave_state(spark, source_dir, waves, "customer_wave_split")
    return reports.customer_wave_split(p.state("surrogate"), p.state("whitelist"))


# Around the waves ------------------------------------------------------------------------


def retry_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Run a whole wave, then run it again for those of whom the target accepted nothing; returns the service table."""
    p = pipeline(spark, source_dir, "retry_wave")
    p.run_wave(wave)
    p.select(wave)
    p.run_wave(wave)
    return p.state("service")


def deliver_wave(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Validate a wave, then publish what the target loads and what is held back; returns a report per subscriber."""
    return _validated(spark, source_dir, wave, "deliver_wave").deliver(wave)


def purge_superseded_state(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """Run waves 1..n, remove stored state that later stages replaced, and count the rows of every live table."""
    p = wave_state(spark, source_dir, waves, "purge_superseded_state")
    p.store.remove_superseded()
    tables = [t for t in STATE_SCHEMAS if not t.startswith(("load_", "quarantine_"))]
    counts = [p.state(t).agg(F.lit(t).alias("table_name"), F.count("*").alias("row_count")) for t in tables]
    return reduce(DataFrame.unionByName, counts)


def plan_waves(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """Spread the eligible subscribers evenly over waves, keeping related customers together."""
    p = _selected(spark, source_dir, "plan_waves", 1)
    eligible = p.state("whitelist").where((F.col("mig_status_flg") == R.yes) & F.col("subscriber_id").isNotNull())
    base = stg.staging_base(p.subscriber_products(), p.state("whitelist"), p.src)
    return followup.plan_waves(eligible.select("subscriber_id").distinct(), base, party_groups(spark, source_dir), waves)


def customer_master_audit(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Customers staged for a wave that the target lacks or holds with another code or account type."""
    p = _staged(spark, source_dir, wave, "customer_master_audit", "customer_stage")
    return followup.customer_master_audit(p.state("customer_stage"), p.src.table("remote_names"))


def repair_partial_subscribers(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """After waves 1..n, stage the missing parts of subscribers accepted only in part, as the next wave."""
    from migrawave.plans import reports

    p = wave_state(spark, source_dir, waves, "repair_partial_subscribers")
    w = p.store.begin(waves + 1, "repair")
    missing = w.scratch("missing", followup.missing_parts(reports.subscriber_migration_status(p.state("progress"), p.state("whitelist"))))
    chosen = missing.select("subscriber_id", F.lit(R.yes).alias("mig_status_flg"))
    staged = p.staged_rows(w, waves + 1, chosen)
    tables = {R.service_entity: "service", R.attr_entity: "service_attr", R.point_entity: "service_point", R.customer_entity: "customer_stage"}
    kept = followup.rows_of_missing_parts({entity: staged[table]() for entity, table in tables.items()}, missing)
    written = {entity: w.append(tables[entity], rows) for entity, rows in kept.items()}
    w.commit()
    return followup.repaired_parts(written, missing)


def apply_late_acceptances(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """Acceptances that arrived after their wave was acknowledged: corrects the ledger, and returns what changed.

    Each wave is acknowledged with what had arrived when the next wave's acknowledgements began.
    """
    p = pipeline(spark, source_dir, "apply_late_acceptances")
    acks = p.src.table("target_ack")
    accepted = acks.where(F.col("mig_status_flg") == R.accepted_status)
    for wave in range(1, waves + 1):
        p.select(wave)
        p.map_customers(wave)
        following = acks.where(F.col("mig_load_num") == wave + 1).agg(F.min("received").alias("next_begins"))
        in_time = (
            accepted.where(F.col("mig_load_num") == wave)
            .join(F.broadcast(following), F.col("next_begins").isNull() | (F.col("received") <= F.col("next_begins")))
            .select("entity", "instance_id")
        )
        w = p.store.begin(wave, "acknowledge")
        w.replace("progress", ack.acknowledge(p.state("progress"), p.customers_of_ledger(), in_time))
        w.commit()
    was = {flag: f"was_{flag}" for flag in followup.entity_flags().values()}
    accepted = accepted.where(F.col("mig_load_num").between(1, waves))
    before = p.state("progress").withColumns({old: F.col(flag) for flag, old in was.items()})
    w = p.store.begin(waves, "late")
    ledger = w.scratch("ledger", ack.acknowledge(before, p.customers_of_ledger(), accepted))
    w.replace("progress", ledger.drop(*was.values()))
    w.commit()
    return followup.turned_flags(ledger, accepted, was)


# What the target's answers tell ------------------------------------------------------------


def ack_delivery_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acknowledgements that arrive together, with the silence before each burst."""
    return arrivals.delivery_bursts(sources(spark, source_dir).table("target_ack"))


def arrival_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours at which the rate of acknowledgements or rejections shifted."""
    return arrivals.arrival_change_points(sources(spark, source_dir).table("target_ack"))


def answer_time_curve(spark: SparkSession, source_dir: str, waves: int = 5) -> DataFrame:
    """After waves 1..n, the estimated share of staged rows still unanswered by hour."""
    p = wave_state(spark, source_dir, waves, "answer_time_curve")
    tables = {R.service_entity: "service", R.attr_entity: "service_attr", R.point_entity: "service_point", R.customer_entity: "customer_stage"}
    key = lambda table: F.col("customer_id" if table == "customer_stage" else "service_instance_id").alias("instance_id")
    staged = [p.state(table).select(F.lit(entity).alias("entity"), key(table), "mig_load_num") for entity, table in tables.items()]
    return arrivals.answer_time_curve(arrivals.answer_times(reduce(DataFrame.unionByName, staged), p.src.table("target_ack")))


def rejection_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations of product, line and account attributes that go together with rejection."""
    src = sources(spark, source_dir)
    return patterns.rejection_patterns(patterns.service_outcomes(src.table("target_ack")), patterns.subscriber_values(src, elig.dsl_profiles(src)))


def similar_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who are probably one person under two ids."""
    return customers.similar_customers(sources(spark, source_dir).table("remote_names"))


# Reports -------------------------------------------------------------------------------


def open_order_blockers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per blocked subscriber, the open items and headers behind the block."""
    from migrawave.plans import reports

    return reports.open_order_blockers(sources(spark, source_dir))


def order_actions_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items per product and action."""
    from migrawave.plans import reports

    return reports.order_actions_per_product(sources(spark, source_dir))


def duplicate_subscriber_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber ids carried by more than one subscriber-product row."""
    from migrawave.plans import reports

    return reports.duplicate_subscriber_ids(elig.subscriber_products(sources(spark, source_dir)))


def subscriber_attribute_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row of selected attributes per product."""
    from migrawave.plans import reports

    return reports.subscriber_attribute_wide(sources(spark, source_dir))


def source_guard_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source conflicts that would make staging or validation fail."""
    from migrawave.plans import reports

    return reports.source_guard_check(sources(spark, source_dir))


def dsl_technology_mix(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Staged DSL lines of the wave per technology and tariff."""
    from migrawave.plans import reports

    p = _selected(spark, source_dir, "dsl_technology_mix", wave)
    base = stg.staging_base(p.subscriber_products(), p.state("whitelist"), p.src)
    return reports.dsl_technology_mix(base, p.dsl_profiles())


def error_summary_by_rule(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Subscribers and rows per reported table and failed-column list of the wave's error report."""
    from migrawave.plans import reports

    return reports.error_summary_by_rule(error_report(spark, source_dir, wave))


def ack_reconciliation(spark: SparkSession, source_dir: str, wave: int = 1) -> DataFrame:
    """Staged instances of the wave whose acknowledgements differ in count or were not accepted."""
    from migrawave.plans import reports

    p = _staged(spark, source_dir, wave, "ack_reconciliation")
    return reports.ack_reconciliation(
        p.state("service"),
        p.state("service_attr"),
        p.state("service_point"),
        p.state("customer_stage"),
        p.src.table("target_ack"),
        wave,
    )


def ack_arrival_by_wave(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acknowledgement arrivals per wave and entity."""
    from migrawave.plans import reports

    return reports.ack_arrival_by_wave(sources(spark, source_dir).table("target_ack"))


def late_acknowledgements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acknowledgements that arrived after the next wave's had begun."""
    from migrawave.plans import reports

    return reports.late_acknowledgements(sources(spark, source_dir).table("target_ack"))


def rejected_then_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instances rejected in one wave and accepted in a later one."""
    from migrawave.plans import reports

    return reports.rejected_then_accepted(sources(spark, source_dir).table("target_ack"))


def names_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing name fields per wave and account type."""
    from migrawave.plans import reports

    return reports.names_completeness(sources(spark, source_dir).table("remote_names"))


def repeated_names_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with more than one names row in a wave."""
    from migrawave.plans import reports

    return reports.repeated_names_rows(sources(spark, source_dir).table("remote_names"))


def approx_distinct_subscribers_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct subscribers per product status."""
    from migrawave.plans import reports

    return reports.approx_distinct_subscribers_by_status(sources(spark, source_dir))


def approx_profile_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile values making up at least two percent of profile rows."""
    from migrawave.plans import reports

    return reports.approx_profile_heavy_hitters(sources(spark, source_dir))


def approx_ack_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per entity, in hours."""
    from migrawave.plans import reports

    return reports.approx_ack_latency_quantiles(sources(spark, source_dir).table("target_ack"))


# Graphs ----------------------------------------------------------------------------------


def product_tree_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ancestor/descendant pairs of the product tree with their shortest depth."""
    from migrawave.operators.graph import transitive_closure

    products = sources(spark, source_dir).scan("product", columns=["ident", "parent_ident"])
    edges = products.where(F.col("ident").isNotNull() & F.col("parent_ident").isNotNull()).select(
        F.col("parent_ident").alias("src"), F.col("ident").alias("dst")
    )
    closure = transitive_closure(edges)
    return closure.select("ancestor", "descendant", F.col("depth").cast("int").alias("depth"))


def party_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parties grouped by shared products (any role), named by their smallest party id."""
    from migrawave.operators.graph import connected_components

    roles = sources(spark, source_dir).scan("party_role", columns=["prod_ident", "ref_party_ident"])
    links = roles.select(F.col("ref_party_ident").alias("node"), F.col("prod_ident").alias("group"))
    comps = connected_components(links)
    sizes = comps.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, comps["component"] == sizes["__c"], "inner").select(
        F.col("node").alias("party_id"), F.col("component").alias("group_id"), "group_size"
    )
