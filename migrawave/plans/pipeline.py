"""The wave pipeline: select, stage, validate and acknowledge, on published state.

Each stage reads the published state, computes its tables with the plans of
this package, writes them to unpublished folders and publishes them together
(see `migrawave.sources.store`). Stages are not idempotent (selecting a wave
twice appends a second copy), so `run_wave` resumes after the last published
stage instead of repeating one.

What a stage derives from the source extracts alone (subscriber products,
blocked subscribers, DSL profile paths, 'add' item counts) does not depend on
the wave, and the extracts do not change during a run. Those tables are
written once per pipeline and read back by every wave, so a series of waves
joins the large sources once instead of once per wave, and each stage's plan
starts from a materialized table rather than re-planning the source joins.
The same goes for what a wave appends or stages of every subscriber: a wave
only picks the rows of its own subscribers. After its first wave, a pipeline adds no
new subscribers to whitelist and ledger, so it keeps the customer map it has made.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.operators.relational import hashed, single_value_per_key
from migrawave.plans import acknowledgement as ack
from migrawave.plans import delivery
from migrawave.plans import eligibility as elig
from migrawave.plans import staging as stg
from migrawave.plans import validation as val
from migrawave.sources.schemas import STAGED_TABLES
from migrawave.sources.store import StateStore, StageWriter
from migrawave.sources.tables import Sources

STAGES = ("select", "stage", "validate", "acknowledge")


def concurrently(*tasks: Callable[[], object]) -> list[object]:
    """Run independent Spark writes from parallel threads and return their results in order.

    Each write is its own Spark job; submitted together, the scheduler runs their
    stages side by side, so small writes fill the cores instead of queueing one
    after another. The first failure is raised after all have finished, and the
    stage is then not published.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


class WavePipeline:
    """Runs the stages of numbered waves against one state store."""

    def __init__(self, src: Sources, store: StateStore, rules: WaveRules = DEFAULT_RULES) -> None:
        self.src = src
        self.store = store
        self.rules = rules
        self._derived: dict[str, DataFrame] = {}
        self._derived_root = f"{store.root}/derived/{uuid.uuid4().hex[:12]}"
        self._derived_locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()
        # Where the whitelist and the customer map are that this pipeline published last.
        self._selected_at: list[str] = []
        self._mapped_at: list[str] = []

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table computed from the sources alone: written once per pipeline, then read back.

        It lives under the store root (shared storage) but outside the commit
        log, so it is never published; a new pipeline derives its own.
        """
        with self._locks_guard:
            lock = self._derived_locks.setdefault(name, threading.Lock())
        # One lock per table: concurrent stages wait for a table another thread is deriving,
        # while different tables are derived side by side.
        with lock:
            if name not in self._derived:
                df = build()
                path = f"{self._derived_root}/{name}"
                df.write.mode("errorifexists").parquet(path)
                self._derived[name] = self.src.spark.read.schema(df.schema).parquet(path)
            return self._derived[name]

    def subscriber_products(self) -> DataFrame:
        return self.derived("subscriber_products", lambda: elig.subscriber_products(self.src, self.rules))

    def dsl_profiles(self) -> DataFrame:
        return self.derived("dsl_profiles", lambda: elig.dsl_profiles(self.src, self.rules))

    def open_item_subscribers(self) -> DataFrame:
        return self.derived("open_item_subscribers", lambda: elig.open_item_subscribers(self.src, self.rules))

    def open_order_subscribers(self) -> DataFrame:
        return self.derived("open_order_subscribers", lambda: elig.open_order_subscribers(self.src, self.rules))

    def multi_profile_subscribers(self) -> DataFrame:
        return self.derived("multi_profile_subscribers", lambda: elig.multi_profile_subscribers(self.dsl_profiles()))

    def add_items(self) -> DataFrame:
        return self.derived("add_items_per_product", lambda: stg.add_items_per_product(self.src, self.rules))

    def candidates(self) -> DataFrame:
        """The whitelist rows that each wave appends, but for its number and those who migrated before."""
        parts = concurrently(self.subscriber_products, self.open_item_subscribers, self.multi_profile_subscribers, self.open_order_subscribers)
        return self.derived("candidates", lambda: elig.candidates(*parts, self.rules))

    def staging_source(self) -> DataFrame:
        """All subscriber products with their party roles, 'add' items and addresses."""
        rules, src = self.rules, self.src
        build = lambda: stg.with_points(stg.with_roles(self.subscriber_products(), src), self.add_items(), stg.installation_points(src, rules))
        return self.derived("staging_source", build)

    def accounts(self) -> DataFrame:
        return self.derived("accounts", lambda: stg.distinct_accounts(self.src, self.rules))

    def subscription_customers(self) -> DataFrame:
        return self.derived("subscription_customers", lambda: val.subscription_customers(self.src, self.rules))

    def customer_lookup(self) -> DataFrame:
        """The customers of `subscription_customers`, reduced to one row per subscriber for lookups."""
        build = lambda: single_value_per_key(self.subscription_customers(), "subscriber_id", "customer_id")
        return hashed(self.derived("customer_lookup", build))

    def state(self, table: str) -> DataFrame:
        return self.store.read(table)

    def has_selected(self) -> bool:
        """Whether this pipeline published the whitelist last, so that its candidates are all on it and in the ledger."""
        return bool(self._selected_at) and self._selected_at == self.store.locations("whitelist")

    def has_mapped(self) -> bool:
        """Whether the published customer map is this pipeline's, and no subscriber has joined the whitelist since."""
        return self.has_selected() and bool(self._mapped_at) and self._mapped_at == self.store.locations("surrogate")

    def customers_of_ledger(self) -> DataFrame:
        """What the ledger looks its customers up in: the published map, in its reduced form if this pipeline has made it."""
        return self.customer_lookup() if self.has_mapped() else self.state("surrogate")

    # Stages ------------------------------------------------------------------

    def select(self, wave: int) -> None:
        """Reset and append the wave's whitelist rows, apply the exclusions, seed the ledger."""
        w = self.store.begin(wave, "select")
        if not self.has_selected():
            self._mapped_at = []
        self._select(w, wave)
        w.commit()
        self._selected_at = self.store.locations("whitelist")

    def _select(self, w: StageWriter, wave: int) -> None:
        rules = self.rules
        whitelist, progress = self.state("whitelist"), self.state("progress")
        appended = self.candidates().withColumn("mig_load_num", F.lit(wave).cast("int"))
        wl = elig.wave_reset(whitelist, wave, rules).unionByName(appended)
        # The seed below adds only 'N' flags, so the ledger from before it decides who migrated.
        excluded = self.multi_profile_subscribers().select("subscriber_id").unionByName(elig.migrated_subscribers(progress, rules))
        written = w.replace("whitelist", elig.exclude_subscribers(wl, excluded, rules))
        if self.has_selected():
            # All others are in the ledger; a NULL subscriber never counts as being there.
            w.append("progress", elig.new_ledger_rows(written.where(F.col("subscriber_id").isNull()), rules))
        else:
            w.append("progress", elig.seed_progress_rows(progress, written, rules))

    def stage(self, wave: int) -> None:
        """Append the wave's service, characteristic, service point and customer rows."""
        w = self.store.begin(wave, "stage")
        self._stage(w, wave)
        w.commit()

    def publish(self, wave: int, write: Callable[[StageWriter], object]) -> None:
        """Publish single tables that a stage would write, without counting as that stage."""
        w = self.store.begin(wave, "tables")
        write(w)
        w.commit()

    def stage_tables(self, wave: int, *tables: str) -> None:
        """Append the wave's rows to some of the staging tables only."""
        self.publish(wave, lambda w: self._stage(w, wave, tables))

    def report_errors(self, wave: int) -> None:
        """Sync names and rebuild the error report only."""
        self.publish(wave, lambda w: self._write_errors(w, wave, self._sync_names(w, wave)))

    def map_customers(self, wave: int) -> DataFrame:
        """Bring the map from whitelisted subscribers to customers up to date, and return it."""
        if not self.has_mapped():
            self.publish(wave, self._map_customers)
            self._mapped_at = self.store.locations("surrogate")
        return self.state("surrogate")

    def _map_customers(self, w: StageWriter) -> DataFrame:
        return w.replace("surrogate", val.of_whitelisted(self.subscription_customers(), self.state("whitelist")))

    def staged_rows(self, w: StageWriter, wave: int, whitelist: DataFrame) -> dict[str, Callable[[], DataFrame]]:
        """How to build each staging table's rows of the wave for the subscribers whitelisted 'Y'."""
        rules, src = self.rules, self.src
        base = w.scratch("base", stg.whitelisted(self.staging_source(), whitelist, rules))
        return {
            "service": lambda: stg.stage_service(base, src, wave, rules),
            "service_attr": lambda: stg.sorted_attributes(stg.stage_service_attr(base, self.dsl_profiles(), wave, rules)),
            "service_point": lambda: stg.service_points(base, wave, rules),
            "customer_stage": lambda: stg.customers(base.where(F.col("add_rows").isNotNull()), self.accounts(), wave),
        }

    def _stage(self, w: StageWriter, wave: int, tables: Iterable[str] = STAGED_TABLES) -> None:
        rows = self.staged_rows(w, wave, self.state("whitelist"))
        concurrently(*(lambda table=table: w.append(table, rows[table]()) for table in tables))

    def validate(self, wave: int) -> None:
        """Sync names, rebuild the error report, the customer map and the check table."""
        w = self.store.begin(wave, "validate")
        self._validate(w, wave)
        w.commit()
        self._mapped_at = self.store.locations("surrogate")

    def _sync_names(self, w: StageWriter, wave: int) -> DataFrame:
        names = self.state("customer_names")
        return names.unionByName(w.append("customer_names", val.new_customer_names(names, self.src.table("remote_names"), wave)))

    def _write_errors(self, w: StageWriter, wave: int, names: DataFrame) -> None:
        staged = (self.state(table) for table in ("service", "service_attr", "service_point"))
        w.replace("errors", val.error_report(*staged, names, wave, self.rules))

    def _validate(self, w: StageWriter, wave: int) -> None:
        rules = self.rules
        names = self._sync_names(w, wave)
        service, attrs, points = self.state("service"), self.state("service_attr"), self.state("service_point")
        whitelist = self.state("whitelist")

        def check_table() -> None:
            surrogate = self.state("surrogate") if self.has_mapped() else self._map_customers(w)
            check = val.attach_customer(val.snapshot_whitelist(whitelist, wave), self.customer_lookup())
            counts = val.staged_row_counts(service, attrs, points, names, surrogate, wave)
            w.replace("whitelist_check", val.flag_count_mismatch(check, counts, rules))

        concurrently(lambda: self._write_errors(w, wave, names), check_table)

    def acknowledge(self, wave: int) -> None:
        """Backfill customer ids and set the ledger flags the target accepted in this wave."""
        w = self.store.begin(wave, "acknowledge")
        self._acknowledge(w, wave)
        w.commit()

    def _acknowledge(self, w: StageWriter, wave: int) -> None:
        accepted = ack.acceptances(self.src, wave, self.rules)
        progress = ack.acknowledge(self.state("progress"), self.customers_of_ledger(), accepted, self.rules)
        w.replace("progress", progress)

    def deliver(self, wave: int) -> DataFrame:
        """Split a validated wave into what the target loads and what is held back; returns a report per subscriber.

        Both sets are published together. Delivering the wave again replaces them. Whitelist and staging tables stay as they are.
        """
        w = self.store.begin(wave, "deliver")
        of_wave = lambda table: self.state(table).where(F.col("mig_load_num") == wave)
        failed = w.scratch("failed", delivery.failed_subscribers(self.state("errors"), wave))
        base = w.scratch("base", stg.staging_base(self.subscriber_products(), self.state("whitelist"), self.src, self.rules))
        remaining = base.join(failed, "subscriber_id", "left_anti")
        held_back = base.join(failed, "subscriber_id").join(self.add_items(), F.col("ident") == F.col("prod_ident"), "left_semi")
        kept = stg.stage_customer(remaining, self.add_items(), self.src, wave, self.rules)
        parts = {table: delivery.split_by_subscriber(of_wave(table), failed) for table in delivery.SUBSCRIBER_TABLES}
        parts["customer_stage"] = delivery.split_customers(of_wave("customer_stage"), kept, held_back)
        again = (wave, "deliver") in self.store.completed()

        def write(table: str, rows: DataFrame) -> None:
            if again:
                w.replace(table, self.state(table).where(F.col("mig_load_num") != wave).unionByName(rows))
            else:
                w.append(table, rows)

        sets = [(f"{kind}_{table}", rows) for table, both in parts.items() for kind, rows in zip(("load", "quarantine"), both)]
        concurrently(*(lambda table=table, rows=rows: write(table, rows) for table, rows in sets))
        w.commit()
        return delivery.delivery_report({table: of_wave(table) for table in delivery.SUBSCRIBER_TABLES}, failed)

    # Runs --------------------------------------------------------------------

    def pending(self, wave: int) -> list[str]:
        """Stages of the wave still to run: those after the stage it published last.

        Selecting a wave again therefore starts a new pass through the other stages.
        """
        done = [s for w, s in self.store.completed() if w == wave and s in STAGES]
        return list(STAGES[STAGES.index(done[-1]) + 1 :]) if done else list(STAGES)

    def run_wave(self, wave: int, until: str | None = None) -> DataFrame:
        """Run (or resume) a wave up to and including `until` (default: all four stages).

        Returns the published ledger.
        """
        stop = STAGES.index(until) if until else len(STAGES) - 1
        for stage in self.pending(wave):
            if STAGES.index(stage) > stop:
                break
            getattr(self, stage)(wave)
        return self.state("progress")

    def run_waves(self, waves: Iterable[int]) -> DataFrame:
        """Run waves in order, each on the state the previous one published.

        Returns the published whitelist.
        """
        for wave in waves:
            self.run_wave(wave)
        return self.state("whitelist")
