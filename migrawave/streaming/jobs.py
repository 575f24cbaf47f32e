"""Structured Streaming jobs over the target-system and order-capture feeds.

Each job reads its feed with the file stream source, keeps its state in the
streaming checkpoint (so a restart resumes from the last committed offsets
without counting a batch twice), and writes to a sink folder from which the
final result is read back as a batch DataFrame.

Sinks are replay-safe:
- keyed aggregates run in update mode and each micro-batch writes its updated
  rows under `batch_id=<n>/attempt=<id>`; the result takes, per key, the row
  of the highest batch. A replayed batch writes identical rows, so it never
  double counts.
- append-only results use the Parquet file sink, whose metadata log makes the
  output exactly-once.

`max_files_per_trigger` bounds the files that one micro-batch reads, so that a large backlog
is worked off in parts; without it, the first run takes the whole backlog at once.

All paths are under a state folder that defaults to a fresh folder in the
session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from migrawave.config import DEFAULT_RULES, WaveRules
from migrawave.operators.mutations import merge_insert_rows
from migrawave.sources.schemas import SOURCE_SCHEMAS
from migrawave.sources.store import checkpoint_root
from migrawave.sources.tables import normalize_empty, table_path


BATCH_COLUMNS = [StructField("batch_id", LongType()), StructField("attempt", LongType())]


def stream_location(location: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if location.endswith(".parquet"):
        return location[:-1] + "[" + location[-1] + "]"
    return location


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source table (declared schema, '' read as NULL)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_empty(reader.parquet(stream_location(table_path(source_dir, name))))


def _state_dir(spark: SparkSession, state_dir: str | None, name: str) -> str:
    if state_dir:
        return state_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_keyed_aggregate(agg: DataFrame, keys: list[str], state_dir: str) -> DataFrame:
    """Run a streaming aggregation to the end of the available input; return its final result.

    Update mode: every micro-batch writes the rows whose aggregate changed. The
    final result keeps, per key (NULLs as values), the row of the latest batch.
    """
    out = f"{state_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:8]}")

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return latest_per_key(agg.sparkSession, out, [f.name for f in agg.schema.fields], keys)


def latest_per_key(spark: SparkSession, out: str, columns: list[str], keys: list[str]) -> DataFrame:
    """Per key, the values written by the highest batch (replayed batches wrote identical rows)."""
    updates = spark.read.parquet(out)
    values = [c for c in columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


def ack_stream_status(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, rules: WaveRules = DEFAULT_RULES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per (entity, instance, wave): accepted by the target, deliveries, and first arrival.

    Acceptance is a logical OR over deliveries, so a later rejection never
    turns an accepted instance back.
    """
    state_dir = _state_dir(spark, state_dir, "ack_stream_status")
    acks = read_stream(spark, source_dir, "target_ack", max_files_per_trigger)
    agg = acks.groupBy("entity", "instance_id", "mig_load_num").agg(
        F.coalesce(F.bool_or(F.col("mig_status_flg") == F.lit(rules.accepted_status)), F.lit(False)).alias("accepted"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received").alias("first_received"),
    )
    return run_keyed_aggregate(agg, ["entity", "instance_id", "mig_load_num"], state_dir)


def ack_arrival_windows(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, rules: WaveRules = DEFAULT_RULES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly arrival counts per entity, late rows included (no watermark drops them)."""
    state_dir = _state_dir(spark, state_dir, "ack_arrival_windows")
    acks = read_stream(spark, source_dir, "target_ack", max_files_per_trigger).where(F.col("received").isNotNull())
    agg = acks.groupBy(F.window("received", "1 hour").start.alias("window_start"), "entity").agg(
        F.count(F.lit(1)).alias("ack_rows"),
        F.count_if(F.col("mig_status_flg") == F.lit(rules.accepted_status)).alias("accepted_rows"),
    )
    return run_keyed_aggregate(agg, ["window_start", "entity"], state_dir)


def open_item_stream_watch(
    spark: SparkSession, source_dir: str, state_dir: str | None = None, rules: WaveRules = DEFAULT_RULES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The set of subscribers blocked by an open order item, kept up to date from the item feed.

    Items stream in; headers and subscriber attributes are joined as static
    tables. Each subscriber is emitted once (streaming deduplication) into an
    append-only Parquet sink.
    """
    from migrawave.sources.tables import Sources

    state_dir = _state_dir(spark, state_dir, "open_item_stream_watch")
    src = Sources(spark, source_dir)
    status = F.col("inter_status")
    items = read_stream(spark, source_dir, "open_order_item", max_files_per_trigger).where(
        status.isNotNull() & ~status.isin(*rules.closed_statuses)
    )
    headers = src.scan("open_order", columns=["ident"]).distinct()
    subs = (
        src.attribute(rules.subscriber_attr, table="open_product_attr")
        .where(F.col("val").isNotNull())
        .select(F.col("prod_ident").alias("__attr_prod"), F.col("val").alias("subscriber_id"))
        .distinct()
    )
    open_items = items.join(headers, items["busn_inter_ident"] == headers["ident"], "left_semi")
    blocked = open_items.join(subs, open_items["prod_ident"] == subs["__attr_prod"], "inner").select("subscriber_id")
    query = (
        blocked.dropDuplicates(["subscriber_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state_dir}/blocked")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return spark.read.schema(blocked.schema).parquet(f"{state_dir}/blocked")


def names_stream_sync(spark: SparkSession, source_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the target's customer-names feed insert-only into a local names table.

    A row is inserted when the local table holds no row of its customer and
    wave yet; rows of a key that arrive together are all inserted, later ones
    are not. Each micro-batch is merged with what the batches before it inserted.
    NULL customers never match, so their rows are always inserted.
    """
    out = _state_dir(spark, state_dir, "names_stream_sync")
    schema = SOURCE_SCHEMAS["remote_names"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            before = inserted_rows(batch.sparkSession, f"{out}/inserted", schema).where(F.col("batch_id") < batch_id)
            batch = merge_insert_rows(before, batch, [(key, F.col(key)) for key in ("customer_id", "mig_load_num")])
        batch.write.mode("errorifexists").parquet(f"{out}/inserted/batch_id={batch_id}/attempt={time.time_ns()}")

    query = (
        read_stream(spark, source_dir, "remote_names", max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return inserted_rows(spark, f"{out}/inserted", schema).select(*schema.fieldNames())


def inserted_rows(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The rows of every batch with its `batch_id`; of a replayed batch, those of its last attempt."""
    rows = spark.read.schema(StructType([*schema.fields, *BATCH_COLUMNS])).parquet(out)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(last), ["batch_id", "attempt"], "left_semi")


__all__ = [
    "ack_arrival_windows",
    "ack_stream_status",
    "names_stream_sync",
    "open_item_stream_watch",
    "read_stream",
    "stream_location",
]
