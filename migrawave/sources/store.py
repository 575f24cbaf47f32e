"""Migration state on shared storage, published stage by stage.

Parquet files cannot be updated in place, and overwriting a table that the
same plan reads destroys it. So every stage writes the tables it changes to
new folders and then publishes them all at once by writing one commit-log
entry. Until that entry exists the new folders are invisible; a stage that
stops half-way leaves no visible rows and can simply be run again.

Layout under the store root:

    data/<seq>-w<wave>-<stage>-<attempt>/<table>/     Parquet (staging tables partitioned by wave)
    log/<seq>-w<wave>-<stage>-<attempt>/              one JSON file: the published tables

A table is its latest `replace` folder plus every `append` folder published
after it. Appends are only written once, so staging tables grow by one folder
per wave instead of being rewritten.

The root must be on storage every executor reaches (the folder the session
names in `spark.checkpoint.dir`, or any shared path given explicitly).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from migrawave.sources.schemas import STATE_SCHEMAS, WAVE_PARTITIONED, WITH_HISTORY

LOG_SCHEMA = StructType(
    [
        StructField("seq", IntegerType(), False),
        StructField("wave", IntegerType(), False),
        StructField("stage", StringType(), False),
        StructField("table", StringType(), False),
        StructField("mode", StringType(), False),
        StructField("path", StringType(), False),
    ]
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; fails when there is none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


@dataclass(frozen=True)
class LogEntry:
    seq: int
    wave: int
    stage: str
    table: str
    mode: str
    path: str


class StateStore:
    """Versioned migration tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[LogEntry] | None = None
        self._made: list[str] = []

    @classmethod
    def new_under_checkpoint_dir(cls, spark: SparkSession, name: str) -> StateStore:
        """A fresh, empty store in the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    # Reading -----------------------------------------------------------------

    def log(self, refresh: bool = False) -> list[LogEntry]:
        """Published entries in commit order (a few rows per stage, read on the driver)."""
        if self._log is None or refresh:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/log/*").collect()
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
                rows = []
            entries = [LogEntry(**r.asDict()) for r in rows]
            self._log = sorted(entries, key=lambda e: (e.seq, e.table))
        return self._log

    def completed(self) -> list[tuple[int, str]]:
        """(wave, stage) of every published stage, in order."""
        seen: list[tuple[int, str, int]] = []
        for e in self.log():
            key = (e.wave, e.stage, e.seq)
            if key not in seen:
                seen.append(key)
        return [(w, s) for w, s, _ in seen]

    def locations(self, table: str) -> list[str]:
        paths: list[str] = []
        for e in self.log():
            if e.table != table:
                continue
            if e.mode == "replace":
                paths = [e.path] if e.path else []
            elif e.mode == "append":
                paths.append(e.path)
        return paths

    def read(self, table: str) -> DataFrame:
        """The published table (empty with its schema when never written)."""
        schema = STATE_SCHEMAS[table]
        paths = self.locations(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Each published folder is its own partitioned root, so segments are read one by one and unioned.
        parts = [self.spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in paths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def read_versions(self, table: str) -> DataFrame:
        """Every published folder of the table, tagged with the wave that published it.

        A replaced table keeps its earlier folders on storage, so this is the
        table's history: one copy of the rows per publication (`published_wave`,
        `published_seq`), not only the current content.
        """
        schema = STATE_SCHEMAS[table]
        spark = self.spark
        removed = {e.path for e in self.log() if e.mode == "removed"}
        parts = [
            spark.read.schema(schema)
            .parquet(e.path)
            .select(*schema.fieldNames())
            .withColumns({"published_wave": F.lit(e.wave), "published_seq": F.lit(e.seq)})
            for e in self.log()
            if e.table == table and e.path and e.path not in removed
        ]
        if not parts:
            empty = spark.createDataFrame([], schema)
            return empty.withColumns(
                {"published_wave": F.lit(None).cast("int"), "published_seq": F.lit(None).cast("int")}
            )
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # Writing -----------------------------------------------------------------

    def begin(self, wave: int, stage: str) -> StageWriter:
        seq = max((e.seq for e in self.log(refresh=True)), default=0) + 1
        return StageWriter(self, seq, wave, stage)

    # Removing ----------------------------------------------------------------

    def superseded(self) -> list[str]:
        """Folders written through this object that no table needs any more: replaced versions, intermediate
        results, and what stages wrote that stopped before they published."""
        live = {path for table in STATE_SCHEMAS for path in self.locations(table)}
        live |= {e.path for e in self.log() if e.table in WITH_HISTORY}
        return [path for path in self._made if path not in live]

    def remove_superseded(self) -> list[str]:
        """Delete superseded folders and return them. Call it between stages.

        Only what this object has written itself is ever deleted, so a store opened again keeps what it
        finds. The log names the folders before they go: a removal that stops midway leaves every table readable,
        and the next one deletes the rest. DataFrames made earlier from a replaced version can't be read afterwards.
        """
        self.log(refresh=True)
        paths = self.superseded()
        published = {e.path: e for e in self.log() if e.path}
        marked = {e.path for e in self.log() if e.mode == "removed"}
        marks = [published[path] for path in paths if path in published and path not in marked]
        if marks:
            w = self.begin(max(e.wave for e in marks), "remove")
            w.entries = [LogEntry(w.seq, w.wave, w.stage, e.table, "removed", e.path) for e in marks]
            w.commit()
        for path in paths:
            self._delete(path)
            self._made.remove(path)
        return paths

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


class StageWriter:
    """Writes one stage's tables to unpublished folders, then publishes them together."""

    def __init__(self, store: StateStore, seq: int, wave: int, stage: str) -> None:
        self.store = store
        self.seq = seq
        self.wave = wave
        self.stage = stage
        self.attempt = f"{seq:06d}-w{wave}-{stage}-{uuid.uuid4().hex[:8]}"
        self.entries: list[LogEntry] = []

    def _path(self, table: str) -> str:
        return f"{self.store.root}/data/{self.attempt}/{table}"

    def _write(self, table: str, df: DataFrame) -> str:
        schema = STATE_SCHEMAS.get(table)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        path = self._path(table)
        self.store._made.append(path)
        writer = df.write.mode("errorifexists")
        if table in WAVE_PARTITIONED:
            writer = writer.partitionBy("mig_load_num")
        writer.parquet(path)
        return path

    def _read(self, table: str, path: str) -> DataFrame:
        schema = STATE_SCHEMAS[table]
        return self.store.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write the table's new content; returns it read back from storage."""
        path = self._write(table, df)
        self.entries.append(LogEntry(self.seq, self.wave, self.stage, table, "replace", path))
        return self._read(table, path)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows to add to the table; returns the new rows read back from storage."""
        path = self._write(table, rows)
        self.entries.append(LogEntry(self.seq, self.wave, self.stage, table, "append", path))
        return self._read(table, path)

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result used several times by this stage and read it back.

        Reading a written table cuts the lineage, so a lost executor does not
        recompute the joins behind it. Scratch tables are never published.
        """
        path = f"{self.store.root}/data/{self.attempt}/_scratch_{name}"
        self.store._made.append(path)
        df.write.mode("errorifexists").parquet(path)
        return self.store.spark.read.parquet(path)

    def commit(self) -> None:
        """Publish every table written by this stage in one log write."""
        entries = self.entries or [LogEntry(self.seq, self.wave, self.stage, "", "none", "")]
        rows = [(e.seq, e.wave, e.stage, e.table, e.mode, e.path) for e in entries]
        self.store.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.store.root}/log/{self.attempt}"
        )
        # The entries just written are added to the cached log; the next `begin` re-reads it from storage.
        known = self.store._log if self.store._log is not None else self.store.log(refresh=True)
        self.store._log = sorted([*known, *entries], key=lambda e: (e.seq, e.table))
