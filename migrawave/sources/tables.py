"""Reading the source extracts.

Each extract is read with its declared schema. Strings are normalised so
that '' becomes NULL, the rule every job follows. Filters that a job
states on raw columns (`Sources.scan`) are applied *before* that
normalisation, where Catalyst can push them into the Parquet scan or the
JDBC query; a filter written on the normalised column cannot be pushed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from migrawave.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not have the declared column names and types."""


@dataclass(frozen=True)
class TableSpec:
    """Where one source table is read from.

    `format` is any Spark data source; `location` is a path for file sources and
    is ignored for JDBC, which takes its `dbtable`/`query` and connection from `options`.
    """

    location: str | None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def table_path(source_dir: str, name: str) -> str:
    """Location of a table in a folder of extracts: `<folder>/<name>.parquet`."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def schema_differences(actual: StructType, declared: StructType) -> list[str]:
    """Column name and type differences, ignoring nullability."""
    have = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if have == want:
        return []
    problems = []
    have_d, want_d = dict(have), dict(want)
    for name, typ in want:
        if name not in have_d:
            problems.append(f"missing column {name} {typ}")
        elif have_d[name] != typ:
            problems.append(f"column {name} is {have_d[name]}, declared {typ}")
    for name, typ in have:
        if name not in want_d:
            problems.append(f"unexpected column {name} {typ}")
    if not problems:
        problems.append("columns are in another order than declared")
    return problems


def normalize_empty(df: DataFrame) -> DataFrame:
    """Replace '' by NULL in every string column (blanks and case are kept).

    Written as one `selectExpr` so the whole projection is built in a single call.
    """
    exprs = [
        f"nullif(`{f.name}`, '') AS `{f.name}`" if isinstance(f.dataType, StringType) else f"`{f.name}`"
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


class Sources:
    """The source extracts of one migration run.

    Tables come from `source_dir/<name>.parquet` unless `specs` names another
    location or format, or `frames` supplies a DataFrame directly (used by tests
    and by callers that already hold the data).
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        specs: dict[str, TableSpec] | None = None,
        frames: dict[str, DataFrame] | None = None,
        check_schemas: bool = True,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.specs = dict(specs or {})
        self.frames = dict(frames or {})
        self.check_schemas = check_schemas
        self._checked: set[str] = set()

    def spec(self, name: str) -> TableSpec:
        if name in self.specs:
            return self.specs[name]
        if self.source_dir is None:
            raise KeyError(f"no location for source table {name}")
        return TableSpec(table_path(self.source_dir, name))

    def check(self, name: str) -> None:
        """Fail when the stored schema of a file source differs from the declared one."""
        if name in self._checked or name in self.frames:
            return
        spec = self.spec(name)
        if spec.format != "jdbc":
            actual = self.spark.read.format(spec.format).options(**spec.options).load(spec.location).schema
            problems = schema_differences(actual, SOURCE_SCHEMAS[name])
            if problems:
                raise SchemaMismatch(f"{name} at {spec.location}: " + "; ".join(problems))
        self._checked.add(name)

    def raw(self, name: str) -> DataFrame:
        """The table with its declared columns and types, before '' normalisation."""
        declared = SOURCE_SCHEMAS[name]
        if name in self.frames:
            df = self.frames[name]
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
        if self.check_schemas:
            self.check(name)
        spec = self.spec(name)
        reader = self.spark.read.format(spec.format).options(**spec.options)
        if spec.format == "jdbc":
            df = reader.load()
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
        return reader.schema(declared).load(spec.location)

    def scan(self, name: str, *raw_filters: Column, columns: list[str] | None = None) -> DataFrame:
        """Read a table, filter on raw columns (pushed to the source), then normalise ''.

        Raw filters must be written so that they mean the same before and after
        normalisation: compare with non-empty literals and use `present()` for
        "not NULL".
        """
        df = self.raw(name)
        for cond in raw_filters:
            df = df.where(cond)
        if columns is not None:
            df = df.select(*columns)
        return normalize_empty(df)

    def table(self, name: str) -> DataFrame:
        return self.scan(name)

    def attribute(self, attr_name: str, table: str = "product_attr") -> DataFrame:
        """(prod_ident, val) for every attribute row with this exact name, repeats kept."""
        return self.scan(
            table, F.col("prod_spec_char_ident") == F.lit(attr_name), columns=["prod_ident", "val"]
        )


def read_remote(sources: Sources, name: str, *raw_filters: Column) -> DataFrame:
    """Read a table of the target system with filters pushed into the remote read.

    Works the same for a Parquet extract and for a JDBC table (`TableSpec(format="jdbc")`):
    Catalyst hands simple comparisons on raw columns to the source.
    """
    return sources.scan(name, *raw_filters)
