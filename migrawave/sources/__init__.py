"""Sources and sinks: the extracts read by a wave, and the state store it writes."""

from migrawave.sources.schemas import SOURCE_SCHEMAS, STATE_SCHEMAS
from migrawave.sources.tables import SchemaMismatch, Sources, TableSpec, normalize_empty, read_remote, table_path

__all__ = [
    "SOURCE_SCHEMAS",
    "STATE_SCHEMAS",
    "SchemaMismatch",
    "Sources",
    "TableSpec",
    "normalize_empty",
    "read_remote",
    "table_path",
]
