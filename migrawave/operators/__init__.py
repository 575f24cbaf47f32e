"""Reusable DataFrame operators: lookups, tree walks, updates, merges and quality rules."""

from migrawave.operators.mutations import (
    append,
    merge_insert_rows,
    merge_update,
    update_from,
    update_where,
    update_where_in,
)
from migrawave.operators.quality import counted, reconcile_counts, violations
from migrawave.operators.relational import (
    descend,
    duplicate_keys,
    lookup_one,
    not_in,
    to_attributes,
)

__all__ = [
    "append",
    "counted",
    "descend",
    "duplicate_keys",
    "lookup_one",
    "merge_insert_rows",
    "merge_update",
    "not_in",
    "reconcile_counts",
    "to_attributes",
    "update_from",
    "update_where",
    "update_where_in",
    "violations",
]
