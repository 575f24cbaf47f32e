"""Column expressions for the text rules of the migration.

The source system treats the empty string as NULL and skips NULLs when
concatenating; Spark does neither, so these helpers state the rules
explicitly. All of them are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(c: Column | str) -> Column:
    """The value, or NULL when it is exactly the empty string (a blank is kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def present(c: Column | str) -> Column:
    """True when a raw (not yet normalised) string is neither NULL nor ''.

    Written as two simple comparisons so that it is pushed into the Parquet scan.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def concat_text(*cols: Column) -> Column:
    """Concatenate, skipping NULL parts; NULL when every part is NULL or empty."""
    return F.nullif(F.concat_ws("", *cols), F.lit(""))


def map_codes(c: Column, mapping: Iterable[tuple[str, str]], default: Column | None = None) -> Column:
    """Map codes to labels, first match wins, with a default for anything else (NULL included)."""
    out: Column | None = None
    for code, label in mapping:
        cond = c == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return default if default is not None else F.lit(None).cast("string")
    return out.otherwise(default) if default is not None else out


def map_prefix(c: Column, mapping: Iterable[tuple[str, str]]) -> Column:
    """Map the first n characters of a value to a label, where n is the length of the codes.

    NULL when the prefix matches no code exactly (case counts) or the value is NULL.
    """
    mapping = tuple(mapping)
    lengths = {len(code) for code, _ in mapping}
    if len(lengths) != 1:
        raise ValueError("all prefix codes must have the same length")
    (n,) = lengths
    return map_codes(F.substring(c, 1, n), mapping)


def label_if(cond: Column, label: str) -> Column:
    """The label when the condition holds, NULL otherwise (a CASE without ELSE)."""
    return F.when(cond, F.lit(label))
