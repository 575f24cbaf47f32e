"""Find and redact secrets in texts, with built-in functions only.

Known forms (assignments, access keys, long hexadecimal runs) are matched by pattern. Any
other candidate string is judged by the Shannon entropy of a window that slides over it: a
random string stays near the most that its characters allow, words and numbers do not. The
window's character counts are kept up to date one character at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
MIXED = r"[A-Zg-z][0-9a-f]{24}|[0-9a-f]{24}[A-Zg-z]"
"""A long hexadecimal run inside a token of more letters: the token is the secret, not the run."""
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

BREAK = r"""(?:(?<=[^A-Za-z0-9+/_.=:"'\x20-])|(?<=[^\x20:=]\x20)(?=[^\x20:=])|\z)"""
"""Where no match of the patterns above can go on: behind a character that none of them takes, or behind a single blank between words."""
SCANNED, MASKED = 2_000, 10_000
"""Least characters of the sections in which a text is scanned, and masked. Work within a section grows faster than its length."""

WINDOW = 20
PIECE = 1_000
"""Windows of a long candidate that are judged together."""
CLASSES = (
    (r"^[0-9]+$", 9.9),
    (r"^[A-Za-z]+([-_/=+][A-Za-z]*)*$", 3.85),  # words, also joined ones, and paths of words stay below
    (r"^[0-9A-Fa-f-]+$", 3.0),
    (r"^[0-9A-Z=]+$", 3.5),
    (r"", 3.7),
)
"""Character classes and the window entropy in bits from which a string is secret; digits alone never are."""
UUID = r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$"
SPAN = "array<struct<start:long,kind:int,end:long,match:string>>"


def sections(text: Column, least: int) -> Column:
    """Cut a text into sections of `least` characters or more (the last may be shorter), none of which ends inside a secret."""
    return F.regexp_extract_all(text, F.lit(rf"[\s\S]{{1,{least}}}[\s\S]*?{BREAK}"), F.lit(0))


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all leftmost matches, in code points, end exclusive.

    The parts between the matches give the positions: a match begins after all earlier
    parts and matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    walked = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        (done["at"] + F.length(p["gap"])).alias("start"),
                        F.lit(kind).alias("kind"),
                        (done["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("end"),
                        p["match"].alias("match"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.size(found) > 0, walked).otherwise(F.array().cast(SPAN))


def _term(count: Column) -> Column:
    """A character's part in the entropy sum: count * log2(count)."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _count(text: Column, char: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, char, F.lit("")))).cast("double")


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits for a character, of any `window` characters of a text.

    Each step lets one character in and the oldest one out and changes only the terms of
    these two in the sum of count * log2(count).
    """

    def step(state: Column, i: Column) -> Column:
        full = i > window
        held = F.substring(text, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        leaves = F.substring(text, i - window, F.lit(1))
        n_out = _count(held, leaves)
        kept = F.when(full, F.substring(held, F.lit(2), F.lit(window))).otherwise(held)
        n_in = _count(kept, F.substring(text, i, F.lit(1)))
        total = state["sum"] - F.when(full, _term(n_out) - _term(n_out - 1)).otherwise(F.lit(0.0)) + _term(n_in + 1) - _term(n_in)
        bits = F.log2(F.lit(float(window))) - total / window
        return F.struct(total.alias("sum"), F.when(i >= window, F.greatest(state["most"], bits)).otherwise(state["most"]).alias("most"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda state: state["most"])


def _random(text: Column) -> Column:
    """Whether some window of a candidate string looks random for the string's character class; UUIDs never do."""
    needed = F.coalesce(*(F.when(text.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES))
    # Windows that one character fills tell nothing: one of them stands for a whole ruler or padding.
    short = F.regexp_replace(text, rf"(.)\1{{{WINDOW - 1},}}", "$1" * WINDOW)
    pieces = F.transform(F.sequence(F.lit(1), F.length(short), F.lit(PIECE)), lambda i: F.substring(short, i, F.lit(PIECE + WINDOW - 1)))
    return F.when(text.rlike(UUID) | (needed > 9), F.lit(False)).otherwise(F.exists(pieces, lambda piece: window_entropy(piece) >= needed))


def _covered(candidate: Column, spans: Column) -> Column:
    """Whether sorted spans leave no character of a candidate free."""
    reach = lambda end, s: F.when(s["start"] <= end, F.greatest(end, s["end"])).otherwise(end)
    return F.aggregate(spans, candidate["start"], reach) >= candidate["end"]


def find_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add `out`: the secrets of each text as structs of start, kind (a place in KINDS), end and match.

    Spans are in code points with an exclusive end, sorted by start, then kind. Spans of
    different kinds may overlap; entropy adds only strings that the other spans do not cover.
    A null or empty text has none. A column of `docs` named as `out` is replaced.
    """
    assigned = lambda x: F.filter(_matches(x, ASSIGNMENT, 0), lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= ASSIGNED_LENGTH)
    known = lambda x: F.array_sort(F.concat(assigned(x), _matches(x, ACCESS_KEY, 1), _matches(x, HEXADECIMAL, 2)))
    matched = F.transform(
        sections(F.coalesce(F.col(text_col), F.lit("")), SCANNED),
        lambda x: F.struct(F.length(x).alias("length"), known(x).alias("known"), _matches(x, CANDIDATE, 3).alias("candidates")),
    )
    free = lambda x: F.filter(x["candidates"], lambda c: ~_covered(c, x["known"]) & (c["match"].rlike(MIXED) | _random(c["match"])))
    judged = F.transform("__matched", lambda x: F.struct(x["length"].alias("length"), F.array_sort(F.concat(x["known"], free(x))).alias("spans")))
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["match"].alias("match"))
    placed = F.aggregate(
        "__judged",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["length"]).alias("at"), F.array_append(done["spans"], F.transform(x["spans"], lambda s: moved(s, done["at"]))).alias("spans")
        ),
        lambda done: F.flatten(done["spans"]),
    )
    return docs.withColumn("__matched", matched).withColumn("__judged", judged).withColumn(out, placed).drop("__matched", "__judged")


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column, before: Column, mark: str) -> Column:
    """A section with its spans replaced; `before` is the number of characters ahead of it."""
    cut = F.aggregate(
        spans,
        F.struct(before.alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(done["text"], F.substring(text, (done["at"] - before + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mark)),
            ).otherwise(done["text"]).alias("text"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] - before + 1).cast("int"), F.length(text))),
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """Replace the spans that `find_secrets` gives for this text by a mark; overlapping ones share a mark."""
    section = lambda done, x: F.filter(spans, lambda s: (s["start"] >= done["at"]) & (s["start"] < done["at"] + F.length(x)))
    masked = F.aggregate(
        sections(text, MASKED),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("texts")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x)).alias("at"), F.array_append(done["texts"], _masked(x, section(done, x), done["at"], mark)).alias("texts")
        ),
        lambda done: F.array_join(done["texts"], ""),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
