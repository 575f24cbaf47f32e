"""Fingerprints of texts that estimate edit similarity, by order MinHash.

A text's overlapping runs of characters are numbered by occurrence, so that repeats count. Each
position of the fingerprint selects the few numbered runs with the least hash values, puts
them back into the order they have in the text, and hashes that sequence. Two texts agree at a position
when they share these runs in the same order, which gets rarer with every edit and every
move of a passage, while plain MinHash only sees which runs occur.

The runs are dealt over the fingerprint's positions by hash instead of being hashed anew for
each position; positions left short are filled by further deals. So long texts cost one sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from migrawave.llm.words import mix

RUN = 6
"""Characters in a run."""
POSITIONS = 64
"""Hashes in a fingerprint."""
TUPLE = 2
"""Runs selected for each hash."""
DEALS = 4
"""Deals of all runs before the positions that are still short get a hash of their own."""
_PLACE_BITS = np.uint64(64 - (POSITIONS - 1).bit_length())


def _sorted_order(values: np.ndarray) -> np.ndarray:
    """Stable order of random 64-bit values, by their upper bits; the place takes the lower ones."""
    bits = np.uint64(len(values).bit_length())
    packed = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def numbered_runs(chars: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs with their occurrence numbers, in text order.

    A text shorter than a run is one run; an empty text has none.
    """
    if not len(chars):
        return np.empty(0, np.uint64)
    n = max(len(chars) - RUN + 1, 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(RUN, len(chars))):
        runs = (runs ^ (runs >> np.uint64(29))) + chars[i : i + n] + np.uint64(1)
        runs *= np.uint64(0x9E3779B97F4A7C15)
    runs = mix(runs)
    order = _sorted_order(runs)
    ordered = runs[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    number = np.empty(n, np.uint64)
    number[order] = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return mix(runs + number * np.uint64(0xD1B54A32D192ED03))


def fingerprint(chars: np.ndarray) -> np.ndarray:
    """The POSITIONS hashes of a text given by its code points; equal texts have equal ones."""
    runs = numbered_runs(chars)
    out = np.zeros(POSITIONS, np.uint32)
    missing = np.arange(POSITIONS, dtype=np.uint64) if len(runs) else np.empty(0, np.uint64)
    for deal in range(DEALS + 1):
        if not len(missing):
            break
        if deal < DEALS:
            # The upper bits of a run's hash name its position, the others rank it there.
            hashes = mix(runs + np.uint64(deal))
            order = _sorted_order(hashes)
            bounds = np.searchsorted(hashes[order] >> _PLACE_BITS, np.stack([missing, missing + np.uint64(1)]))
            full = bounds[1] - bounds[0] >= TUPLE
            chosen = order[bounds[0][full, None] + np.arange(TUPLE)]
        else:
            full = np.ones(len(missing), bool)
            chosen = np.stack([mix(runs + salt).argsort()[:TUPLE] for salt in mix(missing + np.uint64(DEALS))])
        value = np.full(len(chosen), deal + 1, np.uint64)
        for column in np.sort(chosen, axis=1).T:
            value = mix(value * np.uint64(0xD6E8FEB86659FD93) + runs[column])
        out[missing[full].astype(np.int64)] = value >> np.uint64(32)
        missing = missing[~full]
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(list(columns.values()))
        for name, column in columns.items():
            texts = batch.column(column)
            values = [fingerprint(np.frombuffer((x.as_py() or "").encode("utf-32-le"), np.uint32)).tobytes() for x in texts]
            rest = rest.append_column(name, pa.array(values, pa.binary()))
        yield rest


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: {new column: text column}.

    A fingerprint is binary, POSITIONS hashes of 4 bytes. A null text counts as empty; all
    empty texts have the same fingerprint. Rows keep their order and partition.
    """
    rest = df.drop(*columns.values())
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), *(f"`{name}` binary" for name in columns)])
    return df.mapInArrow(lambda x: _fingerprints(x, columns), schema)


def likeness(a: bytes, b: bytes) -> float:
    """Share of the positions in which two fingerprints agree, from 0 to 1."""
    return float(np.mean(np.frombuffer(a, np.uint32) == np.frombuffer(b, np.uint32)))
