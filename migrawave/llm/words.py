"""Vectorised word hashing over Arrow string batches, shared by the operators on whole texts.

A word is a run of bytes outside blank, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Words are hashed straight from the UTF-8 buffer of a batch, so no
Python string is made per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 20
"""Text bytes hashed at a time; bounds the working arrays of a Python worker (one text is never cut)."""

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, after the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES)
_BYTE_VALUES = mix((_FOLDED + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
_IN_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            steps = np.ones(n, np.uint64)
            steps[1:] = _BASE
            self.up = np.cumprod(steps)
            steps[1:] = _BASE_INVERSE
            self.down = np.cumprod(steps)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a run of texts: their hashes, and where each text's words begin.

    Text i has the words first[i] to first[i + 1] - 1; start and end are byte positions in
    the run's joined UTF-8 bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about limit bytes, one row at least."""
    sizes = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string array and its n + 1 offsets into them; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text; equal words (A-Z as a-z) have equal hashes."""
    data, offsets = utf8(texts)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins = inside[1:] & ~inside[:-1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends and the next begins inside a run
    begins[cuts] = True
    ends = inside[:-1] & ~inside[1:]
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return Words(mix((sums[end] - sums[start]) * down[start]), np.searchsorted(start, offsets), start, end, data)


def hash_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of k words, and where each text's runs begin.

    A text with fewer than k words gives its whole sequence as one run, an empty text none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    left = np.repeat(words.first[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    for i in range(k):
        out = mix(out + np.where(left > i, padded[at + i], np.uint64(0))) if i else padded[at].copy()
        out *= np.uint64(0xD6E8FEB86659FD93)
    return mix(out), first
