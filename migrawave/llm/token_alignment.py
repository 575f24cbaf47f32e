"""Align the tokens of two tokenizers over the same texts.

Both tokenizations cover the same bytes. All tokens of both are sorted by where they start; a
group ends where the next start reaches the furthest end so far, so groups are the shortest stretches that
both tokenizers cut out. Within a group, overlapping tokens are paired. Pairs that end together are links,
and how often two ids are linked in the whole corpus tells which ids stand for each other.

The texts are read twice: once to count linked ids, once to align each text with these counts.
Neither tokenizer joins anything across the blank before a word, so texts are cut there, and a piece that
occurs again is looked up in its worker instead of being encoded and aligned again.

The id counts fit on the driver whatever the corpus: of two tokens that end together one is a suffix of the
other, so there are no more pairs than the vocabularies have bytes (about 0.5 million for usual ones).
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.llm.words import text_slices

PIECE = re.compile(r"\s+\S*(?:[^\S \n]\s*\S*)*")
"""White space and what follows, up to the next blank or line feed behind other text."""
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level tokenizers split a text before they merge bytes."""
CACHED_PIECES = 400_000
"""Most pieces that a worker remembers; it starts anew beyond."""
RUN_PIECES = 100
"""Most pieces encoded in one call."""
SLICE_BYTES = 1 << 20
"""Text bytes aligned at a time (one text is never cut)."""
COUNTS = ["n_a", "n_b", "n_groups", "n_overlaps", "n_links", "n_best", "count_sum"]


def token_groups(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers, from 0, of all A tokens and of all B tokens, by their byte ranges."""
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    begins = np.ones(len(order), bool)
    begins[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(begins) - 1
    return group[: len(a_start)], group[len(a_start) :]


def overlaps(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all A and B tokens whose ranges overlap, as pairs. Tokens are in text order."""
    first = np.searchsorted(b_end, a_start, "right")
    n = np.searchsorted(b_start, a_end, "left") - first
    a = np.repeat(np.arange(len(a_start)), n)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(n) - n), n)


def _byte_level() -> dict[str, int]:
    """Characters that byte-level vocabularies write for bytes: printable ones stand for themselves, the rest start at 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(rest)}


def merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Ids of a byte-level tokenizer's entries by their bytes, from the text of its .json file.

    Bytes are merged in the order of the ids, so this fails for a file whose merges have another order.
    """
    model, byte = json.loads(tokenizer_json)["model"], _byte_level()
    merged = ["".join(x if isinstance(x, list) else x.split(" ")) for x in model["merges"]]
    single = sorted(model["vocab"][c] for c in byte)
    if single != list(range(256)) or any(model["vocab"][x] != 256 + i for i, x in enumerate(merged)):
        raise ValueError("the tokenizer's ids don't follow its merges")
    return {bytes(map(byte.__getitem__, x)): model["vocab"][x] for x in chain(byte, merged)}


def _spell(entries: pa.Array, ids: np.ndarray, text: bytes) -> bool:
    """Whether the entries with these ids, one behind the other, give the text."""
    taken = entries.take(pa.array(ids))
    size = int(np.frombuffer(taken.buffers()[1], np.int64)[len(ids)])
    return size == len(text) and taken.buffers()[2].slice(0, size).equals(pa.py_buffer(text))


class LinkCounts:
    """How often two ids are linked in the corpus, and whether that is the most for the B id."""

    def __init__(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> None:
        keys = a.astype(np.int64) << 32 | b
        order = np.argsort(keys)
        most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, b, n)
        self.keys, self.n, self.best = keys[order], n[order], (n == most[b])[order]

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        return self.n[at], self.best[at]


class Aligner:
    """Aligns pieces of text and remembers the results.

    `a_json` is the text of a byte-level tokenizer's .json file, `b_model` the content of a sentencepiece
    model. Without `counts`, n_best and count_sum stay 0.
    """

    def __init__(self, a_json: str, b_model: bytes, counts: LinkCounts | None = None) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = merge_ranks(a_json)
        self.a = Encoding("A", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.b, self.counts = SentencePieceProcessor(model_proto=b_model), counts
        self.a_bytes = sorted(ranks, key=ranks.get)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.a_entries, self.b_entries = (pa.array(side, pa.large_binary()) for side in (self.a_bytes, self.b_bytes))
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        # A blank always starts a new token of A. It does so in B if no entry holds one behind another character;
        # a line feed has to be a token of its own, as pieces are encoded behind one.
        self.cuts = not any("\n" in x or re.search("[^▁]▁", x) for x in pieces)
        # Every id as text, followed by each of the signs that can stand behind it.
        self.names = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))])
        self.forget()

    def forget(self) -> None:
        # A piece that is looked up for the first time gets the next number.
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.broken: list[np.ndarray] = []
        self.sums: list[np.ndarray] = []
        self.keys: list[np.ndarray] = []

    def pieces(self, text: str | None) -> list[str]:
        """Cut a text, behind the blank that both tokenizers see before it."""
        if not text:
            return []
        return PIECE.findall(" " + text) if self.cuts else [" " + text]

    def _runs(self, pieces: list[str]) -> list[str]:
        """Join pieces that keep their tokens behind each other; one that ends with white space is the last of a text."""
        if not self.cuts:
            return pieces
        ends = [i for i, piece in enumerate(pieces, 1) if i % RUN_PIECES == 0 or i == len(pieces) or piece[-1].isspace()]
        return ["".join(pieces[start:end]) for start, end in zip([0, *ends], ends)]

    def _encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = list(map(self.a.encode_ordinary, pieces))
        if self.cuts:
            # Behind a line feed, B adds no blank of its own to the piece: its blank and the line feed are the first two tokens.
            return a, [x[2:] for x in self.b.encode(["\n" + x for x in pieces], num_threads=1)]
        return a, self.b.encode([x[1:] for x in pieces], num_threads=1)

    def learn(self, new: list[str]) -> None:
        """Encode and align the pieces numbered next. One whose tokens don't give back its bytes is marked as broken."""
        joined = lambda ids: np.fromiter(chain.from_iterable(ids), np.int64)
        a, b = map(joined, self._encode(self._runs(new)))
        whole = "".join(new).encode()
        if _spell(self.a_entries, a, whole) and _spell(self.b_entries, b, whole):
            a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            piece_end = np.cumsum(pc.binary_length(pa.array(new)).to_numpy().astype(np.int64))
            n_a, n_b = (np.diff(np.searchsorted(end, piece_end, "right"), prepend=0) for end in (a_end, b_end))
        else:
            a_ids, b_ids = self._encode(new)
            for i, piece in enumerate(new):
                if any(b"".join(map(entries.__getitem__, ids[i])) != piece.encode() for entries, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
                    a_ids[i] = b_ids[i] = []
            a, b = joined(a_ids), joined(b_ids)
            n_a, n_b = (np.fromiter(map(len, side), np.int64, len(new)) for side in (a_ids, b_ids))
            a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ranges = a_end - self.a_sizes[a], a_end, b_end - self.b_sizes[b], b_end
        a_group, b_group = token_groups(*ranges)
        at_a, at_b = overlaps(*ranges)
        linked = a_end[at_a] == b_end[at_b]
        piece_of_a = np.repeat(np.arange(len(new)), n_a)
        piece_of_link = piece_of_a[at_a[linked]]
        keys = a[at_a[linked]] << 32 | b[at_b[linked]]
        first_of_group = np.flatnonzero(np.diff(a_group, prepend=-1))
        n_groups = np.bincount(piece_of_a[first_of_group], minlength=len(new))
        n_links = np.bincount(piece_of_link, minlength=len(new))
        sums = [n_a, n_b, n_groups, np.bincount(piece_of_a[at_a], minlength=len(new)), n_links]
        if self.counts:
            n, best = self.counts.of(keys)
            before = lambda x: np.concatenate([[0], np.cumsum(x, dtype=np.int64)])
            ends = before(n_links)
            sums += [np.diff(before(x)[ends]) for x in (best, n)]
            self.groups += self._written(a, b, a_group, b_group, n_a + n_b)
        self.broken.append(n_a == 0)
        self.sums.append(np.stack(sums, axis=1))
        self.keys.append(keys)

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, n_tokens: np.ndarray) -> list[str]:
        """Each piece's groups as text: ids with a comma, a bar behind a group's A side and a semicolon behind its B side."""
        last = lambda group: np.diff(group, append=-1) != 0
        sign = np.concatenate([last(a_group), 2 * last(b_group)])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        ids = self.names.take(pa.array((np.concatenate([a, b]) + sign * (len(self.names) // 3))[order]))
        ends = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), ids), "").to_pylist()

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of all texts' pieces among the known ones, and where each text's pieces begin; broken texts have none."""
        cut = [self.pieces(x) for x in texts.to_pylist()]
        n = np.fromiter(map(len, cut), np.int64, len(cut))
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, n.sum())
        new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        for start in range(0, len(new), 20_000):
            self.learn(new[start : start + 20_000])
        if len(at):
            text = np.repeat(np.arange(len(cut)), n)
            broken = np.bincount(text[np.concatenate(self.broken)[at]], minlength=len(cut)) > 0
            at, n = at[~broken[text]], np.where(broken, 0, n)
        return at, np.concatenate([[0], np.cumsum(n)])


@lru_cache(maxsize=1)
def _aligner(a_json: str, b_model: bytes, run: int) -> Aligner:
    """A worker's aligner, kept from task to task of one run."""
    return Aligner(a_json, b_model)


def _count_links(batches: Iterator[pa.RecordBatch], a_json: str, b_model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(a_json, b_model, 0)
    seen = np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([np.zeros(0, np.int64), *aligner.keys]), return_inverse=True)
        links = np.concatenate([np.zeros(0, np.int64), *(x[:, 4] for x in aligner.sums)])
        n = np.zeros(len(keys), np.int64)
        np.add.at(n, place, np.repeat(np.pad(seen, (0, len(links) - len(seen))), links))
        found = n > 0
        return pa.RecordBatch.from_arrays([pa.array((keys >> 32)[found]), pa.array((keys & 0xFFFFFFFF)[found]), pa.array(n[found])], ["a", "b", "n"])

    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            if len(aligner.known) > CACHED_PIECES:
                yield counted()
                aligner.forget()
                seen = np.zeros(0, np.int64)
            at, _ = aligner.find(part.column("text"))
            new = np.bincount(at, minlength=len(aligner.known))
            new[: len(seen)] += seen
            seen = new
    yield counted()


def _align(batches: Iterator[pa.RecordBatch], a_json: str, b_model: bytes, counts: LinkCounts, run: int) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(a_json, b_model, run)
    aligner.counts = counts
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            if len(aligner.known) > CACHED_PIECES:
                aligner.forget()
            at, first = aligner.find(part.column("text"))
            known = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *aligner.sums])
            sums = np.zeros((len(at) + 1, len(COUNTS)), np.int64)
            np.cumsum(known[at], axis=0, out=sums[1:])
            groups = list(map(aligner.groups.__getitem__, at.tolist()))
            texts = ["".join(groups[start:end])[:-1] for start, end in zip(first, first[1:])]
            columns = [pa.array(x) for x in np.diff(sums[first], axis=0).T]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns, pa.array(texts, pa.string())], ["id", *COUNTS, "groups"])


def align_tokens(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text, with a blank before it, by a byte-level tokenizer A and a sentencepiece model B.

    No special tokens are added, and their strings inside texts are plain text. Returns one row per
    input row: the id column, and
    - n_a, n_b, n_groups, n_overlaps: tokens of both sides, groups, and pairs of overlapping tokens;
    - n_links: pairs that end together; n_best: links to the A id that their B id is linked with most often in the
      corpus, ties included; count_sum: sum over links of how often the corpus links their ids;
    - groups: token ids as `a1,a2|b1;a3|b2,b3`.
    A text has no tokens, zeros and empty groups if it is null or empty, or if the tokens of either side don't give
    back its bytes. Such texts count for nothing in the corpus.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pairs = rows.select("text").mapInArrow(lambda x: _count_links(x, a_json, b_model), "a long, b long, n long")
    found = pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    counts = LinkCounts(*(found.column(name).to_numpy() for name in ("a", "b", "n")))
    run = int.from_bytes(os.urandom(7), "big") + 1
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{x} long" for x in COUNTS) + ", groups string"
    return rows.mapInArrow(lambda x: _align(x, a_json, b_model, counts, run), schema).withColumnRenamed("id", id_col)
