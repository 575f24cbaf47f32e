"""Exact token counts of every text at each of its prefixes.

White space always ends a token, so the count of a prefix is the count of the prefix one
piece shorter, plus that of the last piece (a word with the white space before it). The table
of prefix counts answers later questions about truncation and budgets without encoding again.
Pieces are encoded by the tokenizer's own library, each distinct one once for as long as it
stays in a worker's cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+$")
CACHED_PIECES = 1_000_000
"""Most pieces whose counts a worker remembers; the cache starts anew beyond."""


class PieceCounter:
    """Token counts of pieces by a tokenizer given as the text of its .json file.

    No begin, end or other special tokens are added; their strings inside a text are treated
    as the library does by default. Nothing is truncated or padded.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def learn(self, pieces: set[str]) -> None:
        """Make sure that the counts of these pieces are known."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list(pieces - self.known.keys())
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))

    def count_prefix(self, text: str, n_chars: int) -> int:
        """Tokens of the first n_chars characters; only a piece cut in two is encoded anew."""
        pieces = PIECE.findall(text[:n_chars])
        self.learn(set(pieces))
        return sum(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PieceCounter:
    """A worker's counter, kept from task to task."""
    return PieceCounter(tokenizer_json)


def _prefixes(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(tokenizer_json)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            pieces = [PIECE.findall(text or "") for text in part.column("text").to_pylist()]
            counter.learn(set().union(*pieces))
            known = counter.known.__getitem__
            first = np.concatenate([[0], np.cumsum([len(x) for x in pieces])]).astype(np.int32)
            ends = np.fromiter((n for x in pieces for n in accumulate(map(len, x))), np.int32, first[-1])
            tokens = np.fromiter((n for x in pieces for n in accumulate(map(known, x))), np.int32, first[-1])
            lists = [pa.ListArray.from_arrays(pa.array(first), pa.array(values)) for values in (ends, tokens)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), *lists], ["id", "n_bytes", "prefix_chars", "prefix_tokens"])


def token_prefixes(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every prefix of each text that ends with a word.

    `tokenizer_json` is the content of a tokenizer file. Returns one row per input row: the
    id column, n_bytes (UTF-8), and two arrays of equal length, prefix_chars (where prefixes
    end) and prefix_tokens (their exact counts). Null and empty texts have empty arrays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, prefix_chars array<int>, prefix_tokens array<int>"
    return rows.mapInArrow(lambda x: _prefixes(x, tokenizer_json), schema).withColumnRenamed("id", id_col)


def n_tokens() -> Column:
    """Tokens of the whole text, from the prefix table."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")


def chars_within(limit: int) -> Column:
    """Characters of the longest prefix ending with a word that has `limit` tokens at most."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= limit))
    whole = F.try_element_at("prefix_chars", F.lit(-1))
    return F.coalesce(F.when(n_tokens() <= limit, whole).otherwise(F.try_element_at("prefix_chars", F.nullif(fitting, F.lit(0)))), F.lit(0))
