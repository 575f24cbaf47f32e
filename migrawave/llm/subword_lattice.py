"""Log probability of texts under a unigram model of subword pieces, summed over all segmentations.

The pieces come from an existing vocabulary, whose order by merge rank gives their first scores,
and from the frequent words of the training texts. Expectation maximisation over the distinct
words turns these scores into probabilities; backward sums give each piece's expected count. A
word's probability is the sum over every path through its lattice, by a forward recursion in
log space. Besides the edges of the pieces, a word that training texts in its language hold has
an edge that spans it. A text's probability is the product over its words and its end.

Each distinct word is scored once for the whole corpus. Frequent words, of which there cannot be
many, are looked up where the texts are read; the others are joined by their hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawave.llm.tables import written
from migrawave.llm.words import Words, hash_words, mix, text_slices

ROUNDS = 3
"""Rounds of expectation maximisation."""
FREQUENT = 2e-6
"""Share of all training tokens from which a word is frequent; so at most 500,000 words are."""
PIECE_COUNT = 20
"""Fewest occurrences in training texts from which a frequent word is a piece for other words, too."""
PIECE_CHARS = 15
"""Longest word that is one."""
BATCH_WORDS = 20_000
SECTION_EDGES = 4_000_000
"""Edges of the lattice held at a time."""
SLOTS = 20
_WORD_START = "▁"
_BASE = np.uint64(0x100000001B3)


def vocabulary_pieces(model_file: str) -> list[str]:
    """Pieces of a sentencepiece model in the order of their scores, best first, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in sorted(ids, key=lambda i: -model.get_score(i))]


def _piece_hash(piece: str) -> int:
    value = 0
    for c in piece:
        value = (value * int(_BASE) + ord(c) + 1) % (1 << 64)
    return value


class Lattice:
    """Sums over all segmentations of words for given piece scores (natural logs).

    The last score is that of a byte: a character costs as many of them as it has bytes in
    UTF-8, so every word has a segmentation.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray) -> None:
        self.scores = np.append(scores, -np.inf)  # the place after the byte's stands for no piece
        self.longest = max(map(len, pieces))
        keys = np.array([_piece_hash(p) for p in pieces], np.uint64)
        self.keys = np.append(keys, np.zeros(2, np.uint64))
        self.tables, left = [], np.arange(len(pieces))
        while len(left):  # pieces that lose their slot to another one go to a further table
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            table = np.full(1 << SLOTS, len(pieces) + 1, np.int32)
            slots = (keys[left] * factor) >> np.uint64(64 - SLOTS)
            table[slots] = left
            self.tables.append((factor, table))
            left = left[table[slots] != left]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the pieces with these hashes."""
        found = np.full(hashes.shape, len(self.keys) - 1, np.int32)
        for factor, table in self.tables:
            place = table[(hashes * factor) >> np.uint64(64 - SLOTS)]
            found = np.where(self.keys[place] == hashes, place, found)
        return found

    def sums(self, words: list[str], weights: np.ndarray | None = None, whole: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word and, given the words' weights, the expected counts of all pieces.

        `whole` holds the log probability of the edge that spans each word in one step.
        """
        lengths = np.array([len(w) for w in words], np.int64) + 1
        result = np.empty(len(words))
        counts = np.zeros(len(self.scores)) if weights is not None else None
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            size = max(1, min(BATCH_WORDS, 400_000 // int(lengths[order[min(at + BATCH_WORDS, len(order)) - 1]])))
            own = order[at : at + size]
            text = "".join((_WORD_START + words[i]).ljust(int(lengths[own[-1]]), "\0") for i in own)
            columns = np.ascontiguousarray(np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(own), -1).T)
            edge = np.full(len(own), -np.inf) if whole is None else whole[own]
            result[own] = self._block(columns, lengths[own], edge, counts, None if weights is None else weights[own])
            at += size
        return result, counts

    def _edges(self, chars: np.ndarray, at: int, stop: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of each length from positions at to stop - 1, their scores, and those of single characters spelt in bytes."""
        n, width = stop - at, chars.shape[1]
        hashes, found = np.zeros((n, width), np.uint64), np.full((n, reach, width), len(self.scores) - 1, np.int32)
        for k in range(reach):
            following = chars[at + k : stop + k]
            hashes = hashes[: len(following)] * _BASE + following + np.uint64(1)
            found[: len(following), k] = self.find(hashes)
        scores = self.scores[found]
        spelt = _utf8_length(chars[at:stop]) * self.scores[-2]
        scores[:, 0] = np.logaddexp(scores[:, 0], spelt)
        return found, scores, spelt

    def _block(self, chars: np.ndarray, lengths: np.ndarray, whole: np.ndarray, counts: np.ndarray | None, weights: np.ndarray | None) -> np.ndarray:
        """The recursion for words of like lengths, one in each column; long words are taken in sections."""
        n, width = chars.shape
        reach = min(self.longest, n)
        section = max(1, SECTION_EDGES // (reach * width))
        forward = np.full((n + reach + 1, width), -np.inf)
        forward[0] = 0
        for at in range(0, n, section):
            edges = self._edges(chars, at, min(at + section, n), reach)
            for begin, scores in enumerate(edges[1], at):
                ends = forward[begin + 1 : begin + reach + 1]
                np.logaddexp(ends, forward[begin] + scores, out=ends)
        total = np.logaddexp(forward[lengths, np.arange(width)], whole)
        if counts is None:
            return total
        backward = np.full((n + reach + 1, width), -np.inf)
        backward[lengths, np.arange(width)] = 0
        for at in reversed(range(0, n, section)):
            stop = min(at + section, n)
            found, scores, spelt = edges if n <= section else self._edges(chars, at, stop, reach)
            for begin in range(stop - 1, at - 1, -1):
                ways = scores[begin - at]
                ways += backward[begin + 1 : begin + reach + 1]
                backward[begin] = np.where(begin < lengths, np.logaddexp.reduce(ways), backward[begin])
            first = np.exp(forward[at:stop] + spelt + backward[at + 1 : stop + 1] - total) * weights
            shares = np.exp(forward[at:stop, None] + scores - total) * weights
            shares[:, 0] -= first
            counts += np.bincount(found.ravel(), shares.ravel(), minlength=len(counts))
            counts[-2] += (first * _utf8_length(chars[at:stop])).sum()
        return total


def _utf8_length(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)


def _terms(words: Words, part: pa.RecordBatch) -> np.ndarray:
    """A hash for each word that also depends on the language of its text."""
    language = part.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    return mix(words.hashes ^ np.repeat(language, np.diff(words.first))).view(np.int64)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of every run of texts by language, with their hashes and how often training texts hold them."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = hash_words(part.column("text"))
            text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            training = ~part.column("held_out").to_numpy(zero_copy_only=False)[text]
            terms, first, inverse = np.unique(_terms(words, part), return_index=True, return_inverse=True)
            data = words.data.tobytes()
            texts = [data[a:b].lower() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            counts = np.bincount(inverse, training, minlength=len(terms)).astype(np.int64)
            columns = [pa.array(terms), part.column("language").take(pa.array(text[first])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["term", "language", "word", "n"])


def _expected(batches: Iterator[pa.RecordBatch], lattice: Lattice) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(lattice.scores))
    for batch in batches:
        counts += lattice.sums(batch.column("word").to_pylist(), np.ones(batch.num_rows))[1]
    used = np.flatnonzero(counts[:-1])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])


def _word_scores(batches: Iterator[pa.RecordBatch], lattice: Lattice, new: float) -> Iterator[pa.RecordBatch]:
    """Natural log of each word's probability; paths through pieces have the weight `new`, the edge that spans a word its `share` of the rest."""
    for batch in batches:
        share = batch.column("share").to_numpy()
        spanning = np.log(share * (1 - new) / new, out=np.full(len(share), -np.inf), where=share > 0)
        scores = lattice.sums(batch.column("word").to_pylist(), whole=spanning)[0] + np.log(new)
        yield batch.drop_columns(["word", "share"]).append_column("ln", pa.array(scores))


def fit(words: DataFrame, pieces: list[str], rounds: int = ROUNDS) -> Lattice:
    """Piece scores that suit words (word, n) with n > 0, each taken once, as pieces serve new words.

    The start follows the vocabulary's order: a piece's probability falls with its rank.
    """
    scores = np.append(-np.log(np.arange(len(pieces)) + 10.0), -np.log(len(pieces) * 10.0))
    lattice = Lattice(pieces, scores - np.logaddexp.reduce(scores))
    for _ in range(rounds):
        counted = words.where("n > 0").select("word").mapInArrow(lambda x, now=lattice: _expected(x, now), "piece long, n double")
        rows = counted.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(len(pieces) + 1, 0.01)
        counts[rows["piece"].to_numpy(np.int64)] += rows["n"].to_numpy()
        scores = np.log(counts / counts.sum())
        scores[-1] -= np.log(256)  # the byte's share is divided among all its values
        lattice = Lattice(pieces, scores)
    return lattice


def _score(batches: Iterator[pa.RecordBatch], hashes: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum the values of each text's frequent words and list its other words."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = hash_words(part.column("text"))
            text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            terms = _terms(words, part)
            distinct, inverse = np.unique(terms, return_inverse=True)
            place = np.minimum(np.searchsorted(hashes, distinct), len(hashes) - 1)
            known = hashes[place] == distinct
            place, known = place[inverse], known[inverse]
            sums = [np.bincount(text[known], v[place[known]], minlength=part.num_rows) for v in values]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=part.num_rows))]).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(terms[~known]))
            columns = [*part.drop_columns(["text"]).columns, pa.array(np.diff(words.first)), pa.array(np.bincount(text[known], minlength=part.num_rows)), *map(pa.array, sums), rare]
            yield pa.RecordBatch.from_arrays(columns, ["id", "language", "held_out", "words", "frequent", "base", "score", "rare"])


def score_texts(
    docs: DataFrame, held_out: Column, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang"
) -> DataFrame:
    """Score all texts with a model that learns from those that `held_out` does not mark.

    Returns one row per input row: the id column, held_out, n_tokens (words and one end),
    n_known (those that training texts hold), train_tokens, base_score (log10 probability under
    add-one smoothed word counts) and score (log10 probability under the lattice, given the
    text's language; a null language is one of its own). Null and empty texts hold an end only.
    Repeated rows count, and come back, as often as they occur.
    """
    language = F.xxhash64(F.col(language_col)).alias("language")
    rows = docs.select(F.col(id_col).alias("id"), language, F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    words = rows.select("language", "held_out", "text").mapInArrow(_distinct_words, "term long, language long, word string, n long")
    words = written(words.groupBy("term", "language", "word").agg(F.sum("n").alias("n")))

    # Sizes of the languages' training texts; every text's end is a token, too.
    ends = rows.groupBy("language").agg(F.count(F.when(~F.col("held_out"), 1)).alias("ends"))
    sizes = words.groupBy("language").agg(F.sum("n").alias("n"))
    languages = written(ends.join(sizes, "language", "left").select("language", "ends", (F.coalesce("n", F.lit(0)) + F.col("ends")).alias("tokens")))
    n, texts = languages.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("ends"), F.lit(0))).first()
    v = words.where("n > 0").agg(F.count_distinct("word")).first()[0] + (texts > 0)
    # Words seen once tell how many are new: that share of all tokens is left to the pieces.
    new = min(max(words.where("n = 1").count(), 1) / max(n, 2), 0.5)
    base = lambda count: F.log10((count + 1) / F.lit(float(n + v + 1)))
    share = lambda count: count / F.greatest("tokens", F.lit(1))
    often = words.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= max(PIECE_COUNT, FREQUENT * n)) & F.length("word").between(2, PIECE_CHARS))
    lattice = fit(words, list(dict.fromkeys([*pieces, *(_WORD_START + r.word for r in often.orderBy("word").select("word").collect())])))
    counted = words.withColumn("known", F.sum("n").over(Window.partitionBy("word"))).join(languages, "language")
    counted = counted.select("term", "n", "known", "word", share(F.col("n")).alias("share"))
    scored = counted.mapInArrow(lambda x: _word_scores(x, lattice, new), "term long, n long, known long, ln double")
    scored = written(scored.select("term", "n", "known", base(F.col("known")).alias("word_base"), (F.col("ln") / math.log(10)).alias("word_score")))
    frequent = scored.where((F.col("n") > 0) & (F.col("n") >= F.lit(FREQUENT * n))).orderBy("term").toArrow()
    terms = np.append(frequent["term"].to_numpy(), np.iinfo(np.int64).max)
    values = np.stack([np.append(frequent[c].to_numpy(), 0.0) for c in ("word_base", "word_score")])
    schema = f"id {rows.schema['id'].dataType.simpleString()}, language long, held_out boolean, words long, frequent long, base double, score double, rare array<long>"
    parts = written(rows.mapInArrow(lambda x: _score(x, terms, values), schema)).withColumn("row", F.monotonically_increasing_id())
    others = parts.select("row", F.explode("rare").alias("term")).join(scored, "term").groupBy("row")
    others = others.agg(F.count(F.when(F.col("known") > 0, 1)).alias("known"), F.sum("word_base").alias("rare_base"), F.sum("word_score").alias("rare_score"))
    last = languages.select("language", F.log10(F.greatest((1 - new) * share(F.col("ends")), F.lit(new / max(n, 1)))).alias("end_score"))
    zero = F.lit(0.0)
    return parts.join(last, "language").join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("frequent") + F.coalesce("known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) + base(F.lit(texts))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero) + F.col("end_score")).alias("score"),
    )
