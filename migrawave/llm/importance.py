"""Select texts that resemble a target by importance resampling.

Two generative models over hashed word uni- and bigrams are compared: one of the target
texts, one of all raw texts. The log ratio of the likelihoods that they give a text, taken to
a common length, is its log importance weight. Texts are then drawn without replacement in
proportion to their weights, by adding Gumbel noise to the log weights and keeping the k
largest sums. Texts near the limit change from draw to draw; clearly likely or unlikely ones don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawave.llm.tables import written
from migrawave.llm.words import Words, hash_words, mix, text_slices

BUCKETS = 50_000
"""Hash buckets of the n-gram models."""
COMMON_LENGTH = 30
"""N-grams that every text is taken to have; otherwise length would outweigh likeness.

Fewer give the draw more play and let in more unlikely texts.
"""
TARGET_TEXTS = 20_000
"""Most target texts that the target model learns from; the raw model learns from all texts."""
RANK_ACCURACY = 100_000
"""The number kept differs from k by at most one text in so many."""
HELD_OUT = 5
"""One in so many texts labelled good is kept from the target model, to find the cut."""
CUT_POINTS = 1_000
"""Quantiles of the log weights of good and of bad texts that the cut is found on."""


def ngram_buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every text's words and pairs of neighbours, and the text that each belongs to."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    paired = text[1:] == text[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[paired]
    return (np.concatenate([words.hashes, pairs]) % np.uint64(buckets)).astype(np.int64), np.concatenate([text, text[1:][paired]])


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            counts += np.bincount(ngram_buckets(hash_words(part.column("text")), buckets)[0], minlength=buckets)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])


def ngram_model(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Log probability of every bucket, from all n-grams of `texts` and one more for each bucket."""
    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(lambda x: _count(x, buckets), "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(buckets)
    counts[rows["bucket"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    return np.log(counts / counts.sum())


def _weigh(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            ngrams, text = ngram_buckets(hash_words(part.column("text")), len(ratio))
            lengths = np.maximum(np.bincount(text, minlength=part.num_rows), 1)
            weights = np.bincount(text, ratio[ngrams], minlength=part.num_rows) * (COMMON_LENGTH / lengths)
            yield part.drop_columns(["text"]).append_column("log_weight", pa.array(weights))


def log_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log importance weight of every text, as id and log_weight, against the texts whose ids `target` lists."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = target.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(TARGET_TEXTS)
    ratio = ngram_model(rows.join(F.broadcast(sample), "id", "left_semi")) - ngram_model(rows)
    schema = rows.drop("text").withColumn("log_weight", F.lit(0.0)).schema
    return written(rows.mapInArrow(lambda x: _weigh(x, ratio), schema))


def draw(weights: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Add `selected` to weighted texts: a share of them, drawn without replacement."""
    uniform = (F.xxhash64("id", F.lit(seed)) / F.lit(2.0**64) + 0.5) * (1 - 2e-16) + 1e-16
    keyed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    rank = min(max(1 - share, 0.0), 1.0)
    lowest = keyed.agg(F.percentile_approx("key", rank, RANK_ACCURACY)).first()[0]
    return keyed.withColumn("selected", F.lit(share > 0) & (F.col("key") >= F.lit(lowest))).drop("key")


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw a share of the texts of `docs`, those that resemble the texts whose ids `target` lists.

    Returns one row per input row: the id column, `log_weight` and `selected`. The noise
    depends on the id and `seed` only, so reruns agree. Null and empty texts have the log
    weight 0; a null id counts as an id. Without any target text all are weighed against a
    flat model. A text that repeats or ties is drawn on its own, but rows of equal id and
    text go together.
    """
    return draw(log_weights(docs, target, id_col, text_col), share, seed).withColumnRenamed("id", id_col)


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The value that best separates two sorted samples, each side counted as a share of its own sample.

    Of equally good cuts, the middle of the first and last.
    """
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([values[:1], (values[1:] + values[:-1]) / 2])
    gain = np.searchsorted(bad, cuts) / len(bad) - np.searchsorted(good, cuts) / len(good)
    best = cuts[gain >= gain.max() - 1e-12]
    return float(best[0] + best[-1]) / 2


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw the texts that resemble those labelled good, as many as lie on their side of the best cut.

    The cut is found on texts labelled bad and on good ones that the target model has not
    seen, since it favours those that it learned from. Without labels of both kinds all are drawn.
    """
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    weights = log_weights(docs, labels.where("quality = 1").where(~held_out))
    labelled = weights.withColumnRenamed("id", "doc_id").join(labels.where((F.col("quality") == 0) | held_out).select("doc_id", "quality"), "doc_id")
    points = F.percentile_approx("log_weight", [i / CUT_POINTS for i in range(CUT_POINTS + 1)], RANK_ACCURACY)
    sides = {r["quality"]: np.array(r["points"]) for r in labelled.groupBy("quality").agg(points.alias("points")).collect()}
    share = 1.0
    if 0 in sides and 1 in sides:
        share = weights.agg(F.avg((F.col("log_weight") >= best_cut(sides[1], sides[0])).cast("double"))).first()[0] or 0.0
    return draw(weights, share).withColumnRenamed("id", "doc_id")
