"""Pack texts into padded batches with the least padding.

The histogram of lengths over the whole table decides the buckets: dynamic programming
finds the bucket boundaries with the smallest total padding. Inside a bucket, batches of
equal size fill up to a token budget in a shuffled order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrawave.llm.running import blocks_for, hash_block, running_sum
from migrawave.llm.tables import written

EXACT_LENGTHS = 512
"""Lengths up to here are told apart; longer ones are rounded up to 9 significant bits."""


def rounded_length(length: Column) -> Column:
    """Round long lengths up by less than 0.4 %, so that the histogram stays small for any texts."""
    bits = F.greatest(F.length(F.bin(length)) - 9, F.lit(0))
    unit = F.pow(F.lit(2.0), bits).cast("long")
    return F.when(length <= EXACT_LENGTHS, length).otherwise((F.ceil(length / unit) * unit).cast("long"))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths (each bucket's longest) that minimise total padding; the last is the longest of all.

    cost[j] after b rounds is the least padded size of the j + 1 smallest lengths in b buckets.
    """
    if not len(lengths):
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost, cuts = lengths * below[1:], []
    for _ in range(min(buckets, len(lengths)) - 1):
        best, cut = cost.copy(), np.full(len(lengths), -1)
        for j in range(1, len(lengths)):
            ways = cost[:j] + lengths[j] * (below[j + 1] - below[1 : j + 1])
            i = int(ways.argmin())
            if ways[i] < best[j]:
                best[j], cut[j] = ways[i], i
        cost = best
        cuts.append(cut)
    ends, at = [len(lengths) - 1], len(lengths) - 1
    for cut in reversed(cuts):
        if cut[at] >= 0:
            at = int(cut[at])
            ends.append(at)
    return [int(lengths[i]) for i in reversed(ends)]


def pack(docs: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 65_536, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """Assign every text to a length bucket and a batch.

    Returns one row per input row: the id column, `length`, `padded_length` (its bucket's),
    `batch` (numbered from 0 within the bucket) and `slot` (its place in the batch). A batch
    holds batch_tokens / padded_length texts, one at least, so a text longer than the budget
    is a batch of its own. Null lengths count as 0 and empty texts are packed like others.
    Texts of equal length may change places between runs only if their ids are equal.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("length")))
    histogram = rows.groupBy(rounded_length(F.col("length")).alias("length")).count().orderBy("length").toPandas()
    ends = best_boundaries(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets)
    padded = F.coalesce(*(F.when(F.col("length") <= end, F.lit(end)) for end in ends), F.lit(0)).cast("long")
    key = F.xxhash64("id", F.lit(seed))
    numbered = running_sum(
        rows.withColumns({"padded_length": padded, "key": key, "tie": F.monotonically_increasing_id(), "one": F.lit(1)}).withColumn(
            "block", hash_block(F.col("key"), blocks_for(int(histogram["count"].sum())))
        ),
        "padded_length", "block", ["key", "tie"], "one", "place",
    )
    texts = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    place = F.col("place") - 1
    return numbered.select(F.col("id").alias(id_col), "length", "padded_length", F.floor(place / texts).alias("batch"), (place % texts).cast("int").alias("slot"))
