"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets form one class, so exact copies cost one row each. Different
sets meet in four steps:

1. Every set is cut into sections of the hash space, small enough that two sets above the
   threshold keep some section whole. Sets that share a section are candidates, and chains
   of candidates form clusters. Each size class has clusters of its own, which also take in
   the next smaller sets, so that a chain never runs on through all sizes.
2. Common phrases chain unlike sets, the more the more texts there are. Every set therefore
   has a few bytes of parities: for each of some bins, whether it holds an odd number of the
   n-grams. Two sets differ in at least as many n-grams as parities, so pairs with too many
   different parities can't be linked. The others form new clusters, of near copies only.
3. A cluster is dealt into chunks of bounded size. For every pair of chunks one task
   multiplies the sparse text-by-n-gram incidence matrix with its transpose, in column
   blocks, which accumulates the overlap counts; pairs below the bound that their sizes set
   are discarded. The task returns links in the form (text, smallest text linked with it),
   never all pairs.
4. Connected components of these links name each group by its smallest id.

Overlaps are counted exactly. A pair at the very threshold has no section in common with a
probability below one in ten million; for closer pairs it is far smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawave.llm.tables import written
from migrawave.llm.words import hash_shingles, hash_words, mix, text_slices
from migrawave.operators.graph import connected_components

SECTIONS = 40
"""Sections compared per text and size class."""
CHUNK_TEXTS = 2_000
CHUNK_NGRAMS = 4_000_000
"""Most texts and n-grams of a cluster that one side of a task holds."""
FILTER_BITS = 1 << 26
"""Bits of the filter that spares texts outside all clusters the shuffle; it never loses a member."""
COLUMN_BLOCK = 2_048
"""N-grams multiplied at a time."""


class Sections:
    """Cuts sorted n-gram sets into sections for one threshold."""

    def __init__(self, threshold: Fraction) -> None:
        # Linked sets lie in one size class or in neighbouring ones.
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(int(starts[-1] / threshold) + 1)
        self.starts = np.array(starts)
        # Most differences of a linked pair whose larger set is in the class, plus one.
        self.per_cut = [int(2 * (end - 1) * (1 - threshold) / (1 + threshold)) + 1 for end in starts[1:]]
        self.smallest = threshold / (1 - threshold) if threshold < 1 else float("inf")

    def hashes(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Section hashes for the set's own size class, then those for the next larger one.

        Without more sections than differences, some section is free of differences.
        Further cuts of the hash space serve small sets; empty sections say nothing and
        are left out. Sets below the smallest size reach the threshold with equal sets only.
        """
        if len(ngrams) < self.smallest:
            return np.empty(0, np.uint64), np.empty(0, np.uint64)
        size_class = int(np.searchsorted(self.starts, len(ngrams), "right")) - 1
        both = []
        for c in (size_class, size_class + 1):
            found = []
            per_cut = self.per_cut[c]
            for cut in range(-(-SECTIONS // per_cut)):
                values = np.sort(mix(ngrams + np.uint64(cut))) if cut else ngrams
                n = min(per_cut, SECTIONS - cut * per_cut)
                edges = np.arange(n + 1, dtype=np.uint64) * np.uint64((1 << 64) // per_cut)
                edges[n] = edges[n] if n < per_cut else np.uint64(2**64 - 1)
                at = np.searchsorted(values, edges)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])
                place = np.uint64(c << 32 | cut << 16) + np.arange(n, dtype=np.uint64)
                found.append(mix(sums[at[1:]] - sums[at[:-1]] + mix(place))[at[1:] > at[:-1]])
            both.append(np.concatenate(found))
        return both[0], both[1]


def _distinct_ngrams(part: pa.RecordBatch, k: int) -> tuple[list[np.ndarray], list[int | None]]:
    """Each text's sorted distinct n-grams, and the key that equal sets share: an even hash, or none for an empty set."""
    hashes, first = hash_shingles(hash_words(part.column("text")), k)
    sets = [np.unique(hashes[first[i] : first[i + 1]]) for i in range(part.num_rows)]
    return sets, [int(mix(x + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) & -2 if len(x) else None for x in sets]


def parities(ngrams: np.ndarray) -> bytes:
    """A bit for each of 2 to 4 times as many bins as n-grams, 64 at least: whether the bin holds an odd number of them."""
    bins = max(64, 1 << (2 * len(ngrams) - 1).bit_length()) if len(ngrams) else 64
    return np.packbits(np.bincount((ngrams & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1).tobytes()


def _sets(batches: Iterator[pa.RecordBatch], k: int, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Size, key, parities and sections of every set; of equal sets in a task, only the first brings sections."""
    cut, seen, none = Sections(threshold), set(), np.empty(0, np.uint64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets, keys = _distinct_ngrams(part, k)
            sections = []
            for ngrams, key in zip(sets, keys):
                sections.append((none, none) if key in seen else cut.hashes(ngrams))
                seen.add(key)
            own, larger = (pa.array([x[i].view(np.int64) for x in sections], pa.list_(pa.int64())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array([parities(x) for x in sets], pa.binary()),
                    own,
                    larger,
                ],
                ["id", "n_shingles", "set_key", "parities", "own", "larger"],
            )


def _member_sets(batches: Iterator[pa.RecordBatch], k: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """N-gram sets of the texts whose bit is set: all members of clusters, and few others."""
    for batch in batches:
        bit = batch.column("bit").to_numpy(zero_copy_only=False)
        batch = batch.filter(pa.array((bitmap[bit >> 3] >> (bit & 7)) & 1 == 1)).drop_columns(["bit"])
        for part in text_slices(batch, "text"):
            sets, keys = _distinct_ngrams(part, k)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(keys, pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "set_key", "ngrams"]
            )


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A bit for each id, at the place that _bit gives; 8 MB for any number of ids."""
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    parts = ids.groupBy(F.bitmap_bucket_number(_bit("id") + 1).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit("id") + 1)).alias("bits"))
    for n, bits in parts.collect():
        out[(n - 1) * len(bits) : n * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right one.

    The product of two incidence matrices, accumulated over blocks of the n-grams that
    occur on both sides.
    """
    out = np.zeros((len(left), len(right)), np.float32)
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    for at in range(0, len(shared), COLUMN_BLOCK):
        block = shared[at : at + COLUMN_BLOCK]
        sides = []
        for sets in (left, right):
            incidence = np.zeros((len(sets), len(block)), np.float32)
            for row, ngrams in enumerate(sets):
                own = ngrams[np.searchsorted(ngrams, block[0]) : np.searchsorted(ngrams, block[-1], "right")]
                column = np.minimum(np.searchsorted(block, own), len(block) - 1)
                incidence[row, column[block[column] == own]] = 1
            sides.append(incidence)
        out += sides[0] @ sides[1].T
    return out


def different_parities(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """How many parities of every left set differ from those of every right one; never more than n-grams differ.

    Sets with more bins are folded to the fewest: a bin's parity is that of the sum of the bins it takes in.
    """
    width = min(len(x) for side in (left, right) for x in side)
    sides = [np.array([np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, width)) for x in side]) for side in (left, right)]
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, width, COLUMN_BLOCK // 8):
        low, high = (np.unpackbits(side[:, at : at + COLUMN_BLOCK // 8], axis=1).astype(np.float32) for side in sides)
        out += low.sum(axis=1)[:, None] + high.sum(axis=1)[None, :] - 2 * (low @ high.T)
    return out


def _sides(pdf: pd.DataFrame) -> list[pd.DataFrame]:
    return [pdf[pdf["chunk"] == pdf[side]] for side in ("low", "high")]


def _least_linked(keys: list[np.ndarray], link: np.ndarray) -> pd.DataFrame:
    """Sets of one pair of chunks that have a link, each with the smallest key it is connected to in here."""
    link &= keys[0][:, None] != keys[1][None, :]
    linked = [link.any(axis=1), link.any(axis=0)]
    link = link[linked[0]][:, linked[1]]
    keys = [k[x] for k, x in zip(keys, linked)]
    far = np.iinfo(np.int64).max
    labels = keys
    while link.size:
        low = np.minimum(labels[0], np.where(link, labels[1][None, :], far).min(axis=1))
        high = np.minimum(labels[1], np.where(link, low[:, None], far).min(axis=0))
        if (low == labels[0]).all() and (high == labels[1]).all():
            break
        labels = [low, high]
    return pd.DataFrame({"node": np.concatenate(keys), "group": np.concatenate(labels)}).astype("int64").drop_duplicates()


def _near(pdf: pd.DataFrame, threshold: Fraction) -> pd.DataFrame:
    """Links between the sets of one pair of chunks that their parities don't rule out."""
    sides = _sides(pdf)
    if sides[0].empty or sides[1].empty:
        return pd.DataFrame({"node": [], "group": []}).astype("int64")
    differ = different_parities(*(list(side["parities"]) for side in sides))
    share = (1 - threshold) / (1 + threshold)
    # Linked sets differ in at most this share of the sum of their sizes.
    sizes = [side["size"].to_numpy() * share.numerator for side in sides]
    link = share.denominator * differ.astype(np.float64) <= sizes[0][:, None] + sizes[1][None, :]
    return _least_linked([side["set_key"].to_numpy() for side in sides], link)


def _linked(pdf: pd.DataFrame, threshold: Fraction) -> pd.DataFrame:
    """Links between the sets of one pair of chunks."""
    sides = _sides(pdf)
    sets = [[np.frombuffer(x, np.uint64) for x in side["ngrams"]] for side in sides]
    if not sets[0] or not sets[1]:
        return pd.DataFrame({"node": [], "group": []}).astype("int64")
    both = overlaps(*sets).astype(np.float64)
    union = np.array([len(x) for x in sets[0]])[:, None] + np.array([len(x) for x in sets[1]])[None, :] - both
    link = threshold.denominator * both >= threshold.numerator * union
    return _least_linked([side["set_key"].to_numpy() for side in sides], link)


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """Clusters (set_key, cluster) of sets chained by common sections; a set is in two at most.

    A set takes part in its own size class under its key, and in the next larger class under
    the odd number after it. A section held by smaller sets only is left to their own class.
    """
    at = lambda column, odd: sets.where("set_key is not null").select(F.col("set_key").bitwiseOR(F.lit(odd)).alias("node"), F.explode(column).alias("section"))
    sections = at("own", 0).unionAll(at("larger", 1))
    # Reduced per section before the shuffle, so a section that very many sets hold is one row of the join.
    lowest = sections.groupBy("section").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min(F.col("node").bitwiseAND(F.lit(1))).alias("odd"))
    shared = sections.join(lowest.where("low != high and odd = 0"), "section")
    # All sets of a section meet at its lowest one. A set keeps only its link to the least of
    # these; the others, few and common to all near copies, are linked to that one instead.
    met = written(shared.select("node", "low").distinct())
    least = F.min("low").over(Window.partitionBy("node"))
    links = met.groupBy("node").agg(F.min("low").alias("group")).unionAll(met.select(F.col("low").alias("node"), least.alias("group")).distinct())
    clusters = connected_components(links)
    return clusters.select(F.col("node").bitwiseAND(F.lit(-2)).alias("set_key"), F.col("component").alias("cluster"))


def _with_chunks(members: DataFrame) -> DataFrame:
    """Cluster members with the number of chunks that their cluster is dealt into."""
    needed = F.greatest(F.ceil(F.count("*") / CHUNK_TEXTS), F.ceil(F.sum("size") / CHUNK_NGRAMS))
    return members.join(members.groupBy("cluster").agg(needed.alias("chunks")), "cluster")


def _in_pairs(members: DataFrame, *columns: str) -> DataFrame:
    """Each member once for every pair of chunks that its own chunk is in."""
    dealt = members.withColumn("chunk", F.pmod(F.xxhash64("set_key"), "chunks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    return dealt.select("set_key", "cluster", "chunk", *columns, F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))


def near_clusters(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Clusters (set_key, cluster) of the candidates chained by pairs that their parities don't rule out.

    `members` has set_key, cluster, size and parities. No link of the threshold is lost; a set is in one cluster at most.
    """
    pairs = _in_pairs(_with_chunks(members), "size", "parities").groupBy("cluster", "low", "high")
    near = connected_components(pairs.applyInPandas(lambda pdf: _near(pdf, threshold), "node long, group long"))
    return near.select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: Fraction = Fraction(8, 10), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts linked by a Jaccard similarity of word n-grams of at least `threshold`.

    Returns one row per input row: the id column, `n_shingles` (distinct n-grams) and
    `component_id`, the smallest id reachable by links, itself included. A text shorter than
    `shingle_words` words counts as one n-gram. Texts without words, null ones included,
    have no n-grams and stay alone. Repeated rows come back repeated; a row whose id is null
    takes the group of its text, or null if no other row has that text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "id long, n_shingles long, set_key long, parities binary, own array<long>, larger array<long>"
    sets = written(rows.mapInArrow(lambda x: _sets(x, shingle_words, threshold), schema))
    named_sets = sets.where("set_key is not null and id is not null")
    classes = written(named_sets.groupBy("set_key").agg(F.min("id").alias("class_id"), F.max("n_shingles").alias("size"), F.max("parities").alias("parities")))
    candidates = written(candidate_clusters(sets).join(classes, "set_key"))
    members = written(near_clusters(candidates, threshold).join(classes.drop("parities"), "set_key"))
    bitmap = _bitmap(members.select(F.col("class_id").alias("id")))
    member_sets = rows.withColumn("bit", F.coalesce(_bit("id"), F.lit(0))).mapInArrow(
        lambda x: _member_sets(x, shingle_words, bitmap), "id long, set_key long, ngrams binary"
    )
    chunked = _in_pairs(_with_chunks(members).withColumnRenamed("class_id", "id").join(member_sets, ["id", "set_key"]), "ngrams")
    links = chunked.groupBy("cluster", "low", "high").applyInPandas(lambda pdf: _linked(pdf, threshold), "node long, group long")

    groups = connected_components(links).select(F.col("node").alias("set_key"), "component").join(classes, "set_key")
    names = groups.groupBy("component").agg(F.min("class_id").alias("component_id"))
    linked = groups.join(names, "component").select("set_key", "component_id")
    named = written(classes.join(linked, "set_key", "left").select("set_key", F.coalesce("component_id", "class_id").alias("component_id")))
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return sets.join(named, "set_key", "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
