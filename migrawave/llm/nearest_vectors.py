"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are dealt to inverted lists around centres fitted on a sample. From each list's size and spread
follows how many of its vectors a query can expect among its nearest, and the query probes lists until
few are left to be missed: a handful where vectors form clusters, many where they don't.

The most promising group of neighbouring lists is searched first. It gives each query a score to beat, and the
other lists return only what reaches it. In each list, rotated vectors are compared in blocks of columns: after each block, the distance so
far gives an estimate of the whole one, and candidates that a hypothesis test finds too far are abandoned.
Survivors are ranked by their exact inner product.

Inner products become distances by one more dimension that brings all vectors to one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from migrawave.llm.tables import written

LISTS_PER_ROOT = 4
"""Lists for the square root of the number of vectors: both lists and their lengths grow with the table."""
SAMPLE = 20_000
"""Vectors that the centres are fitted on, or SAMPLE_PER_LIST for each list if these are more; all vectors are indexed."""
SAMPLE_PER_LIST = 16
MISSED = 0.04
"""Share of a query's nearest vectors that may be expected in the lists it leaves out."""
LEAST_ROWS = 40
"""Least number of vectors searched for each neighbour wanted; small tables are searched whole."""
COLUMN_BLOCK = 16
DOUBT = 2.1
"""Width of the test, in standard deviations of the estimate; wider abandons less and finds more."""
PART_ROWS = 5_000
"""Vectors, and queries, that one task compares at a time; lists near each other are compared together."""
PAIRS = 250_000
"""Pairs of vectors compared at once."""


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors (id, vector) that take part: not null or zero, all components finite, of the most frequent length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Add the dimension that brings every vector to the length of the longest."""
    return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1, keepdims=True), 0))])


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spaced start vectors; an empty centre stays where it is."""
    centres = sample[np.linspace(0, len(sample) - 1, min(lists, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_centres(sample, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        sums = np.add.reduceat(sample[order], np.minimum(np.cumsum(sizes) - sizes, len(sample) - 1))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector."""
    sizes = (centres**2).sum(axis=1)
    return np.concatenate([(sizes - 2 * x[at : at + 2_000] @ centres.T).argmin(axis=1) for at in range(0, len(x), 2_000)])


def normal_share(z: np.ndarray) -> np.ndarray:
    """Share of a normal distribution below z standard deviations, to about 0.0002."""
    z = np.clip(z, -8, 8)
    return 1 / (1 + np.exp(-(1.5976 * z + 0.07056 * z**3)))


@dataclass
class Lists:
    """Centres of the lists, the group of neighbouring lists that each belongs to, and what each list holds."""

    centres: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray | None = None
    spread: np.ndarray | None = None
    spread_variance: np.ndarray | None = None

    def to_probe(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each lifted query, the lists to search first and those to search then."""
        apart = np.maximum((queries**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * queries @ self.centres.T, 0)
        # Squared distances between a query and a list's vectors spread normally around the centre's plus the list's own spread.
        mean = apart + self.spread
        deviation = np.sqrt(4 * apart * self.spread / queries.shape[1] + self.spread_variance + 1e-12)
        within = lambda limit: self.sizes * normal_share((limit[:, None] - mean) / deviation)
        low, high = np.zeros(len(queries)), (mean + 8 * deviation).max(axis=1)
        for _ in range(25):  # find the distance within which k vectors and the query itself can be expected
            middle = (low + high) / 2
            few = within(middle).sum(axis=1) < k + 1
            low, high = np.where(few, middle, low), np.where(few, high, middle)
        expected = within(high)
        order = np.argsort(-expected / np.maximum(self.sizes, 1), axis=1, kind="stable")
        left = 1 - np.cumsum(np.take_along_axis(expected, order, 1), axis=1) / expected.sum(axis=1, keepdims=True)
        searched = np.cumsum(self.sizes[order], axis=1)
        n_probed = np.maximum((left > MISSED).sum(axis=1), (searched < LEAST_ROWS * k).sum(axis=1)) + 1
        for lists, n, worth in zip(order, n_probed, expected):
            probed = lists[:n]
            groups = self.groups[probed]
            best = groups == np.bincount(groups, worth[probed]).argmax()
            yield probed[best], probed[~best]


def _assign(batches: Iterator[pa.RecordBatch], lists: Lists, longest: float) -> Iterator[pa.RecordBatch]:
    """Add each vector's list, its group and its squared distance from the centre."""
    for batch in batches:
        x = lifted(_matrix(batch.column("vector"), batch.num_rows), longest)
        found = nearest_centres(x, lists.centres) if len(x) else np.zeros(0, int)
        columns = {"list": found.astype(np.int32), "group": lists.groups[found], "apart": ((x - lists.centres[found]) ** 2).sum(axis=1)}
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns.values())], [*batch.schema.names, *columns])


def _probe(batches: Iterator[pa.RecordBatch], lists: Lists, k: int, then: bool) -> Iterator[pa.RecordBatch]:
    """One row for each query and group of lists, with the lists to search there, first or then."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            x = _matrix(part.column("vector"), part.num_rows)
            rows, groups, chosen = [], [], []
            for row, probed in enumerate(lists.to_probe(np.hstack([x, np.zeros((len(x), 1))]), k)):
                group = lists.groups[probed[then]]
                for g in np.unique(group):
                    rows.append(row)
                    groups.append(g)
                    chosen.append(probed[then][group == g])
            copied = part.take(pa.array(rows, pa.int64()))
            yield copied.append_column("group", pa.array(groups, pa.int32())).append_column("lists", pa.array(chosen, pa.list_(pa.int32())))


def survivors(queries: np.ndarray, candidates: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a query and a candidate whose squared distance may be within the query's limit.

    Both are rotated alike, so that any columns are a fair sample of all.
    """
    total = queries.shape[1]
    allowed = lambda limit, seen: limit * (seen / total) * (1 + DOUBT / sqrt(seen)) ** 2 if seen < total else limit * (1 + 1e-9) + 1e-9
    seen = min(COLUMN_BLOCK, total)
    a, b = queries[:, :seen], candidates[:, :seen]
    apart = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    q, c = np.nonzero(apart <= allowed(limits, seen)[:, None])
    apart = apart[q, c]
    while seen < total:
        block = slice(seen, seen + COLUMN_BLOCK)
        apart += ((queries[:, block][q] - candidates[:, block][c]) ** 2).sum(axis=1)
        seen = min(seen + COLUMN_BLOCK, total)
        stays = apart <= allowed(limits[q], seen)
        q, c, apart = q[stays], c[stays], apart[stays]
    return q, c


def _compare(pdf: pd.DataFrame, rotation: np.ndarray, longest: float, k: int) -> pd.DataFrame:
    """The k best candidates in one part of a group of lists for every query that probes it, if they reach its score to beat."""
    queries, candidates = pdf[pdf["lists"].notna()], pdf[pdf["lists"].isna()].sort_values("list")
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    if not len(queries) or not len(candidates):
        return empty
    x, ids, of_list = np.stack(candidates["vector"]), candidates["id"].to_numpy(np.int64), candidates["list"].to_numpy()
    q, query_ids, beat = np.stack(queries["vector"]), queries["id"].to_numpy(np.int64), queries["beat"].fillna(-np.inf).to_numpy()
    limits = (q**2).sum(axis=1) + longest**2 - 2 * beat
    rotated, turned = lifted(x, longest) @ rotation, np.hstack([q, np.zeros((len(q), 1))]) @ rotation
    probed = np.concatenate(queries["lists"].to_list())
    order = np.argsort(probed, kind="stable")
    asking = np.repeat(np.arange(len(q)), queries["lists"].map(len))[order]
    found = []
    for name in np.unique(of_list):
        start, end = np.searchsorted(of_list, [name, name + 1])
        these = asking[slice(*np.searchsorted(probed[order], [name, name + 1]))]
        step = max(1, PAIRS // (end - start))
        for at in range(0, len(these), step):
            some = these[at : at + step]
            a, b = survivors(turned[some], rotated[start:end], limits[some])
            a, b = some[a], b + start
            scores = (x[b] * q[a]).sum(axis=1)
            good = (scores >= beat[a]) & (ids[b] != query_ids[a])
            found.append(pd.DataFrame({"query_id": query_ids[a[good]], "vec_id": ids[b[good]], "score": scores[good]}))
    if not found:
        return empty
    best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return best.groupby("query_id").head(k)


def _search(placed: DataFrame, probing: DataFrame, rotation: np.ndarray, longest: float, k: int) -> DataFrame:
    """Compare queries (id, vector, beat, group, lists) with the vectors of their lists.

    A group with many vectors or queries is compared in parts, every part of one with every part of the other.
    """
    parts = lambda df, name: df.groupBy("group").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))
    sizes = written(parts(placed, "vector_parts").join(parts(probing, "query_parts"), "group"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    own = lambda *rest: [F.col("group"), F.col("id"), F.col("vector"), *rest]
    no_query, no_vector = (F.lit(None).cast("double").alias("beat"), F.lit(None).cast("array<int>").alias("lists")), F.lit(None).cast("int").alias("list")
    both = (
        placed.join(sizes, "group").select(*own(F.col("list"), *no_query), place("vector_parts").alias("a"), spread("query_parts").alias("b"))
        .unionByName(probing.join(sizes, "group").select(*own(no_vector, "beat", "lists"), spread("vector_parts").alias("a"), place("query_parts").alias("b")))
    )
    return both.groupBy("group", "a", "b").applyInPandas(lambda pdf: _compare(pdf, rotation, longest, k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find the k vectors with the largest inner product for each query.

    Returns query_id, rank (from 1), vec_id and score (in double precision), nearest first,
    ties to the smaller vec_id; a query never finds its own id. Vectors that are null, zero or
    not finite take no part, nor do those of another length than most. Of equal vectors only
    the k + 1 with the smallest ids can be among the nearest, so only these are searched.
    """
    rows = written(usable(vectors, id_col, vector_col))
    asked = written(usable(queries, id_col, vector_col).join(rows.select(F.size("vector").alias("n")).limit(1), F.size("vector") == F.col("n"), "left_semi"))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = written(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x, F.sqrt)
    count, longest = rows.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_lists = min(count, ceil(LISTS_PER_ROOT * sqrt(count)))
    sample = rows.orderBy(F.xxhash64("id")).limit(max(SAMPLE, SAMPLE_PER_LIST * n_lists)).select("vector").toArrow()
    centres = fit_centres(lifted(_matrix(sample.column("vector").combine_chunks(), sample.num_rows), longest), n_lists)
    neighbourhoods = fit_centres(centres, min(len(centres), ceil(count / PART_ROWS)))
    lists = Lists(centres, nearest_centres(centres, neighbourhoods).astype(np.int32))
    rotation = np.linalg.qr(np.random.default_rng(0).standard_normal((centres.shape[1],) * 2))[0]

    placed = written(rows.mapInArrow(lambda x: _assign(x, lists, longest), "id long, vector array<double>, list int, group int, apart double"))
    held = placed.groupBy("list").agg(F.count("*").alias("n"), F.avg("apart").alias("mean"), F.var_pop("apart").alias("variance")).toArrow()
    contents = np.zeros((3, len(centres)))
    contents[:, held.column("list").to_numpy()] = [held.column(x).to_numpy() for x in ("n", "mean", "variance")]
    filled = Lists(centres, lists.groups, *contents)

    probing = lambda df, then: written(df.mapInArrow(lambda x: _probe(x, filled, k, then), "id long, vector array<double>, beat double, group int, lists array<int>"))
    first = written(_best(_search(placed, probing(asked.withColumn("beat", F.lit(None).cast("double")), False), rotation, longest, k), k))
    to_beat = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("beat"))
    more = _search(placed, probing(asked.join(to_beat, "id", "left").select("id", "vector", "beat"), True), rotation, longest, k)
    return _best(first.drop("rank").unionByName(more), k)
