"""Mix sources to target weights by weighted fair queueing.

The documents of a source queue up in a shuffled order, the whole source once more for every
repeat allowed. A copy's virtual finish time is the number of words its source has queued up
to and with it, divided by the source's weight. Taken in the order of finish times up to the
total budget, all sources advance in proportion to their weights, and the share of a source
that has run out goes to the others. What a source gives is a beginning of its queue, so
the whole mix is described by one cut for each source, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migrawave.llm.running import blocks_for, hash_block, running_sum
from migrawave.llm.tables import word_count, written

STRETCHES = 16
"""Stretches of virtual time for each block of rows; queues of unequal length crowd some of them."""


def cyclic_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """One row (source, weight) for each source by code point, null last, with `weights` repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def _targets(sizes: DataFrame, share: float, repeats: int) -> DataFrame:
    """Each source's share of the budget by weight, never above `repeats` times its size.

    Sources fill up in the order of size over weight. The level (words for each unit of
    weight) is what the full ones leave, divided by the weight of the others.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    full_size = F.coalesce(F.sum(F.col("source_size") * repeats).over(filling), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(share) - full_size) / open_weight
    levels = sizes.withColumn("level", level).withColumn("fills", F.col("level") * F.col("weight") >= F.col("source_size") * repeats)
    last = F.coalesce(F.min(F.when(~F.col("fills"), F.struct(F.col("source_size") / F.col("weight"), "source", "level"))).over(everything)["level"], F.lit(float("inf")))
    return levels.withColumn("target", F.least(F.col("weight") * last, F.col("source_size") * F.lit(float(repeats)))).drop("level", "fills")


def shuffle_key(identity: Column, seed: int) -> Column:
    return F.xxhash64(identity, F.lit(seed))


def source_cuts(sized: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """Where the mix cuts each source's queue.

    `sized` has source, key (the shuffled order) and size. Returns source, source_size,
    target, epochs (times that the whole source is taken) and cut (the last key taken once
    more; null for none).
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    known = weights.select(F.col("source").alias("__source"), "weight")
    sources = written(_targets(sizes.join(known, F.col("source").eqNullSafe(F.col("__source"))).drop("__source"), share, repeats))
    total = sources.agg(F.sum("rows"), F.sum("source_size"), F.max(F.col("target") / F.col("weight"))).first()
    rows, words, level = total[0] or 0, total[1] or 0, total[2] or 0.0
    budget, blocks = words * share, blocks_for(rows)

    queue = running_sum(sized.where("size > 0").withColumn("block", hash_block(F.col("key"), blocks)), "source", "block", ["key"], "size", "queued")
    facts = sources.select(F.col("source").alias("__source"), "source_size", "weight")
    copies = (
        queue.join(facts, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", (F.col("queued") + F.col("epoch") * F.col("source_size")) / F.col("weight"))
        .withColumn("stretch", F.floor(F.col("finish") / F.lit(level or 1.0) * (blocks * STRETCHES)))
        .select("source", "key", "size", "epoch", "finish", "stretch")
    )
    ranked = running_sum(copies, None, "stretch", ["finish", "source", "key"], "size", "mixed")
    ends = ranked.where(F.col("mixed") <= F.lit(budget)).groupBy("source").agg(F.max(F.struct("epoch", "key")).alias("end"))
    ends = ends.join(sized.where("size > 0").groupBy(F.col("source").alias("__source")).agg(F.max("key").alias("last_key")), F.col("source").eqNullSafe(F.col("__source")))
    whole = F.col("end.key") == F.col("last_key")
    ends = ends.select(
        F.col("source").alias("__source"), (F.col("end.epoch") + whole.cast("int")).alias("epochs"), F.when(~whole, F.col("end.key")).alias("cut")
    )
    joined = sources.join(ends, F.col("source").eqNullSafe(F.col("__source")), "left")
    return written(joined.select("source", "source_size", "target", F.coalesce("epochs", F.lit(0)).alias("epochs"), "cut"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document; adds columns to `docs`.

    The mix holds `share` times the words of `docs`, divided among the sources by `weights`
    (source, weight; a null source is a source); no document comes more than `repeats`
    times. Added are `size` (words), `source_size`, `target` (words the source should give),
    and `copies`. A source's words differ from its target by about one document. The order
    depends on ids and `seed` only, so reruns agree; rows equal in id are taken together.
    Null and empty texts have size 0 and are taken with their neighbours in the queue.
    Sources without a weight are left out. Columns of `docs` with these names are replaced.
    """
    base = docs.drop("size", "source_size", "target", "copies")
    row = F.struct(word_count(F.col(text_col)).alias("size"), shuffle_key(F.col(id_col), seed).alias("key"))
    sized = written(base.select(F.col(source_col).cast("string").alias("source"), row.alias("row")).select("source", "row.*"))
    return take(base.withColumn("size", word_count(F.col(text_col))), source_cuts(sized, weights, share, repeats), seed, id_col, source_col)


def take(docs: DataFrame, cuts: DataFrame, seed: int, id_col: str, source_col: str) -> DataFrame:
    """Add each document's source_size, target and copies from the cuts of its source."""
    cuts = cuts.select(F.col("source").alias("__source"), F.col("source_size").alias("__size"), F.col("target").alias("__target"), F.col("epochs").alias("__epochs"), F.col("cut").alias("__cut"))
    once_more = F.coalesce(shuffle_key(F.col(id_col), seed) <= F.col("__cut"), F.lit(False)).cast("int")
    return (
        docs.join(cuts, F.col(source_col).cast("string").eqNullSafe(F.col("__source")))
        .withColumns({"source_size": F.col("__size"), "target": F.col("__target"), "copies": F.col("__epochs") + once_more})
        .drop("__source", "__size", "__target", "__epochs", "__cut")
    )
