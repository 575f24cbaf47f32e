"""Iterative graph operators: transitive closure and connected components.

Both run a short driver-side loop of DataFrame rounds (one join and one
aggregation each) and stop when a round adds nothing. Every round is
checkpointed to the session's checkpoint folder, which cuts the lineage so
later rounds and lost executors never replay earlier ones. Closures and labels
only grow or shrink within a finite set, so the loops end for any input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (ancestor, descendant, depth) pairs joined by a path of one or more edges.

    `edges` has columns `src` and `dst`; repeated edges count once. `depth` is the
    length of the shortest path. Semi-naive evaluation: each round extends only
    the pairs found in the previous round by one edge and keeps the pairs not
    seen before, so a node on a cycle is listed with itself and the loop ends.
    """
    e = edges.select(F.col("src").alias("__e_src"), F.col("dst").alias("__e_dst")).distinct().checkpoint()
    frontier = e.select(
        F.col("__e_src").alias("ancestor"), F.col("__e_dst").alias("descendant"), F.lit(1).alias("depth")
    ).checkpoint()
    found = frontier
    while True:
        step = frontier.join(e, frontier["descendant"] == e["__e_src"], "inner").select(
            "ancestor", F.col("__e_dst").alias("descendant"), (F.col("depth") + 1).alias("depth")
        )
        step = step.groupBy("ancestor", "descendant").agg(F.min("depth").alias("depth"))
        new = step.join(found, ["ancestor", "descendant"], "left_anti").checkpoint()
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        frontier = new


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    `links` has columns `node` and `group`: two nodes are connected when they
    share a group. Returns (node, component) with the component named by its
    smallest node. Min-label propagation over the node-group graph, with a
    pointer-jumping step each round (a node takes its label's label), which
    shortens long chains to a logarithmic number of rounds.
    """
    every = links.where(F.col("node").isNotNull() & F.col("group").isNotNull()).select("node", "group").distinct().checkpoint()
    # A group with one node links nothing, so only the others take part in the rounds.
    shared = every.groupBy("group").count().where("count > 1").select("group")
    pairs = every.join(shared, "group", "left_semi").checkpoint()
    labels = pairs.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    alone = every.select("node").distinct().join(labels, "node", "left_anti").withColumn("component", F.col("node"))
    while True:
        by_group = (
            pairs.join(labels, "node")
            .groupBy("group")
            .agg(F.min("label").alias("group_label"))
        )
        proposed = (
            pairs.join(by_group, "group")
            .groupBy("node")
            .agg(F.min("group_label").alias("proposed"))
        )
        step = labels.join(proposed, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label")
        )
        hop = step.select(F.col("node").alias("__hop_node"), F.col("label").alias("__hop_label"))
        jumped = step.join(hop, step["label"] == hop["__hop_node"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("__hop_label"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "__old"), "node").where(F.col("label") != F.col("__old"))
        labels = jumped
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component").unionByName(alone)
