"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from outlay.llm.scratch import Scratch


def _all_hang_on_roots(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root hangs on another."""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("up")).union(edges.select("root", F.lit(0)))
    counted = ends.groupBy("end").agg(F.sum("up").alias("roots"), F.min("up").alias("least"))
    return counted.where("roots > 1 or (roots = 1 and least = 0)").count() == 0


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """For every node of the edges (a, b): node, root, where root is the component's smallest node.

    Alternates large-star and small-star steps: each hangs a node's neighbours
    on the smallest of them, until every node hangs on its root. Neighbours
    are reduced to their minimum before the shuffle, so hubs stay cheap.
    """
    current = scratch.store(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while not _all_hang_on_roots(current):
        both = current.union(current.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        following = scratch.store(small.union(low).distinct())
        scratch.drop(current)
        current = following
    return current
