"""Connected components of a graph given as links between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``), root being its component's least node.

    In each round every node points to the least node beside it, all links are
    moved to where their ends point, and links within one node go.  Links from
    every node's neighbours to its least neighbour keep the component whole and
    at least halve distances, so the number of rounds follows the logarithm of
    the longest path.  Every step is a grouped minimum or a join, so a node
    with very many links is combined before it is shuffled.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct(), "links")
    while True:
        # Neighbours above a node move to its least neighbour, then those below do.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("root").alias("a"), "b").where("a < b").distinct())
        large = stored(large, "links")
        lower = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(lower, "b").select(
            F.col("root").alias("a"), F.when(F.col("a") == F.col("root"), F.col("b")).otherwise(F.col("a")).alias("b"))
        small = stored(small.where("a < b").distinct(), "links")
        # Done when every node that is not a root has one link, to a root.
        linked = small.groupBy("b").count()
        roots = small.select(F.col("a").alias("b")).distinct()
        if linked.where("count > 1").isEmpty() and linked.join(roots, "b", "left_semi").isEmpty():
            break
        edges = small
    found = small.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
