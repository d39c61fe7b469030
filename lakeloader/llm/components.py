"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import saved

# A pass has several shuffles. A small graph goes through them in few tasks,
# as each task costs time and files whatever it holds.
ROWS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is
    the smallest node id that can be reached.

    Each pass first hangs every larger neighbour of a node on the smallest
    node it knows, then does the same with the smaller neighbours. The links
    turn into stars around the smallest nodes in a number of passes that
    grows with the logarithm of the longest path. A node's neighbours are
    only ever reduced to their minimum, so a node with very many is no hot
    spot.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, state = None, (edges.count(),)
    while state != before:
        before, tasks = state, state[0] // ROWS_PER_TASK + 1
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = hung.coalesce(tasks).distinct().coalesce(tasks)
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(low, "a").coalesce(tasks)
        edges = saved(
            hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(hung.select("a", F.col("low").alias("b"))).coalesce(tasks).distinct().coalesce(tasks)
        )
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
