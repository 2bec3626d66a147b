"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.llm.common import join_hot


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an edge table.

    ``edges`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``root``, one row per node that has an edge to another node.  Null ends and
    loops are ignored and repeated edges count once.

    Alternates the "large star" and "small star" steps (Kiveris et al., 2014):
    each links neighbours to the smallest node seen so far, until the edges are
    stars around the roots.  That takes a number of rounds that grows with the
    logarithm of the graph, never holds a component in one task, and each round
    is checkpointed so that a lost executor costs one round at most.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = _small_star(_large_star(current)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return join_hot(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = join_hot(edges, least, ["a"]).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()
