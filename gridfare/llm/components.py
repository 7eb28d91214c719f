"""Connected components of a graph that is only ever held as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its least node.

    Alternates two rewirings until nothing changes: every larger neighbour of a node is linked
    to the node's least neighbour, then every smaller one is. The graph ends as one star per
    component, after a number of rounds that grows with the logarithm of its size. Each round is
    written to the shared folder and joined by shuffles, so the driver never holds a part of the graph. Self-links, repeated edges and NULL ends are ignored, so a node
    with no other link does not appear.
    """
    edges = saved(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _relink(both, both.where("b > a"))
        edges = saved(_relink(edges, edges), state[0])
        if (new := _state(edges)) == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _relink(links: DataFrame, moved: DataFrame) -> DataFrame:
    """Links the ``b`` of each row in ``moved``, and each node itself, to the least node around ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    ends = moved.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return ends.unionByName(own).where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
