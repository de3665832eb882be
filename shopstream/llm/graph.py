"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.scratch import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges` (a, b long): the component is the
    smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node that it knows. The
    number of edges never grows and the number of rounds follows the logarithm
    of the longest path. A node with very many neighbours is only joined, never
    gathered, so adaptive execution can split it.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        handed = _to_smallest(both, both.where("b > a"))
        edges = checkpointed(_to_smallest(handed, handed))
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _to_smallest(neighbours: DataFrame, handed: DataFrame) -> DataFrame:
    """Link each node's `handed` neighbours, and the node itself, to its smallest neighbour."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = handed.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum of their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
