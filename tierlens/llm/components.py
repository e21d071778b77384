"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a``, ``b``) with the smallest node it reaches.

    Alternating star contraction: each round re-hangs larger, then smaller
    neighbours on a node's smallest neighbour until only stars are left, which
    takes about log(n) rounds. Only smallest neighbours are aggregated, never
    lists of neighbours, so a node with very many edges does no harm. Rounds
    are checkpointed. Returns ``id`` and ``component``, one row per node.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
