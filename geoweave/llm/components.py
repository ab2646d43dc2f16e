"""Connected components of large graphs, one star contraction after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with the least node it is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node it knows. Each step
    aggregates and joins edge rows, whose number never grows, so a node with very
    many neighbours is reduced map-side and its rows may be split over tasks.
    The number of steps grows with the logarithm of the longest path. Returns
    ``node`` and ``component``; nodes that occur in no edge between different
    nodes are absent."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
                            .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
