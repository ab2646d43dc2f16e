"""Clusters of high and low counts among neighbouring areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard errors beyond which a cluster is unlikely by chance (95 %).
SIGNIFICANT = 1.96


def neighbouring_areas(polygons: DataFrame, decimals: int = 6) -> DataFrame:
    """Pairs (geoid, other) of areas whose rings share a vertex; each area is paired with itself too.

    Areas meet on equal coordinates, rounded to ``decimals``, so only those around one
    vertex are paired. An area of several features is one area."""
    vertices = polygons.select("geoid", F.explode(F.flatten("rings")).alias("p")).select(
        "geoid", *[F.round(F.col(f"p.{c}"), decimals).alias(c) for c in ("x", "y")]).distinct()
    shared = vertices.join(vertices.withColumnRenamed("geoid", "other"), ["x", "y"]).filter("geoid != other")
    own = polygons.select("geoid", F.col("geoid").alias("other")).distinct()
    return shared.select("geoid", "other").distinct().unionByName(own)


def hotspots(areas: DataFrame, neighbours: DataFrame, value: str) -> DataFrame:
    """Getis-Ord Gi* of each area: how far the sum over its neighbourhood is from what chance would give.

    ``areas`` has one row per geoid with a count; ``neighbours`` pairs them, each with itself
    included. ``z`` is null where all areas have one count, or all are neighbours. ``spot`` is
    'hot' or 'cold' where |z| is significant."""
    around = (neighbours.join(areas.select(F.col("geoid").alias("other"), value), "other")
              .groupBy("geoid").agg(F.count("*").alias("neighbours"), F.sum(value).alias("local")))
    totals = areas.agg(F.struct(F.count("*").alias("n"), F.avg(value).alias("m"), F.stddev_pop(value).alias("s"))
                       .alias("t")).scalar()
    out = areas.join(around, "geoid").withColumn("_t", totals)
    n, k = F.col("_t.n"), F.col("neighbours")
    spread = F.col("_t.s") * F.sqrt((n * k - k * k) / F.nullif(n - 1, F.lit(0)))
    z = F.round((F.col("local") - F.col("_t.m") * k) / F.nullif(spread, F.lit(0.0)), 6)
    spot = F.when(F.col("z") >= SIGNIFICANT, "hot").when(F.col("z") <= -SIGNIFICANT, "cold")
    return out.withColumn("z", z).select("geoid", value, "neighbours", "local", "z", spot.alias("spot"))
