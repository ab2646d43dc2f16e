"""Spatial jobs: point layers, projections, overlays, buffers and distance joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geometry import is_missing
from geoweave.operators import maps, pieces, spatial, tables
from geoweave.session import materialize, run_dir
from geoweave.sources.tables import Tables

# Expected box of the data (California): lon -124..-114, lat 32..42, ends inclusive.
CALIFORNIA_BOX = (-124.0, 32.0, -114.0, 42.0)


def make_point_layer(spark: SparkSession, data_dir: str, crs: int = 4326) -> DataFrame:
    """Schools as a point layer in a declared CRS; coordinates unchanged."""
    layer = spatial.make_point_layer(Tables(spark, data_dir).schools, "lon", "lat", crs)
    return layer.select("site_id", "x", "y", F.lit(crs).alias("crs"))


def reproject_layer(spark: SparkSession, data_dir: str, to_crs: int = 32610) -> DataFrame:
    """Address points from EPSG:4326 degrees to a metric projection: UTM zone 10N
    (EPSG:32610, the default) or California Albers (EPSG:3310)."""
    p = Tables(spark, data_dir).address_points
    out = spatial.reproject_points(p, "lon", "lat", 4326, to_crs, "easting", "northing")
    return out.select("ref_id", "easting", "northing")


def overlay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address point with the district containing it (lowest feature_id), or nulls."""
    t = Tables(spark, data_dir)
    districts = t.area_polygons.filter(F.col("layer") == "district")
    out = spatial.overlay_points(t.address_points.select("ref_id", "lon", "lat"), districts, ["name"])
    return out.select("ref_id", "feature_id", "name")


def assign_fips(spark: SparkSession, data_dir: str, vintage: int = 2010) -> DataFrame:
    """2010 tract and block codes of every address point."""
    t = Tables(spark, data_dir)
    out = spatial.assign_fips(t.address_points.select("ref_id", "lon", "lat"), t.area_polygons, vintage)
    return out.select("ref_id", "tract_geoid", "block_geoid")


def assign_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """2000 and 2010 tract codes of every address point and whether they differ."""
    t = Tables(spark, data_dir)
    out = spatial.assign_vintages(t.address_points.select("ref_id", "lon", "lat"), t.area_polygons)
    return out.select("ref_id", "tract_2000", "tract_2010", "changed")


def buffer_points(spark: SparkSession, data_dir: str, radius: float = 305.0) -> DataFrame:
    """Twenty-sided school zones of ``radius`` metres in UTM zone 10N."""
    out = spatial.buffer_points(Tables(spark, data_dir).schools, radius)
    return out.select("site_id", "site", "ring")


def proximity_join(spark: SparkSession, data_dir: str, radius: float = 305.0) -> DataFrame:
    """Nearest school within ``radius`` metres of each address point, or the out-of-zone label."""
    t = Tables(spark, data_dir)
    out = spatial.proximity_join(t.address_points.select("ref_id", "lon", "lat"), t.schools, radius)
    return out.select("ref_id", F.col("school_site_id").alias("site_id"), F.col("school_site").alias("site"),
                      "distance_m", "zone")


def polygon_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polygon flattened to ordered vertices with its attributes."""
    return spatial.polygon_vertices(Tables(spark, data_dir).area_polygons, ["geoid", "name"])


def polygon_pieces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rings of every polygon sorted into pieces with their own holes, each measured.

    Every feature is also written as a GeoJSON line, as a MultiPolygon if it has several pieces."""
    out_dir = out_dir or run_dir(spark, "polygon_features")
    polygons = Tables(spark, data_dir).area_polygons.select("feature_id", "layer", "geoid", "name", "rings")
    found = materialize(pieces.polygon_pieces(polygons), "pieces")
    shapes = polygons.drop("rings").join(pieces.map_shapes(found), "feature_id", "left")
    maps.features(shapes, "areas", "feature_id", maps.polygon_geometry(F.col("shape")), F.col("name"), F.lit(None).cast("string"),
                  ["layer", "geoid"]).select("feature").write.text(out_dir)
    return found.select("feature_id", "layer", "geoid", "name", "piece", "holes", "area_m2", "rings")


def count_by_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address points per district name; empty districts show zero."""
    t = Tables(spark, data_dir)
    districts = t.area_polygons.filter(F.col("layer") == "district")
    assigned = spatial.overlay_points(t.address_points.select("ref_id", "lon", "lat"), districts, ["name"])
    return tables.count_by_name(assigned, districts)


def layer_center_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and coordinate range of the address points."""
    return tables.layer_center_extent(Tables(spark, data_dir).address_points)


def flag_out_of_bounds(spark: SparkSession, data_dir: str, box: tuple = CALIFORNIA_BOX) -> DataFrame:
    """Schools flagged missing, invalid, outside the expected box or ok."""
    minx, miny, maxx, maxy = box
    s = Tables(spark, data_dir).schools
    lon, lat = F.col("lon"), F.col("lat")
    flag = (F.when(is_missing(lon) | is_missing(lat), "missing")
             .when((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90), "invalid")
             .when((lon < minx) | (lon > maxx) | (lat < miny) | (lat > maxy), "outside_box")
             .otherwise("ok"))
    return s.select("site_id", "lon", "lat", flag.alias("flag"))


def range_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points no street range covers; ranges with wrong parity or descending order."""
    t = Tables(spark, data_dir)
    return tables.range_coverage_check(t.address_points, t.street_segments)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the input tables registered as views under their own names.
# Containment is brute force over every polygon edge that spans the point's
# latitude, independent of the grid join the jobs use.

def _containing_sql(polygon_filter: str) -> str:
    return f"""
WITH r AS (SELECT feature_id, layer, vintage, geoid, name, unnest(rings) AS ring
           FROM area_polygons WHERE {polygon_filter}),
i AS (SELECT *, unnest(range(1, len(ring))) AS k FROM r),
e AS (SELECT feature_id, layer, vintage, geoid, name, ring[k].x AS x1, ring[k].y AS y1,
             ring[k + 1].x AS x2, ring[k + 1].y AS y2 FROM i),
p AS (SELECT ref_id, lon AS px, lat AS py FROM address_points
      WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)),
pe AS (SELECT p.ref_id, e.feature_id, e.layer, e.vintage, e.geoid, e.name,
              ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
               AND px BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_edge,
              CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (x2 - x1) * (py - y1) / (y2 - y1)
                   THEN 1 ELSE 0 END AS crosses
       FROM p JOIN e ON p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
SELECT ref_id, feature_id, layer, vintage, geoid, name FROM pe
GROUP BY ALL HAVING bool_or(on_edge) OR sum(crosses) % 2 = 1
"""


DISTRICT_OF_POINTS_SQL = f"""
WITH c AS ({_containing_sql("layer = 'district'")}),
b AS (SELECT ref_id, min(feature_id) AS feature_id FROM c GROUP BY ref_id)
SELECT p.ref_id, b.feature_id, a.name
FROM address_points p LEFT JOIN b USING (ref_id) LEFT JOIN area_polygons a ON a.feature_id = b.feature_id
"""

TRACT_AND_BLOCK_OF_POINTS_SQL = f"""
WITH c AS ({_containing_sql("vintage = 2010 AND layer IN ('tract', 'block')")}),
b AS (SELECT ref_id, layer, min(feature_id) AS feature_id FROM c GROUP BY ALL)
SELECT p.ref_id, t.geoid AS tract_geoid, k.geoid AS block_geoid
FROM address_points p
LEFT JOIN (SELECT b.ref_id, a.geoid FROM b JOIN area_polygons a USING (feature_id) WHERE b.layer = 'tract') t
  USING (ref_id)
LEFT JOIN (SELECT b.ref_id, a.geoid FROM b JOIN area_polygons a USING (feature_id) WHERE b.layer = 'block') k
  USING (ref_id)
"""

TRACTS_OF_BOTH_VINTAGES_SQL = f"""
WITH c AS ({_containing_sql("layer = 'tract' AND vintage IN (2000, 2010)")}),
b AS (SELECT ref_id, vintage, min(feature_id) AS feature_id FROM c GROUP BY ALL),
g AS (SELECT b.ref_id, b.vintage, a.geoid FROM b JOIN area_polygons a USING (feature_id)),
w AS (SELECT p.ref_id, (SELECT geoid FROM g WHERE g.ref_id = p.ref_id AND vintage = 2000) AS tract_2000,
             (SELECT geoid FROM g WHERE g.ref_id = p.ref_id AND vintage = 2010) AS tract_2010
      FROM address_points p)
SELECT ref_id, tract_2000, tract_2010,
       CASE WHEN tract_2000 IS NULL AND tract_2010 IS NULL THEN NULL
            ELSE tract_2000 IS DISTINCT FROM tract_2010 END AS changed
FROM w
"""

POINTS_PER_DISTRICT_SQL = f"""
WITH d AS ({DISTRICT_OF_POINTS_SQL})
SELECT n.name, count(d.ref_id) AS address_count
FROM (SELECT DISTINCT name FROM area_polygons WHERE layer = 'district') n
LEFT JOIN d ON d.name = n.name GROUP BY n.name
"""

POINT_LAYER_EXTENT_SQL = """
SELECT count(*) AS points, avg(lon) AS mean_lon, avg(lat) AS mean_lat, min(lon) AS min_lon,
       max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM address_points WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

SCHOOL_FLAGS_SQL = """
SELECT site_id, lon, lat,
       CASE WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing'
            WHEN lon < -180 OR lon > 180 OR lat < -90 OR lat > 90 THEN 'invalid'
            WHEN lon < -124 OR lon > -114 OR lat < 32 OR lat > 42 THEN 'outside_box'
            ELSE 'ok' END AS flag
FROM schools
"""

POLYGON_VERTICES_SQL = """
WITH r AS (SELECT feature_id, geoid, name, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS ring_no
           FROM area_polygons)
SELECT feature_id, geoid, name, ring_no::INT AS ring, (generate_subscripts(ring, 1) - 1)::INT AS vertex,
       unnest(ring).x AS x, unnest(ring).y AS y
FROM r
"""

RANGE_COVERAGE_SQL = """
WITH s AS (
  SELECT tlid, street_name, zip, 'L' AS side, l_from AS f, l_to AS t FROM street_segments
  UNION ALL SELECT tlid, street_name, zip, 'R', r_from, r_to FROM street_segments),
s2 AS (SELECT * FROM s WHERE f IS NOT NULL AND t IS NOT NULL)
SELECT 'uncovered_point' AS kind, p.ref_id AS id, NULL::VARCHAR AS side FROM address_points p
WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.street_name = p.street_name AND s2.zip = p.zip
                  AND p.house BETWEEN least(f, t) AND greatest(f, t) AND (p.house - f) % 2 = 0)
UNION ALL SELECT 'parity', tlid, side FROM s2 WHERE (f - t) % 2 <> 0
UNION ALL SELECT 'descending', tlid, side FROM s2 WHERE f > t
"""

NEAREST_ADDRESS_TO_SCHOOLS_SQL = """
WITH s AS (SELECT site_id, lon, lat FROM schools
           WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)),
d AS (SELECT s.site_id, p.ref_id, p.house, p.street_name, p.zip,
             2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(p.lat - s.lat) / 2), 2)
                 + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2))))
               AS distance_m
      FROM s JOIN address_points p ON abs(p.lat - s.lat) < 0.01),
b AS (SELECT * FROM d WHERE distance_m <= 200
      QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance_m, ref_id) = 1)
SELECT sc.site_id, b.ref_id, b.house, b.street_name, b.zip, b.distance_m
FROM schools sc LEFT JOIN b USING (site_id)
"""

POINT_LAYER_SQL = """
SELECT site_id, lon AS x, lat AS y, 4326 AS crs FROM schools
"""
