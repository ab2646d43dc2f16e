"""Census linkage and classification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import codes
from geoweave.operators import areal, census, classify, hotspots, maps, pieces, providers, spatial
from geoweave.plans.spatial import TRACT_AND_BLOCK_OF_POINTS_SQL
from geoweave.session import run_dir
from geoweave.sources.tables import Tables


def _tracts_2010(t: Tables) -> DataFrame:
    return t.area_polygons.filter((F.col("layer") == "tract") & (F.col("vintage") == 2010))


def pivot_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey values per geoid, one column per variable code."""
    return census.pivot_estimates(Tables(spark, data_dir).survey_estimates)


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share under 18 (one decimal, half even) and share in the top income bracket per geoid."""
    wide = census.pivot_estimates(Tables(spark, data_dir).survey_estimates)
    return census.percent_of_total(wide)


def enrich_points(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    """Address points with their 2010 tract's demographics (left or inner join)."""
    t = Tables(spark, data_dir)
    located = spatial.assign_fips(t.address_points.select("ref_id", "lon", "lat"), t.area_polygons)
    out = census.enrich_points(located, census.demographics(t.survey_estimates), how)
    return out.select("ref_id", "tract_geoid", "totpop", "under18", "pct_under18")


def enrich_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2010 tract polygon with its demographics (nulls when none)."""
    t = Tables(spark, data_dir)
    out = census.enrich_polygons(_tracts_2010(t), census.demographics(t.survey_estimates))
    return out.select("feature_id", "geoid", "aland", "totpop", "pct_under18", "median_income", "pct_top_income")


def top_income_share_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households in the top income bracket per tract with land."""
    t = Tables(spark, data_dir)
    out = census.top_income_share(_tracts_2010(t), census.pivot_estimates(t.survey_estimates, survey=None))
    return out.select("feature_id", "geoid", "households", "top", "pct_top")


def filter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """2010 tracts with land and a known median household income."""
    t = Tables(spark, data_dir)
    out = census.filter_features(_tracts_2010(t), census.known_median_income(t.survey_estimates))
    return out.select("feature_id", "geoid", "aland", "median_income")


def estimate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting or all-null survey values, and 2010 tracts without survey rows."""
    t = Tables(spark, data_dir)
    return census.estimate_quality(t.survey_estimates, _tracts_2010(t))


def scan_estimates(spark: SparkSession, data_dir: str, year: int = 2016, survey: str = "acs5",
                   codes_: list[str] | None = None, prefixes: list[str] | None = None) -> DataFrame:
    """Survey values of one year for listed codes and whole tables."""
    return census.scan_estimates(Tables(spark, data_dir).survey_estimates, year, survey, codes_, prefixes)


def scan_boundaries(spark: SparkSession, data_dir: str, layer: str = "tract", state: str = "06",
                    county: str | None = None, vintage: int = 2010) -> DataFrame:
    """Census polygons of one level, state, vintage (and county)."""
    return census.scan_boundaries(Tables(spark, data_dir).area_polygons, layer, state, county, vintage)


def search_variables(spark: SparkSession, data_dir: str, term: str = "income") -> DataFrame:
    """Survey variables whose label or concept mentions ``term``."""
    return census.search_variables(Tables(spark, data_dir).survey_variables, term)


def split_geoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block codes of OK point lookups cut into state, county, tract, block group and block."""
    fcc = providers.flatten_fcc(Tables(spark, data_dir).provider_responses)
    fcc = fcc.filter((F.col("status") == "OK") & F.col("block_fips").isNotNull())
    parts = codes.split_block(F.col("block_fips"))
    return fcc.select("response_id", "block_fips", *[v.alias(k) for k, v in parts.items()])


def _pct(t: Tables) -> DataFrame:
    return census.percent_of_total(census.pivot_estimates(t.survey_estimates))


def classify_quantile(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """Tracts in equal-count classes of their share under 18."""
    v = _pct(Tables(spark, data_dir)).select("geoid", F.col("pct_under18").alias("value"))
    return classify.classify_quantile(v, "value", classes).select("geoid", "value", "class", "low", "high")


def classify_pretty(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Tract top-income shares in about ``n`` round-width intervals."""
    v = (_pct(Tables(spark, data_dir)).select("geoid", F.col("pct_top_income").alias("value"))
         .filter(F.col("value").isNotNull()))
    return classify.classify_pretty(v, "value", n).select("geoid", "value", "class", "step")


def classify_natural_breaks(spark: SparkSession, data_dir: str, classes: int = 9) -> DataFrame:
    """Tract median incomes in ``classes`` classes of least within-class variance (exact)."""
    from geoweave.operators.natural_breaks import classify_natural_breaks as jenks
    wide = census.pivot_estimates(Tables(spark, data_dir).survey_estimates)
    v = wide.select("geoid", F.col(census.MEDIAN_INCOME).alias("value")).filter(F.col("value").isNotNull())
    return jenks(v, "value", classes).select("geoid", "value", "class", "upper")


def sites_per_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted sites per tract from stored census matches, with population and density."""
    t = Tables(spark, data_dir)
    sites = (providers.latest_census_matches(t.provider_responses).filter(F.col("tract_geoid").isNotNull())
             .groupBy("tract_geoid").agg(F.count("*").alias("sites")))
    wide = census.pivot_estimates(t.survey_estimates).select(
        F.col("geoid").alias("tract_geoid"), F.col(census.POPULATION).alias("totpop"))
    j = sites.join(wide, "tract_geoid", "left")
    return j.withColumn("sites_per_1000", F.when(F.col("totpop").isNotNull() & (F.col("totpop") != 0),
                                                 1000 * F.col("sites") / F.col("totpop")))


def site_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census blocks where submitted sites cluster: they and their neighbours hold unusually many or few."""
    t = Tables(spark, data_dir)
    blocks = t.area_polygons.filter("layer = 'block' and vintage = 2010 and geoid is not null").select("geoid", "rings")
    counts = (providers.latest_census_matches(t.provider_responses).groupBy(F.col("block_geoid").alias("geoid"))
              .agg(F.count("*").alias("sites")))
    areas = blocks.select("geoid").distinct().join(counts, "geoid", "left").select(
        "geoid", F.coalesce("sites", F.lit(0)).alias("sites"))
    return hotspots.hotspots(areas, hotspots.neighbouring_areas(blocks), "sites")


def estimates_on_2000_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 population on the tract borders of 2000, so that censuses can be compared."""
    t = Tables(spark, data_dir)
    points = spatial.assign_vintages(t.address_points.select("ref_id", "lon", "lat"), t.area_polygons)
    old = t.area_polygons.filter("layer = 'tract' and vintage = 2000")
    return census.estimates_on_other_areas(points, old, census.demographics(t.survey_estimates))


def district_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents and minors of each district, although district borders cut through census tracts."""
    t = Tables(spark, data_dir)
    districts = t.area_polygons.filter("layer = 'district'")
    return areal.demographics_by_area(districts, _tracts_2010(t), census.demographics(t.survey_estimates))


def map_layer_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map-ready GeoJSON lines: 2010 tracts coloured by quintile of their share under 18, and
    address points coloured by the class of their tract, each with a popup label.

    Features are written as text (one Feature per line, one folder per layer) and
    the written table of (layer, id, colour, feature) is returned."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "map_layers")
    pct = _pct(t).select("geoid", F.col("pct_under18").alias("value"))
    classed = classify.classify_quantile(pct, "value", 5).select("geoid", "value", "class")
    tracts = _tracts_2010(t).join(classed, "geoid", "left")
    label = F.concat(F.lit("Tract "), F.col("geoid"), F.lit(": "),
                     F.coalesce(F.format_string("%.1f%%", "value"), F.lit("no data")), F.lit(" under 18"))
    shapes = pieces.map_shapes(pieces.polygon_pieces(_tracts_2010(t).select("feature_id", "rings")))
    polys = maps.features(tracts.join(shapes, "feature_id", "left"), "tracts", "feature_id",
                          maps.polygon_geometry(F.col("shape")), label,
                          maps.class_colour(F.col("class")), ["geoid", "value", "class"])
    located = spatial.assign_fips(t.address_points.select("ref_id", "house", "street_name", "city", "lon", "lat"),
                                  t.area_polygons)
    pts = located.join(classed.select(F.col("geoid").alias("tract_geoid"), "class"), "tract_geoid", "left")
    plabel = F.concat_ws(", ", F.concat_ws(" ", F.col("house").cast("string"), "street_name"), "city")
    points = maps.features(pts, "points", "ref_id", maps.point_geometry(F.col("lon"), F.col("lat")), plabel,
                           maps.class_colour(F.col("class")), ["tract_geoid"])
    both = polys.unionByName(points)
    both.write.partitionBy("layer").parquet(f"{out_dir}/table")
    both.select("layer", "feature").write.partitionBy("layer").text(f"{out_dir}/geojson")
    return spark.read.parquet(f"{out_dir}/table")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the input tables registered as views under their own names.
# Tests compare each job with the statement of the same name.

WIDE_ESTIMATES_SQL = """
SELECT geoid,
       max(CASE WHEN code = 'B01001_001' THEN estimate END) AS B01001_001,
       max(CASE WHEN code = 'B09001_001' THEN estimate END) AS B09001_001,
       max(CASE WHEN code = 'B19001_001' THEN estimate END) AS B19001_001,
       max(CASE WHEN code = 'B19001_017' THEN estimate END) AS B19001_017,
       max(CASE WHEN code = 'B19013_001' THEN estimate END) AS B19013_001
FROM (SELECT geoid, regexp_replace(variable, 'E$', '') AS code, estimate
      FROM survey_estimates WHERE year = 2016 AND survey = 'acs5')
GROUP BY geoid
"""

PERCENT_OF_TOTAL_SQL = f"""
SELECT geoid, B01001_001 AS totpop, B09001_001 AS under18,
       CASE WHEN B01001_001 <> 0 THEN round_even(1000 * B09001_001 / B01001_001, 0) / 10 END AS pct_under18,
       CASE WHEN B19001_001 <> 0 THEN 100 * B19001_017 / B19001_001 END AS pct_top_income
FROM ({WIDE_ESTIMATES_SQL})
"""

ENRICHED_POINTS_SQL = f"""
SELECT f.ref_id, f.tract_geoid, d.totpop, d.under18, d.pct_under18
FROM ({TRACT_AND_BLOCK_OF_POINTS_SQL}) f
LEFT JOIN ({PERCENT_OF_TOTAL_SQL}) d ON d.geoid = f.tract_geoid
"""

TRACT_DEMOGRAPHICS_SQL = f"""
SELECT w.*, p.pct_under18, p.pct_top_income
FROM ({WIDE_ESTIMATES_SQL}) w JOIN ({PERCENT_OF_TOTAL_SQL}) p USING (geoid)
"""

TRACT_DEMOGRAPHICS_ON_POLYGONS_SQL = f"""
SELECT t.feature_id, t.geoid, t.aland, d.B01001_001 AS totpop, d.pct_under18,
       d.B19013_001 AS median_income, d.pct_top_income
FROM area_polygons t LEFT JOIN ({TRACT_DEMOGRAPHICS_SQL}) d ON d.geoid = t.geoid
WHERE t.layer = 'tract' AND t.vintage = 2010
"""

TOP_INCOME_SHARE_SQL = f"""
SELECT t.feature_id, t.geoid, w.B19001_001 AS households, w.B19001_017 AS top,
       CASE WHEN w.B19001_001 <> 0 THEN 100 * w.B19001_017 / w.B19001_001 END AS pct_top
FROM area_polygons t JOIN ({WIDE_ESTIMATES_SQL.replace("AND survey = 'acs5'", "")}) w ON w.geoid = t.geoid
WHERE t.layer = 'tract' AND t.vintage = 2010 AND t.aland > 0
  AND w.B19001_001 IS NOT NULL AND w.B19001_017 IS NOT NULL
"""

TRACTS_WITH_KNOWN_INCOME_SQL = """
SELECT t.feature_id, t.geoid, t.aland, i.median_income
FROM area_polygons t
JOIN (SELECT geoid, max(estimate) AS median_income FROM survey_estimates
      WHERE year = 2016 AND variable IN ('B19013_001', 'B19013_001E')
      GROUP BY geoid HAVING count(DISTINCT estimate) = 1) i ON i.geoid = t.geoid
WHERE t.layer = 'tract' AND t.vintage = 2010 AND t.aland > 0
"""

ESTIMATE_PROBLEMS_SQL = """
WITH g AS (
  SELECT geoid, regexp_replace(variable, 'E$', '') AS code, count(*) AS rows,
         count(DISTINCT estimate) AS vals, count(estimate) AS nonnull
  FROM survey_estimates GROUP BY ALL)
SELECT geoid, code, 'conflict' AS problem, rows FROM g WHERE vals > 1
UNION ALL
SELECT geoid, code, 'null_estimate', rows FROM g WHERE nonnull = 0
UNION ALL
SELECT DISTINCT t.geoid, NULL, 'no_data', 0 FROM area_polygons t
WHERE t.layer = 'tract' AND t.vintage = 2010 AND t.geoid IS NOT NULL
  AND t.geoid NOT IN (SELECT geoid FROM survey_estimates)
"""

SELECTED_ESTIMATES_SQL = """
SELECT DISTINCT geoid, regexp_replace(variable, 'E$', '') AS variable, estimate, moe
FROM survey_estimates
WHERE year = 2016 AND survey = 'acs5'
  AND (regexp_replace(variable, 'E$', '') IN ('B01001_001', 'B09001_001')
       OR starts_with(regexp_replace(variable, 'E$', ''), 'B19001_'))
"""

CALIFORNIA_TRACTS_SQL = """
SELECT * FROM area_polygons WHERE layer = 'tract' AND state = '06' AND vintage = 2010
"""

INCOME_VARIABLES_SQL = """
SELECT code, label, concept FROM survey_variables
WHERE contains(lower(label), 'income') OR contains(lower(concept), 'income')
"""

BLOCK_CODE_PARTS_SQL = """
WITH f AS (
  SELECT response_id, json_extract_string(body, '$.Block.FIPS') AS block_fips
  FROM provider_responses
  WHERE provider = 'fcc' AND json_valid(body) AND json_extract_string(body, '$.status') = 'OK')
SELECT response_id, block_fips,
       CASE WHEN length(block_fips) = 15 THEN substr(block_fips, 1, 2) END AS state,
       CASE WHEN length(block_fips) = 15 THEN substr(block_fips, 3, 3) END AS county,
       CASE WHEN length(block_fips) = 15 THEN substr(block_fips, 6, 6) END AS tract,
       CASE WHEN length(block_fips) = 15 THEN substr(block_fips, 1, 11) END AS tract_geoid,
       CASE WHEN length(block_fips) = 15 THEN substr(block_fips, 12, 1) END AS block_group,
       CASE WHEN length(block_fips) = 15 THEN substr(block_fips, 12, 4) END AS block
FROM f WHERE block_fips IS NOT NULL
"""

QUANTILE_CLASSES_SQL = f"""
WITH v AS (SELECT geoid, pct_under18 AS value FROM ({PERCENT_OF_TOTAL_SQL})),
q AS (SELECT list_sort(list_distinct(quantile_cont(value, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS b
      FROM v WHERE value IS NOT NULL),
c AS (SELECT geoid, value, b,
             CASE WHEN value IS NOT NULL THEN
               least(len(list_filter(b, lambda x: x <= value)), greatest(len(b) - 1, 1)) END AS cls
      FROM v, q)
SELECT geoid, value, cls::INT AS class, b[cls] AS low,
       CASE WHEN value IS NULL THEN NULL WHEN len(b) > 1 THEN b[cls + 1] ELSE b[1] END AS high
FROM c
"""

PRETTY_CLASSES_SQL = f"""
WITH v AS (SELECT geoid, pct_top_income AS value FROM ({PERCENT_OF_TOTAL_SQL}) WHERE pct_top_income IS NOT NULL),
s AS (SELECT min(value) AS lo, max(value) AS hi FROM v),
st AS (SELECT lo, hi, (hi - lo) / 8 AS c, pow(10, floor(log10((hi - lo) / 8))) AS b FROM s WHERE hi > lo),
step AS (SELECT lo, hi, CASE WHEN c / b < 1.4 THEN b WHEN c / b < 2.8 THEN 2 * b
                             WHEN c / b < 7 THEN 5 * b ELSE 10 * b END AS step FROM st),
k AS (SELECT lo, hi, step, floor(lo / step) * step AS start FROM step)
SELECT v.geoid, v.value,
       CASE WHEN k.step IS NULL THEN 1
            ELSE least(floor((v.value - k.start) / k.step) + 1,
                       greatest(ceil((k.hi - k.start) / k.step), 1)) END::INT AS class,
       k.step
FROM v LEFT JOIN k ON true
"""

SITES_PER_TRACT_SQL = f"""
WITH c AS (
  SELECT request_id, response_id, fetched_at,
         json_extract_string(body, '$.result.addressMatches[0].geographies."Census Tracts"[0].GEOID') AS tract_geoid,
         coalesce(json_array_length(json_extract(body, '$.result.addressMatches')), 0) AS matches
  FROM provider_responses
  WHERE provider = 'census' AND http_status = 200 AND json_valid(body)),
l AS (SELECT * FROM c WHERE matches > 0
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1),
s AS (SELECT tract_geoid, count(DISTINCT request_id) AS sites FROM l WHERE tract_geoid IS NOT NULL GROUP BY 1)
SELECT s.tract_geoid, s.sites, w.B01001_001 AS totpop,
       CASE WHEN w.B01001_001 <> 0 THEN 1000 * s.sites / w.B01001_001 END AS sites_per_1000
FROM s LEFT JOIN ({WIDE_ESTIMATES_SQL}) w ON w.geoid = s.tract_geoid
"""
