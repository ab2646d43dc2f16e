"""Census linkage and classification jobs against reference SQL, plus rule checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoweave.operators import census as census_ops
from geoweave.plans import census
from compare import assert_same

CASES = [
    ("pivot_estimates", census.pivot_estimates, census.WIDE_ESTIMATES_SQL),
    ("percent_of_total", census.percent_of_total, census.PERCENT_OF_TOTAL_SQL),
    ("enrich_points", census.enrich_points, census.ENRICHED_POINTS_SQL),
    ("enrich_polygons", census.enrich_polygons, census.TRACT_DEMOGRAPHICS_ON_POLYGONS_SQL),
    ("top_income_share_by_tract", census.top_income_share_by_tract, census.TOP_INCOME_SHARE_SQL),
    ("filter_features", census.filter_features, census.TRACTS_WITH_KNOWN_INCOME_SQL),
    ("estimate_quality", census.estimate_quality, census.ESTIMATE_PROBLEMS_SQL),
    ("scan_estimates", census.scan_estimates, census.SELECTED_ESTIMATES_SQL),
    ("scan_boundaries", census.scan_boundaries, census.CALIFORNIA_TRACTS_SQL),
    ("search_variables", census.search_variables, census.INCOME_VARIABLES_SQL),
    ("split_geoid", census.split_geoid, census.BLOCK_CODE_PARTS_SQL),
    ("classify_quantile", census.classify_quantile, census.QUANTILE_CLASSES_SQL),
    ("classify_pretty", census.classify_pretty, census.PRETTY_CLASSES_SQL),
    ("sites_per_tract", census.sites_per_tract, census.SITES_PER_TRACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_rounding_is_half_even_on_exact_ties(spark):
    df = spark.createDataFrame([("a", 2000.0, 17.0), ("b", 8.0, 5.0), ("c", 0.0, 1.0), ("d", None, 1.0)],
                               "geoid string, B01001_001 double, B09001_001 double")
    out = {r.geoid: r.p for r in df.select("geoid", census_ops.rounded_share("B09001_001", "B01001_001")
                                           .alias("p")).collect()}
    assert out == {"a": 0.8, "b": 62.5, "c": None, "d": None}


def test_pivot_takes_largest_and_accepts_e_suffix(spark):
    rows = [("g1", "tract", "acs5", 2016, "B01001_001E", 10.0, 1.0),
            ("g1", "tract", "acs5", 2016, "B01001_001", 12.0, 1.0),
            ("g1", "tract", "acs5", 2015, "B01001_001", 99.0, 1.0),
            ("g2", "tract", "acs5", 2016, "B19001_005", 3.0, 1.0)]
    df = spark.createDataFrame(rows, "geoid string, level string, survey string, year int, variable string, "
                                     "estimate double, moe double")
    out = {r.geoid: r.B01001_001 for r in census_ops.pivot_estimates(df).collect()}
    assert out == {"g1": 12.0, "g2": None}


def test_map_layer_features_are_geojson(spark, sf001):
    import json
    from geoweave.operators.maps import MISSING_COLOUR, SEQUENTIAL_5
    rows = census.map_layer_table(spark, sf001).collect()
    layers = {r.layer for r in rows}
    assert layers == {"tracts", "points"}
    for r in rows:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and "popup" in f["properties"]
        assert r.colour in SEQUENTIAL_5 + [MISSING_COLOUR]
        if f["geometry"] is not None:
            assert f["geometry"]["type"] == ("Polygon" if r.layer == "tracts" else "Point")
