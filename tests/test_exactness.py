"""Results that must stay whole and exact on larger or odd input; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.functions import address as A
from geoweave.operators import spatial, tables
from geoweave.operators.natural_breaks import classify_natural_breaks
from geoweave.operators.prepare import split_address_lines
from geoweave.plans import geocoding


def test_global_rank_is_exact_on_many_rows_with_further_columns(spark):
    rows = spark.range(400_000).select((F.xxhash64("id") % 1_000_000_007).alias("k"), "id", F.md5(F.col("id").cast("string")).alias("x"))
    rows = rows.dropDuplicates(["k"])
    ranked = tables.global_rank(rows, ["k"]).cache()
    n = rows.count()
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (n, 1, n)
    order = np.array(ranked.orderBy("rank").select("k").toPandas()["k"])
    assert (np.diff(order) > 0).all()


def test_natural_breaks_keep_every_row_and_find_the_best_split(spark):
    values = np.unique(np.round(np.random.default_rng(5).gamma(2, 1000, 25_000), 3))[:20_000]
    rows = spark.createDataFrame([(float(v), "x") for v in values], "v double, name string")
    got = classify_natural_breaks(rows, "v", 2).toPandas().sort_values("v")
    assert len(got) == len(values)
    n, s, q = np.arange(1, len(values)), np.cumsum(values), np.cumsum(values ** 2)
    cost = q[:-1] - s[:-1] ** 2 / n + (q[-1] - q[:-1]) - (s[-1] - s[:-1]) ** 2 / (len(values) - n)
    assert (got["class"] == 1).sum() == int(np.argmin(cost)) + 1


def test_rows_that_differ_only_in_where_a_null_stands_are_not_identical(spark):
    rows = spark.createDataFrame([(1, "OAK", None), (1, None, "OAK"), (2, None, "A"), (2, None, "A")],
                                 "request_id long, street string, city string")
    got = tables.validate_addresses(rows, ["request_id"]).collect()
    assert {r.request_id: r.identical for r in got} == {1: False, 2: True}


def test_direction_after_a_house_number_is_abbreviated_without_a_third_word(spark):
    assert spark.range(1).select(A.standardize_street(F.lit("12 NORTH"))).first()[0] == "12 N"


def test_overlay_refuses_layers_in_different_coordinate_systems(spark):
    points = spatial.make_point_layer(spark.createDataFrame([(1, 5e5, 4e6)], "id long, lon double, lat double"), "lon", "lat", 32610)
    areas = spark.createDataFrame([], "feature_id long, name string, rings array<array<struct<x double, y double>>>")
    areas = areas.withMetadata("rings", {"crs": 4326})
    with pytest.raises(spatial.CrsMismatch, match="32610.*4326"):
        spatial.overlay_points(points, areas, ["name"], x="x", y="y")


def test_one_line_addresses_with_spelled_out_states_and_long_city_names(spark):
    places = spark.createDataFrame([("city", "OLD FORT BY THE SEA"), ("city", "OAKLAND")], "kind string, name string")
    lines = spark.createDataFrame([(1, "12 Main Street Old Fort by the Sea California 94601"), (2, "5 23th Avenue Oakland Calif. 94601-1234")],
                                  "id long, line string")
    got = {r.id: (r.house, r.street, r.city, r.state, r.zip) for r in split_address_lines(lines, places).collect()}
    assert got == {1: (12, "MAIN ST", "OLD FORT BY THE SEA", "CA", "94601"), 2: (5, "23RD AVE", "OAKLAND", "CA", "94601")}


def test_second_attempt_finds_rooftops_behind_a_wrong_state(spark, sf001):
    got = geocoding.retry_unmatched(spark, sf001)
    asked = spark.read.parquet(f"{sf001}/geocode_requests.parquet").select("request_id", "state", "zip").distinct()
    second = got.filter("attempt = 2 and match_level = 'PointAddress'").join(asked, "request_id").collect()
    assert second and all((r.state or "").strip().upper() != "CA" for r in second)
