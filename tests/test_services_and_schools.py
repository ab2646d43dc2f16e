"""Agreement and accuracy of stored geocodes, quantiles, and stores near schools, each against brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoweave.operators import providers, spatial
from geoweave.plans import geocoding, replies
from geoweave.sources.tables import Tables

SERVICES = ["google", "esri", "census"]


def metres(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))


def latest(spark, folder):
    """Points of the latest readable reply by request and service; requests with failed replies have empty ones."""
    table = Tables(spark, folder).provider_responses
    points = {r.response_id: (r.lon, r.lat) for r in providers.standard_geocodes(table).collect()}
    of = {}
    for r in table.select("request_id", "provider").distinct().collect():
        if r.provider in SERVICES:
            of.setdefault(r.request_id, {})[r.provider] = None
    for r in replies.latest_response_per_request(spark, folder).collect():
        if r.provider in SERVICES and None not in points[r.response_id]:
            of[r.request_id][r.provider] = points[r.response_id]
    return of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consensus(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    got = {r.request_id: r for r in replies.consensus_geocodes(spark, folder).collect()}
    want = latest(spark, folder)
    assert got.keys() == want.keys()
    for key, of in want.items():
        at = [(s, of[s]) for s in SERVICES if of.get(s)]
        agree = [sum(metres(p, q) <= 100 for _, q in at) for _, p in at]
        r = got[key]
        assert (r.located, r.agreeing) == (len(at), max(agree, default=0))
        assert r.status == ("none" if not at else "single" if len(at) == 1 else "agreed" if max(agree) > 1 else "disputed")
        if at:
            assert (r.provider, (r.lon, r.lat)) == at[agree.index(max(agree))]
            assert r.spread_m == pytest.approx(max(metres(p, q) for _, p in at for _, q in at), abs=1e-3)
    assert {r.status for r in got.values()} >= {"agreed", "single", "none"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accuracy(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    truth = {r.request_id: (r.lon, r.lat) for r in geocoding.geocode_rooftop(spark, folder).collect() if r.status == "M"}
    rows = {s: [of[s] and metres(of[s], truth[k]) for k, of in latest(spark, folder).items() if k in truth and s in of]
            for s in SERVICES}
    got = {r.provider: r for r in replies.provider_accuracy(spark, folder).collect()}
    assert got.keys() == {s for s, d in rows.items() if d}
    for s, r in got.items():
        d = [x for x in rows[s] if x is not None]
        near = sum(x <= 100 for x in d)
        assert (r.requests, r.located, r.within_block, r.reliable) == (len(rows[s]), len(d), near, near / len(rows[s]) >= 0.8)
        assert [r.median_m, r.p95_m] == (pytest.approx(np.quantile(d, [0.5, 0.95]).tolist(), abs=1e-3) if d else [None, None])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_liquor_stores_near_schools(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    located = {r.request_id: r for r in geocoding.geocode_addresses(spark, folder).collect()
               if r.match_level in ("PointAddress", "StreetAddress")}
    asked = pd.read_parquet(f"{folder}/geocode_requests.parquet").drop_duplicates("request_id")
    stores = [(r.request_id, r.name, located[r.request_id]) for r in asked.set_index("request_id", drop=False).itertuples(index=False)
              if r.site_type == "liquor" and r.request_id in located]
    schools = [s for s in pd.read_parquet(f"{folder}/schools.parquet").itertuples() if abs(s.lon) <= 180 and abs(s.lat) <= 90]

    def metric(rows):
        table = spark.createDataFrame([(k, float(r.lon), float(r.lat)) for k, r in enumerate(rows)], "k long, lon double, lat double")
        e, n = spatial.project_utm10n(F.col("lon"), F.col("lat"))
        return {r.k: (r.e, r.n) for r in table.select("k", e.alias("e"), n.alias("n")).collect()}

    a, b = metric([s[2] for s in stores]), metric(schools)
    want = {(stores[i][0], schools[k].site_id): math.dist(p, q) for i, p in a.items() for k, q in b.items() if math.dist(p, q) <= 305}
    got = geocoding.liquor_near_schools(spark, folder).collect()
    assert {(r.request_id, r.site_id): r.distance_m for r in got} == pytest.approx(want) and len(got) == len(want)
    names = {key: name for key, name, _ in stores}
    assert all(r.name == names[r.request_id] or r.name is None for r in got)
