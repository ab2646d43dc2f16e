"""The nearest address at any distance, and polygons sorted into pieces."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from geoweave.plans import geocoding
from geoweave.sources.tables import Tables
from geoweave.operators import providers
import reference_rules as R


def distances(lon, lat, points):
    a, b, c, d = (np.radians(v) for v in (lon, lat, points.lon.to_numpy(float), points.lat.to_numpy(float)))
    h = np.sin((d - b) / 2) ** 2 + np.cos(b) * np.cos(d) * np.sin((c - a) / 2) ** 2
    return np.round(2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(1, h))), 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reverse_check(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    points = pd.read_parquet(f"{folder}/address_points.parquet").dropna(subset=["lon", "lat"]).sort_values("ref_id")
    asked = {r.request_id: R.split_house(R.standard_street(r.street))
             for r in pd.read_parquet(f"{folder}/geocode_requests.parquet").itertuples()}
    sites = [("school", s.site_id, None, s.lon, s.lat) for s in pd.read_parquet(f"{folder}/schools.parquet").itertuples()]
    sites += [(r.provider, r.response_id, r.request_id, r.lon, r.lat)
              for r in providers.standard_geocodes(Tables(spark, folder).provider_responses).collect()]
    sites = [s for s in sites if s[3] is not None and s[4] is not None and abs(s[3]) <= 180 and abs(s[4]) <= 90]
    got = {(r.source, r.id): r for r in geocoding.reverse_check(spark, folder).collect()}
    assert len(got) == len(sites)
    for source, key, request, lon, lat in sites:
        r, d = got[source, key], distances(lon, lat, points)
        want = points.iloc[int(np.argmin(d))]
        assert r.distance_m == pytest.approx(d.min(), abs=0.0011)
        assert r.ref_id == want.ref_id or abs(d[(points.ref_id == r.ref_id).to_numpy()][0] - d.min()) < 0.0011
        assert r.asked == (None if source == "school" else asked.get(request) == (r.house, r.street_name)
                           and r.house is not None)


def square(x, y, size, turned=False):
    ring = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return ring[::-1] if turned else ring
