"""Shared areas of polygons and values spread over them, against sampled points."""

from __future__ import annotations

import numpy as np
import pytest

from geoweave.operators import census as values, spatial
from geoweave.plans import census
from geoweave.sources.tables import Tables


def inside(rings, x, y):
    """Whether points are inside under the even-odd rule."""
    odd = np.zeros(x.shape, bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if y1 != y2:
                odd ^= ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    return odd


def star(rng, cx, cy, radius, corners):
    angles = np.sort(rng.uniform(0, 2 * np.pi, corners))
    r = radius * rng.uniform(0.4, 1, corners)
    ring = [(float(cx + a * np.cos(t)), float(cy + a * np.sin(t))) for a, t in zip(r, angles)]
    return [*ring, ring[0]]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_district_demographics(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    t = Tables(spark, folder)
    known = {r.geoid: r for r in values.percent_of_total(values.pivot_estimates(t.survey_estimates)).collect()}
    metric = spatial.reproject_rings(t.area_polygons, "rings", 4326, 3310).filter("vintage = 2010 or layer = 'district'")
    tracts, districts = {}, {}
    for r in metric.filter("layer != 'block'").collect():
        rings = [[(p.x, p.y) for p in ring] for ring in r.rings]
        if r.layer == "district":
            districts[r.feature_id] = rings
        elif r.geoid in known:
            tracts.setdefault(r.geoid, []).append(rings)
    got = {r.feature_id: r for r in census.district_demographics(spark, folder).collect()}
    assert got.keys() == districts.keys()
    want = {k: np.zeros(3) for k in districts}
    for geoid, features in tracts.items():
        corners = np.array([p for f in features for ring in f for p in ring])
        (x0, y0), (x1, y1) = corners.min(0), corners.max(0)
        x, y = (v.ravel() for v in np.meshgrid(*(a + (np.arange(250) + 0.5) / 250 * (b - a) for a, b in ((x0, x1), (y0, y1)))))
        own = sum(inside(f, x, y).astype(int) for f in features)
        for k, rings in districts.items():
            common = np.sum(own * inside(rings, x, y))
            row = known[geoid]
            area = common * (x1 - x0) * (y1 - y0) / 250 ** 2 if row.totpop is not None else 0
            want[k] += np.array([(row.totpop or 0) * common / own.sum(), (row.under18 or 0) * common / own.sum(), area])
    for k, (total, young, area) in want.items():
        r = got[k]
        assert r.totpop == pytest.approx(total, rel=0.01, abs=20) and r.under18 == pytest.approx(young, rel=0.01, abs=10)
        assert r.known_share == pytest.approx(area / r.area_m2, abs=0.01)
        assert r.pct_under18 == (pytest.approx(100 * r.under18 / r.totpop) if r.totpop else None)
    assert any(r.totpop for r in got.values())
