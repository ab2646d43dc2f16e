"""Spatial and table jobs against brute-force reference SQL, plus geometry rules on made-up shapes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.functions import geometry as G
from geoweave.operators import spatial as sp
from geoweave.plans import spatial


SQUARE_WITH_HOLE = [[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]]
TRIANGLE = [[(0, 0), (4, 0), (0, 4), (0, 0)]]


def _rings(rings):
    return [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]


@pytest.mark.parametrize("px,py,inside", [
    (0.5, 0.5, True), (2, 2, False), (1, 2, True), (4, 2, True), (2, 4, True), (0, 0, True),
    (5, 5, False), (3.5, 3.5, True), (2, 1, True), (-1, 2, False), (2, 3, True),
])
def test_even_odd_with_boundary(spark, px, py, inside):
    df = spark.createDataFrame([(_rings(SQUARE_WITH_HOLE), float(px), float(py))],
                               "rings array<array<struct<x:double,y:double>>>, px double, py double")
    got = df.select(G.inside_rings(F.col("rings"), F.col("px"), F.col("py")).alias("i")).first().i
    assert got is inside


def test_grid_overlay_equals_brute_force_for_any_cell_size(spark):
    rng = np.random.default_rng(7)
    polys = [(1, _rings(SQUARE_WITH_HOLE), "a"), (2, _rings(TRIANGLE), "b"),
             (3, _rings([[(2, 2), (6, 2), (6, 6), (2, 6), (2, 2)]]), "c")]
    pdf = spark.createDataFrame(polys, "feature_id long, rings array<array<struct<x:double,y:double>>>, name string")
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.integers(-1, 8, size=(300, 2)) / 2.0)]
    pts += [(1000, None, 1.0), (1001, float("nan"), 1.0)]
    points = spark.createDataFrame(pts, "ref_id long, lon double, lat double")
    brute = {}
    for rid, x, y in pts:
        hit = None
        if x is not None and not math.isnan(x):
            for fid, rings, _ in polys:
                if _inside_py(rings, x, y):
                    hit = fid if hit is None else min(hit, fid)
        brute[rid] = hit
    for cell in (0.3, 1.0, 10.0):
        got = {r.ref_id: r.feature_id for r in sp.overlay_points(points, pdf, ["name"], cell=cell).collect()}
        assert got == brute, cell


def _inside_py(rings, px, py):
    crossings = 0
    for r in rings:
        for a, b in zip(r, r[1:]):
            x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
            if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2)
                    and min(y1, y2) <= py <= max(y1, y2)):
                return True
            if (y1 > py) != (y2 > py) and px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_utm_known_values_and_round_trip(spark):
    df = spark.createDataFrame([(-123.0, 0.0), (-123.0, 37.0), (-122.4194, 37.7749), (None, 1.0)],
                               "lon double, lat double")
    e, n = sp.project_utm10n(F.col("lon"), F.col("lat"))
    out = df.select("lon", "lat", e.alias("e"), n.alias("n"))
    lo, la = sp.unproject_utm10n(F.col("e"), F.col("n"))
    rows = out.select("*", lo.alias("lo"), la.alias("la")).collect()
    assert rows[0].e == pytest.approx(500000.0) and rows[0].n == pytest.approx(0.0, abs=1e-6)
    assert rows[1].e == pytest.approx(500000.0)
    # San Francisco in UTM zone 10N (published easting/northing, metres).
    assert rows[2].e == pytest.approx(551131, abs=2) and rows[2].n == pytest.approx(4180999, abs=2)
    for r in rows[:3]:
        assert r.lo == pytest.approx(r.lon, abs=1e-7) and r.la == pytest.approx(r.lat, abs=1e-7)
    assert rows[3].e is None


def test_overlay_refuses_other_crs(spark):
    a = sp.make_point_layer(spark.createDataFrame([(1.0, 2.0)], "lon double, lat double"), "lon", "lat", 4326)
    b = sp.make_point_layer(spark.createDataFrame([(1.0, 2.0)], "lon double, lat double"), "lon", "lat", 32610)
    c = sp.make_point_layer(spark.createDataFrame([(1.0, 2.0)], "lon double, lat double"), "lon", "lat", 4269)
    with pytest.raises(sp.CrsMismatch, match="4326.*32610"):
        sp.require_same_crs(a, "x", b, "x")
    sp.require_same_crs(a, "x", c, "x")


def test_proximity_equals_brute_force(spark, sf001):
    got = {r.ref_id: (r.site_id, r.distance_m) for r in spatial.proximity_join(spark, sf001).collect()}
    pts = spark.read.parquet(f"{sf001}/address_points.parquet")
    sch = spark.read.parquet(f"{sf001}/schools.parquet").filter(~G.is_missing(F.col("lon")) & ~G.is_missing(F.col("lat")))
    pe, pn = sp.project_utm10n(F.col("lon"), F.col("lat"))
    p = pts.select("ref_id", pe.alias("e"), pn.alias("n")).toPandas()
    s = sch.select("site_id", pe.alias("e"), pn.alias("n")).toPandas()
    for _, r in p.iterrows():
        d = np.hypot(s.e - r.e, s.n - r.n)
        ok = s[d <= 305.0].assign(d=d[d <= 305.0]).sort_values(["d", "site_id"])
        want = (None, None) if ok.empty or np.isnan(r.e) else (int(ok.iloc[0].site_id), float(ok.iloc[0].d))
        have = got[r.ref_id]
        assert have[0] == want[0]
        if want[0] is not None:
            assert have[1] == pytest.approx(want[1], abs=1e-6)


def test_buffer_ring_shape(spark, sf001):
    rows = spatial.buffer_points(spark, sf001).collect()
    assert rows
    for r in rows:
        ring = r.ring
        assert len(ring) == 21 and ring[0] == ring[-1]
        cx = sum(p.x for p in ring[:-1]) / 20
        cy = sum(p.y for p in ring[:-1]) / 20
        for p in ring[:-1]:
            assert math.hypot(p.x - cx, p.y - cy) == pytest.approx(305.0, abs=1e-6)


def _albers(spark, pts):
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = sp.project_ca_albers(F.col("lon"), F.col("lat"))
    return [(r.x, r.y) for r in df.select(x.alias("x"), y.alias("y")).collect()]


def test_albers_origin_round_trip_and_missing(spark):
    pts = [(-120.0, 0.0), (-122.4194, 37.7749), (-117.1611, 32.7157), (-124.2, 41.9), (None, 35.0),
           (float("nan"), 35.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = sp.project_ca_albers(F.col("lon"), F.col("lat"))
    out = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lo, la = sp.unproject_ca_albers(F.col("x"), F.col("y"))
    rows = out.select("*", lo.alias("lo"), la.alias("la")).collect()
    assert rows[0].x == pytest.approx(0.0, abs=1e-6) and rows[0].y == pytest.approx(-4000000.0, abs=1e-6)
    for r in rows[1:4]:
        assert r.lo == pytest.approx(r.lon, abs=1e-8) and r.la == pytest.approx(r.lat, abs=1e-8)
    assert rows[4].x is None and rows[5].y is None


def test_albers_is_equal_area_and_true_on_standard_parallels(spark):
    a, inv_f = 6378137.0, 298.257222101
    e2 = 2 / inv_f - 1 / inv_f ** 2
    h = 1e-3
    for lon, lat in [(-121.0, 36.5), (-118.3, 34.0), (-123.5, 40.5), (-116.0, 32.6)]:
        (x0, y0), (x1, y1), (x2, y2) = _albers(spark, [(lon, lat), (lon + h, lat), (lon, lat + h)])
        projected = abs((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))
        phi = math.radians(lat + h / 2)
        s2 = math.sin(phi) ** 2
        m_radius = a * (1 - e2) / (1 - e2 * s2) ** 1.5
        n_radius = a / math.sqrt(1 - e2 * s2)
        ellipsoid = m_radius * n_radius * math.cos(phi) * math.radians(h) ** 2
        assert projected == pytest.approx(ellipsoid, rel=1e-5)
    for lat in (34.0, 40.5):
        (x0, y0), (x1, y1) = _albers(spark, [(-120.0, lat), (-119.99, lat)])
        phi = math.radians(lat)
        arc = a * math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2) * math.radians(0.01)
        assert math.hypot(x1 - x0, y1 - y0) == pytest.approx(arc, rel=1e-7)


def test_projection_chain_and_rings(spark):
    df = spark.createDataFrame([(-122.27, 37.80)], "lon double, lat double")
    direct = sp.reproject_points(df, "lon", "lat", 4326, 3310, "x", "y").first()
    utm = sp.reproject_points(df, "lon", "lat", 4326, 32610, "e", "n")
    chained = sp.reproject_points(utm, "e", "n", 32610, 3310, "x", "y").first()
    assert chained.x == pytest.approx(direct.x, abs=1e-3) and chained.y == pytest.approx(direct.y, abs=1e-3)
    same = sp.reproject_points(df, "lon", "lat", 4326, 4269, "x", "y").first()
    assert (same.x, same.y) == (-122.27, 37.80)
    polys = spark.createDataFrame([(1, _rings([[(-122.3, 37.8), (-122.2, 37.8), (-122.2, 37.9), (-122.3, 37.8)]]))],
                                  f"feature_id long, rings {G.rings_type()}")
    there = sp.reproject_rings(polys, "rings", 4326, 3310)
    back = sp.reproject_rings(there, "rings", 3310, 4269).first().rings[0]
    for p, (x, y) in zip(back, [(-122.3, 37.8), (-122.2, 37.8), (-122.2, 37.9), (-122.3, 37.8)]):
        assert p.x == pytest.approx(x, abs=1e-8) and p.y == pytest.approx(y, abs=1e-8)
    with pytest.raises(ValueError, match="EPSG:2227"):
        sp.reproject_points(df, "lon", "lat", 4326, 2227)


def test_outlines_of_many_vertices_over_many_cells(spark):
    rng = np.random.default_rng(5)
    turn = np.linspace(0, 2 * math.pi, 3001)[:-1]

    def ring(x, y, size):
        far = size * (1 + 0.2 * np.sin(9 * turn) + 0.05 * rng.random(len(turn)))
        at = [(float(x + f * math.cos(t)), float(y + f * math.sin(t))) for f, t in zip(far, turn)]
        return at + at[:1]

    block = [(-0.12, 0.31), (-0.12, 0.34), (-0.1, 0.34), (-0.1, 0.31), (-0.12, 0.31)]      # on the grid's lines
    shapes = {1: [ring(0, 0, 0.3), ring(0.02, 0.03, 0.1), block], 2: [ring(0.2, 0.1, 0.15)], 3: [block]}
    polygons = spark.createDataFrame([(k, _rings(v)) for k, v in shapes.items()],
                                     "feature_id long, rings array<array<struct<x:double,y:double>>>")
    places = [tuple(map(float, p)) for p in rng.uniform(-0.45, 0.45, (3000, 2))] + [p for r in shapes[1] for p in r[::29]]
    places += [(x / 100, y / 100) for x in range(-40, 40, 3) for y in range(-40, 40, 3)] + block + [(-0.11, 0.34), (-0.1, 0.32)]
    points = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "id long, lon double, lat double")
    def named(k):
        return lambda c: c["feature_id"] == k

    got = sp.attach_containing(points, polygons, [], {f"in{k}": named(k) for k in shapes})
    inside = points.crossJoin(polygons).filter(G.inside_rings(F.col("rings"), F.col("lon"), F.col("lat")))
    want = {(r.id, r.feature_id) for r in inside.select("id", "feature_id").collect()}
    assert {(r.id, k) for r in got.collect() for k in shapes if r[f"in{k}"]} == want and len(want) > 1000
    sizes = [len(c.edges) for r in sp.polygon_cell_index(polygons, []).collect() for c in r._cands]
    assert max(sizes) < 400 and sizes.count(0) > 500
