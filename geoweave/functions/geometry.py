"""Column expressions for points, polygons, distances and projections.

Geometry is plain Spark data: a point is two double columns, a polygon is an
``array<array<struct<x, y>>>`` of closed rings (holes and parts are further
rings under the even-odd rule), and a street centre line is an
``array<struct<x, y>>``. All tests are built-in expressions and higher-order
functions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

# WGS84 ellipsoid: semi-major axis (m) and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

# UTM zone 10N (EPSG:32610): central meridian, scale, false easting and northing.
UTM10N = {"lon0": -123.0, "k0": 0.9996, "false_easting": 500000.0, "false_northing": 0.0}

# GRS80 ellipsoid (NAD83): semi-major axis (m) and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101

# EPSG:3310, NAD83 / California Albers: standard parallels 34 and 40.5, origin
# (-120, 0), false easting 0 and false northing -4,000,000 m, on GRS80.
CA_ALBERS = {"lat1": 34.0, "lat2": 40.5, "lat0": 0.0, "lon0": -120.0, "false_easting": 0.0,
             "false_northing": -4000000.0, "a": GRS80_A, "inv_f": GRS80_INV_F}


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def clean_coord(c: Column) -> Column:
    """The coordinate, or null when it is null or NaN."""
    return F.when(~is_missing(c), c)


def _idx_range(n: Column) -> Column:
    """0 .. n-2 as an int array, empty when n < 2 (sequence would run backwards)."""
    return F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>``.

    Under the even-odd rule a point's inside-ness depends only on the edge set,
    so rings can be merged into one flat list.
    """
    def edges_of(r):
        return F.transform(_idx_range(F.size(r)), lambda i: F.struct(
            F.get(r, i)["x"].alias("x1"), F.get(r, i)["y"].alias("y1"),
            F.get(r, i + 1)["x"].alias("x2"), F.get(r, i + 1)["y"].alias("y2")))
    return F.flatten(F.transform(F.coalesce(rings, F.array().cast(rings_type())), edges_of))


def ring_corners(rings: Column) -> Column:
    """All edges of closed rings with the end of the edge that follows: ``array<struct<x1, y1, x2, y2, x3, y3>>``."""
    def corners_of(r):
        last = F.size(r) - 2
        return F.transform(_idx_range(F.size(r)), lambda i: F.struct(*[
            F.get(r, k)[axis].alias(f"{axis}{n}")
            for n, k in ((1, i), (2, i + 1), (3, F.when(i == last, 1).otherwise(i + 2))) for axis in ("x", "y")]))
    return F.flatten(F.transform(F.coalesce(rings, F.array().cast(rings_type())), corners_of))


def rings_type() -> str:
    return "array<array<struct<x:double,y:double>>>"


def bbox(rings: Column) -> dict[str, Column]:
    """Bounding box of all ring vertices."""
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {"minx": F.array_min(xs), "maxx": F.array_max(xs),
            "miny": F.array_min(ys), "maxy": F.array_max(ys)}


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """True when the point lies on the closed segment ``e`` (exact arithmetic)."""
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """True when a ray from the point towards +x crosses edge ``e`` (half-open rule)."""
    spans = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"])
    return F.when(spans, px < x_at).otherwise(F.lit(False))


def inside_edges(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment with the boundary counted as inside."""
    on_boundary = F.exists(edges, lambda e: on_edge(e, px, py))
    crossings = F.size(F.filter(edges, lambda e: ray_crosses(e, px, py)))
    return on_boundary | (crossings % 2 == 1)


def inside_rings(rings: Column, px: Column, py: Column) -> Column:
    return inside_edges(ring_edges(rings), px, py)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _ellipsoid(a: float, inv_f: float) -> tuple[float, float]:
    f = 1.0 / inv_f
    e2 = 2 * f - f * f
    return e2, e2 / (1 - e2)


def _meridian_arc(phi: Column, a: float, e2: float) -> Column:
    e4, e6 = e2 * e2, e2 * e2 * e2
    return a * ((1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
                - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * F.sin(2 * phi)
                + (15 * e4 / 256 + 45 * e6 / 1024) * F.sin(4 * phi)
                - (35 * e6 / 3072) * F.sin(6 * phi))


def tm_forward(lon: Column, lat: Column, lon0: float, k0: float, false_easting: float,
               false_northing: float, a: float = WGS84_A, inv_f: float = WGS84_INV_F
               ) -> tuple[Column, Column]:
    """Transverse Mercator (ellipsoidal series, latitude of origin 0): (easting, northing)."""
    e2, ep2 = _ellipsoid(a, inv_f)
    phi = F.radians(lat)
    sin_phi, cos_phi, tan_phi = F.sin(phi), F.cos(phi), F.tan(phi)
    n = F.lit(a) / F.sqrt(1 - e2 * sin_phi * sin_phi)
    t = tan_phi * tan_phi
    c = ep2 * cos_phi * cos_phi
    aa = (F.radians(lon) - math.radians(lon0)) * cos_phi
    m = _meridian_arc(phi, a, e2)
    x = k0 * n * (aa + (1 - t + c) * F.pow(aa, 3) / 6
                  + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * F.pow(aa, 5) / 120) + false_easting
    y = k0 * (m + n * tan_phi * (aa * aa / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(aa, 4) / 24
                                 + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * F.pow(aa, 6) / 720)
              ) + false_northing
    ok = ~is_missing(lon) & ~is_missing(lat)
    return F.when(ok, x), F.when(ok, y)


def tm_inverse(x: Column, y: Column, lon0: float, k0: float, false_easting: float,
               false_northing: float, a: float = WGS84_A, inv_f: float = WGS84_INV_F
               ) -> tuple[Column, Column]:
    """Inverse transverse Mercator: (lon, lat) in degrees."""
    e2, ep2 = _ellipsoid(a, inv_f)
    e4, e6 = e2 * e2, e2 * e2 * e2
    m = (y - false_northing) / k0
    mu = m / (a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    phi1 = (mu + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
            + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + (151 * e1 ** 3 / 96) * F.sin(6 * mu)
            + (1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c1 = ep2 * cos1 * cos1
    t1 = tan1 * tan1
    n1 = F.lit(a) / F.sqrt(1 - e2 * sin1 * sin1)
    r1 = a * (1 - e2) / F.pow(1 - e2 * sin1 * sin1, 1.5)
    d = (x - false_easting) / (n1 * k0)
    phi = phi1 - (n1 * tan1 / r1) * (
        d * d / 2 - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * F.pow(d, 4) / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * F.pow(d, 6) / 720)
    lmb = (d - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6
           + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * F.pow(d, 5) / 120) / cos1
    ok = ~is_missing(x) & ~is_missing(y)
    return F.when(ok, F.degrees(lmb) + lon0), F.when(ok, F.degrees(phi))


def _albers_q(sin_phi, e: float):
    """Snyder's q (authalic function) of the sine of a latitude; works on floats and Columns."""
    e2 = e * e
    log = math.log if isinstance(sin_phi, float) else F.log
    return (1 - e2) * (sin_phi / (1 - e2 * sin_phi * sin_phi)
                       - (1 / (2 * e)) * log((1 - e * sin_phi) / (1 + e * sin_phi)))


def _albers_constants(lat1: float, lat2: float, lat0: float, a: float, inv_f: float) -> dict:
    e2, _ = _ellipsoid(a, inv_f)
    e = math.sqrt(e2)

    def m(lat):
        s = math.sin(math.radians(lat))
        return math.cos(math.radians(lat)) / math.sqrt(1 - e2 * s * s)

    q1, q2, q0 = (_albers_q(math.sin(math.radians(v)), e) for v in (lat1, lat2, lat0))
    n = (m(lat1) ** 2 - m(lat2) ** 2) / (q2 - q1)
    c = m(lat1) ** 2 + n * q1
    return {"e": e, "e2": e2, "n": n, "c": c, "rho0": a * math.sqrt(c - n * q0) / n,
            "qp": _albers_q(1.0, e)}


def albers_forward(lon: Column, lat: Column, lat1: float, lat2: float, lat0: float, lon0: float,
                   false_easting: float, false_northing: float, a: float, inv_f: float
                   ) -> tuple[Column, Column]:
    """Albers equal-area conic on an ellipsoid (Snyder 1987, eqs. 14-1 to 14-4): (x, y) in metres."""
    k = _albers_constants(lat1, lat2, lat0, a, inv_f)
    q = _albers_q(F.sin(F.radians(lat)), k["e"])
    rho = a * F.sqrt(F.lit(k["c"]) - k["n"] * q) / k["n"]
    theta = k["n"] * (F.radians(lon) - math.radians(lon0))
    ok = ~is_missing(lon) & ~is_missing(lat)
    return (F.when(ok, rho * F.sin(theta) + false_easting),
            F.when(ok, k["rho0"] - rho * F.cos(theta) + false_northing))


def albers_inverse(x: Column, y: Column, lat1: float, lat2: float, lat0: float, lon0: float,
                   false_easting: float, false_northing: float, a: float, inv_f: float
                   ) -> tuple[Column, Column]:
    """Inverse Albers: (lon, lat) in degrees; latitude from the authalic latitude series (Snyder eq. 3-18)
    refined by one Newton step."""
    k = _albers_constants(lat1, lat2, lat0, a, inv_f)
    n, e2 = k["n"], k["e2"]
    dx, dy = x - false_easting, F.lit(k["rho0"]) - (y - false_northing)
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    q = (F.lit(k["c"]) - rho * rho * n * n / (a * a)) / n
    beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), q / k["qp"])))
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = (beta + (e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * beta)
           + (23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * beta)
           + (761 * e6 / 45360) * F.sin(6 * beta))
    # One step of Snyder's iteration (eq. 3-16) takes the series to full double precision.
    e = k["e"]
    sp = F.sin(phi)
    w = 1 - e2 * sp * sp
    phi = phi + w * w / (2 * F.cos(phi)) * (
        q / (1 - e2) - sp / w + (1 / (2 * e)) * F.log((1 - e * sp) / (1 + e * sp)))
    ok = ~is_missing(x) & ~is_missing(y)
    return F.when(ok, F.degrees(theta / n) + lon0), F.when(ok, F.degrees(phi))


def with_path_point(df: DataFrame, path: str, t: str, x_out: str, y_out: str) -> DataFrame:
    """Add the point at fraction ``t`` of a polyline's length (planar, in its own units).

    Built in stages (segment lengths, cumulative ends, segment index) so each
    array expression is evaluated once per row."""
    n = F.size(path)
    df = df.withColumn("_lens", F.transform(_idx_range(n), lambda i: F.hypot(
        F.get(path, i + 1)["x"] - F.get(path, i)["x"], F.get(path, i + 1)["y"] - F.get(path, i)["y"])))
    df = df.withColumn("_ends", F.aggregate("_lens", F.array(F.lit(0.0)),
                                            lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v))))
    df = df.withColumn("_target", F.col(t) * F.element_at("_ends", -1))
    df = df.withColumn("_seg", F.greatest(F.least(
        F.size(F.filter("_ends", lambda e: e < F.col("_target"))) - 1, n - 2), F.lit(0)))
    seg = F.col("_seg")
    seg_len = F.get("_lens", seg)
    frac = F.when(seg_len > 0, (F.col("_target") - F.get("_ends", seg)) / seg_len).otherwise(F.lit(0.0))
    p0 = F.get(path, seg)
    p1 = F.coalesce(F.get(path, seg + 1), p0)
    return (df.withColumn(x_out, p0["x"] + frac * (p1["x"] - p0["x"]))
              .withColumn(y_out, p0["y"] + frac * (p1["y"] - p0["y"]))
              .drop("_lens", "_ends", "_target", "_seg"))


def cell_of(v: Column, size: float) -> Column:
    """Grid cell index of a coordinate (null for null or NaN)."""
    return F.when(~is_missing(v), F.floor(v / F.lit(size)).cast("long"))


def polygon_ring(cx: Column, cy: Column, radius: float, sides: int = 20) -> Column:
    """A closed ``sides``-gon of ``radius`` around a point; the last vertex repeats the first."""
    verts = F.transform(F.sequence(F.lit(0), F.lit(sides - 1)), lambda k: F.struct(
        (cx + F.lit(radius) * F.cos(2 * math.pi * k / sides)).alias("x"),
        (cy + F.lit(radius) * F.sin(2 * math.pi * k / sides)).alias("y")))
    return F.concat(verts, F.array(F.get(verts, 0)))
