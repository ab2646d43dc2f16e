"""Spatial operators: point layers, reprojection, overlays and distance joins.

Spark has no spatial predicates, so spatial joins are grid-cell equi-joins:

* Containment (``attach_containing``): each polygon is listed in the grid
  cells it covers, with the edges that touch the cell; inner cells have none. Cells are grouped into one row holding the candidate polygons
  sorted by feature_id. Each point joins exactly one cell row (a one-to-one
  left join, broadcast by adaptive execution when the cell table is small),
  and the first candidate that contains it is the lowest feature_id. No point
  is duplicated and no per-point aggregation shuffle follows.
* Distance (``nearest_within``): cells as wide as the search radius; the
  smaller side is copied to its neighbouring cells, so a pair within the
  radius always shares a cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions import geometry as G

# EPSG codes that denote the same geographic frame for overlays.
EQUIVALENT_CRS = [{4326, 4269}]

# Default grid cell, in the layer's units (degrees for geographic layers).
DEFAULT_CELL = 0.01


class CrsMismatch(ValueError):
    pass


def make_point_layer(df: DataFrame, x: str, y: str, crs: int, x_out: str = "x",
                     y_out: str = "y") -> DataFrame:
    """Declare coordinate columns and their CRS without moving points.

    The CRS is kept in the columns' metadata; values are unchanged (overlays
    treat null and NaN coordinates as missing).
    """
    meta = {"crs": int(crs)}
    return (df.withColumn(x_out, F.col(x).cast("double"))
              .withColumn(y_out, F.col(y).cast("double"))
              .withMetadata(x_out, meta).withMetadata(y_out, meta))


def layer_crs(df: DataFrame, column: str) -> int | None:
    meta = df.schema[column].metadata or {}
    return meta.get("crs")


def same_crs(a: int | None, b: int | None) -> bool:
    if a is None or b is None or a == b:
        return True
    return any(a in group and b in group for group in EQUIVALENT_CRS)


def require_same_crs(a_df: DataFrame, a_col: str, b_df: DataFrame, b_col: str) -> None:
    """Fail while the plan is built when two layers declare different CRSs."""
    a, b = layer_crs(a_df, a_col), layer_crs(b_df, b_col)
    if not same_crs(a, b):
        raise CrsMismatch(f"layers are in different coordinate systems: EPSG:{a} and EPSG:{b}")


def project_utm10n(lon: Column, lat: Column) -> tuple[Column, Column]:
    """EPSG:4326 degrees to EPSG:32610 metres (UTM zone 10N on WGS84)."""
    return G.tm_forward(lon, lat, **G.UTM10N)


def unproject_utm10n(e: Column, n: Column) -> tuple[Column, Column]:
    return G.tm_inverse(e, n, **G.UTM10N)


def project_ca_albers(lon: Column, lat: Column) -> tuple[Column, Column]:
    """EPSG:4269 degrees to EPSG:3310 metres (California Albers on GRS80)."""
    return G.albers_forward(lon, lat, **G.CA_ALBERS)


def unproject_ca_albers(x: Column, y: Column) -> tuple[Column, Column]:
    return G.albers_inverse(x, y, **G.CA_ALBERS)


# Geographic frames (degrees), treated as one datum: NAD83 and WGS84 differ by
# about a metre in California, well below geocoding precision.
GEOGRAPHIC = {4326, 4269}

# Projected systems: forward from and inverse to geographic degrees.
PROJECTED = {
    32610: (project_utm10n, unproject_utm10n),
    3310: (project_ca_albers, unproject_ca_albers),
}


def projection(from_crs: int, to_crs: int):
    """A function (x, y) -> (x, y) of Columns between two supported CRSs, via geographic degrees."""
    known = GEOGRAPHIC | set(PROJECTED)
    if from_crs not in known or to_crs not in known:
        raise ValueError(f"no projection from EPSG:{from_crs} to EPSG:{to_crs}")
    if same_crs(from_crs, to_crs):
        return lambda x, y: (x, y)

    def run(x: Column, y: Column) -> tuple[Column, Column]:
        if from_crs in PROJECTED:
            x, y = PROJECTED[from_crs][1](x, y)
        if to_crs in PROJECTED:
            x, y = PROJECTED[to_crs][0](x, y)
        return x, y
    return run


def reproject_points(df: DataFrame, x: str, y: str, from_crs: int, to_crs: int,
                     x_out: str | None = None, y_out: str | None = None) -> DataFrame:
    """Transform point columns between supported CRSs; a no-op between equal frames."""
    x_out, y_out = x_out or x, y_out or y
    fx, fy = projection(from_crs, to_crs)(F.col(x), F.col(y))
    meta = {"crs": int(to_crs)}
    return (df.withColumn("_px", fx).withColumn("_py", fy)
              .withColumn(x_out, F.col("_px")).withColumn(y_out, F.col("_py"))
              .drop("_px", "_py").withMetadata(x_out, meta).withMetadata(y_out, meta))


def reproject_rings(df: DataFrame, rings: str, from_crs: int, to_crs: int, out: str | None = None) -> DataFrame:
    """Transform every vertex of a polygon column (array of rings of (x, y)) in place, row by row."""
    fn = projection(from_crs, to_crs)

    def vertex(p: Column) -> Column:
        px, py = fn(p["x"], p["y"])
        return F.struct(px.alias("x"), py.alias("y"))
    return df.withColumn(out or rings, F.transform(rings, lambda r: F.transform(r, vertex)))


# ---------------------------------------------------------------- containment

def _columns_in_row(e: Column, row: Column, cell: float) -> tuple[Column, Column]:
    """First and last grid column that edge ``e`` can touch within a grid row, with a margin for rounding."""
    margin = cell * 1e-6
    low, high = row * F.lit(cell) - margin, (row + 1) * F.lit(cell) + margin

    def x_at(x: Column, y: Column) -> Column:
        inside = F.greatest(low, F.least(high, y))
        return F.when(e["y1"] == e["y2"], x).otherwise(
            e["x1"] + (e["x2"] - e["x1"]) * (inside - e["y1"]) / (e["y2"] - e["y1"]))

    a, b = x_at(e["x1"], e["y1"]), x_at(e["x2"], e["y2"])
    return G.cell_of(F.least(a, b) - margin, cell), G.cell_of(F.greatest(a, b) + margin, cell)


def _upto(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))


def polygon_cell_index(polygons: DataFrame, attrs: list[str], cell: float = DEFAULT_CELL) -> DataFrame:
    """Grid cell -> candidate polygons (feature_id first, so sorting orders by it).

    A candidate has the polygon's edges that touch the cell and no others, so an outline
    is not copied to all cells it surrounds; an inner cell has none. The even-odd
    rule also counts the edges to the right of the cell. Of these, ``odd`` tells
    whether the number crossing the top of the grid row is odd. Below the top the number changes where
    an edge ends; two edges that meet to the right of the cell cancel out, so ``flips`` has the
    heights of only those corners where one edge lies to the right and its neighbour does not.
    Rings must be closed."""
    bb = G.bbox(F.col("rings"))
    known = [v.isNotNull() & ~F.isnan(v) for v in bb.values()]
    p = polygons.filter(known[0] & known[1] & known[2] & known[3])
    edges = p.select("feature_id", F.explode(G.ring_corners(F.col("rings"))).alias("c")).select(
        "feature_id", F.struct("c.x1", "c.y1", "c.x2", "c.y2").alias("e"),
        F.struct(F.col("c.x2").alias("x1"), F.col("c.y2").alias("y1"), F.col("c.x3").alias("x2"),
                 F.col("c.y3").alias("y2")).alias("next"))
    y1, y2 = G.cell_of(F.col("e.y1"), cell), G.cell_of(F.col("e.y2"), cell)
    rows = edges.select("feature_id", "e", y1.alias("r1"), y2.alias("r2"),
                        F.explode(F.sequence(F.least(y1, y2), F.greatest(y1, y2))).alias("_cy"))
    first, last = _columns_in_row(F.col("e"), F.col("_cy"), cell)
    rows = rows.withColumn("first", first).withColumn("last", last)
    touching = rows.select("feature_id", "_cy", F.explode(F.sequence("first", "last")).alias("_cx"), "e")

    corners = edges.withColumn("_cy", y2)
    here, there = (_columns_in_row(F.col(c), F.col("_cy"), cell)[0] for c in ("e", "next"))
    flips = corners.select("feature_id", "_cy", F.explode(_upto(F.least(here, there), F.greatest(here, there) - 1)).alias("_cx"),
                           F.col("e.y2").alias("flip"))

    tops = (rows.filter((F.col("r1") > F.col("_cy")) != (F.col("r2") > F.col("_cy")))
            .groupBy("feature_id", "_cy").agg(F.collect_list("first").alias("tops")))
    inner = tops.select("feature_id", "_cy", "tops", F.explode(_upto(F.array_min("tops"), F.array_max("tops") - 1)).alias("_cx"))
    inner = inner.withColumn("odd", F.size(F.filter("tops", lambda t: t > F.col("_cx"))) % 2).filter("odd = 1").drop("tops")

    parts = touching.unionByName(flips, allowMissingColumns=True).unionByName(inner, allowMissingColumns=True)
    cells = parts.groupBy("feature_id", "_cx", "_cy").agg(
        F.collect_list("e").alias("edges"), F.collect_list("flip").alias("flips"),
        F.coalesce(F.max("odd"), F.lit(0)).alias("odd"))
    cand = F.struct("feature_id", *attrs, "edges", "flips", "odd")
    return (cells.join(p.select("feature_id", *attrs), "feature_id")
            .groupBy("_cx", "_cy").agg(F.sort_array(F.collect_list(cand)).alias("_cands")))


def _contains(c: Column, px: Column, py: Column) -> Column:
    """Even-odd rule with the boundary counted as inside, from what the point's cell knows of the polygon."""
    crossed = (F.size(F.filter(c["edges"], lambda e: G.ray_crosses(e, px, py)))
               + F.size(F.filter(c["flips"], lambda y: y > py)) + c["odd"])
    return (crossed % 2 == 1) | F.exists(c["edges"], lambda e: G.on_edge(e, px, py))


def _keeper(pred, px: Column, py: Column):
    """One-argument predicate for ``filter``: the candidate contains the point and passes ``pred``."""
    def keep(c):
        base = _contains(c, px, py)
        return base if pred is None else (pred(c) & base)
    return keep


def attach_containing(points: DataFrame, polygons: DataFrame, attrs: list[str],
                      picks: dict[str, object] | None = None, x: str = "lon", y: str = "lat",
                      cell: float = DEFAULT_CELL) -> DataFrame:
    """Add, per pick, a struct of the lowest-feature_id polygon containing each point.

    ``picks`` maps an output column to a predicate on a candidate (for example
    its layer); by default one column ``hit`` over all polygons. Points with
    null or NaN coordinates, or in no polygon, get null. One row per input row.
    Layers that declare different coordinate systems are refused.
    """
    require_same_crs(points, x, polygons, "rings")
    picks = picks or {"hit": None}
    index = polygon_cell_index(polygons, attrs, cell)
    px, py = G.clean_coord(F.col(x)), G.clean_coord(F.col(y))
    pts = points.withColumn("_cx", G.cell_of(px, cell)).withColumn("_cy", G.cell_of(py, cell))
    j = pts.join(index, ["_cx", "_cy"], "left")
    # Containment is tested once per candidate; each pick then scans the short list of hits.
    j = j.withColumn("_hits", F.transform(F.filter("_cands", _keeper(None, px, py)),
                                          lambda c: c.dropFields("edges", "flips", "odd")))
    for name, pred in picks.items():
        hit = F.get("_hits", 0) if pred is None else F.get(F.filter("_hits", pred), 0)
        j = j.withColumn(name, hit)
    return j.drop("_cx", "_cy", "_cands", "_hits")


def overlay_points(points: DataFrame, polygons: DataFrame, attrs: list[str], x: str = "lon",
                   y: str = "lat", cell: float = DEFAULT_CELL) -> DataFrame:
    """Each point with the attributes (and feature_id) of the polygon containing it, or nulls."""
    j = attach_containing(points, polygons, attrs, x=x, y=y, cell=cell)
    return j.select(*[c for c in points.columns], F.col("hit.feature_id").alias("feature_id"),
                    *[F.col(f"hit.{a}").alias(a) for a in attrs])


def assign_fips(points: DataFrame, polygons: DataFrame, vintage: int = 2010, x: str = "lon",
                y: str = "lat", cell: float = DEFAULT_CELL) -> DataFrame:
    """Tract and block codes of each point for one vintage, in one grid join."""
    polys = polygons.filter(F.col("layer").isin("tract", "block") & (F.col("vintage") == vintage))
    j = attach_containing(points, polys, ["layer", "geoid"], x=x, y=y, cell=cell, picks={
        "_tract": lambda c: c["layer"] == "tract", "_block": lambda c: c["layer"] == "block"})
    return (j.withColumn("tract_geoid", F.col("_tract.geoid"))
             .withColumn("block_geoid", F.col("_block.geoid")).drop("_tract", "_block"))


def assign_vintages(points: DataFrame, polygons: DataFrame, x: str = "lon", y: str = "lat",
                    cell: float = DEFAULT_CELL) -> DataFrame:
    """2000 and 2010 tract codes of each point and whether they differ."""
    polys = polygons.filter((F.col("layer") == "tract") & F.col("vintage").isin(2000, 2010))
    j = attach_containing(points, polys, ["vintage", "geoid"], x=x, y=y, cell=cell, picks={
        "_t2000": lambda c: c["vintage"] == 2000, "_t2010": lambda c: c["vintage"] == 2010})
    a, b = F.col("_t2000.geoid"), F.col("_t2010.geoid")
    changed = F.when(a.isNull() & b.isNull(), F.lit(None).cast("boolean")).otherwise(~a.eqNullSafe(b))
    return (j.withColumn("tract_2000", a).withColumn("tract_2010", b)
             .withColumn("changed", changed).drop("_t2000", "_t2010"))


# ---------------------------------------------------------------- distance joins

def neighbour_offsets(dims: int) -> Column:
    """All offsets in {-1, 0, 1}^dims as an array of int arrays."""
    import itertools
    offs = [F.array(*[F.lit(v) for v in o]) for o in itertools.product((-1, 0, 1), repeat=dims)]
    return F.array(*offs)


def nearest_within(points: DataFrame, px: str, py: str, sites: DataFrame, sx: str, sy: str,
                   site_fields: list[str], radius: float, order_field: str) -> DataFrame:
    """Nearest site within ``radius`` (planar units) of each point, ties to the smallest ``order_field``.

    Sites (the smaller layer) are copied to the 3 x 3 cells around their own;
    cells are grouped into one row of candidates; each point joins its own cell
    (left join, one row per point) and picks the minimum (distance, order_field).
    """
    cell = float(radius)
    s = sites.filter(~G.is_missing(F.col(sx)) & ~G.is_missing(F.col(sy)))
    s = s.select(*site_fields, F.col(sx).alias("_sx"), F.col(sy).alias("_sy"),
                 G.cell_of(F.col(sx), cell).alias("_c0"), G.cell_of(F.col(sy), cell).alias("_c1"),
                 F.explode(neighbour_offsets(2)).alias("_o"))
    s = s.select("*", (F.col("_c0") + F.get("_o", 0)).alias("_cx"),
                 (F.col("_c1") + F.get("_o", 1)).alias("_cy"))
    cand = F.struct("_sx", "_sy", *site_fields)
    index = s.groupBy("_cx", "_cy").agg(F.collect_list(cand).alias("_sites"))
    x, y = G.clean_coord(F.col(px)), G.clean_coord(F.col(py))
    pts = points.withColumn("_cx", G.cell_of(x, cell)).withColumn("_cy", G.cell_of(y, cell))
    j = pts.join(index, ["_cx", "_cy"], "left")
    scored = F.transform("_sites", lambda c: F.struct(
        F.hypot(c["_sx"] - x, c["_sy"] - y).alias("distance"), c[order_field].alias("_ord"),
        *[c[f].alias(f) for f in site_fields]))
    best = F.array_min(F.filter(scored, lambda c: c["distance"] <= radius))
    return j.withColumn("_best", best).drop("_cx", "_cy", "_sites")


def pairs_within(points: DataFrame, sites: DataFrame, radius: float, site_fields: list[str]) -> DataFrame:
    """Each point (lon, lat, ...) with every site at most ``radius`` metres away, measured in UTM zone 10N.

    Sites are copied to the cells around their own, points are not; both drop out without possible coordinates."""
    def placed(df: DataFrame, x: str, y: str) -> DataFrame:
        lon, lat = G.clean_coord(F.col("lon")), G.clean_coord(F.col("lat"))
        e, n = project_utm10n(F.col("lon"), F.col("lat"))
        return df.filter(lon.between(-180, 180) & lat.between(-90, 90)).withColumn(x, e).withColumn(y, n)

    around = placed(sites, "_sx", "_sy").select(*site_fields, "_sx", "_sy", F.explode(neighbour_offsets(2)).alias("_o"))
    around = around.select(*site_fields, "_sx", "_sy", *[(G.cell_of(F.col(c), radius) + F.get("_o", k)).alias(name)
                                                         for k, (c, name) in enumerate((("_sx", "_cx"), ("_sy", "_cy")))])
    at = placed(points, "_px", "_py").withColumn("_cx", G.cell_of(F.col("_px"), radius)).withColumn("_cy", G.cell_of(F.col("_py"), radius))
    pairs = at.join(around, ["_cx", "_cy"]).withColumn("distance_m", F.hypot(F.col("_sx") - F.col("_px"), F.col("_sy") - F.col("_py")))
    return pairs.filter(F.col("distance_m") <= radius).select(*points.columns, *site_fields, "distance_m")


def proximity_join(points: DataFrame, schools: DataFrame, radius: float = 305.0,
                   label: str = "Not within school zone") -> DataFrame:
    """Nearest school within ``radius`` metres of each point, in UTM zone 10N metres."""
    pe, pn = project_utm10n(F.col("lon"), F.col("lat"))
    pts = points.withColumn("_e", pe).withColumn("_n", pn)
    se, sn = project_utm10n(F.col("lon"), F.col("lat"))
    sch = schools.select("site_id", "site", se.alias("_se"), sn.alias("_sn"))
    j = nearest_within(pts, "_e", "_n", sch, "_se", "_sn", ["site_id", "site"], radius, "site_id")
    return (j.withColumn("school_site_id", F.col("_best.site_id"))
             .withColumn("school_site", F.col("_best.site"))
             .withColumn("distance_m", F.col("_best.distance"))
             .withColumn("zone", F.coalesce(F.col("_best.site"), F.lit(label)))
             .drop("_best", "_e", "_n"))


def unit_vector(lon: Column, lat: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def reverse_geocode(sites: DataFrame, points: DataFrame, max_distance: float = 200.0,
                    site_key: str = "site_id", point_fields: list[str] | None = None) -> DataFrame:
    """Nearest reference point to each site within ``max_distance`` metres (great circle).

    Both layers go to unit vectors on a 3-D grid whose cell is the search angle,
    so poles and the antimeridian need no special case. Sites are copied to the
    27 surrounding cells; reference points are not copied. Ties go to the
    smallest ref_id. One row per site; sites with missing coordinates get nulls.
    """
    point_fields = point_fields or ["house", "street_name", "zip"]
    cell = max_distance / G.EARTH_RADIUS_M
    s = sites.filter(~G.is_missing(F.col("lon")) & ~G.is_missing(F.col("lat")))
    sv = unit_vector(F.col("lon"), F.col("lat"))
    s = s.select(site_key, F.col("lon").alias("_slon"), F.col("lat").alias("_slat"),
                 *[F.floor(v / cell).cast("long").alias(f"_s{i}") for i, v in enumerate(sv)],
                 F.explode(neighbour_offsets(3)).alias("_o"))
    s = s.select(site_key, "_slon", "_slat",
                 *[(F.col(f"_s{i}") + F.get("_o", i)).alias(f"_c{i}") for i in range(3)])
    p = points.filter(~G.is_missing(F.col("lon")) & ~G.is_missing(F.col("lat")))
    pv = unit_vector(F.col("lon"), F.col("lat"))
    p = p.select("ref_id", "lon", "lat", *point_fields,
                 *[F.floor(v / cell).cast("long").alias(f"_c{i}") for i, v in enumerate(pv)])
    pairs = s.join(p, ["_c0", "_c1", "_c2"])
    d = G.haversine_m(F.col("_slon"), F.col("_slat"), F.col("lon"), F.col("lat"))
    pairs = pairs.withColumn("distance_m", d).filter(F.col("distance_m") <= max_distance)
    best = (pairs.groupBy(site_key)
                 .agg(F.min(F.struct("distance_m", "ref_id", *point_fields)).alias("_b")))
    return (sites.select(site_key).join(best, site_key, "left")
                 .select(site_key, "_b.ref_id", *[f"_b.{f}" for f in point_fields], "_b.distance_m"))


# ---------------------------------------------------------------- shapes

def buffer_points(df: DataFrame, radius: float = 305.0, sides: int = 20) -> DataFrame:
    """A ``sides``-gon of ``radius`` metres around each point, in UTM zone 10N metres.

    Points with missing coordinates are left out; other columns are kept.
    """
    e, n = project_utm10n(F.col("lon"), F.col("lat"))
    ok = df.filter(~G.is_missing(F.col("lon")) & ~G.is_missing(F.col("lat")))
    return ok.withColumn("ring", G.polygon_ring(e, n, radius, sides))


def polygon_vertices(polygons: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per vertex of every ring, with ring and vertex positions."""
    r = polygons.select("feature_id", *attrs, F.posexplode("rings").alias("ring", "_r"))
    v = r.select("feature_id", *attrs, "ring", F.posexplode("_r").alias("vertex", "_p"))
    return v.select("feature_id", *attrs, F.col("ring").cast("int"), F.col("vertex").cast("int"),
                    F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))
