"""Geocoders against pandas brute-force matchers over the same tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from geoweave.operators import geocode
from geoweave.plans import geocoding
import reference_rules as R


def _requests(folder, lookups=False):
    r = pd.read_parquet(f"{folder}/geocode_requests.parquet").drop_duplicates("request_id").assign(source="request")
    if lookups:
        typed = pd.read_parquet(f"{folder}/address_lookups.parquet").rename(columns={"lookup_id": "request_id"})
        r = pd.concat([r, typed.assign(source="lookup")], ignore_index=True)
        r = r.astype(object).where(r.notna(), None)
    r["std"] = r.street.map(R.standard_street)
    hs = r["std"].map(R.split_house)
    r["house"] = pd.Series([h for h, _ in hs], index=r.index, dtype=object)
    r["name"] = pd.Series([n for _, n in hs], index=r.index, dtype=object)
    r["zip5"] = r.zip.map(R.zip5)
    r["city_u"] = r.city.map(R.upper_trim)
    r["state_u"] = r.state.map(R.state_code)
    return r


@pytest.fixture(scope="module")
def requests_pdf(sf001):
    return _requests(sf001)


def _rooftop_expected(req, pts):
    out = {}
    by_key = pts.groupby(["house", "street_name"])
    groups = {k: g for k, g in by_key}
    for row in req.itertuples():
        cands = groups.get((row.house, row.name)) if row.house is not None else None
        if cands is not None:
            if row.zip5 is not None:
                cands = cands[cands.zip == row.zip5]
            else:
                cands = cands[(cands.city == row.city_u) & (cands.state == row.state_u)]
        n = 0 if cands is None else len(cands)
        ref = None if n == 0 else int(cands.ref_id.min())
        out[row.request_id] = (ref, n, "M" if n == 1 else "T" if n > 1 else "U")
    return out


def test_rooftop_brute_force(spark, sf001, requests_pdf):
    pts = pd.read_parquet(f"{sf001}/address_points.parquet")
    want = _rooftop_expected(requests_pdf, pts)
    got = {r.request_id: (r.ref_id, r.candidates, r.status)
           for r in geocoding.geocode_rooftop(spark, sf001).collect()}
    assert got == want
    assert sum(1 for v in want.values() if v[2] == "M") > 100


def test_rooftop_brute_force_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    pts = pd.read_parquet(f"{folder}/address_points.parquet")
    want = _rooftop_expected(_requests(folder), pts)
    got = {r.request_id: (r.ref_id, r.candidates, r.status)
           for r in geocoding.geocode_rooftop(spark, folder).collect()}
    assert got == want


def test_rooftop_reads_requests_once_beside_its_address_list(spark, sf0001):
    plan = geocoding.geocode_rooftop(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[request_id", plan)) == 1


def test_distinct_keys_and_their_requests(spark):
    """Each different address has one key, also where fields are null, empty or hold control characters (made up here)."""
    addresses = [("1 MAIN ST", "A\x1fB", "C", "94601"), ("1 MAIN ST", "A", "B\x1fC", "94601"), ("1 MAIN ST", None, "CA", None),
                 ("1 MAIN ST", "\0", "CA", None), ("1 MAIN ST", "", "CA", None), ("1 MAIN ST", "-", "CA", None),
                 (None, None, None, None)]
    rows = [(k, *address) for k, address in enumerate(addresses * 2)]
    requests = spark.createDataFrame(rows + rows[:3], "request_id long, street string, city string, state string, zip string")
    keys = [r.gkey for r in geocode.distinct_keys(requests).collect()]
    keyed = {r.request_id: r.gkey for r in geocode.keyed_requests(requests).collect()}
    assert len(keys) == len(set(keys)) == len(addresses) and set(keys) == set(keyed.values()) and len(keyed) == len(rows)
    assert all(keyed[k] == keyed[k + len(addresses)] for k in range(len(addresses)))


def _point_on_path(path, t):
    lens = [((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2) ** 0.5 for a, b in zip(path, path[1:])]
    target = t * sum(lens)
    acc = 0.0
    for k, seg in enumerate(lens):
        if acc + seg >= target or k == len(lens) - 1:
            f = (target - acc) / seg if seg > 0 else 0.0
            a, b = path[k], path[k + 1]
            return a["x"] + f * (b["x"] - a["x"]), a["y"] + f * (b["y"] - a["y"])
        acc += seg


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_range_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    requests_pdf = _requests(sf001)
    segs = pd.read_parquet(f"{sf001}/street_segments.parquet")
    sides = []
    for s in segs.itertuples():
        for side, f, t in (("L", s.l_from, s.l_to), ("R", s.r_from, s.r_to)):
            if pd.notna(f) and pd.notna(t):
                sides.append((s.tlid, side, int(f), int(t), s.street_name, s.zip, s.city, s.state, list(s.path)))
    want = {}
    for row in requests_pdf.itertuples():
        hits = []
        if row.house is not None:
            for tlid, side, f, t, name, z, c, st, path in sides:
                if name != row.name:
                    continue
                if row.zip5 is not None and z != row.zip5:
                    continue
                if row.zip5 is None and (c != row.city_u or st != row.state_u):
                    continue
                if min(f, t) <= row.house <= max(f, t) and (row.house - f) % 2 == 0:
                    hits.append((tlid, 0 if side == "L" else 1, side, f, t, path))
        if not hits:
            want[row.request_id] = (None, None, None, None, "U")
            continue
        tlid, _, side, f, t, path = min(hits, key=lambda h: (h[0], h[1]))
        frac = (abs(row.house - f) + 1) / (abs(t - f) + 2)
        x, y = _point_on_path([{"x": p["x"], "y": p["y"]} for p in path], frac)
        want[row.request_id] = (tlid, side, x, y, "M" if len(hits) == 1 else "T")
    got = {r.request_id: (r.tlid, r.side, r.lon, r.lat, r.status)
           for r in geocoding.geocode_range(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and g[1] == w[1] and g[4] == w[4], (k, g, w)
        if w[2] is not None:
            assert g[2] == pytest.approx(w[2], abs=1e-9) and g[3] == pytest.approx(w[3], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    r = pd.read_parquet(f"{sf001}/geocode_requests.parquet").drop_duplicates("request_id")
    r = r[r.street.isna() | (r.street.fillna("").str.replace(R.WS, "", regex=True) == "")]
    pl = pd.read_parquet(f"{sf001}/places.parquet")
    pl["pname"] = pl.name.map(R.norm)
    want = {}
    for row in r.itertuples():
        c = R.norm(row.city)
        hits = pl[(pl.kind == "city") & (pl.pname == c)] if c else pl.iloc[0:0]
        level = "Place"
        if hits.empty:
            z = R.zip5(row.zip)
            hits = pl[(pl.kind == "zip") & (pl.pname == z)] if z else pl.iloc[0:0]
            level = "Postal"
        if hits.empty:
            want[row.request_id] = (None, None, "U")
        else:
            want[row.request_id] = (int(hits.ref_id.min()), level, "M" if len(hits) == 1 else "T")
    got = {x.request_id: (x.ref_id, x.match_level, x.status) for x in geocoding.geocode_place(spark, sf001).collect()}
    assert got == want and len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intersection_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    r = pd.read_parquet(f"{sf001}/geocode_requests.parquet").drop_duplicates("request_id")
    segs = pd.read_parquet(f"{sf001}/street_segments.parquet")
    ends = {}
    for s in segs.itertuples():
        for p in (s.path[0], s.path[-1]):
            ends.setdefault((p["x"], p["y"]), []).append((R.base_name(s.street_name), s.zip, R.upper_trim(s.city), s.tlid))
    want = {}
    for row in r.itertuples():
        ab = R.crossing(row.street)
        if ab is None:
            continue
        z, city = R.zip5(row.zip), R.upper_trim(row.city)
        nodes = []
        for xy, segs_at in ends.items():
            sa = [e for e in segs_at if e[0] == ab[0]]
            sb = [e for e in segs_at if e[0] == ab[1]]
            pairs = [(a, b) for a in sa for b in sb if a[3] != b[3]]
            if not pairs:
                continue
            ok = any((z is not None and z in (a[1], b[1])) or (z is None and city in (a[2], b[2])) for a, b in pairs)
            if ok:
                nodes.append(xy)
        nodes = sorted(set(nodes))
        want[row.request_id] = ((nodes[0] if nodes else (None, None)), len(nodes),
                                "M" if len(nodes) == 1 else "T" if nodes else "U")
    got = {x.request_id: ((x.lon, x.lat), x.crossings, x.status)
           for x in geocoding.geocode_intersection(spark, sf001).collect()}
    assert got == want and sum(1 for v in want.values() if v[2] != "U") > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuzzy_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    requests_pdf = _requests(sf001, lookups=True)
    segs = pd.read_parquet(f"{sf001}/street_segments.parquet")
    known = set(zip(segs.street_name, segs.zip))
    names = segs.groupby("zip").street_name.apply(lambda s: sorted(set(s))).to_dict()
    want = {}
    for row in requests_pdf.itertuples():
        if not re.match("[0-9]+ .", row.std or "") or row.zip5 is None or (row.name, row.zip5) in known:
            continue
        digits = re.sub(r"[^0-9]", "", row.name)
        best = None
        for cand in names.get(row.zip5, []):
            if re.sub(r"[^0-9]", "", cand) != digits:
                continue
            d = R.levenshtein(row.name, cand)
            if d > 2:
                continue
            score = 100 * (1 - d / max(len(row.name), len(cand)))
            if score >= 70 and (best is None or (-score, cand) < (-best[1], best[0])):
                best = (cand, score)
        want[row.source, row.request_id] = (row.name, best[0] if best else None, best[1] if best else None)
    got = {(x.source, x.request_id): (x.street_name, x.matched_name, x.score)
           for x in geocoding.geocode_fuzzy(spark, sf001).collect()}
    assert sum(1 for w in want.values() if w[1]) > 10
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        if want[k][2] is not None:
            assert got[k][2] == pytest.approx(want[k][2])


SEGMENT_SCHEMA = ("tlid long, street_name string, city string, state string, zip string, l_from int, l_to int, "
                  "r_from int, r_to int, path array<struct<x:double,y:double>>")
REQUEST_SCHEMA = "source string, request_id long, street string, city string, state string, zip string"


def test_fuzzy_on_made_up_misspellings(spark):
    from geoweave.operators import geocode
    path = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}]
    segs = spark.createDataFrame([
        (1, "N NIMBUS LN", "A", "CA", "90001", 1, 99, 2, 98, path),
        (2, "23RD AVE", "A", "CA", "90001", 1, 99, 2, 98, path),
        (3, "24TH AVE", "A", "CA", "90001", 1, 99, 2, 98, path),
        (4, "N NIMBUS LN", "B", "CA", "90002", 1, 99, 2, 98, path)], SEGMENT_SCHEMA)
    reqs = spark.createDataFrame([
        ("request", 1, "10 N NIMBIS LN", "A", "CA", "90001"),
        ("request", 2, "10 23RF AVE", "A", "CA", "90001"),
        ("request", 3, "10 QQQQQ ST", "A", "CA", "90001"),
        ("request", 4, "10 N NIMBUS LN", "A", "CA", "90001"),
        ("request", 5, "10 N NIMBIS LN", "A", "CA", None)], REQUEST_SCHEMA)
    got = {r.request_id: (r.matched_name, r.score) for r in geocode.geocode_fuzzy(reqs, segs).collect()}
    assert got[1] == ("N NIMBUS LN", pytest.approx(100 * (1 - 1 / 11)))
    assert got[2][0] == "23RD AVE"
    assert got[3] == (None, None)
    assert 4 not in got and 5 not in got


def test_full_geocoder_one_row_per_request(spark, sf001):
    g = geocoding.geocode_addresses(spark, sf001)
    n = spark.read.parquet(f"{sf001}/geocode_requests.parquet").select("request_id").distinct().count()
    rows = g.collect()
    assert len(rows) == n == len({r.request_id for r in rows})
    levels = {r.match_level for r in rows}
    assert {"PointAddress", "StreetAddress", "Intersection"} <= levels
    assert {r.status for r in rows} <= {"M", "T", "U"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_in_turn_give_the_best_of_all_candidates(spark, data_root, folder):
    from geoweave.operators import geocode
    from geoweave.sources.tables import Tables
    folder = f"{data_root}/{folder}"
    t = Tables(spark, folder)
    tables = t.geocode_requests, t.address_points, t.street_segments, t.places
    all_of = {}
    for c in geocode.all_candidates(*tables).collect():
        all_of.setdefault(c.request_id, []).append(
            ((c.level_rank, -c.score), (c.ref_id or 0, c.lon, c.lat, c.match_level, c.matched_address)))
    got = geocoding.geocode_addresses(spark, folder).collect()
    for r in got:
        ranked = sorted(all_of.get(r.request_id, []))
        equal = sum(rank == ranked[0][0] for rank, _ in ranked)
        assert (r.candidates, r.status) == (equal, "U" if not equal else "M" if equal == 1 else "T")
        if ranked:
            assert (r.ref_id or 0, r.lon, r.lat, r.match_level) == ranked[0][1][:4]
            assert r.score == -ranked[0][0][1]
    assert all_of.keys() <= {r.request_id for r in got}


def test_retry_unmatched_keeps_one_row_per_request(spark, sf001):
    out = geocoding.retry_unmatched(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/geocode_requests.parquet").select("request_id").distinct().count()
    assert len(out) == n == len({r.request_id for r in out})
    assert {r.attempt for r in out} == {1, 2}
    assert all(r.status in ("M", "T") for r in out if r.attempt == 1)


def test_census_batch_layout(spark, sf001):
    out = geocoding.census_batch_geocode(spark, sf001)
    assert out.columns == ["id", "in_address", "match_status", "match_type", "matched_address", "lon_lat", "tlid",
                           "street_side", "state_fips", "county_fips", "tract_fips", "block_fips", "lon", "lat"]
    rows = out.collect()
    assert len(rows) == len({r.id for r in rows})
    for r in rows:
        assert r.match_status in ("Match", "Tie", "No_Match")
        if r.match_status == "No_Match":
            assert r.lon_lat is None and r.match_type is None
        else:
            x, y = (float(v) for v in r.lon_lat.split(","))
            assert x == pytest.approx(r.lon, abs=1e-6) and y == pytest.approx(r.lat, abs=1e-6)
            if r.state_fips is not None:
                assert len(r.state_fips) == 2 and len(r.county_fips) == 3 and len(r.tract_fips) == 6
    assert any(r.block_fips for r in rows)


@pytest.mark.parametrize("preset,cols", [
    ("latlon", ["request_id", "lon", "lat"]),
    ("latlona", ["request_id", "lon", "lat", "address"]),
])
def test_detail_presets(spark, sf0001, preset, cols):
    assert geocoding.geocode_detail_levels(spark, sf0001, preset).columns == cols


def test_detail_components_are_those_of_the_match(spark, sf0001):
    points = {}
    for p in pd.read_parquet(f"{sf0001}/address_points.parquet").itertuples():
        points.setdefault((p.lon, p.lat), set()).add((p.house, p.street_name, p.city, p.state, p.zip))
    rows = geocoding.geocode_detail_levels(spark, sf0001).collect()
    for r in rows:
        found = (r.street_number, r.route, r.locality, r.administrative_area_level_1, r.postal_code)
        if r.type == "PointAddress":
            assert found in points[r.lon, r.lat]
        elif r.type == "StreetAddress":
            assert r.address.startswith(f"{r.street_number} {r.route} ".lower().strip())
        else:
            assert r.street_number is None
        if r.type == "Place":
            assert r.route is None and r.locality.lower() == r.address
        if r.type == "Postal":
            assert r.route is None and r.postal_code == r.address
        if r.type is None:
            assert r.status == "U" and set(found) == {None}
    assert {"PointAddress", "StreetAddress", "Place"} <= {r.type for r in rows}


def test_detail_all_candidates_best_first(spark, sf0001):
    rows = geocoding.geocode_detail_levels(spark, sf0001, "all").collect()
    best = {r.request_id: r for r in geocoding.geocode_addresses(spark, sf0001).collect()}
    for r in rows:
        if r.candidates:
            ranks = [c.level_rank for c in r.candidates]
            assert ranks == sorted(ranks)
            assert r.candidates[0].match_level == best[r.request_id].match_level
        else:
            assert best[r.request_id].status == "U"


def _inside_rings(rings, px, py):
    """Even-odd rule with the boundary counted as inside, over every ring."""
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


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flagship_tract_and_share_agree_with_brute_force(spark, data_root, folder):
    from compare import duck
    from geoweave.plans import census
    sf001 = f"{data_root}/{folder}"
    out = geocoding.sites_by_minor_share(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/geocode_requests.parquet").select("request_id").distinct().count()
    assert len(out) == n == len({r.request_id for r in out})
    best = {r.request_id: r for r in geocoding.geocode_addresses(spark, sf001).collect()}
    tracts = (spark.read.parquet(f"{sf001}/area_polygons.parquet")
              .filter("layer = 'tract' AND vintage = 2010").orderBy("feature_id").collect())
    shares = {r.geoid: r for r in duck(census.PERCENT_OF_TOTAL_SQL, sf001).itertuples()}
    for r in out:
        assert r.status == best[r.request_id].status and r.match_level == best[r.request_id].match_level
        if r.lon is None:
            assert r.tract_geoid is None and r.pct_under18 is None
            continue
        want = next((t.geoid for t in tracts if _inside_rings(t.rings, r.lon, r.lat)), None)
        assert r.tract_geoid == want
        d = shares.get(r.tract_geoid)
        if d is None or d.pct_under18 != d.pct_under18:
            assert r.pct_under18 is None
        else:
            assert r.pct_under18 == pytest.approx(d.pct_under18) and r.totpop == pytest.approx(d.totpop)
    assert folder == "odd" or any(r.pct_under18 is not None for r in out)
