"""Typed-in places, the address file, estimates on old borders and hotspots, each against brute force."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import reference_rules as R
from geoweave.functions import address as A
from geoweave.operators import hotspots
from geoweave.plans import census, geocoding, requests, spatial

UNITS = ("first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth fourteenth "
         "fifteenth sixteenth seventeenth eighteenth nineteenth").upper().split()
TENS = "TWENTY THIRTY FORTY FIFTY SIXTY SEVENTY EIGHTY NINETY".split()


def load(folder, name, *columns):
    table = pd.read_parquet(f"{folder}/{name}.parquet", columns=list(columns) or None).astype(object)
    return table.where(table.notna(), None)


def state2(value):
    code = R.state_code(value and re.sub(R.WS, " ", value))
    return code if code and re.fullmatch("[A-Z]{2}", code) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landmarks(spark, data_root, folder):
    folder = f"{data_root}/{folder}"

    def facts(row):
        return (R.norm(row.zip) or "")[:5] or None, R.norm(row.city), state2(row.state)

    named = defaultdict(list)
    for p in load(folder, "places").itertuples():
        if p.kind != "zip":
            named[R.norm(p.name)].append(p)
    want = {}
    for row in load(folder, "address_lookups").itertuples():
        name = R.norm(row.street)
        if not name or name[0].isdigit():
            continue
        left = named.get(name, [])
        for k, value in enumerate(facts(row)):
            left = [p for p in left if value and facts(p)[k] == value] or left
        best = min(left, key=lambda p: p.ref_id, default=None)
        want[row.lookup_id] = ((best.ref_id, best.kind, best.name, best.lon, best.lat) if best else (None,) * 5) + (
            len(left), "U" if not left else "M" if len(left) == 1 else "T")
    got = geocoding.geocode_landmark(spark, folder).collect()
    assert len(got) == len(want) and {r.lookup_id: tuple(r)[1:] for r in got} == want
    assert {w[-1] for w in want.values()} >= {"M", "U"}


def digits(street):
    """Ordinal names as digits, by trying one and two words at each place."""
    names = {w: n for n, w in enumerate(UNITS, 1)} | {t[:-1] + "IETH": 10 * k for k, t in enumerate(TENS, 2)}
    names |= {f"{t}-{u}": 10 * k + n for k, t in enumerate(TENS, 2) for n, u in enumerate(UNITS[:9], 1)}
    words, out = street.split(" "), []
    while words:
        pair = "-".join(words[:2])
        if len(words) > 1 and words[0] in TENS and pair in names:
            words[:2] = [pair]
        n = names.get(words[0])
        out.append(f"{n}{R.ordinal(str(n))}" if n else words[0])
        words.pop(0)
    return " ".join(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_address_file(spark, data_root, tmp_path, folder):
    folder = f"{data_root}/{folder}"
    asked = load(folder, "geocode_requests", "request_id", "street", "city", "state", "zip").drop_duplicates("request_id")
    typed = load(folder, "address_lookups").rename(columns={"lookup_id": "request_id"})
    want, rejected = Counter(), {}
    for source, table in (("request", asked), ("lookup", typed)):
        for row in table.itertuples():
            street = R.standard_street(row.street)
            street = street and re.sub("(^| )EXPRESSWAY$", r"\1EXPY", digits(street))
            parts = R.crossing(street)
            found = bool(parts or street and re.search("[0-9]", street))
            address = (" & ".join(parts) if parts else street, R.norm(row.city), state2(row.state), R.zip5(row.zip))
            if found and (address[3] or address[1] and address[2]):
                want[address] += 1
            else:
                rejected[source, row.request_id] = ["street"] * (not found) + (
                    [n for n, v in zip(("city", "state", "zip"), address[1:]) if not v]
                    if not (address[3] or address[1] and address[2]) else [])
    got = requests.prepare_address_file(spark, folder, str(tmp_path / "file")).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: r.requests for r in got} == want
    aside = spark.read.parquet(str(tmp_path / "file/rejected")).collect()
    assert {(r.source, r.request_id): r.missing for r in aside} == rejected
    assert spark.read.parquet(str(tmp_path / "file/mapped")).count() == sum(want.values())


def test_spelled_out_ordinals(spark):
    lines = ["4 FOURTH AVE", "TWENTY-FIRST ST", "9 TWENTY FIRST ST", "TWELFTH", "NINETY-NINTH & THIRTIETH", "FIFTY ST",
             "FIRSTLY ST", "TWENTY TENTH ST", "FORTY SECOND"]
    got = spark.createDataFrame([(x,) for x in lines], "s string").select(A.number_ordinals(A.col("s"))).collect()
    assert [r[0] for r in got] == ["4 4TH AVE", "21ST ST", "9 21ST ST", "12TH", "99TH & 30TH", "FIFTY ST", "FIRSTLY ST",
                                   "TWENTY 10TH ST", "42ND"] == [digits(x) for x in lines]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_on_old_tracts(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    points = spatial.assign_vintages(spark, folder).collect()
    demo = {r.geoid: r for r in census.percent_of_total(spark, folder).collect()}
    per_new = Counter(p.tract_2010 for p in points)
    want = {g: [0, None, None, 0] for g in load(folder, "area_polygons").query(
        "layer == 'tract' and vintage == 2000").geoid if g}
    for p in points:
        if p.tract_2000:
            row, d = want[p.tract_2000], demo.get(p.tract_2010) if p.tract_2010 else None
            row[0] += 1
            row[3] += d is None or d.totpop is None
            for k, value in ((1, d and d.totpop), (2, d and d.under18)):
                if value is not None:
                    row[k] = (row[k] or 0) + value / per_new[p.tract_2010]
    got = {r.geoid: r for r in census.estimates_on_2000_tracts(spark, folder).collect()}
    assert got.keys() == want.keys()
    for g, (n, total, young, without) in want.items():
        r = got[g]
        assert (r.points, r.points_without_data) == (n, without)
        assert r.totpop == pytest.approx(total) and r.under18 == pytest.approx(young)
        assert r.pct_under18 == (pytest.approx(100 * young / total) if total and young is not None else None)
    if all(p.tract_2000 for p in points):
        assert sum(r.totpop or 0 for r in got.values()) == pytest.approx(
            sum(demo[g].totpop or 0 for g in per_new if g in demo))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_hotspots(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    latest = {}
    for r in load(folder, "provider_responses").itertuples():
        if r.provider == "census" and r.http_status == 200:
            try:
                found = json.loads(r.body or "")["result"]["addressMatches"]
            except (ValueError, KeyError, TypeError):
                continue
            if found:
                blocks = found[0].get("geographies", {}).get("Census Blocks") or [{}]
                key = (r.fetched_at, r.response_id, blocks[0].get("GEOID"))
                latest[r.request_id] = max(latest.get(r.request_id, key), key)
    sites = Counter(block for _, _, block in latest.values())
    corners = defaultdict(set)
    for p in load(folder, "area_polygons").itertuples():
        if p.layer == "block" and p.vintage == 2010 and p.geoid:
            corners[p.geoid] |= {(round(v["x"], 6), round(v["y"], 6)) for ring in p.rings for v in ring}
    n = len(corners)
    mean = sum(sites[g] for g in corners) / n
    spread = math.sqrt(sum((sites[g] - mean) ** 2 for g in corners) / n)
    got = {r.geoid: r for r in census.site_hotspots(spark, folder).collect()}
    assert got.keys() == corners.keys()
    for g, mine in corners.items():
        near = [o for o, other in corners.items() if o == g or mine & other]
        local, k = sum(sites[o] for o in near), len(near)
        below = spread * math.sqrt((n * k - k * k) / (n - 1))
        z = (local - mean * k) / below if below else None
        r = got[g]
        assert (r.sites, r.neighbours, r.local) == (sites[g], k, local)
        assert r.z == (pytest.approx(z, abs=2e-6) if z is not None else None)
        assert r.spot == ("hot" if r.z and r.z >= 1.96 else "cold" if r.z and r.z <= -1.96 else None)


def test_equal_counts_have_no_hotspot(spark):
    areas = spark.createDataFrame([("a", 2), ("b", 2)], "geoid string, sites long")
    alone = spark.createDataFrame([("a", "a"), ("b", "b")], "geoid string, other string")
    assert all(r.z is None and r.spot is None for r in hotspots.hotspots(areas, alone, "sites").collect())
    assert hotspots.hotspots(areas.limit(1), alone.limit(1), "sites").first().z is None
