"""Gaps in the street reference, stores by share of minors, and outages of services, against brute force."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

import reference_rules as R
from geoweave.plans import census, geocoding
from geoweave.sources.tables import SCHEMAS, Tables
from geoweave.streaming import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reference_gaps(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    asked = pd.read_parquet(f"{folder}/geocode_requests.parquet").drop_duplicates("request_id").assign(source="request")
    typed = pd.read_parquet(f"{folder}/address_lookups.parquet").rename(columns={"lookup_id": "request_id"})
    asked = pd.concat([asked, typed.assign(source="lookup")], ignore_index=True).astype(object)
    fixed = {(r.source, r.request_id): r.matched_name for r in geocoding.geocode_fuzzy(spark, folder).collect() if r.matched_name}
    sides = defaultdict(list)
    for s in pd.read_parquet(f"{folder}/street_segments.parquet").itertuples():
        sides[s.zip, s.street_name] += [(a, b) for a, b in ((s.l_from, s.l_to), (s.r_from, s.r_to)) if a == a and b == b]
    points = Counter(zip(*(pd.read_parquet(f"{folder}/address_points.parquet")[c] for c in ("zip", "street_name"))))
    rows, accounts = Counter(), defaultdict(set)
    for r in asked.where(asked.notna(), None).itertuples():
        std, zip5 = R.standard_street(r.street), R.zip5(r.zip)
        m = re.match("([0-9]+) (.+)$", std or "")
        if m and zip5:
            street, house = (zip5, fixed.get((r.source, r.request_id), m[2])), int(m[1])
            if not any(min(a, b) <= house <= max(a, b) and (house - a) % 2 == 0 for a, b in sides.get(street, ())):
                key = (*street, "range" if street in sides else "street")
                rows[key] += 1
                accounts[key] |= {r.account} - {None}
    want = {(*key, n, len(accounts[key]), points[key[:2]]) for key, n in rows.items()}
    got = geocoding.reference_gaps(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and {r.gap for r in got} == {"street", "range"}


def test_reference_gaps_are_counted_from_written_requests(spark, sf0001):
    plan = geocoding.reference_gaps(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation [account" in plan and "Relation [request_id" not in plan


def test_liquor_stores_by_share_of_minors(spark, sf001):
    liquor = {r.request_id for r in Tables(spark, sf001).geocode_requests.filter("site_type = 'liquor'").collect()}
    stores = {r.matched_address: r.state_fips + r.county_fips + r.tract_fips
              for r in geocoding.census_batch_geocode(spark, sf001).collect() if r.id in liquor and r.tract_fips}
    of = {r.geoid: r["class"] for r in census.classify_quantile(spark, sf001).collect()}
    young = {r.geoid: r.under18 or 0 for r in census.percent_of_total(spark, sf001).collect()}
    count, tracts = Counter(of.get(g) for g in stores.values()), Counter(of.values())
    got = {r["class"]: r for r in geocoding.liquor_by_minor_share(spark, sf001).collect()}
    assert got.keys() == count.keys() | tracts.keys() and sum(r.stores for r in got.values()) == len(stores) > 0
    for k, r in got.items():
        total = sum(young[g] for g, c in of.items() if c == k)
        assert (r.tracts, r.under18, r.stores) == (tracts[k], total, count[k])
        assert r.stores_per_1000 == (pytest.approx(1000 * count[k] / total) if total else None)


def test_batch_geocoding_of_one_site_type(spark, sf001):
    liquor = {r.request_id for r in Tables(spark, sf001).geocode_requests.filter("site_type = 'liquor'").collect()}
    some = {tuple(r) for r in geocoding.census_batch_geocode(spark, sf001, site_type="liquor").collect()}
    assert some == {tuple(r) for r in geocoding.census_batch_geocode(spark, sf001).collect() if r.id in liquor}


def outages(rows):
    by = defaultdict(list)
    for _, _, provider, at, status, body in rows:
        try:
            over = json.loads(body or "")["status"] == "OVER_QUERY_LIMIT"
        except (ValueError, KeyError, TypeError):
            over = False
        if status != 200 or over:
            by[provider].append((at, status == 429 or over))
    out, hour = [], timedelta(hours=1)
    for provider, times in by.items():
        runs = []
        for at, over in sorted(times):
            if runs and at - runs[-1][-1][0] <= hour:
                runs[-1].append((at, over))
            else:
                runs.append([(at, over)])
        out += [(provider, r[0][0], r[-1][0], len(r), sum(o for _, o in r), r[-1][0] + hour) for r in runs]
    return sorted(out)


def test_outages_with_late_replies_and_a_restart(spark, data_root, tmp_path):
    start, us = datetime(2026, 1, 1), timedelta(microseconds=1)
    hour = timedelta(hours=1)
    times = [start, start + hour, start + 2 * hour + us, start + 9 * hour, start + 11 * hour]
    first = [(k, 1, "esri", t, 503, None) for k, t in enumerate(times)]
    later = [(9, 1, "esri", start + 10 * hour, 200, '{"status": "OVER_QUERY_LIMIT"}'), (10, 1, "esri", start, 200, "{"),
             (11, 2, "google", start, 429, None)]
    folders = [str(tmp_path / n) for n in ("landing", "out", "checkpoint")]

    def land(rows):
        table = spark.createDataFrame(rows, SCHEMAS["provider_responses"])
        table.repartition(3).write.mode("append").parquet(folders[0])

    land(first)
    assert sorted(map(tuple, jobs.provider_outages(spark, *folders).collect())) == outages(first)
    land(later)
    got = sorted(map(tuple, jobs.provider_outages(spark, *folders, max_files_per_trigger=1).collect()))
    assert got == outages(first + later) and len(got) == 4
    stored = Tables(spark, f"{data_root}/sf0.01").provider_responses
    stored.repartition(4).write.parquet(str(tmp_path / "all"))
    got = jobs.provider_outages(spark, str(tmp_path / "all"), str(tmp_path / "o"), str(tmp_path / "c"), 2).collect()
    assert sorted(map(tuple, got)) == outages(map(tuple, stored.collect()))
