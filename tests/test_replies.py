"""Jobs over stored provider replies against reference SQL, plus made-up edge cases."""

from __future__ import annotations

import json

import pytest

from geoweave.operators import providers
from geoweave.plans import replies
from compare import assert_same

CASES = [
    ("flatten_esri_responses", replies.flatten_esri_responses, replies.ESRI_LOCATIONS_SQL),
    ("flatten_google_responses", replies.flatten_google_responses, replies.GOOGLE_FIRST_RESULTS_SQL),
    ("flatten_census_responses", replies.flatten_census_responses, replies.CENSUS_FIRST_MATCHES_SQL),
    ("flatten_block_responses", replies.flatten_block_responses, replies.BLOCK_LOOKUPS_SQL),
    ("ingest_provider_responses", replies.ingest_provider_responses, replies.STANDARD_GEOCODES_SQL),
    ("latest_response_per_request", replies.latest_response_per_request, replies.LATEST_SUCCESS_SQL),
    ("best_candidate", replies.best_candidate, replies.BEST_ESRI_CANDIDATES_SQL),
    ("conform_columns", replies.conform_columns, replies.CONFORMED_ESRI_SQL),
    ("compare_geocoders", replies.compare_geocoders, replies.PROVIDER_DISTANCES_SQL),
    ("match_quality_report", replies.match_quality_report, replies.MATCH_QUALITY_SQL),
    ("reconcile_counts", replies.reconcile_counts, replies.RECONCILED_COUNTS_SQL),
    ("attach_geocodes", replies.attach_geocodes, replies.ATTACHED_GEOCODES_SQL),
    ("fill_defaults", replies.fill_defaults, replies.LABELLED_CENSUS_RESULTS_SQL),
    ("split_matched", replies.split_matched, replies.MATCHED_GOOGLE_ROWS_SQL),
    ("widen_address_components", replies.widen_address_components, replies.ADDRESS_COMPONENTS_SQL),
    ("build_request_table", replies.build_request_table, replies.REQUEST_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-7, abs_=1e-6)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), sql, folder, rel=1e-7, abs_=1e-6)


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, 100 + i, p, None, s, b) for i, (p, s, b) in enumerate(rows)],
        "response_id long, request_id long, provider string, fetched_at timestamp, http_status int, body string")


def test_bad_bodies_never_fail(spark):
    # Replies made up for the test: truncated, empty, wrong types, not an array.
    rows = [("esri", 200, '{"locations":[{"score":"high","location":{"x":1.5,"y":2}}]}'),
            ("esri", 200, '{"locations":{"x":1}}'),
            ("esri", 200, '{"locations":['),
            ("esri", 200, ""),
            ("esri", 503, None)]
    out = providers.flatten_esri(_responses(spark, rows)).collect()
    assert len(out) == 1 and out[0].score is None and out[0].lon == 1.5 and out[0].lat == 2.0
    std = {r.response_id: r.outcome for r in providers.standard_geocodes(_responses(spark, rows)).collect()}
    assert std == {0: "matched", 1: "no_match", 2: "unreadable", 3: "unreadable", 4: "failed"}


def test_batch_payload_round_trip(spark, sf001):
    out = replies.build_batch_payloads(spark, sf001)
    batches = out.orderBy("batch").collect()
    ids = []
    for b in batches:
        recs = json.loads(b.payload)["records"]
        assert len(recs) == b.records <= 1000
        got = [r["attributes"]["OBJECTID"] for r in recs]
        assert got == sorted(got)
        assert set(recs[0]["attributes"]) == {"OBJECTID", "Address", "City", "Region", "Postal"}
        ids.extend(got)
    assert all(b.records == 1000 for b in batches[:-1])
    assert ids == sorted(set(ids))
    n = spark.read.parquet(f"{sf001}/geocode_requests.parquet").select("request_id").distinct().count()
    assert len(ids) == n
