"""Address preparation jobs against reference SQL, and the text rules on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoweave.functions import address as A
from geoweave.operators import prepare, tables
from geoweave.plans import requests
from compare import assert_same

CASES = [
    ("clean_addresses", requests.clean_addresses, requests.CLEAN_ADDRESSES_SQL),
    ("normalize_zip_state", requests.normalize_zip_state, requests.NORMALIZED_ZIP_STATE_SQL),
    ("flag_incomplete", requests.flag_incomplete, requests.INCOMPLETE_ADDRESSES_SQL),
    ("compose_address", requests.compose_address, requests.COMPOSED_ADDRESSES_SQL),
    ("dedupe_addresses", requests.dedupe_addresses, requests.DEDUPED_ADDRESSES_SQL),
    ("account_upload_summary", requests.account_upload_summary, requests.ACCOUNT_SUMMARY_SQL),
    ("apply_corrections", requests.apply_corrections, requests.CORRECTED_REQUESTS_SQL),
    ("validate_addresses", requests.validate_addresses, requests.ID_PROBLEMS_SQL),
    ("ingest_address_uploads", requests.ingest_address_uploads, requests.CLEAN_REQUEST_TABLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), sql, folder)


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first().o


STANDARD_FORMS = [
    ("294 7TH AVE #D", "294 7TH AVE"),
    ("1805 n nimbus ln unit 12b", "1805 N NIMBUS LN"),
    (" 307 21St Ave ", "307 21ST AVE"),
    ("418 18nd ave", "418 18TH AVE"),
    ("23TH AVE", "23RD AVE"),
    ("111 11st st", "111 11TH ST"),
    ("1548, N Nimbus Ln", "1548 N NIMBUS LN"),
    ("461 N NIMBUS Lane", "461 N NIMBUS LN"),
    ("12 North Main Street", "12 N MAIN ST"),
    ("12 No Main Street", "12 N MAIN ST"),
    ("P.O. Box 12", "PO BOX 12"),
    ("post office box 9", "PO BOX 9"),
    ("200 Main St Suite 900", "200 MAIN ST"),
    ("5 Elm Ave Apt. 4", "5 ELM AVE"),
    ("North", "NORTH"),
    ("   ", None),
    (None, None),
]


@pytest.mark.parametrize("raw,std", STANDARD_FORMS)
def test_standard_street_form(spark, raw, std):
    assert _one(spark, A.standardize_street, raw) == std


def test_standard_form_is_idempotent(spark, sf001):
    df = requests.standardize_streets(spark, sf001)
    again = df.select(A.standardize_street(F.col("street_std")).alias("again"), "street_std")
    assert again.filter(~F.col("again").eqNullSafe(F.col("street_std"))).count() == 0


@pytest.mark.parametrize("raw,base,unit", [
    ("294 7TH AVE #D", "294 7TH AVE", "#D"),
    ("267 11TH AVE UNIT 12B ", "267 11TH AVE", "UNIT 12B"),
    ("1 Main St # 4-B", "1 Main St", "# 4-B"),
    ("200 Main St Suite 900", "200 Main St", "Suite 900"),
    ("5 Elm ste. 7", "5 Elm", "ste. 7"),
    ("10 Unitas Way", "10 Unitas Way", None),
    (None, None, None),
])
def test_strip_units(spark, raw, base, unit):
    df = spark.createDataFrame([(1, raw)], "request_id long, street string")
    r = prepare.strip_units(df).first()
    assert (r.street_base, r.unit) == (base, unit)


@pytest.mark.parametrize("raw,a,b", [
    ("CORNER OF 9TH AVE AND POPLAR Drive", "9TH", "POPLAR"),
    ("13th ave & w birch pl", "13TH", "W BIRCH"),
    ("N Yarrow Way And 13Th Ave", "N YARROW", "13TH"),
    ("123 MAIN ST & 5TH AVE", None, None),
    ("A & B & C", None, None),
    ("1548 N Nimbus Ln", None, None),
])
def test_crossings(spark, raw, a, b):
    df = spark.createDataFrame([(1, raw)], "request_id long, street string")
    got = prepare.standardize_intersections(df).collect()
    if a is None:
        assert got == []
    else:
        assert (got[0].street_a, got[0].street_b) == (a, b)


def test_validate_fails_on_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "request_id long, street string")
    with pytest.raises(ValueError, match="city"):
        tables.validate_addresses(df)


def test_compose_skips_nulls_and_appends_country(spark):
    df = spark.createDataFrame([(1, "1 MAIN ST", None, "CA", None), (2, None, None, None, None)],
                               "request_id long, street string, city string, state string, zip string")
    r = {x.request_id: x for x in prepare.compose_address(df, country="USA").collect()}
    assert r[1].comma_style == "1 MAIN ST, CA, USA"
    assert r[1].space_style == "1 MAIN ST CA USA"
    assert r[2].all_commas == "USA"
    r = {x.request_id: x for x in prepare.compose_address(df).collect()}
    assert r[2].comma_style is None and r[1].all_commas == "1 MAIN ST,CA"


def test_split_address_lines_reads_each_line_alone(spark):
    # Gazetteer rows and address lines made up for the test; both lines have one id.
    places = spark.createDataFrame([("city", "FORT FIELD"), ("city", "FORT FIELD CITY")], "kind string, name string")
    lines = spark.createDataFrame([(1, "1 MAIN ST FORT FIELD CITY CA"), (1, "2 OAK AVE FORT FIELD CA")], "id long, line string")
    split = prepare.split_address_lines(lines, places)
    assert {(r.street, r.city) for r in split.collect()} == {("MAIN ST", "FORT FIELD CITY"), ("OAK AVE", "FORT FIELD")}


def test_split_address_lines_finds_longest_city(spark):
    # Gazetteer rows and address lines made up for the test.
    places = spark.createDataFrame(
        [(1, "city", "NORTH FIELD"), (2, "city", "FIELD"), (3, "city", "White Field"), (4, "zip", "90001")],
        "ref_id long, kind string, name string")
    lines = spark.createDataFrame([
        (1, "12 Main St North Field CA 90001"),
        (2, "5 ELM AVE, WHITE FIELD, CA 90002-1234"),
        (3, "7 OAK RD UNKNOWN TOWN CA"),
        (4, "12 MAIN ST"),
        (5, "9 PINE LN FIELD 90001"),
        (6, "FIELD"),
        (7, None),
    ], "id long, line string")
    got = {r.id: (r.house, r.street, r.city, r.state, r.zip)
           for r in prepare.split_address_lines(lines, places).collect()}
    assert got[1] == (12, "MAIN ST", "NORTH FIELD", "CA", "90001")
    assert got[2] == (5, "ELM AVE", "WHITE FIELD", "CA", "90002")
    assert got[3] == (7, "OAK RD UNKNOWN TOWN", None, "CA", None)
    assert got[4] == (12, "MAIN ST", None, None, None)
    assert got[5] == (9, "PINE LN", "FIELD", None, "90001")
    assert got[6] == (None, "FIELD", None, None, None)
    assert got[7] == (None, None, None, None, None)
