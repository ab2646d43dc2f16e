"""Jobs over raw address uploads: cleaning, standard forms, checks and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import address as A
from geoweave.operators import prepare, tables
from geoweave.session import materialize, run_dir
from geoweave.sources.tables import Tables


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street lines without extra spaces, commas, '#', '/', '@'; city and state unified."""
    return prepare.clean_addresses(Tables(spark, data_dir).geocode_requests)


def strip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment and suite parts split off street lines."""
    return prepare.strip_units(Tables(spark, data_dir).geocode_requests)


def standardize_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street lines in the standard form the geocoders join on."""
    return prepare.standardize_streets(Tables(spark, data_dir).geocode_requests)


def standardize_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossing descriptions turned into two base street names."""
    return prepare.standardize_intersections(Tables(spark, data_dir).geocode_requests)


def normalize_zip_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit ZIPs and two-letter states, null where unreadable."""
    return prepare.normalize_zip_state(Tables(spark, data_dir).geocode_requests)


def flag_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing address components and whether the address can be geocoded."""
    return prepare.flag_incomplete(Tables(spark, data_dir).geocode_requests)


def compose_address(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """One-line addresses in comma, space and all-comma styles."""
    return prepare.compose_address(Tables(spark, data_dir).geocode_requests, country)


def dedupe_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalized address with its first request and request count."""
    return prepare.dedupe_addresses(Tables(spark, data_dir).geocode_requests)


def split_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys from one-line addresses.

    Each request's components are joined into a one-line address without commas
    (the hardest case) and split again, the city found through the gazetteer."""
    t = Tables(spark, data_dir)
    lines = prepare.compose_address(prepare.distinct_requests(t.geocode_requests)).select(
        F.col("request_id").alias("id"), F.col("space_style").alias("line"))
    return prepare.split_address_lines(lines.filter(F.col("line").isNotNull()), t.places)


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated request ids; fails when a required column is missing."""
    return tables.validate_addresses(Tables(spark, data_dir).geocode_requests)


def account_upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rows, requests, repeats, late and incomplete requests, time span."""
    return tables.account_upload_summary(Tables(spark, data_dir).geocode_requests)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their latest manual correction merged field by field.

    Corrections that name unknown request ids are written to a side table
    (``unknown_corrections``) in the shared folder."""
    t = Tables(spark, data_dir)
    merged, unknown = tables.apply_corrections(t.geocode_requests, t.address_corrections)
    unknown.write.mode("overwrite").parquet(run_dir(spark, "unknown_corrections"))
    return merged


def ingest_address_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw uploads to a clean request table, one row per request.

    Repeated deliveries count once; rows without street, city and ZIP go to a
    quarantine table with reason 'no_location'. Both tables are written and the
    clean table is read back."""
    out_dir = out_dir or run_dir(spark, "requests")
    reqs = prepare.distinct_requests(Tables(spark, data_dir).geocode_requests)
    bad = A.is_blank("street") & A.is_blank("city") & A.is_blank("zip")
    flagged = reqs.withColumn("_bad", bad)
    (flagged.filter("_bad").drop("_bad").withColumn("reason", F.lit("no_location"))
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    clean = flagged.filter(~F.col("_bad")).select(
        "request_id", "account", "name",
        *[A.norm_text(c).alias(c) for c in ("street", "city", "state", "zip")],
        "submitted_at", "received_at",
        tables.is_late(F.col("received_at"), F.col("submitted_at")).alias("is_late"))
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def prepare_address_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete, standardized addresses of requests and lookups for a geocoder, each listed once.

    Writes two tables: ``mapped`` gives the address of each complete request, so that
    results can be joined back; ``rejected`` holds the others with the parts they lack."""
    out_dir = out_dir or run_dir(spark, "address_file")
    t = Tables(spark, data_dir)
    listed = materialize(prepare.listed_addresses(prepare.typed_requests(t.geocode_requests, t.address_lookups)), "listed")
    listed.filter(F.size("missing") > 0).write.parquet(f"{out_dir}/rejected")
    listed.filter(F.size("missing") == 0).drop("missing").write.parquet(f"{out_dir}/mapped")
    address = ["street", "city", "state", "zip"]
    return spark.read.parquet(f"{out_dir}/mapped").groupBy(*address).agg(F.count("*").alias("requests"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the input tables registered as views under their own names.

_WS = r"'[\t\n\x0B\f\r ]+'"


def _norm_sql(c: str) -> str:
    return f"nullif(upper(trim(regexp_replace({c}, {_WS}, ' ', 'g'))), '')"


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, {_WS}, '', 'g') = '')"


CLEAN_ADDRESSES_SQL = f"""
SELECT request_id,
       nullif(trim(regexp_replace(regexp_replace(upper(street), '[,#/@]', ' ', 'g'), {_WS}, ' ', 'g')), '')
         AS street_clean,
       upper(trim(regexp_replace(city, {_WS}, ' ', 'g'))) AS city_clean,
       upper(trim(regexp_replace(state, {_WS}, ' ', 'g'))) AS state_clean
FROM geocode_requests
"""

NORMALIZED_ZIP_STATE_SQL = """
WITH s AS (SELECT request_id, trim(zip) AS z,
                  CASE WHEN upper(trim(state)) IN ('CALIFORNIA', 'CALIF', 'CALIF.') THEN 'CA'
                       ELSE upper(trim(state)) END AS st
           FROM geocode_requests)
SELECT request_id,
       CASE WHEN regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN substr(z, 1, 5) END AS zip5,
       CASE WHEN regexp_full_match(st, '[A-Z]{2}') THEN st END AS state2
FROM s
"""

INCOMPLETE_ADDRESSES_SQL = f"""
WITH m AS (
  SELECT request_id,
         {_blank_sql('street')} OR NOT coalesce(regexp_matches(street, '[0-9]'), false) AS no_street,
         {_blank_sql('city')} AS no_city, {_blank_sql('state')} AS no_state, {_blank_sql('zip')} AS no_zip
  FROM geocode_requests)
SELECT request_id,
       list_filter(['street', 'city', 'state', 'zip'],
                   lambda x, i: [no_street, no_city, no_state, no_zip][i]) AS missing,
       NOT no_street AND ((NOT no_city AND NOT no_state) OR NOT no_zip) AS enough
FROM m
"""

COMPOSED_ADDRESSES_SQL = """
WITH p AS (SELECT request_id, street, city, state, zip,
                  CASE WHEN state IS NULL AND zip IS NULL THEN NULL ELSE concat_ws(' ', state, zip) END AS sz
           FROM geocode_requests)
SELECT request_id,
       CASE WHEN coalesce(street, city, sz) IS NOT NULL THEN concat_ws(', ', street, city, sz) END AS comma_style,
       CASE WHEN coalesce(street, city, state, zip) IS NOT NULL THEN concat_ws(' ', street, city, state, zip) END
         AS space_style,
       CASE WHEN coalesce(street, city, state, zip) IS NOT NULL THEN concat_ws(',', street, city, state, zip) END
         AS all_commas
FROM p
"""

DEDUPED_ADDRESSES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM geocode_requests),
k AS (SELECT request_id, {_norm_sql('street')} AS street_key, {_norm_sql('city')} AS city_key,
             substr({_norm_sql('zip')}, 1, 5) AS zip_key FROM r)
SELECT street_key, city_key, zip_key, min(request_id) AS first_request_id, count(*) AS requests
FROM k WHERE street_key IS NOT NULL GROUP BY ALL
"""

ACCOUNT_SUMMARY_SQL = f"""
SELECT account, count(*) AS rows, count(DISTINCT request_id) AS requests,
       count(*) - count(DISTINCT request_id) AS repeats,
       count(DISTINCT CASE WHEN received_at > submitted_at + INTERVAL 24 HOUR THEN request_id END) AS late,
       count(DISTINCT CASE WHEN NOT (NOT ({_blank_sql('street')} OR NOT coalesce(regexp_matches(street, '[0-9]'), false))
                                     AND ((NOT {_blank_sql('city')} AND NOT {_blank_sql('state')})
                                          OR NOT {_blank_sql('zip')}))
                           THEN request_id END) AS incomplete,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM geocode_requests GROUP BY account
"""

CORRECTED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM geocode_requests),
c AS (SELECT * FROM address_corrections
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY corrected_at DESC, correction_id DESC) = 1)
SELECT r.request_id, coalesce(c.street, r.street) AS street, coalesce(c.city, r.city) AS city,
       coalesce(c.state, r.state) AS state, coalesce(c.zip, r.zip) AS zip, c.request_id IS NOT NULL AS corrected
FROM r LEFT JOIN c USING (request_id)
"""

ID_PROBLEMS_SQL = """
SELECT request_id, count(*) AS rows, count(DISTINCT geocode_requests) = 1 AS identical,
       CASE WHEN request_id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS problem
FROM geocode_requests GROUP BY request_id
HAVING request_id IS NULL OR count(*) > 1
"""

CLEAN_REQUEST_TABLE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM geocode_requests)
SELECT request_id, account, name, {_norm_sql('street')} AS street, {_norm_sql('city')} AS city,
       {_norm_sql('state')} AS state, {_norm_sql('zip')} AS zip, submitted_at, received_at,
       received_at > submitted_at + INTERVAL 24 HOUR AS is_late
FROM r WHERE NOT ({_blank_sql('street')} AND {_blank_sql('city')} AND {_blank_sql('zip')})
"""
