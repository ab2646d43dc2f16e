"""Jobs over stored replies of outside geocoding services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.replies import COMPONENT_TYPES
from geoweave.operators import classify, geocode, prepare, providers, tables
from geoweave.session import materialize, run_dir
from geoweave.sources.tables import Tables


def flatten_esri_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per returned location of every ESRI batch reply."""
    return providers.flatten_esri(Tables(spark, data_dir).provider_responses)


def flatten_google_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """First result of each Google reply; failures keep their status."""
    return providers.flatten_google(Tables(spark, data_dir).provider_responses)


def widen_address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address components of each first Google result, one column per type."""
    return providers.widen_address_components(Tables(spark, data_dir).provider_responses)


def flatten_census_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """First match of each Census single-address reply; errors and misses give nulls."""
    return providers.flatten_census(Tables(spark, data_dir).provider_responses)


def flatten_block_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block code of each OK point lookup."""
    return providers.flatten_fcc(Tables(spark, data_dir).provider_responses)


def ingest_provider_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stored replies in one standard geocode table with an outcome per reply.

    Unreadable replies are also written aside, bodies included, for inspection."""
    out_dir = out_dir or run_dir(spark, "geocodes")
    std = providers.standard_geocodes(Tables(spark, data_dir).provider_responses)
    std.filter(F.col("outcome") == "unreadable").write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    std.drop("body").write.mode("overwrite").parquet(f"{out_dir}/geocodes")
    return spark.read.parquet(f"{out_dir}/geocodes")


def latest_response_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful reply per request and provider, with the number of attempts."""
    return providers.latest_response_per_request(Tables(spark, data_dir).provider_responses)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ESRI candidate per reply by match level and score, with a tie flag."""
    return providers.best_candidate(Tables(spark, data_dir).provider_responses)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """ESRI reply entries in the standard geocode layout."""
    return providers.conform_columns(Tables(spark, data_dir).provider_responses)


def compare_geocoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in metres between ESRI and Google points for the same request."""
    return providers.compare_geocoders(Tables(spark, data_dir).provider_responses)


def match_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per provider and outcome, with share and distinct requests."""
    return providers.match_quality_report(Tables(spark, data_dir).provider_responses)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the ESRI output account for every request exactly once?"""
    t = Tables(spark, data_dir)
    ids = t.geocode_requests.select("request_id").distinct()
    out = providers.of_provider(t.provider_responses, "esri").select("request_id")
    return providers.reconcile_counts(ids, out)


def _latest_census(t: Tables) -> DataFrame:
    ok = t.provider_responses.filter(F.col("http_status") == 200)
    latest = providers.latest_per(providers.of_provider(ok, "census"), ["request_id"])
    return providers.flatten_census(latest)


def attach_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request once, with its latest stored census result (or nulls)."""
    t = Tables(spark, data_dir)
    reqs = prepare.distinct_requests(t.geocode_requests).select("request_id", "street", "zip")
    c = _latest_census(t).select("request_id", F.col("lon").alias("g_lon"), F.col("lat").alias("g_lat"),
                                 F.col("matched_address").alias("g_matched_address"),
                                 F.col("tract_geoid").alias("g_tract_geoid"))
    return reqs.join(c, "request_id", "left")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census results with 'unknown' and 'not found' labels for missing values."""
    c = providers.flatten_census(Tables(spark, data_dir).provider_responses)
    out = providers.fill_defaults(c, {"tract_label": ("tract_geoid", "unknown"),
                                      "address_label": ("matched_address", "not found")})
    return out.select("response_id", "tract_geoid", "tract_label", "matched_address", "address_label")


def split_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Google results split into rows with and without coordinates (flag ``matched``)."""
    g = providers.flatten_google(Tables(spark, data_dir).provider_responses)
    return providers.split_matched(g, "lng", "lat").select("response_id", "request_id", "lat", "lng", "matched")


def build_batch_payloads(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """JSON batch request documents of at most ``size`` records in request id order."""
    t = Tables(spark, data_dir)
    reqs = prepare.distinct_requests(t.geocode_requests)
    batches = tables.assign_batches(reqs, size)
    rows = reqs.join(batches, "request_id").select("request_id", "street", "city", "state", "zip", "batch")
    return providers.build_batch_payloads(rows, size)


def build_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query keys for address lookups and six-decimal coordinate keys for point lookups."""
    t = Tables(spark, data_dir)
    parts = ["street", "city", "state", "zip"]
    r = t.geocode_requests
    key = F.concat(*[F.concat(F.lit(("&" if i else "") + p + "="), F.coalesce(F.col(p), F.lit("")))
                     for i, p in enumerate(parts)])
    enc = F.concat(*[F.concat(F.lit(("&" if i else "") + p + "="),
                              F.coalesce(F.url_encode(F.col(p)), F.lit("")))
                     for i, p in enumerate(parts)])
    addr = r.select(F.lit("address").alias("kind"), F.col("request_id").alias("id"), key.alias("key"),
                    enc.alias("encoded"))
    p = t.address_points
    pkey = F.concat(F.lit("lat="), F.format_string("%.6f", "lat"), F.lit("&lon="), F.format_string("%.6f", "lon"))
    pts = p.select(F.lit("point").alias("kind"), F.col("ref_id").alias("id"), pkey.alias("key"),
                   pkey.alias("encoded"))
    return addr.unionByName(pts)



def consensus_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location per request from all stored services; requests on which they disagree are marked."""
    return providers.consensus_geocodes(Tables(spark, data_dir).provider_responses)


def provider_accuracy(spark: SparkSession, data_dir: str, block: float = 100.0, wanted: float = 0.8) -> DataFrame:
    """How far each service's stored locations lie from the rooftop, and whether enough fall within a street block."""
    t = Tables(spark, data_dir)
    truth = geocode.geocode_rooftop(t.geocode_requests, t.address_points).filter("status = 'M'")
    rows = materialize(providers.distances_from_truth(t.provider_responses, truth), "distances")
    report = rows.groupBy("provider").agg(F.count("*").alias("requests"), F.count("distance_m").alias("located"),
                                          F.count_if(F.col("distance_m") <= block).alias("within_block"))
    middle = classify.exact_quantiles(rows, "distance_m", [0.5, 0.95], ["provider"])
    share = F.col("within_block") / F.col("requests")
    return report.join(middle, "provider", "left").select(
        "provider", "requests", "located", "within_block", share.alias("share"), (share >= wanted).alias("reliable"),
        F.get("quantiles", 0).alias("median_m"), F.get("quantiles", 1).alias("p95_m"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the input tables registered as views under their own names.

ESRI_LOCATIONS_SQL = """
WITH r AS (SELECT response_id, request_id, body FROM provider_responses
           WHERE provider = 'esri' AND json_valid(body) AND json_type(body, '$.locations') = 'ARRAY'),
e AS (SELECT response_id, request_id, body,
             unnest(range(json_array_length(body, '$.locations')::BIGINT)) AS position FROM r),
l AS (SELECT response_id, request_id, position, json_extract(body, '$.locations[' || position || ']') AS loc FROM e)
SELECT response_id, request_id, position::INT AS position,
       try_cast(json_extract_string(loc, '$.attributes.ResultID') AS BIGINT) AS result_id,
       try_cast(json_extract_string(loc, '$.location.x') AS DOUBLE) AS lon,
       try_cast(json_extract_string(loc, '$.location.y') AS DOUBLE) AS lat,
       try_cast(json_extract_string(loc, '$.score') AS DOUBLE) AS score,
       json_extract_string(loc, '$.attributes.Loc_name') AS loc_name,
       json_extract_string(loc, '$.attributes.Status') AS status,
       json_extract_string(loc, '$.attributes.Match_addr') AS match_addr,
       json_extract_string(loc, '$.attributes.Side') AS side,
       json_extract_string(loc, '$.attributes.Addr_type') AS addr_type
FROM l
"""

GOOGLE_FIRST_RESULTS_SQL = """
WITH r AS (SELECT response_id, request_id,
                  CASE WHEN json_valid(body) THEN body END AS b FROM provider_responses WHERE provider = 'google'),
f AS (SELECT response_id, request_id, json_extract_string(b, '$.status') AS status,
             CASE WHEN json_extract_string(b, '$.status') = 'OK' THEN json_extract(b, '$.results[0]') END AS first
      FROM r)
SELECT response_id, request_id, status,
       try_cast(json_extract_string(first, '$.geometry.location.lat') AS DOUBLE) AS lat,
       try_cast(json_extract_string(first, '$.geometry.location.lng') AS DOUBLE) AS lng,
       json_extract_string(first, '$.formatted_address') AS formatted_address,
       json_extract_string(first, '$.types[0]') AS accuracy,
       array_to_string(json_extract_string(first, '$.types[*]'), ',') AS address_type
FROM f
"""

ADDRESS_COMPONENTS_SQL = """
WITH r AS (SELECT response_id, CASE WHEN json_valid(body) THEN body END AS b
           FROM provider_responses WHERE provider = 'google'),
f AS (SELECT response_id, json_extract(b, '$.results[0].address_components') AS comps FROM r
      WHERE json_extract_string(b, '$.status') = 'OK' AND json_array_length(b, '$.results') > 0),
c AS (SELECT response_id, CASE WHEN json_type(comps) = 'ARRAY' THEN from_json(comps, '["JSON"]') END AS cl
      FROM f)
SELECT response_id, """ + ",\n       ".join(
    f"list_filter(cl, lambda x: list_contains(json_extract_string(x, '$.types[*]'), '{t}'))[1]"
    f" ->> 'long_name' AS {t}" for t in COMPONENT_TYPES) + """
FROM c
"""


def _form_encoded_sql(column: str) -> str:
    """UTF-8 form encoding (space as '+', '*' kept, '~' escaped) from DuckDB's RFC 3986 url_encode."""
    return f"replace(replace(replace(url_encode({column}), '%20', '+'), '%2A', '*'), '~', '%7E')"


REQUEST_KEYS_SQL = """
SELECT 'address' AS kind, request_id AS id,
       'street=' || coalesce(street, '') || '&city=' || coalesce(city, '') || '&state=' || coalesce(state, '')
         || '&zip=' || coalesce(zip, '') AS key,
       """ + " || '&' || ".join(f"'{c}=' || coalesce({_form_encoded_sql(c)}, '')"
                                for c in ["street", "city", "state", "zip"]) + """ AS encoded
FROM geocode_requests
UNION ALL
SELECT 'point', ref_id, printf('lat=%.6f&lon=%.6f', lat, lon), printf('lat=%.6f&lon=%.6f', lat, lon)
FROM address_points
"""

CENSUS_FIRST_MATCHES_SQL = """
WITH r AS (SELECT response_id, request_id, CASE WHEN json_valid(body) THEN body END AS b
           FROM provider_responses WHERE provider = 'census'),
m AS (SELECT response_id, request_id, json_extract(b, '$.result.addressMatches[0]') AS m,
             coalesce(json_array_length(b, '$.result.addressMatches'), 0)::INT AS matches FROM r)
SELECT response_id, request_id, matches,
       json_extract_string(m, '$.matchedAddress') AS matched_address,
       try_cast(json_extract_string(m, '$.coordinates.x') AS DOUBLE) AS lon,
       try_cast(json_extract_string(m, '$.coordinates.y') AS DOUBLE) AS lat,
       json_extract_string(m, '$.geographies."Census Tracts"[0].GEOID') AS tract_geoid,
       json_extract_string(m, '$.geographies."Census Blocks"[0].GEOID') AS block_geoid,
       try_cast(json_extract_string(m, '$.tigerLine.tigerLineId') AS BIGINT) AS tlid,
       json_extract_string(m, '$.tigerLine.side') AS side
FROM m
"""

BLOCK_LOOKUPS_SQL = """
WITH r AS (SELECT response_id, request_id, CASE WHEN json_valid(body) THEN body END AS b
           FROM provider_responses WHERE provider = 'fcc')
SELECT response_id, request_id, json_extract_string(b, '$.status') AS status,
       CASE WHEN json_extract_string(b, '$.status') = 'OK' THEN json_extract_string(b, '$.Block.FIPS') END
         AS block_fips
FROM r
"""

STANDARD_GEOCODES_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM provider_responses),
f AS (
  SELECT response_id, request_id, provider, fetched_at, http_status, body, b,
         CASE provider
           WHEN 'esri' THEN try_cast(json_extract_string(b, '$.locations[0].location.x') AS DOUBLE)
           WHEN 'google' THEN CASE WHEN json_extract_string(b, '$.status') = 'OK'
                              THEN try_cast(json_extract_string(b, '$.results[0].geometry.location.lng') AS DOUBLE) END
           WHEN 'census' THEN try_cast(json_extract_string(b, '$.result.addressMatches[0].coordinates.x') AS DOUBLE)
         END AS lon,
         CASE provider
           WHEN 'esri' THEN try_cast(json_extract_string(b, '$.locations[0].location.y') AS DOUBLE)
           WHEN 'google' THEN CASE WHEN json_extract_string(b, '$.status') = 'OK'
                              THEN try_cast(json_extract_string(b, '$.results[0].geometry.location.lat') AS DOUBLE) END
           WHEN 'census' THEN try_cast(json_extract_string(b, '$.result.addressMatches[0].coordinates.y') AS DOUBLE)
         END AS lat,
         CASE provider
           WHEN 'esri' THEN json_extract_string(b, '$.locations[0].attributes.Match_addr')
           WHEN 'google' THEN CASE WHEN json_extract_string(b, '$.status') = 'OK'
                              THEN json_extract_string(b, '$.results[0].formatted_address') END
           WHEN 'census' THEN json_extract_string(b, '$.result.addressMatches[0].matchedAddress')
         END AS matched_address,
         CASE provider
           WHEN 'census' THEN json_extract_string(b, '$.result.addressMatches[0].geographies."Census Tracts"[0].GEOID')
           WHEN 'fcc' THEN CASE WHEN json_extract_string(b, '$.status') = 'OK'
                           THEN json_extract_string(b, '$.Block.FIPS') END
         END AS geoid
  FROM r),
o AS (SELECT *, CASE WHEN http_status <> 200 OR body IS NULL THEN 'failed'
                     WHEN b IS NULL THEN 'unreadable'
                     WHEN (lon IS NOT NULL AND lat IS NOT NULL) OR geoid IS NOT NULL THEN 'matched'
                     ELSE 'no_match' END AS outcome FROM f)
SELECT response_id, request_id, provider, fetched_at, outcome,
       CASE WHEN outcome IN ('matched', 'no_match') THEN lon END AS lon,
       CASE WHEN outcome IN ('matched', 'no_match') THEN lat END AS lat,
       CASE WHEN outcome IN ('matched', 'no_match') THEN matched_address END AS matched_address,
       CASE WHEN outcome IN ('matched', 'no_match') THEN geoid END AS geoid
FROM o
"""

LATEST_SUCCESS_SQL = """
WITH a AS (SELECT request_id, provider, count(*) AS attempts FROM provider_responses GROUP BY ALL),
s AS (SELECT request_id, provider, response_id, fetched_at FROM provider_responses
      WHERE http_status = 200 AND json_valid(body)
      QUALIFY row_number() OVER (PARTITION BY request_id, provider ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT s.request_id, s.provider, s.response_id, s.fetched_at, a.attempts FROM s JOIN a USING (request_id, provider)
"""

BEST_ESRI_CANDIDATES_SQL = f"""
WITH l AS ({ESRI_LOCATIONS_SQL}),
k AS (SELECT *, CASE addr_type WHEN 'PointAddress' THEN 1 WHEN 'StreetAddress' THEN 2
                               WHEN 'StreetName' THEN 3 ELSE 4 END AS rk FROM l),
o AS (SELECT *, row_number() OVER w AS rn, lead(rk) OVER w AS nrk, lead(score) OVER w AS nscore,
             lead(position) OVER w AS npos
      FROM k WINDOW w AS (PARTITION BY response_id ORDER BY rk, score DESC NULLS LAST, position))
SELECT response_id, position, lon, lat, score, addr_type,
       coalesce(npos IS NOT NULL AND nrk = rk AND (nscore IS NOT DISTINCT FROM score), false) AS tie
FROM o WHERE rn = 1
"""

CONFORMED_ESRI_SQL = f"""
SELECT request_id AS id, response_id, lon, lat, score, status, addr_type AS match_level,
       match_addr AS matched_address, side, loc_name AS locator
FROM ({ESRI_LOCATIONS_SQL})
"""

PROVIDER_DISTANCES_SQL = f"""
WITH s AS (SELECT * FROM ({STANDARD_GEOCODES_SQL}) JOIN (SELECT response_id, http_status FROM provider_responses)
           USING (response_id)
           WHERE http_status = 200 AND provider IN ('esri', 'google')
           QUALIFY row_number() OVER (PARTITION BY request_id, provider
                                      ORDER BY fetched_at DESC, response_id DESC) = 1),
a AS (SELECT request_id, lon AS esri_lon, lat AS esri_lat FROM s
      WHERE provider = 'esri' AND lon IS NOT NULL AND lat IS NOT NULL),
b AS (SELECT request_id, lon AS google_lon, lat AS google_lat FROM s
      WHERE provider = 'google' AND lon IS NOT NULL AND lat IS NOT NULL)
SELECT request_id, esri_lon, esri_lat, google_lon, google_lat,
       2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(google_lat - esri_lat) / 2), 2)
           + cos(radians(esri_lat)) * cos(radians(google_lat))
             * pow(sin(radians(google_lon - esri_lon) / 2), 2)))) AS distance_m
FROM a JOIN b USING (request_id)
"""

MATCH_QUALITY_SQL = f"""
WITH s AS ({STANDARD_GEOCODES_SQL})
SELECT provider, outcome, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share,
       count(DISTINCT request_id) AS requests
FROM s GROUP BY provider, outcome
"""

RECONCILED_COUNTS_SQL = """
WITH i AS (SELECT DISTINCT request_id FROM geocode_requests),
o AS (SELECT request_id, count(*) AS n FROM provider_responses WHERE provider = 'esri' GROUP BY 1)
SELECT (SELECT count(*) FROM i) AS input_ids,
       (SELECT coalesce(sum(n), 0) FROM o)::BIGINT AS output_rows,
       (SELECT count(*) FROM i WHERE request_id NOT IN (SELECT request_id FROM o)) AS lost,
       (SELECT count(*) FROM o WHERE n > 1) AS repeated,
       (SELECT count(*) FROM o WHERE request_id NOT IN (SELECT request_id FROM i)) AS unknown,
       (SELECT count(*) FROM i WHERE request_id NOT IN (SELECT request_id FROM o)) = 0
         AND (SELECT count(*) FROM o WHERE n > 1) = 0
         AND (SELECT count(*) FROM o WHERE request_id NOT IN (SELECT request_id FROM i)) = 0 AS balanced
"""

ATTACHED_GEOCODES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, street, zip FROM geocode_requests),
c AS (SELECT * FROM ({CENSUS_FIRST_MATCHES_SQL}) JOIN
        (SELECT response_id, fetched_at, http_status FROM provider_responses) USING (response_id)
      WHERE http_status = 200
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT r.request_id, r.street, r.zip, c.lon AS g_lon, c.lat AS g_lat, c.matched_address AS g_matched_address,
       c.tract_geoid AS g_tract_geoid
FROM r LEFT JOIN c USING (request_id)
"""

LABELLED_CENSUS_RESULTS_SQL = f"""
SELECT response_id, tract_geoid, coalesce(tract_geoid, 'unknown') AS tract_label,
       matched_address, coalesce(matched_address, 'not found') AS address_label
FROM ({CENSUS_FIRST_MATCHES_SQL})
"""

MATCHED_GOOGLE_ROWS_SQL = f"""
SELECT response_id, request_id, lat, lng,
       lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) AS matched
FROM ({GOOGLE_FIRST_RESULTS_SQL})
"""
