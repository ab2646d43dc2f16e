"""Geocoding jobs: single levels, the full fallback geocoder and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import address as A
from geoweave.operators import census, classify, geocode, nearest, prepare, providers, spatial
from geoweave.session import run_dir
from geoweave.sources.tables import Tables

# Offset of interpolated points from the street centre line, in degrees (about 3 m),
# so that a point on a street that is also an area boundary falls on its own side.
SIDE_OFFSET_DEG = 0.00003


def geocode_rooftop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooftop/parcel match on house number, street and ZIP (or city and state)."""
    t = Tables(spark, data_dir)
    return geocode.geocode_rooftop(t.geocode_requests, t.address_points)


def geocode_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """House number interpolated along street ranges: side, edge id and point."""
    t = Tables(spark, data_dir)
    return geocode.geocode_range(t.geocode_requests, t.street_segments)


def geocode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference street meant by a misspelled street name in a request or lookup, with a 0-100 score."""
    t = Tables(spark, data_dir)
    return geocode.geocode_fuzzy(prepare.typed_requests(t.geocode_requests, t.address_lookups), t.street_segments)


def geocode_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmarks, counties, cities and states typed into the search form, located by name."""
    t = Tables(spark, data_dir)
    return geocode.geocode_landmark(t.address_lookups, t.places)


def reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets and house ranges that people ask for but the street reference lacks."""
    t = Tables(spark, data_dir)
    return geocode.reference_gaps(prepare.typed_requests(t.geocode_requests, t.address_lookups), t.street_segments,
                                  t.address_points)


def geocode_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without a street line located by city, else ZIP."""
    t = Tables(spark, data_dir)
    return geocode.geocode_place(t.geocode_requests, t.places)


def geocode_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossing point of two named streets."""
    t = Tables(spark, data_dir)
    return geocode.geocode_intersection(t.geocode_requests, t.street_segments)


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request at its best level (rooftop, range, crossing, street, place, postal)."""
    t = Tables(spark, data_dir)
    return geocode.geocode_table(t.geocode_requests, t.address_points, t.street_segments, t.places)


def geocode_detail_levels(spark: SparkSession, data_dir: str, preset: str = "more") -> DataFrame:
    """Geocodes at a detail preset.

    'latlon': coordinates; 'latlona': plus the matched address in lower case;
    'more': plus match type, locator and the address components of the matched
    reference row (null where its level has none, such as a city's street); 'all': every
    candidate of each request, best first, in one array.
    """
    t = Tables(spark, data_dir)
    reqs, pts, segs, places = t.geocode_requests, t.address_points, t.street_segments, t.places
    if preset == "all":
        cands = geocode.all_candidates(reqs, pts, segs, places)
        item = F.struct("level_rank", (-F.col("score")).alias("neg_score"), "ref_id", "match_level",
                        "score", "lon", "lat", "matched_address", "side", "locator")
        g = cands.groupBy("request_id").agg(F.sort_array(F.collect_list(item)).alias("candidates"))
        keyed = prepare.distinct_requests(reqs).select("request_id")
        return keyed.join(g, "request_id", "left")
    best = geocode.join_located(reqs, geocode.located_addresses(reqs, pts, segs, places))
    cols = ["request_id", "lon", "lat"]
    if preset == "latlon":
        return best.select(*cols)
    best = best.withColumn("address", F.lower("matched_address"))
    if preset == "latlona":
        return best.select(*cols, "address")
    if preset != "more":
        raise ValueError("preset must be one of latlon, latlona, more, all")
    return best.select(*cols, "address", F.col("match_level").alias("type"), F.col("locator").alias("loctype"),
                       "score", "status", F.col("parts.house").try_cast("long").alias("street_number"),
                       F.col("parts.street").alias("route"), F.col("parts.city").alias("locality"),
                       F.col("parts.state").alias("administrative_area_level_1"),
                       F.col("parts.zip").alias("postal_code"))


def _located_with_codes(t: Tables, requests: DataFrame, vintage: int = 2010, postal: bool = True) -> DataFrame:
    """Distinct addresses of the requests with their location and its tract and block, each found once."""
    located = geocode.located_addresses(requests, t.address_points, t.street_segments, t.places,
                                        postal=postal, side_offset=SIDE_OFFSET_DEG)
    return spatial.assign_fips(located, t.area_polygons, vintage=vintage)


def census_batch_geocode(spark: SparkSession, data_dir: str, vintage: int = 2010, site_type: str | None = None) -> DataFrame:
    """Geocode requests, all or those of one site type, and return codes for a vintage in the fourteen-column batch layout.

    Columns: id, in_address, match_status (Match, Tie, No_Match), match_type
    (Exact for a full-score address-level match, else Non_Exact), matched_address,
    lon_lat ('x,y'), tlid, street_side, state_fips, county_fips, tract_fips,
    block_fips, lon, lat. Address levels only, as the batch service matches."""
    t = Tables(spark, data_dir)
    requests = t.geocode_requests if site_type is None else t.geocode_requests.filter(F.col("site_type") == site_type)
    reqs = prepare.distinct_requests(requests)
    g = geocode.join_located(requests, _located_with_codes(t, requests, vintage, postal=False))
    lines = prepare.compose_address(reqs).select("request_id", F.col("comma_style").alias("in_address"))
    j = g.join(lines, "request_id", "left")
    matched = F.col("status").isin("M", "T")
    exact = (F.col("score") >= 100) & F.col("match_level").isin("PointAddress", "StreetAddress")
    code = F.coalesce(F.col("block_geoid"), F.col("tract_geoid"))
    return j.select(
        F.col("request_id").alias("id"), "in_address",
        F.when(F.col("status") == "M", "Match").when(F.col("status") == "T", "Tie")
         .otherwise("No_Match").alias("match_status"),
        F.when(matched, F.when(exact, "Exact").otherwise("Non_Exact")).alias("match_type"),
        F.when(matched, F.upper("matched_address")).alias("matched_address"),
        F.when(matched, F.concat_ws(",", F.format_string("%.6f", "lon"), F.format_string("%.6f", "lat")))
         .alias("lon_lat"),
        F.when(F.col("match_level") == "StreetAddress", F.col("ref_id")).alias("tlid"),
        F.col("side").alias("street_side"),
        F.substring(code, 1, 2).alias("state_fips"), F.substring(code, 3, 3).alias("county_fips"),
        F.substring(code, 6, 6).alias("tract_fips"), F.substring(F.col("block_geoid"), 12, 4).alias("block_fips"),
        "lon", "lat")


def liquor_by_minor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquor stores per 1,000 minors in each fifth of the tracts by share of residents under 18.

    A store is a distinct matched address, however often it was submitted. Stores in tracts without a class
    and tracts without a share form a row with null class."""
    t = Tables(spark, data_dir)
    tract = F.concat("state_fips", "county_fips", "tract_fips")
    stores = (census_batch_geocode(spark, data_dir, site_type="liquor").filter(tract.isNotNull())
              .groupBy("matched_address").agg(F.min(tract).alias("geoid")).groupBy("geoid").agg(F.count("*").alias("stores")))
    values = census.percent_of_total(census.pivot_estimates(t.survey_estimates)).select("geoid", "under18", "pct_under18")
    tracts = classify.classify_quantile(values, "pct_under18").select("geoid", "class", "under18", F.lit(1).alias("tract"))
    by_class = tracts.join(stores, "geoid", "full").groupBy("class").agg(
        F.count("tract").alias("tracts"), F.coalesce(F.sum("under18"), F.lit(0.0)).alias("under18"),
        F.coalesce(F.sum("stores"), F.lit(0)).alias("stores"))
    return by_class.withColumn("stores_per_1000", F.when(F.col("under18") != 0, 1000 * F.col("stores") / F.col("under18")))


def sites_by_minor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: each submitted site geocoded, placed in its 2010 tract, with the tract's
    share of residents under 18 beside it (sites without data keep nulls)."""
    t = Tables(spark, data_dir)
    located = census.enrich_points(_located_with_codes(t, t.geocode_requests), census.demographics(t.survey_estimates), "left")
    return (geocode.join_located(t.geocode_requests, located, "name", "site_type")
            .select("request_id", "name", "site_type", "lon", "lat", "match_level", "status", "tract_geoid",
                    "totpop", "under18", "pct_under18"))


def liquor_near_schools(spark: SparkSession, data_dir: str, radius: float = 305.0) -> DataFrame:
    """Submitted liquor stores with an address-level match, each with every school within 1,000 feet."""
    t = Tables(spark, data_dir)
    stores = geocode.geocode_table(t.geocode_requests.filter("site_type = 'liquor'"), t.address_points, t.street_segments,
                                   t.places, postal=False, keep=["name"])
    stores = stores.filter(F.col("match_level").isin("PointAddress", "StreetAddress")).select("request_id", "name", "lon", "lat")
    near = spatial.pairs_within(stores, t.schools, radius, ["site_id", "site", "district"])
    return near.select("request_id", "name", "site_id", "site", "district", "distance_m")


def reverse_geocode(spark: SparkSession, data_dir: str, max_distance: float = 200.0) -> DataFrame:
    """Nearest reference address to each school within ``max_distance`` metres."""
    t = Tables(spark, data_dir)
    return spatial.reverse_geocode(t.schools, t.address_points, max_distance)


def reverse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference address nearest to every school and stored geocode, however far, and whether it was asked for."""
    t = Tables(spark, data_dir)
    stored = providers.standard_geocodes(t.provider_responses).select(
        F.col("provider").alias("source"), F.col("response_id").alias("id"), "request_id", "lon", "lat")
    schools = t.schools.select(F.lit("school").alias("source"), F.col("site_id").alias("id"),
                               F.lit(None).cast("long").alias("request_id"), "lon", "lat")
    found = nearest.nearest_addresses(schools.unionByName(stored), t.address_points, ["house", "street_name", "zip"])
    asked = prepare.with_geocode_keys(prepare.distinct_requests(t.geocode_requests)).select(
        "request_id", F.struct("house", "street_name").alias("asked"))
    same = F.coalesce((F.col("asked.house") == F.col("house")) & (F.col("asked.street_name") == F.col("street_name")), F.lit(False))
    of_request, of_school = found.filter("source != 'school'"), found.filter("source = 'school'")
    return (of_request.join(asked, "request_id", "left").withColumn("asked", same)
            .unionByName(of_school.withColumn("asked", F.lit(None).cast("boolean")))
            .select("source", "id", "ref_id", "house", "street_name", "zip", "distance_m", "asked"))


def retry_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode at address levels, rewrite the misses and retry.

    The rewrite drops the unit and takes the state from the gazetteer instead of the
    request: that of the city, if only one state has a city of that name, else none.

    One row per request: the first attempt's result when it matched, else the
    second attempt's; ``attempt`` says which one produced the row."""
    t = Tables(spark, data_dir)
    reqs = prepare.distinct_requests(t.geocode_requests)
    pts, segs, places = t.address_points, t.street_segments, t.places
    first = geocode.geocode_table(reqs, pts, segs, places, postal=False)
    misses = first.filter(F.col("status") == "U").select("request_id")
    base, _ = A.split_unit(F.col("street"))
    known = (places.filter(F.col("kind") == "city").groupBy(A.norm_text("name").alias("_city"))
             .agg(F.min("state").alias("_state"), F.max("state").alias("_other")).filter("_state = _other").drop("_other"))
    rewritten = (reqs.join(misses, "request_id", "left_semi").withColumn("street", base)
                     .join(known, A.norm_text("city") == F.col("_city"), "left")
                     .withColumn("state", F.col("_state")).drop("_city", "_state"))
    second = geocode.geocode_table(rewritten, pts, segs, places, postal=True)
    return (first.filter(F.col("status") != "U").withColumn("attempt", F.lit(1))
                 .unionByName(second.withColumn("attempt", F.lit(2))))


def resume_geocoding(spark: SparkSession, data_dir: str, results_dir: str | None = None) -> DataFrame:
    """Geocode (rooftop rule) only requests without a saved result, and append them.

    Saved results are stored replies (status 200, non-empty body) and earlier
    runs' rows in ``results_dir``. This run's rows are written as a new part of
    that table and returned, so a rerun finds nothing pending."""
    t = Tables(spark, data_dir)
    results_dir = results_dir or run_dir(spark, "resume_results")
    stored = (t.provider_responses.filter((F.col("http_status") == 200) & (F.col("body") != ""))
              .select("request_id"))
    try:
        earlier = spark.read.parquet(results_dir).select("request_id")
        done = stored.unionByName(earlier)
    except Exception as exc:  # first run: the results table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        done = stored
    pending = prepare.distinct_requests(t.geocode_requests).join(done, "request_id", "left_anti")
    rows = geocode.geocode_rooftop(pending, t.address_points).select("request_id", "ref_id", "lon", "lat",
                                                                     "status")
    part = f"{results_dir}/run={run_dir(spark, 'r').rsplit('/', 1)[-1]}"
    rows.write.mode("errorifexists").parquet(part)
    written = spark.read.parquet(part)
    if not pending.join(written, "request_id", "left_anti").isEmpty():
        raise RuntimeError(f"requests are still pending after their results were appended to {part}")
    return written
