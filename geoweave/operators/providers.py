"""Jobs over stored replies of outside geocoding services.

Replies are read, never fetched. Each reply is parsed once into a VARIANT and
typed fields are pulled from it; invalid bodies give nulls, never errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import replies as R
from geoweave.functions.geometry import haversine_m, is_missing

OUTCOMES = ["failed", "unreadable", "matched", "no_match"]


def of_provider(responses: DataFrame, provider: str) -> DataFrame:
    return responses.filter(F.col("provider") == provider)


def flatten_esri(responses: DataFrame) -> DataFrame:
    """One row per entry of the ``locations`` array of every ESRI reply (retries included)."""
    r = of_provider(responses, "esri").select("response_id", "request_id",
                                              R.esri_locations(R.parse("body")).alias("_locs"))
    e = r.select("response_id", "request_id", F.posexplode("_locs").alias("position", "_loc"))
    f = R.esri_fields(F.col("_loc"))
    return e.select("response_id", "request_id", F.col("position").cast("int"),
                    *[v.alias(k) for k, v in f.items()])


def flatten_google(responses: DataFrame) -> DataFrame:
    r = of_provider(responses, "google").select("response_id", "request_id", R.parse("body").alias("_v"))
    first = R.google_first(F.col("_v"))
    f = R.google_fields(first)
    return r.select("response_id", "request_id", R.google_status(F.col("_v")).alias("status"),
                    *[v.alias(k) for k, v in f.items()])


def widen_address_components(responses: DataFrame) -> DataFrame:
    r = of_provider(responses, "google").select("response_id", R.parse("body").alias("_v"))
    r = r.withColumn("_first", R.google_first(F.col("_v"))).filter(F.col("_first").isNotNull())
    comps = R.google_components(F.col("_first"))
    return r.select("response_id", *[v.alias(k) for k, v in comps.items()])


def flatten_census(responses: DataFrame) -> DataFrame:
    r = of_provider(responses, "census").select("response_id", "request_id", R.parse("body").alias("_v"))
    f = R.census_fields(F.col("_v"))
    return r.select("response_id", "request_id", *[v.alias(k) for k, v in f.items()])


def latest_census_matches(responses: DataFrame) -> DataFrame:
    """The area codes of each request's latest successful census reply with a match."""
    v = F.col("_v")
    r = (of_provider(responses, "census").filter("http_status = 200")
         .select("response_id", "request_id", "fetched_at", R.parse("body").alias("_v")))
    f = R.census_fields(v)
    matched = r.select("response_id", "request_id", "fetched_at", f["matches"].alias("matches"),
                       f["tract_geoid"].alias("tract_geoid"), f["block_geoid"].alias("block_geoid"))
    return latest_per(matched.filter("matches > 0"), ["request_id"])


def flatten_fcc(responses: DataFrame) -> DataFrame:
    r = of_provider(responses, "fcc").select("response_id", "request_id", R.parse("body").alias("_v"))
    f = R.fcc_fields(F.col("_v"))
    return r.select("response_id", "request_id", f["status"].alias("status"),
                    f["block_fips"].alias("block_fips"))


def standard_geocodes(responses: DataFrame) -> DataFrame:
    """One standard row per stored reply, with an outcome.

    failed: status other than 200 or no body; unreadable: empty or invalid JSON;
    matched: coordinates or an area code found; otherwise no_match.
    """
    v = R.parse("body")
    r = responses.select("response_id", "request_id", "provider", "fetched_at", "http_status", "body",
                         v.alias("_v"))
    prov = F.col("provider")
    loc0 = R.get(F.col("_v"), "$.locations[0]", "variant")
    g = R.google_fields(R.google_first(F.col("_v")))
    c = R.census_fields(F.col("_v"))
    fcc = R.fcc_fields(F.col("_v"))
    lon = (F.when(prov == "esri", R.get(loc0, "$.location.x", "double"))
            .when(prov == "google", g["lng"]).when(prov == "census", c["lon"]))
    lat = (F.when(prov == "esri", R.get(loc0, "$.location.y", "double"))
            .when(prov == "google", g["lat"]).when(prov == "census", c["lat"]))
    addr = (F.when(prov == "esri", R.get(loc0, "$.attributes.Match_addr", "string"))
             .when(prov == "google", g["formatted_address"]).when(prov == "census", c["matched_address"]))
    geoid = F.when(prov == "census", c["tract_geoid"]).when(prov == "fcc", fcc["block_fips"])
    failed = (F.col("http_status") != 200) | F.col("body").isNull()
    unreadable = F.col("_v").isNull()
    r = r.select("response_id", "request_id", "provider", "fetched_at", "body",
                 failed.alias("_failed"), unreadable.alias("_unreadable"),
                 lon.alias("lon"), lat.alias("lat"), addr.alias("matched_address"), geoid.alias("geoid"))
    found = (F.col("lon").isNotNull() & F.col("lat").isNotNull()) | F.col("geoid").isNotNull()
    outcome = (F.when(F.col("_failed"), "failed").when(F.col("_unreadable"), "unreadable")
                .when(found, "matched").otherwise("no_match"))
    keep = ~F.col("_failed") & ~F.col("_unreadable")
    return r.select("response_id", "request_id", "provider", "fetched_at", outcome.alias("outcome"),
                    *[F.when(keep, F.col(k)).alias(k) for k in ("lon", "lat", "matched_address", "geoid")],
                    "body")


def successful(responses: DataFrame) -> DataFrame:
    """Replies with status 200 and a non-empty, valid JSON body."""
    return responses.filter((F.col("http_status") == 200) & R.parse("body").isNotNull())


def latest_per(responses: DataFrame, keys: list[str]) -> DataFrame:
    """The reply with the greatest fetched_at (then response_id) per key.

    An aggregate rather than a ranking window: each task keeps only its latest
    reply per key before the shuffle, so a request retried many times never
    gathers all its replies in one task."""
    rest = [c for c in responses.columns if c not in keys]
    latest = (responses.groupBy(*keys)
                       .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "response_id")).alias("_b")))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_b.{c}") for c in responses.columns])


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    attempts = responses.groupBy("request_id", "provider").agg(F.count("*").alias("attempts"))
    best = (successful(responses).groupBy("request_id", "provider")
            .agg(F.max(F.struct("fetched_at", "response_id")).alias("b")))
    return (best.join(attempts, ["request_id", "provider"])
                .select("request_id", "provider", F.col("b.response_id").alias("response_id"),
                        F.col("b.fetched_at").alias("fetched_at"), "attempts"))


def best_candidate(responses: DataFrame) -> DataFrame:
    """Top ESRI location per reply by level rank, score (desc) and position; flags ties."""
    locs = flatten_esri(responses)
    rank = (F.when(F.col("addr_type") == "PointAddress", 1).when(F.col("addr_type") == "StreetAddress", 2)
             .when(F.col("addr_type") == "StreetName", 3).otherwise(4))
    w = Window.partitionBy("response_id").orderBy("_rank", F.desc_nulls_last("score"), "position")
    r = (locs.withColumn("_rank", rank).withColumn("_rn", F.row_number().over(w))
             .withColumn("_nrank", F.lead("_rank").over(w)).withColumn("_nscore", F.lead("score").over(w)))
    tie = F.coalesce((F.col("_nrank") == F.col("_rank")) & F.col("_nscore").eqNullSafe(F.col("score")),
                     F.lit(False))
    return r.filter("_rn = 1").select("response_id", "position", "lon", "lat", "score", "addr_type",
                                      tie.alias("tie"))


def conform_columns(responses: DataFrame) -> DataFrame:
    """ESRI entries in the standard geocode layout; unconvertible values are null."""
    e = flatten_esri(responses)
    return e.select(F.col("request_id").alias("id"), "response_id", "lon", "lat", "score", "status",
                    F.col("addr_type").alias("match_level"), F.col("match_addr").alias("matched_address"),
                    "side", F.col("loc_name").alias("locator"))


def compare_geocoders(responses: DataFrame, a: str = "esri", b: str = "google") -> DataFrame:
    """Great-circle distance between two providers' latest successful points per request."""
    ok = responses.filter(F.col("http_status") == 200)
    std = standard_geocodes(ok.filter(F.col("provider").isin(a, b))).drop("body", "matched_address", "geoid")
    latest = latest_per(std, ["request_id", "provider"])
    pa = latest.filter((F.col("provider") == a) & F.col("lon").isNotNull() & F.col("lat").isNotNull()) \
               .select("request_id", F.col("lon").alias(f"{a}_lon"), F.col("lat").alias(f"{a}_lat"))
    pb = latest.filter((F.col("provider") == b) & F.col("lon").isNotNull() & F.col("lat").isNotNull()) \
               .select("request_id", F.col("lon").alias(f"{b}_lon"), F.col("lat").alias(f"{b}_lat"))
    j = pa.join(pb, "request_id")
    return j.withColumn("distance_m", haversine_m(F.col(f"{a}_lon"), F.col(f"{a}_lat"),
                                                  F.col(f"{b}_lon"), F.col(f"{b}_lat")))


#: Services that return coordinates, the most trusted first.
LOCATING_PROVIDERS = ["google", "esri", "census"]


def latest_locations(responses: DataFrame, by: list[str]) -> DataFrame:
    """Per key, a column for each locating service: the point of its latest readable reply, or null.

    A key with failed replies only has a row too. Replies are reduced before they are shuffled."""
    std = standard_geocodes(responses.filter(F.col("provider").isin(LOCATING_PROVIDERS)))
    readable = F.col("outcome").isin("matched", "no_match")
    latest = [F.max_by(F.struct("lon", "lat"), F.when(readable & (F.col("provider") == p), F.struct("fetched_at", "response_id")))
              for p in LOCATING_PROVIDERS]
    replied = [F.count_if(F.col("provider") == p).alias(f"{p}_replies") for p in LOCATING_PROVIDERS]
    return std.groupBy(*by).agg(*[c.alias(p) for c, p in zip(latest, LOCATING_PROVIDERS)], *replied)


def consensus_geocodes(responses: DataFrame, radius: float = 100.0) -> DataFrame:
    """One location per request: that with which most other services agree, within ``radius`` metres.

    Ties go to the more trusted service. ``spread_m`` is the greatest distance between two services."""
    points = F.filter(F.array(*[F.struct(F.lit(p).alias("provider"), F.col(f"{p}.lon").alias("lon"), F.col(f"{p}.lat").alias("lat"))
                                for p in LOCATING_PROVIDERS]), lambda c: c["lon"].isNotNull() & c["lat"].isNotNull())
    found = latest_locations(responses, ["request_id"]).select("request_id", points.alias("c"))

    def apart(a: F.Column) -> F.Column:
        return F.transform("c", lambda b: haversine_m(a["lon"], a["lat"], b["lon"], b["lat"]))

    def ranked(c: F.Column, k: F.Column) -> F.Column:
        return F.struct(F.size(F.filter(apart(c), lambda d: d <= radius)).alias("agreeing"), (-k).alias("order"), c.alias("c"))

    found = found.select("request_id", F.size("c").alias("located"), F.array_max(F.transform("c", ranked)).alias("best"),
                         F.array_max(F.transform("c", lambda a: F.array_max(apart(a)))).alias("spread_m"))
    agreeing = F.coalesce("best.agreeing", F.lit(0))
    status = (F.when(F.col("located") == 0, "none").when(F.col("located") == 1, "single")
              .when(agreeing > 1, "agreed").otherwise("disputed"))
    return found.select("request_id", "best.c.*", "located", agreeing.alias("agreeing"), "spread_m", status.alias("status"))


def distances_from_truth(responses: DataFrame, truth: DataFrame) -> DataFrame:
    """Per request with a known place (request_id, lon, lat) and service that replied: ``distance_m``, null if not located."""
    known = truth.select("request_id", F.col("lon").alias("t_lon"), F.col("lat").alias("t_lat"))
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("provider"), F.col(p).alias("at"), F.col(f"{p}_replies").alias("replies"))
                               for p in LOCATING_PROVIDERS]))
    rows = latest_locations(responses, ["request_id"]).join(known, "request_id").select("request_id", "t_lon", "t_lat", each.alias("e"))
    located = F.col("e.at.lon").isNotNull() & F.col("e.at.lat").isNotNull()
    return rows.filter("e.replies > 0").select("request_id", "e.provider", F.when(located, haversine_m(
        F.col("t_lon"), F.col("t_lat"), F.col("e.at.lon"), F.col("e.at.lat"))).alias("distance_m"))


def match_quality_report(responses: DataFrame) -> DataFrame:
    std = standard_geocodes(responses)
    g = std.groupBy("provider", "outcome").agg(F.count("*").alias("responses"),
                                               F.count_distinct("request_id").alias("requests"))
    totals = std.groupBy("provider").agg(F.count("*").alias("_total"))
    return (g.join(totals, "provider")
             .select("provider", "outcome", "responses", (F.col("responses") / F.col("_total")).alias("share"),
                     "requests"))


def reconcile_counts(request_ids: DataFrame, output_ids: DataFrame) -> DataFrame:
    """One row: every input id accounted for exactly once in the output?

    ``request_ids`` has distinct ids; ``output_ids`` has one row per output row.
    """
    per_out = output_ids.groupBy("request_id").agg(F.count("*").alias("n_out"))
    j = request_ids.select("request_id", F.lit(1).alias("_in")).join(per_out, "request_id", "full_outer")
    return j.agg(
        F.count_if(F.col("_in").isNotNull()).alias("input_ids"),
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("long").alias("output_rows"),
        F.count_if(F.col("_in").isNotNull() & F.col("n_out").isNull()).alias("lost"),
        F.count_if(F.col("n_out") > 1).alias("repeated"),
        F.count_if(F.col("_in").isNull()).alias("unknown"),
    ).withColumn("balanced", (F.col("lost") == 0) & (F.col("repeated") == 0) & (F.col("unknown") == 0))


def fill_defaults(df: DataFrame, labels: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``out = coalesce(col, label)`` for each ``out: (col, label)``; sources untouched."""
    for out, (src, label) in labels.items():
        df = df.withColumn(out, F.coalesce(F.col(src), F.lit(label)))
    return df


def split_matched(df: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``matched``: both coordinates present and not NaN."""
    return df.withColumn("matched", ~is_missing(F.col(x)) & ~is_missing(F.col(y)))


def build_batch_payloads(rows: DataFrame, batch_size: int = 1000) -> DataFrame:
    """JSON request documents, one per batch of consecutive ids.

    ``rows`` carries request_id, street, city, state, zip and ``batch``. Each
    batch is at most ``batch_size`` rows, so collecting it is bounded.
    """
    rec = F.struct(F.struct(F.col("request_id").alias("OBJECTID"), F.col("street").alias("Address"),
                            F.col("city").alias("City"), F.col("state").alias("Region"),
                            F.col("zip").alias("Postal")).alias("attributes"))
    g = rows.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("request_id", rec.alias("r"))))
                                  .alias("_recs"), F.count("*").alias("records"))
    payload = F.to_json(F.struct(F.transform("_recs", lambda x: x["r"]).alias("records")),
                        {"ignoreNullFields": "false"})
    return g.select("batch", "records", payload.alias("payload"))
