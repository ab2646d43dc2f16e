"""Geocoding as joins against reference tables the user supplies.

Levels, best first: PointAddress (rooftop or parcel point), StreetAddress
(house number interpolated along a street range), Intersection (crossing of two
streets), StreetName (street centre), Place (city) and Postal (ZIP centre).

Plan shape: requests are reduced to distinct raw addresses first, so the
standard form is computed, and every matcher works, once per distinct address
however often it is requested.
Matchers are equi-joins whose keys include the street name and the ZIP (or city
and state), plus a house-number bucket for ranges, so no join pairs a request
with every segment of a long street. The levels run in turn on the addresses that
are left, and what each turn finds is written once to the shared folder; the
winners are joined back to the requests (adaptive execution splits a hot key on
that last join). The request table itself is never copied.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions import address as A
from geoweave.functions import geometry as G
from geoweave.operators.prepare import distinct_requests, with_geocode_keys
from geoweave.session import materialize

# Match levels in order of preference, with their rank.
LEVELS = ["PointAddress", "StreetAddress", "Intersection", "StreetName", "Place", "Postal"]
LEVEL_RANK = {name: i + 1 for i, name in enumerate(LEVELS)}

# Width of the house-number buckets that turn the range test into an equi-join.
HOUSE_BUCKET = 100

KEY_FIELDS = ["house", "street_name", "zip5", "city_u", "state_u", "street_std"]


def address_key(*cols: str) -> F.Column:
    """One text key over the given columns, equal only if all of them are; each text follows its length, and nulls are a dash."""
    texts = [F.col(c).cast("string") for c in cols]
    return F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])


# Raw address fields of a request; requests with equal fields share one geocode.
RAW_FIELDS = ["street", "city", "state", "zip"]


def keyed_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``gkey``, the key of their raw address fields."""
    return distinct_requests(requests.withColumn("gkey", address_key(*RAW_FIELDS)))


def distinct_keys(requests: DataFrame) -> DataFrame:
    """One row per distinct raw address with the geocode keys, written once for all matchers that read it.

    The standard form is the costliest rule, so it runs once per distinct
    address, not once per request; repeated deliveries and a hot address
    collapse in the map-side part of the de-duplication. The rows are written
    before anything filters them, since Spark would move a filter on the
    standard form to before the de-duplication."""
    raw = requests.select(*RAW_FIELDS).distinct().withColumn("gkey", address_key(*RAW_FIELDS))
    return materialize(with_geocode_keys(raw).select("gkey", *KEY_FIELDS), "geocode_keys")


def _status(count_col: F.Column) -> F.Column:
    return F.when(count_col == 1, "M").when(count_col > 1, "T").otherwise("U")


# ---------------------------------------------------------------- rooftop

def _zip_or_city_join(keys: DataFrame, ref: DataFrame, extra_keys: list[tuple[str, str]],
                      ref_zip: str = "r_zip", ref_city: str = "r_city",
                      ref_state: str = "r_state") -> DataFrame:
    """Join keys to reference rows on extra keys plus ZIP, or city and state when ZIP is null.

    Two equi-joins unioned, so each has selective keys."""
    with_zip = keys.filter(F.col("zip5").isNotNull())
    no_zip = keys.filter(F.col("zip5").isNull())
    k1 = [with_zip[a] == ref[b] for a, b in extra_keys] + [with_zip["zip5"] == ref[ref_zip]]
    k2 = [no_zip[a] == ref[b] for a, b in extra_keys] + [
        no_zip["city_u"] == ref[ref_city], no_zip["state_u"] == ref[ref_state]]
    return with_zip.join(ref, k1, "inner").unionByName(no_zip.join(ref, k2, "inner"))


def rooftop_matches(keys: DataFrame, points: DataFrame) -> DataFrame:
    """Every (key, address point) pair agreeing on house, street and ZIP (or city/state)."""
    ref = points.select(F.col("ref_id"), F.col("house").alias("r_house"),
                        F.col("street_name").alias("r_street"), F.col("city").alias("r_city"),
                        F.col("state").alias("r_state"), F.col("zip").alias("r_zip"),
                        "lon", "lat")
    k = keys.filter(F.col("house").isNotNull())
    return _zip_or_city_join(k, ref, [("house", "r_house"), ("street_name", "r_street")])


def rooftop_by_key(keys: DataFrame, points: DataFrame) -> DataFrame:
    m = rooftop_matches(keys, points)
    return (m.groupBy("gkey")
             .agg(F.min(F.struct("ref_id", "lon", "lat")).alias("best"), F.count("*").alias("candidates")))


def geocode_rooftop(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Rooftop match per distinct request: smallest matching ref_id, candidate count, status."""
    keyed = keyed_requests(requests)
    by_key = rooftop_by_key(distinct_keys(requests), points)
    j = keyed.select("request_id", "gkey").join(by_key, "gkey", "left")
    cand = F.coalesce(F.col("candidates"), F.lit(0))
    return j.select("request_id", F.col("best.ref_id").alias("ref_id"),
                    F.col("best.lon").alias("lon"), F.col("best.lat").alias("lat"),
                    cand.alias("candidates"), _status(cand).alias("status"))


# ---------------------------------------------------------------- ranges

def segment_sides(segments: DataFrame, bucket: int = HOUSE_BUCKET) -> DataFrame:
    """One row per (segment side, house bucket it covers). Null sides are skipped."""
    sides = segments.select(
        "tlid", F.col("street_name").alias("r_street"), F.col("city").alias("r_city"),
        F.col("state").alias("r_state"), F.col("zip").alias("r_zip"), "path",
        F.explode(F.array(
            F.struct(F.lit("L").alias("side"), F.col("l_from").alias("from_"), F.col("l_to").alias("to_")),
            F.struct(F.lit("R").alias("side"), F.col("r_from").alias("from_"), F.col("r_to").alias("to_")),
        )).alias("s"))
    sides = sides.select("*", "s.*").drop("s").filter(F.col("from_").isNotNull() & F.col("to_").isNotNull())
    lo, hi = F.least("from_", "to_"), F.greatest("from_", "to_")
    return sides.withColumn("r_bucket", F.explode(F.sequence(F.floor(lo / bucket).cast("long"),
                                                             F.floor(hi / bucket).cast("long"))))


def range_matches(keys: DataFrame, segments: DataFrame, bucket: int = HOUSE_BUCKET,
                  side_offset: float = 0.0) -> DataFrame:
    """Every (key, segment side) whose range holds the house with the parity of ``from``.

    The point lies at t = (|house - from| + 1) / (|to - from| + 2) of the path.
    ``side_offset`` (path units) moves it to the side of the street."""
    k = keys.filter(F.col("house").isNotNull()).withColumn(
        "bucket", F.floor(F.col("house") / bucket).cast("long"))
    ref = segment_sides(segments, bucket)
    m = _zip_or_city_join(k, ref, [("street_name", "r_street"), ("bucket", "r_bucket")])
    h, fr, to = F.col("house"), F.col("from_"), F.col("to_")
    m = m.filter((h >= F.least(fr, to)) & (h <= F.greatest(fr, to)) & (F.pmod(h - fr, F.lit(2)) == 0))
    t = (F.abs(h - fr) + 1) / (F.abs(to - fr) + 2)
    m = m.select(*keys.columns, "tlid", "side", "r_street", "r_city", "r_state", "r_zip", "path", t.alias("t"))
    m = G.with_path_point(m, "path", "t", "lon", "lat")
    if side_offset:
        m = _offset(m, side_offset)
    return m.drop("path", "t")


def _offset(m: DataFrame, d: float) -> DataFrame:
    """Shift the point perpendicular to the path: left side +d to the left, right side to the right."""
    p0, p1 = F.get("path", 0), F.element_at("path", -1)
    dx, dy = p1["x"] - p0["x"], p1["y"] - p0["y"]
    n = F.hypot(dx, dy)
    sign = F.when(F.col("side") == "L", 1.0).otherwise(-1.0)
    ok = n > 0
    return (m.withColumn("lon", F.when(ok, F.col("lon") - sign * d * dy / n).otherwise(F.col("lon")))
             .withColumn("lat", F.when(ok, F.col("lat") + sign * d * dx / n).otherwise(F.col("lat"))))


def range_by_key(keys: DataFrame, segments: DataFrame, side_offset: float = 0.0) -> DataFrame:
    m = range_matches(keys, segments, side_offset=side_offset)
    side_rank = F.when(F.col("side") == "L", 0).otherwise(1)
    return (m.groupBy("gkey")
             .agg(F.min(F.struct("tlid", side_rank.alias("side_rank"), "side", "lon", "lat",
                                 "house", "r_street", "r_city", "r_state", "r_zip")).alias("best"),
                  F.count("*").alias("sides")))


def geocode_range(requests: DataFrame, segments: DataFrame, side_offset: float = 0.0) -> DataFrame:
    """Street-range interpolation per distinct request: tlid, side, point and status."""
    keyed = keyed_requests(requests)
    by_key = range_by_key(distinct_keys(requests), segments, side_offset)
    j = keyed.select("request_id", "gkey").join(by_key, "gkey", "left")
    n = F.coalesce(F.col("sides"), F.lit(0))
    return j.select("request_id", F.col("best.tlid").alias("tlid"), F.col("best.side").alias("side"),
                    F.col("best.lon").alias("lon"), F.col("best.lat").alias("lat"),
                    _status(n).alias("status"))


# ---------------------------------------------------------------- fuzzy street names

def fuzzy_street_names(keys: DataFrame, segments: DataFrame, max_edits: int = 2,
                       min_score: float = 70.0) -> DataFrame:
    """Best reference street for each (street_name, zip5) that no segment in that ZIP carries.

    Candidates share the ZIP and the digit sequence and are within ``max_edits``
    edits (Levenshtein); score = 100 * (1 - d / longer length). The join is
    blocked on (ZIP, digits, length), each unknown name probing the lengths it
    could reach, so only plausible pairs are compared.
    """
    known = segments.select(F.col("street_name").alias("_s"), F.col("zip").alias("_z")).distinct()
    rows = (keys.filter(F.col("street_std").rlike("^[0-9]+ .") & F.col("zip5").isNotNull())
                .select("street_name", "zip5").distinct())
    rows = rows.join(known, (rows.street_name == known._s) & (rows.zip5 == known._z), "left_anti")
    digits = F.regexp_replace(F.col("street_name"), "[^0-9]", "")
    probes = rows.select("street_name", "zip5", digits.alias("digits"),
                         F.explode(F.sequence(F.length("street_name") - max_edits,
                                              F.length("street_name") + max_edits)).alias("len"))
    names = segments.select(F.col("street_name").alias("cand"), F.col("zip").alias("zip5")).distinct()
    names = names.select("cand", "zip5", F.regexp_replace("cand", "[^0-9]", "").alias("digits"),
                         F.length("cand").alias("len"))
    pairs = probes.join(names, ["zip5", "digits", "len"])
    d = F.levenshtein(F.col("street_name"), F.col("cand"), max_edits)
    pairs = pairs.withColumn("d", d).filter(F.col("d") >= 0)
    score = 100 * (1 - F.col("d") / F.greatest(F.length("street_name"), F.length("cand")))
    pairs = pairs.withColumn("score", score).filter(F.col("score") >= min_score)
    best = (pairs.groupBy("street_name", "zip5")
                 .agg(F.min(F.struct((-F.col("score")).alias("neg"), "cand")).alias("b")))
    return (rows.join(best, ["street_name", "zip5"], "left")
                .select("street_name", "zip5", F.col("b.cand").alias("matched_name"),
                        (-F.col("b.neg")).alias("score")))


def geocode_fuzzy(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """The reference street that each unknown street name means, with its score, or nulls.

    ``requests`` holds each request once, with its ``source``. A row is a request with a
    house number and ZIP whose street no segment in that ZIP carries."""
    keys = distinct_keys(requests)
    fixed = (keys.filter(F.col("street_std").rlike("^[0-9]+ ."))
                 .join(fuzzy_street_names(keys, segments), ["street_name", "zip5"]))
    return (requests.select("source", "request_id", address_key(*RAW_FIELDS).alias("gkey")).join(fixed, "gkey")
                    .select("source", "request_id", "street_name", "matched_name", "score"))


def reference_gaps(requests: DataFrame, segments: DataFrame, points: DataFrame) -> DataFrame:
    """Streets and house ranges that requests ask for but the street reference lacks, by ZIP and street.

    ``requests`` holds each request once, with its account. Only requests with a house number and ZIP count, under
    the street name they mean. The gap is 'street' if no segment in the ZIP has the name, 'range' if one has it but no
    side of it covers the house. ``points`` tells how many known addresses show that the street exists.
    The requests are written first, since they are read both for their addresses and to be counted."""
    requests = materialize(requests.select("account", *RAW_FIELDS), "asked")
    keys = distinct_keys(requests).filter(
        F.col("street_std").rlike("^[0-9]+ .") & F.col("zip5").isNotNull()).withColumn("name_score", F.lit(100.0))
    meant = materialize(with_meant_names(keys, segments).drop("street_std"), "meant_names")
    named = keys.drop("street_std").join(meant, "gkey", "left_anti").unionByName(meant)
    uncovered = named.join(range_matches(named, segments).select("gkey"), "gkey", "left_anti")
    street = ["zip", "street_name"]
    known = segments.select(*street).distinct().withColumn("known", F.lit(True))
    gaps = uncovered.select("gkey", F.col("zip5").alias("zip"), "street_name").join(known, street, "left").select(
        "gkey", *street, F.when(F.col("known"), "range").otherwise("street").alias("gap"))
    asked = requests.select("account", address_key(*RAW_FIELDS).alias("gkey")).join(gaps, "gkey")
    per_account = asked.groupBy(*street, "gap", "account").agg(F.count("*").alias("n"))
    counts = per_account.groupBy(*street, "gap").agg(F.sum("n").alias("requests"), F.count("account").alias("accounts"))
    return (counts.join(points.groupBy(*street).agg(F.count("*").alias("points")), street, "left")
            .select(*street, "gap", "requests", "accounts", F.coalesce("points", F.lit(0)).alias("points")))


# ---------------------------------------------------------------- crossings

def crossing_nodes(segments: DataFrame) -> DataFrame:
    """Street crossings: end points shared by segments of two base names.

    One row per (street_a <= street_b, x, y) with the ZIPs and cities of the
    segments meeting there. Built by a self-join of end points on their exact
    coordinates; a node joins only the few segments that end at it.
    """
    ends = segments.select(
        "tlid", A.base_name(F.col("street_name")).alias("base"), F.col("zip").alias("zip"),
        A.upper_trim(F.col("city")).alias("city"),
        F.explode(F.array(F.get("path", 0), F.element_at("path", -1))).alias("p"))
    ends = ends.select("tlid", "base", "zip", "city", F.col("p.x").alias("x"),
                       F.col("p.y").alias("y")).dropDuplicates(["tlid", "x", "y"])
    e1 = ends.alias("e1")
    e2 = ends.alias("e2")
    cond = ((F.col("e1.x") == F.col("e2.x")) & (F.col("e1.y") == F.col("e2.y"))
            & ((F.col("e1.base") < F.col("e2.base"))
               | ((F.col("e1.base") == F.col("e2.base")) & (F.col("e1.tlid") < F.col("e2.tlid")))))
    pairs = e1.join(e2, cond)
    return (pairs.groupBy(F.col("e1.base").alias("street_lo"), F.col("e2.base").alias("street_hi"),
                          F.col("e1.x").alias("x"), F.col("e1.y").alias("y"))
                 .agg(F.array_distinct(F.flatten(F.collect_set(F.array("e1.zip", "e2.zip")))).alias("zips"),
                      F.array_distinct(F.flatten(F.collect_set(F.array("e1.city", "e2.city")))).alias("cities")))


def crossing_matches(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every crossing of a row's two streets in its ZIP, or in its city when it has no ZIP.

    ZIP or city is part of the join key, so a pair of names that crosses in many
    towns meets only the crossings of the row's own. ``r_zip`` and ``r_city`` are
    those that agreed."""
    r = rows.withColumn("street_lo", F.least("street_a", "street_b")) \
            .withColumn("street_hi", F.greatest("street_a", "street_b"))
    nodes = nodes.select("street_lo", "street_hi", "x", "y", "zips", "cities")
    by_zip = nodes.withColumn("r_zip", F.explode("zips")).withColumn("r_city", F.lit(None).cast("string"))
    by_city = nodes.withColumn("r_city", F.explode("cities")).withColumn("r_zip", F.lit(None).cast("string"))
    streets = ["street_lo", "street_hi"]
    with_zip = r.withColumn("r_zip", F.col("zip5")).join(by_zip.drop("zips", "cities"), [*streets, "r_zip"])
    no_zip = (r.filter(F.col("zip5").isNull()).withColumn("r_city", F.col("city_u"))
               .join(by_city.drop("zips", "cities"), [*streets, "r_city"]))
    return with_zip.unionByName(no_zip)


def crossings_by_key(rows: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    m = crossing_matches(rows, nodes)
    return (m.groupBy(key)
             .agg(F.min(F.struct("x", "y")).alias("best"),
                  F.count_distinct("x", "y").alias("crossings")))


def geocode_intersection(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Crossing point of the two streets named in a request's street line."""
    reqs = distinct_requests(requests)
    ok, a, b = A.crossing_parts(F.col("street"))
    rows = (reqs.select("request_id", ok.alias("_ok"), a.alias("street_a"), b.alias("street_b"),
                        A.zip5(F.col("zip")).alias("zip5"), A.upper_trim(F.col("city")).alias("city_u"))
                .filter("_ok").drop("_ok"))
    found = crossings_by_key(rows, crossing_nodes(segments), "request_id")
    j = rows.select("request_id").join(found, "request_id", "left")
    n = F.coalesce(F.col("crossings"), F.lit(0))
    return j.select("request_id", F.col("best.x").alias("lon"), F.col("best.y").alias("lat"),
                    n.alias("crossings"), _status(n).alias("status"))


# ---------------------------------------------------------------- places

def place_matches(rows: DataFrame, places: DataFrame) -> DataFrame:
    """City matches (level Place) and ZIP matches (level Postal) from the gazetteer."""
    pl = places.select("ref_id", "kind", A.norm_text("name").alias("pname"), "lon", "lat",
                       F.col("name").alias("place_name"), F.col("state").alias("place_state"))
    cities = pl.filter(F.col("kind") == "city")
    zips = pl.filter(F.col("kind") == "zip")
    by_city = (rows.filter(F.col("city_n").isNotNull())
                   .join(cities, F.col("city_n") == F.col("pname"))
                   .withColumn("level", F.lit("Place")))
    by_zip = (rows.filter(F.col("zip5").isNotNull())
                  .join(zips, F.col("zip5") == F.col("pname"))
                  .withColumn("level", F.lit("Postal")))
    return by_city.unionByName(by_zip)


def geocode_place(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Requests without a street line, located by city, else by ZIP."""
    reqs = distinct_requests(requests).filter(A.is_blank("street"))
    rows = reqs.select("request_id", A.norm_text("city").alias("city_n"), A.zip5(F.col("zip")).alias("zip5"))
    m = place_matches(rows, places)
    lvl = F.when(F.col("level") == "Place", 1).otherwise(2)
    per_level = (m.groupBy("request_id", "level")
                  .agg(F.min(F.struct("ref_id", "lon", "lat")).alias("b"), F.count("*").alias("n")))
    first = (per_level.groupBy("request_id")
                      .agg(F.min(F.struct(lvl.alias("lvl"), "level", "b", "n")).alias("w")))
    j = rows.select("request_id").join(first, "request_id", "left")
    n = F.coalesce(F.col("w.n"), F.lit(0))
    return j.select("request_id", F.col("w.b.ref_id").alias("ref_id"), F.col("w.b.lon").alias("lon"),
                    F.col("w.b.lat").alias("lat"), F.col("w.level").alias("match_level"),
                    _status(n).alias("status"))


def geocode_landmark(lookups: DataFrame, places: DataFrame) -> DataFrame:
    """Landmarks, counties, cities and states typed instead of an address, located by name.

    Of the places with the name, those that agree on ZIP are kept, then those that
    agree on city, then on state; a step is skipped if the lookup lacks the value or no
    place agrees. This is the same as ranking places by what agrees, in that order, so
    they are counted by rank before anything is gathered, and each distinct lookup is
    located once. Of several places left the smallest ref_id wins, with status 'T'."""
    def clean(name: str) -> Column:
        return A.state2(A.collapse("state")) if name == "state" else A.norm_text(name)

    street = A.norm_text("street")
    rows = lookups.select("lookup_id", street.alias("street"), F.substring(clean("zip"), 1, 5).alias("zip"),
                          clean("city").alias("city"), clean("state").alias("state"))
    rows = rows.filter("street is not null and not street rlike '^[0-9]'").withColumn(
        "typed", address_key("street", "zip", "city", "state"))
    known = places.filter("kind != 'zip'").select(
        A.norm_text("name").alias("street"), F.struct("ref_id", "kind", "name", "lon", "lat").alias("place"),
        F.substring(clean("zip"), 1, 5).alias("p_zip"), clean("city").alias("p_city"), clean("state").alias("p_state"))
    agrees = F.struct(*[F.coalesce(F.col(c) == F.col(f"p_{c}"), F.lit(False)).alias(c) for c in ("zip", "city", "state")])
    found = (rows.drop("lookup_id").dropDuplicates(["typed"]).join(known, "street")
             .groupBy("typed", agrees.alias("agrees")).agg(F.min("place").alias("place"), F.count("*").alias("matches"))
             .groupBy("typed").agg(F.max_by(F.struct("place", "matches"), "agrees").alias("best")))
    matches = F.coalesce(F.col("best.matches"), F.lit(0))
    return rows.select("lookup_id", "typed").join(found, "typed", "left").select(
        "lookup_id", "best.place.*", matches.alias("matches"), _status(matches).alias("status"))


# ---------------------------------------------------------------- street centres

def street_centres(segments: DataFrame) -> DataFrame:
    """Centre of each street per ZIP and per city/state: mean of segment midpoints."""
    mids = G.with_path_point(segments.withColumn("_half", F.lit(0.5)), "path", "_half", "mx", "my")
    mids = mids.select("tlid", "street_name", "zip", "city", "state", "mx", "my")
    by_zip = (mids.groupBy(F.col("street_name").alias("r_street"), F.col("zip").alias("r_zip"))
                  .agg(F.avg("mx").alias("lon"), F.avg("my").alias("lat"), F.min("tlid").alias("tlid"),
                       F.min_by("city", "tlid").alias("r_city"), F.min_by("state", "tlid").alias("r_state")))
    by_city = (mids.groupBy(F.col("street_name").alias("r_street"), F.col("city").alias("r_city"),
                            F.col("state").alias("r_state"))
                   .agg(F.avg("mx").alias("lon"), F.avg("my").alias("lat"), F.min("tlid").alias("tlid"),
                        F.lit(None).cast("string").alias("r_zip")))
    return by_zip, by_city


# ---------------------------------------------------------------- all levels

CANDIDATE_COLUMNS = ["gkey", "match_level", "level_rank", "score", "lon", "lat", "ref_id", "side",
                     "matched_address", "locator", "parts"]


def _parts(house=None, street=None, city=None, state=None, zip_=None) -> F.Column:
    """Address components of a matched reference row; null where its level has none."""
    named = {"house": house, "street": street, "city": city, "state": state, "zip": zip_}
    return F.struct(*[(F.lit(None) if c is None else F.col(c)).cast("string").alias(n) for n, c in named.items()])


def _cand(df: DataFrame, level: str, score, ref_id, side, parts: F.Column, locator: str,
          matched: F.Column | None = None) -> DataFrame:
    """Candidates of one level; the matched address is made of their parts unless given."""
    if matched is None:
        matched = A.compose([A.compose([parts["house"], parts["street"]], " "), parts["city"],
                             A.compose([parts["state"], parts["zip"]], " ")], ", ")
    return df.select("gkey", F.lit(level).alias("match_level"),
                     F.lit(LEVEL_RANK[level]).alias("level_rank"), score.cast("double").alias("score"),
                     F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"),
                     ref_id.cast("long").alias("ref_id"), side.cast("string").alias("side"),
                     matched.alias("matched_address"), F.lit(locator).alias("locator"), parts.alias("parts"))


def rooftop_candidates(keys: DataFrame, points: DataFrame) -> DataFrame:
    return _cand(rooftop_matches(keys, points), "PointAddress", F.col("name_score"), F.col("ref_id"), F.lit(None),
                 _parts("r_house", "r_street", "r_city", "r_state", "r_zip"), "address_points")


def range_candidates(keys: DataFrame, segments: DataFrame, side_offset: float) -> DataFrame:
    return _cand(range_matches(keys, segments, side_offset=side_offset), "StreetAddress", F.col("name_score"),
                 F.col("tlid"), F.col("side"), _parts("house", "r_street", "r_city", "r_state", "r_zip"),
                 "street_segments")


def crossing_candidates(keys: DataFrame, segments: DataFrame) -> DataFrame:
    ok, a, b = A.crossing_parts(F.col("street_std"))
    rows = keys.select("gkey", "zip5", "city_u", ok.alias("_ok"), a.alias("street_a"), b.alias("street_b")).filter("_ok")
    m = crossing_matches(rows, crossing_nodes(segments))
    both = F.concat_ws(" & ", "street_a", "street_b")
    return _cand(m.select("*", F.col("x").alias("lon"), F.col("y").alias("lat"), both.alias("streets")),
                 "Intersection", F.lit(100.0), F.lit(None), F.lit(None),
                 _parts(None, "streets", "r_city", None, "r_zip"), "street_segments", F.col("streets"))


def street_candidates(keys: DataFrame, segments: DataFrame) -> DataFrame:
    by_zip, by_city = street_centres(segments)
    named = keys.filter(F.col("street_name").isNotNull())
    m = (named.filter(F.col("zip5").isNotNull())
         .join(by_zip, (F.col("street_name") == F.col("r_street")) & (F.col("zip5") == F.col("r_zip")))
         .unionByName(named.filter(F.col("zip5").isNull())
                      .join(by_city, (F.col("street_name") == F.col("r_street"))
                            & (F.col("city_u") == F.col("r_city")) & (F.col("state_u") == F.col("r_state")))))
    return _cand(m, "StreetName", F.lit(100.0), F.col("tlid"), F.lit(None),
                 _parts(None, "r_street", "r_city", "r_state", "r_zip"), "street_segments")


def place_candidates(keys: DataFrame, places: DataFrame) -> DataFrame:
    m = place_matches(keys.select("gkey", A.norm_text("city_u").alias("city_n"), "zip5"), places)
    cities, zips = (_cand(m.filter(F.col("level") == level), level, F.lit(100.0), F.col("ref_id"), F.lit(None),
                          _parts(state="place_state", **{name: "place_name"}), "places", F.col("place_name"))
                    for level, name in (("Place", "city"), ("Postal", "zip_")))
    return cities.unionByName(zips)


def with_meant_names(keys: DataFrame, segments: DataFrame) -> DataFrame:
    """Keys whose unknown street name means a reference street, with that name and its score."""
    fixes = fuzzy_street_names(keys, segments).filter("matched_name is not null").select(
        "street_name", "zip5", "matched_name", F.col("score").alias("name_score"))
    return keys.drop("name_score").join(fixes, ["street_name", "zip5"]).withColumn(
        "street_name", F.col("matched_name")).drop("matched_name")


def geocode_candidates(keys: DataFrame, points: DataFrame, segments: DataFrame, places: DataFrame,
                       postal: bool = True, side_offset: float = 0.0) -> DataFrame:
    """Candidates of every level for distinct address keys (one row per candidate)."""
    keys = keys.withColumn("name_score", F.lit(100.0))
    addressed = keys.unionByName(with_meant_names(keys, segments))
    out = (rooftop_candidates(addressed, points).unionByName(range_candidates(addressed, segments, side_offset))
           .unionByName(crossing_candidates(keys, segments)).unionByName(street_candidates(keys, segments)))
    return out.unionByName(place_candidates(keys, places)) if postal else out


def best_per_key(cands: DataFrame) -> DataFrame:
    """Top candidate per key by level, score and ref_id; status T when others have its level and score.

    ``candidates`` counts those. They are counted and reduced to the first before
    keys are put together, so no task holds all candidates of an address."""
    rest = [c for c in CANDIDATE_COLUMNS if c not in ("gkey", "level_rank", "score", "ref_id", "lon", "lat")]
    equal = (cands.groupBy("gkey", "level_rank", "score")
             .agg(F.min(F.struct("ref_id", "lon", "lat", *rest)).alias("_c"), F.count("*").alias("candidates")))
    top = equal.groupBy("gkey").agg(F.min_by(F.struct("level_rank", "score", "_c.*", "candidates"),
                                             F.struct("level_rank", -F.col("score"))).alias("_t"))
    return top.select("gkey", "_t.*").withColumn("status", _status(F.col("candidates")))


def located_addresses(requests: DataFrame, points: DataFrame, segments: DataFrame, places: DataFrame,
                      postal: bool = True, side_offset: float = 0.0) -> DataFrame:
    """Best candidate of each distinct raw address, by ``gkey``; addresses without any are left out.

    The levels run in turn, and each sees only the addresses that no better level
    has found: rooftops, then ranges (with rooftops of corrected street names), then
    crossings, street centres and places. The result is that of ranking all candidates
    of all levels. The first turns are written, so the next reads only what is left.

    Work that depends on the location only, such as finding its area, belongs
    here, before ``join_located`` spreads the addresses over their requests."""
    def addresses(keys: DataFrame) -> DataFrame:
        meant = materialize(with_meant_names(keys, segments), "meant_names")
        named = keys.join(meant, "gkey", "left_anti").unionByName(meant)
        return rooftop_candidates(meant, points).unionByName(range_candidates(named, segments, side_offset))

    def areas(keys: DataFrame) -> DataFrame:
        streets = crossing_candidates(keys, segments).unionByName(street_candidates(keys, segments))
        return streets.unionByName(place_candidates(keys, places)) if postal else streets

    left = distinct_keys(requests).withColumn("name_score", F.lit(100.0))
    columns, found = left.columns, []
    for candidates in (lambda keys: rooftop_candidates(keys, points), addresses):
        tried = materialize(left.join(best_per_key(candidates(left)), "gkey", "left"), "located")
        found.append(tried.filter("match_level is not null").drop(*columns[1:]))
        left = tried.filter("match_level is null").select(columns)
    found.append(best_per_key(areas(left)))
    return reduce(DataFrame.unionByName, found)


def join_located(requests: DataFrame, located: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct request: its id, ``columns`` of its own, and its located address.

    A request with nothing usable gets status 'U' and nulls; no row can fail the job."""
    return (keyed_requests(requests).select("request_id", *columns, "gkey").join(located, "gkey", "left").drop("gkey")
            .withColumn("status", F.coalesce("status", F.lit("U"))))


def geocode_table(requests: DataFrame, points: DataFrame, segments: DataFrame, places: DataFrame,
                  postal: bool = True, side_offset: float = 0.0, keep: Sequence[str] = ()) -> DataFrame:
    """Geocode every request at the best available level; one row per distinct request.

    ``keep`` names columns of the requests to add to the result."""
    located = located_addresses(requests, points, segments, places, postal, side_offset)
    return join_located(requests, located, *keep).select(
        "request_id", "lon", "lat", "score", "status", "match_level", "matched_address", "side", "locator", "ref_id",
        F.coalesce(F.col("candidates"), F.lit(0)).alias("candidates"), *keep)


def all_candidates(requests: DataFrame, points: DataFrame, segments: DataFrame, places: DataFrame,
                   postal: bool = True) -> DataFrame:
    """Every candidate of every request, joined back from the distinct keys."""
    keyed = keyed_requests(requests).select("request_id", "gkey")
    cands = geocode_candidates(distinct_keys(requests), points, segments, places, postal=postal)
    return keyed.select("request_id", "gkey").join(cands, "gkey").drop("gkey")
