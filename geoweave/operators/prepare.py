"""Address preparation: cleaning, standard forms, completeness and de-duplication.

These jobs run before geocoding. They are narrow projections (no shuffle)
except ``distinct_requests`` and ``dedupe_addresses``, which aggregate with a
map-side partial step, so a hot account that re-sends the same address many
times is reduced before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions import address as A

GEOCODE_KEY_COLUMNS = ["street_std", "house", "street_name", "zip5", "city_u", "state_u"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated deliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


def typed_requests(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct requests and the lookups typed into a search form, with their ``source``; lookups have no account."""
    fields = ["street", "city", "state", "zip"]
    asked = distinct_requests(requests).select(F.lit("request").alias("source"), "request_id", "account", *fields)
    typed = lookups.select(F.lit("lookup").alias("source"), F.col("lookup_id").alias("request_id"),
                           F.lit(None).cast("string").alias("account"), *fields)
    return asked.unionByName(typed)


def with_geocode_keys(df: DataFrame, street: str = "street", city: str = "city",
                      state: str = "state", zip_: str = "zip") -> DataFrame:
    """Add the join keys every geocoder uses.

    street_std (standard form), house and street_name (split off the standard
    form), zip5, and city_u / state_u (trimmed, upper-cased, California read as CA).
    """
    std = A.standardize_street(F.col(street))
    return (df.withColumn("street_std", std)
              .withColumn("house", A.house_number(F.col("street_std")))
              .withColumn("street_name", A.street_name(F.col("street_std")))
              .withColumn("zip5", A.zip5(F.col(zip_)))
              .withColumn("city_u", A.upper_trim(F.col(city)))
              .withColumn("state_u", A.state_code(F.col(state))))


def clean_addresses(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        A.clean_street(F.col("street")).alias("street_clean"),
        F.upper(A.collapse("city")).alias("city_clean"),
        F.upper(A.collapse("state")).alias("state_clean"),
    )


def strip_units(requests: DataFrame) -> DataFrame:
    base, unit = A.split_unit(F.col("street"))
    return requests.select("request_id", base.alias("street_base"), unit.alias("unit"))


def standardize_streets(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", A.standardize_street(F.col("street")).alias("street_std"))


def standardize_intersections(requests: DataFrame) -> DataFrame:
    """Rows whose street describes a crossing, with its two base street names."""
    ok, a, b = A.crossing_parts(F.col("street"))
    return (requests.select("request_id", ok.alias("_ok"), a.alias("street_a"), b.alias("street_b"))
                    .filter("_ok").drop("_ok"))


def normalize_zip_state(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", A.zip5(F.col("zip")).alias("zip5"),
                           A.state2(F.col("state")).alias("state2"))


def flag_incomplete(requests: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in ("street", "city", "state", "zip")]
    return requests.select("request_id", A.missing_components(*cols).alias("missing"),
                           A.enough_to_geocode(*cols).alias("enough"))


def compose_address(requests: DataFrame, country: str | None = None) -> DataFrame:
    """One-line addresses in three styles; null parts are skipped with their separator."""
    street, city, state, zip_ = (F.col(c) for c in ("street", "city", "state", "zip"))
    extra = [F.lit(country)] if country is not None else []
    state_zip = A.compose([state, zip_], " ")
    parts = [street, city, state, zip_] + extra
    return requests.select(
        "request_id",
        A.compose([street, city, state_zip] + extra, ", ").alias("comma_style"),
        A.compose(parts, " ").alias("space_style"),
        A.compose(parts, ",").alias("all_commas"),
    )


def dedupe_addresses(requests: DataFrame) -> DataFrame:
    """Collapse requests with the same normalized (street, city, ZIP) key.

    Returns one row per key with the smallest request id and the number of
    distinct requests; ``request_address_keys`` maps each request to its key.
    """
    keyed = request_address_keys(requests)
    return (keyed.groupBy("street_key", "city_key", "zip_key")
                 .agg(F.min("request_id").alias("first_request_id"),
                      F.count("*").alias("requests")))


def request_address_keys(requests: DataFrame) -> DataFrame:
    keyed = distinct_requests(requests).select(
        "request_id",
        A.norm_text("street").alias("street_key"),
        A.norm_text("city").alias("city_key"),
        F.substring(A.norm_text("zip"), 1, 5).alias("zip_key"),
    )
    return keyed.filter(F.col("street_key").isNotNull())


def listed_addresses(requests: DataFrame) -> DataFrame:
    """Add the address of each request as a geocoder's list has it, and the parts it lacks.

    Besides the standard form, ordinals are written in digits, EXPRESSWAY is
    abbreviated and a crossing becomes ``street_a & street_b``. ``missing`` is
    empty when the street has a digit or is a crossing, and there is a ZIP or
    both city and state."""
    numbered = A.number_ordinals(A.standardize_street(F.col("street")))
    out = requests.select("source", "request_id", F.regexp_replace(numbered, "(^| )EXPRESSWAY$", "$1EXPY").alias("_line"),
                          A.norm_text("city").alias("city"), A.state2(F.col("state")).alias("state"),
                          A.zip5(F.col("zip")).alias("zip"))
    crossing, a, b = A.crossing_parts(F.col("_line"))
    out = out.withColumn("_crossing", crossing).withColumn(
        "street", F.when(F.col("_crossing"), F.concat_ws(" & ", a, b)).otherwise(F.col("_line")))
    found = F.coalesce(F.col("_crossing") | F.col("_line").rlike("[0-9]"), F.lit(False))
    placed = F.col("zip").isNotNull() | (F.col("city").isNotNull() & F.col("state").isNotNull())
    missing = F.array_compact(F.array(F.when(~found, F.lit("street")), *[
        F.when(~placed & F.col(c).isNull(), F.lit(c)) for c in ("city", "state", "zip")]))
    return out.select("source", "request_id", "street", "city", "state", "zip", missing.alias("missing"))


def split_address_lines(lines: DataFrame, places: DataFrame, id_col: str = "id",
                        line_col: str = "line") -> DataFrame:
    """Turn one-line addresses into house, street, city, state and ZIP keys.

    A trailing ZIP (five digits, optional +4) and a state before it (a postal code, or
    California in one of its spellings) are peeled off first. With commas the remaining parts are street and city.
    Without commas the city is the longest run of final words, but not the whole line, that names a city in the gazetteer.
    Each line is read once and meets one row, the cities that end in its last word, which Spark broadcasts when they are few.
    """
    states = "|".join(["CALIFORNIA", r"CALIF\.?", *A.STATE_CODES])
    tail = rf"^(.*?)[ ,]*(?:\b({states})(?![A-Z]))?[ ,]*([0-9]{{5}}(?:-[0-9]{{4}})?)?$"

    def peel(s: Column) -> Column:
        return F.struct(F.regexp_extract(s, tail, 1).alias("rest"), A.let(F.regexp_extract(s, tail, 2), A.state2).alias("state"),
                        A.empty_to_null(F.substring(F.regexp_extract(s, tail, 3), 1, 5)).alias("zip"))

    base = lines.select(F.col(id_col).alias("_id"), F.col(line_col).alias("line"),
                        A.let(F.upper(A.collapse(F.col(line_col))), peel).alias("_p"))
    base = base.select("_id", "line", "_p.*").withColumn("_last", F.substring_index("rest", " ", -1))
    cities = places.filter(F.col("kind") == "city").select(A.norm_text("name").alias("_city"))
    cities = cities.groupBy(F.substring_index("_city", " ", -1).alias("_last")).agg(F.collect_set("_city").alias("_cities"))
    ending = F.filter("_cities", lambda c: F.endswith(F.col("rest"), F.concat(F.lit(" "), c)))
    found = base.join(cities, "_last", "left").withColumn("_n", F.array_max(F.transform(ending, F.length)))

    parts, comma, named = F.split("rest", ","), F.col("rest").contains(","), F.col("_n").isNotNull()
    street = F.when(comma, F.trim(F.get(parts, 0))).when(named, F.expr("left(rest, length(rest) - _n - 1)")).otherwise(F.col("rest"))
    city = F.when(comma, A.empty_to_null(F.trim(F.element_at(parts, -1)))).when(named, F.expr("right(rest, _n)"))
    out = found.select("_id", "line", A.standardize_street(street).alias("_std"), city.alias("city"), "state", "zip")
    return out.select(
        F.col("_id").alias(id_col), "line",
        A.house_number(F.col("_std")).alias("house"),
        A.street_name(F.col("_std")).alias("street"),
        "city", "state", "zip")
