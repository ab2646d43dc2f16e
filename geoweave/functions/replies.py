"""Column expressions that read stored geocoding-service replies.

Replies are JSON text. ``try_parse_json`` turns a body into a VARIANT (null
for null, empty, truncated or otherwise invalid text) and ``try_variant_get``
pulls typed fields out of it, giving null for absent or ill-typed fields, so a
bad reply never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Component types spread into columns from a Google-style first result, in output order.
COMPONENT_TYPES = [
    "street_number", "route", "locality", "administrative_area_level_2",
    "administrative_area_level_1", "country", "postal_code", "postal_code_suffix",
    "neighborhood", "subpremise",
]


def parse(body: Column | str) -> Column:
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def esri_locations(v: Column) -> Column:
    """The ``locations`` array of an ESRI batch reply (null unless it is an array)."""
    return get(v, "$.locations", "array<variant>")


def esri_fields(loc: Column) -> dict[str, Column]:
    """The nine fields of one ESRI location entry."""
    return {
        "result_id": get(loc, "$.attributes.ResultID", "bigint"),
        "lon": get(loc, "$.location.x", "double"),
        "lat": get(loc, "$.location.y", "double"),
        "score": get(loc, "$.score", "double"),
        "loc_name": get(loc, "$.attributes.Loc_name", "string"),
        "status": get(loc, "$.attributes.Status", "string"),
        "match_addr": get(loc, "$.attributes.Match_addr", "string"),
        "side": get(loc, "$.attributes.Side", "string"),
        "addr_type": get(loc, "$.attributes.Addr_type", "string"),
    }


def google_status(v: Column) -> Column:
    return get(v, "$.status", "string")


def google_first(v: Column) -> Column:
    """First result of a Google reply when its status is OK, else null."""
    first = get(v, "$.results[0]", "variant")
    return F.when(google_status(v) == "OK", first)


def google_fields(first: Column) -> dict[str, Column]:
    types = get(first, "$.types", "array<string>")
    return {
        "lat": get(first, "$.geometry.location.lat", "double"),
        "lng": get(first, "$.geometry.location.lng", "double"),
        "formatted_address": get(first, "$.formatted_address", "string"),
        "accuracy": F.get(types, 0),
        "address_type": F.array_join(types, ","),
    }


def google_components(first: Column) -> dict[str, Column]:
    """long_name of the first address component carrying each component type."""
    comps = get(first, "$.address_components", "array<variant>")
    out = {}
    for t in COMPONENT_TYPES:
        hit = F.get(F.filter(comps, _has_type(t)), 0)
        out[t] = get(hit, "$.long_name", "string")
    return out


def _has_type(t: str):
    def test(c):
        return F.array_contains(get(c, "$.types", "array<string>"), F.lit(t))
    return test


def census_matches(v: Column) -> Column:
    return get(v, "$.result.addressMatches", "array<variant>")


def census_fields(v: Column) -> dict[str, Column]:
    """Fields of the first address match of a Census single-address reply."""
    m = get(v, "$.result.addressMatches[0]", "variant")
    return {
        "matches": F.coalesce(F.size(census_matches(v)), F.lit(0)).cast("int"),
        "matched_address": get(m, "$.matchedAddress", "string"),
        "lon": get(m, "$.coordinates.x", "double"),
        "lat": get(m, "$.coordinates.y", "double"),
        "tract_geoid": get(m, "$.geographies['Census Tracts'][0].GEOID", "string"),
        "block_geoid": get(m, "$.geographies['Census Blocks'][0].GEOID", "string"),
        "tlid": get(m, "$.tigerLine.tigerLineId", "bigint"),
        "side": get(m, "$.tigerLine.side", "string"),
    }


def fcc_fields(v: Column) -> dict[str, Column]:
    status = get(v, "$.status", "string")
    return {"status": status,
            "block_fips": F.when(status == "OK", get(v, "$.Block.FIPS", "string"))}
