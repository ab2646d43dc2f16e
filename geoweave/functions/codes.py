"""Census area codes (GEOIDs) as text.

A tract code is state (2) + county (3) + tract (6) digits; a block code adds the
block (4), whose first digit is the block group. Codes stay strings so leading
zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of each part of a tract code.
GEOID_WIDTHS = {"state": 2, "county": 3, "tract": 6}


def pad_part(c: Column, width: int) -> Column:
    """Left-pad a numeric part with zeros; null when null, empty, non-numeric or too long."""
    ok = c.rlike("^[0-9]+$") & (F.length(c) <= width)
    return F.when(ok, F.lpad(c, width, "0"))


def build_geoid(state: Column, county: Column, tract: Column) -> Column:
    """Zero-padded 11-character tract code; null if any part is unusable."""
    return F.concat(pad_part(state, 2), pad_part(county, 3), pad_part(tract, 6))


def strip_zeros(c: Column) -> Column:
    """Drop leading zeros of a digit string, keeping one zero for an all-zero value."""
    return F.regexp_replace(c, "^0+(?=[0-9])", "")


def split_block(code: Column) -> dict[str, Column]:
    """Parts of a 15-digit block code (null parts for any other length)."""
    ok = F.length(code) == 15

    def part(pos: int, length: int) -> Column:
        return F.when(ok, F.substring(code, pos, length))
    return {
        "state": part(1, 2), "county": part(3, 3), "tract": part(6, 6),
        "tract_geoid": part(1, 11), "block_group": part(12, 1), "block": part(12, 4),
    }


def variable_code(variable: Column) -> Column:
    """Survey variable code without one trailing 'E'."""
    return F.regexp_replace(variable, "E$", "")
