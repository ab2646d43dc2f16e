"""Column expressions for address text.

Every function takes and returns ``Column`` objects built from Spark's
built-in string functions, so the rules run inside whole-stage code generation
(or, for the word-wise rules, as native higher-order functions) and never in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space (space, tab, line breaks, vertical tab, form feed).
WS = r"[\t\n\x0B\f\r ]+"

# Unit part at the end of a street line: '#' and one token, or a unit word
# (optionally with '.') then spaces and one token. Tokens are letters, digits, '-'.
UNIT_PATTERN = (r"(?i)^(.*?)[\t\n\x0B\f\r ]*((?:#[\t\n\x0B\f\r ]*|\b(?:APT|APARTMENT|UNIT|SUITE|STE)\.?"
                r"[\t\n\x0B\f\r ]+)[A-Za-z0-9-]+)$")

# Spelled-out street suffixes and their standard abbreviations, in the order applied.
SUFFIX_ABBREVIATIONS = [
    ("STREET", "ST"), ("AVENUE", "AVE"), ("ROAD", "RD"), ("DRIVE", "DR"), ("LANE", "LN"),
    ("BOULEVARD", "BLVD"), ("COURT", "CT"), ("PLACE", "PL"), ("HIGHWAY", "HWY"),
]

# Direction words after a house number and their one-letter forms.
DIRECTION_ABBREVIATIONS = [("NORTH", "N"), ("NO", "N"), ("SOUTH", "S"), ("EAST", "E"), ("WEST", "W")]

# Street suffixes dropped to get a street's base name (for crossings), both forms.
BASE_NAME_SUFFIXES = [
    "ST", "AVE", "RD", "DR", "LN", "WAY", "BLVD", "CT", "PL",
    "STREET", "AVENUE", "ROAD", "DRIVE", "LANE", "BOULEVARD", "COURT", "PLACE",
]

# Names of the ordinals below 20, in order, and of the tens.
ORDINAL_NAMES = [
    "FIRST", "SECOND", "THIRD", "FOURTH", "FIFTH", "SIXTH", "SEVENTH", "EIGHTH", "NINTH", "TENTH", "ELEVENTH",
    "TWELFTH", "THIRTEENTH", "FOURTEENTH", "FIFTEENTH", "SIXTEENTH", "SEVENTEENTH", "EIGHTEENTH", "NINETEENTH",
]
TENS_NAMES = ["TWENTY", "THIRTY", "FORTY", "FIFTY", "SIXTY", "SEVENTY", "EIGHTY", "NINETY"]

# Two-letter postal codes of the US states, DC and territories.
STATE_CODES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC",
    "AS", "GU", "MP", "PR", "VI",
]

# Spellings of California read as the state code CA.
STATE_SPELLINGS = {"CALIFORNIA": "CA", "CALIF": "CA", "CALIF.": "CA"}


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse(c: Column | str) -> Column:
    """Collapse white space runs to one space and trim."""
    return F.trim(F.regexp_replace(col(c), WS, " "))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Referencing an intermediate Column several times copies its expression tree,
    and Spark does not share such copies inside lambdas or conditional branches;
    binding it through a one-element ``transform`` keeps it a single evaluation."""
    return F.get(F.transform(F.array(value), body), 0)


def empty_to_null(c: Column) -> Column:
    return let(c, lambda v: F.when(v != "", v))


def norm_text(c: Column | str) -> Column:
    """Trim, upper-case and collapse white space; an empty result is null."""
    return empty_to_null(F.upper(collapse(c)))


def upper_trim(c: Column | str) -> Column:
    """Trim and upper-case (the comparison form of city and state)."""
    return F.upper(F.trim(col(c)))


def is_blank(c: Column | str) -> Column:
    """True when null or nothing but white space."""
    return col(c).isNull() | (F.regexp_replace(col(c), WS, "") == "")


def state_code(c: Column | str) -> Column:
    """Upper-cased trimmed state with the spellings of California read as CA."""
    s = upper_trim(c)
    mapped = s
    for spelled, code in STATE_SPELLINGS.items():
        mapped = F.when(s == spelled, F.lit(code)).otherwise(mapped)
    return mapped


def state2(c: Column | str) -> Column:
    """Two-letter state code, or null when the value is not two letters."""
    s = state_code(c)
    return F.when(s.rlike("^[A-Z]{2}$"), s)


def zip5(c: Column | str) -> Column:
    """Five-digit ZIP from a five-digit or ZIP+4 value, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.substring(t, 1, 5))


def split_unit(c: Column | str) -> tuple[Column, Column]:
    """Return (street_base, unit): a trailing apartment or suite part split off."""
    def parts(t):
        has_unit = t.rlike(UNIT_PATTERN)
        return F.struct(F.when(has_unit, F.trim(F.regexp_extract(t, UNIT_PATTERN, 1))).otherwise(t).alias("base"),
                        F.when(has_unit, F.trim(F.regexp_extract(t, UNIT_PATTERN, 2))).alias("unit"))
    both = let(F.trim(col(c)), parts)
    return both["base"], both["unit"]


def clean_street(c: Column | str) -> Column:
    """Upper-case, turn ',', '#', '/', '@' into spaces, collapse; empty is null."""
    s = F.regexp_replace(F.upper(col(c)), "[,#/@]", " ")
    return empty_to_null(collapse(s))


def _fix_ordinal(w: Column) -> Column:
    """A number with an ordinal ending gets its correct ending (23TH -> 23RD)."""
    digits = F.regexp_extract(w, "^([0-9]+)", 1)
    last2 = F.right(digits, F.lit(2)).cast("int")
    last1 = last2 % 10
    suffix = (F.when((last2 >= 11) & (last2 <= 13), "TH")
              .when(last1 == 1, "ST").when(last1 == 2, "ND").when(last1 == 3, "RD")
              .otherwise("TH"))
    return F.when(w.rlike("^[0-9]+(ST|ND|RD|TH)$"), F.concat(digits, suffix)).otherwise(w)


def _ordinal_words(s: Column) -> Column:
    return F.array_join(F.transform(F.split(s, " "), _fix_ordinal), " ")


# A trailing unit part with the white space before it, for removal in one pass.
UNIT_TAIL = (r"(?i)[\t\n\x0B\f\r ]*(?:#[\t\n\x0B\f\r ]*|\b(?:APT|APARTMENT|UNIT|SUITE|STE)\.?"
             r"[\t\n\x0B\f\r ]+)[A-Za-z0-9-]+$")


def _word_map(pairs: list[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(v) for pair in pairs for v in pair])


def standardize_street(c: Column | str) -> Column:
    """Standard street form used as the join key of every geocoder.

    Unit removed; upper-cased; ',', '.', '/', '@', '#' turned into spaces; white
    space collapsed; a spelled-out last-word suffix abbreviated; a direction word
    after the house number abbreviated; ordinal endings corrected; PO boxes unified.
    The word rules run in one pass over the split words (map lookups), so the
    whole form costs two regular-expression replacements and one split per row.
    """
    base = F.regexp_replace(F.trim(col(c)), UNIT_TAIL, "")
    cleaned = collapse(F.regexp_replace(F.upper(base), "[,./@#]", " "))
    suffixes = _word_map(SUFFIX_ABBREVIATIONS)
    directions = _word_map(DIRECTION_ABBREVIATIONS)

    def word_rules(words):
        n = F.size(words)
        numbered = F.get(words, 0).rlike("^[0-9]+$")

        def rules(w, i):
            w = F.when(i == n - 1, F.coalesce(F.element_at(suffixes, w), w)).otherwise(w)
            w = F.when((i == 1) & numbered, F.coalesce(F.element_at(directions, w), w)).otherwise(w)
            return _fix_ordinal(w)
        return F.array_join(F.transform(words, rules), " ")

    def po_box(s):
        return F.when(s.contains("BOX"), F.regexp_replace(s, "(^| )(P O|POST OFFICE) BOX( |$)", "$1PO BOX$3")) \
                .otherwise(s)
    joined = let(F.split(cleaned, " "), word_rules)
    return empty_to_null(let(joined, po_box))


def number_ordinals(std: Column) -> Column:
    """Spelled-out ordinals from FIRST to NINETY-NINTH as digits, wherever they stand as whole words.

    Tens and units may be joined by a hyphen or a space (TWENTY-FIRST or TWENTY FIRST to 21ST)."""
    tens, units = "|".join(TENS_NAMES), "|".join(ORDINAL_NAMES[:9])
    names = {name: k for k, name in enumerate(ORDINAL_NAMES, 1)}
    names |= {f"{name[:-1]}IETH": 10 * k for k, name in enumerate(TENS_NAMES, 2)}
    names |= {f"{ten}-{unit}": 10 * k + n for k, ten in enumerate(TENS_NAMES, 2)
              for n, unit in enumerate(ORDINAL_NAMES[:9], 1)}
    numbers = _word_map([(name, f"{n}TH") for name, n in names.items()])
    joined = F.regexp_replace(std, rf"(?<![^ ])({tens}) (?=({units})(?![^ ]))", "$1-")
    words = F.transform(F.split(joined, " "), lambda w: _fix_ordinal(F.coalesce(F.element_at(numbers, w), w)))
    return F.array_join(words, " ")


def house_number(std: Column) -> Column:
    """Leading run of digits followed by a space, as an int (null when absent)."""
    return F.when(std.rlike("^[0-9]+ ."),
                  F.regexp_extract(std, "^([0-9]+) ", 1).try_cast("int"))


def street_name(std: Column) -> Column:
    """The standard street line without its house number."""
    return F.when(std.rlike("^[0-9]+ ."), F.regexp_extract(std, "^[0-9]+ (.+)$", 1)).otherwise(std)


def base_name(c: Column | str) -> Column:
    """Street name without a last-word suffix (kept when it is the only word)."""
    pattern = "^(.+) (" + "|".join(BASE_NAME_SUFFIXES) + ")$"
    return let(col(c), lambda s: F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1)).otherwise(s))


def crossing_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Return (is_crossing, street_a, street_b) for a crossing description.

    The text is upper-cased and collapsed, a leading 'CORNER OF ' removed. It is
    a crossing when it holds exactly one ' & ' or ' AND ' and neither part starts
    with a digit-only house number.
    """
    def parse(s):
        seps = F.regexp_count(s, F.lit(" & ")) + F.regexp_count(s, F.lit(" AND "))
        parts = F.split(s, " & | AND ", 2)
        return let(F.struct(F.trim(F.get(parts, 0)).alias("a"), F.trim(F.get(parts, 1)).alias("b"),
                            seps.alias("seps")), _crossing_of)
    r = let(F.regexp_replace(F.upper(collapse(c)), "^CORNER OF ", ""), parse)
    return r["ok"], r["a"], r["b"]


def _crossing_of(p):
    a, b = p["a"], p["b"]
    numbered = a.rlike("^[0-9]+( |$)") | b.rlike("^[0-9]+( |$)")
    ok = F.coalesce((p["seps"] == 1) & ~numbered & (a != "") & (b != ""), F.lit(False))
    return F.struct(ok.alias("ok"), F.when(ok, base_name(a)).alias("a"), F.when(ok, base_name(b)).alias("b"))


def compose(parts: list[Column], sep: str) -> Column:
    """Join the non-null parts with ``sep``; null when every part is null."""
    any_present = F.greatest(*[p.isNotNull().cast("int") for p in parts]) == 1 if len(parts) > 1 \
        else parts[0].isNotNull()
    return F.when(any_present, F.concat_ws(sep, *parts))


def missing_components(street: Column, city: Column, state: Column, zip_: Column) -> Column:
    """Names of missing components, in the order street, city, state, zip."""
    street_missing = is_blank(street) | ~F.coalesce(street.rlike("[0-9]"), F.lit(False))
    return F.array_compact(F.array(
        F.when(street_missing, F.lit("street")),
        F.when(is_blank(city), F.lit("city")),
        F.when(is_blank(state), F.lit("state")),
        F.when(is_blank(zip_), F.lit("zip")),
    ))


def enough_to_geocode(street: Column, city: Column, state: Column, zip_: Column) -> Column:
    """A street with a number, and either city and state, or a ZIP."""
    has_street = ~is_blank(street) & F.coalesce(street.rlike("[0-9]"), F.lit(False))
    return has_street & ((~is_blank(city) & ~is_blank(state)) | ~is_blank(zip_))
