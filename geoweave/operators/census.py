"""Census linkage: survey values, reshaping, shares and joins to points and polygons.

Survey tables are long (geoid, variable, estimate). Reshaping is one grouped
aggregation with a conditional maximum per wanted code, so it is a single
shuffle on geoid with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.codes import variable_code

# Survey variables the standard wide table carries: population, persons under 18,
# households (income table total), households in the top income bracket, median income.
POPULATION = "B01001_001"
UNDER_18 = "B09001_001"
HOUSEHOLDS = "B19001_001"
TOP_INCOME = "B19001_017"
MEDIAN_INCOME = "B19013_001"
WIDE_CODES = [POPULATION, UNDER_18, HOUSEHOLDS, TOP_INCOME, MEDIAN_INCOME]


def scan_estimates(estimates: DataFrame, year: int = 2016, survey: str = "acs5",
                   codes: list[str] | None = None, prefixes: list[str] | None = None) -> DataFrame:
    """Survey rows of one year and survey for listed codes or whole tables.

    Codes are compared without a trailing 'E'; exact repeats count once."""
    codes = [POPULATION, UNDER_18] if codes is None else codes
    prefixes = ["B19001"] if prefixes is None else prefixes
    code = variable_code(F.col("variable"))
    cond = code.isin(codes) if codes else F.lit(False)
    for p in prefixes:
        cond = cond | code.startswith(p + "_")
    rows = estimates.filter((F.col("year") == year) & (F.col("survey") == survey) & cond)
    return rows.select("geoid", code.alias("variable"), "estimate", "moe").distinct()


def pivot_estimates(estimates: DataFrame, codes: list[str] | None = None, year: int = 2016,
                    survey: str | None = "acs5") -> DataFrame:
    """One row per geoid, one column per code (largest estimate when values differ).

    ``survey=None`` keeps rows of every survey of that year."""
    codes = codes or WIDE_CODES
    cond = F.col("year") == year
    if survey is not None:
        cond = cond & (F.col("survey") == survey)
    rows = estimates.filter(cond)
    code = variable_code(F.col("variable"))
    return rows.groupBy("geoid").agg(*[
        F.max(F.when(code == c, F.col("estimate"))).alias(c) for c in codes])


def share(num: str, den: str) -> F.Column:
    n, d = F.col(num), F.col(den)
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), 100 * n / d)


def rounded_share(num: str, den: str) -> F.Column:
    """100 * num / den to one decimal, half to even, computed as round(1000 * num / den) / 10.

    Scaling first keeps exact decimal ties exact before rounding."""
    n, d = F.col(num), F.col(den)
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), F.bround(1000 * n / d, 0) / 10)


def percent_of_total(wide: DataFrame) -> DataFrame:
    return wide.select(
        "geoid", F.col(POPULATION).alias("totpop"), F.col(UNDER_18).alias("under18"),
        rounded_share(UNDER_18, POPULATION).alias("pct_under18"),
        share(TOP_INCOME, HOUSEHOLDS).alias("pct_top_income"))


def demographics(estimates: DataFrame) -> DataFrame:
    """Wide survey values plus shares: the per-tract table every enrichment joins."""
    wide = pivot_estimates(estimates)
    return wide.select("*", rounded_share(UNDER_18, POPULATION).alias("pct_under18"),
                       share(TOP_INCOME, HOUSEHOLDS).alias("pct_top_income"))


def enrich_points(points: DataFrame, demo: DataFrame, how: str = "left",
                  key: str = "tract_geoid") -> DataFrame:
    """Join tract demographics to located points ('left' keeps points without data)."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    d = demo.select(F.col("geoid").alias(key), F.col(POPULATION).alias("totpop"),
                    F.col(UNDER_18).alias("under18"), "pct_under18")
    return points.join(d, key, how)


def enrich_polygons(polygons: DataFrame, demo: DataFrame) -> DataFrame:
    d = demo.select("geoid", F.col(POPULATION).alias("totpop"), "pct_under18",
                    F.col(MEDIAN_INCOME).alias("median_income"), "pct_top_income")
    return polygons.join(d, "geoid", "left")


def known_median_income(estimates: DataFrame, year: int = 2016) -> DataFrame:
    """Median household income per geoid when its rows agree; unknown otherwise."""
    rows = estimates.filter((F.col("year") == year)
                            & F.col("variable").isin(MEDIAN_INCOME, MEDIAN_INCOME + "E"))
    g = rows.groupBy("geoid").agg(F.count_distinct("estimate").alias("_n"),
                                  F.max("estimate").alias("median_income"))
    return g.filter(F.col("_n") == 1).select("geoid", "median_income")


def filter_features(tracts: DataFrame, income: DataFrame) -> DataFrame:
    """Tracts with land area above zero and a known median income."""
    return (tracts.join(income, "geoid", "inner")
                  .filter((F.col("aland") > 0) & F.col("median_income").isNotNull()))


def estimate_quality(estimates: DataFrame, tract_geoids: DataFrame) -> DataFrame:
    """Survey problems: conflicting repeats, all-null values, tracts without rows."""
    code = variable_code(F.col("variable"))
    g = (estimates.withColumn("code", code).groupBy("geoid", "code")
                  .agg(F.count("*").alias("rows"), F.count_distinct("estimate").alias("_values"),
                       F.count("estimate").alias("_nonnull")))
    conflict = g.filter(F.col("_values") > 1).select("geoid", "code", F.lit("conflict").alias("problem"), "rows")
    nulls = g.filter(F.col("_nonnull") == 0).select("geoid", "code", F.lit("null_estimate").alias("problem"),
                                                    "rows")
    present = estimates.select("geoid").distinct()
    missing = (tract_geoids.select("geoid").filter(F.col("geoid").isNotNull()).distinct()
               .join(present, "geoid", "left_anti")
               .select("geoid", F.lit(None).cast("string").alias("code"),
                       F.lit("no_data").alias("problem"), F.lit(0).cast("long").alias("rows")))
    return conflict.unionByName(nulls).unionByName(missing)


def top_income_share(tracts: DataFrame, wide: DataFrame) -> DataFrame:
    """Share of households in the top bracket per tract with land; inner join."""
    w = wide.select("geoid", F.col(HOUSEHOLDS).alias("households"), F.col(TOP_INCOME).alias("top"))
    w = w.filter(F.col("households").isNotNull() & F.col("top").isNotNull())
    j = tracts.filter(F.col("aland") > 0).join(w, "geoid", "inner")
    return j.withColumn("pct_top", F.when(F.col("households") != 0,
                                          100 * F.col("top") / F.col("households")))


def search_variables(variables: DataFrame, term: str = "income") -> DataFrame:
    """Catalogue rows whose label or concept contains ``term`` (case ignored)."""
    t = term.strip().lower()
    cond = F.lower("label").contains(t) | F.lower("concept").contains(t)
    return variables.filter(F.coalesce(cond, F.lit(False)))


def scan_boundaries(polygons: DataFrame, layer: str = "tract", state: str = "06",
                    county: str | None = None, vintage: int = 2010) -> DataFrame:
    """Census polygons of one level, state, vintage and optionally county."""
    cond = (F.col("layer") == layer) & (F.col("state") == state) & (F.col("vintage") == vintage)
    if county is not None:
        cond = cond & (F.col("county") == county)
    return polygons.filter(cond)


def estimates_on_other_areas(points: DataFrame, areas: DataFrame, demo: DataFrame, old: str = "tract_2000",
                             new: str = "tract_2010") -> DataFrame:
    """Carry population counts of ``new`` areas over to the borders of ``old`` ones.

    Each new area's counts are spread evenly over all points in it, and summed over the
    points of each old area. Points are counted per pair of areas first, so nothing but
    these counts is joined. ``areas`` lists the old areas' ``geoid``; those without points get 0 points and nulls."""
    pairs = points.groupBy(old, new).agg(F.count("*").alias("n"))
    spread = pairs.filter(F.col(new).isNotNull()).groupBy(new).agg(F.sum("n").alias("of"))
    values = demo.select(F.col("geoid").alias(new), F.col(POPULATION).alias("totpop"), F.col(UNDER_18).alias("under18"))
    carried = pairs.join(spread, new, "left").join(values, new, "left")
    part = F.col("n") / F.col("of")
    sums = carried.filter(F.col(old).isNotNull()).groupBy(F.col(old).alias("geoid")).agg(
        F.sum("n").alias("points"), F.sum(F.col("totpop") * part).alias("totpop"),
        F.sum(F.col("under18") * part).alias("under18"),
        F.sum(F.when(F.col("totpop").isNull(), F.col("n")).otherwise(0)).alias("points_without_data"))
    none = F.lit(0).cast("long")
    return (areas.select("geoid").filter("geoid is not null").distinct().join(sums, "geoid", "left")
            .select("geoid", F.coalesce("points", none).alias("points"), "totpop", "under18",
                    share("under18", "totpop").alias("pct_under18"),
                    F.coalesce("points_without_data", none).alias("points_without_data")))
