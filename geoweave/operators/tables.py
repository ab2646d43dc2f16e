"""Table jobs: global ranks and batches, corrections, validation and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import address as A
from geoweave.operators.prepare import distinct_requests
from geoweave.operators.geocode import segment_sides
from geoweave.session import materialize


def global_rank(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based) in ``order`` across the whole table without a single-partition window.

    Rows are range-partitioned on the order keys and sorted inside each
    partition; a row's rank is its position in its partition plus the row count
    of all earlier partitions. The partitioned rows are written once and both
    numbers come from that copy: range borders are sampled, so computing the
    partitions twice could place a row differently. Only the counts (one row per
    partition) are combined, so nothing large meets in one task. The order keys
    must be unique.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    parts = parts.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    parts = materialize(parts.drop("_mid"), "ranked")
    counts = parts.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (parts.join(F.broadcast(offsets), "_pid")
                 .withColumn("rank", F.col("_off") + F.col("_pos"))
                 .drop("_pid", "_pos", "_off"))


def assign_batches(requests: DataFrame, size: int = 1000) -> DataFrame:
    """Consecutive disjoint batches of ``size`` distinct request ids in id order."""
    ids = requests.select("request_id").distinct()
    r = global_rank(ids, ["request_id"])
    return r.select("request_id", "rank", F.floor((F.col("rank") - 1) / size).cast("long").alias("batch"))


def split_by_quota(requests: DataFrame, quota: int = 2500) -> DataFrame:
    """Oldest requests (received_at, then id) that fit the quota are 'now', the rest 'deferred'."""
    if quota < 0:
        raise ValueError("quota must be 0 or more")
    reqs = distinct_requests(requests).select("request_id", "received_at")
    r = global_rank(reqs, ["received_at", "request_id"])
    return r.select("request_id", "rank",
                    F.when(F.col("rank") <= quota, "now").otherwise("deferred").alias("decision"))


def sorted_preview(df: DataFrame, order: list[str], n: int = 50) -> DataFrame:
    """First ``n`` rows in key order with their 1-based position ``ord``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("ord", F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_layers(*layers: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates and filling missing columns with null."""
    out = layers[0]
    for df in layers[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Latest correction per request (greatest corrected_at, then correction_id)."""
    return (corrections.groupBy("request_id")
                       .agg(F.max(F.struct("corrected_at", "correction_id", "street", "city", "state", "zip"))
                            .alias("c")))


def apply_corrections(requests: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests with their latest correction merged field by field, and unknown-id corrections.

    A null field in the correction keeps the request's value."""
    reqs = distinct_requests(requests)
    latest = latest_corrections(corrections)
    j = reqs.join(latest, "request_id", "left")
    fields = [F.coalesce(F.col(f"c.{f}"), F.col(f)).alias(f) for f in ("street", "city", "state", "zip")]
    merged = j.select("request_id", *fields, F.col("c").isNotNull().alias("corrected"))
    unknown = corrections.join(reqs.select("request_id"), "request_id", "left_anti")
    return merged, unknown


REQUIRED_ADDRESS_COLUMNS = ["request_id", "street", "city", "state", "zip"]


def validate_addresses(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Null or repeated request ids, with whether the repeated rows are identical.

    Fails while the plan is built when a required column is missing."""
    required = required or REQUIRED_ADDRESS_COLUMNS
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"address table lacks required column(s): {', '.join(missing)}")
    row = F.struct(*[F.col(c) for c in df.columns])
    g = df.groupBy("request_id").agg(F.count("*").alias("rows"),
                                     F.min(row).eqNullSafe(F.max(row)).alias("identical"))
    g = g.filter(F.col("request_id").isNull() | (F.col("rows") > 1))
    return g.select("request_id", "rows", "identical",
                    F.when(F.col("request_id").isNull(), "null_id").otherwise("repeated_id").alias("problem"))


def is_late(received: Column, submitted: Column, hours: int = 24) -> Column:
    return received > submitted + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(hours))


def account_upload_summary(requests: DataFrame) -> DataFrame:
    """Per account: rows, distinct requests, repeats, late and incomplete requests, time span.

    Rows are first reduced to one row per (account, request) with its flags, so
    the per-account counts are plain sums (one map-side-combined aggregation
    each) rather than several distinct counts that would multiply the shuffle."""
    cols = [F.col(c) for c in ("street", "city", "state", "zip")]
    late = is_late(F.col("received_at"), F.col("submitted_at"))
    enough = A.enough_to_geocode(*cols)
    per_request = requests.groupBy("account", "request_id").agg(
        F.count("*").alias("_rows"),
        F.max(late.cast("int")).alias("_late"),
        F.max((~enough).cast("int")).alias("_incomplete"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    g = per_request.groupBy("account").agg(
        F.sum("_rows").alias("rows"),
        F.count("request_id").alias("requests"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late"),
        F.coalesce(F.sum("_incomplete"), F.lit(0)).cast("long").alias("incomplete"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"))
    return g.select("account", "rows", "requests", (F.col("rows") - F.col("requests")).alias("repeats"),
                    "late", "incomplete", "first_received", "last_received")


def layer_center_extent(points: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    p = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return p.agg(F.count("*").alias("points"), F.avg(x).alias("mean_lon"), F.avg(y).alias("mean_lat"),
                 F.min(x).alias("min_lon"), F.max(x).alias("max_lon"),
                 F.min(y).alias("min_lat"), F.max(y).alias("max_lat"))


def count_by_name(assigned: DataFrame, names: DataFrame, name: str = "name") -> DataFrame:
    """Count assigned rows per name; every name listed, zero when none."""
    counts = assigned.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("address_count"))
    return (names.select(name).distinct().join(counts, name, "left")
                 .select(name, F.coalesce("address_count", F.lit(0)).alias("address_count")))


def range_coverage_check(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Address points no street range covers, and ranges with wrong parity or descending order."""
    sides = segment_sides(segments)
    p = points.select("ref_id", "house", "street_name", "zip",
                      F.floor(F.col("house") / 100).cast("long").alias("bucket"))
    cond = ((p.street_name == sides.r_street) & (p.zip == sides.r_zip) & (p.bucket == sides.r_bucket)
            & (p.house >= F.least(sides.from_, sides.to_)) & (p.house <= F.greatest(sides.from_, sides.to_))
            & (F.pmod(p.house - sides.from_, F.lit(2)) == 0))
    uncovered = p.join(sides, cond, "left_anti").select(
        F.lit("uncovered_point").alias("kind"), F.col("ref_id").alias("id"), F.lit(None).cast("string").alias("side"))
    s = segments.select("tlid", F.explode(F.array(
        F.struct(F.lit("L").alias("side"), F.col("l_from").alias("f"), F.col("l_to").alias("t")),
        F.struct(F.lit("R").alias("side"), F.col("r_from").alias("f"), F.col("r_to").alias("t")))).alias("s"))
    s = s.select("tlid", "s.*").filter(F.col("f").isNotNull() & F.col("t").isNotNull())
    parity = s.filter(F.pmod(F.col("f") - F.col("t"), F.lit(2)) != 0).select(
        F.lit("parity").alias("kind"), F.col("tlid").alias("id"), "side")
    desc = s.filter(F.col("f") > F.col("t")).select(F.lit("descending").alias("kind"), F.col("tlid").alias("id"),
                                                    "side")
    return uncovered.unionByName(parity).unionByName(desc)
