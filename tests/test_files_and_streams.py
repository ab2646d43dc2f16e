"""Sinks by round trip, streaming restarts, resumable geocoding, ranks and natural breaks."""

from __future__ import annotations

import itertools
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from geoweave.operators import natural_breaks, tables as table_ops
from geoweave.plans import geocoding
from geoweave.streaming import jobs


def _multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _land(spark, df, folder, files):
    df.repartition(files).write.mode("append").parquet(folder)


def test_stream_ingest_survives_restart_without_repeats(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = spark.read.parquet(f"{sf0001}/geocode_requests.parquet")
    first, second = reqs.randomSplit([0.5, 0.5], seed=3)
    _land(spark, first, f"{base}/landing", 4)
    jobs.ingest_requests(spark, f"{base}/landing", f"{base}/table", f"{base}/cp", max_files_per_trigger=1)
    _land(spark, second.unionByName(first.limit(50)), f"{base}/landing", 4)
    jobs.ingest_requests(spark, f"{base}/landing", f"{base}/table", f"{base}/cp", max_files_per_trigger=1)
    out = spark.read.parquet(f"{base}/table")
    assert out.count() == out.select("request_id").distinct().count() == reqs.select("request_id").distinct().count()


def test_a_step_writes_one_file_for_a_small_day(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = spark.read.parquet(f"{sf0001}/geocode_requests.parquet")
    _land(spark, reqs, f"{base}/landing", 4)
    jobs.ingest_requests(spark, f"{base}/landing", f"{base}/table", f"{base}/cp")
    stored = spark.read.parquet(f"{base}/table")
    assert stored.select(F.input_file_name()).distinct().count() == stored.select("received_day").distinct().count()


def test_late_repeats_are_dropped_without_the_table(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = spark.read.parquet(f"{sf0001}/geocode_requests.parquet").dropDuplicates(["request_id"])
    _land(spark, reqs, f"{base}/landing", 3)
    jobs.ingest_requests(spark, f"{base}/landing", f"{base}/table", f"{base}/cp", max_files_per_trigger=1)
    stored = spark.read.parquet(f"{base}/table").drop("received_day", "step")
    assert _multiset(stored, reqs.columns) == _multiset(reqs, reqs.columns)
    new = reqs.limit(1).withColumn("request_id", F.lit(-1).cast("long")).withColumn("received_at", F.lit(None).cast("timestamp"))
    _land(spark, reqs.unionByName(new), f"{base}/landing", 2)
    jobs.ingest_requests(spark, f"{base}/landing", f"{base}/other", f"{base}/cp")       # what was stored isn't there
    assert [(r.request_id, r.received_day) for r in spark.read.parquet(f"{base}/other").collect()] == [(-1, 0)]


def test_stream_geocoding_matches_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reqs = spark.read.parquet(f"{sf0001}/geocode_requests.parquet")
    _land(spark, reqs, f"{base}/landing", 6)
    t = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("address_points", "street_segments", "places")}
    jobs.geocode_requests_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/cp",
                                 t["address_points"], t["street_segments"], t["places"], max_files_per_trigger=2)
    streamed = spark.read.parquet(f"{base}/out").drop("step")
    batch = geocoding.geocode_addresses(spark, sf0001)
    assert _multiset(streamed, ["request_id", "lon", "lat", "status", "match_level"]) == \
        _multiset(batch, ["request_id", "lon", "lat", "status", "match_level"])


def test_resume_finds_nothing_on_rerun(spark, sf0001):
    results = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/results"
    first = geocoding.resume_geocoding(spark, sf0001, results)
    assert first.count() > 0
    assert geocoding.resume_geocoding(spark, sf0001, results).count() == 0


def test_global_rank_is_dense_and_ordered(spark):
    rnd = random.Random(5)
    ids = rnd.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "request_id long")
    ranked = table_ops.global_rank(df, ["request_id"], partitions=7).collect()
    got = sorted((r.rank, r.request_id) for r in ranked)
    assert [r for r, _ in got] == list(range(1, 5001))
    assert [i for _, i in got] == sorted(ids)


def _best_split(values, k):
    vals = sorted(set(values))
    w = {v: values.count(v) for v in vals}

    def sse(group):
        n = sum(w[v] for v in group)
        m = sum(w[v] * v for v in group) / n
        return sum(w[v] * (v - m) ** 2 for v in group)
    best = None
    for cuts in itertools.combinations(range(1, len(vals)), k - 1):
        bounds = (0,) + cuts + (len(vals),)
        cost = sum(sse(vals[a:b]) for a, b in zip(bounds, bounds[1:]))
        if best is None or cost < best[0] - 1e-9:
            best = (cost, cuts)
    cls = {}
    bounds = (0,) + best[1] + (len(vals),)
    for c, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        for v in vals[a:b]:
            cls[v] = (c, vals[b - 1])
    return cls


@pytest.mark.parametrize("seed,k", [(1, 3), (2, 4), (3, 5)])
def test_natural_breaks_equal_exhaustive_search(spark, seed, k):
    rnd = random.Random(seed)
    values = [float(rnd.randint(0, 60) * 3 + rnd.choice([0, 0, 1])) for _ in range(45)]
    df = spark.createDataFrame([(f"g{i}", v) for i, v in enumerate(values)], "geoid string, value double")
    got = {r.value: (r["class"], r.upper) for r in natural_breaks.classify_natural_breaks(df, "value", k).collect()}
    assert got == _best_split(values, k)


def test_natural_breaks_with_few_values(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("c", 5.0)], "geoid string, value double")
    got = {r.geoid: (r["class"], r.upper) for r in natural_breaks.classify_natural_breaks(df, "value", 9).collect()}
    assert got == {"a": (2, 5.0), "b": (1, 1.0), "c": (2, 5.0)}
