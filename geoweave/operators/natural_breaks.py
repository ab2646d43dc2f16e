"""Exact natural-breaks classification (Fisher's optimal grouping, 1958).

Values are reduced to their distinct values with counts, numbered 1..n in
sorted order, and given prefix sums of count, value and value squared. The
within-class sum of squares of values a..b is then a constant-time expression
of two prefix rows.

Classes are found by dynamic programming from the right: E_j(i) is the least
cost of splitting values i..n into j classes, and opt_j(i) the end of the first
class in the smallest such split, so following opt from i = 1 gives the
optimal breaks with ties resolved towards the lowest first differing break.

opt_j(i) never decreases in i, so each level is solved by a distributed search
that fixes up to ``PIVOTS`` evenly spaced positions of every open interval per
round, each scanning only the split points its neighbours allow. A level takes
about log_PIVOTS(n) rounds whose work is linear in n; no stage pairs every
value with every other. Each round's state is written below the shared folder,
which keeps lineage short and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.operators.tables import global_rank
from geoweave.session import run_dir

PIVOTS = 32
BLOCK = 50_000      # consecutive values summed in one task


def _prefix_table(hist: DataFrame) -> DataFrame:
    """idx 0..n with cumulative count, sum and sum of squares of (centred) values."""
    ranked = global_rank(hist, ["value"]).withColumnRenamed("rank", "idx")
    parts = ranked.withColumn("_pid", F.floor(F.col("idx") / BLOCK))
    w = Window.partitionBy("_pid").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    local = parts.select("idx", "value", "_pid",
                         F.sum("w").over(w).alias("_w"), F.sum(F.col("w") * F.col("v")).over(w).alias("_s1"),
                         F.sum(F.col("w") * F.col("v") * F.col("v")).over(w).alias("_s2"))
    tot = parts.groupBy("_pid").agg(F.sum("w").alias("tw"), F.sum(F.col("w") * F.col("v")).alias("ts1"),
                                    F.sum(F.col("w") * F.col("v") * F.col("v")).alias("ts2"))
    ow = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_pid", *[F.coalesce(F.sum(c).over(ow), F.lit(0.0)).alias("o" + c[1:])
                                for c in ("tw", "ts1", "ts2")])
    pre = (local.join(F.broadcast(offs), "_pid")
                .select("idx", "value", (F.col("_w") + F.col("ow")).cast("double").alias("W"),
                        (F.col("_s1") + F.col("os1")).alias("S1"), (F.col("_s2") + F.col("os2")).alias("S2")))
    zero = hist.sparkSession.createDataFrame([(0, None, 0.0, 0.0, 0.0)],
                                             "idx long, value double, W double, S1 double, S2 double")
    return pre.unionByName(zero)


def _cost(a_prev: str, b: str) -> F.Column:
    """Sum of squared deviations of values a..b, from prefix rows a-1 and b."""
    w = F.col(f"{b}.W") - F.col(f"{a_prev}.W")
    s1 = F.col(f"{b}.S1") - F.col(f"{a_prev}.S1")
    s2 = F.col(f"{b}.S2") - F.col(f"{a_prev}.S2")
    return F.greatest(s2 - s1 * s1 / w, F.lit(0.0))


def _pivots(lo: F.Column, hi: F.Column) -> F.Column:
    cnt = hi - lo + 1
    spread = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(PIVOTS - 1)),
                                          lambda q: lo + F.floor(q * (cnt - 1) / (PIVOTS - 1)).cast("long")))
    return F.when(cnt <= PIVOTS, F.sequence(lo, hi)).otherwise(spread)


def _solve_level(pre: DataFrame, e_prev: DataFrame, n: int, j: int, i_max: int, base: str) -> DataFrame:
    """E_j(i) and opt_j(i) for i in 1..i_max, split points m in i..n-j+1."""
    spark = pre.sparkSession
    m_max = n - j + 1
    tasks = spark.createDataFrame([(1, i_max, 1, m_max)], "ilo long, ihi long, mlo long, mhi long")
    done = []
    rnd = 0
    while True:
        tasks = tasks.withColumn("tid", F.monotonically_increasing_id())
        piv = tasks.select("tid", "ilo", "ihi", "mlo", "mhi", F.explode(_pivots(F.col("ilo"), F.col("ihi"))).alias("i"))
        cand = piv.select("tid", "i", F.explode(F.sequence(F.greatest("i", "mlo"), F.col("mhi"))).alias("m"))
        a = pre.alias("a")
        b = pre.alias("b")
        ep = e_prev.select(F.col("i").alias("_next"), F.col("E").alias("_enext"))
        c = (cand.join(a, F.col("a.idx") == F.col("i") - 1).join(b, F.col("b.idx") == F.col("m"))
                 .join(ep, F.col("_next") == F.col("m") + 1))
        c = c.select("tid", "i", "m", (_cost("a", "b") + F.col("_enext")).alias("val"))
        best = c.groupBy("tid", "i").agg(F.min(F.struct("val", "m")).alias("b"))
        best = best.select("tid", "i", F.col("b.val").alias("E"), F.col("b.m").alias("opt"))
        path = f"{base}/level{j}/round{rnd}"
        best.write.parquet(f"{path}/solved")
        solved = spark.read.parquet(f"{path}/solved")
        done.append(solved.select("i", "E", "opt"))
        per_task = (solved.groupBy("tid").agg(F.sort_array(F.collect_list(F.struct("i", "opt"))).alias("p"))
                          .join(tasks, "tid"))
        gaps = per_task.select(F.explode(F.transform(F.sequence(F.lit(0), F.size("p")), lambda k: F.struct(
            F.when(k == 0, F.col("ilo")).otherwise(F.get("p", k - 1)["i"] + 1).alias("ilo"),
            F.when(k == F.size("p"), F.col("ihi")).otherwise(F.get("p", k)["i"] - 1).alias("ihi"),
            F.when(k == 0, F.col("mlo")).otherwise(F.get("p", k - 1)["opt"]).alias("mlo"),
            F.when(k == F.size("p"), F.col("mhi")).otherwise(F.get("p", k)["opt"]).alias("mhi")))).alias("g"))
        gaps = gaps.select("g.*").filter(F.col("ilo") <= F.col("ihi"))
        gaps.write.parquet(f"{path}/tasks")
        tasks = spark.read.parquet(f"{path}/tasks")
        if tasks.isEmpty():
            break
        rnd += 1
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def classify_natural_breaks(df: DataFrame, value: str, classes: int = 9) -> DataFrame:
    """Add ``class`` (1 = lowest) and ``upper`` (largest value of the class) to rows with a value."""
    spark = df.sparkSession
    rows = df.filter(F.col(value).isNotNull())
    hist = rows.groupBy(F.col(value).alias("value")).agg(F.count("*").cast("double").alias("w"))
    mean = hist.agg((F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("m")).scalar()
    hist = hist.withColumn("v", F.col("value") - mean)
    base = run_dir(spark, "natural_breaks")
    hist.write.parquet(f"{base}/hist")
    hist = spark.read.parquet(f"{base}/hist")
    n = hist.count()
    if n <= classes:
        ranked = global_rank(hist.select("value"), ["value"])
        cls = ranked.select(F.col("value").alias(value), F.col("rank").cast("int").alias("class"),
                            F.col("value").alias("upper"))
        return rows.join(cls, value)
    pre = _prefix_table(hist)
    pre.write.parquet(f"{base}/prefix")
    pre = spark.read.parquet(f"{base}/prefix")
    last = pre.filter(F.col("idx") == n).select(F.struct("W", "S1", "S2").alias("t")).scalar()
    e1 = (pre.filter((F.col("idx") >= 0) & (F.col("idx") < n))
             .select((F.col("idx") + 1).alias("i"),
                     F.greatest((last["S2"] - F.col("S2")) - F.pow(last["S1"] - F.col("S1"), 2)
                                / (last["W"] - F.col("W")), F.lit(0.0)).alias("E")))
    e1.write.parquet(f"{base}/level1")
    levels = {1: spark.read.parquet(f"{base}/level1")}
    for j in range(2, classes + 1):
        i_max = 1 if j == classes else n - j + 1
        levels[j] = _solve_level(pre, levels[j - 1], n, j, i_max, base)
    # Follow opt from the first value: class ends for classes 1..k-1.
    cur = spark.createDataFrame([(1, [])], "i long, ends array<long>")
    for j in range(classes, 1, -1):
        cur = cur.join(levels[j].select("i", "opt"), "i").select(
            (F.col("opt") + 1).alias("i"), F.concat("ends", F.array("opt")).alias("ends"))
    breaks = cur.select("ends").scalar()
    idx = pre.filter(F.col("idx") >= 1).select("idx", "value").withColumn("_b", breaks)
    idx = idx.withColumn("class", (F.size(F.filter("_b", lambda b: b < F.col("idx"))) + 1).cast("int"))
    idx = idx.withColumn("_upper_idx", F.coalesce(F.get("_b", F.col("class") - 1), F.lit(n)))
    uppers = pre.select(F.col("idx").alias("_upper_idx"), F.col("value").alias("upper"))
    cls = idx.join(uppers, "_upper_idx").select(F.col("value").alias(value), "class", "upper")
    return rows.join(cls, value)
