"""Spark session defaults and the shared work folder.

Jobs that write intermediate or result files (sinks, quarantines, streaming
checkpoints) put them below the cluster's checkpoint folder, which on a
cluster is shared storage visible to every executor. The folder is read from
the session; only when it is unset (local runs and tests) do we choose one
below the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "geoweave", extra: dict | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for files the jobs write.

    Uses the session's checkpoint folder. When none is set, one is set below
    the warehouse folder so that ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            sc.setCheckpointDir(warehouse.rstrip("/") + "/_geoweave_work")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage", session: SparkSession | None = None):
    """Write a DataFrame as Parquet below the shared folder and continue from the written copy.

    Used where one intermediate feeds many branches of a plan (so it is computed
    once) and to cut long lineage; recovery after a lost executor then restarts
    from the written copy. A Parquet write computes the rows once (an RDD
    checkpoint without caching computes them twice) and the copy is columnar,
    so each branch reads only the columns it uses. ``session`` is the one to continue in, by default that of ``df``."""
    spark = session or df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
