"""Incremental ingest and geocoding with Structured Streaming.

Uploads land as Parquet files in a folder. A stream reads them in bounded
steps (``maxFilesPerTrigger``) and records its progress in a checkpoint folder,
so a stopped job resumes where it left off. Each step is written by
``foreachBatch``, which overwrites the step's own ``step=<id>`` partitions, so replaying a
step after a failure replaces its output instead of adding to it.

A stream with state runs in a session of its own without adaptive execution. There the tasks of a step
would each write a file for each day. So a step's rows are first written once, and the work on them is done in the caller's session.

The request ids seen so far are kept in Spark's state store, which the checkpoint
covers. A request delivered again, however late, is dropped there, and no step reads
the table it writes. There is no watermark, since that would also drop requests that
are merely late; the state holds one id per request. For very many requests, let
the session keep state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import replies as R
from geoweave.operators import geocode
from geoweave.session import materialize
from geoweave.sources.tables import SCHEMAS


def _new_requests(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    """Stream of requests not seen before, with the number of the UTC day they were received on (0 if unknown)."""
    stream = (spark.readStream.schema(SCHEMAS["geocode_requests"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    day = F.floor(F.unix_seconds("received_at") / 86400).cast("int")
    return stream.dropDuplicates(["request_id"]).withColumn("received_day", F.coalesce(day, F.lit(0)))


def _write_step(rows: DataFrame, step: int, table_dir: str) -> None:
    """Replace what this step wrote before, if anything."""
    (rows.withColumn("step", F.lit(step)).hint("rebalance", "received_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("received_day", "step").parquet(table_dir))


def _run(stream_writer, checkpoint_dir: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_requests(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 20) -> None:
    """Drain the landing folder into the request table: one row per request id."""
    def write_step(df: DataFrame, step: int) -> None:
        _write_step(materialize(df, "step", spark), step, table_dir)

    _run(_new_requests(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write_step), checkpoint_dir)


def geocode_requests_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            points: DataFrame, segments: DataFrame, places: DataFrame,
                            max_files_per_trigger: int = 20) -> None:
    """Geocode the backlog step by step; a request delivered twice is geocoded once."""
    def write_step(df: DataFrame, step: int) -> None:
        rows = materialize(df, "step", spark)           # the geocoder reads them several times, the state only once
        _write_step(geocode.geocode_table(rows, points, segments, places, keep=["received_day"]), step, out_dir)

    _run(_new_requests(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write_step), checkpoint_dir)


def provider_outages(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 20) -> DataFrame:
    """Times when a geocoding service refused requests, from replies that arrive in any order.

    An outage is a longest run of refusals of one service in which each follows the one before by at
    most an hour. Spark keeps the open and past outages as session windows in its state store, so a late
    refusal can still lengthen an outage or join two. There is no watermark: the state holds one
    row per outage, not per reply. Each step writes the outages known so far to a folder of its own, which a replayed
    step replaces; those of the last step are returned."""
    stream = (spark.readStream.schema(SCHEMAS["provider_responses"])
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    over = F.coalesce(R.google_status(R.parse("body")) == "OVER_QUERY_LIMIT", F.lit(False))
    refused = stream.select("provider", "fetched_at", "http_status", over.alias("over")).filter("http_status != 200 or over")
    # A session ends a gap after its last event; an event at that very moment still belongs to it.
    outages = refused.groupBy("provider", F.session_window("fetched_at", "1 hour")).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("last_at"), F.count("*").alias("refused"),
        F.count_if((F.col("http_status") == 429) | F.col("over")).alias("over_limit")).drop("session_window")

    def write_step(df: DataFrame, step: int) -> None:
        df.withColumn("resume_at", F.expr("last_at + interval 1 hour")).write.mode("overwrite").parquet(f"{out_dir}/step={step}")

    _run(outages.writeStream.outputMode("complete").foreachBatch(write_step), checkpoint_dir)
    steps = spark.read.parquet(out_dir)
    return steps.filter(F.col("step") == steps.agg(F.max("step")).first()[0]).drop("step")
