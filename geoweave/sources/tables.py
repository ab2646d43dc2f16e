"""Readers for the input tables the jobs work on.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. They are
read with the schemas declared below; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "geocode_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("account", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()), T.StructField("site_type", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_file", T.StringType()),
    ]),
    "address_points": T.StructType([
        T.StructField("ref_id", T.LongType()), T.StructField("parcel_id", T.StringType()),
        T.StructField("house", T.IntegerType()), T.StructField("street_name", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()), T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()), T.StructField("land_use", T.StringType()),
    ]),
    "street_segments": T.StructType([
        T.StructField("tlid", T.LongType()), T.StructField("street_name", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()), T.StructField("l_from", T.IntegerType()),
        T.StructField("l_to", T.IntegerType()), T.StructField("r_from", T.IntegerType()),
        T.StructField("r_to", T.IntegerType()), T.StructField("path", T.ArrayType(POINT)),
    ]),
    "places": T.StructType([
        T.StructField("ref_id", T.LongType()), T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()), T.StructField("zip", T.StringType()),
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    ]),
    "area_polygons": T.StructType([
        T.StructField("feature_id", T.LongType()), T.StructField("layer", T.StringType()),
        T.StructField("geoid", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("vintage", T.IntegerType()), T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()), T.StructField("aland", T.LongType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT)), metadata={"crs": 4326}),
    ]),
    "survey_estimates": T.StructType([
        T.StructField("geoid", T.StringType()), T.StructField("level", T.StringType()),
        T.StructField("survey", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("variable", T.StringType()), T.StructField("estimate", T.DoubleType()),
        T.StructField("moe", T.DoubleType()),
    ]),
    "survey_variables": T.StructType([
        T.StructField("code", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("concept", T.StringType()),
    ]),
    "schools": T.StructType([
        T.StructField("site_id", T.LongType()), T.StructField("site", T.StringType()),
        T.StructField("level", T.StringType()), T.StructField("district", T.StringType()),
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    ]),
    "provider_responses": T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("request_id", T.LongType()),
        T.StructField("provider", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
    ]),
    "address_corrections": T.StructType([
        T.StructField("correction_id", T.LongType()), T.StructField("request_id", T.LongType()),
        T.StructField("street", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()), T.StructField("zip", T.StringType()),
        T.StructField("corrected_at", T.TimestampType()), T.StructField("corrected_by", T.StringType()),
    ]),
    "address_lookups": T.StructType([
        T.StructField("lookup_id", T.LongType()), T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).address_points``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
