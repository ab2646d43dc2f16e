"""Clean a document table for training: five stages, each on all that its predecessor kept.

Every stage takes the session, the documents and the folder of input tables, and
returns a table that is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import bpe, decontaminate, near_duplicates, secrets, toxicity
from geoweave.llm.queries import VOCABULARY, read
from geoweave.llm.text import spare_column
from geoweave.session import run_dir

REDACTED = "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely not toxic than toxic, by a model of the labelled ones."""
    model = toxicity.fit_scorer(docs, read(spark, sf_dir, "labels"), "toxic")
    score = spare_column(docs, "score")
    return toxicity.score_texts(docs, model, score=score).filter(F.col(score) < 0.5).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_benchmark_passages(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths renewed."""
    spans = spare_column(docs, "secrets")
    found = secrets.find_secrets(docs, redact=REDACTED, found=spans)
    return found.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
                            .cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, little-endian unsigned 32-bit integers, with their number."""
    return bpe.encode_texts(docs, VOCABULARY).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table; each result is written below the shared folder."""
    docs, folder = read(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
