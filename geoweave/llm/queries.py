"""Corpus operators applied to whole tables.

Each function takes the session and the folder of input tables and returns one
row per document or page, with long outputs reduced to counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import (bpe, decontaminate, edit_fingerprint, language, licenses, near_duplicates, quality, secrets,
                          toxicity, url_filter, warc)
from geoweave.session import materialize, run_dir

#: Rules for hosts and their subdomains: host, beginning of the path, verdict.
SITE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Parts of site names that put a site on the block list.
FLAGGED_NAMES = ("adult", "ads", "bets", "casino", "pills", "spam")
VOCABULARY = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = decontaminate.find_benchmark_passages(read(spark, data_dir, "documents").select("doc_id", "text"),
                                                  read(spark, data_dir, "benchmark"))
    ids = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(ids).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the strong kinds, their digest, and all spans."""
    found = secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(entries: Column) -> Column:
        return F.array_join(F.transform(entries, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("secrets", lambda s: ~s.linked)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        sha256(listed(strong)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    encoded = bpe.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), VOCABULARY,
                               decoded="decoded")
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def bucket(key: str, parts: int) -> Column:
    """A stable part number for each id, to hold rows out of training."""
    return F.crc32(F.col(key).cast("string")) % parts


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """Fitted to the labelled documents outside part 0 of 5."""
    return toxicity.fit_scorer(read(spark, data_dir, "documents"),
                               read(spark, data_dir, "labels").filter(bucket("doc_id", 5) != 0), "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether its label was held out of training."""
    scored = toxicity.score_texts(read(spark, data_dir, "documents").select("doc_id", "text"),
                                  toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of each document, and how many different texts it is linked to."""
    return near_duplicates.link_near_duplicates(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "first")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents outside part 2 of 4."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(bucket("doc_id", 4) == 2, F.lit(False))
    found = language.identify_languages(docs.select("doc_id", "text"), language.learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document and whether it is selected.

    Grades: 0 poor, 1 good but toxic, 2 good. Selected are documents that are
    more likely good than poor."""
    docs = read(spark, data_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = read(spark, data_dir, "labels").filter("quality is not null").select("doc_id", grade.alias("grade"))
    graded = quality.grade_texts(docs.select("doc_id", "text"), quality.fit_quality(docs, ratings, "grade"))
    p_good = F.coalesce(F.get("p_above", F.lit(0)), F.lit(1.0))
    return graded.select("doc_id", "expected_grade", p_good.alias("p_good"), (p_good >= 0.5).alias("selected"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-aware fingerprints of each document and of a half-replaced form of it, with their likeness, and its class of near copies."""
    marks = edit_fingerprint.fingerprint_with_edit(read(spark, data_dir, "documents"))
    return edit_fingerprint.link_edited_copies(materialize(marks, "fingerprints"))


def flagged_sites(pages: DataFrame) -> DataFrame:
    """Canonical URLs of all sites whose name has a flagged part, without ``www``, ``m`` or ``blog`` in front."""
    site = F.regexp_replace(url_filter.url_host(F.col("url")), r"^(www|m|blog)\.", "")
    return (pages.select(site.alias("host")).filter(F.col("host").rlike(rf"(^|[.-])({'|'.join(FLAGGED_NAMES)})[.-]"))
            .distinct().select("host", F.lit("/").alias("path"), F.lit("block").alias("verdict"), F.lit(0).alias("priority")))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL: that of the longest site rule that fits, else of the list of flagged sites."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(f"('{h}', '{p}', '{v}', 1)" for h, p, v in SITE_RULES)
                      + " AS t(host, path, verdict, priority)")
    judged = url_filter.judge_urls(pages, rules.unionByName(flagged_sites(pages)))
    return judged.select("page_id", "host", "path", F.when(F.col("priority") == 1, F.col("rule")).alias("rule"),
                         F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then read the archives back."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder, key="page_id", url="url", payload="html")
    return listed_pages(spark, folder)


def listed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of each archived page, worked out from the payloads that the archives hold.

    A revisit has those of the response it refers to; only responses are unpacked."""
    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    responses = (warc.read_archives(spark, folder).filter("record_type = 'response'")
                 .select(page("record_id").alias("page_id"), "payload_bytes", F.sha2("payload", 256).alias("payload_digest")))
    responses = materialize(responses, "responses")
    revisits = (warc.read_archives(spark, folder, payload=False).filter("record_type = 'revisit'")
                .select(page("record_id").alias("page_id"), page("refers_to").alias("refers_to")))
    first = responses.join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id").dropDuplicates(["page_id"])
    again = revisits.join(first.withColumnRenamed("page_id", "refers_to"), "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (responses.withColumn("record_type", F.lit("response")).withColumn("refers_to", F.lit(None).cast("long")).select(columns)
            .unionByName(again.withColumn("record_type", F.lit("revisit")).select(columns)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of each document: those named by a phrase, and those of all phrases and notices."""
    found = licenses.find_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda e: e.phrase)

    def labels(entries: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda e: e.label))), ",")

    starts = F.transform(phrases, lambda e: e.start)
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"), F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"))
