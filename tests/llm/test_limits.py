"""Large models and benchmarks, columns named like outputs, and damaged archives, on made-up rows."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoweave.llm import bpe, decontaminate, language, queries, secrets, toxicity, warc
from tests_llm_helpers import sentence


def test_redaction_keeps_a_column_named_secrets(spark):
    docs = spark.createDataFrame([(1, "password = hunter22", "mine", 0)], "doc_id long, text string, Secrets string, n_chars long")
    row = corpus_pipeline.redact_secrets(spark, docs, "").first()
    assert (row.Secrets, row.text) == ("mine", "[secret]")
    assert secrets.find_secrets(docs).columns == ["doc_id", "n_chars", "secrets"]


def test_language_filter_grows_with_its_ngrams():
    grams = np.arange(500_000, dtype=np.uint32) * 7
    model = language.build_filter(grams, np.arange(len(grams)), np.zeros(len(grams), np.int64), ["a", "b"])
    assert model.chance[0] < 0.02 and model.chance[1] == 0


def test_more_languages_than_bits_in_a_word(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(k, f"{letters[k % 26]}{letters[k // 26]}{letters[k % 26]} " * 30, f"l{k:02}") for k in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs.withColumn("_letters", F.lit("mine")), language.learn_languages(docs)).collect()
    assert all(r.lang_pred == r.lang and r._letters == "mine" for r in found) and len(found) == 70


def test_terms_that_share_the_top_of_their_hash_are_both_known():
    hashes = np.array([5 << 12 | 1, 5 << 12 | 2, 9 << 12], np.uint32)
    model = toxicity.FactorizationMachine(0.0, hashes, np.array([1.0, 2.0, 3.0]), np.zeros((3, 2)))
    terms, rows = model.known(np.array([5 << 12 | 2, 5 << 12 | 1, 5 << 12 | 3], np.uint32), np.array([0, 1, 1]))
    assert terms.tolist() == [1, 0] and rows.tolist() == [0, 1]


@pytest.mark.parametrize("max_chars", [150, 900])
def test_benchmark_in_parts_gives_the_same_passages(spark, rng, max_chars):
    items = [(k, sentence(rng, rng.randint(3, 25))) for k in range(30)]
    texts = [" ".join([sentence(rng, 4), rng.choice(items)[1], rng.choice(items)[1], sentence(rng, 3)]) for _ in range(40)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, None, ""])], "doc_id long, text string, runs string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def rows(df):
        return sorted(df.collect(), key=lambda r: r.doc_id)

    parts = {"max_benchmark_chars": max_chars}
    whole = rows(decontaminate.find_benchmark_passages(docs, benchmark))
    assert rows(decontaminate.find_benchmark_passages(docs, benchmark, **parts)) == whole
    clean = rows(decontaminate.drop_benchmark_passages(docs, benchmark, **parts))
    assert [r.doc_id for r in clean] == [r.doc_id for r in whole if not r.n_hit] and any(r.n_hit for r in whole)


def test_a_damaged_payload_shows(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x" * 40), (2, "http://b", "y" * 200), (3, "http://c", "y" * 200)],
                                  "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    before = {r.page_id: r for r in queries.listed_pages(spark, folder).collect()}
    assert [(before[k].payload_bytes, before[k].record_type, before[k].refers_to) for k in (1, 2, 3)] == [
        (40, "response", None), (200, "response", None), (200, "revisit", 2)]
    assert before[2].payload_digest == before[3].payload_digest
    plain = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 4\r\n\r\n\xff\xfe!\n\r\n\r\n"
    other = tmp_path / "other"
    other.mkdir()
    (other / "a.warc").write_bytes(plain.encode("latin-1"))
    row = warc.read_archives(spark, str(other)).first()
    assert (bytes(row.payload), row.payload_bytes) == (b"\xff\xfe!\n", 4)
    (other / "a.warc").write_bytes(plain.replace("!", "?").encode("latin-1"))
    first = queries.listed_pages(spark, str(other)).first()
    (other / "a.warc").write_bytes(plain.encode("latin-1"))
    assert queries.listed_pages(spark, str(other)).first().payload_digest != first.payload_digest
    assert glob.glob(f"{folder}/*.warc")


def test_outputs_replace_columns_whatever_their_case(spark):
    docs = spark.createDataFrame([(1, "word", "x")], "doc_id long, text string, Ids string")
    assert bpe.encode_texts(docs, queries.VOCABULARY).columns == ["doc_id", "ids"]
    assert pa.types.is_binary(bpe.encode_texts(docs, queries.VOCABULARY).toArrow().schema.field("ids").type)
