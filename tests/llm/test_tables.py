"""Operators that compare rows with each other, and the pipeline, on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoweave.llm import near_duplicates, url_filter, warc
from geoweave.llm.components import components
from tests_llm_helpers import sentence


def shingles(text: str | None) -> set[tuple]:
    w = (text or "").lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("part_bytes", [2_000_000, 3_000])
def test_near_duplicates_equal_all_pairs(make, rng, monkeypatch, part_bytes):
    monkeypatch.setattr(near_duplicates, "PART_BYTES", part_bytes)      # the small size splits groups into tiles
    rows = [(1000, None), (1001, ""), (None, "no key here"), (1002, "three short words"), (1003, "Three short words")]
    for k in range(12):
        words = sentence(rng, 120).split()
        for c in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((k * 10 + c, " ".join(copy)))
    rows += [(500, rows[5][1]), rows[6], rows[6]]
    found = near_duplicates.link_near_duplicates(make(rows)).collect()
    assert len(found) == len(rows)
    texts = sorted({t or "" for _, t in rows})
    linked = {t: {u for u in texts if u != t and shingles(t) and 5 * len(shingles(t) & shingles(u))
                  >= 4 * len(shingles(t) | shingles(u))} for t in texts}
    group = {t: t for t in texts}
    for _ in texts:
        group = {t: min([group[t], *(group[u] for u in linked[t])]) for t in texts}
    ids = {}
    for id_, text in rows:
        ids.setdefault(group[text or ""], []).append(id_)
    want = sorted((str(i), str(min((x for x in ids[group[t or ""]] if x is not None), default=None)), len(linked[t or ""]))
                  for i, t in rows)
    assert sorted((str(r.id), str(r.class_id), r.n_links) for r in found) == want
    kept = near_duplicates.drop_near_duplicates(make(rows)).collect()
    assert len(kept) == len(ids) and {r.doc_id for r in kept} == {min(v, key=lambda x: (x is None, x)) for v in ids.values()}


def test_components_of_a_path_a_star_and_nothing(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_urls_are_judged_like_a_search_of_the_whole_list(spark, rng):
    hosts = ["a.com", "x.a.com", "com", "b.org", "A.b.ORG", "ba.com"]
    urls = [None, "", "no scheme", "http://", "http://com", *(
        f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/x', '/english?q=/en/', '#/en/'])}" for _ in range(80))]
    listed = [("a.com", "/en", "block", 0), ("com", "/", "allow", 0), ("x.a.com", "/en/", "allow", 0), ("org", "", "block", 1),
              ("b.org", "/en", "allow", 0), ("org", "", "block", 1), (None, "/", "block", 9)]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "id long, url string, rule string")
    table = spark.createDataFrame(listed, "host string, path string, verdict string, priority int")
    for row in url_filter.judge_urls(pages, table).collect():
        fits = [(p, len(h + s), len(h), v, h + s) for h, s, v, p in listed if h is not None and row.host
                and ("." + row.host).endswith("." + h) and row.path.startswith(s)]
        assert (row.rule, row.verdict) == ((max(fits)[4], max(fits)[3]) if fits else (None, None)), urls[row.id]
    assert url_filter.judge_urls(pages, table.limit(0)).filter("verdict is null").count() == len(urls)


def test_archives_return_what_was_written(spark, tmp_path):
    long = "é<p>" * 60
    pages = [(1, "http://a/?x", long), (2, None, long), (3, "http://b/\r\nX: y", "short"), (4, "c", "short"), (5, "d", None),
             (None, "e", long), (6, "f", "f" * 3_000_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == len(pages)
    for id_, _, html in pages:
        row = rows[f"urn:page:{'' if id_ is None else id_}"]
        revisit = html == long and id_ != 1
        assert row.record_type == ("revisit" if revisit else "response") and row.payload_bytes == len((html or "").encode())
        assert row.refers_to == ("urn:page:1" if revisit else None) and row.payload == (None if revisit else (html or "").encode())
    some = warc.read_archives(spark, str(tmp_path / "w"), payload=False).filter("record_type = 'revisit'")
    assert some.count() == 2 and "payload" not in some.columns
    reader = warc.WarcReader(str(tmp_path / "w"), True)
    other = warc.In(("payload_bytes",), (5,))
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), other])) == [other]
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 2


def test_pipeline_keeps_clean_documents(spark, tmp_path, rng):
    passage = sentence(rng, 30)
    docs = {k: sentence(rng, 150) + " dolt" * (k % 5 == 0) for k in range(200)}
    docs |= {300: docs[1], 301: docs[2] + " more", 302: docs[3] + " " + passage,
             303: sentence(rng, 50) + " password = abc12345"}                    # made up for the test
    rows = [(k, t, "en", "s", len(t)) for k, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(160)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {k for k in range(200) if k % 5} | {303}
    assert all(r.n_tokens == len(r.ids) / 4 > 0 for r in got)
    redacted = corpus_pipeline.redact_secrets(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert redacted.filter(F.col("text").contains("abc12345") | (F.col("n_chars") != F.length("text"))).isEmpty()
