"""Operators on whole texts, against direct computations on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoweave.llm import bpe, decontaminate, edit_fingerprint, language, quality, secrets, toxicity
from tests_llm_helpers import sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_token_ids_equal_those_of_the_tokenizers_library(make, rng):
    name = "word_bpe_49k.json"
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    odd = "aAbB 'sSΣςİß́éÉ \x1c\x85\x00<|endoftext|>ﬁ😀123٣一\n\t-_KÅ"
    texts = [None, "", " \n", "<|endoftext|>x<|startoftext|>", "ab" * 9000, sentence(rng, 3000),
             *("".join(rng.choices(odd, k=30)) for _ in range(300))]
    got = bpe.encode_texts(make(list(enumerate(texts))), name, decoded="decoded").collect()
    assert len(got) == len(texts) and got[0].score == "x"
    for row in got:
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_benchmark_passages_equal_a_search_for_every_window(make, spark, rng):
    items = [(1, sentence(rng, 25)), (2, "Drei  kurze, Wörter!"), (3, ""), (4, None), (2, "Drei  kurze, Wörter!"), (10, sentence(rng, 10))]
    whole = items[0][1]
    texts = [None, "", sentence(rng, 40), f"É! {whole.upper()}... tail", " ".join(whole.split()[3:13]),
             " ".join(whole.split()[3:12]), f"xdrei kurze Wörter; DREI\nkurze Wörter {items[-1][1]}",
             whole + " " + whole, sentence(rng, 5000) + " " + items[-1][1]]
    docs = make(list(enumerate(texts)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_passages(docs, benchmark).collect()
    for row in got:
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            t = words(text)
            for k in range(max(1, len(t) - 9) if t else 0):
                window = t[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
        inside = [x for s in row.spans for x in words(texts[row.doc_id][s.start:s.end])]
        assert inside == [w[k] for k in sorted(hit)]
    kept = decontaminate.drop_benchmark_passages(docs, benchmark).collect()
    assert {r.doc_id for r in kept} == {r.doc_id for r in got if not r.n_hit} and kept[0].score == "x"
    parts = decontaminate.find_benchmark_passages(docs, benchmark, max_benchmark_chars=80).collect()
    assert sorted(parts, key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)
    empty = decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).collect()
    assert len(empty) == len(texts) and not any(r.n_hit for r in empty)


def test_secrets_are_found_and_weak_parts_only_beside_complementary_ones(make):
    # All credentials here are made up for the test.
    key, random_key, far = "AKIA" + "Q" * 16, "aB3" * 12, "word " * 100
    texts = {0: None, 1: "", 2: 'é PassWord = "hunter22" and token: abc', 3: f"{key} AKIA123 {'0f' * 12} {'0f' * 11}",
             4: f"id {random_key} alone", 5: f"{key} {random_key}", 6: f"{key} {far} {random_key}",
             7: f"{random_key} near postgres://db.example.com/x", 8: "see ftp://example.com/file for more"}
    got = {r.doc_id: r for r in secrets.find_secrets(make(list(texts.items()))).collect()}
    found = {k: [(s.kind, texts[k][s.start:s.end]) for s in r.secrets] for k, r in got.items()}
    assert found[0] == found[1] == found[4] == found[8] == []
    assert found[2] == [("assign", 'PassWord = "hunter22')]
    assert found[3] == [("access", key), ("hex", "0f" * 12)]
    assert found[5] == [("access", key), ("random", random_key)]
    assert found[6] == [("access", key)]
    assert found[7] == [("random", random_key), ("endpoint", "postgres://db.example.com/x")]
    clean = {r.doc_id: r.text for r in secrets.find_secrets(make(list(texts.items())), redact="*").collect()}
    assert clean[5] == "* *" and clean[4] == texts[4] and clean[0] is None


def test_fingerprints_follow_edits_and_the_order_of_keys(make, rng):
    texts = [sentence(rng, n) for n in (400, 3, 900, 0, 2500, 400)] + [None, "é😀" * 300]
    texts[5] = texts[0]
    rows = list(enumerate(texts)) + [(None, "without key")]
    got = edit_fingerprint.fingerprint_with_edit(make(rows)).collect()
    order = [*sorted(enumerate(texts), reverse=True), (None, "without key")]
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for k, (id_, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = by_id[id_]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.edited_fingerprint == edit_fingerprint.fingerprint(edited, edit_fingerprint.shared_walk().ends(edited))
    assert by_id[0].fingerprint == by_id[5].fingerprint
    text = texts[4]
    mark = lambda t: edit_fingerprint.fingerprint(t, edit_fingerprint.shared_walk().ends(t))
    near = text[:900] + "x" + text[900:5000] + text[5003:]
    assert edit_fingerprint.likeness(mark(text), mark(near)) > 0.85
    assert edit_fingerprint.likeness(mark(text), mark(sentence(rng, 2500))) < 0.15


def test_many_texts_are_walked_together_and_only_the_rest_of_the_longest_alone(rng, monkeypatch):
    walk, alone = edit_fingerprint.shared_walk(), []
    texts = [sentence(rng, rng.randrange(300)) for _ in range(100)] + ["", "x", "é😀" * 90, sentence(rng, 900)]
    starts = [rng.randrange(1 << 20) for _ in texts]
    expected = [walk.ends(text, start).tolist() for text, start in zip(texts, starts)]
    ends = edit_fingerprint.Walk.ends
    monkeypatch.setattr(edit_fingerprint.Walk, "ends", lambda self, text, start=0: alone.append(text) or ends(self, text, start))
    assert [found.tolist() for found in walk.ends_of_all(texts, starts)] == expected
    assert len(alone) < edit_fingerprint.NARROW and all(any(t.endswith(part) for t in texts) for part in alone)
    few = edit_fingerprint.NARROW - 1
    assert [found.tolist() for found in walk.ends_of_all(texts[-few:], starts[-few:])] == expected[-few:]
    marks = [edit_fingerprint.fingerprint(t, walk.ends(t)) for t in texts]
    assert edit_fingerprint.likeness_of_all(marks + marks, marks + marks[::-1]) == [
        edit_fingerprint.likeness(a, b) for a, b in zip(marks + marks, marks + marks[::-1])]


def test_near_copies_are_linked_by_their_fingerprints(make, rng):
    base = [sentence(rng, 500) for _ in range(12)]
    rows = [*enumerate(base), *((k + 100, t[:1200] + "!" + t[1200:]) for k, t in enumerate(base)), (200, base[3])]
    marks = edit_fingerprint.fingerprint_with_edit(make(rows))
    found = {r.doc_id: r.class_id for r in edit_fingerprint.link_edited_copies(marks).collect()}
    assert found == {k: k if k < 100 else (3 if k == 200 else k - 100) for k, _ in rows}


def test_only_repeated_or_linked_fingerprints_are_looked_up(make, rng):
    marks = edit_fingerprint.fingerprint_with_edit(make([(k, sentence(rng, 50)) for k in range(3)]))
    linked = edit_fingerprint.link_edited_copies(marks)
    assert re.search(r"Filter .*repeated#\d+ OR isnotnull\(component", linked._jdf.queryExecution().optimizedPlan().toString())
    assert {r.doc_id: r.class_id for r in linked.collect()} == {0: 0, 1: 1, 2: 2}


@pytest.mark.parametrize("tile", [2000, 3])
def test_near_copies_are_linked_when_each_band_has_an_unrelated_text_of_lesser_key(spark, rng, monkeypatch, tile):
    monkeypatch.setattr(edit_fingerprint, "TILE", tile)
    digits = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    head, body = f"{4096:010x}", digits(192)
    others = [digits(at) + body[at:at + 4] + digits(188 - at) for at in range(128, 192, 4) for _ in range(2)]
    near = digits(4) + body[4:]
    rows = [*enumerate(head + m for m in others), (100, head + body), (101, head + near), (None, head + near), (None, head + digits(192))]
    got = edit_fingerprint.link_edited_copies(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert sorted((r.doc_id, r.class_id) for r in got if r.doc_id is not None) == [
        *((k, k) for k in range(len(others))), (100, 100), (101, 100)]
    assert {r.class_id for r in got if r.doc_id is None} == {100, None}
    marks = [m for _, m in rows] + [f"{n:010x}" + digits(32 * edit_fingerprint.blocks_for(n)) for n in (1, 130, 3000, 4000)]
    left, right = np.triu_indices(len(marks), 1)
    for threshold in (0.02, 0.5):
        assert edit_fingerprint.alike_pairs([bytes.fromhex(m) for m in marks], left, right, threshold).tolist() == [
            edit_fingerprint.likeness(marks[a], marks[b]) >= threshold for a, b in zip(left, right)]


def test_languages_are_told_apart_on_held_out_texts(make, spark, rng):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klméñ"}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(n))

    known = [(k, text(lang, 200), lang) for k, lang in enumerate(list(letters) * 8)]
    model = language.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    tests = [text(lang, 30) for lang in letters] + [None, "", "12 !?"]
    got = {r.doc_id: r for r in language.identify_languages(make(list(enumerate(tests))), model, score="share").collect()}
    assert [got[k].lang_pred for k in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert got[0].share > 0.8 and got[3].share == 0 and got[0].score == "x"
    none = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(make([(1, "abc")]), none, score="share").collect()} == {"und"}


def test_factorization_machine_learns_a_pair_that_single_terms_do_not_show():
    rng = np.random.default_rng(3)
    a, b, filler = np.uint32(1 << 20), np.uint32(2 << 20), np.arange(3, 60, dtype=np.uint32) << np.uint32(20)
    has = rng.integers(0, 2, (2000, 2)).astype(bool)
    terms = [np.concatenate([rng.choice(filler, 5, replace=False), np.array([a, b], np.uint32)[x]]) for x in has]
    labels = (has[:, 0] ^ has[:, 1]).astype(float)             # no additive weights separate these
    model = toxicity.fit(terms[:1500], labels[:1500], epochs=60, evidence=0, weight=1, decay=1e-5)
    at = np.repeat(np.arange(500), [len(t) for t in terms[1500:]])
    margins, _ = model.margins(*model.known(np.concatenate(terms[1500:]), at), 500)
    assert ((margins > 0) == labels[1500:]).mean() > 0.95


@pytest.mark.parametrize("kind", ["either but not both", "only beside the other"])
def test_pairs_are_learned_with_the_usual_settings(kind):
    rng = np.random.default_rng(3)
    pair, filler = np.array([1 << 20, 2 << 20], np.uint32), np.arange(3, 1000, dtype=np.uint32) << np.uint32(20)
    either = kind == "either but not both"
    has = rng.random((2000 if either else 10_000, 2)) < (0.5 if either else (0.01, 0.3))
    terms = [np.concatenate([rng.choice(filler, 40, replace=False), pair[x]]) for x in has]
    labels = has[:, 0] ^ has[:, 1] if either else has.all(1) | (rng.random(len(has)) < 0.1)
    model = toxicity.fit(terms, labels.astype(float))
    assert set(pair) <= set(model.hashes)
    cases = np.array([(a, b) for a in (False, True) for b in (False, True)] * 100)
    new = [np.concatenate([rng.choice(filler, 40, replace=False), pair[x]]) for x in cases]
    margins, _ = model.margins(*model.known(np.concatenate(new), np.repeat(np.arange(400), [len(t) for t in new])), 400)
    right = cases[:, 0] ^ cases[:, 1] if either else cases.all(1)
    assert ((margins > 0) == right).mean() > 0.95


def test_toxicity_and_quality_on_held_out_rows(make, spark, rng):
    rows = [(k, sentence(rng, 60) + " dolt" * (k % 2) + " " + sentence(rng, 20)) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(999, 1), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_scorer(make(rows), labels, "toxic")
    extra = [(1000, None), (1001, "")]
    scores = {r.doc_id: r.p for r in toxicity.score_texts(make(rows + extra), model, score="p").collect()}
    assert np.mean([(scores[k] >= 0.5) == k % 2 for k in range(300, 400)]) > 0.95 and 0 <= scores[1000] == scores[1001] <= 1

    rows = [(k, (sentence(rng, 80), sentence(rng, 80).replace(" ", " ## "), "Aa!! " * 50)[k % 3]) for k in range(300)]
    grades = spark.createDataFrame([(k, 2 - k % 3) for k in range(200)], "doc_id long, grade int")
    graded = quality.grade_texts(make(rows + extra), quality.fit_quality(make(rows), grades, "grade")).collect()
    assert np.mean([round(r.expected_grade) == 2 - r.doc_id % 3 for r in graded if 200 <= r.doc_id < 300]) > 0.95
    assert all(r.p_above[0] >= r.p_above[1] for r in graded)


def test_models_without_labels_still_score(make, spark):
    none = spark.createDataFrame([], "doc_id long, y int")
    docs = make([(1, "a b"), (2, None)])
    assert {r.p for r in toxicity.score_texts(docs, toxicity.fit_scorer(docs, none, "y"), score="p").collect()} == {0.5}
    assert {r.expected_grade for r in quality.grade_texts(docs, quality.fit_quality(docs, none, "y")).collect()} == {0}
