"""Spelling variants and license notices against brute-force versions, over made-up words and texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from geoweave.llm import licenses, spelling_variants

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    at = next((k for k, c in enumerate(short) if c != long[k]), len(short))
    return long[at + 1:] == short[at + (len(short) == len(long)):]


def expected_variants(counts, factor=10):
    near = {w: sorted((-n, o) for o, n in counts.items() if one_edit(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= factor * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark, rng):
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice([2, 3, 25, 30, 400, 5000]) for _ in range(700)}
    words |= {"aaaaaaaa": 7, "aaaaaaa": 80, "aaaaaaaaa": 7}
    got = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words)
    assert {tuple(r) for r in got} == expected_variants(words)
    assert any(r.form and r.root != r.form for r in got)


def test_words_are_counted_as_whole_runs(spark):
    texts = ["Straße STRASSEN strassen ÉCLAIRS éclairs", "strassen3strassen_short", None, "", "éclairs" + "x" * 50_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n string")
    got = {r.word: r.n for r in spelling_variants.word_counts(docs, least_count=1).collect()}
    assert got == {"strassen": 4, "Éclairs": 1, "éclairs": 1, "éclairs" + "x" * 50_000: 1}
    empty = docs.limit(0)
    assert not spelling_variants.group_variants(spelling_variants.word_counts(empty)).count()


def expected_licenses(text, threshold=0.8, short=12):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    out = {(label, True, k) for label, p in licenses.PHRASES for k in range(len(words))
           if words[k:k + len(p.split())] == p.split()}
    at = 0
    for sentence in re.split(r"(?<=[.!?])(?=[\x00-\x20])|\n[^a-z0-9\u0080-\U0010ffff]*\n", text):
        held, found = WORD.findall(sentence), {}
        for label, notice in licenses.NOTICES:
            wanted = set(WORD.findall(notice.lower()))
            common = len(wanted & set(held))
            if common == len(wanted) or len(wanted) >= short and common >= threshold * len(wanted):
                found[label] = wanted
        out |= {(label, False, at) for label, wanted in found.items() if not any(wanted < other for other in found.values())}
        at += len(held)
    return len(words), out


@pytest.mark.parametrize("seed", range(3))
def test_licenses_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", "...", "MIT", "the mit\nlicense", "mit license" * 2, "GENERAL public License general public license"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            notice = rng.choice(licenses.NOTICES)[1].split()
            for k in range(len(notice)):
                if rng.random() < 0.12:
                    notice[k] = rng.choice(["", "license", "the", "mit", "word. ", "\n", "\n\n", "\n--\n", "?", "ümlaut"])
            words += notice + [rng.choice([". ", "! ", "\n", "\n\n", " and ", "."])]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, Licenses string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        n, want = expected_licenses(text)
        assert (got[k].n_words, {(e.label, e.phrase, e.start) for e in got[k].licenses}) == (n, want), text
    assert sum(not e.phrase for r in got.values() for e in r.licenses) > 50


def test_no_documents_and_no_notices(spark):
    docs = spark.createDataFrame([(1, "An MIT license.")], "doc_id long, text string")
    assert not licenses.find_licenses(docs.limit(0)).count()
    assert licenses.find_licenses(docs, notices=()).select(F.size("licenses")).first()[0] == 1
