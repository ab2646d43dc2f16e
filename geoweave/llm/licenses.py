"""License notices in texts, by an exact set-similarity join.

A notice is found where a sentence has nearly all of its words, in any order and
with any words between, so notices that were wrapped, shortened or reworded a little
are found too. All words of all documents are counted first. Each notice's words are then
ordered from the rarest to the commonest: a sentence that has enough of them must have one of the
first few, so most sentences are passed over without a comparison. Length and
position rule out most of the rest, and what remains is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.text import kept_fields, pieces, span_hashes, string_column, word_hashes, word_spans

#: Words that name a license wherever they stand side by side.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Opening sentences of public license notices.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
)

FOUND = T.StructType([T.StructField("label", T.StringType()), T.StructField("phrase", T.BooleanType()),
                      T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                      T.StructField("share", T.DoubleType())])
ARROW_FOUND = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()),
                         ("share", pa.float64())])


@dataclass
class Template:
    label: str
    ranks: list[int]
    needed: int


class TemplateIndex:
    """Notices by the rare words of which any match has at least one."""

    def __init__(self, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]], order: np.ndarray,
                 threshold: float, short: int):
        self.phrases = [(label, words_of(text)) for label, text in phrases]
        by_hash = np.argsort(order)
        self.known, self.rank = order[by_hash], by_hash
        self.first: dict[int, list[tuple[int, Template]]] = {}
        for label, text in notices:
            ranks = sorted(int(self.rank[np.searchsorted(self.known, h)]) for h in np.unique(words_of(text)))
            needed = len(ranks) if len(ranks) < short else int(np.ceil(threshold * len(ranks) - 1e-9))
            template = Template(label, ranks, needed)
            for at, rank in enumerate(ranks[:len(ranks) - needed + 1]):
                self.first.setdefault(rank, []).append((at, template))
        self.rare = np.sort(order[sorted(self.first)]) if self.first else np.zeros(0, np.uint64)

    def matches(self, words: np.ndarray) -> Iterator[tuple[str, float]]:
        """Labels of the notices that a sentence of these word hashes contains, with the share of their words.

        A notice whose words are only some of another found one's is part of that and doesn't count."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        ranks = np.unique(self.rank[at[self.known[at] == words]]).tolist()
        held, tried, found = set(ranks), set(), []
        for place, rank in enumerate(ranks):
            for at, template in self.first.get(rank, ()):
                if id(template) in tried:                       # rarer words were compared first
                    continue
                tried.add(id(template))
                if 1 + min(len(ranks) - place, len(template.ranks) - at) - 1 >= template.needed:
                    common = len(held.intersection(template.ranks))
                    if common >= template.needed:
                        found.append((template, common / len(template.ranks)))
        for template, share in found:
            if not any(set(template.ranks) < set(other.ranks) for other, _ in found):
                yield template.label, share


def words_of(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]))[0]


def is_one_of(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def sentence_starts(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The words that begin a sentence: those after a full stop, question or exclamation mark and white space,
    after a line without words, and the first of each row."""
    space = np.append((raw <= 32), True)
    stops = np.cumsum(np.isin(raw, np.frombuffer(b".!?", np.uint8)) & space[1:], dtype=np.int64)
    lines = np.cumsum(raw == 10, dtype=np.int64)
    begins = np.ones(len(starts), bool)
    before, after = ends[:-1] - 1, starts[1:]
    begins[1:] = (stops[after] > stops[before]) | (lines[after] > lines[before] + 1)
    begins[rows[:-1][rows[:-1] < len(starts)]] = True
    return np.flatnonzero(begins)


def scan(column: pa.Array, index: TemplateIndex) -> tuple[np.ndarray, list[list[dict]]]:
    """Words of each row, and the phrases and notices found in it."""
    raw, offsets = string_column(column)
    folded, starts, ends, rows = word_spans(raw, offsets)
    hashes = span_hashes(folded, starts, ends)
    found: list[list[dict]] = [[] for _ in range(len(column))]

    def add(label: str, phrase: bool, start: int, end: int, share: float) -> None:
        row = int(np.searchsorted(rows, start, "right")) - 1
        found[row].append({"label": label, "phrase": phrase, "start": int(start - rows[row]),
                           "end": int(end - rows[row]), "share": share})

    for label, phrase in index.phrases:
        at = np.flatnonzero(hashes == phrase[0])
        for k in range(1, len(phrase)):
            at = at[at + k < len(hashes)]
            at = at[hashes[at + k] == phrase[k]]
        at = at[np.searchsorted(rows, at, "right") == np.searchsorted(rows, at + len(phrase) - 1, "right")]
        for start in at:
            add(label, True, start, start + len(phrase), 1.0)
    rare = np.flatnonzero(is_one_of(hashes, index.rare))
    if len(rare):
        first = sentence_starts(raw, starts, ends, rows)
        bounds = np.append(first, len(starts))
        for k in np.unique(np.searchsorted(first, rare, "right") - 1):
            for label, share in index.matches(hashes[bounds[k]:bounds[k + 1]]):
                add(label, False, bounds[k], bounds[k + 1], share)
    return np.diff(rows), found


def words_from_rare_to_common(docs: DataFrame, text: str, words: np.ndarray) -> np.ndarray:
    """The given words (hashes) by their number in all texts; equally common ones in the order of their hashes."""
    words = np.sort(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for piece in pieces(batch, text):
                hashes = word_hashes(piece.column(text))[0]
                total += np.bincount(np.searchsorted(words, hashes[is_one_of(hashes, words)]), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = np.zeros(len(words), np.int64)
    for row in counts.collect():                                # one row for each word of the notices
        n[row.word] = row.n
    return words[np.argsort(n, kind="stable")]


def find_licenses(docs: DataFrame, text: str = "text", phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = 0.8, short: int = 12) -> DataFrame:
    """Replace the text column by ``n_words`` and ``licenses``, an array of (label, phrase, start, end, share).

    ``start`` and ``end`` count words, from 0, end exclusive. ``phrase`` marks places
    where the words of a phrase stand side by side; there ``share`` is 1. Other entries are
    sentences that have at least ``threshold`` of a notice's distinct words; ``share``
    tells how many. A notice of fewer than ``short`` distinct words must be there whole, since
    one word may be all that tells it from another; if all its words belong to another notice found in the sentence,
    only that one is listed. Entries are in order of start, then phrases first, then label.

    Null and empty texts have no words. A text without punctuation is one sentence. All rows and
    other columns are kept; columns named as an output are replaced. The notices are a
    parameter and are sent to every task; only the documents are a table."""
    known = np.unique(np.concatenate([words_of(t) for _, t in notices] + [np.zeros(0, np.uint64)]))
    order = words_from_rare_to_common(docs, text, known) if len(known) else known
    shared = docs.sparkSession.sparkContext.broadcast((tuple(phrases), tuple(notices), order, threshold, short))
    kept = kept_fields(docs, text, "n_words", "licenses")
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(*shared.value)
        for batch in batches:
            for piece in pieces(batch, text):
                n_words, found = scan(piece.column(text), index)
                found = [sorted(f, key=lambda e: (e["start"], not e["phrase"], e["label"])) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(n) for n in names), pa.array(n_words), pa.array(found, pa.list_(ARROW_FOUND))],
                    [*names, "n_words", "licenses"])

    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("licenses", T.ArrayType(FOUND))])
    return docs.select(*names, text).mapInArrow(run, schema)
