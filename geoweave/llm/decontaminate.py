"""Find benchmark questions and answers inside documents.

Benchmark texts and documents are normalized alike: ASCII letters in lower case,
words (runs of digits, letters and characters beyond ASCII) joined by single
spaces. Every run of ``window`` consecutive words of an item is a pattern of one
Aho-Corasick automaton, which reads each document once. Matches are mapped back
to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.text import FOLD, kept_fields, spare_column
from geoweave.session import materialize

FOLD_BYTES = FOLD.tobytes().replace(b"\0", b" ")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLD_BYTES).split()


@lru_cache(maxsize=1)
def window_automaton(items: tuple[tuple[int | None, str], ...], window: int):
    """Automaton over all item windows; a match gives the pattern's length and the items that hold it.

    Equal windows are one pattern. None when no item has a word."""
    owners: dict[str, set] = {}
    for item, text in items:
        words = [w.decode() for w in words_of(text)]
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(" " + " ".join(words[k:k + window]) + " ", set()).add(item)
    found = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        found.add_word(pattern, (len(pattern), frozenset(ids)))
    if not owners:
        return None
    found.make_automaton()
    return found


def merged(runs: list[list[int]]) -> list[list[int]]:
    """Matches in order of their end, as offsets into the normal form, joined where they touch (they share a space)."""
    out: list[list[int]] = []
    for start, end in runs:
        while out and start <= out[-1][1]:
            start = min(start, out.pop()[0])
        out.append([start, end])
    return out


def matches(text: str, automaton) -> tuple[set, list[list[int]]]:
    """Matched items, and merged matches in the normal form."""
    items: set = set()
    runs = []
    for end, (length, ids) in automaton.iter(" " + b" ".join(words_of(text)).decode() + " ") if automaton else ():
        items |= ids
        runs.append([end - length + 1, end])
    return items, merged(runs)


def original_spans(text: str, runs: list[list[int]]) -> tuple[int, int, list[dict]]:
    """Words, words inside matches, and matched stretches of the original text."""
    words = words_of(text)
    if not runs:
        return len(words), 0, []
    normal = " " + b" ".join(words).decode() + " "
    hit, spans, seen, at = 0, [], 0, 0
    places = [m.span() for m in WORD.finditer(text.encode().lower().decode())]   # folds ASCII letters only
    for start, end in runs:
        seen += normal.count(" ", at, start)                # words before this run
        inside = normal.count(" ", start, end + 1) - 1
        spans.append({"start": places[seen][0], "end": places[seen + inside - 1][1]})
        hit, at = hit + inside, start
    return len(words), hit, spans


def benchmark_parts(benchmark: DataFrame, item_id: str, item_text: str, max_chars: int) -> tuple[int, Iterator[Broadcast]]:
    """The distinct items with a text in parts of about ``max_chars``, each sent to all tasks when its turn comes."""
    items = benchmark.select(F.col(item_id).cast("long"), item_text).filter(F.col(item_text).isNotNull()).distinct()
    parts = max(1, -(-(items.agg(F.sum(F.length(item_text))).first()[0] or 0) // max_chars))

    def send() -> Iterator[Broadcast]:
        for k in range(parts):
            part = items if parts == 1 else items.filter(F.pmod(F.xxhash64(item_text), F.lit(parts)) == k)
            yield benchmark.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, part.collect()), key=repr)))

    return parts, send()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 10,
                            max_benchmark_chars: int = 64_000_000) -> DataFrame:
    """Replace the text column of ``docs`` by what the benchmark shares with it.

    Adds ``n_words``; ``n_hit``, the words inside any occurrence of an item
    window; ``items``, the sorted distinct ids of items with occurring windows;
    and ``spans``, the merged occurrences as character offsets, end exclusive.
    An item with fewer words than a window, but not none, is one window.

    Null and empty texts have no words. Items that repeat count once; the windows
    of an item without id count as hits, but it isn't listed. An empty benchmark
    hits nothing. Other columns of ``docs`` are kept; those named as an output are
    replaced.

    The benchmark's texts go to every task. One of more than
    ``max_benchmark_chars`` is scanned in parts, one after another, whose hits are merged;
    this bounds the memory of a task."""
    parts, shares = benchmark_parts(benchmark, item_id, item_text, max_benchmark_chars)
    added = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
             T.StructField("items", T.ArrayType(T.LongType())), T.StructField("spans", T.ArrayType(SPAN))]
    kept = kept_fields(docs, text, *(a.name for a in added))
    names = [f.name for f in kept]
    carried = [T.StructField(text, T.StringType()), T.StructField(spare_column(docs, "_items"), added[2].dataType),
               T.StructField(spare_column(docs, "_runs"), T.ArrayType(T.ArrayType(T.LongType())))]

    def scan_part(shared: Broadcast, first: bool, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = window_automaton(shared.value, window)
            for batch in batches:
                texts = [t.as_py() or "" for t in batch.column(len(names))]
                found = [matches(t, automaton) for t in texts]
                items, runs = [{i for i in ids if i is not None} for ids, _ in found], [r for _, r in found]
                if not first:
                    before = batch.column(len(names) + 1).to_pylist(), batch.column(len(names) + 2).to_pylist()
                    items = [ids | set(old) for ids, old in zip(items, before[0])]
                    runs = [merged(sorted(new + old, key=lambda r: r[1])) for new, old in zip(runs, before[1])]
                items = pa.array([sorted(ids) for ids in items], pa.list_(pa.int64()))
                if last:
                    n_words, n_hit, spans = zip(*map(original_spans, texts, runs)) if texts else ((), (), ())
                    out = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), items,
                           pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
                else:
                    out = [batch.column(len(names)), items, pa.array(runs, pa.list_(pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *out],
                                                 [*names, *(f.name for f in (added if last else carried))])
        return run

    out = docs.select(*names, text)
    for k, shared in enumerate(shares):
        last = k == parts - 1
        out = out.mapInArrow(scan_part(shared, k == 0, last), T.StructType([*kept, *(added if last else carried)]))
        if not last:
            out = materialize(out, "benchmark_hits")
    return out


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 10,
                            max_benchmark_chars: int = 64_000_000) -> DataFrame:
    """Keep the documents in which no item window occurs, with all their columns; null texts stay.

    A large benchmark is scanned in parts, each on what the one before kept."""
    parts, shares = benchmark_parts(benchmark, item_id, item_text, max_benchmark_chars)

    def without(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = window_automaton(shared.value, window)
            for batch in batches:
                yield batch.filter(pa.array([not matches(t.as_py() or "", automaton)[1] for t in batch.column(text)], pa.bool_()))
        return run

    schema = docs.schema
    for k, shared in enumerate(shares, 1):
        docs = docs.mapInArrow(without(shared), schema)
        if k < parts:
            docs = materialize(docs, "without_passages")
    return docs
