"""Toxicity scores from a factorization machine over hashed terms.

Terms are the distinct words of a text and the beginnings of its words, hashed.
Besides a weight, each term has a short vector; the products of two terms'
vectors weigh the pair, so an insult beside the mention of a group can count
for more than the sum of both, which a linear model can't express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.text import kept_fields, pieces, span_hashes, string_column, word_spans

SLOT_BITS = 20
PREFIX_BYTES = (4, 7)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the row each belongs to."""
    folded, starts, ends, rows = word_spans(*string_column(column))
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    found, of = [span_hashes(folded, starts, ends)], [row]
    for k, size in enumerate(PREFIX_BYTES):
        long = ends - starts > size
        found.append(span_hashes(folded, starts[long], starts[long] + size) ^ np.uint64(k + 1))
        of.append(row[long])
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate(of)


def distinct_terms(column: pa.Array) -> list[np.ndarray]:
    """The distinct term hashes of each row."""
    hashes, rows = term_hashes(column)
    pairs = np.unique(rows.astype(np.uint64) << np.uint64(32) | hashes)
    ends = np.searchsorted(pairs, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(32))
    return [pairs[a:b].astype(np.uint32) for a, b in zip(ends, ends[1:])]


@dataclass
class FactorizationMachine:
    """A bias, and for each known term its hash, weight and vector."""

    bias: float
    hashes: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        """Terms are found exactly; a bit for the top of each hash first passes over most unknown ones."""
        self.order = np.argsort(self.hashes, kind="stable")
        self.sorted = self.hashes[self.order]
        self.maybe = np.zeros(1 << SLOT_BITS, bool)
        self.maybe[self.hashes >> np.uint32(32 - SLOT_BITS)] = True

    def known(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct known terms of each row: the terms, and their rows in order."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = self.maybe[hashes >> np.uint32(32 - SLOT_BITS)]
        hashes, rows = hashes[maybe], rows[maybe]
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        right = self.sorted[at] == hashes
        pairs = np.unique(rows[right].astype(np.int64) << 32 | self.order[at[right]])
        return pairs & 0xFFFFFFFF, pairs >> 32

    def margins(self, terms: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and the sum of its terms' vectors."""
        v = self.vectors[terms]
        sums = np.stack([np.bincount(rows, v[:, f], n) for f in range(v.shape[1])], 1)
        squares = np.bincount(rows, (v * v).sum(1), n)
        linear = np.bincount(rows, self.weights[terms], n)
        return self.bias + linear + ((sums * sums).sum(1) - squares) / 2, sums

    def scores(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.margins(*self.known(*term_hashes(column)), len(column))[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def gain(count: np.ndarray, share: np.ndarray) -> np.ndarray:
    """``count`` times the logarithm of ``share``; 0 where the count is 0."""
    return count * np.log(np.where(count > 0, share, 1))


def telling_beside_others(term: np.ndarray, bounds: np.ndarray, labels: np.ndarray, n: int, evidence: float) -> np.ndarray:
    """Which of n terms shift the share of label 1 among the rows of some other term.

    ``term`` lists the terms of all rows, row k from ``bounds[k]`` on. The shift must be
    as unlikely by chance as one of ``evidence`` standard errors, after allowing for the n
    terms each is tried beside. All pairs are counted, one term's rows at a time, so the
    time grows with the square of the terms in a row."""
    row = np.repeat(np.arange(len(labels)), np.diff(bounds))
    docs, ones = np.bincount(term, minlength=n), np.bincount(term, labels[row], n)
    share, least = ones / np.maximum(docs, 1), np.log(max(n, 1)) + evidence ** 2 / 2
    most = np.maximum(-gain(ones, share), -gain(docs - ones, 1 - share))     # that any split of the term's rows can show
    rows, ends = row[np.argsort(term, kind="stable")], np.concatenate([[0], np.cumsum(docs)])
    parts, telling = [term[a:b] for a, b in zip(bounds, bounds[1:])], np.zeros(n, bool)
    for k in np.flatnonzero(most >= least):
        held, p = rows[ends[k]:ends[k + 1]], share[k]
        one, zero = (np.bincount(np.concatenate([parts[i] for i in held[labels[held] == y]]), minlength=n) for y in (1, 0))
        both = one + zero
        at = np.flatnonzero(((one - p * both) ** 2 >= least * p * (1 - p) * both) & (both > 0) & ~telling)
        one, zero, both = one[at], zero[at], both[at]
        telling[at] = gain(one, one / both / p) + gain(zero, zero / both / (1 - p)) >= least
    return telling


def fit(terms: list[np.ndarray], labels: np.ndarray, min_docs: int = 8, evidence: float = 3, factors: int = 4,
        epochs: int = 7, least_steps: int = 2000, rate: float = 0.1, decay: float = 1e-3, weight: float = 3,
        batch: int = 128, seed: int = 0) -> FactorizationMachine:
    """Fit by adaptive gradient steps on the log loss. ``terms``: the distinct term hashes of each row.

    Rows of label 1, the rarer ones, count ``weight`` times. Left out are terms in fewer
    than ``min_docs`` rows, and those that tell nothing, alone or beside any other term:
    their share of label 1 is within ``evidence`` standard errors of that of all rows, and
    likewise among the rows of each other term. Few rows are gone through more often, for ``least_steps`` steps at least. Without rows of both labels the machine
    gives the share of label 1 to every text (0.5 without rows)."""
    rng = np.random.default_rng(seed)
    sizes = np.array([len(t) for t in terms], np.int64)
    hashes, term, docs = np.unique(np.concatenate([*terms, np.zeros(0, np.uint32)]), return_inverse=True,
                                   return_counts=True)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    surprise = np.abs(np.bincount(term, np.repeat(labels, sizes), len(hashes)) - share * docs) / np.sqrt(
        share * (1 - share) * docs)
    order = np.argsort(-docs, kind="stable")
    order, row = order[docs[order] >= min_docs], np.repeat(np.arange(len(terms)), sizes)

    def only(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``kept`` of the terms of all rows, and where each row begins."""
        place = np.full(len(hashes), -1)
        place[kept] = np.arange(len(kept))
        found = place[term]
        return found[found >= 0], np.searchsorted(row[found >= 0], np.arange(len(terms) + 1))

    order = order[(surprise[order] >= evidence) | telling_beside_others(*only(order), labels, len(order), evidence)]
    term, bounds = only(order)
    model = FactorizationMachine(float(np.log(share / (1 - share))), hashes[order], np.zeros(len(order)),
                                 rng.normal(0, 0.01, (len(order), factors)))
    if len(set(labels.tolist())) < 2:
        return model
    seen_w, seen_v = np.full(len(order), 1e-6), np.full((len(order), factors), 1e-6)
    for _ in range(max(epochs, -(-least_steps * batch // len(terms)))):
        shuffled = rng.permutation(len(terms))
        for k in range(0, len(terms), batch):
            part = shuffled[k:k + batch]
            t = np.concatenate([term[bounds[i]:bounds[i + 1]] for i in part])
            r = np.repeat(np.arange(len(part)), bounds[part + 1] - bounds[part])
            margin, sums = model.margins(t, r, len(part))
            error = (sigmoid(margin) - labels[part]) * np.where(labels[part] > 0, weight, 1) / len(part)
            model.bias -= rate * error.sum()
            used, at = np.unique(t, return_inverse=True)
            grad = np.bincount(at, error[r], len(used)) + decay * model.weights[used]
            seen_w[used] += grad * grad
            v = model.vectors[t]
            pull = error[r, None] * (sums[r] - v)
            grad_v = decay * model.vectors[used] + np.stack(
                [np.bincount(at, pull[:, f], len(used)) for f in range(factors)], 1)
            seen_v[used] += grad_v * grad_v
            model.weights[used] -= rate * grad / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * 0.2 * grad_v / np.sqrt(seen_v[used])
    return model


def fit_scorer(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
               max_rows: int = 10_000) -> FactorizationMachine:
    """Fit to the texts of labelled documents.

    Of the labelled ids, at most ``max_rows`` are used, those that come first by
    a hash of the id, so the same rows train the same model every time. Labels
    that are null or have no document don't count; of several labels for one id
    the highest does."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.max(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                found = [t.tobytes() for t in distinct_terms(piece.column(text))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), piece.column("_label")],
                                                 ["terms", "label"])

    got = rows.mapInArrow(run, "terms binary, label double").toArrow()
    terms = [np.frombuffer(t.as_buffer(), np.uint32) for t in got["terms"]]
    order = sorted(range(len(terms)), key=lambda k: terms[k].tobytes())      # independent of task order
    return fit([terms[k] for k in order], got["label"].to_numpy()[order])


def score_texts(docs: DataFrame, model: FactorizationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability of label 1 for each whole text; null texts count as empty.

    All rows and columns are kept; a column named as ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = kept_fields(docs, score)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(shared.value.scores(piece.column(text)))],
                                                 [*names, score])

    return docs.select(*names).mapInArrow(run, T.StructType([*kept, T.StructField(score, T.DoubleType())]))
