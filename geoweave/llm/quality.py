"""Text quality from graded ratings, by ordinal regression.

A cumulative-link model: one weight vector over hashed features of the text, and
one threshold between every two neighbouring grades, in order. The probability of
a grade above k is the logistic function of the weighted features minus threshold
k. It gives an expected grade for ranking and tail probabilities for selection.

Features are the shares of three-character shapes (upper and lower case, digits
and letters beyond ASCII as classes, other characters as themselves), hashed, and
the shares of words that repeat the word before or any earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.text import kept_fields, mix, pieces, string_column, word_hashes

SHAPES = 1024
FEATURES = SHAPES + 2


def shape_table() -> np.ndarray:
    shape = np.arange(256, dtype=np.uint32)
    for first, last, as_ in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0"), ("\x80", "\xff", "\x80")):
        shape[ord(first):ord(last) + 1] = ord(as_)
    return shape


SHAPE = shape_table()


def features(column: pa.Array) -> np.ndarray:
    """One row of features for each text; an empty text has only zeros."""
    raw, offsets = string_column(column)
    n, sizes = len(column), np.diff(offsets)
    row = np.repeat(np.arange(n), sizes)
    shape = np.concatenate([SHAPE[raw], np.zeros(2, np.uint32)])
    hashed = mix((shape[:-2] | shape[1:-1] << np.uint32(8) | shape[2:] << np.uint32(16)).astype(np.uint64))
    inside = np.arange(len(raw)) + 2 < np.repeat(offsets[1:], sizes)
    place = row * SHAPES + (hashed % np.uint64(SHAPES)).astype(np.int64)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :SHAPES] = np.bincount(place[inside], minlength=n * SHAPES).reshape(n, SHAPES)
    out[:, :SHAPES] = np.sqrt(out[:, :SHAPES] / np.maximum(out[:, :SHAPES].sum(1, keepdims=True), 1))
    words, bounds = word_hashes(column)
    counts = np.diff(bounds)
    of = np.repeat(np.arange(n), counts)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    distinct = np.bincount(np.unique(np.stack([of.astype(np.uint64), words], 1), axis=0)[:, 0].astype(np.int64),
                           minlength=n) if len(words) else np.zeros(n)
    out[:, SHAPES] = np.bincount(of, again, n) / np.maximum(counts, 1)
    out[:, SHAPES + 1] = (counts - distinct) / np.maximum(counts, 1)
    return out


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, for each row."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -30, 30)))


def fit(x: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Fit to grades 0, 1, 2 ... by gradient steps with momentum on the sum of the thresholds' log losses.

    Thresholds start at the log odds of the grades and are kept in order."""
    top = int(grades.max()) if len(grades) else 0
    above = grades[:, None] > np.arange(top)
    share = (above.sum(0) + 0.5) / (len(grades) + 1)
    model = OrdinalModel(np.zeros(x.shape[1]), -np.log(share / (1 - share)))
    first = [np.zeros(x.shape[1]), np.zeros(top)]
    second = [np.zeros(x.shape[1]), np.zeros(top)]
    for step in range(1, steps + 1 if top else 1):
        error = model.tails(x) - above
        for k, (value, slope) in enumerate(((model.weights, x.T @ error.sum(1) / len(x) + decay * model.weights),
                                            (model.thresholds, -error.mean(0)))):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope * slope
            value -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        model.thresholds = np.maximum.accumulate(model.thresholds)
    return model


def fit_quality(docs: DataFrame, ratings: DataFrame, grade: str, key: str = "doc_id", text: str = "text",
                max_rows: int = 10_000) -> OrdinalModel:
    """Fit to rated documents, at most ``max_rows``, the first by a hash of their id.

    Null ratings and ratings without a document don't count; of several for one id the lowest does."""
    chosen = (ratings.filter(F.col(grade).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.min(grade).cast("int").alias("grade"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "grade")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = [r.tobytes() for r in features(piece.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), piece.column("grade")], ["x", "grade"])

    got = rows.mapInArrow(run, "x binary, grade int").toArrow().sort_by([("x", "ascending"), ("grade", "ascending")])
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(x, got["grade"].to_numpy())


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text", expected: str = "expected_grade",
                tails: str = "p_above") -> DataFrame:
    """Add the expected grade of each whole text and the probabilities of a grade above 0, 1, ...

    Null texts count as empty. All rows and columns are kept; columns named as an output are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = kept_fields(docs, expected, tails)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                p = shared.value.tails(features(piece.column(text)))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(p.sum(1)), pa.array(list(p), pa.list_(pa.float64()))],
                                                 [*names, expected, tails])

    return docs.select(*names).mapInArrow(run, T.StructType(
        [*kept, T.StructField(expected, T.DoubleType()), T.StructField(tails, T.ArrayType(T.DoubleType()))]))
