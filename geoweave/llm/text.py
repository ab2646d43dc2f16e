"""Vectorized word hashing over Arrow text columns.

The data buffer of an Arrow string column already holds all texts of a batch
end to end, so words of a whole batch are found and hashed with a few NumPy
passes instead of a Python loop per word. A word is a run of ASCII digits,
ASCII letters (case folded) and any characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20


def fold_table() -> np.ndarray:
    """Byte to folded byte; 0 marks bytes that separate words."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        c = chr(b)
        if b >= 128 or c.isdigit() or c.islower():
            table[b] = b
        elif c.isupper():
            table[b] = b + 32
    return table


FOLD = fold_table()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high and low bits are usable on their own."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    p = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def kept_fields(df: DataFrame, *replaced: str) -> list[T.StructField]:
    """Columns of ``df`` other than the replaced ones; like Spark, this takes no account of case."""
    names = {name.lower() for name in replaced}
    return [f for f in df.schema.fields if f.name.lower() not in names]


def spare_column(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until the table has no such column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = "_" + name
    return name


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Zero-copy slices of a batch with about ``limit`` bytes of text each (one row at least),
    which bounds the size of temporary arrays whatever the batch size is."""
    ends = string_column(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def string_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and row offsets into them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1] \
        if offsets is not None and len(column) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return raw, offsets.astype(np.int64) - first


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, byte start and end of every word, and row offsets into the words."""
    folded = FOLD[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = folded != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets[:-1]] |= inside[offsets[:-1]]          # a row's first byte never continues a word
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return folded, starts, ends, np.searchsorted(starts, offsets)


def span_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each non-empty span; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _powers(max(1024, 1 << longest.bit_length()))
    at = within + np.repeat(starts, lengths)
    return mix(np.add.reduceat(BYTE_VALUES[folded[at]] * powers[within], first))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a string column and the row offsets into them."""
    folded, starts, ends, rows = word_spans(*string_column(column))
    return span_hashes(folded, starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each row, and row offsets into them.

    A row with fewer words, but not none, has one shingle of all its words."""
    counts = np.diff(rows)
    with np.errstate(over="ignore"):
        total = np.zeros(len(words), np.uint64)
        for k in range(size):
            shifted = np.zeros(len(words), np.uint64)
            shifted[:len(words) - k] = words[k:]
            if k:
                shifted *= ~(np.arange(len(words)) + k >= np.repeat(rows[1:], counts))
            total = total * np.uint64(0x9E3779B97F4A7C15) + shifted
    last = np.maximum(counts - size + 1, np.minimum(counts, 1))
    keep = np.arange(len(words)) - np.repeat(rows[:-1], counts) < np.repeat(last, counts)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(last)])
