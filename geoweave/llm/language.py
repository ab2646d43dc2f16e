"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds a mask with one bit for each language,
so looking up an n-gram once returns every language that has it. A text is
assigned the language that has the largest share of its n-grams, after the
share that chance hits in the filter add is taken off. N-grams are four
consecutive UTF-8 bytes of the case-folded text, its ends and separators as spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.text import FOLD, kept_fields, mix, pieces, spare_column, string_column
from geoweave.session import materialize

SPACED = np.where(FOLD == 0, 32, FOLD).astype(np.uint8)
PAD = 2
HASHES = 3
UNDETERMINED = "und"


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams as integers, and the first n-gram of each row; every row has one at least."""
    raw, offsets = string_column(column)
    rows = np.arange(len(column))
    padded = np.full(len(raw) + 2 * PAD * len(column) + 3, 32, np.uint8)
    padded[np.arange(len(raw)) + np.repeat((2 * rows + 1) * PAD, np.diff(offsets))] = SPACED[raw]
    wide = padded.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return grams, offsets[:-1] + 2 * PAD * rows


@dataclass
class LanguageFilter:
    """``slots`` has one row per slot, with a mask word for every 64 languages."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self) -> None:
        """A language's chance hits: the share of slots with its bit, once for each hash."""
        self.chance = np.array([self.bit(self.slots, k).mean() for k in range(len(self.languages))]) ** HASHES

    @staticmethod
    def bit(masks: np.ndarray, language: int) -> np.ndarray:
        return masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Slots of each n-gram: steps of an odd width from a first one, both taken from its hash."""
        hashed = mix(grams.astype(np.uint64) + np.uint64(1))
        step = hashed >> np.uint64(32) | np.uint64(1)
        for k in range(HASHES):
            yield (hashed + np.uint64(k) * step & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def identify(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and the share of its n-grams that the language has."""
        grams, starts = ngrams(column)
        masks = reduce(np.bitwise_and, (self.slots[place] for place in self.places(grams)))
        n = np.diff(starts, append=len(grams))
        shares = []
        for k, chance in enumerate(self.chance):
            hits = np.add.reduceat(self.bit(masks, k).astype(np.int32), starts)
            shares.append((hits / n - chance) / max(1 - chance, 1e-9))
        best = np.argmax(shares, 0)
        return np.array(self.languages, object)[best], np.clip(np.max(shares, 0), 0, 1)


def build_filter(grams: np.ndarray, of: np.ndarray, held: np.ndarray, languages: list[str]) -> LanguageFilter:
    """Filter with at least 12 slots for each n-gram; language ``held[k]`` has n-gram ``grams[of[k]]``."""
    masks = np.zeros((len(grams), max(1, -(-len(languages) // 64))), np.uint64)
    np.bitwise_or.at(masks, (of, held // 64), np.uint64(1) << (held % 64).astype(np.uint64))
    built = LanguageFilter([], np.zeros((1 << max(10, int(12 * len(grams)).bit_length()), masks.shape[1]), np.uint64))
    for place in built.places(grams):
        np.bitwise_or.at(built.slots, place, masks)
    return LanguageFilter(languages, built.slots)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    max_rows: int = 10_000, min_count: int = 5, relative: float = 0.1) -> LanguageFilter:
    """Learn from documents whose language is known.

    Uses at most ``max_rows`` of them, the first by a hash of their id. A language
    has an n-gram when its share of the language's n-grams is at least
    ``relative`` of the largest such share of any language, so stray foreign lines
    don't count. N-grams seen less than ``min_count`` times are left out. The filter grows with
    the n-grams and with every 64 languages; without rows it knows none."""
    chosen = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, lang)
    chosen = chosen.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                grams, starts = ngrams(piece.column("text"))
                names, code = np.unique(np.array(piece.column("lang").to_pylist()), return_inverse=True)
                of = np.repeat(code, np.diff(starts, append=len(grams))).astype(np.uint64)
                pairs, n = np.unique(of << np.uint64(32) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[pairs >> np.uint64(32)]), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                     pa.array(n)], ["lang", "gram", "n"])

    counts = materialize(rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
                         .agg(F.sum("n").alias("n")), "ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
    had = shares.groupBy("gram").agg(F.sum("n").alias("n"), F.max("share").alias("most"),
                                     F.collect_list(F.struct("lang", "share")).alias("of"))
    had = had.filter(F.col("n") >= min_count).select(
        "gram", F.transform(F.filter("of", lambda x: x.share >= relative * F.col("most")), lambda x: x.lang).alias("langs"))
    found = had.toArrow().sort_by("gram")
    lists = found["langs"].combine_chunks()
    languages = sorted(set(lists.flatten().to_pylist()))
    of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    held = np.searchsorted(np.array(languages, object), np.array(lists.flatten().to_pylist(), object))
    return build_filter(found["gram"].to_numpy(), of, held.astype(np.int64), languages)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text", lang: str = "lang_pred",
                       score: str = "score") -> DataFrame:
    """Add the language of each whole text and the share of its n-grams that speak for it.

    ``und`` with score 0 marks null texts, texts without a letter, and all texts
    when no language was learned. Of equal shares the first language by name wins.
    All rows and columns are kept; columns named as an output are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = kept_fields(docs, lang, score)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                known = np.array(piece.column(len(names)).to_pylist(), bool) & bool(shared.value.languages)
                if known.any():
                    found, share = shared.value.identify(piece.column(text))
                else:
                    found, share = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:len(names)], pa.array(np.where(known, found, UNDETERMINED), pa.string()),
                     pa.array(np.where(known, share, 0.0))], [*names, lang, score])

    letters = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    schema = T.StructType([*kept, T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])
    return docs.select(*names, letters.alias(spare_column(docs, "_letters"))).mapInArrow(run, schema)
