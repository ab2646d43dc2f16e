"""Document fingerprints that tell how much of a text was edited.

A randomised edit embedding walks over the characters of a text: at each step
it writes down where it stands, then stays or moves on by a random bit that
depends on the step and the character there. All texts share these bits, so two
walks that part at an insertion or deletion soon meet again, and the edit
distance of two texts becomes a Hamming distance of their walks.

The fingerprint keeps one bit at sampled steps: as many between steps 2^k and
2^(k+1) for every k, so texts of any length are compared over the part they both
have. Near copies are found by bands of these bits and verified on all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.components import components
from geoweave.llm.near_duplicates import least_connected, spread
from geoweave.llm.text import mix, pieces
from geoweave.session import materialize

PERIOD = 1 << 14                    # steps after which the shared random bits repeat
CLASSES = 64                        # characters are hashed to so many columns of random bits
BITS = 128                          # sampled in each block of steps
NARROW = 12                         # texts that go on, from which a step along all of them at once is cheaper
CONTEXT = 4                         # characters, from the walk's place on, that a sampled bit depends on
TILE = 2000                         # fingerprints of a band in one part; with PAIRS it only bounds memory
PAIRS = 1 << 18                     # compared at once


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Walk(dict):
    """For each character, the step (in the period) at which a walk that meets it leaves it."""

    def __init__(self) -> None:
        super().__init__()
        bits = np.random.default_rng(7).integers(0, 2, (CLASSES, PERIOD))
        leaving = []
        for row in bits:
            moves = np.flatnonzero(row)
            moves = np.append(moves, moves[0] + PERIOD)
            leaving.append((moves[np.searchsorted(moves, np.arange(PERIOD))] + 1) % PERIOD)
        phases = list(range(PERIOD))                        # shared by all rows, which keeps them in the processor's cache
        self.leaving = [[phases[k] for k in row.tolist()] for row in leaving]
        self.table = np.stack(leaving, 1).ravel() * CLASSES     # the same by step and class; steps times CLASSES
        self.classes = (mix(np.arange(0x110000, dtype=np.uint64)) % np.uint64(CLASSES)).astype(np.uint8)

    def __missing__(self, char: str) -> list[int]:
        found = self[char] = self.leaving[self.classes[ord(char)]]
        return found

    def ends(self, text: str, start: int = 0) -> np.ndarray:
        """The step at which the walk leaves each character, when it begins at ``start``."""
        at = start % PERIOD
        phases = np.array([at, *[at := leave[at] for leave in map(self.__getitem__, text)]], np.int64)
        return start + np.cumsum(np.diff(phases) % PERIOD)

    def ends_of_all(self, texts: list[str], starts: list[int]) -> list[np.ndarray]:
        """``ends`` of many texts. All walks move on by a character at once, as long as ``NARROW`` texts go on."""
        order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        common = len(texts[order[NARROW - 1]]) if len(texts) >= NARROW else 0
        heads = [texts[k][:common] for k in order]
        sizes = np.array([len(h) for h in heads], np.int64)
        first = np.cumsum(sizes) - sizes
        begin = np.array([starts[k] % PERIOD for k in order], np.int64)
        widths = np.searchsorted(-sizes, -np.arange(common))            # texts that have a character at each place
        column = np.arange(sizes.sum()) - np.repeat(first, sizes)
        place = (np.cumsum(widths) - widths)[column] + np.repeat(np.arange(len(heads)), sizes)
        walked = np.empty(len(place), np.int64)                         # by place, then text
        walked[place] = self.classes[code_points("".join(heads))]
        at, done = begin * CLASSES, 0
        for width in widths.tolist():
            here = walked[done:done + width]
            here += at[:width]
            at = self.table.take(here)
            here[:] = at
            done += width
        phases = walked[place] // CLASSES                               # by text, then place
        before = np.roll(phases, 1)
        before[first[sizes > 0]] = begin[sizes > 0]
        moves = (phases - before) % PERIOD
        found = [np.empty(0, np.int64)] * len(texts)
        for k, head, size in zip(order, first.tolist(), sizes.tolist()):
            found[k] = starts[k] + np.cumsum(moves[head:head + size])
            if len(texts[k]) > size:
                found[k] = np.append(found[k], self.ends(texts[k][size:], int(found[k][-1]) if size else starts[k]))
        return found


@lru_cache(maxsize=1)
def shared_walk() -> Walk:
    return Walk()


@lru_cache(maxsize=64)
def samples(block: int) -> np.ndarray:
    """Sampled steps of a block: all of the first, and of the others as many out of twice the steps each time."""
    if block == 0:
        return np.arange(BITS)
    size = BITS << (block - 1)
    return size + np.sort(np.random.default_rng(block).permutation(size)[:BITS] if size < 1 << 20
                          else np.random.default_rng(block).integers(0, size, BITS))


def blocks_for(steps: int) -> int:
    return max(1, int(-(-steps // BITS) - 1).bit_length() + 1) if steps else 0


@lru_cache(maxsize=64)
def first_samples(blocks: int) -> np.ndarray:
    return np.concatenate([samples(k) for k in range(blocks)])


def fingerprint(text: str, ends: np.ndarray) -> str:
    """Length of the walk and the sampled bits of its blocks, in hexadecimal."""
    steps = int(ends[-1]) if len(ends) else 0
    count = blocks_for(steps)
    if not count:
        return f"{0:010x}"
    at = first_samples(count)
    live = at < steps
    seen = at[live]
    place = np.searchsorted(ends, seen, "right")
    points, seen = code_points(text + "\0" * CONTEXT), seen.astype(np.uint64)
    for k in range(CONTEXT):
        seen = mix(seen + points[place + k] * np.uint64(0x9E3779B97F4A7C15))
    bits = np.zeros(len(at), np.uint8)
    bits[live] = seen & np.uint64(1)
    return f"{steps:010x}" + np.packbits(bits).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of the longer walk on which two fingerprints agree, less what chance agreement explains; 0 to 1."""
    if a == b:
        return 1.0
    steps = int(a[:10], 16), int(b[:10], 16)
    both = min(steps)
    if not both:
        return 0.0
    size = blocks_for(both) * BITS // 8
    differ = np.unpackbits(np.frombuffer(bytes.fromhex(a[10:10 + 2 * size]), np.uint8)
                           ^ np.frombuffer(bytes.fromhex(b[10:10 + 2 * size]), np.uint8)).reshape(-1, BITS)
    alike = 0.0
    for k, row in enumerate(differ):
        live = samples(k) < both
        if live.any():
            first = BITS << (k - 1) if k else 0
            covered = min(both, BITS << k) - first
            alike += covered * (1 - 2 * row[live].mean())
    return float(min(1.0, max(0.0, alike / max(steps))))


def unpacked(marks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the walks, and the sampled bits by block, of fingerprints given as bytes."""
    steps = np.array([int.from_bytes(m[:5], "big") for m in marks], np.int64)
    width = max(map(len, marks), default=5) - 5
    bits = np.frombuffer(b"".join(m[5:].ljust(width, b"\0") for m in marks), np.uint64)
    return steps, bits.reshape(len(marks), width * 8 // BITS, 2)


def agreement(steps: np.ndarray, bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Steps on which pairs of unpacked fingerprints agree, less what chance agreement explains."""
    first_bits = np.packbits(np.tri(BITS + 1, BITS, -1, np.uint8), 1).view(np.uint64)       # masks of the first 0 to BITS bits
    both, alike = np.minimum(steps[a], steps[b]), np.zeros(len(a))
    for k in range(bits.shape[1]):
        first, live = BITS << (k - 1) if k else 0, np.searchsorted(samples(k), both)
        differ = np.bitwise_count((bits[a, k] ^ bits[b, k]) & first_bits[live]).sum(1, dtype=np.int64)
        alike += np.where(live > 0, (np.minimum(both, BITS << k) - first) * (1 - 2 * differ / np.maximum(live, 1)), 0)
    return alike


def likeness_of_all(left: list[str], right: list[str]) -> list[float]:
    """``likeness`` of the fingerprints at each place of two lists."""
    steps, bits = unpacked([bytes.fromhex(m) for m in left + right])
    a = np.arange(len(left))
    b = a + len(left)
    share = agreement(steps, bits, a, b) / np.maximum(1, np.maximum(steps[a], steps[b]))
    return np.where([x == y for x, y in zip(left, right)], 1.0, np.clip(share, 0.0, 1.0)).tolist()


def in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal documents to tasks in ranges of descending keys; each range ends with the first row of the next.

    Columns ``range``, ``guest``, ``id``, ``tie``, ``text``. Ranges hold about equal numbers
    of keys; equal keys are ordered by a hash of the text; rows without key come last."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [k / n for k in range(1, n)], 100 * n)).first()[0] or []
    cuts = sorted(set(cuts))
    bits = len(cuts).bit_length()
    bounds = F.array(*[F.lit(c) for c in cuts], *[F.lit(None).cast("long")] * ((1 << bits) - len(cuts)))

    def place(value: Column) -> Column:
        """How many cuts are at or below the value, by binary search."""
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))]) if bits else F.array().cast("array<int>")
        return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(bounds, at + step - 1) <= value, at + step).otherwise(at))

    rows = rows.withColumn("range", F.coalesce(F.lit(len(cuts)) - place(F.col("id")), F.lit(len(cuts) + 1)))
    heads = {r[0]: r[1] for r in rows.groupBy("range").agg(F.max("id")).collect()}      # one row for each range
    order = sorted(heads)
    before = {r: order[k - 1] for k, r in enumerate(order)}                             # the first row follows the last
    if not order:
        return rows.select("range", F.lit(False).alias("guest"), "id", F.lit(0).cast("long").alias("tie"), "text")
    guest = F.create_map(*[F.lit(x) for r in order for x in (r, before[r])])
    head = F.create_map(*[F.lit(x) for r in order if heads[r] is not None for x in (r, heads[r])]) \
        if any(h is not None for h in heads.values()) else None
    leads = F.col("id").isNull() if head is None else F.col("id").eqNullSafe(F.try_element_at(head, F.col("range")))
    targets = F.when(leads, F.array(F.struct(F.col("range").alias("r"), F.lit(False).alias("g")),
                                    F.struct(guest[F.col("range")].alias("r"), F.lit(True).alias("g")))) \
        .otherwise(F.array(F.struct(F.col("range").alias("r"), F.lit(False).alias("g"))))
    rows = rows.select(F.explode(targets).alias("t"), "id", F.xxhash64("text").alias("tie"), "text")
    rows = rows.select(F.col("t.r").alias("range"), F.col("t.g").alias("guest"), "id", "tie", "text")
    return rows.repartition("range").sortWithinPartitions("range", "guest", F.desc_nulls_last("id"), "tie")


def fingerprint_with_edit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare.

    The edited form has its last half (rounded down) replaced by as many characters
    from the start of the next document in descending order of keys; the first
    follows the last. Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to that of the edited
    text, ``near_edited``, and of the next document, ``near_next``.

    Null texts count as empty. Rows that repeat a key follow each other by a hash of
    their text; rows without key come last. Other columns are left out."""
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("n_chars", T.LongType()),
                           *(T.StructField(n, T.StringType()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                           T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, last = shared_walk(), []
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece["text"].to_pylist()
                ends = walk.ends_of_all(texts, [0] * len(texts))
                rows = last + list(zip(*(piece[c].to_pylist() for c in ("range", "guest", "id")), texts, ends,
                                       map(fingerprint, texts, ends)))
                last = rows[-1:]
                pairs = [(row, after) for row, after in pairwise(rows) if row[0] == after[0] and not row[1]]
                kept = [len(row[3]) - len(row[3]) // 2 for row, _ in pairs]
                added = [after[3][:len(row[3]) // 2] for row, after in pairs]
                edited = [row[3][:n] + new for (row, _), n, new in zip(pairs, kept, added)]
                ends = walk.ends_of_all(added, [int(row[4][n - 1]) if n else 0 for (row, _), n in zip(pairs, kept)])
                edited_marks = [fingerprint(new, np.append(row[4][:n], end))
                                for new, (row, _), n, end in zip(edited, pairs, kept, ends)]
                marks = [row[5] for row, _ in pairs]
                columns = ([row[2] for row, _ in pairs], [len(row[3]) for row, _ in pairs],
                           [hashlib.sha256(new.encode()).hexdigest() for new in edited], marks, edited_marks,
                           likeness_of_all(marks, edited_marks), likeness_of_all(marks, [after[5] for _, after in pairs]))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (
                    pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2))], schema.names)

    return in_order(docs, key, text).mapInArrow(run, schema)


def alike_pairs(marks: list[bytes], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of fingerprints, given as bytes, reach the threshold of ``likeness``."""
    steps, bits = unpacked(marks)
    good = np.zeros(len(left), bool)
    for start in range(0, len(left), PAIRS):
        a, b = left[start:start + PAIRS], right[start:start + PAIRS]
        good[start:start + PAIRS] = agreement(steps, bits, a, b) >= threshold * np.maximum(steps[a], steps[b]) - 1e-6
    return good


def link_edited_copies(marks: DataFrame, key: str = "doc_id", mark: str = "fingerprint", threshold: float = 0.8,
                       band_bits: int = 16) -> DataFrame:
    """Add ``class_id``, the least key among all near copies a document is connected to, by its fingerprint.

    Bands are stretches of sampled bits of a walk's two last full blocks. All different
    fingerprints that share a band are compared, those of a large band in tiles, and
    linked if their likeness reaches the threshold; links then form classes. Pairs never
    become rows. Rows without key have the class of an equal fingerprint, if any. Only
    fingerprints that are repeated or linked are looked up at the end; others have their own key."""

    @F.udf("array<string>")
    def bands(value: str) -> list[str]:
        full = max(1, int(int(value[:10], 16) // BITS).bit_length())
        width = band_bits // 4
        return [f"{block}:{k}:{value[10 + block * 32 + k:][:width]}" for block in range(max(0, full - 2), full)
                for k in range(0, 32, width)] if len(value) > 10 else []

    def compare(rows: pa.Table) -> pa.RecordBatch:
        tile = np.stack([rows[c].to_numpy() for c in ("band", "i", "j")], 1)
        part, id_ = rows["part"].to_numpy(), rows["id"].to_numpy()
        starts = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]).any(1)))
        sizes = np.diff(np.append(starts, len(id_)))
        after = np.repeat(starts + sizes, sizes) - np.arange(len(id_)) - 1
        left, right = np.repeat(np.arange(len(id_)), after), spread(np.arange(len(id_)) + 1, after)
        apart = (tile[left, 1] == tile[left, 2]) | (part[left] != part[right])
        left, right = left[apart], right[apart]
        good = alike_pairs(rows["bits"].to_pylist(), left, right, threshold)
        label = least_connected(left[good], right[good], len(id_))
        linked = np.flatnonzero(label != np.arange(len(id_)))
        return pa.RecordBatch.from_arrays([pa.array(id_[linked]), pa.array(id_[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                                         # the open tile at the end
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                rows = pa.Table.from_batches([batch.slice(start, TILE)])
                rows = pa.concat_tables([held, rows]) if held else rows
                tile = np.stack([rows[c].to_numpy() for c in ("band", "i", "j")], 1)
                last = int(np.append(0, np.flatnonzero((tile[1:] != tile[:-1]).any(1)) + 1)[-1])
                if last:
                    yield compare(rows.slice(0, last))
                held = rows.slice(last)
        if held:
            yield compare(held)

    rows = marks.groupBy(F.unhex(mark).alias("bits")).agg(
        F.min(key).cast("long").alias("id"), (F.count("*") > 1).alias("repeated")).filter("id is not null")
    text = F.lower(F.hex("bits"))
    rows = materialize(rows.select("id", "repeated", "bits", F.transform(bands(text), lambda b: F.xxhash64(b)).alias("bands")), "marks")
    large = (rows.select(F.explode("bands").alias("band")).groupBy("band").count().filter(F.col("count") > TILE)
             .select("band", F.ceil(F.col("count") / TILE).cast("int").alias("parts")))
    tiles = rows.select("id", "bits", F.explode("bands").alias("band")).join(F.broadcast(large), "band", "left")
    tiles = tiles.withColumn("parts", F.coalesce("parts", F.lit(1)))
    tiles = tiles.withColumn("part", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
    tiles = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id", "bits")
    tiles = tiles.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "id")
    linked = components(tiles.mapInArrow(run, "a long, b long"))
    named = rows.join(linked, rows.id == linked.node, "left").filter("repeated or component is not null").select(
        text.alias("_mark"), F.coalesce("component", "id").alias("_class"))
    return marks.join(named, F.col(mark) == F.col("_mark"), "left").withColumn(
        "class_id", F.coalesce("_class", F.col(key).cast("long"))).drop("_mark", "_class")
