"""Join documents whose word shingles overlap, by prefixes of min-hash sequences.

Min-hash signatures are sorted into a forest of prefix tries. Texts that are alike
share a long prefix in some tree; the prefix asked for is shortened until the target
recall. Texts connected by shared prefixes form a candidate group, and inside each
group the exact Jaccard similarity of every two texts is computed.

Documents with equal texts are one node from the start. Pairs never become rows:
tasks hold a group, or a tile of a large one, and return one row per text with
its number of links and the least text it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.components import components
from geoweave.llm.forest import candidate_links
from geoweave.llm.text import mix, pieces, shingle_hashes, string_column, word_hashes
from geoweave.session import materialize

#: Text in one part of a large group, and counters held at once; both only bound memory.
PART_BYTES = 2_000_000
COUNTERS = 4_000_000


def tree_labels(column: pa.Array, size: int, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """One-byte min-hashes of all trees, end to end, for every text with words, and which rows those are."""
    shingles, rows = shingle_hashes(*word_hashes(column), size)
    filled = np.flatnonzero(np.diff(rows))
    labels = np.zeros((len(filled), trees * depth), np.uint8)
    if len(filled):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, seed in enumerate(mix(np.arange(1, trees * depth + 1, dtype=np.uint64))):
            shuffled = (short ^ np.uint32(seed & np.uint64(0xFFFFFFFF))) * np.uint32(int(seed >> np.uint64(32)) | 1)
            labels[:, k] = mix(np.minimum.reduceat(shuffled, rows[filled]).astype(np.uint64)) >> np.uint64(56)
    return labels, filled


def text_digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def sign(docs: DataFrame, key: str, text: str, size: int, trees: int, depth: int) -> DataFrame:
    """Digest of each document's text and its labels in all trees; a text without words has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                found, filled = tree_labels(piece.column(text), size, trees, depth)
                labels = [b""] * piece.num_rows
                for k, label in zip(filled.tolist(), found):
                    labels[k] = label.tobytes()
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("id", "copy", "bytes")), pa.array(labels, pa.binary())],
                                                 ["id", "copy", "bytes", "labels"])

    rows = docs.select(F.col(key).cast("long").alias("id"), text_digest(text).alias("copy"),
                       F.octet_length(text).cast("long").alias("bytes"), text)
    return rows.mapInArrow(run, "id long, copy binary, bytes long, labels binary")


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of stretches of the given sizes, end to end."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def links(shingles: np.ndarray, member: np.ndarray, n: int, part: np.ndarray, cross: np.ndarray,
          threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members whose distinct shingles have at least the threshold's Jaccard similarity.

    Counts common shingles through an inverted list, for as many members at once
    as the counters allow. Members marked ``cross`` pair only with other parts."""
    order = np.lexsort((member, shingles))
    shingles, member = shingles[order], member[order]
    first = np.ones(len(member), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (member[1:] != member[:-1])
    shingles, member = shingles[first], member[first]
    sizes = np.bincount(member, minlength=n)
    ends = np.searchsorted(shingles, shingles, "right")     # of each shingle's list of members
    after = ends - np.arange(len(member)) - 1               # members behind this one in the list
    by_member = np.argsort(member, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    work = np.concatenate([[0], np.cumsum(after[by_member])])[bounds]
    left, right, start = [], [], 0
    while start < n:
        stop = int(np.searchsorted(work, work[start] + COUNTERS, "right")) - 1
        stop = max(start + 1, min(stop, start + max(1, COUNTERS // n), n))
        at = by_member[bounds[start]:bounds[stop]]
        others = member[spread(at + 1, after[at])]
        pairs = (np.repeat(member[at], after[at]) - start) * n + others
        common = np.bincount(pairs, minlength=(stop - start) * n)
        found = np.flatnonzero(common)
        a, b, common = found // n + start, found % n, common[found]
        good = (common >= threshold * (sizes[a] + sizes[b] - common) - 1e-9) & (~cross[a] | (part[a] != part[b]))
        left.append(a[good])
        right.append(b[good])
        start = stop
    return np.concatenate(left), np.concatenate(right)


def least_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n members, the least one it is connected to through the pairs."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def verify(tiles: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links of each text within its tile; rows of a tile arrive together and in order of their node."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        tile = np.stack([rows[c].to_numpy() for c in ("component", "i", "j")], 1)
        part, node = rows["part"].to_numpy(), rows["node"].to_numpy()
        new = np.ones(len(node), bool)
        new[1:] = (tile[1:] != tile[:-1]).any(1)
        group = np.cumsum(new)
        found = [shingle_hashes(*word_hashes(c), size) for c in rows["text"].chunks]
        counts = np.concatenate([np.diff(r) for _, r in found])
        member = np.repeat(np.arange(len(node)), counts)
        shingles = mix(np.concatenate([s for s, _ in found]) ^ mix(group.astype(np.uint64))[member])
        a, b = links(shingles, member, len(node), part, tile[:, 1] != tile[:, 2], threshold)
        label = least_connected(a, b, len(node))
        n_links = np.bincount(a, minlength=len(node)) + np.bincount(b, minlength=len(node))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[label]), pa.array(n_links)],
                                          ["node", "least", "n_links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_held, last = [], 0, None                 # whole tiles, and the open one at the end
        for batch in batches:
            for piece in pieces(batch, "text"):
                start, sizes = 0, np.diff(string_column(piece.column("text"))[1]).tolist()
                for k, row in enumerate(zip(*(piece.column(c).to_pylist() for c in ("component", "i", "j", "node")))):
                    if row == last:                         # the same text and id again
                        held.append(piece.slice(start, k - start))
                        start = k + 1
                    elif last and row[:3] != last[:3] and size_held > PART_BYTES:
                        held.append(piece.slice(start, k - start))
                        yield compare(pa.Table.from_batches(held))
                        held, size_held, start = [], 0, k
                    size_held += sizes[k]
                    last = row
                held.append(piece.slice(start))
        if any(h.num_rows for h in held):
            yield compare(pa.Table.from_batches(held))

    return tiles.mapInArrow(run, "node long, least long, n_links long")


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                         threshold: float = 0.8, trees: int = 40, depth: int = 10, recall: float = 0.999) -> DataFrame:
    """One row per document: ``id``, ``copy``, ``class_id``, ``n_links`` and ``first``.

    ``class_id`` is the least id among all documents connected to this one by
    links; ``n_links`` counts the different texts with at least ``threshold``
    Jaccard similarity of ``size``-word shingles to this one's. ``copy`` is a digest
    of the text. ``first`` marks the document to keep of each class: the one with
    the least id among those with the class's first text; rows that repeat both
    its id and text are all marked.

    Equal texts are copies, which belong to one class without counting as links;
    null and empty texts are equal. A text of fewer words than a shingle has one
    shingle of all its words, one without words has no links. Documents without
    id are linked, but don't name a class unless no member has an id."""
    signed = materialize(sign(docs, key, text, size, trees, depth), "signed")
    nodes = signed.groupBy("copy").agg(F.min("id").alias("first_id"), F.first("bytes").alias("bytes"),
                                         F.first("labels").alias("labels"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    candidates = components(candidate_links(nodes.select("node", "labels"), threshold, trees, depth, recall))

    rows = nodes.select("copy", "first_id", "node", "bytes").join(candidates, "node")
    texts = docs.select(F.col(key).cast("long").alias("id"), text_digest(text).alias("copy"), F.col(text).alias("text"))
    texts = texts.join(rows, "copy").filter(F.col("id").eqNullSafe(F.col("first_id")))
    sizes = rows.groupBy("component").agg(F.ceil(F.sum("bytes") / PART_BYTES).cast("int").alias("parts"))
    texts = texts.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = texts.select("component", "node", "part", "text", other.alias("other"))
    tiles = tiles.select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                         "part", "node", "text")
    tiles = tiles.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "node")
    linked = materialize(verify(tiles, size, threshold), "links")

    classes = components(linked.select(F.col("node").alias("a"), F.col("least").alias("b")))
    members = (nodes.select("copy", "first_id", "node")
               .join(linked.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
               .join(classes, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    named = members.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("r"))
    members = members.join(named, "component").select(
        "copy", F.col("r.first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("node") == F.col("r.node")).alias("leads"))
    return signed.select("id", "copy").join(members, "copy").select(
        "id", "copy", "class_id", "n_links",
        (F.col("leads") & F.col("id").eqNullSafe(F.col("class_id"))).alias("first"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the first document of each class of near duplicates, with all its columns.

    Only the list of rows to drop is joined with the documents. Of rows that repeat
    both id and text one stays. ``options`` go to ``link_near_duplicates``."""
    def row_key(id_: Column, copy: Column) -> Column:
        return F.concat(F.hex(copy), F.lit(":"), F.coalesce(id_.cast("string"), F.lit("")))

    found = link_near_duplicates(docs, key, text, **options)
    found = materialize(found.select(row_key(F.col("id"), F.col("copy")).alias("row_key"), "first"), "classes")
    this_row = row_key(docs[key].cast("long"), text_digest(text))
    later = found.filter(~F.col("first"))
    kept = docs.join(later, this_row == later.row_key, "left_anti")
    repeated = found.filter("first").groupBy("row_key").count().filter("count > 1").select("row_key")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, this_row == repeated.row_key, "left_anti")
    return once.unionByName(kept.join(repeated, this_row == repeated.row_key, "left_semi").dropDuplicates([key, text]))
