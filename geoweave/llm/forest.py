"""A forest of prefix tries over min-hash signatures, kept as sorted tables.

Each tree gives a text a label, a sequence of one-byte min-hashes. Once the labels of
a tree are sorted, texts below one node of its trie stand next to each other, and the
prefix that two neighbours share says how deep they part. Sorting is by range over the
whole forest, so that no subtree, however large, has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.session import materialize


def shortest_prefix(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Longest prefix that two texts at the threshold share in some tree with the target probability."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shared_prefix(tree: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Length of the prefix that each label shares with the next one; 0 in different trees."""
    equal = labels[1:] == labels[:-1]
    length = np.where(equal.all(1), labels.shape[1], np.argmin(equal, 1))
    return np.where(tree[1:] == tree[:-1], length, 0)


def sorted_tries(labels: DataFrame, trees: int, depth: int, shortest: int) -> DataFrame:
    """Neighbours in the sorted tries: ``a``, the one before it ``b``, the length of their ``shared`` prefix.

    ``reach`` is the longest prefix that ``a`` shares with any text of the tree. Rows that reach less than
    ``shortest`` are left out. ``labels`` has ``node`` and ``labels``, the labels of all trees end to end."""
    rows = labels.filter(F.octet_length("labels") > 0).select("node", "labels", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    rows = rows.select("tree", F.expr(f"substring(labels, tree * {depth} + 1, {depth})").alias("label"), "node")
    rows = rows.repartitionByRange("tree", "label").sortWithinPartitions("tree", "label", "node")

    def table(tree: np.ndarray, label: np.ndarray, a: np.ndarray, b: np.ndarray, shared: np.ndarray, reach: np.ndarray,
              end: bool) -> pa.RecordBatch:
        """Neighbours, or the first or last row of a partition with its label."""
        names = pa.array([x.tobytes() for x in label] if end else [None] * len(a), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), names, pa.array(a), pa.array(b),
                                           pa.array(shared, pa.int32()), pa.array(reach, pa.int32())],
                                          ["tree", "label", "a", "b", "shared", "reach"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(1, np.int32)
        held = None                                     # the last row, whose next neighbour isn't known yet
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, node = batch.column("tree").to_numpy(), batch.column("node").to_numpy()
            label = np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint8).reshape(-1, depth)
            if held is None:
                yield table(tree[:1], label[:1], node[:1], node[:1], none, none, True)
                before, previous = 0, node[0]
            else:
                tree, label, node = (np.concatenate(x) for x in zip(held, (tree, label, node)))
            after = shared_prefix(tree, label)
            shared = np.concatenate([[before], after])
            others = np.concatenate([[previous], node[:-1]])
            reach = np.maximum(shared[:-1], after)
            kept = np.flatnonzero(reach >= shortest)
            yield table(tree[kept], label[kept], node[kept], others[kept], shared[kept], reach[kept], False)
            held, before, previous = (tree[-1:], label[-1:], node[-1:]), int(shared[-1]), others[-1]
        if held is not None:
            tree, label, node = held
            yield table(tree, label, node, np.array([previous]), np.array([before]), np.array([before]), False)
            yield table(tree, label, node, node, none, none, True)

    return rows.mapInArrow(run, "tree int, label binary, a long, b long, shared int, reach int")


def prefix_for_recall(neighbours: DataFrame, depth: int, shortest: int, recall: float) -> int:
    """Shorten the prefix from ``depth`` until few enough texts with a partner can have been missed.

    Texts that meet a partner in one tree only (n1) and in two trees (n2) tell how many met none:
    about n1² / (2 n2). Texts that meet by chance add to n1, which can only make the prefix shorter.
    Where too few texts have met to tell a share that small, the shortest prefix is taken."""
    lengths = range(shortest, depth + 1)
    met = neighbours.groupBy("a").agg(*[F.count_if(F.col("reach") >= n).alias(f"n{n}") for n in lengths])
    counts = met.agg(*[F.count_if(F.col(f"n{n}") >= 1 if k == 0 else F.col(f"n{n}") == k).alias(f"n{n}_{k}")
                       for n in lengths for k in range(3)]).first()
    for length in reversed(lengths):
        found, once, twice = (counts[f"n{length}_{k}"] for k in range(3))
        missed = once * max(once - 1, 0) / (2 * (twice + 1))
        if found * (1 - recall) >= 1 and missed <= (1 - recall) * (found + missed):
            return length
    return shortest


def candidate_links(labels: DataFrame, threshold: float, trees: int, depth: int, recall: float) -> DataFrame:
    """Edges ``a``, ``b`` that connect all texts which share a long enough prefix in some tree.

    Prefixes are never shortened below the length at which even pairs at the threshold reach the target recall."""
    shortest = shortest_prefix(threshold, trees, depth, recall)
    rows = materialize(sorted_tries(labels, trees, depth, shortest), "tries")
    neighbours = rows.filter("label is null")
    length = prefix_for_recall(neighbours, depth, shortest, recall)
    # Two rows per partition, so that subtrees that go on in the next partition stay whole.
    ends = rows.filter("label is not null").withColumn("before", F.lag(F.struct("tree", "label", "a")).over(
        Window.orderBy("tree", "label", "a")))
    same = (F.col("before.tree") == F.col("tree")) & (F.expr(f"substring(before.label, 1, {length}) = substring(label, 1, {length})"))
    return neighbours.filter(F.col("shared") >= length).select("a", "b").unionByName(
        ends.filter(same).select("a", F.col("before.a").alias("b")))
