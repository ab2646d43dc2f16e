"""Shared beginnings of conversations, as a trie over their turns.

Conversations that begin with the same turns repeat the same tokens. Each node of
the trie is a distinct beginning; it tells how many conversations start with it
and how many tokens need not be stored or computed again if it is kept once.

Every turn is reduced to a digest, every conversation to the digests of its
turns in order, and conversations are sorted by them over the whole cluster. A
task cuts its range into shards of bounded size and writes each shard's trie as
balanced parentheses, one pair for each node. The closing parenthesis is found
over blocks that know their least excess, and it delimits the subtree: the number of
leaf pairs ``()`` before two positions gives the leaves between them, and a
running sum gives the savings. Only the nodes on a shard's first and last path can
continue in a neighbouring shard. These spines are merged afterwards; there are
at most two paths for each shard. Many conversations with one first turn, or
with all turns equal, are thus spread over tasks like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.text import string_column
from geoweave.session import materialize

DIGEST_BYTES = 16
#: Turns in a shard, which bounds a task's memory; one conversation is never cut.
SHARD_TURNS = 1 << 20
#: Conversation ids in one piece of a spine node's list.
IDS_PER_PIECE = 1 << 16
#: Conversations that are added to a shard at a time.
SLICE_ROWS = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART = ("shard long, no long, up long, spine boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, words long, key binary, "
        "parent_key binary, first_end long, ends binary")
MERGED = ("shard long, no long, leading boolean, key binary, conv_id long, depth long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: the digests of its turns end to end, and the words of each turn.

    Only digests and counts are shuffled, no texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), 1, 2 * DIGEST_BYTES)
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                          F.col("turns.words").alias("words"))


def closing(steps: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each of ``opens``; ``steps`` holds 1 to open and -1 to close.

    Blocks of 1, 2, 4, ... positions keep their least excess. A search climbs
    over blocks that stay above the wanted excess, then descends into the first
    that reaches it; all searches take each step together."""
    excess = np.cumsum(steps, dtype=np.int64)
    size = 1 << int(len(steps)).bit_length()
    least = np.full(2 * size, np.iinfo(np.int64).min)
    least[size:size + len(steps)] = excess
    for level in (1 << k for k in range(size.bit_length() - 2, -1, -1)):
        least[level:2 * level] = np.minimum(least[2 * level:4 * level:2], least[2 * level + 1:4 * level:2])
    wanted = excess[opens] - 1
    at = size + opens + 1
    rest = np.arange(len(opens))
    while len(rest):                                             # climb
        rest = rest[least[at[rest]] > wanted[rest]]
        after = at[rest] + 1
        at[rest] = after // (after & -after)
    rest = np.flatnonzero(at < size)
    while len(rest):                                             # descend
        left = 2 * at[rest]
        at[rest] = left + (least[left] > wanted[rest])
        rest = rest[at[rest] < size]
    return at - size


def range_least(values: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Least value of each non-empty range."""
    out = np.empty(len(first), values.dtype)
    power = np.frexp((stop - first).astype(float))[1] - 1
    for k in range(int(power.max(initial=-1)) + 1):
        here = np.flatnonzero(power == k)
        out[here] = np.minimum(values[first[here]], values[stop[here] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


def shared_turns(path: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Number of leading turns that each conversation shares with the one before it."""
    starts = np.cumsum(depth) - depth
    before = np.concatenate([[0], depth[:-1]])
    common = np.minimum(depth, before)
    row = np.repeat(np.arange(len(depth)), common)
    k = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    here, there = starts[row] + k, starts[row - 1] + k
    differs = np.flatnonzero((path[here] != path[there]).any(axis=1))
    rows, first = np.unique(row[differs], return_index=True)
    common[rows] = k[differs[first]]
    return common


def shard_nodes(conv: np.ndarray, path: np.ndarray, words: np.ndarray,
                depth: np.ndarray, ids_per_piece: int = IDS_PER_PIECE) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Nodes of one shard of sorted conversations, and the pieces of its spine nodes' lists."""
    rows, shared = len(conv), shared_turns(path, depth)
    moves = np.empty(2 * rows + 2, np.int64)
    moves[0], moves[-1] = 1, depth[-1] + 1                       # the root is opened first and closed last
    moves[1:-1:2], moves[2:-1:2] = np.concatenate([[0], depth[:-1]]) - shared, depth - shared
    steps = np.repeat(np.where(np.arange(len(moves)) % 2, -1, 1).astype(np.int8), moves)
    reached = np.cumsum(moves)[:-1][2::2]                        # symbols written once a conversation's turns are open
    opens = np.flatnonzero(steps == 1)
    closes = closing(steps, opens)

    n = len(opens)
    first, stop = np.searchsorted(reached, opens + 1), np.searchsorted(reached, closes, "right")
    new = depth - shared
    level = np.concatenate([[0], np.arange(n - 1) - np.repeat(np.cumsum(new) - new, new) + np.repeat(shared, new) + 1])
    starts = np.cumsum(depth) - depth
    last_words = np.concatenate([[0], words[starts[first[1:]] + level[1:] - 1]])
    order = np.lexsort((np.arange(n), level))
    keys = level[order] * n + order
    parent = order[np.searchsorted(keys, (level[1:] - 1) * n + np.arange(1, n)) - 1]
    parent = np.concatenate([[-1], parent]).astype(np.int64)

    spine = (first == 0) | (stop == rows)
    inner = ~spine
    leaf_pair = np.concatenate([[0], np.cumsum((steps[opens + 1] == -1) & inner)])
    savings = np.concatenate([[0], np.cumsum(np.where(inner, (stop - first - 1) * last_words, 0))])
    end = np.arange(n) + (closes - opens + 1) // 2
    least = range_least(conv, first, stop)
    out = pd.DataFrame({
        "shard": conv[0], "no": np.arange(n), "up": parent, "spine": spine, "conv_id": least, "depth": level,
        "parent_conv_id": least[parent], "n_convs": stop - first,
        "n_children": np.bincount(parent[1:][inner[1:]], minlength=n), "n_leaves": leaf_pair[end] - leaf_pair[:n],
        "saved_tokens": savings[end] - savings[:n], "words": last_words})

    # Conversations that end at a node are its first ones, and their paths are equal.
    last = np.flatnonzero(np.concatenate([(shared[1:] < depth[1:]) | (depth[1:] != depth[:-1]), [True]]))
    run_stop = last[np.searchsorted(last, np.arange(rows))] + 1
    digests, pieces = np.full(n, NO_ENDS, object), []
    text = conv.astype(str)
    for v in np.flatnonzero(depth[first] == level):
        if inner[v]:
            digests[v] = hashlib.sha256(",".join(text[first[v]:run_stop[first[v]]]).encode()).hexdigest()
        else:
            pieces += [(v, k, min(k + ids_per_piece, run_stop[first[v]]))
                       for k in range(first[v], run_stop[first[v]], ids_per_piece)]
    out["ends_sha256"] = digests

    names = np.full(n, None, object)
    for v in np.flatnonzero(spine):                              # parents come first
        turn = path[starts[first[v]] + level[v] - 1].tobytes() if v else b""
        names[v] = hashlib.sha256((names[parent[v]] if v else b"") + turn).digest()
    out["key"], out["parent_key"] = names, np.where(spine & (parent >= 0), names[parent], None)
    lists = pd.DataFrame({"key": names[[v for v, _, _ in pieces]] if pieces else [],
                          "first_end": [conv[a] for _, a, _ in pieces],
                          "ends": [",".join(text[a:b]).encode() for _, a, b in pieces]})
    return out, lists


def build_shards(batches: Iterator[pa.RecordBatch], schema: pa.Schema, shard_turns: int) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        conv, path, words, depth = (np.concatenate(x) for x in zip(*held))
        for rows in shard_nodes(conv, path.reshape(-1, 2), words, depth):
            table = pa.table([pa.array(rows[f.name], f.type, from_pandas=True) if f.name in rows
                              else pa.nulls(len(rows), f.type) for f in schema], schema=schema)
            yield from table.to_batches(max_chunksize=1 << 16)

    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            data, offsets = string_column(part.column("path"))
            held.append((part.column("conv_id").to_numpy(), np.frombuffer(data.tobytes(), np.uint64),
                         part.column("words").flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                         np.diff(offsets) // DIGEST_BYTES))
            turns += len(data) // DIGEST_BYTES + part.num_rows
            if turns >= shard_turns:
                yield from flush()
                held, turns = [], 0
    if held:
        yield from flush()


def merge_spines(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the nodes that several shards share, then the totals of their subtrees, deepest first."""
    held = [p for p in parts if len(p)]
    if not held:
        return
    rows = pd.concat(held, ignore_index=True)
    rows["leading"] = ~rows["key"].duplicated()
    nodes = rows.groupby("key", sort=False).agg(
        conv_id=("conv_id", "min"), depth=("depth", "first"), parent_key=("parent_key", "first"),
        words=("words", "first"), **{c: (c, "sum") for c in COUNTS})
    up = nodes.index.get_indexer(nodes["parent_key"])
    values = {c: nodes[c].to_numpy(np.int64).copy() for c in COUNTS}
    np.add.at(values["n_children"], up[up >= 0], 1)
    own = {"n_leaves": (values["n_children"] == 0).astype(np.int64),
           "saved_tokens": (values["n_convs"] - 1) * nodes["words"].to_numpy(np.int64)}
    depth = nodes["depth"].to_numpy()
    order = np.argsort(-depth, kind="stable")
    for layer in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        below = layer[up[layer] >= 0]
        for c, sums in own.items():
            values[c][layer] += sums[layer]
            np.add.at(sums, up[below], sums[below])
    merged = nodes[["conv_id", "depth"]].assign(**values)
    merged["parent_conv_id"] = pd.array(nodes["conv_id"].to_numpy()[up], "Int64")
    merged.loc[up < 0, "parent_conv_id"] = pd.NA
    yield rows[["shard", "no", "leading", "key"]].join(merged, on="key")[
        ["shard", "no", "leading", "key", "conv_id", "depth", "parent_conv_id", *COUNTS]]


def list_digests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's list, whose pieces arrive in order; only the running digest is kept."""
    key, state = None, None
    for part in parts:
        for name, piece in zip(part["key"], part["ends"]):
            if name != key:
                if state:
                    yield pd.DataFrame({"key": [key], "ends_sha256": [state.hexdigest()]})
                key, state = name, hashlib.sha256()
            else:
                state.update(b",")
            state.update(piece)
    if state:
        yield pd.DataFrame({"key": [key], "ends_sha256": [state.hexdigest()]})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; those with equal ``turn`` have a
    fixed order. Null roles and texts count as empty. ``conversations`` (conv_id) adds
    conversations without turns, which belong to the root only. Rows without
    conv_id are left out; other columns are ignored; repeated turns are turns of
    their own. Empty tables give no rows, not even a root.

    Returns the smallest ``conv_id`` that starts so, ``depth`` in turns, the
    parent's ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` of the subtree, ``saved_tokens``: words that the subtree's nodes
    repeat, and ``ends_sha256`` of the sorted ids of conversations that end there."""
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, conversations), "paths")
    schema = pa.schema([(f.name, {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(),
                                  "binary": pa.binary()}[f.dataType.typeName()])
                        for f in spark.createDataFrame([], PART).schema])
    parts = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .mapInArrow(lambda batches: build_shards(batches, schema, shard_turns), PART), "shards")
    spines = parts.filter("spine").select("shard", "no", "key", "parent_key", "conv_id", "depth", "words", *COUNTS)
    merged = materialize(spines.coalesce(1).mapInPandas(merge_spines, MERGED), "spines")
    ends = (parts.filter("ends is not null").select("key", "first_end", "ends").repartition("key")
            .sortWithinPartitions("key", "first_end").mapInPandas(list_digests, "key binary, ends_sha256 string"))

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    inner = parts.filter("not spine")
    tops = merged.select("shard", F.col("no").alias("up"), F.col("conv_id").alias("top"))
    below = (inner.join(tops, ["shard", "up"], "left")
             .withColumn("parent_conv_id", F.coalesce("top", "parent_conv_id")))
    shared = merged.filter("leading").join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    return below.select(columns).unionByName(shared.select(columns))
