"""Trie of conversations against a brute-force version, over made-up turns."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from geoweave.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, ids=()):
    chats = {c: [] for c in ids}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            chats.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in chats.items()}
    members = {}
    for c, path in chats.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(inside) if chats[c] == node)
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                 sum(n[:-1] == node for n in below if n != node),
                 sum(all(m[:-1] != n or m == n for m in members) for n in below),
                 sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 20])
def test_nodes_equal_brute_force(spark, rng, shard_turns):
    rows = []
    for c in rng.sample(range(-50, 9000), 150):
        for turn in range(rng.choice([1, 2, 2, 3, 5, 12])):
            text = rng.choice(["hi there", "hi there", "hi there", "", None, "a b\tc\n", "  x"])
            rows.append((c, turn if turn else None, rng.choice(["user", "user", None]), text, "x"))
    rows += [(None, 1, "user", "no id", "x")]
    ids = [c for c, *_ in rows if c is not None][:5] + [9001, 9002]
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(7),
                                   spark.createDataFrame([(c,) for c in ids], "conv_id long"),
                                   shard_turns=shard_turns).collect()
    assert len(got) == len(expected(rows, ids))
    assert {tuple(r) for r in got} == expected(rows, ids)


def test_long_copies_and_repeated_turns(spark):
    rows = [(c, turn, "user", f"t{turn}", "x") for c in (3, 1, 2) for turn in range(300)]
    rows += [(4, 0, "user", "t0", "x")] * 2
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == expected(rows)


def test_no_conversations(spark):
    assert not prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count()


def test_closing_parentheses(rng):
    steps = [1]
    while steps[-1] == 1 or sum(steps):
        steps.append(rng.choice([1, -1]) if len(steps) < 500 and sum(steps) > 1 else 1 if len(steps) < 400 else -1)
    opens = [k for k, s in enumerate(steps) if s == 1]
    stack, want = [], {}
    for k, s in enumerate(steps):
        if s == 1:
            stack.append(k)
        else:
            want[stack.pop()] = k
    assert prefix_trie.closing(np.array(steps), np.array(opens)).tolist() == [want[k] for k in opens]
