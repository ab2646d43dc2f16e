"""Sorted prefix tries against a comparison of all labels, and the choice of the prefix length."""

from __future__ import annotations

import pytest

from geoweave.llm import forest
from geoweave.llm.components import components


@pytest.mark.parametrize("coalesce", ["true", "false"])          # few partitions, or subtrees over several
def test_texts_that_share_a_prefix_are_connected(spark, rng, coalesce):
    trees, depth = 3, 6
    labels = {k: bytes(rng.choice((1, 1, 2, 3, 200)) for _ in range(trees * depth)) for k in range(150)} | {200: b""}
    labels |= {k: labels[3] for k in range(300, 340)}
    shortest = forest.shortest_prefix(0.975, trees, depth, 0.999)
    assert shortest == 4 and forest.shortest_prefix(0.8, 40, 10, 0.999) == 8
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in labels.items()], "node long, labels binary")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        found = {r.node: r.component for r in components(forest.candidate_links(df, 0.975, trees, depth, 0.999)).collect()}
    finally:
        spark.conf.set(setting, before)
    want = {k: k for k in labels}
    for _ in labels:
        least = {}
        for k, v in labels.items():
            for t in range(trees if v else 0):
                key = t, v[t * depth:t * depth + shortest]
                least[key] = min(least.get(key, k), want[k])
        new = {k: min([want[k], *(least[t, v[t * depth:t * depth + shortest]] for t in range(trees if v else 0))])
               for k, v in labels.items()}
        if new == want:
            break
        want = new
    assert {k: found.get(k, k) for k in labels} == want and len(set(want.values())) > 5


def test_prefix_is_shortened_until_the_target_recall(spark):
    def length(reached: list[list[int]]) -> int:
        rows = [(k, r) for k, reaches in enumerate(reached) for r in reaches]
        return forest.prefix_for_recall(spark.createDataFrame(rows, "a long, reach int"), 10, 6, 0.99)

    close = [[10] * 5] * 500
    assert length(close) == 10
    assert length(close + [[10, 8, 8, 8]] * 60) == 8              # many meet in one tree only until 8
    assert length(close + [[7]] * 60) == 10 and length([[10] * 5] * 20) == 6
    assert length([[10, 6, 6]] * 300) == 6
