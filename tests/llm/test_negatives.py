import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import negatives


def plain_search(rows, step, positives=5, kept=3):
    """Every anchor against every row."""
    usable = {}
    for i, label, vector in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or 0, [math.floor(256 * (x or 0)) if math.isfinite(x or 0) else 0 for x in r[2] or []])):
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor, (label, v) in usable.items():
        if anchor % step:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != anchor)
        for p, positive, _ in [x for x in scores if x[2] == label][:positives]:
            found = [x for x in scores if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:kept]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(found, 1)]
    return sorted(out)


def mined(docs, step):
    return sorted(tuple(r) for r in negatives.mine(docs, F.col("vec_id") % step == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


@pytest.mark.parametrize("spread", [0.02, 0.4])
def test_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "PART_ROWS", 60)
    monkeypatch.setattr(negatives, "PART_ANCHORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(int(i), int(i % 4), [float(x) for x in centres[i % 12] * rng.uniform(0.5, 1.5) + rng.normal(size=6) * spread]) for i in range(500)]
    rows += [(i, i % 3, [0.5, 0.5, 0.25, 0.0, 0.0, 0.0]) for i in range(600, 760)]  # one vector that is very common
    rows += [(1000, 1, None), (1001, None, [1.0] * 6), (1002, 1, [math.nan] * 6), (1003, 1, [math.inf] * 6), (1004, 1, [None] * 6),
             (None, 1, [1.0] * 6), (1005, 2, [1.0, 1.0]), (1010, 77, [1.0] * 6), (0, 0, rows[0][2]), (10, 3, [0.0] * 6), (1020, 1, [])]
    docs = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 AS id", "2 AS leaf", "3 AS score")
    found = mined(docs, 10)
    assert found == plain_search(rows, 10) and len(found) > 300


def test_tables_without_rows_or_anchors(spark):
    docs = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    assert mined(docs.limit(0), 10) == mined(docs, 10) == mined(docs, 1) == []


def test_tree_rules_out_leaves_but_no_result():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8)) * 1000
    rows = np.round(centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 20)
    tree = negatives.grow(rows[:500])
    for node, points in enumerate(tree.points):
        size = len(points)
        tree.near[node], tree.far[node] = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        tree.lengths[node] = np.tile([np.inf, -np.inf], (size, 1))
    for node, child, own, distances in tree.paths(rows):
        tree.near[node][:, child], tree.far[node][:, child] = distances.min(axis=0), distances.max(axis=0)
        squares = (rows[own] ** 2).sum(axis=1)
        tree.lengths[node][child] = squares.min(), squares.max()
    leaves, anchors = tree.leaf_of(rows), rows[:100]
    scores = anchors @ rows.T
    high = np.sort(scores, axis=1)[:, -1]
    low = np.sort(scores, axis=1)[:, -20]
    visited = {(int(a), leaf) for leaf, own in tree.reachable(anchors, low, high) for a in own}
    needed = {(a, int(leaves[i])) for a in range(100) for i in np.flatnonzero((scores[a] >= low[a]) & (scores[a] <= high[a]))}
    assert needed <= visited and len(visited) < 100 * len(set(leaves)) / 2
