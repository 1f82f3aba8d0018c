import random
from collections import defaultdict

import pytest

from cohortlens.llm.mixing import mix_sources, take_mix


def plain_targets(sizes):
    """Share all words by weight; while a source is above its ceiling, fix it there and share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if shares[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return fixed | shares
        fixed |= above


def test_targets_are_met(spark):
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(["a", "a", "a", "b", "Z", "é", None])) for i in range(3000)]
    rows += [(3000 + i, "tiny source", "b2") for i in range(3)] + [(4000, None, "a"), (4001, " \n", "empty"), (4002, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as part", "3 as rate")
    out = mix_sources(docs, parts=4).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    source, sizes, taken, longest, targets = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in out:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
        targets[s] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    for s, target in plain_targets(dict(sizes)).items():
        assert targets[s] == pytest.approx(target) and abs(taken[s] - target) <= longest[s]
    assert {r.source_size for r in out if source[r.doc_id] == "a"} == {sizes["a"]}
    assert sorted(map(tuple, out)) == sorted(map(tuple, mix_sources(docs.repartition(3), parts=4).collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_targets_are_met_whatever_the_ids(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, None, 1, 2, i]), f"w{i} " * rng.randrange(1, 40), rng.choice("aab")) for i in range(900)] + [(None, "the same", "c")] * 60
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS copies", "2 AS row")
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in take_mix(docs).collect():
        taken[r.source] += len(r.text.split())
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= 40
