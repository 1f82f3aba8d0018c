import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import simhash
from cohortlens.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(ids, prints, bits):
    root = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if root[b] < root[a] and (x ^ y).bit_count() <= bits:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "a b", "A b C d a B c D", "x y z\x1cq é É", "w " * 500 + "end"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 3000)
    a, b = rng.integers(0, 23, 3000), rng.integers(0, 23, 3000)
    left, right = simhash.nearby_codewords(words), simhash.nearby_codewords(words ^ (1 << a) ^ (1 << b))
    assert all(set(x) & set(y) for x, y in zip(left.tolist(), right.tolist()))
    assert {len(set(x)) for x in left.tolist()} == {1, 6}


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:60]:
        for _ in range(rng.randrange(1, 5)):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            prints.add(base)
    centre = rng.getrandbits(64)  # more neighbours than one block takes
    prints |= {centre ^ 1 << a ^ 1 << b for a in range(12) for b in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(table, 3, block_rows=20)).collect()}
    expected = plain_roots(signed, [p % (1 << 64) for p in signed], 3)
    assert {p: roots.get(p, p) for p in signed} == expected


def test_documents_keep_every_row_and_odd_texts(spark):
    base = "the quick brown fox jumps over the lazy dog again and again until night falls on the hill " * 6
    rows = [(4, base, 1), (9, base.upper(), 2), (2, "something else entirely here", 3), (7, None, 4), (5, "  ", 5), (6, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")  # the extra column's name is used inside
    out = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: v.component_id for k, v in out.items()} == {4: 4, 9: 4, 2: 2, 7: 5, 5: 5, 6: 5}
    assert out[7].fingerprint == "0" * 16 and all(int(r.fingerprint, 16) == plain_fingerprint(t) for i, t, _ in rows for r in [out[i]])
    assert simhash.near_duplicates(docs.filter(F.lit(False))).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    rows = connected_components(chain).collect()
    assert len(rows) == 200 and {r.root for r in rows} == {0}


def test_rows_are_told_apart_by_id_and_text(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (5, texts[0]), (1, texts[0]), (6, None), (7, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS hash"))
    assert kept.columns == ["doc_id", "text", "row", "hash"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, texts[0]), (1, texts[1]), (0, texts[2]), (0, texts[3]), (6, "")])
