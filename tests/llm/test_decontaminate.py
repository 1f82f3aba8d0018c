import random

import numpy as np
import pyarrow as pa

from cohortlens.llm import decontaminate as d


def plain_distance(passage, text):
    """Fewest edits of the passage against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def made_up_words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_alignment_matches_brute_force():
    rng = random.Random(1)
    for _ in range(40):
        text, passage = "".join(rng.choices("abc", k=40)), "".join(rng.choices("abc", k=12))
        best = d.edits_within(d.codes_of(passage), d.codes_of(text), 12)
        assert best[0] == plain_distance(passage, text)
        assert plain_distance(passage, text[best[1]:best[2]]) == best[0]


def test_grams_equal_only_for_equal_parts():
    codes = d.codes_of("abcabcabcabcabcabcabcx" * 2)
    hashes = d.gram_hashes(codes, 12)
    parts = [tuple(codes[i:i + 12]) for i in range(len(codes) - 11)]
    assert len(hashes) == len(parts) and len(set(zip(parts, hashes.tolist()))) == len(set(parts)) == len(set(hashes.tolist()))


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(4)
    items = [(i, made_up_words(rng, rng.randrange(12, 30))) for i in range(12)] + [(90, None), (91, ""), (92, "short")]
    docs, expected = [], set()
    for doc in range(60):
        parts = [made_up_words(rng, 30)]
        if doc % 3:
            item, text = items[rng.randrange(12)]
            text = list(text.upper() if doc % 2 else text)
            for _ in range(rng.randrange(0, 9)):
                place = rng.randrange(len(text))
                text[place:place + 1] = rng.choice([[], ["z"], [text[place], "q"]])
            parts += ["".join(text), made_up_words(rng, 8)]
        docs.append((doc, " -- ".join(parts)))
    def norm(t):
        return "".join(map(chr, d.plain_codes(d.codes_of(t))[0])).strip()
    for doc, text in docs:
        for item, passage in items[:12]:
            p = norm(passage)
            if plain_distance(p, norm(text)) <= min(int(len(p) * 0.05), (len(p) - 12) // 12):
                expected.add((doc, item))
    docs += [(100, None), (101, ""), (102, "tiny")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as id", "2 as item_id")
    rows = d.benchmark_matches(table, spark.createDataFrame(items, "item_id long, text string"), block_chars=900).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected and len(rows) == len(expected) > 10
    texts, passages = dict(docs), dict(items)
    for r in rows:
        found = norm(texts[r.doc_id][r.start_char:r.end_char])
        assert abs(len(found) - len(norm(passages[r.item_id]))) <= r.edits


def test_repeated_passage_and_empty_tables(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"{passage}. {'x y ' * 40}{passage}")], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    rows = d.benchmark_matches(docs, items).collect()
    assert sorted((r.start_char, r.edits) for r in rows) == [(0, 0), (len(passage) + 162, 0)]
    assert d.benchmark_matches(docs, items.limit(0)).count() == 0 and d.benchmark_matches(docs.limit(0), items).count() == 0


def test_edited_passages_at_the_bounds_of_documents(spark):
    passage = "eighteen two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    clean, tail = "a clean text about the weather of the week", " and then some words of its own"
    index = d.PassageIndex([(5, passage)])
    budget = int(index.budgets[0])
    assert budget >= 3
    for cut in range(budget + 1):
        found = list(d.matches_in(index, pa.array([clean, passage[cut:] + tail, clean, tail + " " + passage[:len(passage) - cut], clean])))
        assert [(row, edits) for row, _, _, _, edits in found] == [(1, cut), (3, cut)]
        assert found[0][2:4] == (0, len(passage) - cut)
    # Halves in neighbouring documents are no occurrence.
    assert not list(d.matches_in(index, pa.array([tail + " " + passage[:50], passage[51:] + tail])))
    docs = spark.createDataFrame([(1, clean), (2, passage[2:] + tail)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [r.doc_id for r in d.drop_contaminated(docs, items).collect()] == [1]


def test_repetitive_passages_and_texts():
    zeros, chorus = "0 " * 300, "la la la the made up song " * 12
    index = d.PassageIndex([(1, zeros), (2, chorus), (3, made_up_words(random.Random(2), 40))])
    assert len(index.repeated) == 2
    texts = ["0 " * 500_000, "before " + "0 " * 299 + "after", "0 " * 200, "x " * 100_000, "some words " + chorus.replace("up", "uq", 2) + "end", chorus[:150]]
    found = {(row, item): edits for row, item, _, _, edits in d.matches_in(index, pa.array(texts))}
    assert found == {(0, 1): 0, (1, 1): 1, (4, 2): 2}
