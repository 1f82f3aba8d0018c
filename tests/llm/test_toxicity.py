import itertools
import random

import numpy as np
import pytest

from cohortlens.llm import toxicity

#: Made up for the tests, like all texts below.
INSULTS = ["zorbling", "quackhead", "drumpish"]


def sentence(rng, insults=0, words=60):
    out = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re", "sen"], k=rng.randrange(1, 4))) for _ in range(words)]
    for at in range(insults):
        out.insert(rng.randrange(len(out)), INSULTS[at % 3])
    return " ".join(out) + "."


@pytest.fixture(scope="module")
def characters():
    rng = random.Random(2)
    return toxicity.CharacterModel(sum(toxicity.gram_counts([sentence(rng, 3 * (i % 2))]) for i in range(400)))


def test_restores_disguised_words_and_leaves_others(characters):
    for text, words in {"z0rbl1ng": "zorbling", "Z0RBL!NG": "zorbling", "a z o r b l i n g": "a zorbling", "quackheeeead": "quackhead",
                        "dr*mp1sh!": "drumpish", "d.r.u.m.p.i.s.h": "drumpish", "quackhe4d,": "quackhead",
                        "10 1.2.3 42!": "", "mitu, lo-ka (sen)": "mitu lo ka sen", "": ""}.items():
        assert "\n".join(characters.words(text)).split() == words.split(), text


def test_decoding_finds_the_best_of_all_paths(characters):
    for text in ("z0r8l1n9", "m1 7u", "l00000", "k4*s", "kaaa|o"):
        costs = []
        for path in itertools.product(*toxicity.readings(text)):
            cost, before = 0.0, "\n"
            for letter, own in path:
                cost += own + (characters.cost(before, letter) if letter else 0.0)
                before = letter if letter == "\n" else (before + letter)[1 - toxicity.ORDER:]
            costs.append((cost + characters.cost(before, "\n"), "".join(letter for letter, _ in path)))
        assert characters.decode(text) in {found for cost, found in costs if cost < min(costs)[0] + 1e-9}


def test_gram_counts_match_a_plain_count(characters):
    texts = ["The tt-T", "", "é1é"]
    joined = "\n\n\n" + "\n".join(["the\ntt\nt", "", "é\né"])
    counted = toxicity.CharacterModel(toxicity.gram_counts(texts))
    for size in range(1, 5):
        grams = [joined[end - size:end] for end in range(4, len(joined) + 1)]
        assert all(counted.count(g) == grams.count(g) for g in grams)


def test_scores_held_out_documents(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 3 * (i % 3 == 0))) for i in range(300)]
    rows = [(i, t.replace("o", "0").replace("i", "1") if i >= 200 and i % 3 == 0 else t) for i, t in rows]
    rows += [(900, None), (901, ""), (902, "4" * 100_000 + "a" * 100_000), (None, rows[1][1]), (1, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS row")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(900, 1), (901, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels, toxicity.learn_characters(docs))
    scored = toxicity.score_texts(docs, model, carried=["doc_id"]).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    found = {r.doc_id: r.predicted for r in scored}
    assert np.mean([found[i] == (i % 3 == 0) for i in range(200, 300)]) > 0.95 and found[900] == found[901] == 0
    assert toxicity.score_texts(docs.limit(0), model, carried=["doc_id"]).count() == 0
    nothing = toxicity.learn(docs, labels.limit(0), toxicity.learn_characters(docs.limit(0)))
    assert {r.predicted for r in toxicity.score_texts(docs, nothing, carried=["doc_id"]).collect()} == {0}
