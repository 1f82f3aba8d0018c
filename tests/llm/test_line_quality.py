import random

from cohortlens.llm import quality


def plain_counts(text):
    def words_of(part):
        for c in "\t\n\v\f\r":
            part = part.replace(c, " ")
        return [w for w in part.split(" ") if w]

    words, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(twice))


def test_counts_match_brute_force():
    rng = random.Random(1)
    texts = ["", " \n", "a", "a b c", "a a a a", "a b c a b c", "x\x1cy z é", "a|b <c>\n\na|b <c>\n a|b <c>"]
    texts += ["".join(rng.choices(["ab", "ba", "#", " ", " ", "\n", "é", "\t"], k=80)) for _ in range(60)]
    assert [quality.base_counts(t) for t in texts] == [plain_counts(t) for t in texts]


def made_up(rng, good):
    words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=rng.randrange(1, 5))) for _ in range(90)]
    line = " ".join(words[:45]) + ".\n" + " ".join(words[45:]) + "."
    return line if good else rng.choice([line.upper(), line.replace(" ", "### "), " ".join(w for w in words[:9] for _ in range(9))])


def test_keeps_good_documents_of_held_out_rows(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, i % 3 > 0)) for i in range(240)] + [(900, None), (901, ""), (902, "too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "1 AS n_words")
    judged = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(901, None)], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.judge(docs, quality.learn(docs, judged)).collect()}
    assert len(out) == len(rows) and all(out[i].kept == (i % 3 > 0) for i in range(120, 240))
    assert all(out[i].base_failed and not out[i].kept for i in (900, 901, 902)) and out[900].n_words == 0
    assert quality.judge(docs.limit(0), quality.learn(docs, judged.limit(0))).count() == 0
