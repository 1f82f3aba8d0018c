import pytest
from pyspark.sql import functions as F

from cohortlens.llm import language


@pytest.fixture(scope="module")
def sample():
    """Made-up languages with their own syllables."""
    import random
    rng, rows = random.Random(3), []
    for lang, parts in {"xa": "ka lo mi tu re".split(), "xb": "sch ung ver ein ig".split(), "xc": "ão ção que nho lh".split()}.items():
        for _ in range(60):
            words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 80))]
            rows.append((" ".join(words), lang))
    rng.shuffle(rows)
    return rows


def test_held_out_accuracy_and_switching_text(sample):
    model = language.fit(sample[:120], rounds=15)
    assert all(found == lang for (found, _), (_, lang) in zip(model.predict([t for t, _ in sample[120:]]), sample[120:]))
    _, words = model.word_languages(["lomitu reka kalo tumi verung einig schver igein verschung"])
    assert [model.languages[k] for k in words.argmax(axis=1)] == ["xa"] * 4 + ["xb"] * 5


def test_predictions_do_not_depend_on_the_batch(sample):
    model = language.fit(sample[:120], rounds=5)
    texts = [t for t, _ in sample] + ["", "12 !"]
    together = model.predict(texts)
    assert all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-4 for t, a in zip(texts, together) for b in model.predict([t]))


def test_odd_rows_and_extra_columns(spark, sample):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(sample)] + [(900, None, "xa"), (901, "", None), (902, "42 + 1 = 43", "xb"), (903, sample[0][0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own")).withColumn("row", F.lit(1))
    model = language.learn(docs)
    out = {r.doc_id: r for r in language.identify(docs, model, carried=["doc_id"]).collect()}
    assert len(out) == len(rows) and out[903].lang_pred == sample[0][1] and 0 <= out[903].score <= 1
    assert [(out[i].lang_pred, out[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    kept = language.drop_unidentified(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(out) - {900, 901, 902}
    empty = docs.limit(0)
    assert language.identify(empty, language.learn(empty), carried=["doc_id"]).count() == 0
    unknown = language.identify(docs, language.learn(empty), carried=["doc_id"]).collect()
    assert {r.lang_pred for r in unknown} == {"und"}


def test_mixed_and_unlabelled_texts_are_kept(spark, sample):
    mixed = " ".join(" ".join(next(t for t, lang in sample if lang == x).split()[:20]) for x in ("xa", "xb", "xc"))
    docs = spark.createDataFrame([(1, mixed, None), (2, "42", None), (3, None, None), (4, sample[0][0], None)], "doc_id long, text string, lang string")
    model = language.fit(sample, rounds=15)
    assert model.predict([mixed])[0][1] < 0.5
    for known in (model, language.learn(docs)):
        assert sorted(r.doc_id for r in language.drop_unidentified(docs, known).collect()) == [1, 4]
