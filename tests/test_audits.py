"""Audits of label texts and classifiers on small made-up rows."""

from cohortlens import presets as P
from cohortlens.operators import audits


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_value_keyword_audit(spark):
    texts = ["陣痛", " 陣痛 ", None, "", "催生", "陣痛催生", "3"]  # made-up admission texts
    df = spark.createDataFrame([(t,) for t in texts], "pgadm string")
    got = {r["pgadm"]: r for r in audits.value_keyword_audit(df).collect()}
    assert {k: (r["count"], r["suggestion"], r["needs_confirmation"]) for k, r in got.items()} == {
        "陣痛": (2, "spontaneous", False), "": (2, "unclear", True), "催生": (1, "induction", False),
        "陣痛催生": (1, "mixed", True), "3": (1, "unclear", True)}
    assert got["陣痛"]["share"] == 2 / 7 and got["3"]["is_code"] and not got[""]["is_code"]


def test_value_topic_audit(spark):
    df = spark.createDataFrame([("GDM",), (" gdm",), (None,), ("Elective, covid",)], "reason_of_induction string")
    got = {r[0]: r[1:6] for r in rows(audits.value_topic_audit(df))}
    assert got == {"GDM": (1, 0.25, True, False, False), "gdm": (1, 0.25, True, False, False), "Elective, covid": (1, 0.25, False, True, True)}


def test_label_reports(spark):
    df = spark.createDataFrame([("x", "a", "a"), ("x", "a", None), (None, "b", "b")], "pgadm string, base string, final string")
    assert rows(audits.label_distribution(df, label_col="base")) == [("x", "a", 2, 2 / 3), (None, "b", 1, 1 / 3)]
    assert rows(audits.classifier_comparison(df, "base", "final")) == [
        ("a", "<MISSING>", 1, False), ("a", "a", 1, True), ("a", "b", 0, False),
        ("b", "<MISSING>", 0, False), ("b", "a", 0, False), ("b", "b", 1, True)]
    assert rows(audits.disagreeing_rows(df, "base", "final")) == [("x", "a", None)]


def test_review_sample_is_reproducible_and_prefers_uncertain_records(spark):
    labels = [P.UNCERTAIN] * 5 + [P.SPONTANEOUS_STRICT] * 5 + [P.INDUCED_STRICT] * 2
    df = spark.createDataFrame([(i, x, "", "") for i, x in enumerate(labels)],
                               "row_id bigint, LABOR_ONSET_GROUP_SENSITIVITY string, pgadm string, reason_of_induction string")
    first = rows(audits.review_sample(df, size=3))
    assert len(first) == 3 and {r[1] for r in first} == {P.UNCERTAIN}
    assert sorted(rows(audits.review_sample(df.repartition(5), size=3))) == sorted(first)
    certain = rows(audits.review_sample(df.filter("row_id >= 5"), per_group=3))
    assert sorted(r[1] for r in certain) == sorted([P.SPONTANEOUS_STRICT] * 3 + [P.INDUCED_STRICT] * 2)
