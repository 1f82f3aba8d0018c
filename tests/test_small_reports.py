"""Reports whose values are worked out by hand, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import periods, profile, quality, tabulate
from cohortlens.plans import common, models, pipeline


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_extreme_case_profile(spark):
    df = spark.createDataFrame([(1441.0, "CS", None), (2000.0, "CS", None), (9999.0, None, "x"), (1500.0, "cs", "x"), (1440.0, "CS", "x"), (None, "CS", "x")],
                               "stage1_mins double, deliver_mode string, reason_of_induction string")
    assert rows_of(quality.extreme_case_profile(df)) == [("CS", None, 2, 0.5), (None, "x", 1, 0.25), ("cs", "x", 1, 0.25)]
    assert rows_of(quality.extreme_case_profile(df.limit(0))) == []


def test_issue_ledger_keeps_its_columns_without_issues(spark):
    found = spark.createDataFrame([("b", "x", 2, "two"), ("a", "y", 1, "one")], "issue_type string, column string, count int, details string")
    assert rows_of(quality.issue_ledger([found, found.limit(0)], spark)) == [("a", "y", 1, "one"), ("b", "x", 2, "two")]
    assert quality.issue_ledger([], spark).columns == ["issue_type", "column", "count", "details"]


def test_lineage_counts(spark):
    df = spark.createDataFrame([("rule 1", "r"), ("rule 1", None), (None, "s")], "A_LINEAGE string, B_LINEAGE string")
    assert sorted((r["column"], r["value"] or "", r["count"]) for r in profile.column_value_counts(df).collect()) == [
        ("A_LINEAGE", "", 1), ("A_LINEAGE", "rule 1", 2), ("B_LINEAGE", "", 1), ("B_LINEAGE", "r", 1), ("B_LINEAGE", "s", 1)]


def test_period_reconciliation_counts_both_sides(spark):
    df = spark.createDataFrame([("old name", "new"), ("new", "new"), ("new", "late"), (None, "late"), ("late", None)], "stored string, again string")
    assert rows_of(periods.period_reconciliation(df, "stored", "again", {"old name": "new"})) == [
        ("late", 1, 2, 1), ("new", 2, 2, 1), ("old name", 1, 0, 1)]


def test_cohort_flow_has_no_gaps(spark):
    df = spark.createDataFrame([("non_spontaneous_or_induction", 1), (None, 0), (None, None)], "LABOR_ONSET_GROUP_FINAL string, FLAG_LABOR_ONSET_REQUIRES_REVIEW int")
    assert rows_of(tabulate.cohort_flow(spark.range(7), df)) == [
        (0, "raw", 7), (1, "eligible", 3), (2, "final", 3), (3, "review_flagged", 1), (4, "non_spontaneous_or_induction", 1), (5, "unclassified", 2)]


def test_models_fitted_together_give_the_odds_ratios_of_their_tables(spark):
    # exposed: 30 of 50 and, in the second model, 10 of 40; unexposed: 20 of 100 and 5 of 45
    counts = [(1.0, 1.0, 0, 30), (1.0, 0.0, 0, 20), (0.0, 1.0, 0, 20), (0.0, 0.0, 0, 80), (1.0, 1.0, 1, 10), (1.0, 0.0, 1, 30), (0.0, 1.0, 1, 5), (0.0, 0.0, 1, 40)]
    cohort = spark.createDataFrame([(x, y, part) for x, y, part, n in counts for _ in range(n)], "exposure double, y double, part int")
    fits = models.fit_together(cohort, {"first": (F.col("y"), (), F.col("part") == 0), "second": (F.col("y"), (), F.col("part") == 1), "all": (F.col("y"), (), None)})
    ratios = {m: models.inference.term_rows(fit)[1][2] for m, fit in fits.items()}
    assert ratios == {"first": pytest.approx(30 * 80 / (20 * 20)), "second": pytest.approx(10 * 40 / (30 * 5)), "all": pytest.approx(40 * 120 / (50 * 25))}
    assert (fits["first"].n, fits["first"].events, fits["all"].n) == (150, 50, 235)


def test_one_period_is_read_alone(spark, tmp_path):
    columns = "row_id long, COVID_POLICY_PERIOD_FINAL string"
    df = spark.createDataFrame([(1, "a/b"), (2, "007"), (3, ""), (4, None), (5, "a/b")], columns)
    store = pipeline.StageStore.__new__(pipeline.StageStore)
    store.spark, store.root = spark, str(tmp_path)
    assert sorted(rows_of(store.write("v03", df)), key=str) == sorted(rows_of(df), key=str)
    for period, ids in {"a/b": [1, 5], "007": [2], "": [3], "none": []}.items():
        one = store.read("v03", period)
        assert sorted(r["row_id"] for r in one.collect()) == ids and one.columns == df.columns
        assert "PartitionFilters: [isnotnull(period_folder" in one._jdf.queryExecution().executedPlan().toString()


def test_final_cohort_keeps_records_without_a_label(spark):
    number = ", ".join(f"{name} double" for name in common.ANALYSIS_NUMBERS)
    rows = [(P.STUDY_PERIOD, "x", None, "NSD"), (P.STUDY_PERIOD, "x", "spontaneous_labor", None), ("x", P.STUDY_PERIOD, "spontaneous_labor", "CS")]
    df = spark.createDataFrame([(*r, r[2], r[3], *[float("nan")] * 7) for r in rows],
                               "COVID_POLICY_PERIOD_FINAL string, COVID_POLICY_PERIOD string, LABOR_ONSET_GROUP_FINAL string, DELIVERY_MODE_GROUP_FINAL string, "
                               f"LABOR_ONSET_GROUP string, DELIVERY_MODE_GROUP string, {number}")
    final, base = common.select_cohort(df), common.select_cohort(df, "base")
    assert sorted(rows_of(final.select("onset_group", "mode_group", "age")), key=str) == [("spontaneous_labor", None, None), (None, "NSD", None)]
    assert rows_of(base.select("onset_group", "mode_group")) == [("spontaneous_labor", "CS")]
