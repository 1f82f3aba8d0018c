"""Grouped summaries, cross-tabs and rates on small made-up rows, with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import clean, profile, publication, quality, tabulate


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def births(spark):
    """Five births made up for the tests: one without an onset group, one without a mode."""
    return spark.createDataFrame(
        [(1, "s", "CS", 1.0, 6, 9, 1), (2, "s", "NSD", 2.0, 8, 6, 0), (3, "s", None, 3.0, None, 9, None), (4, "i", "CS", 10.0, 5, 5, 1),
         (5, None, "NSD", float("nan"), 9, 9, 0)],
        "row_id bigint, g string, mode string, birth_weight double, a_s_1 bigint, a_s_5 bigint, y bigint")


def test_continuous_by_group(births):
    got = rows(tabulate.continuous_by_group(births, "g", ["birth_weight"]))
    assert [r[1] for r in got] == ["Overall", "i", "s"]
    assert got[0][2:] == pytest.approx((4, 4.0, (50 / 3) ** 0.5, 2.5, "1.75, 4.75", 1.0, 10.0, 1, 0.2))
    assert got[1][2:] == (1, 10.0, None, 10.0, "10.00, 10.00", 10.0, 10.0, 0, 0.0)
    assert got[2][2:] == (3, 2.0, 1.0, 2.0, "1.50, 2.50", 1.0, 3.0, 0, 0.0)


def test_summaries_keep_the_null_group(births):
    got = {r[1]: r[2:] for r in rows(tabulate.summarize_by_group(births, ["g"], ["birth_weight"]))}
    assert got["s"] == (3, 3, 2.0, 1.0, 2.0, 1.5, 2.5, 1.0, 3.0)
    assert got[None] == (1, 0, None, None, None, None, None, None, None)


def test_categorical_by_group(births):
    got = rows(tabulate.categorical_by_group(births, "g", ["mode"]))
    assert got == [("mode", "Overall", "CS", 2, 5, 0.4), ("mode", "Overall", "NSD", 2, 5, 0.4), ("mode", "Overall", "<MISSING>", 1, 5, 0.2),
                   ("mode", "i", "CS", 1, 1, 1.0), ("mode", "s", "<MISSING>", 1, 3, 1 / 3), ("mode", "s", "CS", 1, 3, 1 / 3),
                   ("mode", "s", "NSD", 1, 3, 1 / 3)]


def test_outcome_profile_fills_absent_modes(births):
    got = rows(tabulate.outcome_profile(births, "g", "mode", ("CS", "VED")))
    assert got == [("i", "CS", 1, 1, 1.0), ("i", "VED", 0, 1, 0.0), ("s", "CS", 1, 3, 1 / 3), ("s", "VED", 0, 3, 0.0)]


def test_threshold_outcome_profile(births):
    got = rows(tabulate.threshold_outcome_profile(births, "g", 7))
    assert got == [("i", 1, 10.0, 10.0, 5.0, 5.0, 1, 1.0, 1, 1.0), ("s", 3, 2.0, 2.0, 7.0, 8.0, 1, 1 / 3, 1, 1 / 3)]


def test_duration_flag_profile(spark):
    df = spark.createDataFrame(
        [("s", None, 10.0, 5.0, 0, None, 1), ("s", None, 30.0, None, 1, 0, 0), (None, "CS", None, 7.0, 0, 0, 0)],
        "g string, mode string, stage1_mins double, STAGE2_MINS_CLEAN double, FLAG_STAGE1_EXTREME bigint, "
        "FLAG_STAGE2_NEGATIVE bigint, FLAG_STAGE2_EXTREME bigint")
    assert rows(tabulate.duration_flag_profile(df, "g", "mode")) == [
        ("s", None, 2, 2, 20.0, 20.0, 1, 5.0, 5.0, 1, 0.5, 0, 0.0, 1, 0.5),
        (None, "CS", 1, 0, None, None, 1, 7.0, 7.0, 0, 0.0, 0, 0.0, 0, 0.0)]


def test_crosstabs(births):
    dense = rows(tabulate.crosstab_row_pct(births, "g", "mode"))
    assert len(dense) == 9 and dense[:3] == [("i", "CS", 1, 1, 1.0), ("i", "NSD", 0, 1, 0.0), ("i", None, 0, 1, 0.0)]
    assert dense[-2] == (None, "NSD", 1, 1, 1.0)
    ordered = tabulate.crosstab_ordered(births, "g", "mode", ["s", "absent"], ["CS", "VED"])
    assert rows(ordered.select("row_value", "col_value", "count", "row_n", "row_share")) == [
        ("s", "CS", 1, 1, 1.0), ("s", "VED", 0, 1, 0.0), ("absent", "CS", 0, None, None), ("absent", "VED", 0, None, None)]


def test_rates_cover_declared_and_observed_groups(births):
    got = rows(tabulate.rate_by_group(births, ["g"], ["group"], "y", [["s", "absent"]]))
    assert got == [("absent", 0, 0, None), ("i", 1, 1, 1.0), ("s", 2, 1, 0.5), (None, 1, 0, 0.0)]


def test_box_stats(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None, float("nan"))] + [("b", 5.0), (None, 6.0)],
                               "g string, v double")
    assert rows(tabulate.box_stats(df, "g", "v")) == [("a", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), ("b", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)]


def test_profiles(births):
    assert rows(profile.table_overview({"births": births.select("row_id", "g")})) == [("births", 5, 2, "row_id; g")]
    assert [r[0] for r in rows(profile.null_profile(births, ["mode", "birth_weight"]))] == ["mode", "birth_weight"]
    assert [r[2:] for r in rows(profile.null_profile(births, ["mode", "birth_weight"]))] == [(1, 0.2, 2), (1, 0.2, 4)]
    assert rows(profile.value_distribution(births, ["mode", "absent"])) == [
        ("mode", "CS", 2, 0.4), ("mode", "NSD", 2, 0.4), ("mode", "<MISSING>", 1, 0.2)]
    numbers = {r[1]: r[2] for r in rows(profile.numeric_distribution(births, ["birth_weight"]))}
    assert (numbers["count"], numbers["mean"], numbers["min"], numbers["max"]) == (4.0, 4.0, 1.0, 10.0)


def test_flag_reports(spark):
    df = spark.createDataFrame([(1, 0), (None, 0), (0, 0), (1, 0)], "FLAG_A bigint, FLAG_PRETERM bigint")
    assert [r[:3] for r in rows(clean.flag_summary(df))] == [("FLAG_A", 2, 0.5), ("FLAG_PRETERM", 0, 0.0)]
    rule = [r for r in clean.EXCLUSION_RULES if r.name == "FLAG_PRETERM"]
    assert [r[:3] for r in rows(clean.exclusion_impact(df, rule))] == [("FLAG_PRETERM", 0, 0.0)]


def test_cohort_integrity(births):
    df = births.withColumn("review", F.lit(0))
    assert rows(quality.cohort_integrity(df, "g", ["mode", "absent"], "review")) == [("review_flag", "FAIL"), ("mode", "OK")]


def test_characteristics_table(births):
    got = rows(publication.characteristics_table(births, "g", ["birth_weight"], ["mode"], groups=("s", "i")))
    assert [r[:3] for r in got] == [("birth_weight", "", 1), ("mode", "<Missing>", 1), ("mode", "CS", 1), ("mode", "NSD", 1)]
    assert got[2][3:] == ("2 (40.0%)", "1 (33.3%)", "1 (100.0%)")
    assert got[3][3:] == ("2 (40.0%)", "1 (33.3%)", "0 (0.0%)")


def test_secondary_outcomes_table(births):
    got = rows(publication.secondary_outcomes_table(births, "g", ["y"], ["birth_weight"], groups=("s", "i")))
    assert [r[:5] for r in got[:3]] == [("y", "Total", 2, 4, 50.0), ("y", "i", 1, 1, 100.0), ("y", "s", 1, 2, 50.0)]
    assert got[5] == ("birth_weight", "s", None, 3, None, 2.0, 1.0, 2.0, 1.5, 2.5)


def test_baseline_table_and_imbalance(spark, births):
    tests = "variable string, p_value double"
    t, chi = spark.createDataFrame([("birth_weight", 0.2)], tests), spark.createDataFrame([("mode", 0.03)], tests)
    df = births.replace({"s": "spontaneous_labor", "i": "non_spontaneous_or_induction"}, subset=["g"])
    got = rows(publication.baseline_table(df, "g", ["birth_weight"], ["mode"], t, chi))
    assert [r[1:4] for r in got] == [("birth_weight", "mean ± SD", 1), ("mode", "CS", 1), ("mode", "NSD", None)]
    assert [r[4:6] for r in got[1:]] == [("1 (50.0%)", "1 (100.0%)"), ("1 (50.0%)", "0 (0.0%)")]
    assert got[2][6] == "" and got[0][6] and got[1][6]
    assert rows(publication.baseline_imbalance(df, "g", ["mode"], t, chi)) == [(5, 3, 1, True, "mode")]
