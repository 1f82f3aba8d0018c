"""Model fits against closed forms, published counts and an independent NumPy fit."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions import stats
from cohortlens.operators import inference
from cohortlens.plans import common, models


def golden_cohort(spark):
    """The published 2 × 3 counts (exposure × mode) expanded into 1,364 rows."""
    counts = {(0, "NSD"): 273, (0, "VED"): 388, (0, "CS"): 20, (1, "NSD"): 202, (1, "VED"): 403, (1, "CS"): 78}
    rows = [(e, m, float(m == "CS")) for (e, m), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "exposure int, mode string, cs double")


def test_golden_crude_odds_ratio(spark):
    df = golden_cohort(spark)
    res = inference.fit_logistic(df, "cs", ["exposure"])
    rows = {r[0]: r for r in inference.term_rows(res)}
    _, coef, ratio, lo, hi, p = rows["exposure"]
    assert res.n == 1364 and res.events == 98 and res.converged
    assert ratio == pytest.approx(4.260992, abs=1e-5)
    assert lo == pytest.approx(2.575466, abs=1e-5) and hi == pytest.approx(7.049618, abs=1e-5)
    assert p == pytest.approx(1.6734e-08, rel=1e-3)
    crude = inference.crude_odds_ratio(df, {"cesarean": "cs"}, F.col("exposure") == 1).first()
    assert crude["odds_ratio"] == pytest.approx(ratio, rel=1e-9) and not crude["corrected"]


def test_golden_unadjusted_relative_risk_ratios(spark):
    res = inference.fit_multinomial(golden_cohort(spark), "mode", ["NSD", "VED", "CS"], ["exposure"])
    table = {(r["contrast"], r["term"]): r for r in inference.multinomial_table(spark, res).collect()}
    assert table[("VED", "exposure")]["rrr"] == pytest.approx(1.403733, abs=1e-5)
    assert table[("CS", "exposure")]["rrr"] == pytest.approx(5.270792, abs=1e-5)


def test_two_class_multinomial_equals_logit(spark):
    df = golden_cohort(spark).filter(F.col("mode").isin("NSD", "CS"))
    mn = inference.fit_multinomial(df, "mode", ["NSD", "CS"], ["exposure"])
    lg = inference.fit_logistic(df, "cs", ["exposure"])
    assert np.allclose(mn.coef[0], lg.coef, atol=1e-8)
    assert np.allclose(np.sqrt(np.diag(mn.cov)), np.sqrt(np.diag(lg.cov)), atol=1e-8)


def test_zero_cell_correction(spark):
    rows = [(1, 1.0)] * 0 + [(1, 0.0)] * 10 + [(0, 1.0)] * 5 + [(0, 0.0)] * 5
    df = spark.createDataFrame(rows, "exposure int, y double")
    r = inference.crude_odds_ratio(df, {"y": "y"}, F.col("exposure") == 1).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (0, 10, 5, 5) and r["corrected"]
    assert r["odds_ratio"] == pytest.approx(1 / 21)


def test_constant_outcome_and_small_class_are_not_fit(spark):
    df = spark.createDataFrame([(i % 2, 0.0) for i in range(30)], "exposure int, y double")
    res = inference.fit_logistic(df, "y", ["exposure"])
    assert res.status == "not_fit" and inference.term_rows(res) == []
    rows = [("NSD", float(i % 3)) for i in range(40)] + [("VED", float(i % 3)) for i in range(40)] + \
        [("CS", float(i % 3)) for i in range(19)]
    mn = inference.fit_multinomial(spark.createDataFrame(rows, "mode string, x double"), "mode", ["NSD", "VED", "CS"],
                                   ["x"], min_class_rows=20)
    assert mn.status == "not_fit"


def numpy_logit(x, y, iters=50):
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-x @ b))
        w = mu * (1 - mu)
        b = b + np.linalg.solve((x * w[:, None]).T @ x, x.T @ (y - mu))
    mu = 1 / (1 + np.exp(-x @ b))
    cov = np.linalg.inv((x * (mu * (1 - mu))[:, None]).T @ x)
    return b, np.sqrt(np.diag(cov))


def test_adjusted_logit_matches_numpy(spark, sf001):
    cohort = models.with_exposure(common.cohort(spark, sf001, "final"))
    preds = ["exposure", "age", "bmi", "GESTAT_WEEKS_DECIMAL", "birth_weight", "gravida", "para"]
    res = inference.fit_logistic(cohort, "CS_BINARY_FINAL", preds)
    pdf = inference.complete_cases(cohort, "CS_BINARY_FINAL", preds).toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[p].to_numpy(float) for p in preds])
    b, se = numpy_logit(x, pdf["CS_BINARY_FINAL"].to_numpy(float))
    assert res.n == len(pdf)
    assert np.allclose(res.coef, b, rtol=1e-6, atol=1e-8)
    assert np.allclose(np.sqrt(np.diag(res.cov)), se, rtol=1e-5)


def test_test_statistics_and_tail_areas(spark):
    a = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    b = [2.5, 4.5, 6.5, 8.5, 9.0]
    rows = [("spontaneous_labor", v) for v in a] + [("non_spontaneous_or_induction", v) for v in b] + [("x", 100.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = inference.welch_t_test(df, "g", ["v"]).first()
    v1, v2 = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(v1 + v2)
    dof = (v1 + v2) ** 2 / (v1 ** 2 / (len(a) - 1) + v2 ** 2 / (len(b) - 1))
    assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(dof)
    assert 0.0 < r["p_value"] < 1.0
    # Known tail areas: t = 2 with 10 df, and chi-square 3.841459 with 1 df.
    known = spark.range(1).select(
        stats.student_t_two_sided(F.lit(2.0), F.lit(10.0)).alias("t"),
        stats.chi_square_upper(F.lit(3.841459), F.lit(1.0)).alias("c")).first()
    assert known["t"] == pytest.approx(0.07338803, abs=1e-7)
    assert known["c"] == pytest.approx(0.05, abs=1e-6)


def test_chi_square_matches_hand_computation(spark):
    rows = [("spontaneous_labor", "a")] * 10 + [("spontaneous_labor", "b")] * 20 + \
        [("non_spontaneous_or_induction", "a")] * 30 + [("non_spontaneous_or_induction", "b")] * 15
    df = spark.createDataFrame(rows, "g string, v string")
    r = inference.chi_square_test(df, "g", ["v"]).first()
    obs = np.array([[10, 20], [30, 15]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert r["statistic"] == pytest.approx(((obs - exp) ** 2 / exp).sum())
    assert r["dof"] == 1 and r["categories"] == 2
