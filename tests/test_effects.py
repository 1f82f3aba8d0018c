"""Many logit models fitted at once, and the analyses built on them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import inference
from cohortlens.plans import effects, models


def test_models_fitted_together_equal_single_fits(spark):
    rng = np.random.default_rng(5)  # rows made up for the test
    x, z = rng.normal(size=600), rng.normal(50, 9, size=600)
    y = (rng.random(600) < 1 / (1 + np.exp(-(0.4 + 0.8 * x - 0.02 * (z - 50))))).astype(int)
    df = spark.createDataFrame([(float(a), float(b) if i % 50 else None, int(c), float(c)) for i, (a, b, c) in enumerate(zip(x, z, y))],
                               "x double, z double, y bigint, same double")
    rows = df.withColumn("m", F.explode(F.array(*map(F.lit, ("one", "both", "separated", "collinear", "constant")))))
    outcome = F.when(F.col("m") == "constant", 1).otherwise(F.col("y"))
    fits = inference.fit_logistic_models(
        rows, F.col("m"), outcome, {**{c: F.col(c) for c in ("x", "z", "same")}, "x2": F.col("x") * 2 + 1},
        {"one": ["x"], "both": ["x", "z"], "separated": ["same"], "collinear": ["x", "x2"], "constant": ["x"]})
    for name, used in (("one", ["x"]), ("both", ["x", "z"])):
        single = inference.fit_logistic(df, "y", used)
        assert fits[name].converged and (fits[name].n, fits[name].events) == (single.n, single.events)
        assert fits[name].coef == pytest.approx(single.coef, rel=1e-7)
        assert fits[name].cov == pytest.approx(single.cov, rel=1e-6)
    assert fits["both"].n == 588
    assert [fits[m].status for m in ("separated", "collinear", "constant")] == ["error", "error", "not_fit"]


def test_analyses_agree_with_the_adjusted_model(spark, sf01):
    adjusted = {r["term"]: r for r in models.logistic_regression(spark, sf01).collect()}["exposure"]
    suite = effects.sensitivity_suite(spark, sf01).collect()
    assert [r["ordinal"] for r in suite] == list(range(9))
    assert suite[0]["odds_ratio"] == pytest.approx(adjusted["odds_ratio"], rel=1e-7) and suite[0]["n"] == adjusted["n"]
    assert all(r["n"] <= r["kept"] <= suite[0]["kept"] for r in suite if r["scenario"].startswith("no_"))
    by_period = effects.policy_period_models(spark, sf01).toPandas()
    alone = by_period[by_period.model == "unadjusted"]
    assert list(alone.term)[0] == inference.CONST and set(by_period.model) <= {
        "unadjusted", "adjusted", "interaction", "adjusted_spontaneous", "adjusted_induced"}
    groups = effects.subgroup_effects(spark, sf01).toPandas()
    parity = groups[groups.modifier == "parity"]
    log, se = np.log(parity.odds_ratio), np.log(parity.ci_high / parity.ci_low) / (2 * P.Z_MODEL)
    spread = (log.iloc[0] - log.iloc[1]) ** 2 / (se ** 2).sum()
    assert parity.p_difference.iloc[0] == pytest.approx(math.erfc(math.sqrt(spread / 2)), rel=1e-5)
