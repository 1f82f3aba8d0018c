"""How the odds of a cesarean birth depend on policy period, induction and subgroup. Each takes ``(spark, folder)``.

All models of an analysis are fitted together, so each Newton step reads the records once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.stats import chi_square_upper
from cohortlens.functions.text import strip_text
from cohortlens.operators import inference, periods
from cohortlens.plans import common

OUTCOME = "CS_BINARY_FINAL"
LABEL = "LABOR_ONSET_GROUP_FINAL"
PERIOD = "COVID_POLICY_PERIOD_FINAL"
EXPOSURE = "exposure"


def _exposure() -> Column:
    """1 for induced onset, 0 for spontaneous onset, else NULL."""
    return F.when(F.col(LABEL) == P.INDUCED, 1.0).when(F.col(LABEL) == P.SPONTANEOUS, 0.0)


def _covariates() -> dict[str, Column]:
    return {name: F.col(name) for name in P.COVARIATES}


def _applies(cases: dict[str, Column]) -> Column:
    """Names of the cases whose condition holds for a row."""
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in cases.items()]))


def _exposure_effect(fit: inference.FitResult) -> tuple:
    """(odds ratio, interval bounds, p-value) of the exposure; NULLs without an estimate."""
    rows = {r[0]: r[2:] for r in inference.term_rows(fit)}
    return rows.get(EXPOSURE, (None, None, None, None))


def policy_period_models(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of cesarean birth by policy period: alone, adjusted, with onset interaction and by onset group.

    The first period of the calendar with rows in a model is its reference. Also writes every model's diagnostics.
    """
    complete = F.lit(True)
    for name in P.COVARIATES:
        complete = complete & F.col(name).isNotNull()
    models = {"unadjusted": F.lit(True), "adjusted": complete, "interaction": complete,
              "adjusted_spontaneous": complete & (F.col(LABEL) == P.SPONTANEOUS),
              "adjusted_induced": complete & (F.col(LABEL) == P.INDUCED)}
    known = common.analysis_numbers(common.v03(spark, folder)).dropna(subset=[PERIOD, LABEL, OUTCOME])
    rows = known.withColumn("model", F.explode(_applies(models)))
    order = [r["period_name"] for r in common.calendar(spark, folder).orderBy("ordinal").select("period_name").collect()]
    present = {(r["model"], r[PERIOD]) for r in rows.select("model", PERIOD).distinct().collect()}
    predictors = {**{p: (F.col(PERIOD) == p).cast("double") for p in order}, **_covariates(), "induced": _exposure(),
                  **{f"{p}:induced": (F.col(PERIOD) == p).cast("double") * _exposure() for p in order}}
    terms = {}
    for model in models:
        shown = [p for p in order if (model, p) in present][1:]
        terms[model] = shown + (list(P.COVARIATES) if model != "unadjusted" else [])
        if model == "interaction":
            terms[model] += ["induced", *[f"{p}:induced" for p in shown]]
    wanted = {t for used in terms.values() for t in used}
    fits = inference.fit_logistic_models(rows, F.col("model"), F.col(OUTCOME), {k: v for k, v in predictors.items() if k in wanted}, terms)
    common.write_reports(spark, folder, "policy_period_models", {"model_diagnostics": inference.diagnostics_table(spark, fits)})
    return spark.createDataFrame(
        [(model, *row, fit.n, fit.events) for model, fit in fits.items() for row in inference.term_rows(fit)],
        "model string, term string, coef double, odds_ratio double, ci_low double, ci_high double, p_value double, n bigint, events bigint")


def sensitivity_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The adjusted effect of induced onset on cesarean birth under each exclusion, relabelling and other outcome."""
    in_study = F.col(PERIOD) == P.STUDY_PERIOD
    mixed = F.col("FLAG_LABOR_ONSET_REQUIRES_REVIEW")
    scenarios = {
        "primary": in_study,
        "no_time_conflict": in_study & (F.col("FLAG_DELIVERY_TIME_CONFLICT") == 0),
        "no_repeated_chart": in_study & (F.col("FLAG_DUPLICATE_CHART") == 0),
        "no_stage1_extreme": in_study & (F.col("FLAG_STAGE1_EXTREME") == 0),
        "no_stage2_extreme": in_study & (F.col("FLAG_STAGE2_EXTREME") == 0),
        "mixed_excluded": in_study & (mixed == 0),
        "mixed_as_spontaneous": in_study,
        "cutpoint_period": periods.cutpoint_period("delivery_time") == P.PERIOD_ALIAS[P.STUDY_PERIOD],
        "vacuum": in_study,
    }
    scenario, mode = F.col("scenario"), F.col("DELIVERY_MODE_GROUP_FINAL")
    rows = common.analysis_numbers(common.v03(spark, folder, with_duplicate_flag=True)).withColumn(
        "scenario", F.explode(_applies(scenarios))).select(
        "scenario", *P.COVARIATES,
        F.when((scenario == "mixed_as_spontaneous") & (mixed == 1), 0.0).otherwise(_exposure()).alias(EXPOSURE),
        F.when(scenario == "vacuum", F.when(mode == "VED", 1).when(mode == "NSD", 0)).otherwise(F.col(OUTCOME)).alias("outcome"),
    ).dropna(subset=[EXPOSURE, "outcome"])
    kept = {r["scenario"]: r["count"] for r in rows.groupBy("scenario").count().collect()}
    fits = inference.fit_logistic_models(rows, scenario, F.col("outcome"), {EXPOSURE: F.col(EXPOSURE), **_covariates()},
                                         {s: [EXPOSURE, *P.COVARIATES] for s in scenarios})
    return spark.createDataFrame(
        [(i, s, kept.get(s, 0), fits[s].n, fits[s].events, *_exposure_effect(fits[s])) for i, s in enumerate(scenarios)],
        "ordinal bigint, scenario string, kept bigint, n bigint, events bigint, odds_ratio double, ci_low double, ci_high double, p_value double")


def _difference(fits: list[inference.FitResult]) -> tuple[float | None, int]:
    """Weighted squares of the subgroups' log odds ratios around their mean, and the degrees of freedom."""
    estimates = [(f.coef[1], 1.0 / f.cov[1, 1]) for f in fits if f.status == "fit"]
    if len(estimates) < 2:
        return None, 0
    mean = math.fsum(w * b for b, w in estimates) / math.fsum(w for _, w in estimates)
    return float(math.fsum(w * (b - mean) ** 2 for b, w in estimates)), len(estimates) - 1


def subgroup_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The adjusted effect of induced onset on cesarean birth by parity, gestation and epidural, and its difference."""
    para, weeks = F.col("para"), F.col("GESTAT_WEEKS_DECIMAL")
    epidural = F.lower(strip_text("epa_timing"))
    subgroups = {
        "parity": F.when(para == 0, "nulliparous").when(para > 0, "multiparous"),
        "gestation": F.when(weeks < P.PRETERM_WEEKS, "preterm").when(weeks >= P.POSTTERM_WEEKS, "postterm").when(weeks.isNotNull(), "term"),
        "epidural": F.when(epidural != "", epidural),
    }
    own = {"parity": "para", "gestation": "GESTAT_WEEKS_DECIMAL"}
    cells = F.array(*[F.struct(F.lit(m).alias("modifier"), level.alias("subgroup")) for m, level in subgroups.items()])
    rows = (common.cohort(spark, folder, "final").withColumn("_cell", F.explode(cells)).filter(F.col("_cell.subgroup").isNotNull())
            .withColumn("model", F.concat("_cell.modifier", F.lit(":"), "_cell.subgroup")))
    found = [tuple(r) for r in rows.select("_cell.modifier", "_cell.subgroup", "model").distinct().orderBy("model").collect()]
    terms = {model: [EXPOSURE, *[c for c in P.COVARIATES if c != own.get(modifier)]] for modifier, _, model in found}
    fits = inference.fit_logistic_models(rows, F.col("model"), F.col(OUTCOME), {EXPOSURE: _exposure(), **_covariates()}, terms)
    spread = {m: _difference([fits[model] for modifier, _, model in found if modifier == m]) for m in subgroups}
    table = spark.createDataFrame(
        [(modifier, subgroup, fits[model].n, fits[model].events, *_exposure_effect(fits[model]), *spread[modifier])
         for modifier, subgroup, model in found],
        "modifier string, subgroup string, n bigint, events bigint, odds_ratio double, ci_low double, ci_high double, "
        "p_value double, _spread double, _freedom bigint")
    return table.withColumn("p_difference", chi_square_upper(F.col("_spread"), F.col("_freedom"))).drop("_spread", "_freedom")
