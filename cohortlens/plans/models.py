"""Runners for odds ratios, regression models, two-group tests and publication tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import inference, publication
from cohortlens.plans import common
from cohortlens.session import cut_lineage

OUTCOMES = {"cesarean": "CS_BINARY_FINAL", "operative": "OPERATIVE_DELIVERY_BINARY_FINAL"}
SECONDARY_BINARY = ("OPERATIVE_DELIVERY_BINARY_FINAL", "VAGINAL_BIRTH_BINARY_FINAL", "LOW_APGAR_5")
SECONDARY_CONTINUOUS = ("stage1_mins", "STAGE2_MINS_CLEAN_FINAL", "birth_weight", "a_s_1", "a_s_5")
EXPOSURE = "exposure"


def with_exposure(df: DataFrame, group_col: str = "onset_group") -> DataFrame:
    """Keep the two main groups and code the exposure 1 for induction, 0 for spontaneous onset."""
    return df.filter(F.col(group_col).isin(*P.ONSET_LEVELS)).withColumn(
        EXPOSURE, (F.col(group_col) == P.INDUCED).cast("double"))


def final_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return common.cohort(spark, folder, "final")


def complete_case_design(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows of the adjusted cesarean model: complete cases, exposure 0/1, constant column first."""
    df = with_exposure(final_cohort(spark, folder))
    names = ["CS_BINARY_FINAL", EXPOSURE, *P.COVARIATES]
    values = {n: F.col(n).cast("double") for n in names}
    design = df.select("row_id", *[F.when(~F.isnan(c), c).alias(n) for n, c in values.items()]).dropna(subset=names)
    return design.select("row_id", F.lit(1.0).alias(inference.CONST), EXPOSURE, *P.COVARIATES,
                         F.col("CS_BINARY_FINAL").alias("outcome"))


def crude_odds_ratio(spark: SparkSession, folder: str) -> DataFrame:
    df = final_cohort(spark, folder)
    exposed = F.when(F.col("onset_group").isNotNull(), F.col("onset_group") == P.INDUCED)
    return inference.crude_odds_ratio(df, OUTCOMES, exposed)


def _logit(df: DataFrame, outcome: str, covariates, max_iter: int = P.LOGIT_MAX_ITER) -> inference.FitResult:
    return inference.fit_logistic(df, outcome, [EXPOSURE, *covariates], max_iter=max_iter)


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    res = _logit(with_exposure(final_cohort(spark, folder)), "CS_BINARY_FINAL", P.COVARIATES)
    return inference.logistic_table(spark, res)


def sensitivity_refit(spark: SparkSession, folder: str) -> DataFrame:
    """The adjusted cesarean model without records flagged for onset review."""
    cohort = cut_lineage(with_exposure(final_cohort(spark, folder)).select(  # labels are derived once, for the counts and the model
        "CS_BINARY_FINAL", "FLAG_LABOR_ONSET_REQUIRES_REVIEW", EXPOSURE, *P.COVARIATES), cache=False)
    counts = cohort.agg(F.count_if(~F.coalesce(F.col("FLAG_LABOR_ONSET_REQUIRES_REVIEW") == 0, F.lit(False))).alias("excluded"),
                        F.count_if(F.col("FLAG_LABOR_ONSET_REQUIRES_REVIEW") == 0).alias("remaining")).first()
    res = _logit(cohort.filter(F.col("FLAG_LABOR_ONSET_REQUIRES_REVIEW") == 0), "CS_BINARY_FINAL", P.COVARIATES)
    table = inference.logistic_table(spark, res)
    return table.select("term", "coef", "odds_ratio", "ci_low", "ci_high", "p_value", "n", "events",
                        F.lit(int(counts["excluded"])).cast("long").alias("excluded"),
                        F.lit(int(counts["remaining"])).cast("long").alias("remaining"))


def _multinomial(spark: SparkSession, folder: str, max_iter: int, min_rows: int) -> inference.FitResult:
    df = with_exposure(final_cohort(spark, folder))
    return inference.fit_multinomial(df, "mode_group", ["NSD", "VED", "CS"], [EXPOSURE, *P.COVARIATES],
                                     max_iter=max_iter, min_class_rows=min_rows)


def multinomial_regression(spark: SparkSession, folder: str) -> DataFrame:
    res = _multinomial(spark, folder, P.MNLOGIT_MAX_ITER, P.MNLOGIT_MIN_CLASS_ROWS)
    return inference.multinomial_table(spark, res)


def pairwise_contrast(spark: SparkSession, folder: str, classes=("VED", "CS")) -> DataFrame:
    """Adjusted binary logit of each class against NSD, on rows of those two modes only."""
    base = with_exposure(final_cohort(spark, folder))
    out = None
    for cls in classes:
        sub = base.filter(F.col("mode_group").isin(cls, "NSD")).withColumn("_y", (F.col("mode_group") == cls).cast("double"))
        t = inference.logistic_table(spark, _logit(sub, "_y", P.COVARIATES)).select(
            F.lit(cls).alias("class"), "term", "coef", "odds_ratio", "ci_low", "ci_high", "p_value", "n", "events")
        out = t if out is None else out.unionByName(t)
    return out


def base_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return common.cohort(spark, folder, "base")


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return inference.welch_t_test(base_cohort(spark, folder), "onset_group", P.CONTINUOUS_VARIABLES)


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    return inference.chi_square_test(base_cohort(spark, folder), "onset_group", P.TEST_CATEGORICAL_VARIABLES)


CHARACTERISTIC_CONTINUOUS = ("age", "bmi", "GESTAT_WEEKS_DECIMAL", "birth_weight", "stage1_mins")
CHARACTERISTIC_CATEGORICAL = ("marriage", "education", "para", "mode_group", "CS_BINARY_FINAL", "LOW_APGAR_5")


def characteristics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Table 1 of the final cohort: formatted characteristics by final onset group with totals."""
    df = final_cohort(spark, folder)
    declared = {"mode_group": list(P.FINAL_MODE_LEVELS), "CS_BINARY_FINAL": ["0", "1"], "LOW_APGAR_5": ["0", "1"]}
    return publication.characteristics_table(df, "onset_group", CHARACTERISTIC_CONTINUOUS, CHARACTERISTIC_CATEGORICAL,
                                             declared_levels=declared)


def fit_together(cohort: DataFrame, models: dict[str, tuple[Column, Sequence[str], Column | None]]) -> dict[str, inference.FitResult]:
    """Adjusted logits of the exposure, all in one job: per model its outcome, covariates and the rows it uses (all if None)."""
    used = F.array(*[F.lit(m) if rows is None else F.when(rows, F.lit(m)) for m, (_, _, rows) in models.items()])
    outcome = F.coalesce(*[F.when(F.col("model") == m, y.cast("double")) for m, (y, _, _) in models.items()])
    names = dict.fromkeys([EXPOSURE, *(c for _, covariates, _ in models.values() for c in covariates)])
    return inference.fit_logistic_models(cohort.withColumn("model", F.explode(used)), F.col("model"), outcome, {n: F.col(n) for n in names},
                                         {m: [EXPOSURE, *covariates] for m, (_, covariates, _) in models.items()})


def odds_ratio_table(spark: SparkSession, folder: str) -> DataFrame:
    cesarean = F.col("CS_BINARY_FINAL")
    reviewed = F.coalesce(F.col("FLAG_LABOR_ONSET_REQUIRES_REVIEW"), F.lit(0)) == 0
    return publication.odds_ratio_table(spark, fit_together(with_exposure(final_cohort(spark, folder)), {
        "unadjusted": (cesarean, (), None), "adjusted": (cesarean, P.COVARIATES, None), "sensitivity": (cesarean, P.COVARIATES, reviewed)}))


def risk_ratio_table(spark: SparkSession, folder: str) -> DataFrame:
    res = _multinomial(spark, folder, P.TABLE_MNLOGIT_MAX_ITER, 0)
    return publication.risk_ratio_table(inference.multinomial_table(spark, res))


def secondary_outcomes_table(spark: SparkSession, folder: str) -> DataFrame:
    return publication.secondary_outcomes_table(final_cohort(spark, folder), "onset_group", SECONDARY_BINARY,
                                                SECONDARY_CONTINUOUS)


def baseline_table(spark: SparkSession, folder: str) -> DataFrame:
    df = base_cohort(spark, folder)
    t = inference.welch_t_test(df, "onset_group", P.CONTINUOUS_VARIABLES)
    chi = inference.chi_square_test(df, "onset_group", P.TEST_CATEGORICAL_VARIABLES)
    return publication.baseline_table(df, "onset_group", P.CONTINUOUS_VARIABLES, P.TEST_CATEGORICAL_VARIABLES, t, chi)


def baseline_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    df = base_cohort(spark, folder)
    t = inference.welch_t_test(df, "onset_group", P.CONTINUOUS_VARIABLES)
    chi = inference.chi_square_test(df, "onset_group", P.TEST_CATEGORICAL_VARIABLES)
    return publication.baseline_imbalance(df, "onset_group", P.CONTINUOUS_VARIABLES + P.TEST_CATEGORICAL_VARIABLES, t, chi)
