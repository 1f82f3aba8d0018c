"""Runners for grouped summaries, cross-tabs, period reports and chart data. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import history, profile, tabulate
from cohortlens.plans import common


def continuous_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.continuous_by_group(common.cohort(spark, folder, "base"), "onset_group", P.CONTINUOUS_VARIABLES)


def categorical_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.categorical_by_group(common.cohort(spark, folder, "base"), "onset_group", P.CATEGORICAL_VARIABLES)


def summarize_by_group(spark: SparkSession, folder: str) -> DataFrame:
    df = common.cohort(spark, folder, "base")
    return tabulate.summarize_by_group(df, ["onset_group", "DELIVERY_MODE_GROUP"], ["birth_weight", "stage1_mins"],
                                       names=["onset_group", "mode_group"])


def outcome_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mode rates per onset group; also writes the mode distribution overall and by group."""
    cohort = common.cohort(spark, folder, "base")
    common.write_reports(spark, folder, "outcome_profile", {
        "outcome_overall": tabulate.overall_distribution(cohort, "DELIVERY_MODE_GROUP"),
        "outcome_by_group": tabulate.crosstab_row_pct(cohort, "onset_group", "DELIVERY_MODE_GROUP")})
    return tabulate.outcome_profile(cohort, "onset_group", "DELIVERY_MODE_GROUP")


def threshold_outcome_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.threshold_outcome_profile(common.cohort(spark, folder, "base"), "onset_group")


def duration_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.duration_flag_profile(common.cohort(spark, folder, "base"), "onset_group", "DELIVERY_MODE_GROUP")


def crosstab_row_pct(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.crosstab_row_pct(common.cohort(spark, folder, "base"), "onset_group", "DELIVERY_MODE_GROUP")


def crosstab_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.crosstab_ordered(common.v03(spark, folder), "LABOR_ONSET_GROUP_FINAL", "DELIVERY_MODE_GROUP_FINAL",
                                     P.ONSET_LEVELS, P.CROSSTAB_MODE_LEVELS)


def rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    cal = common.calendar(spark, folder)
    return tabulate.rate_by_group(common.outcome_cells(spark, folder), ["COVID_POLICY_PERIOD_FINAL", "LABOR_ONSET_GROUP_FINAL"],
                                  ["period", "onset_group"], "CS_BINARY_FINAL",
                                  [cal.select("period_name"), list(P.ONSET_LEVELS)], weight="n")


def outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every combination of period, onset and mode with all subtotals, kept with the final stage."""
    return common.outcome_cube(spark, folder)


def exposure_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Onset labels per calendar period; also writes its admission texts and months as reports."""
    v03, cal = common.v03(spark, folder), common.calendar(spark, folder)
    common.write_reports(spark, folder, "exposure_by_period", {
        "period_admission_text": tabulate.period_text_counts(v03, cal), "period_months": tabulate.period_month_counts(v03)})
    return tabulate.exposure_by_period(common.outcome_cells(spark, folder), cal, weight="n")


def period_exposure_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Admission texts and months of every policy period, stacked."""
    return tabulate.period_exposure_reports(common.v03(spark, folder), common.calendar(spark, folder))


MODEL_VARIABLES = ("LABOR_ONSET_GROUP_FINAL", "CS_BINARY_FINAL", *P.COVARIATES)


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Which model variables are missing together in the study cohort."""
    return profile.missing_patterns(common.cohort(spark, folder, "final"), MODEL_VARIABLES, "CS_BINARY_FINAL",
                                    "LABOR_ONSET_GROUP_FINAL", P.INDUCED)


def mother_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered mother's deliveries in time order."""
    return history.mother_history(common.records(spark, folder))


def outcome_rates_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.outcome_rates_by_period(common.outcome_cells(spark, folder), common.calendar(spark, folder), weight="n")


def stratified_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.stratified_crosstab(common.outcome_cells(spark, folder), common.calendar(spark, folder), weight="n")


def period_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.period_scorecard(common.outcome_cells(spark, folder), common.calendar(spark, folder), weight="n")


def box_stats(spark: SparkSession, folder: str, variable: str = "birth_weight") -> DataFrame:
    """Box plot numbers of one variable per onset group."""
    return tabulate.box_stats(common.cohort(spark, folder, "base"), "onset_group", variable)


def share_matrix(spark: SparkSession, folder: str) -> DataFrame:
    cells = common.outcome_cells(spark, folder).filter(F.col("COVID_POLICY_PERIOD_FINAL") == P.STUDY_PERIOD)
    return tabulate.share_matrix(cells, "LABOR_ONSET_GROUP_FINAL", "DELIVERY_MODE_GROUP_FINAL", weight="n")


def cohort_flow(spark: SparkSession, folder: str) -> DataFrame:
    v03 = common.v03(spark, folder)
    return tabulate.cohort_flow(common.records(spark, folder), common.select_cohort(v03, "final"))


def key_findings(spark: SparkSession, folder: str) -> DataFrame:
    return tabulate.key_findings(common.cohort(spark, folder, "final"), "onset_group", "mode_group")
