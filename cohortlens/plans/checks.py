"""Runners for the data-quality checks and the cleaning summaries. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import clean, profile, quality
from cohortlens.plans import common, stages
from cohortlens.sources import tables

CODEBOOK_VARIABLES = ("marriage", "education", "deliver_mode", "pgadm")


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(tables.load_raw_records(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_ids(common.records(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_violations(common.records(spark, folder))


def unit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unit_consistency(common.records(spark, folder))


def codebook_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.codebook_values(tables.read_table(spark, folder, tables.CODEBOOK), CODEBOOK_VARIABLES)


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    codes = codebook_values(spark, folder)
    return quality.domain_violations(common.records(spark, folder), codes, CODEBOOK_VARIABLES)


def column_pair_compare(spark: SparkSession, folder: str) -> DataFrame:
    """The two delivery times compared; also writes the first rows and the first that differ."""
    records = common.records(spark, folder)
    common.write_reports(spark, folder, "column_pair_compare", quality.column_pair_rows(records, "delivery_time"))
    return quality.column_pair_compare(records, "delivery_time")


def formula_hypotheses(spark: SparkSession, folder: str) -> DataFrame:
    return quality.formula_hypotheses(common.records(spark, folder))


def decimal_precision_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decimal_precision_profile(tables.load_raw_records(spark, folder), "gestat_days_all")


def extreme_case_profile(spark: SparkSession, folder: str) -> DataFrame:
    """First stages longer than a day by mode and reason; also writes those records and their summary."""
    records = common.records(spark, folder)
    extreme = quality.extreme_rows(records)
    common.write_reports(spark, folder, "extreme_case_profile", {
        "extreme_rows": extreme, "extreme_summary": profile.numeric_distribution(extreme, ("stage1_mins",))})
    return quality.extreme_case_profile(records)


def digit_heaping(spark: SparkSession, folder: str) -> DataFrame:
    return quality.digit_heaping(common.records(spark, folder))


def sentinel_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sentinel_codes(common.records(spark, folder))


def duplicate_key_triage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_triage(common.records(spark, folder))


def duplicate_key_flag(spark: SparkSession, folder: str) -> DataFrame:
    return clean.duplicate_key_flag(common.records(spark, folder)).select("row_id", "FLAG_DUPLICATE_CHART")


def cohort_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity checks on the study-period records before any group filter, grouped by base label."""
    v03 = common.v03(spark, folder)
    in_period = v03.filter(F.col("COVID_POLICY_PERIOD_FINAL") == P.STUDY_PERIOD)
    return quality.cohort_integrity(in_period, "LABOR_ONSET_GROUP")


def clean_values(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_values(common.records(spark, folder)).select(
        "row_id", "GESTAT_WEEKS_DECIMAL", "STAGE2_MINS_CLEAN", "STAGE2_MINS_CLEAN_FINAL")


def _candidate(spark: SparkSession, folder: str) -> DataFrame:
    return stages.candidate_stage(stages.interim_stage(common.records(spark, folder)))


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clean.flag_summary(_candidate(spark, folder))


def cleaned_variable_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaned_variable_summary(clean.clean_values(common.records(spark, folder)))


def cleaning_diff(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaning_diff(clean.clean_values(common.records(spark, folder)))


def exclusion_impact(spark: SparkSession, folder: str) -> DataFrame:
    interim = stages.interim_stage(common.records(spark, folder), with_duplicate_flag=False)
    return clean.exclusion_impact(stages.candidate_stage(interim))


def duplicate_key_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of each repeated chart number with the triage reason, sorted by chart then row."""
    records = common.records(spark, folder)
    triage = quality.duplicate_key_triage(records)
    return quality.duplicate_key_detail(records, triage).select(
        "chart", "row_id", "parto_no", "baby_no", "acc_no", "deliver_mode", "delivery_time", "delivery_time_1", "reason")


def formula_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: signed and absolute residual of the total-days and decimal-weeks formulas."""
    return quality.formula_residuals(common.records(spark, folder))


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: the five row-local quality flags and the repeated-chart flag, all 0/1."""
    names = [r.name for r in clean.QUALITY_RULES] + [clean.DUPLICATE_RULE.name]
    return clean.quality_flags(common.records(spark, folder)).select("row_id", *names)


def exclusion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: the six exclusion flags of the candidate stage, all 0/1; no row is dropped."""
    interim = stages.interim_stage(common.records(spark, folder), with_duplicate_flag=False)
    return clean.exclusion_flags(interim).select("row_id", *[r.name for r in clean.EXCLUSION_RULES])
