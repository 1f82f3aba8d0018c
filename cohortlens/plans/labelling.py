"""Runners for labels, recodes, label audits, event times and periods. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import audits, labels, periods
from cohortlens.operators.profile import column_value_counts
from cohortlens.plans import common, stages
from cohortlens.sources import tables


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return labels.keyword_candidates(common.records(spark, folder)).select(
        "row_id", "spontaneous_candidate", "induction_candidate", "uncertain_candidate")


def classify_base(spark: SparkSession, folder: str) -> DataFrame:
    return labels.classify_base(common.records(spark, folder)).select(
        "row_id", "LABOR_ONSET_GROUP", "LABOR_ONSET_RULE_SOURCE", "FLAG_LABOR_ONSET_UNCERTAIN")


def classify_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    df = labels.classify_sensitivity(labels.classify_base(common.records(spark, folder)))
    return df.select("row_id", "LABOR_ONSET_GROUP_SENSITIVITY", "FLAG_LABOR_ONSET_REQUIRES_REVIEW")


def classify_final(spark: SparkSession, folder: str) -> DataFrame:
    return labels.classify_final(common.records(spark, folder)).select(
        "row_id", "LABOR_ONSET_GROUP_FINAL", "FLAG_LABOR_ONSET_REQUIRES_REVIEW", "LABOR_ONSET_GROUP_FINAL_LINEAGE")


def recode_with_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed (raw mode, base group) pair with its count and share of all rows."""
    df = labels.recode_base(common.records(spark, folder))
    counts = df.groupBy(F.col("deliver_mode").alias("raw_value"), F.col("DELIVERY_MODE_GROUP").alias("mode_group")) \
        .agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_rows"))
    return (counts.crossJoin(F.broadcast(total))
            .select("raw_value", "mode_group", F.col("count").cast("long"), (F.col("count") / F.col("_rows")).alias("share"))
            .orderBy(F.col("count").desc(), F.col("raw_value").asc_nulls_last()))


def recode_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return labels.recode_final(common.records(spark, folder)).select(
        "row_id", "DELIVERY_MODE_GROUP_FINAL", "DELIVERY_MODE_GROUP_FINAL_LINEAGE")


def binary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    df = labels.binary_outcomes(labels.recode_final(common.records(spark, folder)), lineage=False)
    return df.select("row_id", "CS_BINARY_FINAL", "OPERATIVE_DELIVERY_BINARY_FINAL", "VAGINAL_BIRTH_BINARY_FINAL", "LOW_APGAR_5")


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    return common.records(spark, folder).select(
        "row_id", periods.event_time_base().alias("event_time_base"), periods.event_time_final().alias("event_time_final"))


def lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule fired: rows per lineage column and value of the final stage."""
    v03 = common.v03(spark, folder)
    cols = stages.lineage_columns(v03)
    return (column_value_counts(v03, cols)
            .select(F.col("column").alias("lineage_column"), F.col("value").alias("lineage"), F.col("count").cast("long"))
            .orderBy("lineage_column", F.col("count").desc(), "lineage"))


def cohort_select(spark: SparkSession, folder: str, period: str = P.STUDY_PERIOD, variant: str = "final") -> DataFrame:
    """The cohort of one period on ``final`` or ``base`` labels, with coerced analysis columns."""
    return common.cohort(spark, folder, variant, period).select(
        "row_id", "onset_group", "mode_group", "age", "bmi", "GESTAT_WEEKS_DECIMAL", "birth_weight")


def value_keyword_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.value_keyword_audit(common.records(spark, folder))


def value_topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.value_topic_audit(common.records(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Base labels by admission text; also writes the counts of labels and of the rules behind them."""
    df = labels.classify_base(common.records(spark, folder))
    common.write_reports(spark, folder, "label_distribution", {
        "label_counts": audits.label_counts(df, "LABOR_ONSET_GROUP"),
        "rule_source_counts": audits.label_counts(df, "LABOR_ONSET_RULE_SOURCE")})
    return audits.label_distribution(df)


def classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Base against final labels; also writes the records where they differ and those with an uncertain base label."""
    df = labels.classify_final(labels.classify_base(common.records(spark, folder)))
    shown = ["row_id", "pgadm", "reason_of_induction", "LABOR_ONSET_GROUP", "LABOR_ONSET_GROUP_FINAL"]
    common.write_reports(spark, folder, "classifier_comparison", {
        "disagreeing_rows": audits.disagreeing_rows(df).select(*shown),
        "uncertain_rows": df.filter(F.col("LABOR_ONSET_GROUP") == P.UNCERTAIN).select(*shown)})
    return audits.classifier_comparison(df)


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    df = labels.classify_sensitivity(labels.classify_base(common.records(spark, folder)))
    return audits.review_sample(df)


# --- time and periods ---------------------------------------------------------------------------------

def temporal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return periods.temporal_coverage(common.records(spark, folder))


def monthly_counts(spark: SparkSession, folder: str, keep_missing: bool = True) -> DataFrame:
    """Births per month; ``keep_missing`` adds a row for records without a time."""
    return periods.monthly_counts(common.records(spark, folder), "delivery_time", keep_missing=keep_missing)


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return periods.yearly_counts(common.records(spark, folder), "delivery_time", P.COUNT_YEARS)


def period_range_join(spark: SparkSession, folder: str) -> DataFrame:
    df = periods.link_periods(common.records(spark, folder), common.calendar(spark, folder), "delivery_time",
                              "COVID_POLICY_PERIOD_FINAL", "COVID_POLICY_PERIOD_FINAL_LINEAGE")
    return df.select("row_id", "COVID_POLICY_PERIOD_FINAL", "COVID_POLICY_PERIOD_FINAL_LINEAGE")


def calendar_status(spark: SparkSession, folder: str) -> DataFrame:
    cal = common.calendar(spark, folder)
    linked = periods.link_periods(common.records(spark, folder), cal, "delivery_time", "COVID_POLICY_PERIOD_FINAL")
    return periods.calendar_status(cal, linked, "COVID_POLICY_PERIOD_FINAL")


def period_cutpoints(spark: SparkSession, folder: str) -> DataFrame:
    return common.records(spark, folder).select("row_id", periods.cutpoint_period("delivery_time").alias("period_recomputed"))


def period_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    df = periods.link_periods(common.records(spark, folder), common.calendar(spark, folder), "delivery_time",
                              "COVID_POLICY_PERIOD_FINAL")
    df = df.withColumn("period_recomputed", periods.cutpoint_period("delivery_time"))
    return periods.period_reconciliation(df, "COVID_POLICY_PERIOD_FINAL", "period_recomputed", P.PERIOD_ALIAS)


def calendar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Usable periods, records assigned, and a warning when no period is usable."""
    cal = common.calendar(spark, folder)
    linked = periods.link_periods(common.records(spark, folder), cal, "delivery_time", "COVID_POLICY_PERIOD_FINAL")
    return periods.calendar_summary(periods.calendar_status(cal, linked, "COVID_POLICY_PERIOD_FINAL"))


def disagreeing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose base and final onset labels differ (NULL-safe), with the text that produced them."""
    df = labels.classify_final(labels.classify_base(common.records(spark, folder)))
    return audits.disagreeing_rows(df).select("row_id", "pgadm", "reason_of_induction", "LABOR_ONSET_GROUP",
                                              "LABOR_ONSET_GROUP_FINAL")


def calendar_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the period calendar and the records that they concern."""
    return periods.calendar_link_audit(common.calendar(spark, folder), common.records(spark, folder))


def calendar_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Successive spans of days that one period governs through their whole last day, with the births of each."""
    return periods.calendar_timeline(common.calendar(spark, folder), common.records(spark, folder))


def scan_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The period calendar as typed, all text, with its row order as ``ordinal`` (0-based)."""
    return tables.load_calendar(spark, folder)
