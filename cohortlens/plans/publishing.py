"""What leaves the study: its reports as one version, every number that the results text quotes, and rolling profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.numeric import safe_ratio
from cohortlens.operators import summaries
from cohortlens.plans import common, models, tabulation
from cohortlens.plans.pipeline import StageStore
from cohortlens.sources import snapshots

REPORTS = {
    "cohort_flow": tabulation.cohort_flow,
    "baseline_table": models.baseline_table,
    "odds_ratio_table": models.odds_ratio_table,
    "risk_ratio_table": models.risk_ratio_table,
    "secondary_outcomes_table": models.secondary_outcomes_table,
    "share_matrix": tabulation.share_matrix,
    "key_findings": tabulation.key_findings,
}


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the study's tables and figure data as one version and list its contents."""
    common.keep_study(spark, folder)
    root = os.path.join(StageStore(spark, folder).root, "published")
    return snapshots.publish(spark, {name: report(spark, folder) for name, report in REPORTS.items()}, root)


def headline_numbers(cohort: DataFrame, odds: DataFrame, risks: DataFrame, exposure: str = models.EXPOSURE) -> DataFrame:
    """item, group, value, ci_low, ci_high, p_value: always the same 13 rows, with NULL where a number can't be had.

    ``odds`` is the table of odds ratios and ``risks`` that of risk ratios; only the exposure's adjusted rows are used.
    """
    spark, label, mode = cohort.sparkSession, F.col("LABOR_ONSET_GROUP_FINAL"), F.col("DELIVERY_MODE_GROUP_FINAL")
    tests = {"total": F.lit(True), **{level: F.coalesce(label == level, F.lit(False)) for level in P.ONSET_LEVELS}}
    cells, columns = [], {}

    def cell(item: str, group: str, value) -> None:
        columns[f"c{len(cells)}"] = value
        cells.append((item, group))

    for group, test in tests.items():
        cell("records", group, F.count_if(test))
    for group in P.ONSET_LEVELS:
        test, cesarean = tests[group], F.col("CS_BINARY_FINAL")
        cell("cs_pct", group, 100 * F.avg(F.when(test, cesarean)))
        for item, level in (("ved_pct", "VED"), ("nsd_pct", "NSD")):
            cell(item, group, 100 * safe_ratio(F.count_if(test & (mode == level)), F.count_if(test)))
    cell("review_flagged", "total", F.count_if(F.col("FLAG_LABOR_ONSET_REQUIRES_REVIEW") == 1))
    counted = cohort.agg(*[value.cast("double").alias(name) for name, value in columns.items()])
    none = F.lit(None).cast("double")
    numbers = counted.select(F.explode(F.array(*[
        F.struct(F.lit(item).alias("item"), F.lit(group).alias("group"), F.col(name).alias("value"))
        for name, (item, group) in zip(columns, cells)])).alias("r")).select(
        "r.*", none.alias("ci_low"), none.alias("ci_high"), none.alias("p_value"))

    found = odds.filter((F.col("model") == "adjusted") & (F.col("term") == exposure)).select(
        F.lit("adjusted_odds_ratio").alias("item"), F.col("odds_ratio").alias("value"), "ci_low", "ci_high", "p_value").unionByName(
        risks.filter(F.col("term") == exposure).select(
            F.concat(F.lower("contrast"), F.lit("_risk_ratio")).alias("item"), F.col("rrr").alias("value"), "ci_low", "ci_high", "p_value"))
    asked = spark.createDataFrame([(item, P.INDUCED) for item in ("adjusted_odds_ratio", "ved_risk_ratio", "cs_risk_ratio")],
                                  "item string, group string")
    return numbers.unionByName(asked.join(found, "item", "left"))


def headline_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Group sizes and rates, the review count and the exposure's adjusted estimates in the study cohort."""
    common.keep_study(spark, folder)
    return headline_numbers(common.cohort(spark, folder, "final"), models.odds_ratio_table(spark, folder), models.risk_ratio_table(spark, folder))


SUMMARIES = "monthly_summaries"


def add_to_summaries(spark: SparkSession, new: DataFrame, root: str) -> DataFrame:
    """Merge ``new`` records into the monthly summaries stored under ``root``; older records are not read.

    The merged summaries become a new version, so a stopped run leaves those before it. Adding the same records
    twice counts them twice.
    """
    found = summaries.monthly_summaries(new)
    if snapshots.current_version(spark, root):
        found = summaries.merged(snapshots.read_published(spark, root, SUMMARIES).unionByName(found))
    snapshots.publish(spark, {SUMMARIES: found}, root)
    return snapshots.read_published(spark, root, SUMMARIES)


def rolling_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and mothers over every trailing year, from the summaries stored for these inputs."""
    root = os.path.join(StageStore(spark, folder).root, SUMMARIES)
    if snapshots.current_version(spark, root):
        return summaries.rolling_profile(snapshots.read_published(spark, root, SUMMARIES))
    return summaries.rolling_profile(add_to_summaries(spark, common.records(spark, folder), root))
