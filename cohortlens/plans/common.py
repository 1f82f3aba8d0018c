"""Loading the inputs and the derived stages that most runners share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import tabulate
from cohortlens.plans import stages
from cohortlens.plans.pipeline import CUBE, StageStore
from cohortlens.sources import tables


def records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_records(spark, folder)


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_calendar(spark, folder)


#: Records of the study period, kept for jobs that make several reports of them.
STUDY = "study_records"


def v03(spark: SparkSession, folder: str, with_duplicate_flag: bool = False, period: str | None = None, study: bool = False) -> DataFrame:
    """The final stage: the committed snapshot of these inputs when one exists, else built in one plan.

    A snapshot is keyed by the input files and the stage rules, so it always equals the in-plan result;
    reading it lets Parquet prune to the few columns a report needs, and to the folder of ``period``, if one is
    given. Built in-plan, the repeated-chart flag (a shuffle of the whole table) is left out unless asked for.
    With ``study``, records outside the study period may be missing, so those that ``keep_study`` wrote will do.
    """
    try:
        store = StageStore(spark, folder)
        if store.complete("v03"):
            return store.read("v03", period)
        kept = study and not with_duplicate_flag and store.complete(STUDY)
    except RuntimeError:
        kept = False
    built = store.read(STUDY) if kept else stages.all_stages(
        records(spark, folder), calendar(spark, folder), with_duplicate_flag=with_duplicate_flag)
    return built if period is None else built.filter(F.col("COVID_POLICY_PERIOD_FINAL") == period)


def keep_study(spark: SparkSession, folder: str) -> None:
    """Derive the study period's records once and store them, unless the final stage is there to be read.

    Otherwise every pass over the cohort would derive all labels again.
    """
    store = StageStore(spark, folder)
    if not store.complete("v03") and not store.complete(STUDY):
        store.write(STUDY, v03(spark, folder).filter(
            (F.col("COVID_POLICY_PERIOD") == P.STUDY_PERIOD) | (F.col("COVID_POLICY_PERIOD_FINAL") == P.STUDY_PERIOD)))


def outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The stored cube of these inputs when one exists, else counted from the records."""
    try:
        store = StageStore(spark, folder)
        if store.complete(CUBE):
            return store.read(CUBE)
    except RuntimeError:
        pass
    return tabulate.outcome_cube(v03(spark, folder))


def outcome_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The number ``n`` of records for each period, onset label and mode."""
    return tabulate.cube_cells(outcome_cube(spark, folder))


ANALYSIS_NUMBERS = ("age", "bmi", "GESTAT_WEEKS_DECIMAL", "birth_weight", "gravida", "para", "stage1_mins")


def select_cohort(v03_df: DataFrame, variant: str = "final", period: str = P.STUDY_PERIOD) -> DataFrame:
    """The analysis cohort: records linked to ``period``, with the chosen onset labels.

    ``final`` keeps every record of the period (NULL labels included) and uses the final labels;
    ``base`` keeps only the two main base groups and uses the base labels.
    """
    if variant == "final":
        out = v03_df.filter(F.col("COVID_POLICY_PERIOD_FINAL") == F.lit(period)).withColumns({
            "onset_group": F.col("LABOR_ONSET_GROUP_FINAL"), "mode_group": F.col("DELIVERY_MODE_GROUP_FINAL")})
    elif variant == "base":
        out = v03_df.filter((F.col("COVID_POLICY_PERIOD") == F.lit(period))
                            & F.col("LABOR_ONSET_GROUP").isin(*P.ONSET_LEVELS)).withColumns({
            "onset_group": F.col("LABOR_ONSET_GROUP"), "mode_group": F.col("DELIVERY_MODE_GROUP")})
    else:
        raise ValueError(f"unknown label variant {variant!r}")
    return analysis_numbers(out)


def analysis_numbers(df: DataFrame) -> DataFrame:
    """The analysis columns as doubles, NaN read as NULL."""
    numbers = {name: F.col(name).cast("double") for name in ANALYSIS_NUMBERS}
    return df.withColumns({name: F.when(~F.isnan(c), c) for name, c in numbers.items()})


def write_reports(spark: SparkSession, folder: str, name: str, bundle: dict[str, DataFrame]) -> None:
    """Write the reports that accompany the result of one query."""
    StageStore(spark, folder).write_reports(name, bundle)


def cohort(spark: SparkSession, folder: str, variant: str = "final", period: str = P.STUDY_PERIOD) -> DataFrame:
    return select_cohort(v03(spark, folder, period=period if variant == "final" else None, study=period == P.STUDY_PERIOD), variant, period)
