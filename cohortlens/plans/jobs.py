"""End-to-end jobs: each stage job writes its snapshot and reports; the other jobs write report bundles.

Every job takes ``(spark, folder)``, writes under the session's output root and returns its main
result read back or computed from the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import audits, clean, inference, labels, periods, profile, quality, tabulate
from cohortlens.plans import checks, common, models, profiling, stages
from cohortlens.plans.pipeline import StageStore, build_stage
from cohortlens.session import cut_lineage
from cohortlens.sources import tables


def _stage_job(spark: SparkSession, folder: str, stage: str) -> tuple[StageStore, DataFrame]:
    """Build one stage; raises FileNotFoundError if the stage before it is absent or unfinished."""
    store = StageStore(spark, folder)
    return store, build_stage(store, stage)


# --- stage jobs -----------------------------------------------------------------------------------------

def build_interim_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Quality flags and cleaned columns on every record; writes the interim stage and its reports."""
    store, interim = _stage_job(spark, folder, "interim")
    store.write_reports("interim", {
        "flag_summary": clean.flag_summary(interim),
        "cleaning_rule_log": clean.cleaning_rule_log(spark),
        "cleaning_diff": clean.cleaning_diff(interim),
        "cleaned_variable_summary": clean.cleaned_variable_summary(interim),
    })
    return interim.select("row_id", "FLAG_STAGE1_EXTREME", "FLAG_STAGE2_NEGATIVE", "FLAG_STAGE2_EXTREME",
                          "FLAG_DUPLICATE_CHART", "FLAG_DELIVERY_TIME_CONFLICT", "FLAG_GESTAT_INCONSISTENT",
                          "GESTAT_WEEKS_DECIMAL", "STAGE2_MINS_CLEAN")


BLUEPRINT = (
    ("exposure", "LABOR_ONSET_GROUP", "derived"), ("outcome", "DELIVERY_MODE_GROUP", "derived"),
    ("covariate", "age", "source"), ("covariate", "bmi", "source"), ("covariate", "GESTAT_WEEKS_DECIMAL", "derived"),
    ("covariate", "birth_weight", "source"), ("covariate", "gravida", "source"), ("covariate", "para", "source"),
    ("exploratory", "stage1_mins", "source"), ("exploratory", "STAGE2_MINS_CLEAN", "derived"),
    ("descriptive", "marriage", "source"), ("descriptive", "education", "source"), ("descriptive", "epa_timing", "source"),
    ("identifier", "parto_no", "source"), ("identifier", "baby_no", "source"), ("identifier", "chart", "source"),
    ("identifier", "acc_no", "source"),
)


def variable_blueprint(df: DataFrame) -> DataFrame:
    """Declared analysis variables with their role and whether the stage has them."""
    spark = df.sparkSession
    rows = [(role, name, origin, name in df.columns) for role, name, origin in BLUEPRINT]
    return spark.createDataFrame(rows, "role string, variable string, origin string, present_in_dataset boolean")


def cohort_overview(df: DataFrame) -> dict[str, DataFrame]:
    """Mode, parity and epidural distributions, numeric summaries of key measures, and NULL profile."""
    return {
        "overview_value_distribution": profile.value_distribution(df, ("deliver_mode", "para", "epa_timing", "epa_time", "pain")),
        "overview_numeric_distribution": profile.numeric_distribution(df, ("GESTAT_WEEKS_DECIMAL", "age", "birth_weight")),
        "overview_null_profile": profile.null_profile(df),
    }


OVERVIEW_SCHEMA = "section string, variable string, item string, count bigint, value double"


def cohort_overview_table(df: DataFrame) -> DataFrame:
    """The overview bundle stacked as one long table (section, variable, item, count, value).

    value_distribution rows carry a value's count and share, numeric_distribution rows a statistic,
    and null_profile rows the NULL count with its share and the distinct count.
    """
    parts = cohort_overview(df)
    values = parts["overview_value_distribution"].select(
        F.lit("value_distribution").alias("section"), "variable", F.col("value").alias("item"),
        F.col("count").cast("long"), F.col("pct").cast("double").alias("value"))
    numbers = parts["overview_numeric_distribution"].select(
        F.lit("numeric_distribution").alias("section"), "variable", F.col("statistic").alias("item"),
        F.lit(None).cast("long").alias("count"), F.col("value").cast("double"))
    nulls = parts["overview_null_profile"].select(
        F.lit("null_profile").alias("section"), F.col("column").alias("variable"), F.explode(F.array(
            F.struct(F.lit("missing").alias("item"), F.col("missing").cast("long").alias("count"),
                     F.col("missing_share").cast("double").alias("value")),
            F.struct(F.lit("distinct").alias("item"), F.col("distinct").cast("long").alias("count"),
                     F.lit(None).cast("double").alias("value")))).alias("r")).select("section", "variable", "r.*")
    return values.unionByName(numbers).unionByName(nulls)


def cohort_overview_report(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate-stage overview as one long table: mode, parity and epidural counts, key numbers, NULLs.

    The committed candidate snapshot is read when it exists; otherwise the stage is built once and
    checkpointed, so the three parts of the overview do not each rebuild it.
    """
    store = StageStore(spark, folder)
    if store.complete("candidate"):
        candidate = store.read("candidate")
    else:
        candidate = cut_lineage(stages.candidate_stage(stages.interim_stage(common.records(spark, folder))), cache=False)
    return cohort_overview_table(candidate)


def build_candidate_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion flags on the interim stage, which must exist; writes the candidate stage and reports."""
    store, candidate = _stage_job(spark, folder, "candidate")
    store.write_reports("candidate", {
        "exclusion_impact": clean.exclusion_impact(candidate),
        "variable_blueprint": variable_blueprint(candidate),
        **cohort_overview(candidate),
    })
    return candidate.select("row_id", *[r.name for r in clean.EXCLUSION_RULES])


def build_v01_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Base labels, base mode group, event time and linked period on the candidate stage, which must exist.

    Writes v01, the calendar status and the label reports.
    """
    store, v01 = _stage_job(spark, folder, "v01")
    cal = tables.load_calendar(spark, folder)
    status = periods.calendar_status(cal, v01, "COVID_POLICY_PERIOD")
    store.write_reports("v01", {
        "calendar_status": status,
        "calendar_summary": periods.calendar_summary(status),
        "label_distribution": audits.label_distribution(v01),
        "label_counts": audits.label_counts(v01, "LABOR_ONSET_GROUP"),
        "rule_source_counts": audits.label_counts(v01, "LABOR_ONSET_RULE_SOURCE"),
        "mode_mapping": v01.groupBy("deliver_mode", "DELIVERY_MODE_GROUP").count(),
    })
    return v01.select("row_id", "DELIVERY_DATE_FINAL", "LABOR_ONSET_GROUP", "LABOR_ONSET_RULE_SOURCE",
                      "FLAG_LABOR_ONSET_UNCERTAIN", "DELIVERY_MODE_GROUP", "COVID_POLICY_PERIOD")


def validate_onset_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sensitivity labels and review flag on v01, which must exist; writes v02 with its validation reports."""
    store, v02 = _stage_job(spark, folder, "v02")
    compared = labels.classify_final(v02.drop("FLAG_LABOR_ONSET_REQUIRES_REVIEW"))
    sample = audits.review_sample(v02)
    store.write_reports("v02", {
        "pgadm_value_audit": audits.value_keyword_audit(v02),
        "induction_reason_audit": audits.value_topic_audit(v02),
        "classifier_comparison": audits.classifier_comparison(compared),
        "disagreeing_rows": audits.disagreeing_rows(compared).select(
            "row_id", "pgadm", "reason_of_induction", "LABOR_ONSET_GROUP", "LABOR_ONSET_GROUP_FINAL"),
        "uncertain_rows": v02.filter(F.col("LABOR_ONSET_GROUP_SENSITIVITY") == P.UNCERTAIN).select(
            "row_id", "pgadm", "reason_of_induction", "LABOR_ONSET_GROUP"),
        "manual_review_sample": sample,
        "manual_review_summary": audits.review_sample_summary(sample),
    })
    return v02.select("row_id", "LABOR_ONSET_GROUP_SENSITIVITY", "FLAG_LABOR_ONSET_REQUIRES_REVIEW",
                      "LABOR_ONSET_VALIDATION_NOTE")


def build_v03_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Final labels, outcomes, cleaned stage 2, period and lineage on v02, which must exist.

    Writes v03, the lineage summary and the scorecard.
    """
    store, v03 = _stage_job(spark, folder, "v03")
    cal = tables.load_calendar(spark, folder)
    lineage = [c for c in v03.columns if c.endswith("_LINEAGE")]
    store.write_reports("v03", {
        "lineage_summary": profile.column_value_counts(v03, lineage),
        "period_scorecard": tabulate.period_scorecard(v03, cal),
        "period_scorecard_cs_matrix": tabulate.rate_by_group(
            v03, ["COVID_POLICY_PERIOD_FINAL", "LABOR_ONSET_GROUP_FINAL"], ["period", "onset_group"], "CS_BINARY_FINAL",
            [cal.select("period_name"), list(P.ONSET_LEVELS)]),
    })
    return v03.select("row_id", "DELIVERY_DATE_FINAL", "LABOR_ONSET_GROUP_FINAL", "FLAG_LABOR_ONSET_REQUIRES_REVIEW",
                      "DELIVERY_MODE_GROUP_FINAL", "CS_BINARY_FINAL", "OPERATIVE_DELIVERY_BINARY_FINAL",
                      "VAGINAL_BIRTH_BINARY_FINAL", "STAGE2_MINS_CLEAN_FINAL", "COVID_POLICY_PERIOD_FINAL",
                      "LABOR_ONSET_GROUP_FINAL_LINEAGE")


# --- audit and exploration ------------------------------------------------------------------------------

EXPECTED_COLUMNS = tuple(P.ID_COLUMNS) + tuple(P.RANGE_RULES) + (
    "gestat_week", "gestat_day", "gestat_days_all", "delivery_time", "delivery_time_1", "pgadm", "deliver_mode",
    "marriage", "education")


def audit_raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and audit the raw export; writes the profile reports and the issue ledger with detail tables."""
    workbook = tables.load_workbook(spark, folder)
    raw = workbook[tables.RECORDS]
    records = tables.nan_as_null(raw)
    headers = workbook[tables.SHEET_HEADERS]
    codes = quality.codebook_values(workbook[tables.CODEBOOK], checks.CODEBOOK_VARIABLES)
    dup_headers = quality.duplicate_headers(headers, "records")
    dup_rows = quality.duplicate_rows(raw)
    dup_ids = quality.duplicate_ids(records)
    ranges = quality.range_violations(records, quality.rules_by_name(records.columns))
    gestation = ("gestat_week", "gestat_day", "gestat_days_all")
    unit = quality.unit_consistency(records.withColumns(
        {c: F.lit(None).cast("double") for c in gestation if c not in records.columns}))
    domain = quality.domain_violations(records, codes, checks.CODEBOOK_VARIABLES)
    store = StageStore(spark, folder)
    # Two reports need the counts of all values, one of them twice. They read NaN as NULL, so both tables share them.
    counts = store.write("value_counts", profile.column_value_counts(raw))
    store.write_reports("audit", {
        "table_overview": profile.table_overview(workbook),
        "missing_report": profile.missing_report(raw, counts=counts),
        "numeric_summary": profile.numeric_summary(records),
        "category_value_counts": profile.category_value_counts(records, counts=counts),
        "duplicate_header_detail": dup_headers, "duplicate_row_detail": dup_rows, "duplicate_id_detail": dup_ids,
        "range_detail": ranges, "domain_detail": domain,
    })
    root = store.report_dir("audit")
    dup_rows_w = spark.read.parquet(f"{root}/duplicate_row_detail")
    parts = [
        spark.read.parquet(f"{root}/duplicate_header_detail").select(
            F.lit("duplicate_header").alias("issue_type"), F.col("column_name").alias("column"),
            F.col("duplicate_count").alias("count"), F.lit("header text appears more than once in sheet records").alias("details")),
        dup_rows_w.agg(F.count(F.lit(1)).alias("count"), F.countDistinct("first_row_id").alias("_sets")).filter("count > 0").select(
            F.lit("duplicate_rows").alias("issue_type"), F.lit("(all columns but row_id)").alias("column"), "count",
            F.concat(F.col("_sets").cast("string"), F.lit(" sets of identical records")).alias("details")),
        spark.read.parquet(f"{root}/duplicate_id_detail").groupBy("column").agg(
            F.sum("duplicate_count").alias("count"), F.count(F.lit(1)).alias("_values")).select(
            F.lit("duplicate_id").alias("issue_type"), "column", "count",
            F.concat(F.col("_values").cast("string"), F.lit(" repeated values")).alias("details")),
        spark.read.parquet(f"{root}/range_detail").select(
            F.lit("range").alias("issue_type"), "column", F.col("violations").alias("count"),
            F.concat(F.lit("outside "), F.col("low").cast("string"), F.lit("-"), F.col("high").cast("string"),
                     F.lit("; examples: "), F.col("examples")).alias("details")),
        unit.filter("mismatches > 0").select(
            F.lit("unit").alias("issue_type"), F.lit("gestat_days_all").alias("column"), F.col("mismatches").alias("count"),
            F.concat(F.lit("unit inferred as "), F.col("unit"), F.lit("; examples: "), F.coalesce("examples", F.lit(""))).alias("details")),
        spark.read.parquet(f"{root}/domain_detail").groupBy("variable", "status").agg(F.sum("count").alias("count")).select(
            F.lit("domain").alias("issue_type"), F.col("variable").alias("column"), "count",
            F.col("status").alias("details")),
        quality.missing_column_issues(records, EXPECTED_COLUMNS),
    ]
    ledger = quality.issue_ledger(parts, spark)
    store.write_reports("audit_ledger", {"issue_ledger": ledger})
    return spark.read.parquet(f"{store.report_dir('audit_ledger')}/issue_ledger").orderBy("issue_type", "column")


def _finding(topic: str, count: DataFrame, text: str) -> DataFrame:
    return count.select(F.lit(topic).alias("topic"), F.col("value").cast("long").alias("count"), F.lit(text).alias("finding"))


def explore_suspect_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Investigate suspect raw columns; writes every detail report and returns one finding per topic."""
    records = common.records(spark, folder)
    raw = tables.load_raw_records(spark, folder)
    codebook = tables.read_table(spark, folder, tables.CODEBOOK)
    store = StageStore(spark, folder)
    root = store.report_dir("explore")
    rd = lambda n: spark.read.parquet(f"{root}/{n}")
    # Written first, since the detail rows are found by it.
    store.write_reports("explore", {"chart_triage": quality.duplicate_key_triage(records)})
    extreme = quality.extreme_rows(records)
    bundle = {
        "gestation_numeric_distribution": profile.numeric_distribution(records, ("gestat_days_all",)),
        "gestation_histogram": profile.histogram_bins(records, "gestat_days_all"),
        "formula_hypotheses": quality.formula_hypotheses(records),
        "formula_residuals": quality.formula_residuals(records),
        "decimal_precision": quality.decimal_precision_profile(raw, "gestat_days_all"),
        "timestamp_pair": quality.column_pair_compare(records, "delivery_time"),
        **quality.column_pair_rows(records, "delivery_time"),
        "stage1_histogram": profile.histogram_bins(records, "stage1_mins"),
        "stage1_extreme_rows": extreme,
        "stage1_extreme_summary": profile.numeric_distribution(extreme, ("stage1_mins",)),
        "stage1_extreme_first_rows": extreme.orderBy("row_id").limit(50),
        "stage1_extreme_by_mode_reason": quality.extreme_case_profile(records),
        "stage1_digit_heaping": quality.digit_heaping(records),
        "stage2_sentinels": quality.sentinel_codes(records),
        "stage2_negative_rows": records.filter(F.col("stage2_mins") < 0),
        "chart_triage_detail": quality.duplicate_key_detail(records, rd("chart_triage")),
        "codebook_profile": profiling.codebook_profile(spark, folder),
        "codebook_values": quality.codebook_values(codebook, checks.CODEBOOK_VARIABLES),
    }
    store.write_reports("explore", bundle)
    findings = [
        _finding("gestation_unit", rd("formula_hypotheses").filter(F.col("hypothesis") == "decimal_weeks")
                 .select(F.col("close_matches").alias("value")), "rows matching decimal weeks (week + day/7) within 0.001"),
        _finding("timestamp_pair", rd("timestamp_pair").select(F.col("differing").alias("value")),
                 "rows where delivery_time and delivery_time_1 differ null-safely"),
        _finding("stage1_extreme", rd("stage1_digit_heaping").filter("divisor = 5").select(F.col("rows").alias("value")),
                 "rows with stage1_mins above 1440"),
        _finding("stage1_hhmm_like", rd("stage1_digit_heaping").filter("divisor = 5").select(F.col("hhmm_like").alias("value")),
                 "extreme stage 1 values that read as HHMM clock times"),
        _finding("stage2_minus_one", rd("stage2_sentinels").agg(F.max("minus_one_count").alias("value")),
                 "rows with stage2_mins equal to -1 (suspected missing code)"),
        _finding("repeated_chart", rd("chart_triage").agg(F.count(F.lit(1)).alias("value")),
                 "chart values on more than one row"),
        _finding("codebook_codes", rd("codebook_values").agg(F.count(F.lit(1)).alias("value")),
                 "codes mined from the codebook for the coded columns"),
    ]
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out


def operationalize_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Time coverage and keyword candidate counts; writes coverage, monthly counts and the first uncertain rows."""
    records = common.records(spark, folder)
    flagged = labels.keyword_candidates(records)
    store = StageStore(spark, folder)
    store.write_reports("operationalize", {
        "temporal_coverage": periods.temporal_coverage(records),
        "monthly_counts": periods.monthly_counts(records, "delivery_time", keep_missing=True),
        "first_uncertain_rows": flagged.filter(F.col("uncertain_candidate") == 1).orderBy("row_id").limit(200).select(
            "row_id", "pgadm", "reason_of_induction", "spontaneous_candidate", "induction_candidate", "uncertain_candidate"),
    })
    agg = flagged.agg(F.count(F.lit(1)).alias("_rows"), F.sum("spontaneous_candidate").alias("s"),
                      F.sum("induction_candidate").alias("i"), F.sum("uncertain_candidate").alias("u"))
    rows = F.array(*[F.struct(F.lit(name).alias("candidate"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n"),
                              (F.col(c) / F.col("_rows")).alias("share")) for name, c in
                     (("spontaneous", "s"), ("induction", "i"), ("uncertain", "u"))])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def _bundle_index(store: StageStore, job: str, names: list[str]) -> DataFrame:
    spark = store.spark
    parts = [spark.read.parquet(f"{store.report_dir(job)}/{n}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("report"), F.col("rows").cast("long"), F.lit(f"{store.report_dir(job)}/{n}").alias("path"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def descriptive_outcome_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive tables and outcome profiles by base onset group; returns an index of the written reports."""
    common.keep_study(spark, folder)
    cohort = common.cohort(spark, folder, "base")
    bundle = {
        "continuous_by_group": tabulate.continuous_by_group(cohort, "onset_group", P.CONTINUOUS_VARIABLES),
        "categorical_by_group": tabulate.categorical_by_group(cohort, "onset_group", P.CATEGORICAL_VARIABLES),
        "outcome_overall": tabulate.overall_distribution(cohort, "DELIVERY_MODE_GROUP"),
        "outcome_by_group": tabulate.crosstab_row_pct(cohort, "onset_group", "DELIVERY_MODE_GROUP"),
        "outcome_profile": tabulate.outcome_profile(cohort, "onset_group", "DELIVERY_MODE_GROUP"),
        "neonatal_profile": tabulate.threshold_outcome_profile(cohort, "onset_group"),
        "duration_profile": tabulate.duration_flag_profile(cohort, "onset_group", "DELIVERY_MODE_GROUP"),
        "summary_by_group_and_mode": tabulate.summarize_by_group(cohort, ["onset_group", "DELIVERY_MODE_GROUP"],
                                                                 ["birth_weight", "stage1_mins"], ["onset_group", "mode_group"]),
        "birth_weight_box": tabulate.box_stats(cohort, "onset_group", "birth_weight"),
        "stage1_box": tabulate.box_stats(cohort, "onset_group", "stage1_mins"),
        "mode_share_matrix": tabulate.share_matrix(cohort, "onset_group", "DELIVERY_MODE_GROUP", ("CS", "VED", "NSD", P.MODE_OTHER)),
        "key_findings": tabulate.key_findings(cohort, "onset_group", "DELIVERY_MODE_GROUP"),
    }
    store = StageStore(spark, folder)
    store.write_reports("descriptive", bundle)
    return _bundle_index(store, "descriptive", list(bundle))


PRELIMINARY_SCHEMA = ("outcome string, model string, term string, coef double, odds_ratio double, ci_low double, "
                      "ci_high double, p_value double, n bigint, events bigint, converged boolean")


def preliminary_models(spark: SparkSession, folder: str) -> DataFrame:
    """Crude, adjusted and exploratory logit models of cesarean and operative birth on base onset groups."""
    common.keep_study(spark, folder)
    cohort = models.with_exposure(common.cohort(spark, folder, "base"))
    mode = F.col("DELIVERY_MODE_GROUP")
    # The final stage overwrites the review flag of the sensitivity labels, which the sensitivity model needs.
    cohort = cohort.withColumns({"_cesarean": F.coalesce(mode == "CS", F.lit(False)).cast("double"),
                                 "_operative": F.coalesce(mode.isin("CS", "VED"), F.lit(False)).cast("double"),
                                 "_review": labels.classify_sensitivity_columns()["FLAG_LABOR_ONSET_REQUIRES_REVIEW"]})
    specs = {"crude": (), "adjusted": P.COVARIATES, "exploratory": P.EXPLORATORY_COVARIATES}
    planned = {f"{outcome}:{model}": (F.col(f"_{outcome}"), covs, None) for outcome in ("cesarean", "operative") for model, covs in specs.items()}
    fits = models.fit_together(cohort, {**planned, "cesarean:sensitivity": (F.col("_cesarean"), P.COVARIATES, F.col("_review") == 0)})
    rows = [(*name.split(":"), *r, fits[name].n, fits[name].events, fits[name].converged) for name in planned for r in inference.term_rows(fits[name])]
    excl = cohort.agg(F.count_if(F.col("_review") != 0).alias("excluded"),
                      F.count_if(F.col("_review") == 0).alias("remaining"))
    crude = inference.crude_odds_ratio(cohort, {"cesarean": "_cesarean", "operative": "_operative"},
                                       F.col(models.EXPOSURE) == 1)
    store = StageStore(spark, folder)
    store.write_reports("preliminary_models", {
        "crude_association": crude,
        "crude_crosstab_cesarean": tabulate.crosstab_row_pct(cohort, "onset_group", "_cesarean"),
        "crude_crosstab_operative": tabulate.crosstab_row_pct(cohort, "onset_group", "_operative"),
        "crude_crosstab_mode": tabulate.crosstab_row_pct(cohort, "onset_group", "DELIVERY_MODE_GROUP"),
        "model_diagnostics": inference.diagnostics_table(spark, fits),
        "sensitivity_refit": inference.logistic_table(spark, fits["cesarean:sensitivity"]).crossJoin(excl),
    })
    return spark.createDataFrame(rows, PRELIMINARY_SCHEMA)


def publication_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables 1–4, figure data and headline numbers from the final study cohort; returns the report index."""
    common.keep_study(spark, folder)
    cohort = common.cohort(spark, folder, "final")
    v03 = common.v03(spark, folder)
    cal = tables.load_calendar(spark, folder)
    t2 = models.odds_ratio_table(spark, folder)
    bundle = {
        "table1_characteristics": models.characteristics_table(spark, folder),
        "table2_odds_ratios": t2,
        "table3_risk_ratios": models.risk_ratio_table(spark, folder),
        "table4_secondary_outcomes": models.secondary_outcomes_table(spark, folder),
        "figure1_cohort_flow": tabulate.cohort_flow(common.records(spark, folder), cohort),
        "figure2_mode_share_percent": tabulate.share_matrix(cohort, "onset_group", "mode_group", scale=100.0),
        "figure3_key_findings": tabulate.key_findings(cohort, "onset_group", "mode_group"),
        "forest_plot_data": t2.filter(F.col("term") == models.EXPOSURE),
        "period_cs_rate_matrix": tabulate.rate_by_group(
            v03, ["COVID_POLICY_PERIOD_FINAL", "LABOR_ONSET_GROUP_FINAL"], ["period", "onset_group"], "CS_BINARY_FINAL",
            [cal.select("period_name"), list(P.ONSET_LEVELS)]),
    }
    store = StageStore(spark, folder)
    store.write_reports("publication", bundle)
    return _bundle_index(store, "publication", list(bundle))


def verify_study_window(spark: SparkSession, folder: str) -> DataFrame:
    """Check the linked study-period times against the window; writes monthly, yearly and reconciliation reports."""
    v03 = common.v03(spark, folder)
    in_period = v03.filter(F.col("COVID_POLICY_PERIOD_FINAL") == P.STUDY_PERIOD)
    recomputed = v03.withColumn("period_recomputed", periods.cutpoint_period("DELIVERY_DATE_FINAL"))
    stored = "COVID_POLICY_PERIOD_FINAL"
    store = StageStore(spark, folder)
    store.write_reports("study_window", {
        "monthly_counts": periods.monthly_counts(in_period, "DELIVERY_DATE_FINAL", keep_missing=False),
        "yearly_counts": periods.yearly_counts(in_period, "DELIVERY_DATE_FINAL"),
        "period_reconciliation": periods.period_reconciliation(recomputed, stored, "period_recomputed", P.PERIOD_ALIAS),
    })
    return periods.study_window_check(in_period, "DELIVERY_DATE_FINAL")


class CohortCheckFailed(RuntimeError):
    """Raised when the cohort integrity check fails before building the baseline table."""


def baseline_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the cohort (stop on FAIL), then write the baseline table and its metadata."""
    common.keep_study(spark, folder)
    v03 = common.v03(spark, folder, study=True)
    in_period = v03.filter(F.col("COVID_POLICY_PERIOD") == P.STUDY_PERIOD)
    integrity = quality.cohort_integrity(in_period, "LABOR_ONSET_GROUP")
    failed = [r["check"] for r in integrity.filter(F.col("status") == "FAIL").collect()]
    if failed:
        raise CohortCheckFailed(f"cohort integrity failed: {', '.join(failed)}")
    table = models.baseline_table(spark, folder)
    store = StageStore(spark, folder)
    store.write_reports("baseline", {"cohort_integrity": integrity, "baseline_table": table,
                                     "baseline_metadata": models.baseline_imbalance(spark, folder)})
    return table
