"""Quality flags, cleaned columns and exclusion flags: new columns only, no row ever dropped.

Each rule is a small spec (name, predicate, description) compiled into one ``withColumns`` so every
flag of a stage is computed in the same projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.numeric import flag, is_close, safe_ratio
from cohortlens.operators.skew import attach_group_stats


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class FlagRule:
    name: str
    predicate: Callable[[], Column]
    rule: str
    rationale: str = ""
    bias_note: str = ""
    recommendation: str = ""


def decimal_weeks(week: str = "gestat_week", day: str = "gestat_day") -> Column:
    return _c(week).cast("double") + _c(day).cast("double") / F.lit(7.0)


QUALITY_RULES: tuple[FlagRule, ...] = (
    FlagRule("FLAG_STAGE1_EXTREME", lambda: _c("stage1_mins") > P.STAGE1_EXTREME_MINUTES,
             f"stage1_mins > {P.STAGE1_EXTREME_MINUTES} (longer than a day)"),
    FlagRule("FLAG_STAGE2_NEGATIVE", lambda: _c("stage2_mins") < 0, "stage2_mins < 0 (negative duration or code)"),
    FlagRule("FLAG_STAGE2_EXTREME", lambda: _c("stage2_mins") > P.STAGE2_EXTREME_MINUTES,
             f"stage2_mins > {P.STAGE2_EXTREME_MINUTES}"),
    FlagRule("FLAG_DELIVERY_TIME_CONFLICT", lambda: ~_c("delivery_time").eqNullSafe(_c("delivery_time_1")),
             "delivery_time and delivery_time_1 differ (one NULL and the other not counts)"),
    FlagRule("FLAG_GESTAT_INCONSISTENT",
             lambda: F.abs(_c("gestat_days_all") - decimal_weeks()) > P.GESTATION_TOLERANCE_WEEKS,
             f"|gestat_days_all - (week + day/7)| > {P.GESTATION_TOLERANCE_WEEKS}"),
)
DUPLICATE_RULE = FlagRule("FLAG_DUPLICATE_CHART", lambda: F.lit(True),
                          "chart value occurs on more than one row (NULL charts count as one shared value)")

EXCLUSION_RULES: tuple[FlagRule, ...] = (
    FlagRule("FLAG_PRETERM", lambda: _c("GESTAT_WEEKS_DECIMAL") < P.PRETERM_WEEKS,
             f"GESTAT_WEEKS_DECIMAL < {P.PRETERM_WEEKS}",
             "Preterm births differ in labour management and mode of delivery.",
             "Excluding them narrows the cohort to term births and limits generalisability.",
             "sensitivity analysis"),
    FlagRule("FLAG_POSTTERM", lambda: _c("GESTAT_WEEKS_DECIMAL") >= P.POSTTERM_WEEKS,
             f"GESTAT_WEEKS_DECIMAL >= {P.POSTTERM_WEEKS}",
             "Post-term pregnancy is itself an induction indication.",
             "Excluding them removes many induced births and may bias the exposure contrast.",
             "keep; adjust or stratify"),
    FlagRule("FLAG_EXTREME_BIRTH_WEIGHT",
             lambda: (_c("birth_weight") < P.BIRTH_WEIGHT_LOW) | (_c("birth_weight") > P.BIRTH_WEIGHT_HIGH),
             f"birth_weight < {P.BIRTH_WEIGHT_LOW} or > {P.BIRTH_WEIGHT_HIGH}",
             "Implausible weights are likely entry errors (units or typos).",
             "Errors are unlikely to depend on exposure; exclusion loses few rows.",
             "exclude after review"),
    FlagRule("FLAG_EXTREME_MATERNAL_AGE",
             lambda: (_c("age") < P.MATERNAL_AGE_LOW) | (_c("age") > P.MATERNAL_AGE_HIGH),
             f"age < {P.MATERNAL_AGE_LOW} or > {P.MATERNAL_AGE_HIGH}",
             "Implausible maternal ages are likely entry errors.",
             "Few rows; little bias expected.",
             "exclude after review"),
    FlagRule("FLAG_MISSING_DELIVERY_MODE", lambda: _c("deliver_mode").isNull(), "deliver_mode is NULL",
             "The outcome cannot be derived without a delivery mode.",
             "Complete-case analysis assumes the mode is missing at random.",
             "exclude from outcome models"),
    FlagRule("FLAG_MISSING_KEY_OUTCOME",
             lambda: _c("birth_weight").isNull() | _c("a_s_1").isNull() | _c("a_s_5").isNull(),
             "any of birth_weight, a_s_1, a_s_5 is NULL",
             "Neonatal outcomes are incomplete.",
             "Dropping rows for secondary outcomes may bias the primary analysis.",
             "do not exclude; handle per analysis"),
)

CLEANING_LOG = (
    ("GESTAT_WEEKS_DECIMAL", "gestat_week + gestat_day / 7", "decimal weeks from weeks and days"),
    ("STAGE2_MINS_CLEAN", "stage2_mins with exactly -1 set to NULL", "-1 is a suspected missing code"),
    ("STAGE2_MINS_CLEAN_FINAL", "stage2_mins with every negative set to NULL", "negative durations are impossible"),
)


def stage2_interim(stage2: str = "stage2_mins") -> Column:
    return F.when(~(_c(stage2) == F.lit(-1.0)) | _c(stage2).isNull(), _c(stage2))


def stage2_final(stage2: str = "stage2_mins") -> Column:
    return F.when(_c(stage2) >= 0, _c(stage2))


def clean_values(df: DataFrame) -> DataFrame:
    """Decimal gestation and cleaned second stage beside the originals."""
    return df.withColumns({
        "GESTAT_WEEKS_DECIMAL": decimal_weeks(),
        "STAGE2_MINS_CLEAN": stage2_interim(),
        "STAGE2_MINS_CLEAN_FINAL": stage2_final(),
    })


def duplicate_key_flag(df: DataFrame, key: str = P.KEY_COLUMN, out: str = "FLAG_DUPLICATE_CHART",
                       row_id: str = P.ROW_ID, **skew) -> DataFrame:
    """1 on every row whose key occurs on another row (NULL keys shared), else 0; never NULL."""
    counted = attach_group_stats(df, [key], {}, spread_by=row_id, count_name="_key_rows", **skew)
    return counted.withColumn(out, flag(F.col("_key_rows") > 1)).drop("_key_rows")


def quality_flags(df: DataFrame, with_duplicate_flag: bool = True, **skew) -> DataFrame:
    """Row-local quality flags, plus the repeated-chart flag, all 0/1 and never NULL."""
    out = df.withColumns({r.name: flag(r.predicate()) for r in QUALITY_RULES})
    if with_duplicate_flag:
        out = duplicate_key_flag(out, **skew)
    return out


def exclusion_flags(df: DataFrame) -> DataFrame:
    """Six exclusion flags; nothing is dropped."""
    return df.withColumns({r.name: flag(r.predicate()) for r in EXCLUSION_RULES})


def flag_summary(df: DataFrame, rules: Sequence[FlagRule] = QUALITY_RULES + (DUPLICATE_RULE,) + EXCLUSION_RULES) -> DataFrame:
    """Count and share of rows raised by every FLAG_* column, in one aggregate."""
    spark = df.sparkSession
    names = [c for c in df.columns if c.upper().startswith("FLAG_")]
    text = {r.name: r.rule for r in rules}
    if not names:
        return spark.createDataFrame([], "flag string, flagged bigint, share double, rule string")
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_c(n) == 1).alias(f"f{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("flag"), F.col(f"f{i}").cast("long").alias("flagged"),
                              safe_ratio(F.col(f"f{i}"), F.col("_rows")).alias("share"),
                              F.lit(text.get(n, "derived flag")).alias("rule")) for i, n in enumerate(names)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def exclusion_impact(df: DataFrame, rules: Sequence[FlagRule] = EXCLUSION_RULES) -> DataFrame:
    """Rows and share each exclusion flag would remove on its own, with its rationale."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_c(r.name) == 1).alias(f"f{i}") for i, r in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(r.name).alias("flag"), F.col(f"f{i}").cast("long").alias("excluded"),
                              safe_ratio(F.col(f"f{i}"), F.col("_rows")).alias("share"),
                              F.lit(r.rationale).alias("rationale"), F.lit(r.bias_note).alias("bias_note"),
                              F.lit(r.recommendation).alias("recommendation")) for i, r in enumerate(rules)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def cleaning_rule_log(spark) -> DataFrame:
    """The rule specification as a table: every flag and cleaned column with its rule text."""
    rows = [(r.name, "flag", r.rule) for r in QUALITY_RULES + (DUPLICATE_RULE,)]
    rows += [(name, "cleaned_column", rule + "; " + why) for name, rule, why in CLEANING_LOG]
    return spark.createDataFrame(rows, "column string, kind string, rule string")


def cleaned_variable_summary(df: DataFrame, columns: Sequence[str] = ("GESTAT_WEEKS_DECIMAL", "STAGE2_MINS_CLEAN")) -> DataFrame:
    """Per cleaned column: non-missing, missing, min, max, mean and exact median."""
    aggs = []
    for i, name in enumerate(columns):
        c = _c(name)
        aggs += [F.count(c).alias(f"n{i}"), F.count_if(c.isNull()).alias(f"m{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}"), F.avg(c).alias(f"mu{i}"), F.median(c).alias(f"md{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column"), F.col(f"n{i}").cast("long").alias("non_missing"),
                              F.col(f"m{i}").cast("long").alias("missing"), F.col(f"lo{i}").cast("double").alias("min"),
                              F.col(f"hi{i}").cast("double").alias("max"), F.col(f"mu{i}").cast("double").alias("mean"),
                              F.col(f"md{i}").cast("double").alias("median")) for i, name in enumerate(columns)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def cleaning_diff(df: DataFrame, pairs: Sequence[tuple[str, str]] = (("gestat_days_all", "GESTAT_WEEKS_DECIMAL"),
                                                                     ("stage2_mins", "STAGE2_MINS_CLEAN")),
                  atol: float = 1e-6, rtol: float = 1e-5) -> DataFrame:
    """Per raw/clean pair: NULLs before and after and rows whose value changed."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (raw, clean) in enumerate(pairs):
        a, b = _c(raw).cast("double"), _c(clean).cast("double")
        same = (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & F.coalesce(is_close(a, b, atol, rtol), F.lit(False)))
        aggs += [F.count_if(a.isNull()).alias(f"b{i}"), F.count_if(b.isNull()).alias(f"a{i}"),
                 F.count_if(~same).alias(f"c{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(raw).alias("raw_column"), F.lit(clean).alias("clean_column"),
                              F.col(f"b{i}").cast("long").alias("nulls_before"), F.col(f"a{i}").cast("long").alias("nulls_after"),
                              (F.col(f"a{i}") - F.col(f"b{i}")).cast("long").alias("null_change"),
                              F.col(f"c{i}").cast("long").alias("rows_changed"),
                              safe_ratio(F.col(f"c{i}"), F.col("_rows")).alias("changed_share"))
                     for i, (raw, clean) in enumerate(pairs)])
    return one.select(F.explode(rows).alias("r")).select("r.*")
