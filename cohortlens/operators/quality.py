"""Data-quality checks: duplicates, ranges, units, codebook domains, column pairs and sentinels.

Checks are aggregates. Where examples are listed, the first rows by ``row_id`` are taken with a
window ``row_number() <= k``, which Spark turns into a per-partition top-k before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlens import presets as P
from cohortlens.functions.fmt import format_pattern
from cohortlens.functions.numeric import is_close, safe_ratio
from cohortlens.functions.text import strip_text
from cohortlens.operators.skew import attach_group_stats, attach_key_table
from cohortlens.session import cut_lineage

TYPE_WORDS = ("numeric", "nominal", "ordinal", "categorical", "integer", "text", "string", "date", "datetime")
# A code: a run of letters, digits, _ . - after the cell start, a comma, white space, ';' or '/',
# followed (spaces allowed) by '=', ':' or the full-width colon.
CODE_PATTERN = r"(?U)(?:^|[,\s;/])([A-Za-z0-9_.\-]+)\s*[=:：]"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


# --- duplicates -------------------------------------------------------------------------------------

def duplicate_headers(headers: DataFrame, sheet: str | None = None) -> DataFrame:
    """Per sheet, header texts seen more than once (exact comparison, NULL cells ignored)."""
    h = headers.filter(F.col("header_text").isNotNull())
    if sheet is not None:
        h = h.filter(F.col("sheet_name") == sheet)
    return (h.groupBy("sheet_name", F.col("header_text").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("duplicate_count")).filter("duplicate_count > 1")
            .orderBy("sheet_name", "column_name"))


#: What tells the records of one chart apart.
TRIAGE_COLUMNS = ("delivery_time", "delivery_time_1", "baby_no", "parto_no", "deliver_mode", "acc_no")


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """64-bit hash of the listed columns that equal rows always share.

    NULL positions are hashed too (Spark's hash skips NULL inputs), and -0.0 is folded into 0.0 as
    grouping does; NaN already hashes as one value. Different rows may collide, so a fingerprint
    only proposes candidates.
    """
    values = []
    for name in columns:
        c = _c(name)
        if df.schema[name].dataType.typeName() in ("double", "float"):
            c = c + F.lit(0.0)
        values.append(c)
    nulls = F.array(*[_c(name).isNull() for name in columns])
    return F.xxhash64(nulls, *values)


def duplicate_rows(df: DataFrame, row_id: str = P.ROW_ID, fingerprint=row_fingerprint, **skew) -> DataFrame:
    """Every member of each set of rows identical in all columns but ``row_id`` (NULL = NULL, NaN = NaN).

    The whole table is shuffled only as (fingerprint, row id) pairs: fingerprints held by more than
    one row mark the candidates, which are the only rows compared on every column. Identical rows
    share a fingerprint, so no duplicate is missed, and the exact comparison removes collisions.
    Rows of fingerprints that occur very often are spread over all tasks.
    """
    keys = [c for c in df.columns if c != row_id]
    hashed = df.withColumn("_fp", fingerprint(df, keys))
    # Both intermediate tables are stored once, so later steps neither rescan nor rehash the input.
    per_fp = cut_lineage(hashed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_fp_rows")).filter("_fp_rows > 1"),
                         cache=False)
    candidates = attach_key_table(hashed, per_fp, ["_fp"], "_fp_rows", spread_by=row_id, how="inner", **skew)
    candidates = cut_lineage(candidates.select(*[_c(c) for c in df.columns]), cache=False)
    stats = {"first_row_id": F.min(_c(row_id))}
    with_stats = attach_group_stats(candidates, keys, stats, spread_by=row_id, count_name="group_size", **skew)
    return (with_stats.filter(F.col("group_size") > 1)
            .select(_c(row_id).alias("row_id"), F.col("group_size").cast("long"), F.col("first_row_id").cast("long"))
            .orderBy("first_row_id", "row_id"))


def duplicate_ids(df: DataFrame, columns: Sequence[str] = P.ID_COLUMNS) -> DataFrame:
    """Per ID column, non-NULL values held by more than one row."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return _empty(df, "column string, value string, duplicate_count bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _c(c).cast("string").alias("value")) for c in present])
    return (df.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter("duplicate_count > 1").orderBy("column", F.col("duplicate_count").desc(), "value"))


def duplicate_key_triage(df: DataFrame, key: str = P.KEY_COLUMN, row_id: str = P.ROW_ID, **skew) -> DataFrame:
    """Explain each repeated key: multiple birth, multiple admissions, exact duplicate or manual review.

    Keys on one row are left out before the distinct counts, which work on copies of the rows. Those wrap
    values in a struct so NULL counts as a value. "All rows identical" means that two independent 64-bit
    fingerprints of the whole row agree, so only the identifying columns are shuffled.
    """
    others = [c for c in df.columns if c != row_id]
    narrow = df.select(*{c: _c(c) for c in (key, row_id, *TRIAGE_COLUMNS)}.values(),
                       row_fingerprint(df, others).alias("_fp"), row_fingerprint(df, others[::-1]).alias("_fp_reverse"))
    repeated = df.groupBy(_c(key).alias(key)).agg(F.count(F.lit(1)).alias("_key_rows")).filter("_key_rows > 1")
    members = attach_key_table(narrow, repeated, [key], "_key_rows", spread_by=row_id, how="inner", **skew)
    grouped = members.groupBy(_c(key).alias(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("delivery_time", "delivery_time_1")).alias("time_pairs"),
        F.count_distinct(F.struct("baby_no")).alias("babies"),
        F.count_distinct(F.struct("parto_no")).alias("deliveries"),
        F.count_distinct(F.struct("deliver_mode")).alias("modes"),
        F.count_distinct(F.struct("acc_no")).alias("accounts"),
        *[f(c).alias(f"{f.__name__}{c}") for c in ("_fp", "_fp_reverse") for f in (F.min, F.max)])
    identical = (F.col("min_fp") == F.col("max_fp")) & (F.col("min_fp_reverse") == F.col("max_fp_reverse"))
    reason = (F.when((F.col("deliveries") == 1) & (F.col("accounts") == 1) & (F.col("babies") > 1), F.lit("multiple_birth"))
              .when((F.col("deliveries") > 1) | (F.col("accounts") > 1) | (F.col("time_pairs") > 1), F.lit("multiple_admissions"))
              .when(identical, F.lit("exact_duplicate"))
              .otherwise(F.lit("manual_review")))
    return grouped.select(
        F.col(key).alias("chart"), F.col("rows").cast("long"), F.col("time_pairs").cast("long"),
        F.col("babies").cast("long"), F.col("deliveries").cast("long"), F.col("modes").cast("long"),
        F.col("accounts").cast("long"), reason.alias("reason")).orderBy(F.col("chart").asc_nulls_first())


def duplicate_key_detail(df: DataFrame, triage: DataFrame, key: str = P.KEY_COLUMN, row_id: str = P.ROW_ID,
                         **skew) -> DataFrame:
    """Rows of every repeated key with its reason, sorted by key then row.

    The triage table has one row per repeated key with its row count, so hot keys are split off and
    broadcast rather than sent to one task.
    """
    t = triage.select(F.col("chart").alias(key), F.col("rows").alias("_key_rows"), "reason")
    return (attach_key_table(df, t, [key], "_key_rows", row_id, how="inner", **skew).drop("_key_rows")
            .orderBy(F.col(key).asc_nulls_first(), F.col(row_id)))


# --- ranges and units ---------------------------------------------------------------------------------

def _first_examples(violations: DataFrame, k: int, row_id: str) -> DataFrame:
    w = Window.partitionBy("column").orderBy(row_id)
    return (violations.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
            .groupBy("column").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "value"))),
                                                          lambda s: s["value"]), ", ").alias("examples")))


def rules_by_name(columns: Sequence[str], rules: dict[str, tuple[float, float]] = P.RANGE_RULES) -> dict[str, tuple[float, float]]:
    """``rules`` for the given columns, with the bounds of age and BMI for the columns that hold them under other names.

    Ages are looked for in the usual columns, and only without those in any whose name speaks of an age.
    """
    ages = [c for c in columns if c.lower() in P.AGE_COLUMNS] or [
        c for c in columns if "age" in c.lower() and not any(word in c.lower() for word in P.NOT_AGE)]
    found = {c: rules["age"] for c in ages} | {c: rules["bmi"] for c in columns if "bmi" in c.lower()}
    return found | {c: bounds for c, bounds in rules.items() if c in columns}


def range_violations(df: DataFrame, rules: dict[str, tuple[float, float]] = P.RANGE_RULES, examples: int = 10,
                     row_id: str = P.ROW_ID) -> DataFrame:
    """Per checked column: values strictly outside inclusive bounds, with the first examples by row."""
    present = [(c, lo, hi) for c, (lo, hi) in rules.items() if c in df.columns]
    if not present:
        return _empty(df, "column string, low double, high double, violations bigint, examples string")
    spark = df.sparkSession
    bounds = spark.createDataFrame([(i, c, float(lo), float(hi)) for i, (c, lo, hi) in enumerate(present)],
                                   "position bigint, column string, low double, high double")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _c(c).try_cast("double").alias("v"),
                               _c(c).cast("string").alias("value")) for c, _, _ in present])
    long = df.select(_c(row_id).alias(row_id), F.explode(pairs).alias("p")).select(row_id, "p.*")
    long = long.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    viol = long.join(F.broadcast(bounds), "column").filter((F.col("v") < F.col("low")) | (F.col("v") > F.col("high")))
    counts = viol.groupBy("column").agg(F.count(F.lit(1)).alias("violations"))
    ex = _first_examples(viol.select("column", row_id, "value"), examples, row_id)
    return (F.broadcast(bounds).join(counts, "column").join(ex, "column", "left")
            .select("column", "low", "high", F.col("violations").cast("long"), "examples", "position")
            .orderBy("position").drop("position"))


def unit_consistency(df: DataFrame, week: str = "gestat_week", day: str = "gestat_day", total: str = "gestat_days_all",
                     examples: int = 10, row_id: str = P.ROW_ID, atol: float = 0.001, rtol: float = 1e-5) -> DataFrame:
    """Infer the total column's unit (weeks if its maximum is below 100) and count disagreeing rows."""
    t = _c(total).cast("double")
    t = F.when(~F.isnan(t), t)
    w, d = _c(week).cast("double"), _c(day).cast("double")
    unit = df.agg(F.max(t).alias("_max")).select(
        F.when(F.col("_max") < 100, F.lit("weeks")).otherwise(F.lit("days")).alias("unit"))
    complete = df.select(_c(row_id).alias(row_id), t.alias("t"), w.alias("w"), d.alias("d")).filter(
        F.col("t").isNotNull() & F.col("w").isNotNull() & F.col("d").isNotNull())
    judged = complete.crossJoin(F.broadcast(unit)).withColumn("_mismatch", F.when(
        F.col("unit") == "weeks", ~is_close(F.col("t"), F.col("w") + F.col("d") / 7.0, atol, rtol))
        .otherwise(F.col("t") != F.col("w") * 7.0 + F.col("d")))
    summary = judged.agg(F.count(F.lit(1)).alias("complete_rows"), F.count_if("_mismatch").alias("mismatches"))
    ex = (judged.filter("_mismatch").withColumn("column", F.lit(total)).withColumn("value", F.col(row_id).cast("string"))
          .select("column", row_id, "value"))
    ex = _first_examples(ex, examples, row_id)
    base = unit.crossJoin(summary).withColumn("_k", F.lit(1))
    return (base.join(ex.select(F.lit(1).alias("_k"), "examples"), "_k", "left")
            .select("unit", F.col("complete_rows").cast("long"), F.col("mismatches").cast("long"), "examples"))


def formula_hypotheses(df: DataFrame, week: str = "gestat_week", day: str = "gestat_day",
                       total: str = "gestat_days_all", tolerance: float = 0.001) -> DataFrame:
    """Score total-days and decimal-weeks formulas against the recorded total."""
    t = _c(total).cast("double")
    w, d = _c(week).cast("double"), _c(day).cast("double")
    base = df.select(F.when(~F.isnan(t), t).alias("t"), w.alias("w"), d.alias("d")).filter(
        F.col("t").isNotNull() & F.col("w").isNotNull() & F.col("d").isNotNull())
    hyps = {"total_days": F.col("w") * 7.0 + F.col("d"), "decimal_weeks": F.col("w") + F.col("d") / 7.0}
    aggs = [F.count(F.lit(1)).alias("rows"), F.min("t").alias("col_min"), F.max("t").alias("col_max"),
            F.avg("t").alias("col_mean"), F.median("t").alias("col_median")]
    for i, formula in enumerate(hyps.values()):
        r = F.col("t") - formula
        aggs += [F.count_if(r == 0).alias(f"e{i}"), F.count_if(F.abs(r) <= tolerance).alias(f"c{i}"),
                 F.avg(F.abs(r)).alias(f"ma{i}"), F.max(F.abs(r)).alias(f"mx{i}")]
    one = base.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("hypothesis"), F.col("rows").cast("long").alias("rows"),
                              F.col(f"e{i}").cast("long").alias("exact_matches"), F.col(f"c{i}").cast("long").alias("close_matches"),
                              F.col(f"ma{i}").cast("double").alias("mean_abs_residual"),
                              F.col(f"mx{i}").cast("double").alias("max_abs_residual"),
                              F.col("col_min").cast("double").alias("col_min"), F.col("col_max").cast("double").alias("col_max"),
                              F.col("col_mean").cast("double").alias("col_mean"),
                              F.col("col_median").cast("double").alias("col_median")) for i, name in enumerate(hyps)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def formula_residuals(df: DataFrame, week: str = "gestat_week", day: str = "gestat_day", total: str = "gestat_days_all",
                      row_id: str = P.ROW_ID) -> DataFrame:
    """Per row: signed and absolute residual of each formula (the detail behind the scores)."""
    t, w, d = _c(total).cast("double"), _c(week).cast("double"), _c(day).cast("double")
    return df.select(_c(row_id), t.alias(total), w.alias(week), d.alias(day),
                     (t - (w * 7.0 + d)).alias("residual_total_days"), F.abs(t - (w * 7.0 + d)).alias("abs_residual_total_days"),
                     (t - (w + d / 7.0)).alias("residual_decimal_weeks"), F.abs(t - (w + d / 7.0)).alias("abs_residual_decimal_weeks"))


def decimal_precision_profile(df: DataFrame, column: str = "gestat_days_all") -> DataFrame:
    """Distribution of the count of decimals after printing to 12 places and stripping zeros."""
    c = _c(column).cast("double")
    c = F.when(~F.isnan(c), c)
    printed = format_pattern(c, "0.000000000000")
    frac = F.regexp_replace(F.regexp_extract(printed, r"\.([0-9]*)$", 1), "0+$", "")
    decimals = F.when(c.isNotNull(), F.length(frac).cast("long"))
    counted = df.select(decimals.alias("decimals")).groupBy("decimals").agg(F.count(F.lit(1)).alias("count"))
    total = counted.agg(F.sum("count").alias("_rows"))
    return (counted.crossJoin(F.broadcast(total))
            .select("decimals", F.col("count").cast("long"), safe_ratio(F.col("count"), F.col("_rows")).alias("share"))
            .orderBy(F.col("decimals").asc_nulls_last()))


# --- extremes and sentinels ---------------------------------------------------------------------------

def extreme_rows(df: DataFrame, column: str = "stage1_mins", threshold: float = P.STAGE1_EXTREME_MINUTES) -> DataFrame:
    return df.filter(_c(column) > threshold)


def extreme_case_profile(df: DataFrame, column: str = "stage1_mins", threshold: float = P.STAGE1_EXTREME_MINUTES,
                         mode_col: str = "deliver_mode", reason_col: str = "reason_of_induction") -> DataFrame:
    """Among rows above the threshold: counts and shares by raw mode and induction reason."""
    ext = extreme_rows(df, column, threshold)
    counted = ext.groupBy(_c(mode_col).alias("deliver_mode"), _c(reason_col).alias("reason")).agg(
        F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n").alias("_rows"))
    return (counted.crossJoin(F.broadcast(total))
            .select("deliver_mode", "reason", F.col("n").cast("long"), safe_ratio(F.col("n"), F.col("_rows")).alias("share"))
            .orderBy(F.col("n").desc(), F.col("deliver_mode").asc_nulls_first(), F.col("reason").asc_nulls_first()))


def digit_heaping(df: DataFrame, column: str = "stage1_mins", threshold: float = P.STAGE1_EXTREME_MINUTES,
                  divisors: Sequence[int] = (5, 10, 15, 30, 60)) -> DataFrame:
    """Multiples of round divisors and clock-like (HHMM) readings among extreme values."""
    v = _c(column).cast("double")
    ext = df.select(v.alias("v")).filter(F.col("v") > threshold)
    whole = (F.col("v") >= 0) & (F.col("v") == F.floor("v"))
    hhmm = whole & (F.pmod(F.col("v"), F.lit(100.0)) <= 59) & (F.floor(F.col("v") / 100) <= 99)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(hhmm).alias("hhmm_like")]
    for d in divisors:
        aggs.append(F.count_if(F.pmod(F.col("v"), F.lit(float(d))) == 0).alias(f"m{d}"))
    one = ext.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(d).cast("long").alias("divisor"), F.col("rows").cast("long").alias("rows"),
                              F.col(f"m{d}").cast("long").alias("multiples"),
                              (F.col(f"m{d}") == F.col("rows")).alias("all_multiples"),
                              F.col("hhmm_like").cast("long").alias("hhmm_like"),
                              safe_ratio(F.col("hhmm_like"), F.col("rows")).alias("hhmm_share")) for d in divisors])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def sentinel_codes(df: DataFrame, column: str = "stage2_mins", sentinel: float = -1.0) -> DataFrame:
    """Counts of each negative value, the sentinel's count, and whether every negative is the sentinel."""
    v = _c(column).cast("double")
    neg = df.select(v.alias("value")).filter(F.col("value") < 0)
    counted = neg.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    summary = counted.agg(F.sum(F.when(F.col("value") == sentinel, F.col("count")).otherwise(0)).alias("minus_one_count"),
                          F.bool_and(F.col("value") == sentinel).alias("all_minus_one"))
    return (counted.crossJoin(F.broadcast(summary))
            .select("value", F.col("count").cast("long"), F.coalesce("minus_one_count", F.lit(0)).cast("long").alias("minus_one_count"),
                    F.coalesce("all_minus_one", F.lit(True)).alias("all_minus_one"))
            .orderBy("value"))


# --- column pairs -------------------------------------------------------------------------------------

def column_pair(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)][:2]


def column_pair_compare(df: DataFrame, prefix: str = "delivery_time") -> DataFrame:
    """Null-safe comparison of the first two columns whose names start with ``prefix``."""
    found = column_pair(df, prefix)
    spark = df.sparkSession
    schema = ("left string, right string, differing bigint, left_null bigint, right_null bigint, "
              "one_side_null bigint, both_null bigint")
    if len(found) < 2:
        return spark.createDataFrame([(found[0] if found else None, None, None, None, None, None, None)], schema)
    a, b = _c(found[0]), _c(found[1])
    one = df.agg(F.count_if(~a.eqNullSafe(b)).alias("differing"), F.count_if(a.isNull()).alias("left_null"),
                 F.count_if(b.isNull()).alias("right_null"), F.count_if(a.isNull() != b.isNull()).alias("one_side_null"),
                 F.count_if(a.isNull() & b.isNull()).alias("both_null"))
    return one.select(F.lit(found[0]).alias("left"), F.lit(found[1]).alias("right"),
                      *[F.col(c).cast("long").alias(c) for c in ("differing", "left_null", "right_null", "one_side_null", "both_null")])


def column_pair_rows(df: DataFrame, prefix: str = "delivery_time", first: int = 20, differing: int = 200,
                     row_id: str = P.ROW_ID) -> dict[str, DataFrame]:
    """The first rows and the first differing rows of the pair, by row id (top-k, no full sort)."""
    found = column_pair(df, prefix)
    if len(found) < 2:
        return {}
    a, b = _c(found[0]), _c(found[1])
    cols = [_c(row_id), a, b, a.eqNullSafe(b).alias("equal")]
    return {"pair_first_rows": df.select(*cols).orderBy(row_id).limit(first),
            "pair_differing_rows": df.filter(~a.eqNullSafe(b)).select(*cols).orderBy(row_id).limit(differing)}


# --- codebook domains ---------------------------------------------------------------------------------

def codebook_values(codebook: DataFrame, variables: Sequence[str] = ("marriage", "education", "deliver_mode", "pgadm")) -> DataFrame:
    """Allowed codes of each variable mined from codebook rows that mention it (case-insensitive)."""
    spark = codebook.sparkSession
    cells = [f.name for f in codebook.schema.fields if isinstance(f.dataType, StringType)]
    vars_df = spark.createDataFrame([(v,) for v in variables], "_variable string")
    mention = None
    for c in cells:
        hit = F.coalesce(F.lower(_c(c)).contains(F.lower(F.col("_variable"))), F.lit(False))
        mention = hit if mention is None else mention | hit
    rows = F.broadcast(vars_df).crossJoin(codebook.select(*[_c(c) for c in cells])).filter(mention)
    codes = F.flatten(F.array(*[F.coalesce(F.regexp_extract_all(_c(c), F.lit(CODE_PATTERN), 1),
                                           F.array().cast("array<string>")) for c in cells]))
    out = rows.select(F.col("_variable").alias("variable"), F.explode(codes).alias("code"))
    out = out.filter((F.lower("code") != F.lower("variable")) & ~F.lower("code").isin(*TYPE_WORDS))
    return out.distinct().orderBy("variable", "code")


def domain_violations(records: DataFrame, codes: DataFrame, variables: Sequence[str] | None = None,
                      column_of: dict[str, str] | None = None) -> DataFrame:
    """Observed stripped values outside each variable's code set (or all values when under 2 codes)."""
    spark = records.sparkSession
    if variables is None:
        variables = [r[0] for r in codes.select("variable").distinct().collect()]
    column_of = column_of or {}
    present = [(v, column_of.get(v, v)) for v in variables if column_of.get(v, v) in records.columns]
    if not present:
        return _empty(records, "variable string, value string, count bigint, status string")
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), strip_text(_c(col).cast("string")).alias("value"))
                      for v, col in present])
    observed = (records.select(F.explode(pairs).alias("p")).select("p.*")
                .filter(F.col("value").isNotNull() & (F.col("value") != ""))
                .groupBy("variable", "value").agg(F.count(F.lit(1)).alias("count")))
    vars_df = spark.createDataFrame([(v,) for v, _ in present], "variable string")
    ncodes = F.broadcast(vars_df).join(codes.groupBy("variable").agg(F.count(F.lit(1)).alias("n_codes")), "variable", "left") \
        .select("variable", F.coalesce("n_codes", F.lit(0)).alias("n_codes"))
    judged = (observed.join(F.broadcast(ncodes), "variable")
              .join(codes.select("variable", F.col("code").alias("value"), F.lit(True).alias("_allowed")),
                    ["variable", "value"], "left"))
    out = judged.filter((F.col("n_codes") < 2) | F.col("_allowed").isNull()).select(
        "variable", "value", F.col("count").cast("long"),
        F.when(F.col("n_codes") >= 2, F.lit("outside_domain")).otherwise(F.lit("manual_review")).alias("status"))
    return out.orderBy("variable", F.col("count").desc(), "value")


# --- issue ledger -------------------------------------------------------------------------------------

LEDGER_SCHEMA = "issue_type string, column string, count bigint, details string"


def issue_ledger(parts: Sequence[DataFrame], spark) -> DataFrame:
    """One table of all issues found; keeps its schema when empty."""
    out = spark.createDataFrame([], LEDGER_SCHEMA)
    for p in parts:
        out = out.unionByName(p.select("issue_type", "column", F.col("count").cast("long"), "details"))
    return out.orderBy("issue_type", "column")


def missing_column_issues(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    absent = [c for c in expected if c not in df.columns]
    return spark.createDataFrame([("missing_column", c, None, "expected column is absent") for c in absent], LEDGER_SCHEMA)


# --- cohort integrity -------------------------------------------------------------------------------

def cohort_integrity(df: DataFrame, group_col: str, categoricals: Sequence[str] = P.INTEGRITY_CATEGORICALS,
                     review_flag: str = "FLAG_LABOR_ONSET_REQUIRES_REVIEW") -> DataFrame:
    """OK/FAIL per check: the review flag is used, and per-group non-NULL counts add up to the total."""
    spark = df.sparkSession
    present = [c for c in categoricals if c in df.columns]
    aggs = []
    if review_flag in df.columns:
        aggs.append(F.count_if(_c(review_flag) == 1).alias("_review"))
    for i, c in enumerate(present):
        aggs.append(F.count(_c(c)).alias(f"t{i}"))
    if not aggs:
        return spark.createDataFrame([], "check string, status string")
    per_group = df.groupBy(_c(group_col).alias("_g")).agg(*[F.count(_c(c)).alias(f"g{i}") for i, c in enumerate(present)]) \
        if present else None
    total = df.agg(*aggs)
    if per_group is not None:
        sums = per_group.agg(*[F.sum(f"g{i}").alias(f"s{i}") for i in range(len(present))])
        total = total.crossJoin(sums)
    checks = []
    if review_flag in df.columns:
        checks.append(F.struct(F.lit("review_flag").alias("check"),
                               F.when(F.col("_review") > 0, F.lit("OK")).otherwise(F.lit("FAIL")).alias("status")))
    for i, c in enumerate(present):
        checks.append(F.struct(F.lit(c).alias("check"),
                               F.when(F.coalesce(F.col(f"s{i}"), F.lit(0)) == F.col(f"t{i}"), F.lit("OK")).otherwise(F.lit("FAIL")).alias("status")))
    return total.select(F.explode(F.array(*checks)).alias("r")).select("r.*")
