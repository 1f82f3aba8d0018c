"""Grouped summaries, cross-tabulations and rates, with declared level grids.

Per-group statistics of many variables come from one grouped aggregate whose rows are then exploded
into long form, so rows are never multiplied before aggregation. Level grids (declared levels or the
observed values of each axis) are small and joined to the aggregated counts, never to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.fmt import fixed
from cohortlens.functions.numeric import safe_ratio
from cohortlens.functions.text import col_of
from cohortlens.operators.percentiles import counted_percentiles, with_percentiles
from cohortlens.session import cut_lineage

OVERALL = "Overall"
MISSING = "<MISSING>"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _explode(df: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*[F.col(k) for k in keep], F.explode(F.array(*structs)).alias("_r")).select(*keep, "_r.*")


def levels_frame(spark, levels: Sequence, name: str, order_name: str | None = None, dtype: str = "string") -> DataFrame:
    rows = [(lv, i) for i, lv in enumerate(levels)]
    return spark.createDataFrame(rows, f"{name} {dtype}, {order_name or name + '_order'} bigint")


# --- continuous summaries -------------------------------------------------------------------------------

def _cont_aggs(var: str, i: int) -> list[Column]:
    c = _c(var).cast("double")
    c = F.when(~F.isnan(c), c)
    return [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mu{i}"), F.stddev_samp(c).alias(f"sd{i}"),
            F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count_if(c.isNull()).alias(f"m{i}")]


def _fmt2(c: Column) -> Column:
    return fixed(c, 2)


def continuous_by_group(df: DataFrame, group_col: str, variables: Sequence[str]) -> DataFrame:
    """Per variable, for Overall and each non-NULL group: n, mean, SD, median, IQR text, min, max, missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, v in enumerate(variables):
        aggs += _cont_aggs(v, i)
    grouped = df.withColumn("_g", _c(group_col)).rollup("_g").agg(F.grouping("_g").alias("_total"), *aggs)
    grouped = with_percentiles(grouped, df, variables, {"_g": _c(group_col)}, total="_total").filter((F.col("_total") == 1) | F.col("_g").isNotNull()).withColumn(
        "group", F.when(F.col("_total") == 1, F.lit(OVERALL)).otherwise(F.col("_g").cast("string")))
    structs = []
    for i, v in enumerate(variables):
        has = F.col(f"n{i}") > 0
        structs.append(F.struct(
            F.lit(v).alias("variable"), F.col("group"), F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"mu{i}").cast("double").alias("mean"), F.col(f"sd{i}").cast("double").alias("sd"),
            F.when(has, F.col(f"q{i}")[1]).cast("double").alias("median"),
            F.when(has, F.concat(_fmt2(F.col(f"q{i}")[0]), F.lit(", "), _fmt2(F.col(f"q{i}")[2]))).alias("iqr"),
            F.col(f"lo{i}").cast("double").alias("min"), F.col(f"hi{i}").cast("double").alias("max"),
            F.col(f"m{i}").cast("long").alias("missing"),
            safe_ratio(F.col(f"m{i}"), F.col("_rows")).alias("missing_share"), F.col("_total").alias("_t")))
    out = _explode(grouped, structs)
    return out.orderBy("variable", F.col("_t").desc(), "group").drop("_t")


def summarize_by_group(df: DataFrame, group_cols: Sequence[str], variables: Sequence[str],
                       names: Sequence[str] | None = None) -> DataFrame:
    """Per variable and observed key combination (NULL keys kept, no total): group_n and statistics."""
    names = list(names) if names is not None else list(group_cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, v in enumerate(variables):
        aggs += _cont_aggs(v, i)
    keys = {n: _c(g) for g, n in zip(group_cols, names)}
    grouped = with_percentiles(df.groupBy(*[g.alias(n) for n, g in keys.items()]).agg(*aggs), df, variables, keys)
    structs = []
    for i, v in enumerate(variables):
        has = F.col(f"n{i}") > 0
        structs.append(F.struct(
            F.lit(v).alias("variable"), F.col("_rows").cast("long").alias("group_n"), F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"mu{i}").cast("double").alias("mean"), F.col(f"sd{i}").cast("double").alias("sd"),
            F.when(has, F.col(f"q{i}")[1]).cast("double").alias("median"),
            F.when(has, F.col(f"q{i}")[0]).cast("double").alias("q1"), F.when(has, F.col(f"q{i}")[2]).cast("double").alias("q3"),
            F.col(f"lo{i}").cast("double").alias("min"), F.col(f"hi{i}").cast("double").alias("max")))
    out = _explode(grouped, structs, keep=names)
    return out.select("variable", *names, "group_n", "n", "mean", "sd", "median", "q1", "q3", "min", "max") \
        .orderBy("variable", *[F.col(n).asc_nulls_last() for n in names])


# --- categorical summaries ------------------------------------------------------------------------------

def categorical_by_group(df: DataFrame, group_col: str, variables: Sequence[str]) -> DataFrame:
    """Per variable, group (Overall and non-NULL groups) and observed value: count, group size and share."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.coalesce(_c(v).cast("string"), F.lit(MISSING)).alias("value"))
                      for v in variables])
    long = df.select(_c(group_col).cast("string").alias("_g"), F.explode(pairs).alias("p")).select("_g", "p.*")
    counts = (long.rollup("variable", "value", "_g").agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("count"))
              .filter(F.col("_gid").isin(0, 1)))
    counts = counts.filter((F.col("_gid") == 1) | F.col("_g").isNotNull()).withColumn(
        "group", F.when(F.col("_gid") == 1, F.lit(OVERALL)).otherwise(F.col("_g")))
    sizes = (df.withColumn("_g", _c(group_col).cast("string")).rollup("_g").agg(F.grouping("_g").alias("_t"), F.count(F.lit(1)).alias("group_n"))
             .filter((F.col("_t") == 1) | F.col("_g").isNotNull())
             .select(F.when(F.col("_t") == 1, F.lit(OVERALL)).otherwise(F.col("_g")).alias("group"), "group_n", "_t"))
    return (counts.join(sizes, "group")
            .select("variable", "group", "value", F.col("count").cast("long"), F.col("group_n").cast("long"),
                    safe_ratio(F.col("count"), F.col("group_n")).alias("share"), "_t")
            .orderBy("variable", F.col("_t").desc(), "group", F.col("count").desc(), "value").drop("_t"))


def outcome_profile(df: DataFrame, group_col: str, mode_col: str, modes: Sequence[str] = P.PROFILE_MODE_LEVELS) -> DataFrame:
    """Zero-filled count and rate of each listed mode per non-NULL group, over all rows of the group."""
    spark = df.sparkSession
    g = df.filter(_c(group_col).isNotNull())
    counts = g.groupBy(_c(group_col).alias("group"), _c(mode_col).alias("mode")).agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("group").agg(F.sum("n").alias("group_n"))
    grid = sizes.crossJoin(F.broadcast(levels_frame(spark, modes, "mode", "_mo")))
    return (grid.join(counts, ["group", "mode"], "left")
            .select("group", "mode", F.coalesce("n", F.lit(0)).cast("long").alias("count"), F.col("group_n").cast("long"),
                    safe_ratio(F.coalesce("n", F.lit(0)), F.col("group_n")).alias("rate"), "_mo")
            .orderBy("group", "_mo").drop("_mo"))


def overall_distribution(df: DataFrame, col: str) -> DataFrame:
    counts = df.groupBy(_c(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        "value", F.col("count").cast("long"), safe_ratio(F.col("count"), F.col("_n")).alias("share")).orderBy(F.col("count").desc())


def threshold_outcome_profile(df: DataFrame, group_col: str, threshold: int = P.LOW_APGAR) -> DataFrame:
    """Per non-NULL group: weight mean and median, Apgar means, and low-Apgar counts over all group rows."""
    g = df.filter(_c(group_col).isNotNull())
    bw = _c("birth_weight").cast("double")
    return (g.groupBy(_c(group_col).alias("group")).agg(
        F.count(F.lit(1)).alias("group_n"), F.avg(bw).alias("weight_mean"), F.median(bw).alias("weight_median"),
        F.avg(_c("a_s_1")).alias("apgar1_mean"), F.avg(_c("a_s_5")).alias("apgar5_mean"),
        F.count_if(_c("a_s_1") < threshold).alias("low_apgar1"), F.count_if(_c("a_s_5") < threshold).alias("low_apgar5"))
        .select("group", F.col("group_n").cast("long"), F.col("weight_mean").cast("double"),
                F.col("weight_median").cast("double"), F.col("apgar1_mean").cast("double"), F.col("apgar5_mean").cast("double"),
                F.col("low_apgar1").cast("long"), safe_ratio(F.col("low_apgar1"), F.col("group_n")).alias("low_apgar1_rate"),
                F.col("low_apgar5").cast("long"), safe_ratio(F.col("low_apgar5"), F.col("group_n")).alias("low_apgar5_rate"))
        .orderBy("group"))


def duration_flag_profile(df: DataFrame, group_col: str, mode_col: str) -> DataFrame:
    """Per observed (onset group, mode), NULL kept: stage durations and extreme-flag counts and rates."""
    s1, s2 = _c("stage1_mins").cast("double"), _c("STAGE2_MINS_CLEAN").cast("double")
    flags = {"stage1_extreme": "FLAG_STAGE1_EXTREME", "stage2_negative": "FLAG_STAGE2_NEGATIVE",
             "stage2_extreme": "FLAG_STAGE2_EXTREME"}
    agg = df.groupBy(_c(group_col).alias("onset_group"), _c(mode_col).alias("mode_group")).agg(
        F.count(F.lit(1)).alias("group_n"), F.count(s1).alias("stage1_n"), F.avg(s1).alias("stage1_mean"),
        F.median(s1).alias("stage1_median"), F.count(s2).alias("stage2_n"), F.avg(s2).alias("stage2_mean"),
        F.median(s2).alias("stage2_median"),
        *[F.sum(F.coalesce(_c(f), F.lit(0))).alias(n) for n, f in flags.items()])
    cols = ["onset_group", "mode_group", F.col("group_n").cast("long"), F.col("stage1_n").cast("long"),
            F.col("stage1_mean").cast("double"), F.col("stage1_median").cast("double"), F.col("stage2_n").cast("long"),
            F.col("stage2_mean").cast("double"), F.col("stage2_median").cast("double")]
    for n in flags:
        cols += [F.col(n).cast("long"), safe_ratio(F.col(n), F.col("group_n")).alias(f"{n}_rate")]
    return agg.select(*cols).orderBy(F.col("onset_group").asc_nulls_last(), F.col("mode_group").asc_nulls_last())


# --- cross-tabulations ----------------------------------------------------------------------------------

def crosstab_row_pct(df: DataFrame, row: Column | str, col: Column | str) -> DataFrame:
    """Dense cross-tab over observed values of both axes (NULL a value), zero cells included, with row shares."""
    counts = df.groupBy(col_of(row).cast("string").alias("row_value"), col_of(col).cast("string").alias("col_value")) \
        .agg(F.count(F.lit(1)).alias("n"))
    rows = counts.groupBy("row_value").agg(F.sum("n").alias("row_n"))
    cols = counts.select("col_value").distinct()
    grid = rows.crossJoin(cols)
    cells = counts.select(F.col("row_value").alias("_rv"), F.col("col_value").alias("_cv"), F.col("n").alias("_n"))
    cond = F.col("row_value").eqNullSafe(F.col("_rv")) & F.col("col_value").eqNullSafe(F.col("_cv"))
    return (grid.join(cells, cond, "left")
            .select("row_value", "col_value", F.coalesce("_n", F.lit(0)).cast("long").alias("count"),
                    F.col("row_n").cast("long").alias("row_n"))
            .withColumn("row_share", safe_ratio(F.col("count"), F.col("row_n")))
            .orderBy(F.col("row_value").asc_nulls_last(), F.col("col_value").asc_nulls_last()))


def _axis(spark, counts: DataFrame, name: str, levels: Sequence[str] | None) -> DataFrame:
    order = f"{name.split('_')[0]}_order"
    if levels is not None:
        return levels_frame(spark, list(levels), name, order)
    observed = counts.select(name).distinct()
    return observed.withColumn(order, F.row_number().over(Window.orderBy(F.col(name).asc_nulls_last())).cast("long") - 1)


def crosstab_ordered(df: DataFrame, row: Column | str, col: Column | str, row_levels: Sequence[str] | None,
                     col_levels: Sequence[str] | None) -> DataFrame:
    """Cross-tab on declared levels (observed values, NULL included, on an undeclared axis).

    ``row_n`` sums the declared columns only; an empty row has NULL ``row_n`` and share.
    """
    spark = df.sparkSession
    counts = df.groupBy(col_of(row).cast("string").alias("row_value"), col_of(col).cast("string").alias("col_value")) \
        .agg(F.count(F.lit(1)).alias("n"))
    rows = _axis(spark, counts, "row_value", row_levels)
    cols = _axis(spark, counts, "col_value", col_levels)
    grid = F.broadcast(rows).crossJoin(F.broadcast(cols))
    obs = counts.select(F.col("row_value").alias("_rv"), F.col("col_value").alias("_cv"), F.col("n").alias("_n"))
    cond = F.col("row_value").eqNullSafe(F.col("_rv")) & F.col("col_value").eqNullSafe(F.col("_cv"))
    cells = grid.join(obs, cond, "left").select("row_value", "col_value", "row_order", "col_order",
                                                F.coalesce("_n", F.lit(0)).cast("long").alias("count"))
    w = Window.partitionBy("row_order")
    cells = cells.withColumn("row_n", F.nullif(F.sum("count").over(w), F.lit(0)).cast("long"))
    return cells.withColumn("row_share", safe_ratio(F.col("count"), F.col("row_n"))).orderBy("row_order", "col_order")


# --- cube ------------------------------------------------------------------------------------------------

CUBE_DIMENSIONS = {"period": "COVID_POLICY_PERIOD_FINAL", "onset_group": "LABOR_ONSET_GROUP_FINAL", "mode_group": "DELIVERY_MODE_GROUP_FINAL"}


def outcome_cube(df: DataFrame) -> DataFrame:
    """Rows, rows with a mode and cesareans for every combination of period, onset and mode, with all subtotals.

    ``summed_over`` names the dimensions that a row sums over, which tells them from NULL values. The records are
    read once and shuffled as partial counts.
    """
    named = df.select(*[_c(c).alias(name) for name, c in CUBE_DIMENSIONS.items()])
    mode = F.col("_mode")
    counted = named.withColumn("_mode", F.col("mode_group")).groupBy(*CUBE_DIMENSIONS, "_mode").agg(F.count(F.lit(1)).alias("_n"))
    return counted.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws("; ", *[F.when(F.grouping(name) == 1, F.lit(name)) for name in CUBE_DIMENSIONS]).alias("summed_over"),
        F.sum("_n").alias("n"), F.sum(F.when(mode.isNotNull(), F.col("_n")).otherwise(0)).alias("with_mode"),
        F.sum(F.when(mode == "CS", F.col("_n")).otherwise(0)).alias("cs_events")).select(
        "summed_over", *CUBE_DIMENSIONS, "n", "with_mode", "cs_events")


def cube_cells(cube: DataFrame) -> DataFrame:
    """The cube's finest rows with the records' column names, for reports that weigh them by ``n``."""
    mode = F.col("mode_group")
    return cube.filter("summed_over = ''").select(
        *[F.col(name).alias(c) for name, c in CUBE_DIMENSIONS.items()],
        F.when(mode.isNotNull(), (mode == "CS").cast("int")).alias("CS_BINARY_FINAL"), "n")


def _rows(weight: str | None, test: Column | None = None) -> Column:
    """How many records pass ``test``; each row stands for ``weight`` of them, or for itself."""
    n = F.lit(1) if weight is None else _c(weight)
    return F.sum(n if test is None else F.when(test, n).otherwise(0))


# --- rates ---------------------------------------------------------------------------------------------
# ``weight`` names a column with the number of records that a row stands for, as in the cube's cells.

def rate_by_group(df: DataFrame, group_cols: Sequence[str], names: Sequence[str], outcome: str,
                  declared: Sequence[Sequence[str] | DataFrame | None], weight: str | None = None) -> DataFrame:
    """Per key combination: non-NULL outcome rows, events and rate, over declared levels plus observed keys."""
    y = _c(outcome)
    observed = df.groupBy(*[_c(g).cast("string").alias(n) for g, n in zip(group_cols, names)]).agg(
        _rows(weight, y.isNotNull()).alias("n"), _rows(weight, y == 1).alias("events"))
    grid = None
    spark = df.sparkSession
    for n, lv in zip(names, declared):
        if lv is None:
            axis = observed.select(n).distinct()
        elif isinstance(lv, DataFrame):
            axis = lv.select(F.col(lv.columns[0]).cast("string").alias(n))
        else:
            axis = spark.createDataFrame([(x,) for x in lv], f"{n} string")
        grid = axis if grid is None else grid.crossJoin(axis)
    keys = grid.unionByName(observed.select(*names)).distinct()
    obs = observed.select(*[F.col(n).alias(f"_k{i}") for i, n in enumerate(names)], F.col("n").alias("_n"),
                          F.col("events").alias("_e"))
    cond = None
    for i, n in enumerate(names):
        part = F.col(n).eqNullSafe(F.col(f"_k{i}"))
        cond = part if cond is None else cond & part
    out = keys.join(obs, cond, "left").select(
        *names, F.coalesce("_n", F.lit(0)).cast("long").alias("n"), F.coalesce("_e", F.lit(0)).cast("long").alias("events"))
    return out.withColumn("rate", safe_ratio(F.col("events"), F.col("n"))).orderBy(*[F.col(n).asc_nulls_last() for n in names])


def _periods(calendar: DataFrame) -> DataFrame:
    return calendar.select(F.col("period_name").alias("period"), F.col("ordinal").alias("_po"))


def exposure_by_period(df: DataFrame, calendar: DataFrame, period_col: str = "COVID_POLICY_PERIOD_FINAL",
                       label_col: str = "LABOR_ONSET_GROUP_FINAL", weight: str | None = None) -> DataFrame:
    """Per calendar period (in order) plus a NULL-period row if any: rows, labels and induction rate."""
    lab = _c(label_col)
    agg = df.groupBy(_c(period_col).alias("period")).agg(
        _rows(weight).alias("rows"), _rows(weight, lab == P.SPONTANEOUS).alias("spontaneous"),
        _rows(weight, lab == P.INDUCED).alias("induced"), _rows(weight, lab.isNull()).alias("unclassified"))
    per = F.broadcast(_periods(calendar))
    declared = per.join(agg, "period", "left")
    null_row = agg.filter(F.col("period").isNull()).withColumn("_po", F.lit(None).cast("long"))
    out = declared.unionByName(null_row)
    cnt = ["rows", "spontaneous", "induced", "unclassified"]
    return out.select("period", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cnt], "_po").withColumn(
        "induction_rate", safe_ratio(F.col("induced"), F.col("spontaneous") + F.col("induced"))
    ).orderBy(F.col("_po").asc_nulls_last()).drop("_po")


def period_text_counts(df: DataFrame, calendar: DataFrame, value_col: str = "pgadm",
                       period_col: str = "COVID_POLICY_PERIOD_FINAL") -> DataFrame:
    """Rows of every calendar period for each text that occurs in ``df`` at all, NULL included; zeros are kept."""
    counts = df.groupBy(_c(period_col).alias("period"), _c(value_col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    zeros = (counts.select("value").distinct().crossJoin(F.broadcast(calendar.select(F.col("period_name").alias("period"))))
             .select("period", "value", F.lit(0).cast("long").alias("count")))
    return zeros.unionByName(counts.filter(F.col("period").isNotNull())).groupBy("period", "value").agg(F.sum("count").alias("count"))


def period_month_counts(df: DataFrame, time_col: str = "DELIVERY_DATE_FINAL",
                        period_col: str = "COVID_POLICY_PERIOD_FINAL") -> DataFrame:
    """Rows of every period in each month (yyyy-MM) that occurs in it."""
    return df.filter(_c(period_col).isNotNull()).groupBy(
        _c(period_col).alias("period"), F.date_format(_c(time_col), "yyyy-MM").alias("value")).agg(F.count(F.lit(1)).alias("count"))


def period_exposure_reports(df: DataFrame, calendar: DataFrame, period_col: str = "COVID_POLICY_PERIOD_FINAL") -> DataFrame:
    """Both period reports stacked: ``admission_text`` and ``month``, with each count's share of its period."""
    stacked = period_text_counts(df, calendar, period_col=period_col).select(F.lit("admission_text").alias("report"), "*").unionByName(
        period_month_counts(df, period_col=period_col).select(F.lit("month").alias("report"), "*"))
    sizes = df.groupBy(_c(period_col).alias("period")).agg(F.count(F.lit(1)).alias("_n"))
    declared = calendar.select(F.col("period_name").alias("period")).join(sizes, "period", "left")
    return stacked.join(F.broadcast(declared), "period").withColumn("period_n", F.coalesce("_n", F.lit(0)).cast("long")).select(
        "report", "period", "value", "count", "period_n", safe_ratio(F.col("count"), F.col("period_n")).alias("share"))


def outcome_rates_by_period(df: DataFrame, calendar: DataFrame, period_col: str = "COVID_POLICY_PERIOD_FINAL",
                            mode_col: str = "DELIVERY_MODE_GROUP_FINAL", weight: str | None = None) -> DataFrame:
    """One wide row per declared period: n, cesarean count, mode rates over rows with a mode, VBAC count."""
    m = _c(mode_col)
    agg = df.groupBy(_c(period_col).alias("period")).agg(
        _rows(weight).alias("n"), _rows(weight, m == "CS").alias("event_count"), _rows(weight, m.isNotNull()).alias("_known"),
        _rows(weight, m == "VED").alias("_ved"), _rows(weight, m == "NSD").alias("_nsd"), _rows(weight, m == "VBAC").alias("vbac_count"))
    out = F.broadcast(_periods(calendar)).join(agg, "period", "left")
    return out.select(
        "period", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        safe_ratio(F.col("event_count"), F.col("_known")).alias("cs_rate"), safe_ratio(F.col("_ved"), F.col("_known")).alias("ved_rate"),
        safe_ratio(F.col("_nsd"), F.col("_known")).alias("nsd_rate"),
        F.coalesce("vbac_count", F.lit(0)).cast("long").alias("vbac_count"), "_po").orderBy("_po").drop("_po")


def stratified_crosstab(df: DataFrame, calendar: DataFrame, period_col: str = "COVID_POLICY_PERIOD_FINAL",
                        label_col: str = "LABOR_ONSET_GROUP_FINAL", mode_col: str = "DELIVERY_MODE_GROUP_FINAL",
                        labels: Sequence[str] = P.ONSET_LEVELS, modes: Sequence[str] = P.CROSSTAB_MODE_LEVELS,
                        weight: str | None = None) -> DataFrame:
    """Declared period × label strata by mode: zero-filled counts, stratum share and cesarean rate."""
    spark = df.sparkSession
    counts = df.groupBy(_c(period_col).alias("period"), _c(label_col).alias("onset_group"), _c(mode_col).alias("mode")) \
        .agg(_rows(weight).alias("n"))
    grid = (F.broadcast(_periods(calendar)).crossJoin(F.broadcast(levels_frame(spark, labels, "onset_group", "_lo")))
            .crossJoin(F.broadcast(levels_frame(spark, modes, "mode", "_mo"))))
    cells = grid.join(counts, ["period", "onset_group", "mode"], "left").withColumn("count", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy("period", "onset_group")
    cells = cells.withColumn("stratum_n", F.sum("count").over(w).cast("long")).withColumn(
        "_cs", F.sum(F.when(F.col("mode") == "CS", F.col("count")).otherwise(0)).over(w))
    return cells.select("period", "onset_group", "mode", "count", "stratum_n",
                        safe_ratio(F.col("count"), F.col("stratum_n")).alias("share"),
                        safe_ratio(F.col("_cs"), F.col("stratum_n")).alias("cs_rate"), "_po", "_lo", "_mo") \
        .orderBy("_po", "_lo", "_mo").drop("_po", "_lo", "_mo")


def period_scorecard(df: DataFrame, calendar: DataFrame, period_col: str = "COVID_POLICY_PERIOD_FINAL",
                     label_col: str = "LABOR_ONSET_GROUP_FINAL", mode_col: str = "DELIVERY_MODE_GROUP_FINAL",
                     cs_col: str = "CS_BINARY_FINAL", weight: str | None = None) -> DataFrame:
    """One row per declared period: size, induction share and outcome rates (NULLs skipped)."""
    lab, m, cs = _c(label_col), _c(mode_col), _c(cs_col)

    def rate(event: Column, known: Column) -> Column:
        return safe_ratio(_rows(weight, event & known), _rows(weight, known))

    agg = df.groupBy(_c(period_col).alias("period")).agg(
        _rows(weight).alias("n"), _rows(weight, lab == P.INDUCED).alias("_ind"), rate(cs == 1, cs.isNotNull()).alias("cs_rate"),
        rate(cs == 1, cs.isNotNull() & (lab == P.SPONTANEOUS)).alias("cs_rate_spontaneous"),
        rate(cs == 1, cs.isNotNull() & (lab == P.INDUCED)).alias("cs_rate_induced"),
        rate(m == "VED", m.isNotNull()).alias("ved_rate"), rate(m == "NSD", m.isNotNull()).alias("nsd_rate"))
    out = F.broadcast(_periods(calendar)).join(agg, "period", "left")
    return out.select("period", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      safe_ratio(F.col("_ind"), F.col("n")).alias("induction_share"),
                      *[F.col(c).cast("double").alias(c) for c in
                        ("cs_rate", "cs_rate_spontaneous", "cs_rate_induced", "ved_rate", "nsd_rate")], "_po") \
        .orderBy("_po").drop("_po")


# --- chart data -----------------------------------------------------------------------------------------

def box_stats(df: DataFrame, group_col: str, variable: str) -> DataFrame:
    """Per non-NULL group: quartiles, Tukey whiskers (furthest values within 1.5 IQR) and outlier count."""
    v = _c(variable).cast("double")
    vals = df.select(_c(group_col).alias("group"), F.when(~F.isnan(v), v).alias("v")).filter(
        F.col("group").isNotNull() & F.col("v").isNotNull())
    # Counted values are stored, so the records are read once and never shuffled by group.
    vals = cut_lineage(vals.groupBy("group", "v").agg(F.count(F.lit(1)).alias("times")), cache=False)
    quartiles = counted_percentiles(vals.select("group", F.col("v").alias("value"), F.col("times").alias("n")), ["group"])
    q = vals.groupBy("group").agg(F.sum("times").alias("n")).join(quartiles, "group").select(
        "group", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    w = vals.join(q, "group").groupBy("group").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"), F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("times"))).alias("outliers"))
    return q.join(w, "group").select("group", F.col("n").cast("long"), F.col("q1").cast("double"), F.col("median").cast("double"),
                                     F.col("q3").cast("double"), "whisker_low", "whisker_high",
                                     F.col("outliers").cast("long")).orderBy("group")


def share_matrix(df: DataFrame, group_col: str, mode_col: str, modes: Sequence[str] = P.FINAL_MODE_LEVELS,
                 scale: float = 1.0, weight: str | None = None) -> DataFrame:
    """Wide group × mode matrix of shares among rows with a mode; unseen modes give 0."""
    g = df.filter(_c(group_col).isNotNull())
    m = _c(mode_col)
    agg = g.groupBy(_c(group_col).alias("group")).agg(
        _rows(weight, m.isNotNull()).alias("_known"), *[_rows(weight, m == lv).alias(f"_{lv}") for lv in modes])
    return agg.select("group", *[F.coalesce(safe_ratio(F.col(f"_{lv}") * F.lit(scale), F.col("_known")), F.lit(0.0)).alias(lv)
                                 for lv in modes]).orderBy("group")


def cohort_flow(raw: DataFrame, eligible: DataFrame, label_col: str = "LABOR_ONSET_GROUP_FINAL",
                review_col: str = "FLAG_LABOR_ONSET_REQUIRES_REVIEW", labels: Sequence[str] = P.ONSET_LEVELS) -> DataFrame:
    """Flow-diagram counts: raw, eligible, final, review-flagged, then each final label (NULL as unclassified)."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw"))
    lab = _c(label_col)
    el = eligible.agg(F.count(F.lit(1)).alias("eligible"), F.count_if(_c(review_col) == 1).alias("review_flagged"),
                      *[F.count_if(lab == lv).alias(f"_l{i}") for i, lv in enumerate(labels)],
                      F.count_if(lab.isNull()).alias("_unclassified"),
                      F.count_if(lab.isNotNull() & ~lab.isin(*labels)).alias("_other"))
    one = raw_n.crossJoin(el)
    stages = [("raw", F.col("raw")), ("eligible", F.col("eligible")), ("final", F.col("eligible")),
              ("review_flagged", F.col("review_flagged"))]
    stages += [(lv, F.col(f"_l{i}")) for i, lv in enumerate(labels)] + [("unclassified", F.col("_unclassified"))]
    rows = F.array(*[F.struct(F.lit(i).cast("long").alias("ordinal"), F.lit(name).alias("stage"),
                              c.cast("long").alias("count")) for i, (name, c) in enumerate(stages)])
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    shown = out.filter((F.col("ordinal") < 4) | (F.col("count") > 0))
    return shown.withColumn("ordinal", (F.row_number().over(Window.orderBy("ordinal")) - 1).cast("long")).orderBy("ordinal")


def key_findings(df: DataFrame, group_col: str, mode_col: str) -> DataFrame:
    """Headline numbers per non-NULL group: n, cesareans, mode percentages, median stage 1, mean weight."""
    g = df.filter(_c(group_col).isNotNull())
    m = _c(mode_col)
    agg = g.groupBy(_c(group_col).alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(m == "CS").alias("cs_events"), F.count(m).alias("_known"),
        F.count_if(m == "VED").alias("_ved"), F.count_if(m == "NSD").alias("_nsd"),
        F.median(_c("stage1_mins").cast("double")).alias("stage1_median"), F.avg(_c("birth_weight").cast("double")).alias("weight_mean"))
    pct = lambda c: safe_ratio(F.col(c) * F.lit(100.0), F.col("_known"))
    return agg.select("group", F.col("n").cast("long"), F.col("cs_events").cast("long"), pct("cs_events").alias("cs_pct"),
                      pct("_ved").alias("ved_pct"), pct("_nsd").alias("nsd_pct"), F.col("stage1_median").cast("double"),
                      F.col("weight_mean").cast("double")).orderBy("group")
