"""Publication tables: formatted characteristics, model tables, secondary outcomes and the baseline table.

Statistics come from the tabulation and inference operators; this module only formats and pivots
small aggregated results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions import fmt
from cohortlens.functions.numeric import safe_ratio
from cohortlens.operators.inference import FitResult, term_rows, CONST
from cohortlens.operators.percentiles import with_percentiles

TOTAL = "Total"
MISSING_LEVEL = "<Missing>"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _group_value(group_col: str, groups: Sequence[str]) -> Column:
    return F.when(_c(group_col).isin(*groups), _c(group_col))


def characteristics_table(df: DataFrame, group_col: str, continuous: Sequence[str], categorical: Sequence[str],
                          groups: Sequence[str] = P.ONSET_LEVELS,
                          declared_levels: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Wide table: variable, category, missing, Total and one column per group.

    Continuous cells read ``mean ± SD; median [q1, q3]``; categorical cells ``n (x.x%)`` of all rows of
    the column's group. Levels follow a declared order when given, else sorted text with <Missing>.
    """
    spark = df.sparkSession
    declared_levels = declared_levels or {}
    g = _group_value(group_col, groups)
    # Continuous: one rollup over the group, every variable's statistics in the same aggregate.
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, v in enumerate(continuous):
        c = _c(v).cast("double")
        c = F.when(~F.isnan(c), c)
        aggs += [F.avg(c).alias(f"mu{i}"), F.stddev_samp(c).alias(f"sd{i}"), F.count_if(c.isNull()).alias(f"m{i}")]
    cont = df.withColumn("_g", g).rollup("_g").agg(F.grouping("_g").alias("_t"), *aggs)
    cont = with_percentiles(cont, df, continuous, {"_g": g}, total="_t").filter((F.col("_t") == 1) | F.col("_g").isNotNull()).withColumn(
        "col", F.when(F.col("_t") == 1, F.lit(TOTAL)).otherwise(F.col("_g")))
    structs = []
    for i, v in enumerate(continuous):
        q = F.col(f"q{i}")
        structs.append(F.struct(F.lit(i).cast("long").alias("_vo"), F.lit(v).alias("variable"), F.lit("").alias("category"),
                                F.lit(0).cast("long").alias("_lo"),
                                F.when(F.col("_t") == 1, F.col(f"m{i}")).cast("long").alias("_missing"),
                                fmt.mean_sd_median_iqr_cell(F.col(f"mu{i}"), F.col(f"sd{i}"), q[1], q[0], q[2]).alias("cell")))
    cont_long = cont.select("col", F.explode(F.array(*structs)).alias("r")).select("col", "r.*") if structs else None

    # Categorical: counts per (variable, level, group) with a rollup for the Total column.
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               F.coalesce(_c(v).cast("string"), F.lit(MISSING_LEVEL)).alias("category")) for v in categorical])
    long = df.select(g.alias("_g"), F.explode(pairs).alias("p")).select("_g", "p.*")
    counts = (long.rollup("variable", "category", "_g").agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("_gid").isin(0, 1)).filter((F.col("_gid") == 1) | F.col("_g").isNotNull())
              .withColumn("col", F.when(F.col("_gid") == 1, F.lit(TOTAL)).otherwise(F.col("_g"))))
    sizes = (df.withColumn("_g", g).rollup("_g").agg(F.grouping("_g").alias("_t"), F.count(F.lit(1)).alias("_den"))
             .filter((F.col("_t") == 1) | F.col("_g").isNotNull())
             .select(F.when(F.col("_t") == 1, F.lit(TOTAL)).otherwise(F.col("_g")).alias("col"), "_den"))
    levels = []
    for v, lv in declared_levels.items():
        levels += [(v, str(x), j) for j, x in enumerate(lv)]
    order = spark.createDataFrame(levels, "variable string, category string, _lo bigint")
    var_order = spark.createDataFrame([(len(continuous) + i, v) for i, v in enumerate(categorical)], "_vo bigint, variable string")
    cat_counts = counts.join(F.broadcast(sizes), "col")
    cats = cat_counts.select("variable", "category").distinct()
    grid = cats.crossJoin(F.broadcast(sizes))
    cells = (grid.join(cat_counts.select("variable", "category", "col", "n"), ["variable", "category", "col"], "left")
             .withColumn("n", F.coalesce("n", F.lit(0))))
    declared_vars = list(declared_levels)
    cells = cells.join(F.broadcast(order), ["variable", "category"], "left").filter(
        ~F.col("variable").isin(*declared_vars) | F.col("_lo").isNotNull() if declared_vars else F.lit(True))
    missing = (long.filter(F.col("category") == MISSING_LEVEL).groupBy("variable").agg(F.count(F.lit(1)).alias("_m")))
    cat_long = (cells.join(F.broadcast(var_order), "variable").join(missing, "variable", "left")
                .select("_vo", "variable", "category",
                        F.coalesce("_lo", F.lit(10 ** 6)).cast("long").alias("_lo"),
                        F.coalesce("_m", F.lit(0)).cast("long").alias("_missing"),
                        fmt.count_pct_cell(F.col("n"), F.col("_den")).alias("cell"), "col"))
    long_all = cat_long if cont_long is None else cont_long.select(*cat_long.columns).unionByName(cat_long)
    wide = (long_all.groupBy("_vo", "variable", "category", "_lo")
            .pivot("col", [TOTAL, *groups]).agg(F.first("cell")))
    miss = long_all.groupBy("_vo", "variable", "category", "_lo").agg(F.max("_missing").alias("missing"))
    return (wide.join(miss, ["_vo", "variable", "category", "_lo"])
            .select("variable", "category", F.col("missing").cast("long"), TOTAL, *groups, "_vo", "_lo")
            .orderBy("_vo", "_lo", "category").drop("_vo", "_lo"))


ODDS_SCHEMA = ("model string, term string, n bigint, events bigint, odds_ratio double, ci_low double, ci_high double, "
               "p_value double, cell string")


def odds_ratio_table(spark, fits: dict[str, FitResult]) -> DataFrame:
    """Exposure and covariate odds ratios of several fitted logit models, intercept hidden."""
    rows = []
    for model, res in fits.items():
        for term, _coef, ratio, lo, hi, p in term_rows(res):
            if term != CONST:
                rows.append((model, term, res.n, res.events, ratio, lo, hi, p, None))
    df = spark.createDataFrame(rows, ODDS_SCHEMA)
    return df.withColumn("cell", fmt.ratio_ci_cell(F.col("odds_ratio"), F.col("ci_low"), F.col("ci_high")))


def risk_ratio_table(mn: DataFrame) -> DataFrame:
    """Relative risk ratios of a multinomial table, intercept hidden, with formatted cells."""
    return (mn.filter(F.col("term") != CONST)
            .select("contrast", "term", "rrr", "ci_low", "ci_high", "p_value",
                    fmt.ratio_ci_cell(F.col("rrr"), F.col("ci_low"), F.col("ci_high")).alias("cell")))


def secondary_outcomes_table(df: DataFrame, group_col: str, binary: Sequence[str], continuous: Sequence[str],
                             groups: Sequence[str] = P.ONSET_LEVELS) -> DataFrame:
    """Binary outcomes as events / non-NULL rows and continuous ones as n, mean, SD and quartiles, per column."""
    g = _group_value(group_col, groups)
    aggs = []
    for i, b in enumerate(binary):
        aggs += [F.count(_c(b)).alias(f"bn{i}"), F.count_if(_c(b) == 1).alias(f"be{i}")]
    for i, v in enumerate(continuous):
        c = _c(v).cast("double")
        c = F.when(~F.isnan(c), c)
        aggs += [F.count(c).alias(f"cn{i}"), F.avg(c).alias(f"cm{i}"), F.stddev_samp(c).alias(f"cs{i}")]
    grouped = df.withColumn("_g", g).rollup("_g").agg(F.grouping("_g").alias("_t"), *aggs)
    grouped = with_percentiles(grouped, df, continuous, {"_g": g}, total="_t").filter((F.col("_t") == 1) | F.col("_g").isNotNull()).withColumn(
        "group", F.when(F.col("_t") == 1, F.lit(TOTAL)).otherwise(F.col("_g")))
    nul = F.lit(None).cast("double")
    structs = []
    for i, b in enumerate(binary):
        structs.append(F.struct(F.lit(i).alias("_o"), F.lit(b).alias("outcome"), F.col(f"be{i}").cast("long").alias("events"),
                                F.col(f"bn{i}").cast("long").alias("n"),
                                safe_ratio(F.col(f"be{i}") * F.lit(100.0), F.col(f"bn{i}")).alias("pct"),
                                nul.alias("mean"), nul.alias("sd"), nul.alias("median"), nul.alias("q1"), nul.alias("q3")))
    for i, v in enumerate(continuous):
        has = F.col(f"cn{i}") > 0
        q = F.col(f"q{i}")
        structs.append(F.struct(F.lit(len(binary) + i).alias("_o"), F.lit(v).alias("outcome"),
                                F.lit(None).cast("long").alias("events"), F.col(f"cn{i}").cast("long").alias("n"),
                                nul.alias("pct"), F.col(f"cm{i}").cast("double").alias("mean"),
                                F.col(f"cs{i}").cast("double").alias("sd"), F.when(has, q[1]).cast("double").alias("median"),
                                F.when(has, q[0]).cast("double").alias("q1"), F.when(has, q[2]).cast("double").alias("q3")))
    out = grouped.select("group", "_t", F.explode(F.array(*structs)).alias("r")).select("group", "_t", "r.*")
    return out.select("outcome", "group", "events", "n", "pct", "mean", "sd", "median", "q1", "q3", "_o", "_t") \
        .orderBy("_o", F.col("_t").desc(), "group").drop("_o", "_t")


BASELINE_COLUMNS = ("section", "variable", "level", "missing", P.SPONTANEOUS, P.INDUCED, "p_value")


def baseline_table(df: DataFrame, group_col: str, continuous: Sequence[str], categorical: Sequence[str],
                   t_tests: DataFrame, chi_tests: DataFrame, groups: Sequence[str] = P.ONSET_LEVELS) -> DataFrame:
    """Sectioned baseline table: ``mean ± SD`` rows with Welch p, and ``n (x.x%)`` level rows with chi-square p.

    Shares are of the group's non-NULL rows; a categorical's missing count and p appear on its first
    level only.
    """
    spark = df.sparkSession
    g1, g2 = groups
    gcol = _c(group_col)
    aggs = []
    for i, v in enumerate(continuous):
        c = _c(v).cast("double")
        c = F.when(~F.isnan(c), c)
        aggs += [F.avg(F.when(gcol == g1, c)).alias(f"a{i}"), F.stddev_samp(F.when(gcol == g1, c)).alias(f"s{i}"),
                 F.avg(F.when(gcol == g2, c)).alias(f"b{i}"), F.stddev_samp(F.when(gcol == g2, c)).alias(f"t{i}"),
                 F.count_if(c.isNull()).alias(f"m{i}")]
    parts = []
    if continuous:
        cont = df.agg(*aggs)
        structs = [F.struct(F.lit(i).cast("long").alias("_vo"), F.lit(v).alias("variable"), F.lit("mean ± SD").alias("level"),
                            F.lit(0).cast("long").alias("_rn"), F.col(f"m{i}").cast("long").alias("missing"),
                            fmt.mean_sd_cell(F.col(f"a{i}"), F.col(f"s{i}")).alias(g1),
                            fmt.mean_sd_cell(F.col(f"b{i}"), F.col(f"t{i}")).alias(g2)) for i, v in enumerate(continuous)]
        cont_rows = cont.select(F.explode(F.array(*structs)).alias("r")).select("r.*").withColumn(
            "section", F.lit("Continuous characteristics"))
        cont_rows = cont_rows.join(t_tests.select("variable", F.col("p_value").alias("_p")), "variable", "left")
        parts.append(cont_rows)
    if categorical:
        pairs = F.array(*[F.struct(F.lit(v).alias("variable"), _c(v).cast("string").alias("level")) for v in categorical])
        long = df.filter(gcol.isin(g1, g2)).select(gcol.alias("_g"), F.explode(pairs).alias("p")).select("_g", "p.*")
        counts = long.filter(F.col("level").isNotNull()).groupBy("variable", "level").agg(
            F.count_if(F.col("_g") == g1).alias("n1"), F.count_if(F.col("_g") == g2).alias("n2"))
        dens = long.groupBy("variable").agg(F.count_if((F.col("_g") == g1) & F.col("level").isNotNull()).alias("d1"),
                                            F.count_if((F.col("_g") == g2) & F.col("level").isNotNull()).alias("d2"),
                                            F.count_if(F.col("level").isNull()).alias("_miss"))
        var_order = spark.createDataFrame([(len(continuous) + i, v) for i, v in enumerate(categorical)],
                                          "_vo bigint, variable string")
        w = Window.partitionBy("variable").orderBy("level")
        cat_rows = (counts.join(dens, "variable").join(F.broadcast(var_order), "variable")
                    .withColumn("_rn", (F.row_number().over(w) - 1).cast("long"))
                    .select("_vo", "variable", "level", "_rn",
                            F.when(F.col("_rn") == 0, F.col("_miss")).cast("long").alias("missing"),
                            fmt.count_pct_cell(F.col("n1"), F.col("d1")).alias(g1),
                            fmt.count_pct_cell(F.col("n2"), F.col("d2")).alias(g2))
                    .withColumn("section", F.lit("Categorical characteristics")))
        cat_rows = cat_rows.join(chi_tests.select("variable", F.col("p_value").alias("_p0")), "variable", "left") \
            .withColumn("_p", F.when(F.col("_rn") == 0, F.col("_p0"))).drop("_p0")
        parts.append(cat_rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.withColumn("p_value", F.when(F.col("_rn") == 0, fmt.p_value_cell(F.col("_p"), ""))
                           .otherwise(F.lit("")))
            .select(*BASELINE_COLUMNS, "_vo", "_rn").orderBy("_vo", "_rn").drop("_vo", "_rn"))


def baseline_imbalance(df: DataFrame, group_col: str, variables: Sequence[str], t_tests: DataFrame,
                       chi_tests: DataFrame, groups: Sequence[str] = P.ONSET_LEVELS, alpha: float = 0.05) -> DataFrame:
    """One row: cohort and group sizes, whether any listed variable has NULLs, and variables with p < alpha."""
    g = _c(group_col)
    sizes = df.agg(F.count(F.lit(1)).alias("cohort_n"), F.count_if(g == groups[0]).alias("spontaneous_n"),
                   F.count_if(g == groups[1]).alias("induced_n"),
                   F.coalesce(F.max(F.exists(F.array(*[_c(v).isNull() for v in variables]), lambda absent: absent)), F.lit(False)).alias("any_missing"))
    tests = t_tests.select("variable", "p_value").unionByName(chi_tests.select("variable", "p_value"))
    sig = tests.agg(F.array_join(F.array_sort(F.collect_list(F.when(F.col("p_value") < alpha, F.col("variable")))), ", ")
                    .alias("significant"))
    return sizes.crossJoin(sig).select(F.col("cohort_n").cast("long"), F.col("spontaneous_n").cast("long"),
                                       F.col("induced_n").cast("long"), "any_missing",
                                       F.coalesce("significant", F.lit("")).alias("significant"))
