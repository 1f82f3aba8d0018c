"""Profiling aggregations over any table.

Exact distinct counts go through one shared (column, value) count: the table is unpivoted to text
values, counted per (column, value) with map-side combining, and every per-column figure is then an
aggregate over those counts. The job count does not grow with the column count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, IntegralType, NumericType, StringType,
                               DecimalType)

from cohortlens.functions.numeric import plain_number, safe_ratio
from cohortlens.functions.text import strip_text
from cohortlens.operators.percentiles import with_percentiles

PERCENTILES = (("p01", 0.01), ("p05", 0.05), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99))
MISSING_LABEL = "<MISSING>"
APPROX_RSD = 0.02
APPROX_ACCURACY = 10000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def type_name(dt) -> str:
    return dt.simpleString()


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("row_id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegralType, DoubleType, FloatType, DecimalType)) and f.name not in exclude]


def _typed_value(df: DataFrame, name: str) -> Column:
    """A column's value for the shared count, in its own type; NaN is read as NULL."""
    dt = df.schema[name].dataType
    c = _c(name)
    if isinstance(dt, (DoubleType, FloatType)):
        c = F.when(~F.isnan(c), c)
    return c


def column_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, value as text, count) for every observed value of every column, NULL included.

    Columns are unpivoted in groups of one data type and counted on their typed values with
    map-side combining; only the distinct values are turned into text afterwards, so no row pays
    for number or time formatting.
    """
    columns = list(columns) if columns is not None else df.columns
    by_type: dict[str, list[str]] = {}
    for n in columns:
        by_type.setdefault(df.schema[n].dataType.simpleString(), []).append(n)
    parts = []
    for names in by_type.values():
        pairs = F.array(*[F.struct(F.lit(n).alias("column"), _typed_value(df, n).alias("value")) for n in names])
        parts.append(df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")
                     .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
                     .select("column", F.col("value").cast("string").alias("value"), "count"))
    if not parts:
        return df.sparkSession.createDataFrame([], "column string, value string, count bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _dtypes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    rows = [(i, n, type_name(df.schema[n].dataType), isinstance(df.schema[n].dataType, StringType))
            for i, n in enumerate(columns)]
    return spark.createDataFrame(rows, "position bigint, column string, dtype string, is_text boolean")


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns and column names joined by '; '."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.lit(len(df.columns)).cast("long").alias("columns"),
            F.lit("; ".join(df.columns)).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_report(df: DataFrame, columns: Sequence[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per column: missing (NULL, NaN or blank text), share and distinct counts with and without NULL.

    ``counts`` takes the ``column_value_counts`` of these columns, if they are there already.
    """
    columns = list(columns) if columns is not None else df.columns
    counts = column_value_counts(df, columns) if counts is None else counts
    meta = _dtypes(df, columns)
    per = (counts.join(F.broadcast(meta), "column")
           .groupBy("column").agg(
               F.sum("count").alias("rows"),
               F.sum(F.when(F.col("value").isNull() | (F.col("is_text") & (strip_text(F.col("value")) == "")), F.col("count"))
                     .otherwise(0)).alias("missing"),
               F.count("value").alias("distinct_non_null"),
               F.max(F.col("value").isNull().cast("int")).alias("has_null")))
    out = F.broadcast(meta).join(per, "column", "left").select(
        "position", "column", "dtype", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("distinct_non_null", F.lit(0)).cast("long").alias("distinct_non_null"),
        F.coalesce("has_null", F.lit(0)).alias("has_null"))
    return out.select(
        "column", "dtype", "rows", "missing", safe_ratio(F.col("missing"), F.col("rows")).alias("missing_share"),
        (F.col("rows") - F.col("missing")).alias("non_missing"), "distinct_non_null",
        (F.col("distinct_non_null") + F.col("has_null")).cast("long").alias("distinct_with_null"),
    ).orderBy(F.col("missing").desc(), F.col("column"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count (NaN read as NULL), share and exact distinct non-NULL count."""
    columns = list(columns) if columns is not None else df.columns
    counts = column_value_counts(df, columns)
    meta = _dtypes(df, columns)
    per = counts.groupBy("column").agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct"))
    return (F.broadcast(meta).join(per, "column", "left")
            .select("position", "column", "dtype", F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
                    safe_ratio(F.col("missing"), F.col("rows")).alias("missing_share"),
                    F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))
            .orderBy("position").drop("position"))


def _summary_aggs(c: Column, i: int, with_std: bool = True, exact: bool = True) -> list[Column]:
    aggs = [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mu{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    if not exact:
        aggs.append(F.percentile_approx(c, F.array(*[F.lit(q) for _, q in PERCENTILES]), APPROX_ACCURACY).alias(f"q{i}"))
    if with_std:
        aggs.append(F.stddev_samp(c).alias(f"sd{i}"))
    return aggs


def _summary_struct(name: str, i: int, with_std: bool = True, label: str = "column") -> Column:
    fields = [F.lit(name).alias(label), F.col(f"n{i}").cast("long").alias("count"),
              F.col(f"mu{i}").cast("double").alias("mean")]
    if with_std:
        fields.append(F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).cast("double").alias("std"))
    fields.append(F.col(f"lo{i}").cast("double").alias("min"))
    for j, (pname, _) in enumerate(PERCENTILES):
        fields.append(F.when(F.col(f"n{i}") > 0, F.col(f"q{i}")[j]).cast("double").alias(pname))
    fields.append(F.col(f"hi{i}").cast("double").alias("max"))
    return F.struct(*fields)


def _empty_summary(df: DataFrame, with_std: bool) -> DataFrame:
    cols = "column string, count bigint, mean double" + (", std double" if with_std else "") + ", min double, " + \
        ", ".join(f"{p} double" for p, _ in PERCENTILES) + ", max double"
    return df.sparkSession.createDataFrame([], cols)


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
                    with_std: bool = True) -> DataFrame:
    """Per numeric column: count, mean, sample SD, min, percentiles 1..99 (linear interpolation), max.

    Exact percentiles take further passes over the counted values; ``exact=False`` uses sketches in the first pass.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not columns:
        return _empty_summary(df, with_std)
    aggs = []
    for i, name in enumerate(columns):
        c = _c(name).cast("double")
        aggs += _summary_aggs(F.when(~F.isnan(c), c), i, with_std, exact)
    one = df.agg(*aggs)
    if exact:
        one = with_percentiles(one, df, columns, shares=[q for _, q in PERCENTILES])
    return one.select(F.explode(F.array(*[_summary_struct(n, i, with_std) for i, n in enumerate(columns)])).alias("r")).select("r.*")


def numeric_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """numeric_summary of columns coerced to numbers, in long form (variable, statistic, value)."""
    present = [c for c in columns if c in df.columns]
    coerced = df.select(*[_coerce(df, c).alias(c) for c in present])
    wide = numeric_summary(coerced, present)
    stats = ["count", "mean", "std", "min"] + [p for p, _ in PERCENTILES] + ["max"]
    pairs = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])
    return wide.select(F.col("column").alias("variable"), F.explode(pairs).alias("p")).select("variable", "p.statistic", "p.value")


def _coerce(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = _c(name)
    if isinstance(dt, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c).cast("double")
    if isinstance(dt, NumericType):
        return c.cast("double")
    return plain_number(c)


def category_value_counts(df: DataFrame, max_distinct: int = 30, columns: Sequence[str] | None = None,
                          counts: DataFrame | None = None) -> DataFrame:
    """Counts and shares (of all rows) for text or boolean columns and columns with few distinct values.

    ``counts`` takes the ``column_value_counts`` of these columns, if they are there already.
    """
    columns = list(columns) if columns is not None else df.columns
    counts = column_value_counts(df, columns) if counts is None else counts
    meta = _dtypes(df, columns).withColumn(
        "is_cat", F.col("is_text") | F.col("dtype").isin("boolean"))
    distinct = counts.groupBy("column").agg(F.count("value").alias("_d"), F.sum("count").alias("_rows"))
    eligible = (distinct.join(F.broadcast(meta), "column")
                .filter(F.col("is_cat") | (F.col("_d") <= max_distinct)).select("column", "position", "_rows"))
    return (counts.join(F.broadcast(eligible), "column")
            .select("column", F.coalesce("value", F.lit(MISSING_LABEL)).alias("value"), F.col("count").cast("long"),
                    safe_ratio(F.col("count"), F.col("_rows")).alias("share"), "position")
            .orderBy("position", F.col("count").desc(), "value").drop("position"))


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency table of the present columns among ``columns``: value as text, NULL as <MISSING>."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "variable string, value string, count bigint, pct double")
    counts = column_value_counts(df, present)
    order = df.sparkSession.createDataFrame([(i, n) for i, n in enumerate(present)], "position bigint, variable string")
    totals = counts.groupBy("column").agg(F.sum("count").alias("_rows"))
    return (counts.join(F.broadcast(totals), "column").withColumnRenamed("column", "variable").join(F.broadcast(order), "variable")
            .select("variable", F.coalesce("value", F.lit(MISSING_LABEL)).alias("value"), F.col("count").cast("long"),
                    safe_ratio(F.col("count"), F.col("_rows")).alias("pct"), "position")
            .orderBy("position", F.col("count").desc(), "value").drop("position"))


def fixed_domain_counts(df: DataFrame, value: Column, levels: Sequence[str]) -> DataFrame:
    """Zero-filled counts over declared levels, in order; other values stay in the denominator."""
    spark = df.sparkSession
    domain = spark.createDataFrame([(i, lv) for i, lv in enumerate(levels)], "ordinal bigint, level string")
    counted = df.select(value.cast("string").alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n").alias("_rows"))
    return (F.broadcast(domain).join(counted, "level", "left").crossJoin(F.broadcast(total))
            .select("ordinal", "level", F.coalesce("n", F.lit(0)).cast("long").alias("count"),
                    safe_ratio(F.coalesce("n", F.lit(0)), F.col("_rows")).alias("pct"))
            .orderBy("ordinal"))


def histogram_bins(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Counts in equal-width bins between min and max; the last bin is closed; empty bins count 0."""
    spark = df.sparkSession
    c = _c(column).cast("double")
    values = df.select(F.when(~F.isnan(c), c).alias("v")).filter(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_idx = F.floor((F.col("v") - F.col("lo")) / width)
    edge = lambda i: F.col("lo") + i * width
    idx = (F.when(F.col("v") < edge(raw_idx), raw_idx - 1)
           .when(F.col("v") >= edge(raw_idx + 1), raw_idx + 1).otherwise(raw_idx))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)))
    counted = (values.crossJoin(F.broadcast(bounds)).select((idx + 1).cast("long").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    nbins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    domain = (spark.range(1, bins + 1).withColumnRenamed("id", "bin").crossJoin(F.broadcast(bounds))
              .filter(F.col("lo").isNotNull() & (F.col("bin") <= nbins)))
    low = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    high = F.when(F.col("hi") == F.col("lo"), F.col("hi")).when(F.col("bin") == bins, F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * width)
    return (domain.join(counted, "bin", "left")
            .select(F.col("bin").cast("long"), low.alias("low"), high.alias("high"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("count")).orderBy("bin"))


def normalize_name(c: Column) -> Column:
    """Header text to a column name: stripped, lower-cased, runs of non-alphanumerics turned into '_'."""
    return F.regexp_replace(F.lower(strip_text(c)), r"[^\p{L}\p{N}]+", "_")


def normalize_name_text(text: str) -> str:
    return re.sub(r"[^0-9a-zA-ZÀ-￿]+", "_", text.strip().lower())


def approx_missing_report(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact missingness and HyperLogLog++ distinct counts of non-missing values.

    Columns are unpivoted in groups of one data type to (column, typed value) and sketched per column,
    so each task keeps one small sketch per column, only those sketches are shuffled, and no value is
    formatted as text.
    """
    columns = list(columns) if columns is not None else df.columns
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column string, rows bigint, missing bigint, missing_share double, approx_distinct bigint")
    by_type: dict[str, list[str]] = {}
    for n in columns:
        by_type.setdefault(df.schema[n].dataType.simpleString(), []).append(n)
    parts = []
    for names in by_type.values():
        structs = []
        for name in names:
            dt = df.schema[name].dataType
            c = _c(name)
            if isinstance(dt, (DoubleType, FloatType)):
                present = c.isNotNull() & ~F.isnan(c)
            elif isinstance(dt, StringType):
                present = c.isNotNull() & (strip_text(c) != "")
            else:
                present = c.isNotNull()
            structs.append(F.struct(F.lit(name).alias("column"), F.when(present, c).alias("v")))
        long = df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")
        parts.append(long.groupBy("column").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("missing"),
            F.approx_count_distinct("v", rsd).alias("approx_distinct")))
    per = parts[0]
    for part in parts[1:]:
        per = per.unionByName(part)
    meta = _dtypes(df, columns)
    return (F.broadcast(meta).join(per, "column")
            .select("column", F.col("rows").cast("long"), F.col("missing").cast("long"),
                    safe_ratio(F.col("missing"), F.col("rows")).alias("missing_share"),
                    F.col("approx_distinct").cast("long"), "position")
            .orderBy("position").drop("position"))


def approx_numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One pass over every numeric column: exact count, mean, min, max and sketch percentiles."""
    return numeric_summary(df, columns, exact=False, with_std=False)


def missing_patterns(df: DataFrame, columns: Sequence[str], outcome: str, label: str, exposed: str) -> DataFrame:
    """Rows per combination of missing columns, with the mean outcome and the share labelled ``exposed``.

    ``pattern`` names the missing columns in the given order; it is empty for complete rows. NaN is missing.
    """
    types = dict(df.dtypes)
    absent = {c: _c(c).isNull() | F.isnan(_c(c)) if types[c] in ("double", "float") else _c(c).isNull() for c in columns}
    names = F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in absent.items()]))
    counts = df.groupBy(names.alias("_names")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(_c(outcome)).alias("cs_rate"),
        F.avg(F.when(_c(label).isNotNull(), (_c(label) == exposed).cast("double"))).alias("induced_share"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.array_join("_names", "; ").alias("pattern"), F.size("_names").cast("long").alias("missing"), "rows",
        (F.col("rows") / F.col("_total")).alias("share"), "cs_rate", "induced_share")
