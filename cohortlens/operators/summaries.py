"""Monthly summaries of measurements that can be stored, merged and profiled without the records behind them.

A month's summary holds exact counts, a quantile sketch for each measurement and a sketch of the distinct mothers.
New records are summarised by themselves and merged into their month; windows of months are merged the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P

PROFILED = ("age", "bmi", "birth_weight", "stage1_mins")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Size of the quantile sketches (rank error about 0.3 %) and of those of distinct values (error about 1 %).
QUANTILE_SIZE, DISTINCT_BITS = 1000, 13
UNREGISTERED = "000000000"


def monthly_summaries(df: DataFrame, variables: Sequence[str] = PROFILED, time_col: str = "delivery_time",
                      mother_col: str = P.KEY_COLUMN) -> DataFrame:
    """Per month (yyyy-MM) with records and variable: ``count`` of its values, their ``values`` sketch and a ``mothers`` sketch."""
    month = F.date_format(F.col(time_col), "yyyy-MM")
    aggs = []
    for at, name in enumerate(variables):
        v = F.col(f"`{name}`").cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{at}"), F.kll_sketch_agg_double(v, F.lit(QUANTILE_SIZE)).alias(f"v{at}")]
    mother = F.col(f"`{mother_col}`").cast("string")
    mothers = F.hll_sketch_agg(F.when(mother != UNREGISTERED, mother), DISTINCT_BITS).alias("mothers")
    wide = df.filter(F.col(time_col).isNotNull()).groupBy(month.alias("month")).agg(*aggs, mothers)
    rows = F.array(*[F.struct(F.lit(name).alias("variable"), F.col(f"n{at}").alias("count"), F.col(f"v{at}").alias("values"))
                     for at, name in enumerate(variables)])
    return wide.select("month", "mothers", F.explode(rows).alias("r")).select("month", "r.*", "mothers")


def merged(summaries: DataFrame) -> DataFrame:
    """One summary for each month and variable out of several."""
    return summaries.groupBy("month", "variable").agg(
        F.sum("count").alias("count"), F.kll_merge_agg_double("values", F.lit(QUANTILE_SIZE)).alias("values"), F.hll_union_agg("mothers").alias("mothers"))


def rolling_profile(summaries: DataFrame, months: int = 12) -> DataFrame:
    """month, variable, count, percentiles and mothers over each month with records and the ``months`` - 1 before it."""
    at = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")).alias("_at")
    reached = summaries.select("*", at).withColumn("_window", F.explode(F.sequence(F.col("_at"), F.col("_at") + months - 1)))
    windows = summaries.select(F.col("month").alias("_month"), at.alias("_window")).distinct()
    over = reached.join(windows, "_window").withColumn("month", F.col("_month"))
    return merged(over).select(
        "month", "variable", "count",
        *[F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
        F.hll_sketch_estimate("mothers").alias("mothers"))
