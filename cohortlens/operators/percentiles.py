"""Exact percentiles by counting in ever narrower ranges of values.

Spark's ``percentile`` holds all distinct values of a group in one task. Here equal values are counted
first. Then the wanted ranks are located among the counts of coarse ranges, then among those of finer
ranges inside the ones found, and only the values of these last ranges are put in order. Results equal
those of ``percentile``, ties and interpolation between two values included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)
#: Coarse ranges for each factor of e between values.
RANGES = 1024
#: Equal parts of a coarse range.
PARTS = 1 << 18


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _holding(ranges: DataFrame, keys: list[str], by: str) -> DataFrame:
    """The rows of ``ranges`` that hold a wanted rank; ``start`` and ``ranks`` become those of the range itself."""
    upto = F.col("start") + F.sum("n").over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0))
    held = F.filter("ranks", lambda r: (r >= F.col("upto") - F.col("n")) & (r < F.col("upto")))
    return (ranges.withColumn("upto", upto).withColumn("ranks", held).filter(F.size("ranks") > 0)
            .withColumn("start", F.col("upto") - F.col("n")).drop("upto"))


def counted_percentiles(counts: DataFrame, keys: Sequence[str], shares: Sequence[float] = QUARTILES,
                        ranges: int = RANGES, parts: int = PARTS) -> DataFrame:
    """``counts`` (keys, value: double, n: rows with that value) to one row for each key with ``q``, its percentiles.

    Values must not be null or NaN; each may stand in several rows. Null keys form a group of their own.
    An empty table gives an empty result.
    """
    counts = counts.select(F.struct(*[_c(k) for k in keys]).alias("key"), "value", "n")
    positions = f"transform(array({', '.join(f'{float(s)!r}D' for s in shares)}), s -> s * (size - 1))"
    ranks = F.expr(f"array_distinct(flatten(transform({positions}, p -> array(floor(p), ceil(p)))))")
    # Logarithms keep the number of coarse ranges bounded and every one of them narrow, whatever the outliers.
    coarse = counts.withColumn("range", F.floor(F.signum("value") * F.log1p(F.abs("value")) * ranges))
    tallied = (coarse.groupBy("key", "range").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
               .withColumn("size", F.sum("n").over(Window.partitionBy("key"))))
    found = _holding(tallied.withColumn("start", F.lit(0).cast("long")).withColumn("ranks", ranks), ["key"], "range")
    part = F.when(F.col("high") > F.col("low"),
                  F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * parts)).otherwise(0)
    fine = coarse.join(found.drop("n"), ["key", "range"]).withColumn("part", part)
    inside = ["key", "range", "size", "start", "ranks"]
    found = _holding(fine.groupBy(*inside, "part").agg(F.sum("n").alias("n")), ["key", "range"], "part")
    last = (fine.drop("start", "ranks", "size").join(found.drop("n"), ["key", "range", "part"])
            .groupBy(*inside, "part", "value").agg(F.sum("n").alias("n")))
    ranked = (_holding(last, ["key", "range", "part"], "value").select("key", "size", "value", F.explode("ranks").alias("rank"))
              .groupBy("key", "size").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at")))

    between = "(ceil(p) - p) * at[floor(p)] + (p - floor(p)) * at[ceil(p)]"
    return ranked.select("key.*", F.expr(
        f"transform({positions}, p -> if(at[floor(p)] = at[ceil(p)], at[floor(p)], {between}))").alias("q"))


def with_percentiles(stats: DataFrame, rows: DataFrame, variables: Sequence[str], keys: dict[str, Column] | None = None,
                     total: str | None = None, shares: Sequence[float] = QUARTILES) -> DataFrame:
    """``stats`` (one row for each group) with ``q0``, ``q1``, ...: the percentiles of each variable over the group's rows.

    ``keys`` maps the key columns of ``stats`` to their expressions over ``rows``. ``total`` names the column of
    ``stats`` that is 1 for the row over all groups, whose keys are null. NULL and NaN are left out; a variable
    without other values has NULL for its percentiles.
    """
    keys = keys or {}
    if not variables:
        return stats
    values = []
    for i, name in enumerate(variables):
        v = _c(name).cast("double")
        values.append(F.struct(F.lit(i).alias("variable"), F.when(~F.isnan(v), v).alias("value")))
    group = F.struct(F.lit(0).alias("total"), *[e.alias(k) for k, e in keys.items()])
    counts = (rows.select(group.alias("group"), F.explode(F.array(*values)).alias("v")).select("group", "v.*")
              .filter("value IS NOT NULL").groupBy("group", "variable", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = cut_lineage(counts, cache=False)  # the records are read once, and later steps plan over a stored table
    if total:
        everyone = F.struct(F.lit(1).alias("total"), *[F.when(F.lit(False), F.col("group")[k]).alias(k) for k in keys])
        counts = counts.select(F.explode(F.array("group", everyone)).alias("group"), "variable", "value", "n")
    found = cut_lineage(counted_percentiles(counts, ["group", "variable"], shares), cache=False).groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "q"))).alias("_q"))
    own = F.struct((F.col(total).cast("int") if total else F.lit(0)).alias("total"), *[_c(k) for k in keys])
    return (stats.withColumn("group_key", own).join(found.withColumnRenamed("group", "group_key"), "group_key", "left")
            .select(*[_c(c) for c in stats.columns], *[F.col("_q")[i].alias(f"q{i}") for i in range(len(variables))]))
