import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.percentiles import counted_percentiles, with_percentiles

SHARES = (0.0, 0.01, 0.25, 0.5, 0.9, 1.0)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up values: whole numbers with ties, fractions close together, outliers, infinities, NULL and NaN."""
    draw = random.Random(5)
    out = [("a", float(draw.randint(-40, 40)), 3000 + draw.random()) for _ in range(700)]
    out += [("b", draw.gauss(0, 1) * 10.0 ** draw.randint(-300, 300), 7.0) for _ in range(301)]
    out += [(None, 2.5, None), (None, float("nan"), None), (None, float("inf"), None), (None, float("-inf"), None), (None, -0.0, None)]
    out += [("single", 1e-320, float("nan"))]
    return spark.createDataFrame(out, "g string, x double, y double").repartition(5).cache()


def expected(rows, keys):
    def wanted(c):
        return F.percentile(F.when(~F.isnan(c), F.col(c)), F.array(*map(F.lit, SHARES)))

    return {tuple(r[k] for k in keys): (r["x"], r["y"]) for r in rows.groupBy(*keys).agg(wanted("x").alias("x"), wanted("y").alias("y")).collect()}


def test_groups_and_total_equal_the_built_in_percentile(rows):
    stats = rows.rollup("g").agg(F.grouping("g").alias("t"))
    found = {(r["g"], r["t"]): (r["q0"], r["q1"])
             for r in with_percentiles(stats, rows, ["x", "y"], {"g": F.col("g")}, total="t", shares=SHARES).collect()}
    wanted = {(*k, 0): v for k, v in expected(rows, ["g"]).items()} | {(None, 1): expected(rows, [])[()]}
    assert found == wanted


@pytest.mark.parametrize("ranges,parts", [(1, 1), (1, 3), (64, 1000)])
def test_width_of_the_ranges_does_not_matter(rows, ranges, parts):
    counts = rows.filter("y IS NOT NULL AND NOT isnan(y)").select("g", F.col("y").alias("value"), F.lit(1).cast("long").alias("n"))
    found = {(r["g"],): r["q"] for r in counted_percentiles(counts, ["g"], SHARES, ranges, parts).collect()}
    assert found == {k: y for k, (_, y) in expected(rows, ["g"]).items() if y}


def test_no_rows(rows):
    none = rows.limit(0)
    assert with_percentiles(none.agg(F.count("x").alias("n")), none, ["x"]).collect() == [(0, None)]
    assert with_percentiles(none.groupBy("g").count(), none, ["x"], {"g": F.col("g")}).collect() == []
