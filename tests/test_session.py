"""Cutting lineage keeps every row and leaves a plan that no longer carries the computation."""

from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("half", (F.col("id") / 2).cast("long")).filter("id % 3 != 0")
    for cache in (True, False):
        stored = cut_lineage(df, cache=cache)
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
        plan = stored._jdf.queryExecution().logical().toString()
        assert "Range" not in plan and "Filter" not in plan
        if cache:
            stored.unpersist()
