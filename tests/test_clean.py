"""Quality flags, cleaned columns and the repeated-key flag, including its hot-key path."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import clean, quality
from cohortlens.plans import stages
from cohortlens.sources import tables

SCHEMA = ("row_id bigint, chart string, stage1_mins double, stage2_mins double, gestat_week bigint, gestat_day bigint, "
          "gestat_days_all double, delivery_time timestamp_ntz, delivery_time_1 timestamp_ntz, birth_weight double, "
          "age double, deliver_mode string, a_s_1 bigint, a_s_5 bigint")
T = dt.datetime(2022, 1, 1, 10, 0)


def test_stage_and_gestation_flags(spark):
    rows = [(1, "a", 1440.0, -1.0, 36, 6, 36.86, T, T, 3000.0, 30.0, "NSD", 9, 9),
            (2, "b", 1441.0, -5.0, 37, 0, 37.0, None, None, 3000.0, 30.0, "NSD", 9, 9),
            (3, "c", None, 0.0, 42, 0, 42.5, T, None, 3000.0, 30.0, None, 9, None),
            (4, "d", float("nan"), float("nan"), None, 0, 40.0, None, T, 6000.0, 65.0, "NSD", 9, 9)]
    raw = tables.nan_as_null(spark.createDataFrame(rows, SCHEMA))
    out = {r["row_id"]: r for r in stages.candidate_stage(stages.interim_stage(raw)).withColumn(
        "STAGE2_MINS_CLEAN_FINAL", clean.stage2_final()).collect()}
    assert [out[i]["FLAG_STAGE1_EXTREME"] for i in range(1, 5)] == [0, 1, 0, 0]
    assert [out[i]["STAGE2_MINS_CLEAN"] for i in range(1, 4)] == [None, -5.0, 0.0]
    assert [out[i]["STAGE2_MINS_CLEAN_FINAL"] for i in range(1, 4)] == [None, None, 0.0]
    assert [out[i]["FLAG_DELIVERY_TIME_CONFLICT"] for i in range(1, 5)] == [0, 0, 1, 1]
    assert [out[i]["FLAG_PRETERM"] for i in range(1, 4)] == [1, 0, 0]
    assert [out[i]["FLAG_POSTTERM"] for i in range(1, 4)] == [0, 0, 1]
    assert out[3]["FLAG_GESTAT_INCONSISTENT"] == 1 and out[4]["FLAG_GESTAT_INCONSISTENT"] == 0
    assert out[4]["FLAG_EXTREME_BIRTH_WEIGHT"] == 1 and out[4]["FLAG_EXTREME_MATERNAL_AGE"] == 1
    assert out[3]["FLAG_MISSING_DELIVERY_MODE"] == 1 and out[3]["FLAG_MISSING_KEY_OUTCOME"] == 1
    for r in out.values():
        for name in [c for c in r.asDict() if c.startswith("FLAG_")]:
            assert r[name] in (0, 1)


def test_null_keys_are_flagged_but_not_reported(spark):
    rows = [(1, None), (2, None), (3, "x"), (4, "y"), (5, "y")]
    df = spark.createDataFrame(rows, "row_id bigint, chart string")
    flags = {r["row_id"]: r["FLAG_DUPLICATE_CHART"] for r in clean.duplicate_key_flag(df).collect()}
    assert flags == {1: 1, 2: 1, 3: 0, 4: 1, 5: 1}
    reported = [(r["value"], r["duplicate_count"]) for r in quality.duplicate_ids(df, ["chart"]).collect()]
    assert reported == [("y", 2)]


def test_hot_key_path_matches_window_count(spark, sf001):
    df = tables.load_records(spark, sf001)
    brute = df.select("row_id", (F.count(F.lit(1)).over(Window.partitionBy("chart")) > 1).cast("long").alias("expected"))
    for hot_min in (1, 50, 10 ** 9):
        got = clean.duplicate_key_flag(df, hot_min_rows=hot_min, salt_buckets=7).select("row_id", "FLAG_DUPLICATE_CHART")
        bad = got.join(brute, "row_id").filter(F.col("FLAG_DUPLICATE_CHART") != F.col("expected")).count()
        assert bad == 0
        assert got.count() == df.count()
