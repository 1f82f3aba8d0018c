"""Stages and flags kept up to date while files arrive equal those of the whole table."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import clean
from cohortlens.plans import arrivals, stages
from cohortlens.sources import tables
from cohortlens.streaming import records as streaming

COLUMNS = ["row_id", arrivals.FLAG, "LABOR_ONSET_GROUP_FINAL", "DELIVERY_MODE_GROUP_FINAL", "COVID_POLICY_PERIOD_FINAL"]


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def whole(spark, sf001):
    return tables.load_records(spark, sf001).filter("row_id < 900").cache()


def test_arrivals_equal_a_full_run(spark, sf001, whole, tmp_path, monkeypatch):
    calendar, inbox, root = tables.load_calendar(spark, sf001), str(tmp_path / "inbox"), str(tmp_path / "stages")
    for n in range(3):
        whole.filter(F.col("row_id") % 3 == n).coalesce(2).write.parquet(os.path.join(inbox, f"file-{n}"))
        if n == 1:  # the run stops between two stages, and another file comes before it is started again
            def stopped(*_):
                raise KeyboardInterrupt
            with monkeypatch.context() as m:
                m.setattr(stages, "v02_stage", stopped)
                with pytest.raises(KeyboardInterrupt):
                    arrivals.refresh(spark, inbox, calendar, root)
            assert arrivals.ArrivalStore(spark, root).committed() == 1
            assert arrivals.read_stage(spark, root).count() == whole.filter("row_id % 3 = 0").count()
            continue
        if n == 2:
            assert arrivals.refresh(spark, inbox, calendar, root) == 2
            so_far = stages.all_stages(whole.filter("row_id % 3 < 2"), calendar)
            assert rows_of(arrivals.read_stage(spark, root), *COLUMNS) == rows_of(so_far, *COLUMNS)
        arrivals.refresh(spark, inbox, calendar, root)
    assert arrivals.refresh(spark, inbox, calendar, root) == 3  # nothing new
    final = arrivals.read_stage(spark, root)
    assert rows_of(final, *COLUMNS) == rows_of(stages.all_stages(whole, calendar), *COLUMNS)
    assert final.filter("corrected_by <= arrival").isEmpty() and not final.filter("corrected_by IS NOT NULL").isEmpty()
    assert arrivals.read_stage(spark, root, "interim", until=1).count() == whole.filter("row_id % 3 = 0").count()


def test_corrections_name_the_arrival_that_repeats_a_chart(spark, tmp_path):
    store = arrivals.ArrivalStore(spark, str(tmp_path))
    batches = [[(1, "a"), (2, None), (3, "b"), (4, "b")], [(5, "A"), (6, " a")], [(7, None), (8, "c"), (9, "a")], [(10, "a"), (11, "c"), (12, None)]]
    for n, batch in enumerate(batches, 1):
        new = spark.createDataFrame(batch, "row_id long, chart string")
        store.keep("flags", n, arrivals.flag_repeated(store, new, n).select("row_id", arrivals.FLAG))
        store.commit(n)
    out = arrivals.with_corrections(store, store.read("flags"))
    assert rows_of(out.fillna(0), "row_id", arrivals.FLAG, "corrected_by") == [
        (1, 1, 3), (2, 1, 3), (3, 1, 0), (4, 1, 0), (5, 0, 0), (6, 0, 0), (7, 1, 0), (8, 1, 4), (9, 1, 0), (10, 1, 0), (11, 1, 0), (12, 1, 0)]


def test_streamed_flags_are_corrected_after_a_restart(spark, whole, tmp_path):
    folder, root = tmp_path / "in", str(tmp_path / "out")
    for n in range(3):
        whole.filter(F.col("row_id") % 3 == n).coalesce(1).write.mode("append").parquet(str(folder / "birth_records.parquet"))
        out = streaming.stream_repeated_charts(spark, str(folder), root)
        assert rows_of(out, "row_id", arrivals.FLAG) == rows_of(clean.duplicate_key_flag(whole.filter(F.col("row_id") % 3 <= n)), "row_id", arrivals.FLAG)


def test_charts_are_not_sent_to_the_driver(spark, tmp_path):
    store = arrivals.ArrivalStore(spark, str(tmp_path))
    for n in (1, 2):
        new = spark.range(50).selectExpr(f"id + {50 * n} AS row_id", "CAST(id % 40 AS string) AS chart")
        for df in (arrivals.chart_counts(store, new, n), arrivals.flag_repeated(store, new, n)):
            assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
        store.commit(n)


def test_charts_take_one_shuffle(spark, tmp_path):
    store = arrivals.ArrivalStore(spark, str(tmp_path))
    for n in (1, 2):
        new = spark.range(50).selectExpr(f"id + {50 * n} AS row_id", "CAST(id % 40 AS string) AS chart")
        plan = arrivals.chart_counts(store, new, n)._jdf.queryExecution().sparkPlan().toString()
        assert "Join" not in plan and plan.count("Range (") == 1
        arrivals.flag_repeated(store, new, n)
        store.commit(n)
