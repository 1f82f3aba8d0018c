"""Work that must not be repeated for each file, report or wide row."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from cohortlens.operators import clean, quality
from cohortlens.plans import common, jobs, models, pipeline
from cohortlens.sources import snapshots, tables
from cohortlens.streaming import records as streaming


@pytest.fixture
def several_files(spark, sf001, tmp_path):
    """The records in four files."""
    folder = tmp_path / "tables"
    tables.read_table(spark, sf001, tables.RECORDS).repartition(4).write.parquet(str(folder / "birth_records.parquet"))
    shutil.copyfile(os.path.join(sf001, "period_calendar.parquet"), folder / "period_calendar.parquet")
    return str(folder)


def _batches(spark, folder, name, root):
    commits = os.path.join(streaming.stream_base(spark, folder, name, root), "checkpoint", "commits")
    return [n for n in os.listdir(commits) if n.isdigit()]


def test_monthly_counts_take_small_files_together(spark, several_files, tmp_path):
    root = str(tmp_path / "out")
    streamed = streaming.stream_monthly_counts(spark, several_files, root)
    batch = streaming.monthly_onset_counts(tables.load_records(spark, several_files))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
    assert _batches(spark, several_files, "monthly_counts", root) == ["0"]


def test_repeated_charts_take_small_files_together(spark, several_files, tmp_path):
    root = str(tmp_path / "out")
    streamed = streaming.stream_repeated_charts(spark, several_files, root)
    batch = clean.duplicate_key_flag(tables.load_records(spark, several_files)).select("row_id", "FLAG_DUPLICATE_CHART")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert _batches(spark, several_files, "repeated_charts", root) == ["0"]


def test_wide_rows_are_not_sorted_to_flag_repeated_charts(spark):
    rows = spark.range(100).select(F.col("id").alias("row_id"), (F.col("id") % 60).cast("string").alias("chart"))
    flagged = clean.duplicate_key_flag(rows)
    assert flagged.filter("FLAG_DUPLICATE_CHART = 1").count() == 80
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_folders_are_written_side_by_side(spark, tmp_path, monkeypatch):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(key))), write(self, path)))
    before, path = spark.conf.get(key), str(tmp_path / "stage")
    snapshots.write_snapshot(spark.range(1000).withColumn("folder", F.col("id") % 50), path, ["folder"])
    assert seen[0] > 1 and spark.conf.get(key) == before
    assert snapshots.read_snapshot(spark, path).groupBy("folder").count().filter("count = 20").count() == 50


def test_stages_are_stored_compactly(spark, tmp_path):
    snapshots.write_snapshot(spark.range(10).coalesce(1), str(tmp_path / "stage"))
    assert any(name.endswith(".zstd.parquet") for name in os.listdir(tmp_path / "stage"))


def test_reports_share_the_stored_study_records(spark, several_files):
    reports = models.baseline_table, models.odds_ratio_table, models.secondary_outcomes_table
    before = [report(spark, several_files).collect() for report in reports]
    common.keep_study(spark, several_files)
    for variant in ("base", "final"):
        files = common.cohort(spark, several_files, variant).inputFiles()
        assert files and all(f"/{common.STUDY}/" in f for f in files)
    after = [report(spark, several_files).collect() for report in reports]
    for old, new in zip(before, after):
        assert len(old) == len(new) > 0
        for a, b in zip(old, new):  # sums of doubles depend on the order of the rows
            assert all(x == (pytest.approx(y, rel=1e-6) if isinstance(y, float) else y) for x, y in zip(a, b))
    assert not pipeline.StageStore(spark, several_files).complete("v03")


def test_chart_details_read_the_written_triage(spark, sf001, monkeypatch):
    read, detail = [], quality.duplicate_key_detail
    monkeypatch.setattr(quality, "duplicate_key_detail", lambda df, triage: (read.extend(triage.inputFiles()), detail(df, triage))[1])
    found = {r["topic"]: r["count"] for r in jobs.explore_suspect_columns(spark, sf001).collect()}
    assert read and all("/chart_triage/" in f for f in read)
    assert found["repeated_chart"] == quality.duplicate_key_triage(tables.load_records(spark, sf001)).count() > 0
