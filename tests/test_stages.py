"""Stage chain properties, snapshot resume, and streaming equal to batch."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import common, jobs, pipeline, stages
from cohortlens.session import OUTPUT_ROOT_KEY
from cohortlens.sources import tables
from cohortlens.streaming import records as streaming


def test_stages_preserve_rows_and_source_columns(spark, sf001):
    raw = tables.load_records(spark, sf001)
    v03 = common.v03(spark, sf001, with_duplicate_flag=True)
    assert v03.count() == raw.count()
    assert v03.select("row_id").distinct().count() == raw.count()
    src = [c for c in raw.columns if c != "row_id"]
    joined = raw.alias("r").join(v03.alias("v"), "row_id")
    diff = joined.filter(~F.expr(" AND ".join(f"r.`{c}` <=> v.`{c}`" for c in src))).count()
    assert diff == 0
    assert len(stages.lineage_columns(v03)) == 8


def test_result_does_not_depend_on_partitioning(spark, sf001):
    raw = tables.load_records(spark, sf001)
    cal = tables.load_calendar(spark, sf001)
    cols = ["row_id", "FLAG_DUPLICATE_CHART", "LABOR_ONSET_GROUP_FINAL", "COVID_POLICY_PERIOD_FINAL", "CS_BINARY_FINAL"]
    a = stages.all_stages(raw.repartition(1), cal).select(*cols)
    b = stages.all_stages(raw.repartition(7, "chart"), cal, hot_min_rows=5).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_resumes_after_a_stopped_run(spark, sf001, tmp_path):
    root = str(tmp_path / "stages")
    expected = pipeline.refresh_all_stages(spark, sf001, root).orderBy("row_id").collect()
    store = pipeline.StageStore(spark, sf001, str(tmp_path / "resumed"))
    pipeline.ensure_stage(store, "v01")
    # Simulate a run stopped while writing v02: the folder exists but was never committed.
    os.makedirs(store.path("v02"))
    with open(os.path.join(store.path("v02"), "part-00000-partial.parquet"), "wb") as fh:
        fh.write(b"partial")
    assert not store.complete("v02")
    resumed = pipeline.refresh_all_stages(spark, sf001, str(tmp_path / "resumed")).orderBy("row_id").collect()
    assert resumed == expected
    again = pipeline.refresh_all_stages(spark, sf001, str(tmp_path / "resumed"))
    assert again.count() == len(expected) and again.select("row_id").distinct().count() == len(expected)


def test_missing_upstream_stage_fails(spark, sf001, tmp_path):
    store = pipeline.StageStore(spark, sf001, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        pipeline.build_stage(store, "candidate")
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, str(tmp_path), "birth_records")


@pytest.mark.parametrize("job", [jobs.build_candidate_stage, jobs.build_v01_stage, jobs.validate_onset_labels, jobs.build_v03_stage])
def test_stage_job_needs_the_stage_before_it(spark, sf001, tmp_path, job):
    before = spark.conf.get(OUTPUT_ROOT_KEY)
    spark.conf.set(OUTPUT_ROOT_KEY, str(tmp_path))
    try:
        with pytest.raises(FileNotFoundError):
            job(spark, sf001)
    finally:
        spark.conf.set(OUTPUT_ROOT_KEY, before)


def test_input_fingerprint_follows_the_files(spark, tmp_path):
    for name in (tables.RECORDS, tables.CALENDAR):
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    first = pipeline.input_fingerprint(spark, str(tmp_path))
    assert pipeline.input_fingerprint(spark, str(tmp_path)) == first
    spark.range(1).write.mode("append").parquet(str(tmp_path / f"{tables.RECORDS}.parquet"))
    assert pipeline.input_fingerprint(spark, str(tmp_path)) != first


def test_record_stream_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    root = str(tmp_path / "stream")
    batch = streaming.flag_and_label(tables.load_records(spark, sf001), tables.load_calendar(spark, sf001))
    first = streaming.stream_record_flags(spark, sf001, root)
    assert first.count() == batch.count()
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = streaming.stream_record_flags(spark, sf001, root)
    assert again.count() == batch.count()


def test_monthly_stream_equals_batch(spark, sf001, tmp_path):
    root = str(tmp_path / "monthly")
    batch = streaming.monthly_onset_counts(tables.load_records(spark, sf001))
    streamed = streaming.stream_monthly_counts(spark, sf001, root)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
