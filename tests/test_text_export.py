"""The text export gives the same typed records as the columnar one. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType, TimestampNTZType

from cohortlens.sources import tables

SCHEMA = (StructType().add("row_id", LongType()).add("chart", StringType()).add("age", DoubleType())
          .add("seen", TimestampNTZType()).add("pgadm", StringType()))
TEXT = ('row_id,chart,age,seen,pgadm\n'
        '1,000123,31.5,2022-01-02 03:04:05.678,"a ""quoted"", text\r\nwith a break"\n'
        '2, 7 ,NaN,,NA\n'
        '3,"",old,2022-13-01 00:00:00,　\n')


def test_fields_come_back_typed(spark, tmp_path):
    (tmp_path / "a.csv").write_text(TEXT, encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text("row_id,chart,age,seen,pgadm\n4,x,1e2,2022-01-02 00:00:00,陣痛\n", encoding="utf-8", newline="")
    rows = tables.load_text_export(spark, str(tmp_path), SCHEMA).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "000123", 31.5, dt.datetime(2022, 1, 2, 3, 4, 5, 678000), 'a "quoted", text\r\nwith a break'),
        (2, " 7 ", None, None, None), (3, None, None, None, "　"), (4, "x", 100.0, dt.datetime(2022, 1, 2), "陣痛")]


def test_absent_export_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.load_text_export(spark, str(tmp_path / "none"), SCHEMA)
