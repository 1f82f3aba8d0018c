"""Calendar parsing, the last-wins period link and its audit, cut-points and time counts."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators import periods
from cohortlens.sources.tables import with_ordinal

CAL_SCHEMA = "period_name string, start_date string, end_date string"


def _calendar(spark, rows):
    return with_ordinal(spark.createDataFrame(rows, CAL_SCHEMA))


def _records(spark, times):
    return spark.createDataFrame([(i, t) for i, t in enumerate(times)], "row_id bigint, delivery_time timestamp_ntz")


def test_end_day_is_midnight_and_cutpoints_include_it(spark):
    cal = _calendar(spark, [("strict", "2021-05-17", "2023-03-19")])
    recs = _records(spark, [dt.datetime(2023, 3, 19, 0, 0), dt.datetime(2023, 3, 19, 10, 0), None])
    out = periods.link_periods(recs, cal, "delivery_time", "p").orderBy("row_id").collect()
    assert [r["p"] for r in out] == ["strict", None, None]
    whole = periods.link_periods(recs, cal, "delivery_time", "p", end_of_day=True).orderBy("row_id").collect()
    assert [r["p"] for r in whole] == ["strict", "strict", None]
    cut = recs.select(periods.cutpoint_period("delivery_time").alias("c")).orderBy("row_id").collect()
    assert [r["c"] for r in cut] == ["strict_covid_policy_period", "strict_covid_policy_period", None]


def test_later_calendar_row_wins_and_rows_never_multiply(spark):
    cal = _calendar(spark, [("a", "2022-01-01", "2022-12-31"), ("b", "2022/06/01", "2022-07-01"),
                            ("inverted", "2022-12-31", "2022-01-01"), ("open", "2022-01-01", " ")])
    times = [dt.datetime(2022, 6, 15, 8), dt.datetime(2022, 3, 1), dt.datetime(2021, 1, 1)]
    recs = _records(spark, times)
    out = periods.link_periods(recs, cal, "delivery_time", "p", "lin").orderBy("row_id").collect()
    assert [r["p"] for r in out] == ["b", "a", None]
    assert len(out) == 3 and out[2]["lin"] == "no_period_matched"
    assert out[0]["lin"] == "calendar:b:2022-06-01...2022-07-01"
    status = periods.calendar_status(cal, periods.link_periods(recs, cal, "delivery_time", "p"), "p").collect()
    assert [(r["period_name"], r["usable"], r["assigned"]) for r in status] == [
        ("a", True, 1), ("b", True, 1), ("inverted", True, 0), ("open", False, 0)]


def test_calendar_link_audit(spark):
    cal = _calendar(spark, [("a", "2022-01-01", "2022-01-10"), ("b", "2022-01-05", "2022-01-07"),
                            ("inverted", "2022-12-31", "2022-01-01"), ("open", "2022-01-01", None), ("c", "2022-01-10", "2022-01-12")])
    times = [dt.datetime(2022, 1, 2, 9), dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 7, 0, 0), dt.datetime(2022, 1, 7, 3),
             dt.datetime(2022, 1, 10), dt.datetime(2022, 1, 12, 1), dt.datetime(2023, 1, 1), None]
    rows = periods.calendar_link_audit(cal, _records(spark, times)).collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("a", "valid", 2, 3, 1, "b; c", 2), ("b", "valid", 2, 0, 3, "a", 2), ("inverted", "inverted", 0, 0, 0, "", 2),
        ("open", "unparsed", 0, 0, 0, "", 2), ("c", "valid", 1, 0, 2, "a", 2)]


def test_open_ended_and_overlapping_periods_become_few_segments(spark):
    rows = [("always", "0001-01-01", "9999-12-31")] + [(f"p{i}", f"20{i:02d}-03-01", f"20{i + 2:02d}-02-01") for i in range(30)]
    cal = _calendar(spark, rows)
    segments = periods.period_segments(cal).collect()
    assert len(segments) <= 2 * len(rows)
    ends = sorted((s["low"], s["until"]) for s in segments)
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    times = [dt.datetime(1, 1, 1), dt.datetime(2005, 3, 1), dt.datetime(2007, 2, 1), dt.datetime(2007, 2, 1, 0, 0, 0, 1),
             dt.datetime(2031, 2, 1, 1), dt.datetime(9999, 12, 31), dt.datetime(9999, 12, 31, 1)]
    spans = [(n, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for n, a, b in rows]
    expected = [([n for n, a, b in spans if a <= t <= b] or [None])[-1] for t in times]
    out = periods.link_periods(_records(spark, times), cal, "delivery_time", "p").orderBy("row_id").collect()
    assert [r["p"] for r in out] == expected


def test_calendar_timeline(spark):
    cal = _calendar(spark, [("a", "2022-01-01", "2022-01-10"), ("b", "2022-01-05", "2022-01-07"), ("c", "2022-01-11", "2022-01-11"),
                            ("a2", "2022-01-08", "2022-01-08"), ("inverted", "2022-12-31", "2022-01-01"), ("open", "2022-01-01", None)])
    times = [dt.datetime(2021, 5, 5), dt.datetime(2022, 1, 7, 23), dt.datetime(2022, 1, 9), dt.datetime(2022, 1, 11, 9), None, dt.datetime(2200, 1, 1)]
    day = lambda text: dt.date.fromisoformat(text)
    assert [tuple(r) for r in periods.calendar_timeline(cal, _records(spark, times)).collect()] == [
        (0, None, day("0001-01-01"), day("2021-12-31"), 1), (1, "a", day("2022-01-01"), day("2022-01-04"), 0),
        (2, "b", day("2022-01-05"), day("2022-01-07"), 1), (3, "a2", day("2022-01-08"), day("2022-01-08"), 0),
        (4, "a", day("2022-01-09"), day("2022-01-10"), 1), (5, "c", day("2022-01-11"), day("2022-01-11"), 1),
        (6, None, day("2022-01-12"), day("9999-12-31"), 1)]
    nothing = periods.calendar_timeline(cal.limit(0), _records(spark, times)).collect()
    assert [tuple(r) for r in nothing] == [(0, None, day("0001-01-01"), day("9999-12-31"), 5)]


def test_monthly_and_yearly_counts(spark):
    recs = _records(spark, [dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 9), dt.datetime(2023, 2, 1), None,
                            dt.datetime(2202, 1, 1)])
    months = [(r["month"], r["count"]) for r in periods.monthly_counts(recs).collect()]
    assert months == [("2021-01", 2), ("2023-02", 1), ("2202-01", 1), (None, 1)]
    years = [(r["year"], r["count"]) for r in periods.yearly_counts(recs, years=(2021, 2022, 2023)).collect()]
    assert years == [(2021, 2), (2022, 0), (2023, 1)]


def test_study_window_check_empty_and_full(spark):
    empty = _records(spark, []).limit(0)
    row = periods.study_window_check(empty, "delivery_time").first()
    assert row["rows"] == 0 and row["earliest"] is None and not row["within_window"] and not row["matches_window"]
    recs = _records(spark, [dt.datetime(2021, 1, 3), dt.datetime(2022, 12, 31, 23, 59, 59)])
    row = periods.study_window_check(recs, "delivery_time").first()
    assert row["within_window"] and row["matches_window"]


def test_temporal_coverage_parses_text(spark):
    df = spark.createDataFrame([("2021-01-02", dt.datetime(2021, 1, 1)), ("2021/03/04", None), ("12345", None)],
                               "visit_date string, epa_time timestamp_ntz")
    out = {r["column"]: r for r in periods.temporal_coverage(df).collect()}
    assert out["visit_date"]["parsed"] == 2 and out["visit_date"]["missing"] == 1
    assert out["epa_time"]["parsed"] == 1
