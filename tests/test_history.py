"""Delivery histories, missing patterns and period reports on rows made up for the test."""

import datetime as dt

from cohortlens.operators import history, profile, tabulate
from cohortlens.sources.tables import with_ordinal

DAY = [dt.datetime(2021, 1, 1), dt.datetime(2021, 12, 31, 5), dt.datetime(2022, 6, 1)]


def test_mother_history(spark):
    rows = [("a", "1", "b1", DAY[0], "C/S", 2, 1), ("a", "1", "b2", DAY[1], "NSD", 2, 1), ("a", "1", "b2", DAY[1], "NSD", 2, 1),
            ("a", "2", "b3", DAY[1], " nsd ", 1, 1), ("a", "3", "b4", DAY[2], "3", None, 1), ("a", "0", None, None, "C/S", 2, 1),
            ("000000000", "9", "b5", DAY[0], "C/S", 1, 0), (None, "8", "b6", DAY[0], "C/S", 1, 0), ("b", None, "b7", DAY[0], "CS", 1, 0),
            ("c", "4", "b8", DAY[0], "?", 1, 0)]
    df = spark.createDataFrame(rows, "chart string, parto_no string, baby_no string, delivery_time timestamp_ntz, deliver_mode string, "
                                     "gravida bigint, para bigint")
    got = history.mother_history(df).orderBy("chart", "parto_no").collect()
    assert [tuple(r) for r in got] == [
        ("a", "0", 0, None, 1, None, None, None, 0, 0), ("a", "1", 2, DAY[0], 1, 1, None, 0, 0, 0),
        ("a", "2", 1, DAY[1], 0, 2, 364, 1, 1, 1), ("a", "3", 1, DAY[2], 0, 3, 152, 1, 0, 0),
        ("c", "4", 1, DAY[0], None, 1, None, 0, 0, 0)]


def test_missing_patterns(spark):
    df = spark.createDataFrame([(1, "x", 1.0), (0, "y", 2.0), (None, None, 3.0), (1, "y", float("nan")), (None, "x", None)],
                               "cs bigint, label string, age double")
    got = {r["pattern"]: tuple(r)[1:] for r in profile.missing_patterns(df, ("label", "cs", "age"), "cs", "label", "x").collect()}
    assert got == {"": (0, 2, 0.4, 0.5, 0.5), "label; cs": (2, 1, 0.2, None, None), "age": (1, 1, 0.2, 1.0, 0.0),
                   "cs; age": (2, 1, 0.2, None, 1.0)}


def test_period_exposure_reports(spark):
    cal = with_ordinal(spark.createDataFrame([("p",), ("q",)], "period_name string"))
    df = spark.createDataFrame([("p", "t", DAY[0]), ("p", None, DAY[0]), ("p", None, DAY[1]), (None, "u", DAY[2])],
                               "COVID_POLICY_PERIOD_FINAL string, pgadm string, DELIVERY_DATE_FINAL timestamp_ntz")
    got = {tuple(r) for r in tabulate.period_exposure_reports(df, cal).collect()}
    assert got == {("admission_text", "p", "t", 1, 3, 1 / 3), ("admission_text", "p", None, 2, 3, 2 / 3), ("admission_text", "p", "u", 0, 3, 0.0),
                   ("admission_text", "q", "t", 0, 0, None), ("admission_text", "q", None, 0, 0, None), ("admission_text", "q", "u", 0, 0, None),
                   ("month", "p", "2021-01", 2, 3, 2 / 3), ("month", "p", "2021-12", 1, 3, 1 / 3)}
