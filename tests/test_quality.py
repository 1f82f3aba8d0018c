"""Quality checks against brute-force versions and invented edge rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.functions import fmt
from cohortlens.operators import quality
from cohortlens.sources import tables


def test_duplicate_rows_match_pandas(spark, sf001):
    raw = tables.load_raw_records(spark, sf001)
    got = {r["row_id"]: (r["group_size"], r["first_row_id"]) for r in quality.duplicate_rows(raw, hot_min_rows=2).collect()}
    pdf = pd.read_parquet(f"{sf001}/birth_records.parquet")
    cols = [c for c in pdf.columns if c != "row_id"]
    dup = pdf[pdf.duplicated(cols, keep=False)]
    assert set(got) == set(dup["row_id"])
    keyed = dup.fillna("<null>").astype(str).groupby(cols)["row_id"]
    for _, ids in keyed:
        ids = [int(i) for i in ids]
        for i in ids:
            assert got[i] == (len(ids), min(ids))


def test_duplicate_rows_survive_fingerprint_collisions(spark):
    rows = [(1, "a", None, 1.0), (2, None, "a", 1.0), (3, "a", None, 1.0), (4, "b", "c", float("nan")),
            (5, "b", "c", float("nan")), (6, "d", "e", -0.0), (7, "d", "e", 0.0), (8, "x", "y", 2.0)]
    df = spark.createDataFrame(rows, "row_id bigint, p string, q string, v double")
    expected = {1: (2, 1), 3: (2, 1), 4: (2, 4), 5: (2, 4), 6: (2, 6), 7: (2, 6)}
    collide = lambda frame, columns: F.lit(7).cast("long")
    for kwargs in ({}, {"fingerprint": collide}, {"hot_min_rows": 2}, {"fingerprint": collide, "hot_min_rows": 2}):
        out = quality.duplicate_rows(df, **kwargs).collect()
        assert {r["row_id"]: (r["group_size"], r["first_row_id"]) for r in out} == expected, kwargs


def test_ranges_find_ages_and_bmi_under_other_names(spark):
    assert quality.rules_by_name(["mom_age", "father_age", "stage1_mins"]) == {"mom_age": (10, 60), "stage1_mins": (0, 1440)}
    df = spark.createDataFrame([(1, 61, "9.5", 70, 99), (2, 60, "about 20", 70, 99), (3, None, "10", 70, 99)],
                               "row_id bigint, age_at_birth int, bmi_before string, gestage int, stage int")
    out = quality.range_violations(df, quality.rules_by_name(df.columns)).collect()
    assert [(r["column"], r["violations"], r["examples"]) for r in out] == [("age_at_birth", 1, "61"), ("bmi_before", 1, "9.5")]


def test_duplicate_key_triage_reasons(spark):
    rows = [
        (1, "twin", "p1", "b1", "a1", "NSD", 1.0), (2, "twin", "p1", "b2", "a1", "NSD", 1.0),
        (3, "again", "p2", "b3", "a2", "NSD", 1.0), (4, "again", "p3", "b4", "a3", "CS", 1.0),
        (5, "copy", "p4", "b5", "a4", "VED", 2.0), (6, "copy", "p4", "b5", "a4", "VED", 2.0),
        (7, "weight", "p5", "b6", "a5", "VED", 2.0), (8, "weight", "p5", "b6", "a5", "VED", 3.0),
        (9, "single", "p6", "b7", "a6", "NSD", 1.0),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, chart string, parto_no string, baby_no string, acc_no string, "
                                     "deliver_mode string, birth_weight double").withColumns(
        {"delivery_time": F.lit(None).cast("timestamp_ntz"), "delivery_time_1": F.lit(None).cast("timestamp_ntz")})
    out = {r["chart"]: r["reason"] for r in quality.duplicate_key_triage(df).collect()}
    assert out == {"twin": "multiple_birth", "again": "multiple_admissions", "copy": "exact_duplicate",
                   "weight": "manual_review"}


def test_codebook_values_from_invented_definition(spark):
    book = spark.createDataFrame([(1, "MARRIAGE", "Nominal", "0=single, 1：married", None),
                                  (2, "EDUCATION", "Ordinal", "1=none; 2 = primary / 3 : high", "Text"),
                                  (3, "OTHER", "Integer", "numeric: 5", None)],
                                 "entry_no bigint, variable string, var_type string, definition string, remark string")
    out = {(r["variable"], r["code"]) for r in quality.codebook_values(book, ["marriage", "education"]).collect()}
    assert out == {("marriage", "0"), ("marriage", "1"), ("education", "1"), ("education", "2"), ("education", "3")}
    recs = spark.createDataFrame([(" 1",), ("9",), ("",), (None,), ("1",)], "marriage string")
    codes = quality.codebook_values(book, ["marriage"])
    viol = [(r["value"], r["count"], r["status"]) for r in quality.domain_violations(recs, codes, ["marriage"]).collect()]
    assert viol == [("9", 1, "outside_domain")]


def test_digit_heaping_and_sentinels(spark):
    df = spark.createDataFrame([(1530.0,), (1575.0,), (1530.5,), (100.0,)], "stage1_mins double")
    out = {r["divisor"]: r for r in quality.digit_heaping(df).collect()}
    assert out[5]["rows"] == 3 and out[5]["hhmm_like"] == 1 and out[5]["multiples"] == 2
    assert out[30]["all_multiples"] is False
    none = quality.digit_heaping(df.filter("stage1_mins < 0")).collect()
    assert all(r["rows"] == 0 and r["all_multiples"] and r["hhmm_share"] is None for r in none)
    s2 = spark.createDataFrame([(-1.0,), (-1.0,), (-5.0,), (3.0,)], "stage2_mins double")
    rows = [(r["value"], r["count"], r["minus_one_count"], r["all_minus_one"]) for r in quality.sentinel_codes(s2).collect()]
    assert rows == [(-5.0, 1, 2, False), (-1.0, 2, 2, False)]


def test_range_examples_in_row_order(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 70, 30, 0, 65])], "row_id bigint, age double")
    r = quality.range_violations(df, {"age": (10, 60)}).first()
    assert r["violations"] == 4 and r["examples"] == "5.0, 70.0, 0.0, 65.0"


def test_unit_inference(spark):
    weeks = spark.createDataFrame([(1, 38, 1, 38.142857), (2, 40, 0, 40.5)],
                                  "row_id bigint, gestat_week bigint, gestat_day bigint, gestat_days_all double")
    r = quality.unit_consistency(weeks).first()
    assert (r["unit"], r["complete_rows"], r["mismatches"], r["examples"]) == ("weeks", 2, 1, "2")


def test_formatting_rules(spark):
    r = spark.range(1).select(fmt.count_pct_cell(F.lit(1), F.lit(16)).alias("c"),
                              fmt.p_value_cell(F.lit(0.0496)).alias("p"), fmt.p_value_cell(F.lit(0.0004)).alias("q"),
                              fmt.fixed(F.lit(2.675), 2).alias("h"), fmt.fixed(F.lit(0.125), 2).alias("e")).first()
    assert (r["c"], r["p"], r["q"], r["h"], r["e"]) == ("1 (6.2%)", "0.050", "<0.001", "2.67", "0.12")
