"""Profiling aggregates against pandas and NumPy on the smallest table."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import profile
from cohortlens.sources import tables


@pytest.fixture(scope="module")
def records(spark, sf001):
    return tables.load_records(spark, sf001)


@pytest.fixture(scope="module")
def pdf(sf001):
    return pd.read_parquet(f"{sf001}/birth_records.parquet")


def test_numeric_summary_matches_numpy(records, pdf):
    out = {r["column"]: r for r in profile.numeric_summary(records).collect()}
    for col in ("age", "stage1_mins", "birth_weight", "a_s_1"):
        v = pdf[col].astype(float).dropna().to_numpy()
        r = out[col]
        assert r["count"] == len(v)
        assert r["mean"] == pytest.approx(v.mean())
        assert r["std"] == pytest.approx(v.std(ddof=1))
        for name, q in profile.PERCENTILES:
            assert r[name] == pytest.approx(np.percentile(v, q * 100), rel=1e-12, abs=1e-9)
    assert "row_id" not in out


def test_missing_report_matches_pandas(records, spark, sf001, pdf):
    out = {r["column"]: r for r in profile.missing_report(tables.load_raw_records(spark, sf001)).collect()}
    for col in ("reason_of_induction", "marriage", "bmi", "chart"):
        s = pdf[col]
        blank = s.map(lambda x: isinstance(x, str) and x.strip() == "")
        assert out[col]["missing"] == int(s.isna().sum() + blank.sum())
        assert out[col]["distinct_non_null"] == s.dropna().nunique()
        assert out[col]["distinct_with_null"] == s.dropna().nunique() + int(s.isna().any())
    assert out["row_id"]["rows"] == len(pdf)


def test_histogram_matches_numpy(records, pdf):
    out = profile.histogram_bins(records, "stage1_mins").collect()
    v = pdf["stage1_mins"].dropna().to_numpy()
    counts, edges = np.histogram(v, bins=40)
    assert [r["count"] for r in out] == list(counts)
    assert [r["low"] for r in out] == pytest.approx(list(edges[:-1]))


def test_histogram_single_value_and_empty(spark):
    one = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    rows = profile.histogram_bins(one, "x").collect()
    assert [(r["bin"], r["count"]) for r in rows] == [(1, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert profile.histogram_bins(empty, "x").count() == 0


def test_approx_reports_within_bounds(records, pdf):
    out = {r["column"]: r for r in profile.approx_missing_report(records).collect()}
    for col in ("chart", "row_id", "stage1_mins"):
        exact = pdf[col].dropna().nunique()
        assert abs(out[col]["approx_distinct"] - exact) <= 0.05 * exact
    summary = {r["column"]: r for r in profile.approx_numeric_summary(records).collect()}
    v = np.sort(pdf["birth_weight"].dropna().to_numpy())
    for name, q in profile.PERCENTILES:
        rank = np.searchsorted(v, summary["birth_weight"][name], side="right")
        assert abs(rank - q * len(v)) <= 0.01 * len(v) + 1


def test_category_counts_and_fixed_domain(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, n bigint")
    cats = {(r["column"], r["value"]): r["count"] for r in profile.category_value_counts(df).collect()}
    assert cats[("k", "<MISSING>")] == 1 and cats[("k", "a")] == 2 and ("n", "1") in cats
    from pyspark.sql import functions as F
    dom = profile.fixed_domain_counts(df, F.col("k"), ["b", "z", "a"]).collect()
    assert [(r["level"], r["count"], r["pct"]) for r in dom] == [("b", 1, 0.25), ("z", 0, 0.0), ("a", 2, 0.5)]
