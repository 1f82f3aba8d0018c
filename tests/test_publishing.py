"""Published versions, headline numbers, the outcome cube and stored summaries, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import summaries, tabulate
from cohortlens.plans import publishing
from cohortlens.sources import snapshots
from cohortlens.sources.tables import with_ordinal

V03 = ("COVID_POLICY_PERIOD_FINAL string, LABOR_ONSET_GROUP_FINAL string, DELIVERY_MODE_GROUP_FINAL string, CS_BINARY_FINAL int, "
       "FLAG_LABOR_ONSET_REQUIRES_REVIEW int")
SPONTANEOUS, INDUCED = "spontaneous_labor", "non_spontaneous_or_induction"


@pytest.fixture(scope="module")
def v03(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(200):
        mode = rng.choice(["CS", "VED", "NSD", "VBAC", None])
        rows.append((rng.choice(["a", "b", None]), rng.choice([SPONTANEOUS, INDUCED, None]), mode, None if mode is None else int(mode == "CS"), rng.randrange(2)))
    return spark.createDataFrame(rows, V03).cache()


def test_a_stopped_run_leaves_the_version_before_it(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(3)
    with pytest.raises(FileNotFoundError):
        snapshots.read_published(spark, root)
    first = snapshots.publish(spark, {"b": rows, "none": rows.limit(0)}, root)
    assert [tuple(r) for r in first.collect()] == [(0, "b", 3), (1, "none", 0)]
    broken = rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        snapshots.publish(spark, {"b": spark.range(9), "none": broken}, root)
    assert snapshots.read_published(spark, root, "b").count() == 3 and snapshots.read_published(spark, root, "none").columns == ["id"]
    snapshots.publish(spark, {"b": spark.range(5)}, root)
    assert snapshots.read_published(spark, root, "b").count() == 5 and first.count() == 2


def test_cube_counts_every_record_once_in_each_subtotal(v03):
    rows, names = v03.collect(), list(tabulate.CUBE_DIMENSIONS)
    cube = [r.asDict() for r in tabulate.outcome_cube(v03).collect()]
    assert len({(r["summed_over"], *(r[n] for n in names)) for r in cube}) == len(cube)
    for r in cube:
        kept = [i for i, n in enumerate(names) if n not in r["summed_over"].split("; ")]
        same = [x for x in rows if all(x[i] == r[names[i]] for i in kept)]
        assert (r["n"], r["with_mode"], r["cs_events"]) == (len(same), sum(x[2] is not None for x in same), sum(x[2] == "CS" for x in same))
    totals = {}
    for r in cube:
        totals[r["summed_over"]] = totals.get(r["summed_over"], 0) + r["n"]
    assert len(totals) == 8 and set(totals.values()) == {len(rows)} and "period; onset_group; mode_group" in totals


def test_period_reports_of_the_cube_equal_those_of_the_records(spark, v03):
    calendar = with_ordinal(spark.createDataFrame([("b",), ("a",), ("empty",)], "period_name string"))
    cells = tabulate.cube_cells(tabulate.outcome_cube(v03))
    for report in (tabulate.exposure_by_period, tabulate.outcome_rates_by_period, tabulate.stratified_crosstab, tabulate.period_scorecard):
        assert report(cells, calendar, weight="n").collect() == report(v03, calendar).collect()
    keys = (["COVID_POLICY_PERIOD_FINAL"], ["period"], "CS_BINARY_FINAL", [["a", "c"]])
    assert tabulate.rate_by_group(cells, *keys, weight="n").collect() == tabulate.rate_by_group(v03, *keys).collect()


def test_headline_numbers(spark):
    cohort = spark.createDataFrame([("p", SPONTANEOUS, "CS", 1, 1), ("p", SPONTANEOUS, "NSD", 0, 0), ("p", SPONTANEOUS, None, None, 1),
                                    ("p", SPONTANEOUS, "VED", 0, None), ("p", None, "CS", 1, 0)], V03)
    ratio = "ci_low double, ci_high double, p_value double"
    odds = spark.createDataFrame([("adjusted", "age", 9.0, 1.0, 2.0, 0.5), ("adjusted", "exposure", 2.0, 1.5, 3.0, 0.01), ("unadjusted", "exposure", 7.0, 1.0, 2.0, 0.5)],
                                 f"model string, term string, odds_ratio double, {ratio}")
    risks = spark.createDataFrame([("CS", "exposure", 4.0, 3.0, 5.0, 0.02), ("CS", "age", 4.0, 3.0, 5.0, 0.02)], f"contrast string, term string, rrr double, {ratio}")
    found = {(r["item"], r["group"]): tuple(r)[2:] for r in publishing.headline_numbers(cohort, odds, risks).collect()}
    none = (None, None, None)
    assert found == {
        ("records", "total"): (5.0, *none), ("records", SPONTANEOUS): (4.0, *none), ("records", INDUCED): (0.0, *none),
        ("cs_pct", SPONTANEOUS): (pytest.approx(100 / 3), *none), ("ved_pct", SPONTANEOUS): (25.0, *none), ("nsd_pct", SPONTANEOUS): (25.0, *none),
        ("cs_pct", INDUCED): (None, *none), ("ved_pct", INDUCED): (None, *none), ("nsd_pct", INDUCED): (None, *none),
        ("review_flagged", "total"): (2.0, *none), ("adjusted_odds_ratio", INDUCED): (2.0, 1.5, 3.0, 0.01),
        ("ved_risk_ratio", INDUCED): (None, *none), ("cs_risk_ratio", INDUCED): (4.0, 3.0, 5.0, 0.02)}


def test_summaries_grow_by_new_records_and_profile_trailing_years(spark, tmp_path):
    rng = random.Random(7)
    months = [(2020, 1), (2020, 2), (2020, 12), (2021, 1), (2021, 2), (2023, 5)]
    rows = []
    for i in range(6000):
        year, month = rng.choice(months[:5]) if i else months[5]
        rows.append((dt.datetime(year, month, 28, 23), rng.choice([None, "000000000", *(f"m{rng.randrange(900)}" for _ in range(9))]),
                     rng.choice([None, float("nan"), *(rng.gauss(30, 5) for _ in range(8))])))
    df = spark.createDataFrame(rows + [(None, "late", 1.0)], "delivery_time timestamp_ntz, chart string, age double").selectExpr(
        "*", "CAST(NULL AS DOUBLE) AS bmi", "age AS birth_weight", "age AS stage1_mins")
    root = str(tmp_path)
    for half in (0, 1):
        stored = publishing.add_to_summaries(spark, df.filter(F.coalesce(F.crc32(F.col("chart").cast("binary")), F.lit(0)) % 2 == half), root)
    assert stored.select("month", "variable").distinct().count() == stored.count() == 4 * len(months)
    out = {(r["month"], r["variable"]): r for r in summaries.rolling_profile(stored).collect()}
    assert len(out) == 4 * len(months)
    for year, month in months:
        r, last = out[f"{year}-{month:02d}", "age"], year * 12 + month
        window = [x for x in rows if last - 12 < x[0].year * 12 + x[0].month <= last]
        values = sorted(x[2] for x in window if x[2] is not None and x[2] == x[2])
        assert r["count"] == len(values) and out[f"{year}-{month:02d}", "bmi"]["p50"] is None
        for name, q in summaries.QUANTILES.items():
            if values:
                assert abs(values.index(r[name]) + 1 - q * len(values)) <= max(1, 0.01 * len(values))
        mothers = len({x[1] for x in window} - {None, "000000000"})
        assert abs(r["mothers"] - mothers) <= 0.05 * mothers
