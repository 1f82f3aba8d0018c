"""Row-level flag reports, the stacked cohort overview, the model design rows and the calendar scan."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.operators import clean
from cohortlens.plans import checks, labelling, models


@pytest.fixture(scope="module")
def pdf(sf001):
    return pd.read_parquet(f"{sf001}/birth_records.parquet")


def test_quality_flags_match_brute_force(spark, sf001, pdf):
    got = checks.quality_flags(spark, sf001).toPandas().set_index("row_id").sort_index()
    ref = pdf.set_index("row_id").sort_index()
    assert len(got) == len(ref)
    s1 = ref["stage1_mins"]
    assert (got["FLAG_STAGE1_EXTREME"] == (s1.notna() & (s1 > P.STAGE1_EXTREME_MINUTES)).astype(int)).all()
    s2 = ref["stage2_mins"]
    assert (got["FLAG_STAGE2_NEGATIVE"] == (s2.notna() & (s2 < 0)).astype(int)).all()
    a, b = ref["delivery_time"], ref["delivery_time_1"]
    differ = (a.isna() != b.isna()) | (a.notna() & b.notna() & (a != b))
    assert (got["FLAG_DELIVERY_TIME_CONFLICT"] == differ.astype(int)).all()
    charts = ref["chart"].fillna("<null>")
    repeated = charts.map(charts.value_counts()) > 1
    assert (got["FLAG_DUPLICATE_CHART"] == repeated.astype(int)).all()
    assert set(np.unique(got.to_numpy())) <= {0, 1}


def test_exclusion_flags_keep_every_row(spark, sf001, pdf):
    got = checks.exclusion_flags(spark, sf001).toPandas().set_index("row_id").sort_index()
    ref = pdf.set_index("row_id").sort_index()
    assert len(got) == len(ref) and list(got.columns) == [r.name for r in clean.EXCLUSION_RULES]
    weeks = ref["gestat_week"] + ref["gestat_day"] / 7.0
    assert (got["FLAG_PRETERM"] == (weeks.notna() & (weeks < P.PRETERM_WEEKS)).astype(int)).all()
    assert (got["FLAG_POSTTERM"] == (weeks.notna() & (weeks >= P.POSTTERM_WEEKS)).astype(int)).all()


def test_complete_case_design_matches_the_fit(spark, sf001):
    design = models.complete_case_design(spark, sf001)
    rows = design.count()
    assert design.columns[:3] == ["row_id", "const", "exposure"]
    assert design.filter(F.col("const") != 1.0).count() == 0
    assert design.select([F.count_if(F.col(c).isNull()).alias(c) for c in design.columns]).first().asDict() == \
        {c: 0 for c in design.columns}
    n = models.logistic_regression(spark, sf001).select("n").first()["n"]
    assert rows == n and design.select("row_id").distinct().count() == rows


def test_scan_calendar_keeps_order_and_text(spark, sf001):
    cal = labelling.scan_calendar(spark, sf001).orderBy("ordinal").collect()
    raw = pd.read_parquet(f"{sf001}/period_calendar.parquet")
    assert [r["ordinal"] for r in cal] == list(range(len(raw)))
    assert [r["period_name"] for r in cal] == list(raw["period_name"])
