"""Formatting of publication cells with half-even rounding, as Python's float formatting rounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(c: Column, decimals: int) -> Column:
    """Number with a fixed count of decimals and no grouping separators; NULL stays NULL."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return format_pattern(c, pattern)


def format_pattern(c: Column, pattern: str) -> Column:
    """``format_number`` with a DecimalFormat pattern (half-even rounding, no grouping)."""
    return F.call_function("format_number", c, F.lit(pattern))


def mean_sd_cell(mean: Column, sd: Column) -> Column:
    """``mean ± SD`` with 2 decimals; ``NA`` when the mean is missing."""
    return F.when(mean.isNull(), F.lit("NA")).otherwise(
        F.concat(fixed(mean, 2), F.lit(" ± "), F.coalesce(fixed(sd, 2), F.lit("NA"))))


def mean_sd_median_iqr_cell(mean: Column, sd: Column, median: Column, q1: Column, q3: Column) -> Column:
    """``mean ± SD; median [q1, q3]`` with 2 decimals; ``NA`` when there are no values."""
    return F.when(mean.isNull(), F.lit("NA")).otherwise(F.concat(
        fixed(mean, 2), F.lit(" ± "), F.coalesce(fixed(sd, 2), F.lit("NA")), F.lit("; "),
        fixed(median, 2), F.lit(" ["), fixed(q1, 2), F.lit(", "), fixed(q3, 2), F.lit("]")))


def count_pct_cell(n: Column, denominator: Column) -> Column:
    """``n (x.x%)``; the share is NULL-safe (0 denominator prints ``n (NA)``)."""
    pct = F.when(denominator > 0, n.cast("double") * 100.0 / denominator)
    return F.concat(n.cast("string"), F.lit(" ("), F.coalesce(F.concat(fixed(pct, 1), F.lit("%")), F.lit("NA")),
                    F.lit(")"))


def ratio_ci_cell(est: Column, low: Column, high: Column) -> Column:
    """``est (low, high)`` with 2 decimals."""
    return F.concat(fixed(est, 2), F.lit(" ("), fixed(low, 2), F.lit(", "), fixed(high, 2), F.lit(")"))


def p_value_cell(p: Column, missing: str = "") -> Column:
    """``<0.001`` or 3 decimals; ``missing`` text when NULL."""
    return F.when(p.isNull() | F.isnan(p), F.lit(missing)).when(p < 0.001, F.lit("<0.001")).otherwise(fixed(p, 3))
