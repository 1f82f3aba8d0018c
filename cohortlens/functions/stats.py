"""Distribution tail areas as JVM expressions (Apache Commons Math, bundled with Spark).

These run inside Spark plans on aggregated rows, so p-values of many tests come from one job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t: I_{df/(df+t^2)}(df/2, 1/2); NULL when t or df is NULL."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  _reflect(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5)))


def chi_square_upper(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, stat/2)."""
    return F.when(stat.isNotNull() & dof.isNotNull() & (dof > 0),
                  _reflect(_GAMMA, "regularizedGammaQ", dof / F.lit(2.0), stat / F.lit(2.0)))


def normal_two_sided(z: Column) -> Column:
    """Two-sided normal p: erfc(|z| / sqrt 2)."""
    return F.when(z.isNotNull(), _reflect(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0))))


def normal_two_sided_value(z: float) -> float:
    """Two-sided normal p of a driver-side statistic (a model's Wald z)."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))
