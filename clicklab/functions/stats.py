"""Distribution tails for test statistics, evaluated on the JVM.

Spark has no normal or chi-square distribution functions, so the tails call Apache
Commons Math (shipped with Spark) through ``reflect``. They are only applied to
small result tables, never to fact rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clicklab.functions.casts import _col


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a parameter such as 1 - alpha/2."""
    return NormalDist().inv_cdf(p)


def normal_two_sided_p(z) -> Column:
    """2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2); NULL for NULL z."""
    z = _col(z)
    arg = (F.abs(z) / F.lit(math.sqrt(2.0))).cast("double")
    return F.when(z.isNotNull(), F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg
    ).cast("double"))


def chi2_sf(x, dof) -> Column:
    """Upper tail of the chi-square distribution: Q(dof / 2, x / 2); NULL for NULL input."""
    x = _col(x)
    dof = _col(dof) if not isinstance(dof, (int, float)) else F.lit(float(dof))
    a = (dof / F.lit(2.0)).cast("double")
    b = (x / F.lit(2.0)).cast("double")
    return F.when(x.isNotNull() & dof.isNotNull() & (dof > 0), F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"), a, b
    ).cast("double"))


def _student_t(spark: SparkSession, dof: float):
    return spark._jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))


def student_t_two_sided_p(spark: SparkSession, t: float, dof: float) -> float:
    """Chance of a value at least as far from 0 as ``t`` under Student's t distribution."""
    return 2.0 * _student_t(spark, dof).cumulativeProbability(-abs(float(t)))


def student_t_quantile(spark: SparkSession, p: float, dof: float) -> float:
    """Quantile of Student's t distribution."""
    return _student_t(spark, dof).inverseCumulativeProbability(float(p))
