"""Tail probabilities and quantiles of the normal, t, F and chi-square laws.

Spark SQL has no distribution functions, but it ships Apache Commons Math, whose
special functions are reached with ``reflect``.  These run on aggregated summary
rows only, never per input row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.common import col_of

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[col_of(a).cast("double") for a in args]).cast("double")


def normal_two_sided_p(z) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return _call(_ERF, "erfc", F.abs(col_of(z)) / F.lit(math.sqrt(2.0)))


def normal_upper_p(z) -> Column:
    """P(Z >= z) for a standard normal Z."""
    return F.lit(0.5) * _call(_ERF, "erfc", col_of(z) / F.lit(math.sqrt(2.0)))


def normal_quantile(p) -> Column:
    """Standard normal quantile of probability ``p``."""
    return F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", F.lit(2.0) * col_of(p) - F.lit(1.0))


def t_two_sided_p(t, dof) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    t, dof = col_of(t).cast("double"), col_of(dof).cast("double")
    return _call(_BETA, "regularizedBeta", dof / (dof + t * t), dof / 2.0, F.lit(0.5))


def f_upper_p(f, d1, d2) -> Column:
    """P(F >= f) for the F law with (d1, d2) degrees of freedom."""
    f, d1, d2 = col_of(f).cast("double"), col_of(d1).cast("double"), col_of(d2).cast("double")
    return _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def chi2_upper_p(x, dof) -> Column:
    """P(X >= x) for the chi-square law with ``dof`` degrees of freedom."""
    x, dof = col_of(x).cast("double"), col_of(dof).cast("double")
    return _call(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0)


def t_quantile(p, dof) -> Column:
    """Quantile of Student's t law; for summary rows such as a fitted model.

    Newton steps from the normal quantile of the upper tail; the density falls
    there, so each step comes closer without passing the root.
    """
    p, dof = col_of(p).cast("double"), col_of(dof).cast("double")
    upper = F.greatest(p, 1 - p)
    log_scale = _call(_BETA, "logBeta", dof / 2, F.lit(0.5)) + F.log(dof) / 2

    def step(t: Column, _: Column) -> Column:
        density = F.exp(-log_scale - (dof + 1) / 2 * F.log1p(t * t / dof))
        return t + (upper - 1 + t_two_sided_p(t, dof) / 2) / density

    quantile = F.aggregate(F.sequence(F.lit(1), F.lit(40)), normal_quantile(upper), step)
    return F.when((p > 0) & (p < 1) & (dof > 0), F.signum(p - 0.5) * quantile)
