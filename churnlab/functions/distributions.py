"""Tail probabilities of Student's t, chi-square and F distributions as column
expressions. They call the regularized incomplete beta and gamma functions of
Apache Commons Math, which ships with Spark, through ``reflect``; the work
stays in the JVM and needs no Python on executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    ok = F.lit(True)
    for a in args:
        ok = ok & a.isNotNull()
    call = F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(ok, call)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return _call(_GAMMA, "regularizedGammaQ", a, x)


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def chi2_upper(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for chi-square with ``dof`` degrees of freedom."""
    return regularized_gamma_q(dof / 2.0, stat / 2.0)


def f_upper(f: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f) for the F distribution with (d1, d2) degrees of freedom."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
