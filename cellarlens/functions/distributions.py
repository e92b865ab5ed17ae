"""Probability functions as Spark column expressions.

Spark ships Apache Commons Math, so the regularised incomplete beta function and
the inverse error function are called through ``reflect`` and evaluated inside
the plan, next to the aggregated rows they apply to. ``reflect`` raises on NULL
arguments, so every call is guarded and substitutes a harmless value first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

# Bisection steps for the Student-t quantile; 200 halvings of [0, 1e8] reach
# the spacing of doubles near any practical critical value.
_BISECTION_STEPS = 200
_T_UPPER = 1.0e8


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL or outside the domain."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (x >= 0) & (x <= 1) & (a > 0) & (b > 0)

    def safe(c: Column, default: float) -> Column:
        return F.when(ok, c.cast("double")).otherwise(F.lit(default))

    return F.when(
        ok, _reflect_double(_BETA, "regularizedBeta", safe(x, 0.5), safe(a, 1.0), safe(b, 1.0))
    )


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    t = t.cast("double")
    dof = dof.cast("double")
    x = dof / (dof + t * t)
    ok = t.isNotNull() & dof.isNotNull() & (dof > 0) & ~F.isnan(t) & ~F.isnan(dof)
    return F.when(ok, regularized_beta(x, dof / 2, F.lit(0.5)))


def student_t_quantile(p: Column, dof: Column) -> Column:
    """Upper quantile ``t`` with ``P(T <= t) = p`` for ``0.5 <= p < 1``, by bisection.

    Runs as a higher-order ``aggregate`` over a fixed sequence, so it stays inside
    the plan and is evaluated once per aggregated row.
    """
    p = p.cast("double")
    dof = dof.cast("double")
    ok = p.isNotNull() & dof.isNotNull() & (dof > 0) & (p >= 0.5) & (p < 1)
    v = F.when(ok, dof).otherwise(F.lit(1.0))
    target = F.when(ok, p).otherwise(F.lit(0.75))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        upper_tail = _reflect_double(_BETA, "regularizedBeta", v / (v + mid * mid), v / 2, F.lit(0.5))
        cdf = 1 - upper_tail / 2
        return F.when(
            cdf < target, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(_T_UPPER).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), start, step)
    return F.when(ok, (found["lo"] + found["hi"]) / 2)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z: erfc(z / sqrt 2) / 2."""
    z = z.cast("double")
    ok = z.isNotNull() & ~F.isnan(z)
    safe = F.when(ok, z).otherwise(F.lit(0.0))
    return F.when(ok, _reflect_double(_ERF, "erfc", safe / F.sqrt(F.lit(2.0))) / 2)
