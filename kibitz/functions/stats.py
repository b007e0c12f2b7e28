"""Student-t probabilities as JVM expressions.

The two-sided p-value of t with df degrees of freedom is the regularized incomplete
beta function I(df / (df + t^2); df / 2, 1 / 2), which Spark's own classpath provides
through Apache Commons Math.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's T with df degrees of freedom; null on null or df <= 0."""
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    x = F.when(ok, df / (df + t * t)).otherwise(F.lit(0.5))
    a = F.when(ok, df / 2).otherwise(F.lit(1.0))
    return F.when(ok, regularized_beta(x, a, F.lit(0.5)))


def t_less_p(t: Column, df: Column) -> Column:
    """P(T <= t) for Student's T with df degrees of freedom."""
    two = t_two_sided_p(t, df)
    return F.when(t < 0, two / 2).otherwise(1 - two / 2)
