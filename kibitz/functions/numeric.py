"""Exact rounding of ratios, so that rounded metrics do not depend on float error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed on integers.

    With s = |numerator| and n = denominator > 0, the rounded value at d digits is
    floor((2 * 10^d * s + n) / (2 * n)) / 10^d, with the sign of the numerator.
    Null when the denominator is 0 or null.
    """
    scale = 10 ** digits
    s = F.abs(numerator).cast("long")
    n = denominator.cast("long")
    q = F.floor((F.lit(2 * scale) * s + n) / (F.lit(2) * n))
    signed = F.when(numerator < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))
