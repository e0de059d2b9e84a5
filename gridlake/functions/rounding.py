"""Rounding and ratios as the reliability tables define them.

Measures are rounded to 2 places and ratios to 3, half to even, by scaling
the double, rounding to the nearest integer and scaling back. Spark's
``round`` (half up) and ``bround`` (decimal arithmetic) both disagree with
that rule on values such as 0.575, so the rule is written with ``rint``.
Adding 0.0 turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """``rint(x * 10**places) / 10**places``, with -0.0 shown as 0.0."""
    c = F.col(col) if isinstance(col, str) else col
    scale = F.lit(10.0 ** places)
    return F.rint(c * scale) / scale + F.lit(0.0)


def r2(col: Column | str) -> Column:
    """Round a measure to 2 places, half to even."""
    return round_half_even(col, 2)


def r3(col: Column | str) -> Column:
    """Round a ratio to 3 places, half to even."""
    return round_half_even(col, 3)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division that gives null instead of failing on a zero denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0.0 when a group has no values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))
