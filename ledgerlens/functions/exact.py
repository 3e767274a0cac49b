"""Exact decimal arithmetic for report figures.

Averages and percentages are rounded to two places half away from zero, as the
exact decimal result would round.  Floating-point ``round(avg(x), 2)`` gets
half-cent ties wrong, so values are summed as exact integers of a small unit
(10^-10 for sums) and rounded with integer division only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SUM_SCALE = 10


def to_units(value: Column, scale: int = 2) -> Column:
    """A double as an integer count of 10^-scale units.

    The double is converted through its shortest decimal form (12.3 becomes
    exactly 12.3), so the count is exact for values with at most ``scale``
    decimals; more decimals round half away from zero.
    """
    return (value.try_cast(f"decimal(38,{scale})") * F.lit(10**scale)).try_cast("decimal(38,0)")


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, integers only; NULL if denominator is 0.

    floor((2|n| + |d|) / 2|d|) is taken as an exact integer division,
    (m - pmod(m, q)) / q, so no decimal quotient is ever rounded.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    m = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)")
    q = (F.abs(den) * 2).cast("decimal(38,0)")
    whole = ((m - F.pmod(m, q)) / q).cast("decimal(38,0)")
    sign = F.when(num < 0, -1).otherwise(1) * F.when(den < 0, -1).otherwise(1)
    return F.when(den != 0, (whole * sign).cast("decimal(38,0)"))


def rounded_mean(unit_sum: Column, count: Column, scale: int = 2, unit_scale: int | None = None) -> Column:
    """Mean of values given as the sum of their units and their count, rounded to ``scale`` places.

    ``unit_scale`` is the scale the units were taken at (``scale`` by default);
    summing at a finer scale keeps the mean exact for values with more decimals.
    """
    finer = (unit_scale if unit_scale is not None else scale) - scale
    whole = _rounded_ratio(unit_sum, count * F.lit(10**finer))
    return (whole / F.lit(10**scale)).cast("double")


def rounded_percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole rounded to ``scale`` places; NULL when whole is 0."""
    return (_rounded_ratio(part * F.lit(100 * 10**scale), whole) / F.lit(10**scale)).cast("double")
