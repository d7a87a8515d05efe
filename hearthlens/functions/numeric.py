"""Null-safe arithmetic and the two rounding modes used by the outputs.

The marts round half away from zero; the dashboard-style series round half to
even.  Both scale to an integer first: rounding ``x * 10**d`` to a whole
number and scaling back gives the same digits as SQL engines that round the
binary value, whereas rounding a double to ``d`` places directly can disagree
on values such as 1.005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero."""
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to the even digit."""
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is NULL or 0."""
    return F.when(denominator != 0, numerator / denominator)


def growth_pct(current: Column, base: Column) -> Column:
    """Percentage change from ``base`` to ``current``; NULL for a missing or zero base."""
    return F.when(base != 0, (current - base) / base * F.lit(100.0))
