"""The dense monthly calendar that every series is aligned to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_spine(keys: DataFrame, start: dt.date, as_of: dt.date | dt.datetime, date_col: str = "observation_date") -> DataFrame:
    """One row per row of ``keys`` and per first-of-month from ``start`` to ``as_of``'s month.

    Both ends are inclusive and there is no cap on the number of months.  When
    ``as_of`` falls before ``start`` the result is empty (``sequence`` would
    raise, so the bounds are checked first).  The months are generated inside
    each row's task, so the spine needs no shuffle.
    """
    first = F.trunc(F.lit(start), "month")
    last = F.trunc(F.to_date(F.lit(as_of)), "month")
    months = F.when(
        last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    return keys.select(*keys.columns, F.explode(months).alias(date_col))


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")


def year_range(col: Column, lo: int, hi: int) -> Column:
    """True for dates from 1 January ``lo`` to 31 December ``hi``, inclusive."""
    return col.between(F.lit(dt.date(lo, 1, 1)), F.lit(dt.date(hi, 12, 31)))
