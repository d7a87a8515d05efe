"""Per-key time-series operators.

Every window is partitioned by the series key (a market, or a market and a
series name) and ordered by date, so the work spreads over keys and a
partition holds one key's months, never the whole table.  Stacked windows
over the same partitioning and ordering share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlens.functions.numeric import growth_pct


def by_date(keys: Sequence[str], date_col: str = "observation_date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_col)


def lag_rows(col: Column, rows: int, keys: Sequence[str], date_col: str = "observation_date") -> Column:
    """The value ``rows`` rows earlier in the key's date order (rows, not months)."""
    return F.lag(col, rows).over(by_date(keys, date_col))


def row_growth_pct(col: Column, rows: int, keys: Sequence[str], date_col: str = "observation_date") -> Column:
    """Unrounded percentage change against the value ``rows`` rows earlier."""
    return growth_pct(col, lag_rows(col, rows, keys, date_col))


def forward_fill(col: Column, keys: Sequence[str], date_col: str = "observation_date") -> Column:
    """Last non-NULL value on or before each row; NULL before the first one."""
    w = by_date(keys, date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(col, ignorenulls=True).over(w)


def first_value(col: Column, keys: Sequence[str], date_col: str = "observation_date") -> Column:
    """Value on the key's earliest row (the frame spans the whole key)."""
    w = by_date(keys, date_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.first(col).over(w)


def trailing_sum(col: Column, rows: int, keys: Sequence[str], date_col: str = "observation_date") -> tuple[Column, Column]:
    """Sum and count of the current row and the ``rows - 1`` rows before it."""
    w = by_date(keys, date_col).rowsBetween(-(rows - 1), Window.currentRow)
    return F.sum(col).over(w), F.count(col).over(w)


def latest_row(df: DataFrame, keys: Sequence[str], date_col: str = "observation_date") -> DataFrame:
    """Each key's row with the greatest date, whatever it holds.

    An aggregate (``max_by``) rather than a window: each task keeps one
    candidate per key before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(date_col)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_with_value(df: DataFrame, keys: Sequence[str], value_col: str, date_col: str = "observation_date") -> DataFrame:
    """Each key's latest row among those where ``value_col`` is not NULL."""
    return latest_row(df.filter(F.col(value_col).isNotNull()), keys, date_col)
