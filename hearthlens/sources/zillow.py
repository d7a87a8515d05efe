"""Wide ZIP-level asking-rent files: metadata columns, then one column per month.

Month columns are recognised by name (``rent_YYYY_MM_DD``, the month's last
day); every other column is metadata, so a new or renamed metadata column
cannot be mistaken for a month.  ZIP codes are text and keep leading zeros.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.parsing import nan_to_null
from hearthlens.operators.reshape import melt_constant_labels

MONTH_COLUMN = re.compile(r"^rent_(\d{4})_(\d{2})_(\d{2})$")
FIRST_MONTH = dt.date(2015, 1, 1)


def month_columns(columns: Sequence[str], first_month: dt.date | None = FIRST_MONTH) -> list[tuple[str, dt.date]]:
    """(column, date) for every month column dated in or after ``first_month``'s month."""
    found = []
    for name in columns:
        match = MONTH_COLUMN.match(name)
        if not match:
            continue
        day = dt.date(int(match.group(1)), int(match.group(2)), int(match.group(3)))
        if first_month is None or (day.year, day.month) >= (first_month.year, first_month.month):
            found.append((name, day))
    return found


def melt_months(lines: DataFrame, ids: Sequence[str], first_month: dt.date | None = FIRST_MONTH) -> DataFrame:
    """One row per line and month column with a value (NULL and NaN cells dropped)."""
    months = month_columns(lines.columns, first_month)
    long = melt_constant_labels(
        lines, ids, [day for _, day in months], [F.col(name) for name, _ in months], ("observation_date", "value")
    )
    return long.withColumn("value", nan_to_null(F.col("value"))).filter(F.col("value").isNotNull())
