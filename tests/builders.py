"""Small frames built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from hearthlens.plans.marts import MONTHLY_COLUMNS

MONTHLY_TYPES = {
    "market_id": T.LongType(),
    "observation_date": T.DateType(),
    "county_acs_is_forward_filled": T.BooleanType(),
    "zip_count": T.LongType(),
}


def monthly_schema() -> T.StructType:
    return T.StructType([T.StructField(c, MONTHLY_TYPES.get(c, T.DoubleType())) for c in MONTHLY_COLUMNS])


def monthly_frame(spark, rows: list[dict]):
    """A monthly-metrics frame; columns not given are NULL."""
    records = [tuple(r.get(c) for c in MONTHLY_COLUMNS) for r in rows]
    return spark.createDataFrame(records, monthly_schema())


def month(year: int, m: int) -> dt.date:
    return dt.date(year, m, 1)


def months(start: dt.date, count: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(count):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out
