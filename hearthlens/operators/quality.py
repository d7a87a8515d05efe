"""Data-quality aggregates that return report rows instead of raising.

Each check is a single aggregate over its table; checks on one table are
computed in one pass.  ``status`` is 'pass' when ``failures`` is 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def column_checks(
    df: DataFrame, model: str, filled: Sequence[str] = (), accepted: Sequence[tuple[str, Sequence[str]]] = ()
) -> DataFrame:
    """All checks of a table's columns in one pass, one row each.

    ``not_null`` counts the rows where a column of ``filled`` is NULL,
    ``accepted_values`` those whose non-NULL value is outside the list given
    with the column (exact, case-sensitive).
    """
    tests = [("not_null", c, F.col(c).isNull()) for c in filled]
    tests += [("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(list(values))) for c, values in accepted]
    agg = df.agg(*[F.count_if(test).alias(f"_{k}") for k, (_, _, test) in enumerate(tests)])
    cells = [
        F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"_{k}").alias("failures"))
        for k, (kind, column, _) in enumerate(tests)
    ]
    return agg.select(F.lit(model).alias("model"), F.inline(F.array(*cells))).withColumn("status", status_of(F.col("failures")))


def not_null_checks(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows where it is NULL."""
    return column_checks(df, model, columns).drop("kind")


def accepted_values_check(df: DataFrame, model: str, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is outside ``values``."""
    return column_checks(df, model, accepted=[(column, values)]).drop("kind")


def unique_check(df: DataFrame, model: str, keys: Sequence[str]) -> DataFrame:
    """Number of key values that occur more than once."""
    dupes = df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("failures"))
    return dupes.select(F.lit(model).alias("model"), "failures", status_of(F.col("failures")).alias("status"))


def freshness_check(
    loaded_at: DataFrame,
    table_name: str,
    as_of: dt.datetime,
    warn_days: float,
    error_days: float,
    column: str = "loaded_at",
) -> DataFrame:
    """Age in days of the newest load against warn and error limits.

    An empty table has NULL age and status 'error'.
    """
    newest = loaded_at.agg(F.max(F.col(column)).alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(86_400_000_000.0)
    status = (
        F.when(F.col("age_days").isNull(), F.lit("error"))
        .when(F.col("age_days") > error_days, F.lit("error"))
        .when(F.col("age_days") > warn_days, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return (
        newest.select(F.lit(table_name).alias("table_name"), "max_loaded_at", age.alias("age_days"))
        .withColumn("status", status)
    )
