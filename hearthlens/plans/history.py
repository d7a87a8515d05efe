"""Every value that the raw tables have held, with the time in which each was valid.

Providers revise what they have published.  The history keeps each value from
the landing that brought it to the landing that changed it, so a mart or a
forecast can be rebuilt from what was known on any day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.operators.versioned import Warehouse
from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEED_ORDER
from hearthlens.session import new_run_folder
from hearthlens.sources.landing import Landing

# The columns that, with the date, identify a value of each feed.
SERIES = {
    "fred_cpi": ("series_id",),
    "fred_permits": ("series_id",),
    "zillow_zori": ("region_id",),
    "bls_laus": ("series_id",),
    "acs_estimates": ("geography", "variable_code"),
    "redfin": ("market_id", "region_id", "metric_name"),
}
VALUE_KEY = ["feed", "series_key", "observation_date"]


def landed_values(landing: Landing, as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> DataFrame:
    """(feed, series_key, observation_date, landed_at, value): what each landing said, one row per time."""
    feeds = []
    for feed in FEED_ORDER:
        rows = ingest.feed_rows(landing, feed, as_of, each_landing=True)
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in SERIES[feed]])
        feeds.append(
            rows.select(F.lit(feed).alias("feed"), key.alias("series_key"), "observation_date", F.col("loaded_at").alias("landed_at"), "value")
        )
    values = feeds[0]
    for more in feeds[1:]:
        values = values.unionByName(more)
    return values


def value_versions(values: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a key keeps its value; ``valid_to`` is null for the current one.

    A landing that repeats the known value adds no row.  A missing value is a
    value of its own.  A window holds the landings of one key and date.
    """
    by_time = Window.partitionBy(*VALUE_KEY).orderBy("landed_at")
    same = F.lag(F.struct("value")).over(by_time).eqNullSafe(F.struct("value"))
    changes = values.withColumn("same", same).where(~F.col("same"))
    return changes.select(
        *VALUE_KEY, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"), "value"
    )


def values_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The values that the raw tables held at ``time``."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*VALUE_KEY, "value")


def observation_history(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None, as_of: dt.datetime = ingest.DEFAULT_AS_OF
) -> DataFrame:
    """Write the history of all six raw tables and return it."""
    store = Warehouse(spark, warehouse or new_run_folder(spark, "history"))
    return store.replace("observation_history", value_versions(landed_values(Landing(spark, landing_dir), as_of)))
