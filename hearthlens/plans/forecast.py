"""Forecast of each market's median asking rent, with a back-test on known months.

A market's rent is carried on at the pace of its latest year: the median of its
year-over-year changes.  The starting level is the median of its last three
months, each brought forward at that pace, so that a month in which some ZIPs
are missing does not shift the forecast.  Markets with less than a year of
rents grow like the middle of all markets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.operators.versioned import Warehouse
from hearthlens.plans.marts import KEY, zip_median_rent
from hearthlens.plans.staging import staging_from_landing
from hearthlens.session import new_run_folder
from hearthlens.sources.landing import Landing

HORIZON = 12
LEVEL_MONTHS = 3
RENT = "median_asking_rent_usd"


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def market_trends(learned: DataFrame) -> DataFrame:
    """(run, market_id, level, growth): log rent at the run's last month, and its change in a year.

    ``learned`` has run, last_month, market_id, observation_date and the rent.
    The last three months that have a positive rent set the level, however old they are.
    """
    by_month = Window.partitionBy("run", "market_id").orderBy("month")
    rents = learned.where(F.col(RENT) > 0).select(
        "run",
        "market_id",
        _month_number(F.col("observation_date")).alias("month"),
        _month_number(F.col("last_month")).alias("until"),
        F.log(RENT).alias("rent"),
    )
    rents = rents.withColumns(
        {
            "change": F.col("rent") - F.first("rent").over(by_month.rangeBetween(-12, -12)),
            "newest": F.max("month").over(Window.partitionBy("run", "market_id")),
            "age": F.row_number().over(Window.partitionBy("run", "market_id").orderBy(F.desc("month"))),
        }
    )
    markets = rents.groupBy("run", "market_id", "until").agg(
        F.median(F.when(F.col("month") > F.col("newest") - 12, F.col("change"))).alias("own"),
        F.collect_list(F.when(F.col("age") <= LEVEL_MONTHS, F.struct("month", "rent"))).alias("latest"),
    )
    middle = markets.groupBy("run").agg(F.percentile_approx("own", 0.5).alias("middle"))
    growth = F.coalesce("own", "middle", F.lit(0.0))
    carried = F.array_sort(F.transform("latest", lambda x: x["rent"] + F.col("growth") * (F.col("until") - x["month"]) / 12))
    n = F.size("carried")
    level = (F.get("carried", F.floor((n - 1) / 2).cast("int")) + F.get("carried", F.floor(n / 2).cast("int"))) / 2
    return (
        markets.join(F.broadcast(middle), "run")
        .withColumn("growth", growth)
        .withColumn("carried", carried)
        .select("run", "market_id", level.alias("level"), "growth")
    )


def forecast_rents(rents: DataFrame, last_month: dt.date) -> DataFrame:
    """Forecasts for the twelve months after ``last_month``, and a back-test for the twelve up to it.

    ``rents`` has market_id, observation_date and the median rent.  The
    back-test learns nothing from the months that it is tested on.  Each run
    has every market with a rent above zero in the months that it learns from.
    """
    run = F.inline(
        F.array(
            F.struct(F.lit("forecast").alias("run"), F.lit(last_month).alias("last_month")),
            F.struct(F.lit("backtest").alias("run"), F.add_months(F.lit(last_month), -HORIZON).alias("last_month")),
        )
    )
    runs = rents.select(*KEY, RENT, run)
    trends = market_trends(runs.where(F.col("observation_date") <= F.col("last_month")))
    ahead = trends.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    start = F.when(F.col("run") == "forecast", F.lit(last_month)).otherwise(F.add_months(F.lit(last_month), -HORIZON))
    forecasts = ahead.select(
        "run",
        "market_id",
        F.add_months(start, F.col("ahead")).alias("observation_date"),
        F.exp(F.col("level") + F.col("growth") * F.col("ahead") / 12).alias("forecast_rent"),
    )
    actual = rents.select(*KEY, F.col(RENT).cast("double").alias("actual_rent"))
    return forecasts.join(actual, KEY, "left").select("run", *KEY, "forecast_rent", "actual_rent")


def rent_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Median asking rents of the coming twelve months per market, and how the same rule did on the last twelve."""
    store = Warehouse(spark, new_run_folder(spark, "forecast"))
    # Written once: finding the last month and both runs read it.
    rents = store.replace("zip_median_rent", zip_median_rent(staging_from_landing(Landing(spark, landing_dir)).zillow_zori))
    last_month = rents.agg(F.max("observation_date")).first()[0]
    return forecast_rents(rents, last_month or dt.date(1970, 1, 1))
