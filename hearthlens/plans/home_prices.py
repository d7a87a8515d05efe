"""Sale prices of the market tracker against incomes and rents.

Both reports read the tracker below the metro level: its ZIPs and
neighbourhoods belong to a market through the metro they name as their parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.functions.numeric import ratio
from hearthlens.operators.calendar import month_start
from hearthlens.operators.dedupe import keep_last
from hearthlens.plans import ingest
from hearthlens.plans.marts import acs_metric_pivot
from hearthlens.plans.staging import staging_from_landing
from hearthlens.sources import redfin
from hearthlens.sources.landing import Landing

ZIP_REGION = r"^.*?Zip Code: (.*)$"


def tracker_prices(tracker: DataFrame) -> DataFrame:
    """Median sale prices of all residential property, as landed, for every region."""
    rows = redfin.fold_case(tracker).where(
        (F.col("property_type") == F.lit(redfin.ALL_RESIDENTIAL)) & (F.col("period_begin") >= F.lit(ingest.FIRST_OBSERVATION.isoformat()))
    )
    return rows.select(
        "table_id",
        "period_begin",
        "region_type",
        "region",
        "parent_metro_region",
        redfin.metric_value("median_sale_price").alias("median_sale_price"),
        "landed_at",
        "source_file",
    )


def region_prices(tracker: DataFrame, markets: DataFrame) -> DataFrame:
    """The latest landed price of each region and month, once for each market that the region belongs to.

    A metro region belongs to the markets whose filter text it contains, other
    regions to the markets of their parent metro.  A later landing without a
    price withdraws the earlier price.
    """
    rows = tracker_prices(tracker)
    metro = F.col("region_type") == "metro"
    metros = rows.where(metro)
    metros = metros.join(ingest.region_markets(metros, markets), "region")
    parents = markets.select("market_id", F.col("market_name").alias("parent_metro_region"))
    others = rows.where(~metro).join(parents, "parent_metro_region")
    return keep_last(
        metros.unionByName(others).drop("parent_metro_region"),
        ["market_id", "table_id", "period_begin"],
        ["landed_at", "source_file"],
    )


def price_to_income(prices: DataFrame, incomes: DataFrame) -> DataFrame:
    """Prices as multiples of the market's median household income, where both are known."""
    known = incomes.where(F.col("median_household_income") != 0).select("market_id", "observation_date", "median_household_income")
    priced = prices.where(F.col("median_sale_price").isNotNull()).withColumn("observation_date", F.to_date("period_begin"))
    return priced.join(known, ["market_id", "observation_date"]).select(
        "market_id",
        "table_id",
        "observation_date",
        "region_type",
        "region",
        "median_sale_price",
        "median_household_income",
        (F.col("median_sale_price") / F.col("median_household_income")).alias("price_to_income"),
    )


def home_price_to_income(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many median household incomes a home costs, for every metro, ZIP and neighbourhood by month."""
    landing = Landing(spark, landing_dir)
    prices = region_prices(landing.table("redfin_market_tracker"), landing.markets)
    return price_to_income(prices, acs_metric_pivot(staging_from_landing(landing).acs_estimates))


def zip_prices(tracker: DataFrame) -> DataFrame:
    """The latest landed price of each ZIP region and month; the ZIP is part of the region's name."""
    rows = tracker_prices(tracker).where((F.col("region_type") == "zip") & F.col("region").isNotNull())
    last = keep_last(rows, ["table_id", "period_begin"], ["landed_at", "source_file"])
    return last.where(F.col("median_sale_price").isNotNull()).select(
        "table_id",
        F.to_date("period_begin").alias("observation_date"),
        F.regexp_extract("region", ZIP_REGION, 1).alias("zip_code"),
        "median_sale_price",
    )


def price_to_rent(rents: DataFrame, prices: DataFrame) -> DataFrame:
    """Prices as multiples of a year's rent, where a ZIP has both in a month.

    The join is by ZIP and month, so one ZIP's rows spread over its months.
    """
    rented = rents.select(
        "region_id",
        F.col("region_name").alias("zip_code"),
        month_start(F.col("observation_date")).alias("observation_date"),
        "market_id",
        F.col("value").alias("asking_rent_usd"),
    )
    return rented.join(prices, ["zip_code", "observation_date"]).select(
        "region_id",
        "table_id",
        "observation_date",
        "zip_code",
        "market_id",
        "asking_rent_usd",
        "median_sale_price",
        ratio(F.col("median_sale_price"), F.col("asking_rent_usd") * F.lit(12.0)).alias("price_to_rent"),
    )


def zip_rent_vs_buy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many years of asking rent a home costs, for every ZIP and month with both, tracked or not."""
    landing = Landing(spark, landing_dir)
    return price_to_rent(ingest.zillow_rows(landing, tracked_only=False), zip_prices(landing.table("redfin_market_tracker")))
