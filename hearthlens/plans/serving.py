"""Serving queries: the API's mart reads and summary, and the dashboard's series.

Everything is computed per market.  Year ranges are applied before any
window, as the dashboard does, so growth inside a range never looks outside
it.  Dashboard series round half to even.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.functions.numeric import growth_pct, round_half_even
from hearthlens.operators.calendar import year_range
from hearthlens.operators.reshape import melt
from hearthlens.operators.timeseries import by_date, forward_fill, latest_row, latest_with_value
from hearthlens.operators.versioned import Warehouse
from hearthlens.plans.feeds import FEED_ORDER, MART_FEEDS
from hearthlens.plans.marts import KEY, LandingMarts, Marts, marts_from_landing, written_marts
from hearthlens.sources.landing import Landing

DEFAULT_RANGE = (2015, 2026)
MART_TABLES = {
    "monthly": "mart_monthly_housing_metrics",
    "rent_burden": "mart_rent_burden",
    "supply_demand": "mart_supply_demand",
    "affordability": "mart_affordability_index",
}


def load_marts(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None, written: Collection[str] = ()
) -> Marts | LandingMarts:
    """The marts from ``warehouse`` when it holds them, else built from the landing.

    A job reading one mart gets lazy plans over the feeds of that mart; a job
    reading several names the feeds of all of them in ``written`` and gets
    marts over a monthly mart written once.
    """
    if warehouse is not None:
        store = Warehouse(spark, warehouse)
        found = {attr: store.read(table) for attr, table in MART_TABLES.items()}
        if all(df is not None for df in found.values()):
            return Marts(**found)
    landing = Landing(spark, landing_dir)
    return written_marts(landing, feeds=written) if written else marts_from_landing(landing)


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(*KEY)


# --- API ---------------------------------------------------------------------------

def api_monthly_metrics(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole monthly metrics mart in market and date order."""
    return _ordered(load_marts(spark, landing_dir, warehouse).monthly)


def api_rent_burden(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole rent-burden mart in market and date order."""
    return _ordered(load_marts(spark, landing_dir, warehouse).rent_burden)


def api_supply_demand(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole supply-and-demand mart in market and date order."""
    return _ordered(load_marts(spark, landing_dir, warehouse).supply_demand)


def api_affordability(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole affordability mart in market and date order."""
    return _ordered(load_marts(spark, landing_dir, warehouse).affordability)


def summary(marts: Marts, markets: DataFrame) -> DataFrame:
    """One row per market from the latest row of each mart, each with its own date."""
    monthly = latest_row(
        marts.monthly.select(
            *KEY, "national_cpi_index", "zip_median_asking_rent_usd",
            "county_unemployment_rate", "county_median_household_income",
        ),
        ["market_id"],
    ).withColumnRenamed("observation_date", "metrics_as_of")
    burden = latest_row(
        marts.rent_burden.select(*KEY, "rent_burden_pct", "is_above_30_pct_threshold"), ["market_id"]
    ).withColumnRenamed("observation_date", "rent_burden_as_of")
    supply = latest_row(
        marts.supply_demand.select(*KEY, "rent_growth_3m_pct", "labor_force_growth_3m_pct", "permit_growth_3m_pct"),
        ["market_id"],
    ).withColumnRenamed("observation_date", "supply_demand_as_of")
    index = latest_row(
        marts.affordability.select(*KEY, "affordability_index"), ["market_id"]
    ).withColumnRenamed("observation_date", "affordability_as_of")
    out = markets.select("market_id")
    for part in (monthly, burden, supply, index):
        out = out.join(part, "market_id", "left")
    return out.select(
        "market_id", "metrics_as_of", "national_cpi_index", "zip_median_asking_rent_usd",
        "county_unemployment_rate", "county_median_household_income",
        "rent_burden_as_of", "rent_burden_pct", "is_above_30_pct_threshold",
        "supply_demand_as_of", "rent_growth_3m_pct", "labor_force_growth_3m_pct", "permit_growth_3m_pct",
        "affordability_as_of", "affordability_index",
    )


def api_summary(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest figures of every mart, one row per market."""
    return summary(load_marts(spark, landing_dir, warehouse, FEED_ORDER), Landing(spark, landing_dir).markets)


# --- dashboard ---------------------------------------------------------------------

def last_n_sum(df: DataFrame, value_col: str, n: int, keys=("market_id",)) -> DataFrame:
    """Sum of the ``n`` latest non-NULL values per key (all of them if fewer)."""
    rows = df.filter(F.col(value_col).isNotNull())
    newest_first = Window.partitionBy(*keys).orderBy(F.col("observation_date").desc())
    ranked = rows.select(*keys, value_col, F.row_number().over(newest_first).alias("_rank"))
    return ranked.filter(F.col("_rank") <= n).groupBy(*keys).agg(F.sum(value_col).alias(f"{value_col}_sum"))


def kpis(marts: Marts) -> DataFrame:
    """Headline figures per market with at least one rent value."""
    monthly = marts.monthly
    rent = latest_with_value(
        monthly.select(*KEY, "zip_median_asking_rent_usd"), ["market_id"], "zip_median_asking_rent_usd"
    ).select(
        "market_id",
        F.col("observation_date").alias("rent_month"),
        F.col("zip_median_asking_rent_usd").alias("median_asking_rent_usd"),
    )
    prior = monthly.select(
        "market_id",
        F.add_months("observation_date", 12).alias("rent_month"),
        F.col("zip_median_asking_rent_usd").alias("_prior"),
    )
    rent = rent.join(prior, ["market_id", "rent_month"], "left").withColumn(
        "rent_yoy_pct", growth_pct(F.col("median_asking_rent_usd"), F.col("_prior"))
    )
    burden = latest_with_value(
        marts.rent_burden.select(*KEY, "rent_burden_pct", "is_above_30_pct_threshold"), ["market_id"], "rent_burden_pct"
    ).drop("observation_date")
    index = latest_with_value(
        marts.affordability.select(*KEY, "affordability_index"), ["market_id"], "affordability_index"
    ).drop("observation_date")
    permits = last_n_sum(monthly, "metro_permit_count", 12).withColumnRenamed(
        "metro_permit_count_sum", "permits_trailing_12m"
    )
    out = rent.join(burden, "market_id", "left").join(index, "market_id", "left").join(permits, "market_id", "left")
    return out.select(
        "market_id", "rent_month", "median_asking_rent_usd", "rent_yoy_pct",
        "rent_burden_pct", "is_above_30_pct_threshold", "affordability_index", "permits_trailing_12m",
    )


def overview_kpis(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest rent and its year-over-year change, burden, index and trailing permits."""
    return kpis(load_marts(spark, landing_dir, warehouse, MART_FEEDS["mart_affordability_index"]))


def _in_range(df: DataFrame, lo: int, hi: int) -> DataFrame:
    return df.filter(year_range(F.col("observation_date"), lo, hi))


def _series(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Long (market_id, series, observation_date, value) from named columns, non-NULL only."""
    cells = [(F.lit(series), F.col(column).cast("double")) for series, column in columns.items()]
    long = melt(df, KEY, cells, ("series", "value"))
    return long.filter(F.col("value").isNotNull()).select("market_id", "series", "observation_date", "value")


def rebased(monthly: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rent and CPI per market, each rebased to 100 at its first value in range."""
    long = _series(
        _in_range(monthly, lo, hi),
        {"rent": "zip_median_asking_rent_usd", "cpi": "national_cpi_index"},
    )
    series_key = ["market_id", "series"]
    base = F.first("value").over(
        by_date(series_key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_base = long.withColumn("_base", base)
    return with_base.filter(F.col("_base") != 0).select(
        "market_id", "series", "observation_date",
        round_half_even(F.col("value") / F.col("_base") * F.lit(100.0), 1).alias("indexed_value"),
    )


def rent_vs_cpi_rebased(
    spark: SparkSession, landing_dir: str, lo: int = DEFAULT_RANGE[0], hi: int = DEFAULT_RANGE[1],
    warehouse: str | None = None,
) -> DataFrame:
    """Rent against CPI, both indexed to 100 at their first value in the year range."""
    return rebased(load_marts(spark, landing_dir, warehouse).monthly_with("zillow_zori", "fred_cpi"), lo, hi)


def _observed_yoy(series_key) -> Column:
    return round_half_even(growth_pct(F.col("value"), F.lag("value", 12).over(by_date(series_key))), 2)


def trends(monthly: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rent level, and rent and CPI growth over twelve observed rows, in range."""
    long = _series(
        _in_range(monthly, lo, hi),
        {"rent": "zip_median_asking_rent_usd", "cpi": "national_cpi_index"},
    )
    series_key = ["market_id", "series"]
    growth = long.withColumn("_yoy", _observed_yoy(series_key))
    levels = long.filter(F.col("series") == "rent")
    yoy = growth.filter(F.col("_yoy").isNotNull()).select(
        "market_id",
        F.concat(F.col("series"), F.lit("_yoy")).alias("series"),
        "observation_date",
        F.col("_yoy").alias("value"),
    )
    return levels.unionByName(yoy)


def rent_trends_yoy(
    spark: SparkSession, landing_dir: str, lo: int = DEFAULT_RANGE[0], hi: int = DEFAULT_RANGE[1],
    warehouse: str | None = None,
) -> DataFrame:
    """Rent level and year-over-year rent and CPI growth on observed rows in range."""
    return trends(load_marts(spark, landing_dir, warehouse).monthly_with("zillow_zori", "fred_cpi"), lo, hi)


def labour(monthly: DataFrame, lo: int, hi: int) -> DataFrame:
    """Labour levels, and labour-force and rent growth on the padded calendar."""
    rows = _in_range(monthly, lo, hi)
    market = ["market_id"]
    w = by_date(market)
    padded = rows.select(
        *KEY,
        "county_unemployment_rate",
        "county_labor_force_count",
        forward_fill(F.col("county_labor_force_count"), market).alias("_lf"),
        forward_fill(F.col("zip_median_asking_rent_usd"), market).alias("_rent"),
    )
    grown = padded.select(
        *KEY,
        "county_unemployment_rate",
        "county_labor_force_count",
        round_half_even(growth_pct(F.col("_lf"), F.lag("_lf", 12).over(w)), 2).alias("_lf_yoy"),
        round_half_even(growth_pct(F.col("_rent"), F.lag("_rent", 12).over(w)), 2).alias("_rent_yoy"),
    )
    return _series(
        grown,
        {
            "unemployment_rate": "county_unemployment_rate",
            "labor_force": "county_labor_force_count",
            "labor_force_yoy": "_lf_yoy",
            "rent_yoy": "_rent_yoy",
        },
    )


def labor_vs_rent_yoy(
    spark: SparkSession, landing_dir: str, lo: int = DEFAULT_RANGE[0], hi: int = DEFAULT_RANGE[1],
    warehouse: str | None = None,
) -> DataFrame:
    """Unemployment and labour force, with padded labour-force and rent growth."""
    return labour(load_marts(spark, landing_dir, warehouse).monthly_with("zillow_zori", "bls_laus"), lo, hi)


def charts(marts: Marts, lo: int, hi: int) -> DataFrame:
    """Non-NULL chart points of the supply-demand and affordability pages, in range."""
    supply = _series(
        _in_range(marts.supply_demand, lo, hi),
        {c: c for c in (
            "metro_permit_count", "county_labor_force_count",
            "rent_growth_3m_pct", "labor_force_growth_3m_pct", "permit_growth_3m_pct",
        )},
    )
    burden = _series(_in_range(marts.rent_burden, lo, hi), {"rent_burden_pct": "rent_burden_pct"})
    index_rows = _in_range(marts.affordability, lo, hi)
    index = _series(index_rows, {"affordability_index": "affordability_index"})
    both = index_rows.filter(F.col("income_growth_yoy_pct").isNotNull() & F.col("cpi_yoy_growth_pct").isNotNull())
    growth = _series(both, {"income_growth_yoy_pct": "income_growth_yoy_pct", "cpi_yoy_growth_pct": "cpi_yoy_growth_pct"})
    return supply.unionByName(burden).unionByName(index).unionByName(growth)


def chart_series(
    spark: SparkSession, landing_dir: str, lo: int = DEFAULT_RANGE[0], hi: int = DEFAULT_RANGE[1],
    warehouse: str | None = None,
) -> DataFrame:
    """Chart points per market, series and month inside the year range."""
    return charts(load_marts(spark, landing_dir, warehouse, MART_FEEDS["mart_affordability_index"]), lo, hi)
