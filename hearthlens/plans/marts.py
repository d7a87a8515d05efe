"""The four marts, one row per market and month.

``monthly_housing_metrics`` aligns every series on the month spine; rent
burden, supply and demand and the affordability index read it.  Each source
is reduced to one row per (market, month) before it is joined, so the joins
meet at most one row per key, and all of them share the (market, month) hash
partitioning.  Windows are partitioned by market: a partition holds one
market's months, which grow with the calendar, not with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.functions.numeric import growth_pct, ratio, round_half_up
from hearthlens.operators.calendar import month_spine, month_start
from hearthlens.operators.reshape import pivot_max
from hearthlens.operators.timeseries import by_date
from hearthlens.operators.versioned import Warehouse
from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEED_ORDER, MART_FEEDS
from hearthlens.plans.staging import Staging, staging_from_landing
from hearthlens.session import new_run_folder
from hearthlens.sources.landing import Landing

KEY = ["market_id", "observation_date"]
SPINE_START = dt.date(2015, 1, 1)
DEFAULT_AS_OF = ingest.DEFAULT_AS_OF
BURDEN_THRESHOLD = 0.30
DEFAULT_WEIGHTS = (0.50, 0.25, 0.15, 0.10)

LABOUR_METRICS = (
    ("unemployment_rate", "unemployment_rate"),
    ("unemployment_count", "unemployment_count"),
    ("labor_force_count", "labor_force"),
)
SURVEY_METRICS = (
    ("median_household_income", "median_household_income"),
    ("median_gross_rent", "median_gross_rent"),
    ("gross_rent_pct_of_income", "gross_rent_pct_of_income"),
)
TRACKER_METRICS = (
    ("median_sale_price", "median_sale_price"),
    ("median_list_price", "median_list_price"),
    ("homes_sold", "homes_sold"),
    ("inventory", "inventory"),
    ("median_days_on_market", "median_dom"),
    ("avg_sale_to_list_ratio", "avg_sale_to_list"),
)

MONTHLY_COLUMNS = [
    "market_id",
    "observation_date",
    "national_cpi_index",
    "metro_permit_count",
    "metro_median_sale_price",
    "metro_median_list_price",
    "metro_homes_sold",
    "metro_inventory",
    "metro_median_days_on_market",
    "metro_avg_sale_to_list_ratio",
    "county_unemployment_rate",
    "county_unemployment_count",
    "county_labor_force_count",
    "county_median_household_income",
    "county_median_gross_rent",
    "county_gross_rent_pct_of_income",
    "county_acs_is_forward_filled",
    "zip_median_asking_rent_usd",
    "zip_count",
]


# --- per-source monthly reductions ---------------------------------------------

def zip_median_rent(stg_zillow: DataFrame) -> DataFrame:
    """Exact median asking rent and distinct ZIP count per market and month.

    The rows are read once.  Counting ZIPs spreads a market-month over tasks by
    ZIP, and each task passes on counts of its different rents, so the last
    step meets these and never all rows.
    """
    rows = stg_zillow.filter(F.col("market_id").isNotNull() & F.col("asking_rent_usd").isNotNull()).withColumn(
        "observation_date", month_start(F.col("observation_date"))
    )
    return rows.groupBy(*KEY).agg(
        F.median("asking_rent_usd").alias("median_asking_rent_usd"), F.count_distinct("zip_code").alias("zip_count")
    )


def zip_rent_spread(stg_zillow: DataFrame) -> DataFrame:
    """Exact quartiles of ZIP asking rents per market and month, and the distance between them.

    Rents are counted before they are ranked, so a task holds a market-month's
    different rents and not its ZIPs.  The spread is also given in percent of
    the median, to compare markets of different rent levels.
    """
    rows = stg_zillow.filter(F.col("market_id").isNotNull()).withColumn(
        "observation_date", month_start(F.col("observation_date"))
    )
    counted = rows.groupBy(*KEY, "asking_rent_usd").agg(F.count("*").alias("n"))
    ranked = counted.groupBy(*KEY).agg(F.expr("percentile(asking_rent_usd, array(0.25, 0.5, 0.75), n)").alias("q"))
    zips = rows.groupBy(*KEY).agg(F.count_distinct("zip_code").alias("zip_count"))
    spread = F.col("q")[2] - F.col("q")[0]
    return ranked.join(zips, KEY).select(
        *KEY,
        F.col("q")[1].alias("median_asking_rent_usd"),
        F.col("q")[0].alias("rent_p25"),
        F.col("q")[2].alias("rent_p75"),
        spread.alias("iqr_usd"),
        (ratio(spread, F.col("q")[1]) * F.lit(100.0)).alias("iqr_pct_of_median"),
        "zip_count",
    )


def approx_zip_median_rent(stg_zillow: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per market and month from a mergeable quantile sketch.

    The sketch has a fixed size per group, so a market with very many ZIPs is
    summarised in bounded memory; rank error is at most n / ``accuracy``.
    """
    rows = stg_zillow.filter(F.col("market_id").isNotNull()).withColumn(
        "observation_date", month_start(F.col("observation_date"))
    )
    return rows.groupBy(*KEY).agg(
        F.percentile_approx("asking_rent_usd", 0.5, accuracy).alias("approx_median_rent"),
        F.count_distinct("zip_code").alias("zip_count"),
    )


def bls_metric_pivot(stg_bls: DataFrame) -> DataFrame:
    rows = stg_bls.filter(F.col("market_id").isNotNull())
    return pivot_max(rows, KEY, "metric_name", "metric_value", LABOUR_METRICS)


def acs_metric_pivot(stg_acs: DataFrame) -> DataFrame:
    rows = stg_acs.filter(F.col("market_id").isNotNull())
    aggs = [
        F.max(F.when(F.col("metric_name") == F.lit(metric), F.col("metric_value"))).alias(out)
        for out, metric in SURVEY_METRICS
    ]
    return rows.groupBy(*KEY).agg(*aggs, F.bool_or("is_forward_filled").alias("acs_is_forward_filled"))


def redfin_metric_pivot(stg_redfin: DataFrame) -> DataFrame:
    rows = stg_redfin.filter(F.col("market_id").isNotNull())
    return pivot_max(rows, KEY, "metric_name", "metric_value", TRACKER_METRICS)


def cpi_by_month(stg_cpi: DataFrame) -> DataFrame:
    """National CPI per date (the feed carries one series, so one row per date)."""
    return stg_cpi.groupBy("observation_date").agg(F.max("cpi_index").alias("national_cpi_index"))


def permits_by_month(stg_permits: DataFrame) -> DataFrame:
    rows = stg_permits.filter(F.col("market_id").isNotNull())
    return rows.groupBy(*KEY).agg(F.max("permit_count").alias("metro_permit_count"))


# --- marts -------------------------------------------------------------------------

def _tracker_by_month(staging: Staging) -> DataFrame:
    return redfin_metric_pivot(staging.redfin).select(*KEY, *[F.col(out).alias(f"metro_{out}") for out, _ in TRACKER_METRICS])


def _labour_by_month(staging: Staging) -> DataFrame:
    return bls_metric_pivot(staging.bls_laus).select(*KEY, *[F.col(out).alias(f"county_{out}") for out, _ in LABOUR_METRICS])


def _survey_by_month(staging: Staging) -> DataFrame:
    return acs_metric_pivot(staging.acs_estimates).select(
        *KEY,
        *[F.col(out).alias(f"county_{out}") for out, _ in SURVEY_METRICS],
        F.col("acs_is_forward_filled").alias("county_acs_is_forward_filled"),
    )


def _rent_by_month(staging: Staging) -> DataFrame:
    return zip_median_rent(staging.zillow_zori).select(
        *KEY, F.col("median_asking_rent_usd").alias("zip_median_asking_rent_usd"), "zip_count"
    )


# What each feed adds to the monthly mart: its join keys and its monthly rows.
MONTHLY_PARTS: dict[str, tuple[list[str], Callable[[Staging], DataFrame]]] = {
    "fred_cpi": (["observation_date"], lambda staging: cpi_by_month(staging.fred_cpi)),
    "fred_permits": (KEY, lambda staging: permits_by_month(staging.fred_permits)),
    "redfin": (KEY, _tracker_by_month),
    "bls_laus": (KEY, _labour_by_month),
    "acs_estimates": (KEY, _survey_by_month),
    "zillow_zori": (KEY, _rent_by_month),
}
MONTHLY_TYPES = {"county_acs_is_forward_filled": "boolean", "zip_count": "long"}


def monthly_housing_metrics(
    staging: Staging,
    markets: DataFrame,
    start: dt.date = SPINE_START,
    as_of: dt.datetime = DEFAULT_AS_OF,
    feeds: Collection[str] = FEED_ORDER,
) -> DataFrame:
    """Every series aligned on each market's month spine; empty months kept.

    The columns of feeds left out of ``feeds`` are NULL, and their tables are not opened.
    """
    joined = month_spine(markets.select("market_id"), start, as_of)
    for feed, (keys, rows) in MONTHLY_PARTS.items():
        if feed in feeds:
            joined = joined.join(rows(staging), keys, "left")
    empty = [c for c in MONTHLY_COLUMNS if c not in joined.columns]
    joined = joined.withColumns({c: F.lit(None).cast(MONTHLY_TYPES.get(c, "double")) for c in empty})
    return joined.select(*MONTHLY_COLUMNS)


def _with_burden(monthly: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    rows = monthly.filter(
        F.col("zip_median_asking_rent_usd").isNotNull() & F.col("county_median_household_income").isNotNull()
    )
    rent, income = F.col("zip_median_asking_rent_usd"), F.col("county_median_household_income")
    share = ratio(rent * F.lit(12.0), income)
    return rows.select(
        *KEY,
        "zip_median_asking_rent_usd",
        "county_median_household_income",
        F.col("county_acs_is_forward_filled").alias("income_is_forward_filled"),
        round_half_up(share * F.lit(100.0), 2).alias("rent_burden_pct"),
        (share > F.lit(BURDEN_THRESHOLD)).alias("is_above_30_pct_threshold"),
        *extra,
    )


def rent_burden(monthly: DataFrame) -> DataFrame:
    """Annualised median rent as a share of median income, for months with both."""
    return _with_burden(monthly)


def _growth(col: Column, rows: int, window) -> Column:
    return round_half_up(growth_pct(col, F.lag(col, rows).over(window)), 2)


def supply_demand(monthly: DataFrame) -> DataFrame:
    """Levels, three-row growth and growth three rows earlier, over kept rows."""
    kept = monthly.filter(
        F.col("metro_permit_count").isNotNull()
        | F.col("county_labor_force_count").isNotNull()
        | F.col("zip_median_asking_rent_usd").isNotNull()
    ).select(
        *KEY,
        "metro_permit_count",
        "county_unemployment_rate",
        "county_labor_force_count",
        "zip_median_asking_rent_usd",
    )
    w = by_date(["market_id"])
    grown = kept.select(
        "*",
        _growth(F.col("zip_median_asking_rent_usd"), 3, w).alias("rent_growth_3m_pct"),
        _growth(F.col("county_labor_force_count"), 3, w).alias("labor_force_growth_3m_pct"),
        _growth(F.col("metro_permit_count"), 3, w).alias("permit_growth_3m_pct"),
    )
    return grown.select(
        "*",
        F.lag("rent_growth_3m_pct", 3).over(w).alias("rent_growth_lag_3m"),
        F.lag("labor_force_growth_3m_pct", 3).over(w).alias("employment_growth_lag_3m"),
        F.lag("permit_growth_3m_pct", 3).over(w).alias("permit_growth_lag_3m"),
    )


def affordability_components(monthly: DataFrame) -> DataFrame:
    """Kept rows (non-NULL burden) with the rounded index components.

    The burden comes from the same monthly row that the rent-burden mart is
    computed from, so the kept rows are read in one pass instead of joining
    the monthly mart back to the burden mart.
    """
    kept = _with_burden(
        monthly, ("national_cpi_index", "metro_permit_count", "county_labor_force_count")
    ).filter(F.col("rent_burden_pct").isNotNull())
    w = by_date(["market_id"])
    supply = ratio(F.col("metro_permit_count"), F.col("county_labor_force_count")) * F.lit(1000.0)
    return kept.select(
        *KEY,
        "rent_burden_pct",
        _growth(F.col("national_cpi_index"), 12, w).alias("cpi_yoy_growth_pct"),
        _growth(F.col("county_median_household_income"), 12, w).alias("income_growth_yoy_pct"),
        round_half_up(supply, 4).alias("supply_response_rate"),
        "income_is_forward_filled",
    )


def _score(v: Column, market: Window) -> Column:
    low, high = F.min(v).over(market), F.max(v).over(market)
    return F.when(high != low, (v - low) / (high - low) * F.lit(100.0))


def affordability_index(monthly: DataFrame, weights: tuple[float, float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """0-100 index per market and month; higher is less affordable.

    Each component is min-max scaled over the market's kept rows, with NULL
    growth or rate counted as 0.  Income growth and supply response are
    inverted.  A component that is constant over the market makes the index
    NULL on every row of that market.
    """
    w_burden, w_cpi, w_income, w_supply = (float(w) for w in weights)
    comps = affordability_components(monthly)
    market = Window.partitionBy("market_id")
    s_burden = _score(F.col("rent_burden_pct"), market)
    s_cpi = _score(F.coalesce(F.col("cpi_yoy_growth_pct"), F.lit(0.0)), market)
    s_income = _score(F.coalesce(F.col("income_growth_yoy_pct"), F.lit(0.0)), market)
    s_supply = _score(F.coalesce(F.col("supply_response_rate"), F.lit(0.0)), market)
    hundred = F.lit(100.0)
    index = (
        F.lit(w_burden) * s_burden
        + F.lit(w_cpi) * s_cpi
        + F.lit(w_income) * (hundred - s_income)
        + F.lit(w_supply) * (hundred - s_supply)
    )
    return comps.select("*", round_half_up(index, 1).alias("affordability_index"))


@dataclass
class Marts:
    monthly: DataFrame
    rent_burden: DataFrame
    supply_demand: DataFrame
    affordability: DataFrame

    def monthly_with(self, *feeds: str) -> DataFrame:
        """The monthly mart for a job that reads the columns of ``feeds`` alone."""
        return self.monthly


class LandingMarts:
    """The marts as lazy plans over landed feeds, each over those that it uses."""

    def __init__(self, monthly_of: Callable[[Collection[str]], DataFrame], weights: tuple[float, float, float, float]):
        self._monthly_of, self._weights = monthly_of, weights

    def monthly_with(self, *feeds: str) -> DataFrame:
        return self._monthly_of(feeds)

    @cached_property
    def monthly(self) -> DataFrame:
        return self._monthly_of(FEED_ORDER)

    @cached_property
    def rent_burden(self) -> DataFrame:
        return rent_burden(self._monthly_of(MART_FEEDS["mart_rent_burden"]))

    @cached_property
    def supply_demand(self) -> DataFrame:
        return supply_demand(self._monthly_of(MART_FEEDS["mart_supply_demand"]))

    @cached_property
    def affordability(self) -> DataFrame:
        return affordability_index(self._monthly_of(MART_FEEDS["mart_affordability_index"]), self._weights)


def marts_over(monthly: DataFrame, weights: tuple[float, float, float, float] = DEFAULT_WEIGHTS) -> Marts:
    """The three marts that read the monthly mart, over a given monthly mart."""
    return Marts(monthly, rent_burden(monthly), supply_demand(monthly), affordability_index(monthly, weights))


def marts_from_landing(
    landing: Landing, start: dt.date = SPINE_START, as_of: dt.datetime = DEFAULT_AS_OF, weights=DEFAULT_WEIGHTS
) -> LandingMarts:
    """Lazy marts; a job opens only the feeds of those that it reads."""
    return landing.memo(
        ("marts", start, as_of, tuple(weights)),
        lambda: LandingMarts(
            lambda feeds: monthly_housing_metrics(staging_from_landing(landing, as_of), landing.markets, start, as_of, feeds),
            weights,
        ),
    )


def written_marts(
    landing: Landing,
    start: dt.date = SPINE_START,
    as_of: dt.datetime = DEFAULT_AS_OF,
    weights=DEFAULT_WEIGHTS,
    feeds: Collection[str] = FEED_ORDER,
) -> Marts:
    """Marts over a monthly mart written once to the shared folder.

    For jobs that read several marts: every mart derives from the monthly
    mart, so writing it once (it is small next to the landed feeds) keeps
    each feed from being decoded again for every mart, and cuts the lineage.
    Only ``feeds`` are read; columns of the others are NULL.
    """
    def build() -> Marts:
        monthly_plan = monthly_housing_metrics(staging_from_landing(landing, as_of), landing.markets, start, as_of, feeds)
        store = Warehouse(landing.spark, new_run_folder(landing.spark, "monthly"))
        return marts_over(store.replace("mart_monthly_housing_metrics", monthly_plan), weights)

    return landing.memo(("written-marts", start, as_of, tuple(weights), tuple(feeds)), build)


# --- jobs ------------------------------------------------------------------------

def _write(spark: SparkSession, warehouse: str | None, name: str, df: DataFrame) -> DataFrame:
    folder = warehouse or new_run_folder(spark, "marts")
    return Warehouse(spark, folder).replace(name, df)


def mart_monthly_housing_metrics(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None,
    start: dt.date = SPINE_START, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and write the monthly metrics mart (fully replaced); returns it."""
    marts = marts_from_landing(Landing(spark, landing_dir), start, as_of)
    return _write(spark, warehouse, "mart_monthly_housing_metrics", marts.monthly)


def mart_rent_burden(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None,
    start: dt.date = SPINE_START, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and write the rent-burden mart (fully replaced); returns it."""
    marts = marts_from_landing(Landing(spark, landing_dir), start, as_of)
    return _write(spark, warehouse, "mart_rent_burden", marts.rent_burden)


def mart_supply_demand(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None,
    start: dt.date = SPINE_START, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and write the supply-and-demand mart (fully replaced); returns it."""
    marts = marts_from_landing(Landing(spark, landing_dir), start, as_of)
    return _write(spark, warehouse, "mart_supply_demand", marts.supply_demand)


def mart_affordability_index(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None,
    start: dt.date = SPINE_START, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build and write the affordability mart (fully replaced); returns it."""
    marts = marts_from_landing(Landing(spark, landing_dir), start, as_of)
    return _write(spark, warehouse, "mart_affordability_index", marts.affordability)


def affordability_custom_weights(
    spark: SparkSession, landing_dir: str,
    w_burden: float = 0.50, w_cpi: float = 0.25, w_income: float = 0.15, w_supply: float = 0.10,
    start: dt.date = SPINE_START, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The affordability index with caller-chosen component weights."""
    marts = marts_from_landing(Landing(spark, landing_dir), start, as_of, (w_burden, w_cpi, w_income, w_supply))
    return marts.affordability.select(*KEY, "affordability_index")
