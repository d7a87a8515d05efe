"""The declared checks on staging views and marts, feed validation and freshness.

Each check is an aggregate returning report rows; nothing raises unless a
job chooses to stop on a failed report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.operators.matching import substring_matches
from hearthlens.operators.quality import (
    column_checks,
    freshness_check,
    not_null_checks,
    unique_check,
)
from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEED_ORDER, FEEDS
from hearthlens.plans.marts import Marts, written_marts
from hearthlens.plans.staging import Staging, raw_from_landing, staging_from_landing
from hearthlens.sources import redfin
from hearthlens.sources.landing import Landing

DEFAULT_AS_OF = ingest.DEFAULT_AS_OF

# Declared not-null checks, per staging view and per mart.
STAGING_NOT_NULL = {
    "stg_fred_cpi": ("observation_date", "series_id", "cpi_index", "geography"),
    "stg_fred_permits": ("observation_date", "series_id", "permit_count", "geography"),
    "stg_zillow_zori": ("observation_date", "region_id", "zip_code", "asking_rent_usd"),
    "stg_bls_laus": ("observation_date", "series_id", "metric_name"),
    "stg_acs_estimates": (
        "observation_date", "survey_year", "geography", "variable_code", "metric_name", "metric_value",
    ),
    "stg_redfin": ("observation_date", "region_id", "metric_name", "metric_value"),
}
MART_NOT_NULL = {
    "mart_monthly_housing_metrics": ("observation_date",),
    "mart_rent_burden": (
        "observation_date", "zip_median_asking_rent_usd", "county_median_household_income",
        "income_is_forward_filled", "rent_burden_pct", "is_above_30_pct_threshold",
    ),
    "mart_supply_demand": ("observation_date",),
    "mart_affordability_index": (
        "observation_date", "rent_burden_pct", "income_is_forward_filled", "affordability_index",
    ),
}
# Declared accepted values: (view, column, allowed values).
ACCEPTED_VALUES = (
    ("stg_bls_laus", "metric_name", ("unemployment_rate", "unemployment_count", "labor_force")),
    ("stg_acs_estimates", "variable_code", ("B19013_001E", "B25064_001E", "B25070_001E")),
    ("stg_acs_estimates", "metric_name", ("median_household_income", "median_gross_rent", "gross_rent_pct_of_income")),
    (
        "stg_redfin",
        "metric_name",
        ("median_sale_price", "median_list_price", "homes_sold", "inventory", "median_dom", "avg_sale_to_list"),
    ),
)
MART_NAMES = {
    "mart_monthly_housing_metrics": "monthly",
    "mart_rent_burden": "rent_burden",
    "mart_supply_demand": "supply_demand",
    "mart_affordability_index": "affordability",
}
# Freshness limits in days (warn, error); the annual survey is allowed to be older.
FRESHNESS_LIMITS = {"default": (35.0, 60.0), "ACS_ESTIMATES_RAW": (400.0, 550.0)}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def staging_checks(staging: Staging, not_null: bool = True, accepted: bool = True) -> DataFrame:
    """The declared checks of one or both kinds on the staging views; each view is read once."""
    reports = []
    for name, columns in STAGING_NOT_NULL.items():
        values = [(column, allowed) for view, column, allowed in ACCEPTED_VALUES if view == name and accepted]
        if not_null or values:
            reports.append(column_checks(staging.view(name), name, columns if not_null else (), values))
    return _union(reports)


def mart_checks(marts: Marts) -> DataFrame:
    return _union(
        [not_null_checks(getattr(marts, MART_NAMES[name]), name, cols) for name, cols in MART_NOT_NULL.items()]
    )


def unique_checks(marts: Marts) -> DataFrame:
    return _union(
        [unique_check(getattr(marts, attr), name, ["market_id", "observation_date"]) for name, attr in MART_NAMES.items()]
    )


def declared_checks(staging: Staging, marts: Marts) -> DataFrame:
    """All 45 declared checks: 25 + 4 on staging, 12 + 4 on the marts."""
    filled = mart_checks(marts).withColumn("kind", F.lit("not_null"))
    unique = unique_checks(marts).withColumns({"column_name": F.lit("observation_date"), "kind": F.lit("unique")})
    columns = ["model", "column_name", "kind", "failures", "status"]
    return _union([part.select(*columns) for part in (staging_checks(staging), filled, unique)])


def staging_not_null_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 25 declared not-null checks on the staging views."""
    return staging_checks(staging_from_landing(Landing(spark, landing_dir)), accepted=False).drop("kind")


def accepted_values_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 4 declared accepted-values checks on the staging views."""
    return staging_checks(staging_from_landing(Landing(spark, landing_dir)), not_null=False).drop("kind")


def mart_not_null_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 12 declared not-null checks on the marts."""
    return mart_checks(written_marts(Landing(spark, landing_dir)))


def mart_unique_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 4 declared uniqueness checks: one row per market and month in each mart."""
    return unique_checks(written_marts(Landing(spark, landing_dir)))


def declared_checks_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All 45 declared checks in one report."""
    landing = Landing(spark, landing_dir)
    staging = staging_from_landing(landing)
    return declared_checks(staging, written_marts(landing))


# --- feed validation ---------------------------------------------------------------


def validation_report(feed: str, rows: DataFrame) -> DataFrame:
    """Null counts of the feed's required columns; a missing column fails."""
    spec = FEEDS[feed]
    present = [c for c in spec.required if c in rows.columns]
    agg = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]) if present else None
    cells = []
    for c in spec.required:
        if c in present:
            cells.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"), F.lit(True).alias("_exists")))
        else:
            cells.append(
                F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("long").alias("null_count"), F.lit(False).alias("_exists"))
            )
    base = agg if agg is not None else rows.sparkSession.range(1)
    out = base.select(F.lit(feed).alias("feed"), F.inline(F.array(*cells)))
    passed = F.col("_exists") & F.coalesce(F.col("null_count") == 0, F.lit(False))
    return out.select("feed", "column_name", "null_count", passed.alias("passed"))


def validate_raw_observations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Required-column null report for every feed's ingested batch."""
    raw = raw_from_landing(Landing(spark, landing_dir))
    return _union([validation_report(feed, raw[feed]) for feed in FEED_ORDER])


def nonempty_guard(landing: Landing) -> DataFrame:
    """Rows left by the ZIP allow-list and the tracker region filter."""
    zips = ingest.zillow_lines(landing).agg(F.count(F.lit(1)).alias("rows_after_filter"))
    rows = redfin.fold_case(landing.table("redfin_market_tracker")).filter(
        F.col("property_type") == F.lit(redfin.ALL_RESIDENTIAL)
    )
    regions = substring_matches(
        rows.select("region"), "region",
        landing.markets.select("market_id", "redfin_region_filter"), "redfin_region_filter",
    ).select("region").distinct()
    tracker = rows.join(regions, "region", "left_semi").agg(F.count(F.lit(1)).alias("rows_after_filter"))
    out = zips.select(F.lit("zillow_zori").alias("feed"), "rows_after_filter").unionByName(
        tracker.select(F.lit("redfin").alias("feed"), "rows_after_filter")
    )
    return out.withColumn("passed", F.col("rows_after_filter") > 0)


def nonempty_feed_guard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows left after the geography filters of the ZIP-rent and tracker feeds."""
    return nonempty_guard(Landing(spark, landing_dir))


def freshness(raw: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    reports = []
    for feed in FEED_ORDER:
        table = FEEDS[feed].raw_table
        warn, error = FRESHNESS_LIMITS.get(table, FRESHNESS_LIMITS["default"])
        reports.append(freshness_check(raw[feed].select("loaded_at"), table, as_of, warn, error))
    return _union(reports)


def source_freshness(spark: SparkSession, landing_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest load in each raw table against its limits."""
    return freshness(raw_from_landing(Landing(spark, landing_dir), as_of), as_of)


def statistics(landing: Landing, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows, distinct source ids and markets covered, per feed."""
    raw = raw_from_landing(landing, as_of)
    staging = staging_from_landing(landing, as_of)
    views = {
        "fred_cpi": None,
        "fred_permits": staging.fred_permits,
        "zillow_zori": staging.zillow_zori,
        "bls_laus": staging.bls_laus,
        "acs_estimates": staging.acs_estimates,
        "redfin": staging.redfin,
    }
    parts = []
    for feed in FEED_ORDER:
        spec = FEEDS[feed]
        counts = raw[feed].agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.id_column).alias("distinct_ids")
        )
        view = views[feed]
        if view is None:
            part = counts.select(F.lit(feed).alias("feed"), "rows", "distinct_ids", F.lit(0).cast("long").alias("markets"))
        else:
            markets = view.agg(F.count_distinct("market_id").alias("markets"))
            part = (
                counts.select(F.lit(feed).alias("feed"), "rows", "distinct_ids")
                .join(markets.select(F.lit(feed).alias("feed"), "markets"), "feed")
            )
        parts.append(part)
    return _union(parts)


def ingest_statistics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed: rows ingested, distinct source ids and markets covered."""
    return statistics(Landing(spark, landing_dir))
