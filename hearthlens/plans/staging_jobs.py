"""Jobs for the staging views, the month spine and the per-source monthly pivots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearthlens.operators.calendar import month_spine as spine_of
from hearthlens.plans import marts
from hearthlens.plans.staging import staging_from_landing
from hearthlens.sources.landing import Landing


def _staging(spark: SparkSession, landing_dir: str):
    return staging_from_landing(Landing(spark, landing_dir))


def stg_fred_cpi(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed national rent CPI rows."""
    return _staging(spark, landing_dir).fred_cpi


def stg_fred_permits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed building-permit rows tagged with their market."""
    return _staging(spark, landing_dir).fred_permits


def stg_bls_laus(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed labour rows tagged with their market."""
    return _staging(spark, landing_dir).bls_laus


def stg_zillow_zori(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed ZIP asking rents per month-end date."""
    return _staging(spark, landing_dir).zillow_zori


def stg_redfin(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed tracker metrics per market, region, month and metric."""
    return _staging(spark, landing_dir).redfin


def stg_acs_estimates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Annual survey estimates expanded to the twelve months of their year."""
    return _staging(spark, landing_dir).acs_estimates


def month_spine(
    spark: SparkSession, landing_dir: str,
    start: dt.date = marts.SPINE_START, as_of: dt.datetime = marts.DEFAULT_AS_OF,
) -> DataFrame:
    """Per market, every first-of-month from ``start`` to ``as_of``'s month."""
    return spine_of(Landing(spark, landing_dir).markets.select("market_id"), start, as_of)


def zip_median_rent(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact median ZIP asking rent and ZIP count per market and month."""
    return marts.zip_median_rent(_staging(spark, landing_dir).zillow_zori)


def zip_rent_dispersion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spread of ZIP asking rents, to flag markets whose median hides diverging neighbourhoods."""
    return marts.zip_rent_spread(_staging(spark, landing_dir).zillow_zori)


def bls_metric_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Labour metrics, one row per market and month."""
    return marts.bls_metric_pivot(_staging(spark, landing_dir).bls_laus)


def acs_metric_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Survey metrics and the forward-fill flag, one row per market and month."""
    return marts.acs_metric_pivot(_staging(spark, landing_dir).acs_estimates)


def redfin_metric_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The six tracker metrics, one row per market and month."""
    return marts.redfin_metric_pivot(_staging(spark, landing_dir).redfin)

