"""Typed staging views over the raw tables, each tagged with its market.

Market tags come from the markets crosswalk: permits by series id, labour
series by their 18-character prefix, survey areas by state and county FIPS,
ZIPs by the allow-list (already on the raw rows) and tracker regions by the
region filter (also on the raw rows).  The crosswalk is one row per market;
Spark broadcasts it when its measured size is under the broadcast threshold
and shuffles it otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEED_ORDER
from hearthlens.sources.landing import Landing


def stg_fred_cpi(raw_cpi: DataFrame) -> DataFrame:
    return raw_cpi.select(
        "observation_date",
        "series_id",
        F.col("value").alias("cpi_index"),
        "geography",
        "unit",
        "is_seasonally_adjusted",
        "loaded_at",
    )


def stg_fred_permits(raw_permits: DataFrame, markets: DataFrame) -> DataFrame:
    tags = markets.select("market_id", F.col("permits_series_id").alias("_series"))
    joined = raw_permits.join(tags, raw_permits["series_id"] == tags["_series"], "left")
    return joined.select(
        "observation_date",
        "market_id",
        "series_id",
        F.col("value").alias("permit_count"),
        "geography",
        "unit",
        "is_seasonally_adjusted",
        "loaded_at",
    )


def stg_bls_laus(raw_bls: DataFrame, markets: DataFrame) -> DataFrame:
    tags = markets.select("market_id", F.col("laus_series_prefix").alias("_prefix"))
    joined = raw_bls.join(tags, F.substring(raw_bls["series_id"], 1, 18) == tags["_prefix"], "left")
    return joined.select(
        "observation_date",
        "market_id",
        "series_id",
        F.col("unit").alias("metric_name"),
        F.col("value").alias("metric_value"),
        "geography",
        "is_seasonally_adjusted",
        "loaded_at",
    )


def stg_zillow_zori(raw_zillow: DataFrame) -> DataFrame:
    return raw_zillow.select(
        "observation_date",
        "market_id",
        "region_id",
        F.col("region_name").alias("zip_code"),
        F.col("value").alias("asking_rent_usd"),
        "geography",
        "unit",
        "is_seasonally_adjusted",
        "loaded_at",
    )


def stg_redfin(raw_redfin: DataFrame) -> DataFrame:
    return raw_redfin.select(
        "observation_date",
        "market_id",
        "region_id",
        "metric_name",
        F.col("value").alias("metric_value"),
        "unit",
        "geography",
        "is_seasonally_adjusted",
        "loaded_at",
    )


def stg_acs_estimates(raw_acs: DataFrame, markets: DataFrame) -> DataFrame:
    """Each annual estimate repeated for the twelve months of its year.

    January carries the estimate itself; February to December are flagged as
    forward-filled.  The twelve rows are generated inside the row's task.
    """
    tags = markets.select("market_id", F.col("county_fips").alias("_fips"))
    fips = F.concat(raw_acs["state_fips"], raw_acs["county_fips"])
    joined = raw_acs.join(tags, fips == tags["_fips"], "left")
    year_start = F.trunc(F.col("observation_date"), "year")
    return joined.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("_k")
    ).select(
        F.add_months(year_start, F.col("_k")).alias("observation_date"),
        "market_id",
        "survey_year",
        "geography",
        "variable_code",
        F.col("variable_name").alias("metric_name"),
        F.col("value").alias("metric_value"),
        "unit",
        "is_seasonally_adjusted",
        (F.col("_k") > 0).alias("is_forward_filled"),
        "loaded_at",
    )


class Staging:
    """The six staging views, each built from its raw table when it is first asked for.

    ``raw`` gives a feed's raw rows by its name and ``markets`` the crosswalk,
    so a job opens only the tables behind the views that it reads.
    """

    def __init__(self, raw: Callable[[str], DataFrame], markets: Callable[[], DataFrame]):
        self._raw, self._markets = raw, markets

    @cached_property
    def fred_cpi(self) -> DataFrame:
        return stg_fred_cpi(self._raw("fred_cpi"))

    @cached_property
    def fred_permits(self) -> DataFrame:
        return stg_fred_permits(self._raw("fred_permits"), self._markets())

    @cached_property
    def zillow_zori(self) -> DataFrame:
        return stg_zillow_zori(self._raw("zillow_zori"))

    @cached_property
    def bls_laus(self) -> DataFrame:
        return stg_bls_laus(self._raw("bls_laus"), self._markets())

    @cached_property
    def acs_estimates(self) -> DataFrame:
        return stg_acs_estimates(self._raw("acs_estimates"), self._markets())

    @cached_property
    def redfin(self) -> DataFrame:
        return stg_redfin(self._raw("redfin"))

    def view(self, name: str) -> DataFrame:
        """One view by its name, such as ``stg_redfin``."""
        return getattr(self, name.removeprefix("stg_"))

    def views(self) -> dict[str, DataFrame]:
        return {
            "stg_fred_cpi": self.fred_cpi,
            "stg_fred_permits": self.fred_permits,
            "stg_zillow_zori": self.zillow_zori,
            "stg_bls_laus": self.bls_laus,
            "stg_acs_estimates": self.acs_estimates,
            "stg_redfin": self.redfin,
        }


def staging_from_raw(raw: dict[str, DataFrame], markets: DataFrame) -> Staging:
    """Staging views over raw tables keyed by feed name."""
    return Staging(raw.__getitem__, lambda: markets)


def raw_rows(landing: Landing, feed: str, as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> DataFrame:
    """The ingest output of one feed, as its raw table would hold it on a first load."""
    return landing.memo(("raw", feed, as_of), lambda: ingest.feed_rows(landing, feed, as_of).drop(ingest.ORDER))


def raw_from_landing(landing: Landing, as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The ingest output of every feed, keyed by feed."""
    return {feed: raw_rows(landing, feed, as_of) for feed in FEED_ORDER}


def staging_from_landing(landing: Landing, as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> Staging:
    return landing.memo(("staging", as_of), lambda: Staging(lambda feed: raw_rows(landing, feed, as_of), lambda: landing.markets))
