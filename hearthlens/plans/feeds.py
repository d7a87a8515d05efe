"""The six feeds: their raw tables, upsert keys and required columns, and the marts that use them."""

from __future__ import annotations

from dataclasses import dataclass

# Columns every raw table carries; all but value and the seasonal flag must be filled.
BASE_REQUIRED = ("source", "observation_date", "geography", "unit", "loaded_at")

BASE_COLUMNS = (
    "observation_date date, value double, source string, geography string, unit string,"
    " is_seasonally_adjusted boolean, loaded_at timestamp"
)


@dataclass(frozen=True)
class Feed:
    name: str
    raw_table: str
    keys: tuple[str, ...]
    id_column: str
    extra_required: tuple[str, ...]
    own_columns: str

    @property
    def required(self) -> tuple[str, ...]:
        return BASE_REQUIRED + self.extra_required

    @property
    def schema(self) -> str:
        """The raw table's columns, as a DDL string."""
        return f"{self.own_columns}, {BASE_COLUMNS}"


FEEDS = {
    "fred_cpi": Feed("fred_cpi", "FRED_CPI_RAW", ("observation_date", "series_id"), "series_id", ("series_id",), "series_id string"),
    "fred_permits": Feed(
        "fred_permits", "FRED_PERMITS_RAW", ("observation_date", "series_id"), "series_id", ("series_id",), "series_id string"
    ),
    "zillow_zori": Feed(
        "zillow_zori",
        "ZILLOW_ZORI_RAW",
        ("observation_date", "region_id"),
        "region_id",
        ("region_id",),
        "region_id string, region_name string, market_id long",
    ),
    "bls_laus": Feed("bls_laus", "BLS_LAUS_RAW", ("observation_date", "series_id"), "series_id", ("series_id",), "series_id string"),
    "acs_estimates": Feed(
        "acs_estimates",
        "ACS_ESTIMATES_RAW",
        ("survey_year", "geography", "variable_code"),
        "geography",
        ("survey_year",),
        "survey_year int, variable_code string, variable_name string, state_fips string, county_fips string",
    ),
    "redfin": Feed(
        "redfin",
        "REDFIN_RAW",
        ("market_id", "observation_date", "region_id", "metric_name"),
        "region_id",
        ("region_id",),
        "market_id long, region_id string, metric_name string",
    ),
}
FEED_ORDER = ("fred_cpi", "fred_permits", "zillow_zori", "bls_laus", "acs_estimates", "redfin")

# The feeds that each mart is built from.
MART_FEEDS = {
    "mart_monthly_housing_metrics": FEED_ORDER,
    "mart_rent_burden": ("acs_estimates", "zillow_zori"),
    "mart_supply_demand": ("bls_laus", "fred_permits", "zillow_zori"),
    "mart_affordability_index": tuple(feed for feed in FEED_ORDER if feed != "redfin"),
}
