"""Each job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from hearthlens.plans import checks, home_prices, ingest, marts, refresh, reports, serving, staging_jobs
from hearthlens.streaming import upserts
from hearthlens.plans.reference_sql import REFERENCE_SQL
from tests.frames import diff, rows_of, spark_rows

LANDED = ("markets", "tracked_zips", "fred_payloads", "bls_responses", "acs_responses", "zori_wide", "redfin_market_tracker")

JOBS = {
    "ingest_fred_observations": ingest.ingest_fred_observations,
    "ingest_bls_laus": ingest.ingest_bls_laus,
    "ingest_acs_estimates": ingest.ingest_acs_estimates,
    "ingest_zillow_zori": ingest.ingest_zillow_zori,
    "ingest_redfin_tracker": ingest.ingest_redfin_tracker,
    "stg_fred_cpi": staging_jobs.stg_fred_cpi,
    "stg_fred_permits": staging_jobs.stg_fred_permits,
    "stg_bls_laus": staging_jobs.stg_bls_laus,
    "stg_zillow_zori": staging_jobs.stg_zillow_zori,
    "stg_redfin": staging_jobs.stg_redfin,
    "stg_acs_estimates": staging_jobs.stg_acs_estimates,
    "month_spine": staging_jobs.month_spine,
    "zip_median_rent": staging_jobs.zip_median_rent,
    "bls_metric_pivot": staging_jobs.bls_metric_pivot,
    "acs_metric_pivot": staging_jobs.acs_metric_pivot,
    "redfin_metric_pivot": staging_jobs.redfin_metric_pivot,
    "mart_monthly_housing_metrics": marts.mart_monthly_housing_metrics,
    "mart_rent_burden": marts.mart_rent_burden,
    "mart_supply_demand": marts.mart_supply_demand,
    "mart_affordability_index": marts.mart_affordability_index,
    "affordability_custom_weights": lambda spark, d: marts.affordability_custom_weights(
        spark, d, w_burden=0.40, w_cpi=0.20, w_income=0.20, w_supply=0.20
    ),
    "monthly_refresh": refresh.monthly_refresh,
    "stream_fred_upserts": upserts.stream_fred_upserts,
    "stream_tracker_upserts": upserts.stream_tracker_upserts,
    "api_monthly_metrics": serving.api_monthly_metrics,
    "api_rent_burden": serving.api_rent_burden,
    "api_supply_demand": serving.api_supply_demand,
    "api_affordability": serving.api_affordability,
    "api_summary": serving.api_summary,
    "overview_kpis": serving.overview_kpis,
    "rent_vs_cpi_rebased": serving.rent_vs_cpi_rebased,
    "rent_trends_yoy": serving.rent_trends_yoy,
    "labor_vs_rent_yoy": serving.labor_vs_rent_yoy,
    "chart_series": serving.chart_series,
    "burdened_months": reports.burdened_months,
    "burden_share_by_market": reports.burden_share_by_market,
    "market_coverage_report": reports.market_coverage_report,
    "market_affordability_ranking": reports.market_affordability_ranking,
    "forward_fill_metrics": reports.forward_fill_metrics,
    "same_month_last_year_rent": reports.same_month_last_year_rent,
    "trailing_12m_permits": reports.trailing_12m_permits,
    "latest_nonnull_metrics": reports.latest_nonnull_metrics,
    "rejected_landings": reports.rejected_landings,
    "zori_long_all_zips": reports.zori_long_all_zips,
    "redfin_long_all_regions": reports.redfin_long_all_regions,
    "allow_list_coverage": reports.allow_list_coverage,
    "fred_revision_history": reports.fred_revision_history,
    "nonempty_feed_guard": checks.nonempty_feed_guard,
    "staging_not_null_checks": checks.staging_not_null_checks,
    "mart_not_null_checks": checks.mart_not_null_checks,
    "accepted_values_checks": checks.accepted_values_checks,
    "mart_unique_dates": checks.mart_unique_dates,
    "declared_checks_report": checks.declared_checks_report,
    "source_freshness": checks.source_freshness,
    "ingest_statistics": checks.ingest_statistics,
    "validate_raw_observations": checks.validate_raw_observations,
    "ingest_all_feeds": refresh.ingest_all_feeds,
    "missing_value_tokens": reports.missing_value_tokens,
    "affordability_restatements": refresh.affordability_restatements,
    "home_price_to_income": home_prices.home_price_to_income,
    "zip_rent_vs_buy": home_prices.zip_rent_vs_buy,
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def compare(spark, folder: str, name: str) -> None:
    expected = duck(folder).execute(REFERENCE_SQL[name]).df()
    actual_df = JOBS[name](spark, folder)
    actual = spark_rows(actual_df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    exp, act = rows_of(expected, cols), rows_of(actual, cols)
    assert exp == act, diff(exp, act)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", ["ingest_acs_estimates", "ingest_bls_laus", "ingest_zillow_zori", "mart_affordability_index", "home_price_to_income", "zip_rent_vs_buy"])
def test_matches_reference_on_odd_rows(spark, name):
    from tests.conftest import data_root

    compare(spark, os.path.join(data_root(), "odd"), name)
