"""Jobs open only the landed tables that their result depends on."""

from __future__ import annotations

import os

import pytest

from hearthlens.plans import checks, marts, reports, serving

RENTS = ("markets", "zori_wide", "tracked_zips")
USES = [
    (marts.mart_rent_burden, (*RENTS, "acs_responses")),
    (marts.mart_supply_demand, (*RENTS, "fred_payloads", "bls_responses")),
    (marts.mart_affordability_index, (*RENTS, "fred_payloads", "bls_responses", "acs_responses")),
    (serving.overview_kpis, (*RENTS, "fred_payloads", "bls_responses", "acs_responses")),
    (serving.rent_trends_yoy, (*RENTS, "fred_payloads")),
    (serving.labor_vs_rent_yoy, (*RENTS, "bls_responses")),
    (reports.same_month_last_year_rent, RENTS),
    (reports.trailing_12m_permits, ("markets", "fred_payloads")),
    (checks.accepted_values_checks, ("markets", "bls_responses", "acs_responses", "redfin_market_tracker")),
]


@pytest.mark.parametrize("job, tables", USES, ids=lambda x: getattr(x, "__name__", ""))
def test_job_runs_where_only_its_tables_exist(spark, sf0001, scratch, job, tables):
    for name in tables:
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert job(spark, scratch).columns
