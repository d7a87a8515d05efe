"""Jobs run in a folder that holds only the tables they read."""

from __future__ import annotations

import os

import pytest

from hearthlens.plans import staging_jobs


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("stg_fred_cpi", ["fred_payloads"]),
        ("zip_rent_dispersion", ["zori_wide", "tracked_zips"]),
        ("acs_metric_pivot", ["acs_responses", "markets"]),
    ],
)
def test_only_its_own_tables_are_needed(spark, sf0001, scratch, job, tables):
    for name in tables:
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert getattr(staging_jobs, job)(spark, scratch).count() > 0
