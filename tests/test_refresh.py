"""The monthly refresh when a feed fails, and extending the history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthlens.operators.versioned import Warehouse
from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEED_ORDER, FEEDS, MART_FEEDS
from hearthlens.plans.refresh import backfill_history, refresh_run_report
from hearthlens.sources.landing import CROSSWALKS, LANDING_TIME, Landing


def _copied(spark, source, folder, **changed):
    """A landing folder with the tables of ``source``, some of them changed."""
    for name in (*LANDING_TIME, *CROSSWALKS):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda same: same)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_failed_feed_marks_exactly_the_marts_that_use_it(spark, sf0001, scratch):
    broken = _copied(
        spark, sf0001, f"{scratch}/landed",
        markets=lambda t: t.withColumn("redfin_region_filter", F.lit("no such region")),
        acs_responses=lambda t: t.drop("payload"),
        redfin_market_tracker=lambda t: t.drop("INVENTORY"),
    )
    got = {r.name: r for r in refresh_run_report(spark, broken, f"{scratch}/new").collect()}
    assert set(got) == {*FEED_ORDER, *MART_FEEDS}
    assert {name for name, r in got.items() if r.status == "failed"} == {"redfin", "acs_estimates"}
    assert all((r.reason is not None) == (r.status == "failed") for r in got.values())
    assert {name: r.failed_inputs for name, r in got.items() if r.status == "stale"} == {
        "mart_monthly_housing_metrics": "acs_estimates,redfin",
        "mart_rent_burden": "acs_estimates",
        "mart_affordability_index": "acs_estimates",
    }
    assert got["mart_supply_demand"].status == "current" and got["mart_supply_demand"].row_count > 0
    assert got["mart_rent_burden"].row_count == 0

    # On a warehouse that has been loaded before, the marts keep the failed feeds' earlier rows.
    refresh_run_report(spark, sf0001, f"{scratch}/old")
    again = {r.name: r for r in refresh_run_report(spark, broken, f"{scratch}/old").collect()}
    assert again["mart_rent_burden"].status == "stale" and again["mart_rent_burden"].row_count > 0


def test_a_tracker_without_some_metrics_loads_the_others(spark, sf0001):
    landing = Landing(spark, sf0001)
    tracker = landing.table("redfin_market_tracker")
    full = ingest.redfin_rows_from(tracker, landing.markets)
    fewer = ingest.redfin_rows_from(tracker.drop("INVENTORY", "HOMES_SOLD"), landing.markets)
    left_out = full.where(F.col("metric_name").isin("inventory", "homes_sold"))
    assert full.exceptAll(left_out).exceptAll(fewer).isEmpty() and fewer.exceptAll(full).isEmpty()
    with pytest.raises(ValueError):
        ingest.redfin_rows_from(tracker.drop(*[c for c in tracker.columns if c.startswith(("MEDIAN", "HOMES", "INV", "AVG"))]), landing.markets)


def test_backfill_adds_only_older_rows_and_only_once(spark, sf0001, scratch):
    first = {r.feed: r for r in backfill_history(spark, sf0001, warehouse=scratch).collect()}
    store = Warehouse(spark, scratch)
    for feed in FEED_ORDER:
        table, row = store.table(FEEDS[feed].raw_table), first[feed]
        assert row.rows_after == row.rows_before + row.rows_added == table.read().count()
        whole = ingest.feed_rows(Landing(spark, sf0001), feed, start=dt.date(2014, 1, 1)).drop(ingest.ORDER)
        assert table.read().select(whole.columns).exceptAll(whole).isEmpty() and whole.count() == row.rows_after
    assert first["redfin"].rows_added > 0 and first["acs_estimates"].rows_added == 0
    for start in (dt.date(2014, 1, 1), dt.date(2020, 1, 1)):
        again = backfill_history(spark, sf0001, start, scratch).collect()
        assert all(r.rows_added == 0 and r.rows_after == first[r.feed].rows_after for r in again)
