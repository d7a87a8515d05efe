"""Monthly runs that take only new landings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthlens.operators.versioned import VersionedTable, Warehouse
from hearthlens.plans import incremental, ingest
from hearthlens.plans.feeds import FEED_ORDER, FEEDS
from hearthlens.sources.landing import Landing

FAR = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


def _equals_full_ingest(landing, store, feed):
    whole = ingest.feed_rows(landing, feed).drop(ingest.ORDER)
    table = store.read(FEEDS[feed].raw_table).select(whole.columns)
    return table.exceptAll(whole).isEmpty() and whole.exceptAll(table).isEmpty()


def test_monthly_runs_end_with_the_tables_of_a_full_ingest(spark, sf0001, scratch):
    landing, store = Landing(spark, sf0001), Warehouse(spark, scratch)
    report = incremental.incremental_ingest_runs(spark, sf0001, scratch).collect()
    months = incremental.landing_months(landing)
    assert [(r.run_month, r.feed) for r in report] == [(month, feed) for month in months for feed in FEED_ORDER]
    for feed in FEED_ORDER:
        rows = [r for r in report if r.feed == feed]
        assert _equals_full_ingest(landing, store, feed)
        assert sum(r.landings for r in rows) == incremental._landed(landing, feed, FAR).select(incremental.LANDINGS[feed][1]).distinct().count()
        assert all(sum(r.rows_inserted for r in rows[: k + 1]) == row.table_rows for k, row in enumerate(rows))
    again = incremental.incremental_ingest_runs(spark, sf0001, scratch).collect()
    assert all((r.landings, r.rows_inserted, r.rows_revised) == (0, 0, 0) for r in again)
    assert {r.feed: r.table_rows for r in again} == {r.feed: r.table_rows for r in report}


def test_late_landings_fill_gaps_and_replace_nothing_newer(spark, scratch):
    # Made-up payloads.
    payload = lambda *values: '{"observations": [%s]}' % ", ".join(f'{{"date": "{d}", "value": "{v}"}}' for d, v in values)
    time = lambda month: dt.datetime(2026, month, 5, tzinfo=dt.timezone.utc)
    series = "CUUR0000SEHA"
    late = (1, series, time(9), payload(("2026-06-01", 1), ("2026-07-01", 2)))
    rows = [(2, series, time(10), payload(("2026-07-01", 3), ("2026-08-01", 4))), (3, series, time(11), payload(("2026-08-01", 5)))]
    schema = "payload_id long, series_id string, fetched_at timestamp, payload string"
    landing, store = Landing(spark, "unused"), Warehouse(spark, scratch)
    feed = spark.createDataFrame(rows[:1], schema).select(incremental.fred.feed_of(F.col("series_id"))).first()[0]
    run = lambda landed, month: incremental.ingest_new_landings(
        landing.with_table("fred_payloads", spark.createDataFrame(landed, schema)), store, feed, time(month)
    )
    assert run(rows, 11) == (1, 2, 0, 2)
    assert run([late, *rows], 12) == (2, 1, 1, 3)
    found = {str(r.observation_date): r.value for r in store.read(FEEDS[feed].raw_table).collect()}
    assert found == {"2026-06-01": 1, "2026-07-01": 3, "2026-08-01": 5}


def test_a_run_that_stops_before_its_record_is_repeated_safely(spark, sf0001, scratch, monkeypatch):
    landing, store = Landing(spark, sf0001), Warehouse(spark, scratch)
    write = VersionedTable.write

    def stops(table, *args, **options):
        if "/_merged_" in table.path:
            raise OSError("stopped")
        return write(table, *args, **options)

    monkeypatch.setattr(VersionedTable, "write", stops)
    with pytest.raises(OSError):
        incremental.ingest_new_landings(landing, store, "bls_laus", FAR)
    monkeypatch.undo()
    landings, inserted, revised, _ = incremental.ingest_new_landings(landing, store, "bls_laus", FAR)
    assert landings > 0 and (inserted, revised) == (0, 0) and _equals_full_ingest(landing, store, "bls_laus")
