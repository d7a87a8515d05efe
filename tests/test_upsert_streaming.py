"""Keyed upsert laws, versioned tables and streaming upserts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from hearthlens.operators.dedupe import keep_last
from hearthlens.operators.upsert import merge, merge_counts
from hearthlens.operators.versioned import VersionedTable, Warehouse
from hearthlens.plans import ingest, refresh
from hearthlens.streaming import upserts
from hearthlens.streaming.inbox import merge_landed
from tests.frames import rows_of, spark_rows


def kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v long")


def test_merge_worked_case(spark):
    target = kv(spark, [("a", 1), ("b", 2), ("d", 9)])
    batch = keep_last(
        spark.createDataFrame([("b", 3, 1), ("b", 4, 2), ("c", 5, 3), ("d", None, 4)], "k string, v long, pos int"),
        ["k"], ["pos"],
    ).drop("pos")
    merged = merge(target, batch, ["k"])
    assert sorted(merged.collect()) == sorted(kv(spark, [("a", 1), ("b", 4), ("c", 5), ("d", None)]).collect())
    counts = merge_counts(target, batch, ["k"], merged).first()
    assert (counts.batch_rows, counts.inserted, counts.updated, counts.target_rows_after) == (3, 1, 2, 4)


def test_null_keys_never_match(spark):
    target = kv(spark, [(None, 1), ("a", 1)])
    batch = kv(spark, [(None, 2), ("a", 3)])
    merged = sorted(merge(target, batch, ["k"]).collect(), key=lambda r: (r.k or "", r.v))
    assert [(r.k, r.v) for r in merged] == [(None, 1), (None, 2), ("a", 3)]


def test_merge_is_idempotent(spark):
    target = kv(spark, [("a", 1), ("b", 2)])
    batch = kv(spark, [("b", 5), ("c", 6)])
    once = merge(target, batch, ["k"])
    twice = merge(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merges_in_landing_order_ignore_the_order_of_arrival(spark, scratch):
    table, marks = VersionedTable(spark, f"{scratch}/t"), VersionedTable(spark, f"{scratch}/m")
    for value, landed, kept in ((2, 20, 2), (1, 10, 2), (3, 30, 3)):
        row = spark.sql(f"select 'a' k, {value} v, {landed} loaded_at, struct({landed} as landed_at, 'f' as source_file) _order")
        merge_landed(table, marks, row, ["k"])
        assert [r.v for r in table.read().collect()] == [kept]


def test_versions_skip_uncommitted_folders(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None
    table.write(kv(spark, [("a", 1)]))
    os.makedirs(f"{scratch}/t/version=000002")  # a write that never committed
    assert [r.v for r in table.read().collect()] == [1]
    table.write(kv(spark, [("a", 2)]), tag="b000000001")
    assert table.latest().number == 3 and table.has_tag("b000000001")
    assert [r.v for r in table.read().collect()] == [2]


def _split(spark, source: str, name: str, folder: str, parts: int, order_col: str) -> None:
    """Land a table as several single Parquet files, newest rows first, to test arrival order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{source}/{name}.parquet").sort_by([(order_col, "descending")])
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}-{i + 1:03d}.parquet")


def test_stream_fred_equals_batch_ingest_in_any_arrival_order(spark, sf0001, scratch):
    landed = f"{scratch}/landed"
    _split(spark, sf0001, "fred_payloads", landed, 4, "fetched_at")
    # The newest payloads arrive first; one file is redelivered under a second name.
    shutil.copyfile(f"{landed}/fred_payloads-001.parquet", f"{landed}/fred_payloads-999.parquet")
    out = upserts.stream_fred_upserts(spark, landed, warehouse=f"{scratch}/wh", pattern="fred_payloads-*.parquet")
    expected = ingest.ingest_fred_observations(spark, sf0001)
    cols = expected.columns
    assert rows_of(spark_rows(out.select(*cols)), cols) == rows_of(spark_rows(expected), cols)


def test_stream_resumes_without_repeating_effects(spark, sf0001, scratch):
    landed = f"{scratch}/landed"
    _split(spark, sf0001, "redfin_market_tracker", landed, 2, "landed_at")
    os.rename(f"{landed}/redfin_market_tracker-002.parquet", f"{scratch}/held-back.parquet")
    shutil.copyfile(f"{sf0001}/markets.parquet", f"{landed}/markets.parquet")
    warehouse = f"{scratch}/wh"
    first = upserts.stream_tracker_upserts(spark, landed, warehouse=warehouse, pattern="redfin_market_tracker-*.parquet")
    assert first.count() > 0
    os.rename(f"{scratch}/held-back.parquet", f"{landed}/redfin_market_tracker-002.parquet")
    final = upserts.stream_tracker_upserts(spark, landed, warehouse=warehouse, pattern="redfin_market_tracker-*.parquet")
    expected = ingest.ingest_redfin_tracker(spark, sf0001)
    cols = expected.columns
    assert rows_of(spark_rows(final.select(*cols)), cols) == rows_of(spark_rows(expected), cols)


def test_streams_and_batch_jobs_share_tables_and_lose_nothing(spark, scratch):
    # Made-up payloads; the second of each landing is cut off on purpose.
    def land(name, first_id, value, day):
        good = '{"observations": [{"date": "2020-01-01", "value": "%s"}, {"date": "2020-0%d-01", "value": "."}]}' % (value, first_id)
        rows = [(first_id, "CPIRNT00SA", f"2026-01-0{day} 00:00:00", good), (first_id + 1, "CPIRNT00SA", f"2026-01-0{day} 00:00:00", good[:30])]
        frame = spark.createDataFrame(rows, "payload_id long, series_id string, fetched_at string, payload string")
        frame.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).repartition(2).write.parquet(f"{scratch}/{name}/fred_payloads.parquet")
        return f"{scratch}/{name}"

    store = Warehouse(spark, f"{scratch}/wh")
    one, two, three = land("one", 1, "10", 1), land("two", 3, "20", 2), land("three", 5, "15", 1)
    upserts.stream_fred_upserts(spark, one, store.root, f"{scratch}/c1")
    upserts.stream_fred_upserts(spark, two, store.root, f"{scratch}/c2")
    upserts.stream_fred_upserts(spark, three, store.root, f"{scratch}/c3")
    assert [r.value for r in store.read("FRED_CPI_RAW").collect()] == [20.0]
    assert {r.payload_id for r in store.read("FRED_REJECTED_PAYLOADS").collect()} == {2, 4, 6}
    refresh.ingest_all_feeds(spark, three, source="fred_cpi", warehouse=store.root)
    upserts.stream_fred_upserts(spark, two, store.root, f"{scratch}/c4")
    assert [r.value for r in store.read("FRED_CPI_RAW").collect()] == [20.0]


def test_equal_fetch_times_are_decided_by_payload_id_in_any_order_of_arrival(spark, scratch):
    # Made-up payloads, all fetched at the same moment.
    def land(name, payload_id, value):
        text = '{"observations": [{"date": "2020-01-01", "value": "%s"}]}' % value
        rows = [(payload_id, "CPIRNT00SA", dt.datetime(2026, 1, 1), text)]
        frame = spark.createDataFrame(rows, "payload_id long, series_id string, fetched_at timestamp, payload string")
        frame.write.parquet(f"{scratch}/landed/fred_payloads-{name}.parquet")

    store = Warehouse(spark, f"{scratch}/wh")
    for name, payload_id, value, kept in (("a", 5, "20", 20.0), ("b", 3, "10", 20.0), ("c", 7, "30", 30.0), ("d", 6, "40", 30.0)):
        land(name, payload_id, value)
        upserts.stream_fred_upserts(spark, f"{scratch}/landed", store.root, pattern="fred_payloads-*.parquet")
        assert [r.value for r in store.read("FRED_CPI_RAW").collect()] == [kept]


def test_a_run_rewrites_the_table_once_and_takes_what_a_stopped_run_left(spark, sf0001, scratch):
    landed = f"{scratch}/landed"
    _split(spark, sf0001, "fred_payloads", landed, 3, "fetched_at")
    store = Warehouse(spark, f"{scratch}/wh")
    checkpoint = f"{scratch}/checkpoint"
    with pytest.MonkeyPatch.context() as stopped:
        stopped.setattr(upserts, "merge_waiting", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upserts.stream_fred_upserts(spark, landed, store.root, checkpoint, "fred_payloads-*.parquet")
    assert store.read("FRED_CPI_RAW") is None
    out = upserts.stream_fred_upserts(spark, landed, store.root, checkpoint, "fred_payloads-*.parquet")
    assert len(store.table("FRED_CPI_RAW").versions()) == 1
    expected = ingest.ingest_fred_observations(spark, sf0001)
    assert rows_of(spark_rows(out), expected.columns) == rows_of(spark_rows(expected), expected.columns)


def test_a_batch_with_missing_required_values_or_no_rows_is_not_loaded(spark, scratch):
    columns = "source string, observation_date date, geography string, unit string, loaded_at timestamp, region_id string, survey_year int"
    empty = spark.createDataFrame([], columns)
    with pytest.raises(ingest.EmptyFeedError):
        ingest.validated_count("zillow_zori", empty)
    assert ingest.validated_count("acs_estimates", empty) == 0
    with pytest.raises(ValueError, match="geography"):
        ingest.validated_count("acs_estimates", spark.sql(
            "select 'ACS' source, date '2020-01-01' observation_date, cast(null as string) geography, 'USD' unit, current_timestamp() loaded_at, 2020 survey_year"
        ))


def test_merge_latest_run_laws(spark, sf0001, scratch):
    report = {r.feed: r for r in refresh.merge_latest_run(spark, sf0001, warehouse=f"{scratch}/wh").collect()}
    assert set(report) == {"fred_cpi", "fred_permits", "zillow_zori", "bls_laus", "acs_estimates", "redfin"}
    store = Warehouse(spark, f"{scratch}/wh")
    for feed, row in report.items():
        assert row.inserted + row.updated == row.batch_rows
        table = store.table(refresh.FEEDS[feed].raw_table)
        before = spark.read.parquet(table.versions()[0].path).count()
        assert row.target_rows_after == before + row.inserted
    full = {r.feed: r.rows_upserted for r in refresh.ingest_all_feeds(spark, sf0001, warehouse=f"{scratch}/full").collect()}
    for feed, row in report.items():
        assert row.target_rows_after == full[feed]
    merged = store.read("REDFIN_RAW")
    direct = Warehouse(spark, f"{scratch}/full").read("REDFIN_RAW")
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0


def test_ingest_all_feeds_single_source_and_rerun(spark, sf0001, scratch):
    one = refresh.ingest_all_feeds(spark, sf0001, source="bls_laus", warehouse=f"{scratch}/wh").collect()
    assert [(r.feed, r.status) for r in one] == [("bls_laus", "succeeded")]
    first = Warehouse(spark, f"{scratch}/wh").read("BLS_LAUS_RAW")
    refresh.ingest_all_feeds(spark, sf0001, warehouse=f"{scratch}/wh").collect()
    again = Warehouse(spark, f"{scratch}/wh").read("BLS_LAUS_RAW")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
