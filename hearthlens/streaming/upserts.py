"""Streaming upserts into the raw tables, resumable after a stop.

Landed files, or folders of part files, are read as a file stream.  Every
micro-batch is decoded exactly as the batch ingest does and waits in an inbox;
a run merges its inbox once, into the same versioned raw tables.  The landing
order decides the winner per key, never the order of arrival, so merging rows
twice changes nothing and a new checkpoint on an old warehouse loses nothing.
The stream's own checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.operators.versioned import Warehouse
from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEEDS
from hearthlens.session import new_run_folder
from hearthlens.sources import fred
from hearthlens.streaming.inbox import Inbox, merge_landed

FRED_FEEDS = ("fred_cpi", "fred_permits")
QUARANTINE = "FRED_REJECTED_PAYLOADS"


def _stream(spark: SparkSession, folder: str, pattern: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def merge_waiting(warehouse: Warehouse, feed: str, inbox: Inbox) -> None:
    """Check and merge the micro-batches that wait in the inbox into the feed's raw table."""
    rows, last = inbox.waiting()
    if rows is None:
        return
    spec = FEEDS[feed]
    if not rows.isEmpty():
        ingest.validated_count(feed, rows)
    merge_landed(warehouse.table(spec.raw_table), warehouse.table(f"_landed_{spec.raw_table}"), rows, spec.keys)
    inbox.taken(last)


def merge_rejected(warehouse: Warehouse, inbox: Inbox) -> None:
    """Add the payloads that could not be parsed to those of earlier runs, each once."""
    bad, last = inbox.waiting()
    if bad is None:
        return
    table = warehouse.table(QUARANTINE)
    earlier = table.read()
    table.write((bad if earlier is None else earlier.unionByName(bad)).distinct())
    inbox.taken(last)


def stream_fred(
    spark: SparkSession, folder: str, warehouse: Warehouse, checkpoint: str,
    pattern: str = "fred_payloads*.parquet", files_per_batch: int = 1,
) -> DataFrame:
    """Run the payload stream to the end of the available files; return the raw rows."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{pattern}").schema
    stream = _stream(spark, folder, pattern, schema, files_per_batch)
    rejected = Inbox(warehouse, "fred_rejected", checkpoint)
    inboxes = {feed: Inbox(warehouse, feed, checkpoint) for feed in FRED_FEEDS}

    def receive(payloads: DataFrame, batch_id: int) -> None:
        bad = fred.parse_payloads(payloads).filter(~F.col("is_valid"))
        rejected.add(batch_id, bad.select("payload_id", "series_id", "fetched_at"))
        rows = ingest.fred_rows_from(payloads)
        for feed, inbox in inboxes.items():
            inbox.add(batch_id, rows.filter(F.col("feed") == feed).drop("feed"))

    _run(stream, receive, checkpoint)
    merge_rejected(warehouse, rejected)
    for feed, inbox in inboxes.items():
        merge_waiting(warehouse, feed, inbox)
    return fred_raw(warehouse)


def fred_raw(warehouse: Warehouse) -> DataFrame:
    parts = []
    for feed in FRED_FEEDS:
        df = warehouse.read(FEEDS[feed].raw_table)
        if df is not None:
            parts.append(df.select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def stream_fred_upserts(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None, checkpoint: str | None = None,
    pattern: str = "fred_payloads*.parquet", files_per_batch: int = 1,
) -> DataFrame:
    """Consume landed series payloads as a stream, upserting the CPI and permits raw tables."""
    root = warehouse or new_run_folder(spark, "stream-fred")
    store = Warehouse(spark, root)
    return stream_fred(spark, landing_dir, store, checkpoint or f"{root}/_checkpoint", pattern, files_per_batch)


def stream_tracker(
    spark: SparkSession, folder: str, markets: DataFrame, warehouse: Warehouse, checkpoint: str,
    pattern: str = "redfin_market_tracker*.parquet", files_per_batch: int = 1,
) -> DataFrame:
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{pattern}").schema
    stream = _stream(spark, folder, pattern, schema, files_per_batch)
    inbox = Inbox(warehouse, "redfin", checkpoint)
    _run(stream, lambda rows, batch_id: inbox.add(batch_id, ingest.redfin_rows_from(rows, markets)), checkpoint)
    merge_waiting(warehouse, "redfin", inbox)
    return warehouse.read(FEEDS["redfin"].raw_table)


def stream_tracker_upserts(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None, checkpoint: str | None = None,
    pattern: str = "redfin_market_tracker*.parquet", files_per_batch: int = 1,
) -> DataFrame:
    """Consume landed tracker rows as a stream, upserting the market-metrics raw table."""
    root = warehouse or new_run_folder(spark, "stream-tracker")
    store = Warehouse(spark, root)
    markets = spark.read.parquet(f"{landing_dir.rstrip('/')}/markets.parquet")
    return stream_tracker(spark, landing_dir, markets, store, checkpoint or f"{root}/_checkpoint", pattern, files_per_batch)

