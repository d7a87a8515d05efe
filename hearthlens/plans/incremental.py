"""Monthly ingest that decodes only the landings that no earlier run has merged.

A record beside each raw table lists the landings that the table holds.  A run
takes what is missing from it, late landings included, and merges by landing
time, so a late landing never replaces a newer value and the tables end up as
if everything had been ingested at once.  The record is written after the
merge: what a stopped run has merged but not recorded is merged again by the
next one, which changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.operators.versioned import Warehouse
from hearthlens.plans import ingest
from hearthlens.plans.feeds import FEED_ORDER, FEEDS
from hearthlens.session import new_run_folder
from hearthlens.sources import fred
from hearthlens.sources.landing import LANDING_TIME, Landing
from hearthlens.streaming.inbox import merge_landed

log = logging.getLogger(__name__)

# The table that each feed lands in, and the column that identifies a landing there.
LANDINGS = {
    "fred_cpi": ("fred_payloads", "payload_id"),
    "fred_permits": ("fred_payloads", "payload_id"),
    "zillow_zori": ("zori_wide", "source_file"),
    "bls_laus": ("bls_responses", "response_id"),
    "acs_estimates": ("acs_responses", "response_id"),
    "redfin": ("redfin_market_tracker", "source_file"),
}

REPORT = "run_month date, feed string, landings long, rows_inserted long, rows_revised long, table_rows long"


def _landed(landing: Landing, feed: str, until: dt.datetime) -> DataFrame:
    """The feed's landed rows from before ``until``."""
    name, _ = LANDINGS[feed]
    rows = landing.table(name).where(F.col(LANDING_TIME[name]) < F.lit(until).cast("timestamp"))
    return rows.where(fred.feed_of(F.col("series_id")) == feed) if name == "fred_payloads" else rows


def _changes(before: DataFrame | None, after: DataFrame, keys: tuple[str, ...]) -> tuple[int, int, int]:
    """(new keys, keys with another value, rows) of a table after a merge."""
    if before is None:
        n = after.count()
        return n, 0, n
    old = before.select(*keys, F.struct("value").alias("old"))
    revised = F.col("old").isNotNull() & ~F.col("old.value").eqNullSafe(F.col("value"))
    both = after.join(old, list(keys), "left")
    return tuple(both.agg(F.count_if(F.col("old").isNull()), F.count_if(revised), F.count("*")).first())


def ingest_new_landings(
    landing: Landing, store: Warehouse, feed: str, until: dt.datetime, as_of: dt.datetime = ingest.DEFAULT_AS_OF
) -> tuple[int, int, int, int]:
    """Merge the feed's landings from before ``until`` that its raw table lacks.

    Returns the landings taken, the keys inserted, the keys whose value
    changed, and the table's rows.  Ids and times alone are read to find what
    is new; payloads are read from the earliest new landing on.
    """
    (name, landing_id), spec = LANDINGS[feed], FEEDS[feed]
    landed_at = LANDING_TIME[name]
    table, record = store.table(spec.raw_table), store.table(f"_merged_{spec.raw_table}")
    landed, merged, before = _landed(landing, feed, until), record.read_all(), table.read()
    new = landed.select(landing_id, landed_at).distinct()
    if merged is not None:
        new = new.join(merged, [landing_id, landed_at], "left_anti")
    new = store.replace(f"_taken_{spec.raw_table}", new)
    n, n_files, first = new.agg(F.count("*"), F.count_distinct(landing_id), F.min(F.unix_micros(landed_at))).first()
    if not n:
        return 0, 0, 0, before.count() if before is not None else 0
    rows = landed.where(F.col(landed_at) >= F.timestamp_micros(F.lit(first))).join(new, [landing_id, landed_at], "left_semi")
    taken = landing.with_table(name, rows)
    batch = ingest.stage_batch(store, feed, ingest.feed_rows(taken, feed, as_of))
    ingest.validated_count(feed, batch, taken)
    merge_landed(table, store.table(f"_landed_{spec.raw_table}"), batch, spec.keys)
    record.write(new)
    return n_files, *_changes(before, table.read(), spec.keys)


def _month(time: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.to_date(F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month"))


def landing_months(landing: Landing) -> list[dt.date]:
    """The months in which any feed landed something, in order."""
    times = [landing.table(name).select(_month(F.col(time)).alias("month")).distinct() for name, time in LANDING_TIME.items()]
    months = times[0]
    for more in times[1:]:
        months = months.union(more)
    return [row.month for row in months.where("month is not null").distinct().orderBy("month").collect()]


def run_month(landing: Landing, store: Warehouse, month: dt.date, as_of: dt.datetime = ingest.DEFAULT_AS_OF) -> list[tuple]:
    """The ingest run at the end of ``month``: one report row for each feed.

    A feed that fails holds back none of the others; the run raises after
    them, and the feed's landings are left to the next run.
    """
    until = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    report, failed = [], {}
    for feed in FEED_ORDER:
        try:
            report.append((month, feed, *ingest_new_landings(landing, store, feed, until, as_of)))
        except Exception as exc:
            log.warning("feed %s failed in the run of %s: %s", feed, month, exc)
            failed[feed] = exc
    if failed:
        raise RuntimeError(f"run of {month}: {', '.join(failed)} failed") from next(iter(failed.values()))
    return report


def incremental_ingest_runs(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None, as_of: dt.datetime = ingest.DEFAULT_AS_OF
) -> DataFrame:
    """Run the monthly ingest for every month with landings; one row for each run and feed.

    On a warehouse that has seen some of the landings only the others are taken.
    """
    landing, store = Landing(spark, landing_dir), Warehouse(spark, warehouse or new_run_folder(spark, "incremental"))
    report = [row for month in landing_months(landing) for row in run_month(landing, store, month, as_of)]
    return spark.createDataFrame(report, REPORT)
