"""Pipeline jobs: feed ingest with upsert, incremental merge, backfills, the monthly
refresh with its report, and index restatements.

Raw tables and marts live in a warehouse folder of versioned Parquet tables
(see ``operators.versioned``).  Upserts are idempotent, so a job that stops
part-way can simply be run again on the same warehouse: feeds that were
already merged merge to the same rows, and the missing ones are added.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthlens.operators.upsert import merge, merge_counts, upsert_into
from hearthlens.operators.versioned import Warehouse
from hearthlens.plans import checks, ingest
from hearthlens.plans.feeds import FEED_ORDER, FEEDS, MART_FEEDS
from hearthlens.plans.marts import (
    DEFAULT_WEIGHTS,
    KEY,
    Marts,
    SPINE_START,
    affordability_index,
    marts_from_landing,
    monthly_housing_metrics,
    rent_burden,
    supply_demand,
)
from hearthlens.plans.staging import staging_from_raw
from hearthlens.session import new_run_folder
from hearthlens.sources.landing import Landing

log = logging.getLogger(__name__)

DEFAULT_AS_OF = ingest.DEFAULT_AS_OF
DEFAULT_CUTOFF = dt.datetime(2026, 11, 18, tzinfo=dt.timezone.utc)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_upserted", T.LongType()),
    ]
)

REFRESH_SCHEMA = "kind string, name string, status string, row_count long, failed_inputs string, reason string"
BACKFILL_START = dt.date(2014, 1, 1)


@dataclass(frozen=True)
class FeedOutcome:
    """What one feed loaded (distinct upsert keys), or why it was stopped."""

    feed: str
    rows: int | None = None
    reason: str | None = None

    @property
    def status(self) -> str:
        return "succeeded" if self.reason is None else "failed"


class LoadError(RuntimeError):
    """Writing a validated feed to its raw table failed; the job stops."""


def _batch(landing: Landing, feed: str, as_of: dt.datetime) -> DataFrame:
    return ingest.feed_rows(landing, feed, as_of).drop(ingest.ORDER)


def load_feeds(
    landing: Landing, warehouse: Warehouse, feeds: Sequence[str] = FEED_ORDER, as_of: dt.datetime = DEFAULT_AS_OF
) -> list[FeedOutcome]:
    """Ingest ``feeds`` and upsert each into its raw table.

    Each batch is decoded once and staged in the warehouse; validation and
    the merge read the staged copy, so the landed payloads are not decoded
    twice.  A feed whose extract or validation fails is reported failed and
    not loaded, so its table keeps its earlier rows; the others still run.  A
    failed load raises ``LoadError``.
    """
    outcomes = []
    for feed in feeds:
        spec = FEEDS[feed]
        try:
            batch = ingest.stage_batch(warehouse, feed, _batch(landing, feed, as_of))
            rows = ingest.validated_count(feed, batch, landing)
        except Exception as exc:  # an extract failure is reported and the job goes on
            log.warning("feed %s failed: %s", feed, exc)
            reason = next((line for line in str(exc).splitlines() if line.strip()), type(exc).__name__)
            outcomes.append(FeedOutcome(feed, reason=reason))
            continue
        try:
            upsert_into(warehouse.table(spec.raw_table), batch, spec.keys)
        except Exception as exc:
            raise LoadError(f"loading {feed} into {spec.raw_table} failed") from exc
        outcomes.append(FeedOutcome(feed, rows))
    return outcomes


def ingest_report(spark: SparkSession, outcomes: Sequence[FeedOutcome]) -> DataFrame:
    """One status row per feed."""
    return spark.createDataFrame([(o.feed, FEEDS[o.feed].raw_table, o.status, o.rows) for o in outcomes], STATUS_SCHEMA)


def ingest_all_feeds(
    spark: SparkSession,
    landing_dir: str,
    source: str | None = None,
    warehouse: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest and upsert all six feeds, or only ``source``; one status row per feed."""
    if source is not None and source not in FEEDS:
        raise ValueError(f"unknown feed {source!r}")
    store = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))
    feeds = FEED_ORDER if source is None else (source,)
    return ingest_report(spark, load_feeds(Landing(spark, landing_dir), store, feeds, as_of))


def read_raw(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The six raw tables of a warehouse, keyed by feed; a feed that never loaded has no rows."""
    raw = {}
    for feed in FEED_ORDER:
        df = warehouse.read(FEEDS[feed].raw_table)
        raw[feed] = df if df is not None else warehouse.spark.createDataFrame([], FEEDS[feed].schema)
    return raw


def merge_report(
    spark: SparkSession, landing: Landing, warehouse: Warehouse, cutoff: dt.datetime, as_of: dt.datetime
) -> DataFrame:
    """Build targets from landings before ``cutoff``, merge the later landings in, count."""
    earlier, later = landing.before(cutoff), landing.since(cutoff)
    reports = []
    for feed in FEED_ORDER:
        spec = FEEDS[feed]
        table = warehouse.table(spec.raw_table)
        target = table.read()
        if target is None:
            target = table.write(_batch(earlier, feed, as_of))
        batch = ingest.stage_batch(warehouse, feed, _batch(later, feed, as_of))
        merged = table.write(merge(target, batch, spec.keys))
        counts = merge_counts(target, batch, spec.keys, merged)
        reports.append(counts.select(F.lit(feed).alias("feed"), "*"))
    out = reports[0]
    for df in reports[1:]:
        out = out.unionByName(df)
    return out.select("feed", "batch_rows", "inserted", "updated", "target_rows_after")


def merge_latest_run(
    spark: SparkSession,
    landing_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    warehouse: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the landings from ``cutoff`` on into raw tables built from earlier ones."""
    store = Warehouse(spark, warehouse or new_run_folder(spark, "merge"))
    report = merge_report(spark, Landing(spark, landing_dir), store, cutoff, as_of)
    # The counts read versions that later writes leave in place, so one
    # written copy of the report is enough to cut its lineage.
    return store.replace("merge_report", report)


def refresh_outcome(spark: SparkSession, outcomes: Sequence[FeedOutcome], mart_rows: dict[str, int]) -> DataFrame:
    """One row per feed and per mart; a mart is stale if it uses a feed that failed."""
    failed = {o.feed for o in outcomes if o.status == "failed"}
    rows = [("feed", o.feed, o.status, o.rows, None, o.reason) for o in outcomes]
    for mart, count in mart_rows.items():
        stale = ",".join(sorted(failed.intersection(MART_FEEDS[mart])))
        rows.append(("mart", mart, "stale" if stale else "current", count, stale or None, None))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def refresh(landing: Landing, store: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF, start: dt.date = SPINE_START) -> None:
    """Ingest all feeds, rebuild the four marts, run the checks, and write all of it to ``store``.

    The monthly mart is written once and the other marts read it back;
    marts are rebuilt in full because index scores use the range of all
    months.  Marts of a feed that failed rest on its older rows; ``refresh_run_report``
    names them.  Check failures are written to their report and do not hold
    back the marts.
    """
    outcomes = load_feeds(landing, store, FEED_ORDER, as_of)
    store.replace("ingest_report", ingest_report(store.spark, outcomes))
    staging = staging_from_raw(read_raw(store), landing.markets)
    for name, view in staging.views().items():
        view.createOrReplaceTempView(name)
    monthly = store.replace("mart_monthly_housing_metrics", monthly_housing_metrics(staging, landing.markets, start, as_of))
    burden = store.replace("mart_rent_burden", rent_burden(monthly))
    supply = store.replace("mart_supply_demand", supply_demand(monthly))
    index = store.replace("mart_affordability_index", affordability_index(monthly, DEFAULT_WEIGHTS))
    written = dict(zip(MART_FEEDS, (monthly, burden, supply, index), strict=True))
    counts = {name: mart.count() for name, mart in written.items()}
    store.replace("refresh_run_report", refresh_outcome(store.spark, outcomes, counts))
    marts = Marts(monthly, burden, supply, index)
    store.replace("declared_checks_report", checks.declared_checks(staging, marts))
    store.replace("source_freshness", checks.freshness(read_raw(store), as_of))


def monthly_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = SPINE_START,
) -> DataFrame:
    """The scheduled job: refresh everything and return the affordability mart."""
    store = Warehouse(spark, warehouse or new_run_folder(spark, "refresh"))
    refresh(Landing(spark, landing_dir), store, as_of, start)
    return store.read("mart_affordability_index")


def refresh_run_report(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the monthly refresh; return what each feed loaded and which marts rest on old data."""
    store = Warehouse(spark, warehouse or new_run_folder(spark, "refresh"))
    refresh(Landing(spark, landing_dir), store, as_of)
    return store.read("refresh_run_report")


def backfill_history(
    spark: SparkSession,
    landing_dir: str,
    start: dt.date = BACKFILL_START,
    warehouse: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Add the observations from ``start`` (a 1 January) on to all raw tables; report what each feed gained.

    Only observations older than the usual first date are merged, so the rows
    from then on stay as they were, and a later ``start`` adds and deletes
    nothing.  Raw tables that ``warehouse`` lacks are built first.
    """
    store = Warehouse(spark, warehouse or new_run_folder(spark, "backfill"))
    landing = Landing(spark, landing_dir)
    missing = [feed for feed in FEED_ORDER if not store.table(FEEDS[feed].raw_table).exists()]
    for outcome in load_feeds(landing, store, missing, as_of):
        if outcome.reason:
            raise RuntimeError(f"{outcome.feed}: {outcome.reason}")
    report = []
    for feed in FEED_ORDER:
        spec = FEEDS[feed]
        table = store.table(spec.raw_table)
        rows = ingest.feed_rows(landing, feed, as_of, start).drop(ingest.ORDER)
        older = ingest.stage_batch(store, feed, rows.filter(F.col("observation_date") < F.lit(ingest.FIRST_OBSERVATION)))
        before = table.read()
        n_before = before.count()
        after = upsert_into(table, older, spec.keys) if ingest.validated_count(feed, older, landing) else before
        n_after, first = after.agg(F.count("*"), F.min("observation_date")).first()
        report.append((feed, n_before, n_after - n_before, n_after, first))
    return spark.createDataFrame(
        report, "feed string, rows_before long, rows_added long, rows_after long, first_observation_date date"
    )


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Index per market and month before and after, and whether it changed."""
    before = old.select(*KEY, F.col("affordability_index").alias("old_index"))
    after = new.select(*KEY, F.col("affordability_index").alias("new_index"))
    both = before.join(after, KEY, "full_outer")
    return both.select(*KEY, "old_index", "new_index", (~F.col("old_index").eqNullSafe(F.col("new_index"))).alias("changed"))


def affordability_restatements(
    spark: SparkSession,
    landing_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """How past index values changed between the run before ``cutoff`` and now."""
    landing = Landing(spark, landing_dir)
    old = marts_from_landing(landing.before(cutoff), as_of=cutoff).affordability
    new = marts_from_landing(landing, as_of=as_of).affordability
    return restatements(old, new)
