"""Feed ingest: landed payloads and files to raw-table rows, last landing wins.

Each builder returns one row per upsert key, taken from the latest landing
that carries the key, plus a hidden ``_order`` struct holding that landing
order so that incremental and streaming merges can respect it.  With
``each_landing`` there is one row per key and landing time instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.operators.dedupe import keep_last
from hearthlens.operators.matching import substring_matches
from hearthlens.operators.upsert import upsert_into
from hearthlens.operators.versioned import Warehouse
from hearthlens.plans.feeds import FEEDS
from hearthlens.session import new_run_folder
from hearthlens.sources import acs, bls, fred, redfin, zillow
from hearthlens.sources.landing import Landing

DEFAULT_AS_OF = dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc)
# Every feed is read from this date on unless a job asks for more.
FIRST_OBSERVATION = dt.date(2015, 1, 1)
ORDER = "_order"


class EmptyFeedError(RuntimeError):
    """A geography filter left no rows."""


def _keys(keys: list[str], landing_time: str, each_landing: bool) -> list[str]:
    return [*keys, landing_time] if each_landing else keys


# --- monthly series -----------------------------------------------------------

def fred_rows(landing: Landing, start: dt.date = FIRST_OBSERVATION, each_landing: bool = False) -> DataFrame:
    return fred_rows_from(landing.table("fred_payloads"), start, each_landing)


def fred_rows_from(payloads: DataFrame, start: dt.date = FIRST_OBSERVATION, each_landing: bool = False) -> DataFrame:
    obs = fred.observations(payloads, start)
    obs = obs.withColumn(ORDER, F.struct("fetched_at", "payload_id", "position"))
    last = keep_last(
        obs.select("series_id", "observation_date", "value", "fetched_at", ORDER),
        _keys(["series_id", "observation_date"], "fetched_at", each_landing),
        [ORDER],
    )
    feed = fred.feed_of(F.col("series_id"))
    return last.select(
        feed.alias("feed"),
        "series_id",
        "observation_date",
        "value",
        F.lit("FRED").alias("source"),
        F.when(feed == "fred_cpi", F.lit("United States")).otherwise(F.lit("Metro area")).alias("geography"),
        F.lit("index").alias("unit"),
        F.lit(True).alias("is_seasonally_adjusted"),
        F.col("fetched_at").alias("loaded_at"),
        ORDER,
    )


# --- labour statistics --------------------------------------------------------

def bls_rows(landing: Landing, start: dt.date = FIRST_OBSERVATION, each_landing: bool = False) -> DataFrame:
    obs = bls.observations(landing.table("bls_responses"), start.year)
    obs = obs.withColumn(ORDER, F.struct("fetched_at", "response_id", "series_pos", "data_pos"))
    last = keep_last(
        obs.select("series_id", "observation_date", "value", "unit", "fetched_at", ORDER),
        _keys(["series_id", "observation_date"], "fetched_at", each_landing),
        [ORDER],
    )
    return last.select(
        "series_id",
        "observation_date",
        "value",
        F.lit("BLS").alias("source"),
        F.lit("County").alias("geography"),
        "unit",
        F.lit(False).alias("is_seasonally_adjusted"),
        F.col("fetched_at").alias("loaded_at"),
        ORDER,
    )


# --- annual survey ------------------------------------------------------------

def acs_rows(
    landing: Landing, as_of: dt.datetime = DEFAULT_AS_OF, start: dt.date = FIRST_OBSERVATION, each_landing: bool = False
) -> DataFrame:
    obs = acs.observations(landing.table("acs_responses"), start.year, acs.last_survey_year(as_of))
    obs = obs.withColumn(ORDER, F.struct("fetched_at", "response_id", "row_pos"))
    last = keep_last(
        obs.select(
            "survey_year", "geography", "variable_code", "variable_name", "value",
            "observation_date", "state_fips", "county_fips", "fetched_at", ORDER,
        ),
        _keys(["survey_year", "geography", "variable_code"], "fetched_at", each_landing),
        [ORDER],
    )
    return last.select(
        "survey_year",
        "geography",
        "variable_code",
        "variable_name",
        "value",
        "observation_date",
        "state_fips",
        "county_fips",
        F.lit("ACS 5-Year").alias("source"),
        F.lit("USD").alias("unit"),
        F.lit(False).alias("is_seasonally_adjusted"),
        F.col("fetched_at").alias("loaded_at"),
        ORDER,
    )


# --- ZIP asking rents ---------------------------------------------------------

def zillow_lines(landing: Landing, tracked_only: bool = True) -> DataFrame:
    """File lines tagged with the market of their ZIP; by default only those whose ZIP is on the allow-list."""
    allow = landing.tracked_zips.select(F.col("zip_code"), F.col("market_id"))
    wide = landing.table("zori_wide")
    return wide.join(allow, wide["region_name"] == allow["zip_code"], "inner" if tracked_only else "left").drop("zip_code")


def zillow_rows(
    landing: Landing, start: dt.date = FIRST_OBSERVATION, tracked_only: bool = True, each_landing: bool = False
) -> DataFrame:
    lines = zillow_lines(landing, tracked_only).withColumn(
        "geography", F.coalesce(F.col("metro"), F.concat_ws(", ", F.col("city"), F.col("state")))
    )
    ids = ["source_file", "landed_at", "region_id", "region_name", "market_id", "geography"]
    long = zillow.melt_months(lines, ids, start)
    long = long.withColumn(ORDER, F.struct("landed_at", "source_file"))
    last = keep_last(
        long.select("region_id", "observation_date", "value", "region_name", "market_id", "geography", "landed_at", ORDER),
        _keys(["region_id", "observation_date"], "landed_at", each_landing),
        [ORDER],
    )
    return last.select(
        F.col("region_id").cast("string").alias("region_id"),
        "region_name",
        "market_id",
        "observation_date",
        "value",
        F.lit("Zillow").alias("source"),
        "geography",
        F.lit("USD").alias("unit"),
        F.lit(True).alias("is_seasonally_adjusted"),
        F.col("landed_at").alias("loaded_at"),
        ORDER,
    )


# --- market tracker -----------------------------------------------------------

TRACKER_COLUMNS = ["period_begin", "table_id", "region", "property_type", "source_file", "landed_at"]


def tracker_rows(tracker: DataFrame, start: dt.date = FIRST_OBSERVATION) -> DataFrame:
    """All-residential rows from ``start`` on, with the needed columns only.

    A tracker table may lack some of the metric columns; the others are read.
    """
    rows = redfin.fold_case(tracker)
    rows = rows.select(*TRACKER_COLUMNS, *[column for _, column, _ in redfin.METRICS if column in rows.columns])
    return rows.filter(
        (F.col("property_type") == F.lit(redfin.ALL_RESIDENTIAL))
        & (F.col("period_begin") >= F.lit(start.isoformat()))
    )


def region_markets(rows: DataFrame, markets: DataFrame) -> DataFrame:
    """(region, market_id) for every region text containing a market's filter text.

    Joins with tracker rows hash this side.  Without the hint Spark broadcasts
    all rows of a small file, such as each micro-batch of a stream.
    """
    pairs = substring_matches(
        rows, "region", markets.select("market_id", "redfin_region_filter"), "redfin_region_filter"
    )
    return pairs.select("region", "market_id").hint("shuffle_hash")


def matched_tracker_rows(tracker: DataFrame, markets: DataFrame, start: dt.date = FIRST_OBSERVATION) -> DataFrame:
    rows = tracker_rows(tracker, start)
    return rows.join(region_markets(rows, markets), "region", "inner")


def redfin_rows(landing: Landing, start: dt.date = FIRST_OBSERVATION, each_landing: bool = False) -> DataFrame:
    return redfin_rows_from(landing.table("redfin_market_tracker"), landing.markets, start, each_landing)


def redfin_rows_from(
    tracker: DataFrame, markets: DataFrame, start: dt.date = FIRST_OBSERVATION, each_landing: bool = False
) -> DataFrame:
    rows = matched_tracker_rows(tracker, markets, start).withColumn(ORDER, F.struct("landed_at", "source_file"))
    metrics = [metric for metric in redfin.METRICS if metric[1] in rows.columns]
    if not metrics:
        raise ValueError("the tracker table has none of the metric columns")
    metric_columns = [column for _, column, _ in metrics]
    # Dedupe whole rows before melting: the six metrics of a row share its landing.
    last = keep_last(
        rows.select("market_id", "table_id", "period_begin", "region", "landed_at", ORDER, *metric_columns),
        _keys(["market_id", "table_id", "period_begin"], "landed_at", each_landing),
        [ORDER],
    )
    long = redfin.melt_metrics(last, ["market_id", "table_id", "period_begin", "region", "landed_at", ORDER], metrics)
    return long.select(
        "market_id",
        F.col("table_id").cast("string").alias("region_id"),
        F.to_date("period_begin").alias("observation_date"),
        "metric_name",
        "value",
        F.lit("Redfin").alias("source"),
        F.col("region").alias("geography"),
        "unit",
        F.lit(False).alias("is_seasonally_adjusted"),
        F.col("landed_at").alias("loaded_at"),
        ORDER,
    )


# --- feed registry ------------------------------------------------------------

def feed_rows(
    landing: Landing,
    feed: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    start: dt.date = FIRST_OBSERVATION,
    each_landing: bool = False,
) -> DataFrame:
    """Ingest output of one feed from ``start`` (a 1 January) on, with the hidden landing order column."""
    if feed in ("fred_cpi", "fred_permits"):
        return fred_rows(landing, start, each_landing).filter(F.col("feed") == feed).drop("feed")
    if feed == "zillow_zori":
        return zillow_rows(landing, start, each_landing=each_landing)
    if feed == "bls_laus":
        return bls_rows(landing, start, each_landing)
    if feed == "acs_estimates":
        return acs_rows(landing, as_of, start, each_landing)
    if feed == "redfin":
        return redfin_rows(landing, start, each_landing)
    raise ValueError(f"unknown feed {feed!r}")


# Feeds that a geography filter selects from; if it leaves no landed row, it is wrong.
FILTERED_FEEDS = ("zillow_zori", "redfin")


def filter_leaves_nothing(landing: Landing, feed: str) -> bool:
    """Whether no landed row of a filtered feed belongs to a tracked ZIP or market."""
    if feed == "zillow_zori":
        return zillow_lines(landing).isEmpty()
    return matched_tracker_rows(landing.table("redfin_market_tracker"), landing.markets).isEmpty()


def stage_batch(warehouse: Warehouse, feed: str, batch: DataFrame) -> DataFrame:
    """Write a decoded batch once (the action that surfaces extract errors); return it read back."""
    return warehouse.table(f"_incoming_{FEEDS[feed].raw_table}").write(batch)


def validated_count(feed: str, rows: DataFrame, landing: Landing | None = None) -> int:
    """The batch's row count; raises if a required column has NULLs or a filtered feed has no rows.

    With its ``landing``, a filtered feed may be empty as long as the filter leaves landed rows.
    """
    spec = FEEDS[feed]
    agg = rows.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required]
    ).first()
    bad = [c for c in spec.required if agg[c]]
    if bad:
        raise ValueError(f"{feed}: NULLs in required columns {bad}")
    if feed in FILTERED_FEEDS and not agg["_rows"] and (landing is None or filter_leaves_nothing(landing, feed)):
        raise EmptyFeedError(f"{feed}: the geography filter left no rows")
    return int(agg["_rows"])


# --- jobs ---------------------------------------------------------------------

def _load(landing: Landing, warehouse: str | None, feed: str, rows: DataFrame) -> DataFrame:
    """Stage, validate and upsert a feed's rows into its raw table (never deleting); returns the table."""
    store = Warehouse(landing.spark, warehouse or new_run_folder(landing.spark, "raw"))
    spec = FEEDS[feed]
    batch = stage_batch(store, feed, rows.drop(ORDER))
    validated_count(feed, batch, landing)
    return upsert_into(store.table(spec.raw_table), batch, spec.keys)


def ingest_fred_observations(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """CPI and permits raw rows, merged by series and date, newest landing winning.

    Upserts both raw tables and writes the unparseable payloads beside them.
    """
    folder = warehouse or new_run_folder(spark, "raw")
    landing = Landing(spark, landing_dir)
    rejected = fred.parse_payloads(landing.table("fred_payloads")).filter(~F.col("is_valid"))
    Warehouse(spark, folder).replace("FRED_REJECTED_PAYLOADS", rejected.select("payload_id", "series_id", "fetched_at"))
    rows = fred_rows(landing)
    parts = [
        _load(landing, folder, feed, rows.filter(F.col("feed") == feed).drop("feed")).select(F.lit(feed).alias("feed"), "*")
        for feed in ("fred_cpi", "fred_permits")
    ]
    return parts[0].unionByName(parts[1])


def ingest_bls_laus(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly labour raw rows per series and month, upserted into the raw table.

    Failed responses are written beside it, so that they can be requested again.
    """
    folder = warehouse or new_run_folder(spark, "raw")
    landing = Landing(spark, landing_dir)
    failed = bls.parse_responses(landing.table("bls_responses")).filter(~F.col("succeeded"))
    Warehouse(spark, folder).replace("BLS_FAILED_RESPONSES", failed.select("response_id", "fetched_at"))
    return _load(landing, folder, "bls_laus", bls_rows(landing))


def ingest_acs_estimates(
    spark: SparkSession, landing_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Survey raw rows per year, area and variable, upserted into the raw table."""
    landing = Landing(spark, landing_dir)
    return _load(landing, warehouse, "acs_estimates", acs_rows(landing, as_of))


def ingest_zillow_zori(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """ZIP rent raw rows for allow-listed ZIPs; fails when no line is on the list."""
    landing = Landing(spark, landing_dir)
    return _load(landing, warehouse, "zillow_zori", zillow_rows(landing))


def ingest_redfin_tracker(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Market-metric raw rows; fails when no tracker region matches a market."""
    landing = Landing(spark, landing_dir)
    return _load(landing, warehouse, "redfin", redfin_rows(landing))
