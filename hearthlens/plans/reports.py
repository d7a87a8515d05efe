"""Reports over the marts and the landed feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlens.functions.numeric import ratio, round_half_up
from hearthlens.operators.calendar import month_spine
from hearthlens.operators.dedupe import keep_last
from hearthlens.operators.reshape import melt
from hearthlens.operators.timeseries import forward_fill, trailing_sum
from hearthlens.plans import ingest
from hearthlens.plans.marts import KEY, MONTHLY_COLUMNS, SPINE_START, Marts, approx_zip_median_rent, permits_by_month
from hearthlens.plans.serving import load_marts
from hearthlens.plans.staging import staging_from_landing, stg_zillow_zori
from hearthlens.sources import acs, bls, fred, redfin, zillow
from hearthlens.sources.landing import Landing

# --- rent burden ------------------------------------------------------------------


def burdened(burden: DataFrame) -> DataFrame:
    return burden.filter(F.col("is_above_30_pct_threshold")).select(*KEY, "rent_burden_pct")


def burdened_months(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Months whose annualised rent exceeded 30% of income, per market."""
    return burdened(load_marts(spark, landing_dir, warehouse).rent_burden)


def burden_share(burden: DataFrame) -> DataFrame:
    stats = burden.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("burden_months"),
        F.count_if(F.col("is_above_30_pct_threshold")).alias("months_above"),
        F.min("observation_date").alias("first_month"),
        F.max("observation_date").alias("last_month"),
    )
    return stats.select(
        "market_id", "burden_months", "months_above",
        (F.col("months_above") / F.col("burden_months")).alias("share_above"),
        "first_month", "last_month",
    )


def burden_share_by_market(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per market: measured months, months above the threshold, their share and span."""
    return burden_share(load_marts(spark, landing_dir, warehouse).rent_burden)


# --- supply per household ---------------------------------------------------------


def household_counts(responses: DataFrame, markets: DataFrame, last_year: int = acs.LAST_PUBLISHED_YEAR) -> DataFrame:
    """(market_id, survey_year, households): the latest landed count, NULL if that one is missing."""
    landed = acs.observations(responses, last_year=last_year, variables=acs.HOUSEHOLDS).withColumn(
        "area", F.concat("state_fips", "county_fips")
    )
    last = keep_last(landed, ["survey_year", "area"], ["fetched_at", "response_id", "row_pos"])
    return last.join(markets.select("market_id", F.col("county_fips").alias("area")), "area").select(
        "market_id", "survey_year", F.col("value").alias("households")
    )


def permits_per_household(permits: DataFrame, households: DataFrame) -> DataFrame:
    """Permits per thousand households in the months of each survey year; months without either are left out."""
    month = F.col("observation_date")
    counted = permits.filter(F.col("metro_permit_count").isNotNull()).withColumn("survey_year", F.year(month))
    return counted.join(households.filter(F.col("households").isNotNull()), ["market_id", "survey_year"]).select(
        *KEY,
        "metro_permit_count",
        "households",
        (F.month(month) != 1).alias("households_is_forward_filled"),
        round_half_up(ratio(F.col("metro_permit_count"), F.col("households")) * F.lit(1000.0), 4).alias("permits_per_thousand"),
    )


def permits_per_thousand_households(
    spark: SparkSession, landing_dir: str, start: dt.date = SPINE_START, as_of: dt.datetime = ingest.DEFAULT_AS_OF
) -> DataFrame:
    """Monthly building permits per thousand households, a supply measure independent of the labour force."""
    landing = Landing(spark, landing_dir)
    spine = month_spine(landing.markets.select("market_id"), start, as_of)
    permits = spine.join(permits_by_month(staging_from_landing(landing).fred_permits), KEY)
    households = household_counts(landing.table("household_responses"), landing.markets, acs.last_survey_year(as_of))
    return permits_per_household(permits, households)


# --- what leads rent --------------------------------------------------------------

RENT_DRIVERS = {"permits": "permit_growth_3m_pct", "labor_force": "labor_force_growth_3m_pct"}
LONGEST_LEAD = 12


def rent_leads(supply_demand: DataFrame, longest: int = LONGEST_LEAD) -> DataFrame:
    """Correlation of rent growth with each driver's growth 0 to ``longest`` months earlier, per market.

    The strongest lead has the greatest absolute correlation, the shortest of
    equal ones.  Fewer than three pairs, or a side that never changes, give no
    correlation.
    """
    named = F.array(*[F.struct(F.lit(name).alias("driver"), F.col(column).alias("driver_growth")) for name, column in RENT_DRIVERS.items()])
    lead = F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lead_months")
    earlier = supply_demand.select(*KEY, F.inline(named)).filter(F.col("driver_growth").isNotNull()).select("*", lead)
    earlier = earlier.withColumn("observation_date", F.add_months("observation_date", F.col("lead_months")))
    rent = supply_demand.filter(F.col("rent_growth_3m_pct").isNotNull()).select(*KEY, F.col("rent_growth_3m_pct").alias("rent_growth"))
    cell = ["market_id", "driver", "lead_months"]
    varies = (F.min("rent_growth") < F.max("rent_growth")) & (F.min("driver_growth") < F.max("driver_growth"))
    # Spark's corr fails the job on a side without variance.
    correlation = ratio(
        F.covar_pop("rent_growth", "driver_growth"), F.stddev_pop("rent_growth") * F.stddev_pop("driver_growth")
    )
    measured = earlier.join(rent, KEY).groupBy(*cell).agg(
        F.count("*").alias("pairs"),
        F.when((F.count("*") >= 3) & varies, round_half_up(correlation, 4)).alias("correlation"),
    )
    drivers = F.explode(F.array(*map(F.lit, RENT_DRIVERS))).alias("driver")
    cells = supply_demand.select("market_id").distinct().select("market_id", drivers).select("*", lead)
    strongest = Window.partitionBy("market_id", "driver").orderBy(F.abs("correlation").desc_nulls_last(), "lead_months")
    return cells.join(measured, cell, "left").select(
        *cell,
        F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"),
        "correlation",
        ((F.row_number().over(strongest) == 1) & F.col("correlation").isNotNull()).alias("is_strongest"),
    )


def rent_lead_indicators(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Whether permit growth or labour-force growth leads rent growth, and by how many months."""
    return rent_leads(load_marts(spark, landing_dir, warehouse).supply_demand)


# --- ranking and coverage -------------------------------------------------------


def ranking(marts: Marts, markets: DataFrame) -> DataFrame:
    """Markets by latest non-NULL index; ties share a rank and the next is skipped.

    rank = 1 + number of markets with a strictly higher index.  The index is
    rounded to one decimal, so it takes a bounded number of distinct values
    (1,001 between 0 and 100); ranks are computed over that small table of
    distinct values and joined back, rather than by one global window over
    all markets.
    """
    latest = (
        marts.affordability.filter(F.col("affordability_index").isNotNull())
        .groupBy("market_id")
        .agg(
            F.max("observation_date").alias("as_of_month"),
            F.max_by(F.struct("affordability_index", "rent_burden_pct"), F.col("observation_date")).alias("_row"),
        )
        .select("market_id", "as_of_month", "_row.affordability_index", "_row.rent_burden_pct")
    )
    per_value = latest.groupBy("affordability_index").agg(F.count(F.lit(1)).alias("_n"))
    higher_first = Window.orderBy(F.col("affordability_index").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = per_value.select(
        "affordability_index",
        (F.lit(1) + F.coalesce(F.sum("_n").over(higher_first), F.lit(0))).cast("int").alias("affordability_rank"),
    )
    names = markets.select("market_id", "market_name")
    return latest.join(F.broadcast(ranks), "affordability_index").join(names, "market_id", "left").select(
        "market_id", "market_name", "as_of_month", "affordability_index", "rent_burden_pct", "affordability_rank"
    )


def market_affordability_ranking(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Markets ranked by their latest affordability index, least affordable first."""
    return ranking(load_marts(spark, landing_dir, warehouse), Landing(spark, landing_dir).markets)


def coverage(monthly: DataFrame) -> DataFrame:
    rent = F.col("zip_median_asking_rent_usd")
    return monthly.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("spine_months"),
        F.count(rent).alias("rent_months"),
        F.count("county_median_household_income").alias("income_months"),
        F.count("metro_permit_count").alias("permit_months"),
        F.count("county_labor_force_count").alias("labor_force_months"),
        F.count("metro_median_sale_price").alias("sale_price_months"),
        F.count("national_cpi_index").alias("cpi_months"),
        F.min(F.when(rent.isNotNull(), F.col("observation_date"))).alias("first_rent_month"),
        F.max(F.when(rent.isNotNull(), F.col("observation_date"))).alias("last_rent_month"),
    )


def market_coverage_report(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per market, spine months carrying each core series, and the rent span."""
    return coverage(load_marts(spark, landing_dir, warehouse).monthly)


# --- monthly series helpers -------------------------------------------------------

FILLED = (
    "zip_median_asking_rent_usd",
    "county_median_household_income",
    "metro_permit_count",
    "county_labor_force_count",
    "national_cpi_index",
    "metro_median_sale_price",
)


def filled(monthly: DataFrame) -> DataFrame:
    market = ["market_id"]
    return monthly.select(*KEY, *[forward_fill(F.col(c), market).alias(f"{c}_filled") for c in FILLED])


def forward_fill_metrics(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Core monthly series with the last known value carried over empty months."""
    return filled(load_marts(spark, landing_dir, warehouse).monthly)


def prior_year(monthly: DataFrame) -> DataFrame:
    rows = monthly.filter(F.col("zip_median_asking_rent_usd").isNotNull()).select(
        *KEY, F.col("zip_median_asking_rent_usd").alias("rent")
    )
    earlier = monthly.select(
        "market_id",
        F.add_months("observation_date", 12).alias("observation_date"),
        F.col("zip_median_asking_rent_usd").alias("prior_year_rent"),
    )
    out = rows.join(earlier, KEY, "left")
    yoy = F.when(F.col("prior_year_rent") != 0, (F.col("rent") - F.col("prior_year_rent")) / F.col("prior_year_rent") * F.lit(100.0))
    return out.select(*KEY, "rent", "prior_year_rent", yoy.alias("yoy_pct"))


def same_month_last_year_rent(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Median rent against the same calendar month a year earlier."""
    return prior_year(load_marts(spark, landing_dir, warehouse).monthly_with("zillow_zori"))


def trailing_permits(monthly: DataFrame, rows: int = 12) -> DataFrame:
    reported = monthly.filter(F.col("metro_permit_count").isNotNull()).select(*KEY, "metro_permit_count")
    total, used = trailing_sum(F.col("metro_permit_count"), rows, ["market_id"])
    return reported.select(*KEY, total.alias("permits_trailing_12"), used.cast("int").alias("values_used"))


def trailing_12m_permits(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sum of the latest twelve reported permit values at every reporting month."""
    return trailing_permits(load_marts(spark, landing_dir, warehouse).monthly_with("fred_permits"))


MONTHLY_METRICS = [c for c in MONTHLY_COLUMNS if c not in ("market_id", "observation_date", "county_acs_is_forward_filled", "zip_count")]


def latest_values(monthly: DataFrame) -> DataFrame:
    long = melt(monthly, KEY, [(F.lit(c), F.col(c)) for c in MONTHLY_METRICS], ("metric", "value"))
    long = long.filter(F.col("value").isNotNull())
    return (
        long.groupBy("market_id", "metric")
        .agg(F.max_by(F.struct("observation_date", "value"), F.col("observation_date")).alias("_l"))
        .select("market_id", "metric", "_l.observation_date", "_l.value")
    )


def latest_nonnull_metrics(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per market and metric, the latest month with a value and that value."""
    return latest_values(load_marts(spark, landing_dir, warehouse).monthly)


# --- landed-feed reports ------------------------------------------------------------


def revisions(payloads: DataFrame, start: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Series values that changed across landings, with first and final values.

    A window per (series, date) orders one key's landings, which grow with the
    number of fetches, not with the number of series.
    """
    obs = fred.observations(payloads, start).withColumn("_order", F.struct("fetched_at", "payload_id", "position"))
    key = ["series_id", "observation_date"]
    w = Window.partitionBy(*key).orderBy("_order")
    changed = obs.select(
        *key, "value", "fetched_at", "_order",
        (F.lag("value").over(w) != F.col("value")).alias("_changed"),
    )
    stats = changed.groupBy(*key).agg(
        F.count_if(F.col("_changed")).cast("int").alias("revisions"),
        F.min_by(F.struct("value", "fetched_at"), F.col("_order")).alias("_first"),
        F.max_by(F.struct("value", "fetched_at"), F.col("_order")).alias("_final"),
    )
    return stats.filter(F.col("revisions") >= 1).select(
        *key, "revisions",
        F.col("_first.value").alias("first_value"), F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_final.value").alias("final_value"), F.col("_final.fetched_at").alias("final_fetched_at"),
    )


def fred_revision_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly-series values revised across successive landings."""
    return revisions(Landing(spark, landing_dir).table("fred_payloads"))


def approx_zip_rent_median(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median ZIP rent per market and month, exact ZIP count."""
    landing = Landing(spark, landing_dir)
    stg = stg_zillow_zori(ingest.zillow_rows(landing).drop(ingest.ORDER))
    return approx_zip_median_rent(stg)


def _token_counts(df: DataFrame, feed: str, tokens: dict[str, object]) -> DataFrame:
    """Count rows per token condition over ``df``; only tokens that occur."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in tokens.items()])
    cells = [F.struct(F.lit(name).alias("token"), F.col(f"`{name}`").alias("occurrences")) for name in tokens]
    out = agg.select(F.lit(feed).alias("feed"), F.inline(F.array(*cells)))
    return out.filter(F.col("occurrences") > 0)


def missing_tokens(landing: Landing) -> DataFrame:
    fred_obs = fred.raw_observations(landing.table("fred_payloads"))
    fred_counts = _token_counts(fred_obs, "fred", {".": F.col("value_text") == "."})

    bls_items = bls.data_items(landing.table("bls_responses"))
    v = F.col("value_text")
    bls_counts = _token_counts(bls_items, "bls", {"-": v == "-", "empty": v == ""})

    cells = acs.data_cells(landing.table("acs_responses"))
    numeric = v.try_cast("double").isNotNull()
    acs_counts = _token_counts(
        cells,
        "acs",
        {
            "-666666666": v == "-666666666",
            "-1": v == "-1",
            "null": v.isNull(),
            "non_numeric": v.isNotNull() & ~v.isin("-666666666", "-1") & ~numeric,
        },
    )

    wide = landing.table("zori_wide")
    months = zillow.month_columns(wide.columns)
    nulls = sum((F.col(c).isNull().cast("long") for c, _ in months), F.lit(0).cast("long"))
    zillow_counts = wide.agg(F.sum(nulls).alias("occurrences")).select(
        F.lit("zillow").alias("feed"), F.lit("null").alias("token"), F.coalesce("occurrences", F.lit(0)).alias("occurrences")
    ).filter(F.col("occurrences") > 0)

    tracker = redfin.fold_case(landing.table("redfin_market_tracker"))
    metric_cols = [column for _, column, _ in redfin.METRICS]
    counts = {
        "null": [F.count_if(F.col(c).isNull()) for c in metric_cols],
        "empty": [F.count_if(F.col(c) == "") for c in metric_cols],
        "NA": [F.count_if(F.col(c) == "NA") for c in metric_cols],
    }
    agg = tracker.agg(*[sum(parts[1:], parts[0]).alias(n) for n, parts in counts.items()])
    redfin_counts = agg.select(
        F.lit("redfin").alias("feed"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("token"), F.col(f"`{n}`").alias("occurrences")) for n in counts])),
    ).filter(F.col("occurrences") > 0)
    return fred_counts.unionByName(bls_counts).unionByName(acs_counts).unionByName(zillow_counts).unionByName(redfin_counts)


def missing_value_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing-value tokens each feed delivers, before they are dropped or nulled."""
    return missing_tokens(Landing(spark, landing_dir))


def zori_long(wide: DataFrame) -> DataFrame:
    """Every line's month cells with a value, all ZIPs and all months; repeats once."""
    lines = wide.dropDuplicates(["source_file", "region_id"])
    long = zillow.melt_months(
        lines.withColumn("zip_code", F.col("region_name")), ["source_file", "region_id", "zip_code", "metro"], None
    )
    return long.select("source_file", "region_id", "zip_code", "metro", "observation_date", "value")


def zori_long_all_zips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full long form of the landed wide rent files."""
    return zori_long(Landing(spark, landing_dir).table("zori_wide"))


def tracker_long(tracker: DataFrame) -> DataFrame:
    """Every tracker row and metric, values as numbers, NULLs kept; repeats once."""
    rows = redfin.fold_case(tracker).dropDuplicates(["source_file", "table_id", "property_type", "period_begin"])
    metrics = [(name, name, None) for name in redfin.ALL_METRICS]
    long = redfin.melt_metrics(
        rows, ["source_file", "table_id", "property_type", "period_begin", "region_type", "region"], metrics, with_unit=False
    )
    return long.select(
        "source_file", "table_id", "property_type",
        F.to_date("period_begin").alias("observation_date"),
        F.col("metric_name").alias("metric"),
        "region_type", "region", "value",
    )


def redfin_long_all_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full long form of the market-tracker files."""
    return tracker_long(Landing(spark, landing_dir).table("redfin_market_tracker"))


def allow_list_delivery(tracked_zips: DataFrame, wide: DataFrame) -> DataFrame:
    """Per market: tracked ZIPs, those delivering rent in the newest file, the rest."""
    newest = wide.agg(F.max_by("source_file", "landed_at").alias("source_file"))
    months = [c for c, _ in zillow.month_columns(wide.columns)]
    has_value = F.coalesce(*[F.col(c) for c in months]).isNotNull() if months else F.lit(False)
    delivering_lines = (
        wide.join(F.broadcast(newest), "source_file", "left_semi")
        .filter(has_value)
        .select(F.col("region_name").alias("zip_code"))
        .distinct()
    )
    tracked = tracked_zips.select("market_id", "zip_code").distinct()
    flagged = tracked.join(delivering_lines.withColumn("_delivers", F.lit(1)), "zip_code", "left")
    stats = flagged.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("tracked"), F.count("_delivers").alias("delivering")
    )
    return stats.select("market_id", "tracked", "delivering", (F.col("tracked") - F.col("delivering")).alias("missing"))


def allow_list_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many allow-listed ZIPs per market deliver rent in the newest landed file."""
    landing = Landing(spark, landing_dir)
    return allow_list_delivery(landing.tracked_zips, landing.table("zori_wide"))


def rejected(landing: Landing, tables=("fred_payloads", "bls_responses", "acs_responses")) -> DataFrame:
    """Landings that yield no rows, from the named landing tables."""
    parts = [_REJECTIONS[name](landing) for name in tables]
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def _fred_rejected(landing: Landing) -> DataFrame:
    return fred.parse_payloads(landing.table("fred_payloads")).filter(~F.col("is_valid")).select(
        F.lit("fred_payloads").alias("source_table"), F.col("payload_id").alias("landing_id"), "fetched_at",
        F.lit("invalid_json").alias("reason"),
    )


def _bls_rejected(landing: Landing) -> DataFrame:
    return bls.parse_responses(landing.table("bls_responses")).filter(~F.col("succeeded")).select(
        F.lit("bls_responses").alias("source_table"), F.col("response_id").alias("landing_id"), "fetched_at",
        F.lit("request_failed").alias("reason"),
    )


def _acs_rejected(landing: Landing) -> DataFrame:
    parsed = acs.parse_responses(landing.table("acs_responses"))
    http_error = (F.col("http_status") != 200) | F.col("payload").isNull()
    reason = F.when(http_error, F.lit("http_error")).when(~F.col("has_rows"), F.lit("no_data_rows"))
    return parsed.select(
        F.lit("acs_responses").alias("source_table"), F.col("response_id").alias("landing_id"), "fetched_at",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


_REJECTIONS = {"fred_payloads": _fred_rejected, "bls_responses": _bls_rejected, "acs_responses": _acs_rejected}


def rejected_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed responses that yield no rows, with the reason, for retry."""
    return rejected(Landing(spark, landing_dir))

