"""Checks, freshness and properties of the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthlens.operators.quality import accepted_values_check, freshness_check, not_null_checks, unique_check
from hearthlens.plans import checks, marts, reports
from hearthlens.plans.staging import stg_zillow_zori
from hearthlens.plans import ingest
from hearthlens.sources.landing import Landing
from tests.frames import rows_of, spark_rows

UTC = dt.timezone.utc


def test_freshness_worked_case(spark):
    as_of = dt.datetime(2027, 1, 5, tzinfo=UTC)
    out = []
    for days in (35, 36, 61):
        loads = spark.createDataFrame([(as_of - dt.timedelta(days=days),)], "loaded_at timestamp")
        out.append(freshness_check(loads, "T", as_of, 35.0, 60.0).first().status)
    empty = spark.createDataFrame([], "loaded_at timestamp")
    assert out == ["pass", "warn", "error"]
    row = freshness_check(empty, "T", as_of, 35.0, 60.0).first()
    assert (row.max_loaded_at, row.age_days, row.status) == (None, None, "error")


def test_each_check_kind_fails_on_a_planted_fault(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "zzz")], "k long, v string")
    nn = not_null_checks(df, "m", ["k", "v"]).collect()
    assert [(r.column_name, r.failures, r.status) for r in nn] == [("k", 0, "pass"), ("v", 1, "fail")]
    av = accepted_values_check(df, "m", "v", ["a"]).first()
    assert (av.failures, av.status) == (1, "fail")
    un = unique_check(df, "m", ["k"]).first()
    assert (un.failures, un.status) == (1, "fail")


def test_declared_checks_are_45(spark, sf0001):
    report = checks.declared_checks_report(spark, sf0001).collect()
    assert len(report) == 45
    kinds = sorted({(r.kind, sum(1 for x in report if x.kind == r.kind)) for r in report})
    assert kinds == [("accepted_values", 4), ("not_null", 37), ("unique", 4)]
    assert all(r.status == "pass" for r in report if r.kind == "unique")


def test_validation_reports_every_required_column(spark, sf0001):
    rows = checks.validate_raw_observations(spark, sf0001).collect()
    per_feed = {}
    for r in rows:
        per_feed.setdefault(r.feed, []).append(r.column_name)
    assert per_feed["acs_estimates"][-1] == "survey_year" and len(per_feed["redfin"]) == 6
    assert all(r.passed == (r.null_count == 0) for r in rows)


def test_missing_value_tokens_count_known_tokens(spark, sf0001):
    out = {(r.feed, r.token): r.occurrences for r in reports.missing_value_tokens(spark, sf0001).collect()}
    assert all(v > 0 for v in out.values())
    assert {feed for feed, _ in out} <= {"fred", "bls", "acs", "zillow", "redfin"}
    assert ("redfin", "NA") in out and ("zillow", "null") in out


def test_approx_median_within_rank_bounds(spark, sf001):
    landing = Landing(spark, sf001)
    stg = stg_zillow_zori(ingest.zillow_rows(landing).drop(ingest.ORDER)).withColumn(
        "observation_date", F.trunc("observation_date", "month")
    )
    groups = stg.groupBy("market_id", "observation_date").agg(F.sort_array(F.collect_list("asking_rent_usd")).alias("v"))
    approx = {(r.market_id, r.observation_date): r.approx_median_rent for r in reports.approx_zip_rent_median(spark, sf001).collect()}
    for r in groups.collect():
        n = len(r.v)
        lo = max(1, int((n / 2 - 0.01 * n) // 1))
        hi = min(n, -int(-(n / 2 + 0.01 * n) // 1) + 1)
        assert r.v[lo - 1] <= approx[(r.market_id, r.observation_date)] <= r.v[hi - 1]


def test_market_alone_equals_market_among_others(spark, sf0001):
    landing = Landing(spark, sf0001)
    everyone = marts.marts_from_landing(landing).affordability
    first = landing.markets.orderBy("market_id").first().market_id

    class OneMarket(Landing):
        @property
        def markets(self):
            return super().markets.filter(F.col("market_id") == first)

    alone = marts.marts_from_landing(OneMarket(spark, sf0001)).affordability
    cols = everyone.columns
    assert rows_of(spark_rows(alone), cols) == rows_of(spark_rows(everyone.filter(F.col("market_id") == first)), cols)


def test_partition_count_changes_nothing(spark, sf0001):
    before = spark_rows(marts.marts_from_landing(Landing(spark, sf0001)).affordability)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = spark_rows(marts.marts_from_landing(Landing(spark, sf0001)).affordability)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    cols = list(before.columns)
    assert rows_of(before, cols) == rows_of(after, cols)
