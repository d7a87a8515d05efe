"""Feed decoders on small landed tables written by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from hearthlens.operators.matching import substring_matches
from hearthlens.plans import ingest, reports
from hearthlens.sources.landing import Landing

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 9, 2, 6, 0, tzinfo=UTC)
T1 = dt.datetime(2026, 10, 2, 6, 0, tzinfo=UTC)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def fred_table(spark, folder):
    # Made-up payloads: two landings of one series, one cut off.
    first = {"observations": [{"date": "2014-12-01", "value": "1"}, {"date": "2015-01-01", "value": "10"},
                              {"date": "2015-02-01", "value": "11"}, {"date": "2015-03-01", "value": "."}]}
    second = {"observations": [{"date": "2015-01-01", "value": "10"}, {"date": "2015-02-01", "value": "."},
                               {"date": "2015-03-01", "value": "13.5"}]}
    rows = [(1, "CPIRNT00SA", T0, json.dumps(first)), (2, "CPIRNT00SA", T1, json.dumps(second)),
            (3, "AAAPERMITS", T1, '{"observations": [{"date": "2015-01-01", "val')]
    write(spark, folder, "fred_payloads", rows, "payload_id long, series_id string, fetched_at timestamp, payload string")


def test_fred_last_landing_wins_and_dot_keeps_old_value(spark, scratch):
    fred_table(spark, scratch)
    out = {r.observation_date: r for r in ingest.ingest_fred_observations(spark, scratch).collect()}
    assert sorted(out) == [dt.date(2015, 1, 1), dt.date(2015, 2, 1), dt.date(2015, 3, 1)]
    assert out[dt.date(2015, 2, 1)].value == 11.0 and out[dt.date(2015, 2, 1)].loaded_at.replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert out[dt.date(2015, 3, 1)].value == 13.5
    assert {r.feed for r in out.values()} == {"fred_cpi"}
    rejected = [(r.landing_id, r.reason) for r in reports.rejected(Landing(spark, scratch), ("fred_payloads",)).collect()]
    assert rejected == [(3, "invalid_json")]


def test_fred_non_number_fails_the_job(spark, scratch):
    rows = [(1, "S", T0, json.dumps({"observations": [{"date": "2015-01-01", "value": "abc"}]}))]
    write(spark, scratch, "fred_payloads", rows, "payload_id long, series_id string, fetched_at timestamp, payload string")
    with pytest.raises(Exception, match="not a number"):
        ingest.ingest_fred_observations(spark, scratch).collect()


def bls_table(spark, folder):
    # Made-up responses: one success with an annual average and a dash, one failure.
    ok = {"status": "REQUEST_SUCCEEDED", "message": [], "Results": {"series": [
        {"seriesID": "LAUCN470370000000003", "data": [
            {"year": "2020", "period": "M13", "value": "7.9"},
            {"year": "2020", "period": "M02", "value": "-"},
            {"year": "2020", "period": "M01", "value": "3.1"},
            {"year": "2014", "period": "M12", "value": "3.0"}]},
        {"seriesID": "LAUCN470370000000005", "data": [{"year": "2020", "period": "M01", "value": "100"}]}]}}
    failed = {"status": "REQUEST_NOT_PROCESSED", "message": ["threshold reached"], "Results": {}}
    rows = [(10, T0, json.dumps(ok)), (11, T1, json.dumps(failed))]
    write(spark, folder, "bls_responses", rows, "response_id long, fetched_at timestamp, payload string")


def test_bls_monthly_periods_and_missing_values(spark, scratch):
    bls_table(spark, scratch)
    out = sorted((r.series_id[-2:], r.observation_date, r.value, r.unit) for r in ingest.ingest_bls_laus(spark, scratch).collect())
    assert out == [
        ("03", dt.date(2020, 1, 1), 3.1, "unemployment_rate"),
        ("03", dt.date(2020, 2, 1), None, "unemployment_rate"),
        ("05", dt.date(2020, 1, 1), 100.0, "unknown"),
    ]
    rejected = [(r.source_table, r.landing_id, r.reason) for r in reports.rejected(Landing(spark, scratch), ("bls_responses",)).collect()]
    assert rejected == [("bls_responses", 11, "request_failed")]


def acs_table(spark, folder):
    # Made-up survey payloads.
    good = [["B19013_001E", "B25064_001E", "NAME", "state", "county"], ["60000", "-666666666", "Example County, X", "10", "001"]]
    rows = [
        (1, 2020, "10", "001", T0, 200, json.dumps(good)),
        (2, 2020, "10", "002", T0, 503, None),
        (3, 2021, "10", "001", T0, 200, json.dumps([good[0]])),
        (4, 2024, "10", "001", T0, 200, json.dumps(good)),
    ]
    write(spark, folder, "acs_responses", rows,
          "response_id long, survey_year int, state_fips string, county_fips string, fetched_at timestamp, http_status int, payload string")


def test_acs_sentinels_and_absent_variables(spark, scratch):
    acs_table(spark, scratch)
    out = sorted((r.survey_year, r.variable_code, r.value, r.geography) for r in ingest.ingest_acs_estimates(spark, scratch).collect())
    assert out == [(2020, "B19013_001E", 60000.0, "Example County, X"), (2020, "B25064_001E", None, "Example County, X")]
    rejected = sorted((r.landing_id, r.reason) for r in reports.rejected(Landing(spark, scratch), ("acs_responses",)).collect())
    assert rejected == [(2, "http_error"), (3, "no_data_rows")]


def zori_tables(spark, folder):
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType()),
         T.StructField("region_id", T.LongType()), T.StructField("region_name", T.StringType()),
         T.StructField("metro", T.StringType()), T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
         T.StructField("rent_2014_12_31", T.DoubleType()), T.StructField("rent_2020_01_31", T.DoubleType()),
         T.StructField("rent_2020_02_29", T.DoubleType())]
    )
    rows = [
        ("old.csv", T0, 1, "02139", "Other, MA", "Other", "MA", 900.0, 1400.0, 1450.0),
        ("new.csv", T1, 1, "02139", None, "Other", "MA", 1100.0, 1500.0, None),
        ("new.csv", T1, 1, "02139", None, "Other", "MA", 1100.0, 1500.0, None),
        ("new.csv", T1, 2, "37201", "Example, TN", "Example", "TN", 2100.0, 2500.0, 2510.0),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/zori_wide.parquet")
    write(spark, folder, "tracked_zips", [("02139", 7, dt.date(2020, 1, 1), None)],
          "zip_code string, market_id long, added_on date, note string")


def test_zillow_allow_list_melt_and_file_order(spark, scratch):
    zori_tables(spark, scratch)
    out = sorted((r.region_id, r.region_name, r.observation_date, r.value, r.market_id, r.geography)
                 for r in ingest.ingest_zillow_zori(spark, scratch).collect())
    assert out == [
        ("1", "02139", dt.date(2020, 1, 31), 1500.0, 7, "Other, MA"),
        ("1", "02139", dt.date(2020, 2, 29), 1450.0, 7, "Other, MA"),
    ]
    long = reports.zori_long_all_zips(spark, scratch)
    assert long.count() == 3 + 2 + 3


def redfin_tables(spark, folder):
    cols = ["PERIOD_BEGIN", "REGION", "TABLE_ID", "PROPERTY_TYPE", "MEDIAN_SALE_PRICE", "MEDIAN_LIST_PRICE",
            "HOMES_SOLD", "INVENTORY", "MEDIAN_DOM", "AVG_SALE_TO_LIST", "source_file", "landed_at"]
    schema = T.StructType([T.StructField(c, T.LongType() if c == "TABLE_ID" else (T.TimestampType() if c == "landed_at" else T.StringType())) for c in cols])
    rows = [
        ("2020-01-01", "Nashville, TN metro area", 7, "All Residential", "300000", "310000", "2500", "NA", "45", "0.98", "a.tsv", T0),
        ("2020-01-01", "Nashville, TN metro area", 7, "Townhouse", "250000", "255000", "300", "900", "40", "0.99", "a.tsv", T0),
        ("2014-12-01", "Nashville, TN metro area", 7, "All Residential", "1", "1", "1", "1", "1", "1", "a.tsv", T0),
        ("2020-01-01", "Zip Code: 37201", 8, "All Residential", "1", "1", "1", "1", "1", "1", "a.tsv", T0),
        ("2020-01-01", None, 9, "All Residential", "1", "1", "1", "1", "1", "1", "a.tsv", T0),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/redfin_market_tracker.parquet")
    write(spark, folder, "markets", [(5, "Nashville, TN")], "market_id long, redfin_region_filter string")


def test_redfin_filters_and_keeps_null_metrics(spark, scratch):
    redfin_tables(spark, scratch)
    out = {r.metric_name: (r.value, r.unit) for r in ingest.ingest_redfin_tracker(spark, scratch).collect()}
    assert out == {
        "median_sale_price": (300000.0, "USD"), "median_list_price": (310000.0, "USD"), "homes_sold": (2500.0, "count"),
        "inventory": (None, "count"), "median_dom": (45.0, "days"), "avg_sale_to_list": (0.98, "ratio"),
    }


def test_tracker_rows_of_a_small_file_are_not_broadcast(spark, scratch, capsys):
    redfin_tables(spark, scratch)
    landing = Landing(spark, scratch)
    ingest.matched_tracker_rows(landing.table("redfin_market_tracker"), landing.markets).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [region" in plan and "BroadcastHashJoin [region" not in plan


def test_substring_matches_are_exact_and_case_sensitive(spark):
    texts = spark.createDataFrame([("Amber Corners, SY metro area",), ("amber corners, sy",), ("ab",), (None,)], "region string")
    patterns = spark.createDataFrame([(1, "Amber Corners, SY"), (2, "b"), (3, ""), (4, None)], "id long, f string")
    got = sorted((r.region, r.id) for r in substring_matches(texts, "region", patterns, "f").collect())
    assert got == [("Amber Corners, SY metro area", 1), ("Amber Corners, SY metro area", 2), ("ab", 2), ("amber corners, sy", 2)]
