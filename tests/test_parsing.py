"""Strict and lenient number parsing, and matching without patterns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthlens.functions.parsing import lenient_double, strict_double
from hearthlens.operators.matching import substring_matches
from hearthlens.sources import fred


@pytest.mark.parametrize("text", ["1d", "NaN", "Infinity", "1,5", "0x1", ""])
def test_only_plain_numbers_pass(spark, text):
    row = spark.createDataFrame([(text,)], "t string")
    assert row.select(lenient_double(F.col("t")).alias("v")).first().v is None
    with pytest.raises(Exception, match="not a number"):
        row.select(strict_double(F.col("t"))).collect()


def test_plain_numbers_are_read(spark):
    rows = spark.createDataFrame([("-1.5",), (" 2 ",), (".5",), ("3e2",), ("4.",), (None,)], "t string")
    assert [r.v for r in rows.select(strict_double(F.col("t")).alias("v")).collect()] == [-1.5, 2.0, 0.5, 300.0, 4.0, None]


def test_a_null_observation_stops_the_job_and_a_withdrawn_one_is_dropped(spark):
    # Made-up payloads.
    payload = '{"observations": [{"date": "2020-01-01", "value": %s}]}'
    frame = lambda value: spark.sql("select 1L payload_id, 'X' series_id, timestamp '2026-01-01' fetched_at").withColumn("payload", F.lit(payload % value))
    assert fred.observations(frame('"."')).count() == 0
    with pytest.raises(Exception, match="not a number"):
        fred.observations(frame("null")).collect()


def test_no_usable_patterns_match_nothing(spark):
    texts = spark.createDataFrame([("abc",)], "region string")
    patterns = spark.createDataFrame([(1, None), (2, "")], "market_id long, pattern string")
    found = substring_matches(texts, "region", patterns, "pattern")
    assert found.columns == ["region", "market_id", "pattern"] and found.count() == 0
