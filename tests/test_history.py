"""The history of raw values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthlens.plans import history
from hearthlens.plans.ingest import feed_rows
from hearthlens.plans.refresh import DEFAULT_CUTOFF
from hearthlens.sources.landing import Landing

JUNE = dt.date(2026, 6, 1)


def test_versions_follow_changes_of_value(spark):
    day = lambda n: dt.datetime(2026, 7, n, tzinfo=dt.timezone.utc)
    values = {"a": [5.0, 6.0, 5.0], "b": [1.0, 1.0, 2.0], "c": [None, None, 0.0], "d": [3.0, None, None]}
    rows = [("bls_laus", key, JUNE, day(k + 1), value) for key, found in values.items() for k, value in enumerate(found)]
    landed = spark.createDataFrame(rows, "feed string, series_key string, observation_date date, landed_at timestamp, value double")
    got = {}
    for r in history.value_versions(landed).orderBy("series_key", "valid_from").collect():
        got.setdefault(r.series_key, []).append((r.valid_from.day, r.valid_to and r.valid_to.day, r.value))
    assert got == {
        "a": [(1, 2, 5.0), (2, 3, 6.0), (3, None, 5.0)],
        "b": [(1, 3, 1.0), (3, None, 2.0)],
        "c": [(1, 3, None), (3, None, 0.0)],
        "d": [(1, 2, 3.0), (2, None, None)],
    }


def test_past_and_present_tables_can_be_restored(spark, sf0001, scratch):
    written = history.observation_history(spark, sf0001, scratch)
    landing = Landing(spark, sf0001)
    just_before = DEFAULT_CUTOFF - dt.timedelta(microseconds=1)
    for time, known in ((just_before, landing.before(DEFAULT_CUTOFF)), (dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc), landing)):
        restored = history.values_at(written, time)
        for feed, columns in history.SERIES.items():
            key = F.concat_ws("|", *[F.col(c).cast("string") for c in columns])
            expected = feed_rows(known, feed).select(F.lit(feed).alias("feed"), key.alias("series_key"), "observation_date", "value")
            found = restored.where(F.col("feed") == feed)
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
