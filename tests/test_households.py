"""Permits per thousand households, worked by hand."""

from __future__ import annotations

import datetime as dt
import json

from hearthlens.plans.reports import household_counts, permits_per_household

COUNT, STATUS = "B11001_001E", 200


def test_latest_count_of_the_year_divides_the_permits(spark):
    header = ["county", COUNT, "state", "NAME"]
    # Made-up responses: the second run of 2020 corrects the first, that of 2021 lacks the count.
    landed = [
        (1, 2020, 1, STATUS, [header, ["001", "1000", "06", "A"], ["003", "7", "06", "B"]]),
        (2, 2020, 2, STATUS, [["NAME", "state", "county", COUNT], ["A", "06", "001", "3000"]]),
        (3, 2021, 1, STATUS, [header, ["001", "4000", "06", "A"]]),
        (4, 2021, 2, STATUS, [header, ["001", "-666666666", "06", "A"]]),
        (5, 2022, 1, 503, None),
        (6, 2022, 2, STATUS, [header, ["001", "0", "06", "A"]]),
    ]
    rows = [(i, y, dt.datetime(2024, 1, d), s, json.dumps(p) if p else None) for i, y, d, s, p in landed]
    responses = spark.createDataFrame(rows, "response_id long, survey_year int, fetched_at timestamp, http_status int, payload string")
    markets = spark.createDataFrame([(9, "06001")], "market_id long, county_fips string")
    permits = spark.createDataFrame(
        [(9, dt.date(y, m, 1), p) for y, m, p in [(2020, 1, 10.0), (2020, 2, 0.0), (2020, 3, None), (2021, 1, 5.0), (2022, 5, 5.0)]],
        "market_id long, observation_date date, metro_permit_count double",
    )
    got = permits_per_household(permits, household_counts(responses, markets)).orderBy("observation_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        (dt.date(2020, 1, 1), 10.0, 3000.0, False, 3.3333),
        (dt.date(2020, 2, 1), 0.0, 3000.0, True, 0.0),
        (dt.date(2022, 5, 1), 5.0, 0.0, True, None),
    ]
