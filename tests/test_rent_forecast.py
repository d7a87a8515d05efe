"""Rent forecasts: what they learn from, how they do on known months, and odd markets."""

from __future__ import annotations

import datetime as dt
import math
import os

from hearthlens.plans.forecast import forecast_rents, rent_forecast
from hearthlens.plans.staging_jobs import zip_median_rent
from tests.builders import months
from tests.conftest import data_root

LAST = dt.date(2024, 12, 1)
SCHEMA = "market_id long, observation_date date, median_asking_rent_usd double"


def _rents(spark, by_market):
    rows = []
    for market, (first, values) in by_market.items():
        rows += [(market, day, value) for day, value in zip(months(first, len(values)), values, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def _growing(level, yearly, n):
    return [level * math.exp(yearly * k / 12) for k in range(n)]


def test_steady_growth_is_carried_on(spark):
    rents = _rents(spark, {1: (dt.date(2020, 1, 1), _growing(1000.0, 0.06, 60)), 2: (dt.date(2024, 11, 1), [500.0, 500.0])})
    got = {(r.run, r.market_id, r.observation_date): r for r in forecast_rents(rents, LAST).collect()}
    assert len(got) == 36  # market 2 has no month that the back-test may learn from
    for k in range(1, 13):
        ahead = got["forecast", 1, months(dt.date(2025, 1, 1), 12)[k - 1]]
        assert math.isclose(ahead.forecast_rent, 1000 * math.exp(0.06 * (59 + k) / 12)) and ahead.actual_rent is None
        known = got["backtest", 1, months(dt.date(2024, 1, 1), 12)[k - 1]]
        assert math.isclose(known.forecast_rent, known.actual_rent)
    # A market without a year of rents grows like the middle of all.
    assert math.isclose(got["forecast", 2, dt.date(2025, 12, 1)].forecast_rent, 500 * math.exp(0.06 * 12.5 / 12), rel_tol=1e-9)


def test_later_rents_never_change_a_backtest(spark):
    known = _growing(900.0, 0.03, 48)
    first, second = (_rents(spark, {1: (dt.date(2020, 1, 1), known + tail)}) for tail in ([800.0] * 12, [5000.0] * 12))
    runs = [
        {r.observation_date: r.forecast_rent for r in forecast_rents(rents, LAST).where("run = 'backtest'").collect()}
        for rents in (first, second)
    ]
    assert runs[0] == runs[1] and len(runs[0]) == 12


def test_one_missing_month_of_zips_does_not_shift_the_level(spark):
    steady = [1000.0] * 59
    got = forecast_rents(_rents(spark, {1: (dt.date(2020, 1, 1), [*steady, 700.0])}), LAST).where("run = 'forecast'").collect()
    assert all(math.isclose(r.forecast_rent, 1000.0) for r in got)


def test_forecasts_beat_repeating_the_last_rent(spark):
    for size in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), size)
        tested = [r for r in rent_forecast(spark, folder).where("run = 'backtest' and actual_rent is not null").collect()]
        start = min(r.observation_date for r in tested)
        last = {}
        for r in zip_median_rent(spark, folder).orderBy("observation_date").collect():
            if r.observation_date < start:
                last[r.market_id] = float(r.median_asking_rent_usd)
        error = sum(abs(r.forecast_rent - r.actual_rent) / r.actual_rent for r in tested)
        repeated = sum(abs(last[r.market_id] - r.actual_rent) / r.actual_rent for r in tested)
        assert error <= 0.8 * repeated


def test_no_rents_give_no_forecasts(spark):
    assert forecast_rents(spark.createDataFrame([], SCHEMA), LAST).count() == 0
