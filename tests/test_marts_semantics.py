"""Worked cases for the marts and the time-series operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthlens.operators.calendar import month_spine
from hearthlens.plans import marts, reports, serving
from tests.builders import month, monthly_frame, months


def by_date(df):
    return [r.asDict() for r in df.orderBy("observation_date").collect()]


def test_zip_median_and_count(spark):
    rows = [(1, dt.date(2020, 1, 31), f"0000{i}", rent) for i, rent in enumerate([1000.0, 1200.0, 1400.0, 2000.0])]
    stg = spark.createDataFrame(rows, "market_id long, observation_date date, zip_code string, asking_rent_usd double")
    out = marts.zip_median_rent(stg).collect()
    assert [(r.observation_date, r.median_asking_rent_usd, r.zip_count) for r in out] == [(dt.date(2020, 1, 1), 1300.0, 4)]


def test_rent_burden_threshold_is_strict_on_the_unrounded_ratio(spark):
    m1 = monthly_frame(
        spark,
        [
            {"market_id": 1, "observation_date": month(2020, 1), "zip_median_asking_rent_usd": 1500.0, "county_median_household_income": 60000.0},
            {"market_id": 1, "observation_date": month(2020, 2), "zip_median_asking_rent_usd": 1500.1, "county_median_household_income": 60000.0},
            {"market_id": 1, "observation_date": month(2020, 3), "zip_median_asking_rent_usd": 1500.0, "county_median_household_income": 0.0},
            {"market_id": 1, "observation_date": month(2020, 4), "zip_median_asking_rent_usd": 1500.0},
        ],
    )
    out = by_date(marts.rent_burden(m1))
    assert [(r["rent_burden_pct"], r["is_above_30_pct_threshold"]) for r in out] == [
        (30.0, False),
        (30.0, True),
        (None, None),
    ]
    index = marts.affordability_index(m1)
    assert index.filter(F.col("observation_date") == month(2020, 3)).count() == 0


def test_supply_demand_lags_count_rows_not_months(spark):
    rents = {month(2020, 1): 100.0, month(2020, 2): 101.0, month(2020, 3): 102.0, month(2020, 5): 110.0}
    m1 = monthly_frame(
        spark,
        [{"market_id": 1, "observation_date": d, "zip_median_asking_rent_usd": rents.get(d)} for d in months(month(2020, 1), 5)],
    )
    out = by_date(marts.supply_demand(m1))
    assert [r["observation_date"] for r in out] == list(rents)
    assert out[-1]["rent_growth_3m_pct"] == 10.0


def test_growth_from_a_zero_base_is_null(spark):
    permits = [0.0, 5.0, 5.0, 8.0]
    m1 = monthly_frame(
        spark,
        [{"market_id": 1, "observation_date": d, "metro_permit_count": p} for d, p in zip(months(month(2020, 1), 4), permits)],
    )
    out = by_date(marts.supply_demand(m1))
    assert out[3]["permit_growth_3m_pct"] is None


def test_lagged_growth_is_the_rounded_growth_three_rows_earlier(spark):
    values = [100.0, 110.0, 120.0, 130.0, 140.0, 150.0, 160.0]
    m1 = monthly_frame(
        spark,
        [{"market_id": 1, "observation_date": d, "county_labor_force_count": v} for d, v in zip(months(month(2020, 1), 7), values)],
    )
    out = by_date(marts.supply_demand(m1))
    assert out[3]["labor_force_growth_3m_pct"] == 30.0
    assert out[6]["employment_growth_lag_3m"] == 30.0
    assert out[6]["labor_force_growth_3m_pct"] == round((160 - 130) / 130 * 100, 2)


def _affordability_input(spark, n_rows: int, cpi=None, income=None):
    rows = []
    for i, d in enumerate(months(month(2018, 1), n_rows)):
        rows.append(
            {
                "market_id": 1,
                "observation_date": d,
                "zip_median_asking_rent_usd": 1000.0 + 10 * i,
                "county_median_household_income": income[i] if income else 50000.0 + 100 * (i // 12),
                "county_acs_is_forward_filled": i % 12 != 0,
                "national_cpi_index": cpi[i] if cpi else 100.0 + i,
                "metro_permit_count": 100.0 + (i % 5),
                "county_labor_force_count": 40000.0,
            }
        )
    return monthly_frame(spark, rows)


def test_index_is_null_everywhere_with_twelve_rows_or_fewer(spark):
    m1 = _affordability_input(spark, 12)
    out = marts.affordability_index(m1).collect()
    assert len(out) == 12 and all(r.affordability_index is None for r in out)


def test_index_lies_in_range_and_null_growth_scores_as_zero(spark):
    m1 = _affordability_input(spark, 30)
    out = by_date(marts.affordability_index(m1))
    assert all(r["cpi_yoy_growth_pct"] is None for r in out[:12])
    assert all(r["cpi_yoy_growth_pct"] is not None for r in out[12:])
    assert all(0.0 <= r["affordability_index"] <= 100.0 for r in out)


def test_supply_response_rate(spark):
    m1 = monthly_frame(
        spark,
        [{"market_id": 1, "observation_date": month(2020, 1), "zip_median_asking_rent_usd": 1000.0,
          "county_median_household_income": 50000.0, "metro_permit_count": 1500.0, "county_labor_force_count": 400000.0}],
    )
    out = marts.affordability_index(m1).collect()
    assert out[0].supply_response_rate == 3.75


def test_weighted_index_by_hand(spark):
    days = months(month(2020, 1), 13)
    usual = {
        "market_id": 1, "zip_median_asking_rent_usd": 2000.0, "county_median_household_income": 50000.0,
        "national_cpi_index": 100.0, "metro_permit_count": 0.0, "county_labor_force_count": 1000.0,
    }
    rows = [{**usual, "observation_date": day} for day in days]
    rows[0] |= {"zip_median_asking_rent_usd": 1000.0, "metro_permit_count": 10.0}
    # In the last month rent, income and prices are a tenth higher than a year before.
    rows[-1] |= {"zip_median_asking_rent_usd": 2200.0, "county_median_household_income": 55000.0, "national_cpi_index": 110.0}
    frame = monthly_frame(spark, rows)
    index = [r["affordability_index"] for r in by_date(marts.affordability_index(frame))]
    assert index == [15.0, *[75.0] * 11, 85.0]
    other = [r["affordability_index"] for r in by_date(marts.affordability_index(frame, (0.4, 0.3, 0.2, 0.1)))]
    assert other == [20.0, *[70.0] * 11, 80.0]


def test_rent_spread_by_hand(spark):
    rents = [(1, 1000.0), (1, 1200.0), (1, 1400.0), (1, 2000.0), (2, 900.0), (3, None), (None, 5.0)]
    rows = spark.createDataFrame([(m, str(k), r) for k, (m, r) in enumerate(rents)], "market_id long, zip_code string, asking_rent_usd double")
    rows = rows.withColumn("observation_date", F.lit(month(2020, 1)))
    got = {r.market_id: r for r in marts.zip_rent_spread(rows).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].median_asking_rent_usd, got[1].rent_p25, got[1].rent_p75, got[1].iqr_usd, got[1].zip_count) == (1300.0, 1150.0, 1550.0, 400.0, 4)
    assert abs(got[1].iqr_pct_of_median - 400 / 13) < 1e-9
    assert (got[2].rent_p25, got[2].rent_p75, got[2].iqr_usd) == (900.0, 900.0, 0.0)
    assert got[3].iqr_usd is None


def test_forward_fill_and_markets_never_borrow(spark):
    values = [None, 1.0, None, 3.0, None]
    rows = [{"market_id": 1, "observation_date": d, "metro_permit_count": v} for d, v in zip(months(month(2020, 1), 5), values)]
    rows += [{"market_id": 2, "observation_date": month(2020, 1)}]
    out = reports.filled(monthly_frame(spark, rows))
    got = [r.metro_permit_count_filled for r in out.filter("market_id = 1").orderBy("observation_date").collect()]
    assert got == [None, 1.0, 1.0, 3.0, 3.0]
    assert out.filter("market_id = 2").first().metro_permit_count_filled is None


def test_rebase_starts_at_first_value_in_range(spark):
    rows = [
        {"market_id": 1, "observation_date": month(2019, 12), "zip_median_asking_rent_usd": 50.0},
        {"market_id": 1, "observation_date": month(2020, 1)},
        {"market_id": 1, "observation_date": month(2020, 2), "zip_median_asking_rent_usd": 200.0},
        {"market_id": 1, "observation_date": month(2020, 3), "zip_median_asking_rent_usd": 250.0},
    ]
    out = serving.rebased(monthly_frame(spark, rows), 2020, 2020).filter("series = 'rent'")
    assert [r.indexed_value for r in out.orderBy("observation_date").collect()] == [100.0, 125.0]


def test_padded_growth_reports_past_the_last_value(spark):
    rows = [{"market_id": 1, "observation_date": d, "county_labor_force_count": (100.0 + i if i < 14 else None)}
            for i, d in enumerate(months(month(2020, 1), 16))]
    out = serving.labour(monthly_frame(spark, rows), 2020, 2021).filter("series = 'labor_force_yoy'")
    dates = [r.observation_date for r in out.orderBy("observation_date").collect()]
    assert dates[-1] == month(2021, 4)


def test_trailing_permits_stretch_over_gaps(spark):
    rows = [{"market_id": 1, "observation_date": d, "metro_permit_count": (None if i == 2 else 1.0)}
            for i, d in enumerate(months(month(2020, 1), 15))]
    out = reports.trailing_permits(monthly_frame(spark, rows)).orderBy("observation_date").collect()
    assert len(out) == 14
    assert [r.values_used for r in out[:3]] == [1, 2, 3]
    assert out[-1].values_used == 12 and out[-1].permits_trailing_12 == 12.0


def test_same_month_last_year_uses_calendar_months(spark):
    rows = [
        {"market_id": 1, "observation_date": month(2020, 3), "zip_median_asking_rent_usd": 100.0},
        {"market_id": 1, "observation_date": month(2021, 3), "zip_median_asking_rent_usd": 110.0},
        {"market_id": 1, "observation_date": month(2021, 4), "zip_median_asking_rent_usd": 120.0},
    ]
    out = {r.observation_date: r for r in reports.prior_year(monthly_frame(spark, rows)).collect()}
    assert out[month(2021, 3)].yoy_pct == pytest.approx(10.0)
    assert out[month(2021, 4)].prior_year_rent is None and out[month(2021, 4)].yoy_pct is None


def test_month_spine_bounds(spark):
    keys = spark.createDataFrame([(1,), (2,)], "market_id long")
    assert month_spine(keys, dt.date(2015, 1, 1), dt.datetime(2015, 3, 20)).count() == 6
    assert month_spine(keys, dt.date(2015, 1, 1), dt.datetime(2014, 12, 1)).count() == 0


def test_ranking_ties_share_a_rank(spark):
    aff = spark.createDataFrame(
        [(1, month(2020, 1), 50.0, 30.0), (1, month(2020, 2), None, 30.0), (2, month(2020, 2), 70.0, 31.0),
         (3, month(2020, 2), 50.0, 29.0), (4, month(2020, 2), 10.0, 20.0)],
        "market_id long, observation_date date, affordability_index double, rent_burden_pct double",
    )
    markets = spark.createDataFrame([(i, f"m{i}") for i in range(1, 6)], "market_id long, market_name string")
    fake = marts.Marts(None, None, None, aff)
    out = {r.market_id: (r.affordability_rank, r.as_of_month) for r in reports.ranking(fake, markets).collect()}
    assert out == {2: (1, month(2020, 2)), 1: (2, month(2020, 1)), 3: (2, month(2020, 2)), 4: (4, month(2020, 2))}
