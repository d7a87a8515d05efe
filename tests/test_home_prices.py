"""Prices against incomes and rents, worked by hand on made-up tracker rows."""

from __future__ import annotations

import datetime as dt

from hearthlens.plans.home_prices import price_to_income, price_to_rent, region_prices, zip_prices

TRACKER = (
    "TABLE_ID long, PERIOD_BEGIN string, REGION_TYPE string, REGION string, PARENT_METRO_REGION string,"
    " PROPERTY_TYPE string, MEDIAN_SALE_PRICE string, landed_at timestamp, source_file string"
)
JUNE, HOMES = "2020-06-01", "All Residential"
DAY = dt.date(2020, 6, 1)


def _landed(day):
    return dt.datetime(2024, 1, day)


def _tracker(spark):
    return spark.createDataFrame(
        [
            (1, JUNE, "metro", "Twin City, ST metro area", None, HOMES, "300000", _landed(1), "a"),
            (2, JUNE, "zip", "Zip Code: 01234", "Twin City, ST", HOMES, "240000", _landed(1), "a"),
            (2, JUNE, "zip", "Zip Code: 01234", "Twin City, ST", HOMES, "250000", _landed(2), "b"),
            (2, JUNE, "zip", "Zip Code: 01234", "Twin City, ST", "Townhouse", "1", _landed(3), "c"),
            (3, JUNE, "zip", "Zip Code: 1234", "Twin City, ST", HOMES, "100", _landed(1), "a"),
            (4, JUNE, "neighborhood", "Neighborhood: Old Town", "Twin City, ST", HOMES, "90000", _landed(1), "a"),
            (4, JUNE, "neighborhood", "Neighborhood: Old Town", "Twin City, ST", HOMES, "NA", _landed(2), "b"),
            (5, JUNE, "zip", None, None, HOMES, "5", _landed(1), "a"),
            (6, "2014-12-01", "zip", "Zip Code: 01234", "Twin City, ST", HOMES, "7", _landed(1), "a"),
        ],
        TRACKER,
    )


def test_a_region_counts_for_each_of_its_markets(spark):
    # Both markets match the metro's name; only the first is the parent of its ZIPs.
    markets = spark.createDataFrame(
        [(10, "Twin City, ST", "Twin City"), (11, "Win", "win City, ST"), (12, "Other", "")],
        "market_id long, market_name string, redfin_region_filter string",
    )
    incomes = spark.createDataFrame(
        [(10, DAY, 50000.0), (11, DAY, 60000.0), (12, DAY, 0.0)],
        "market_id long, observation_date date, median_household_income double",
    )
    got = price_to_income(region_prices(_tracker(spark), markets), incomes).orderBy("market_id", "table_id").collect()
    assert [(r.market_id, r.table_id, r.median_sale_price, r.price_to_income) for r in got] == [
        (10, 1, 300000.0, 6.0),
        (10, 2, 250000.0, 5.0),
        (10, 3, 100.0, 0.002),
        (11, 1, 300000.0, 5.0),
    ]


def test_zips_join_as_text_and_a_rent_of_zero_gives_no_ratio(spark):
    rents = spark.createDataFrame(
        [("7", "01234", dt.date(2020, 6, 30), 10, 1000.0), ("8", "01234", dt.date(2020, 6, 30), None, 0.0), ("9", "99999", dt.date(2020, 6, 30), 10, 5.0)],
        "region_id string, region_name string, observation_date date, market_id long, value double",
    )
    got = price_to_rent(rents, zip_prices(_tracker(spark))).orderBy("region_id").collect()
    assert [(r.region_id, r.table_id, r.zip_code, r.market_id, r.observation_date) for r in got] == [
        ("7", 2, "01234", 10, DAY),
        ("8", 2, "01234", None, DAY),
    ]
    assert got[0].price_to_rent == 250000 / 12000 and got[1].price_to_rent is None
