"""The median rent of a market-month of any shape equals that of the sorted rents."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from hearthlens.plans.marts import zip_median_rent

SCHEMA = "market_id long, observation_date date, zip_code string, asking_rent_usd double"


def test_medians_of_hot_tied_and_small_groups(spark):
    draw = random.Random(7)
    # One hot market with many equal rents, others of one, two, odd and even sizes, and missing rents.
    rents = {0: [float(draw.choice([1000, 1000, 1250.5, 990, draw.randint(1, 5000)])) for _ in range(20_000)]}
    rents |= {1: [42.0], 2: [1.0, 4.0], 3: [None, 3.0], 4: [5.0] * 501, 5: [None], 6: [1000.0, 1200.0, 1400.0, 2000.0]}
    rents |= {10 + k: [draw.uniform(0, 100) for _ in range(draw.randint(1, 60))] for k in range(40)}
    rows = [(m, dt.date(2020, 1, 31), str(k // 2), rent) for m, values in rents.items() for k, rent in enumerate(values)]
    rows.append((None, dt.date(2020, 1, 31), "1", 7.0))
    got = {r.market_id: r for r in zip_median_rent(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    known = {m: [v for v in values if v is not None] for m, values in rents.items()}
    assert {m: r.median_asking_rent_usd for m, r in got.items()} == {m: median(v) for m, v in known.items() if v}
    assert {r.observation_date for r in got.values()} == {dt.date(2020, 1, 1)}
    assert got[0].zip_count == 10_000 and got[3].zip_count == 1
