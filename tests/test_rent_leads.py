"""Leads of rent growth, against pairs built one by one."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from hearthlens.plans.reports import rent_leads


def test_correlations_equal_those_of_pairs_built_one_by_one(spark):
    draw = random.Random(3)
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(30)]
    permits = [draw.random() for _ in months]
    rent = [None if k < 4 or k == 20 else permits[k - 4] * 2 + draw.random() / 10 for k in range(30)]
    # The labour force never changes, and the second market has no rent.
    rows = [(1, m, p, 1.0, r) for m, p, r in zip(months, permits, rent, strict=True) if m != months[9]]
    rows += [(2, months[0], 1.0, 1.0, None)]
    table = spark.createDataFrame(
        rows, "market_id long, observation_date date, permit_growth_3m_pct double, labor_force_growth_3m_pct double, rent_growth_3m_pct double"
    )
    got = {(r.market_id, r.driver, r.lead_months): r for r in rent_leads(table).collect()}
    assert len(got) == 2 * 2 * 13
    for lead in range(13):
        pairs = [(permits[k - lead], rent[k]) for k in range(lead, 30) if rent[k] is not None and 9 not in (k, k - lead)]
        found = got[1, "permits", lead]
        assert found.pairs == len(pairs)
        assert abs(found.correlation - np.corrcoef(*zip(*pairs, strict=True))[0, 1]) < 1e-4
        assert found.is_strongest == (lead == 4)
        assert got[1, "labor_force", lead].correlation is None
        assert got[2, "permits", lead].pairs == 0
    assert [k for k, r in got.items() if r.is_strongest] == [(1, "permits", 4)]
