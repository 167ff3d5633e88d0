"""Lasting shifts in a city's share of revenue: the cheapest of all cuts, and shifts planted in made-up orders."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from tiffin.operators import revenue_breaks


def _cheapest(values, shortest=4):
    """Try every cut; of equal costs the one with fewer breaks."""
    n = len(values)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    cuts = []
    for count in range(n // shortest):
        for breaks in combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *breaks, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                cuts.append((round(cost + price * count, 12), count, list(breaks)))
    return min(cuts)[2]


@pytest.mark.parametrize("seed", range(12))
def test_breaks_are_those_of_the_cheapest_cut(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.uniform(0, 1, size=4), rng.integers(3, 8, size=4))
    values = levels + rng.normal(0, 0.05, size=len(levels))
    assert revenue_breaks.level_breaks(values) == _cheapest(values)


def test_steady_and_short_series_have_no_breaks():
    assert revenue_breaks.level_breaks(np.full(50, 0.3)) == []
    assert revenue_breaks.level_breaks(np.array([0.0, 1, 1, 1, 1])) == []
    assert revenue_breaks.level_breaks(np.zeros(0)) == []


def test_planted_shift_is_found_to_the_week(spark):
    monday, rows = dt.date(2025, 1, 6), []
    for week in range(30):
        day = monday + dt.timedelta(7 * week + week % 7)
        wobble = (week * 7) % 3
        for city, amount in (("Fort, Agra", 100 if week < 18 else 300), ("Pune", 500 + wobble), (None, 999)):
            rows.append((len(rows), dt.datetime.combine(day, dt.time(12)), day, 1, 1, city, "Delivered", amount, "orders"))
    # Earlier versions of the same orders don't count.
    rows += [(r[0], r[1] - dt.timedelta(hours=1), *r[2:7], 10**6, r[8]) for r in rows[:20]]
    orders = spark.createDataFrame(rows, "order_id long, order_timestamp timestamp_ntz, order_date date, user_id long, r_id long, "
                                         "restaurant_city string, order_status string, sales_amount long, source_file string")
    got = revenue_breaks.city_revenue_breaks(revenue_breaks.weekly_city_revenue(orders)).orderBy("city").collect()
    assert [(r.city, r.week) for r in got] == [("Agra", monday + dt.timedelta(7 * 18)), ("Pune", monday + dt.timedelta(7 * 18))]
    assert got[0].share_before == pytest.approx(1 / 6, abs=0.01) and got[0].share_after == pytest.approx(3 / 8, abs=0.01)
    assert revenue_breaks.city_revenue_breaks(revenue_breaks.weekly_city_revenue(orders.limit(0))).isEmpty()
