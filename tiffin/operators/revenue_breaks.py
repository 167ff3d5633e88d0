"""Weeks in which a city's share of all revenue moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import city_after_last_comma
from tiffin.operators.marts import DELIVERED
from tiffin.operators.restatement import final_order_versions

#: A new level must last at least this many weeks.
SHORTEST_STRETCH = 4
#: What one break costs, as a multiple of ln(weeks) times the noise from week to week.
BREAK_COST = 3.0


def level_breaks(values: np.ndarray, shortest: int = SHORTEST_STRETCH, break_cost: float = BREAK_COST) -> list[int]:
    """Where new levels start in a series: the cut into stretches with the least cost.

    The cost is the squared distance of each value from its stretch's mean, summed, plus a price per
    break of ``break_cost * ln(n)`` times the noise: half the mean squared step between neighbours.
    Of cuts that cost the same, the one with fewer breaks wins.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    price = break_cost * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    same = 1e-12 * max(float(np.sum(values**2)), 1e-300)   # rounding, not a difference in cost
    cost, breaks, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0], breaks[0] = -price, -1   # the first stretch starts without a break
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(spread, 0) + price
        least = starts[total <= total.min() + same]
        start = least[np.argmin(breaks[least])]
        cost[end], breaks[end], came_from[end] = total[start], breaks[start] + 1, start
    found, place = [], came_from[n]
    while place:
        found.append(int(place))
        place = came_from[place]
    return found[::-1]


def weekly_city_revenue(orders: DataFrame) -> DataFrame:
    """``city, week, amount``: delivered revenue per city and week (its Monday), each order at its final version."""
    return (final_order_versions(orders).filter(F.col("order_status") == DELIVERED)
            .select(city_after_last_comma("restaurant_city").alias("city"),
                    F.date_sub("order_date", F.weekday("order_date")).alias("week"), "sales_amount")
            .filter("city IS NOT NULL AND week IS NOT NULL")
            .groupBy("city", "week").agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("amount")))


def city_revenue_breaks(weekly: DataFrame) -> DataFrame:
    """Per city, the first weeks of new levels of its revenue share, and the mean share before and after.

    ``weekly`` comes from :func:`weekly_city_revenue`. Weeks without revenue don't count; a city
    without orders in a week has a share of 0. A city's series has one value per week, so it fits one task.
    """
    totals = weekly.groupBy("week").agg(F.sum("amount").alias("total")).filter("total > 0")
    days = [row["week"] for row in totals.select("week").orderBy("week").collect()]   # one row per week
    place = {day: i for i, day in enumerate(days)}
    shares = (weekly.join(F.broadcast(totals), "week").groupBy("city")
              .agg(F.collect_list("week").alias("weeks"), F.collect_list(F.col("amount") / F.col("total")).alias("shares")))

    def find(batches):
        for cities in batches:
            rows = []
            for city, weeks, known in cities.itertuples(index=False):
                values = np.zeros(len(days))
                values[[place[week] for week in weeks]] = known
                edges = [0, *level_breaks(values), len(days)]
                rows += [(city, days[at], values[before:at].mean(), values[at:after].mean())
                         for before, at, after in zip(edges, edges[1:], edges[2:])]
            yield pd.DataFrame(rows, columns=["city", "week", "share_before", "share_after"])

    return shares.mapInPandas(find, "city string, week date, share_before double, share_after double")
