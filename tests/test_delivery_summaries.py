"""Delivery percentiles from stored summaries against the orders themselves."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tiffin import jobs
from tiffin.operators.delivery_summaries import delivery_time_trend, delivery_times_between, summarise_deliveries
from tiffin.sources import read_raw


def _assert_near(values, found, share):
    values = np.asarray(values)
    assert (values < found).mean() <= share + 0.01 and (values <= found).mean() >= share - 0.01


def _minutes(spark, tables):
    orders = read_raw(spark, tables, "food_orders").filter("order_status = 'Delivered' AND delivery_time_min IS NOT NULL")
    city = F.trim(F.substring_index("restaurant_city", ",", -1)).alias("city")
    return orders.select(city, F.col("order_date").alias("day"), F.col("delivery_time_min").alias("minutes")).toPandas()


def test_trend_has_every_day_and_right_percentiles(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        by_city = {c: g for c, g in _minutes(spark, tables).groupby("city", dropna=False)}
        trend = jobs.delivery_time_trend(spark, tables).toPandas()
        expected = 0
        for city, rows in by_city.items():
            found = trend[trend.city.isna() if city is None or city != city else trend.city == city].set_index("day")
            for day in (rows.day.min() + dt.timedelta(n) for n in range((rows.day.max() - rows.day.min()).days + 1)):
                values = rows.minutes[(rows.day <= day) & (rows.day > day - dt.timedelta(28))]
                if len(values):
                    expected += 1
                    assert found.deliveries[day] == len(values) and found.p50[day] <= found.p90[day]
                    _assert_near(values, found.p50[day], 0.5)
                    _assert_near(values, found.p90[day], 0.9)
        assert len(trend) == expected


def _orders(spark, days, per_day):
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % days).cast("int"))
    return spark.range(days * per_day).select(
        F.lit("Delivered").alias("order_status"), F.lit("Fort,Agra").alias("restaurant_city"), day.alias("order_date"),
        F.pmod(F.xxhash64("id"), F.lit(100_000)).alias("delivery_time_min"),
        F.concat(F.lit("orders_"), F.date_format(day, "yyyyMMdd"), F.lit(".csv")).alias("source_file"))


def test_large_periods_stay_within_a_percent(spark):
    orders = _orders(spark, 10, 40_000)
    first, last = dt.date(2025, 1, 2), dt.date(2025, 1, 8)
    found = delivery_times_between(summarise_deliveries(orders), first, last).first()
    values = orders.filter(F.col("order_date").between(first, last)).toPandas().delivery_time_min
    assert found.deliveries == len(values) == 280_000
    _assert_near(values, found.p50, 0.5)
    _assert_near(values, found.p90, 0.9)


def test_new_files_are_added_once(spark):
    orders = _orders(spark, 5, 100)
    earlier = summarise_deliveries(orders.filter("order_date < '2025-01-04'"))
    both = summarise_deliveries(orders, earlier)
    again = summarise_deliveries(orders, both)
    for summaries in (both, again):
        assert [r.deliveries for r in summaries.orderBy("day").collect()] == [100] * 5
    whole = delivery_time_trend(summarise_deliveries(orders)).collect()
    assert sorted(delivery_time_trend(again).collect()) == sorted(whole)


def test_no_orders_give_no_rows(spark):
    assert delivery_time_trend(summarise_deliveries(_orders(spark, 1, 1).limit(0))).isEmpty()
