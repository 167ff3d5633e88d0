"""Orders under way at once: the same as a plain count in SQL, and on a few made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import reference_sql, riders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peaks_equal_a_plain_count(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(jobs.orders_open_at_once(spark, tables), tables, reference_sql("orders_open_at_once"))


def test_touching_orders_do_not_overlap_and_long_ones_reach_later_hours(spark):
    def at(hour, minute=0):
        return dt.datetime(2025, 1, 1, hour, minute)

    rows = [(1, at(9, 50), "Fort, Agra", 10), (2, at(10), "Agra", 30), (3, at(10, 10), "Agra", 130),
            (4, at(10), None, 60), (5, at(9), "Agra", 0), (6, None, "Agra", 10), (7, at(9), "Agra", None),
            (1, at(11), "Delhi", 5)]
    orders = spark.createDataFrame(
        rows, "order_id long, order_timestamp timestamp_ntz, restaurant_city string, delivery_time_min long")
    got = riders.orders_open_at_once(orders).orderBy("city", "hour").collect()
    assert [tuple(r) for r in got] == [
        (None, at(10), 1, at(10)), ("Agra", at(9), 1, at(9, 50)), ("Agra", at(10), 2, at(10, 10)),
        ("Agra", at(11), 1, at(11)), ("Agra", at(12), 1, at(12))]
    assert riders.orders_open_at_once(orders.limit(0)).isEmpty()
