"""Cohort retention, first-90-day value, per-city top restaurants and the order-to-lines reconciliation.

Each query is checked against its reference SQL at two scales and on the odd-rows
tables, and on hand-built rows with boundary cases.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import analytics, marts, quality, reference_sql

QUERIES = ["customer_cohort_retention", "city_top_restaurants", "order_line_reconciliation",
           "customer_first_90_days_value"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def _d(day: str):
    return dt.date.fromisoformat(day)


def _t(day: str, hour: int = 12):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def test_cohort_retention_cases(spark):
    orders = spark.createDataFrame(
        [(1, _t("2024-01-03"), _d("2024-01-03"), 1, "X", "f1"),
         (2, _t("2024-01-20"), _d("2024-01-20"), 1, "X", "f1"),
         (3, _t("2024-03-02"), _d("2024-03-02"), 1, "X", "f3"),
         (4, _t("2024-02-10"), _d("2024-02-10"), 2, "X", "f2"),
         (4, _t("2024-04-10"), _d("2024-04-10"), 2, "X", "f4"),   # re-sent version, not activity in April
         (5, _t("2024-01-31"), _d("2024-01-31"), 3, "X", "f1"),
         (6, _t("2024-02-01"), _d("2024-02-01"), 3, "X", "f2"),
         (7, _t("2024-01-05"), _d("2024-01-05"), None, "X", "f1")],  # no customer: left out
        "order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, restaurant_city string, "
        "source_file string")
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers, r.retention)
           for r in analytics.customer_cohort_retention(orders).collect()}
    assert got == {
        (_d("2024-01-01"), 0): (2, 2, 1.0),
        (_d("2024-01-01"), 1): (2, 1, 0.5),
        (_d("2024-01-01"), 2): (2, 1, 0.5),
        (_d("2024-02-01"), 0): (1, 1, 1.0),
    }


def test_city_top_restaurants_cases(spark):
    fct = spark.createDataFrame(
        [("Loc,X", 1, "Delivered", 100), ("X", 2, "Delivered", 100), ("X", 3, "Delivered", 90),
         ("X", 3, "Cancelled", 500), ("X", None, "Delivered", 300), ("Y", 1, "Cancelled", 50), (None, 4, "Delivered", 5)],
        "city string, restaurant_id bigint, order_status string, sales_amount bigint")
    restaurants = spark.createDataFrame(
        [(" 1", "Zeta"), ("1", "Alpha"), ("2", "Beta")], "id string, name string")
    got = [tuple(r) for r in marts.city_top_restaurants(fct, restaurants, n=2)
           .orderBy("city", "rank").collect()]
    assert got == [
        (None, 1, 4, None, 1, 5),
        ("X", 1, None, None, 1, 300),
        ("X", 2, 1, "Alpha", 1, 100),   # tie with restaurant 2 goes to the smaller id
        ("Y", 1, 1, "Alpha", 1, 0),
    ]


ORDER_SCHEMA = ("order_id bigint, order_timestamp timestamp_ntz, source_file string, items_count bigint, "
                "sales_qty bigint, subtotal bigint, discount bigint, delivery_fee bigint, gst bigint, "
                "sales_amount bigint")


def test_order_line_reconciliation_cases(spark):
    orders = spark.createDataFrame(
        [(1, _t("2024-01-01"), "f1", 2, 3, 100, 10, 5, 5, 100),
         (2, _t("2024-01-01"), "f1", 0, 0, 0, 0, 0, 0, 0),
         (3, _t("2024-01-01"), "f1", 1, 1, 20, 0, 0, 0, 20),       # no lines at all
         (4, _t("2024-01-01"), "f1", 1, 1, 50, 0, 0, 0, 50),
         (4, _t("2024-01-02"), "f2", 1, 1, 70, 0, 0, 0, 70),       # latest version disagrees with its line
         (5, _t("2024-01-01"), "f1", 1, 1, 30, 0, 0, 0, 31),       # amounts do not add up
         (6, _t("2024-01-01"), "f1", 1, 1, 30, None, 0, 0, 30)],   # amounts cannot be checked
        ORDER_SCHEMA)
    items = spark.createDataFrame(
        [(11, 1, 1, 40), (12, 1, 2, 60), (12, 1, 2, 60), (41, 4, 1, 50), (51, 5, 1, 30), (61, 6, 1, 30)],
        "order_item_id bigint, order_id bigint, quantity bigint, line_amount bigint")
    got = {r.order_id: tuple(r)[1:] for r in quality.order_line_reconciliation(orders, items).collect()}
    assert got == {
        3: (1, 0, 1, 0, 20, 0, True),
        4: (1, 1, 1, 1, 70, 50, True),
        5: (1, 1, 1, 1, 30, 30, False),
        6: (1, 1, 1, 1, 30, 30, None),
    }


def test_first_90_days_value_window_and_final_status(spark):
    schema = ("order_id bigint, order_timestamp timestamp_ntz, source_file string, user_id bigint, order_date date, "
              "order_status string, sales_amount bigint")
    orders = spark.createDataFrame(
        [(1, _t("2024-01-01"), "f1", 1, _d("2024-01-01"), "Delivered", 100),
         (2, _t("2024-03-30"), "f2", 1, _d("2024-03-30"), "Delivered", 50),    # day 89: inside the window
         (3, _t("2024-03-31"), "f2", 1, _d("2024-03-31"), "Delivered", 70),    # day 90: outside
         (5, _t("2024-01-10"), "f1", 1, _d("2024-01-10"), "Delivered", 40),
         (5, _t("2024-01-11"), "f2", 1, _d("2024-01-10"), "Refunded", 40),     # final status: not delivered
         (6, _t("2024-01-15"), "f1", 2, _d("2024-01-15"), "Cancelled", 30),    # a customer with nothing delivered
         (7, _t("2024-02-01"), "f1", 3, _d("2024-02-01"), "Delivered", 10),
         (8, _t("2024-02-02"), "f1", None, _d("2024-02-02"), "Delivered", 99)],  # no customer: left out
        schema)
    got = {r.first_order_month: (r.customers, r.gmv, r.avg_gmv)
           for r in analytics.customer_first_90_days_value(orders).collect()}
    assert got == {_d("2024-01-01"): (2, 150, 75.0), _d("2024-02-01"): (1, 10, 10.0)}
