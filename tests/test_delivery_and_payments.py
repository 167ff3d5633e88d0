"""Per-restaurant delivery breaches of the hourly p90, the monthly payment-method mix and the demand heatmap."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import marts, reference_sql

QUERIES = ["restaurant_sla_breaches", "payment_method_mix", "hourly_demand_heatmap"]
FCT_SCHEMA = ("restaurant_id bigint, city string, order_timestamp timestamp_ntz, order_date date, "
              "order_status string, delivery_time_min bigint, payment_method string, sales_amount bigint")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def _row(rid, city, hour, status, minutes, method="UPI", amount=100, day="2024-01-05"):
    ts = None if hour is None else dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
    return (rid, city, ts, dt.date.fromisoformat(day), status, minutes, method, amount)


def test_breaches_use_the_interpolated_p90_of_city_and_hour(spark):
    rows = [
        # City X at 12:00 has minutes 10, 20, 30, 40: the exact p90 is 37.0, so only 40 breaches.
        _row(1, "Loc,X", 12, "Delivered", 10), _row(1, "X", 12, "Delivered", 20),
        _row(2, "X", 12, "Delivered", 30), _row(2, "X", 12, "Delivered", 40),
        _row(2, "X", 12, "Delivered", None),            # delivered without minutes: never a breach
        _row(2, "X", 12, "Cancelled", 90),              # not delivered: not counted at all
        _row(3, "X", 13, "Delivered", 50),              # alone in its hour: p90 is itself, no breach
        _row(3, None, 12, "Delivered", 5), _row(3, None, 12, "Delivered", 15),   # NULL city is its own group
    ]
    fct = spark.createDataFrame(rows, FCT_SCHEMA)
    got = {r.restaurant_id: (r.delivered_orders, r.breaches, r.breach_rate)
           for r in marts.restaurant_sla_breaches(fct).collect()}
    assert got == {1: (2, 0, 0.0), 2: (3, 1, 0.3333), 3: (3, 1, 0.3333)}


def test_payment_mix_shares_and_null_method(spark):
    rows = [
        _row(1, "X", 12, "Delivered", 10, "UPI", 100), _row(1, "X", 12, "Cancelled", 10, "UPI", 50),
        _row(1, "X", 12, "Delivered", 10, None, 70),
        _row(1, "X", 12, "Refunded", 10, "Card", 30, day="2024-02-03"),
    ]
    fct = spark.createDataFrame(rows, FCT_SCHEMA)
    got = {(r.month, r.payment_method): tuple(r)[2:] for r in marts.payment_method_mix(fct).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {
        (jan, "UPI"): (2, 1, 0.5, 100, 0.6667),
        (jan, None): (1, 1, 0.0, 70, 0.3333),
        (feb, "Card"): (1, 0, 0.0, 0, 1.0),
    }


def test_heatmap_days_hours_and_missing_times(spark):
    rows = [
        _row(1, "Loc,X", 10, "Delivered", 10, day="2024-01-01"),   # a Monday
        _row(1, "X", 10, "Cancelled", 10, day="2024-01-01"),
        _row(1, "X", 23, "Delivered", 10, day="2024-01-07"),       # a Sunday
        _row(1, "X", None, "Delivered", 10),                       # no order time
    ]
    fct = spark.createDataFrame(rows, FCT_SCHEMA)
    got = {(r.city, r.day_of_week, r.order_hour): (r.orders, r.delivered_orders, r.city_share)
           for r in marts.hourly_demand_heatmap(fct).collect()}
    assert got == {("X", 1, 10): (2, 1, 0.5), ("X", 7, 23): (1, 1, 0.25), ("X", None, None): (1, 1, 0.25)}
