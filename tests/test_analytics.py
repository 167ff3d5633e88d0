"""Analytics queries against reference SQL; approximate answers against exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from tiffin import jobs
from tiffin.operators import reference_sql

QUERIES = ["revenue_by_age_segment", "revenue_by_day_type", "dish_sales", "menu_price_drift"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


EXACT_CUSTOMERS = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, trim(string_split(restaurant_city, ',')[-1]) AS city,
       count(DISTINCT user_id) AS customers, count(*) AS orders
FROM food_orders GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_customers_within_bounds(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    _, exact = duckdb_rows(tables, EXACT_CUSTOMERS)
    want = {(m, c): (n, o) for m, c, n, o in exact}
    got = {(r.month, r.city): (r.customers, r.orders) for r in jobs.distinct_customers_approx(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (n, o) in want.items():
        approx, orders = got[k]
        assert orders == o
        if n < 100:
            assert approx == n, k
        else:
            assert abs(approx - n) <= 0.05 * n, k


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_sla_approx_rank_error(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    orders = spark.read.parquet(os.path.join(tables, "food_orders.parquet")).filter(F.col("order_status") == "Delivered")
    values = {}
    for r in orders.select(F.trim(F.substring_index("restaurant_city", ",", -1)).alias("city"),
                           F.hour("order_timestamp").alias("h"), "delivery_time_min").collect():
        values.setdefault((r.city, r.h), []).append(r.delivery_time_min)
    got = {(r.city, r.order_hour): r for r in jobs.delivery_sla_approx(spark, tables).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        row = got[k]
        assert row.delivered_orders == len(vals)
        xs = sorted(v for v in vals if v is not None)
        if not xs:
            assert row.p50 is None and row.p90 is None
            continue
        n = len(xs)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (k, v)
            assert min(abs(r - q * n) for r in ranks) <= slack, (k, q, v)
