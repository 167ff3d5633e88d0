"""Hand-built rows for the warehouse operators, including odd values."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tiffin.functions import city_after_last_comma, listing_city
from tiffin.operators import incremental, marts, warehouse

ORDER_SCHEMA = (
    "order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, r_id bigint, "
    "restaurant_city string, cuisine string, payment_method string, order_status string, items_count bigint, "
    "sales_qty bigint, subtotal bigint, discount bigint, delivery_fee bigint, gst bigint, sales_amount bigint, "
    "customer_rating bigint, delivery_time_min bigint, source_file string"
)
T = dt.datetime(2024, 3, 5, 10, 30)
D = dt.date(2024, 3, 5)


def _order(oid, status, amount, city="Loc,Town", minutes=None, rating=None, r_id=1, ts=T):
    return (oid, ts, ts.date() if ts else D, 7, r_id, city, "Thai", "UPI", status, 1, 1, amount, 0, 0, 0, amount,
            rating, minutes, "orders_20240305.csv")


def test_age_segments(spark):
    users = spark.createDataFrame(
        [(i, "n", None, age, "F", "S", "o", "i", "e", 1) for i, age in enumerate([24, 25, 39, 40, 54, 55, None, 0, 130])],
        "user_id bigint, name string, email string, age bigint, gender string, marital_status string, "
        "occupation string, monthly_income string, educational_qualifications string, family_size bigint")
    got = [r.age_segment for r in warehouse.dim_customer(users).orderBy("customer_id").collect()]
    assert got == ["Gen Z", "Millennial", "Millennial", "Gen X", "Gen X", "Boomer", "Unknown", "Gen Z", "Boomer"]


def test_listing_cleaner(spark):
    rows = [("abc", "a, b", "--", "50+ ratings", "₹ 200"), (" 12", "b", "4.1", "1K+ ratings", "₹ 1,200"),
            ("13.0", "a,", "NEW", "Too Few Ratings", None), ("R-1", None, "4.0", None, "Rs. 300"),
            ("14", None, " 3.5", None, "Rs. 300")]
    df = spark.createDataFrame([(i, "n", c, "x", r, rc, cost, "L") for i, c, r, rc, cost in rows],
                               "id string, name string, city string, cuisine string, rating string, "
                               "rating_count string, cost string, lic_no string")
    got = [tuple(r) for r in warehouse.clean_restaurants(df).select(
        "restaurant_id", "city", "rating", "rating_count", "cost_for_two").orderBy("restaurant_id").collect()]
    assert got == [(12, "b", decimal.Decimal("4.1"), 1, 1), (13, "a,", None, None, None),
                   (14, None, decimal.Decimal("3.5"), None, 300)]


def test_city_parsers(spark):
    df = spark.createDataFrame([("a, b ",), ("b",), ("a,",), (None,), (" Loc , São Meril ",)], "c string")
    got = df.select(city_after_last_comma("c").alias("x"), listing_city("c").alias("y")).collect()
    assert [tuple(r) for r in got] == [("b", "b"), ("b", "b"), ("", "a,"), (None, None),
                                       ("São Meril", "São Meril")]


def test_calendar(spark):
    cal = warehouse.dim_date(spark)
    assert cal.count() == 1096 and cal.filter("is_weekend").count() == 312
    first = cal.orderBy("date_day").first()
    assert (first.month_name, first.day_name, first.year, first.month) == ("January", "Monday", 2024, 1)


def test_delivered_flag_is_exact(spark):
    orders = spark.createDataFrame([_order(1, "Delivered", 1), _order(2, "delivered", 1), _order(3, None, 1),
                                    _order(4, " Delivered", 1)], ORDER_SCHEMA)
    got = [r.is_delivered for r in warehouse.fct_orders(orders).orderBy("order_id").collect()]
    assert got == [True, False, False, False]


def test_revenue_rates_and_all_cancelled_city(spark):
    orders = spark.createDataFrame(
        [_order(1, "Delivered", 100), _order(2, "Delivered", 200), _order(3, "Cancelled", 50),
         _order(4, "Refunded", 70), _order(5, "Cancelled", 10, city="Quiet")], ORDER_SCHEMA)
    rows = {r.city: r for r in marts.monthly_city_revenue(warehouse.fct_orders(orders)).collect()}
    town = rows["Town"]
    assert (town.orders, town.delivered_orders, town.cancel_rate, town.gmv, town.aov) == (4, 2, 0.25, 300, 150.0)
    quiet = rows["Quiet"]
    assert (quiet.cancel_rate, quiet.gmv, quiet.aov) == (1.0, 0, None)


def test_half_rounds_away_from_zero(spark):
    orders = spark.createDataFrame([_order(i, "Cancelled" if i < 23 else "Delivered", 1) for i in range(40)],
                                   ORDER_SCHEMA)
    row = marts.monthly_city_revenue(warehouse.fct_orders(orders)).first()
    assert row.cancel_rate == 0.575


def test_exact_percentiles(spark):
    orders = spark.createDataFrame(
        [_order(i, "Delivered", 1, minutes=m) for i, m in enumerate([10, 20, 30, 40, None])]
        + [_order(9, "Cancelled", 1, minutes=5)], ORDER_SCHEMA)
    row = marts.delivery_sla(warehouse.fct_orders(orders)).first()
    assert (row.delivered_orders, row.p50, row.p90, row.order_hour) == (5, 25.0, 37.0, 10)


def test_top_groups_tie_break_and_null_city(spark):
    rows = [(f"c{i:02d}", 10) for i in range(16)]
    df = spark.createDataFrame(rows, "city string, gmv bigint")
    kept = sorted(r.city for r in marts.keep_top_groups(df, "city", "gmv", 15).collect())
    assert kept == [f"c{i:02d}" for i in range(15)]
    with_null = spark.createDataFrame([(None, 1000)] + [(f"c{i:02d}", 100 - i) for i in range(15)],
                                      "city string, gmv bigint")
    assert marts.keep_top_groups(with_null, "city", "gmv", 15).count() == 14


def test_unknown_restaurant_kept_with_null_listing(spark):
    orders = spark.createDataFrame([_order(1, "Delivered", 100, r_id=77, rating=4, minutes=30),
                                    _order(2, "Cancelled", 50, r_id=77, rating=None, minutes=None),
                                    _order(3, "Delivered", 10, r_id=5, rating=5, minutes=20)], ORDER_SCHEMA)
    listing = spark.createDataFrame([(" 5", "Five", "a,b", "x", "4", "1", "1", "L"),
                                     ("5", "Five", "a,b", "x", "4.5", "1", "1", "L")],
                                    "id string, name string, city string, cuisine string, rating string, "
                                    "rating_count string, cost string, lic_no string")
    got = {r.restaurant_id: r for r in marts.restaurant_performance(warehouse.fct_orders(orders), listing).collect()}
    assert got[77].restaurant_name is None and got[77].orders == 2 and got[77].revenue == 100
    assert got[77].avg_customer_rating == 4.0 and got[77].avg_delivery_min == 30.0
    assert got[5].restaurant_name == "Five" and len(got) == 2


def test_orphan_lines_vanish(spark):
    orders = spark.createDataFrame([_order(1, "Delivered", 100)], ORDER_SCHEMA)
    items = spark.createDataFrame([(10, 1, 3, "fd1", 50, 2, 100, "f"), (11, 2, 3, "fd2", 50, 1, 50, "f")],
                                  "order_item_id bigint, order_id bigint, r_id bigint, f_id string, price bigint, "
                                  "quantity bigint, line_amount bigint, source_file string")
    got = warehouse.fact_order_items(items, orders).collect()
    assert [(r.order_item_id, r.restaurant_id, r.city) for r in got] == [(10, 3, "Loc,Town")]


def test_summary_counts_every_row(spark):
    one = spark.createDataFrame([(1,), (1,)], "x bigint")
    row = marts.summary_stats(one, one.limit(1), one.union(one), one.filter(F.lit(False))).first()
    assert tuple(row) == (2, 1, 4, 0)


def test_merge_keeps_values_of_columns_the_delta_lacks(spark):
    target = spark.createDataFrame([(1, "a", "CODE1"), (2, "b", "CODE2")], "order_id long, status string, promo_code string")
    delta = spark.createDataFrame([(2, "c"), (3, "d")], "order_id long, status string")
    merged = incremental.merge_by_key(target, delta, "order_id").select("order_id", "status", "promo_code")
    assert sorted(map(tuple, merged.collect())) == [(1, "a", "CODE1"), (2, "c", "CODE2"), (3, "d", None)]
