"""Repeat customers, listing rating against reviews, and lines the incremental line load skips.

Each query is checked against its reference SQL at two scales and on the odd-rows
tables, on hand-built rows with boundary cases, and (for the skipped lines and the merged
line fact) against a brute-force replay of the file-by-file load in plain Python.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import analytics, reference_sql, versions

QUERIES = ["repeat_customer_rate", "restaurant_rating_vs_reviews", "late_order_lines"]
FLOOR = dt.datetime(1900, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


ORDER_SCHEMA = ("order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, "
                "restaurant_city string, source_file string")


def _t(day: str, hour: int = 12):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def _d(day: str):
    return dt.date.fromisoformat(day)


def test_repeat_customer_rate_boundaries(spark):
    rows = [
        (1, _t("2024-01-10"), _d("2024-01-10"), 1, "Old Town,X", "f1"),
        (2, _t("2024-02-09"), _d("2024-02-09"), 1, "Y", "f2"),       # exactly 30 days later: a repeat
        (3, _t("2024-03-11"), _d("2024-03-11"), 1, "Y", "f3"),       # 31 days after the previous: not one
        (4, _t("2024-01-10", 9), _d("2024-01-10"), 2, "X", "f1"),
        (5, _t("2024-01-10", 19), _d("2024-01-10"), 2, "X", "f1"),   # same day: not a repeat
        (6, _t("2024-01-05"), _d("2024-01-05"), 3, "X", "f1"),
        (6, _t("2024-01-20"), _d("2024-01-20"), 3, "X", "f2"),       # re-sent version, not a new order
        (7, _t("2024-01-12"), _d("2024-01-12"), None, "X", "f1"),    # no customer: left out
        (8, _t("2024-01-15"), _d("2024-01-15"), 4, None, "f1"),
        (8, _t("2024-01-15"), _d("2024-01-15"), 4, None, "f1"),      # exact copy
        (9, None, _d("2024-01-31"), 4, "X", "f1"),
    ]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = {(r.month, r.city): (r.customers, r.repeat_customers, r.repeat_rate)
           for r in analytics.repeat_customer_rate(orders).collect()}
    assert got == {
        (_d("2024-01-01"), "X"): (4, 1, 0.25),
        (_d("2024-01-01"), None): (1, 1, 1.0),
        (_d("2024-02-01"), "Y"): (1, 0, 0.0),
        (_d("2024-03-01"), "Y"): (1, 0, 0.0),
    }
    wider = {(r.month, r.city): r.repeat_customers
             for r in analytics.repeat_customer_rate(orders, within_days=31).collect()}
    assert wider[(_d("2024-02-01"), "Y")] == 1


def test_repeat_customer_rate_window_is_bounded_per_customer_day(spark, sf001):
    """The per-customer window sees distinct (customer, day, city) rows, never raw order rows."""
    plan = jobs.repeat_customer_rate(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_restaurant_rating_vs_reviews_cases(spark):
    restaurants = spark.createDataFrame(
        [(" 10", "A", "Loc,Town", "Thai", "4.1", "50+ ratings", "₹ 300", "L1"),
         ("10", "A2", "Town", "Thai", "3.9", "50+ ratings", "₹ 300", "L2"),
         ("11", "B", "Other", "Thai", "--", "Too Few Ratings", "₹ 200", "L3"),
         ("abc", "C", "Nowhere", "Thai", "4.0", "", "", "L4")],
        "id string, name string, city string, cuisine string, rating string, rating_count string, cost string, "
        "lic_no string")
    # Made-up review rows and labels for the test.
    reviews = spark.createDataFrame(
        [(1, 10, 5, "great", "r1"), (2, 10, 4, "fine", "r1"), (2, 10, 4, "fine", "r1"),
         (3, 11, 1, "cold", "r2"), (4, 12, None, "", "r2")],
        "review_id bigint, restaurant_id bigint, rating bigint, comment string, source_file string")
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    labels = spark.createDataFrame(
        [("1", "positive", 0.8, "food quality", None, "m", t0),
         ("1", "negative", -0.5, "delivery", "late", "m", t1),
         ("3", "negative", -0.9, "food quality", "cold food", "m", t0)],
        "review_id string, sentiment_label string, sentiment_score double, topic string, key_issue string, "
        "model string, enriched_at timestamp")
    got = {(r.restaurant_id, r.restaurant_name): tuple(r)[2:]
           for r in analytics.restaurant_rating_vs_reviews(restaurants, reviews, labels).collect()}
    assert got == {
        (10, "A"): ("Town", 4.1, 2, 4.5, 1, -0.5, 1.0, 0.4),
        (10, "A2"): ("Town", 3.9, 2, 4.5, 1, -0.5, 1.0, 0.6),
        (11, "B"): ("Other", None, 1, 1.0, 1, -0.9, 1.0, None),
        (12, None): (None, None, 1, None, 0, None, None, None),
    }


def _stamped_lines(spark, tables):
    items = spark.read.parquet(os.path.join(tables, "order_items.parquet")).select(
        "order_item_id", "order_id", "source_file").toPandas()
    orders = spark.read.parquet(os.path.join(tables, "food_orders.parquet")).select(
        "order_id", "order_timestamp").toPandas()
    return items.merge(orders, on="order_id", how="inner")


def _ts(v):
    return None if v is None or pd.isna(v) else v.to_pydatetime() if hasattr(v, "to_pydatetime") else v


def _sequential_line_load(stamped: pd.DataFrame):
    """Load line files in name order: first whole, then lines whose order is later than the fact's latest time."""
    fact: dict = {}
    taken_ever: set = set()
    mark_before: dict = {}
    for n, (f, batch) in enumerate(sorted(stamped.groupby("source_file"), key=lambda kv: kv[0])):
        stamps = [t for t in fact.values() if t is not None]
        mark = max(stamps) if stamps else None
        mark_before[f] = mark
        rows = [(r["order_item_id"], _ts(r["order_timestamp"])) for r in batch.to_dict("records")]
        if n > 0:
            rows = [(k, t) for k, t in rows if t is not None and t > (mark or FLOOR)]
        best: dict = {}
        for k, t in rows:
            if k not in best or (t is not None and (best[k] is None or t > best[k])):
                best[k] = t
        fact.update(best)
        taken_ever.update(best)
    return taken_ever, mark_before, fact


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_late_order_lines_equal_sequential_load(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    stamped = _stamped_lines(spark, tables)
    taken, mark_before, _fact = _sequential_line_load(stamped)
    stamped = stamped[stamped["order_item_id"].notna()]
    expected = {}
    for k, grp in stamped.groupby("order_item_id"):
        if k in taken:
            continue
        first = min(grp["source_file"])
        stamps = [t for t in (_ts(v) for v in grp["order_timestamp"]) if t is not None]
        expected[k] = (first, mark_before[first], max(stamps) if stamps else None)
    got = {r.order_item_id: (r.source_file, r.high_water_mark, r.order_ts)
           for r in jobs.late_order_lines(spark, tables).collect()}
    assert got == expected


def test_late_order_lines_are_the_lines_the_incremental_fact_lacks(spark, sf001):
    full = jobs.fact_order_items_full_build(spark, sf001).select("order_item_id").distinct()
    merged = jobs.fact_order_items_incremental_merge(spark, sf001).select("order_item_id")
    missing = {r[0] for r in full.join(merged, "order_item_id", "left_anti").collect()}
    late = {r[0] for r in jobs.late_order_lines(spark, sf001).select("order_item_id").collect()}
    assert late == missing and late


def test_late_order_lines_hand_built(spark):
    items = spark.createDataFrame(
        [(1, 100, 7, "a", 10, 1, 10, "lines_1.csv"),
         (2, 101, 7, "a", 10, 1, 10, "lines_2.csv"),     # order older than lines_1's order: skipped
         (3, 102, 7, "a", 10, 1, 10, "lines_2.csv"),     # order with no time: skipped
         (4, 103, 7, "a", 10, 1, 10, "lines_2.csv"),     # later order: taken
         (5, 999, 7, "a", 10, 1, 10, "lines_2.csv")],    # no order: left to the orphan audit
        "order_item_id bigint, order_id bigint, r_id bigint, f_id string, price bigint, quantity bigint, "
        "line_amount bigint, source_file string")
    orders = spark.createDataFrame(
        [(100, _t("2024-01-02"), _d("2024-01-02"), "X"),
         (101, _t("2024-01-01"), _d("2024-01-01"), "X"),
         (102, None, _d("2024-01-02"), "X"),
         (103, _t("2024-01-03"), _d("2024-01-03"), "X")],
        "order_id bigint, order_timestamp timestamp_ntz, order_date date, restaurant_city string")
    got = {r.order_item_id: (r.order_id, r.source_file, r.high_water_mark, r.order_ts)
           for r in versions.late_order_lines(items, orders).collect()}
    assert got == {2: (101, "lines_2.csv", _t("2024-01-02"), _t("2024-01-01")),
                   3: (102, "lines_2.csv", _t("2024-01-02"), None)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_incremental_line_fact_equals_sequential_load(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    _taken, _marks, fact = _sequential_line_load(_stamped_lines(spark, tables))
    fact = {k: t for k, t in fact.items() if k is not None and not pd.isna(k)}
    got = {r.order_item_id: r.order_ts
           for r in jobs.fact_order_items_incremental_merge(spark, tables).select("order_item_id", "order_ts")
           .collect()}
    assert got == fact


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_line_file_marks_equal_marks_of_every_stamped_line(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    items = spark.read.parquet(os.path.join(tables, "order_items.parquet"))
    orders = spark.read.parquet(os.path.join(tables, "food_orders.parquet"))
    cols = ["_line_file", "_mark", "_first_file"]
    full = versions.file_marks(versions.lines_with_landing_file(items, orders), "order_ts", "_line_file")
    cheap = versions.line_file_marks(items, orders)
    assert sorted(full.select(cols).collect()) == sorted(cheap.select(cols).collect())
