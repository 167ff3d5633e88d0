"""Physical plans: no Python evaluation in the marts, pruned scans, a single scan per mart."""

from __future__ import annotations

import re

import pytest

from tiffin import jobs
from tiffin.operators import marts, versions, warehouse
from tiffin.sources.store import spread_by_key

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")
JVM_ONLY = ["delivery_sla_approx", "top_restaurants", "summary_stats", "clean_restaurants", "latest_order_versions",
            "order_status_changes", "late_rows_per_file", "incremental_missed_updates", "staging_quality_checks",
            "duplicate_key_values", "classify_reviews", "pending_reviews", "latest_review_labels",
            "label_value_checks", "distinct_customers_approx", "revenue_by_age_segment", "revenue_by_day_type",
            "dish_sales", "city_delivery_speed", "orders_by_hour", "period_over_period", "revenue_series",
            "repeat_customer_rate", "customer_cohort_retention", "restaurant_rating_vs_reviews", "late_order_lines",
            "city_top_restaurants", "order_line_reconciliation", "restaurant_sla_breaches", "payment_method_mix",
            "hourly_demand_heatmap", "customer_first_90_days_value"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_revenue_mart_reads_four_columns_once(spark, sf0001):
    fct = warehouse.fct_orders(spark.read.parquet(f"{sf0001}/food_orders.parquet"))
    df = marts.monthly_city_revenue(fct)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReadSchema: struct<order_date:date,restaurant_city:string,order_status:string,sales_amount:bigint>" in final


def test_delivery_filter_reaches_the_scan(spark, sf0001):
    fct = warehouse.fct_orders(spark.read.parquet(f"{sf0001}/food_orders.parquet"))
    plan = _plan(marts.delivery_sla(fct))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Delivered)]" in plan


def test_cohort_and_repeat_scans_read_only_the_order_keys(spark, sf0001):
    for name in ("repeat_customer_rate", "customer_cohort_retention"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert plan.count("FileScan parquet") == 1, plan
        scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
        assert [c.split("#")[0] for c in scanned.split(",")] == [
            "order_id", "order_timestamp", "order_date", "user_id", "restaurant_city", "source_file"], scanned


def test_per_city_ranking_window_runs_on_the_aggregate(spark, sf0001):
    """The ranking window is partitioned by city and fed by the per-(city, restaurant) aggregate."""
    plan = _plan(jobs.city_top_restaurants(spark, sf0001))
    window = plan[plan.index("Window"):]
    assert "HashAggregate(keys=[city" in window and "SinglePartition" not in plan, plan


def test_staging_checks_scan_each_table_once(spark, sf0001):
    """Unique and not-null checks of one table share one pass, so each raw table is scanned once."""
    df = jobs.staging_quality_checks(spark, sf0001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    scanned = re.findall(r"/([a-z_]+)\.parquet\]", final)
    assert sorted(scanned) == ["food_orders", "order_items", "restaurants", "reviews", "users"], final


def test_rows_spread_by_key_stay_in_all_partitions(spark):
    """Adaptive execution merges the small partitions of a join, but not those of a spread side."""
    small = spark.range(100).hint("merge")
    spread = small.join(spread_by_key(spark.range(100), "id"), "id", "left_semi")
    assert small.join(spark.range(100), "id", "left_semi").rdd.getNumPartitions() < 8
    assert spread.rdd.getNumPartitions() == 8 and spread.count() == 100


def test_dish_pairs_read_the_baskets_once(spark, sf0001):
    """Pairs, dishes and orders are counted in one stored pass, so the rows returned need no raw table."""
    plan = _plan(jobs.dishes_ordered_together(spark, sf0001))
    assert "order_items.parquet" not in plan and "food_orders.parquet" not in plan, plan


def test_lines_and_orders_meet_in_all_partitions(spark):
    """The join of lines and orders keeps the session's partitions, however few rows they hold."""
    items = spark.createDataFrame(
        [(n, n, 1, "d", 5, 1, 5, "order_items_20250101.csv") for n in range(100)],
        "order_item_id long, order_id long, r_id long, f_id string, price long, quantity long, line_amount long, "
        "source_file string")
    orders = spark.range(100).selectExpr("id AS order_id", "timestamp'2025-01-01' AS order_timestamp",
                                         "date'2025-01-01' AS order_date", "'Agra' AS restaurant_city")
    stamped = versions.lines_with_landing_file(items, orders.hint("merge"))
    assert stamped.rdd.getNumPartitions() == 8 and stamped.count() == 100
