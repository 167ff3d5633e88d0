"""The daily build runs end to end, stops on failed checks when asked, and a rerun changes no table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tiffin import jobs
from tiffin.operators import quality
from tiffin.plans.daily_build import daily_build, run_daily
from tiffin.sources import RAW_TABLES, read_raw, read_raw_tables


def test_build_reports_every_step(spark, sf0001, tmp_path):
    report = {r.step: r for r in daily_build(spark, read_raw_tables(spark, sf0001), str(tmp_path / "wh"),
                                             str(tmp_path / "labels"), on_check_failure="warn").collect()}
    for step in ("staging_checks", "dim_customer", "fct_orders", "fact_order_items", "fact_checks",
                 "mart_monthly_city_revenue", "mart_delivery_sla", "mart_restaurant_performance", "enrich_reviews",
                 "mart_review_insights", "export_feed"):
        assert step in report
    assert report["staging_checks"].status == "warn"


def _land(df, folder):
    df.write.mode("append").option("header", True).option("escape", '"').csv(folder)


def test_daily_run_loads_files_once_and_merges_later_ones(spark, sf0001, tmp_path, caplog):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    for name in RAW_TABLES:
        if name != "menu":
            _land(read_raw(spark, sf0001, name), f"{landing}/{name}")

    def run():
        return {r.table_name: (r.row_count, r.failed_checks)
                for r in run_daily(spark, landing, wh, on_check_failure="warn").collect()}

    first = run()
    assert "no landing files for table menu" in caplog.text and first["menu"] == (0, 0)
    for name in set(RAW_TABLES) - {"menu"}:
        assert first[name][0] == read_raw(spark, sf0001, name).count()
    for name in ("dim_customer", "dim_restaurants", "dim_food", "monthly_city_revenue", "delivery_sla",
                 "restaurant_performance"):
        assert first[name] == (getattr(jobs, name)(spark, sf0001).count(), 0)
    assert first["fct_orders"][0] == first["food_orders"][0]
    assert first["fact_order_items"][0] == jobs.fact_order_items_full_build(spark, sf0001).count()
    assert first["dim_date"] == (3 * 365 + 1, 0)
    checks = jobs.staging_quality_checks(spark, sf0001).filter("failures > 0").groupBy("table_name").count().collect()
    for row in checks:
        assert first[row["table_name"]][1] == row["count"]
    assert run() == first

    orders = read_raw(spark, sf0001, "food_orders")
    last = orders.orderBy(F.desc("order_timestamp"), "order_id").limit(1)
    later = last.withColumn("order_timestamp", F.expr("order_timestamp + interval 1 hour"))
    # Made up for the test: one order that is new and one that comes again with a later time.
    _land(later.unionByName(later.withColumn("order_id", F.lit(10**12))), f"{landing}/food_orders")
    again = run()
    copies = orders.join(last.select("order_id"), "order_id", "left_semi").count()
    assert again["food_orders"][0] == first["food_orders"][0] + 2
    assert again["fct_orders"][0] == first["fct_orders"][0] - copies + 2


def test_stop_mode_halts_on_failed_checks(spark, sf0001, tmp_path):
    with pytest.raises(quality.QualityCheckFailed):
        daily_build(spark, read_raw_tables(spark, sf0001), str(tmp_path / "wh"), str(tmp_path / "labels"))
    assert not os.path.exists(tmp_path / "wh" / "dim_customer")


def test_rerun_merges_nothing(spark, sf0001, tmp_path):
    raw = read_raw_tables(spark, sf0001)
    wh, labels = str(tmp_path / "wh"), str(tmp_path / "labels")
    daily_build(spark, raw, wh, labels, on_check_failure="warn")
    again = {r.step: r for r in daily_build(spark, raw, wh, labels, on_check_failure="warn").collect()}
    assert again["fct_orders"].rows == 0 and again["fact_order_items"].rows == 0
