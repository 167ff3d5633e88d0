"""Dashboard feeds: JSON Lines written from the executors read back exactly, NULLs and dates included."""

from __future__ import annotations

import datetime as dt
import json
import os

from tiffin.sources import feeds


def test_feed_round_trip_keeps_nulls_dates_and_lowercases_names(spark, scratch_dir):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "Greyhaven", 12, None), (dt.date(2024, 2, 1), None, 0, 31.5)],
        "MONTH date, City string, orders bigint, aov double")
    path = os.path.join(scratch_dir, "city_revenue")
    assert feeds.write_feed(df, path) == 2
    lines = [json.loads(line) for p in sorted(os.listdir(path)) if p.endswith(".json")
             for line in open(os.path.join(path, p), encoding="utf-8")]
    assert sorted(lines, key=lambda o: o["MONTH"]) == [
        {"MONTH": "2024-01-01", "City": "Greyhaven", "orders": 12, "aov": None},
        {"MONTH": "2024-02-01", "City": None, "orders": 0, "aov": 31.5},
    ]
    back = feeds.read_feed(spark, path, schema=spark.createDataFrame([], "month date, city string, orders bigint, "
                                                                          "aov double").schema)
    assert sorted(back.collect()) == sorted(spark.createDataFrame(df.rdd, back.schema).collect())


def test_array_file_layout_is_readable(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary_stats.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"TOTAL_ORDERS": 10, "TOTAL_USERS": None}], fh, indent=2)
    back = feeds.read_feed(spark, path, array_file=True)
    assert sorted(back.columns) == ["total_orders", "total_users"]
    assert back.collect()[0]["total_orders"] == 10
