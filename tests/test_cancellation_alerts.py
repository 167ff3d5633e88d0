"""Alerts on made-up cancelled orders that arrive in several batches."""

from __future__ import annotations

import datetime as dt

import pytest

from tiffin.streaming.alerts import STATES_PER_DAY, start_cancellation_alerts

SCHEMA = "order_id long, r_id long, order_date date, order_status string, source_file string"


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_third_order_raises_one_alert_across_restarts(spark, scratch_dir, files_per_batch):
    day = dt.date(2025, 3, 1)

    def land(date, orders, status="Cancelled", restaurant=5):
        name = f"orders_{date:%Y%m%d}.csv"
        rows = [(o, restaurant, day, status, name) for o in orders]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def drain():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{scratch_dir}/in")
        start_cancellation_alerts(stream, f"{scratch_dir}/alerts", f"{scratch_dir}/progress").awaitTermination()
        return [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/alerts").collect()]

    land(day, [1, 1, 2])
    land(day, [8, 9], status="Delivered")
    land(day, [1, 2, 3], restaurant=None)
    land(day, [1, 2], restaurant=6)
    assert drain() == []
    land(day + dt.timedelta(2), [2, 1])  # sent again
    land(day + dt.timedelta(3), [3])
    assert drain() == [(5, day, "orders_20250304.csv")]
    land(day + dt.timedelta(4), [4, 5, 6, 7])
    land(day + dt.timedelta(8), [3], restaurant=6)  # too late to count
    land(day + dt.timedelta(30), [10, 11, 12], restaurant=6)
    assert drain() == [(5, day, "orders_20250304.csv")]


def test_restaurants_of_a_day_share_states(spark, scratch_dir):
    day = dt.date(2025, 3, 1)
    rows = [(3 * r + i, r, day, "Cancelled", f"orders_2025030{i + 1}.csv") for r in range(200) for i in range(1 + 2 * (r % 2))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/in")
    query = start_cancellation_alerts(spark.readStream.schema(SCHEMA).parquet(f"{scratch_dir}/in"),
                                      f"{scratch_dir}/alerts", f"{scratch_dir}/progress")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= STATES_PER_DAY
    alerts = spark.read.parquet(f"{scratch_dir}/alerts").collect()
    assert sorted(map(tuple, alerts)) == [(r, day, "orders_20250303.csv") for r in range(1, 200, 2)]
