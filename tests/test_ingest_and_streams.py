"""Landing-file ingestion and streams on hand-written landing folders.

Made-up rows only: small CSV and Parquet files written by the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tiffin.operators import marts
from tiffin.streaming import orders as order_streams

SCHEMA = "id bigint, name string, rating double"


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_running_city_revenue_equals_the_batch_aggregate(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("orders", "revenue", "ckpt"))
    schema = ("order_date date, restaurant_city string, order_status string, sales_amount bigint")
    batches = [
        [(dt.date(2024, 1, 3), "Old Town,X", "Delivered", 100), (dt.date(2024, 1, 9), "X", "Cancelled", 50)],
        [(dt.date(2024, 1, 20), "X", "Delivered", 30), (dt.date(2024, 2, 1), None, "Delivered", 7)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "part=*"))
    order_streams.start_city_revenue(spark, stream, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in order_streams.read_city_revenue(spark, table).collect())
    fct = spark.createDataFrame([r for rows in batches for r in rows], schema).withColumnRenamed(
        "restaurant_city", "city")
    want = sorted(tuple(r) for r in marts.city_month_revenue(fct).collect())
    assert got == want


RAW_ORDER_SCHEMA = (
    "order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, r_id bigint, "
    "restaurant_city string, cuisine string, payment_method string, order_status string, items_count bigint, "
    "sales_qty bigint, subtotal bigint, discount bigint, delivery_fee bigint, gst bigint, sales_amount bigint, "
    "customer_rating bigint, delivery_time_min bigint, source_file string")


def _order(order_id, hour, status, file):
    ts = dt.datetime(2024, 1, 5, hour)
    return (order_id, ts, ts.date(), 1, 7, "X", "Thai", "UPI", status, 1, 1, 100, 0, 0, 0, 100, 5, 30, file)


def test_order_upserts_keep_the_latest_version_across_late_and_replayed_batches(spark, scratch_dir):
    fact = os.path.join(scratch_dir, "fact")
    first = spark.createDataFrame([_order(1, 12, "Cancelled", "f2.csv"), _order(2, 9, "Delivered", "f1.csv")],
                                  RAW_ORDER_SCHEMA)
    late = spark.createDataFrame([_order(1, 11, "Delivered", "f1.csv"), _order(3, 8, "Refunded", "f1.csv")],
                                 RAW_ORDER_SCHEMA)
    order_streams.upsert_batch(spark, first, fact)
    order_streams.upsert_batch(spark, late, fact)
    expected = {1: ("Cancelled", False), 2: ("Delivered", True), 3: ("Refunded", False)}
    got = {r.order_id: (r.order_status, r.is_delivered) for r in order_streams.read_order_fact(spark, fact).collect()}
    assert got == expected
    order_streams.upsert_batch(spark, late, fact)          # a replayed micro-batch changes nothing
    again = order_streams.read_order_fact(spark, fact)
    assert {r.order_id: (r.order_status, r.is_delivered) for r in again.collect()} == expected
    assert again.count() == 3


def test_review_stream_labels_each_review_once(spark, scratch_dir):
    from tiffin.streaming import reviews as review_streams
    landing = os.path.join(scratch_dir, "reviews")
    labels, failed, replies, ckpt = (os.path.join(scratch_dir, p) for p in ("labels", "failed", "replies", "ckpt"))
    schema = "review_id bigint, restaurant_id bigint, rating bigint, comment string, source_file string"
    # Made-up review comments.
    spark.createDataFrame([(1, 7, 1, "Cold food and a late rider", "r1.csv"), (2, 7, 5, "Great biryani", "r1.csv"),
                           (3, 7, 3, "   ", "r1.csv")], schema).coalesce(1).write.parquet(f"{landing}/part=0")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{landing}/part=*")
        review_streams.start_review_enrichment(spark, stream, labels, failed, replies, ckpt).awaitTermination()

    run()
    spark.createDataFrame([(2, 7, 5, "Great biryani", "r2.csv"), (4, 8, 4, "Fair price", "r2.csv")],
                          schema).coalesce(1).write.parquet(f"{landing}/part=1")
    run()
    stored = spark.read.parquet(labels)
    assert sorted(r.review_id for r in stored.collect()) == ["1", "2", "4"]
    assert {r.review_id for r in spark.read.parquet(failed).collect()} == {"3"}
