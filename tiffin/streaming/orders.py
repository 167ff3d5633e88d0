"""Streaming maintenance of the order fact and of running monthly city revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import city_after_last_comma, exact_ratio, month_start
from tiffin.operators import incremental, versions, warehouse

VERSION_COLS = ["order_timestamp", "_version_file"]


def upsert_batch(spark: SparkSession, batch: DataFrame, fact_path: str) -> None:
    """Merge one micro-batch of raw order rows into the stored fact, keeping each order's latest version.

    The latest version within the batch is found first; it replaces the stored row
    only when its (timestamp, landing file) is later, so late rows, out-of-order
    files and replays all end in the same table. The batch's rows are counted once
    (kept in memory for the merge), so a small batch looks up its keys' partitions
    with a broadcast instead of shuffling the fact's key index.
    """
    latest = versions.latest_order_versions(batch).withColumnRenamed("source_file", "_version_file")
    rows = warehouse.fct_orders(latest).persist()
    try:
        n = rows.count()
        incremental.upsert_into_table(spark, fact_path, rows, "order_id", "order_date", newer_by=VERSION_COLS,
                                      delta_keys=n)
    finally:
        rows.unpersist()


def start_orders_upsert(spark: SparkSession, orders_stream: DataFrame, fact_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upsert query; with ``available_now`` it drains the stream and stops."""
    writer = (orders_stream.writeStream.foreachBatch(lambda df, _id: upsert_batch(spark, df, fact_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_order_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact in the order fact's columns."""
    return incremental.read_fact(spark, fact_path, warehouse.FCT_ORDER_COLUMNS).drop("_version_file")


def running_city_revenue(orders_stream: DataFrame) -> DataFrame:
    """Running per-(month, cleaned city) counts and GMV of an order stream (stateful aggregation)."""
    status = F.col("order_status")
    return (orders_stream.select(month_start("order_date").alias("month"),
                                 city_after_last_comma("restaurant_city").alias("city"), "order_status",
                                 "sales_amount")
            .groupBy("month", "city")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(status == "Delivered").alias("delivered_orders"),
                 F.count_if(status == "Cancelled").alias("cancelled"),
                 F.coalesce(F.sum(F.when(status == "Delivered", F.col("sales_amount"))), F.lit(0))
                 .cast("bigint").alias("gmv")))


def start_city_revenue(spark: SparkSession, orders_stream: DataFrame, table_path: str, checkpoint_path: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the running aggregate in a table, rewritten whole from the state after each micro-batch.

    The state holds one row per month and city, so each rewrite is small.
    """
    def write(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table_path)
    writer = (running_city_revenue(orders_stream).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_city_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """The running aggregate as the revenue mart's columns, for every city."""
    agg = spark.read.parquet(table_path)
    return agg.select(
        "month", "city", "orders", "delivered_orders",
        exact_ratio("cancelled", "orders", 4).alias("cancel_rate"),
        "gmv",
        exact_ratio("gmv", "delivered_orders", 2).alias("aov"),
    )
