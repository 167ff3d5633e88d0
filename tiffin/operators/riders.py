"""How many riders each city needed: orders under way at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import city_after_last_comma

#: An order that took longer than this, in minutes, is taken for a mistake.
LONGEST_MINUTES = 1440
_HOUR = 3_600_000_000


def order_spans(orders: DataFrame) -> DataFrame:
    """``city, placed, minutes`` of each order id: from its earliest row, for its largest delivery minutes.

    Of several earliest rows the smallest city counts. Orders without a time, or with minutes that are
    missing or outside 1 to ``LONGEST_MINUTES``, are left out.
    """
    city = city_after_last_comma("restaurant_city")
    first = F.when(F.col("order_timestamp").isNotNull(), F.struct(
        F.col("order_timestamp").alias("placed"), city.isNull().alias("unknown"), city.alias("city")))
    return (orders.filter("order_id IS NOT NULL").groupBy("order_id")
            .agg(F.min(first).alias("first"), F.max("delivery_time_min").alias("minutes"))
            .filter(F.col("first").isNotNull() & F.col("minutes").between(1, LONGEST_MINUTES))
            .select("first.city", "first.placed", F.col("minutes").cast("int").alias("minutes")))


def orders_open_at_once(orders: DataFrame) -> DataFrame:
    """Per city and clock hour, the most orders under way at one moment, and the first such moment.

    Each order is cut at full hours, so an hour's peak needs only the orders of that hour. Starts count
    up and ends count down; they are added per moment before the running sum, and an order that ends
    when another starts doesn't overlap it.
    """
    into_hour = F.expr("CAST((minute(placed) * 60 + extract(SECOND FROM placed)) * 1000000 AS BIGINT)")
    last = F.expr(f"CAST((into_hour + minutes * 60000000L - 1) DIV {_HOUR}L AS INT)")
    pieces = (order_spans(orders).withColumn("into_hour", into_hour)
              .select("city", "placed", F.expr("placed + make_dt_interval(0, 0, minutes)").alias("done"),
                      F.expr("placed - make_dt_interval(0, 0, minute(placed), extract(SECOND FROM placed))").alias("from"),
                      F.explode(F.sequence(F.lit(0), last)).alias("later"))
              .withColumn("hour", F.expr("`from` + make_dt_interval(0, later)")))
    ends = F.when(F.col("done") < F.expr("hour + INTERVAL '1' HOUR"), F.struct(F.col("done").alias("moment"),
                                                                              F.lit(-1).alias("change")))
    starts = F.struct(F.greatest("placed", "hour").alias("moment"), F.lit(1).alias("change"))
    changes = (pieces.select("city", "hour", F.inline(F.array_compact(F.array(starts, ends))))
               .groupBy("city", "hour", "moment").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("city", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("open", F.sum("change").over(so_far)).groupBy("city", "hour")
            .agg(F.max("open").alias("peak_orders"), F.min_by("moment", F.struct(-F.col("open"), "moment")).alias("peak_at")))
