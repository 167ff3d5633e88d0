"""Final order versions, and how far closed months still move after later files land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import month_start
from tiffin.operators.marts import DELIVERED

#: Versions of an order are compared by these columns in turn; NULL is smallest.
VERSION_COLUMNS = ("order_timestamp", "source_file", "order_status", "sales_amount", "order_date", "user_id",
                   "r_id", "restaurant_city")


def final_order_versions(orders: DataFrame) -> DataFrame:
    """One row per order id with ``VERSION_COLUMNS`` of its latest version.

    Ties on time and landing file are broken by the remaining columns, so the result does
    not depend on row order. The maximum combines on the map side.
    """
    return (orders.filter("order_id IS NOT NULL").groupBy("order_id")
            .agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version"))
            .select("order_id", "version.*"))


def landing_day(source_file: str) -> Column:
    """The day in the name of an order file, ``orders_YYYYMMDD.csv``; NULL for files named otherwise."""
    return F.try_to_date(F.regexp_extract(source_file, r"^orders_(\d{8})\.csv$", 1), "yyyyMMdd")


def month_close_restatement(orders: DataFrame) -> DataFrame:
    """Per month, orders and delivered GMV as known at month end against the final figures.

    At the close of a month only rows of files landed by its last day count; the final figures
    take all rows, also those of files without a date in their name. Either way an order
    counts once, at its latest version, in the month of that version's date.

    Rows shrink to one per order and landing month first. What was known of an order after
    one landing month holds until the next one in which it has rows, so each such span
    decides by itself whether its version's month closed within it.
    """
    known = (orders.filter("order_id IS NOT NULL").groupBy("order_id", month_start(landing_day("source_file")).alias("landed"))
             .agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version")))
    by_landing = Window.partitionBy("order_id").orderBy("landed")  # files without a date come first
    dated = F.when(F.col("landed").isNotNull(), F.col("version"))
    spans = known.select(
        "landed", F.lead("landed").over(by_landing).alias("next_landed"),
        F.max(dated).over(by_landing).alias("at_close"), F.max("version").over(by_landing).alias("final"))
    closed = month_start("at_close.order_date")
    in_span = (closed >= F.col("landed")) & (F.col("next_landed").isNull() | (closed < F.col("next_landed")))
    counted = spans.select(F.explode(F.array(
        F.struct(F.lit(True).alias("close"), in_span.alias("counts"), F.col("at_close").alias("version")),
        F.struct(F.lit(False).alias("close"), F.col("next_landed").isNull().alias("counts"),
                 F.col("final").alias("version")))).alias("c")).filter("c.counts").select("c.close", "c.version.*")

    amount = F.when(F.col("order_status") == DELIVERED, F.col("sales_amount"))
    figures = []
    for name, chosen in (("close", F.col("close")), ("final", ~F.col("close"))):
        figures += [F.count_if(chosen).alias(f"{name}_orders"),
                    F.coalesce(F.sum(F.when(chosen, amount)), F.lit(0)).cast("bigint").alias(f"{name}_gmv")]
    change = F.try_divide(100.0 * (F.col("final_gmv") - F.col("close_gmv")), F.col("close_gmv"))
    return (counted.groupBy(month_start("order_date").alias("month")).agg(*figures)
            .withColumn("gmv_change_pct", change).orderBy("month"))
