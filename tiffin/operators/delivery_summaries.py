"""Delivery minutes summarised once per city and day; percentiles of any period come from these summaries.

A summary holds a quantile sketch (KLL), and sketches merge. So the percentiles of a month cost
as much as its number of cities and days, however many orders there were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import city_after_last_comma
from tiffin.operators.marts import DELIVERED
from tiffin.sources.store import small_join_side

#: Size of a sketch. Ranks are then off by less than half a percent in 99 of 100 cases, and by one percent practically never.
SKETCH_SIZE = 1000


def summarise_deliveries(orders: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(city, day, deliveries, minutes, files): one summary per city and order date.

    With ``stored`` summaries, only orders of landing files that these don't list in ``files`` are added,
    so a load that is run again changes nothing. A landing file must be complete when it is first summarised.
    """
    rows = orders.filter((F.col("order_status") == DELIVERED) & F.col("delivery_time_min").isNotNull())
    if stored is not None:
        known = stored.select(F.explode("files").alias("source_file")).distinct()
        rows = rows.join(small_join_side(known, "summarised-files"), "source_file", "left_anti")
    new = (rows.groupBy(city_after_last_comma("restaurant_city").alias("city"), F.col("order_date").alias("day"))
           .agg(F.count("*").alias("deliveries"),
                F.kll_sketch_agg_bigint(F.col("delivery_time_min").cast("long"), SKETCH_SIZE).alias("minutes"),
                F.collect_set("source_file").alias("files")))
    if stored is None:
        return new
    return (stored.unionByName(new).groupBy("city", "day")
            .agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_bigint("minutes").alias("minutes"),
                 F.array_distinct(F.flatten(F.collect_list("files"))).alias("files")))


def _percentile(share: float) -> Column:
    return F.kll_sketch_get_quantile_bigint("minutes", F.lit(share)).cast("double").alias(f"p{share * 100:.0f}")


def delivery_times_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(city, deliveries, p50, p90) of the days from ``first`` to ``last``."""
    return (summaries.filter(F.col("day").between(first, last)).groupBy("city")
            .agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_bigint("minutes").alias("minutes"))
            .select("city", "deliveries", _percentile(0.5), _percentile(0.9)))


def delivery_time_trend(summaries: DataFrame, days: int = 28) -> DataFrame:
    """(city, day, deliveries, p50, p90) of the ``days`` days that end with each day.

    Days without deliveries are filled in between a city's first and last day, as long as their period has any.
    """
    by_day = Window.partitionBy("city").orderBy("day")
    gap_ends = F.least(F.date_sub(F.lead("day").over(by_day), 1), F.date_add("day", days - 1))
    until = F.when(F.lead("day").over(by_day).isNotNull(), gap_ends).otherwise(F.col("day"))
    filled = (summaries.withColumn("until", until)
              .withColumn("each", F.explode(F.sequence("day", "until")))
              .select("city", F.col("each").alias("day"),
                      *[F.when(F.col("each") == F.col("day"), F.col(c)).alias(c) for c in ("deliveries", "minutes")]))
    period = Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return (filled.select("city", "day", F.sum("deliveries").over(period).alias("deliveries"),
                          F.kll_merge_agg_bigint("minutes").over(period).alias("minutes"))
            .select("city", "day", "deliveries", _percentile(0.5), _percentile(0.9)))
