"""Expected orders per city and day, and restaurants to suggest to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import city_after_last_comma
from tiffin.operators.restatement import final_order_versions

#: Days forecast, and days held back to test the forecast.
HORIZON_DAYS = 28
#: Days before the forecast from which levels and weekday patterns are learned.
LEARNED_DAYS = 56


def city_daily_orders(orders: DataFrame) -> DataFrame:
    """(city, day, orders): each order once, at its final version. Orders without a city are left out."""
    return (final_order_versions(orders)
            .groupBy(city_after_last_comma("restaurant_city").alias("city"), F.col("order_date").alias("day"))
            .agg(F.count("*").alias("orders")).filter("city IS NOT NULL AND day IS NOT NULL"))


def _forecast(daily: DataFrame, cities: DataFrame, last_known: dt.date) -> DataFrame:
    """(city, day, forecast) for the days after ``last_known``, from orders up to that day."""
    known = daily.filter(F.col("day").between(last_known - dt.timedelta(LEARNED_DAYS - 1), last_known))
    days = F.count_distinct("day")
    level = known.agg((F.sum("orders") / days).alias("level"), days.alias("days"))
    by_weekday = known.groupBy(F.weekday("day").alias("weekday")).agg((F.sum("orders") / days).alias("mean"))
    by_city = known.groupBy("city").agg(F.sum("orders").alias("total"))
    ahead = F.sequence(F.lit(last_known + dt.timedelta(1)), F.lit(last_known + dt.timedelta(HORIZON_DAYS)))
    factor = F.coalesce(F.col("mean") / level.select("level").scalar(), F.lit(1.0))
    mean = F.col("total") / level.select("days").scalar()
    return (cities.join(by_city, "city", "left").withColumn("day", F.explode(ahead))
            .withColumn("weekday", F.weekday("day")).join(F.broadcast(by_weekday), "weekday", "left")
            .select("city", "day", F.coalesce(mean * factor, F.lit(0.0)).alias("forecast")))


def city_demand_forecast(daily: DataFrame) -> DataFrame:
    """Expected orders of each city for the next 28 days, and for the last 28 known days as a test.

    A city's mean orders per day over the last eight weeks are scaled by how busy that weekday is
    in all cities together, so small cities get a steady weekly pattern too. The test days are
    forecast only from the days before them and come with their ``actual`` orders.

    ``daily`` is the result of :func:`city_daily_orders`, best stored, as it is read several times.
    """
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("city", "day", F.lit(0.0).alias("forecast"), F.col("orders").alias("actual"))
    cities = daily.select("city").distinct()
    test = _forecast(daily, cities, last - dt.timedelta(HORIZON_DAYS)).join(daily, ["city", "day"], "left").select(
        "city", "day", "forecast", F.coalesce("orders", F.lit(0)).alias("actual"))
    ahead = _forecast(daily, cities, last).withColumn("actual", F.lit(None).cast("bigint"))
    return test.unionByName(ahead)


def restaurant_recommendations(orders: DataFrame, as_of: dt.date | None = None, suggestions: int = 10) -> DataFrame:
    """For each customer, the restaurants with the most orders among those they haven't ordered from yet.

    Only orders up to ``as_of`` (default: 28 days before the latest) are learned from;
    ``ordered_since`` tells whether the customer ordered there afterwards.

    A customer who knows h restaurants finds the suggestions among the first h + 10, so each customer's
    list is worked out from the ranks they know, without pairing customers with restaurants.
    """
    rows = orders.filter("user_id IS NOT NULL AND r_id IS NOT NULL").select("order_id", "order_date", "user_id", "r_id")
    if as_of is None:
        latest = rows.agg(F.max("order_date")).first()[0]
        as_of = (latest or dt.date.today()) - dt.timedelta(28)
    past = rows.filter(F.col("order_date") <= F.lit(as_of))
    visited = past.select("user_id", "r_id").distinct()
    most = visited.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    top = (past.select("r_id", "order_id").distinct().groupBy("r_id").agg(F.count("*").alias("orders"))
           .orderBy(F.desc("orders"), "r_id").limit(most + suggestions))
    ranked = top.agg(F.transform(
        F.sort_array(F.collect_list(F.struct((-F.col("orders")).alias("order"), "r_id"))), lambda r: r["r_id"]))
    unknown = F.array_except("ranked", "known")
    since = (rows.filter(F.col("order_date") > F.lit(as_of)).select("user_id", F.col("r_id").alias("restaurant_id"))
             .distinct().withColumn("ordered_since", F.lit(True)))
    return (visited.groupBy("user_id").agg(F.collect_list("r_id").alias("known"))
            .withColumn("ranked", F.slice(ranked.scalar(), 1, F.size("known") + suggestions))
            .select("user_id", F.posexplode(F.slice(unknown, 1, suggestions)).alias("place", "restaurant_id"))
            .join(since, ["user_id", "restaurant_id"], "left")
            .select("user_id", (F.col("place") + 1).alias("position"), "restaurant_id",
                    F.coalesce("ordered_since", F.lit(False)).alias("ordered_since")))
