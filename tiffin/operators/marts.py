"""Aggregate marts over the order fact, the restaurant listing and the review labels.

Plans aggregate first and join late: every mart groups the large fact down to
small per-key rows (partial aggregation on the map side, so a hot restaurant or
city costs one combined row per task), and only then joins dimensions or cuts
the top groups, ranking the aggregated rows rather than re-reading the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import city_after_last_comma, exact_ratio, id_text, month_start
from tiffin.sources.store import small_join_side

DELIVERED = "Delivered"
CANCELLED = "Cancelled"


def keep_top_groups(df: DataFrame, key: str, metric: str, n: int = 15) -> DataFrame:
    """Keep every row of the ``n`` groups of ``key`` with the largest summed ``metric``.

    Ties go to the smaller key, NULL last. A NULL key can take a slot but keeps no
    rows. ``df`` should already be an aggregate (one row per key and period): the
    group totals and the ranking are windows over those rows, so the large input is
    scanned once, and the unpartitioned ranking window sees one row per key and
    period, not one per order.
    """
    ranked = df.withColumn("_total", F.sum(metric).over(Window.partitionBy(key)))
    order = Window.orderBy(F.col("_total").desc(), F.col(key).asc_nulls_last())
    ranked = ranked.withColumn("_rank", F.dense_rank().over(order))
    return ranked.filter((F.col("_rank") <= n) & F.col(key).isNotNull()).select(*df.columns)


def city_month_revenue(fct: DataFrame) -> DataFrame:
    """Per month and cleaned city: orders, delivered orders, cancel rate, GMV and average order value.

    Every row of the fact counts. ``cancel_rate`` is cancelled over all orders (4 places);
    ``gmv`` sums delivered sales; ``aov`` is GMV per delivered order (2 places), NULL
    when nothing was delivered.
    """
    status = F.col("order_status")
    delivered = status == DELIVERED
    agg = (
        fct.select(
            month_start("order_date").alias("month"),
            city_after_last_comma("city").alias("city"),
            "order_status",
            "sales_amount",
        )
        .groupBy("month", "city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(delivered).alias("delivered_orders"),
            F.count_if(status == CANCELLED).alias("_cancelled"),
            F.coalesce(F.sum(F.when(delivered, F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("gmv"),
        )
    )
    return agg.select(
        "month",
        "city",
        "orders",
        "delivered_orders",
        exact_ratio("_cancelled", "orders", 4).alias("cancel_rate"),
        "gmv",
        exact_ratio("gmv", "delivered_orders", 2).alias("aov"),
    )


def monthly_city_revenue(fct: DataFrame, top_n: int | None = 15) -> DataFrame:
    """Monthly revenue per city for the ``top_n`` cities by total GMV, ordered by month then city.

    ``top_n=None`` keeps every city (a NULL city included as a group).
    """
    agg = city_month_revenue(fct)
    if top_n is not None:
        agg = keep_top_groups(agg, "city", "gmv", top_n)
    return agg.orderBy("month", "city")


def city_hour_delivery(fct: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Delivered orders and the 0.5 and 0.9 quantiles of delivery minutes per cleaned city and hour.

    ``exact=True`` interpolates exact percentiles (10, 20, 30, 40 give 25 and 37) and
    rounds them to 1 place; the aggregation state grows with distinct minute values,
    which are few. ``exact=False`` uses the mergeable quantile sketch of
    ``percentile_approx`` with rank error at most ``1/accuracy`` of the group size and
    returns stored values.
    """
    rows = fct.filter(F.col("order_status") == DELIVERED).select(
        city_after_last_comma("city").alias("city"),
        F.hour("order_timestamp").alias("order_hour"),
        "delivery_time_min",
    )
    if exact:
        q = F.percentile(F.col("delivery_time_min"), F.array(F.lit(0.5), F.lit(0.9)))
    else:
        q = F.percentile_approx(F.col("delivery_time_min"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    agg = rows.groupBy("city", "order_hour").agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
    if exact:
        p50, p90 = F.round(F.col("_q")[0], 1), F.round(F.col("_q")[1], 1)
    else:
        p50, p90 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double")
    return agg.select("city", "order_hour", "delivered_orders", p50.alias("p50"), p90.alias("p90"))


def delivery_sla(fct: DataFrame, top_n: int | None = 15) -> DataFrame:
    """Delivery SLA mart: exact hourly delivery percentiles for the ``top_n`` cities by deliveries.

    Cities are ranked by delivered orders over all hours, which can differ from the
    revenue mart's list. Ordered by city, then hour.
    """
    agg = city_hour_delivery(fct, exact=True)
    if top_n is not None:
        agg = keep_top_groups(agg, "city", "delivered_orders", top_n)
    return agg.orderBy("city", "order_hour")


def delivery_sla_approx(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate hourly delivery percentiles for every city, from mergeable quantile sketches."""
    return city_hour_delivery(fct, exact=False, accuracy=accuracy).orderBy("city", "order_hour")


def restaurant_sla_breaches(fct: DataFrame) -> DataFrame:
    """Per restaurant: delivered orders slower than the published 90th percentile of their city and hour.

    The threshold is the delivery mart's exact p90 (rounded to 1 place) of the order's
    cleaned city and hour, computed over every city. ``breaches`` counts delivered
    orders with more delivery minutes than that; ``breach_rate`` is breaches over
    delivered orders (4 places). Delivered orders without minutes count as delivered
    but never breach.

    The thresholds are one row per city and hour, so joining them back to the delivered
    orders is a join against a small aggregate, broadcast after it is counted; a
    city holding a large share of orders never becomes one window partition.
    """
    thresholds = small_join_side(city_hour_delivery(fct, exact=True).select("city", "order_hour", "p90"), "thresholds")
    delivered = fct.filter(F.col("order_status") == DELIVERED).select(
        "restaurant_id", city_after_last_comma("city").alias("city"), F.hour("order_timestamp").alias("order_hour"),
        "delivery_time_min")
    joined = delivered.join(thresholds, (delivered["city"].eqNullSafe(thresholds["city"]))
                            & (delivered["order_hour"].eqNullSafe(thresholds["order_hour"])), "left")
    per = joined.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delivery_time_min") > F.col("p90")).alias("breaches"),
    )
    return per.select("restaurant_id", F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
                      F.col("breaches").cast("bigint").alias("breaches"),
                      exact_ratio("breaches", "delivered_orders", 4).alias("breach_rate"))


def payment_method_mix(fct: DataFrame) -> DataFrame:
    """Per month and payment method: orders, delivered orders, cancel rate, GMV and share of the month's orders.

    ``cancel_rate`` and ``order_share`` have 4 places; ``gmv`` sums delivered sales. The
    month total is a window over the aggregated rows, partitioned by month, so it sees
    one row per payment method.
    """
    status = F.col("order_status")
    agg = (fct.select(month_start("order_date").alias("month"), "payment_method", "order_status", "sales_amount")
           .groupBy("month", "payment_method")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(status == DELIVERED).alias("delivered_orders"),
                F.count_if(status == CANCELLED).alias("_cancelled"),
                F.coalesce(F.sum(F.when(status == DELIVERED, F.col("sales_amount"))), F.lit(0)).cast("bigint")
                .alias("gmv")))
    month_orders = F.sum("orders").over(Window.partitionBy("month"))
    return agg.select(
        "month", "payment_method", F.col("orders").cast("bigint").alias("orders"),
        F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        exact_ratio("_cancelled", "orders", 4).alias("cancel_rate"), "gmv",
        exact_ratio(F.col("orders"), month_orders, 4).alias("order_share"),
    )


def hourly_demand_heatmap(fct: DataFrame) -> DataFrame:
    """Orders per cleaned city, day of week (1 = Monday .. 7 = Sunday) and hour of the order time.

    ``delivered_orders`` counts status ``Delivered``; ``city_share`` is the cell's share
    of the city's orders (4 places). Orders without a time fall in the NULL day and
    hour. The city total is a window over the aggregated cells, at most 7 x 24 (plus
    the NULL cell) per city.
    """
    ts = F.col("order_timestamp")
    cells = (fct.select(city_after_last_comma("city").alias("city"),
                        (F.weekday(ts) + 1).alias("day_of_week"), F.hour(ts).alias("order_hour"), "order_status")
             .groupBy("city", "day_of_week", "order_hour")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.count_if(F.col("order_status") == DELIVERED).alias("delivered_orders")))
    city_orders = F.sum("orders").over(Window.partitionBy("city"))
    return cells.select(
        "city", F.col("day_of_week").cast("int").alias("day_of_week"), F.col("order_hour").cast("int").alias("order_hour"),
        F.col("orders").cast("bigint").alias("orders"), F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        exact_ratio(F.col("orders"), city_orders, 4).alias("city_share"),
    )


def restaurant_performance(fct: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders, delivered revenue, mean rating and mean delivery time per restaurant, with its listing.

    The fact is aggregated per restaurant before the join, so the dimension join sees
    one row per restaurant however hot it is. A listing matches when its trimmed id is
    the restaurant id's decimal text; each distinct (name, city, cuisine) among the
    matches gives a row, and an unmatched restaurant gives one row with NULL listing
    values. Averages cover every status and are rounded to 2 and 1 places.
    """
    per_restaurant = fct.groupBy(F.col("restaurant_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("order_status") == DELIVERED, F.col("sales_amount"))), F.lit(0))
        .cast("bigint").alias("revenue"),
        F.sum("customer_rating").alias("_rating_sum"),
        F.count("customer_rating").alias("_rating_n"),
        F.sum("delivery_time_min").alias("_minutes_sum"),
        F.count("delivery_time_min").alias("_minutes_n"),
    )
    listings = restaurants.select(
        F.trim("id").alias("_listing_id"),
        F.col("name").alias("restaurant_name"),
        "city",
        "cuisine",
    ).distinct()
    joined = per_restaurant.join(
        listings, id_text(per_restaurant["restaurant_id"]) == listings["_listing_id"], "left")
    return joined.select(
        "restaurant_id",
        "restaurant_name",
        "city",
        "cuisine",
        "orders",
        "revenue",
        exact_ratio("_rating_sum", "_rating_n", 2).alias("avg_customer_rating"),
        exact_ratio("_minutes_sum", "_minutes_n", 1).alias("avg_delivery_min"),
    )


def top_restaurants(performance: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` restaurant rows with the highest revenue, ties by id then listing text (NULL last).

    Planned as a bounded top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return performance.orderBy(
        F.col("revenue").desc(),
        F.col("restaurant_id").asc_nulls_last(),
        F.col("restaurant_name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("cuisine").asc_nulls_last(),
    ).limit(n)


def city_top_restaurants(fct: DataFrame, restaurants: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` restaurants with the highest delivered revenue in each cleaned order city.

    Unlike the global top 20 cut before a city filter, every city gets its own
    ranking. Ranks run 1..n without gaps; ties go to the smaller restaurant id (NULL
    last). ``restaurant_name`` is the smallest listing name whose trimmed id is the
    restaurant id's decimal text. The fact is aggregated per (city, restaurant) first,
    so the window partitioned by city sees one row per restaurant of that city, however
    many orders a hot city holds; names are joined to the ``n`` rows per city only.
    """
    delivered = F.col("order_status") == DELIVERED
    per = (fct.select(city_after_last_comma("city").alias("city"), "restaurant_id", "order_status", "sales_amount")
           .groupBy("city", "restaurant_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.coalesce(F.sum(F.when(delivered, F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("revenue")))
    order = Window.partitionBy("city").orderBy(F.col("revenue").desc(), F.col("restaurant_id").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    names = (restaurants.select(F.trim("id").alias("_listing_id"), "name")
             .groupBy("_listing_id").agg(F.min("name").alias("restaurant_name")))
    joined = ranked.join(names, id_text(ranked["restaurant_id"]) == names["_listing_id"], "left")
    return joined.select("city", F.col("rank").cast("int").alias("rank"), "restaurant_id", "restaurant_name",
                         F.col("orders").cast("bigint").alias("orders"), "revenue")


def summary_stats(reviews: DataFrame, restaurants: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """One row with the raw row counts of reviews, restaurants, orders and users.

    The four tables are tagged and unioned with no columns read, then counted in a
    single aggregation, so each scan only counts rows.
    """
    tagged = (
        reviews.select(F.lit("reviews").alias("t"))
        .unionAll(restaurants.select(F.lit("restaurants").alias("t")))
        .unionAll(orders.select(F.lit("orders").alias("t")))
        .unionAll(users.select(F.lit("users").alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == "reviews").alias("total_reviews"),
        F.count_if(F.col("t") == "restaurants").alias("total_restaurants"),
        F.count_if(F.col("t") == "orders").alias("total_orders"),
        F.count_if(F.col("t") == "users").alias("total_users"),
    )


def review_insights(enriched: DataFrame, reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Review count, mean sentiment, mean stars and flagged issues per listing city, topic and label.

    Every label row counts once per distinct listing city of its review's restaurant.
    Labels join reviews on the exact decimal text of the review id; repeated review
    rows count once. Labels are pre-aggregated per (restaurant, topic, label) before
    the listing join, so a restaurant holding a large share of reviews reaches the
    join as a handful of rows. Scores are summed as decimals, so the means are exact
    before rounding to 3 and 2 places.
    """
    rv = reviews.select(
        id_text("review_id").alias("review_id"), "restaurant_id", F.col("rating").alias("_stars")
    ).dropDuplicates()
    labels = enriched.select("review_id", "topic", "sentiment_label", "sentiment_score", "key_issue")
    per_restaurant = (
        labels.join(rv, "review_id", "inner")
        .groupBy("restaurant_id", "topic", "sentiment_label")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("sentiment_score").cast("decimal(20,10)")).alias("_score_sum"),
            F.count("sentiment_score").alias("_score_n"),
            F.sum("_stars").alias("_stars_sum"),
            F.count("_stars").alias("_stars_n"),
            F.count("key_issue").alias("_flagged"),
        )
    )
    listings = restaurants.select(F.trim("id").alias("_listing_id"), "city").distinct()
    joined = per_restaurant.join(
        listings, id_text(per_restaurant["restaurant_id"]) == listings["_listing_id"], "inner")
    agg = joined.groupBy("city", "topic", "sentiment_label").agg(
        F.sum("_n").alias("reviews"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_n").alias("_score_n"),
        F.sum("_stars_sum").alias("_stars_sum"),
        F.sum("_stars_n").alias("_stars_n"),
        F.sum("_flagged").alias("flagged_issues"),
    )
    return agg.select(
        "city",
        "topic",
        "sentiment_label",
        F.col("reviews").cast("bigint").alias("reviews"),
        exact_ratio("_score_sum", "_score_n", 3, numerator_scale=10).alias("avg_sentiment_score"),
        exact_ratio("_stars_sum", "_stars_n", 2).alias("avg_star_rating"),
        F.col("flagged_issues").cast("bigint").alias("flagged_issues"),
    )
