"""Further analytics: approximate distinct customers, segments, day types, dishes, menu prices,
repeat customers, first-order cohorts, and listing ratings against reviews.

Each query aggregates the large side first and joins dimensions to the small
aggregate, so a hot customer or restaurant reaches a join as one row. Windows run
only over rows already reduced to one per customer and day or month, so their
partitions are bounded by the calendar, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import city_after_last_comma, exact_ratio, id_text, month_start
from tiffin.operators.enrichment import latest_review_labels
from tiffin.operators.warehouse import clean_restaurants, dim_customer

DELIVERED = "Delivered"


def distinct_customers_approx(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers and exact orders per month and cleaned city.

    Uses mergeable HyperLogLog sketches (about 0.8% standard error at ``lg_config_k``
    14, exact while a group holds few distinct customers); the sketch per group is
    bounded in size, so partial aggregation keeps a hot city cheap.
    """
    return (orders.select(month_start("order_date").alias("month"), city_after_last_comma("restaurant_city")
                          .alias("city"), "user_id")
            .groupBy("month", "city")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("customers"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("month", "city"))


def revenue_by_age_segment(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, delivered GMV and customers per customer age segment (NULL for unknown customers).

    Orders are aggregated per customer before the join with the (deduplicated)
    customer dimension, so each customer is one row on both sides.
    """
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(F.when(F.col("order_status") == DELIVERED, F.col("sales_amount"))).alias("_gmv"),
    )
    segments = dim_customer(users.dropDuplicates(["user_id"])).select(
        F.col("customer_id").alias("user_id"), "age_segment")
    joined = per_user.join(segments, "user_id", "left")
    return joined.groupBy("age_segment").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).cast("bigint").alias("gmv"),
        F.count("user_id").alias("customers"),
    )


def revenue_by_day_type(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly orders and delivered GMV split into weekend and weekday by the date dimension.

    Orders are aggregated per day first; the day rows join the calendar, whose size is
    fixed by its date range. ``days`` counts the calendar days of that month and type.
    """
    per_day = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(F.when(F.col("order_status") == DELIVERED, F.col("sales_amount"))).alias("_gmv"),
    )
    cal = calendar.select(F.col("date_day").alias("order_date"), month_start("date_day").alias("month"), "is_weekend")
    days = cal.groupBy("month", "is_weekend").agg(F.count(F.lit(1)).alias("days"))
    agg = per_day.join(cal, "order_date").groupBy("month", "is_weekend").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).cast("bigint").alias("gmv"),
    )
    return agg.join(days, ["month", "is_weekend"]).select("month", "is_weekend", "orders", "gmv", "days") \
        .orderBy("month", "is_weekend")


def dish_sales(items: DataFrame, orders: DataFrame, food: DataFrame) -> DataFrame:
    """Lines, units and line revenue per dish among lines whose order arrived, with dish name and veg flag.

    Repeated identical lines count once. Lines are semi-joined to the distinct order
    ids, aggregated per dish, and only then joined to the dish catalogue.
    """
    lines = items.select("order_item_id", "order_id", "f_id", "quantity", "line_amount").dropDuplicates()
    arrived = lines.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    per_dish = arrived.groupBy("f_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("bigint").alias("revenue"),
    )
    dishes = food.select("f_id", F.col("item").alias("food_name"), "veg_or_non_veg").dropDuplicates(["f_id"])
    return per_dish.join(dishes, "f_id", "left").select(
        "f_id", "food_name", "veg_or_non_veg", "lines", "units", "revenue")


def menu_price_drift(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Per restaurant and dish on the menu: listed price against the average price paid on order lines.

    Repeated identical lines count once. Lines and menu entries are each aggregated
    per (restaurant, dish) before the join, so a hot kitchen's many lines arrive as
    one row per dish. ``price_gap_pct`` is the paid average's difference from the
    menu average in percent (1 place), NULL without sales or without a menu price.
    """
    lines = items.select("order_item_id", "r_id", "f_id", "price").dropDuplicates()
    paid = lines.groupBy("r_id", "f_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("_paid_sum"),
        F.count("price").alias("_paid_n"),
    )
    listed = menu.groupBy("r_id", "f_id").agg(
        F.sum(F.col("price").cast("decimal(20,4)")).alias("_menu_sum"),
        F.count("price").alias("_menu_n"),
        F.count(F.lit(1)).alias("menu_entries"),
    )
    joined = listed.join(paid, ["r_id", "f_id"], "left")
    menu_price = F.try_divide(F.col("_menu_sum"), F.col("_menu_n").cast("decimal(20,0)"))
    paid_price = F.try_divide(F.col("_paid_sum").cast("decimal(20,4)"), F.col("_paid_n").cast("decimal(20,0)"))
    return joined.select(
        "r_id", "f_id", "menu_entries",
        F.round(menu_price, 2).cast("double").alias("menu_price"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.round(paid_price, 2).cast("double").alias("paid_price"),
        F.round(F.try_divide(100 * (paid_price - menu_price), menu_price), 1).cast("double").alias("price_gap_pct"),
    )


def first_order_versions(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order id: customer, date and city of its first version.

    The first version has the oldest timestamp (NULL oldest), then the earlier landing
    file; remaining ties go to the smaller date, customer and city. A re-sent version
    with a new status is therefore not a new order. Combined partially on the map
    side, so an order id repeated in many rows reaches the reducer as one row per task.
    """
    return (orders.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.struct("order_timestamp", "source_file", "order_date", "user_id",
                                "restaurant_city")).alias("_v"))
            .select("order_id", F.col("_v.user_id").alias("user_id"), F.col("_v.order_date").alias("order_date"),
                    F.col("_v.restaurant_city").alias("restaurant_city")))


def repeat_customer_rate(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of customers who order again within ``within_days`` days, per month and cleaned city.

    Each order id counts once, as its first version (``first_order_versions``). An
    order on day ``d`` repeats when the same customer orders on a later day at most
    ``within_days`` days after ``d``, in any city. ``customers`` counts the distinct
    customers ordering in the month and city, ``repeat_customers`` those with at least
    one repeating order there, and ``repeat_rate`` is their ratio (4 places). Orders
    without a customer are left out. The last ``within_days`` days of data have less
    time to repeat, so their months read low.

    Orders collapse to one row per order id, then to one row per customer, day and
    city before the window over each customer's days, so a customer holding a large
    share of orders brings at most one row per calendar day and city to that window,
    bounded by the span of dates rather than by orders.
    """
    days = (first_order_versions(orders).filter(F.col("user_id").isNotNull())
            .select("user_id", "order_date", city_after_last_comma("restaurant_city").alias("city"))
            .distinct())
    later = (Window.partitionBy("user_id").orderBy(F.unix_date(F.col("order_date")))
             .rangeBetween(1, within_days))
    flagged = days.select(
        "user_id", "city", month_start("order_date").alias("month"),
        (F.count(F.lit(1)).over(later) > 0).alias("_repeat"))
    per_customer = flagged.groupBy("month", "city", "user_id").agg(F.max("_repeat").alias("_repeat"))
    agg = per_customer.groupBy("month", "city").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("_repeat").alias("repeat_customers"))
    return agg.select(
        "month", "city", F.col("customers").cast("bigint").alias("customers"),
        F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
        exact_ratio("repeat_customers", "customers", 4).alias("repeat_rate"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly cohorts: of the customers whose first order fell in a month, how many order in each later month.

    Each order id counts once, as its first version. ``cohort_month`` is the month of
    a customer's first order, ``months_since`` the whole months from it to the active
    month (0 for the cohort month itself), ``cohort_size`` the customers of the cohort,
    ``active_customers`` those ordering in the active month and ``retention`` their
    ratio (4 places). Months without any active customer of a cohort have no row.

    Orders collapse to distinct (customer, month) rows before any window: the window
    over a customer's months and the one over a cohort's rows are each bounded by the
    number of months, whatever share of orders a customer holds.
    """
    active = (first_order_versions(orders).filter(F.col("user_id").isNotNull())
              .select("user_id", month_start("order_date").alias("month"))
              .distinct())
    with_cohort = active.select(
        "month", F.min("month").over(Window.partitionBy("user_id")).alias("cohort_month"))
    agg = (with_cohort.select("cohort_month",
                              F.months_between("month", "cohort_month").cast("int").alias("months_since"))
           .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return agg.select(
        "cohort_month", "months_since", size.cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
    ).select("*", exact_ratio("active_customers", "cohort_size", 4).alias("retention"))


def restaurant_rating_vs_reviews(restaurants: DataFrame, reviews: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per reviewed restaurant: its listing rating against mean review stars and mean label sentiment.

    Repeated review rows count once. Each review contributes its latest label (see
    ``latest_review_labels``), matched on the review id's decimal text. Reviews are
    aggregated per restaurant before the listing join, so a restaurant holding a large
    share of reviews reaches the join as one row. Each distinct cleaned listing (name,
    city, rating) with the restaurant's id gives a row; an unlisted restaurant gives one
    row with NULL listing values. ``avg_stars`` has 2 places, ``avg_sentiment`` 3,
    ``negative_share`` (negative labels over labelled reviews) 4, and ``rating_gap`` is
    mean stars minus the listing rating, exact before rounding to 2 places.
    """
    rv = reviews.select(id_text("review_id").alias("review_id"), "restaurant_id",
                        F.col("rating").alias("_stars")).dropDuplicates()
    labels = latest_review_labels(enriched).select(
        "review_id", F.lit(True).alias("_labelled"), "sentiment_label",
        F.col("sentiment_score").cast("decimal(20,10)").alias("_score"))
    per_restaurant = rv.join(labels, "review_id", "left").groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("_stars").alias("_stars_sum"),
        F.count("_stars").alias("_stars_n"),
        F.count("_labelled").alias("labelled_reviews"),
        F.sum("_score").alias("_score_sum"),
        F.count("_score").alias("_score_n"),
        F.count_if(F.col("sentiment_label") == "negative").alias("_negative"),
    )
    listings = clean_restaurants(restaurants).select(
        "restaurant_id", "restaurant_name", "city", F.col("rating").alias("_listing_rating")).distinct()
    joined = per_restaurant.join(listings, "restaurant_id", "left")
    mean_stars = F.try_divide(F.col("_stars_sum").cast("decimal(20,0)"), F.col("_stars_n").cast("decimal(20,0)"))
    return joined.select(
        "restaurant_id", "restaurant_name", "city",
        F.col("_listing_rating").cast("double").alias("listing_rating"),
        F.col("reviews").cast("bigint").alias("reviews"),
        exact_ratio("_stars_sum", "_stars_n", 2).alias("avg_stars"),
        F.col("labelled_reviews").cast("bigint").alias("labelled_reviews"),
        exact_ratio("_score_sum", "_score_n", 3, numerator_scale=10).alias("avg_sentiment"),
        exact_ratio("_negative", "labelled_reviews", 4).alias("negative_share"),
        F.round(mean_stars - F.col("_listing_rating"), 2).cast("double").alias("rating_gap"),
    )


def customer_first_90_days_value(orders: DataFrame, days: int = 90) -> DataFrame:
    """Delivered GMV per customer in the ``days`` days from their first order, by first-order month.

    Each order id counts once, as its latest version (largest timestamp, NULL oldest,
    then the later landing file; remaining ties go to the larger values), so its final
    status and amount decide its value. A customer's first order date is the earliest
    ``order_date`` of their orders; orders dated before first date + ``days`` count.
    Per first-order month: ``customers``, ``gmv`` (delivered sales in those windows) and
    ``avg_gmv`` per customer (2 places). Customers whose first order is less than
    ``days`` before the end of the data have shorter windows, so the latest months
    read low. Orders without a customer are left out.

    Orders reduce to one row per order id and then to one row per customer and day
    before the window that finds each customer's first day, so that window holds at
    most one row per calendar day whatever share of orders a customer has.
    """
    latest = (orders.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.max(F.struct("order_timestamp", "source_file", "order_status", "sales_amount", "user_id",
                                  "order_date")).alias("_v"))
              .select(F.col("_v.user_id").alias("user_id"), F.col("_v.order_date").alias("order_date"),
                      F.col("_v.order_status").alias("order_status"), F.col("_v.sales_amount").alias("sales_amount")))
    per_day = (latest.filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("user_id", "order_date")
               .agg(F.sum(F.when(F.col("order_status") == DELIVERED, F.col("sales_amount"))).alias("_gmv")))
    first = per_day.select("*", F.min("order_date").over(Window.partitionBy("user_id")).alias("_first"))
    per_customer = (first.filter(F.col("order_date") < F.date_add(F.col("_first"), days))
                    .groupBy("user_id", "_first")
                    .agg(F.coalesce(F.sum("_gmv"), F.lit(0)).alias("_gmv")))
    agg = per_customer.groupBy(month_start("_first").alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_gmv").alias("gmv"))
    return agg.select("first_order_month", F.col("customers").cast("bigint").alias("customers"),
                      F.col("gmv").cast("bigint").alias("gmv"), exact_ratio("gmv", "customers", 2).alias("avg_gmv"))
