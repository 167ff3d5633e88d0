"""Star-schema builders: dimensions, the order fact and the order-line fact.

Each builder is a pure projection or join over raw rows; nothing is cleaned here
unless the builder says so (``clean_restaurants``). Repeated raw rows stay, as the
raw table holds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions import first_digit_run, listing_city, numeric_id

#: Columns of the order fact, in order.
FCT_ORDER_COLUMNS = (
    "order_id", "order_timestamp", "order_date", "customer_id", "restaurant_id", "city", "cuisine",
    "payment_method", "order_status", "is_delivered", "items_count", "sales_qty", "subtotal", "discount",
    "delivery_fee", "gst", "sales_amount", "customer_rating", "delivery_time_min",
)

#: Order statuses the order fact accepts.
ACCEPTED_ORDER_STATUSES = ("Delivered", "Cancelled", "Refunded")


def dim_customer(users: DataFrame) -> DataFrame:
    """Customer dimension: renamed demographics plus an age segment.

    Segments: under 25 ``Gen Z``, under 40 ``Millennial``, under 55 ``Gen X``,
    otherwise ``Boomer``; a NULL age is ``Unknown``. Values are not cleaned.
    """
    age = F.col("age")
    segment = (F.when(age.isNull(), "Unknown").when(age < 25, "Gen Z").when(age < 40, "Millennial")
               .when(age < 55, "Gen X").otherwise("Boomer"))
    return users.select(
        F.col("user_id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "email",
        "age",
        segment.alias("age_segment"),
        "gender",
        "marital_status",
        "occupation",
        "monthly_income",
        F.col("educational_qualifications").alias("education"),
        "family_size",
    )


def dim_restaurants(restaurants: DataFrame) -> DataFrame:
    """Restaurant dimension: listing columns renamed, text left exactly as stored."""
    return restaurants.select(
        F.col("id").alias("restaurant_id"),
        F.col("name").alias("restaurant_name"),
        "city",
        "cuisine",
        "rating",
        "rating_count",
        F.col("cost").alias("cost_for_two"),
    )


def clean_restaurants(restaurants: DataFrame) -> DataFrame:
    """Parse the messy listing into typed columns; rows whose id is not a number are dropped.

    * ``restaurant_id``: the trimmed id when it is digits with an optional fraction, rounded.
    * ``city``: text after the last comma, trimmed; a value ending in a comma stays whole.
    * ``rating``: ``decimal(3,1)``; ``--``, ``NEW`` and other non-numbers become NULL.
    * ``rating_count`` and ``cost_for_two``: the first run of digits (``1K+`` gives 1).
    """
    rid = numeric_id("id")
    return restaurants.select(
        rid.alias("restaurant_id"),
        F.col("name").alias("restaurant_name"),
        listing_city("city").alias("city"),
        F.trim("rating").try_cast("decimal(3,1)").alias("rating"),
        first_digit_run("rating_count").alias("rating_count"),
        first_digit_run("cost").alias("cost_for_two"),
        "cuisine",
        F.col("lic_no").alias("license_no"),
    ).filter(F.col("restaurant_id").isNotNull())


def dim_food(food: DataFrame) -> DataFrame:
    """Food dimension: dish id, name and veg flag, unchanged."""
    return food.select("f_id", F.col("item").alias("food_name"), "veg_or_non_veg")


def dim_date(spark: SparkSession, start: str = "2024-01-01", end: str = "2026-12-31") -> DataFrame:
    """Inclusive daily calendar with year, month, full month and day names and a weekend flag.

    Built from one generated row exploded into days, so its size is fixed by the range.
    """
    d = F.col("date_day")
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    return (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("date_day"))
        .select(
            "date_day",
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "EEEE").alias("day_name"),
            (F.weekday(d) >= 5).alias("is_weekend"),
        )
    )


def fct_orders(orders: DataFrame) -> DataFrame:
    """Order fact: raw order rows renamed, with ``is_delivered`` exactly for status ``Delivered``.

    Extra columns of the source (added upstream) are carried after the fact's own,
    except the landing file name.
    """
    base = [
        "order_id", "order_timestamp", "order_date",
        F.col("user_id").alias("customer_id"),
        F.col("r_id").alias("restaurant_id"),
        F.col("restaurant_city").alias("city"),
        "cuisine", "payment_method", "order_status",
        F.coalesce(F.col("order_status") == "Delivered", F.lit(False)).alias("is_delivered"),
        "items_count", "sales_qty", "subtotal", "discount", "delivery_fee", "gst", "sales_amount",
        "customer_rating", "delivery_time_min",
    ]
    known = {
        "order_id", "order_timestamp", "order_date", "user_id", "r_id", "restaurant_city", "cuisine",
        "payment_method", "order_status", "items_count", "sales_qty", "subtotal", "discount",
        "delivery_fee", "gst", "sales_amount", "customer_rating", "delivery_time_min", "source_file",
    }
    extra = [c for c in orders.columns if c not in known and c not in FCT_ORDER_COLUMNS]
    return orders.select(*base, *extra)


def fact_order_items(items: DataFrame, orders: DataFrame, line_file_col: str | None = None) -> DataFrame:
    """Order-line fact: each line stamped with its order's time, date and city.

    An inner equi-join on ``order_id``: orphan lines vanish, and a line joins every
    stored version of its order. ``restaurant_id`` is the line's own ``r_id``. With
    ``line_file_col``, the line's landing file is kept last under that name.
    """
    o = orders.select(
        "order_id",
        F.col("order_timestamp").alias("order_ts"),
        "order_date",
        F.col("restaurant_city").alias("city"),
    )
    extra = [F.col("source_file").alias(line_file_col)] if line_file_col else []
    i = items.select("order_item_id", "order_id", F.col("r_id").alias("restaurant_id"), "f_id", "price",
                     "quantity", "line_amount", *extra)
    return i.join(o, "order_id", "inner").select(
        "order_item_id", "order_id", "restaurant_id", "f_id", "order_ts", "order_date", "city", "price",
        "quantity", "line_amount", *([line_file_col] if line_file_col else []),
    )


def staging_views(raw: dict[str, DataFrame], prefix: str = "stg_") -> dict[str, DataFrame]:
    """Register every raw table unchanged as a temporary view named ``stg_<table>``.

    Staging is a pass-through: the views add no plan nodes, so downstream queries
    still prune columns and push filters into the raw scan.
    """
    staged = {}
    for name, df in raw.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
        staged[name] = df.sparkSession.table(f"{prefix}{name}")
    return staged
