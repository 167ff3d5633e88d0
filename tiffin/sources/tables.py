"""Raw tables as Parquet datasets in one folder, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The seven raw tables the warehouse is built from. The order table is named
#: ``food_orders``; the label table ``review_enriched`` and the raw labelling
#: replies ``model_replies`` sit beside them.
RAW_TABLES = ("restaurants", "users", "food", "menu", "food_orders", "order_items", "reviews")

#: Columns of the landing files of each raw table, in file order.
LANDING_COLUMNS = {
    "restaurants": "id string, name string, city string, cuisine string, rating string, rating_count string, "
                   "cost string, lic_no string",
    "users": "user_id bigint, name string, email string, age bigint, gender string, marital_status string, "
             "occupation string, monthly_income string, educational_qualifications string, family_size bigint",
    "food": "f_id string, item string, veg_or_non_veg string",
    "menu": "menu_id string, r_id bigint, f_id string, cuisine string, price double",
    "food_orders": "order_id bigint, order_timestamp timestamp_ntz, order_date date, user_id bigint, r_id bigint, "
                   "restaurant_city string, cuisine string, payment_method string, order_status string, "
                   "items_count bigint, sales_qty bigint, subtotal bigint, discount bigint, delivery_fee bigint, "
                   "gst bigint, sales_amount bigint, customer_rating bigint, delivery_time_min bigint, "
                   "source_file string",
    "order_items": "order_item_id bigint, order_id bigint, r_id bigint, f_id string, price bigint, quantity bigint, "
                   "line_amount bigint, source_file string",
    "reviews": "review_id bigint, restaurant_id bigint, rating bigint, comment string, source_file string",
}


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, tables_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read several raw tables into a name-to-DataFrame mapping."""
    return {n: read_raw(spark, tables_dir, n) for n in names}
