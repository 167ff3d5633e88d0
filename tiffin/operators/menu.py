"""Menu prices over time, lines charged above them, and dishes that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.sources.store import spread_by_key, write_new


def daily_menu_prices(menu_prices: DataFrame) -> DataFrame:
    """(r_id, f_id, effective_from, price): the price that holds from each day with an entry.

    Of several entries for one day, the one with the largest id corrects the others.
    """
    return menu_prices.groupBy("r_id", "f_id", "effective_from").agg(F.max_by("price", "entry_id").alias("price"))


def menu_price_history(menu_prices: DataFrame) -> DataFrame:
    """The periods in which each dish of each restaurant kept one price.

    An entry that repeats the price before it continues the period. A NULL price means that
    the dish is off the menu, which is a period of its own. ``valid_to`` is the first day of
    the next period, NULL for the last one.
    """
    by_day = Window.partitionBy("r_id", "f_id").orderBy("effective_from")
    whole = Window.partitionBy("r_id", "f_id")
    place = F.row_number().over(by_day)
    entries = daily_menu_prices(menu_prices).select(
        "*", place.alias("place"), F.lag("price").over(by_day).alias("previous_price"),
        F.count("*").over(whole).alias("total"))
    starts = entries.filter((F.col("place") == 1) | ~F.col("price").eqNullSafe(F.col("previous_price")))
    next_place = F.coalesce(F.lead("place").over(by_day), F.col("total") + 1)
    return starts.select(
        "r_id", "f_id", "price", F.col("effective_from").alias("valid_from"),
        F.lead("effective_from").over(by_day).alias("valid_to"), "previous_price",
        (next_place - F.col("place")).cast("bigint").alias("entries"))


def overcharged_order_lines(items: DataFrame, orders: DataFrame, menu_prices: DataFrame) -> DataFrame:
    """Order lines charged above the menu price in force on the day of the order, with the amount to refund.

    The day is the earliest date among the order's versions. Lines of unknown orders, without a
    dish, or without a price in force are left out.

    Each dish brings its price entries as one row, at most one entry per day, so a dish
    with very many lines needs no window over them. Lines that no entry of their dish
    undercuts are dropped before the orders are joined.
    """
    dishes = daily_menu_prices(menu_prices).groupBy("r_id", "f_id").agg(
        F.collect_list(F.struct("effective_from", "price")).alias("entries"))
    suspects = (items.select("order_item_id", "order_id", "r_id", "f_id", "price", "quantity")
                .join(dishes, ["r_id", "f_id"])
                .filter(F.exists("entries", lambda e: e["price"] < F.col("price"))))
    days = orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    in_force = F.array_max(F.filter("entries", lambda e: e["effective_from"] <= F.col("order_date")))["price"]
    return (suspects.join(days, "order_id").withColumn("menu_price", in_force)
            .filter("price > menu_price").dropDuplicates(["order_item_id"])
            .select("order_item_id", "order_id", "r_id", "f_id", "order_date", "price", "quantity", "menu_price",
                    ((F.col("price") - F.col("menu_price")) * F.col("quantity")).alias("overcharge")))


def dishes_ordered_together(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of dishes that at least two orders hold together, and how much more often than chance.

    ``lift`` is the number of orders with both dishes over the number expected if dishes
    were chosen independently. Repeated lines and quantities do not count again.

    The baskets are read once: each starts with a NULL that stands for any dish, so the
    same count gives the orders of each pair, of each dish and of all dishes.
    """
    baskets = (items.filter("f_id IS NOT NULL").select("order_id", "f_id")
               .join(spread_by_key(orders.select("order_id"), "order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("f_id")).alias("dishes"))
               .select(F.concat(F.array(F.lit(None).cast("string")), "dishes").alias("dishes")))
    first_partner = F.col("place") + F.when(F.col("place") == 0, 1).otherwise(2)
    partners = F.slice("dishes", first_partner, F.size("dishes"))
    counts = write_new(baskets.select("dishes", F.posexplode("dishes").alias("place", "f_id_a"))
                       .select("f_id_a", F.explode(partners).alias("f_id_b"))
                       .groupBy("f_id_a", "f_id_b").agg(F.count("*").alias("orders"))
                       .filter("orders >= 2 OR f_id_a IS NULL"), "dish-pairs")
    pairs = counts.filter("f_id_a IS NOT NULL")
    per_dish = counts.filter("f_id_a IS NULL AND f_id_b IS NOT NULL")
    for end in ("a", "b"):
        pairs = pairs.join(per_dish.select(F.col("f_id_b").alias(f"f_id_{end}"),
                                           F.col("orders").alias(f"orders_{end}")), f"f_id_{end}")
    total = counts.filter("f_id_b IS NULL").select("orders").scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("f_id_a", "f_id_b", "orders", "orders_a", "orders_b",
                        (F.col("orders") * total / by_chance).alias("lift"))
