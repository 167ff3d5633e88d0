"""What each restaurant is paid per week, with corrections for orders that changed after they were paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.marts import DELIVERED
from tiffin.operators.restatement import VERSION_COLUMNS, landing_day


def _owed(version: Column) -> Column:
    return F.when(version["order_status"] == DELIVERED, F.coalesce(version["sales_amount"], F.lit(0))).otherwise(F.lit(0))


def restaurant_payouts(orders: DataFrame) -> DataFrame:
    """(r_id, week, new_amount, correction_amount, payout) for each week in which something owed to a restaurant changed.

    At the end of a week, an order stands at the latest version landed by then, and its restaurant is owed the
    sales amount if it was delivered. A week pays the difference to the week before: ``new_amount`` for orders
    that first landed in it, ``correction_amount`` for all others. An order that moved to another restaurant
    is taken back from the first. Orders change only in weeks in which they land, so only those are looked at.
    """
    week = F.date_trunc("week", landing_day("source_file")).cast("date")
    known = (orders.withColumn("week", week).filter("order_id IS NOT NULL AND week IS NOT NULL")
             .groupBy("order_id", "week").agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version")))
    by_week = Window.partitionBy("order_id").orderBy("week")
    stands = known.select("week", F.max("version").over(by_week).alias("now"),
                          F.max("version").over(by_week.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    now, before = F.col("now"), F.col("before")
    moved = before.isNotNull() & ~now["r_id"].eqNullSafe(before["r_id"])
    changes = F.array(
        F.struct(now["r_id"].alias("r_id"), (_owed(now) - F.when(moved, F.lit(0)).otherwise(_owed(before))).alias("amount")),
        F.struct(F.when(moved, before["r_id"]).alias("r_id"), (-_owed(before)).alias("amount")))
    new = F.coalesce(F.sum(F.when(F.col("first"), F.col("amount"))), F.lit(0))
    correction = F.coalesce(F.sum(F.when(~F.col("first"), F.col("amount"))), F.lit(0))
    return (stands.select("week", before.isNull().alias("first"), F.inline(changes))
            .filter("r_id IS NOT NULL AND amount <> 0").groupBy("r_id", "week")
            .agg(new.alias("new_amount"), correction.alias("correction_amount"), F.sum("amount").alias("payout")))
