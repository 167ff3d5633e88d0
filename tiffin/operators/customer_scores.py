"""Customer scores by how recently, how often and for how much they ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.marts import DELIVERED
from tiffin.operators.restatement import final_order_versions

SCORES = 5
#: Values are counted in blocks of this many, so that no window sees more rows than that.
_BLOCK = 65_536


def score_bounds(values: DataFrame) -> DataFrame:
    """One row with ``bounds``: the smallest ``value`` (a bigint) of each score above 1, in order.

    A value scores 1 + floor(5 * b / n) when b of n rows are strictly smaller. Rows are counted
    per distinct value, then summed up within blocks of values and over the blocks.
    """
    counts = (values.groupBy("value").agg(F.count("*").alias("rows"))
              .withColumn("block", F.floor(F.col("value") / _BLOCK)))
    before = (Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("rows").alias("block_rows")).select(
        "block", F.sum("block_rows").over(Window.orderBy("block").rowsBetween(*before)).alias("in_blocks_before"),
        F.sum("block_rows").over(Window.partitionBy()).alias("total"))
    within = F.sum("rows").over(Window.partitionBy("block").orderBy("value").rowsBetween(*before))
    smaller = F.coalesce("within", F.lit(0)) + F.coalesce("in_blocks_before", F.lit(0))
    placed = counts.withColumn("within", within).join(blocks, "block").withColumn("smaller", smaller)
    bounds = [F.min(F.when(SCORES * F.col("smaller") >= k * F.col("total"), F.col("value"))) for k in range(1, SCORES)]
    return placed.agg(F.array(*bounds).alias("bounds"))


def _score(customers: DataFrame, value: Column) -> Column:
    bounds = score_bounds(customers.select(value.cast("bigint").alias("value"))).scalar()
    reached = [F.coalesce(value.cast("bigint") >= bounds[k], F.lit(False)).cast("int") for k in range(SCORES - 1)]
    return sum(reached, F.lit(1))


def delivered_orders_per_customer(orders: DataFrame) -> DataFrame:
    """(user_id, last_order, orders, gmv) over delivered orders, each counted once at its final version."""
    return (final_order_versions(orders)
            .filter((F.col("order_status") == DELIVERED) & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("order_date").alias("last_order"), F.count("*").alias("orders"),
                 F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("gmv")))


def customer_rfm_scores(customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer.

    ``customers`` is the result of :func:`delivered_orders_per_customer`, best stored, as it is
    read several times. Equal values score alike, and the customers with the smallest
    value score 1.
    """
    return customers.select(
        "*", _score(customers, F.unix_date("last_order")).alias("recency_score"),
        _score(customers, F.col("orders")).alias("frequency_score"),
        _score(customers, F.col("gmv")).alias("monetary_score"))
