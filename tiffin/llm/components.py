"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import small_side, stored


def _downward(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
            .filter("high > low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but those that are the smallest of their component.

    ``component`` is the smallest node that can be reached. Each round points every node to its
    smallest neighbour, follows these pointers to their ends by doubling, and keeps only links
    between ends that are still apart. Chains and stars take one round. All rounds work on
    tables; nothing is gathered on the driver.
    """
    moves = []
    rest = stored(_downward(links), "links")
    while not rest.isEmpty():
        move = _to_ends(stored(rest.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")), "moves"))
        moves.append(move)
        side = small_side(move)
        moved = rest
        for end in ("high", "low"):
            to = side.select(F.col("node").alias(end), F.col("component").alias("to"))
            moved = moved.join(to, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        rest = stored(_downward(moved.select(F.col("high").alias("a"), F.col("low").alias("b"))), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    return stored(reduce(_follow, moves), "components")


def _to_ends(move: DataFrame) -> DataFrame:
    """Follow pointers to nodes that point nowhere; every pass doubles the distance covered."""
    while True:
        further = small_side(move.select(F.col("node").alias("component"), F.col("component").alias("next")))
        move = stored(move.join(further, "component", "left")
                      .select("node", F.coalesce("next", "component").alias("component"),
                              F.col("next").isNotNull().alias("moved")), "moves")
        if move.filter("moved").isEmpty():
            return move.drop("moved")
        move = move.drop("moved")


def _follow(labels: DataFrame, move: DataFrame) -> DataFrame:
    """Labels after one more round: nodes moved earlier go on with the node they moved to."""
    step = small_side(move.select(F.col("node").alias("component"), F.col("component").alias("next")))
    earlier = labels.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return earlier.unionByName(move.join(labels.select("node"), "node", "left_anti"))
