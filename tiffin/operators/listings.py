"""Restaurants listed under several ids: equal or misspelt names at the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.text import numeric_id
from tiffin.sources.store import write_new


def _compared(text: str) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)\s", ""))


def _spellings(name: Column, hub: Column) -> Column:
    """Keys under which names one edit apart meet, each with ``hub`` where all names of the key are linked.

    Names that differ in character i agree in i and the rest of the name; names with neighbours swapped
    agree once the two are sorted. A name that lacks a character of another equals the rest of that one,
    so under such a key only the name that is complete there is a hub.
    """
    def at(i: Column) -> Column:
        rest = F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))
        pair = F.array_join(F.array_sort(F.array(F.substr(name, i, F.lit(1)), F.substr(name, i + 1, F.lit(1)))), "")
        swapped = F.concat(F.substr(name, F.lit(1), i - 1), pair, F.substr(name, i + 2))
        return F.array(_key(F.lit("whole"), rest, F.lit(None).cast("long")), _key(i, rest, hub), _key(-i, swapped, hub))
    return F.array_append(F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), at)), _key(F.lit("whole"), name, hub))


def _key(kind: Column, text: Column, hub: Column) -> Column:
    return F.struct(F.md5(F.concat_ws(":", kind, text)).alias("key"), hub.alias("hub"))


def listing_links(restaurants: DataFrame) -> DataFrame:
    """(a, b): enough links between restaurant ids to connect all that have equal or nearly equal names at one place.

    Every name is linked to one hub per spelling key, so a name with thousands of misspelt copies
    takes as many links as it has copies, not one per pair.
    """
    listed = restaurants.select(numeric_id("id").alias("id"), _compared("name").alias("name"),
                                _compared("city").alias("place"))
    listed = listed.filter(F.col("id").isNotNull() & (F.col("name") != "") & F.col("place").rlike("^.+,[^,]+$")).distinct()
    names = write_new(listed.groupBy("place", "name").agg(F.min("id").alias("first")), "listed-names")
    same = listed.join(names, ["place", "name"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    hub = F.min("hub").over(Window.partitionBy("place", "key"))
    near = (names.select("place", "first", F.inline(_spellings(F.col("name"), F.col("first"))))
            .select(F.col("first").alias("a"), hub.alias("b")))
    return same.unionByName(near).filter("a <> b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for all ends of ``links`` (a, b); ``group`` is the smallest node that can be reached.

    In each round a node takes the smallest group among its neighbours, and then the group that this one has.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_new(both.distinct(), "links")
    groups = write_new(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("group")), "groups")
    while True:
        near = (both.join(groups.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near")))
        further = groups.select(F.col("node").alias("to"), F.col("group").alias("next"))
        groups = write_new(groups.join(near, "node").withColumn("to", F.least("group", "near")).join(further, "to")
                           .select("node", F.col("next").alias("group"), (F.col("next") < F.col("group")).alias("moved")),
                           "groups")
        settled = groups.filter("moved").isEmpty()
        groups = groups.drop("moved")
        if settled:
            return groups


def duplicate_listings(restaurants: DataFrame) -> DataFrame:
    """(restaurant_id, group_id, group_size) of every restaurant id that seems to be listed under another id too.

    Two ids are linked if they have listings with the same city text and with names that are equal or one
    edit apart: a character inserted, deleted or replaced, or two neighbours swapped. Case and white space
    don't count. Groups follow links over several ids. Listings without a name, or whose city
    doesn't tell the part of town, are linked with nothing.
    """
    groups = linked_groups(listing_links(restaurants))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group").select(F.col("node").alias("restaurant_id"), F.col("group").alias("group_id"), "group_size")
