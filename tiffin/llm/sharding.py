"""Deal documents to shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of slots. A document hashes to a slot and
goes to the first virtual node at or after it. No shard takes more than its share: what
comes to a full shard moves on clockwise to the next node whose shard has room. Shares add
up to the number of documents, so row counts of two shards differ by one at most, and
a change of the shard count moves few documents besides those the balance needs.

The walk round the ring only needs the number of documents per slot, so it is one fold
over a table of fixed size. Documents queue in ring order; each then finds the node that
served its place in the queue. Texts are never shuffled.

Everything is DataFrame code, so it runs inside the JVM.

Defined cases: a null text has no bytes. Rows that share an id are dealt one by one. Rows
without an id are spread by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.tables import stored

SHARDS = 16
VIRTUAL_NODES = 32
RING_SLOTS = 2048


def ring_owners(spark: SparkSession, shards: int, nodes: int = VIRTUAL_NODES, slots: int = RING_SLOTS) -> DataFrame:
    """(slot, owner, turn): the shards of all virtual nodes in each slot, by shard; for slots without any, that of the next node.

    Every shard is on the ring, even when there are more virtual nodes than slots.
    """
    placed = (spark.range(shards * nodes)
              .select((F.col("id") % shards).cast("int").alias("shard"),
                      F.pmod(F.xxhash64(F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(slots)).alias("slot"))
              .distinct())
    ahead = Window.orderBy("slot", "shard").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("slot", "shard").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (spark.range(slots).withColumnRenamed("id", "slot").join(placed, "slot", "left")
            .select("slot", F.coalesce(F.first("shard", ignorenulls=True).over(ahead),
                                       F.first("shard", ignorenulls=True).over(everything)).alias("owner"),
                    F.row_number().over(Window.partitionBy("slot").orderBy("shard")).alias("turn")))


def _walk(ring: Column, total: Column, shards: int) -> Column:
    """Serve the queue round the ring, twice at most, as every shard with room is met on the second round.

    ``ring`` is an array of (slot, owner, docs) in ring order, ``total`` all its docs. Returns the runs of the queue that
    were served at once: (shard, first, last, slot), ``slot`` being the first one's place in its shard.
    """
    start = F.struct(
        F.lit(0).cast("long").alias("waiting"), F.lit(0).cast("long").alias("served"),
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<shard: int, first: bigint, last: bigint, slot: bigint>>").alias("runs"))

    def serve(state: Column, step: Column) -> Column:
        waiting = state["waiting"] + step["docs"]
        load = F.get(state["loads"], step["owner"])
        share = F.floor(total / shards) + F.when(step["owner"] < total % shards, 1).otherwise(0)
        taken = F.least(waiting, share - load)
        run = F.struct(step["owner"].alias("shard"), state["served"].alias("first"),
                       (state["served"] + taken - 1).alias("last"), load.alias("slot"))
        loads = F.transform(state["loads"], lambda n, i: F.when(i == step["owner"], n + taken).otherwise(n))
        return F.when(taken <= 0, F.struct(waiting.alias("waiting"), state["served"].alias("served"),
                                           state["loads"].alias("loads"), state["runs"].alias("runs"))).otherwise(
            F.struct((waiting - taken).alias("waiting"), (state["served"] + taken).alias("served"),
                     loads.alias("loads"), F.concat(state["runs"], F.array(run)).alias("runs")))

    again = F.transform(ring, lambda x: F.struct(x["slot"].alias("slot"), x["owner"].alias("owner"),
                                                 F.lit(0).cast("long").alias("docs")))
    return F.aggregate(F.concat(ring, again), start, serve, lambda state: state["runs"])


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row; slots of a shard count up from 0 without gaps."""
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text))
    keyed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"))
    keyed = stored(keyed.withColumn("ring_slot", F.pmod("key", F.lit(RING_SLOTS))), "ring-keys")
    counts = keyed.groupBy("ring_slot").agg(F.count("*").alias("docs"))
    ring = (ring_owners(docs.sparkSession, shards).join(counts, F.col("slot") == F.col("ring_slot"), "left")
            .select(F.struct("slot", "owner", F.when(F.col("turn") == 1, F.coalesce("docs", F.lit(0))).otherwise(0).alias("docs"))
                    .alias("step"))
            .agg(F.sort_array(F.collect_list("step")).alias("ring"), F.sum("step.docs").alias("total")))
    runs = stored(ring.select("ring", _walk(F.col("ring"), F.col("total"), shards).alias("runs")), "ring-walk")
    queued = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (runs.select(F.explode(F.filter("ring", lambda x: x["docs"] > 0)).alias("step")).select("step.*")
             .withColumn("before", F.coalesce(F.sum("docs").over(queued), F.lit(0)))
             .crossJoin(F.broadcast(runs.select("runs")))
             .select(F.col("slot").alias("ring_slot"), "before",
                     F.filter("runs", lambda r: (r["last"] >= F.col("before"))
                              & (r["first"] < F.col("before") + F.col("docs"))).alias("runs")))
    place = F.row_number().over(Window.partitionBy("ring_slot").orderBy("key", "doc_id", "text_crc32")) - 1
    dealt = (keyed.withColumn("place", place).join(F.broadcast(stored(slots, "ring-slots")), "ring_slot")
             .withColumn("place", F.col("place") + F.col("before"))
             .withColumn("run", F.get(F.filter("runs", lambda r: F.col("place").between(r["first"], r["last"])), F.lit(0))))
    return dealt.select("doc_id", "size", "text_crc32", F.col("run.shard").alias("shard"),
                        (F.col("run.slot") + F.col("place") - F.col("run.first")).alias("slot"))
