"""Group near-copies: documents that share at least three quarters of their five-word shingles.

MinHash with tensored banding. Each document gets two small collections of hashes, nine
each, every one made from two minimum hashes. A table key combines one hash of the first
collection with one of the second, so 18 hashes give 81 tables. Two documents that are
three quarters alike miss each other in all tables about once in a thousand pairs.

Documents with equal sets are joined first and go on as one. In each table bucket, every
document is compared with the bucket's first one on the full sets. Buckets whose members
are still apart after that are finished by an exact search: two sets that are similar
enough always share one of the rarest quarter of their shingles, so only documents that
do are compared. No bucket is capped, and none is expanded into all its pairs.

Defined cases: documents without words are linked with nothing and stay. Rows with the
same document id are taken as one document. Rows without an id stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.components import connected_components
from tiffin.llm.shingles import mix, shingle_sets
from tiffin.llm.tables import small_side, stored

#: Similarity as a percentage of the union.
SIMILAR_PERCENT = 75
COLLECTION_HASHES = 9
_MINIMA = 2 * COLLECTION_HASHES * 2
_FACTORS = mix(np.arange(1, _MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_ROWS_AT_ONCE = 50_000

SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_high long, set_low long, "
                    "first array<long>, second array<long>")


def _minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(_MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _ROWS_AT_ONCE):
        hashed = shingles[start:start + _ROWS_AT_ONCE, None] * _FACTORS
        hashed ^= hashed >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=0))
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, hashes = [], [], []
        for shingles in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(shingles))
            prints.append((np.add.reduce(shingles), np.add.reduce(shingles * shingles)))
            least = _minimum_hashes(shingles)
            hashes.append(mix(least[::2]) + least[1::2])
        prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        hashes = np.array(hashes, dtype=np.uint64).reshape(-1, 2 * COLLECTION_HASHES).view(np.int64)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * COLLECTION_HASHES
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1])]
        for half in (hashes[:, :COLLECTION_HASHES], hashes[:, COLLECTION_HASHES:]):
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(half).ravel())))
        yield pa.RecordBatch.from_arrays(
            columns, names=["doc_id", "n_shingles", "set_high", "set_low", "first", "second"])


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit print of the set, and the two hash collections."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signatures, SIGNATURE_SCHEMA)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                         names=["doc_id", "shingles"])


def table_keys(signed: DataFrame) -> DataFrame:
    """(key, doc_id) for each pairing of a hash of the first collection with one of the second."""
    return (signed.select("doc_id", "second", F.posexplode("first").alias("i", "left"))
            .select("doc_id", "i", "left", F.posexplode("second").alias("j", "right"))
            .select(F.xxhash64("i", "j", "left", "right").alias("key"), "doc_id"))


def _compatible(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size("a_set") + F.size("b_set")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(_compatible(F.size("a_set"), F.size("b_set")))
            .filter((100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * both)
            .select("a", "b"))


def _labelled(members: DataFrame, labels: DataFrame, node: str, name: str) -> DataFrame:
    side = labels.select(F.col("node").alias(node), F.col("component").alias(name))
    return members.join(side, node, "left").withColumn(name, F.coalesce(name, node))


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(doc_id, group, size, place, shingle): the shingles of which two similar sets must share at least one.

    Sets that are similar enough overlap in so many members that, in any common order of
    all shingles, they share one among the first quarter of each. Ordering by document count
    puts the rare ones first. Shingles found in one document only take places but need no row.
    """
    each = sets.select("doc_id", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("docs")).filter("docs > 1")
    by_doc = Window.partitionBy("doc_id")
    place = (F.col("size") - F.count("*").over(by_doc)
             + F.row_number().over(by_doc.orderBy("docs", "shingle")))
    needed = F.ceil(F.col("size") * SIMILAR_PERCENT / 100)
    return (each.join(counts, "shingle").withColumn("place", place)
            .filter(F.col("place") <= F.col("size") - needed + 1)
            .select("doc_id", "group", "size", "place", "shingle"))


def _remaining_pairs(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs to compare between documents that share a bucket but are in different groups so far."""
    side = small_side(labels)
    grouped = _labelled(_labelled(members, side, "doc_id", "group"), side, "leader", "leader_group")
    apart = stored(grouped.filter("group <> leader_group").select("key", "doc_id").distinct(), "bucket-members-apart")
    keys = apart.select("key").distinct()
    around = stored(members.join(keys, "key", "left_semi").select("doc_id").distinct(), "bucket-members-around")
    near = _labelled(sets.join(small_side(around), "doc_id", "left_semi"), side, "doc_id", "group")
    rare = stored(rare_shingles(near), "rare-shingles")
    seekers = rare.join(small_side(stored(apart.select("doc_id").distinct(), "seekers")), "doc_id", "left_semi")
    left, right = (side.select("shingle", *[F.col(c).alias(f"{end}_{c}") for c in ("doc_id", "group", "size", "place")])
                   .withColumnRenamed(f"{end}_doc_id", end) for end, side in (("a", seekers), ("b", rare)))
    # From the first shingle that two sets share, each has only so many left to share.
    most = 1 + F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    enough = (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (F.col("a_size") + F.col("b_size"))
    return (left.join(right, "shingle")
            .filter((F.col("a_group") != F.col("b_group")) & enough)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest document id reachable over links between similar
    documents; the document that has it is kept.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signatures(docs), "signatures")
    classes = stored(signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_high", "set_low")
                     .agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    keys = table_keys(signed.join(small_side(classes.select("doc_id")), "doc_id", "left_semi"))
    buckets = (keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .filter("leader < last").select("key", "leader"))
    members = stored(keys.join(small_side(stored(buckets, "buckets")), "key"), "bucket-members")
    involved = stored(members.select("doc_id").distinct(), "bucket-documents")
    sets = stored(docs.join(small_side(involved), "doc_id", "left_semi")
                  .select(F.col("doc_id").cast("long"), "text").dropDuplicates(["doc_id"])
                  .mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    stars = members.filter("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(confirmed(stars, sets), "links")
    labels = connected_components(links)
    more = stored(confirmed(_remaining_pairs(members, labels, sets), sets), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))
    grouped = stored(_labelled(classes, small_side(labels), "doc_id", "component_id")
                     .select("set_high", "set_low", "component_id"), "groups")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_high", "set_low")
            .join(small_side(grouped), ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that are kept: one of each group of near-copies, and all others."""
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(docs.columns)
