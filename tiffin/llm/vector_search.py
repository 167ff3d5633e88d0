"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Vectors are dealt to shards by length class and by a hash. Each shard is linked into a graph and stored as one
row of flat arrays. Queries go to every shard in blocks, and the nearest of all shards are
merged. Equal vectors are indexed once and share one node, which holds as many of
their smallest ids as a result can have, so a vector with many copies is not a hot spot.

For the graph, vectors are scaled by the largest length of their shard and get one more
component that brings them to length one, so that a larger inner product is a smaller
angle. Length classes keep a very long vector from setting the scale for ordinary ones, which
would then all look alike. Scores are inner products of the vectors as given, in double precision.

Defined cases: null and zero vectors, and those with null or non-finite components, take no
part, neither as queries nor as results. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.graph_index import LINKS, Graph, build_graph, search_graph
from tiffin.llm.tables import stored

NEAREST = 20
SHARD_VECTORS = 16_384
SEARCH_WIDTH = 160
_QUERY_BLOCK = 1024
#: Lengths within a class differ by a factor of 2 to this power at most; length one lies in the middle of its class.
_CLASS_BITS = 8

_GRAPH = pa.schema([("shard", pa.int32()), ("size", pa.int64()), ("vectors", pa.binary()), ("points", pa.binary()),
                    ("levels", pa.list_(pa.binary())), ("members", pa.list_(pa.list_(pa.int64())))])
_GRAPH_SCHEMA = ("shard int, size long, vectors binary, points binary, levels array<binary>, "
                 "members array<array<long>>")


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding")
            .filter(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _build(table: pa.Table) -> pa.Table:
    """One shard's graph as a row; its vectors come in no particular order."""
    table = table.take(np.random.default_rng(5).permutation(table.num_rows))
    vectors = _matrix(table["embedding"].combine_chunks())
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("nd,nd->n", scaled, scaled)))
    points = np.column_stack((scaled, rest)).astype(np.float32)
    graph = build_graph(points)
    return pa.Table.from_pylist([{
        "shard": table["shard"][0].as_py(), "size": len(vectors), "vectors": vectors.tobytes(), "points": points.tobytes(),
        "levels": [level.tobytes() for level in graph.levels], "members": table["members"].to_pylist()}], schema=_GRAPH)


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS, nearest: int = NEAREST) -> DataFrame:
    """The stored graphs, one row per shard."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = stored(usable(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= nearest + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "vector-nodes")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    length_class = F.floor(F.log2(F.greatest(square, F.lit(1e-300))) / (2 * _CLASS_BITS) + 0.5).cast("int")
    classed = nodes.withColumn("length_class", length_class)
    first, shards = 0, F.lit(None)
    for row in classed.groupBy("length_class").count().orderBy("length_class").collect():
        count = -(-row["count"] // shard_vectors)
        shards = F.when(F.col("length_class") == row["length_class"],
                        F.pmod(F.xxhash64("embedding"), F.lit(count)) + first).otherwise(shards)
        first += count
    dealt = classed.withColumn("shard", shards.cast("int")).drop("length_class")
    return stored(dealt.groupBy("shard").applyInArrow(_build, _GRAPH_SCHEMA), "vector-graphs")


def _pack_queries(table: pa.Table) -> pa.Table:
    return pa.table({"block": table["block"][:1], "ids": pa.array([table["vec_id"].to_numpy().tobytes()], pa.binary()),
                     "queries": pa.array([_matrix(table["embedding"].combine_chunks()).tobytes()], pa.binary())})


def _search(nearest: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                own = np.frombuffer(row["ids"], dtype=np.int64)
                queries = np.frombuffer(row["queries"]).reshape(len(own), -1)
                vectors = np.frombuffer(row["vectors"]).reshape(row["size"], -1)
                graph = Graph(np.frombuffer(row["points"], dtype=np.float32).reshape(row["size"], -1),
                              [np.frombuffer(x, dtype=np.int32).reshape(-1, LINKS) for x in row["levels"]])
                unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
                found = search_graph(graph, np.column_stack((unit, np.zeros(len(own)))).astype(np.float32), width)
                yield _ranked(own, queries, vectors, found, row["members"], nearest)
    return run


def _ranked(own: np.ndarray, queries: np.ndarray, vectors: np.ndarray, found: np.ndarray, members: list[list[int]],
            nearest: int) -> pa.RecordBatch:
    """The nearest ids of each query in one shard, with exact scores, the query's own id left out."""
    query_ids, ids, scores = [], [], []
    for query, vector, nodes in zip(own.tolist(), queries, found):
        nodes = nodes[nodes >= 0]
        exact = vectors[nodes] @ vector
        pairs = [(-s, m) for s, node in zip(exact.tolist(), nodes.tolist()) for m in members[node] if m != query]
        for score, member in sorted(pairs)[:nearest]:
            query_ids.append(query)
            ids.append(member)
            scores.append(-score)
    return pa.RecordBatch.from_arrays([pa.array(query_ids, pa.int64()), pa.array(ids, pa.int64()),
                                       pa.array(scores, pa.float64())], names=["query_id", "vec_id", "score"])


def search(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, width: int = SEARCH_WIDTH) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query, nearest first."""
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // _QUERY_BLOCK))
    packed = stored(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                    .groupBy("block").applyInArrow(_pack_queries, "block int, ids binary, queries binary"), "query-blocks")
    shards = [row["shard"] for row in index.select("shard").collect()]
    if not shards:
        return asked.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                                     F.lit(0.0).alias("score"))
    tasks = packed.withColumn("shard", F.explode(F.array(*[F.lit(s) for s in shards])))
    found = (tasks.join(index, "shard").repartition(min(blocks * len(shards), 2000), "shard", "block")
             .drop("shard", "block").mapInArrow(_search(nearest, width), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
