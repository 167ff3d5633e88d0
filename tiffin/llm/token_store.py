"""Token files with directly addressable codes.

Ids are cut into chunks of eight bits. Level 0 holds the lowest chunk of every id and one
bit per id that says whether more chunks follow; level 1 holds the next chunk of only
those ids that have one, and so on. A rank directory counts the set bits before each block
of 512, so the place of an id's next chunk is found at once and any token is read without
decoding those before it.

A token file is a Parquet table. Each row holds a run of whole documents in ascending
order of ``doc_id``: their ids and lengths, and the levels of all their tokens. Every
document ends with the end id.

Defined cases: a null or empty text is stored as the end id alone. Rows with equal ids
stand next to each other. Rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.bpe import encoder
from tiffin.llm.tables import small_side, stored

END_ID = 0
_BLOCK = 512
_SEGMENT_TOKENS = 1 << 18

Level = dict[str, bytes]
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                      ("levels", pa.list_(_LEVEL))])
_SEGMENT_SCHEMA = ("part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, "
                   "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[Level]:
    """The levels of an array of unsigned ids; no level for no ids."""
    levels, rest = [], ids
    while len(rest):
        more = rest > 255
        ones = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def token_at(levels: list[Level], index: int) -> int:
    """One id, read from one chunk per level."""
    value = shift = 0
    for level in levels:
        value |= level["chunks"][index] << shift
        if not level["more"][index >> 3] >> (index & 7) & 1:
            break
        block = index // _BLOCK
        before = int.from_bytes(level["more"][block * _BLOCK // 8:index // 8 + 1], "little")
        before &= (1 << index - block * _BLOCK) - 1
        index = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before.bit_count()
        shift += 8
    return value


def unpack(levels: list[Level]) -> np.ndarray:
    """All ids, as little-endian unsigned 32-bit integers."""
    ids = np.empty(0, dtype="<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], dtype=np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << 8
        ids = chunks
    return ids


def _segments(tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], dtype="<u4").tobytes()

    def row(number: int, docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        values = {"part": TaskContext.get().partitionId(), "segment": number, "n_tokens": len(ids), "doc_ids": docs,
                  "lengths": [len(t) // 4 for t in texts], "levels": pack(ids)}
        return pa.RecordBatch.from_pylist([values], schema=_SEGMENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number, docs, texts, size = encoder(tokenizer_json), 0, [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode_all(batch.column("text").to_pylist())):
                docs.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= _SEGMENT_TOKENS:
                    yield row(number, docs, texts)
                    number, docs, texts, size = number + 1, [], [], 0
        if docs:
            yield row(number, docs, texts)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every text and write token files to ``path``, in ascending order of ``doc_id``."""
    (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_segments(tokenizer_json, end_id), _SEGMENT_SCHEMA)
     .write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            start, doc_ids, lengths, levels = (batch.column(c)[i].as_py() for c in ("start", "doc_ids", "lengths", "levels"))
            ids = unpack(levels).tobytes()
            ends = np.cumsum(lengths)
            begins = ends - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(begins + start, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; ``start`` counts the ids of all documents before it."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("within"))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("within")).alias("start")))
    return (segments.drop("n_tokens").join(small_side(stored(starts, "segment-starts")), ["part", "segment"])
            .select("start", "doc_ids", "lengths", "levels")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary"))
