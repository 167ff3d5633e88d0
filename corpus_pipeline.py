"""Turn a raw document table into token ids for training, one written stage after another.

``run(spark, tables_dir)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder. It drops
documents of low quality, lines that many documents share, near-copies, and documents
that hold benchmark passages, and encodes what is left. Each stage's documents are written
as Parquet in the cluster's shared folder and read back, so a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import bpe, decontamination, line_dedup, near_dedup, quality
from tiffin.llm.tables import stored
from tiffin.sources.tables import read_raw


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.keep_good(docs, read_raw(spark, tables_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that several documents share out of all but one of them."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    return decontamination.drop_contaminated(docs, read_raw(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; returns (doc_id, n_tokens, ids)."""
    return bpe.encode_documents(docs, bpe.read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_raw(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
