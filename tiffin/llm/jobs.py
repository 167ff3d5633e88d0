"""Runnable corpus jobs: each takes ``(spark, tables_dir)`` and returns one row per document, page or query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (bpe, decontamination, line_dedup, main_text, near_dedup, quality, secret_scan,
                        sharding, token_alignment, token_store, url_filter, vector_search, whitening)
from tiffin.sources.store import new_table_path
from tiffin.llm.url_filter import ALLOW, BLOCK, ListedRule
from tiffin.sources.tables import read_raw

#: Hosts and folders on which editors have decided.
LISTED_ADDRESSES = [ListedRule(ALLOW, "com"), ListedRule(BLOCK, "example.com", "/en/"),
                    ListedRule(ALLOW, "www.example.com", "/en/"), ListedRule(BLOCK, "net", "/es/"),
                    ListedRule(BLOCK, "net", "/fr/")]


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside passages of benchmark items, and the items that it holds exactly or nearly."""
    found = decontamination.contamination(read_raw(spark, tables_dir, "documents"),
                                          read_raw(spark, tables_dir, "benchmark"), proximity=True)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"), "contaminated", "near_item_ids")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after shared lines are removed from each document, with a digest of the remaining text."""
    kept = line_dedup.drop_shared_lines(read_raw(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-copies, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_raw(spark, tables_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    coded = bpe.encode_documents(read_raw(spark, tables_dir, "documents"), bpe.read_tokenizer(), with_text=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there; row counts of shards differ by one at most."""
    dealt = sharding.assign_shards(read_raw(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and report where each one lies in them, as read back."""
    path = new_table_path(spark, "token-files")
    token_store.write_token_files(read_raw(spark, tables_dir, "documents"), path, bpe.read_tokenizer())
    return (token_store.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels of the documents that aren't held out."""
    docs = read_raw(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_raw(spark, tables_dir, "labels"))
    return quality.score_documents(docs, model).select(
        "doc_id", (~quality.in_training(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, by fixed patterns and by randomness."""
    found = secret_scan.find_secrets(read_raw(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("base.kind", lambda kind: kind == k)).cast("long").alias(f"n_{secret_scan.KINDS[k]}")
              for k in range(3)]
    return found.select("doc_id", *counts, _sha256(secret_scan.span_list(F.col("base"))).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_raw(spark, tables_dir, "embeddings")
    return vector_search.search(vector_search.build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without the menus, adverts and comments around it."""
    pages = main_text.extract_main_text(read_raw(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked, and the listed rule that says so."""
    judged = url_filter.judge_addresses(read_raw(spark, tables_dir, "pages").select("page_id", "url"), LISTED_ADDRESSES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every vector. A long holds deviations of up to some ten million unit vectors."""
    whitened = whitening.whiten(read_raw(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all documents."""
    aligned = token_alignment.align_documents(read_raw(spark, tables_dir, "documents"), token_alignment.read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256(F.col("groups")))
    return aligned.select("doc_id", *token_alignment.MEASURES, digest.alias("groups_sha256"))
