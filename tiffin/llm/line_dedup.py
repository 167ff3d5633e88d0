"""Remove lines that many documents share, such as menus, licence notes and cookie banners.

Lines are compared by a key: white space stripped at both ends, A-Z lower-cased. Keys are
hashed to 128 bits and the documents of each hash are counted; a shared line stays only
in the document with the smallest id that holds it. Texts are then put together again
from their remaining lines in their old order.

Defined cases: a null or empty text is one empty line. Keys shorter than the minimum are
never removed. A line repeated within one document is not shared by that alone. Rows with
the same document id count as one document. Rows without an id lose nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import small_side, stored
from tiffin.llm.text import ascii_lower

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """(doc_id, position, high, low): the 128-bit hash of each line's key, short keys left out."""
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    keyed = (lines.select("doc_id", "position", F.btrim("line", F.lit(_WHITE_SPACE)).alias("key"))
             .filter(F.char_length("key") >= min_chars)
             .select("doc_id", "position", ascii_lower(F.col("key")).alias("key")))
    return keyed.select("doc_id", "position", F.xxhash64("key").alias("high"),
                        F.xxhash64(F.lit(1), "key").alias("low"))


def shared_lines(keys: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """(high, low, keeper): hashes found in at least ``min_docs`` documents, and the smallest id among these."""
    if min_docs <= 2:  # two documents differ exactly when the smallest and largest id do
        found = (keys.groupBy("high", "low").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other"))
                 .filter("keeper < other"))
    else:
        found = (keys.groupBy("high", "low", "doc_id").agg(F.lit(1).alias("one"))
                 .groupBy("high", "low").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("docs"))
                 .filter(F.col("docs") >= min_docs))
    return found.select("high", "low", "keeper")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS,
                      min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and two columns more: n_lines (before) and n_dropped."""
    keys = line_keys(docs.select("doc_id", "text"), min_chars)
    shared = small_side(stored(shared_lines(keys, min_docs), "shared-lines"))
    dropped = (keys.join(shared, ["high", "low"]).filter("doc_id > keeper")
               .groupBy("doc_id").agg(F.collect_set("position").alias("_dropped")))
    lines = docs.withColumn("_lines", _lines(F.col("text"))).drop("text", "n_lines", "n_dropped")
    joined = lines.join(dropped, "doc_id", "left")
    last = F.size("_lines") - 1
    rest = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(
        F.transform(F.array_except(F.sequence(F.lit(0), last), "_dropped"), lambda i: F.get("_lines", i)))
    kept = [F.array_join(rest, "\n").alias("text") if c == "text" else F.col(c)
            for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, F.size("_lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
