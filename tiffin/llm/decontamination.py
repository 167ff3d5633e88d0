"""Find passages of benchmark items in a corpus with a positional inverted index.

The index has one posting (term, document, position) for every corpus word that any
benchmark item uses. A phrase is looked up from its rarest terms: each posting, moved
back by its term's offset in the phrase, names a possible start, and only starts that
the rarest terms agree on go on to be compared with the lists of all the phrase's terms.

Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII.
Everything is DataFrame code, so it runs inside the JVM.

Defined cases: a null or empty text has no words and no hits. A document id that occurs
in several rows counts as one document, and hits in any of its texts count for it. Rows
without a document id are reported without hits. Items without words match nothing;
items without an id mark words as hit but are not named. Other columns of the inputs are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.llm.tables import small_side, stored
from tiffin.llm.text import ascii_lower

WINDOW_WORDS = 13
RAREST_TERMS = 3
#: One hit word in so many makes a document contaminated.
HIT_SHARE = 20

_SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"
_END_TERM = -1


def _words(text: Column) -> Column:
    """The words of a text in their own case, followed by at least one empty string."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), "^" + _SEPARATORS, "")
    return F.concat(F.split(text, _SEPARATORS), F.array(F.lit("")))


def phrase_words(items: DataFrame) -> DataFrame:
    """One row per word of each item: (phrase, item_id, length, offset, word). Each input row is its own phrase."""
    words = F.filter(_words(F.col("text")), lambda w: w != "")
    phrases = items.select(F.monotonically_increasing_id().alias("phrase"), "item_id", words.alias("words"))
    return (phrases.select("phrase", "item_id", F.size("words").alias("length"),
                           F.posexplode("words").alias("offset", "word"))
            .withColumn("word", ascii_lower(F.col("word"))))


def vocabulary(phrases: DataFrame) -> DataFrame:
    """(word, term): a number for every distinct word, and the end mark that closes each document."""
    words = phrases.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term"))
    end = phrases.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(_END_TERM).cast("long").alias("term"))
    return words.unionByName(end)


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of the words in ``terms``.

    The first end mark of a document stands right behind its last word, so its position
    is the document's length in words.
    """
    tokens = docs.select("doc_id", F.posexplode(_words(F.col("text"))).alias("position", "word"))
    tokens = tokens.select("doc_id", "position", ascii_lower(F.col("word")).alias("word"))
    return tokens.join(terms, "word").select("term", "doc_id", "position")


def rarest_offsets(phrases: DataFrame, index: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The offsets from which each phrase is looked up: in every window, its rarest corpus terms.

    Returns (phrase, offset, term, needed): an occurrence of any window matches at least
    ``needed`` of these offsets.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    span = F.least(F.lit(window), F.col("length"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("offset") - span + 1),
                        F.least(F.col("offset"), F.col("length") - span))
    in_window = Window.partitionBy("phrase", "start").orderBy(F.coalesce("postings", F.lit(0)), "offset")
    return (phrases.join(counts, "term", "left")
            .select("*", F.explode(starts).alias("start"))
            .withColumn("rank", F.row_number().over(in_window))
            .filter(F.col("rank") <= RAREST_TERMS)
            .select("phrase", "offset", "term", F.least(F.lit(RAREST_TERMS), span).alias("needed"))
            .distinct())


def _shifted(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Postings of the looked-up terms, moved back to where their phrase would start."""
    return (index.join(small_side(lookups), "term")
            .select("doc_id", "phrase", "needed", "offset", (F.col("position") - F.col("offset")).alias("start")))


def exact_passages(index: DataFrame, phrases: DataFrame, lookups: DataFrame,
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of at least ``window`` words (or the whole shorter item) shared by an item and a document.

    Returns (doc_id, phrase, item_id, first, last), word positions in the document.
    """
    starts = stored(_shifted(index, lookups).groupBy("doc_id", "phrase", "start")
                    .agg(F.count_distinct("offset").alias("matched"), F.max("needed").alias("needed"))
                    .filter("matched >= needed").select("doc_id", "phrase", "start"), "phrase-starts")
    documents = stored(starts.select("doc_id").distinct(), "phrase-documents")
    nearby = index.join(small_side(documents), "doc_id", "left_semi")
    expected = (starts.join(small_side(phrases), "phrase")
                .withColumn("position", F.col("start") + F.col("offset")))
    aligned = Window.partitionBy("doc_id", "phrase", "start").orderBy("offset")
    return (expected.join(nearby, ["doc_id", "position", "term"])
            .withColumn("run", F.col("offset") - F.dense_rank().over(aligned))
            .groupBy("doc_id", "phrase", "start", "run")
            .agg(F.min("position").alias("first"), F.max("position").alias("last"),
                 F.first("item_id").alias("item_id"), F.first("length").alias("length"))
            .filter(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), F.col("length")))
            .select("doc_id", "phrase", "item_id", "first", "last"))


def near_passages(index: DataFrame, lookups: DataFrame, slack: int = 5) -> DataFrame:
    """Proximity matches: places where a phrase's rarest terms all stand within ``slack`` words of their offsets.

    Finds passages with words added, dropped or swapped. Returns (doc_id, phrase, place,
    matched); ``place`` is the start of a stretch of ``2 * slack`` word positions.
    """
    stretch = F.floor(F.col("start") / slack)
    return (_shifted(index, lookups)
            .select("*", F.explode(F.array(stretch - 1, stretch)).alias("part"))
            .groupBy("doc_id", "phrase", "part")
            .agg(F.count_distinct("offset").alias("matched"), F.max("needed").alias("needed"))
            .filter("matched >= needed")
            .select("doc_id", "phrase", (F.col("part") * slack).alias("place"), "matched"))


def build_index(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored postings of a corpus for a set of items, and the items' words with their term numbers."""
    words = stored(phrase_words(items), "phrase-words")
    terms = stored(vocabulary(words), "phrase-terms")
    index = stored(positional_index(docs.select("doc_id", "text"), small_side(terms)), "postings")
    return index, stored(words.join(small_side(terms), "word").drop("word"), "phrase-terms-by-offset")


def near_items(index: DataFrame, phrases: DataFrame, lookups: DataFrame) -> DataFrame:
    """(doc_id, near_item_ids): the items with a proximity match in each document that has any."""
    items = phrases.select("phrase", F.col("item_id").cast("string").alias("item_id")).distinct()
    found = near_passages(index, lookups).select("doc_id", "phrase").distinct()
    return (found.join(small_side(stored(items, "phrase-items")), "phrase").groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("near_item_ids")))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  hit_share: int = HIT_SHARE, proximity: bool = False) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and which items they come from.

    Returns (doc_id, n_words, n_hit, item_ids, contaminated). A document is contaminated
    when at least one word in ``hit_share`` is hit. With ``proximity``, ``near_item_ids`` follows: the
    items whose rarest words stand close together as in the item, though other words may be
    added, dropped or swapped. They are for review and don't make a document contaminated.
    """
    index, phrases = build_index(docs, items)
    lookups = stored(rarest_offsets(phrases, index, window), "phrase-lookups")
    passages = exact_passages(index, phrases, lookups, window)
    earlier = (Window.partitionBy("doc_id").orderBy("first", "last")
               .rowsBetween(Window.unboundedPreceding, -1))
    seen_to = F.greatest(F.coalesce(F.max("last").over(earlier), F.lit(-1)), F.col("first") - 1)
    hits = (passages.withColumn("new", F.greatest(F.lit(0), F.col("last") - seen_to))
            .groupBy("doc_id")
            .agg(F.sum("new").alias("n_hit"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    lengths = (index.filter(F.col("term") == _END_TERM).groupBy("doc_id")
               .agg(F.min("position").cast("long").alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    found, none = lengths.join(hits, "doc_id", "left"), F.array().cast("array<string>")
    columns = [F.col("doc_id"), F.col("n_words"), n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
               ((n_hit > 0) & (hit_share * n_hit >= F.col("n_words"))).alias("contaminated")]
    if proximity:
        found = found.join(near_items(index, phrases, lookups), "doc_id", "left")
        columns.append(F.coalesce("near_item_ids", none).alias("near_item_ids"))
    return found.select(*columns)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    found = contamination(docs, items).filter("contaminated").select("doc_id")
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)
