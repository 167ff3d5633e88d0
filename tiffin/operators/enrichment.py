"""Review enrichment: pick unlabelled reviews, classify them, parse replies, append labels.

The classifier produces a reply text per review, as a hosted language model would;
every reply goes through the same parser, so a failing reply leaves its review
pending. The default classifier is an offline lexicon written in column
expressions (no Python in the plan). Any batch classifier, a function from a
pandas Series of comments to a Series of reply texts, runs through
``mapInPandas`` on partitions of the pending reviews.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tiffin.functions import id_text, strip_whitespace

#: Sentiment labels and topics the classifier promises.
SENTIMENT_LABELS = ("positive", "negative", "neutral")
TOPICS = ("food quality", "delivery", "pricing", "service", "packaging", "other")
#: Keys a reply must carry.
REPLY_KEYS = ("sentiment_label", "sentiment_score", "topic", "key_issue")

LABEL_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("sentiment_label", StringType()),
    StructField("sentiment_score", DoubleType()),
    StructField("topic", StringType()),
    StructField("key_issue", StringType()),
    StructField("model", StringType()),
    StructField("enriched_at", TimestampType()),
])

BatchClassifier = Callable[[pd.Series], pd.Series]

# Offline lexicon: cue words of a food-delivery review.
POSITIVE_WORDS = (
    "great", "good", "quick", "polite", "early", "generous", "rich", "fresh", "tasty", "loved", "love",
    "fragrant", "perfectly", "sturdy", "intact", "value", "nice", "neat", "sealed", "worth", "fair", "fixed",
    "friendly", "again", "delicious", "excellent", "amazing", "best", "hot", "yummy", "awesome", "bon",
)
NEGATIVE_WORDS = (
    "cold", "stale", "undercooked", "salty", "rubbery", "bland", "late", "never", "complaint", "leaked",
    "broken", "wrong", "overpriced", "rude", "not", "meh", "charged", "worst", "bad", "terrible", "awful",
    "soggy", "spilled", "missing", "dirty", "expensive", "delayed", "hour",
)
TOPIC_WORDS = (
    ("food quality", ("food", "biryani", "paneer", "gravy", "rice", "curry", "chicken", "fresh", "stale", "tasty",
                      "taste", "spiced", "undercooked", "salty", "bland", "rubbery", "portions", "cold", "meal")),
    ("delivery", ("rider", "delivery", "delivered", "arrived", "late", "early", "hour", "address", "quick",
                  "delayed")),
    ("pricing", ("price", "prices", "value", "money", "worth", "rupee", "overpriced", "charged", "fees",
                 "expensive", "cheap")),
    ("service", ("staff", "support", "rude", "complaint", "friendly", "polite", "called", "service")),
    ("packaging", ("packaging", "boxes", "box", "container", "leaked", "spills", "sealed", "broken", "intact",
                   "bag")),
)
#: Short issue phrase per topic for negative reviews.
ISSUE_BY_TOPIC = (
    ("food quality", "poor food quality"),
    ("delivery", "late or wrong delivery"),
    ("pricing", "overpriced"),
    ("service", "unhelpful support staff"),
    ("packaging", "damaged packaging"),
    ("other", "unmet expectations"),
)


def _count_in(text: Column, vocabulary) -> Column:
    """Occurrences of any vocabulary word as a whole word in lower-case ``text`` (one regex scan)."""
    pattern = "(?<![\\p{L}\\p{N}])(?:" + "|".join(vocabulary) + ")(?![\\p{L}\\p{N}])"
    return F.regexp_count(text, F.lit(pattern))


def lexicon_labels(reviews: DataFrame, comment_col: str = "comment") -> DataFrame:
    """Add the four label fields to ``reviews`` from cue-word counts of ``comment_col``.

    The label follows the balance of positive and negative cues; the score is
    ``(pos - neg) / (pos + neg + 1)``, at least 0.01 away from zero unless the label is
    neutral, so its sign agrees with the label; the topic is
    the one with most cues (``other`` when none); negative reviews get the topic's
    short issue phrase. Counting and labelling are separate projections, so each
    count is computed once per row.
    """
    counted = reviews.withColumn("_text", F.coalesce(F.lower(F.col(comment_col)), F.lit(""))).select(
        "*",
        _count_in(F.col("_text"), POSITIVE_WORDS).alias("_pos"),
        _count_in(F.col("_text"), NEGATIVE_WORDS).alias("_neg"),
        *[_count_in(F.col("_text"), vocab).alias(f"_t{i}") for i, (_, vocab) in enumerate(TOPIC_WORDS)],
    ).drop("_text")
    topic_cols = [F.col(f"_t{i}") for i in range(len(TOPIC_WORDS))]
    best = F.greatest(*topic_cols)
    topic = F.lit("other")
    for i in reversed(range(len(TOPIC_WORDS))):
        topic = F.when((best > 0) & (topic_cols[i] == best), F.lit(TOPIC_WORDS[i][0])).otherwise(topic)
    pos, neg = F.col("_pos"), F.col("_neg")
    score = F.round((pos - neg) / (pos + neg + 1), 2)
    labelled = counted.select(
        "*",
        F.when(pos > neg, "positive").when(neg > pos, "negative").otherwise("neutral").alias("sentiment_label"),
        F.when(pos > neg, F.greatest(score, F.lit(0.01))).when(neg > pos, F.least(score, F.lit(-0.01)))
        .otherwise(0.0).alias("sentiment_score"),
        topic.alias("topic"),
    )
    issue = F.lit(None).cast("string")
    for name, phrase in ISSUE_BY_TOPIC:
        issue = F.when(F.col("topic") == name, F.lit(phrase)).otherwise(issue)
    helper = ["_pos", "_neg", *[f"_t{i}" for i in range(len(TOPIC_WORDS))]]
    return labelled.withColumn(
        "key_issue", F.when(F.col("sentiment_label") == "negative", issue)).drop(*helper)


def is_blank(c: Column) -> Column:
    """True for NULL or whitespace-only text."""
    return c.isNull() | (strip_whitespace(c) == "")


def lexicon_replies(reviews: DataFrame) -> DataFrame:
    """Reply text per review from the offline lexicon; blank comments get no reply (NULL).

    The reply is the JSON a language model is asked for, NULL fields written out.
    """
    labelled = lexicon_labels(reviews.select("review_id", "comment"))
    reply = F.to_json(F.struct(*[F.col(k) for k in REPLY_KEYS]), {"ignoreNullFields": "false"})
    return labelled.select("review_id", F.when(~is_blank(F.col("comment")), reply).alias("reply"))


def batch_replies(reviews: DataFrame, classifier: BatchClassifier) -> DataFrame:
    """Reply text per review from a pandas batch classifier, run with ``mapInPandas``."""
    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"review_id": pdf["review_id"], "reply": classifier(pdf["comment"]).astype(object)})
    return reviews.select("review_id", "comment").mapInPandas(run, "review_id string, reply string")


#: A number as JSON writes it, blanks around it allowed.
JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Decode reply texts into the four label fields, with ``ok`` false for unusable replies.

    Whitespace (newlines included) is stripped; a reply starting with three backticks
    loses backticks at both ends and a leading lower-case ``json``. It parses when the
    rest is exactly one JSON object holding all four keys (a JSON null counts as
    present, extra keys are ignored): it ends in the object's closing brace and uses double
    quotes. The score may be a JSON number, quoted or not; other scores become NULL.
    """
    others = [c for c in replies.columns if c != reply_col]
    text = F.col("_text")
    staged = replies.select(*others, strip_whitespace(F.col(reply_col)).alias("_text"))
    unfenced = strip_whitespace(F.regexp_replace(F.regexp_replace(text, "^`+|`+$", ""), "^json", ""))
    staged = staged.select(*others, F.when(text.startswith("```"), unfenced).otherwise(text).alias("_body"))
    whole = F.when(F.col("_body").startswith("{") & F.col("_body").endswith("}"), F.col("_body"))
    values = F.from_json(F.concat(F.lit("["), whole, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    staged = staged.select(*others, values.alias("_values"))
    single = F.when(F.size(F.col("_values")) == 1, F.col("_values")[0])
    staged = staged.select(*others, single.alias("_single"))
    staged = staged.select(*others, F.when(F.col("_single").startswith("{"), F.col("_single")).alias("_obj"))
    keys = F.json_object_keys(F.col("_obj"))
    has_all = F.coalesce(F.size(F.array_except(F.array(*[F.lit(k) for k in REPLY_KEYS]), keys)) == 0, F.lit(False))
    fields = F.from_json(F.col("_obj"), "sentiment_label string, sentiment_score string, topic string, key_issue string")
    staged = staged.select(*others, (F.col("_obj").isNotNull() & has_all).alias("ok"), fields.alias("_f"))
    ok = F.col("ok")
    return staged.select(
        *others,
        "ok",
        F.when(ok, F.col("_f.sentiment_label")).alias("sentiment_label"),
        F.when(ok & F.col("_f.sentiment_score").rlike(JSON_NUMBER), F.col("_f.sentiment_score").try_cast("double"))
        .alias("sentiment_score"),
        F.when(ok, F.col("_f.topic")).alias("topic"),
        F.when(ok, F.col("_f.key_issue")).alias("key_issue"),
    )


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review: id as decimal text and comment (repeated rows are copies)."""
    return reviews.select(id_text("review_id").alias("review_id"), "comment",
                          F.col("review_id").alias("_review_num")).dropDuplicates(["_review_num"])


def pending_reviews(reviews: DataFrame, labels: DataFrame, limit: int | None = 5) -> DataFrame:
    """Reviews without a label row whose id equals their decimal id text, smallest id first.

    Labels with NULL or padded ids match nothing, so they never block the queue.
    ``limit=None`` returns all pending reviews.
    """
    labelled = labels.select("review_id").filter(F.col("review_id").isNotNull())
    pending = distinct_reviews(reviews).join(labelled, "review_id", "left_anti")
    if limit is not None:
        pending = pending.orderBy("_review_num").limit(limit)
    return pending.select("review_id", "comment")


def classify_reviews(reviews: DataFrame, classifier: BatchClassifier | None = None) -> DataFrame:
    """Label each distinct review with a non-blank comment; replies that do not parse are dropped."""
    rv = distinct_reviews(reviews).filter(~is_blank(F.col("comment"))).select("review_id", "comment")
    if classifier is None:
        # The lexicon's labels are valid by construction, so they skip the reply round trip;
        # filtering on a parse flag would make the optimizer inline the whole lexicon into the filter.
        return lexicon_labels(rv).select("review_id", *REPLY_KEYS)
    return parse_replies(batch_replies(rv, classifier)).filter("ok").select("review_id", *REPLY_KEYS)


def ensure_label_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the label table, creating it empty when absent."""
    from tiffin.sources.store import read_stored
    stored = read_stored(spark, path)
    if stored is None:
        spark.createDataFrame([], LABEL_SCHEMA).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
    return stored


def enrich_reviews(spark: SparkSession, reviews: DataFrame, label_path: str, model: str = "lexicon-v1",
                   classifier: BatchClassifier | None = None, limit: int | None = None,
                   replies_path: str | None = None, failed_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Label pending reviews and append accepted labels to the label table once each.

    Replies are written to a table of this run before successes and failures are
    split, so a classifier is called once per review even when the split is read
    twice. Returns ``(appended, failed)``: the label rows appended by this run (with
    ``model`` and one ``enriched_at`` for the run) and the reviews whose reply failed,
    which stay pending. An empty pending set appends nothing. With ``failed_path``, the
    failed reviews are also appended to that table, with ``model`` and ``failed_at``.
    """
    from tiffin.sources.store import new_table_path
    labels = ensure_label_table(spark, label_path)
    pending = pending_reviews(reviews, labels, limit)
    if limit is not None:
        pending = pending.repartition(spark.sparkContext.defaultParallelism)
    replies = lexicon_replies(pending) if classifier is None else batch_replies(pending, classifier)
    parsed = parse_replies(replies)
    replies_path = replies_path or new_table_path(spark, "enrich-replies")
    parsed.write.mode("overwrite").parquet(replies_path)
    stored = spark.read.parquet(replies_path)
    run_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    appended = stored.filter("ok").select(
        "review_id", *REPLY_KEYS, F.lit(model).alias("model"), F.lit(run_at).cast("timestamp").alias("enriched_at"))
    appended.write.mode("append").parquet(label_path)
    failed = stored.filter(~F.col("ok")).select("review_id", "ok")
    if failed_path:
        (failed.select("review_id", F.lit(model).alias("model"), F.lit(run_at).cast("timestamp").alias("failed_at"))
         .write.mode("append").parquet(failed_path))
    return appended, failed


def latest_review_labels(enriched: DataFrame) -> DataFrame:
    """One label row per review id text: the latest ``enriched_at``, then larger model and label text."""
    cols = enriched.columns
    return (enriched.filter(F.col("review_id").isNotNull()).groupBy("review_id")
            .agg(F.max_by(F.struct(*cols), F.struct("enriched_at", "model", "sentiment_label")).alias("_v"))
            .select("_v.*"))


def label_disagreements(enriched: DataFrame) -> DataFrame:
    """Reviews labelled with two or more distinct sentiment labels (exact text)."""
    return (enriched.filter(F.col("review_id").isNotNull()).groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("label_rows"),
                 F.count_distinct("sentiment_label").alias("distinct_labels"),
                 F.count_distinct("model").alias("distinct_models"))
            .filter(F.col("distinct_labels") >= 2))


def label_value_checks(enriched: DataFrame, reviews: DataFrame) -> DataFrame:
    """Offending label rows per check of the classifier's promised values; NULL passes except for not_null."""
    label = F.col("sentiment_label")
    topic = F.col("topic")
    score = F.col("sentiment_score")
    issue_words = F.size(F.split(F.trim(F.col("key_issue")), " +"))
    counts = enriched.agg(
        F.count_if(F.col("review_id").isNull()).alias("not_null"),
        F.count_if(label.isNotNull() & ~label.isin(list(SENTIMENT_LABELS))).alias("label"),
        F.count_if(topic.isNotNull() & ~topic.isin(list(TOPICS))).alias("topic"),
        F.count_if(score.isNotNull() & ((score < -1) | (score > 1))).alias("score"),
        F.count_if(F.col("key_issue").isNotNull() & (issue_words > 6)).alias("words"),
    )
    review_ids = reviews.select(id_text("review_id").alias("review_id")).distinct()
    orphans = (enriched.select("review_id").filter(F.col("review_id").isNotNull())
               .join(review_ids, "review_id", "left_anti").agg(F.count(F.lit(1)).alias("relationship")))
    stacked = counts.selectExpr(
        "stack(5, 'not_null', 'review_id', not_null, 'accepted_values', 'sentiment_label', label, "
        "'accepted_values', 'topic', topic, 'range', 'sentiment_score', score, "
        "'max_words', 'key_issue', words) as (check_name, column_name, failures)")
    rel = orphans.select(F.lit("relationship").alias("check_name"), F.lit("review_id").alias("column_name"),
                         F.col("relationship").alias("failures"))
    return stacked.unionAll(rel).select("check_name", "column_name", F.col("failures").cast("bigint"))
