"""A stand-in review classifier learned from stored labels with Spark MLlib.

Comments are tokenized and hashed into term counts, and multinomial naive Bayes
models are fitted for the sentiment label and the topic. Training is one
distributed aggregation per model; the fitted model is a small matrix (classes by
hashed features) broadcast for prediction, so scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.enrichment import SENTIMENT_LABELS, TOPICS, distinct_reviews, is_blank, latest_review_labels

NUM_FEATURES = 1 << 16


def training_examples(reviews: DataFrame, enriched: DataFrame) -> DataFrame:
    """Reviews with a non-blank comment joined to their latest stored label (valid sentiment only)."""
    labels = latest_review_labels(enriched).select("review_id", "sentiment_label", "topic")
    rv = distinct_reviews(reviews).filter(~is_blank(F.col("comment"))).select("review_id", "comment")
    return rv.join(labels, "review_id").filter(F.col("sentiment_label").isin(list(SENTIMENT_LABELS)))


def _fit(feats: DataFrame, label_col: str, prefix: str):
    indexer = StringIndexer(inputCol=label_col, outputCol=f"{prefix}_idx", handleInvalid="skip").fit(feats)
    nb = NaiveBayes(featuresCol="features", labelCol=f"{prefix}_idx", predictionCol=f"{prefix}_pred",
                    probabilityCol=f"{prefix}_prob", rawPredictionCol=f"{prefix}_raw", smoothing=1.0)
    return indexer.labels, nb.fit(indexer.transform(feats))


def _features(df: DataFrame) -> DataFrame:
    tok = RegexTokenizer(inputCol="comment", outputCol="_words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_words", outputCol="features", numFeatures=NUM_FEATURES)
    return tf.transform(tok.transform(df))


class ReviewLabelModel:
    """Naive Bayes models for sentiment label and topic, fitted on stored labels."""

    def __init__(self, sentiment, topic):
        self.sentiment_labels, self.sentiment = sentiment
        self.topic_labels, self.topic = topic

    @classmethod
    def fit(cls, examples: DataFrame) -> ReviewLabelModel:
        feats = _features(examples).select("features", "sentiment_label", "topic").persist()
        try:
            sentiment = _fit(feats, "sentiment_label", "s")
            topic = _fit(feats.filter(F.col("topic").isin(list(TOPICS))), "topic", "t")
        finally:
            feats.unpersist()
        return cls(sentiment, topic)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """``review_id, sentiment_label, topic`` for rows with ``review_id`` and ``comment``."""
        feats = _features(reviews)
        s = self.sentiment.transform(feats)
        s = IndexToString(inputCol="s_pred", outputCol="sentiment_label", labels=self.sentiment_labels).transform(s)
        t = self.topic.transform(s)
        t = IndexToString(inputCol="t_pred", outputCol="topic", labels=self.topic_labels).transform(t)
        return t.select("review_id", "sentiment_label", "topic")
