"""Sentiment of reviews by words whose weight is learned from star ratings, not taken from a fixed list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import id_text
from tiffin.operators.enrichment import is_blank
from tiffin.sources.store import small_join_side, write_new

#: What the stars of a review say about its words.
KINDS = ("good", "fair", "bad")
#: A review is judged by weights learned from the other groups of reviews only.
FOLDS = 5
#: Terms that fewer rated reviews of the other groups hold say too little and are left out.
MIN_REVIEWS = 3
#: Reviews whose score is closer to zero than this are neutral.
NEUTRAL_BELOW = 0.2


def review_terms(comment: Column) -> Column:
    """The distinct words of a comment in lower case, and pairs of neighbouring words, so that ``not good`` has a weight of its own."""
    words = F.filter(F.split(F.lower(comment), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def term_weights(each: DataFrame, totals: DataFrame) -> DataFrame:
    """(term, fold, weight) from one row (fold, kind, term) per review and term; kinds are good, fair and bad.

    The weight is the log-odds of the term in good against bad reviews outside ``fold``. Every kind counts as
    if it had as many reviews as the others, so words that are in all alike weigh nothing, however few bad
    reviews there are. Fair reviews count half for either side and pull the weights of their words to zero.
    """
    counts = each.groupBy("term", "fold").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
    by_term = Window.partitionBy("term")
    others = counts.select("term", "fold", *[(F.sum(k).over(by_term) - F.col(k)).alias(k) for k in KINDS])
    good, fair, bad = (F.col(k) / F.greatest(f"all_{k}", F.lit(1)) for k in KINDS)
    doubt = 0.5 / F.greatest(F.least("all_good", "all_bad"), F.lit(1))
    return (others.filter(F.col("good") + F.col("fair") + F.col("bad") >= MIN_REVIEWS).join(F.broadcast(totals), "fold")
            .select("term", "fold", F.log((good + fair / 2 + doubt) / (bad + fair / 2 + doubt)).alias("weight")))


def learned_sentiment(reviews: DataFrame) -> DataFrame:
    """(review_id, rating, sentiment_label, sentiment_score) of every review with a comment.

    Reviews with 4 or 5 stars teach which terms are good, those with 1 or 2 which are bad, and those with 3
    which are neither. Reviews with equal comments are in one fold, and a fold is judged by what the others teach,
    so neither its own stars nor a copy's decide on a review. Without known terms a review is neutral, with score 0.
    """
    usable = reviews.dropDuplicates(["review_id"]).filter(~is_blank(F.col("comment")))
    fold = F.pmod(F.xxhash64(F.lower("comment")), F.lit(FOLDS))
    stars = F.col("rating")
    kind = F.when(stars >= 4, "good").when(stars == 3, "fair").when(stars.between(1, 2), "bad")
    rated = write_new(usable.select(id_text("review_id").alias("review_id"), "rating", fold.alias("fold"),
                                    kind.alias("kind"), review_terms(F.col("comment")).alias("terms")), "review-terms")
    all_folds = Window.partitionBy()  # one row per fold
    totals = (rated.groupBy("fold").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
              .select("fold", *[(F.sum(k).over(all_folds) - F.col(k)).alias(f"all_{k}") for k in KINDS]))
    each = rated.select("review_id", "fold", "kind", F.explode("terms").alias("term"))
    weights = small_join_side(term_weights(each, totals), "term-weights")
    sums = (each.join(weights, ["term", "fold"]).groupBy("review_id")
            .agg((F.sum("weight") / F.sqrt(F.count("*"))).alias("weight")))
    score = F.round(F.coalesce(F.tanh("weight"), F.lit(0.0)), 4)
    label = F.when(score >= NEUTRAL_BELOW, "positive").when(score <= -NEUTRAL_BELOW, "negative").otherwise("neutral")
    return (rated.join(sums, "review_id", "left")
            .select("review_id", "rating", label.alias("sentiment_label"), score.alias("sentiment_score")))
