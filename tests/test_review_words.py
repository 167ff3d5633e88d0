"""Sentiment learned from stars: right on reviews that weren't learned from, in any language."""

from __future__ import annotations

import random

from tiffin import jobs
from tiffin.operators.review_words import learned_sentiment


def _share_right(rows):
    clear = [r for r in rows if r.rating in (1, 5)]
    return sum(r.sentiment_label == {1: "negative", 5: "positive"}[r.rating] for r in clear) / len(clear)


def test_held_out_reviews_get_the_label_of_their_stars(spark, sf001):
    rows = jobs.learned_review_sentiment(spark, sf001).collect()
    assert len({r.review_id for r in rows}) == len(rows) > 300
    assert _share_right(rows) >= 0.9


def test_words_of_no_known_language_are_learned(spark):
    pick = random.Random(2)  # made-up words; "nu" turns the word behind it around
    kinds = {5: ["blim", "blim", "blim", "nu grot"], 1: ["grot", "grot", "grot", "nu blim"]}
    rows = [(i, stars, " ".join([pick.choice(kinds[stars])] + pick.choices(["dal", "eth", "mor", "pel", "sif", "tov"], k=4)))
            for i, stars in enumerate([1, 5, 5] * 200)]
    odd = [(1000, 3, None), (1001, 5, " \n"), (1002, 1, "unseen"), (1003, None, "?!"), rows[0]]
    found = learned_sentiment(spark.createDataFrame(rows + odd, "review_id long, rating long, comment string")).collect()
    assert len(found) == len(rows) + 2
    assert {r.review_id: (r.sentiment_label, r.sentiment_score) for r in found if int(r.review_id) > 999} == {
        "1002": ("neutral", 0.0), "1003": ("neutral", 0.0)}
    assert _share_right([r for r in found if int(r.review_id) < 1000]) >= 0.9


def test_no_reviews(spark):
    assert learned_sentiment(spark.createDataFrame([], "review_id long, rating long, comment string")).isEmpty()
