"""Review labelling: queue, classifier promises, reply parsing, appends and the learned stand-in model."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from tiffin import jobs
from tiffin.operators import enrichment, label_model, reference_sql

QUERIES = ["pending_reviews", "latest_review_labels", "label_disagreements", "label_value_checks"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


GOOD = '{"sentiment_label": "positive", "sentiment_score": 0.8, "topic": "delivery", "key_issue": null}'
READ = ("positive", 0.8, "delivery", None)
#: Replies made up for the test, each with the fields it must give; None where it is no usable reply.
REPLIES = [
    (GOOD, READ),
    ("  \n " + GOOD + " \n", READ),
    ("```json\n" + GOOD + "\n```", READ),
    ("```\n" + GOOD + "```", READ),
    (GOOD.replace("0.8", '"0.25"'), ("positive", 0.25, "delivery", None)),
    (GOOD.replace("0.8", "-1e-1"), ("positive", -0.1, "delivery", None)),
    (GOOD.replace("0.8", '"high"'), ("positive", None, "delivery", None)),
    (GOOD.replace("0.8", '"0.8d"'), ("positive", None, "delivery", None)),
    (GOOD.replace("0.8", '"NaN"'), ("positive", None, "delivery", None)),
    (GOOD.replace("null}", '"cold, {late}", "extra": 1}'), ("positive", 0.8, "delivery", "cold, {late}")),
    (GOOD.replace(', "key_issue": null', ""), None),
    (GOOD.replace('"', "'"), None),
    ("Sure! " + GOOD, None),
    (GOOD + " thanks", None),
    (GOOD + "]", None),
    (GOOD + "] thanks", None),
    ("[" + GOOD + "]", None),
    (GOOD + GOOD, None),
    (GOOD + "," + GOOD, None),
    (GOOD[:-9], None),
    ("", None),
    (None, None),
]


def test_replies_give_the_expected_fields(spark):
    df = spark.createDataFrame([(str(i), r) for i, (r, _) in enumerate(REPLIES)], "review_id string, reply string")
    got = {int(r.review_id): tuple(r)[2:] if r.ok else None for r in enrichment.parse_replies(df).collect()}
    assert {REPLIES[i][0]: fields for i, fields in got.items()} == dict(REPLIES)


def test_a_narrow_majority_keeps_the_score_on_its_side(spark):
    """Made-up comments with 121 cues of one kind and 120 of the other."""
    rows = [(1, "great " * 121 + "bad " * 120), (2, "great " * 120 + "bad " * 121), (3, "great bad")]
    found = {r.review_id: (r.sentiment_label, r.sentiment_score)
             for r in enrichment.lexicon_labels(spark.createDataFrame(rows, "review_id long, comment string")).collect()}
    assert found == {1: ("positive", 0.01), 2: ("negative", -0.01), 3: ("neutral", 0.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classifier_keeps_its_promises(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    out = jobs.classify_reviews(spark, tables)
    reviews = spark.read.parquet(os.path.join(tables, "reviews.parquet"))
    expected_ids = {str(r.review_id) for r in reviews.collect()
                    if r.comment is not None and r.comment.strip() != ""}
    rows = out.collect()
    assert {r.review_id for r in rows} == expected_ids and len(rows) == len(expected_ids)
    for r in rows:
        assert r.sentiment_label in enrichment.SENTIMENT_LABELS and r.topic in enrichment.TOPICS
        assert -1 <= r.sentiment_score <= 1
        if r.sentiment_label == "positive":
            assert r.sentiment_score > 0
        if r.sentiment_label == "negative":
            assert r.sentiment_score < 0
        assert r.key_issue is None or len(r.key_issue.split()) <= 6
    stars = {str(r.review_id): r.rating for r in reviews.collect()}
    judged = [(stars[r.review_id], r.sentiment_label) for r in rows if stars.get(r.review_id) in (1, 5)]
    agree = sum((s == 5 and lab == "positive") or (s == 1 and lab == "negative") for s, lab in judged)
    assert agree >= 0.8 * len(judged)


def test_enrichment_appends_once_and_keeps_failures_pending(spark, sf001, tmp_path):
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    label_path = str(tmp_path / "labels")
    spark.read.parquet(os.path.join(sf001, "review_enriched.parquet")).write.parquet(label_path)
    before = spark.read.parquet(label_path).count()
    pending_before = {r.review_id for r in enrichment.pending_reviews(reviews, spark.read.parquet(label_path),
                                                                      None).collect()}
    appended, failed = enrichment.enrich_reviews(spark, reviews, label_path, model="lexicon-test")
    got = appended.collect()
    failed_ids = {r.review_id for r in failed.collect()}
    assert len({r.review_id for r in got}) == len(got)
    assert {r.review_id for r in got} <= pending_before
    assert {r.review_id for r in got} | failed_ids == pending_before
    assert len({r.enriched_at for r in got}) == 1 and {r.model for r in got} == {"lexicon-test"}
    assert spark.read.parquet(label_path).count() == before + len(got)
    again, failed_again = enrichment.enrich_reviews(spark, reviews, label_path, model="lexicon-test")
    assert again.count() == 0 and {r.review_id for r in failed_again.collect()} == failed_ids


def test_empty_pending_set_appends_nothing(spark, tmp_path):
    reviews = spark.createDataFrame([(1, 7, 5, "Great food", "reviews_1.csv")],
                                    "review_id bigint, restaurant_id bigint, rating bigint, comment string, "
                                    "source_file string")
    label_path = str(tmp_path / "labels")
    first, _ = enrichment.enrich_reviews(spark, reviews, label_path)
    assert first.count() == 1
    second, failed = enrichment.enrich_reviews(spark, reviews, label_path)
    assert second.count() == 0 and failed.count() == 0
    assert spark.read.parquet(label_path).count() == 1


def test_label_model_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    reviews = spark.read.parquet(os.path.join(tables, "reviews.parquet"))
    enriched = spark.read.parquet(os.path.join(tables, "review_enriched.parquet"))
    examples = label_model.training_examples(reviews, enriched)
    train, test = examples.randomSplit([0.8, 0.2], seed=7)
    model = label_model.ReviewLabelModel.fit(train)
    pred = model.predict(test.select("review_id", "comment")).withColumnRenamed("sentiment_label", "predicted")
    joined = pred.join(test.select("review_id", "sentiment_label"), "review_id").collect()
    assert joined
    accuracy = sum(r.predicted == r.sentiment_label for r in joined) / len(joined)
    assert accuracy >= 0.7
