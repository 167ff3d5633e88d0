"""Label reviews as they arrive: each micro-batch runs the enrichment against the stored label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators import enrichment


def enrich_batch(spark: SparkSession, batch: DataFrame, batch_id: int, label_path: str, failed_root: str,
                 replies_root: str, model: str, classifier=None) -> None:
    """Label the batch's pending reviews once and record failed ones under the batch's own folder.

    Reviews already labelled (by any earlier batch, or by this batch before a restart)
    are excluded by the anti join, and the per-batch side output is overwritten on
    replay, so no review gets two appended rows.
    """
    _appended, failed = enrichment.enrich_reviews(
        spark, batch, label_path, model=model, classifier=classifier,
        replies_path=f"{replies_root}/batch={batch_id}")
    failed.write.mode("overwrite").parquet(f"{failed_root}/batch={batch_id}")


def start_review_enrichment(spark: SparkSession, reviews_stream: DataFrame, label_path: str, failed_root: str,
                            replies_root: str, checkpoint_path: str, model: str = "lexicon-stream",
                            classifier=None, available_now: bool = True) -> StreamingQuery:
    """Start the labelling query over a stream of raw review rows."""
    enrichment.ensure_label_table(spark, label_path)
    writer = (reviews_stream.writeStream
              .foreachBatch(lambda df, i: enrich_batch(spark, df, i, label_path, failed_root, replies_root, model,
                                                       classifier))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
