"""Streams over the review store: label new rows as product files land, and keep running label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.sentiment import label_reviews, sentiment_label_counts
from sentiloom.sources.tables import PRODUCT_REVIEWS
from sentiloom.streaming.queue_stream import _trigger
from sentiloom.streaming.sinks import batch_path, write_batch


def stream_reviews(spark: SparkSession, store_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review rows of a Parquet review store as a stream of newly landed files."""
    reader = spark.readStream.schema(PRODUCT_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(store_path)


def _label_batches(reviews: DataFrame, sink, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = reviews.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def stream_label_reviews(reviews: DataFrame, scorer: LexiconScorer, sink_path: str, checkpoint: str,
                         keep=("shop_id", "item_id"), available_now: bool = False,
                         interval: str = "10 seconds") -> StreamingQuery:
    """Append (keep..., reviewText, result) of rows with text to a Parquet folder, one subfolder per trigger.

    Every trigger is labelled as a batch, so a lexicon of any size gives the same labels.  A
    restart continues from the checkpoint; a trigger that runs again replaces its own rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(label_reviews(batch, scorer, keep=keep).select(*keep, "reviewText", "result"), sink_path, batch_id)

    return _label_batches(reviews, sink, checkpoint, available_now, interval)


def stream_label_counts(reviews: DataFrame, scorer: LexiconScorer, log_path: str, checkpoint: str,
                        available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Running (result, n) over every streamed row with text.

    Each trigger writes the counts so far: those of the trigger before plus its own.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = sentiment_label_counts(batch, scorer).select("result", F.col("n").cast("long").alias("n"))
        if batch_id:
            before = batch.sparkSession.read.schema(counts.schema).parquet(batch_path(log_path, batch_id - 1))
            counts = counts.unionByName(before).groupBy("result").agg(F.sum("n").alias("n"))
        write_batch(counts, log_path, batch_id)

    return _label_batches(reviews, sink, checkpoint, available_now, interval)
