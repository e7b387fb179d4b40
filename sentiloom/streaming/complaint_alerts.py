"""Alerts for shops while complaints about one of their products follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiloom.operators.complaints import COMPLAINTS, PRODUCT, complaint_episodes, complaints
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.sources.tables import REVIEW_WRITES
from sentiloom.streaming.queue_stream import _trigger
from sentiloom.streaming.sinks import BATCH_COLUMN, batch_path, read_batches, write_batch

ALERTS = "shop_id string, item_id string, started_at timestamp, ended_at timestamp, n_complaints long"


def stream_writes(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log of review writes as a stream of newly landed Parquet files."""
    reader = spark.readStream.schema(REVIEW_WRITES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_path)


def stream_complaint_alerts(writes: DataFrame, scorer: LexiconScorer, path: str, checkpoint: str,
                            available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """After each trigger, report the episodes of every product with new complaints, running ones included.

    ``path/complaints`` keeps the complaints of each trigger, without their texts, and ``path/alerts`` the
    reports; :func:`complaint_alerts` gives the latest ones.  Texts are read and labelled once, when they
    come in.  Late complaints count however late they are, and can join two episodes or move the start
    of one, so a trigger reads the earlier complaints of the products that it touches.  A trigger that
    runs again replaces its own rows, and a restart continues from the checkpoint.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, log = batch.sparkSession, f"{path}/complaints"
        write_batch(complaints(batch, scorer), log, batch_id)
        touched = spark.read.schema(COMPLAINTS).parquet(batch_path(log, batch_id)).select(*PRODUCT).distinct()
        known = read_batches(spark, log, COMPLAINTS).drop(BATCH_COLUMN).join(touched, PRODUCT, "left_semi")
        # A product without an episode gets a row too: it withdraws what was reported before.
        write_batch(touched.join(complaint_episodes(known), PRODUCT, "left"), f"{path}/alerts", batch_id)

    writer = writes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def complaint_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The episodes as they stand: of each product, those that its latest report lists."""
    reports = read_batches(spark, f"{path}/alerts", ALERTS)
    latest = F.max(BATCH_COLUMN).over(Window.partitionBy(*PRODUCT))
    current = reports.withColumn("latest", latest).where(F.col(BATCH_COLUMN) == F.col("latest"))
    return current.where(F.col("started_at").isNotNull()).drop("latest", BATCH_COLUMN)
