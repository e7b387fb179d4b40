"""Streaming ingest: consume request messages, fetch products, store their files, log their status.

Each micro-batch decodes its messages, writes rejects (malformed, missing_id) with
their reason, fetches every distinct valid product once (first page only, or page
by page up to the soft cap), replaces the product file only when rows came back,
and logs one status row per product.  Everything written is keyed by the batch id,
so a batch replayed after a restart rewrites the same output: fetches are at least
once and writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiloom.functions.messages import decode_body
from sentiloom.operators.remote import DEFAULT_CONCURRENCY, MAX_ROWS, Transport, fetch_first_page, fetch_pages
from sentiloom.plans.ingest import product_report, product_rows
from sentiloom.sources.review_csv import write_product_csv
from sentiloom.streaming.queue_stream import _trigger
from sentiloom.streaming.sinks import latest_per_key, read_batches, write_batch


def ingest_batch_of_messages(batch: DataFrame, batch_id: int, transport: Transport, url_template: str,
                             store_path: str, rejects_path: str, status_path: str, work_path: str,
                             paged: bool, max_rows: int = MAX_ROWS,
                             max_concurrency: int = DEFAULT_CONCURRENCY) -> None:
    spark = batch.sparkSession
    decoded = batch.select("message_id", "value", decode_body("value").alias("d")).select(
        "message_id", "value", "d.shop_id", "d.item_id", "d.error").persist()
    rejects = decoded.where(F.col("error").isNotNull())
    write_batch(rejects, rejects_path, batch_id)
    products = decoded.where(F.col("error").isNull()).select("shop_id", "item_id").distinct()
    if paged:
        fetched = fetch_pages(products, transport, url_template, max_rows, max_concurrency, materialized=False)
    else:
        fetched = fetch_first_page(products, transport, url_template, max_concurrency,
                                   materialized=False).withColumn("page_no", F.lit(0))
    pages_path = f"{work_path}/pages"
    write_batch(fetched, pages_path, batch_id)
    pages = spark.read.parquet(f"{pages_path}/batch_id={batch_id}")
    rows = product_rows(pages).withColumn("fetch_mode", F.lit("paged" if paged else "single"))
    write_product_csv(rows, store_path)
    write_batch(product_report(pages), status_path, batch_id)
    decoded.unpersist()


def ingest_stream(messages: DataFrame, transport: Transport, url_template: str, store_path: str,
                  rejects_path: str, status_path: str, checkpoint: str, paged: bool = False,
                  available_now: bool = False, interval: str = "10 seconds",
                  max_rows: int = MAX_ROWS, max_concurrency: int = DEFAULT_CONCURRENCY) -> StreamingQuery:
    """Start the ingest stream over a queue stream (see :func:`sources.request_queue.stream_requests`)."""
    work_path = f"{checkpoint}/work"

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest_batch_of_messages(batch, batch_id, transport, url_template, store_path, rejects_path,
                                 status_path, work_path, paged, max_rows, max_concurrency)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def product_status(spark: SparkSession, status_path: str) -> DataFrame:
    """Latest logged status of every product the stream has fetched."""
    return latest_per_key(read_batches(spark, status_path), ["shop_id", "item_id"])
