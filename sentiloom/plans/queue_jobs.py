"""Jobs that write to the request queue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators.request_waits import request_wait_times
from sentiloom.operators.store_reports import requeue_candidates
from sentiloom.session import new_work_dir
from sentiloom.sources import tables
from sentiloom.sources.request_queue import append_messages, publish_requests, read_queue


def requeue_stale_products(reviews: DataFrame, queue_path: str, max_age_days: int = 30) -> DataFrame:
    """Append a fetch request for every stored product whose newest file is stale; return them.

    A message's id depends on the product and its newest file, so each product's request is a
    message of its own and repeating the job repeats its messages.
    """
    stale = requeue_candidates(reviews, max_age_days)
    append_messages(stale.select(F.xxhash64("shop_id", "item_id", "last_written_at").alias("message_id"), "value"), queue_path)
    return stale


def run_publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every fetch request to a fresh queue folder and read the messages back."""
    queue = new_work_dir(spark, "queue")
    publish_requests(tables.fetch_requests(spark, data_dir), queue)
    return read_queue(spark, queue).select(F.col("message_id").alias("request_id"), "value")


def run_requeue_stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    queue = new_work_dir(spark, "queue")
    requeue_stale_products(tables.product_reviews(spark, data_dir), queue)
    written = read_queue(spark, queue).select("value")
    stale = requeue_candidates(tables.product_reviews(spark, data_dir))
    return stale.join(written, "value", "left_semi").select("shop_id", "item_id", "last_written_at", "value")


# Reference SQL (DuckDB dialect): stale products to re-enqueue.
REQUEUE_STALE_PRODUCTS_SQL = """
WITH p AS (SELECT shop_id, item_id, max(written_at) AS last_written_at FROM product_reviews GROUP BY 1, 2)
SELECT shop_id, item_id, last_written_at, CAST(json_object('shop_id', shop_id, 'item_id', item_id) AS VARCHAR) AS value
FROM p WHERE last_written_at < (SELECT max(written_at) FROM product_reviews) - INTERVAL 30 DAY
"""


def run_request_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long requests waited for the next fetch of their product, per origin and day."""
    return request_wait_times(tables.fetch_requests(spark, data_dir), tables.rating_pages(spark, data_dir))
