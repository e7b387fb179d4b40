"""Explicit schemas of the stored tables and a reader that never infers types.

Identifiers (shop, item, order) are digit strings that exceed 32 bits and may carry
leading zeros, so they are always read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("shop_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("fetch_mode", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

QUEUE_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("redelivered", T.BooleanType()),
])

RATING_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("shop_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("request_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PRODUCT_REVIEWS = T.StructType([
    T.StructField("shop_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("fetch_mode", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

SERVICE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

REVIEW_WRITES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("shop_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

LABEL_VOTES = T.StructType([
    T.StructField("vote_id", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("reader_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("voted_at", T.TimestampType()),
])

SCHEMAS = {
    "fetch_requests": FETCH_REQUESTS,
    "queue_messages": QUEUE_MESSAGES,
    "rating_pages": RATING_PAGES,
    "product_reviews": PRODUCT_REVIEWS,
    "service_replies": SERVICE_REPLIES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "review_writes": REVIEW_WRITES,
    "label_votes": LABEL_VOTES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests")


def queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def rating_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_pages")


def product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def service_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_replies")


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def review_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_writes")


def label_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_votes")
