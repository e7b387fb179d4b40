"""The request queue: a folder of JSON-lines files, one message per line.

Each line is an envelope ``{"message_id", "value", "enqueued_at", "redelivered"}``
whose ``value`` is the raw message body, usually ``{"shop_id": ..., "item_id": ...}``.
JSON escaping keeps every message on one line whatever its body holds.  Writers
only ever append new files, so earlier messages are never rewritten, and the
folder is a natural Structured Streaming file source whose checkpoint records
which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions.messages import encode_request

ENVELOPE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("redelivered", T.BooleanType()),
])

# Microsecond timestamps survive the JSON round trip.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "encoding": "UTF-8"}


def _envelope(df: DataFrame) -> DataFrame:
    cols = {f.name: (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType) for f in ENVELOPE}
    return df.select(*[cols[f.name].alias(f.name) for f in ENVELOPE])


def append_messages(messages: DataFrame, queue_path: str) -> None:
    """Append messages (message_id, value[, enqueued_at, redelivered]) as new files of the queue."""
    if "enqueued_at" not in messages.columns:
        messages = messages.withColumn("enqueued_at", F.current_timestamp())
    _envelope(messages).write.mode("append").options(**JSON_OPTIONS).json(queue_path)


def publish_requests(requests: DataFrame, queue_path: str, raw: bool = False, id_col: str = "request_id") -> DataFrame:
    """Bulk-enqueue one message per request row, with no validation or deduplication.

    The body is a JSON object with exactly the keys shop_id and item_id, values as
    strings unchanged or null.  ``raw=True`` forwards an existing ``value`` column.
    Returns the published (message_id, value) rows.
    """
    body = F.col("value") if raw else encode_request("shop_id", "item_id")
    messages = requests.select(F.col(id_col).cast("long").alias("message_id"), body.alias("value"))
    append_messages(messages, queue_path)
    return messages


def read_queue(spark: SparkSession, queue_path: str) -> DataFrame:
    """The whole queue as a batch frame."""
    return spark.read.schema(ENVELOPE).options(**JSON_OPTIONS).json(queue_path)


def stream_requests(spark: SparkSession, queue_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The queue as a stream; ``max_files_per_trigger`` bounds the input of each micro-batch."""
    reader = spark.readStream.schema(ENVELOPE).options(**JSON_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(queue_path)
