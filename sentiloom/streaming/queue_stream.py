"""Streams over the request queue: copy, exactly-once de-duplication and hourly load.

The ids that have passed are kept for good, so a copy is recognised however late it comes and
no message is dropped for its age.  They live in RocksDB, on the executors' disks and in the
checkpoint, so memory stays bounded however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiloom.functions.messages import decode_body
from sentiloom.streaming.sinks import write_batch

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(writer, spark: SparkSession) -> StreamingQuery:
    """Start a query with its state on disk; it keeps the settings of its start, the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def copy_stream(stream: DataFrame, sink_path: str, checkpoint: str, columns=("message_id", "value"),
                available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Append the stream's rows (selected columns) to a Parquet sink, exactly once."""
    writer = stream.select(*columns).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint).option("path", sink_path)
    return _start(_trigger(writer, available_now, interval), stream.sparkSession)


def dedupe_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies: each message_id passes once, whenever its copies arrive."""
    return stream.dropDuplicates(["message_id"])


def valid_request_flag(value) -> F.Column:
    decoded = decode_body(value)
    return decoded["error"].isNull()


def hourly_arrivals(stream: DataFrame) -> DataFrame:
    """Distinct messages, and those with a valid row, per hour of enqueue time.

    Each row says that its message was seen in its hour, and a valid one also that it was valid;
    repeated statements are dropped and the rest counted.
    """
    says = F.array_compact(F.array(F.lit("seen"), F.when(valid_request_flag(F.col("value")), F.lit("valid"))))
    said = stream.select(F.window("enqueued_at", "1 hour")["start"].alias("window_start"), "message_id",
                         F.explode(says).alias("what")).dropDuplicates(["window_start", "message_id", "what"])
    return said.groupBy("window_start").agg(
        F.count(F.when(F.col("what") == "seen", F.lit(1))).alias("n_messages"),
        F.count(F.when(F.col("what") == "valid", F.lit(1))).alias("n_valid"))


def update_log_stream(aggregated: DataFrame, log_path: str, checkpoint: str, mode: str = "update",
                      available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Write each trigger's updated rows (``update``) or full result (``complete``) to a batch-keyed log.

    Triggers without rows write nothing.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()  # the emptiness check and the write share one evaluation of the batch
        try:
            if not df.isEmpty():
                write_batch(df, log_path, batch_id)
        finally:
            df.unpersist()

    writer = aggregated.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(_trigger(writer, available_now, interval), aggregated.sparkSession)
