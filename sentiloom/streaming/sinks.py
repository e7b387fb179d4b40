"""Batch-id-keyed sinks for foreachBatch: idempotent on replay, readable as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def latest_per_key(log: DataFrame, keys) -> DataFrame:
    """For an update log written with :func:`write_batch`, the row of each key from its latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH_COLUMN)
