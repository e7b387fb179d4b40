"""A stored table that changes only by a switch to a complete new version.

The folder holds two slots, ``a`` and ``b``, and ``versions``, a log with one small row per
version.  A new version is written into the slot that isn't in use, and counts only from the
moment its row is in the log.  So a run that fails leaves the version in use untouched, and readers
that have started on it can finish while the next one is being written.  The version before the
latest stays in its slot until then; nothing else is kept.

One writer at a time may publish versions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSION_LOG = "version long, slot string, applied_to long, settings string"


def latest_version(spark: SparkSession, path: str) -> Row | None:
    """The row of the version in use (version, slot, applied_to, settings), or None for a new store."""
    try:
        log = spark.read.schema(VERSION_LOG).json(f"{path.rstrip('/')}/versions")
        return log.orderBy(F.desc("version")).first()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the version in use; none for a new store."""
    latest = latest_version(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{latest.slot}")


def publish_version(rows: DataFrame, path: str, applied_to: int | None = None, settings: str = "") -> None:
    """Write ``rows`` as the next version and switch to it.

    ``applied_to`` and ``settings`` are kept with the version, for the job that makes the next one.
    ``rows`` may come from the version in use.
    """
    spark, root = rows.sparkSession, path.rstrip("/")
    latest = latest_version(spark, path)
    slot = "b" if latest is not None and latest.slot == "a" else "a"
    rows.write.mode("overwrite").parquet(f"{root}/{slot}")
    entry = (latest.version + 1 if latest is not None else 1, slot, applied_to, settings)
    spark.createDataFrame([entry], VERSION_LOG).coalesce(1).write.mode("append").json(f"{root}/versions")
