"""Product files in one flat folder, each under an exact name.

Other readers expect ``{shop_id}_{item_id}.csv`` for a product fetched page by page and ``{shop_id}_{item_id}_2.csv``
for its single page, with the header ``,reviewText,rate,orderId`` and the row number in the first column.

The files are written as :mod:`sentiloom.sources.product_files` says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.session import new_work_dir
from sentiloom.sources.product_files import write_product_files
from sentiloom.sources.review_csv import CSV_READ_OPTIONS, PRODUCT_FILE, PRODUCT_FILE_COLUMNS

HEADER = ",reviewText,rate,orderId\n"


def _field(value) -> str:
    """One CSV field; null and empty text are written alike."""
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') else text


def write_flat_product_csv(reviews: DataFrame, path: str) -> DataFrame:
    """Write one file per product and fetch mode in order of row_index; return (file_name, n_rows) of the files written."""
    name = F.concat("shop_id", F.lit("_"), "item_id", F.when(F.col("fetch_mode") == "single", F.lit("_2.csv")).otherwise(F.lit(".csv")))
    rows = reviews.select(name.alias("file_name"), *PRODUCT_FILE_COLUMNS)

    written = write_product_files(rows, ["file_name"], "row_index", path, HEADER, lambda name: name, _field)
    log = new_work_dir(reviews.sparkSession, "flat-files")
    written.write.parquet(log)
    return reviews.sparkSession.read.schema(written.schema).parquet(log)


def read_flat_product_csv(spark: SparkSession, path: str) -> DataFrame:
    """All files of a flat folder: file_name, row_index, reviewText, rate and orderId; empty texts are null."""
    rows = spark.read.options(**CSV_READ_OPTIONS).schema(PRODUCT_FILE).option("pathGlobFilter", "*.csv").csv(path)
    texts = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("reviewText", "rate", "orderId")]
    return rows.select(F.col("_metadata.file_name").alias("file_name"), "row_index", *texts)
