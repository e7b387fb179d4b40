"""The per-product review CSV store and the labelled-results CSV folder.

Text fields may hold commas, quotes, CR / LF line breaks, padding, backslashes and
emoji.  Every read and write here therefore uses one dialect: RFC-4180 quoting
with doubled quotes (``escape='"'``), no white-space trimming on write, and
``multiLine`` on read.  Schemas are always explicit; identifiers stay text.  An
unquoted empty field reads as null and a quoted one (``""``) as the empty string;
the reader's null marker is NUL, so a field holding exactly one NUL character would
read back as null.

Store layouts read by :func:`scan_review_csv`:

* ``partitioned`` -- ``fetch_mode=<m>/shop_id=<s>/item_id=<i>/reviews.csv``, as written by
  :func:`write_product_csv`; one file per product and mode.
* ``flat`` -- files named ``{shop}_{item}.csv`` (paged) or ``{shop}_{item}_2.csv``
  (single page) in one folder, whose first, unnamed column is the row index.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.session import new_work_dir
from sentiloom.sources.product_files import write_product_files

PRODUCT_FILE_COLUMNS = ("row_index", "reviewText", "rate", "orderId")
PRODUCT_KEY = ("fetch_mode", "shop_id", "item_id")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

PRODUCT_FILE = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("orderId", T.StringType()),
])

PARTITIONED_STORE = T.StructType(list(PRODUCT_FILE.fields) + [
    T.StructField(c, T.StringType()) for c in PRODUCT_KEY
])

RESULTS = T.StructType([
    T.StructField("reviewText", T.StringType()),
    T.StructField("result", T.StringType()),
])

# File names of the flat layout: {shop}_{item}.csv (paged) or {shop}_{item}_2.csv (single page).
FLAT_FILE_NAME = r"^([^_/]+)_([^_/]+?)(_2)?\.csv$"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    # Keep a quoted empty field as "" -- only an unquoted empty field is null.
    "nullValue": "\u0000",
}


def _product_place(*key) -> str:
    """The file of one product; its folders are named as Spark names partitions."""
    def name(value) -> str:
        return "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value or "__HIVE_DEFAULT_PARTITION__")

    return "/".join(f"{column}={name(value)}" for column, value in zip(PRODUCT_KEY, key)) + "/reviews.csv"


def _field(value) -> str:
    """One CSV field; nothing stands for null and a quoted empty field for empty text."""
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if value == "" or any(c in text for c in ',"\r\n') else text


def write_product_csv(reviews: DataFrame, path: str) -> None:
    """Store review rows as one CSV file per (fetch_mode, shop_id, item_id), in row_index order.

    Only the files of products present in ``reviews`` are replaced, each as a whole; every other stored
    product is untouched, so an empty fetch never erases a file.  See :mod:`sentiloom.sources.product_files`.
    """
    rows = reviews.select(*PRODUCT_KEY, *PRODUCT_FILE_COLUMNS)
    files = write_product_files(rows, list(PRODUCT_KEY), "row_index", path, ",".join(PRODUCT_FILE_COLUMNS) + "\n", _product_place, _field)
    files.write.format("noop").mode("overwrite").save()


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders; by default Spark starts a task for nearly every shop.

    Folders are listed when the reader is created, so the session gets its own setting back after that.
    """
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)


def scan_review_csv(spark: SparkSession, path: str, layout: str = "partitioned") -> DataFrame:
    """Read a review CSV store into (shop_id, item_id, fetch_mode, row_index, reviewText, rate, orderId).

    The product key comes from the folder names (``partitioned``) or the file names
    (``flat``); an empty text reads back as null.  Files without data rows add nothing.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if layout == "partitioned":
        with _few_listing_tasks(spark):
            df = reader.schema(PARTITIONED_STORE).csv(path)
    elif layout == "flat":
        raw = reader.schema(PRODUCT_FILE).option("pathGlobFilter", "*.csv").csv(path)
        name = F.col("_metadata.file_name")
        df = raw.withColumns({
            "shop_id": F.regexp_extract(name, FLAT_FILE_NAME, 1),
            "item_id": F.regexp_extract(name, FLAT_FILE_NAME, 2),
            "fetch_mode": F.when(F.regexp_extract(name, FLAT_FILE_NAME, 3) == "_2", F.lit("single"))
            .otherwise(F.lit("paged")),
        })
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return df.select(
        "shop_id", "item_id", "fetch_mode", "row_index",
        F.nullif(F.col("reviewText"), F.lit("")).alias("reviewText"), "rate", "orderId")


def write_results_csv(results: DataFrame, path: str, stage_dir: str | None = None, escape: str = '"') -> None:
    """Write (reviewText, result) as CSV with a header, replacing ``path``, from the executors.

    With ``stage_dir`` the rows are first materialised there as Parquet, so a failure
    while computing them (a remote labelling error, a lost job) happens before the
    target is touched and the previous output survives.  ``escape='\\'`` writes Spark's
    default backslash-escaped quoting instead of doubled quotes, for readers that
    expect it; only the default reads back byte for byte with :func:`read_results_csv`.
    """
    rows = results.select("reviewText", "result")
    if stage_dir is not None:
        rows.write.mode("errorifexists").parquet(stage_dir)
        rows = results.sparkSession.read.schema(RESULTS).parquet(stage_dir)
    rows.write.mode("overwrite").options(**{**CSV_WRITE_OPTIONS, "escape": escape}).csv(path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a results folder written by :func:`write_results_csv`."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(RESULTS).csv(path)


def staged_write_results_csv(results: DataFrame, path: str) -> DataFrame:
    """Stage, then write the results folder; return the folder read back."""
    spark = results.sparkSession
    write_results_csv(results, path, stage_dir=new_work_dir(spark, "results-stage"))
    return read_results_csv(spark, path)
