"""Ingest jobs: requested products -> ratings pages -> per-product review files + a report.

Both jobs deduplicate requests per product (a repeated request changes nothing),
reject requests with a missing id without fetching them, fetch each product once,
materialise the fetched pages before using them twice (rows and report), and
replace a stored product file only when the fetch returned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions.pages import EMPTY, ERROR, OK, with_page_status
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.pages import flatten_ratings
from sentiloom.operators.remote import DEFAULT_CONCURRENCY, MAX_ROWS, Transport, fetch_first_page, fetch_pages, materialize
from sentiloom.operators.requests import rejected_requests, valid_requests
from sentiloom.operators.reviews import labelled_rows
from sentiloom.sources.review_csv import write_product_csv, write_results_csv

PRODUCT = ("shop_id", "item_id")


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected requests or messages, with their reason, as JSON lines."""
    rejects.write.mode("append").json(path)


def product_rows(pages: DataFrame, order=("page_no",)) -> DataFrame:
    """Ratings of the ok pages, numbered per product from 0 in fetch order."""
    rows = flatten_ratings(pages, keep=(*PRODUCT, *order))
    w = Window.partitionBy(*PRODUCT).orderBy(*order, "pos")
    return rows.withColumn("row_index", (F.row_number().over(w) - 1).cast("long"))


def product_report(pages: DataFrame) -> DataFrame:
    """(shop_id, item_id, n_reviews, status): error if any page failed, else empty if no rows, else ok."""
    checked = with_page_status(pages)
    agg = checked.groupBy(*PRODUCT).agg(
        F.coalesce(F.sum(F.when(F.col("status") == OK, F.col("n_ratings"))), F.lit(0)).cast("long").alias("n_reviews"),
        F.bool_or(F.col("status") == ERROR).alias("_failed"),
    )
    status = F.when(F.col("_failed"), F.lit(ERROR)).when(F.col("n_reviews") == 0, F.lit(EMPTY)).otherwise(F.lit(OK))
    return agg.select(*PRODUCT, "n_reviews", status.alias("status"))


def _store(pages: DataFrame, store_path: str, fetch_mode: str) -> None:
    rows = product_rows(pages).withColumn("fetch_mode", F.lit(fetch_mode))
    write_product_csv(rows, store_path)


def ingest_batch(requests: DataFrame, transport: Transport, url_template: str, store_path: str,
                 rejects_path: str | None = None, max_rows: int = MAX_ROWS,
                 max_concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Paged ingest: every distinct valid product is fetched page by page up to the soft cap,
    stored as its paged file (``fetch_mode=paged``) and reported."""
    return product_report(_fetch_and_store(requests, transport, url_template, store_path, rejects_path, max_rows, max_concurrency))


def _fetch_and_store(requests, transport, url_template, store_path, rejects_path, max_rows, max_concurrency) -> DataFrame:
    if rejects_path is not None:
        write_rejects(rejected_requests(requests), rejects_path)
    products = valid_requests(requests).select(*PRODUCT).distinct()
    pages = fetch_pages(products, transport, url_template, max_rows, max_concurrency)
    _store(pages, store_path, "paged")
    return pages


def label_requested_products(requests: DataFrame, lexicon: DataFrame, transport: Transport, url_template: str,
                             store_path: str, results_path: str, rejects_path: str | None = None,
                             max_rows: int = MAX_ROWS, max_concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """From requests to results in one job: fetch and store the products, label their reviews, write the results folder.

    Returns (shop_id, item_id, row_index, reviewText, result) for every fetched rating with text.
    The labels are complete before ``results_path`` is replaced.
    """
    pages = _fetch_and_store(requests, transport, url_template, store_path, rejects_path, max_rows, max_concurrency)
    rows = labelled_rows(product_rows(pages)).select(*PRODUCT, "row_index", "reviewText")
    labelled = materialize(LexiconScorer(lexicon).classify(rows), "labelled-products")
    write_results_csv(labelled, results_path)
    return labelled


def ingest_first_page_batch(requests: DataFrame, transport: Transport, url_template: str, store_path: str,
                            rejects_path: str | None = None,
                            max_concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Single-page ingest: every distinct valid product is fetched once at offset 0 and
    stored as its single-page file (``fetch_mode=single``)."""
    if rejects_path is not None:
        write_rejects(rejected_requests(requests), rejects_path)
    products = valid_requests(requests).select(*PRODUCT).distinct()
    pages = fetch_first_page(products, transport, url_template, max_concurrency).withColumn("page_no", F.lit(0))
    _store(pages, store_path, "single")
    return product_report(pages)
