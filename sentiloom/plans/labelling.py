"""The batch labelling job: stored reviews -> labelled (reviewText, result) CSV folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.reviews import normalize_reviews
from sentiloom.operators.sentiment import label_reviews
from sentiloom.session import new_work_dir
from sentiloom.sources import tables
from sentiloom.sources.review_csv import scan_review_csv, staged_write_results_csv


def label_reviews_job(reviews: DataFrame, lexicon: DataFrame, output_path: str) -> DataFrame:
    """Cast, drop null and empty texts, label with the lexicon and write ``output_path``.

    One narrow plan from scan to sink (no shuffle); the result is staged before the
    target folder is replaced.  Returns the written folder read back.
    """
    labelled = label_reviews(normalize_reviews(reviews), LexiconScorer(lexicon))
    return staged_write_results_csv(labelled, output_path)


def label_review_store(spark: SparkSession, store_path: str, lexicon: DataFrame, output_path: str,
                       layout: str = "partitioned") -> DataFrame:
    """The end-to-end labelling job over a per-product review CSV store (see ``sources.review_csv``)."""
    return label_reviews_job(scan_review_csv(spark, store_path, layout), lexicon, output_path)


def run_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "label-reviews")
    return label_reviews_job(tables.product_reviews(spark, data_dir), tables.sentiment_lexicon(spark, data_dir), out)


def run_write_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows written as a results folder and read back."""
    return run_label_reviews(spark, data_dir)


def label_reviews_via_service_job(reviews: DataFrame, transport, endpoint: str, output_path: str,
                                  on_error: str = "fail", max_concurrency: int = 64) -> DataFrame:
    """The batch labelling job with labels from a remote scoring service.

    Null and empty texts are dropped before calling; each distinct text is sent once
    and its label joined back to every row carrying it.  The labels are materialised
    before the target folder is replaced, so with ``on_error="fail"`` a non-200 reply
    fails the job and leaves the previous output in place.
    """
    from sentiloom.operators.remote import label_distinct_texts
    from sentiloom.operators.reviews import labelled_rows

    rows = labelled_rows(normalize_reviews(reviews)).select("reviewText")
    labels = label_distinct_texts(rows, transport, endpoint, on_error, max_concurrency=max_concurrency)
    labelled = rows.join(labels.select("reviewText", "result"), "reviewText")
    return staged_write_results_csv(labelled, output_path)
