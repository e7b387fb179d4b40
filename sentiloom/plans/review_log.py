"""Jobs over the log of review writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiloom.operators import current_reviews
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.session import new_work_dir
from sentiloom.sources import tables


def run_refresh_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's current reviews with their labels, in a new store built from the whole log."""
    return current_reviews.refresh_current_reviews(
        tables.review_writes(spark, data_dir), tables.sentiment_lexicon(spark, data_dir), new_work_dir(spark, "current-reviews"))


def run_label_changes_after_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose label changed when the customer edited them."""
    return current_reviews.label_changes_after_edit(
        tables.review_writes(spark, data_dir), LexiconScorer(tables.sentiment_lexicon(spark, data_dir)))


def run_product_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's current reviews stood on each day."""
    return current_reviews.product_sentiment_timeline(
        tables.review_writes(spark, data_dir), LexiconScorer(tables.sentiment_lexicon(spark, data_dir)))
