"""Operators over stored review rows (shop_id, item_id, fetch_mode, row_index, reviewText, rate, orderId)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import strings, text

TEXT_COLUMNS = ("reviewText", "rate", "orderId")


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Canonical text types for reviewText, rate and orderId; an empty reviewText becomes null."""
    typed = reviews.withColumns({c: F.col(c).cast("string") for c in TEXT_COLUMNS})
    return typed.withColumn("reviewText", F.nullif(F.col("reviewText"), F.lit("")))


def labelled_rows(reviews: DataFrame) -> DataFrame:
    """Rows that have text to label: reviewText neither null nor empty (white space counts)."""
    return reviews.where(text.has_text("reviewText"))


def select_review_text(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project reviewText plus carried columns, keeping only rows with text to label."""
    return labelled_rows(reviews).select("reviewText", *keep)


def union_reviews(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing on one side is null there; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def with_order_key(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("order_key", strings.order_key("orderId"))


def dedupe_product_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (product, canonical order), preferring paged over single, then the smaller row_index.

    Rows without an order number cannot be matched and are kept once per stored row.
    Uses ``min_by`` so the choice is a map-side-combinable aggregate, not a sort of each group.
    """
    keyed = with_order_key(reviews).select(
        "shop_id", "item_id", "fetch_mode", "row_index", "reviewText", "rate", "order_key")
    with_key = keyed.where(F.col("order_key").isNotNull())
    preference = F.struct(F.when(F.col("fetch_mode") == "paged", 0).otherwise(1), F.col("row_index"))
    chosen = (
        with_key.groupBy("shop_id", "item_id", "order_key")
        .agg(F.min_by(F.struct("fetch_mode", "row_index", "reviewText", "rate"), preference).alias("k"))
        .select("shop_id", "item_id", "k.fetch_mode", "k.row_index", "k.reviewText", "k.rate", "order_key")
    )
    unmatched = keyed.where(F.col("order_key").isNull()).dropDuplicates(
        ["shop_id", "item_id", "fetch_mode", "row_index"])
    return chosen.unionByName(unmatched)


# Reference SQL (DuckDB dialect) over the stored tables.
NORMALIZE_REVIEWS_SQL = """
SELECT shop_id, item_id, fetch_mode, row_index, nullif(reviewText, '') AS reviewText, rate, orderId, written_at
FROM product_reviews
"""

SELECT_REVIEW_TEXT_SQL = """
SELECT reviewText, shop_id, item_id, orderId FROM product_reviews
WHERE reviewText IS NOT NULL AND length(reviewText) > 0
"""
