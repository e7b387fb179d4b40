"""Rating-form lines such as ``Màu sắc: đẹp``: split texts into lines and lines into aspect / value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import strings, text
from sentiloom.operators.lexicon import LexiconScorer

KEY_COLUMNS = ("shop_id", "item_id", "fetch_mode", "row_index")


def split_aspect_lines(reviews: DataFrame, keep=KEY_COLUMNS) -> DataFrame:
    """One row per line holding ``aspect: value`` (aspect non-blank before the first colon).

    ``line_no`` counts every line of the text from 0, empty lines included.
    """
    lines = reviews.where(F.col("reviewText").isNotNull()).select(
        *keep, F.posexplode(F.split("reviewText", strings.LINE_BREAK, -1)).alias("line_no", "line"))
    with_colon = lines.where(F.instr("line", ":") > 0).withColumn(
        "aspect", strings.strip(F.substring_index("line", ":", 1)))
    return with_colon.where(F.length("aspect") > 0).select(
        *keep,
        F.col("line_no").cast("int").alias("line_no"),
        "aspect",
        strings.strip(F.expr("substring(line, instr(line, ':') + 1)")).alias("value"),
    )


def _labelled_answers(reviews: DataFrame, scorer: LexiconScorer, keep=()) -> DataFrame:
    pairs = split_aspect_lines(reviews, keep=keep).withColumn("aspect_key", text.folded("aspect"))
    return scorer.classify(pairs, text_col="value")


def _label_counts():
    def n_of(label):
        return F.count(F.when(F.col("result") == label, F.lit(1)))

    return [F.count(F.lit(1)).alias("n"), n_of("GOOD").alias("n_good"), n_of("NOMAL").alias("n_neutral"),
            n_of("BAD").alias("n_bad")]


def aspect_sentiment_summary(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per aspect (case- and form-insensitive): how often answered and how the answers are labelled."""
    return _labelled_answers(reviews, scorer).groupBy("aspect_key").agg(*_label_counts())


def aspect_value_sentiment_by_shop(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per shop and aspect: how the answers are labelled, to compare shops on one aspect.

    Grouped by (shop_id, aspect_key) and combined map-side, so the hot shop is spread
    over its aspects and never gathered in one task.
    """
    return _labelled_answers(reviews, scorer, keep=("shop_id",)).groupBy("shop_id", "aspect_key").agg(
        *_label_counts())
