"""Grow the polarity lexicon from co-occurrence in the review store.

Each round labels every review by the current lexicon (sign of its score), then
adds the words that are not yet terms, occur in at least ``min_docs`` labelled
reviews, and appear with one polarity in at least ``min_purity`` of them.  Rounds
repeat until no word is added; ``max_rounds`` can end them earlier.  Each round is a few
joins and aggregations over a materialised (review, word) table; the words each
round adds are written out, so the growing lexicon is a union of written tables
and no round recomputes an earlier one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.functions.parallel import spread
from sentiloom.operators.lexicon import clean_lexicon
from sentiloom.operators.remote import materialize
from sentiloom.operators.reviews import labelled_rows


def review_words(reviews: DataFrame) -> DataFrame:
    """(doc, word): each labelled row's distinct words; ``doc`` is the stored row's identity."""
    rows = spread(labelled_rows(reviews)).select(
        F.xxhash64("shop_id", "item_id", "fetch_mode", "row_index", "reviewText").alias("doc"), "reviewText")
    return rows.select("doc", F.explode(F.array_distinct(text.tokens("reviewText"))).alias("word")).distinct()


def expand_lexicon(reviews: DataFrame, lexicon: DataFrame, min_docs: int = 20, min_purity: float = 0.9,
                   max_rounds: int | None = None) -> DataFrame:
    """(term_key, polarity, round_added, support, purity); seed terms have round 0."""
    words = materialize(review_words(reviews), "review-words")
    terms = clean_lexicon(lexicon).select(
        "term_key", "polarity", F.lit(0).alias("round_added"),
        F.lit(None).cast("long").alias("support"), F.lit(None).cast("double").alias("purity"))
    terms = materialize(terms, "lexicon-round-0")
    for round_no in count(1) if max_rounds is None else range(1, max_rounds + 1):
        doc_sign = (
            words.join(terms.select(F.col("term_key").alias("word"), "polarity"), "word")
            .groupBy("doc").agg(F.signum(F.sum("polarity")).cast("int").alias("sign"))
            .where(F.col("sign") != 0)
        )
        candidates = (
            words.join(terms.select(F.col("term_key").alias("word")), "word", "left_anti")
            .join(doc_sign, "doc")
            .groupBy("word").agg(
                F.count(F.lit(1)).alias("support"),
                F.count(F.when(F.col("sign") > 0, F.lit(1))).alias("n_pos"))
            .where(F.col("support") >= min_docs)
            .withColumn("pos_share", F.col("n_pos") / F.col("support"))
            .where((F.col("pos_share") >= min_purity) | (F.col("pos_share") <= 1 - min_purity))
        )
        added = candidates.select(
            F.col("word").alias("term_key"),
            F.when(F.col("pos_share") >= min_purity, 1).otherwise(-1).alias("polarity"),
            F.lit(round_no).alias("round_added"),
            "support",
            F.greatest("pos_share", 1 - F.col("pos_share")).alias("purity"))
        added = materialize(added, f"lexicon-added-{round_no}")
        if added.isEmpty():
            break
        terms = terms.unionByName(added)  # a union of written tables: no recomputation
    return terms
