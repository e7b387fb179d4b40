"""Word statistics of the review store: term frequencies and lexicon gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.functions.parallel import spread
from sentiloom.operators.lexicon import keyed_terms
from sentiloom.operators.remote import materialize
from sentiloom.operators.reviews import labelled_rows


def word_occurrences(reviews: DataFrame) -> DataFrame:
    """(token, n) once per labelled row and distinct word of it, n = occurrences in that row."""
    rows = spread(labelled_rows(reviews).select("reviewText"))
    return rows.select(F.explode(text.token_counts("reviewText")).alias("tc")).select(
        F.col("tc.token").alias("token"), F.col("tc.n").alias("n"))


def term_document_frequency(reviews: DataFrame) -> DataFrame:
    """(token, tf, df): total occurrences and number of rows containing each word."""
    return word_occurrences(reviews).groupBy("token").agg(
        F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))


def frequent_unmatched_terms(reviews: DataFrame, lexicon: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent words that are not lexicon keys (of any polarity) and not all digits."""
    keys = keyed_terms(lexicon).select(F.col("term_key").alias("token")).distinct()
    counts = term_document_frequency(reviews).where(~F.col("token").rlike(r"^\p{N}+$"))
    remaining = counts.join(keys, "token", "left_anti").withColumnRenamed("tf", "n")
    order = [F.desc("n"), F.asc("token")]
    # orderBy + limit keeps the top k of each partition before merging; the numbering
    # window then sees only those k rows.
    return remaining.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "token", "n", "df")


def find_compound_words(reviews: DataFrame, min_pairs: int = 5, min_lift: float = 10.0) -> DataFrame:
    """Pairs of neighbouring words that occur together far more often than by chance.

    Each distinct text counts once.  lift compares how often a pair occurs with what its two words'
    frequencies would make of it by chance: n_pair * all words / (n_first * n_second).
    """
    texts = spread(reviews.where(F.col("reviewText").isNotNull()).select("reviewText").distinct())
    counts = materialize(texts.select(F.inline(text.word_pairs("reviewText"))).groupBy("first", "second").agg(F.sum("n").alias("n")), "word-pairs")
    words = counts.where("second is null")
    total = words.agg(F.sum("n").alias("total"))
    pairs = counts.where(F.col("second").isNotNull() & (F.col("n") >= min_pairs)).withColumnRenamed("n", "n_pair")
    both = (pairs.join(words.select("first", F.col("n").alias("n_first")), "first")
            .join(words.select(F.col("first").alias("second"), F.col("n").alias("n_second")), "second")
            .join(F.broadcast(total)))  # one row
    lift = F.col("n_pair").cast("double") * F.col("total") / (F.col("n_first").cast("double") * F.col("n_second"))
    return both.withColumn("lift", lift).where(F.col("lift") >= min_lift).select("first", "second", "n_pair", "n_first", "n_second", "lift")


# Reference SQL (DuckDB dialect): word statistics over the labelled rows.
TERM_DOCUMENT_FREQUENCY_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, reviewText FROM product_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 0
), words AS (
  SELECT rid, unnest(regexp_extract_all(lower(nfc_normalize(reviewText)), '[\p{L}\p{M}\p{N}]+')) AS token FROM rows
)
SELECT token, count(*) AS tf, count(DISTINCT rid) AS df FROM words GROUP BY token
"""

FREQUENT_UNMATCHED_TERMS_SQL = r"""
WITH keys AS (SELECT DISTINCT lower(nfc_normalize(trim(term))) AS k FROM sentiment_lexicon WHERE term IS NOT NULL),
rows AS (
  SELECT row_number() OVER () AS rid, reviewText FROM product_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 0
), words AS (
  SELECT rid, unnest(regexp_extract_all(lower(nfc_normalize(reviewText)), '[\p{L}\p{M}\p{N}]+')) AS token FROM rows
), c AS (SELECT token, count(*) AS n, count(DISTINCT rid) AS df FROM words GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank_no, token, n, df FROM c
WHERE NOT regexp_matches(token, '^\p{N}+$') AND token NOT IN (SELECT k FROM keys)
ORDER BY rank_no LIMIT 50
"""
