"""The polarity lexicon and lexicon scoring.

A lexicon row is (term, polarity).  Terms compare trimmed, lower-cased and
NFC-normalised; rows with a null polarity or a blank term are ignored, and a term
listed with both polarities is ignored as ambiguous.

Scoring a text counts its words that equal a positive term minus those equal to a
negative term.  The effective lexicon is small and bounded (hundreds of terms), so
after counting it the scorer ships it to the executors once and scores every row
in the same narrow stage as the scan -- no shuffle of the (large) review side.  A
lexicon beyond ``MAX_BROADCAST_TERMS`` is scored with an explode / join / re-group
plan instead, which shuffles but has no size limit.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions import text
from sentiloom.functions.parallel import spread
from sentiloom.functions.text import words

MAX_BROADCAST_TERMS = 500_000

DEFAULT_LABELS = ("BAD", "NOMAL", "GOOD")

MATCH = T.StructType([
    T.StructField("score", T.IntegerType()),
    T.StructField("hits", T.IntegerType()),
])


def keyed_terms(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows with a usable term, with ``term_key`` (any polarity, null included)."""
    return (
        lexicon.where(F.col("term").isNotNull())
        .withColumn("term_key", text.term_key("term"))
        .where(F.length("term_key") > 0)
    )


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """One canonical entry per term key with a single polarity: (term_key, polarity, n_entries)."""
    return (
        keyed_terms(lexicon.where(F.col("polarity").isNotNull()))
        .groupBy("term_key")
        .agg(
            F.min("polarity").alias("lo"),
            F.max("polarity").alias("hi"),
            F.count(F.lit(1)).alias("n_entries"),
        )
        .where(F.col("lo") == F.col("hi"))
        .select("term_key", F.col("lo").cast("int").alias("polarity"), "n_entries")
    )


def _match_udf(broadcast_terms):
    def match_one(s: str) -> tuple[int, int]:
        terms = broadcast_terms.value
        score = hits = 0
        for w in words(s):
            p = terms.get(w)
            if p is not None:
                score += p
                hits += 1
        return score, hits

    @F.pandas_udf(MATCH)
    def match(s: pd.Series) -> pd.DataFrame:
        pairs = [(None, None) if v is None else match_one(v) for v in s]
        return pd.DataFrame(pairs, columns=["score", "hits"], dtype="Int32")

    return match


def label_of(score: Column, labels: Sequence[str] = DEFAULT_LABELS) -> Column:
    """GOOD above zero, BAD below zero, NOMAL otherwise (labels are bad, neutral, good)."""
    bad, neutral, good = labels
    return F.when(score > 0, F.lit(good)).when(score < 0, F.lit(bad)).otherwise(F.lit(neutral))


class LexiconScorer:
    """Scores texts against one lexicon; build once per job, apply to any number of frames."""

    def __init__(self, lexicon: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS):
        self.spark = lexicon.sparkSession
        self.terms = clean_lexicon(lexicon).select("term_key", "polarity")
        bounded = self.terms.limit(max_broadcast_terms + 1).collect()
        self.broadcastable = len(bounded) <= max_broadcast_terms
        self.match_udf = None
        if self.broadcastable:
            table = {r.term_key: int(r.polarity) for r in bounded}
            self.match_udf = _match_udf(self.spark.sparkContext.broadcast(table))

    def score(self, df: DataFrame, text_col: str = "reviewText", score_col: str = "score",
              hits_col: str | None = None) -> DataFrame:
        """Add the lexicon score (and optionally the number of lexicon words) of ``text_col``."""
        if self.match_udf is not None:
            out = spread(df).withColumn("_match", self.match_udf(F.col(text_col)))
        else:
            out = self._score_by_join(df, text_col)
        out = out.withColumn(score_col, F.coalesce(F.col("_match.score"), F.lit(0)).cast("int"))
        if hits_col:
            out = out.withColumn(hits_col, F.coalesce(F.col("_match.hits"), F.lit(0)).cast("int"))
        return out.drop("_match")

    def _score_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        """Score each distinct text once; its digest is the same however often Spark computes it."""
        rows = df.withColumn("_text_key", F.sha2(text_col, 256))
        per_text = (
            rows.select("_text_key", text_col).dropDuplicates(["_text_key"])
            .select("_text_key", F.explode(text.token_counts(text_col)).alias("tc"))
            .join(self.terms, F.col("tc.token") == F.col("term_key"))
            .groupBy("_text_key")
            .agg(
                F.sum(F.col("tc.n") * F.col("polarity")).cast("int").alias("score"),
                F.sum("tc.n").cast("int").alias("hits"),
            )
            .select("_text_key", F.struct("score", "hits").alias("_match"))
        )
        return rows.join(per_text, "_text_key", "left").drop("_text_key")

    def classify(self, df: DataFrame, text_col: str = "reviewText", result_col: str = "result",
                 labels: Sequence[str] = DEFAULT_LABELS, keep_score: bool = False,
                 hits_col: str | None = None) -> DataFrame:
        """Add ``result`` (and ``score`` when ``keep_score``) for every row of ``df``."""
        out = self.score(df, text_col, "score", hits_col)
        out = out.withColumn(result_col, label_of(F.col("score"), labels))
        return out if keep_score else out.drop("score")
