"""The text and sentiment functions as Spark SQL functions.

``register_functions(spark, lexicon)`` makes these usable from ``spark.sql``:

* ``fold_text(s)``        -- NFC-normalised, lower-cased text;
* ``review_words(s)``     -- the words of a text (array of strings);
* ``sentiment_score(s)``  -- lexicon score (positive minus negative words);
* ``sentiment_label(s)``  -- GOOD / NOMAL / BAD, a SQL macro over ``sentiment_score``.

The lexicon is counted and shipped once to Arrow-batched pandas UDFs, as for
:class:`sentiloom.operators.lexicon.LexiconScorer`.  With a lexicon too large for that,
``sentiment_score`` is a subquery that joins the words of the texts with the terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiloom.functions.text import fold_udf, words_udf
from sentiloom.operators.lexicon import MAX_BROADCAST_TERMS, LexiconScorer


#: The temporary view that holds a lexicon too large to ship.
TERMS_VIEW = "sentiment_terms"


def register_functions(spark: SparkSession, lexicon: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> LexiconScorer:
    scorer = LexiconScorer(lexicon, max_broadcast_terms)
    spark.udf.register("fold_text", fold_udf)
    spark.udf.register("review_words", words_udf)
    if scorer.match_udf is not None:
        spark.udf.register("sentiment_match", scorer.match_udf)
        score = "sentiment_match(s).score"
    else:
        scorer.terms.createOrReplaceTempView(TERMS_VIEW)
        score = (f"(SELECT CAST(sum(polarity) AS INT) FROM explode(review_words(s)) AS w(word) "
                 f"JOIN {TERMS_VIEW} ON word = term_key)")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION sentiment_score(s STRING) RETURNS INT RETURN coalesce({score}, 0)")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION sentiment_label(s STRING) RETURNS STRING "
              "RETURN CASE WHEN sentiment_score(s) > 0 THEN 'GOOD' WHEN sentiment_score(s) < 0 THEN 'BAD' "
              "ELSE 'NOMAL' END")
    return scorer
