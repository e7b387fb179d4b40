"""The most typical good, neutral and bad review of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.remote import materialize
from sentiloom.operators.reviews import labelled_rows

GROUP = ["shop_id", "item_id", "result"]
#: Shorter texts have too few distinct words to stand for others.
LEAST_WORDS = 5


def pick_typical_reviews(reviews: DataFrame, scorer: LexiconScorer, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per product and label, the text whose words the group's other texts use most: (*GROUP, reviewText, support, n_texts).

    ``support`` is the mean, over a text's distinct words, of how many of the group's texts have the
    word.  Repeated texts count once; of equally typical texts the smaller one is chosen.
    A product's texts meet in one shuffle, before they are taken apart into words; texts are found again by their digest.
    """
    texts = scorer.classify(labelled_rows(reviews).select("shop_id", "item_id", "reviewText").distinct())
    texts = materialize(texts.withColumns({
        "text_key": F.unhex(F.sha2("reviewText", 256)),
        "words": F.transform(text.token_counts("reviewText"), lambda t: t["token"]),
    }), "typical-texts")
    # All that follows stays within a group, so the many rows of words are never shuffled.
    words = texts.select(*GROUP, "text_key", "words").repartition(*GROUP).select(
        *GROUP, "text_key", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    used = words.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*GROUP, "word")))
    support = (used.where(F.col("n_words") >= least_words)
               .groupBy(*GROUP, "text_key").agg((F.sum("n") / F.count(F.lit(1))).alias("support")))
    best = (texts.select(*GROUP, "text_key", "reviewText").join(support, [*GROUP, "text_key"])
            .groupBy(*GROUP).agg(F.min(F.struct((-F.col("support")).alias("rank"), "reviewText")).alias("best")))
    sizes = texts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_texts"))
    return best.join(sizes, GROUP).select(*GROUP, "best.reviewText", (-F.col("best.rank")).alias("support"), "n_texts")
