"""Which labeller to trust: the lexicon, the labelling service or a classifier, judged by labels that people gave."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.remote import materialize
from sentiloom.operators.service_labels import service_label_examples

FOLDS = 5
LABELLERS = ("lexicon", "service", "model")
#: Beyond this score, more words of one polarity say nothing new about a text.
CLEAR_SCORE = 4
#: The lexicon's score says more about a text than one of its words, so it counts as this many words.
SCORE_WEIGHT = 3


def _classifier(features: int = 1 << 12) -> Pipeline:
    """Naive Bayes on the words of a text and its lexicon score; it learns in one pass."""
    return Pipeline(stages=[
        StringIndexer(inputCol="hand_label", outputCol="label_index", handleInvalid="keep"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        NaiveBayes(labelCol="label_index"),
    ])


def _labels_by_classifier(examples: DataFrame) -> DataFrame:
    """(comment_key, model_label): each text labelled by a classifier that learned from the other folds only."""
    score = F.greatest(F.lit(-CLEAR_SCORE), F.least(F.lit(CLEAR_SCORE), "score"))
    score_word = F.concat(F.lit("score "), score.cast("string"))  # no word holds a space
    rows = materialize(examples.select(
        "comment_key", "hand_label", F.pmod(F.xxhash64("comment"), F.lit(FOLDS)).alias("fold"),
        F.concat(F.array_distinct(text.tokens("comment")), F.array_repeat(score_word, SCORE_WEIGHT)).alias("words")), "examples")
    found = [rows.limit(0).select("comment_key", F.lit(None).cast("string").alias("model_label"))]
    for fold in range(FOLDS):
        others = rows.where(F.col("fold") != fold)
        if others.isEmpty():
            continue
        fitted = _classifier().fit(others)
        scored = fitted.transform(rows.where(F.col("fold") == fold))
        label = F.element_at(F.array(*map(F.lit, fitted.stages[0].labels)), F.col("prediction").cast("int") + 1)
        found.append(scored.select("comment_key", label.alias("model_label")))
    return reduce(DataFrame.unionByName, found)


def compare_labellers(settled: DataFrame, replies: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """(comment, hand_label, lexicon_label, service_label, model_label) for every text that people settled.

    ``settled`` has the columns comment and label, as from ``settle_label_votes``; texts without a
    settled label are left out.  ``service_label`` is null where the service gave no known label.
    The classifier never learns from the text that it labels; where there is no other text to learn from,
    its label is the lexicon's.
    """
    hand = settled.where(F.col("label").isNotNull() & text.has_text("comment")).select(
        F.unhex(F.sha2("comment", 256)).alias("comment_key"), "comment", F.col("label").alias("hand_label"))
    scored = materialize(scorer.classify(hand, text_col="comment", result_col="lexicon_label", keep_score=True), "settled-texts")
    service = service_label_examples(replies).select(
        F.unhex(F.sha2("text", 256)).alias("comment_key"), F.col("label").alias("service_label"))
    compared = scored.join(service, "comment_key", "left").join(_labels_by_classifier(scored), "comment_key", "left")
    return compared.select("comment", "hand_label", "lexicon_label", "service_label",
                           F.coalesce("model_label", "lexicon_label").alias("model_label"))


def labeller_agreement(compared: DataFrame) -> DataFrame:
    """(labeller, n_labelled, n_agree, agreement): how often each labeller's labels are those that people gave."""
    pairs = compared.select("hand_label", F.explode(F.create_map(
        *[c for x in LABELLERS for c in (F.lit(x), F.col(f"{x}_label"))])).alias("labeller", "label"))
    agree = F.count(F.when(F.col("label") == F.col("hand_label"), F.lit(1)))
    counts = pairs.groupBy("labeller").agg(F.count("label").alias("n_labelled"), agree.alias("n_agree"))
    return counts.withColumn("agreement", F.try_divide("n_agree", "n_labelled"))
