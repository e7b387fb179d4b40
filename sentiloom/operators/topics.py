"""Topics of short texts: what customers complain about.

A short review mostly speaks of one thing, so each text gets one topic.  Texts are weighted word vectors of
length one, and clustering puts together those that point the same way.  Words are hashed, so the vocabulary can grow
without limit; a topic's typical words are counted afterwards on the real words.

Typical is a word that is both frequent in a topic and rarer elsewhere: words are ranked by how far their share of the
topic's texts exceeds their share of all texts, in standard errors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.remote import materialize
from sentiloom.operators.reviews import labelled_rows

TOPICS, WORDS = 12, 10


def assign_topics(texts: DataFrame, topics: int = TOPICS, seed: int = 11, features: int = 1 << 13) -> DataFrame:
    """Add ``topic`` (0 to topics - 1) to each row of ``texts``, which has text_id and words.

    The same texts get the same topics again: rows are dealt and sorted by text_id before the seeded start, and
    topics are numbered by their smallest text_id.
    """
    rows = texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "text_id").sortWithinPartitions("text_id")
    rows = materialize(rows, "topic-texts")
    if rows.isEmpty():
        return texts.withColumn("topic", F.lit(0))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="_tf", numFeatures=features, binary=True),
        IDF(inputCol="_tf", outputCol="_idf", minDocFreq=2),
        Normalizer(inputCol="_idf", outputCol="_unit"),
        KMeans(featuresCol="_unit", predictionCol="topic", k=topics, seed=seed, distanceMeasure="euclidean", initSteps=5, maxIter=30),
    ]).fit(rows)
    found = materialize(model.transform(rows).select(*texts.columns, F.col("topic").alias("found")), "found-topics")
    firsts = found.groupBy("found").agg(F.min("text_id").alias("first"))  # at most ``topics`` rows
    numbers = firsts.select("found", (F.row_number().over(Window.orderBy("first")) - 1).alias("topic"))
    return found.join(F.broadcast(numbers), "found").select(*texts.columns, "topic")


def typical_words(texts: DataFrame, n: int = WORDS) -> DataFrame:
    """(topic, words): the ``n`` most typical words of each topic, best first; ``texts`` has words and topic."""
    found = texts.select("topic", F.explode(F.array_distinct("words")).alias("word")).groupBy("topic", "word").agg(F.count("*").alias("n"))
    sizes = texts.groupBy("topic").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))
    everywhere = found.groupBy("word").agg(F.sum("n").alias("n_all"))
    share = F.col("n_all") / F.col("total")
    score = (F.col("n") - F.col("size") * share) / F.sqrt(F.col("size") * share + 1)
    scored = found.join(everywhere, "word").join(F.broadcast(sizes), "topic").join(F.broadcast(total)).withColumn("score", score).where("score > 0")
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "word"))
    return (scored.withColumn("place", place).where(F.col("place") <= n).groupBy("topic")
            .agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w")).select("topic", F.col("w.word").alias("words")))


def complaint_topics(reviews: DataFrame, scorer: LexiconScorer, topics: int = TOPICS) -> DataFrame:
    """Topics of the distinct texts labelled BAD, the largest first.

    One row per topic: topic_no, n_texts, n_reviews (stored rows with one of its texts), share of these rows, typical
    words, and the text with most of them as an example (ties: the shorter, then the smaller one).
    """
    counted = labelled_rows(reviews).groupBy("reviewText").agg(F.count("*").alias("n_reviews"))
    bad = scorer.classify(counted).where("result = 'BAD'").select(
        F.sha2("reviewText", 256).alias("text_id"), "reviewText", "n_reviews", text.tokens("reviewText").alias("words"))
    texts = materialize(assign_topics(bad, topics), "topics")
    typical = materialize(typical_words(texts), "typical-words")
    hits = F.size(F.array_intersect("words", "typical"))
    example = F.min_by("reviewText", F.struct(-hits, F.length("reviewText"), "reviewText"))
    per_topic = (texts.join(F.broadcast(typical.withColumnRenamed("words", "typical")), "topic").groupBy("topic")
                 .agg(F.count("*").alias("n_texts"), F.sum("n_reviews").alias("n_reviews"), example.alias("example")))
    order = [F.desc("n_reviews"), F.asc("topic")]
    return per_topic.join(typical, "topic").select(  # one row per topic from here on
        F.row_number().over(Window.orderBy(*order)).alias("topic_no"), "n_texts", "n_reviews",
        (F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy())).alias("share"), "words", "example")
