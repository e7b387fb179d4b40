"""Training, evaluating and applying the sentiment classifier; growing the lexicon."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import model
from sentiloom.operators.label_votes import settle_label_votes
from sentiloom.operators.labellers import compare_labellers, labeller_agreement
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.lexicon_expansion import expand_lexicon
from sentiloom.operators.remote import materialize
from sentiloom.operators.reviews import labelled_rows
from sentiloom.operators.service_labels import normalize_service_labels, service_label_examples
from sentiloom.session import new_work_dir
from sentiloom.sources import tables


def train_and_save(spark: SparkSession, data_dir: str, model_path: str) -> tuple[PipelineModel, DataFrame]:
    examples = service_label_examples(tables.service_replies(spark, data_dir))
    fitted = model.train(examples)
    fitted.write().overwrite().save(model_path)
    return fitted, examples


def run_train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, examples = train_and_save(spark, data_dir, new_work_dir(spark, "sentiment-model"))
    return model.evaluate(fitted, examples)


def run_predict_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "sentiment-model")
    train_and_save(spark, data_dir, path)
    fitted = PipelineModel.load(path)
    rows = labelled_rows(tables.product_reviews(spark, data_dir)).select("shop_id", "item_id", "reviewText")
    return model.predict(fitted, rows)


def run_expand_lexicon_iteratively(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_lexicon(tables.product_reviews(spark, data_dir), tables.sentiment_lexicon(spark, data_dir))


def model_service_agreement_by_week(replies: DataFrame) -> DataFrame:
    """Per week of the chosen reply (Monday, UTC): texts with a known service label, how many the
    classifier labels the same way, and the share; a falling share means the service drifts.

    The classifier learns from the earlier weeks, up to the one that holds the middle reply, and
    only later weeks are reported.  So it never judges the service by texts that it learned from.
    """
    labelled = normalize_service_labels(replies).where(F.col("known") & (F.length("comment") > 0)).select(
        F.col("comment").alias("text"), "label", F.date_trunc("week", "replied_at").alias("week_start"))
    labelled = materialize(labelled, "weekly-labels")
    middle = F.percentile_approx(F.unix_seconds("week_start"), 0.5)
    split = F.timestamp_seconds(F.lit(labelled.agg(middle).first()[0]))
    later = labelled.where(F.col("week_start") > split)
    scored = model.predict(model.train(labelled.where(F.col("week_start") <= split)), later, text_col="text", result_col="predicted")
    per_week = scored.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count(F.when(F.col("predicted") == F.col("label"), F.lit(1))).alias("n_agree"),
    )
    return per_week.withColumn("agreement", F.col("n_agree") / F.col("n_texts"))


def run_model_service_agreement_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_service_agreement_by_week(tables.service_replies(spark, data_dir))


def compare_labellers_job(votes: DataFrame, replies: DataFrame, lexicon: DataFrame, report_path: str) -> DataFrame:
    """Set every labeller's labels beside those that people gave, and write each one's agreement to ``report_path``."""
    settled = settle_label_votes(votes)
    compared = materialize(compare_labellers(settled, replies, LexiconScorer(lexicon)), "compared-labels")
    labeller_agreement(compared).coalesce(1).write.mode("overwrite").json(report_path)
    return compared


def run_compare_labellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_labellers_job(tables.label_votes(spark, data_dir), tables.service_replies(spark, data_dir),
                                 tables.sentiment_lexicon(spark, data_dir), new_work_dir(spark, "labeller-agreement"))
