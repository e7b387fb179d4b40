"""Sentiment jobs over the review store and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiloom.operators import sentiment
from sentiloom.operators.lexicon import LexiconScorer, clean_lexicon
from sentiloom.sources import tables


def scorer_for(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(tables.sentiment_lexicon(spark, data_dir))


def run_clean_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lexicon(tables.sentiment_lexicon(spark, data_dir))


def run_classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.classify_sentiment(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_sentiment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_label_counts(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.product_sentiment_summary(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_shop_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.shop_sentiment_summary(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_rate_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.rate_label_crosstab(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_text_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.text_length_by_label(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_top_products_by_bad_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.top_products_by_bad_share(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.top_terms_per_label(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_sample_reviews_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sample_reviews_per_label(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_lexicon_coverage_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.lexicon_coverage_by_shop(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_product_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.product_label_drift(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))


def run_lexicon_term_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.lexicon_term_impact(tables.product_reviews(spark, data_dir), scorer_for(spark, data_dir))
