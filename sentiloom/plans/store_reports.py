"""Jobs over the review store, the stored pages, the requests, the queue and the service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import (
    aspects,
    campaigns,
    diacritics,
    label_votes,
    pages,
    requests,
    reviews,
    service_labels,
    store_reports,
    topics,
    typical_reviews,
    vocabulary,
)
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.remote import materialize
from sentiloom.session import new_work_dir
from sentiloom.sources import flat_csv, tables
from sentiloom.sources.review_csv import write_product_csv


def _reviews(spark, d):
    return tables.product_reviews(spark, d)


# Review store -------------------------------------------------------------------

def run_normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.normalize_reviews(_reviews(spark, data_dir))


def run_select_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.select_review_text(_reviews(spark, data_dir), keep=("shop_id", "item_id", "orderId"))


def run_dedupe_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.dedupe_product_reviews(_reviews(spark, data_dir))


def run_duplicate_reviews_across_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.duplicate_reviews_across_modes(_reviews(spark, data_dir))


def run_invalid_rate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.invalid_rate_values(_reviews(spark, data_dir))


def run_review_row_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.review_row_index_gaps(_reviews(spark, data_dir))


def run_text_hazard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.text_hazard_counts(_reviews(spark, data_dir))


def run_top_shops_by_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.top_shops_by_review_volume(_reviews(spark, data_dir))


def run_unaccented_text_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.unaccented_text_share(_reviews(spark, data_dir))


def run_order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.order_id_conflicts(_reviews(spark, data_dir))


def run_approx_distinct_texts_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.approx_distinct_texts_per_shop(_reviews(spark, data_dir))


def run_approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.approx_text_length_quantiles(_reviews(spark, data_dir))


def run_term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.term_document_frequency(_reviews(spark, data_dir))


def run_frequent_unmatched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.frequent_unmatched_terms(_reviews(spark, data_dir), tables.sentiment_lexicon(spark, data_dir))


def run_split_aspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return aspects.split_aspect_lines(_reviews(spark, data_dir))


def run_aspect_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, data_dir))
    return aspects.aspect_sentiment_summary(_reviews(spark, data_dir), scorer)


def run_aspect_value_sentiment_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, data_dir))
    return aspects.aspect_value_sentiment_by_shop(_reviews(spark, data_dir), scorer)


# Stored ratings pages -----------------------------------------------------------

def run_validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.validate_pages(tables.rating_pages(spark, data_dir))


def run_flatten_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.flatten_ratings(tables.rating_pages(spark, data_dir))


def run_cap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.cap_pages(tables.rating_pages(spark, data_dir))


def run_index_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.index_reviews(tables.rating_pages(spark, data_dir))


def run_page_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_status_report(tables.rating_pages(spark, data_dir))


def run_fetch_error_rate_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.fetch_error_rate_by_shop(tables.rating_pages(spark, data_dir))


def run_http_status_page_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.http_status_page_crosstab(tables.rating_pages(spark, data_dir))


def run_page_offset_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_offset_anomalies(tables.rating_pages(spark, data_dir))


def run_union_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review rows plus the ratings of every ok stored page, matched by column name."""
    stored = _reviews(spark, data_dir).drop("written_at")
    fresh = pages.flatten_ratings(tables.rating_pages(spark, data_dir), keep=("fetch_id", "shop_id", "item_id")).drop(
        "fetch_id", "pos")
    return reviews.union_reviews(stored, fresh)


# Requests and queue ----------------------------------------------------------------

def run_count_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.count_reviews(tables.fetch_requests(spark, data_dir), _reviews(spark, data_dir))


def run_latest_request_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.latest_request_per_product(tables.fetch_requests(spark, data_dir))


def run_duplicate_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.duplicate_requests_report(tables.fetch_requests(spark, data_dir))


def run_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.pending_requests(tables.fetch_requests(spark, data_dir), _reviews(spark, data_dir))


def run_request_coverage_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_coverage_by_origin(tables.fetch_requests(spark, data_dir), _reviews(spark, data_dir))


def run_decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.decode_requests(tables.queue_messages(spark, data_dir))


def run_message_decode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.message_decode_summary(tables.queue_messages(spark, data_dir))


def run_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.redelivered_messages(tables.queue_messages(spark, data_dir))


# Service replies -----------------------------------------------------------------

def run_normalize_service_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_labels.normalize_service_labels(tables.service_replies(spark, data_dir))


def run_service_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_labels.service_label_conflicts(tables.service_replies(spark, data_dir))


def run_service_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_labels.service_reply_health(tables.service_replies(spark, data_dir))


def run_lexicon_service_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of lexicon labels against the service's clean labels on the same texts."""
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, data_dir))
    examples = service_labels.service_label_examples(tables.service_replies(spark, data_dir))
    labelled = scorer.classify(examples.withColumnRenamed("text", "reviewText"), result_col="lexicon_label")
    return labelled.groupBy("lexicon_label", labelled["label"].alias("service_label")).count().withColumnRenamed(
        "count", "n")


def run_near_duplicate_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    from sentiloom.operators.similarity import near_duplicate_review_pairs
    return near_duplicate_review_pairs(_reviews(spark, data_dir))


def run_approx_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    from sentiloom.operators.similarity import approx_near_duplicate_texts
    return approx_near_duplicate_texts(_reviews(spark, data_dir))


def run_review_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.review_burst_days(tables.review_writes(spark, data_dir))


# Text mining ----------------------------------------------------------------------

def run_copied_review_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copied or lightly edited reviews that are spread over several products."""
    return campaigns.copied_review_campaigns(_reviews(spark, data_dir))


def run_restore_diacritics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews typed without diacritics in their likely accented spelling."""
    return diacritics.restore_diacritics(_reviews(spark, data_dir))


def run_find_compound_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring syllables that belong together."""
    return vocabulary.find_compound_words(_reviews(spark, data_dir))


def run_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers complain about, with typical words."""
    return topics.complaint_topics(_reviews(spark, data_dir), LexiconScorer(tables.sentiment_lexicon(spark, data_dir)))


# Product files ----------------------------------------------------------------------

def run_write_flat_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored reviews written as flat product files, and the folder read back."""
    path = new_work_dir(spark, "flat-store")
    flat_csv.write_flat_product_csv(_reviews(spark, data_dir), path)
    return flat_csv.read_flat_product_csv(spark, path)


def run_pick_typical_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of each product: its most typical good, neutral and bad review."""
    return typical_reviews.pick_typical_reviews(
        _reviews(spark, data_dir), LexiconScorer(tables.sentiment_lexicon(spark, data_dir)))


def run_settle_label_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label for each text that people voted on."""
    return label_votes.settle_label_votes(tables.label_votes(spark, data_dir))


def rebuild_store_from_pages(stored_pages: DataFrame, store_path: str) -> DataFrame:
    """Write each product's rebuilt reviews as its paged file; products without any keep theirs. Returns the rows."""
    rows = materialize(pages.rebuilt_reviews(stored_pages), "rebuilt-reviews")
    write_product_csv(rows.withColumn("fetch_mode", F.lit("paged")), store_path)
    return rows


def run_rebuild_store_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product files rebuilt from the stored pages, in a new store."""
    return rebuild_store_from_pages(tables.rating_pages(spark, data_dir), new_work_dir(spark, "rebuilt-store"))
