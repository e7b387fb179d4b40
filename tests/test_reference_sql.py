"""Queries against their reference SQL, run by DuckDB over the same stored tables."""

import pytest

from sentiloom.operators import requests, reviews, sentiment, service_labels, store_reports, vocabulary
from sentiloom.plans import sentiment_reports as sr
from sentiloom.plans import store_reports as st
from tests.helpers import assert_same_rows

CASES = [
    (sr.run_sentiment_label_counts, sentiment.SENTIMENT_LABEL_COUNTS_SQL),
    (sr.run_product_sentiment_summary, sentiment.PRODUCT_SENTIMENT_SUMMARY_SQL),
    (sr.run_shop_sentiment_summary, sentiment.SHOP_SENTIMENT_SUMMARY_SQL),
    (sr.run_rate_label_crosstab, sentiment.RATE_LABEL_CROSSTAB_SQL),
    (sr.run_text_length_by_label, sentiment.TEXT_LENGTH_BY_LABEL_SQL),
    (sr.run_clean_lexicon, sentiment.CLEAN_LEXICON_SQL),
    (st.run_invalid_rate_values, store_reports.INVALID_RATE_VALUES_SQL),
    (st.run_review_row_index_gaps, store_reports.REVIEW_ROW_INDEX_GAPS_SQL),
    (st.run_top_shops_by_review_volume, store_reports.TOP_SHOPS_BY_REVIEW_VOLUME_SQL),
    (st.run_review_burst_days, store_reports.REVIEW_BURST_DAYS_SQL),
    (st.run_order_id_conflicts, store_reports.ORDER_ID_CONFLICTS_SQL),
    (st.run_count_reviews, requests.COUNT_REVIEWS_SQL),
    (st.run_latest_request_per_product, requests.LATEST_REQUEST_PER_PRODUCT_SQL),
    (st.run_duplicate_requests_report, requests.DUPLICATE_REQUESTS_REPORT_SQL),
    (st.run_pending_requests, requests.PENDING_REQUESTS_SQL),
    (st.run_request_coverage_by_origin, requests.REQUEST_COVERAGE_BY_ORIGIN_SQL),
    (st.run_redelivered_messages, requests.REDELIVERED_MESSAGES_SQL),
    (st.run_normalize_service_labels, service_labels.NORMALIZE_SERVICE_LABELS_SQL),
    (st.run_service_label_conflicts, service_labels.SERVICE_LABEL_CONFLICTS_SQL),
    (st.run_term_document_frequency, vocabulary.TERM_DOCUMENT_FREQUENCY_SQL),
    (st.run_message_decode_summary, requests.MESSAGE_DECODE_SUMMARY_SQL),
    (sr.run_classify_sentiment, sentiment.CLASSIFY_SENTIMENT_SQL),
    (sr.run_lexicon_coverage_by_shop, sentiment.LEXICON_COVERAGE_BY_SHOP_SQL),
    (sr.run_product_label_drift, sentiment.PRODUCT_LABEL_DRIFT_SQL),
    (sr.run_lexicon_term_impact, sentiment.LEXICON_TERM_IMPACT_SQL),
    (sr.run_top_products_by_bad_share, sentiment.TOP_PRODUCTS_BY_BAD_SHARE_SQL),
    (sr.run_top_terms_per_label, sentiment.TOP_TERMS_PER_LABEL_SQL),
    (st.run_lexicon_service_agreement, sentiment.LEXICON_SERVICE_AGREEMENT_SQL),
    (st.run_dedupe_product_reviews, store_reports.DEDUPE_PRODUCT_REVIEWS_SQL),
    (st.run_duplicate_reviews_across_modes, store_reports.DUPLICATE_REVIEWS_ACROSS_MODES_SQL),
    (st.run_text_hazard_counts, store_reports.TEXT_HAZARD_COUNTS_SQL),
    (st.run_normalize_reviews, reviews.NORMALIZE_REVIEWS_SQL),
    (st.run_select_review_text, reviews.SELECT_REVIEW_TEXT_SQL),
    (st.run_service_reply_health, service_labels.SERVICE_REPLY_HEALTH_SQL),
    (st.run_frequent_unmatched_terms, vocabulary.FREQUENT_UNMATCHED_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), sql, odd)
