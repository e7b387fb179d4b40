"""The store of current reviews: several runs equal one, and a failed run changes nothing."""

import pytest
from pyspark.sql import functions as F

from sentiloom.operators.current_reviews import (
    CURRENT_REVIEWS_SQL,
    LABEL_CHANGES_SQL,
    PRODUCT_TIMELINE_SQL,
    refresh_current_reviews,
)
from sentiloom.plans import review_log
from sentiloom.sources import tables
from sentiloom.sources.versioned_store import latest_version
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(review_log.run_refresh_current_reviews, CURRENT_REVIEWS_SQL),
                                      (review_log.run_label_changes_after_edit, LABEL_CHANGES_SQL),
                                      (review_log.run_product_sentiment_timeline, PRODUCT_TIMELINE_SQL)])
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_several_runs_equal_one(spark, sf001, tmp_dir):
    writes, lexicon = tables.review_writes(spark, sf001), tables.sentiment_lexicon(spark, sf001)
    store = f"{tmp_dir}/store"
    cuts = writes.approxQuantile("write_id", [0.3, 0.6, 0.61], 0)
    for cut in cuts:
        refresh_current_reviews(writes.where(F.col("write_id") <= cut), lexicon, store)
    rows = refresh_current_reviews(writes, lexicon, store)
    assert_same_rows(rows, CURRENT_REVIEWS_SQL, sf001)
    version = latest_version(spark, store)
    refresh_current_reviews(writes, lexicon, store)
    assert latest_version(spark, store) == version and version.version == 4


def test_failed_run_keeps_the_store(spark, sf0001, tmp_dir):
    writes, lexicon = tables.review_writes(spark, sf0001), tables.sentiment_lexicon(spark, sf0001)
    store, cut = f"{tmp_dir}/store", writes.approxQuantile("write_id", [0.5], 0)[0]
    before = sorted(refresh_current_reviews(writes.where(F.col("write_id") <= cut), lexicon, store).collect(), key=str)
    broken = writes.withColumn("rate", F.when(F.col("write_id") > cut, F.raise_error(F.lit("lost"))).otherwise(F.col("rate")))
    with pytest.raises(Exception, match="lost"):
        refresh_current_reviews(broken, lexicon, store).collect()
    assert sorted(refresh_current_reviews(writes.where(F.col("write_id") <= cut), lexicon, store).collect(), key=str) == before
    assert_same_rows(refresh_current_reviews(writes, lexicon, store), CURRENT_REVIEWS_SQL, sf0001)


def test_new_lexicon_labels_stored_reviews_anew(spark, sf0001, tmp_dir):
    writes, lexicon = tables.review_writes(spark, sf0001), tables.sentiment_lexicon(spark, sf0001)
    refresh_current_reviews(writes, lexicon.withColumn("polarity", -F.col("polarity")), f"{tmp_dir}/store")
    assert_same_rows(refresh_current_reviews(writes, lexicon, f"{tmp_dir}/store"), CURRENT_REVIEWS_SQL, sf0001)
