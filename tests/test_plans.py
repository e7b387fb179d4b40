"""Physical plans: the shapes that keep the jobs cheap on a large store."""

import contextlib
import io

from sentiloom.operators import store_reports, vocabulary
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.sentiment import shop_sentiment_summary, top_terms_per_label
from sentiloom.sources import tables


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, sf001))
    plan = _plan(top_terms_per_label(tables.product_reviews(spark, sf001), scorer))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = _plan(vocabulary.frequent_unmatched_terms(tables.product_reviews(spark, sf001),
                                                     tables.sentiment_lexicon(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_per_shop_counts_combine_map_side_and_prune_columns(spark, sf001):
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, sf001))
    plan = _plan(shop_sentiment_summary(tables.product_reviews(spark, sf001), scorer))
    assert "partial_count" in plan
    assert "ReadSchema: struct<shop_id:string,item_id:string,reviewText:string>" in plan
    plan = _plan(store_reports.invalid_rate_values(tables.product_reviews(spark, sf001)))
    assert "ReadSchema: struct<rate:string>" in plan and "PushedFilters: [Or(IsNull(rate)" in plan


def test_lexicon_scoring_joins_nothing(spark, sf001):
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, sf001))
    plan = _plan(scorer.classify(tables.product_reviews(spark, sf001).select("reviewText")))
    assert "Join" not in plan and "ArrowEvalPython" in plan


def test_planning_over_an_aggregate_starts_no_job(spark, sf001):
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, sf001))
    distinct = tables.product_reviews(spark, sf001).select("reviewText").distinct()
    spark.sparkContext.setJobGroup("only planning", "")
    try:
        scorer.classify(distinct)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("only planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
