"""Properties: results do not depend on partitioning; CSV round trips keep any text."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentiloom.operators import pages, reviews
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.sentiment import classify_sentiment, sample_reviews_per_label
from sentiloom.sources import tables
from sentiloom.sources.review_csv import read_results_csv, scan_review_csv, write_product_csv, write_results_csv


def _as_multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    rv = tables.product_reviews(spark, sf001)
    rp = tables.rating_pages(spark, sf001)
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, sf001))
    for op, src in [
        (lambda df: pages.index_reviews(df), rp),
        (lambda df: pages.cap_pages(df), rp),
        (lambda df: reviews.dedupe_product_reviews(df), rv),
        (lambda df: classify_sentiment(df, scorer), rv),
        (lambda df: sample_reviews_per_label(df, scorer, seed=5), rv),
    ]:
        one = _as_multiset(op(src.repartition(1)))
        many = _as_multiset(op(src.repartition(7)))
        assert one == many


# Arbitrary text, made up by the generator: any code point but NUL and surrogates.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_csv_round_trips_any_text(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("csv"))
    rows = spark.createDataFrame([(t, "GOOD") for t in texts], "reviewText string, result string")
    write_results_csv(rows, f"{folder}/results")
    back = read_results_csv(spark, f"{folder}/results")
    want = Counter((t, "GOOD") for t in texts)
    assert _as_multiset(back) == want

    store = spark.createDataFrame(
        [("1", "2", "paged", i, t, "5", "9") for i, t in enumerate(texts)],
        "shop_id string, item_id string, fetch_mode string, row_index long, reviewText string, rate string, "
        "orderId string")
    write_product_csv(store, f"{folder}/store")
    got = {r.row_index: r.reviewText for r in scan_review_csv(spark, f"{folder}/store").collect()}
    assert got == {i: (t if t != "" else None) for i, t in enumerate(texts)}
