from collections import Counter

import pytest

from sentiloom.functions.sql import register_functions
from sentiloom.operators.sentiment import label_reviews
from sentiloom.sources import tables


@pytest.mark.parametrize("most_shipped", [500_000, 3])
def test_sql_functions_match_dataframe_labelling(spark, sf001, most_shipped):
    reviews = tables.product_reviews(spark, sf001)
    scorer = register_functions(spark, tables.sentiment_lexicon(spark, sf001), most_shipped)
    assert (scorer.match_udf is None) == (most_shipped == 3)
    reviews.createOrReplaceTempView("product_reviews_for_sql")
    got = spark.sql("""
        SELECT reviewText, sentiment_label(reviewText) AS result
        FROM product_reviews_for_sql WHERE reviewText IS NOT NULL AND length(reviewText) > 0
    """)
    want = label_reviews(reviews, scorer)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    row = spark.sql("SELECT fold_text('ĐẸP Quá') AS f, review_words('Màu sắc:ĐẸP!') AS w").first()
    assert row.f == "đẹp quá" and row.w == ["màu", "sắc", "đẹp"]
