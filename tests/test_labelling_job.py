import contextlib
import io
from collections import Counter

from pyspark.sql import functions as F

from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.sentiment import label_reviews
from sentiloom.plans import labelling
from sentiloom.sources import tables
from sentiloom.sources.review_csv import write_product_csv


def test_label_review_store_equals_table_labelling(spark, sf001, tmp_dir):
    reviews = tables.product_reviews(spark, sf001)
    lexicon = tables.sentiment_lexicon(spark, sf001)
    write_product_csv(reviews.drop("written_at"), f"{tmp_dir}/store")
    out = labelling.label_review_store(spark, f"{tmp_dir}/store", lexicon, f"{tmp_dir}/result.csv")
    want = label_reviews(reviews, LexiconScorer(lexicon))
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in want.collect())


def test_labelling_plan_is_one_narrow_stage_at_scale(spark, sf001, tmp_dir):
    # Written as many files, the input has at least as many splits as the session has
    # cores, which is the shape of a large store: then scan -> filter -> score -> write
    # runs with no exchange.
    src = f"{tmp_dir}/many"
    tables.product_reviews(spark, sf001).repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(src)
    reviews = spark.read.schema(tables.PRODUCT_REVIEWS).parquet(src)
    labelled = label_reviews(reviews, LexiconScorer(tables.sentiment_lexicon(spark, sf001)))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        labelled.explain()
    plan = buf.getvalue()
    assert "Exchange" not in plan
    assert "ArrowEvalPython" in plan
    assert "PushedFilters: [IsNotNull(reviewText)]" in plan
    assert labelled.where(F.col("result").isNull()).count() == 0
