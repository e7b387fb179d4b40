"""The lexicon scorer over the shared ``documents`` table with a tiny lexicon.

The lexicon has no linguistic meaning: it is made up for the test so that the
invented prose of ``documents`` gets all three labels.  Expected counts are the
ones an independent implementation of the same rules gives.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from sentiloom.operators.lexicon import LexiconScorer

TERMS = [("with", 1), ("for", 1), ("best", 1), ("was", -1), ("on", -1), ("worthless", -1)]

EXPECTED = {
    "sf0.001": {"GOOD": 50, "NOMAL": 91, "BAD": 59},
    "sf0.01": {"GOOD": 270, "NOMAL": 403, "BAD": 327},
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_document_label_counts(spark, data_root, scale):
    lexicon = spark.createDataFrame(
        [(t, p, "en", datetime.datetime(2026, 1, 1)) for t, p in TERMS],
        "term string, polarity int, lang string, added_at timestamp")
    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select(F.col("text").alias("reviewText"))
    counts = LexiconScorer(lexicon).classify(docs).groupBy("result").count().collect()
    assert {r.result: r["count"] for r in counts} == EXPECTED[scale]
