"""Operators over a review table derived from the shared ``documents`` table.

The derivation (made up for the test) spreads documents over shops and three
products per shop with 140, 45 and 15 reviews, injects null and empty texts, and
numbers pages of 30.  The expected counts are independent figures for the same
derivation.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from sentiloom.operators import pages
from sentiloom.operators.reviews import select_review_text

DERIVED_REVIEWS = """
SELECT CAST(shop AS STRING) AS shop_id,
       CAST(20000000000 + shop * 10 + item AS STRING) AS item_id,
       CAST(FLOOR(idx / 30) AS INT) AS page_no,
       CAST(idx % 30 AS INT) AS pos,
       CASE WHEN doc_id % 17 = 0 THEN NULL WHEN doc_id % 19 = 0 THEN '' ELSE text END AS reviewText,
       CAST(1 + doc_id % 5 AS STRING) AS rate,
       CAST(100000000000000 + doc_id AS STRING) AS orderId
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY shop, item ORDER BY doc_id) - 1 AS idx
  FROM (
    SELECT doc_id, text, CAST(FLOOR(doc_id / 200) AS BIGINT) AS shop,
           CASE WHEN doc_id % 200 < 140 THEN 0 WHEN doc_id % 200 < 185 THEN 1 ELSE 2 END AS item
    FROM documents
  ) keyed
) numbered
"""

EXPECTED = {  # reviews, products, non-empty pages, first-page reviews, within the soft cap, texts to label
    "sf0.001": (200, 3, 8, 75, 180, 178),
    "sf0.01": (1000, 15, 40, 375, 900, 892),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_counts_over_derived_pages(spark, data_root, scale):
    spark.read.parquet(f"{data_root}/{scale}/documents.parquet").createOrReplaceTempView("documents")
    reviews = spark.sql(DERIVED_REVIEWS)
    rating = F.struct(F.col("reviewText").alias("comment"), F.col("rate").cast("long").alias("rating"),
                      F.col("orderId").cast("long").alias("orderid"))
    stored = (
        reviews.groupBy("shop_id", "item_id", "page_no")
        .agg(F.array_sort(F.collect_list(F.struct("pos", rating.alias("r")))).alias("rs"))
        .select(
            F.xxhash64("shop_id", "item_id", "page_no").alias("fetch_id"), "shop_id", "item_id",
            (F.col("page_no") * 30).cast("int").alias("request_offset"), F.lit(200).alias("http_status"),
            F.to_json(F.struct(F.struct(F.transform("rs", lambda x: x["r"]).alias("ratings")).alias("data")),
                      {"ignoreNullFields": "false"}).alias("body"),
            F.lit(datetime.datetime(2026, 1, 1)).alias("fetched_at"))
    )
    n_reviews, n_products, n_pages, first, capped, to_label = EXPECTED[scale]
    assert reviews.count() == n_reviews
    assert reviews.select("shop_id", "item_id").distinct().count() == n_products
    checked = pages.validate_pages(stored)
    assert checked.where("status = 'ok'").count() == n_pages
    assert checked.where("status = 'ok'").agg(F.sum("n_ratings")).first()[0] == n_reviews
    assert stored.where("request_offset = 0").join(checked, "fetch_id").agg(F.sum("n_ratings")).first()[0] == first
    assert pages.cap_pages(stored).agg(F.sum("n_ratings")).first()[0] == capped
    assert select_review_text(reviews).count() == to_label
    assert pages.flatten_ratings(stored).count() == n_reviews
