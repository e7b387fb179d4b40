"""Fetch requests and queue messages: cleaning, decoding and request-side reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import strings
from sentiloom.functions.messages import decode_body

PRODUCT = ("shop_id", "item_id")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with ids stripped; rows with a null or blank id are left out."""
    cleaned = requests.withColumns({"shop_id": strings.blank_to_null("shop_id"),
                                    "item_id": strings.blank_to_null("item_id")})
    return cleaned.where(F.col("shop_id").isNotNull() & F.col("item_id").isNotNull())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be fetched, with the reason ``missing_id``."""
    bad = strings.blank_to_null("shop_id").isNull() | strings.blank_to_null("item_id").isNull()
    return requests.where(bad).withColumn("error", F.lit("missing_id"))


def requested_products(requests: DataFrame) -> DataFrame:
    """Distinct valid products of the requests."""
    return valid_requests(requests).select(*PRODUCT).distinct()


def stored_products(reviews: DataFrame) -> DataFrame:
    return reviews.select(*PRODUCT).distinct()


def latest_request_per_product(requests: DataFrame) -> DataFrame:
    """The most recent request per product (ties: larger request_id) and the product's request count."""
    cols = ["request_id", "fetch_mode", "origin", "requested_at"]
    agg = valid_requests(requests).groupBy(*PRODUCT).agg(
        F.max_by(F.struct(*cols), F.struct("requested_at", "request_id")).alias("r"),
        F.count(F.lit(1)).alias("n_requests"),
    )
    return agg.select("r.request_id", *PRODUCT, "r.fetch_mode", "r.origin", "r.requested_at", "n_requests")


def _request_span(requests: DataFrame) -> DataFrame:
    return valid_requests(requests).groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.count_distinct("origin").alias("n_origins"),
    )


def duplicate_requests_report(requests: DataFrame) -> DataFrame:
    """Products requested two or more times: how often, over what span, from how many origins."""
    return _request_span(requests).where(F.col("n_requests") >= 2)


def pending_requests(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Requested products with no stored review row (exact ids: a leading zero does not match)."""
    return _request_span(requests).drop("n_origins").join(stored_products(reviews), list(PRODUCT), "left_anti")


def count_reviews(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows of each requested product's stored paged file, zero included."""
    counts = reviews.where(F.col("fetch_mode") == "paged").groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("n"))
    return requested_products(requests).join(counts, list(PRODUCT), "left").select(
        *PRODUCT, F.coalesce("n", F.lit(0)).alias("n_reviews"))


def request_coverage_by_origin(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per origin: valid requests, distinct products and how many of those are stored."""
    stored = stored_products(reviews).withColumn("_stored", F.lit(True))
    per_product = valid_requests(requests).groupBy("origin", *PRODUCT).agg(F.count(F.lit(1)).alias("n"))
    flagged = per_product.join(stored, list(PRODUCT), "left")
    agg = flagged.groupBy("origin").agg(
        F.sum("n").alias("n_requests"),
        F.count(F.lit(1)).alias("n_products"),
        F.count("_stored").alias("n_stored"),
    )
    return agg.withColumn("stored_share", F.col("n_stored") / F.col("n_products"))


def decode_requests(messages: DataFrame) -> DataFrame:
    """One row per delivery: (message_id, redelivered, shop_id, item_id, error)."""
    return messages.select("message_id", "redelivered", decode_body("value").alias("d")).select(
        "message_id", "redelivered", "d.shop_id", "d.item_id", "d.error")


def message_decode_summary(messages: DataFrame) -> DataFrame:
    """Deliveries and distinct messages per decode outcome (ok, malformed, missing_id)."""
    decoded = decode_requests(messages).withColumn("outcome", F.coalesce("error", F.lit("ok")))
    return decoded.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_distinct("message_id").alias("n_messages"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with the flagged copies and whether all bodies agree."""
    agg = messages.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col("redelivered"), F.lit(1))).alias("n_flagged"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"),
    )
    return agg.where(F.col("n_deliveries") > 1).select(
        "message_id", "n_deliveries", "n_flagged", (F.col("_lo") == F.col("_hi")).alias("same_value"))


# Reference SQL (DuckDB dialect) over the stored tables.  The ids in these tables
# are padded with plain spaces only, so trim() states the stripping rule.
VALID_REQUESTS_SQL = """
WITH valid AS (
  SELECT request_id, trim(shop_id) AS shop_id, trim(item_id) AS item_id, fetch_mode, origin, requested_at
  FROM fetch_requests
  WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND length(trim(shop_id)) > 0 AND length(trim(item_id)) > 0
)
"""

COUNT_REVIEWS_SQL = VALID_REQUESTS_SQL + """
SELECT p.shop_id, p.item_id, count(r.shop_id) AS n_reviews
FROM (SELECT DISTINCT shop_id, item_id FROM valid) p
LEFT JOIN product_reviews r ON r.shop_id = p.shop_id AND r.item_id = p.item_id AND r.fetch_mode = 'paged'
GROUP BY 1, 2
"""

LATEST_REQUEST_PER_PRODUCT_SQL = VALID_REQUESTS_SQL + """
SELECT request_id, shop_id, item_id, fetch_mode, origin, requested_at, n_requests
FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id, item_id ORDER BY requested_at DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY shop_id, item_id) AS n_requests
  FROM valid
) WHERE rn = 1
"""

DUPLICATE_REQUESTS_REPORT_SQL = VALID_REQUESTS_SQL + """
SELECT shop_id, item_id, count(*) AS n_requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, count(DISTINCT origin) AS n_origins
FROM valid GROUP BY shop_id, item_id HAVING count(*) >= 2
"""

PENDING_REQUESTS_SQL = VALID_REQUESTS_SQL + """
SELECT shop_id, item_id, count(*) AS n_requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM product_reviews r WHERE r.shop_id = v.shop_id AND r.item_id = v.item_id)
GROUP BY shop_id, item_id
"""

REQUEST_COVERAGE_BY_ORIGIN_SQL = VALID_REQUESTS_SQL + """
, stored AS (SELECT DISTINCT shop_id, item_id FROM product_reviews)
, per AS (
  SELECT origin, shop_id, item_id, count(*) AS n FROM valid GROUP BY 1, 2, 3
)
SELECT origin, sum(n)::BIGINT AS n_requests, count(*) AS n_products,
       count(s.shop_id) AS n_stored, count(s.shop_id) / count(*) AS stored_share
FROM per LEFT JOIN stored s USING (shop_id, item_id) GROUP BY origin
"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS n_deliveries, count(*) FILTER (WHERE redelivered) AS n_flagged,
       min(value) = max(value) AS same_value
FROM queue_messages GROUP BY message_id HAVING count(*) > 1
"""

MESSAGE_DECODE_SUMMARY_SQL = """
WITH o AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj FROM queue_messages
), v AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'malformed'
    WHEN (((CASE WHEN is_obj THEN json_type(value, '$.shop_id') END) = 'VARCHAR' AND length(trim((CASE WHEN is_obj THEN json_extract_string(value, '$.shop_id') END))) > 0)
          OR (CASE WHEN is_obj THEN json_type(value, '$.shop_id') END) IN ('BIGINT', 'UBIGINT', 'HUGEINT'))
     AND (((CASE WHEN is_obj THEN json_type(value, '$.item_id') END) = 'VARCHAR' AND length(trim((CASE WHEN is_obj THEN json_extract_string(value, '$.item_id') END))) > 0)
          OR (CASE WHEN is_obj THEN json_type(value, '$.item_id') END) IN ('BIGINT', 'UBIGINT', 'HUGEINT')) THEN 'ok'
    ELSE 'missing_id' END AS outcome
  FROM o
)
SELECT outcome, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages FROM v GROUP BY outcome
"""
