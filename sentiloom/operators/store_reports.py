"""Quality and volume reports over the stored review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import strings, text
from sentiloom.functions.diacritics import accented_udf
from sentiloom.functions.parallel import spread
from sentiloom.operators.reviews import labelled_rows, with_order_key

# A star rating is valid when it is exactly one of these texts.
VALID_RATES = ("1", "2", "3", "4", "5")


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def invalid_rate_values(reviews: DataFrame) -> DataFrame:
    """(rate, n) for every stored rate that is not a plain star count; null is one group."""
    bad = reviews.where(F.col("rate").isNull() | ~F.col("rate").isin(*VALID_RATES))
    return bad.groupBy("rate").agg(F.count(F.lit(1)).alias("n"))


def review_row_index_gaps(reviews: DataFrame) -> DataFrame:
    """Per stored file (product and mode): row counts, distinct indexes, gaps and repeats."""
    agg = reviews.groupBy("shop_id", "item_id", "fetch_mode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("row_index").alias("n_indexes"),
        F.min("row_index").alias("min_index"),
        F.max("row_index").alias("max_index"),
    )
    gap = ~((F.col("min_index") == 0) & (F.col("max_index") == F.col("n_indexes") - 1))
    return agg.select(
        "shop_id", "item_id", "fetch_mode", "n_rows", "n_indexes", "max_index",
        F.coalesce(gap, F.lit(True)).alias("has_gap"),
        (F.col("n_rows") - F.col("n_indexes")).alias("n_repeated"),
    )


def text_hazard_counts(reviews: DataFrame) -> DataFrame:
    """Per fetch mode: texts holding characters that break naive CSV or line-based handling."""
    t = F.col("reviewText")
    ws = "[" + strings.WHITE_SPACE.replace("\\", "\\\\") + "]"
    return reviews.where(t.isNotNull()).groupBy("fetch_mode").agg(
        F.count(F.lit(1)).alias("n_texts"),
        _count_if(t.rlike("[\r\n]")).alias("n_line_break"),
        _count_if(F.instr(t, "\r\n") > 0).alias("n_crlf"),
        _count_if(F.instr(t, '"') > 0).alias("n_quote"),
        _count_if(F.instr(t, ",") > 0).alias("n_comma"),
        _count_if(t.endswith("\\")).alias("n_backslash_end"),
        _count_if(t.rlike(f"^{ws}") | t.rlike(f"{ws}$")).alias("n_padded"),
        _count_if(F.length(strings.strip(t)) == 0).alias("n_blank"),
    )


def top_shops_by_review_volume(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k shops with most stored rows (ties: smaller shop_id), with their product counts."""
    per_product = reviews.groupBy("shop_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    per_shop = per_product.groupBy("shop_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_products"))
    order = [F.desc("n_rows"), F.asc("shop_id")]
    # orderBy + limit keeps the top k of each partition before merging; the numbering
    # window then sees only those k rows.
    return per_shop.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "shop_id", "n_rows", "n_products")


def unaccented_text_share(reviews: DataFrame) -> DataFrame:
    """Per shop, the share of texts (holding a letter) written without Vietnamese diacritics."""
    rows = spread(reviews.where(F.col("reviewText").rlike(r"\p{L}")).select("shop_id", "reviewText")).select(
        "shop_id", accented_udf("reviewText").alias("accented"))
    agg = rows.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_texts"), _count_if(~F.col("accented")).alias("n_unaccented"))
    return agg.withColumn("unaccented_share", F.col("n_unaccented") / F.col("n_texts"))


def order_id_conflicts(reviews: DataFrame) -> DataFrame:
    """(product, canonical order) groups carrying two or more distinct texts."""
    rows = with_order_key(reviews.where(F.col("orderId").isNotNull() & F.col("reviewText").isNotNull()))
    agg = rows.groupBy("shop_id", "item_id", "order_key").agg(
        F.count_distinct("reviewText").alias("n_texts"), F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.col("n_texts") >= 2)


def duplicate_reviews_across_modes(reviews: DataFrame) -> DataFrame:
    """For products stored both paged and single-page: how many single-page rows repeat a paged one.

    A single-page row repeats when the product's paged rows hold the same text and
    order number (null equals null).  The paged side is reduced to distinct keys
    before the join, so each single row matches at most once.
    """
    keys = ["shop_id", "item_id", "reviewText", "orderId"]
    paged = reviews.where(F.col("fetch_mode") == "paged")
    single = reviews.where(F.col("fetch_mode") == "single")
    paged_keys = paged.select(*keys).distinct().withColumn("_hit", F.lit(1))
    cond = [single[k].eqNullSafe(paged_keys[k]) for k in keys]
    flagged = single.alias("s").join(paged_keys.alias("p"), cond, "left").select(
        F.col("s.shop_id").alias("shop_id"), F.col("s.item_id").alias("item_id"), F.col("p._hit").alias("_hit"))
    single_counts = flagged.groupBy("shop_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_single"), F.count("_hit").alias("n_repeated"))
    paged_counts = paged.groupBy("shop_id", "item_id").agg(F.count(F.lit(1)).alias("n_paged"))
    return single_counts.join(paged_counts, ["shop_id", "item_id"]).select(
        "shop_id", "item_id", "n_single", "n_repeated", "n_paged")


def approx_distinct_texts_per_shop(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per shop: exact row count and a HyperLogLog++ estimate of distinct texts (never above the rows)."""
    rows = labelled_rows(reviews)
    agg = rows.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("reviewText", rsd).alias("approx"),
    )
    return agg.select("shop_id", "n_rows", F.least("approx", "n_rows").alias("approx_distinct"))


def approx_text_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per fetch mode: median, 90th and 99th percentile text length (rank error 1/accuracy)."""
    rows = labelled_rows(reviews).withColumn("len", text.char_length("reviewText"))
    agg = rows.groupBy("fetch_mode").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "fetch_mode", "n",
        F.col("q")[0].cast("int").alias("q50"),
        F.col("q")[1].cast("int").alias("q90"),
        F.col("q")[2].cast("int").alias("q99"),
    )


def requeue_candidates(reviews: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Stored products whose newest file is more than ``max_age_days`` older than the newest file overall."""
    per_product = reviews.groupBy("shop_id", "item_id").agg(F.max("written_at").alias("last_written_at"))
    newest = reviews.agg(F.max("written_at")).scalar()
    stale = per_product.where(
        F.col("last_written_at") < newest - F.make_dt_interval(F.lit(max_age_days)))
    return stale.select(
        "shop_id", "item_id", "last_written_at",
        F.to_json(F.struct("shop_id", "item_id")).alias("value"))


def review_burst_days(writes: DataFrame, times: float = 3) -> DataFrame:
    """Days on which a product stored more than ``times`` its median day's reviews.

    Only days with reviews count for the median.  The log is reduced to one row per product
    and day before anything else.
    """
    days = writes.groupBy("shop_id", "item_id", F.to_date("written_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"))
    medians = days.groupBy("shop_id", "item_id").agg(F.median("n_reviews").alias("median_reviews"))
    return days.join(medians, ["shop_id", "item_id"]).where(
        F.col("n_reviews") > times * F.col("median_reviews")).select(
        "shop_id", "item_id", "day", "n_reviews", "median_reviews")


# Reference SQL (DuckDB dialect) over the stored tables.
INVALID_RATE_VALUES_SQL = """
SELECT rate, count(*) AS n FROM product_reviews
WHERE rate IS NULL OR rate NOT IN ('1', '2', '3', '4', '5')
GROUP BY rate
"""

REVIEW_ROW_INDEX_GAPS_SQL = """
SELECT shop_id, item_id, fetch_mode, count(*) AS n_rows, count(DISTINCT row_index) AS n_indexes,
       max(row_index) AS max_index,
       NOT (min(row_index) = 0 AND max(row_index) = count(DISTINCT row_index) - 1) AS has_gap,
       count(*) - count(DISTINCT row_index) AS n_repeated
FROM product_reviews GROUP BY shop_id, item_id, fetch_mode
"""

TOP_SHOPS_BY_REVIEW_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, shop_id) AS INTEGER) AS rank_no, shop_id, n_rows, n_products
FROM (SELECT shop_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_products FROM product_reviews GROUP BY shop_id)
ORDER BY rank_no LIMIT 10
"""

# Canonical order number of the stripped orderId ``o``: float notation becomes plain digits.
ORDER_KEY_SQL = r"""
CASE WHEN regexp_matches(o, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_matches(o, '[.eE]')
          AND TRY_CAST(o AS DECIMAL(38, 6)) = TRY_CAST(TRY_CAST(o AS DECIMAL(38, 6)) AS DECIMAL(38, 0))
     THEN CAST(CAST(TRY_CAST(o AS DECIMAL(38, 6)) AS DECIMAL(38, 0)) AS VARCHAR)
     ELSE o END
"""

ORDER_ID_CONFLICTS_SQL = r"""
WITH keyed AS (
  SELECT shop_id, item_id, reviewText, trim(orderId) AS o FROM product_reviews
  WHERE orderId IS NOT NULL AND reviewText IS NOT NULL
), canon AS (
  SELECT shop_id, item_id, reviewText, """ + ORDER_KEY_SQL + r""" AS order_key FROM keyed
)
SELECT shop_id, item_id, order_key, count(DISTINCT reviewText) AS n_texts, count(*) AS n_rows
FROM canon GROUP BY 1, 2, 3 HAVING count(DISTINCT reviewText) >= 2
"""

DEDUPE_PRODUCT_REVIEWS_SQL = """
WITH canon AS (
  SELECT *, """ + ORDER_KEY_SQL + """ AS order_key FROM (SELECT *, trim(orderId) AS o FROM product_reviews)
), chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, item_id, order_key
                                 ORDER BY CASE WHEN fetch_mode = 'paged' THEN 0 ELSE 1 END, row_index) AS rn
    FROM canon WHERE order_key IS NOT NULL
  ) WHERE rn = 1
)
SELECT shop_id, item_id, fetch_mode, row_index, reviewText, rate, order_key FROM chosen
UNION ALL
SELECT DISTINCT shop_id, item_id, fetch_mode, row_index, reviewText, rate, order_key FROM canon WHERE order_key IS NULL
"""

DUPLICATE_REVIEWS_ACROSS_MODES_SQL = """
WITH paged AS (SELECT DISTINCT shop_id, item_id, reviewText, orderId FROM product_reviews WHERE fetch_mode = 'paged'),
s AS (
  SELECT s.shop_id, s.item_id, count(*) AS n_single, count(p.shop_id) AS n_repeated
  FROM product_reviews s LEFT JOIN paged p
    ON p.shop_id = s.shop_id AND p.item_id = s.item_id
   AND p.reviewText IS NOT DISTINCT FROM s.reviewText AND p.orderId IS NOT DISTINCT FROM s.orderId
  WHERE s.fetch_mode = 'single' GROUP BY 1, 2
), pc AS (SELECT shop_id, item_id, count(*) AS n_paged FROM product_reviews WHERE fetch_mode = 'paged' GROUP BY 1, 2)
SELECT shop_id, item_id, n_single, n_repeated, n_paged FROM s JOIN pc USING (shop_id, item_id)
"""

TEXT_HAZARD_COUNTS_SQL = r"""
SELECT fetch_mode, count(*) AS n_texts,
       count(*) FILTER (WHERE regexp_matches(reviewText, '[\r\n]')) AS n_line_break,
       count(*) FILTER (WHERE contains(reviewText, chr(13) || chr(10))) AS n_crlf,
       count(*) FILTER (WHERE contains(reviewText, '"')) AS n_quote,
       count(*) FILTER (WHERE contains(reviewText, ',')) AS n_comma,
       count(*) FILTER (WHERE suffix(reviewText, '\')) AS n_backslash_end,
       count(*) FILTER (WHERE regexp_matches(reviewText, '^\s|\s$')) AS n_padded,
       count(*) FILTER (WHERE regexp_matches(reviewText, '^\s*$')) AS n_blank
FROM product_reviews WHERE reviewText IS NOT NULL GROUP BY fetch_mode
"""

REVIEW_BURST_DAYS_SQL = """
WITH days AS (
  SELECT shop_id, item_id, CAST(written_at AS DATE) AS day, count(*) AS n_reviews FROM review_writes GROUP BY ALL
), m AS (SELECT *, median(n_reviews) OVER (PARTITION BY shop_id, item_id) AS median_reviews FROM days)
SELECT * FROM m WHERE n_reviews > 3 * median_reviews
"""
