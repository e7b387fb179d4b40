"""Stored ratings pages: validation, de-duplication of refetches, flattening, capping and numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions.pages import OK, ok_ratings, rating_fields, with_page_status

PRODUCT = ("shop_id", "item_id")
PAGE_KEY = ("shop_id", "item_id", "request_offset")

# Soft cap on ratings per product: a page is fetched while fewer than this many are held.
MAX_ROWS = 100


def validate_pages(pages: DataFrame) -> DataFrame:
    """(fetch_id, status, n_ratings) for every stored fetch."""
    return with_page_status(pages).select("fetch_id", "status", "n_ratings")


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (shop_id, item_id, request_offset): the latest fetch (ties: larger fetch_id).

    ``n_fetches``, ``n_bodies_differ`` and ``last_fetched_at`` summarise all fetches of the offset.
    ``max_by`` is combined map-side, so refetch-heavy products never sort in one task.
    """
    cols = [c for c in pages.columns if c not in PAGE_KEY]
    order = F.struct("fetched_at", "fetch_id")
    agg = pages.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct(*cols), order).alias("p"),
        F.count(F.lit(1)).alias("n_fetches"),
        (F.min("body") != F.max("body")).alias("bodies_differ"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.select(*PAGE_KEY, *[F.col(f"p.{c}").alias(c) for c in cols],
                      "n_fetches", "bodies_differ", "last_fetched_at")


def latest_statuses(pages: DataFrame) -> DataFrame:
    """:func:`latest_pages` with ``status`` and ``n_ratings``; each body is read before the shuffle and leaves only its digest."""
    return latest_pages(with_page_status(pages).select(
        *PAGE_KEY, "fetch_id", "fetched_at", "status", "n_ratings", F.sha2("body", 256).alias("body")))


def flatten_ratings(pages: DataFrame, keep=("fetch_id", "shop_id", "item_id", "request_offset")) -> DataFrame:
    """One review row per rating of every ok page, in array order (``pos`` from 0).

    comment -> reviewText, rating -> rate, orderid -> orderId; numbers keep their JSON text.
    """
    exploded = pages.select(*keep, F.posexplode(ok_ratings("body")).alias("pos", "raw"))
    return exploded.withColumn("r", rating_fields(F.col("raw"))).select(
        *keep[:1], F.col("pos").cast("int").alias("pos"), *keep[1:],
        F.col("r.comment").alias("reviewText"),
        F.col("r.rating").alias("rate"),
        F.col("r.orderid").alias("orderId"),
    )


def _product_window():
    return Window.partitionBy(*PRODUCT).orderBy("request_offset")


def cap_pages(pages: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Paging stop rules on stored pages (latest fetch per offset).

    Per product in offset order, a page is kept when it is ok, every earlier page is ok
    and fewer than ``max_rows`` ratings precede it; the kept page is taken whole.
    """
    checked = latest_statuses(pages)
    before = _product_window().rowsBetween(Window.unboundedPreceding, -1)
    marked = checked.withColumns({
        "_held": F.coalesce(F.sum("n_ratings").over(before), F.lit(0)),
        "_failed": F.coalesce(F.bool_or(F.col("status") != OK).over(before), F.lit(False)),
    })
    kept = marked.where((F.col("status") == OK) & ~F.col("_failed") & (F.col("_held") < max_rows))
    return kept.select(*PAGE_KEY, "n_ratings")


def index_reviews(pages: DataFrame) -> DataFrame:
    """Number each product's ratings from 0 in fetch order (offset, then array position).

    Uses the latest fetch of every offset.  A rating's number is the ratings on its
    product's earlier pages plus its position, so only page totals are shuffled.
    """
    before = _product_window().rowsBetween(Window.unboundedPreceding, -1)
    counted = latest_statuses(pages).where(F.col("status") == OK).withColumn(
        "_held", F.coalesce(F.sum("n_ratings").over(before), F.lit(0)))
    rows = counted.select(*PAGE_KEY, "_held", F.explode(F.sequence(F.lit(0), F.col("n_ratings") - 1)).alias("pos"))
    return rows.select(*PAGE_KEY, "pos", (F.col("_held") + F.col("pos")).cast("long").alias("row_index"))


#: Places that are numbered together when a product's rows are rebuilt.
PLACES_TOGETHER = 10_000


def rebuilt_reviews(pages: DataFrame) -> DataFrame:
    """Each product's reviews from all its ok pages, every order once: (shop_id, item_id, row_index, reviewText, rate, orderId).

    Wrong offsets and refetches repeat reviews.  Of an order's ratings the one fetched last stays
    (ties: larger fetch_id, then the earlier place); ratings without an order are kept once per place.
    ``row_index`` follows the places.  A product's rows are numbered in blocks of places, so
    a very large product doesn't end up in one task.
    """
    rows = flatten_ratings(pages, keep=("fetch_id", *PAGE_KEY, "fetched_at")).withColumn(
        "place", F.col("request_offset").cast("long") + F.col("pos"))
    latest = F.struct("fetched_at", "fetch_id", -F.col("place"))
    kept = (rows.groupBy(*PRODUCT, "orderId", F.when(F.col("orderId").isNull(), F.col("place")).alias("_place"))
            .agg(F.max_by(F.struct("reviewText", "rate", "place"), latest).alias("r"))
            .select(*PRODUCT, "orderId", "r.*", F.floor(F.col("r.place") / PLACES_TOGETHER).alias("block")))
    before = Window.partitionBy(*PRODUCT).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = kept.groupBy(*PRODUCT, "block").agg(F.count(F.lit(1)).alias("n")).select(
        *PRODUCT, "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*PRODUCT, "block").orderBy("place", F.asc_nulls_first("orderId"))
    return kept.withColumn("n", F.row_number().over(inside)).join(blocks, [*PRODUCT, "block"]).select(
        *PRODUCT, (F.col("base") + F.col("n") - 1).alias("row_index"), "reviewText", "rate", "orderId")


def page_status_report(pages: DataFrame) -> DataFrame:
    """Per product: pages by status, ratings on ok pages and the last fetch time (refetches included)."""
    checked = latest_statuses(pages)

    def n_of(s):
        return F.count(F.when(F.col("status") == s, F.lit(1)))

    return checked.groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("n_pages"),
        n_of("ok").alias("n_ok"),
        n_of("empty").alias("n_empty"),
        n_of("error").alias("n_error"),
        F.coalesce(F.sum(F.when(F.col("status") == OK, F.col("n_ratings"))), F.lit(0)).cast("long").alias("n_ratings"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def fetch_error_rate_by_shop(pages: DataFrame) -> DataFrame:
    """Per shop: fetches, failed pages, non-200 replies and the failure share (refetches included)."""
    checked = with_page_status(pages)
    agg = checked.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("status") == "error", F.lit(1))).alias("n_error"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("n_non_200"),
    )
    return agg.withColumn("error_rate", F.col("n_error") / F.col("n_fetches"))


def http_status_page_crosstab(pages: DataFrame) -> DataFrame:
    """(http_status, status, n) over every fetch: failures also arrive with status 200."""
    return with_page_status(pages).groupBy("http_status", "status").agg(F.count(F.lit(1)).alias("n"))


def page_offset_anomalies(pages: DataFrame) -> DataFrame:
    """Offsets that skip or repeat reviews: first_not_zero, gap_or_overlap, refetch_changed."""
    checked = latest_statuses(pages)
    w = _product_window()
    marked = checked.withColumns({
        "_prev_offset": F.lag("request_offset").over(w),
        "_prev_status": F.lag("status").over(w),
        "_prev_n": F.lag("n_ratings").over(w),
    })
    kinds = F.array_compact(F.array(
        F.when(F.col("_prev_offset").isNull() & (F.col("request_offset") != 0), F.lit("first_not_zero")),
        F.when((F.col("_prev_status") == OK)
               & (F.col("request_offset") != F.col("_prev_offset") + F.col("_prev_n")), F.lit("gap_or_overlap")),
        F.when(F.col("bodies_differ"), F.lit("refetch_changed")),
    ))
    return marked.select(*PAGE_KEY, F.explode(kinds).alias("kind"))
