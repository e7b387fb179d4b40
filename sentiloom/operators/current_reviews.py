"""Current reviews from the log of writes, and how labels change when customers edit.

The log holds a row each time a review is stored: new reviews, known ones again, and edits.  An
order is (shop_id, item_id, orderId) and stands as its latest row: the latest written_at, then the larger write_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.sources.versioned_store import latest_version, publish_version, read_version

ORDER = ["shop_id", "item_id", "orderId"]
CURRENT = "shop_id string, item_id string, orderId string, reviewText string, rate string, written_at timestamp, write_id long, n_writes long, result string"
REVIEW = [c.split()[0] for c in CURRENT.split(", ") if c.split()[0] != "write_id"]


def _label(rows: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Add ``result``, null where there is no text."""
    labelled = scorer.classify(rows.drop("result"))
    return labelled.withColumn("result", F.when(text.has_text("reviewText"), F.col("result")))


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per order: its latest row, with the number of writes summed up."""
    carried = [c for c in rows.columns if c not in (*ORDER, "n_writes")]
    newest = F.max_by(F.struct(*carried), F.struct("written_at", "write_id"))
    return rows.groupBy(*ORDER).agg(newest.alias("r"), F.sum("n_writes").alias("n_writes")).select(*ORDER, "r.*", "n_writes")


def refresh_current_reviews(writes: DataFrame, lexicon: DataFrame, store_path: str) -> DataFrame:
    """Bring the store of current, labelled reviews up to date with the log; return what it holds.

    Only writes behind the last write_id that the store has seen are read, and only orders among
    them change; the store's other rows are copied without a shuffle if few orders changed.  Texts
    are labelled when they come in.  After a change of the lexicon all stored texts are labelled anew.
    Without news the store isn't touched.  See ``versioned_store`` for what happens when a run fails.
    """
    spark: SparkSession = writes.sparkSession
    latest = latest_version(spark, store_path)
    seen = latest.applied_to if latest is not None else None
    fresh = writes if seen is None else writes.where(F.col("write_id") > seen)
    scorer = LexiconScorer(lexicon)
    terms = str(scorer.terms.agg(F.sum(F.xxhash64("term_key", "polarity").cast("decimal(38,0)"))).first()[0])
    newest = fresh.agg(F.max("write_id")).first()[0]
    same_terms = latest is not None and latest.settings == terms
    if newest is None and same_terms:
        return read_version(spark, store_path, CURRENT).select(*REVIEW)

    stored = read_version(spark, store_path, CURRENT)
    changed = latest_per_order(fresh.select(*ORDER, "reviewText", "rate", "written_at", "write_id", F.lit(1).cast("long").alias("n_writes")))
    changed = _label(changed, scorer)
    before = stored.join(changed.select(*ORDER), ORDER, "left_semi")
    merged = latest_per_order(before.unionByName(changed))
    others = stored.join(changed.select(*ORDER), ORDER, "left_anti")
    rows = others.unionByName(merged)
    if latest is not None and not same_terms:
        rows = _label(rows, scorer)
    columns = [c.split()[0] for c in CURRENT.split(", ")]
    publish_version(rows.select(*columns), store_path, newest if newest is not None else seen, terms)
    return read_version(spark, store_path, CURRENT).select(*REVIEW)


def label_changes_after_edit(writes: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Versions of a review whose label differs from that of the version just before.

    Versions without text don't count.  One row per change: write_id, the order, written_at, old_result and new_result.
    """
    versions = writes.where(text.has_text("reviewText")).select("write_id", *ORDER, "written_at", "reviewText")
    labelled = scorer.classify(versions).drop("reviewText")  # texts stay out of the shuffle
    before = F.lag("result").over(Window.partitionBy(*ORDER).orderBy("written_at", "write_id"))
    return (labelled.withColumn("old_result", before).where(F.col("old_result") != F.col("result"))
            .select("write_id", *ORDER, "written_at", "old_result", F.col("result").alias("new_result")))


def product_sentiment_timeline(writes: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per product and day (UTC), how many orders stood and how many of them were good, neutral and bad.

    An edit counts from its day on.  Every product has a row for each day from its first write to the
    last day of the log.  Orders are reduced to the days on which they changed, and those to sums
    per product and day, so the days between are only filled in at the end.
    """
    last_day = writes.agg(F.max(F.to_date("written_at"))).first()[0]
    labelled = _label(writes.select(*ORDER, "written_at", "write_id", "reviewText"), scorer).drop("reviewText")
    stands = labelled.groupBy(*ORDER, F.to_date("written_at").alias("day")).agg(
        F.max_by("result", F.struct("written_at", "write_id")).alias("result"))
    order = Window.partitionBy(*ORDER).orderBy("day")
    changes = stands.withColumns({"before": F.lag("result").over(order), "known": F.lag("day").over(order).isNotNull()})

    def change(label: str) -> Column:
        now, then = [F.coalesce(F.col(c) == label, F.lit(False)).cast("long") for c in ("result", "before")]
        return F.sum(now - then)

    counts = {"n_reviews": F.sum((~F.col("known")).cast("long")), "n_good": change("GOOD"),
              "n_neutral": change("NOMAL"), "n_bad": change("BAD")}
    per_day = changes.groupBy(*ORDER[:2], "day").agg(*[c.alias(name) for name, c in counts.items()])
    product = Window.partitionBy(*ORDER[:2]).orderBy("day")
    so_far = product.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(product), 1), F.lit(last_day).cast("date"))
    return (per_day.withColumns({**{name: F.sum(name).over(so_far) for name in counts}, "until": until})
            .select(*ORDER[:2], F.explode(F.sequence("day", "until")).alias("day"), *counts))


#: The label of each text of ``review_writes``, from the words of the text and the effective lexicon (DuckDB dialect).
LABELLED_WRITES_SQL = r"""
WITH terms AS (
    SELECT key, min(polarity) AS polarity
    FROM (SELECT lower(nfc_normalize(trim(term, E' \t\n\r'))) AS key, polarity FROM sentiment_lexicon
          WHERE polarity IS NOT NULL AND trim(term, E' \t\n\r') <> '')
    GROUP BY key HAVING min(polarity) = max(polarity)),
scores AS (
    SELECT write_id, coalesce(sum(polarity), 0) AS score
    FROM (SELECT write_id, unnest(regexp_extract_all(lower(nfc_normalize(reviewText)), '[\p{L}\p{M}\p{N}]+')) AS token
          FROM review_writes) JOIN terms ON token = key
    GROUP BY write_id),
labelled AS (
    SELECT w.*, CASE WHEN coalesce(reviewText, '') = '' THEN NULL WHEN score > 0 THEN 'GOOD' WHEN score < 0 THEN 'BAD' ELSE 'NOMAL' END AS result
    FROM review_writes w LEFT JOIN scores USING (write_id))
"""

CURRENT_REVIEWS_SQL = LABELLED_WRITES_SQL + """
SELECT shop_id, item_id, orderId, reviewText, rate, written_at, n_writes, result
FROM (SELECT *, count(*) OVER (PARTITION BY shop_id, item_id, orderId) AS n_writes,
             row_number() OVER (PARTITION BY shop_id, item_id, orderId ORDER BY written_at DESC, write_id DESC) AS place
      FROM labelled)
WHERE place = 1
"""

LABEL_CHANGES_SQL = LABELLED_WRITES_SQL + """
SELECT write_id, shop_id, item_id, orderId, written_at, old_result, result AS new_result
FROM (SELECT *, lag(result) OVER (PARTITION BY shop_id, item_id, orderId ORDER BY written_at, write_id) AS old_result
      FROM labelled WHERE result IS NOT NULL)
WHERE old_result <> result
"""

PRODUCT_TIMELINE_SQL = LABELLED_WRITES_SQL + """
, days AS (
    SELECT CAST(unnest(generate_series(min(written_at), max(written_at) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM review_writes)
SELECT shop_id, item_id, day, count(*) AS n_reviews, count(*) FILTER (WHERE result = 'GOOD') AS n_good,
       count(*) FILTER (WHERE result = 'NOMAL') AS n_neutral, count(*) FILTER (WHERE result = 'BAD') AS n_bad
FROM (SELECT day, w.*, row_number() OVER (PARTITION BY day, shop_id, item_id, orderId ORDER BY written_at DESC, write_id DESC) AS place
      FROM days JOIN labelled w ON CAST(written_at AS DATE) <= day)
WHERE place = 1 AND day <= (SELECT CAST(max(written_at) AS DATE) FROM review_writes)
GROUP BY shop_id, item_id, day
"""
