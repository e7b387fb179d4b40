"""Lexicon-based sentiment labelling and the reports built on it.

Every report takes stored review rows and a :class:`LexiconScorer`; the labelled
rows are the rows whose reviewText is neither null nor empty, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import strings, text
from sentiloom.operators.lexicon import DEFAULT_LABELS, LexiconScorer
from sentiloom.operators.reviews import labelled_rows

GOOD, NEUTRAL, BAD = "GOOD", "NOMAL", "BAD"


def classify_sentiment(reviews: DataFrame, scorer: LexiconScorer, labels=DEFAULT_LABELS) -> DataFrame:
    """(reviewText, score, result) for every row with non-null text; empty text scores 0."""
    rows = reviews.where(F.col("reviewText").isNotNull()).select("reviewText")
    return scorer.classify(rows, labels=labels, keep_score=True).select("reviewText", "score", "result")


def label_reviews(reviews: DataFrame, scorer: LexiconScorer, keep=()) -> DataFrame:
    """(reviewText, result, *keep) for every row that has text to label."""
    return scorer.classify(labelled_rows(reviews).select("reviewText", *keep)).select(
        "reviewText", "result", *keep)


def _labelled(reviews: DataFrame, scorer: LexiconScorer, cols, hits_col=None) -> DataFrame:
    return scorer.classify(labelled_rows(reviews).select(*cols), hits_col=hits_col)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def sentiment_label_counts(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """How many review texts are good, neutral and bad: (result, n)."""
    return _labelled(reviews, scorer, ["reviewText"]).groupBy("result").agg(F.count(F.lit(1)).alias("n"))


def product_sentiment_summary(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per product: label counts over both fetch modes and the share of good texts."""
    agg = _labelled(reviews, scorer, ["shop_id", "item_id", "reviewText"]).groupBy("shop_id", "item_id").agg(
        _count_if(F.col("result") == GOOD).alias("n_good"),
        _count_if(F.col("result") == NEUTRAL).alias("n_neutral"),
        _count_if(F.col("result") == BAD).alias("n_bad"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return agg.withColumn("good_share", F.col("n_good") / F.col("n_total"))


def shop_sentiment_summary(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per shop: products reviewed, label counts, good and bad shares.

    Aggregates per (shop, item) first so the hot shop is combined map-side and the
    final per-shop step sees one row per product.
    """
    per_product = _labelled(reviews, scorer, ["shop_id", "item_id", "reviewText"]).groupBy(
        "shop_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("result") == GOOD).alias("g"),
        _count_if(F.col("result") == BAD).alias("b"),
    )
    agg = per_product.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("n").alias("n_total"),
        F.sum("g").alias("n_good"),
        F.sum("b").alias("n_bad"),
    )
    return agg.select(
        "shop_id", "n_products", "n_total", "n_good", "n_bad",
        (F.col("n_good") / F.col("n_total")).alias("good_share"),
        (F.col("n_bad") / F.col("n_total")).alias("bad_share"),
    )


def rate_label_crosstab(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """(rate_value, result, n): stored star rating (stripped, blank as null) against the text label."""
    rows = _labelled(reviews, scorer, ["rate", "reviewText"])
    return rows.groupBy(strings.blank_to_null("rate").alias("rate_value"), "result").agg(
        F.count(F.lit(1)).alias("n"))


def text_length_by_label(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per label: number of texts and min / mean / max length in code points."""
    rows = _labelled(reviews, scorer, ["reviewText"]).withColumn("len", text.char_length("reviewText"))
    return rows.groupBy("result").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("len").cast("int").alias("min_len"),
        F.avg("len").alias("avg_len"),
        F.max("len").cast("int").alias("max_len"),
    )


def top_products_by_bad_share(reviews: DataFrame, scorer: LexiconScorer, k: int = 20,
                              min_rows: int = 20) -> DataFrame:
    """The k products with at least ``min_rows`` labelled rows and the highest bad share."""
    per_product = _labelled(reviews, scorer, ["shop_id", "item_id", "reviewText"]).groupBy(
        "shop_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        _count_if(F.col("result") == BAD).alias("n_bad"),
    ).where(F.col("n_total") >= min_rows).withColumn("bad_share", F.col("n_bad") / F.col("n_total"))
    order = [F.desc("bad_share"), F.desc("n_bad"), F.asc("shop_id"), F.asc("item_id")]
    top = per_product.orderBy(*order).limit(k)  # top-k per partition first, then merged
    # Numbering the k kept rows needs one ordered pass over those k rows only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "shop_id", "item_id", "n_total", "n_bad", "bad_share")


def top_terms_per_label(reviews: DataFrame, scorer: LexiconScorer, k: int = 20) -> DataFrame:
    """Per label, the k most frequent words (ties: smaller word first).

    The ``row_number() <= k`` filter lets Spark insert a per-partition group limit
    before the shuffle, so no task ever ranks a label's whole vocabulary.
    """
    rows = _labelled(reviews, scorer, ["reviewText"])
    counts = (
        rows.select("result", F.explode(text.token_counts("reviewText")).alias("tc"))
        .groupBy("result", F.col("tc.token").alias("token"))
        .agg(F.sum("tc.n").alias("n"))
    )
    w = Window.partitionBy("result").orderBy(F.desc("n"), F.asc("token"))
    return (
        counts.withColumn("rank_no", F.row_number().over(w).cast("int"))
        .where(F.col("rank_no") <= k)
        .select("result", "rank_no", "token", "n")
    )


def sample_reviews_per_label(reviews: DataFrame, scorer: LexiconScorer, k: int = 20, seed: int = 7) -> DataFrame:
    """Per label, k labelled rows drawn uniformly without replacement; ``seed`` makes it repeatable.

    Every row, copies included, has a random number with an exponential law, and the k smallest
    win.  Of c equal rows only the k smallest numbers are made: the steps between the sorted
    numbers of c rows are exponential too, with means 1/c, 1/(c-1) and so on.  Hashes and
    counts alone are shuffled, and a second pass reads the texts of the winners.
    """
    cols = ["shop_id", "item_id", "fetch_mode", "row_index", "reviewText"]
    row = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])  # the hash alone would skip nulls
    counts = _labelled(reviews, scorer, cols).groupBy("result", row.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))

    def step(i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_row"), i), 11) + 1) / F.lit(2.0 ** 53)
        return -F.log(uniform) / (F.col("_copies") - i + 1)

    numbers = F.transform(F.sequence(F.lit(1), F.least("_copies", F.lit(k)).cast("int")), lambda last: F.aggregate(
        F.sequence(F.lit(1), last), F.lit(0.0), lambda total, i: total + step(i)))
    w = Window.partitionBy("result").orderBy("_number", "_row")
    won = (counts.select("result", "_row", F.explode(numbers).alias("_number"))
           .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
           .groupBy("result", "_row").agg(F.count(F.lit(1)).cast("int").alias("_times")))
    texts = labelled_rows(reviews).select(*cols).withColumn("_row", row)
    return (texts.join(F.broadcast(won), "_row").dropDuplicates(["_row"])  # at most k rows per label are broadcast
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select("result", *cols))


def lexicon_coverage_by_shop(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per shop, the share of texts holding at least one effective lexicon word."""
    rows = _labelled(reviews, scorer, ["shop_id", "reviewText"], hits_col="hits")
    agg = rows.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_texts"),
        _count_if(F.col("hits") > 0).alias("n_covered"),
    )
    return agg.withColumn("covered_share", F.col("n_covered") / F.col("n_texts"))


# Reference SQL (DuckDB dialect) over the stored tables, stating what the lexicon
# reports return.  Shared prefix: the effective lexicon and the labelled rows.
LABELLED_ROWS_SQL = r"""
WITH lex AS (
  SELECT lower(nfc_normalize(trim(term))) AS term_key, min(polarity) AS polarity
  FROM sentiment_lexicon
  WHERE term IS NOT NULL AND polarity IS NOT NULL AND length(trim(term)) > 0
  GROUP BY 1 HAVING min(polarity) = max(polarity)
),
rows AS (
  SELECT row_number() OVER () AS rid, * FROM product_reviews
  WHERE reviewText IS NOT NULL AND length(reviewText) > 0
),
words AS (
  SELECT rid, unnest(regexp_extract_all(lower(nfc_normalize(reviewText)), '[\p{L}\p{M}\p{N}]+')) AS w FROM rows
),
scores AS (SELECT rid, sum(polarity) AS score, count(*) AS hits FROM words JOIN lex ON w = term_key GROUP BY rid),
labelled AS (
  SELECT rows.*, coalesce(hits, 0) AS hits,
         CASE WHEN coalesce(score, 0) > 0 THEN 'GOOD' WHEN coalesce(score, 0) < 0 THEN 'BAD' ELSE 'NOMAL' END AS result
  FROM rows LEFT JOIN scores USING (rid)
)
"""

SENTIMENT_LABEL_COUNTS_SQL = LABELLED_ROWS_SQL + """
SELECT result, count(*) AS n FROM labelled GROUP BY result
"""

PRODUCT_SENTIMENT_SUMMARY_SQL = LABELLED_ROWS_SQL + """
SELECT shop_id, item_id,
       count(*) FILTER (WHERE result = 'GOOD') AS n_good,
       count(*) FILTER (WHERE result = 'NOMAL') AS n_neutral,
       count(*) FILTER (WHERE result = 'BAD') AS n_bad,
       count(*) AS n_total,
       count(*) FILTER (WHERE result = 'GOOD') / count(*) AS good_share
FROM labelled GROUP BY shop_id, item_id
"""

SHOP_SENTIMENT_SUMMARY_SQL = LABELLED_ROWS_SQL + """
SELECT shop_id, count(DISTINCT item_id) AS n_products, count(*) AS n_total,
       count(*) FILTER (WHERE result = 'GOOD') AS n_good,
       count(*) FILTER (WHERE result = 'BAD') AS n_bad,
       count(*) FILTER (WHERE result = 'GOOD') / count(*) AS good_share,
       count(*) FILTER (WHERE result = 'BAD') / count(*) AS bad_share
FROM labelled GROUP BY shop_id
"""

RATE_LABEL_CROSSTAB_SQL = LABELLED_ROWS_SQL + """
SELECT nullif(trim(rate), '') AS rate_value, result, count(*) AS n FROM labelled GROUP BY 1, 2
"""

TEXT_LENGTH_BY_LABEL_SQL = LABELLED_ROWS_SQL + """
SELECT result, count(*) AS n, CAST(min(length(reviewText)) AS INTEGER) AS min_len,
       avg(length(reviewText)) AS avg_len, CAST(max(length(reviewText)) AS INTEGER) AS max_len
FROM labelled GROUP BY result
"""

CLEAN_LEXICON_SQL = r"""
SELECT lower(nfc_normalize(trim(term))) AS term_key, CAST(min(polarity) AS INTEGER) AS polarity, count(*) AS n_entries
FROM sentiment_lexicon
WHERE term IS NOT NULL AND polarity IS NOT NULL AND length(trim(term)) > 0
GROUP BY 1 HAVING min(polarity) = max(polarity)
"""

LABEL_REVIEWS_SQL = LABELLED_ROWS_SQL + """
SELECT reviewText, result FROM labelled
"""

CLASSIFY_SENTIMENT_SQL = LABELLED_ROWS_SQL.replace(
    "WHERE reviewText IS NOT NULL AND length(reviewText) > 0", "WHERE reviewText IS NOT NULL") + """
SELECT reviewText, CAST(coalesce(score, 0) AS INTEGER) AS score, result FROM labelled LEFT JOIN scores USING (rid)
"""

LEXICON_COVERAGE_BY_SHOP_SQL = LABELLED_ROWS_SQL + """
SELECT shop_id, count(*) AS n_texts, count(*) FILTER (WHERE hits > 0) AS n_covered,
       count(*) FILTER (WHERE hits > 0) / count(*) AS covered_share
FROM labelled GROUP BY shop_id
"""

TOP_PRODUCTS_BY_BAD_SHARE_SQL = LABELLED_ROWS_SQL + """
, per AS (
  SELECT shop_id, item_id, count(*) AS n_total, count(*) FILTER (WHERE result = 'BAD') AS n_bad,
         count(*) FILTER (WHERE result = 'BAD') / count(*) AS bad_share
  FROM labelled GROUP BY shop_id, item_id HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY bad_share DESC, n_bad DESC, shop_id, item_id) AS INTEGER) AS rank_no,
       shop_id, item_id, n_total, n_bad, bad_share
FROM per ORDER BY rank_no LIMIT 20
"""

TOP_TERMS_PER_LABEL_SQL = LABELLED_ROWS_SQL + """
, tw AS (
  SELECT result, unnest(regexp_extract_all(lower(nfc_normalize(reviewText)), '[\\p{L}\\p{M}\\p{N}]+')) AS token
  FROM labelled
), c AS (SELECT result, token, count(*) AS n FROM tw GROUP BY result, token)
SELECT result, CAST(rank_no AS INTEGER) AS rank_no, token, n FROM (
  SELECT *, row_number() OVER (PARTITION BY result ORDER BY n DESC, token) AS rank_no FROM c
) WHERE rank_no <= 20
"""

LEXICON_SERVICE_AGREEMENT_SQL = r"""
WITH lex AS (
  SELECT lower(nfc_normalize(trim(term))) AS term_key, min(polarity) AS polarity
  FROM sentiment_lexicon
  WHERE term IS NOT NULL AND polarity IS NOT NULL AND length(trim(term)) > 0
  GROUP BY 1 HAVING min(polarity) = max(polarity)
), svc AS (
  SELECT comment, replace(replace(arg_max(body, (replied_at, reply_id)), chr(13), ''), chr(10), '') AS service_label
  FROM service_replies WHERE http_status = 200 GROUP BY comment
), texts AS (
  SELECT row_number() OVER () AS rid, comment, service_label FROM svc
  WHERE service_label IN ('GOOD', 'NOMAL', 'BAD') AND length(comment) > 0
), words AS (
  SELECT rid, unnest(regexp_extract_all(lower(nfc_normalize(comment)), '[\p{L}\p{M}\p{N}]+')) AS w FROM texts
), scores AS (SELECT rid, sum(polarity) AS score FROM words JOIN lex ON w = term_key GROUP BY rid)
SELECT CASE WHEN coalesce(score, 0) > 0 THEN 'GOOD' WHEN coalesce(score, 0) < 0 THEN 'BAD' ELSE 'NOMAL' END
         AS lexicon_label,
       service_label, count(*) AS n
FROM texts LEFT JOIN scores USING (rid) GROUP BY 1, 2
"""


def product_label_drift(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per product and week the product file was written: label counts and good / bad shares.

    Weeks start on Monday (UTC).  Shows when a product's reviews turn, e.g. after a
    batch of bad stock, without joining anything but the review store itself.
    """
    rows = _labelled(reviews, scorer, ["shop_id", "item_id", "written_at", "reviewText"])
    agg = rows.groupBy("shop_id", "item_id", F.date_trunc("week", "written_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_total"),
        _count_if(F.col("result") == GOOD).alias("n_good"),
        _count_if(F.col("result") == BAD).alias("n_bad"),
    )
    return agg.withColumns({
        "good_share": F.col("n_good") / F.col("n_total"),
        "bad_share": F.col("n_bad") / F.col("n_total"),
    })


PRODUCT_LABEL_DRIFT_SQL = LABELLED_ROWS_SQL + """
SELECT shop_id, item_id, CAST(date_trunc('week', written_at) AS TIMESTAMP) AS week_start, count(*) AS n_total,
       count(*) FILTER (WHERE result = 'GOOD') AS n_good, count(*) FILTER (WHERE result = 'BAD') AS n_bad,
       count(*) FILTER (WHERE result = 'GOOD') / count(*) AS good_share,
       count(*) FILTER (WHERE result = 'BAD') / count(*) AS bad_share
FROM labelled GROUP BY 1, 2, 3
"""


def lexicon_term_impact(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per effective lexicon term: rows holding it, its occurrences, and rows whose label it decides.

    A term decides a row's label when removing its occurrences from the score would
    change the label.  Terms that never occur are listed with zeros, so they can be
    pruned.  Each row is scored once; its (word, count) pairs meet the small effective
    lexicon in a join that adaptive execution broadcasts, and the per-term counts are
    combined map-side.
    """
    scored = scorer.score(labelled_rows(reviews).select("reviewText"), "reviewText", "score")
    occurrences = scored.select("score", F.explode(text.token_counts("reviewText")).alias("tc"))
    hits = occurrences.join(scorer.terms, F.col("tc.token") == F.col("term_key"))
    without = F.col("score") - F.col("tc.n") * F.col("polarity")
    decides = F.signum("score") != F.signum(without)
    per_term = hits.groupBy("term_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("tc.n").cast("long").alias("n_occurrences"),
        _count_if(decides).alias("n_decisive"),
    )
    return scorer.terms.join(per_term, "term_key", "left").select(
        "term_key", "polarity",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_occurrences", "n_decisive")])


LEXICON_TERM_IMPACT_SQL = LABELLED_ROWS_SQL + """
, occ AS (SELECT rid, w, count(*) AS c FROM words GROUP BY rid, w)
, agg AS (
  SELECT lex.term_key, count(*) AS n_rows, sum(occ.c) AS n_occ,
         count(*) FILTER (WHERE sign(l.score) != sign(l.score - occ.c * lex.polarity)) AS n_dec
  FROM occ JOIN lex ON occ.w = lex.term_key
  JOIN (SELECT rid, coalesce(score, 0) AS score FROM rows LEFT JOIN scores USING (rid)) l USING (rid)
  GROUP BY lex.term_key
)
SELECT term_key, CAST(polarity AS INTEGER) AS polarity, coalesce(n_rows, 0) AS n_rows,
       CAST(coalesce(n_occ, 0) AS BIGINT) AS n_occurrences, coalesce(n_dec, 0) AS n_decisive
FROM lex LEFT JOIN agg USING (term_key)
"""
