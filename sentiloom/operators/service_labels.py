"""Recorded replies of the sentiment labelling service: clean labels, conflicts and health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import strings

KNOWN_LABELS = ("GOOD", "NOMAL", "BAD")


def normalize_service_labels(replies: DataFrame) -> DataFrame:
    """One clean label per comment: the latest status-200 reply (ties: larger reply_id), CR/LF removed."""
    ok = F.col("http_status") == 200
    agg = replies.groupBy("comment").agg(
        F.max_by(F.struct("body", "replied_at"), F.when(ok, F.struct("replied_at", "reply_id"))).alias("r"),
        F.count(F.when(ok, F.lit(1))).alias("_n_ok"),
        F.count(F.lit(1)).alias("n_replies"),
    )
    labelled = agg.where(F.col("_n_ok") > 0).withColumn("label", strings.without_line_breaks("r.body"))
    return labelled.select(
        "comment", "label", F.col("label").isin(*KNOWN_LABELS).alias("known"), "n_replies",
        F.col("r.replied_at").alias("replied_at"))


def service_label_conflicts(replies: DataFrame) -> DataFrame:
    """Comments that got two or more distinct labels on status-200 replies."""
    ok = replies.where(F.col("http_status") == 200).withColumn("label", strings.without_line_breaks("body"))
    agg = ok.groupBy("comment").agg(
        F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("n_replies"))
    return agg.where(F.size("labels") >= 2)


def service_reply_health(replies: DataFrame) -> DataFrame:
    """Per HTTP status: calls, distinct comments, and comments that a later 200 reply recovered.

    Both sides are pre-aggregated per comment, so a text sent very often is combined
    map-side before the join.
    """
    per_status = replies.groupBy("comment", "http_status").agg(
        F.count(F.lit(1)).alias("n"), F.min("replied_at").alias("first_at"))
    per_comment = replies.groupBy("comment").agg(
        F.max(F.when(F.col("http_status") == 200, F.col("replied_at"))).alias("last_ok_at"),
        F.count(F.when(F.col("http_status") == 200, F.lit(1))).alias("n_ok"))
    joined = per_status.join(per_comment, "comment")
    recovered = F.when(F.col("http_status") == 200, F.col("n_ok") > 1).otherwise(
        F.coalesce(F.col("first_at") < F.col("last_ok_at"), F.lit(False)))
    return joined.groupBy("http_status").agg(
        F.sum("n").alias("n_calls"),
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(recovered, F.lit(1))).alias("n_recovered"),
    )


def service_label_examples(replies: DataFrame) -> DataFrame:
    """(text, label) for every non-empty comment whose clean label is a known one."""
    labels = normalize_service_labels(replies)
    return labels.where(F.col("known") & (F.length("comment") > 0)).select(
        F.col("comment").alias("text"), "label")


# Reference SQL (DuckDB dialect) over the stored tables.
NORMALIZE_SERVICE_LABELS_SQL = """
WITH ok AS (
  SELECT comment, arg_max(body, (replied_at, reply_id)) AS body, max(replied_at) AS replied_at
  FROM service_replies WHERE http_status = 200 GROUP BY comment
), n AS (SELECT comment, count(*) AS n_replies FROM service_replies GROUP BY comment)
SELECT comment, replace(replace(body, chr(13), ''), chr(10), '') AS label,
       replace(replace(body, chr(13), ''), chr(10), '') IN ('GOOD', 'NOMAL', 'BAD') AS known,
       n_replies, replied_at
FROM ok JOIN n USING (comment)
"""

SERVICE_LABEL_CONFLICTS_SQL = """
SELECT comment, list_sort(list(DISTINCT replace(replace(body, chr(13), ''), chr(10), ''))) AS labels,
       count(*) AS n_replies
FROM service_replies WHERE http_status = 200
GROUP BY comment HAVING count(DISTINCT replace(replace(body, chr(13), ''), chr(10), '')) >= 2
"""

SERVICE_REPLY_HEALTH_SQL = """
WITH per AS (SELECT comment, http_status, count(*) AS n, min(replied_at) AS first_at FROM service_replies GROUP BY 1, 2),
c AS (
  SELECT comment, max(replied_at) FILTER (WHERE http_status = 200) AS last_ok,
         count(*) FILTER (WHERE http_status = 200) AS n_ok
  FROM service_replies GROUP BY 1
)
SELECT http_status, CAST(sum(n) AS BIGINT) AS n_calls, count(*) AS n_comments,
       count(*) FILTER (WHERE CASE WHEN http_status = 200 THEN n_ok > 1 ELSE coalesce(first_at < last_ok, false) END)
         AS n_recovered
FROM per JOIN c USING (comment) GROUP BY http_status
"""
