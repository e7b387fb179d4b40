"""How long fetch requests waited until their product was next fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import strings
from sentiloom.operators.remote import materialize

PRODUCT = ["shop_id", "item_id"]


def next_fetch(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Each request with ``served_at``: the earliest fetch of its product at or after ``requested_at``, null if there was none.

    Requests and fetches of a product are sorted together, hour by hour.  Where an hour has no later fetch, the
    next hour that has one gives its first.  So even a product with very many requests is spread over tasks.
    """
    hour = lambda at: F.date_trunc("hour", at)
    fetches = pages.select(*PRODUCT, F.col("fetched_at").alias("at")).distinct()
    later = Window.partitionBy(*PRODUCT).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (requests.select(*PRODUCT, hour("requested_at").alias("hour")).unionByName(fetches.select(*PRODUCT, hour("at").alias("hour"))).distinct()
             .join(fetches.groupBy(*PRODUCT, hour("at").alias("hour")).agg(F.min("at").alias("first")), [*PRODUCT, "hour"], "left")
             .withColumn("next_first", F.last("first", ignorenulls=True).over(later)))
    both = requests.withColumns({"at": F.col("requested_at"), "fetch": F.lit(None).cast("timestamp")}).unionByName(
        fetches.withColumn("fetch", F.col("at")), allowMissingColumns=True).withColumn("hour", hour("at"))
    # Latest first; a fetch at the very time of a request comes before it and serves it.
    onward = Window.partitionBy(*PRODUCT, "hour").orderBy(F.desc("at"), F.col("fetch").isNull())
    return (both.withColumn("served_at", F.last("fetch", ignorenulls=True).over(onward)).where("requested_at is not null")
            .join(hours.select(*PRODUCT, "hour", "next_first"), [*PRODUCT, "hour"])
            .select(*requests.columns, F.coalesce("served_at", "next_first").alias("served_at")))


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per key; of an even number, the mean of the middle two.

    Whole numbers are counted first, and only the rows that share theirs with a middle one are
    sorted.  So no task holds a whole group.
    """
    step = F.floor(value)
    counts = rows.groupBy(*keys, step.alias("step")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy("step")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(*keys))
    ranks = counts.withColumns({"before": before, "total": total}).withColumns({
        "low": F.floor((F.col("total") + 1) / 2), "high": F.floor(F.col("total") / 2) + 1})
    holds = lambda rank: (F.col("before") < F.col(rank)) & (F.col(rank) <= F.col("before") + F.col("n"))
    middle = ranks.where(holds("low") | holds("high")).select(*keys, "step", "before", "low", "high")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "step").orderBy(value))
    return (rows.withColumn("step", step).join(middle, [*keys, "step"]).withColumn("place", place)
            .where((F.col("place") == F.col("low")) | (F.col("place") == F.col("high"))).groupBy(*keys).agg(F.avg(value).alias("median")))


def request_wait_times(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per origin and day (UTC): n_requests, n_served, and the median and longest wait in seconds of those that were served."""
    valid = requests.select("origin", "requested_at", *(strings.blank_to_null(c).alias(c) for c in PRODUCT)).where("shop_id is not null and item_id is not null")
    seconds: Column = (F.unix_micros("served_at") - F.unix_micros("requested_at")) / 1e6
    waits = materialize(next_fetch(valid, pages).select("origin", F.to_date("requested_at").alias("day"), seconds.alias("wait")), "waits")
    keys = ["origin", "day"]
    medians = exact_median(waits.where("wait is not null"), keys, "wait")
    found = waits.groupBy(*keys).agg(F.count("*").alias("n_requests"), F.count("wait").alias("n_served"), F.max("wait").alias("max_wait_s"))
    same = [found[c].eqNullSafe(medians[c]) for c in keys]
    return found.join(medians, same, "left").select(
        found["origin"], found["day"], "n_requests", "n_served", F.col("median").alias("median_wait_s"), "max_wait_s")


REQUEST_WAIT_TIMES_SQL = r"""
WITH requests AS (
    SELECT request_id, origin, requested_at, trim(shop_id, E' \t\n\r') AS shop_id, trim(item_id, E' \t\n\r') AS item_id FROM fetch_requests),
waits AS (
    SELECT origin, CAST(requested_at AS DATE) AS day, r.request_id,
           (epoch_us(min(fetched_at)) - epoch_us(requested_at)) / 1e6 AS wait
    FROM requests r LEFT JOIN rating_pages p ON p.shop_id = r.shop_id AND p.item_id = r.item_id AND p.fetched_at >= r.requested_at
    WHERE r.shop_id <> '' AND r.item_id <> ''
    GROUP BY origin, requested_at, r.request_id)
SELECT origin, day, count(*) AS n_requests, count(wait) AS n_served, median(wait) AS median_wait_s, max(wait) AS max_wait_s
FROM waits GROUP BY origin, day
"""
