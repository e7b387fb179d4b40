"""Complaints about a product that follow each other closely, from the log of review writes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.operators.current_reviews import ORDER
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.sentiment import BAD

PRODUCT = ORDER[:2]
COMPLAINTS = "shop_id string, item_id string, orderId string, complained_at timestamp"


def complaints(writes: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """(shop_id, item_id, orderId, complained_at): each order with a text labelled BAD, at its first such text.

    Storing a complaint again adds nothing, and a better text later on doesn't withdraw it.
    """
    texts = writes.where(text.has_text("reviewText")).select(*ORDER, "written_at", "reviewText")
    bad = scorer.classify(texts).where(F.col("result") == BAD)
    return bad.groupBy(*ORDER).agg(F.min("written_at").alias("complained_at"))


def complaint_episodes(found: DataFrame, gap: timedelta = timedelta(hours=48), min_complaints: int = 3) -> DataFrame:
    """Runs of a product's complaints, each at most ``gap`` after the one before.

    ``found`` has the columns of :func:`complaints`; of an order with several rows the earliest counts.  One row
    per run of at least ``min_complaints``: shop_id, item_id, started_at, ended_at, n_complaints.

    Complaints in one slot as long as the gap always belong together.  So they are first summed up
    per slot, and only these sums are put in order, however many complaints a product has.
    """
    width = gap // timedelta(microseconds=1)
    orders = found.groupBy(*ORDER).agg(F.unix_micros(F.min("complained_at")).alias("at"))
    slots = orders.groupBy(*PRODUCT, (F.col("at") - F.pmod("at", F.lit(width))).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*PRODUCT).orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True))
    runs = slots.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(in_order))
    episodes = runs.groupBy(*PRODUCT, "run").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n").alias("n_complaints"))
    return episodes.where(F.col("n_complaints") >= min_complaints).drop("run")
