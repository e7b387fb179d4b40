"""One label per text from the votes of several readers.

Readers differ in care.  How reliable a reader is and which label a text has are worked out
together: texts are settled by votes weighted with the readers' reliability, and a reader is
as reliable as the settled texts agree with their votes, until neither changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.strings import strip
from sentiloom.operators.remote import materialize
from sentiloom.operators.service_labels import KNOWN_LABELS

#: A new reader's reliability, and how many votes' worth of it every reader starts with.
FIRST_RELIABILITY, PRIOR_VOTES = 0.8, 5
SETTLED = 1e-6


def counted_votes(votes: DataFrame) -> DataFrame:
    """(comment, reader_id, label): each reader's latest known label for a text (ties: larger vote_id)."""
    known = votes.withColumn("label", F.upper(strip("label"))).where(F.col("label").isin(*KNOWN_LABELS))
    return known.groupBy("comment", "reader_id").agg(F.max_by("label", F.struct("voted_at", "vote_id")).alias("label"))


def _probabilities(votes: DataFrame, readers: DataFrame) -> DataFrame:
    """(comment_key, n_votes, p): the probability of each of ``KNOWN_LABELS``, in their order.

    A vote multiplies the odds of its own label against both others by r / ((1 - r) / 2).
    """
    odds = F.log(2 * F.col("reliability") / (1 - F.col("reliability")))
    summed = votes.join(readers, "reader_id").groupBy("comment_key").agg(
        F.count(F.lit(1)).alias("n_votes"),
        F.array(*[F.sum(F.when(F.col("label") == x, odds).otherwise(0.0)) for x in KNOWN_LABELS]).alias("odds"))
    parts = summed.withColumn("parts", F.transform("odds", lambda x: F.exp(x - F.array_max("odds"))))
    total = F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)
    return parts.select("comment_key", "n_votes", F.transform("parts", lambda x: x / total).alias("p"))


def settle_label_votes(votes: DataFrame) -> DataFrame:
    """(comment, label, probability, n_votes) for every text with a known vote.

    ``label`` is null where no label has a probability above one half.  Each step writes one
    small row per reader, and the next step starts from there; texts are only read at the end.
    """
    votes = materialize(counted_votes(votes).withColumn("comment_key", F.unhex(F.sha2("comment", 256))), "votes")
    ballots = votes.select("comment_key", "reader_id", "label")
    readers = materialize(ballots.groupBy("reader_id").agg(F.count(F.lit(1)).alias("votes"))
                          .withColumn("reliability", F.lit(FIRST_RELIABILITY)).withColumn("change", F.lit(1.0)), "readers")
    place = F.array_position(F.array(*map(F.lit, KNOWN_LABELS)), F.col("label")).cast("int")
    while (readers.agg(F.max("change")).first()[0] or 0) > SETTLED:
        settled = _probabilities(ballots, readers.select("reader_id", "reliability"))
        agreed = ballots.join(settled, "comment_key").groupBy("reader_id").agg(F.sum(F.element_at("p", place)).alias("agreed"))
        now = (PRIOR_VOTES * FIRST_RELIABILITY + F.col("agreed")) / (PRIOR_VOTES + F.col("votes"))
        readers = materialize(readers.join(agreed, "reader_id").select(
            "reader_id", "votes", now.alias("reliability"), F.abs(now - F.col("reliability")).alias("change")), "readers")
    best = _probabilities(ballots, readers.select("reader_id", "reliability")).withColumn("probability", F.array_max("p"))
    label = F.element_at(F.array(*map(F.lit, KNOWN_LABELS)), F.array_position("p", F.col("probability")).cast("int"))
    texts = votes.select("comment_key", "comment").dropDuplicates(["comment_key"])
    return texts.join(best, "comment_key").select(
        "comment", F.when(F.col("probability") > 0.5, label).alias("label"), "probability", "n_votes")
