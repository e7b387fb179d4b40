"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table; the runner writes it and the
next stage reads it.  All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, row_key, stored
from sentiloom.llm.exact_dedup import exact_duplicates
from sentiloom.llm.near_dedup import similar_groups
from sentiloom.llm.packing import pack_documents
from sentiloom.llm.private_data import redact_private_data
from sentiloom.llm.toxicity import score_toxicity, third_held_out

#: Near duplicates share at least this much of their five-word shingles.
NEAR_WORDS, NEAR_SIMILARITY = 5, 0.8


def _judged(docs: DataFrame, verdicts: DataFrame) -> Column:
    """Whether a row of ``docs`` is the one that ``verdicts`` (judged_id, judged_key) speaks of."""
    return docs["doc_id"].cast("long").eqNullSafe(verdicts["judged_id"]) & (row_key(docs) == verdicts["judged_key"])


def _one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Leave out the rows that ``found`` (doc_id, row_key, kept) doesn't keep; of equal rows in it, one stays at most."""
    verdicts = stored(found.groupBy(F.col("doc_id").alias("judged_id"), F.col("row_key").alias("judged_key"))
                      .agg(F.max("kept").alias("kept"), F.count("*").alias("copies")).where("not kept or copies > 1"), "verdicts")
    repeated = verdicts.where("kept").select("judged_id", "judged_key")
    once = docs.join(repeated, _judged(docs, repeated)).dropDuplicates(["judged_id", "judged_key"]).select(*docs.columns)
    return docs.join(verdicts, _judged(docs, verdicts), "left_anti").unionByName(once)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    toxic = score_toxicity(docs, labels, third_held_out(), with_keys=True).where("predicted = 1").select(
        F.col("doc_id").alias("judged_id"), F.col("row_key").alias("judged_key")).distinct()
    return docs.join(toxic, _judged(docs, toxic), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_of_each(docs, exact_duplicates(docs, with_keys=True))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; null ids come last."""
    rows = stored(similar_groups(docs, NEAR_WORDS, NEAR_SIMILARITY, with_keys=True).where("group is not null")
                  .select("doc_id", "row_key", "group"), "near-groups")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = rows.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("size")).where("size > 1")
    return _one_of_each(docs, rows.join(first, "group").withColumn("kept", place == F.col("first")))


def hide_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind, and ``n_chars`` counted again."""
    clean = redact_private_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is written before the next stage starts."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
