"""Exact deduplication by content-defined chunk recipes.

A text without its white space is cut into chunks where its own characters say so.  Each
chunk gets a short identifier, and a text's recipe is the ordered list of them.  A table of
all distinct identifiers shows whether two different chunks ever got the same one; documents
with such a chunk carry its full digest as well.  So equal recipes mean equal texts, and only
recipes are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import WHITE_SPACE, read_documents, row_key, stored, texts_of

#: At least 1,024 characters, then up to the first triple of these kinds, at most 8,192 in all.
CHUNK = r"(?s).{1024}.{0,7165}?[aeious][b-dn-t][^a-r]|.+"


def recipes(texts: DataFrame, id_bits: int = 64) -> DataFrame:
    """Each text's recipe, with a row number of its own, its length and its digest; other columns stay."""
    others = [c for c in texts.columns if c != "text"]
    plain = F.translate("text", WHITE_SPACE, "")
    digests = F.transform(F.regexp_extract_all(F.col("plain"), F.lit(CHUNK), F.lit(0)),
                          lambda c: F.unhex(F.sha2(c, 256)))
    return (texts.select(*others, F.length("text").alias("n_chars"), plain.alias("plain"))
            .select(*others, "n_chars", F.sha2("plain", 256).alias("text_sha256"), digests.alias("digests"))
            .withColumn("recipe", F.transform("digests", lambda d: F.shiftrightunsigned(F.xxhash64(d), 64 - id_bits)))
            .withColumn("row", F.monotonically_increasing_id()))


def exact_duplicates(docs: DataFrame, id_bits: int = 64, with_keys: bool = False) -> DataFrame:
    """Group texts that are equal but for white space, and say which row of each group stays.

    One row per input row: doc_id, keep_id, group_size, kept and text_sha256.  The longest
    original text stays, then the smallest doc_id (null ids last); of fully repeated rows,
    one.  Null and empty texts equal each other.  ``id_bits`` shortens chunk identifiers.
    ``with_keys`` adds each row's ``row_key``.
    """
    texts, keys = texts_of(docs), ["row_key"] if with_keys else []
    made = stored(recipes(texts.withColumn("row_key", row_key(texts)) if with_keys else texts, id_bits), "recipes")
    chunks = made.select("row", F.posexplode(F.arrays_zip("recipe", "digests")).alias("at", "c")).select(
        "row", "at", F.col("c.recipe").alias("chunk"), F.col("c.digests").alias("digest"))
    shared_ids = (chunks.groupBy("chunk").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
                  .where("low <> high").select("chunk"))
    verified = (chunks.join(shared_ids, "chunk", "left_semi")
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("exact")))
    full = made.drop("digests").join(verified, "row", "left").withColumn(
        "recipe", F.struct("recipe", F.coalesce(F.col("exact.digest"), F.array().cast("array<binary>")).alias("exact")))
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = full.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    return full.join(groups, "recipe").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", *keys)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place."""
    return exact_duplicates(read_documents(spark, data_dir))


#: The same grouping from the whole normalised texts, for DuckDB.
EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS t
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       row_number() OVER w = 1 AS kept,
       sha256(t) AS text_sha256
FROM plain
WINDOW w AS (PARTITION BY t ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
