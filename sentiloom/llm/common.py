"""Reading documents, keeping intermediate tables, and offsets that run across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.session import new_work_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null becomes empty), so other columns never clash with an operator's own."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def row_key(docs: DataFrame) -> Column:
    """A hash of id and text, which tells rows apart where ids are null or repeated."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit("")))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and values that
    depend on the partitioning (task numbers, generated row ids) stay fixed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_global_start(rows: DataFrame, length_col: str, totals_of: DataFrame | None = None) -> DataFrame:
    """Turn ``part`` and ``local_start`` into ``start``, the offset in the whole corpus.

    Each row knows what precedes it in its own partition.  The totals of the partitions,
    one small row each, are summed up in partition order and added.  ``totals_of`` names
    another table with the same partitions and lengths where that is cheaper to read.
    """
    totals = (totals_of or rows).groupBy("part").agg(F.sum(length_col).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(bases), "part")
            .withColumn("start", F.col("base") + F.col("local_start"))
            .drop("part", "local_start", "base"))


#: Slots of the sieve: a broadcast of at most this many numbers.
SIEVE_SLOTS = 1 << 20


def sieved(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` isn't in ``wanted``, before a join moves them.

    Only the slots that wanted keys fall into are broadcast.  Some other rows pass, so the
    join must follow; with very many wanted keys nearly all pass and the join does the work.
    """
    slot = F.pmod(F.col(key), F.lit(SIEVE_SLOTS))
    slots = F.broadcast(wanted.select(slot.alias("slot")).distinct())
    return rows.withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot")
