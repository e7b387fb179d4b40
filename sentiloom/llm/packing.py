"""Packing documents into fixed-length training sequences by concatenating and cutting.

The documents' tokens form one long stream, cut every ``length`` tokens.  Only the last
sequence can be shorter.  Offsets in the stream come from two passes: tokens before a
document in its partition, counted while encoding, plus the summed totals of the partitions
before.  A document that crosses a cut gives one piece to each sequence it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, stored, texts_of, with_global_start
from sentiloom.llm.tokens import default_tokenizer, tokenized

SEQUENCE_LENGTH = 2048
END_ID = 1


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence, with its token ids.

    ``start`` is the piece's place in its document, ``offset`` its place in the sequence.
    Null and empty texts are one end token.  Repeated rows and null ids are packed like any
    other.  No documents give no pieces.
    """
    tokens = stored(tokenized(texts_of(docs), tokenizer_path or default_tokenizer(), end_id), "packing")
    placed = with_global_start(tokens, "n_tokens")
    piece = f"""transform(sequence(start div {length}, (start + n_tokens - 1) div {length}), s -> struct(
        s as sequence_id,
        greatest(start, s * {length}) as first,
        least(start + n_tokens, (s + 1) * {length}) as past,
        substring(ids, cast(4 * (greatest(start, s * {length}) - start) + 1 as int),
                  cast(4 * (least(start + n_tokens, (s + 1) * {length}) - greatest(start, s * {length})) as int)) as ids))"""
    return (placed.select("doc_id", "n_tokens", "start", F.explode(F.expr(piece)).alias("p"))
            .select("doc_id", (F.col("p.first") - F.col("start")).alias("start"),
                    (F.col("p.past") - F.col("p.first")).alias("length"),
                    F.col("n_tokens").alias("doc_tokens"), F.col("p.sequence_id").alias("sequence_id"),
                    (F.col("p.first") % length).alias("offset"), F.col("p.ids").alias("ids")))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
