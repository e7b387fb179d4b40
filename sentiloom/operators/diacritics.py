"""Likely accented spellings for reviews that were typed without diacritics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.functions.diacritics import accented_udf, bare_udf, pieces_udf
from sentiloom.functions.parallel import spread
from sentiloom.operators.remote import materialize


def usual_spellings(accented: DataFrame) -> DataFrame:
    """(bare, spelling): for each word without diacritics, its most frequent form in ``accented`` texts (ties: the smaller one)."""
    words = accented.select(F.explode(text.token_counts("reviewText")).alias("w")).groupBy(F.col("w.token").alias("spelling")).agg(F.sum("w.n").alias("n"))
    # The smallest of (-n, spelling) is the most frequent form.
    return words.groupBy(bare_udf("spelling").alias("bare")).agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best")).select("bare", "best.spelling")


def restore_diacritics(reviews: DataFrame) -> DataFrame:
    """Rows with letters but no diacritics, with ``restored_text``: each word in its usual accented spelling.

    The text is folded (NFC, lower case); what stands between words stays, and so do words that no accented
    text has.  Each distinct text is restored once, and only its distinct words meet the table of spellings.
    """
    columns = ["shop_id", "item_id", "fetch_mode", "row_index", "reviewText"]
    rows = spread(reviews.where(F.col("reviewText").rlike(r"\p{L}")).select(*columns)).withColumn("accented", accented_udf("reviewText"))
    rows = materialize(rows, "accented-or-not")
    spellings = usual_spellings(rows.where("accented"))
    rows = rows.where("not accented").drop("accented").withColumn("text_id", F.sha2("reviewText", 256))

    texts = materialize(rows.select("text_id", "reviewText").dropDuplicates(["text_id"]).select("text_id", pieces_udf("reviewText").alias("pieces")), "pieces")
    # In a text without diacritics a word is its own bare form.
    found = (texts.select("text_id", F.explode(F.array_distinct("pieces")).alias("bare")).join(spellings, "bare").where("bare <> spelling")
             .groupBy("text_id").agg(F.map_from_entries(F.collect_list(F.struct("bare", "spelling"))).alias("spellings")))
    restored = texts.join(found, "text_id", "left").select("text_id", F.array_join(F.transform(
        "pieces", lambda p: F.coalesce(F.col("spellings")[p], p)), "").alias("restored_text"))
    return rows.join(restored, "text_id").select(*columns, "restored_text")
