"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts.  For each of ``SAMPLES`` samples, every
word draws gamma and uniform numbers from hashes of the word alone, which turn its weight
into a sampling value; the word with the smallest value, with its quantised weight, is the
sample.  Two texts have the same sample with a probability equal to their generalised
Jaccard similarity (the sum of smaller counts over the sum of larger ones), so the share of
equal samples estimates it.

With n samples, the estimate of a similarity s has a standard error of sqrt(s (1 - s) / n).
For 32 samples that is 0.09 at 0.5 and 0.05 at 0.9: of pairs at 0.9, 3.6% are estimated below
0.8, and of pairs at 0.7, 11% reach 0.8.  Take more samples where a threshold decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.llm.common import WHITE_SPACE, read_documents, texts_of

SAMPLES = 32
#: Neighbouring documents are handled in ranges of about this many, and at most so many ranges.
RANGE_ROWS, MAX_RANGES = 512, 100_000


def words_of(text: Column) -> Column:
    return F.split(F.translate(F.lower(text), WHITE_SPACE, " " * len(WHITE_SPACE)), " ")


def _uniforms(salt: int) -> tuple[Column, Column]:
    """Two independent numbers between 0 and 1 from one hash of a term and the sample's number."""
    h = F.xxhash64("term", "k", F.lit(salt))
    low = F.lit(0xFFFFFFFF).cast("long")
    return tuple((x.bitwiseAND(low) + F.lit(0.5)) / F.lit(2.0 ** 32) for x in (h, F.shiftrightunsigned(h, 32)))


def weighted_samples(words: DataFrame, keys: list[str], n: int = SAMPLES, sides: dict[str, Column] | None = None) -> DataFrame:
    """From one row per word (``keys`` and ``word``), arrays of each key's samples; empty words have no weight.

    ``sides`` names several bags of words that share their keys, and says which rows belong to each.  A word that
    several bags hold is drawn once for all.

    A term's value stands above the 16 bits that name the term and its quantised weight, so
    the smallest number is the sample and min() stays a plain hash aggregate.
    """
    sides = sides or {"samples": F.lit(True)}
    counts = (words.select(*keys, F.xxhash64("word").alias("term"), *((held & (F.col("word") != "")).cast("int").alias(s) for s, held in sides.items()))
              .groupBy(*keys, "term").agg(*(F.ln(F.sum(s)).alias(s) for s in sides)))  # the logarithm of 0 is null, and so is all that follows
    (u1, u2), (u3, u4), (beta, _) = map(_uniforms, range(3))
    drawn = (counts.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
             .select(*keys, "term", "k", *sides, (-F.ln(u1 * u2)).alias("r"), F.ln(-F.ln(u3 * u4)).alias("log_c"), beta.alias("beta"))
             .withColumns({f"{s}_t": F.floor(F.col(s) / F.col("r") + F.col("beta")) for s in sides}))

    def ranked(t: Column) -> Column:
        value = F.col("log_c") - F.col("r") * (t - F.col("beta") + 1)
        return F.shiftleft(((value + 200) * F.lit(2.0 ** 37)).cast("long"), 16).bitwiseOR(
            F.when(t.isNotNull(), F.xxhash64("term", t).bitwiseAND(F.lit(0xFFFF))))

    best = drawn.groupBy(*keys, "k").agg(*(F.min(ranked(F.col(f"{s}_t"))).alias(s) for s in sides))
    found = best.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("k", *(F.col(s).bitwiseAND(F.lit(0xFFFF)).alias(s) for s in sides)))).alias("found"))
    return found.select(*keys, *(F.filter(F.col(f"found.{s}"), lambda x: x.isNotNull()).alias(s) for s in sides))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples; two texts without words are alike, one without words is like no other."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda n, x: n + x)
    longest = F.greatest(F.size(a), F.size(b))
    return F.when(longest == 0, 1.0).otherwise(same / longest)


def as_text(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda v: F.lpad(F.hex(v), 4, "0")), "")


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """One row per input row: doc_id and its fingerprint; texts without words have an empty one."""
    keyed = texts_of(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    words = keyed.select("row", F.explode(words_of(F.col("text"))).alias("word"))
    distinct = keyed.groupBy("row", "doc_id").agg(F.count("*").alias("copies"))
    found = weighted_samples(words, ["row"], samples)
    return (distinct.join(found, "row", "left")
            .select("doc_id", F.coalesce(as_text(F.col("samples")), F.lit("")).alias("fingerprint"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))


def with_next_text(texts: DataFrame) -> DataFrame:
    """Add the text of the next document in ascending order of doc_id, and after the last that of the first.

    Documents are sorted within ranges of ids.  The first of each range also visits the range
    before, as a guest behind all others, so that nobody lacks a neighbour.
    """
    n, low, high = texts.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    ranges = max(1, min(MAX_RANGES, n // RANGE_ROWS))
    width = ((high or 0) - (low or 0)) // ranges + 1
    ranged = texts.withColumn("range", F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)), F.lit(0)))
    firsts = ranged.groupBy("range").agg(F.min(F.struct("doc_id")).alias("head"))
    order = Window.orderBy("range")
    guests = F.broadcast(firsts.select(  # at most MAX_RANGES rows
        F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy())).alias("visits"),
        F.col("head.doc_id").alias("head_id")))
    visiting = texts.join(guests, texts["doc_id"].eqNullSafe(guests["head_id"])).select(
        "doc_id", "text", F.col("visits").alias("range"), F.lit(1).alias("guest"))
    within = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return (ranged.withColumn("guest", F.lit(0)).unionByName(visiting)
            .withColumn("place", F.row_number().over(within)).withColumn("next_text", F.lead("text").over(within)))


def compare_with_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    The edit replaces the last quarter of the characters by the beginning of the next text.
    Null and empty texts have empty fingerprints.  Rows with equal ids follow each other in
    order of their texts; null ids come first.
    """
    texts = with_next_text(texts_of(docs))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    texts = texts.withColumn("edited", edited)
    # Everything else that the result needs goes along with the words, so texts are sorted only once.
    digest = F.sha2("edited", 256)
    quarters = {f"edited_{k}": F.conv(F.substring(digest, 16 * k + 1, 16), 16, -10).cast("long") for k in range(4)}
    facts = ["range", "place", "guest", "doc_id", "n_chars", *quarters]
    words = (texts.select("range", "place", "guest", "doc_id", n.cast("long").alias("n_chars"), "text", "edited", *(c.alias(k) for k, c in quarters.items()))
             .select(*facts, F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("text").alias("of")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("of")))).alias("s"))
             .select(*facts, F.col("s.side").alias("side"), F.explode(F.concat(F.array(F.lit("")), words_of(F.col("s.of")))).alias("word")))
    both = weighted_samples(words, facts, samples, {"own": F.col("side") == 0, "other": F.col("side") == 1})
    following = F.lead("own").over(Window.partitionBy("range").orderBy("place"))
    return (both.withColumn("following", following).where("guest = 0").select(
        "doc_id", "n_chars", F.lower(F.concat(*(F.lpad(F.hex(q), 16, "0") for q in quarters))).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next")))


def run_compare_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how near they are to an edited copy and to the next document."""
    return compare_with_edits(read_documents(spark, data_dir))
