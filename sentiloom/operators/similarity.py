"""Near-duplicate review texts by Jaccard similarity of their word sets.

* :func:`near_duplicate_review_pairs` is exact within each product.  It uses prefix
  filtering: with words in one fixed order, two sets with Jaccard >= t must share a
  word among the first ``n - ceil(t * n) + 1`` words of each.  The store's most common
  words come last in that order, so prefixes hardly hold any.  Candidates are joined
  on (product, prefix word) with a size filter and then verified exactly, so the
  join never pairs every text of a product with every other.
* :func:`approx_near_duplicate_texts` works across the whole store with MinHash LSH:
  ``bands x rows`` min-hashes per set, candidates share a whole band, and every
  candidate is verified exactly, so results hold only true pairs.

Texts and word sets are written once to the shared work folder; the candidate
joins carry only compact text ids (two independent hashes, 96 bits) and sizes, and
the word sets are joined back only for the distinct candidate pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions import text
from sentiloom.functions.parallel import spread
from sentiloom.operators.remote import materialize

MIN_WORDS = 5
THRESHOLD = 0.8
EPS = 1e-9
#: So many of the most common words are put last; the order of the others hardly matters.
COMMON_WORDS = 200


def _word_sets(df: DataFrame, keys, min_words: int) -> DataFrame:
    """Distinct texts (per key) with their word set, size and id; written once."""
    sets = spread(df.where(F.col("reviewText").isNotNull()).select(*keys, "reviewText").distinct()).withColumn(
        "words", F.array_distinct(text.tokens("reviewText")))
    sets = sets.withColumn("n_words", F.size("words")).where(F.col("n_words") >= min_words)
    sets = sets.withColumns({"id1": F.xxhash64("reviewText"), "id2": F.hash("reviewText")})
    return materialize(sets, "word-sets")


def _jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _verify(pairs: DataFrame, sets: DataFrame, keys, threshold: float) -> DataFrame:
    """Join both word sets to the distinct candidate pairs and keep those at or above the threshold."""
    side = [*keys, "id1", "id2", "reviewText", "words"]
    a = sets.select(*[F.col(c).alias(f"{c}_a" if c not in keys else c) for c in side])
    b = sets.select(*[F.col(c).alias(f"{c}_b" if c not in keys else c) for c in side])
    joined = pairs.join(a, [*keys, "id1_a", "id2_a"]).join(b, [*keys, "id1_b", "id2_b"])
    scored = joined.withColumn("jaccard", _jaccard(F.col("words_a"), F.col("words_b")))
    kept = scored.where(F.col("jaccard") >= threshold)
    return kept.select(
        *keys,
        F.least("reviewText_a", "reviewText_b").alias("text_a"),
        F.greatest("reviewText_a", "reviewText_b").alias("text_b"),
        "jaccard",
    )


def _pairs_from_groups(groups: DataFrame, keys, group_col: str, extra_cond=None) -> DataFrame:
    """Distinct id pairs of rows sharing (keys, group_col); each pair once (smaller id first)."""
    a, b = groups.alias("a"), groups.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in [*keys, group_col]]
    cond.append(F.struct(F.col("a.id1"), F.col("a.id2")) < F.struct(F.col("b.id1"), F.col("b.id2")))
    if extra_cond is not None:
        cond.append(extra_cond)
    joined = a.join(b, cond)
    return joined.select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        F.col("a.id1").alias("id1_a"), F.col("a.id2").alias("id2_a"),
        F.col("b.id1").alias("id1_b"), F.col("b.id2").alias("id2_b"),
    ).distinct()


def _common_words(sets: DataFrame, n: int = COMMON_WORDS) -> list[str]:
    """The ``n`` words found in most texts, the most common one last."""
    counts = sets.select(F.explode("words").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    return [r.w for r in counts.orderBy(F.desc("n"), "w").limit(n).collect()][::-1]


def near_duplicate_review_pairs(reviews: DataFrame, threshold: float = THRESHOLD,
                                min_words: int = MIN_WORDS) -> DataFrame:
    """Per product, every pair of distinct texts whose word sets have Jaccard >= threshold."""
    keys = ["shop_id", "item_id"]
    sets = _word_sets(reviews, keys, min_words)
    common = F.lit(_common_words(sets)).cast("array<string>")
    ordered = F.array_sort(F.transform("words", lambda w: F.struct(
        F.array_position(common, w).alias("common"), F.xxhash64(w).alias("h"), w.alias("w"))))
    # A prefix one word too long only adds candidates; one too short would lose pairs.
    prefix_len = F.col("n_words") - F.ceil(F.col("n_words") * F.lit(threshold) - F.lit(EPS)) + 1
    prefix = F.transform(F.slice(ordered, 1, prefix_len), lambda s: s["w"])
    groups = sets.select(*keys, "id1", "id2", "n_words", F.explode(prefix).alias("w"))
    size_ok = ((F.col("b.n_words") >= F.col("a.n_words") * threshold - EPS)
               & (F.col("a.n_words") >= F.col("b.n_words") * threshold - EPS))
    pairs = _pairs_from_groups(groups, keys, "w", size_ok)
    return _verify(pairs, sets, keys, threshold)


def lsh_bands_for(threshold: float, target_recall: float = 0.98, rows: int = 8) -> int:
    """Bands needed so that a pair at exactly ``threshold`` is a candidate with ``target_recall``."""
    p = threshold ** rows
    return max(1, math.ceil(math.log(1 - target_recall) / math.log(1 - p)))


def _band_keys_udf(bands: int, rows: int, seed: int = 17):
    """Pandas UDF: word hashes -> one key per LSH band.

    MinHash with ``bands * rows`` multiply-shift hash functions over the 64-bit word
    hashes, computed as one vectorised (functions x words) product per text; each band
    of ``rows`` minima is folded into one 64-bit key that also encodes the band index.
    """
    rng = np.random.default_rng(seed)
    k = bands * rows
    mult = rng.integers(1, 2**63 - 1, size=k, dtype=np.uint64) | np.uint64(1)
    add = rng.integers(0, 2**63 - 1, size=k, dtype=np.uint64)
    fold = rng.integers(1, 2**63 - 1, size=rows, dtype=np.uint64) | np.uint64(1)
    band_tag = rng.integers(0, 2**63 - 1, size=bands, dtype=np.uint64)

    def keys_of(hashes) -> list[int]:
        h = np.asarray(hashes, dtype=np.int64).view(np.uint64)
        with np.errstate(over="ignore"):
            sig = (mult[:, None] * h[None, :] + add[:, None]).min(axis=1).reshape(bands, rows)
            folded = (sig * fold[None, :]).sum(axis=1) ^ band_tag
        return folded.view(np.int64).tolist()

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def band_keys(s: pd.Series) -> pd.Series:
        return s.map(keys_of)

    return band_keys


def approx_near_duplicate_texts(reviews: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS,
                                rows: int = 8, bands: int | None = None) -> DataFrame:
    """Pairs of distinct texts (text_a < text_b) with Jaccard >= threshold, found by MinHash LSH."""
    bands = bands or lsh_bands_for(threshold, rows=rows)
    sets = _word_sets(reviews, [], min_words)
    word_hashes = F.transform("words", lambda w: F.xxhash64(w))
    banded = spread(sets.select("id1", "id2", word_hashes.alias("_h"))).select(
        "id1", "id2", F.explode(_band_keys_udf(bands, rows)("_h")).alias("band"))
    pairs = _pairs_from_groups(banded, [], "band")
    return _verify(pairs, sets, [], threshold)
