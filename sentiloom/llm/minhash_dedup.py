"""Near-duplicate documents by HyperMinHash.

1. A document's shingles are dealt into buckets by their hashes.  A bucket keeps only its
   smallest value, and of that only the number of leading zeros and ten more bits.  Empty buckets
   borrow the register of another one, chosen alike for all documents.
2. Registers are cut into bands.  Documents that agree in a whole band are candidates.  Bands with the
   same documents count once.
3. Candidates compare one byte of each register.  The share of equal bytes, corrected for those that
   are equal by chance, estimates the Jaccard similarity.  What may reach the threshold is chained to a region.
4. Within a region full shingle sets are compared, so every link is certain.

A pair at the threshold of 0.85 misses all bands once in about 500,000 cases, and its estimate is too low
once in about 300,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, stored, texts_of
from sentiloom.llm.near_dedup import BLOCK_DOCS, SLICE_DOCS, Near, likely_regions, region_components, shingle_set, with_components

SHINGLE_WORDS, THRESHOLD = 5, 0.85
BANDS, BAND_REGISTERS = 28, 6
#: How many standard errors an estimate may lie below the threshold.
MARGIN = 4.5
#: Independent registers cut to one byte agree so often: a third of the zero counts, and one in 32 of the other bits.
CHANCE = 1 / 96


def registers(s: np.ndarray, n: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """Leading zeros (6 bits) and the next ten bits of each bucket's smallest value, for sorted shingle hashes."""
    buckets = ((s >> np.uint64(40)) * np.uint64(n) >> np.uint64(24)).astype(np.int64)
    values = (s ^ (s >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    begins = np.flatnonzero(np.diff(buckets, prepend=-1))
    least = np.minimum.reduceat(values ^ (values >> np.uint64(32)), begins)
    # A float's exponent counts the leading zeros, and its fraction begins with the bits behind them.
    bits = (least | np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(42)
    out = np.full(n, -1)
    out[buckets[begins]] = (((np.uint64(1087) - (bits >> np.uint64(10))) << np.uint64(10)) | (bits & np.uint64(1023))).astype(np.int64)
    filled, turn = out >= 0, 1
    while len(empty := np.flatnonzero(out < 0)):
        donors = (empty * 0x9E3779B1 + turn * 0x85EBCA77 + (empty * turn * 0xC2B2AE3D >> 7)) % n if turn < 64 else (empty + turn) % n
        out[empty] = np.where(filled[donors], out[donors], -1)
        turn += 1
    return out.astype(np.uint16)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One hash per band of registers."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    for column in found.reshape(BANDS, -1).T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def short(found: np.ndarray) -> np.ndarray:
    """One byte per register: the last three bits of the zero count and the first five behind the leading one."""
    return (((found >> 10) & 7) << 5 | (found >> 5) & 31).astype(np.uint8)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarities of rows of short registers."""
    return np.maximum(((a == b).mean(axis=-1) - CHANCE) / (1 - CHANCE), 0)


def estimated(threshold: float) -> Near:
    """Whether an estimate may belong to a pair that reaches the threshold."""

    def near(sketches: np.ndarray, own: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
        independent = np.minimum(np.minimum(sizes, size), len(own))
        return estimate(sketches, own) >= threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / independent)

    return near


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD, slice_docs: int = SLICE_DOCS,
                    band_docs: int = BLOCK_DOCS) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that a document links to, directly or through others; that document is kept.
    Texts without words (null and empty ones too) link with nothing.  Repeated rows link with each other.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                mixed = (s ^ (s >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
                found = registers(s) if len(s) else None
                rows.append((len(s), *((None,) * 3 if found is None else (
                    b"".join(x.sum(dtype=np.uint64).tobytes() for x in (s, mixed)) + len(s).to_bytes(4, "little"),
                    band_keys(found).tobytes(), short(found).tobytes()))))
            sizes, digests, bands, sketches = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), *(pa.array(c, pa.binary()) for c in (digests, bands, sketches))],
                names=["doc_id", "key", "n_shingles", "digest", "bands", "sketch"])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("key").to_numpy(), BANDS)), pa.array(bands)], names=["key", "block"])

    texts = texts_of(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    measured = stored(texts.mapInArrow(measure, "doc_id long, key long, n_shingles long, digest binary, bands binary, sketch binary"), "registers")
    classes = stored(measured.where("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("rep"), F.min("doc_id").alias("least_id")), "classes")
    ones = measured.join(classes.select(F.col("rep").alias("key")), "key").dropDuplicates(["key"])
    bands = stored(ones.select("key", "bands").mapInArrow(explode, "key long, block long"), "bands")
    regions = likely_regions(bands, ones.select("key", "n_shingles", "sketch"), threshold, estimated(threshold), band_docs)
    groups = region_components(texts, regions, words, threshold, slice_docs)
    return with_components(measured, classes, groups).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, and the one of each that stays."""
    return near_duplicates(read_documents(spark, data_dir))
