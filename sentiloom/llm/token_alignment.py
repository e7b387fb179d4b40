"""Aligning two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut a text's bytes into tokens.  Tokens overlap when they share a byte; tokens
that overlap, directly or through others, form a group, and groups end where both tokenizers cut.

Every token points to the token furthest to the right that it overlaps, and one that ends where its
partner ends is terminal.  Doubling the pointers, all of them at once, brings every token to the
terminal token of its group, which names the group.

How often each pair of token ids overlaps in the whole corpus tells how well single links can be trusted.
The most frequent pairs are sent to all workers; they are at most ``FREQUENT_PAIRS``, because each has
at least that share of all links.  Links of rarer pairs are joined with their counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, stored, texts_of
from sentiloom.llm.tokens import PieceEncoder, default_tokenizer, grouped

PIECE_FILE = "piece_bpe_32k.model"
FREQUENT_PAIRS = 250_000
#: Characters aligned at once, and words that a worker remembers.
GROUP_CHARS, MAX_WORDS = 1_000_000, 300_000
#: Distinct pairs that a worker counts before it passes them on.
COUNTED_PAIRS = 2_000_000


def default_pieces() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


class PieceTokenizer:
    """A sentencepiece model with the bytes of each piece."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.token_sizes = np.array([len(b) for b in self.token_bytes])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


#: The tokenizers of this worker, kept between tasks.
_LOADED: dict[tuple, tuple[PieceEncoder, PieceTokenizer]] = {}


def _tokenizers(byte_path: str, piece_path: str) -> tuple[PieceEncoder, PieceTokenizer]:
    if (byte_path, piece_path) not in _LOADED:
        byte_level = PieceEncoder(byte_path, MAX_WORDS)
        byte_level.tokenizer.encode_special_tokens = True
        _LOADED[byte_path, piece_path] = byte_level, PieceTokenizer(piece_path)
    return _LOADED[byte_path, piece_path]


def aligned(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of each A token and each B token, and the overlapping pairs (places in A, places in B).

    ``a_ends`` and ``b_ends`` say behind which byte each token ends; both end with the same byte.
    A group is named by the place of its last B token.
    """
    n = len(a_ends)
    b_of_a, a_of_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)  # who covers each token's last byte
    further = a_ends[a_of_b] > b_ends
    points_to = np.concatenate([n + b_of_a, np.where(further, a_of_b, n + np.arange(len(b_ends)))])
    while not np.array_equal(doubled := points_to[points_to], points_to):
        points_to = doubled
    last = points_to - n
    # A pair overlaps up to the end of one of both: once for each A token, and for each B token that ends inside an A token.
    return last[:n], last[n:], np.append(np.arange(n), a_of_b[further]), np.append(b_of_a, np.flatnonzero(further))


def align_texts(texts: list[str], byte_level: PieceEncoder, pieces: PieceTokenizer) -> list[dict]:
    """Counts, written groups and packed id pairs of some texts; a text that a tokenizer can't give back has no tokens."""
    spaced = [" " + t for t in texts]
    a_ids = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in byte_level.encode(spaced)]
    b_ids = pieces.encode(texts)
    out = [{"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": b""} for _ in texts]
    whole = [i for i, text in enumerate(texts) if text and all(
        b"".join(map(t.token_bytes.__getitem__, ids[i].tolist())) == spaced[i].encode("utf-8", "surrogatepass")
        for t, ids in ((byte_level, a_ids), (pieces, b_ids)))]
    if not whole:
        return out

    a, b = (np.concatenate([ids[i] for i in whole]) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(byte_level.token_sizes[a]), np.cumsum(pieces.token_sizes[b])
    a_group, b_group, left, right = aligned(a_ends, b_ends)

    # All ids as text, group after group, with a mark behind each: between ids, between both sides, and between groups.
    order = np.argsort(np.append(2 * a_group, 2 * b_group + 1), kind="stable")
    ends_a, ends_b = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
    names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(byte_level.token_sizes), len(pieces.token_sizes)))]
    size = len(names) // 3
    written = np.append(a + size * ends_a, b + 2 * size * ends_b)[order]

    pairs = (a[left] * len(pieces.token_sizes) + b[right]).astype(pair_type(byte_level, pieces))
    owner = np.repeat(np.arange(len(whole)), [len(a_ids[i]) for i in whole])[left]
    pairs = pairs[np.argsort(owner, kind="stable")]
    links, past = np.bincount(owner, minlength=len(whole)), 0
    at = first = 0
    for k, i in enumerate(whole):
        n_a, n_b = len(a_ids[i]), len(b_ids[i])
        text = "".join(map(names.__getitem__, written[at:at + n_a + n_b].tolist()))[:-1]
        out[i] = {"n_a": n_a, "n_b": n_b, "n_groups": int(ends_b[first:first + n_b].sum()), "n_links": int(links[k]),
                  "groups_sha256": hashlib.sha256(text.encode()).hexdigest(), "pairs": pairs[past:past + links[k]].tobytes()}
        at, first, past = at + n_a + n_b, first + n_b, past + links[k]
    return out


def pair_type(byte_level: PieceEncoder, pieces: PieceTokenizer) -> np.dtype:
    """The smallest number type for a pair of ids."""
    return np.min_scalar_type(len(byte_level.token_sizes) * len(pieces.token_sizes)).newbyteorder("<")


def align_tokenizers(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                     frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a sentencepiece model (B) overlap in each text.

    One row per input row: doc_id, n_a, n_b, n_groups, n_links (overlapping pairs), n_best (links whose pair is
    as frequent in the corpus as any of its B id), count_sum (the pairs' frequencies over all links) and
    groups_sha256 (hash of the groups' ids).  Null and empty texts, and those that a tokenizer doesn't give back, have no tokens.
    """
    paths = byte_path or default_tokenizer(), piece_path or default_pieces()
    facts = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
             "groups_sha256": pa.string(), "pairs": pa.binary()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizers(*paths)
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for texts in grouped((t.as_py() for t in batch.column("text")), GROUP_CHARS):
                rows = align_texts(texts, *own)
                yield pa.RecordBatch.from_pylist([{"doc_id": i, **r} for i, r in zip(ids[at:at + len(rows)], rows)], pa.schema(facts))
                at += len(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, n_b = pair_type(*_tokenizers(*paths)), len(_tokenizers(*paths)[1].token_sizes)
        pairs, times = np.zeros(0, kind), np.zeros(0, np.int64)

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(pairs.astype(np.int64) % n_b), pa.array(times)], names=["pair", "b", "n"])

        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), kind), return_counts=True)
            both, place = np.unique(np.append(pairs, new), return_inverse=True)
            pairs, times = both, np.bincount(place, np.append(times, n), len(both)).astype(np.int64)
            if len(pairs) > COUNTED_PAIRS:
                yield table()
                pairs, times = pairs[:0], times[:0]
        yield table()

    rows = stored(texts_of(docs).mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary")
                  .withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(rows.select("pairs").mapInArrow(count, "pair long, b long, n long").groupBy("pair", "b").agg(F.sum("n").alias("n")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # at most one row per id of the vocabulary
    counts = counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    links = rows.agg(F.sum("n_links")).first()[0] or 0
    least = links // frequent_pairs + 1
    known = counts.where(F.col("n") >= least).orderBy("pair").toPandas()  # at most frequent_pairs rows
    shared = rows.sparkSession.sparkContext.broadcast([known[c].to_numpy(np.int64) for c in ("pair", "n", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pair_type(*_tokenizers(*paths))
        frequent, n, best = shared.value
        frequent = frequent.astype(kind)
        for batch in batches:
            sums, rare = [], []
            for packed in batch.column("pairs"):
                pairs = np.frombuffer(packed.as_buffer(), kind)
                at = np.searchsorted(frequent, pairs)
                at[at == len(frequent)] = 0
                found = frequent[at] == pairs if len(frequent) else np.zeros(len(pairs), bool)
                sums.append((int(best[at[found]].sum()), int(n[at[found]].sum())))
                rare.append([{"pair": int(p), "times": int(t)} for p, t in zip(*np.unique(pairs[~found], return_counts=True))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([s[0] for s in sums], pa.int64()), pa.array([s[1] for s in sums], pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))], names=["row", "n_best", "count_sum", "rare"])

    weighed = stored(rows.select("row", "pairs").mapInArrow(
        weigh, "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"), "weighed")
    rarer = weighed.select("row", F.inline("rare")).join(counts, "pair").select(
        "row", (F.col("best") * F.col("times")).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    sums = weighed.drop("rare").unionByName(rarer).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs").join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping tokens of the two default tokenizers in every document."""
    return align_tokenizers(read_documents(spark, data_dir))
