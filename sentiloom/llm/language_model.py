"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Words are known by 64-bit hashes.  Spark counts the bigrams of the training texts and deals
them out by the high bits of their hashes; each shard becomes a file of sorted hashes beside
a file of counts.  Workers map these files into memory and look up whole batches at once.

A second pass over the training texts finds the statistics of single words.  A bigram that
occurs c times gives 1/c at each occurrence, so the sum over all occurrences of a word
counts the different words before it, which is what Kneser-Ney smoothing needs.

The model files lie in the shared checkpoint folder, which must be mounted on all nodes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, texts_of
from sentiloom.llm.tokens import grouped
from sentiloom.session import new_work_dir

#: Hash of the token that ends every text and precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)
SHARD_BITS = 8
TALLY = "size long, once long, twice long, thrice long, four long, total double, occurrences double"


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in one array, each text closed by ``END``, and each text's number of tokens."""
    import xxhash

    words = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    tokens = np.full(counts.sum(), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(counts) - 1] = False
    tokens[inner] = np.fromiter((xxhash.xxh3_64_intdigest(x) for w in words for x in w), np.uint64, int(inner.sum()))
    return tokens, counts


def bigram_hashes(tokens: np.ndarray) -> np.ndarray:
    """Of each token with the one before; ``END`` stands before every text."""
    before = np.roll(tokens, 1)
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + tokens
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


class HashArrays:
    """Sorted hashes and their rows of values, mapped from the files of ``folder``."""

    def __init__(self, folder: str, columns: int):
        self.columns, self.shards = columns, {}
        for name in os.listdir(folder):
            if name.endswith(".keys.npy"):
                base = os.path.join(folder, name.removesuffix(".keys.npy"))
                self.shards[int(name.split(".")[0])] = tuple(np.load(f"{base}.{part}.npy", mmap_mode="r") for part in ("keys", "values"))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """A row of values for each hash; zeros where it is unknown."""
        asked, back = np.unique(hashes, return_inverse=True)
        found = np.zeros((len(asked), self.columns))
        edges = np.searchsorted(asked >> np.uint64(64 - SHARD_BITS), np.arange((1 << SHARD_BITS) + 1))
        for shard, (keys, values) in self.shards.items():
            a, b = edges[shard], edges[shard + 1]
            if b > a:
                at = np.minimum(np.searchsorted(keys, asked[a:b]), len(keys) - 1)
                hit = keys[at] == asked[a:b]
                found[a:b][hit] = values[at[hit]]
        return found[back]


@lru_cache(maxsize=4)
def _mapped(folder: str, columns: int) -> HashArrays:
    return HashArrays(folder, columns)


def _mounted(uri: str) -> str:
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the language model needs a shared folder that is mounted on all nodes, not {uri}")
    return parts.path


def write_hash_arrays(partial: DataFrame, folder: str, kinds: list[str], judged: int) -> dict[str, float]:
    """Add up rows (key, v0, v1, ...) with equal keys and write them as hash arrays.

    Returns how many keys there are, how many have the value 1 to 4 in column ``judged``,
    and the totals of that column and of the first.  A retried task replaces its own files.
    """
    os.makedirs(folder, exist_ok=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        if not got:
            return
        table = pa.Table.from_batches(got)
        keys, back = np.unique(table["key"].to_numpy().view(np.uint64), return_inverse=True)
        sums = [np.bincount(back, table[f"v{i}"].to_numpy(), len(keys)) for i in range(len(kinds))]
        values = np.stack([s.astype(k) for s, k in zip(sums, kinds)], axis=1)
        shards = keys >> np.uint64(64 - SHARD_BITS)
        for shard in np.unique(shards):
            a, b = np.searchsorted(shards, [shard, shard + np.uint64(1)])
            for part, data in (("keys", keys[a:b]), ("values", values[a:b])):
                unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
                with open(unfinished, "wb") as out:
                    np.save(out, data)
                os.replace(unfinished, os.path.join(folder, f"{shard}.{part}.npy"))
        rounded = np.rint(sums[judged])
        yield pa.RecordBatch.from_pydict(
            {"size": [len(keys)], **{n: [int((rounded == k).sum())] for k, n in enumerate(("once", "twice", "thrice", "four"), 1)},
             "total": [float(rounded.sum())], "occurrences": [float(sums[0].sum())]})

    shard = F.shiftrightunsigned("key", 64 - SHARD_BITS)
    tally = partial.repartition(1 << SHARD_BITS, shard).mapInArrow(run, TALLY)
    return {k: v or 0 for k, v in tally.agg(*(F.sum(c).alias(c) for c in tally.columns)).first().asDict().items()}


def discounts(tally: dict[str, float]) -> np.ndarray:
    """The modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(tally[k], 1) for k in ("once", "twice", "thrice", "four"))
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def _grouped_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        at = 0
        for group in grouped(x.as_py() for x in batch.column("text")):
            yield batch.slice(at, len(group)), group
            at += len(group)


def _bigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, group in _grouped_texts(batches):
        keys, counts = np.unique(bigram_hashes(token_hashes(group)[0]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int32))], names=["key", "v0"])


class BigramModel:
    """The files in ``folder`` with the totals that smoothing needs."""

    def __init__(self, folder: str, bigrams: dict[str, float], words: dict[str, float]):
        self.folder, self.size, self.tokens = folder, int(words["size"]), int(words["occurrences"])
        self.d2, self.d1, self.continuations = discounts(bigrams), discounts(words), words["total"]
        once, twice = words["once"], words["twice"]
        spare = float(self.d1[1:] @ [once, twice, words["size"] - once - twice])
        self.unseen = (spare / self.continuations if self.continuations else 1.0) / (self.size + 1)

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in the training texts and its log10 probability after the token before."""
        words = _mapped(f"{self.folder}/words", 5).find(tokens)
        pairs = _mapped(f"{self.folder}/bigrams", 1).find(bigram_hashes(tokens))[:, 0]
        different = np.rint(words[:, 1])
        low = np.maximum(different - self.d1[np.minimum(different, 3).astype(int)], 0) / max(self.continuations, 1) + self.unseen
        before = np.roll(words, 1, axis=0)
        seen = before[:, 0]
        kept = np.rint(before[:, 2:]) @ self.d2[1:]
        high = np.maximum(pairs - self.d2[np.minimum(pairs, 3).astype(int)], 0) + kept * low
        return words[:, 0], np.log10(np.where(seen > 0, high / np.maximum(seen, 1), low))


def train_bigram_model(texts: DataFrame) -> BigramModel:
    """Count the words and bigrams of ``texts`` (a column ``text`` without nulls)."""
    folder = _mounted(new_work_dir(texts.sparkSession, "language-model"))
    bigrams = write_hash_arrays(texts.mapInArrow(_bigram_counts, "key long, v0 int"), f"{folder}/bigrams", ["u4"], 0)

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _grouped_texts(batches):
            tokens = token_hashes(group)[0]
            times = _mapped(f"{folder}/bigrams", 1).find(bigram_hashes(tokens))[:, 0]
            keys, at = np.unique(tokens, return_inverse=True)
            before = np.roll(at, 1)
            columns = [np.bincount(at, minlength=len(keys)).astype(float), np.bincount(at, 1 / times, len(keys)),
                       *(np.bincount(before, which / times, len(keys)) for which in (times == 1, times == 2, times > 2))]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, columns)],
                                             names=["key", *(f"v{i}" for i in range(5))])

    schema = "key long, " + ", ".join(f"v{i} double" for i in range(5))
    words = write_hash_arrays(texts.mapInArrow(word_counts, schema), f"{folder}/words", ["f8"] * 5, 1)
    return BigramModel(folder, bigrams, words)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents where ``held_out`` (of doc_id and text) is false and score all.

    One row per input row: doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability by single words with one
    added to each count) and score (log10 probability by the model).  Null and empty texts
    are one end.  Rows where ``held_out`` is null are scored, not learned from.
    """
    texts = texts_of(docs).withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    model = train_bigram_model(texts.where("not held_out").select("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = model.tokens + model.size + 1
        for batch, group in _grouped_texts(batches):
            tokens, counts = token_hashes(group)
            seen, scores = model.score(tokens)
            starts = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(counts),
                 pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)), pa.array(np.full(len(counts), model.tokens)),
                 pa.array(np.add.reduceat(np.log10((seen + 1) / total), starts)), pa.array(np.add.reduceat(scores, starts))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double")


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document; a seventh of them is held out of its training."""
    return score_documents(read_documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
