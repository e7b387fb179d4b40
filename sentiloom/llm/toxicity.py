"""Toxicity scores from weak supervision.

Many weak voters look at a text: groups of words that labelled toxic texts use far more
often than clean ones, and patterns such as shouting.  A generative label model works out
from the votes on all documents how often each voter speaks up on toxic and on clean texts
and which voters repeat each other, and gives every combination of votes a probability of
being toxic.  A linear classifier is then trained on those probabilities and scores texts.

Labels come in only for choosing words and as a prior of the label model, from a bounded
sample of at most ``max_rows`` labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, row_key, stored, texts_of

MAX_ROWS = 40_000
#: The words are dealt to this many voters in turn, the strongest first.
WORD_VOTERS = 12
#: A word needs this much evidence: its toxic texts times its log odds of being in one.
LEAST_EVIDENCE = 20
PATTERNS = ("shouting", "symbols", "repeated_marks", "few_words")
SCORE_FOR_TOXIC = 0.7
#: ASCII letters in lower case, anything else in ASCII as a space; other characters stay.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 if b < 128 else b for b in range(128)) + bytes(range(128, 256))


def words_in(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


def pattern_votes(text: str, words: list[bytes], distinct: int) -> int:
    """A bit for each of ``PATTERNS``."""
    upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = sum(map(text.count, "!?*#$%&@"))
    return ((2 * upper > len(text)) | (10 * marks > len(text)) << 1 | ("!!" in text or "??" in text) << 2
            | (3 * distinct < len(words)) << 3)


def bits(numbers: np.ndarray) -> np.ndarray:
    """The votes of all voters, a row for each text."""
    return (numbers[:, None] >> np.arange(WORD_VOTERS + len(PATTERNS)) & 1).astype(float)


def features(votes: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Who voted, how many chosen words occur (up to five), whether any does, and a constant."""
    return np.hstack([bits(votes), np.stack([np.minimum(hits, 5), hits > 0, np.ones(len(hits))], axis=1)])


def choose_words(sample: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """All words of ``sample`` (text, toxic) with enough evidence for toxic texts; the size of the sample bounds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(w, y) for t, y in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) for w in set(words_in(t))]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.int32())],
                                             names=["word", "toxic"])

    counts = sample.mapInArrow(run, "word binary, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
    odds = F.log((F.col("n1") + 0.5) / (toxic + 1)) - F.log((F.col("n0") + 0.5) / (clean + 1))
    evidence = F.col("n1") * odds
    best = counts.where((odds > 2) & (evidence >= LEAST_EVIDENCE)).orderBy(evidence.desc(), "word")
    return [bytes(r.word) for r in best.collect()]


def label_model(votes: np.ndarray, counts: np.ndarray, known_votes: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each combination of votes means a toxic text.

    ``votes`` and ``counts`` describe all documents.  Expectation maximisation estimates each
    voter's rates on toxic and clean texts, with the labelled votes as a prior.  Voters that
    agree within a class more than chance explains share their weight.
    """
    prior = np.stack([known_votes[known == k].sum(axis=0) + (0.5 if k else 0.05) for k in (0, 1)])
    sizes = np.array([(known == k).sum() + 1.0 for k in (0, 1)])
    share, rates, weight = sizes[1] / sizes.sum(), prior / sizes[:, None], np.ones(votes.shape[1])
    for step in range(rounds):
        rates = np.clip(rates, 1e-6, 1 - 1e-6)
        fit = votes * np.log(rates[1] / rates[0]) + (1 - votes) * np.log((1 - rates[1]) / (1 - rates[0]))
        toxic = 1 / (1 + np.exp(-np.clip(fit @ weight + np.log(share / (1 - share)), -50, 50)))
        mass = np.stack([counts * (1 - toxic), counts * toxic])
        rates = (mass @ votes + prior) / (mass.sum(axis=1) + sizes)[:, None]
        share = (mass[1].sum() + sizes[1]) / (mass.sum() + sizes.sum())
        if step == rounds // 2:
            extra = np.zeros((len(weight), len(weight)))
            for m, r in zip(mass, rates):
                apart = votes - r
                cov = (apart * m[:, None]).T @ apart / max(m.sum(), 1)
                scale = np.sqrt(np.outer(np.diag(cov), np.diag(cov))) + 1e-9
                spoken = m.sum() * r / np.maximum(mass.sum(axis=0) @ votes, 1e-9)  # how much of a voter's say falls in this class
                extra += spoken[:, None] * cov / scale
            np.fill_diagonal(extra, 0)
            weight = 1 / (1 + np.where(extra > 0.2, extra, 0).sum(axis=1))
    return toxic


def train_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def measured(texts: DataFrame, words: list[bytes]) -> DataFrame:
    """The votes on every text as a bit set, and how many chosen words it has; other columns stay."""
    others = [c for c in texts.columns if c != "text"]
    voter = {w: 1 << i % WORD_VOTERS for i, w in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, hits = [], []
            for text in batch.column("text"):
                text = text.as_py()
                found = words_in(text)
                distinct = set(found)
                chosen = distinct & voter.keys()
                vote = pattern_votes(text, found, len(distinct)) << WORD_VOTERS
                for w in chosen:
                    vote |= voter[w]
                votes.append(vote)
                hits.append(len(chosen))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(votes, pa.int64()), pa.array(hits, pa.int64())],
                                             names=[*others, "votes", "hits"])

    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*others, "votes", "hits"]))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, max_rows: int = MAX_ROWS,
                   with_keys: bool = False) -> DataFrame:
    """One row per input row: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7).

    ``labels`` has doc_id and toxic; rows with nulls, and those where ``held_out`` (of doc_id)
    is true, are never learned from.  Null and empty texts are scored as texts without words.
    Without any usable label, every score is that of a text without votes.
    ``with_keys`` adds each row's ``row_key``.
    """
    texts, keys = texts_of(docs), ["row_key"] if with_keys else []
    usable = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    picked = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for k in (0, 1)]
    known = F.broadcast(picked[0].unionByName(picked[1]))  # at most max_rows pairs of numbers
    sample = stored(texts.join(known, "doc_id"), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    words = choose_words(sample, sizes.get(1, 0), sizes.get(0, 0))

    facts = stored(measured(texts.withColumn("row_key", row_key(texts)) if with_keys else texts, words), "toxicity-votes")
    ballots = facts.groupBy("votes").count().toPandas()  # at most 2 ** 16 combinations
    learned = facts.join(known, "doc_id").select("votes", "hits", "toxic").toPandas()  # about max_rows rows
    toxic = label_model(bits(ballots["votes"].to_numpy()), ballots["count"].to_numpy(float),
                        bits(learned["votes"].to_numpy()), learned["toxic"].to_numpy())
    target = learned["votes"].map(dict(zip(ballots["votes"], toxic))).to_numpy(float)
    weights = train_linear(features(learned["votes"].to_numpy(), learned["hits"].to_numpy()), target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("votes").to_numpy(), batch.column("hits").to_numpy())
            scores = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ["doc_id", *keys]), pa.array(scores), pa.array((scores >= SCORE_FOR_TOXIC).astype(np.int32))],
                names=["doc_id", *keys, "score", "predicted"])

    return facts.mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *keys]) + ", score double, predicted int").select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score", "predicted", *keys)


def third_held_out() -> Column:
    """The documents kept apart to measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return score_toxicity(read_documents(spark, data_dir), labels, third_held_out())
