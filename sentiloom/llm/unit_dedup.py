"""Removing lines and sentences that repeat across a corpus.

Texts are cut into units: lines, and sentences inside them.  Units compare in lower case and without regard to
white space.  Of equal units the first one stays: the one in the text with the smallest doc_id, and there the first.
All others are repeats.  A run of repeats next to each other is removed once it has ``min_words`` words, so
single greetings, headings and short answers stay.

Only digests of units are grouped and joined.  Texts move once, to meet the list of their repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, sieved, stored, texts_of

MIN_WORDS = 20
#: What stands between units: white space behind the end of a sentence, or with a line feed in it.
BREAK = re.compile(r"(?<=[.!?…])\s+|\s*\n\s*")
UNIT = ["d1", "d2"]


def units_of(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """First and past character of each unit that has words, and its words in lower case."""
    at = 0
    for gap in [*(m.span() for m in BREAK.finditer(text)), (len(text), len(text))]:
        if words := text[at:gap[0]].lower().split():
            yield at, gap[0], words
        at = gap[1]


def cut_out(text: str, repeats: dict[int, int | None], min_words: int) -> tuple[list[dict], str]:
    """The removed spans in characters, and the text without them.

    ``repeats`` names for each repeated unit, by its place, the doc_id that keeps it.  Of the white space on both
    sides of a run, the side with more line feeds stays.
    """
    removed, left, at, run = [], [], 0, []

    def close() -> None:
        nonlocal at
        if sum(words for *_, words, _ in run) >= min_words:
            start, past = run[0][0], run[-1][1]
            before = len(text[:start].rstrip())
            after = len(text) - len(text[past:].lstrip())
            for first, end, _, keep_id in run:
                if removed and removed[-1]["past"] >= run[0][0] and removed[-1]["keep_id"] == keep_id:
                    removed[-1]["past"] = end
                else:
                    removed.append({"start": first, "past": end, "keep_id": keep_id})
            if before and text.count("\n", past, after) > text.count("\n", before, start):
                left.append(text[at:before])
                at = past
            else:
                left.append(text[at:start])
                at = after
        run.clear()

    for place, (start, past, words) in enumerate(units_of(text)):
        if place in repeats:
            run.append((start, past, len(words), repeats[place]))
        elif run:
            close()
    close()
    return removed, "".join([*left, text[at:]])


def remove_repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per input row: doc_id, n_removed, removed (start, past, keep_id) and the text that is left.

    Offsets count characters of the original text.  ``keep_id`` is the document that keeps the unit; neighbouring
    units with one keep_id are one span.  Null and empty texts stay empty.  Null ids rank last.  Rows that repeat both
    id and text count as one text, so they keep the same units.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            found = [[xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")) for *_, words in units_of(t.as_py())] for t in batch.column("text")]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            digests = np.frombuffer(b"".join(d for ds in found for d in ds), np.int64).reshape(-1, 2)
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            rows = pa.array(np.repeat(np.arange(len(found)), counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("key").take(rows), pa.array(places),
                                              pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy())], names=["doc_id", "key", "place", *UNIT])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("past", pa.int64()), ("keep_id", pa.int64())]))
        for batch in batches:
            done = [cut_out(t.as_py(), {u["place"]: u["keep_id"] for u in r.as_py() or ()}, min_words) for t, r in zip(batch.column("text"), batch.column("repeats"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(r) for r, _ in done], pa.int64()), pa.array([r for r, _ in done], span),
                 pa.array([t for _, t in done], pa.string())], names=["doc_id", "n_removed", "removed", "text"])

    texts = texts_of(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    places = stored(texts.mapInArrow(units, "doc_id long, key long, place long, d1 long, d2 long"), "units")
    repeated = stored(places.groupBy(*UNIT).count().where("count > 1").select(*UNIT), "repeated-units")
    shared = stored(sieved(places, "d1", repeated).join(repeated, UNIT), "shared-units")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "place")
    firsts = shared.groupBy(*UNIT).agg(F.min(order).alias("first"))
    repeats = (shared.join(firsts, UNIT).where((F.col("key") != F.col("first.key")) | (F.col("place") != F.col("first.place")))
               .select("key", "place", F.col("first.doc_id").alias("keep_id")).distinct()
               .groupBy("key").agg(F.collect_list(F.struct("place", "keep_id")).alias("repeats")))
    return texts.join(repeats, "key", "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, "doc_id long, n_removed long, removed array<struct<start: long, past: long, keep_id: long>>, text string")


def run_remove_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one already has."""
    return remove_repeated_units(read_documents(spark, data_dir))
