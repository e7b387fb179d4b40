"""Token files with directly addressable codes.

An id is split into bytes, lowest first.  Level 0 holds the first byte of every id; an id
that needs another byte has a set bit in the level's bitmap and its next byte in the level
above.  A directory with the set bits before every block of 512 turns a position in one
level into the position in the next, so any token can be read without decoding others.

The codes are stored as rows of Parquet files, one row for a segment of whole documents in
ascending order of their ids.  Any file system that Spark can write will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sentiloom.llm.common import read_documents, texts_of, with_global_start
from sentiloom.llm.tokens import default_tokenizer, encoded_batches
from sentiloom.session import new_work_dir

END_ID = 2
SEGMENT_TOKENS = 1 << 18
BLOCK = 512
SEGMENT_SCHEMA = ("part long, local_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                  "levels array<binary>, bitmaps array<binary>, ranks array<binary>")
_ARROW = pa.schema([("part", pa.int64()), ("local_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("levels", pa.list_(pa.binary())), ("bitmaps", pa.list_(pa.binary())),
                    ("ranks", pa.list_(pa.binary()))])


@dataclass
class DirectCodes:
    """The levels of one segment; ``levels``, ``bitmaps`` and ``ranks`` hold plain bytes."""

    levels: list[bytes]
    bitmaps: list[bytes]
    ranks: list[bytes]

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        out, rest = cls([], [], []), ids.astype(np.uint32)
        while True:
            out.levels.append((rest & 0xFF).astype(np.uint8).tobytes())
            more = rest > 0xFF
            if not more.any():
                return out
            ends = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32)
            out.ranks.append((np.cumsum(ends, dtype="<u4") - ends).astype("<u4").tobytes())
            out.bitmaps.append(np.packbits(more, bitorder="little").tobytes())
            rest = rest[more] >> 8

    def read(self, first: int, past: int) -> np.ndarray:
        """The ids at positions from ``first`` up to ``past``."""
        if past <= first:
            return np.zeros(0, np.uint32)
        ids = np.frombuffer(self.levels[0], np.uint8)[first:past].astype(np.uint32)
        at = np.arange(past - first)
        for k, bitmap in enumerate(self.bitmaps):
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8, past // 8 + 1 - first // 8 if past % 8 else past // 8 - first // 8,
                                               first // 8), bitorder="little")[first % 8:][:past - first]
            block = first // BLOCK
            inside = np.frombuffer(bitmap, np.uint8, first // 8 + (first % 8 > 0) - block * BLOCK // 8, block * BLOCK // 8)
            before = int(np.unpackbits(inside, bitorder="little")[:first - block * BLOCK].sum())
            first = int(np.frombuffer(self.ranks[k], "<u4")[block]) + before
            at = at[bits.astype(bool)]
            past = first + len(at)
            if not len(at):
                break
            ids[at] |= np.frombuffer(self.levels[k + 1], np.uint8)[first:past].astype(np.uint32) << np.uint32(8 * (k + 1))
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write the ids, in ascending order of doc_id, as token files to ``path``.

    Null and empty texts are one end token; null ids come first; repeated rows are all kept.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        codes: list[bytes] = []
        size = 0

        def segment() -> pa.RecordBatch:
            made = DirectCodes.of(np.frombuffer(b"".join(codes), "<u4"))
            row = {"part": part, "local_start": seen, "n_tokens": size, "doc_ids": list(doc_ids),
                   "doc_tokens": [len(c) // 4 for c in codes], "levels": made.levels,
                   "bitmaps": made.bitmaps, "ranks": made.ranks}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for ids, group in encoded_batches(batches, tokenizer_path, end_id):
            for doc_id, code in zip(ids, group):
                if codes and size + len(code) // 4 > SEGMENT_TOKENS:
                    yield segment()
                    seen, size = seen + size, 0
                    doc_ids.clear()
                    codes.clear()
                doc_ids.append(doc_id)
                codes.append(code)
                size += len(code) // 4
        if codes:
            yield segment()

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: doc_id, start (ids before it in all files), n_tokens, and the crc32 of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = DirectCodes(row["levels"], row["bitmaps"], row["ranks"]).read(0, row["n_tokens"]).astype("<u4")
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(counts), row["part"])),
                     pa.array(row["local_start"] + ends - counts), pa.array(counts), pa.array(crcs, pa.int64())],
                    names=["doc_id", "part", "local_start", "n_tokens", "ids_crc32"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    found = segments.mapInArrow(run, "doc_id long, part long, local_start long, n_tokens long, ids_crc32 long")
    totals = segments.select("part", "n_tokens")
    return with_global_start(found, "n_tokens", totals).select("doc_id", "start", "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path)
