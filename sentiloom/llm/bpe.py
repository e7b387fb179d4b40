"""Encoding a corpus once per distinct passage, and decoding it.

A rolling hash over the text's bytes picks the cuts, so a passage that two documents share
is cut into the same chunks in both.  Documents go to the task named by the smallest hash
among their chunks; copies and documents with much in common therefore meet, and a task
encodes each chunk once.

Ids next to a cut can differ from those of the whole text.  Each join is therefore encoded
again from the last place in the left chunk to the first place in the right one where the
tokenizer starts afresh whatever stands around it.  There both encodings agree exactly; a
chunk without such a place joins the next repair whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.common import read_documents, texts_of
from sentiloom.llm.tokens import SAFE_CUT, PieceEncoder, default_tokenizer, encoder, grouped

#: A cut where this many low bits of the rolling hash are zero: a chunk has 2,048 bytes on average.
CUT_BITS = 11
_SPREAD = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, a hash of the 16 bytes that end there."""
    h = _SPREAD[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint32(step)
    return h


def cut_text(text: str, bits: int = CUT_BITS) -> tuple[list[str], int]:
    """The text's chunks, and the smallest hash at a cut (-1 without a cut)."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    if len(data) < 32:
        return [text], -1
    h = rolling_hash(data)
    ends = np.flatnonzero((h & np.uint32((1 << bits) - 1)) == 0)
    ends = ends[(ends >= 16) & (ends < len(data) - 1)]
    ends = ends[(data[ends + 1] & 0xC0) != 0x80]  # never inside a character
    if not len(ends):
        return [text], -1
    edges = [0, *(ends + 1).tolist(), len(raw)]
    return [raw[a:b].decode("utf-8", "surrogatepass") for a, b in zip(edges, edges[1:])], int(h[ends].min())


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers up to ``max_chars`` characters of chunks."""

    def __init__(self, pieces: PieceEncoder, bits: int = CUT_BITS, max_chars: int = 30_000_000):
        self.pieces, self.bits, self.max_chars = pieces, bits, max_chars
        self.known: dict[str, tuple[str, bytes, str]] = {}
        self.chars = 0

    def _learn(self, chunks: list[str]) -> None:
        """Keep each chunk as the text before its first safe place, the ids up to the last, and the rest."""
        parts = []
        for chunk in chunks:
            first = SAFE_CUT.search(chunk)
            if not first:
                parts.append((chunk, None, ""))
                continue
            last = max(_last_safe(chunk), first.start())
            parts.append((chunk[:first.start()], chunk[first.start():last], chunk[last:]))
        inner = iter(self.pieces.encode([p[1] for p in parts if p[1]]))
        for chunk, (head, body, tail) in zip(chunks, parts):
            self.known[chunk] = (head, None if body is None else next(inner) if body else b"", tail)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.chars > self.max_chars:
            self.known.clear()
            self.chars = 0
        cut = [cut_text(t, self.bits)[0] for t in texts]
        new = list(dict.fromkeys(c for chunks in cut for c in chunks if c not in self.known))
        self.chars += sum(map(len, new))
        self._learn(new)
        joins: list[str] = []
        plans: list[list[bytes | None]] = []
        for chunks in cut:
            plan, open_text = [], ""
            for chunk in chunks:
                head, body, tail = self.known[chunk]
                open_text += head
                if body is not None:
                    joins.append(open_text)
                    plan += [None, body]
                    open_text = tail
            joins.append(open_text)
            plans.append([*plan, None])
        repaired = iter(self.pieces.encode(joins))
        return [b"".join(next(repaired) if p is None else p for p in plan) for plan in plans]


def _last_safe(chunk: str) -> int:
    """The last place in the chunk where the tokenizer starts afresh, or 0."""
    end = len(chunk) - 1
    while end > 0:
        at = max(chunk.rfind(" ", 1, end), chunk.rfind("\n", 1, end))
        if at < 1 or (not chunk[at - 1].isspace() and not chunk[at + 1].isspace()):
            return max(at, 0)
        end = at
    return 0


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None, with_ids: bool = True) -> DataFrame:
    """Each document's ids, exactly those of its whole text, and the text decoded from them.

    One row per input row: doc_id, n_tokens, ids_sha256, decoded_sha256 and, with
    ``with_ids``, ids and decoded.  Null and empty texts have no ids.
    """
    path = tokenizer_path or default_tokenizer()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            bins = [m if (m := cut_text(t.as_py())[1]) >= 0 else hash(i) & 0xFFFFFFFF
                    for i, t in zip(ids, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(bins, pa.int64())],
                                             names=["doc_id", "text", "bin"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        chunks = ChunkEncoder(own)
        for batch in batches:
            ids, at = batch.column("doc_id"), 0
            for group in grouped(x.as_py() for x in batch.column("text")):
                codes = chunks.encode(group)
                texts = [own.decode(c) for c in codes]
                cols = [ids.slice(at, len(group)), pa.array([len(c) // 4 for c in codes], pa.int64()),
                        pa.array([hashlib.sha256(c).hexdigest() for c in codes]),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    cols, names = [*cols, pa.array(codes, pa.binary()), pa.array(texts)], [*names, "ids", "decoded"]
                yield pa.RecordBatch.from_arrays(cols, names=names)
                at += len(group)

    met = texts_of(docs).mapInArrow(meet, "doc_id long, text string, bin long").hint("rebalance", "bin")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return met.mapInArrow(run, schema + (", ids binary, decoded string" if with_ids else ""))


def run_encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    return encode_and_decode(read_documents(spark, data_dir), with_ids=False)
