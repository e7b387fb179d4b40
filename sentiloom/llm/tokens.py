"""Encoding whole texts with a byte-level BPE tokenizer, remembering words already encoded.

The tokenizer first splits a text into pre-tokens and then merges bytes inside each one.
A single space or line feed between two characters that are not white space always starts
a new pre-token, and what precedes it has no influence on what follows.  So a text can be
cut there, the pieces encoded apart, and their ids joined: the result is exactly that of
the whole text.  Words recur all the time, so most pieces come from a dictionary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Splits before a lone space or line feed.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
TOKENIZER_FILE = "byte_bpe_50k.json"
#: New pieces are joined to texts of this many before the tokenizer sees them.
BLOCK_PIECES = 4096
#: A longer text is encoded in stretches of about this many characters.
STRETCH_CHARS = 1 << 16
GROUP_CHARS = 8_000_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class PieceEncoder:
    """Texts to ids, as bytes of little-endian unsigned 32-bit numbers.

    ``numbers`` maps a piece, without its leading space, to its place in ``begins`` and
    ``sizes``, which say where its ids lie in ``ids``.  The first piece of a text has no space
    in front, so its key gets one.  Place 0 stands for pieces that weren't cut safely.
    With more than ``max_pieces`` pieces the dictionary starts afresh.
    """

    def __init__(self, path: str, max_pieces: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_pieces = max_pieces
        self.token_bytes = _bytes_of_tokens(self.tokenizer)
        self.token_sizes = np.array([len(t) for t in self.token_bytes])
        self.marks = {mark: self._ids_of([mark])[0] for mark in ",.;:!?"}
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {"": 0}
        self.ids, self.begins, self.sizes = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Each text as the tokenizer alone encodes it."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, texts: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(self.encode_whole(texts)), "<u4")

    def decode(self, codes: bytes) -> str:
        """The text of some ids, as the tokenizer decodes them: special tokens are kept, bytes that are no text replaced."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(codes, "<u4").tolist())).decode("utf-8", "replace")

    def encode_plainly(self, text: str) -> bytes:
        """Without the dictionary, in stretches that end at safe cuts."""
        edges = [0]
        while cut := SAFE_CUT.search(text, edges[-1] + STRETCH_CHARS):
            edges.append(cut.start())
        return b"".join(self.encode_whole([text[a:b]])[0] for a, b in zip(edges, [*edges[1:], len(text)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode texts that fit in memory together.

        Arrow splits them and numbers the distinct pieces, so Python looks up each piece once.
        """
        if not texts:
            return []
        if len(self.numbers) > self.max_pieces:
            self._forget()
        lists = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        firsts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        pieces = lists.flatten()
        heads = [" " + h for h in pieces.take(pa.array(firsts)).to_pylist()]
        coded = pieces.dictionary_encode()
        keys = coded.dictionary.to_pylist()
        self._learn([k for k in keys if k not in self.numbers])
        self._learn_heads([h for h in dict.fromkeys(heads) if h not in self.numbers])

        places = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))[coded.indices.to_numpy()]
        places[firsts] = np.fromiter(map(self.numbers.__getitem__, heads), np.int64, len(heads))
        ids, past = self._gather(places)
        ends = np.append(past[firsts[1:] - 1], past[-1])
        ids = ids.astype("<u4", copy=False)
        out = [ids[a:b].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
        for i in np.flatnonzero(np.logical_or.reduceat(places == 0, firsts)):
            out[i] = self.encode_plainly(texts[i])
        return out

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some pieces in a row, and where each piece's ids end."""
        sizes = self.sizes[places]
        past = np.cumsum(sizes)
        return self.ids[np.arange(past[-1]) + np.repeat(self.begins[places] - past + sizes, sizes)], past

    def _add(self, keys: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.numbers.update(zip(keys, range(len(self.sizes), len(self.sizes) + len(keys))))
        self.begins = np.append(self.begins, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)

    def _learn(self, keys: list[str]) -> None:
        """Find the ids of new pieces; a word takes them from itself without the mark behind it."""
        marked = [k for k in keys if k[-1] in self.marks and k.isascii() and k[:-1].isalpha()]
        apart = set(marked)
        whole = []
        for k in keys:
            if k.isalpha() or _plain(k):
                if k not in apart:
                    whole.append(k)
            else:
                self.numbers[k] = 0
        stems = [k[:-1] for k in marked]
        whole = list(dict.fromkeys([*whole, *(s for s in stems if s not in self.numbers)]))
        if whole:
            # Every piece begins at a safe cut, so they can be encoded as one text and told apart by their bytes.
            blocks = [(" " + " ".join(whole[i:i + BLOCK_PIECES])).replace(" \n", "\n") for i in range(0, len(whole), BLOCK_PIECES)]
            ids = self._ids_of(blocks)
            lengths = pc.binary_length(pa.array(whole, pa.large_string())).to_numpy() + np.array([k[0] != "\n" for k in whole])
            past = np.searchsorted(np.cumsum(self.token_sizes[ids]), np.cumsum(lengths)) + 1
            self._add(whole, ids, np.diff(past, prepend=0))
        if marked:
            ids, past = self._gather(np.array([self.numbers[s] for s in stems]))
            self._add(marked, np.insert(ids, past, [self.marks[k[-1]] for k in marked]), np.diff(past, prepend=0) + 1)

    def _learn_heads(self, heads: list[str]) -> None:
        """The same for pieces at the very beginning of a text."""
        plain = [h for h in heads if h == " " or _plain(h[1:])]  # a lone space: the text is empty or begins with a safe cut
        self.numbers.update((h, 0) for h in heads)
        codes = self.encode_whole([h[1:] for h in plain])
        self._add(plain, np.frombuffer(b"".join(codes), "<u4"), np.array([len(c) // 4 for c in codes], np.int64))


def _bytes_of_tokens(tokenizer) -> list[bytes]:
    """What each token of a byte-level vocabulary stands for.

    Such vocabularies write a byte as the Latin-1 character of that number where it is visible;
    the others take the characters from number 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def _plain(key: str) -> bool:
    """Whether white space stands only where the text was cut, so that both cuts were safe."""
    body = key[1:] if key[:1] in (" ", "\n") else key
    return bool(body) and not body[0].isspace() and not body[-1].isspace()


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    return PieceEncoder(path)


def grouped(texts: Iterable[str | None], limit: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Texts in groups of about ``limit`` characters; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encoded_batches(batches: Iterator[pa.RecordBatch], path: str,
                    end_id: int) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids of documents and their encoded texts with ``end_id`` appended, in small groups."""
    own = encoder(path)
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        ids, at = batch.column("doc_id").to_pylist(), 0
        column = batch.column("text")
        for group in grouped(x.as_py() for x in column):
            yield ids[at:at + len(group)], [x + end for x in own.encode(group)]
            at += len(group)


def tokenized(texts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each text's ids, its partition, and how many ids precede it in that partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for ids, codes in encoded_batches(batches, tokenizer_path, end_id):
            counts = np.fromiter((len(c) // 4 for c in codes), np.int64, len(codes))
            starts = seen + np.cumsum(counts) - counts
            seen += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(codes, pa.binary()), pa.array(counts),
                 pa.array(np.full(len(codes), part, np.int64)), pa.array(starts)],
                names=["doc_id", "ids", "n_tokens", "part", "local_start"])

    return texts.mapInArrow(run, "doc_id long, ids binary, n_tokens long, part long, local_start long")
