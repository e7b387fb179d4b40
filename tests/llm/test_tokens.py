"""Encoding by pieces and chunks, token files and packing, held against the tokenizer itself."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from sentiloom.llm.bpe import ChunkEncoder, encode_and_decode
from sentiloom.llm.packing import pack_documents
from sentiloom.llm.token_files import DirectCodes, read_token_files, write_token_files
from sentiloom.llm.tokens import PieceEncoder, default_tokenizer

#: Made-up fragments that stress the tokenizer's white space, punctuation and special-token rules.
PARTS = ["a", "b", " ", " ", "\n", "\t", ".", "é", "　", "\x85", "\x1c", "'s", "1", "<|endoftext|>", "\r", "ß", "漢", "😀",
         "\xa0", "_", "foo", "Bar", ",", "'", "!", "\\", "[", "don", "²", "½", "́", "word ", "the "]
ODD_TEXTS = [None, "", " ", "\n\n", "same text", "same text", "a  b\t", "x" * 5000, "word " * 3000, "été 漢字 😀 <|endoftext|> end"]


def made_up(n, longest, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return PieceEncoder(default_tokenizer(), max_pieces=2000)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, part string")


def test_pieces_give_the_ids_of_whole_texts(pieces):
    texts = made_up(20_000, 30)
    got = [ids for i in range(0, len(texts), 500) for ids in pieces.encode(texts[i:i + 500])]
    assert got == pieces.encode_whole(texts)


@pytest.mark.parametrize("bits", [1, 4, 11])
def test_chunks_give_the_ids_of_whole_texts(pieces, bits):
    texts = made_up(1500, 300, seed=bits)
    assert ChunkEncoder(pieces, bits).encode(texts + texts) == pieces.encode_whole(texts) * 2


def test_encode_and_decode_odd_rows(spark, pieces, odd_docs):
    texts = [t or "" for t in ODD_TEXTS]
    want = sorted((len(c) // 4, hashlib.sha256(c).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
                  for c, t in zip(pieces.encode_whole(texts), texts))
    rows = encode_and_decode(odd_docs).collect()
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows) == want
    assert encode_and_decode(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 511, 513, 4000])
def test_direct_codes_read_any_range(n):
    pick = np.random.default_rng(n)
    ids = (pick.integers(0, 1 << 32, n) >> pick.integers(0, 32, n)).astype(np.uint32)
    codes = DirectCodes.of(ids)
    for a, b in [(0, n), (n, n), *np.sort(pick.integers(0, n + 1, (200, 2)))]:
        assert (codes.read(int(a), int(b)) == ids[a:b]).all()


def test_token_files_round_trip(spark, pieces, odd_docs, tmp_dir):
    write_token_files(odd_docs, f"{tmp_dir}/tokens")
    rows = read_token_files(spark, f"{tmp_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 4, 5, 6, 7, 8, 9]
    start = 0
    for row in rows:
        ids = pieces.encode_whole([ODD_TEXTS[3 if row.doc_id is None else row.doc_id] or ""])[0] + b"\x02\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_packing_is_gapless_and_complete(spark, pieces, odd_docs):
    rows = pack_documents(odd_docs.repartition(3), length=64).orderBy("sequence_id", "offset").collect()
    at = 0
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at and r.offset + r.length <= 64 and len(r.ids) == 4 * r.length
        at += r.length
    texts = {}
    for r in sorted(rows, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).append(bytes(r.ids))
    got = sorted(b"".join(v) for v in texts.values())
    assert got == sorted(c + b"\x01\0\0\0" for c in pieces.encode_whole([t or "" for t in ODD_TEXTS]))
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_decoding_equals_the_tokenizers_own():
    own = PieceEncoder(default_tokenizer())
    draw = np.random.default_rng(5)
    size = own.tokenizer.get_vocab_size()
    cases = [[], [size - 1], list(range(size)), *(draw.integers(0, size, 40).tolist() for _ in range(500)),
             *(draw.integers(0, 256, 40).tolist() for _ in range(2000))]  # the first 256 ids are single bytes, mostly no text
    for ids in cases:
        assert own.decode(np.array(ids, "<u4").tobytes()) == own.tokenizer.decode(ids, skip_special_tokens=False)
