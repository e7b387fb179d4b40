"""Token alignment against all pairs of byte ranges; all texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from sentiloom.llm.token_alignment import PieceTokenizer, align_tokenizers, default_pieces
from sentiloom.llm.tokens import default_tokenizer

TEXTS = [None, "", " ", "a", "two  spaces\n\n\ttab", "Xin chào các bạn, đẹp lắm! 😀👍🏽", "<|endoftext|> is text <s></s>", "▁ block", "naïvé é",
         "same words same words", "same words same words", "\x00 nul", "0123456789" * 3]


def plain(texts):
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(default_tokenizer()), PieceTokenizer(default_pieces())
    a_model.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def ranges(ids, token_bytes):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + len(token_bytes(i))))
        return out, b"".join(map(token_bytes, ids))

    docs = []
    for text in texts:
        sides = [ranges(a_model.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a_model.id_to_token(i))),
                 ranges(b_model.model.encode(text or ""), b_model.token_bytes.__getitem__)]
        same = text and all(joined == (" " + text).encode() for _, joined in sides)
        docs.append([r for r, _ in sides] if same else [[], []])
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in docs]
    count = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    for n, ((a, b), found) in enumerate(zip(docs, links)):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        yield (n, len(a), len(b), len(groups), len(found), sum(count[p] == most[p[1]] for p in found), sum(count[p] for p in found),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")


@pytest.mark.parametrize("frequent_pairs", [250_000, 20, 1])
def test_alignment_equals_all_pairs(spark, frequent_pairs):
    pick = random.Random(2)
    texts = [*TEXTS, *("".join(pick.choice("ab é\n.đx ") for _ in range(pick.randint(1, 80))) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "r", "p") for i, t in enumerate(texts)], "doc_id long, text string, row string, pairs string")
    assert sorted(map(tuple, align_tokenizers(docs, frequent_pairs=frequent_pairs).collect())) == list(plain(texts))


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []
