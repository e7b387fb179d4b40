"""Personal data, fingerprints, toxicity and the language model on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sentiloom.llm import language_model
from sentiloom.llm.fingerprints import compare_with_edits, fingerprint_documents
from sentiloom.llm.private_data import BASE_KINDS, KINDS, find_private_data, find_spans, luhn, redact
from sentiloom.llm.toxicity import score_toxicity

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_spans_equal_plain_patterns():
    # made-up fragments that look like personal data
    parts = ["a", ".", "@", "1", "25", "0", "-", " ", "+", "(", ")", "4111111111111111", "é", "٣", "x@y.z", "1.2.3.4",
             "+1 (555) 010-2345", 'token = "ab12cd34"', "://", "http", "u:p@h.c", "%"]
    pick = random.Random(5)
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        want = sorted(((k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])),
                      key=lambda s: (s[1], KINDS.index(s[0])))
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == want, text


def test_redact_and_added_kinds(spark):
    text = 'see http://me:pw1@host.example and token = "ab12cd34", bye'  # made-up credentials
    assert redact(text, find_spans(text)) == 'see <url> and token = "<account>", bye'
    rows = find_private_data(spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")).collect()
    assert [r.spans for r in rows] == ["", "", ""]


def test_fingerprints_estimate_generalised_jaccard(spark):
    pick = random.Random(6)
    texts = [" ".join(f"w{int(pick.paretovariate(0.7)) % 400}" for _ in range(400)) for _ in range(60)] + [None, "", "one"]
    rows = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    errors = []
    for i, row in enumerate(rows[:60]):
        text, after = texts[i], texts[i + 1] or ""
        quarter = len(text) // 4
        a, b = Counter(text.split()), Counter((text[:len(text) - quarter] + after[:quarter]).split())
        errors.append(row.near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.08 and max(map(abs, errors)) < 0.3
    assert rows[60].fingerprint == "" and rows[60].near_next == 1.0
    prints = {r.doc_id: r.fingerprint for r in fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert prints == {r.doc_id: r.fingerprint for r in rows}


def test_all_columns_beside_edited_and_next_texts(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choice("ab é\n😀 ") for _ in range(pick.randint(0, 90))) for _ in range(40)] + ["", None, "one", "one"]
    ids = [i * i for i in range(len(texts))]
    rows = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    plain = [t or "" for t in texts]
    edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(plain, [*plain[1:], plain[0]])]
    prints = [{r.doc_id: r.fingerprint for r in fingerprint_documents(spark.createDataFrame(list(zip(ids, t)), "doc_id long, text string")).collect()}
              for t in (plain, edited)]

    def likeness(a, b):
        return sum(a[k:k + 4] == b[k:k + 4] for k in range(0, min(len(a), len(b)), 4)) * 4 / max(len(a), len(b)) if a or b else 1.0

    for k, i in enumerate(ids):
        own, other, following = prints[0][i], prints[1][i], prints[0][ids[(k + 1) % len(ids)]]
        assert tuple(rows[i]) == (i, len(plain[k]), hashlib.sha256(edited[k].encode()).hexdigest(), own, other, likeness(own, other), likeness(own, following))


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(7)
    insults, rows, labels = ["dolt", "twit", "oaf", "boor"], [], []
    for i in range(900):
        words, toxic = [f"w{pick.randint(0, 60)}" for _ in range(30)], i % 4 == 0
        if toxic:
            words[3:3] = pick.sample(insults, 2)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, known, F.col("doc_id") % 3 == 1).collect()}
    assert all(got[i].predicted == y for i, y in labels if i % 3 == 1)
    assert got[None].predicted == got[900].predicted == 0


def test_language_model_sums_to_one_and_beats_single_words(spark):
    texts = ["a b c a b", "b c", "a a a b", "", "d a b c d"]
    model = language_model.train_bigram_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    for before in ("a", "d", "unknown"):
        total = sum(10 ** model.score(language_model.token_hashes([f"{before} {w}"])[0])[1][1] for w in ("a", "b", "c", "d", "other", ""))
        assert abs(total - 1) < 1e-9
    docs = spark.createDataFrame([(i, "the cat sat on the mat " * 5) for i in range(20)] + [(20, None)], "doc_id long, text string")
    rows = language_model.score_documents(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == 21 and all(r.score > r.base_score for r in rows if r.doc_id != 20 and r.held_out)
