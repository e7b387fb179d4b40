import itertools
import random

from sentiloom.functions.text import words
from sentiloom.operators.similarity import approx_near_duplicate_texts, near_duplicate_review_pairs

# A made-up vocabulary and corpus of near-copied texts.
VOCAB = [f"từ{i}" for i in range(40)]


def _corpus(seed=3):
    rnd = random.Random(seed)
    rows = []
    for p in range(6):
        base = [rnd.sample(VOCAB, rnd.randint(4, 12)) for _ in range(8)]
        for b in base:
            rows.append(("1", str(p), " ".join(b)))
            rows.append(("1", str(p), " ".join(b + [rnd.choice(VOCAB)])))          # a word added
            rows.append(("1", str(p), " ".join(b[:-1]).upper()))                 # a word dropped, upper-cased
            rows.append(("1", str(p), " ".join(b)))                              # an exact repeat
    rows.append(("1", "0", None))
    return rows


def _brute(rows, by_product=True, t=0.8):
    out = {}
    groups = {}
    for s, i, text in rows:
        if text is None:
            continue
        groups.setdefault((s, i) if by_product else (), set()).add(text)
    for key, texts in groups.items():
        sets = {x: set(words(x)) for x in texts if len(set(words(x))) >= 5}
        for a, b in itertools.combinations(sorted(sets), 2):
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= t:
                out[(*key, a, b)] = j
    return out


def test_prefix_filter_pairs_equal_brute_force(spark):
    rows = _corpus()
    df = spark.createDataFrame(rows, "shop_id string, item_id string, reviewText string")
    got = {(r.shop_id, r.item_id, r.text_a, r.text_b): r.jaccard for r in near_duplicate_review_pairs(df).collect()}
    want = _brute(rows)
    assert want and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_lsh_pairs_are_true_and_recall_is_high(spark):
    rows = _corpus(5)
    df = spark.createDataFrame(rows, "shop_id string, item_id string, reviewText string")
    got = {(r.text_a, r.text_b): r.jaccard for r in approx_near_duplicate_texts(df).collect()}
    want = _brute(rows, by_product=False)
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)
