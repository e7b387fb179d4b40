"""Reports over the stored tables against plain-Python brute force or their stated error bounds."""

import json
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sentiloom.functions.text import words
from sentiloom.operators import aspects, pages, store_reports
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.remote import page_outcome
from sentiloom.operators.sentiment import sample_reviews_per_label
from sentiloom.plans import queue_jobs
from sentiloom.plans import store_reports as st
from sentiloom.sources import tables

SCALES = ["sf0.01", "odd"]


def _rows(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def _lexicon(d):
    pol = defaultdict(set)
    for r in _rows(d, "sentiment_lexicon"):
        if r["term"] is None or r["polarity"] is None or not r["term"].strip():
            continue
        pol[unicodedata.normalize("NFC", r["term"].strip()).lower()].add(r["polarity"])
    return {k: next(iter(v)) for k, v in pol.items() if len(v) == 1}


def _label(text, lex):
    s = sum(lex.get(w, 0) for w in words(text))
    return "GOOD" if s > 0 else "BAD" if s < 0 else "NOMAL"


@pytest.mark.parametrize("scale", SCALES)
def test_page_reports(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    raw = _rows(d, "rating_pages")
    latest, bodies, last = {}, defaultdict(set), {}
    for r in raw:
        k = (r["shop_id"], r["item_id"], r["request_offset"])
        bodies[k].add(r["body"])
        if k not in latest or (r["fetched_at"], r["fetch_id"]) > (latest[k]["fetched_at"], latest[k]["fetch_id"]):
            latest[k] = r
        p = k[:2]
        last[p] = max(last.get(p, r["fetched_at"]), r["fetched_at"])
    report = defaultdict(lambda: [0, 0, 0, 0, 0])
    anomalies = set()
    by_product = defaultdict(list)
    for k, r in latest.items():
        status, n = page_outcome(r["body"])
        rep = report[k[:2]]
        rep[0] += 1
        rep[{"ok": 1, "empty": 2, "error": 3}[status]] += 1
        rep[4] += n if status == "ok" else 0
        by_product[k[:2]].append((k[2], status, n))
        if len(bodies[k]) > 1:
            anomalies.add((*k, "refetch_changed"))
    for p, seq in by_product.items():
        seq.sort()
        if seq[0][0] != 0:
            anomalies.add((*p, seq[0][0], "first_not_zero"))
        for (o0, s0, n0), (o1, _, _) in zip(seq, seq[1:]):
            if s0 == "ok" and o1 != o0 + n0:
                anomalies.add((*p, o1, "gap_or_overlap"))
    rp = tables.rating_pages(spark, d)
    got = {(r.shop_id, r.item_id): [r.n_pages, r.n_ok, r.n_empty, r.n_error, r.n_ratings, r.last_fetched_at]
           for r in pages.page_status_report(rp).collect()}
    want = {p: v + [last[p].replace(tzinfo=None)] for p, v in report.items()}
    assert got == want
    assert {tuple(r) for r in pages.page_offset_anomalies(rp).collect()} == anomalies
    per_shop = defaultdict(lambda: [0, 0, 0])
    cross = Counter()
    for r in raw:
        status = page_outcome(r["body"])[0]
        s = per_shop[r["shop_id"]]
        s[0] += 1
        s[1] += status == "error"
        s[2] += r["http_status"] != 200
        cross[(r["http_status"], status)] += 1
    got = {r.shop_id: [r.n_fetches, r.n_error, r.n_non_200, r.error_rate]
           for r in pages.fetch_error_rate_by_shop(rp).collect()}
    assert got == {k: v + [v[1] / v[0]] for k, v in per_shop.items()}
    assert {(r.http_status, r.status): r.n for r in pages.http_status_page_crosstab(rp).collect()} == dict(cross)


@pytest.mark.parametrize("scale", SCALES)
def test_aspect_lines_and_summary(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    lex = _lexicon(d)
    want, summary, by_shop = Counter(), defaultdict(Counter), defaultdict(Counter)
    for r in _rows(d, "product_reviews"):
        t = r["reviewText"]
        if t is None:
            continue
        for n, line in enumerate(re.split(r"\r\n|\n|\r", t)):
            if ":" not in line:
                continue
            head, rest = line.split(":", 1)
            if not head.strip():
                continue
            want[(r["shop_id"], r["item_id"], r["fetch_mode"], r["row_index"], n, head.strip(), rest.strip())] += 1
            key = unicodedata.normalize("NFC", head.strip()).lower()
            summary[key][_label(rest.strip(), lex)] += 1
            by_shop[(r["shop_id"], key)][_label(rest.strip(), lex)] += 1
    reviews = tables.product_reviews(spark, d)
    assert Counter(tuple(r) for r in aspects.split_aspect_lines(reviews).collect()) == want
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, d))
    got = {r.aspect_key: (r.n, r.n_good, r.n_neutral, r.n_bad)
           for r in aspects.aspect_sentiment_summary(reviews, scorer).collect()}
    assert got == {k: (sum(c.values()), c["GOOD"], c["NOMAL"], c["BAD"]) for k, c in summary.items()}
    got = {(r.shop_id, r.aspect_key): (r.n, r.n_good, r.n_neutral, r.n_bad)
           for r in aspects.aspect_value_sentiment_by_shop(reviews, scorer).collect()}
    assert got == {k: (sum(c.values()), c["GOOD"], c["NOMAL"], c["BAD"]) for k, c in by_shop.items()}


def _accented(t):
    nfd = unicodedata.normalize("NFD", t)
    return "đ" in nfd or "Đ" in nfd or any(unicodedata.category(c).startswith("M") for c in nfd)


@pytest.mark.parametrize("scale", SCALES)
def test_unaccented_share(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    per = defaultdict(lambda: [0, 0])
    for r in _rows(d, "product_reviews"):
        t = r["reviewText"]
        if t is None or not any(unicodedata.category(c).startswith("L") for c in t):
            continue
        per[r["shop_id"]][0] += 1
        per[r["shop_id"]][1] += not _accented(t)
    got = {r.shop_id: (r.n_texts, r.n_unaccented)
           for r in store_reports.unaccented_text_share(tables.product_reviews(spark, d)).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_sketches_within_stated_error(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    texts, lengths = defaultdict(list), defaultdict(list)
    for r in _rows(d, "product_reviews"):
        if r["reviewText"]:
            texts[r["shop_id"]].append(r["reviewText"])
            lengths[r["fetch_mode"]].append(len(r["reviewText"]))
    reviews = tables.product_reviews(spark, d)
    for r in store_reports.approx_distinct_texts_per_shop(reviews).collect():
        exact = len(set(texts[r.shop_id]))
        assert r.n_rows == len(texts[r.shop_id])
        assert abs(r.approx_distinct - exact) <= 0.05 * exact and r.approx_distinct <= r.n_rows
    for r in store_reports.approx_text_length_quantiles(reviews).collect():
        ls = lengths[r.fetch_mode]
        assert r.n == len(ls)
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert q in ls
            share = sum(1 for x in ls if x <= q) / len(ls)
            assert p - 0.01 <= share <= p + 0.01 or sum(1 for x in ls if x < q) / len(ls) <= p + 0.01


def test_sample_is_real_labelled_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    lex = _lexicon(d)
    rows = {(r["shop_id"], r["item_id"], r["fetch_mode"], r["row_index"], r["reviewText"])
            for r in _rows(d, "product_reviews") if r["reviewText"]}
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, d))
    reviews = tables.product_reviews(spark, d)
    got = sample_reviews_per_label(reviews, scorer, seed=11).collect()
    per = Counter(r.result for r in got)
    totals = Counter(_label(r[4], lex) for r in rows)
    assert all(per[k] == min(20, totals[k]) for k in totals)
    for r in got:
        assert (r.shop_id, r.item_id, r.fetch_mode, r.row_index, r.reviewText) in rows
        assert r.result == _label(r.reviewText, lex)
    again = sample_reviews_per_label(reviews, scorer, seed=11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_union_keeps_every_row(spark, data_root):
    d = f"{data_root}/sf0.01"
    n_pages = sum(page_outcome(r["body"])[1] for r in _rows(d, "rating_pages") if page_outcome(r["body"])[0] == "ok")
    out = st.run_union_reviews(spark, d)
    assert out.count() == len(_rows(d, "product_reviews")) + n_pages
    assert out.columns == ["shop_id", "item_id", "fetch_mode", "row_index", "reviewText", "rate", "orderId"]


def test_publish_round_trips_ids(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = {r["request_id"]: {"shop_id": r["shop_id"], "item_id": r["item_id"]} for r in _rows(d, "fetch_requests")}
    got = queue_jobs.run_publish_requests(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        assert "\n" not in r.value and json.loads(r.value) == want[r.request_id]


def _near_pairs(texts, t=0.8):
    sets = {x: frozenset(words(x)) for x in texts}
    sets = {x: s for x, s in sets.items() if len(s) >= 5}
    by_size = sorted(sets, key=lambda x: len(sets[x]))
    out = {}
    for i, a in enumerate(by_size):
        sa = sets[a]
        for b in by_size[i + 1:]:
            sb = sets[b]
            if len(sa) < t * len(sb) - 1e-9:
                break
            inter = len(sa & sb)
            j = inter / (len(sa) + len(sb) - inter)
            if j >= t:
                out[(min(a, b), max(a, b))] = j
    return out


def test_near_duplicates_on_stored_reviews(spark, data_root):
    from sentiloom.operators.similarity import approx_near_duplicate_texts, near_duplicate_review_pairs

    d = f"{data_root}/sf0.01"
    per_product, everything = defaultdict(set), set()
    for r in _rows(d, "product_reviews"):
        if r["reviewText"] is not None:
            per_product[(r["shop_id"], r["item_id"])].add(r["reviewText"])
            everything.add(r["reviewText"])
    want = {}
    for p, texts in per_product.items():
        for (a, b), j in _near_pairs(texts).items():
            want[(*p, a, b)] = j
    reviews = tables.product_reviews(spark, d)
    got = {(r.shop_id, r.item_id, r.text_a, r.text_b): r.jaccard for r in near_duplicate_review_pairs(reviews).collect()}
    assert want and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)

    truth = _near_pairs(everything)
    found = {(r.text_a, r.text_b): r.jaccard for r in approx_near_duplicate_texts(reviews).collect()}
    assert set(found) <= set(truth) and len(found) >= 0.9 * len(truth)
    assert all(abs(found[k] - truth[k]) < 1e-12 for k in found)


def _decode(value):
    try:
        doc = json.loads(value.strip())
    except ValueError:
        return None, None, "malformed"
    if not isinstance(doc, dict):
        return None, None, "malformed"

    def one(v):
        if isinstance(v, str) and v.strip():
            return v.strip()
        if isinstance(v, int) and not isinstance(v, bool):
            return str(v)
        return None

    s, i = one(doc.get("shop_id")), one(doc.get("item_id"))
    return s, i, None if s is not None and i is not None else "missing_id"


@pytest.mark.parametrize("scale", SCALES)
def test_decode_requests_row_by_row(spark, data_root, scale):
    from sentiloom.operators.requests import decode_requests

    d = f"{data_root}/{scale}"
    want = Counter((r["message_id"], r["redelivered"], *_decode(r["value"])) for r in _rows(d, "queue_messages"))
    got = Counter(tuple(r) for r in decode_requests(tables.queue_messages(spark, d)).collect())
    assert got == want
