"""Settled votes, typical reviews and rebuilt product files against plain Python, and the draw of repeated rows."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from sentiloom.functions.text import words
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.pages import rebuilt_reviews
from sentiloom.operators.remote import page_outcome
from sentiloom.operators.sentiment import sample_reviews_per_label
from sentiloom.operators.typical_reviews import pick_typical_reviews
from sentiloom.plans import store_reports as st
from sentiloom.sources import tables
from sentiloom.sources.review_csv import scan_review_csv

SCALES = ["sf0.01", "odd"]
LABELS = ("GOOD", "NOMAL", "BAD")


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_settled_votes(spark, data_root, scale):
    folder, latest = f"{data_root}/{scale}", {}
    for v in sorted(_rows(folder, "label_votes"), key=lambda v: (v["voted_at"], v["vote_id"])):
        label = (v["label"] or "").strip().upper()
        if label in LABELS:
            latest[v["comment"], v["reader_id"]] = label
    by_text, by_reader = defaultdict(list), defaultdict(list)
    for (comment, reader), label in latest.items():
        by_text[comment].append((reader, label))
        by_reader[reader].append((comment, label))
    trust = dict.fromkeys(by_reader, 0.8)

    def settled():
        out = {}
        for comment, votes in by_text.items():
            p = {x: math.prod(trust[r] if v == x else (1 - trust[r]) / 2 for r, v in votes) for x in LABELS}
            out[comment] = {x: p[x] / sum(p.values()) for x in LABELS}
        return out

    change = 1
    while change > 1e-6:
        p = settled()
        new = {r: (4 + sum(p[c][x] for c, x in votes)) / (5 + len(votes)) for r, votes in by_reader.items()}
        change, trust = max(abs(new[r] - trust[r]) for r in new), new
    p, got = settled(), st.run_settle_label_votes(spark, folder).collect()
    assert len(got) == len(by_text) and {r.comment for r in got} == set(by_text)
    for r in got:
        label, best = max(p[r.comment].items(), key=lambda x: x[1])
        assert r.n_votes == len(by_text[r.comment]) and abs(r.probability - best) < 1e-6
        assert abs(best - 0.5) < 1e-6 or r.label == (label if best > 0.5 else None)


@pytest.mark.parametrize("scale", SCALES)
def test_typical_reviews(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, folder))
    polarity = {r.term_key: r.polarity for r in scorer.terms.collect()}
    groups = defaultdict(dict)
    for r in _rows(folder, "product_reviews"):
        if r["reviewText"]:
            found = words(r["reviewText"])
            score = sum(polarity.get(w, 0) for w in found)
            label = "GOOD" if score > 0 else "BAD" if score < 0 else "NOMAL"
            groups[r["shop_id"], r["item_id"], label][r["reviewText"]] = set(found)
    want = {}
    for key, texts in groups.items():
        users = Counter(w for found in texts.values() for w in found)
        ranked = [(-sum(users[w] for w in found) / len(found), t) for t, found in texts.items() if len(found) >= 5]
        if ranked:
            want[key] = (min(ranked)[1], -min(ranked)[0], len(texts))
    got = {(r.shop_id, r.item_id, r.result): (r.reviewText, r.support, r.n_texts)
           for r in st.run_pick_typical_reviews(spark, folder).collect()}
    assert got == want


def test_words_of_typical_reviews_are_not_shuffled(spark):
    reviews = spark.createDataFrame([("1", "2", "one two three four five")], "shop_id string, item_id string, reviewText string")
    lexicon = spark.createDataFrame([("one", 1, "en", datetime(2026, 1, 1))], tables.SENTIMENT_LEXICON)
    plan = pick_typical_reviews(reviews, LexiconScorer(lexicon))._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffled and not any("word#" in by for by in shuffled)


@pytest.mark.parametrize("scale", SCALES)
def test_rebuilt_reviews(spark, data_root, scale, monkeypatch):
    monkeypatch.setattr("sentiloom.operators.pages.PLACES_TOGETHER", 7)
    folder, best = f"{data_root}/{scale}", {}
    for page in _rows(folder, "rating_pages"):
        if page_outcome(page["body"])[0] != "ok":
            continue
        for pos, r in enumerate(json.loads(page["body"], parse_int=str, parse_float=str)["data"]["ratings"]):
            place = page["request_offset"] + pos
            key = (page["shop_id"], page["item_id"], r["orderid"], place if r["orderid"] is None else None)
            rank = (page["fetched_at"], page["fetch_id"], -place)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, place, r["comment"], r["rating"])
    products = defaultdict(list)
    for (shop, item, order, _), (_, place, comment, rate) in best.items():
        products[shop, item].append((place, order is not None, order or "", order, comment, rate))
    want = {(*key, i, r[4], r[5], r[3]) for key, rows in products.items()
            for i, r in enumerate(sorted(rows, key=lambda r: r[:3]))}
    got = [tuple(r) for r in rebuilt_reviews(tables.rating_pages(spark, folder)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_rebuilding_keeps_files_of_products_without_rows(spark, tmp_dir):
    # Pages made up for the test: the second fetch repeats an order at a wrong offset.
    def page(fetch_id, item, offset, *orders):
        ratings = [{"comment": f"{o} seen {fetch_id}", "rating": 5, "orderid": o} for o in orders]
        return (fetch_id, "1", item, offset, 200, json.dumps({"data": {"ratings": ratings}}), fetch_id)

    def stored(*rows):
        columns = "fetch_id long, shop_id string, item_id string, request_offset int, http_status int, body string, fetched_at long"
        return spark.createDataFrame(rows, columns)

    store = f"{tmp_dir}/store"
    st.rebuild_store_from_pages(stored(page(1, "a", 0, "7"), page(2, "b", 0, "8")), store)
    st.rebuild_store_from_pages(stored(page(3, "a", 0, "7", "9"), page(4, "a", 1, "9"), page(5, "b", 0)), store)
    assert {(r.item_id, r.row_index, r.reviewText) for r in scan_review_csv(spark, store).collect()} == {
        ("a", 0, "7 seen 3"), ("a", 1, "9 seen 4"), ("b", 0, "8 seen 2")}


def test_equal_rows_are_drawn_one_by_one(spark):
    scorer = LexiconScorer(spark.createDataFrame([("good", 1)], "term string, polarity int"))
    rows = [("1", "a", "paged", 0, "the same")] * 300 + [("1", "b", "paged", i, f"other {i}") for i in range(100)]
    reviews = spark.createDataFrame(rows, "shop_id string, item_id string, fetch_mode string, row_index long, reviewText string")
    drawn = [sum(r.item_id == "a" for r in sample_reviews_per_label(reviews, scorer, k=40, seed=s).collect()) for s in range(8)]
    assert 0.65 < sum(drawn) / (8 * 40) < 0.85 and 0 < min(drawn) and max(drawn) < 40 and len(set(drawn)) > 1
    everything = sample_reviews_per_label(reviews, scorer, k=1000).collect()
    assert Counter(tuple(r)[1:] for r in everything) == Counter(rows)
