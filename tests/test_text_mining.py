"""Campaigns, restored diacritics and compound words against plain Python over the stored reviews."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex

from sentiloom.functions.diacritics import bare, is_accented
from sentiloom.functions.text import fold, words
from sentiloom.operators.diacritics import restore_diacritics
from sentiloom.operators.vocabulary import find_compound_words
from sentiloom.sources import tables

SCHEMA = "shop_id string, item_id string, fetch_mode string, row_index long, reviewText string"


def plain_campaigns(rows, threshold=0.8, min_words=5):
    places = {}
    for r in rows:
        if r.reviewText is not None and len(set(words(r.reviewText))) >= min_words:
            places.setdefault(r.reviewText, set()).add((r.shop_id, r.item_id))
    sets = {t: frozenset(words(t)) for t in places}
    root = {t: t for t in places}

    def top(t):
        while root[t] != t:
            t = root[t]
        return t

    for a, b in combinations(sorted(places), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small >= threshold * large and len(sets[a] & sets[b]) * 10 >= threshold * 10 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    groups = {}
    for t in places:
        groups.setdefault(top(t), []).append(t)
    found = set()
    for texts in groups.values():
        products = set().union(*(places[t] for t in texts))
        if len(products) > 1:
            found.add((min(texts), len(texts), len(products), len({s for s, _ in products})))
    return found


def plain_restored(rows):
    rows = [r for r in rows if regex.search(r"\p{L}", r.reviewText or "")]
    count = Counter(w for r in rows if is_accented(r.reviewText) for w in words(r.reviewText))
    best = {}
    for w, n in count.items():
        best[bare(w)] = min(best.get(bare(w), (0, "")), (-n, w))
    for r in rows:
        if not is_accented(r.reviewText):
            yield (r.shop_id, r.item_id, r.fetch_mode, r.row_index, r.reviewText,
                   regex.sub(r"[\p{L}\p{M}\p{N}]+", lambda m: best.get(m[0], (0, m[0]))[1], fold(r.reviewText)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_diacritics(spark, data_root, folder):
    reviews = tables.product_reviews(spark, f"{data_root}/{folder}")
    want = list(plain_restored(reviews.collect()))
    assert want and Counter(map(tuple, restore_diacritics(reviews).collect())) == Counter(want)


def test_everything_between_words_stays(spark):
    texts = ["đẹp Đẹp dep, đúng", "DEP,\r\n  dep!\t(dung) 5* xyz "]
    df = spark.createDataFrame([("1", "1", "paged", i, t) for i, t in enumerate(texts)], SCHEMA)
    assert [r.restored_text for r in restore_diacritics(df).collect()] == ["đẹp,\r\n  đẹp!\t(đúng) 5* xyz "]


def plain_compounds(rows, min_pairs=5, min_lift=10):
    single, pairs = Counter(), Counter()
    for t in {r.reviewText for r in rows if r.reviewText is not None}:
        found = list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", fold(t)))
        single.update(m[0] for m in found)
        pairs.update((a[0], b[0]) for a, b in pairwise(found) if fold(t)[a.end():b.start()].isspace())
    total = sum(single.values())
    lifts = {(a, b): n * total / (single[a] * single[b]) for (a, b), n in pairs.items() if n >= min_pairs}
    return {(a, b): (pairs[a, b], single[a], single[b], lift) for (a, b), lift in lifts.items() if lift >= min_lift}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compound_words(spark, data_root, folder):
    reviews = tables.product_reviews(spark, f"{data_root}/{folder}")
    want = plain_compounds(reviews.collect())
    got = {(r.first, r.second): tuple(r)[2:] for r in find_compound_words(reviews).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
