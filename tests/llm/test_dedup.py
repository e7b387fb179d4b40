"""Exact, near and line deduplication, held against brute force on small made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from sentiloom.llm.exact_dedup import exact_duplicates
from sentiloom.llm.minhash_dedup import BANDS, BAND_REGISTERS, band_keys, estimate, near_duplicates, registers, short
from sentiloom.llm.near_dedup import class_signatures, similar_groups
from sentiloom.llm.unit_dedup import remove_repeated_units

SCHEMA = "doc_id long, text string, key string, row string"


def table(spark, texts):
    """With columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "k", "r") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("id_bits", [64, 2])
def test_exact_duplicates(spark, id_bits):
    long = "".join(random.Random(4).choice("abcdefghij stu.") for _ in range(30_000))
    texts = [None, "", " \n", "a b", "ab ", "a  b", "abc", long, long + " ", long[:-1] + "?", long[:9000]]
    plain = ["".join((t or "").split()) for t in texts]
    rows = {r.doc_id: r for r in exact_duplicates(table(spark, texts), id_bits).collect()}
    for i, p in enumerate(plain):
        group = [j for j, q in enumerate(plain) if p == q]
        first = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (first, len(group), i == first)
    assert exact_duplicates(table(spark, texts).limit(0)).count() == 0


def brute_force(texts, words, threshold):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) * 100 >= threshold * 100 * len(sets[a] | sets[b]) - 1e-6 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def edited_texts(seed):
    """Groups of edited copies, from one word to two hundred; all made up for the test."""
    pick, texts = random.Random(seed), [None, "", " "]
    for size, copies in ((1, 2), (2, 3), (12, 30), (60, 100), (200, 40)):
        base = [f"{pick.choice('abcdefgh')}{pick.randint(0, 99)}" for _ in range(size)]
        for _ in range(copies):
            edited = list(base)
            for _ in range(pick.randint(0, 6)):
                at = pick.randrange(len(edited))
                edited[at:at + pick.randint(0, 2)] = [f"z{pick.randint(0, 40)}"]
            texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("slice_docs, words, threshold", [(8000, 3, 0.9), (30, 3, 0.9), (8000, 5, 0.8), (10, 5, 0.8)])
def test_similar_groups(spark, slice_docs, words, threshold):
    texts = edited_texts(slice_docs + words)
    rows = similar_groups(table(spark, texts), words, threshold, slice_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, words, threshold)


@pytest.mark.parametrize("slice_docs, band_docs", [(8000, 4000), (25, 10)])
def test_near_duplicates_by_registers(spark, slice_docs, band_docs):
    texts = edited_texts(1)
    rows = near_duplicates(table(spark, texts), slice_docs=slice_docs, band_docs=band_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 5, 0.85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_registers_estimate_similarity(size):
    found, shared_bands = [], 0
    for seed in range(200):
        drawn = np.random.default_rng(seed).integers(0, 2 ** 64, size, np.uint64)
        a, b = (registers(np.sort(s)) for s in (drawn[:size - size // 20], drawn[size // 10 - size // 20:]))  # 0.9 in common
        found.append(float(estimate(short(a), short(b))))
        shared_bands += bool(set(band_keys(a)) & set(band_keys(b)))
    assert len(a) == BANDS * BAND_REGISTERS and shared_bands == 200
    assert abs(np.mean(found) - 0.9) < 0.02


def test_linked_sets_of_very_different_sizes_share_a_signature():
    for seed in range(50):
        large = np.random.default_rng(seed).integers(0, 2 ** 64, 20, np.uint64)
        a, b = (set(class_signatures(np.sort(s), 0.5)) for s in (large, large[:10]))
        assert a & b


def test_linked_sets_share_one_of_few_signatures():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 9, 10, 30, 100, 290, 300, 700):
        for threshold in (0.8, 0.9):
            for kept in {int(np.ceil(threshold * size)), size}:  # the smallest partner that links, and one of equal size
                for _ in range(20):
                    common = int(np.ceil(threshold * (size + kept) / (1 + threshold) - 1e-9))
                    drawn = rng.integers(0, 2 ** 64, size + kept - common, np.uint64)
                    a, b = (set(class_signatures(np.sort(s), threshold)) for s in (drawn[:size], drawn[size - common:]))
                    assert a & b
    # A set of 300 elements and any partner of its band differ in 33 at most.
    assert len(class_signatures(np.sort(rng.integers(0, 2 ** 64, 300, np.uint64)), 0.9)) <= 34


def plain_removal(texts, min_words):
    """What is left of the texts: a unit stays where it comes first, and runs of repeats go."""
    seen, out = set(), []
    for text in texts:
        units = [u for line in (text or "").split("\n") for u in re.split(r"(?<=[.!?])\s+", line.strip()) if u.split()]
        repeat = []
        for u in units:
            name = tuple(u.lower().split())
            repeat.append(name in seen)
            seen.add(name)
        kept, k = [], 0
        while k < len(units):
            end = k
            while end < len(units) and repeat[end]:
                end += 1
            if sum(len(u.split()) for u in units[k:end]) < min_words:
                kept += units[k:end]
            kept += units[end:end + 1]
            k = end + 1
        out.append(" ".join(" ".join(kept).split()))
    return out


def test_remove_repeated_units(spark):
    pick = random.Random(9)
    sentences = [" ".join(pick.choice("abcdefgh") * 2 for _ in range(pick.randint(1, 6))) + pick.choice(".!?") for _ in range(60)]
    texts = [None, "", " \n ", *("".join(pick.choice(sentences).replace("a", pick.choice("aA")) + pick.choice([" ", "  ", "\n", " \n\n"]) for _ in range(pick.randint(1, 15))) for _ in range(80))]
    rows = {r.doc_id: r for r in remove_repeated_units(table(spark, texts), min_words=6).collect()}
    assert [" ".join(rows[i].text.split()) for i in range(len(texts))] == plain_removal(texts, 6)
    for i, r in rows.items():
        assert r.n_removed == len(r.removed) and all(s.keep_id <= i and s.start < s.past for s in r.removed)
        gone = "".join(texts[i][s.start:s.past] for s in r.removed)
        assert sorted("".join((gone + r.text).split())) == sorted("".join((texts[i] or "").split()))
    assert remove_repeated_units(table(spark, texts).limit(0)).count() == 0


def test_repeated_units_keep_layout(spark):
    shared = "one two three four"
    texts = [None, f"start\n{shared}\nend", f"{shared.upper()} ", f"x\n{shared}\n{shared}\ny", "short\nline", "short\nline"]
    rows = {r.doc_id: r for r in remove_repeated_units(table(spark, texts), min_words=4).collect()}
    assert [rows[i].text for i in range(6)] == ["", texts[1], "", "x\ny", texts[4], texts[5]]
    assert [(s.start, s.past, s.keep_id) for s in rows[3].removed] == [(2, 39, 1)]
