"""Page queries over the stored tables against plain-Python brute force."""

import json

import pyarrow.parquet as pq
import pytest

from sentiloom.operators import pages
from sentiloom.operators.remote import page_outcome
from sentiloom.sources import tables


def _raw(path):
    return pq.read_table(f"{path}/rating_pages.parquet").to_pylist()


def _latest(raw):
    best = {}
    for r in raw:
        k = (r["shop_id"], r["item_id"], r["request_offset"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_pages(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = {r.fetch_id: (r.status, r.n_ratings) for r in pages.validate_pages(tables.rating_pages(spark, d)).collect()}
    assert got == {r["fetch_id"]: page_outcome(r["body"]) for r in _raw(d)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cap_pages_and_index(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    latest = _latest(_raw(d))
    by_product = {}
    for (s, i, o), r in latest.items():
        by_product.setdefault((s, i), []).append((o, r))
    want_kept, want_index = set(), set()
    for (s, i), rows in by_product.items():
        held, failed, n_idx = 0, False, 0
        for o, r in sorted(rows, key=lambda x: x[0]):
            status, n = page_outcome(r["body"])
            if status == "ok" and not failed and held < 100:
                want_kept.add((s, i, o, n))
            if status == "ok":
                for pos in range(n):
                    want_index.add((s, i, o, pos, n_idx))
                    n_idx += 1
                held += n
            else:
                failed = True
    rp = tables.rating_pages(spark, d)
    assert {tuple(r) for r in pages.cap_pages(rp).collect()} == want_kept
    assert {tuple(r) for r in pages.index_reviews(rp).collect()} == want_index


def test_flatten_ratings(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = set()
    for r in _raw(d):
        if page_outcome(r["body"])[0] != "ok":
            continue
        for pos, x in enumerate(json.loads(r["body"])["data"]["ratings"]):
            txt = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v))
            want.add((r["fetch_id"], pos, r["shop_id"], r["item_id"], r["request_offset"],
                      x["comment"], txt(x["rating"]), txt(x["orderid"])))
    got = {tuple(r) for r in pages.flatten_ratings(tables.rating_pages(spark, d)).collect()}
    assert got == want
