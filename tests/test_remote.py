import json
import sys
import threading
import time
import urllib.parse

import pytest
from pyspark import cloudpickle

from sentiloom.operators import remote
from sentiloom.plans import ingest
from sentiloom.sources.review_csv import scan_review_csv

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "http://ratings.invalid/get_ratings?itemid={item_id}&shopid={shop_id}"


def _page(start, n):
    return json.dumps({"data": {"ratings": [
        {"comment": f"review {start + i}", "rating": 5, "orderid": 100000000000000 + start + i} for i in range(n)]}})


class FakeRatings:
    """A made-up ratings endpoint: ``sizes[item]`` is the number of reviews, served ``page`` at a time."""

    def __init__(self, sizes, page=30, fail=()):
        self.sizes, self.page, self.fail = sizes, page, set(fail)

    def __call__(self, method, url):
        q = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)
        item, offset = q["itemid"][0], int(q.get("offset", ["0"])[0])
        if (item, offset) in self.fail:
            return 403, "<html>blocked</html>"
        if item == "boom":
            raise ConnectionError("connection reset")
        n = max(0, min(self.page, self.sizes.get(item, 0) - offset))
        return 200, _page(offset, n)


def _products(spark, items):
    return spark.createDataFrame([("1", i) for i in items], "shop_id string, item_id string")


def test_paging_offsets_cap_and_failures(spark):
    fake = FakeRatings({"a": 45, "b": 500, "c": 60}, fail={("c", 30)})
    got = remote.fetch_pages(_products(spark, ["a", "b", "c", "boom"]), fake, URL, max_concurrency=2).collect()
    offsets = {}
    for r in got:
        offsets.setdefault(r.item_id, []).append((r.page_no, r.request_offset, r.http_status))
    assert sorted(offsets["a"]) == [(0, 0, 200), (1, 30, 200), (2, 45, 200)]
    assert [o for _, o, _ in sorted(offsets["b"])] == [0, 30, 60, 90]  # soft cap: 120 rows held
    assert sorted(offsets["c"]) == [(0, 0, 200), (1, 30, 403)]
    assert offsets["boom"] == [(0, 0, None)]


class FakeService:
    """A made-up labelling service: the label depends on the text length; ``bad`` texts get 500."""

    def __call__(self, method, url):
        assert method == "POST"
        text = urllib.parse.unquote_plus(url.split("?comment=", 1)[1])
        if text == "bad":
            return 500, "internal error"
        return 200, ["GO\nOD\n", "NOMAL", "BAD\r\n"][len(text) % 3]


def test_service_labels_and_error_modes(spark):
    texts = spark.createDataFrame([("a b", "x"), ("ok\n", "y"), ("Màu, \"sắc\"", "z")], "reviewText string, k string")
    got = {r.reviewText: (r.k, r.http_status, r.result)
           for r in remote.score_with_service(texts, FakeService(), "http://svc.invalid/predict").collect()}
    assert got == {"a b": ("x", 200, "GOOD"), "ok\n": ("y", 200, "GOOD"), 'Màu, "sắc"': ("z", 200, "NOMAL")}
    bad = spark.createDataFrame([("bad",)], "reviewText string")
    assert remote.score_with_service(bad, FakeService(), "e", on_error="null").first().result is None
    with pytest.raises(Exception, match="500"):
        remote.score_with_service(bad, FakeService(), "e", on_error="fail").collect()


def test_ingest_batch_stores_once_and_keeps_old_files(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    reqs = spark.createDataFrame(
        [(1, "1", "a"), (2, "1", " a "), (3, "1", "b"), (4, None, "c"), (5, "1", "")],
        "request_id long, shop_id string, item_id string")
    report = {(r.item_id): (r.n_reviews, r.status) for r in
              ingest.ingest_batch(reqs, FakeRatings({"a": 45, "b": 0}), URL, store, f"{tmp_dir}/rejects").collect()}
    assert report == {"a": (45, "ok"), "b": (0, "empty")}
    assert scan_review_csv(spark, store).where("item_id = 'a'").count() == 45
    assert spark.read.json(f"{tmp_dir}/rejects").count() == 2
    # The first page now fails: the stored file stays, the report says error.
    report = ingest.ingest_batch(reqs, FakeRatings({"a": 45}, fail={("a", 0)}), URL, store).collect()
    assert {(r.item_id, r.n_reviews, r.status) for r in report} == {("a", 0, "error"), ("b", 0, "empty")}
    stored = scan_review_csv(spark, store).where("item_id = 'a'").collect()
    assert sorted(r.row_index for r in stored) == list(range(45))


def test_service_job_failure_keeps_previous_output(spark, tmp_dir):
    from sentiloom.plans.labelling import label_reviews_via_service_job
    from sentiloom.sources.review_csv import read_results_csv

    cols = "shop_id string, item_id string, fetch_mode string, row_index long, reviewText string, rate string, " \
           "orderId string"
    good = spark.createDataFrame([("1", "a", "paged", 0, "fine", "5", "9"), ("1", "a", "paged", 1, "", "5", "8"),
                                  ("1", "a", "paged", 2, None, "5", "7")], cols)
    out = f"{tmp_dir}/result.csv"
    first = label_reviews_via_service_job(good, FakeService(), "http://svc.invalid/predict", out).collect()
    assert [(r.reviewText, r.result) for r in first] == [("fine", "NOMAL")]
    bad = good.unionByName(spark.createDataFrame([("1", "a", "paged", 3, "bad", "1", "6")], cols))
    with pytest.raises(Exception, match="500"):
        label_reviews_via_service_job(bad, FakeService(), "http://svc.invalid/predict", out)
    assert [(r.reviewText, r.result) for r in read_results_csv(spark, out).collect()] == [("fine", "NOMAL")]


class SlowRecorder:
    """A made-up endpoint that answers after a pause and logs each call's start and end."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, method, url):
        import os
        import time

        start = time.time()
        time.sleep(0.05)
        end = time.time()
        with open(self.log_path, "a", encoding="utf-8") as f:
            f.write(f"{start} {end} {os.getpid()}\n")
        return 200, '{"data":{"ratings":[]}}'


def _max_overlap(log_path):
    events = []
    for line in open(log_path, encoding="utf-8"):
        start, end, _ = line.split()
        events += [(float(start), 1), (float(end), -1)]
    live = peak = 0
    for _, step in sorted(events, key=lambda e: (e[0], e[1])):
        live += step
        peak = max(peak, live)
    return peak


def test_remote_calls_stay_within_the_bound(spark, tmp_dir):
    products = spark.createDataFrame([("1", str(i)) for i in range(64)], "shop_id string, item_id string")
    for bound in (3, 16):
        log = f"{tmp_dir}/calls-{bound}.log"
        got = remote.fetch_first_page(products, SlowRecorder(log), URL, max_concurrency=bound).count()
        assert got == 64
        assert 1 < _max_overlap(log) <= bound


def test_only_calls_that_wait_get_threads():
    def answer_after(seconds):
        def call(i):
            time.sleep(seconds)
            return i, threading.get_ident()
        return call

    quick = remote._map_calls(lambda i: (i, threading.get_ident()), range(5_000), 8)
    slow = remote._map_calls(answer_after(0.02), range(60), 8)
    assert [i for i, _ in quick] == list(range(5_000)) and [i for i, _ in slow] == list(range(60))
    assert sum(thread == threading.get_ident() for _, thread in quick) > 2_500
    assert len({thread for _, thread in slow}) > 4


def test_large_inputs_are_called_in_waves_within_the_bound(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(remote, "ROWS_PER_TASK", 5)
    products = spark.createDataFrame([("1", str(i % 60)) for i in range(90)], "shop_id string, item_id string")
    log = f"{tmp_dir}/calls.log"
    got = remote.fetch_first_page(products, SlowRecorder(log), URL, max_concurrency=3)
    assert sorted(int(r.item_id) for r in got.collect()) == sorted(i % 60 for i in range(90))
    assert len(open(log, encoding="utf-8").readlines()) == 90  # each row is called for once
    assert 1 < _max_overlap(log) <= 3
    assert len(got.inputFiles()) > 3  # more tasks than may run at once


def test_requested_products_are_stored_and_labelled(spark, tmp_dir):
    from sentiloom.sources.review_csv import read_results_csv

    reqs = spark.createDataFrame([(1, "1", "a"), (2, "1", " a "), (3, "1", "c"), (4, None, "c")],
                                 "request_id long, shop_id string, item_id string")
    lexicon = spark.createDataFrame([("44", 1), ("3", -1)], "term string, polarity int")
    got = ingest.label_requested_products(reqs, lexicon, FakeRatings({"a": 45, "c": 60}, fail={("c", 30)}), URL,
                                          f"{tmp_dir}/store", f"{tmp_dir}/results", f"{tmp_dir}/rejects").collect()
    label = {3: "BAD", 44: "GOOD"}
    assert sorted(map(tuple, got)) == sorted(
        ("1", item, i, f"review {i}", label.get(i, "NOMAL")) for item, n in (("a", 45), ("c", 30)) for i in range(n))
    assert read_results_csv(spark, f"{tmp_dir}/results").count() == 75
    assert scan_review_csv(spark, f"{tmp_dir}/store").count() == 75
    assert spark.read.json(f"{tmp_dir}/rejects").count() == 1


class CallLog:
    """A made-up endpoint that logs what it is asked for and finds every text good and every page empty."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, method, url):
        with open(self.log_path, "a", encoding="utf-8") as f:
            f.write(url + "\n")
        return 200, "GOOD" if method == "POST" else '{"data":{"ratings":[]}}'

    def calls(self):
        return open(self.log_path, encoding="utf-8").read().splitlines()


def test_texts_are_sent_in_order_and_repeats_one_after_the_other(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(remote, "TEXTS_PER_TASK", 20)
    log = CallLog(f"{tmp_dir}/calls.log")
    texts = spark.createDataFrame([(f"t{i * 7 % 30:02}", i) for i in range(90)], "reviewText string, k int")
    got = remote.score_with_service(texts, log, "e", max_concurrency=1)
    assert sorted(r.k for r in got.collect()) == list(range(90))
    assert log.calls() == sorted(f"e?comment=t{i % 30:02}" for i in range(90))


def test_distinct_texts_are_sent_once_and_in_order(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(remote, "TEXTS_PER_TASK", 7)
    log = CallLog(f"{tmp_dir}/calls.log")
    texts = spark.createDataFrame([(f"t{i * 7 % 30:02}",) for i in range(90)], "reviewText string")
    got = remote.label_distinct_texts(texts, log, "e", max_concurrency=1)
    assert {tuple(r) for r in got.select("reviewText", "n_rows", "result").collect()} == {(f"t{i:02}", 3, "GOOD") for i in range(30)}
    assert log.calls() == [f"e?comment=t{i:02}" for i in range(30)]


@pytest.mark.parametrize("materialized", [True, False])
def test_products_are_fetched_in_order(spark, tmp_dir, monkeypatch, materialized):
    monkeypatch.setattr(remote, "ROWS_PER_TASK", 7)
    items = [f"{i * 7 % 30:02}" for i in range(30)]
    for fetch in (remote.fetch_first_page, remote.fetch_pages):
        log = CallLog(f"{tmp_dir}/{fetch.__name__}.log")
        assert len(fetch(_products(spark, items), log, "{item_id}?", max_concurrency=1, materialized=materialized).collect()) == 30
        assert [c.split("?")[0] for c in log.calls()] == sorted(items)
