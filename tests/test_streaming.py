import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.sentiment import label_reviews, sentiment_label_counts
from sentiloom.sources.request_queue import append_messages, publish_requests, read_queue, stream_requests
from sentiloom.streaming import label_stream as ls
from sentiloom.streaming import queue_stream as qs
from sentiloom.streaming.sinks import latest_per_key, read_batches

T0 = datetime.datetime(2026, 1, 1)


# Queue messages in these tests are made up for the test.
def _messages(spark, rows):
    return spark.createDataFrame(rows, "message_id long, value string, enqueued_at timestamp, redelivered boolean")


def test_publish_appends_one_line_per_message(spark, tmp_dir):
    q = f"{tmp_dir}/queue"
    reqs = spark.createDataFrame([(1, " 7", "0123"), (2, None, "5"), (2, "7", "line\nbreak")],
                                 "request_id long, shop_id string, item_id string")
    publish_requests(reqs, q)
    publish_requests(reqs, q)
    back = read_queue(spark, q).collect()
    assert len(back) == 6
    import glob
    lines = [ln for f in glob.glob(f"{q}/*.json") for ln in open(f, encoding="utf-8")]
    assert len(lines) == 6


def test_copy_stream_resumes_with_only_new_files(spark, tmp_dir):
    q, sink, ck = f"{tmp_dir}/queue", f"{tmp_dir}/sink", f"{tmp_dir}/ck"
    first = _messages(spark, [(1, ' {"shop_id":"1","item_id":"2"} ', T0, False), (2, "", T0, False)])
    append_messages(first.coalesce(1), q)
    qs.copy_stream(stream_requests(spark, q, 1), sink, ck, available_now=True).awaitTermination()
    assert spark.read.parquet(sink).count() == 2
    qs.copy_stream(stream_requests(spark, q, 1), sink, ck, available_now=True).awaitTermination()
    assert spark.read.parquet(sink).count() == 2  # an empty trigger adds nothing
    append_messages(_messages(spark, [(1, ' {"shop_id":"1","item_id":"2"} ', T0, True)]).coalesce(1), q)
    qs.copy_stream(stream_requests(spark, q, 1), sink, ck, available_now=True).awaitTermination()
    got = Counter((r.message_id, r.value) for r in spark.read.parquet(sink).collect())
    assert got == Counter({(1, ' {"shop_id":"1","item_id":"2"} '): 2, (2, ""): 1})


def test_dedupe_and_hourly_arrivals(spark, tmp_dir):
    q = f"{tmp_dir}/queue"
    h = datetime.timedelta(hours=1)
    batches = [
        [(1, '{"shop_id":"1","item_id":"2"}', T0, False), (2, "nope", T0 + h, False)],
        [(1, '{"shop_id":"1","item_id":"2"}', T0, True), (3, '{"shop_id":1,"item_id":2}', T0 + 30 * h, False)],
        [(4, '{"shop_id":"1"}', T0 + h, False)],  # a day late: still counted in its own hour
    ]
    for b in batches:
        append_messages(_messages(spark, b).coalesce(1), q)
    sink, ck = f"{tmp_dir}/dedupe", f"{tmp_dir}/ck1"
    qs.copy_stream(qs.dedupe_messages(stream_requests(spark, q, 1)), sink, ck,
                   columns=("message_id", "value", "enqueued_at"), available_now=True).awaitTermination()
    assert sorted(r.message_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4]
    log, ck2 = f"{tmp_dir}/hourly", f"{tmp_dir}/ck2"
    qs.update_log_stream(qs.hourly_arrivals(stream_requests(spark, q, 1)), log, ck2, available_now=True).awaitTermination()
    got = {r.window_start: (r.n_messages, r.n_valid) for r in latest_per_key(read_batches(spark, log), ["window_start"]).collect()}
    assert got == {T0: (1, 1), T0 + h: (2, 0), T0 + 30 * h: (1, 1)}


def test_no_message_is_dropped_for_its_age(spark, tmp_dir):
    q, sink, ck, log, ck2 = (f"{tmp_dir}/{d}" for d in ("queue", "sink", "ck", "hourly", "ck2"))
    day, hour, good = datetime.timedelta(days=1), datetime.timedelta(hours=1), '{"shop_id":"1","item_id":"2"}'
    for batch in [
        [(1, good, T0, False)],
        [(2, good, T0 - 90 * day, False), (1, good, T0 + hour, True)],  # a copy with another time
        [(2, good, T0 - 90 * day, True), (3, "nope", T0 - 400 * day, False), (1, "nope", T0, True)],
    ]:
        append_messages(_messages(spark, batch).coalesce(1), q)
        qs.copy_stream(qs.dedupe_messages(stream_requests(spark, q, 1)), sink, ck, available_now=True).awaitTermination()
        qs.update_log_stream(qs.hourly_arrivals(stream_requests(spark, q, 1)), log, ck2, available_now=True).awaitTermination()
    assert sorted(r.message_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3]
    got = {r.window_start: (r.n_messages, r.n_valid) for r in latest_per_key(read_batches(spark, log), ["window_start"]).collect()}
    assert got == {T0: (1, 1), T0 + hour: (1, 1), T0 - 90 * day: (1, 1), T0 - 400 * day: (1, 0)}


@pytest.mark.parametrize("max_broadcast_terms", [500_000, 3])
def test_label_stream_equals_batch(spark, sf0001, tmp_dir, max_broadcast_terms):
    from sentiloom.sources import tables

    reviews = tables.product_reviews(spark, sf0001)
    lexicon = tables.sentiment_lexicon(spark, sf0001)
    scorer = LexiconScorer(lexicon, max_broadcast_terms)
    store = f"{tmp_dir}/store"
    parts = reviews.withColumn("_b", F.pmod(F.xxhash64("shop_id", "item_id"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(store)
        ls.stream_label_reviews(ls.stream_reviews(spark, store, 1), scorer, f"{tmp_dir}/labels", f"{tmp_dir}/ck",
                                available_now=True).awaitTermination()
        ls.stream_label_counts(ls.stream_reviews(spark, store, 1), scorer, f"{tmp_dir}/counts", f"{tmp_dir}/ck2",
                               available_now=True).awaitTermination()
    streamed = Counter(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/labels").select(
        "shop_id", "item_id", "reviewText", "result").collect())
    scorer = LexiconScorer(lexicon)
    batch = Counter(tuple(r) for r in label_reviews(reviews, scorer, keep=("shop_id", "item_id")).select(
        "shop_id", "item_id", "reviewText", "result").collect())
    assert streamed == batch
    counts = {r.result: r.n for r in latest_per_key(read_batches(spark, f"{tmp_dir}/counts"), ["result"]).collect()}
    assert counts == {r.result: r.n for r in sentiment_label_counts(reviews, scorer).collect()}


def test_publish_raw_bodies_unchanged(spark, tmp_dir):
    q = f"{tmp_dir}/queue"
    # Raw bodies made up for the test, forwarded without validation.
    bodies = spark.createDataFrame([(1, ' {"shop_id": 7} '), (2, "nope"), (3, "")], "request_id long, value string")
    publish_requests(bodies, q, raw=True)
    assert sorted((r.message_id, r.value) for r in read_queue(spark, q).collect()) == [
        (1, ' {"shop_id": 7} '), (2, "nope"), (3, "")]
