"""Waits from request to fetch; all requests and fetches are made up for the test."""

from datetime import datetime, timedelta
from statistics import median

from pyspark.sql import functions as F

from sentiloom.operators.request_waits import REQUEST_WAIT_TIMES_SQL, exact_median, next_fetch
from sentiloom.plans.queue_jobs import run_request_wait_times
from tests.helpers import assert_same_rows


def test_waits_match_reference_sql(spark, sf001):
    assert_same_rows(run_request_wait_times(spark, sf001), REQUEST_WAIT_TIMES_SQL, sf001)


def test_next_fetch_over_hours_and_ties(spark):
    start = datetime(2024, 5, 1)
    fetched, asked = [3, 60 * 3, 60 * 3 + 1, 60 * 30], [0, 3, 4, 59, 60 * 3, 60 * 3 + 2, 60 * 31]
    pages = spark.createDataFrame([("1", "2", start + timedelta(minutes=m)) for m in fetched], "shop_id string, item_id string, fetched_at timestamp")
    requests = spark.createDataFrame([("1", i, start + timedelta(minutes=m)) for m in asked for i in "23"], "shop_id string, item_id string, requested_at timestamp")
    found = {(r.item_id, r.requested_at): r.served_at for r in next_fetch(requests, pages).collect()}
    for m in asked:
        at = start + timedelta(minutes=m)
        assert found["2", at] == min((start + timedelta(minutes=f) for f in fetched if f >= m), default=None)
        assert found["3", at] is None


def test_exact_median(spark):
    rows = spark.range(1001).select((F.col("id") % 4).alias("k"), (F.rand(3) * 5 - 2).alias("v"))
    want = {}
    for r in rows.collect():
        want.setdefault(r.k, []).append(r.v)
    assert {r.k: r["median"] for r in exact_median(rows, ["k"], "v").collect()} == {k: median(v) for k, v in want.items()}
