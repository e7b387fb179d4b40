"""Complaint episodes and the stream of alerts against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from sentiloom.operators.complaints import COMPLAINTS, complaint_episodes
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.sources.tables import REVIEW_WRITES
from sentiloom.streaming.complaint_alerts import complaint_alerts, stream_complaint_alerts, stream_writes

T0, HOUR = datetime(2026, 1, 1), timedelta(hours=1)


def _episodes(rows, gap=48 * HOUR):
    """{(shop, item, start, end, n)} of (shop, item, order, time) rows, straight from the definition."""
    first = {}
    for shop, item, order, at in rows:
        first[shop, item, order] = min(at, first.get((shop, item, order), at))
    products = defaultdict(list)
    for (shop, item, _), at in first.items():
        products[shop, item].append(at)
    found = set()
    for product, times in products.items():
        run = []
        for at in [*sorted(times), datetime.max]:
            if run and at - run[-1] > gap:
                if len(run) >= 3:
                    found.add((*product, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    return found


def _rows(df):
    got = [tuple(r) for r in df.select("shop_id", "item_id", "started_at", "ended_at", "n_complaints").collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("seed", range(3))
def test_episodes(spark, seed):
    draw = random.Random(seed)
    # Whole hours make gaps of exactly 48 hours common, and one microsecond more breaks them.
    rows = [("1", str(draw.randrange(6)), str(draw.randrange(150)),
             T0 + draw.randrange(-3000, 3000) * HOUR + timedelta(microseconds=draw.randrange(2))) for _ in range(600)]
    rows += [("1", "exact", str(i), T0 + 48 * i * HOUR) for i in range(4)]
    rows += [("1", "over", str(i), T0 + i * (48 * HOUR + timedelta(microseconds=1))) for i in range(4)]
    got = _rows(complaint_episodes(spark.createDataFrame(rows, COMPLAINTS)))
    assert got == _episodes(rows)
    assert ("1", "exact", T0, T0 + 144 * HOUR, 4) in got and not any(r[1] == "over" for r in got)
    assert complaint_episodes(spark.createDataFrame([], COMPLAINTS)).isEmpty()


def test_alerts_follow_late_and_repeated_complaints(spark, tmp_dir):
    # Reviews made up for the test: (item, order, text, hours after T0).
    batches = [
        [("a", "1", "bad", 0), ("a", "2", "bad", 40), ("a", "3", "good", 50), ("b", "1", None, 0), ("b", "2", "", 1)],
        [("a", "3", "bad", 80), ("a", "1", "bad", 90), ("a", "1", "good", 95)],  # running: 0, 40, 80
        [("a", "5", "bad", 160), ("a", "6", "bad", 170), ("a", "7", "bad", 180)],  # a second episode
        [("a", "8", "bad", 120)],  # late: joins the two
        [("a", "2", "bad", -100), ("b", "9", "good", 3)],  # an earlier copy takes order 2 out of the first run
    ]
    want = [set(), {("1", "a", 0, 80, 3)}, {("1", "a", 0, 80, 3), ("1", "a", 160, 180, 3)},
            {("1", "a", 0, 180, 7)}, {("1", "a", 80, 180, 5)}]
    scorer = LexiconScorer(spark.createDataFrame([("bad", -1), ("good", 1)], "term string, polarity int"))
    log, alerts = f"{tmp_dir}/log", f"{tmp_dir}/alerts"
    for n, (batch, expected) in enumerate(zip(batches, want)):
        rows = [(100 * n + i, "1", item, order, body, "5", T0 + h * HOUR) for i, (item, order, body, h) in enumerate(batch)]
        spark.createDataFrame(rows, REVIEW_WRITES).coalesce(1).write.mode("append").parquet(log)
        stream_complaint_alerts(stream_writes(spark, log), scorer, alerts, f"{tmp_dir}/ck", available_now=True).awaitTermination()
        assert _rows(complaint_alerts(spark, alerts)) == {
            (shop, item, T0 + a * HOUR, T0 + b * HOUR, k) for shop, item, a, b, k in expected}
