"""Comparison helpers: results as multisets of rows, floats compared with a tolerance."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(sql, data_dir, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


PROJECT_TABLES = ("fetch_requests", "queue_messages", "rating_pages", "product_reviews",
                  "service_replies", "sentiment_lexicon", "review_writes", "label_votes")


def assert_same_rows(df, sql, data_dir):
    got = spark_rows(df)
    want = duckdb_rows(sql, data_dir, PROJECT_TABLES)
    cols = df.columns
    g, w = as_multiset(got, cols), as_multiset(want, cols)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
