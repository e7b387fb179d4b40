"""Remote calls from the executors: the ratings endpoint and the labelling service.

All remote access goes through one picklable, thread-safe callable supplied by the
caller, ``transport(method, url) -> (status, body)``; :class:`HttpTransport` is the
plain HTTP one.  Calls run inside ``mapInPandas``, in waves: a wave has
``min(max_concurrency, cluster parallelism)`` tasks, each with up to
``max_concurrency // tasks`` calls in flight, so at most ``max_concurrency``
calls run at once across the cluster.  The number of waves grows with the input
(:func:`call_in_waves`).  A failed call (an exception in the transport) is recorded in its row
and never stops the job.

Results of remote calls are stored wave by wave in the shared work folder, so later
actions never call the service again, and a lost task repeats only its own share of a wave.
"""

from __future__ import annotations

import json
import time
import urllib.error
from concurrent.futures import ThreadPoolExecutor
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions.pages import EMPTY, ERROR, OK, REQUIRED_KEYS
from sentiloom.session import new_work_dir

Transport = Callable[[str, str], tuple[int, str]]

PRODUCT = ("shop_id", "item_id")
DEFAULT_CONCURRENCY = 64
MAX_ROWS = 100
#: Products that a task fetches, and texts that it has labelled, before its results are stored.
#: A label is a few bytes and a product up to hundreds of KB.
ROWS_PER_TASK, TEXTS_PER_TASK = 2_000, 50_000
#: Products whose pages a task holds before it passes them on.
PRODUCTS_HELD = 256
#: A call that takes longer is worth a thread; the calls of each thread before that is judged again.
QUICK_SECONDS, CALLS_PER_THREAD = 0.002, 20


class HttpTransport:
    """Plain HTTP transport with a timeout; any status is returned, not raised."""

    def __init__(self, timeout: float = 10.0, headers: dict[str, str] | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def __call__(self, method: str, url: str) -> tuple[int, str]:
        req = urllib.request.Request(url, method=method, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")


def ratings_url(template: str, shop_id: str, item_id: str, offset: int | None = None) -> str:
    """Fill ``{shop_id}`` and ``{item_id}`` of a ratings URL template; append ``&offset=`` when paging."""
    url = template.format(shop_id=urllib.parse.quote(shop_id, safe=""),
                          item_id=urllib.parse.quote(item_id, safe=""))
    return url if offset is None else f"{url}&offset={offset}"


def service_url(endpoint: str, text: str) -> str:
    """``<endpoint>?comment=<UTF-8 form-encoded text>``."""
    return f"{endpoint}?comment={urllib.parse.quote_plus(text, safe='')}"


def page_outcome(body: str | None) -> tuple[str, int | None]:
    """(status, n_ratings) of one ratings page; same rules as ``functions.pages.page_status``."""
    if body is None:
        return ERROR, None
    try:
        doc = json.loads(body)
    except ValueError:
        return ERROR, None
    data = doc.get("data") if isinstance(doc, dict) else None
    ratings = data.get("ratings") if isinstance(data, dict) else None
    if not isinstance(ratings, list):
        return ERROR, None
    if not ratings:
        return EMPTY, 0
    if all(isinstance(r, dict) and all(k in r for k in REQUIRED_KEYS) for r in ratings):
        return OK, len(ratings)
    return ERROR, None


def _call(transport: Transport, method: str, url: str) -> tuple[int | None, str | None, str | None]:
    try:
        status, body = transport(method, url)
        return status, body, None
    except Exception as e:  # the failure is data: recorded in the row
        return None, None, f"{type(e).__name__}: {e}"


def call_partitions(df: DataFrame, max_concurrency: int) -> int:
    """Tasks in one wave of remote calls: at most ``max_concurrency`` run at once.

    A cluster smaller than the bound runs at most its own parallelism anyway, so more
    partitions than that would only add task overhead.
    """
    return max(1, min(max_concurrency, df.sparkSession.sparkContext.defaultParallelism))


def calls_per_task(partitions: int, max_concurrency: int) -> int:
    """Threads per task so that partitions x threads stays within ``max_concurrency``."""
    return max(1, max_concurrency // max(1, partitions))


def _map_calls(fn, items, threads: int) -> list:
    """``[fn(x) for x in items]``, with up to ``threads`` calls in flight; order is kept.

    Threads only help with calls that wait.  Quick ones are made one after another, and each slow one
    is followed by a run of calls at once.
    """
    results = []
    while len(results) < len(items):
        began = time.monotonic()
        results.append(fn(items[len(results)]))
        if threads > 1 and time.monotonic() - began > QUICK_SECONDS:
            results += _calls_at_once(fn, items[len(results):len(results) + CALLS_PER_THREAD * threads], threads)
    return results


def _calls_at_once(fn, items, threads: int) -> list:
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work root and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_key_order(rows: DataFrame, tasks: int, keys) -> DataFrame:
    """``rows`` in ``tasks`` parts, each with neighbouring keys and in their order."""
    return rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)


def call_in_waves(rows: DataFrame, call, schema: T.StructType, tasks: int, purpose: str, keys, rows_per_task: int) -> DataFrame:
    """The stored results of ``call`` (a function for ``mapInPandas``) over all ``rows``, with at most ``tasks`` tasks at once.

    The rows are stored first and dealt into as many waves as it takes to give a task about
    ``rows_per_task`` rows.  Each wave is a job of its own and is stored before the next one starts.
    A task makes its calls in the order of ``keys``, so whatever answers them can keep what neighbours share;
    the rows of a very common key are divided among tasks.
    """
    spark = rows.sparkSession
    rows, results = materialize(rows, f"{purpose}-calls"), new_work_dir(spark, purpose)
    waves = max(1, -(-rows.count() // (tasks * rows_per_task)))
    # Row ids over stored files stay the same when a task is repeated.
    parts = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(waves * tasks, *keys, "_row").drop("_row")
    if waves > 1:
        path, part = new_work_dir(spark, f"{purpose}-waves"), F.spark_partition_id()
        parts.withColumns({"_task": part % tasks, "_wave": F.floor(part / tasks).cast("int")}).write.partitionBy("_wave").parquet(path)
        dealt = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_wave", T.IntegerType())])).parquet(path)
    for n in range(waves):
        wave = parts if waves == 1 else dealt.where(F.col("_wave") == n).repartitionById(tasks, F.col("_task")).drop("_task", "_wave")
        wave.sortWithinPartitions(*keys).mapInPandas(call, schema).write.mode("append").parquet(results)
    return spark.read.schema(schema).parquet(results)


FIRST_PAGE = T.StructType([
    T.StructField("shop_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
])


def fetch_first_page(products: DataFrame, transport: Transport, url_template: str,
                     max_concurrency: int = DEFAULT_CONCURRENCY, keep=(), materialized: bool = True) -> DataFrame:
    """One GET without an offset per row of ``products`` (shop_id, item_id, *keep).

    With ``materialized`` (the default) the replies are written once to the shared
    work folder, so later actions on the result never call the endpoint again.
    """
    keep = tuple(keep)
    schema = T.StructType([products.schema[c] for c in keep] + list(FIRST_PAGE.fields))
    src = products.select(*keep, "shop_id", "item_id")
    partitions = call_partitions(src, max_concurrency)
    threads = calls_per_task(partitions, max_concurrency)

    def one(rec: dict) -> dict:
        status, body, err = _call(transport, "GET", ratings_url(url_template, rec["shop_id"], rec["item_id"]))
        return {**{c: rec[c] for c in keep}, "shop_id": rec["shop_id"], "item_id": rec["item_id"],
                "http_status": status, "body": body, "fetch_error": err}

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pd.DataFrame(_map_calls(one, pdf.to_dict("records"), threads), columns=schema.names)
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    if materialized:
        return call_in_waves(src, fetch, schema, partitions, "first-pages", PRODUCT, ROWS_PER_TASK)
    return in_key_order(src, partitions, PRODUCT).mapInPandas(fetch, schema)


PAGED = T.StructType([
    T.StructField("shop_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("request_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
])


def fetch_pages(products: DataFrame, transport: Transport, url_template: str, max_rows: int = MAX_ROWS,
                max_concurrency: int = DEFAULT_CONCURRENCY, materialized: bool = True) -> DataFrame:
    """Fetch each product page by page: parallel across products, sequential within one.

    Page 0 is fetched at offset 0; each next page at the previous offset plus the
    ratings received, only while the last page was ok and fewer than ``max_rows``
    ratings are held (a soft cap: pages are taken whole).  The final empty or failed
    page is returned too.  With ``materialized`` (the default) the pages are written
    once, so later actions never fetch them again; without it, all products are fetched in one wave.
    """

    src = products.select("shop_id", "item_id")
    partitions = call_partitions(src, max_concurrency)
    threads = calls_per_task(partitions, max_concurrency)

    def product_pages(key: tuple[str, str]) -> list[tuple]:
        shop, item = key
        pages, offset, held, page_no = [], 0, 0, 0
        while True:
            status, body, err = _call(transport, "GET", ratings_url(url_template, shop, item, offset))
            pages.append((shop, item, page_no, offset, status, body, err))
            outcome, n = page_outcome(body) if err is None else (ERROR, None)
            if outcome != OK:
                break
            held += n
            offset += n
            page_no += 1
            if held >= max_rows:
                break
        return pages

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            products = list(zip(pdf["shop_id"], pdf["item_id"]))
            for at in range(0, len(products), PRODUCTS_HELD):
                per_product = _map_calls(product_pages, products[at:at + PRODUCTS_HELD], threads)
                out = pd.DataFrame([p for pages in per_product for p in pages], columns=PAGED.names)
                for c in ("page_no", "request_offset", "http_status"):
                    out[c] = out[c].astype("Int32")
                yield out

    if materialized:
        return call_in_waves(src, fetch, PAGED, partitions, "pages", PRODUCT, ROWS_PER_TASK)
    return in_key_order(src, partitions, PRODUCT).mapInPandas(fetch, PAGED)


class ServiceError(RuntimeError):
    """The labelling service replied with a status other than 200."""


def score_with_service(texts: DataFrame, transport: Transport, endpoint: str, on_error: str = "fail",
                       text_col: str = "reviewText", max_concurrency: int = DEFAULT_CONCURRENCY,
                       materialized: bool = True) -> DataFrame:
    """Label each row by one POST of its form-encoded text; the reply body (CR/LF removed) is the label.

    Adds ``http_status`` and ``result``.  With ``on_error="fail"`` any status other than
    200 fails the job with the status and body in the message; with ``"null"`` the
    result is null.  Carried columns pass through unchanged.  With ``materialized``
    (the default) the labels are written once, so each row is sent at most once even
    when the result is used by several actions; a failure happens while writing them.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    schema = T.StructType(list(texts.schema.fields) + [
        T.StructField("http_status", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ])

    partitions = call_partitions(texts, max_concurrency)
    threads = calls_per_task(partitions, max_concurrency)

    def one(t: str) -> tuple:
        status, body, err = _call(transport, "POST", service_url(endpoint, t))
        if status == 200:
            return status, body.replace("\r", "").replace("\n", "")
        if on_error == "fail":
            raise ServiceError(f"labelling service replied {status}: {body if err is None else err}")
        return status, None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = _map_calls(one, list(pdf[text_col]), threads)
            out = pdf.copy()
            out["http_status"] = pd.array([r[0] for r in replies], dtype="Int32")
            out["result"] = [r[1] for r in replies]
            yield out

    if materialized:
        return call_in_waves(texts, score, schema, partitions, "service-labels", [text_col], TEXTS_PER_TASK)
    return in_key_order(texts, partitions, [text_col]).mapInPandas(score, schema)


def label_distinct_texts(texts: DataFrame, transport: Transport, endpoint: str, on_error: str = "null",
                         text_col: str = "reviewText", max_concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Call the service once per distinct text: (text, n_rows, http_status, result), materialised.

    The distinct step is a map-side-combined aggregation, so very common texts are
    collapsed before the shuffle.
    """
    distinct = texts.groupBy(text_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return score_with_service(distinct, transport, endpoint, on_error, text_col, max_concurrency)
