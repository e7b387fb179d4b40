import json

from sentiloom.functions.pages import with_page_status
from sentiloom.operators import pages
from sentiloom.operators.remote import page_outcome


def _page(n, start=0, comment="c"):
    return json.dumps({"data": {"ratings": [
        {"comment": f"{comment}{start + i}", "rating": 5, "orderid": 100000000000000 + start + i} for i in range(n)]}})


# Ratings-endpoint bodies made up for the test, including deliberately broken ones.
BODIES = {
    "ok": (_page(2), "ok", 2),
    "extra_and_null": ('{"data":{"ratings":[{"comment":null,"rating":1,"orderid":2,"x":true}]},"e":1}', "ok", 1),
    "empty": ('{"data":{"ratings":[]}}', "empty", 0),
    "null_ratings": ('{"data":{"ratings":null}}', "error", None),
    "no_data": ('{"error":"blocked"}', "error", None),
    "data_null": ('{"data":null}', "error", None),
    "html": ("<html><body>captcha</body></html>", "error", None),
    "blank": ("", "error", None),
    "missing_comment": ('{"data":{"ratings":[{"rating":1,"orderid":2},{"comment":"a","rating":1,"orderid":3}]}}',
                        "error", None),
    "not_objects": ('{"data":{"ratings":[1,2]}}', "error", None),
    "ratings_not_array": ('{"data":{"ratings":"x"}}', "error", None),
    "top_level_array": ('[{"data":{"ratings":[]}}]', "error", None),
    "followed_by_html": ('{"data":{"ratings":[]}} <html>', "error", None),
    "single_quoted": ("{'data':{'ratings':[]}}", "error", None),
    "rating_is_text": ('{"data":{"ratings":["{\\"comment\\":1,\\"rating\\":1,\\"orderid\\":2}"]}}', "error", None),
    "truncated": ('{"data":{"ratings":[{"comment":"a"', "error", None),
}


def test_page_status_and_python_rules_agree(spark):
    rows = [(k, b) for k, (b, _, _) in BODIES.items()]
    df = with_page_status(spark.createDataFrame(rows, "k string, body string"))
    got = {r.k: (r.status, r.n_ratings) for r in df.collect()}
    for k, (body, status, n) in BODIES.items():
        assert got[k] == (status, n), k
        assert page_outcome(body) == (status, n), k


def _stored(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id long, shop_id string, item_id string, request_offset int, http_status int, body string, "
              "fetched_at timestamp")


def test_flatten_keeps_null_comments_and_exact_numbers(spark):
    body = ('{"data":{"ratings":[{"comment":"M\\u00e0u:\\n\\"ok\\", x","rating":5,"orderid":100000000000001},'
            '{"comment":null,"rating":1,"orderid":100000000000002}]}}')
    import datetime
    df = _stored(spark, [(1, "7", "20000000042", 0, 200, body, datetime.datetime(2026, 1, 1))])
    out = sorted(pages.flatten_ratings(df).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.reviewText, r.rate, r.orderId) for r in out] == [
        (0, 'Màu:\n"ok", x', "5", "100000000000001"), (1, None, "1", "100000000000002")]


def _product_pages(spark, product, sizes, kinds=None):
    import datetime
    rows, offset = [], 0
    for i, n in enumerate(sizes):
        kind = (kinds or {}).get(i)
        body = '{"data":{"ratings":[]}}' if kind == "empty" else "<html>" if kind == "error" else _page(n, offset)
        rows.append((len(product) * 100 + i, "1", product, offset, 200, body, datetime.datetime(2026, 1, 1)))
        offset += n if kind is None else 1
    return rows


def test_cap_pages_soft_cap_and_stop_rules(spark):
    rows = (_product_pages(spark, "thirty", [30] * 6) + _product_pages(spark, "fifty", [50] * 3)
            + _product_pages(spark, "gap", [30, 0, 30], {1: "empty"})
            + _product_pages(spark, "fail", [30, 0, 30], {1: "error"}))
    kept = pages.cap_pages(_stored(spark, rows)).groupBy("item_id").sum("n_ratings").collect()
    assert {r[0]: r[1] for r in kept} == {"thirty": 120, "fifty": 100, "gap": 30, "fail": 30}


def test_latest_fetch_wins_and_index_has_no_gaps(spark):
    import datetime
    t0, t1 = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 2)
    rows = [
        (1, "1", "a", 0, 200, _page(2, 0, "old"), t0),
        (2, "1", "a", 0, 200, _page(2, 0, "new"), t1),
        (3, "1", "a", 2, 200, _page(2, 2), t0),
        (4, "1", "b", 0, 200, _page(3, 0), t0),
        (5, "1", "b", 3, 200, _page(1, 3), t0),
    ]
    df = _stored(spark, rows)
    idx = pages.index_reviews(df).collect()
    by_product = {}
    for r in idx:
        by_product.setdefault(r.item_id, []).append((r.request_offset, r.pos, r.row_index))
    for rowsof in by_product.values():
        rowsof.sort()
        assert [x[2] for x in rowsof] == list(range(len(rowsof)))
    assert len(by_product["a"]) == 4 and len(by_product["b"]) == 4
    flat = pages.flatten_ratings(pages.latest_pages(df)).where("item_id = 'a' and request_offset = 0").collect()
    assert all(r.reviewText.startswith("new") for r in flat)


def test_offset_anomalies(spark):
    import datetime
    t = datetime.datetime(2026, 1, 1)
    rows = [
        (1, "1", "overlap", 0, 200, _page(3), t), (2, "1", "overlap", 1, 200, _page(3, 1), t),
        (3, "1", "late", 5, 200, _page(3, 5), t),
        (4, "1", "changed", 0, 200, _page(2), t), (5, "1", "changed", 0, 200, _page(2, 0, "x"), t),
    ]
    got = {(r.item_id, r.request_offset, r.kind) for r in pages.page_offset_anomalies(_stored(spark, rows)).collect()}
    assert got == {("overlap", 1, "gap_or_overlap"), ("late", 5, "first_not_zero"), ("changed", 0, "refetch_changed")}


def test_each_page_is_parsed_once(spark):
    import datetime
    stored = _stored(spark, [(1, "7", "2", 0, 200, _page(2), datetime.datetime(2026, 1, 1))])
    for result in (pages.flatten_ratings(stored), pages.validate_pages(stored)):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
