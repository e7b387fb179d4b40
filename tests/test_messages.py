from sentiloom.functions.messages import decode_body, encode_request

# Queue bodies made up for the test, including deliberately broken JSON.
CASES = [
    ('{"shop_id": "7", "item_id": "20000000042"}', ("7", "20000000042", None)),
    ('  {"item_id": 20000000042, "shop_id": 7}\t\n', ("7", "20000000042", None)),
    ('{"shop_id": " 7 ", "item_id": 123456789012345678901234}', ("7", "123456789012345678901234", None)),
    ('{"shop_id": "1"}', ("1", None, "missing_id")),
    ('{"shop_id": "1", "item_id": null}', ("1", None, "missing_id")),
    ('{"shop_id": "  ", "item_id": "2"}', (None, "2", "missing_id")),
    ('{"shop_id": 1.0, "item_id": "2"}', (None, "2", "missing_id")),
    ('{"shop_id": true, "item_id": "2"}', (None, "2", "missing_id")),
    ('{"shop_id": {"a": 1}, "item_id": "2"}', (None, "2", "missing_id")),
    ('{"shop_id": "1", "item_id": "2", "extra": "' + "x" * 5000 + '"}', ("1", "2", None)),
    ("{}", (None, None, "missing_id")),
    ("nope", (None, None, "malformed")),
    ("[1]", (None, None, "malformed")),
    ("null", (None, None, "malformed")),
    ("", (None, None, "malformed")),
    ('{"shop_id": "1", "item_id": "2"', (None, None, "malformed")),
    ('{"shop_id": "1", "item_id": "2"} xyz', (None, None, "malformed")),
    ('{"shop_id": "1", "item_id": "2"} {}', (None, None, "malformed")),
    ('{"shop_id": "1", "item_id": "2"}, 3', (None, None, "malformed")),
    ('\xa0\x0b{"shop_id": "1", "item_id": "2"}\x0b', ("1", "2", None)),
    ('{"shop_id": 1, "item_id": ' + "7" * 41 + "}", ("1", "7" * 41, None)),
]


def test_decode_outcomes(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    got = {r.i: (r.d.shop_id, r.d.item_id, r.d.error) for r in df.select("i", decode_body("value").alias("d")).collect()}
    for i, (v, want) in enumerate(CASES):
        assert got[i] == want, v


def test_encode_round_trips_ids_exactly(spark):
    rows = [(" 7", "0123 "), (None, "5"), ("a\"b", "line\nbreak")]
    df = spark.createDataFrame(rows, "shop_id string, item_id string")
    import json
    for (s, i), r in zip(rows, df.select(encode_request("shop_id", "item_id").alias("v")).collect()):
        assert "\n" not in r.v
        assert json.loads(r.v) == {"shop_id": s, "item_id": i}


def test_each_message_is_parsed_once(spark):
    messages = spark.createDataFrame([(1, "{}")], "message_id long, value string")
    decoded = messages.select("message_id", decode_body("value").alias("d")).select("message_id", "d.shop_id", "d.item_id", "d.error")
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
