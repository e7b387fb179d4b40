"""Decoding queue message bodies ``{"shop_id": ..., "item_id": ...}``.

The body, with surrounding white space ignored, must be a JSON object, else the
message is ``malformed``.  Each id must be a JSON string that is not blank after
stripping, or a JSON integer (kept as its exact digits, also beyond 64 bits);
anything else -- absent, null, blank, float, boolean, object, array -- makes the
message ``missing_id``.  Spark's VARIANT type reports each value's JSON type, and a
string-typed ``from_json`` gives the exact source text of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiloom.functions import strings

MALFORMED, MISSING_ID = "malformed", "missing_id"
ID_FIELDS = ("shop_id", "item_id")


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def _decoded_id(parsed: Column, raw: Column, field: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    as_text = F.try_variant_get(parsed, f"$.{field}", "string")
    source = raw[field]

    def value(kind: Column) -> Column:
        is_integer = kind.rlike("INT$|^DECIMAL|^DOUBLE$") & source.rlike(r"^-?[0-9]+$")
        return F.when(kind == "STRING", strings.strip(as_text)).when(is_integer, source)

    return strings.once(strings.once(kind, value), lambda v: F.when(F.length(v) > 0, v))


def decode_body(value: Column | str) -> Column:
    """struct(shop_id, item_id, error) for one message body; error is null, malformed or missing_id."""
    def ids(text: Column, parsed: Column) -> Column:
        is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
        source = F.from_json(text, "struct<shop_id: string, item_id: string>")
        found = strings.once(source, lambda raw: F.struct(*[_decoded_id(parsed, raw, f).alias(f) for f in ID_FIELDS]))
        return F.struct(is_object.alias("is_object"), F.when(is_object, found).alias("found"))

    def result(d: Column) -> Column:
        shop, item = (d["found"][f] for f in ID_FIELDS)
        error = F.when(~d["is_object"], F.lit(MALFORMED)).when(shop.isNull() | item.isNull(), F.lit(MISSING_ID))
        return F.struct(shop.alias("shop_id"), item.alias("item_id"), error.alias("error"))

    decoded = strings.once(strings.strip(_c(value)), lambda text: strings.once(strings.whole_json(text), lambda parsed: ids(text, parsed)))
    return strings.once(decoded, result)


def encode_request(shop_id: Column | str, item_id: Column | str) -> Column:
    """JSON body with exactly the keys shop_id and item_id, values as strings or null (no line breaks)."""
    return F.to_json(F.struct(_c(shop_id).alias("shop_id"), _c(item_id).alias("item_id")),
                     {"ignoreNullFields": "false"})
