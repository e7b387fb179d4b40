"""Expressions over stored responses of the ratings endpoint.

A page is all or nothing: it is ``ok`` when its body is a JSON object whose
``data.ratings`` is a non-empty array of objects that each have the keys
``comment``, ``rating`` and ``orderid`` (null values allowed, extra keys ignored);
``empty`` when that array is empty; otherwise ``error``, whatever the HTTP status.

The ratings are parsed as ``array<string>`` so that each element keeps its raw
JSON text: a typed parse cannot tell a missing key from a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiloom.functions import strings

OK, EMPTY, ERROR = "ok", "empty", "error"

PAGE_SCHEMA = "struct<data: struct<ratings: array<string>>>"
RATING_SCHEMA = "struct<comment: string, rating: string, orderid: string>"
REQUIRED_KEYS = ("comment", "rating", "orderid")

EMPTY_PAGE_BODY = '{"data":{"ratings":[]}}'


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def raw_ratings(body: Column | str) -> Column:
    """The raw JSON text of each rating, or null unless the body is one JSON value with an array of objects there."""
    parsed = F.try_variant_get(strings.whole_json(_c(body)), "$.data.ratings", "array<variant>")
    objects = F.forall(parsed, lambda rating: F.schema_of_variant(rating).startswith("OBJECT"))
    return F.when(objects, F.from_json(_c(body), PAGE_SCHEMA)["data"]["ratings"])


def _complete(element: Column) -> Column:
    found = F.array_intersect(F.json_object_keys(element), F.array(*map(F.lit, REQUIRED_KEYS)))
    return F.coalesce(F.array_size(found) == len(REQUIRED_KEYS), F.lit(False))


def page_status(ratings: Column) -> Column:
    """``ok`` / ``empty`` / ``error`` from :func:`raw_ratings`."""
    all_complete = F.coalesce(F.forall(ratings, _complete), F.lit(False))
    return (
        F.when(ratings.isNull(), F.lit(ERROR))
        .when(F.size(ratings) == 0, F.lit(EMPTY))
        .when(all_complete, F.lit(OK))
        .otherwise(F.lit(ERROR))
    )


def with_page_status(df, body_col: str = "body"):
    """Add ``status`` and ``n_ratings`` (array length if ok, 0 if empty, null on error)."""
    page = strings.once(raw_ratings(body_col), lambda ratings: F.struct(
        page_status(ratings).alias("status"), F.array_size(ratings).alias("n")))
    return df.withColumn("_page", page).withColumns({
        "status": F.col("_page.status"),
        "n_ratings": F.when(F.col("_page.status") != ERROR, F.col("_page.n")),
    }).drop("_page")


def ok_ratings(body: Column | str) -> Column:
    """The raw JSON text of each rating of an ok page; null for any other page."""
    return strings.once(raw_ratings(body), lambda ratings: F.when(page_status(ratings) == OK, ratings))


def rating_fields(raw: Column) -> Column:
    """Parse one raw rating into (comment, rating, orderid) text; numbers keep their JSON text."""
    return F.from_json(raw, RATING_SCHEMA)
