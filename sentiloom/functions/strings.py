"""Small string expressions: white-space stripping, line splitting, id canonicalisation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, so "trimmed" means the same on
# every path: ASCII white space, the information separators, NEL, NBSP and the
# Unicode space separators.
WHITE_SPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Line breaks: CR LF, LF or CR.
LINE_BREAK = r"\r\n|\n|\r"

# Float notation of a number: a decimal point or an exponent.
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def blank_to_null(col: Column | str) -> Column:
    """Null when the text is null or empty after stripping, else the stripped text."""
    s = strip(col)
    return F.when(F.length(s) > 0, s)


def order_key(col: Column | str) -> Column:
    """Canonical order number: stripped; float notation becomes its integer as plain digits."""
    s = strip(col)
    is_float_text = s.rlike(_FLOAT_TEXT) & s.rlike(r"[.eE]")
    as_decimal = s.try_cast("decimal(38,6)")
    whole = as_decimal.try_cast("decimal(38,0)")
    as_integer = F.when(as_decimal == whole, whole.cast("string"))
    return F.when(is_float_text, F.coalesce(as_integer, s)).otherwise(s)


def without_line_breaks(col: Column | str) -> Column:
    """Remove every CR and LF (service replies may split a label across lines)."""
    return F.regexp_replace(_c(col), r"[\r\n]", "")


def whole_json(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON value, else null.

    A parser stops after the first value and never sees what follows.  So the text is parsed
    as the first element of an array whose second one is a mark that the text can't contain.
    """
    def first(mark: Column) -> Column:
        parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
        return once(parsed, lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == mark, F.try_variant_get(p, "$[0]", "variant")))

    return once(F.sha2(text, 256), first)
