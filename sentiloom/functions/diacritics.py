"""Vietnamese text with and without diacritics."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions.text import fold


def bare(word: str) -> str:
    """The word without combining marks, and with d for đ."""
    return "".join(c for c in unicodedata.normalize("NFD", word) if unicodedata.category(c)[0] != "M").replace("đ", "d")


def is_accented(s: str) -> bool:
    nfd = unicodedata.normalize("NFD", s)
    return "đ" in nfd or "Đ" in nfd or any(unicodedata.category(c)[0] == "M" for c in nfd)


_PIECES = None


def pieces(s: str) -> list[str]:
    """The folded text cut into words and what stands between them; joined, they are the folded text."""
    global _PIECES
    if _PIECES is None:
        import regex

        _PIECES = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+")
    return _PIECES.findall(fold(s))


@F.pandas_udf(T.StringType())
def bare_udf(s: pd.Series) -> pd.Series:
    return s.map(bare, na_action="ignore")


@F.pandas_udf(T.BooleanType())
def accented_udf(s: pd.Series) -> pd.Series:
    return s.map(is_accented, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def pieces_udf(s: pd.Series) -> pd.Series:
    return s.map(pieces, na_action="ignore")
