"""Text normalisation and tokenisation.

Words are maximal runs of Unicode letters, marks and digits in the NFC-normalised,
lower-cased text, so case and Unicode normal form never matter while unaccented
spellings stay distinct words.  Spark SQL has no Unicode normaliser, so the
normalisation runs in Arrow-batched pandas UDFs; everything after it (counting,
joining, ranking) stays in the JVM.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions.strings import strip

# A word: a maximal run of Unicode letters, marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_TOKEN_RE = None


def _token_re():
    global _TOKEN_RE
    if _TOKEN_RE is None:
        import regex

        _TOKEN_RE = regex.compile(TOKEN_PATTERN)
    return _TOKEN_RE


def fold(text: str) -> str:
    """NFC-normalise, then lower-case."""
    return unicodedata.normalize("NFC", text).lower()


def words(text: str) -> list[str]:
    """The words of one text, in order, repeats kept."""
    return _token_re().findall(fold(text))


@F.pandas_udf(T.StringType())
def fold_udf(s: pd.Series) -> pd.Series:
    return s.map(fold, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_udf(s: pd.Series) -> pd.Series:
    return s.map(words, na_action="ignore")


TOKEN_COUNT = T.ArrayType(T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("n", T.IntegerType()),
]))


def _counted(text: str) -> list[dict]:
    return [{"token": t, "n": n} for t, n in Counter(words(text)).items()]


@F.pandas_udf(TOKEN_COUNT)
def word_counts_udf(s: pd.Series) -> pd.Series:
    return s.map(_counted, na_action="ignore")


WORD_PAIRS = T.ArrayType(T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("second", T.StringType()),
    T.StructField("n", T.LongType()),
]))


def _pair_counts(s: str) -> list[dict]:
    whole = fold(s)
    counts, before = Counter(), None
    for word in _token_re().finditer(whole):
        counts[word[0], None] += 1
        if before is not None and whole[before.end():word.start()].isspace():
            counts[before[0], word[0]] += 1
        before = word
    return [{"first": a, "second": b, "n": n} for (a, b), n in counts.items()]


@F.pandas_udf(WORD_PAIRS)
def word_pairs_udf(s: pd.Series) -> pd.Series:
    return s.map(_pair_counts, na_action="ignore")


def folded(col: Column | str) -> Column:
    """NFC-normalised, lower-cased text (null stays null)."""
    return fold_udf(F.col(col) if isinstance(col, str) else col)


def term_key(col: Column | str) -> Column:
    """Canonical lexicon key: trimmed, then folded."""
    c = F.col(col) if isinstance(col, str) else col
    return fold_udf(strip(c))


def tokens(col: Column | str) -> Column:
    """Array of the words of the text, in order, repeats kept."""
    return words_udf(F.col(col) if isinstance(col, str) else col)


def token_counts(col: Column | str) -> Column:
    """Array of (token, n): each distinct word of the text with its number of occurrences."""
    return word_counts_udf(F.col(col) if isinstance(col, str) else col)


def word_pairs(col: Column | str) -> Column:
    """Array of (first, second, n): pairs of words with only white space between them, and single words with a null second."""
    return word_pairs_udf(F.col(col) if isinstance(col, str) else col)


def has_text(col: Column | str) -> Column:
    """True when the text is neither null nor empty (white space only counts as text)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(F.col(col) if isinstance(col, str) else col)
