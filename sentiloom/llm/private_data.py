"""Finding personal data by expanding anchors.

One Aho-Corasick pass over a text finds the few places where personal data can begin or
turn: at-signs, plus signs, digits, address schemes and cue words such as "token" or
"account".  A local parser expands each anchor to the full span and validates it.

- email: the run of name characters before an at-sign, and a domain with a dot after it.
- ip: four numbers of at most 255, joined by dots.
- card: 14 to 19 digits with single spaces or hyphens, passing the Luhn check.
- phone: a plus sign and 10 to 15 digits, with the usual punctuation.
- url: an address that carries a user name or password (``scheme://user:secret@host``).
- account: an identifier with a digit after a cue word and ``=``, ``:`` or ``#``.

The first four are leftmost and non-overlapping within their kind; a candidate that fails
its check is dropped, and the search goes on behind it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sentiloom.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
#: Words that announce an identifier.
CUES = ("account", "iban", "passport", "password", "secret", "ssn", "token", "api_key", "apikey", "user_id", "userid")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_URL = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[^\s/@]+")
_ACCOUNT = re.compile(r"""["']?\s{0,3}[:=#]\s{0,3}["']?([A-Za-z0-9][A-Za-z0-9_-]{5,})""")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
SCHEME_LENGTH = 20

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    found.add_word("://", ("://", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """All spans as (kind, start, end), in order of start, then kind."""
    spans: list[Span] = []
    email = phone = url = account = 0  # where each kind may begin again
    ip = card = digits = 0
    for last, (anchor, length) in _anchors().iter(text):
        at = last + 1 - length
        if anchor == "0":
            if at >= digits:  # the first digit of a run
                digits = _DIGITS.match(text, at).end()
                if at >= ip and text[digits:digits + 1] == "." and (m := _IP.match(text, at)):
                    ip = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        spans.append(("ip", at, ip))
                if at >= card and (m := _CARD.match(text, at)):
                    card = m.end()
                    number = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(number) <= 19 and luhn(number):
                        spans.append(("card", at, card))
        elif anchor == "@":
            start = at
            while start > email and text[start - 1] in _NAME:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                spans.append(("email", start, email))
        elif anchor == "+":
            if at >= phone and (m := _PHONE.match(text, at)):
                phone = m.end()
                if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
                    spans.append(("phone", at, phone))
        elif anchor == "://":
            start = at
            while start > max(url, at - SCHEME_LENGTH) and text[start - 1] in _LETTERS:
                start -= 1
            if start < at and (m := _URL.match(text, at)):
                url = m.end()
                spans.append(("url", start, url))
        elif at >= account and (m := _ACCOUNT.match(text, last + 1)) and any(map(str.isdigit, m[1])):
            account = m.end()
            spans.append(("account", m.start(1), account))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, a count for each base kind, a digest of the base spans, and all spans.

    Null and empty texts have no spans; repeated rows and null ids are treated like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_spans(text.as_py() or "")
                base = [s for s in spans if s[0] in BASE_KINDS]
                counts = {f"n_{k}": sum(s[0] == k for s in base) for k in BASE_KINDS}
                rows.append(counts | {"base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                                      "spans": _joined(spans)})
            found = {k: [r[k] for r in rows] for k in (*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans")}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, pa.int64() if k[:2] == "n_" else pa.string()) for k, v in found.items())],
                names=["doc_id", *found])

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                 "base_sha256 string, spans string")


def redact_private_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced in ``text_col``; null texts stay null."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [None if t is None else redact(t, find_spans(t)) for t in (x.as_py() for x in batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(clean, batch.schema.field(at).type),
                                              *batch.columns[at + 1:]], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def run_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_private_data(read_documents(spark, data_dir))
