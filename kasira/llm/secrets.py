"""Secret scanning: find credentials in texts and blank them out.

One Aho-Corasick automaton marks every place where a secret could begin: the
names of assigned credentials, the prefixes of issued keys, and any four hex
digits in a row. Only there is a regular expression tried, anchored at the
place, so ordinary prose costs one automaton step per character. Key formats
that carry a checksum are accepted only when it is right, which removes
look-alikes without a list of exceptions.

Kinds: ``assign`` (a value assigned to a credential's name), ``access`` (cloud
access key ids), ``hex`` (long lower-case hex strings), ``github`` and ``npm``
(tokens whose last six characters are the base-62 CRC-32 of the thirty before).
Matches of one kind never overlap; the leftmost is taken first.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.llm.words import text_array

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")
_CHECKED = r"_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile("gh[pousr]" + _CHECKED),
    "npm": re.compile("npm" + _CHECKED),
}
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
_HEX = frozenset("0123456789abcdef")
_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

Span = tuple[str, int, int]


def checksum62(payload: str) -> str:
    """CRC-32 of the payload as six base-62 digits."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = _DIGITS[d] + digits
    return digits


def _valid(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[2]) >= 6
    if kind in ("access", "hex"):
        return m.end() - m.start() >= (20 if kind == "access" else 24)
    return checksum62(m[1]) == m[2]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keys in KEYWORDS.items():
        for key in keys:
            found.add_word(key, (kind, len(key)))
    for digits in product(sorted(_HEX), repeat=4):
        found.add_word("".join(digits), ("hex", 4))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[Span]:
    """All ``(kind, start, end)`` of a text by start, then kind; offsets are code points."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lowered, which would shift the places
        lower = text.translate(_ASCII_LOWER)
    free, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in _automaton().iter(lower):
        start = last - size + 1
        if start < free[kind]:
            continue
        m = PATTERNS[kind].match(text, start)
        if m:
            free[kind] = m.end()
            if _valid(kind, m):
                found.append((kind, start, m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets array<struct<kind, start, end>>)`` with one row per input row.

    Null and empty texts have no secrets; ids may be null or repeat; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t.as_py())]
                     for t in text_array(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redact(text: str) -> str:
    """The text with every secret replaced by its kind in angle brackets.

    Where secrets of several kinds overlap, the whole stretch gets the first one's name.
    """
    parts, done = [], 0
    for kind, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], f"<{kind} secret>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with secrets blanked out and, where the column exists, the new text length.

    All rows and columns stay; null texts stay null.
    """
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns, strict=True))
            texts = [None if not t.is_valid else redact(t.as_py()) for t in columns[text_col]]
            changed = {text_col: texts}
            if length_col in columns:
                changed[length_col] = [old.as_py() if new is None else len(new)
                                       for old, new in zip(columns[length_col], texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(changed[n], c.type) if n in changed else c for n, c in columns.items()], names)

    return docs.mapInArrow(clean, docs.schema)


def _digest(spans: str) -> str:
    return f"transform(filter(secrets, s -> {spans}), s -> concat_ws(':', s.kind, s.start, s.end))"


def document_secrets(spark, root: str) -> DataFrame:
    """Secrets of every document: counts and places of the base kinds, and all places found."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    base = f"s.kind in ({', '.join(map(repr, BASE_KINDS))})"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.array_join(F.expr(_digest(base)), ","), 256).alias("base_sha256"),
        F.array_join(F.expr(_digest("true")), ",").alias("spans"))
