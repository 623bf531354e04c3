"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit, next to the
measurements it was judged by. Policies are named bit masks over that ledger:
choosing another policy, or finding out what one rule costs, needs no second
look at the texts. ``ablation`` answers the latter for all rules of a policy in
one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasira.llm import words as W

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "dup_line_chars")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True

# Each rule is true where a document fails; its place in the list is its bit.
RULES: list[tuple[str, callable]] = [
    ("too_few_words", lambda m: m["n_words"] < 10),
    ("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    ("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"])),
    ("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    ("repeated_line_text", lambda m: 10 * m["dup_line_chars"] > 3 * m["word_chars"]),
]
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}

# Versions are never edited; a changed policy gets a new name. strict-2 weighs repeated lines by
# their characters, so that a short line said twice does not cost a whole document.
POLICIES = {
    "base-1": BITS["too_few_words"] | BITS["repeated_windows"],
    "strict-1": sum(BITS[n] for n in (
        "too_few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length", "mostly_capitals")),
    "strict-2": sum(BITS[n] for n in (
        "too_few_words", "repeated_windows", "many_symbols", "repeated_line_text", "odd_word_length",
        "mostly_capitals")),
}


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of every text of a slice (see ``words.text_slices``)."""
    inside = ~W.SPACE[data]
    start, end, row = W.spans(inside, bounds)
    per_row = np.searchsorted(row, np.arange(len(bounds)))
    window, first = W.shingles(W.hash_spans(data, start, end), row, 5)
    twice, _ = W.repeats(window, row[first])
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + 5, -1)
    line_start, line_end, line_row = W.spans(data != 0x0A, bounds)
    chars_before = W.totals_before(inside & ((data & 0xC0) != 0x80))
    spoken = chars_before[line_end] > chars_before[line_start]
    line_start, line_end, line_row = line_start[spoken], line_end[spoken], line_row[spoken]
    _, later = W.repeats(W.hash_spans(data, line_start, line_end), line_row)
    lines = np.searchsorted(line_row, np.arange(len(bounds)))
    return {
        "n_words": np.diff(per_row),
        "word_chars": np.diff(chars_before[bounds]).astype(np.int64),
        "n_symbols": W.row_sums(_SYMBOL[data], bounds),
        "n_dup_lines": W.row_sums(later, lines),
        "n_repeat_words": W.row_sums(np.cumsum(cover[:-1]) > 0, per_row),
        "n_lines": np.diff(lines),
        "n_capitals": W.row_sums(_CAPITAL[data], bounds),
        "dup_line_chars": W.row_sums(later * (chars_before[line_end] - chars_before[line_start]), lines),
    }


def failure_bits(measures: dict[str, np.ndarray]) -> np.ndarray:
    """All rules of every document as one integer."""
    bits = np.zeros(len(measures["n_words"]), np.int64)
    for i, (_, fails) in enumerate(RULES):
        bits |= fails(measures).astype(np.int64) << i
    return bits


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, measurements..., failed)`` with one row per input row.

    Null and empty texts have no words and fail ``too_few_words``; repeated rows
    are judged one by one and null ids are kept. Other columns are ignored.
    """
    fields = [pa.field("doc_id", pa.int64()), *(pa.field(m, pa.int64()) for m in MEASURES),
              pa.field("failed", pa.int64())]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            m = measure(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(m[k], pa.int64()) for k in MEASURES), pa.array(failure_bits(m))],
                schema=pa.schema(fields))

    columns = ", ".join(f"{f.name} long" for f in fields)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(judge, columns)


def passes(policy: str, failed: str | Column = "failed") -> Column:
    """Whether a ledger row breaks no rule of the policy."""
    bits = F.col(failed) if isinstance(failed, str) else failed
    return bits.bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    ``only_this`` is what the policy would keep in addition if the rule were dropped.
    An empty ledger gives zeros.
    """
    mask = POLICIES[policy]
    bits = F.col("failed").bitwiseAND(F.lit(mask))
    names = [n for n, b in BITS.items() if b & mask]
    totals = ledger.agg(*(
        F.struct(F.lit(n).alias("rule"), F.count_if(bits.bitwiseAND(F.lit(BITS[n])) != 0).alias("failed"),
                 F.count_if(bits == BITS[n]).alias("only_this")).alias(n) for n in names))
    return totals.select(F.explode(F.array(*names)).alias("r")).select("r.*")


def drop_rejected(docs: DataFrame, policy: str = "strict-2", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with all their columns; null texts are judged as empty ones."""
    mask = POLICIES[policy]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches, text_col):
            yield rows.filter(pa.array((failure_bits(measure(data, bounds)) & mask) == 0))

    return docs.mapInArrow(keep, docs.schema)


def judged_documents(spark, root: str) -> DataFrame:
    """The ledger of ``documents`` with the base verdict and that of the strict policy."""
    ledger = rule_ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return ledger.select(
        "doc_id", *MEASURES[:5], (~passes("base-1")).alias("base_failed"),
        passes("strict-2").alias("kept"), F.col("failed").alias("failed_rules"))
