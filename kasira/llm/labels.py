"""Bounded, reproducible samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_ROWS = 200_000


def within_bytes(rows: DataFrame, limit: int) -> DataFrame:
    """Rows whose texts take at most about ``limit`` bytes together, drawn by a hash of the id if there are more."""
    fitting = rows.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= limit)
    total = fitting.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if total <= limit:
        return fitting
    return fitting.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < (1 << 20) * limit // total)


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """CRC-32 of the id's text modulo ``divisor``: the fold a document belongs to."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % divisor


def training_rows(rows: DataFrame, labels: DataFrame, label_col: str, learn: Column,
                  limit: int = TRAIN_ROWS) -> DataFrame:
    """``rows`` joined with their label as ``y``, at most about ``limit`` of them.

    ``learn`` says which documents may be learnt from. Above the limit a fixed
    share is drawn by a hash of the id, so the same documents are chosen in every run.
    Of conflicting labels for one document the greatest counts.
    """
    known = labels.where(F.col(label_col).isNotNull() & learn).groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("double")).alias("y"))
    n = known.count()
    if n > limit:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * limit // n)
    # About ``limit`` ids with a label each: small enough to send to every task.
    return rows.join(F.broadcast(known), "doc_id")
