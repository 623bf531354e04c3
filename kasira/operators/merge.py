"""Upserts: incoming rows replace rows with the same key, other rows stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every update row, plus every target row whose key has no update row.

    ``updates`` must already hold one row per key. Running it again with the same
    updates gives the same rows, so a retried merge is a no-op.
    """
    keep = target.join(updates.select(*keys), list(keys), "left_anti")
    return keep.unionByName(updates.select(*target.columns))
