"""One row per key: keep the first or the last row of each key in file order.

Both use ``row_number`` over a window partitioned by the key. Spark plans this
with a partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
most one row per key: a key that holds a third of all rows costs one row per
task across the exchange, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasira.sources.extracts import FILE_ORDER

_RN = "_dedupe_rn"


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the row that sorts first by ``order`` within each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep each key's last row in ``order`` (file order by default): the latest correction."""
    return keep_one(df, keys, [F.col(c).desc() for c in order])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep each key's first row in ``order`` (file order by default)."""
    return keep_one(df, keys, [F.col(c).asc() for c in order])


def require_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)
