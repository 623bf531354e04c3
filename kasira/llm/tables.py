"""Stored intermediate tables, and broadcasts behind a check of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.session import job_dir

BROADCAST_ROWS = 200_000


def small(table: DataFrame) -> DataFrame:
    """A checkpointed table of narrow rows, marked for broadcast if it has few of them."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def stored(table: DataFrame) -> DataFrame:
    """The table written to the shared folder, so that its several readers compute it once."""
    path = f"{job_dir(table.sparkSession, 'stored')}/table"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def unused(docs: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
