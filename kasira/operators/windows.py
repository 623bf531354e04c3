"""Sliding time windows per group, exact and without pairing rows.

``forward_window_totals`` counts, for every row, the rows of its group whose time
falls in ``[t, t + width)`` and sums a value over them. Each result is the running
total at the window's end less the one before its start. Running totals only ever
take rows in, so a burst costs one pass over its sorted rows however many of them
share a window, and no row pairs are built.

To keep one hot group (say an account with a third of all rows) from landing in a
single task, rows are also split into time buckets of ``bucket_seconds``. Each
row is owned by its own bucket; rows in the first ``width`` of a bucket are also
copied, as helpers, to the previous bucket so that windows starting near the end
of that bucket see them. Only owner rows produce results. The copies add at most
``width / bucket_seconds`` of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasira.functions.calendar import epoch_micros


def forward_window_totals(
    df: DataFrame,
    group_by: Sequence[str],
    time_col: str,
    value_col: str,
    width_seconds: int,
    bucket_seconds: int = 3600,
    count_out: str = "txn_count",
    sum_out: str = "window_value",
) -> DataFrame:
    """Add ``count_out`` and ``sum_out`` over each row's window ``[t, t + width)``."""
    if bucket_seconds < width_seconds:
        raise ValueError("bucket_seconds must be at least width_seconds")
    micros = epoch_micros(F.col(time_col))
    width = width_seconds * 1_000_000
    bucket_width = bucket_seconds * 1_000_000
    base = df.withColumn("_t", micros).withColumn("_bucket", F.floor(F.col("_t") / bucket_width))
    # One pass: every row is emitted as its bucket's owner, rows near a bucket start also as a helper.
    near = F.col("_t") - F.col("_bucket") * bucket_width < width
    copies = F.when(near, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (
        base.withColumn("_copy", F.explode(copies))
        .withColumn("_bucket", F.col("_bucket") - F.col("_copy"))
        .withColumn("_owner", F.col("_copy") == 0)
        .drop("_copy")
    )
    ordered = Window.partitionBy(*group_by, "_bucket").orderBy("_t")
    until_end = ordered.rangeBetween(Window.unboundedPreceding, width - 1)
    until_start = ordered.rangeBetween(Window.unboundedPreceding, -1)
    sum_type = df.select(F.sum(value_col)).schema[0].dataType

    def within(total: Column) -> Column:
        return total.over(until_end) - F.coalesce(total.over(until_start), F.lit(0))

    out = (
        rows.withColumn(count_out, within(F.count(F.lit(1))))
        .withColumn(sum_out, F.when(within(F.count(value_col)) > 0, within(F.sum(value_col)).cast(sum_type)))
        .where(F.col("_owner"))
        .drop("_t", "_bucket", "_owner")
    )
    return out
