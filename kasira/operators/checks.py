"""Set-based integrity checks: each returns the violating values, empty when clean.

A database rejects a load that breaks a key, width or foreign-key constraint;
Parquet tables enforce none of these, so each constraint becomes a query that
reports its violations. All are aggregations or anti joins with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(col: Column) -> Column:
    """A key as text; integers in plain decimal."""
    return col.cast("string")


def repeated_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key_value, row_count)`` for keys that are NULL or occur on two or more rows."""
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("_k").isNull() | (F.col("row_count") > 1)).select(
        key_text(F.col("_k")).alias("key_value"), "row_count"
    )


def duplicate_values(df: DataFrame, value: str, owner: str) -> DataFrame:
    """Non-NULL ``value``s held by two or more distinct ``owner``s, with the sorted owners."""
    pairs = df.where(F.col(value).isNotNull() & F.col(owner).isNotNull()).select(value, owner).distinct()
    return (
        pairs.groupBy(value)
        .agg(F.count(F.lit(1)).alias("owner_count"), F.sort_array(F.collect_list(owner)).alias("owners"))
        .where(F.col("owner_count") > 1)
    )


def first_holders(df: DataFrame, value: str, owner: str) -> DataFrame:
    """``(value, first_holder)``: the smallest ``owner`` of every non-NULL ``value`` that several rows share."""
    shared = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias("_n"), F.min(owner).alias("first_holder"))
    return shared.where(F.col("_n") > 1).drop("_n")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``(column_name, null_rows, total_rows)``, from a single scan."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(stacked.alias("_c"), F.col("_total").alias("total_rows")).select(
        "_c.column_name", "_c.null_rows", "total_rows"
    )


def _stacked_bad_values(df: DataFrame, bad: dict[str, Column]) -> DataFrame:
    """``(column_name, bad_value)`` for every column whose ``bad`` test holds, in one pass over ``df``."""
    cells = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.when(test, F.col(col)).alias("bad_value"))
        for col, test in bad.items()
    ])
    return df.select(F.explode(cells).alias("_c")).select("_c.*").where(F.col("bad_value").isNotNull())


def too_long_values(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """``(column_name, bad_value, value_length, rows)`` for text longer than its width."""
    stacked = _stacked_bad_values(df, {col: F.char_length(F.col(col)) > width for col, width in widths.items()})
    return stacked.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("rows")).select(
        "column_name", "bad_value", F.char_length("bad_value").cast("int").alias("value_length"), "rows"
    )


def failed_values(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``(column_name, bad_value, rows)`` for non-NULL text whose validity expression is false."""
    stacked = _stacked_bad_values(df, {col: F.col(col).isNotNull() & ~ok for col, ok in rules.items()})
    return stacked.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("rows"))


def stacked_orphans(child: DataFrame, relations: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Orphans of several foreign keys of one child table in one pass over the child.

    ``relations`` lists ``(relation, child column, parent, parent key)``. The child's
    key columns are stacked into ``(relation, key_value)`` rows, counted with partial
    aggregation, and anti-joined with the stacked parent keys.
    """
    stacked = child.select(
        F.explode(
            F.array(*[F.struct(F.lit(rel).alias("relation"), F.col(col).cast("long").alias("key_value"))
                      for rel, col, _, _ in relations])
        ).alias("_r")
    ).select("_r.*").where(F.col("key_value").isNotNull())
    counts = stacked.groupBy("relation", "key_value").agg(F.count(F.lit(1)).alias("child_rows"))
    parents = _union_all([
        parent.select(F.lit(rel).alias("relation"), F.col(key).cast("long").alias("key_value"))
        .where(F.col("key_value").isNotNull())
        for rel, _, parent, key in relations
    ])
    return counts.join(parents, ["relation", "key_value"], "left_anti")


def conflicting_keys(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows are not all identical: ``(key_value, row_count, versions)``.

    Rows are first grouped by every column (NULLs equal NULLs), so a hot key
    reaches the second aggregation as one row per distinct version.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(key_text(F.col(key)).alias("key_value"), "row_count", "versions")
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, matched by name."""
    return _union_all(parts)
