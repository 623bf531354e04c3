"""Order-dependent operators that stay distributed: ranks, sequence numbers, running aggregates.

A plain ``Window.orderBy(...)`` without ``partitionBy`` moves every row into a
single task, and so does a window partitioned by a group that holds a third of
the rows. These operators split the order into **buckets**: deterministic
columns computed from each row (a block of row positions, a day, a value range)
that never decrease along the order. Then

1. each (group, bucket) piece is totalled with a hash aggregation;
2. the pieces, a small table, are turned into carried-in totals by a window over
   the buckets of each group;
3. each bucket is finished by a window partitioned by (group, bucket), and the
   carried total of the bucket is added.

Because buckets are computed from the rows themselves, every recomputation (a
retried task, a lost executor) assigns rows to the same bucket, unlike sampled
range boundaries. The piece table has one row per (group, bucket), so its size is
bounded by the number of buckets, not by the rows of a single group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasira.functions.calendar import epoch_micros

DEFAULT_BUCKETS = 64


def running_aggregate(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    out: str,
    buckets: Sequence[Column],
    func: str = "sum",
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per group in ``order``.

    ``order`` must make rows unique within a group; ``buckets`` must not decrease
    along ``order`` within a group. With ``inclusive=False`` a row's result covers
    only the rows before it (NULL when there are none).
    """
    if func not in ("sum", "max"):
        raise ValueError(func)
    agg = F.sum if func == "sum" else F.max
    groups = list(partition_by)
    names = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    pieces = keyed.groupBy(*groups, *names).agg(agg(value).alias("_piece"))
    earlier = Window.partitionBy(*groups).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.withColumn("_carry", agg("_piece").over(earlier)).drop("_piece")
    upper = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*groups, *names)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    local = keyed.withColumn("_local", agg(value).over(within))
    joined = local.join(carry, [*groups, *names], "left")
    if func == "sum":
        result = F.when(
            F.col("_carry").isNull() & F.col("_local").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    else:
        result = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, result).drop("_carry", "_local", *names)


def totals_before(
    df: DataFrame,
    time_col: str,
    partition_by: Sequence[str],
    sums: dict[str, Column],
    maxima: dict[str, Column],
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Add sums and maxima over the group's rows with a strictly earlier time, by output name.

    Rows at the same time do not see each other; a result is NULL without earlier
    values. A group is finished in time buckets, so a busy one is spread over many
    tasks, and what its earlier buckets amount to is carried in.
    """
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    bucket = F.floor(F.col("_at") / (bucket_seconds * 1_000_000))
    keyed = df.withColumn("_at", epoch_micros(F.col(time_col))).withColumn("_bucket", bucket)
    pieces = keyed.groupBy(*partition_by, "_bucket").agg(*(agg(v).alias(n) for n, (agg, v) in measures.items()))
    earlier = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.select(*partition_by, "_bucket",
                          *(agg(n).over(earlier).alias(f"_carried_{n}") for n, (agg, _) in measures.items()))
    within = Window.partitionBy(*partition_by, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    local = keyed.select("*", *(agg(v).over(within).alias(f"_local_{n}") for n, (agg, v) in measures.items()))

    def total(name: str) -> Column:
        parts = F.col(f"_carried_{name}"), F.col(f"_local_{name}")
        return F.greatest(*parts) if name in maxima else F.coalesce(parts[0] + parts[1], *parts)

    joined = local.join(carry, [*partition_by, "_bucket"], "left")
    return joined.select(*df.columns, *(total(name).alias(name) for name in measures))


def quantile_buckets(df: DataFrame, col: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """A deterministic range bucket of a numeric column from approximate quantile splits.

    The splits are computed once (a small driver-side result of ``buckets`` numbers)
    and become literals, so the bucket of a value never changes on recomputation.
    """
    probs = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(df.approxQuantile(col, probs, 0.001))) if probs else []
    x = F.col(col).cast("double")
    bucket = F.lit(0)
    for s in splits:
        bucket = bucket + F.when(x > F.lit(s), 1).otherwise(0)
    return F.when(F.col(col).isNull(), F.lit(-1)).otherwise(bucket)


def rank_values(df: DataFrame, value: str, out: str, ascending: bool = True,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out`` = 1 + the number of rows whose ``value`` sorts strictly before this row's.

    This is SQL ``RANK()`` over the whole table (ties share the lowest rank, NULL
    sorts first), computed on the table of distinct values with their
    multiplicities and joined back by value.
    """
    key = "_rank_key"
    keyed = df.withColumn(key, F.col(value) if ascending else -F.col(value))
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bucket = quantile_buckets(counts, key, buckets)
    before = running_aggregate(counts, "_n", [key], "_before", [bucket], "sum", inclusive=False)
    ranks = before.select(key, (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("long").alias(out))
    return keyed.join(ranks, keyed[key].eqNullSafe(ranks[key]), "left").drop(ranks[key]).drop(key)


def sequence_numbers(df: DataFrame, key: str, out: str, start: int = 1,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending integer ``key`` (unique, not NULL).

    Buckets hold about equally many rows each, so outlying keys do not crowd the
    others into one task.
    """
    bucket = quantile_buckets(df, key, buckets)
    ones = df.withColumn("_one", F.lit(1))
    numbered = running_aggregate(ones, "_one", [key], "_seq", [bucket], "sum")
    return numbered.withColumn(out, (F.col("_seq") + F.lit(start - 1)).cast("long")).drop("_one", "_seq")


def file_blocks(row_col: str, block_rows: int = 1_000_000) -> Column:
    """Consecutive blocks of row positions within a file, for file-order scans."""
    return F.floor(F.col(row_col) / F.lit(block_rows))


def previous_value(value: Column | str, order: Sequence[str], partition_by: Sequence[str] = ()) -> Column:
    """The value on the previous row of the group (``LAG``).

    Use on already-aggregated rows (one per group and period); the raw fact never
    goes through this window.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return F.lag(value).over(w)


def growth_percentage(current: Column, previous: Column) -> Column:
    """Percent change in double precision; NULL when either side is NULL or previous is zero."""
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev.isNotNull() & (prev != 0) & cur.isNotNull(), (cur - prev) / prev * 100.0)
