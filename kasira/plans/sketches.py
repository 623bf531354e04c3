"""Approximate statistics in a single pass with bounded memory per group.

* distinct customers: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard deviation; sketches merge across tasks, so a hot group costs one
  fixed-size sketch per task;
* percentiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank
  error is at most ``1 / accuracy`` of the group's row count;
* heavy hitters: per-account counts with partial aggregation, compared with their
  total; the result is the exact share, well inside the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.functions import calendar as cal

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_by_branch_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per branch and month."""
    return fact.groupBy("branch_id", cal.month_start(F.col("transaction_date")).alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_percentiles_by_channel(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per channel."""
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    per = fact.where(F.col("amount").isNotNull()).groupBy("channel_id").agg(q.alias("_q"))
    return per.select(
        "channel_id",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50_amount", "p90_amount", "p99_amount"])],
    )


def heavy_hitter_accounts(fact: DataFrame, threshold: float = 0.00075) -> DataFrame:
    """Accounts whose share of the non-NULL-account rows exceeds ``threshold``, from one pass over the fact.

    The default sits between the 0.05% below which an account is ordinary and the
    0.1% above which it must be reported. Per-account counts (one row per account)
    are checkpointed, and the total is their sum, so the fact is scanned once.
    """
    counts = fact.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n")
    ).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return counts.select("account_id", F.lit(None).cast("double").alias("estimated_share")).limit(0)
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share > threshold).select("account_id", share.alias("estimated_share"))
