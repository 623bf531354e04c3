"""Standard warehouse reports over the star: time, customer, branch, channel, product, fraud.

Volume is the number of fact rows and value the exact decimal sum of ``amount``.
No report filters on status, signs an amount or converts currency.

Catalyst does not push an aggregation below a join, so every report aggregates
the fact by the join key first (partial aggregation, one row per key per task)
and joins the dimension to that small result. Dimension keys are unique after
the build, so this is exact. Whether a side is broadcast is left to the planner's
size estimate and to AQE's runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasira.functions import calendar as cal
from kasira.operators.ordered import growth_percentage, previous_value

MONEY_SUM = "decimal(28,2)"


def money_sum(col: str | Column) -> Column:
    """Exact decimal sum kept at ``decimal(28,2)``, also when summing partial sums."""
    return F.sum(col).cast(MONEY_SUM)


def rows() -> Column:
    """Row count of a group."""
    return F.count(F.lit(1))


def _by(fact: DataFrame, *keys: str) -> DataFrame:
    """Per-key volume and value of the fact."""
    return fact.groupBy(*keys).agg(rows().alias("_vol"), money_sum("amount").alias("_val"))


def _dated(fact: DataFrame, dates: DataFrame, *extra_keys: str) -> DataFrame:
    per_day = _by(fact, "transaction_date_id", *extra_keys)
    return per_day.join(dates, per_day["transaction_date_id"] == dates["date_id"], "inner")


def daily_transactions(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Volume and value per calendar date with rows."""
    return _dated(fact, dates).select(
        "full_date",
        F.col("_vol").alias("transaction_volume"),
        F.col("_val").alias("total_transaction_value"),
    ).orderBy("full_date")


def weekly_transactions(fact: DataFrame, dates: DataFrame, iso_year: bool = False) -> DataFrame:
    """Weeks keyed by calendar year and ISO week, or by ISO week-numbering year with ``iso_year``."""
    d = _dated(fact, dates)
    if iso_year:
        year, week = cal.iso_year(F.col("full_date")).alias("iso_year"), F.col("week_of_year").alias("iso_week")
    else:
        year, week = F.col("year"), F.col("week_of_year")
    out = d.groupBy(year, week).agg(
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("total_transaction_value"),
    )
    return out.orderBy(*out.columns[:2])


def monthly_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous month that has rows."""
    months = _dated(fact, dates).groupBy("year", "month", "month_name").agg(
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("total_value"),
    )
    prev = previous_value("total_value", ["year", "month"])
    return (
        months.withColumn("previous_month_value", prev)
        .withColumn("growth_percentage", growth_percentage(F.col("total_value"), F.col("previous_month_value")))
        .select("year", "month", "month_name", "transaction_volume", "total_value",
                "previous_month_value", "growth_percentage")
        .orderBy("year", "month")
    )


def top_customers(fact: DataFrame, customers: DataFrame, limit: int | None = None) -> DataFrame:
    """Customers with transactions ranked by value (NULL first), ties by id; ``limit`` for a top-k."""
    per = _by(fact.where(F.col("customer_id").isNotNull()), "customer_id")
    out = per.join(customers.select("customer_id", "full_name", "segment"), "customer_id", "inner").select(
        "customer_id", "full_name", "segment",
        F.col("_vol").alias("transaction_frequency"),
        F.col("_val").alias("total_transaction_value"),
    ).orderBy(F.col("total_transaction_value").desc_nulls_first(), F.col("customer_id"))
    return out.limit(limit) if limit else out


def segment_distribution(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer counts, with or without transactions; segments exactly as stored."""
    per = _by(fact.where(F.col("customer_id").isNotNull()), "customer_id")
    joined = customers.select("customer_id", "segment").join(per, "customer_id", "left")
    return joined.groupBy("segment").agg(
        F.count("customer_id").alias("total_customer"),
        F.coalesce(F.sum("_vol"), F.lit(0)).cast("long").alias("transaction_volume"),
        money_sum("_val").alias("transaction_value"),
    ).orderBy(F.col("transaction_value").desc_nulls_first(), F.col("segment").asc_nulls_first())


def branch_performance(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """By the branch that booked the transaction (the fact's own ``branch_id``)."""
    per = _by(fact, "branch_id")
    return per.join(branches.select("branch_id", "branch_name", "region"), "branch_id", "inner").select(
        "branch_id", "branch_name", "region",
        F.col("_vol").alias("transaction_volume"),
        F.col("_val").alias("total_transaction_value"),
    ).orderBy(F.col("total_transaction_value").desc_nulls_first(), "branch_id")


def region_performance(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Volume and value per region of the booking branch."""
    per = _by(fact, "branch_id")
    return per.join(branches.select("branch_id", "region"), "branch_id", "inner").groupBy("region").agg(
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("total_value"),
    ).orderBy(F.col("total_value").desc_nulls_first(), F.col("region").asc_nulls_first())


def channel_usage(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Grouped by the built channel name and category, ordered by volume."""
    per = _by(fact, "channel_id")
    return per.join(channels.select("channel_id", "channel_name", "channel_category"), "channel_id", "inner") \
        .groupBy("channel_name", "channel_category").agg(
            F.sum("_vol").cast("long").alias("transaction_volume"),
            money_sum("_val").alias("transaction_value"),
        ).orderBy(F.col("transaction_volume").desc(), "channel_name", "channel_category")


def digital_migration(fact: DataFrame, dates: DataFrame, channels: DataFrame) -> DataFrame:
    """Monthly volume and value split by the built digital flag."""
    d = _dated(fact, dates, "channel_id")
    d = d.join(channels.select("channel_id", "is_digital"), "channel_id", "inner")
    out = d.groupBy("year", "month", "month_name", "is_digital").agg(
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("transaction_value"),
    )
    return out.orderBy("year", "month", "is_digital").select(
        "year", "month_name", "is_digital", "transaction_volume", "transaction_value"
    )


def branch_digital_adoption(fact: DataFrame, channels: DataFrame, branches: DataFrame) -> DataFrame:
    """Share of each booking branch's monthly transactions made on digital channels.

    The fact is aggregated by (branch, month, channel) before the channel and
    branch joins; transactions on unknown channels count in the total but not
    as digital.
    """
    per = fact.groupBy("branch_id", cal.month_start(F.col("transaction_date")).alias("month_start"),
                       "channel_id").agg(rows().alias("_vol"), money_sum("amount").alias("_val"))
    flagged = per.join(channels.select("channel_id", "is_digital"), "channel_id", "left")
    digital = F.coalesce(F.col("is_digital"), F.lit(False))
    out = flagged.groupBy("branch_id", "month_start").agg(
        F.sum("_vol").cast("long").alias("transaction_volume"),
        F.sum(F.when(digital, F.col("_vol")).otherwise(0)).cast("long").alias("digital_volume"),
        money_sum(F.when(digital, F.col("_val"))).alias("digital_value"),
    )
    out = out.join(branches.select("branch_id", "branch_name", "region"), "branch_id", "inner")
    return out.select(
        "branch_id", "branch_name", "region", "month_start", "transaction_volume", "digital_volume",
        (F.col("digital_volume") / F.col("transaction_volume")).alias("digital_share"), "digital_value",
    ).orderBy("branch_id", "month_start")


def product_performance(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Average balance is per transaction: exact sum as double over the count of balances."""
    per = fact.groupBy("account_id").agg(
        rows().alias("_vol"),
        money_sum("amount").alias("_val"),
        F.sum("balance_after").alias("_bal"),
        F.count("balance_after").alias("_nbal"),
    )
    joined = per.join(accounts.select("account_id", "product_name", "account_type"), "account_id", "inner")
    out = joined.groupBy("product_name", "account_type").agg(
        F.sum("_vol").cast("long").alias("transaction_volume"),
        money_sum("_val").alias("total_transaction_value"),
        F.sum("_bal").alias("_bal"),
        F.sum("_nbal").alias("_nbal"),
    )
    avg = F.when(F.col("_nbal") > 0, F.col("_bal").cast("double") / F.col("_nbal"))
    return out.select(
        "product_name", "account_type", "transaction_volume", "total_transaction_value",
        avg.alias("average_balance"),
    ).orderBy(F.col("total_transaction_value").desc_nulls_first(), "product_name", "account_type")


def fraud_watchlist(frauds: DataFrame) -> DataFrame:
    """Confirmed fraud labels, highest rounded score first."""
    return frauds.where(F.col("is_fraud")).select(
        "transaction_id", "transaction_code", "fraud_type", "fraud_score", "fraud_level", "flagged_at"
    ).orderBy(F.col("fraud_score").desc_nulls_first(), "transaction_id")
