"""Enrichments of built tables from other extracts: holidays and account owners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.functions import calendar as cal
from kasira.functions.parse import parse_date
from kasira.operators.dedupe import keep_last, require_key
from kasira.sources.extracts import FILE_ORDER


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One calendar-dimension row per day from ``start`` to ``end``, both included.

    Days are generated with ``spark.range``, so a long span is split across tasks.
    """
    days = (end - start).days + 1
    first = F.expr(f"DATE'{start.isoformat()}'")
    spine = spark.range(0, max(days, 0)).select(F.date_add(first, F.col("id").cast("int")).alias("d"))
    return spine.select(*cal.calendar_columns(F.col("d")))


def date_spine_of(df: DataFrame, date_col: str) -> DataFrame:
    """The date spine covering the first to the last non-NULL date of ``df[date_col]``."""
    lo, hi = df.agg(F.min(date_col), F.max(date_col)).first()
    if lo is None:
        return date_spine(df.sparkSession, date(1970, 1, 1), date(1969, 12, 31))
    return date_spine(df.sparkSession, lo, hi)


def holiday_list(raw_calendar: DataFrame) -> DataFrame:
    """Distinct dates any raw calendar row marks as a holiday (``is_holiday`` text ``true``)."""
    return raw_calendar.where(F.lower(F.col("is_holiday")) == "true").select(
        parse_date(F.col("full_date")).alias("holiday")
    ).where(F.col("holiday").isNotNull()).distinct()


def flag_holidays(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """The date dimension with ``is_holiday`` TRUE exactly for dates in ``holidays(holiday)``."""
    marked = dates.join(holidays.select(F.col("holiday").alias("full_date"), F.lit(True).alias("_h")),
                        "full_date", "left")
    return marked.select(
        *[F.coalesce(F.col("_h"), F.lit(False)).alias("is_holiday") if c == "is_holiday" else F.col(c)
          for c in dates.columns]
    )


def attach_account_owner(fact: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Transactions on accounts whose latest state is ACTIVE, with the owner copied from that state."""
    state = keep_last(require_key(raw_accounts, "account_id"), ["account_id"]).drop(*FILE_ORDER)
    active = state.where(F.col("status") == "ACTIVE").select(
        "account_id", F.col("customer_id").alias("owner_customer_id"), F.col("branch_id").alias("owner_branch_id")
    )
    joined = fact.select(
        "transaction_id", "account_id",
        F.col("customer_id").alias("fact_customer_id"), F.col("branch_id").alias("fact_branch_id"),
    ).join(active, "account_id", "inner")
    matches = F.col("owner_customer_id").eqNullSafe(F.col("fact_customer_id")) & F.col(
        "owner_branch_id"
    ).eqNullSafe(F.col("fact_branch_id"))
    return joined.select(
        "transaction_id", "account_id", "owner_customer_id", "owner_branch_id",
        "fact_customer_id", "fact_branch_id", matches.alias("owner_matches"),
    )


def transaction_wide_table(fact: DataFrame, customers: DataFrame, accounts: DataFrame, branches: DataFrame,
                           channels: DataFrame, labels: DataFrame) -> DataFrame:
    """Every transaction with attributes of its customer, account, branch, channel and confirmed fraud label.

    Attributes are NULL where the id is NULL or unknown; no transaction is lost.
    """
    fraud = labels.where("confirmed").select("transaction_id", F.lit(True).alias("is_fraud"), "fraud_type")
    joined = (
        fact.join(fraud, "transaction_id", "left")
        .join(customers.select("customer_id", "segment", "credit_score_segment"), "customer_id", "left")
        .join(accounts.select("account_id", "product_name", "account_type"), "account_id", "left")
        .join(branches.select("branch_id", "branch_name", "region"), "branch_id", "left")
        .join(channels.select("channel_id", "channel_name", "is_digital"), "channel_id", "left")
    )
    return joined.select(
        "transaction_id", "transaction_at", "transaction_type", "status", "amount", "segment", "credit_score_segment",
        "product_name", "account_type", "branch_name", "region", "channel_name", "is_digital",
        F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"), "fraud_type")
