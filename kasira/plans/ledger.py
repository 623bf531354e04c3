"""The core ledger: do its postings match the transactions, and do balances carry on from one to the next?"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.functions.calendar import epoch_micros
from kasira.functions.parse import parse_decimal, parse_timestamp
from kasira.operators.ordered import running_aggregate
from kasira.plans.loads import latest_rows

LEDGER_END = date(2026, 1, 1)
DAY_MICROS = 86_400_000_000


def build_postings(raw: DataFrame) -> DataFrame:
    """One typed row per posting, its latest one in file order."""
    return latest_rows(raw, "posting_id").select(
        "posting_id", "transaction_id", "account_id", parse_timestamp(F.col("posted_at"), fraction=True).alias("posted_at"),
        "direction", *(parse_decimal(F.col(c)).alias(c) for c in ("amount", "balance_before", "balance_after")))


def balance_continuity(postings: DataFrame) -> DataFrame:
    """Postings whose balance does not carry on from the account's previous posting.

    The previous posting is the greatest one before, by time and then id. It is
    found day by day, with the last posting of earlier days carried in, so a busy
    account is spread over many tasks.
    """
    own = postings.where(F.col("account_id").isNotNull()).withColumn(
        "_own", F.struct("posted_at", "posting_id", "balance_after"))
    days = F.floor(epoch_micros(F.col("posted_at")) / DAY_MICROS)
    found = running_aggregate(own, "_own", ["posted_at", "posting_id"], "_previous", [days], "max",
                              ["account_id"], inclusive=False)
    difference = F.col("balance_before") - F.col("_previous.balance_after")
    return found.select(
        "posting_id", "account_id", "posted_at", F.col("_previous.posting_id").alias("previous_posting_id"),
        F.col("_previous.balance_after").alias("previous_balance_after"), "balance_before",
        difference.cast("decimal(19,2)").alias("difference")).where(F.col("difference") != 0)


def monthly_account_balance(postings: DataFrame, end: date = LEDGER_END) -> DataFrame:
    """Closing and average daily balance per account and month, up to the day before ``end``.

    A balance holds from the day it is posted to the day of the next posting. Each
    such stretch is split at the ends of months and weighted with its days, so quiet
    months appear without a row per day being made.
    """
    known = postings.where(F.col("account_id").isNotNull() & F.col("balance_after").isNotNull())
    last = F.max(F.struct("posted_at", "posting_id", "balance_after"))
    days = known.groupBy("account_id", F.to_date("posted_at").alias("day")).agg(
        last.alias("last"), F.count(F.lit(1)).alias("n")).where(F.col("day") < F.lit(end))
    following = F.expr("lead(day) over (partition by account_id order by day)")
    held = days.select("account_id", "day", "n", F.col("last.balance_after").alias("balance"),
                       F.coalesce(following, F.lit(end)).alias("until"))
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    parts = held.select("*", F.explode(months).alias("month_start"))
    start = F.greatest("day", "month_start")
    length = F.datediff(F.least("until", F.add_months("month_start", 1)), start)
    weighed = parts.select("account_id", "month_start", "balance", start.alias("start"), length.alias("length"),
                           F.when(F.col("day") >= F.col("month_start"), F.col("n")).otherwise(0).alias("n"))
    return weighed.groupBy("account_id", "month_start").agg(
        F.sum("n").cast("long").alias("postings"),
        F.max_by("balance", "start").alias("closing_balance"),
        (F.sum(F.col("balance") * F.col("length")).cast("double") / F.sum("length")).alias("average_balance"))


def ledger_reconciliation(fact: DataFrame, postings: DataFrame) -> DataFrame:
    """Successful transactions and postings that disagree, with the first issue that applies.

    ``unknown``: postings without such a transaction; ``missing``: no posting;
    ``repeated``: several postings; ``amount`` and ``account``: the only posting differs.
    """
    paid = fact.where("status = 'SUCCESS'").select(
        "transaction_id", F.col("amount").alias("transaction_amount"), F.col("account_id").alias("_account"),
        F.lit(True).alias("_paid"))
    posted = postings.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("posted_amount"),
        F.max("account_id").alias("_posted_account"))
    both = paid.join(posted, "transaction_id", "full")
    issue = (
        F.when(F.col("_paid").isNull(), "unknown").when(F.col("postings").isNull(), "missing")
        .when(F.col("postings") > 1, "repeated")
        .when(~F.col("transaction_amount").eqNullSafe(F.col("posted_amount")), "amount")
        .when(~F.col("_account").eqNullSafe(F.col("_posted_account")), "account")
    )
    return both.select(
        "transaction_id", issue.alias("issue"), F.coalesce("postings", F.lit(0).cast("long")).alias("postings"),
        "transaction_amount", F.col("posted_amount").cast("decimal(28,2)").alias("posted_amount"),
    ).where(F.col("issue").isNotNull())
