"""Fraud analytics over fraud-desk labels and the transaction fact.

A transaction's label is its latest row in the label extract (file order); it is
confirmed when the lower-cased, untrimmed ``is_fraud`` text equals ``true``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.functions import calendar as cal
from kasira.functions import classify as cls
from kasira.functions.codes import md5_bucket
from kasira.functions.parse import parse_timestamp, parse_unrounded
from kasira.operators.dedupe import keep_last, require_key
from kasira.plans.reports import money_sum, rows
from kasira.sources.extracts import FILE_ORDER


def latest_labels(raw_frauds: DataFrame) -> DataFrame:
    """One label per transaction: ``transaction_id, confirmed, fraud_type, score`` (unrounded)."""
    last = keep_last(require_key(raw_frauds, "transaction_id"), ["transaction_id"]).drop(*FILE_ORDER)
    return last.select(
        "transaction_id", "transaction_code",
        cls.text_flag(F.col("is_fraud")).alias("confirmed"),
        "fraud_type",
        parse_unrounded(F.col("fraud_score")).alias("score"),
    )


def _with_flags(fact: DataFrame, labels: DataFrame) -> DataFrame:
    confirmed = labels.where(F.col("confirmed")).select("transaction_id", F.lit(True).alias("_confirmed"))
    return fact.join(confirmed, "transaction_id", "left").withColumn(
        "_confirmed", F.coalesce(F.col("_confirmed"), F.lit(False))
    )


def fraud_rate_by_channel(fact: DataFrame, channels: DataFrame, labels: DataFrame) -> DataFrame:
    """Confirmed-fraud share and value among successful transactions per channel."""
    ok = fact.where(F.col("status") == "SUCCESS").select("transaction_id", "channel_id", "amount")
    flagged = _with_flags(ok, labels)
    per = flagged.groupBy("channel_id").agg(
        rows().alias("transactions"),
        F.count_if(F.col("_confirmed")).alias("confirmed_frauds"),
        money_sum(F.when(F.col("_confirmed"), F.col("amount"))).alias("_val"),
    )
    out = per.join(channels.select("channel_id", "channel_name"), "channel_id", "inner")
    return out.select(
        "channel_id", "channel_name", "transactions", "confirmed_frauds",
        (F.col("confirmed_frauds") / F.col("transactions")).alias("fraud_rate"),
        F.coalesce("_val", F.lit(0).cast("decimal(28,2)")).alias("fraud_value"),
    )


def fraud_by_type_month(labels: DataFrame, fact: DataFrame) -> DataFrame:
    """Confirmed cases, value and mean unrounded score per fraud type and month."""
    confirmed = labels.where(F.col("confirmed")).select("transaction_id", "fraud_type", "score")
    joined = confirmed.join(fact.select("transaction_id", "transaction_date", "amount"), "transaction_id", "inner")
    return joined.groupBy(cal.month_start(F.col("transaction_date")).alias("month_start"), "fraud_type").agg(
        rows().alias("cases"),
        money_sum("amount").alias("fraud_value"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    )


def fraud_by_region(fact: DataFrame, branches: DataFrame, labels: DataFrame) -> DataFrame:
    """Transactions, confirmed fraud, fraud value and rate per branch region."""
    flagged = _with_flags(fact.select("transaction_id", "branch_id", "amount"), labels)
    per = flagged.groupBy("branch_id").agg(
        rows().alias("_n"),
        F.count_if(F.col("_confirmed")).alias("_c"),
        money_sum(F.when(F.col("_confirmed"), F.col("amount"))).alias("_v"),
    )
    joined = per.join(branches.select("branch_id", "region"), "branch_id", "inner")
    out = joined.groupBy("region").agg(
        F.sum("_n").cast("long").alias("transactions"),
        F.sum("_c").cast("long").alias("confirmed_frauds"),
        F.coalesce(money_sum("_v"), F.lit(0).cast("decimal(28,2)")).alias("fraud_value"),
    )
    return out.withColumn("fraud_rate", F.col("confirmed_frauds") / F.col("transactions"))


def fraud_level_precision(labels: DataFrame) -> DataFrame:
    """Labels and confirmed labels per level of the unrounded score."""
    per = labels.groupBy(cls.fraud_level(F.col("score")).alias("fraud_level")).agg(
        rows().alias("labels"), F.count_if(F.col("confirmed")).alias("confirmed")
    )
    return per.withColumn("precision", F.col("confirmed") / F.col("labels"))


def fraud_flag_latency(raw_frauds: DataFrame, fact: DataFrame, channels: DataFrame) -> DataFrame:
    """How long the fraud desk takes to flag confirmed fraud, per fraud type and channel.

    Each transaction's latest label is joined to the fact; latency is the time from
    ``transaction_at`` to ``flagged_at`` in hours. Reported per (fraud_type,
    channel_name): cases, mean, median (approximate) and maximum latency, and the
    share flagged within 24 hours. Labels flagged before the transaction (clock or
    data errors) are counted separately and left out of the latency figures.
    """
    last = keep_last(require_key(raw_frauds, "transaction_id"), ["transaction_id"]).drop(*FILE_ORDER)
    confirmed = last.where(cls.text_flag(F.col("is_fraud"))).select(
        "transaction_id", "fraud_type", parse_timestamp(F.col("flagged_at"), fraction=True).alias("flagged_at")
    )
    joined = confirmed.join(fact.select("transaction_id", "channel_id", "transaction_at"), "transaction_id", "inner")
    joined = joined.join(channels.select("channel_id", "channel_name"), "channel_id", "left")
    hours = (cal.epoch_micros(F.col("flagged_at")) - cal.epoch_micros(F.col("transaction_at"))) / 3.6e9
    valid = hours >= 0
    return joined.groupBy("fraud_type", "channel_name").agg(
        rows().alias("cases"),
        F.count_if(~valid).alias("flagged_before_transaction"),
        F.avg(F.when(valid, hours)).alias("mean_hours"),
        F.percentile_approx(F.when(valid, hours), 0.5, 10_000).alias("median_hours"),
        F.max(F.when(valid, hours)).alias("max_hours"),
        F.try_divide(F.count_if(valid & (hours <= 24)), F.count_if(valid)).alias("share_within_24h"),
    )


REVIEW_SEED = 42
REVIEW_RATE = 120  # per 10,000 transactions


def fraud_review_sample(fact: DataFrame, seed: int = REVIEW_SEED, rate: int = REVIEW_RATE) -> DataFrame:
    """A reproducible ~1.2% of successful transactions, chosen by an MD5 bucket of (seed, id)."""
    picked = fact.where((F.col("status") == "SUCCESS") & (md5_bucket(seed, F.col("transaction_id")) < rate))
    return picked.select("transaction_id", "transaction_code", F.col("transaction_at").alias("flagged_at"))
