"""Streaming jobs: fact ingest, daily totals, velocity alerts, feed upsert, fraud-label join.

Each runs its stream to completion over what is available (``availableNow``),
checkpointing progress under ``work_dir``; calling it again with the same
``work_dir`` resumes after the last committed batch and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.functions import classify as cls
from kasira.functions.calendar import epoch_micros
from kasira.functions.parse import parse_rounded_decimal
from kasira.plans import analytics
from kasira.plans.feed import CLEAN_COLUMNS, clean_feed_rows
from kasira.plans.loads import typed_transactions
from kasira.plans.reports import money_sum
from kasira.sources.extracts import FILE_ORDER, conform, null_if_token
from kasira.sources.schemas import FEED, FRAUDS, TRANSACTIONS
from kasira.sources.tables import VersionedTable
from kasira.streaming.ingest import (
    BATCH,
    KeyedDeltaLog,
    replace_groups,
    replace_matching,
    run_to_completion,
    stream_files,
)

FACT_COLUMNS = [
    "transaction_id", "transaction_code", "account_id", "customer_id", "branch_id", "channel_id",
    "transaction_date_id", "transaction_date", "transaction_at", "transaction_type", "amount",
    "balance_before", "balance_after", "status", "reference_no",
]


def _typed_txns(batch: DataFrame) -> DataFrame:
    staged = conform(batch, TRANSACTIONS, keep=FILE_ORDER)
    return staged.select(*typed_transactions(staged), *FILE_ORDER)


def _fact_log(spark: SparkSession, work_dir: str) -> KeyedDeltaLog:
    return KeyedDeltaLog(spark, f"{work_dir}/fact_log", ["transaction_id"])


COMPACT_EVERY = 50


def _maybe_compact(log: KeyedDeltaLog, batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Fold the log into a snapshot every ``every`` batches, so reads stay bounded."""
    if every and batch_id % every == every - 1:
        log.compact(batch_id)


def _ingest(log: KeyedDeltaLog, work_dir: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append the batch's typed rows to the fact log; NULL-id rows go to a rejects folder."""
    typed = _typed_txns(batch)
    typed.where(F.col("transaction_id").isNull()).write.mode("overwrite").parquet(
        f"{work_dir}/rejected/{BATCH}={batch_id:012d}"
    )
    log.append(typed.where(F.col("transaction_id").isNotNull()), batch_id)
    return log.spark.read.parquet(f"{log.path}/{BATCH}={batch_id:012d}")


def _touched(log: KeyedDeltaLog, delta: DataFrame, batch_id: int, column: str) -> DataFrame:
    """Group values a batch changes: those of its rows and of the versions they replace."""
    touched = delta.select(column)
    prev = log.previous_versions(delta, batch_id)
    if prev is not None:
        touched = touched.unionByName(prev.select(column))
    return touched.distinct()


def stream_fact_ingest(spark: SparkSession, txns_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Upsert streamed transaction rows into the fact; the latest row per id wins."""
    log = _fact_log(spark, work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest(log, work_dir, batch, batch_id)
        _maybe_compact(log, batch_id, compact_every)

    run_to_completion(stream_files(spark, txns_path, max_files_per_trigger), handle, f"{work_dir}/_checkpoint")
    return log.current().select(*FACT_COLUMNS)


def stream_daily_totals(spark: SparkSession, txns_path: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day volume and value of the streamed fact, updated per batch, late rows included."""
    log = _fact_log(spark, work_dir)
    totals = VersionedTable(spark, f"{work_dir}/daily_totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = _ingest(log, work_dir, batch, batch_id)
        touched = _touched(log, delta, batch_id, "transaction_date")
        current = log.current_where("transaction_date", touched)
        recomputed = current.groupBy("transaction_date").agg(
            F.count(F.lit(1)).alias("transaction_volume"), money_sum("amount").alias("total_transaction_value")
        )
        replace_groups(totals, batch_id, "transaction_date", touched, recomputed)
        _maybe_compact(log, batch_id)

    run_to_completion(stream_files(spark, txns_path, max_files_per_trigger), handle, f"{work_dir}/_checkpoint")
    return totals.read()


VELOCITY_SECONDS = 600
HOUR_MICROS = 3600 * 1_000_000


def _hour(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(HOUR_MICROS))


def stream_velocity_alerts(spark: SparkSession, txns_path: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Burst alerts kept current per batch, recomputing only the hours a batch can change.

    A row at time t (new, or the version it replaces) changes only windows starting
    in [t - 10 min, t]. Their (account, hour) buckets are recomputed from the current
    rows of those hours and the following hour, so a busy account costs the hours
    it was touched in, not its whole history.
    """
    log = _fact_log(spark, work_dir)
    alerts = VersionedTable(spark, f"{work_dir}/velocity_alerts")
    keys = {"account_id": F.col("account_id"), "_hour": _hour(F.col("transaction_at"))}

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = _ingest(log, work_dir, batch, batch_id)
        changed = delta.select("account_id", "transaction_at")
        prev = log.previous_versions(delta, batch_id)
        if prev is not None:
            changed = changed.unionByName(prev.select("account_id", "transaction_at"))
        changed = changed.where(F.col("account_id").isNotNull() & F.col("transaction_at").isNotNull())
        ts = F.col("transaction_at")
        touched = changed.select(
            "account_id",
            F.explode(F.array(_hour(ts), _hour(ts - F.expr(f"INTERVAL {VELOCITY_SECONDS} SECONDS")))).alias("_hour"),
        ).distinct()
        needed = touched.select("account_id", F.explode(F.array(F.col("_hour"), F.col("_hour") + 1)).alias("_hour"))
        current = log.current_matching(needed, keys)
        recomputed = analytics.velocity_alerts(current).withColumn("_hour", _hour(F.col("window_start")))
        recomputed = recomputed.join(touched, ["account_id", "_hour"], "left_semi").drop("_hour")
        replace_matching(alerts, batch_id, touched,
                         {"account_id": F.col("account_id"), "_hour": _hour(F.col("window_start"))}, recomputed)
        _maybe_compact(log, batch_id)

    run_to_completion(stream_files(spark, txns_path, max_files_per_trigger), handle, f"{work_dir}/_checkpoint")
    return alerts.read()


def stream_feed_upsert(spark: SparkSession, feed_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving feed rows and upsert them; the newest row per id wins."""
    log = KeyedDeltaLog(spark, f"{work_dir}/sample_log", ["transaction_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = conform(batch, FEED, keep=FILE_ORDER)
        staged = staged.select(*[null_if_token(F.col(f.name)).alias(f.name) for f in FEED.fields], *FILE_ORDER)
        cleaned = clean_feed_rows(staged).where(F.col("transaction_id").isNotNull())
        log.append(cleaned, batch_id)
        _maybe_compact(log, batch_id)

    run_to_completion(stream_files(spark, feed_path, max_files_per_trigger), handle, f"{work_dir}/_checkpoint")
    return log.current().select(*CLEAN_COLUMNS)


def stream_fraud_label_join(spark: SparkSession, labels_path: str, fact: DataFrame, work_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Attach streamed fraud labels to the (static) fact; a re-score replaces the earlier label."""
    log = KeyedDeltaLog(spark, f"{work_dir}/label_log", ["transaction_id"])
    facts = fact.select("transaction_id", "amount", "channel_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = conform(batch, FRAUDS, keep=FILE_ORDER).where(F.col("transaction_id").isNotNull())
        labels = staged.select(
            "transaction_id", "fraud_type",
            parse_rounded_decimal(F.col("fraud_score"), 5, 4).alias("fraud_score"),
            cls.text_flag(F.col("is_fraud")).alias("confirmed"),
            *FILE_ORDER,
        )
        log.append(labels.join(facts, "transaction_id", "inner"), batch_id)
        _maybe_compact(log, batch_id)

    run_to_completion(stream_files(spark, labels_path, max_files_per_trigger), handle, f"{work_dir}/_checkpoint")
    return log.current().select("transaction_id", "fraud_type", "fraud_score", "confirmed", "amount", "channel_id")
