"""Feed cleaning, load audit and merge on small hand-built feeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from kasira.plans import feed
from kasira.sources.extracts import null_if_token
from kasira.sources.schemas import FEED

# Made-up feed rows for the test; ids, accounts and devices are invented.
ROWS = [
    ("a", "AC1", "10.50", "2024-01-01 10:00:00", "25.0", "3", "D1", "10.0.0.1"),
    (None, "AC2", "1.00", "2024-01-01 10:00:00", "40", "1", "D1", "10.0.0.2"),
    ("a", "AC1", "99.00", "2024-01-02 10:00:00", "25", "1", "D1", "10.0.0.1"),
    ("NULL", "AC3", "bad", "yesterday", "abc", "99999", "D2", "10.0.0.3"),
    ("b", "AC4", " 1.234,50 ", "2024-02-30 10:00:00", "25.5", "4", "D2", "10.0.0.4"),
]


def _raw(spark):
    cols = ["TransactionID", "AccountID", "TransactionAmount", "TransactionDate", "CustomerAge",
            "LoginAttempts", "DeviceID", "IPAddress"]
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in cols))
    for f in FEED.fields:
        if f.name not in cols:
            df = df.withColumn(f.name, F.lit("x"))
    df = df.withColumn("_src_file", F.lit("feed")).withColumn("_src_row", F.monotonically_increasing_id())
    return df.select(*[null_if_token(F.col(f.name)).alias(f.name) for f in FEED.fields], "_src_file", "_src_row")


def test_clean_keeps_first_row_and_parses_leniently(spark):
    out = {r.transaction_id: r for r in feed.clean_transaction_feed(_raw(spark)).collect()}
    assert sorted(out) == ["a", "b"]
    a, b = out["a"], out["b"]
    assert (a.transaction_amount, a.customer_age, a.login_attempts) == (Decimal("10.50"), 25, 3)
    assert (b.transaction_amount, b.transaction_date, b.customer_age, b.login_attempts) == (None, None, None, 4)


def test_load_audit_counts(spark):
    r = feed.feed_load_audit(_raw(spark)).first()
    assert (r.rows_read, r.null_keys, r.duplicates_removed, r.rows_loaded) == (5, 2, 1, 2)


def test_login_risk_and_device_sharing(spark):
    cleaned = feed.clean_transaction_feed(_raw(spark))
    risk = {r.account_id: r for r in feed.feed_login_risk(cleaned).collect()}
    assert set(risk) == {"AC4"} and risk["AC4"].risky_amount == Decimal("0.00")
    assert feed.feed_device_sharing(cleaned, min_accounts=2).count() == 0


def test_merge_into_sample_is_atomic_and_rerunnable(spark, scratch):
    cleaned = feed.clean_transaction_feed(_raw(spark))
    target = cleaned.where(F.col("transaction_id") == "a")
    updates = cleaned.where(F.col("transaction_id") == "b")
    path = f"{scratch}/trx_sample"
    feed.replace_sample_table(spark, target, path, "0001")
    merged = feed.merge_into_sample(spark, path, updates, "0002")
    assert sorted(r.transaction_id for r in merged.collect()) == ["a", "b"]
    again = feed.merge_into_sample(spark, path, updates, "0003")
    assert sorted(r.transaction_id for r in again.collect()) == ["a", "b"]
