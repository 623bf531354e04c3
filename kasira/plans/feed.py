"""Lenient cleaning of the raw transaction feed and the feed's risk reports.

The feed arrives as text with its own headers. Cleaning maps headers to
snake_case, reads the missing-value tokens as NULL, parses each value on its own
(unparseable values become NULL instead of failing the run), keeps the first row
per transaction id in file order and drops NULL ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.functions.parse import parse_decimal, parse_int, parse_smallint, parse_timestamp
from kasira.operators.dedupe import keep_first
from kasira.operators.graph import connected_components
from kasira.operators.merge import upsert
from kasira.plans.loads import DEFAULT_LOADED_AT, loaded_at_col
from kasira.plans.reports import money_sum, rows
from kasira.sources.extracts import FILE_ORDER
from kasira.sources.tables import VersionedTable

# Delivered feed headers -> snake_case names.
FEED_NAMES = {
    "TransactionID": "transaction_id", "AccountID": "account_id",
    "TransactionAmount": "transaction_amount", "TransactionDate": "transaction_date",
    "TransactionType": "transaction_type", "Location": "location", "DeviceID": "device_id",
    "IPAddress": "ip_address", "MerchantID": "merchant_id", "Channel": "channel",
    "CustomerAge": "customer_age", "CustomerOccupation": "customer_occupation",
    "TransactionDuration": "transaction_duration", "LoginAttempts": "login_attempts",
    "AccountBalance": "account_balance", "PreviousTransactionDate": "previous_transaction_date",
}

CLEAN_COLUMNS = [
    "transaction_id", "account_id", "transaction_amount", "transaction_date", "transaction_type",
    "location", "device_id", "ip_address", "merchant_id", "channel", "customer_age",
    "customer_occupation", "transaction_duration", "login_attempts", "account_balance",
    "previous_transaction_date",
]


def clean_feed_rows(raw: DataFrame) -> DataFrame:
    """Every feed row renamed and parsed leniently; file-order columns are kept when present."""
    r = raw.withColumnsRenamed(FEED_NAMES)
    keep = [c for c in FILE_ORDER if c in r.columns]
    return r.select(
        "transaction_id", "account_id",
        parse_decimal(F.col("transaction_amount")).alias("transaction_amount"),
        parse_timestamp(F.col("transaction_date")).alias("transaction_date"),
        "transaction_type", "location", "device_id", "ip_address", "merchant_id", "channel",
        parse_smallint(F.col("customer_age")).alias("customer_age"),
        "customer_occupation",
        parse_int(F.col("transaction_duration")).alias("transaction_duration"),
        parse_smallint(F.col("login_attempts")).alias("login_attempts"),
        parse_decimal(F.col("account_balance")).alias("account_balance"),
        parse_timestamp(F.col("previous_transaction_date")).alias("previous_transaction_date"),
        *keep,
    )


def clean_transaction_feed(raw: DataFrame, loaded_at: datetime | None = DEFAULT_LOADED_AT) -> DataFrame:
    """First row per transaction id in file order, NULL ids dropped, stamped with ``loaded_at``."""
    rows_ = clean_feed_rows(raw).where(F.col("transaction_id").isNotNull())
    first = keep_first(rows_, ["transaction_id"])
    return first.select(*CLEAN_COLUMNS, loaded_at_col(loaded_at).alias("etl_loaded_at"))


def feed_load_audit(raw: DataFrame, source_table: str = "trx_feed", target_table: str = "trx_sample") -> DataFrame:
    """Rows read, NULL keys, duplicates removed and rows loaded by one cleaning run."""
    tid = F.col("TransactionID") if "TransactionID" in raw.columns else F.col("transaction_id")
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(tid.isNull()).alias("null_keys"),
        F.countDistinct(tid).alias("_ids"),
    )
    dup = F.col("rows_read") - F.col("null_keys") - F.col("_ids")
    return counts.select(
        F.lit(source_table).alias("source_table"), "rows_read", "null_keys",
        dup.alias("duplicates_removed"),
        F.col("_ids").alias("rows_loaded"),
        F.lit(target_table).alias("target_table"),
    )


def feed_device_sharing(feed: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Devices used by at least ``min_accounts`` accounts, with activity span."""
    f = feed.where(F.col("device_id").isNotNull() & F.col("account_id").isNotNull())
    return f.groupBy("device_id").agg(
        F.countDistinct("account_id").alias("accounts"),
        rows().alias("transactions"),
        F.min("transaction_date").alias("first_seen"),
        F.max("transaction_date").alias("last_seen"),
    ).where(F.col("accounts") >= min_accounts)


def feed_login_risk(feed: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Accounts with rows after more than ``max_attempts`` login attempts."""
    risky = F.col("login_attempts") > max_attempts
    per = feed.groupBy("account_id").agg(
        F.count_if(risky).alias("risky_transactions"),
        rows().alias("total_transactions"),
        F.max("login_attempts").alias("max_login_attempts"),
        F.coalesce(money_sum(F.when(risky, F.col("transaction_amount"))), F.lit(0).cast("decimal(28,2)"))
        .alias("risky_amount"),
    )
    return per.where(F.col("risky_transactions") > 0)


def feed_daily_totals(feed: DataFrame) -> DataFrame:
    """Rows, amount and unparsed amounts per feed date, channel and type."""
    return feed.groupBy(
        F.to_date(F.col("transaction_date")).alias("feed_date"), "channel", "transaction_type"
    ).agg(
        rows().alias("transactions"),
        money_sum("transaction_amount").alias("total_amount"),
        F.count_if(F.col("transaction_amount").isNull()).alias("unparsed_amounts"),
    )


def device_account_clusters(feed: DataFrame) -> DataFrame:
    """Accounts linked through a shared device or IP address, by connected component."""
    acc = F.col("account_id")
    edges = feed.where(acc.isNotNull() & F.col("device_id").isNotNull()).select(
        acc.alias("node"), F.concat(F.lit("d:"), F.col("device_id")).alias("token")
    ).unionByName(
        feed.where(acc.isNotNull() & F.col("ip_address").isNotNull()).select(
            acc.alias("node"), F.concat(F.lit("i:"), F.col("ip_address")).alias("token")
        )
    )
    comps = connected_components(edges)
    return comps.where(F.col("component_size") >= 2).select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"), "component_size"
    )


def replace_sample_table(spark: SparkSession, cleaned: DataFrame, table_path: str, version: str) -> DataFrame:
    """Publish ``cleaned`` as the new version of the sample table and return the published rows.

    The previous version stays readable until the new one is completely written;
    rerunning with the same version rewrites the same folder.
    """
    table = VersionedTable(spark, table_path)
    table.write(cleaned, version)
    table.publish(version)
    return table.read(version)


def merge_into_sample(spark: SparkSession, table_path: str, updates: DataFrame, version: str) -> DataFrame:
    """Upsert ``updates`` (one row per id) into the current sample table as a new version.

    Incoming rows replace rows with the same ``transaction_id``; other rows stay.
    The merge reads the current version and writes a new one, so a failed merge
    leaves the current version untouched and a rerun with the same updates yields
    the same rows.
    """
    table = VersionedTable(spark, table_path)
    current = table.read()
    if table.is_published(version):
        return table.read(version)
    merged = updates if current is None else upsert(current, updates, ["transaction_id"])
    table.write(merged, version)
    table.publish(version)
    return table.read(version)
