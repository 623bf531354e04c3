"""What was known at a time: an account's past before each transaction, and the versions of customers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.functions.parse import parse_timestamp
from kasira.operators.checks import union_all
from kasira.operators.ordered import totals_before
from kasira.sources.tables import TableSet

DAY_SECONDS = 86_400


def fraud_known_from(flags: DataFrame) -> DataFrame:
    """``(transaction_id, known_at)``: when the fraud desk first confirmed a transaction as fraud."""
    confirmed = flags.where(F.col("transaction_id").isNotNull() & (F.lower("is_fraud") == "true"))
    return confirmed.groupBy("transaction_id").agg(
        F.min(parse_timestamp(F.col("flagged_at"), fraction=True)).alias("known_at"))


def transaction_history_features(fact: DataFrame, flags: DataFrame) -> DataFrame:
    """What was known about the account just before each transaction, for fraud models.

    Only transactions of an earlier time count as history, and a fraud only once it
    had been flagged. Every transaction is an event at its own time, another one
    when it leaves the 24-hour window, and a third when it becomes known as fraud;
    the features are totals of the account's earlier events.
    """
    txns = fact.where(F.col("account_id").isNotNull()).select(
        "transaction_id", "account_id", "channel_id", "amount", "transaction_at")
    at = F.col("transaction_at")

    def event(kind: str, time: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), time.alias("at"))

    known = F.when(F.col("known_at").isNotNull(), event("fraud", F.greatest(at, F.col("known_at"))))
    happened = F.array_compact(F.array(
        event("own", at), event("left", F.timestamp_add("SECOND", F.lit(DAY_SECONDS), at)), known))
    events = txns.join(fraud_known_from(flags), "transaction_id", "left").select(
        "account_id", F.explode(happened).alias("e"), "transaction_id", "channel_id", "amount").select(
        "account_id", "e.kind", "e.at", *(F.when(F.col("e.kind") == "own", F.col(c)).alias(c)
                                          for c in ("transaction_id", "channel_id", "amount")))
    counted = {kind: F.when(F.col("kind") == kind, 1).otherwise(0) for kind in ("own", "left", "fraud")}
    past = totals_before(
        events, "at", ["account_id"],
        {**counted, "amounts": F.when(F.col("amount").isNotNull(), 1).otherwise(0), "paid": F.col("amount")},
        {"latest": F.when(F.col("kind") == "own", F.col("at"))},
    ).where("kind = 'own'")
    # A channel is new in the transactions at its first time on the account.
    first = txns.groupBy(F.col("account_id").alias("_account"), F.col("channel_id").alias("_channel")).agg(
        F.min(at).alias("_time"), F.lit(True).alias("_first"))
    same = ((F.col("account_id") == F.col("_account")) & (F.col("at") == F.col("_time"))
            & F.col("channel_id").eqNullSafe(F.col("_channel")))
    marked = past.join(first, same, "left")
    mean = F.col("paid").cast("double") / F.col("amounts")

    def count(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    return marked.select(
        "transaction_id", "account_id", count(F.col("own")).alias("prior_count"),
        (count(F.col("own")) - count(F.col("left"))).alias("prior_count_24h"),
        F.timestamp_diff("SECOND", F.col("latest"), F.col("at")).alias("seconds_since_previous"),
        F.when(mean != 0, F.col("amount").cast("double") / mean).alias("amount_ratio"),
        F.coalesce("_first", F.lit(False)).alias("new_channel"),
        count(F.col("fraud")).alias("known_frauds"))


class RowHistory:
    """Every version of a table's rows across deliveries, with the dates between which it was valid.

    Each delivery stores the rows that it ended and all rows that are current after
    it. Ended rows are never written again, and a delivery becomes visible as a whole.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.tables = TableSet(spark, path)
        self.key = key

    def take_in(self, rows: DataFrame, delivered: date) -> None:
        """Compare a delivery, one row per key, with the current versions.

        Taking in the same delivery again changes nothing; one older than the last is an error.
        """
        version, last = delivered.strftime("%Y%m%d"), self.tables.current_version()
        if last is not None and last > version:
            raise ValueError(f"the delivery of {last} has been taken in before that of {version}")
        if last == version:
            return
        starting = rows.select("*", F.lit(delivered).alias("valid_from"))
        if last is None:
            current, ended = starting, starting.where("false")
        else:
            old = self.tables.read_table("current", last)
            new = rows.select(F.struct(*rows.columns).alias("_new"))
            both = old.select(F.struct(*rows.columns).alias("_old"), "valid_from").join(
                new, F.col(f"_old.{self.key}") == F.col(f"_new.{self.key}"), "full")
            stays = F.col("_old").eqNullSafe(F.col("_new"))
            current = both.where(F.col("_new").isNotNull()).select(
                "_new.*", F.when(stays, F.col("valid_from")).otherwise(F.lit(delivered)).alias("valid_from"))
            ended = both.where(F.col("_old").isNotNull() & ~stays).select("_old.*", "valid_from")
        self.tables.write_table(current, version, "current")
        self.tables.write_table(ended.withColumn("valid_to", F.lit(delivered)), version, "ended")
        self.tables.publish(version)

    def copy_to(self, path: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Write all versions to a new folder, with ``change`` applied to their rows."""
        taken_in = self.tables.published_versions()
        if not taken_in:
            return
        copy, last = TableSet(self.tables.spark, path), taken_in[-1]
        ended = union_all([self.tables.read_table("ended", version) for version in taken_in])
        copy.write_table(change(self.tables.read_table("current", last)), last, "current")
        copy.write_table(change(ended), last, "ended")
        copy.publish(last)

    def versions(self, columns: Sequence[str] | None = None) -> DataFrame:
        """All versions: the delivered columns (or some of them), ``valid_from``, ``valid_to`` and ``is_current``."""
        taken_in = self.tables.published_versions()
        current = self.tables.read_table("current", taken_in[-1])
        parts = [self.tables.read_table("ended", version) for version in taken_in]
        every = union_all([current.withColumn("valid_to", F.lit(None).cast("date")), *parts])
        kept = [c for c in current.columns if c != "valid_from"] if columns is None else columns
        return every.select(*kept, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
