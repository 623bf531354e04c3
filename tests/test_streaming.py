"""Streaming jobs: the final tables do not depend on batch boundaries and survive a restart."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from kasira.operators.dedupe import keep_last
from kasira.plans import analytics, feed, loads
from kasira.plans.fraud import latest_labels
from kasira.sources.extracts import Extracts
from kasira.streaming import flows
from tests.helpers import assert_same_rows


def _split(src: str, folder: str, parts: int, first: int = 0, count: int | None = None) -> None:
    """Write consecutive slices of ``src`` as part files, oldest first (the stream's order)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, parts if count is None else first + count):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.05)


@pytest.fixture(scope="module")
def batch_fact(spark, sf001):
    return loads.build_fact_transactions(Extracts(spark, sf001)("bank_txns")).drop("etl_loaded_at").cache()


def test_fact_ingest_independent_of_batches_and_restart(spark, sf001, scratch, batch_fact):
    folder = f"{scratch}/txns"
    _split(f"{sf001}/bank_txns.parquet", folder, 4, 0, 2)
    flows.stream_fact_ingest(spark, folder, f"{scratch}/w1", max_files_per_trigger=1)
    _split(f"{sf001}/bank_txns.parquet", folder, 4, 2, 2)
    resumed = flows.stream_fact_ingest(spark, folder, f"{scratch}/w1", max_files_per_trigger=1)
    single = flows.stream_fact_ingest(spark, f"{sf001}/bank_txns.parquet", f"{scratch}/w2")
    assert_same_rows(resumed.collect(), batch_fact.collect(), "resumed")
    assert_same_rows(single.collect(), batch_fact.collect(), "single")
    batches = spark.read.parquet(f"{scratch}/w1/fact_log").select("batch").distinct().count()
    assert batches == 4


def test_daily_totals_and_alerts_follow_late_rows(spark, sf001, scratch, batch_fact):
    folder = f"{scratch}/txns"
    _split(f"{sf001}/bank_txns.parquet", folder, 3)
    totals = flows.stream_daily_totals(spark, folder, f"{scratch}/t", max_files_per_trigger=1)
    want = batch_fact.groupBy("transaction_date").agg({"*": "count", "amount": "sum"})
    want = want.select("transaction_date", "count(1)", "sum(amount)").collect()
    assert_same_rows(totals.collect(), want)
    alerts = flows.stream_velocity_alerts(spark, folder, f"{scratch}/v", max_files_per_trigger=1)
    assert_same_rows(alerts.collect(), analytics.velocity_alerts(batch_fact).collect())


def test_feed_upsert_keeps_newest_row(spark, sf001, scratch):
    folder = f"{scratch}/feed"
    _split(f"{sf001}/trx_feed.parquet", folder, 3)
    got = flows.stream_feed_upsert(spark, folder, f"{scratch}/f", max_files_per_trigger=1)
    rows = feed.clean_feed_rows(Extracts(spark, sf001)("trx_feed")).where("transaction_id is not null")
    want = keep_last(rows, ["transaction_id"]).select(*feed.CLEAN_COLUMNS)
    assert_same_rows(got.collect(), want.collect())


def test_label_join_uses_latest_label(spark, sf001, scratch, batch_fact):
    got = flows.stream_fraud_label_join(spark, f"{sf001}/fraud_flags.parquet", batch_fact, f"{scratch}/l")
    labels = latest_labels(Extracts(spark, sf001)("fraud_flags"))
    want = labels.join(batch_fact.select("transaction_id", "amount", "channel_id"), "transaction_id").select(
        "transaction_id", "fraud_type", "score", "confirmed", "amount", "channel_id").collect()
    got_rows = [(r.transaction_id, r.fraud_type, r.confirmed, r.amount, r.channel_id) for r in got.collect()]
    assert_same_rows(got_rows, [(r[0], r[1], r[3], r[4], r[5]) for r in want])


def test_compacted_log_gives_the_same_table(spark, sf001, scratch, batch_fact):
    folder = f"{scratch}/txns"
    _split(f"{sf001}/bank_txns.parquet", folder, 5)
    got = flows.stream_fact_ingest(spark, folder, f"{scratch}/c", max_files_per_trigger=1, compact_every=2)
    assert_same_rows(got.collect(), batch_fact.collect())
    from kasira.streaming.ingest import KeyedDeltaLog

    assert KeyedDeltaLog(spark, f"{scratch}/c/fact_log", ["transaction_id"]).snapshots.current_version() is not None


def test_streams_follow_corrections_that_move_rows(spark, data_dir, scratch):
    """The odd tables hold corrections that change a transaction's account, time and date."""
    from pyspark.sql import functions as F

    odd = data_dir / "odd"
    if not odd.exists():
        pytest.skip("no odd tables")
    folder = f"{scratch}/txns"
    _split(f"{odd}/bank_txns.parquet", folder, 4)
    fact = loads.build_fact_transactions(Extracts(spark, str(odd))("bank_txns")).drop("etl_loaded_at")
    alerts = flows.stream_velocity_alerts(spark, folder, f"{scratch}/v", max_files_per_trigger=1)
    assert_same_rows(alerts.collect(), analytics.velocity_alerts(fact).collect())
    totals = flows.stream_daily_totals(spark, folder, f"{scratch}/t", max_files_per_trigger=1)
    want = fact.groupBy("transaction_date").agg(F.count(F.lit(1)), F.sum("amount"))
    assert_same_rows(totals.collect(), want.collect())


def test_feed_upsert_on_rows_that_change_every_column(spark, data_dir, scratch):
    odd = data_dir / "odd"
    if not odd.exists():
        pytest.skip("no odd tables")
    folder = f"{scratch}/feed"
    _split(f"{odd}/trx_feed.parquet", folder, 3)
    got = flows.stream_feed_upsert(spark, folder, f"{scratch}/f", max_files_per_trigger=1)
    rows = feed.clean_feed_rows(Extracts(spark, str(odd))("trx_feed")).where("transaction_id is not null")
    want = keep_last(rows, ["transaction_id"]).select(*feed.CLEAN_COLUMNS)
    assert_same_rows(got.collect(), want.collect())


def test_fact_ingest_reports_null_id_rows(spark, sf001, scratch):
    flows.stream_fact_ingest(spark, f"{sf001}/bank_txns.parquet", f"{scratch}/r")
    rejected = spark.read.parquet(f"{scratch}/r/rejected").count()
    raw_nulls = pq.read_table(f"{sf001}/bank_txns.parquet").column("transaction_id").null_count
    assert rejected == raw_nulls > 0
