"""Late files, file order across batches, header spellings and empty groups."""

from __future__ import annotations

import datetime as dt
import os
import time
from kasira.plans.fraud import fraud_flag_latency
from kasira.sources.extracts import read_extract
from kasira.streaming.ingest import KeyedDeltaLog, run_to_completion, stream_files


def _deliver(spark, folder, name, rows, days_old):
    """Put one Parquet file with an age into a folder; the rows are made up for the test."""
    part = f"{folder}-{name}"
    spark.createDataFrame(rows, "k int, v string").coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    source = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.link(f"{part}/{source}", f"{folder}/{name}.parquet")
    stamp = time.time() - 86400 * days_old
    os.utime(f"{folder}/{name}.parquet", (stamp, stamp))


def test_streams_take_old_files_and_rank_by_file_order(spark, scratch):
    log = KeyedDeltaLog(spark, f"{scratch}/log", ["k"])
    folder = f"{scratch}/in"

    def take():
        run_to_completion(stream_files(spark, folder), log.append, f"{scratch}/cp")

    _deliver(spark, folder, "b", [(1, "from b"), (2, "from b")], days_old=0)
    take()
    _deliver(spark, folder, "a", [(1, "from a"), (3, "from a")], days_old=20)
    take()
    assert sorted(map(tuple, log.current().collect())) == [(1, "from b"), (2, "from b"), (3, "from a")]
    log.compact(1)
    assert sorted(map(tuple, log.current().collect())) == [(1, "from b"), (2, "from b"), (3, "from a")]


def test_feed_header_with_a_space_is_read(spark, scratch):
    spark.createDataFrame([("T1", "10.0.0.1")], ["TransactionID", "IP Address"]).write.parquet(
        f"{scratch}/trx_feed.parquet")
    assert read_extract(spark, scratch, "trx_feed").first()["IPAddress"] == "10.0.0.1"


def test_latency_of_labels_flagged_too_early_is_null(spark, sf001):
    from kasira import jobs

    star = jobs.star(spark, sf001)
    raw = read_extract(spark, sf001, "fraud_flags")
    early = raw.withColumn("flagged_at", raw["flagged_at"].substr(1, 0)).limit(0).unionByName(
        raw.selectExpr(*[f"'{dt.datetime(2000, 1, 1)}' as flagged_at" if c == "flagged_at" else c for c in raw.columns]))
    rows = fraud_flag_latency(early, star.fact, star.channels).collect()
    assert rows and all(r.share_within_24h is None for r in rows)
