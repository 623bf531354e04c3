"""Plan properties: no Python UDFs, small dimensions broadcast, no single-partition step over the fact."""

from __future__ import annotations

import contextlib
import io

import pytest

from kasira import jobs

REPORTS = ["daily_transactions", "weekly_transactions", "monthly_growth", "top_customers", "segment_distribution",
           "branch_performance", "region_performance", "channel_usage", "digital_migration", "product_performance",
           "customer_360", "account_running_net_flow", "late_arrivals_report", "velocity_alerts",
           "repeated_payment_detection", "check_foreign_keys", "dedupe_conflicts", "fraud_rate_by_channel"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, marker


def test_small_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.daily_transactions(spark, sf001))
    assert "BroadcastHashJoin" in plan
    plan = _plan(jobs.channel_usage(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.daily_transactions(spark, sf001))
    scan = [line for line in plan.splitlines() if "bank_txns.parquet" in line and "ReadSchema" in line][0]
    assert "transaction_id" in scan and "amount" in scan
    for unused in ("reference_no", "balance_before", "transaction_code", "customer_id"):
        assert unused not in scan.split("ReadSchema")[1]


def test_single_partition_steps_only_see_aggregates(spark, sf001):
    """Every move to a single partition takes aggregated rows (bucket or period totals), never raw rows."""
    seen = 0
    for name in ("account_running_net_flow", "late_arrivals_report", "customer_rfm", "load_dim_frauds",
                 "monthly_growth", "branch_monthly_growth"):
        df = getattr(jobs, name)(spark, sf001)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        lines = buf.getvalue().splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                child = lines[i + 1]
                seen += 1
                assert "Aggregate" in child or "Scan ExistingRDD" in child, (name, child)
    assert seen > 0
