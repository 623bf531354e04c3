"""Jobs whose result depends on file order, checked against pandas over the same files.

pandas reads a Parquet file's rows in file order, so ``drop_duplicates(keep=...)``,
``cummax`` and ``cumsum`` give brute-force answers to compare with.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from kasira import jobs
from tests.helpers import assert_same_rows

OUTGOING = {"DEBIT", "TRANSFER_OUT", "PEMBAYARAN", "TARIK_TUNAI"}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


def _pd(root, table):
    return pd.read_parquet(f"{root}/{table}.parquet")


def _fact(root):
    t = _pd(root, "bank_txns")
    t = t[t.transaction_id.notna()].drop_duplicates("transaction_id", keep="last").copy()
    t["date"] = pd.to_datetime(t.transaction_date, format="%Y-%m-%d", errors="coerce")
    t["ts"] = pd.to_datetime(t.transaction_at, format="%Y-%m-%d %H:%M:%S", errors="coerce")
    t["amt"] = pd.to_numeric(t.amount, errors="coerce")
    return t


def test_fact_keeps_last_row_per_id(spark, root):
    want = _fact(root)
    got = jobs.load_fact_transactions(spark, root).select("transaction_id", "status", "reference_no").collect()
    assert_same_rows(got, want[["transaction_id", "status", "reference_no"]].itertuples(index=False))


def test_channel_failure_rate(spark, root):
    t = _fact(root)
    t["month"] = t.date.dt.to_period("M").dt.start_time.dt.date
    g = t.groupby(["channel_id", "month"], dropna=False)
    want = pd.DataFrame({
        "total": g.size(),
        "failed": g.status.apply(lambda s: (s == "FAILED").sum()),
        "pending": g.status.apply(lambda s: (s == "PENDING").sum()),
    }).reset_index()
    want["rate"] = want.failed / want.total
    want["month"] = want.month.where(want.month.notna(), None)
    got = jobs.channel_failure_rate(spark, root).collect()
    assert_same_rows(got, want.astype(object).where(want.notna(), None).itertuples(index=False))


def test_late_arrivals(spark, root):
    t = _pd(root, "bank_txns")
    t["ts"] = pd.to_datetime(t.transaction_at, format="%Y-%m-%d %H:%M:%S", errors="coerce")
    t = t[t.transaction_id.notna() & t.ts.notna()].copy()
    t["seen"] = t.ts.cummax().shift(1)
    first = t.drop_duplicates("transaction_id", keep="first")
    late = first[(first.seen - first.ts) > pd.Timedelta(hours=24)]
    want = [(r.transaction_id, r.ts.to_pydatetime(), r.seen.to_pydatetime(),
             int((r.seen - r.ts) // pd.Timedelta(hours=1))) for r in late.itertuples()]
    assert_same_rows(jobs.late_arrivals_report(spark, root).collect(), want)


def test_account_running_net_flow(spark, root):
    t = _fact(root)
    t = t[(t.status == "SUCCESS") & t.account_id.notna() & t.ts.notna()].copy()
    t["signed"] = np.where(t.transaction_type.isin(OUTGOING), -t.amt, t.amt)
    t["signed"] = t.signed.fillna(0.0)
    t = t.sort_values(["account_id", "ts", "transaction_id"])
    t["run"] = t.groupby("account_id").signed.cumsum()
    want = [(r.transaction_id, r.run) for r in t.itertuples()]
    got = jobs.account_running_net_flow(spark, root).select("transaction_id", "running_net_flow").collect()
    assert_same_rows(got, want)


def test_fraud_review_sample(spark, root):
    t = _fact(root)
    t = t[t.status == "SUCCESS"]
    pick = t[[int(hashlib.md5(f"42:{int(i)}".encode()).hexdigest()[:8], 16) % 10000 < 120
              for i in t.transaction_id]]
    got = jobs.fraud_review_sample(spark, root).select("transaction_id", "transaction_code").collect()
    assert_same_rows(got, pick[["transaction_id", "transaction_code"]].itertuples(index=False))


def test_customer_rfm_scores(spark, root):
    t = _fact(root)
    t = t[t.customer_id.notna()]
    g = t.groupby("customer_id")
    df = pd.DataFrame({"last": g.date.max(), "frequency": g.size(), "monetary": g.amt.sum(min_count=1).fillna(0)})
    df["recency"] = (pd.Timestamp("2026-01-01") - df["last"]).dt.days
    n = len(df)
    df["r"] = 1 + (5 * (df.recency.rank(method="min", ascending=False, na_option="top") - 1) // n)
    df["f"] = 1 + (5 * (df.frequency.rank(method="min") - 1) // n)
    df["m"] = 1 + (5 * (df.monetary.rank(method="min") - 1) // n)
    want = [(int(k), int(r.r), int(r.f), int(r.m)) for k, r in df.iterrows()]
    got = jobs.customer_rfm(spark, root).select("customer_id", "r_score", "f_score", "m_score").collect()
    assert_same_rows(got, want)


def test_fraud_ids_and_latest_labels(spark, root):
    f = _pd(root, "fraud_flags")
    f = f[f.transaction_id.notna()].drop_duplicates("transaction_id", keep="last").sort_values("transaction_id")
    want = [(i + 1, int(t), s) for i, (t, s) in enumerate(zip(f.transaction_id, f.fraud_type))]
    got = jobs.load_dim_frauds(spark, root).select("fraud_id", "transaction_id", "fraud_type").collect()
    assert_same_rows(got, want)
    conf = f.is_fraud.str.lower() == "true"
    prec = jobs.fraud_level_precision(spark, root).collect()
    assert sum(r.labels for r in prec) == len(f)
    assert sum(r.confirmed for r in prec) == int(conf.sum())


def test_attach_account_owner(spark, root):
    a = _pd(root, "bank_accounts")
    a = a[a.account_id.notna()].drop_duplicates("account_id", keep="last")
    a = a[a.status == "ACTIVE"][["account_id", "customer_id", "branch_id"]]
    t = _fact(root)[["transaction_id", "account_id"]]
    want = t.merge(a, on="account_id")[["transaction_id", "account_id", "customer_id", "branch_id"]]
    want = want.astype(object).where(want.notna(), None)
    got = jobs.attach_account_owner(spark, root).select(
        "transaction_id", "account_id", "owner_customer_id", "owner_branch_id").collect()
    assert_same_rows(got, want.itertuples(index=False))


def test_dedupe_conflicts_and_primary_keys(spark, root):
    t = _pd(root, "bank_txns")
    t = t[t.transaction_id.notna()]
    versions = t.astype(str).drop_duplicates().transaction_id.value_counts()
    conflicting = {int(float(k)) for k in versions[versions > 1].index}
    got = jobs.dedupe_conflicts(spark, root).where("table_name = 'bank_txns'").collect()
    assert {r.key_value for r in got} == {str(k) for k in conflicting}
    counts = t.transaction_id.value_counts()
    keys = jobs.check_primary_keys(spark, root).where("table_name = 'bank_txns' and key_value is not null").collect()
    assert {(r.key_value, r.row_count) for r in keys} == {(str(int(k)), int(v)) for k, v in counts[counts > 1].items()}


def test_fraud_flag_latency_counts_latest_confirmed_labels(spark, root):
    f = _pd(root, "fraud_flags")
    f = f[f.transaction_id.notna()].drop_duplicates("transaction_id", keep="last")
    f = f[f.is_fraud.str.lower() == "true"]
    t = _fact(root)[["transaction_id", "ts"]]
    joined = f.merge(t, on="transaction_id")
    got = jobs.fraud_flag_latency(spark, root).collect()
    assert sum(r.cases for r in got) == len(joined)
    flagged = pd.to_datetime(joined.flagged_at.str.slice(0, 19), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    hours = (flagged - joined.ts).dt.total_seconds() / 3600
    assert max(r.max_hours or 0 for r in got) == pytest.approx(hours[hours >= 0].max())
