"""Queries without expected-result SQL, checked against pandas over the same files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kasira import jobs
from tests.helpers import assert_same_rows

TOKENS = {"", "NA", "N/A", "NULL", "NaN", "nan", "null", "None"}


@pytest.fixture(scope="module")
def root(sf001):
    return sf001


def _pd(root, table):
    return pd.read_parquet(f"{root}/{table}.parquet")


def _fact(root):
    t = _pd(root, "bank_txns")
    t = t[t.transaction_id.notna()].drop_duplicates("transaction_id", keep="last").copy()
    t["date"] = pd.to_datetime(t.transaction_date, format="%Y-%m-%d", errors="coerce")
    t["amt"] = pd.to_numeric(t.amount, errors="coerce")
    return t


def _labels(root):
    f = _pd(root, "fraud_flags")
    f = f[f.transaction_id.notna()].drop_duplicates("transaction_id", keep="last").copy()
    f["confirmed"] = f.is_fraud.str.lower() == "true"
    f["score"] = pd.to_numeric(f.fraud_score, errors="coerce")
    return f


def _feed(root):
    f = _pd(root, "trx_feed").map(lambda v: None if v in TOKENS else v)
    f = f[f.TransactionID.notna()].drop_duplicates("TransactionID", keep="first").copy()
    f["amount"] = pd.to_numeric(f.TransactionAmount.str.strip(), errors="coerce")
    f["date"] = pd.to_datetime(f.TransactionDate, format="%Y-%m-%d %H:%M:%S", errors="coerce")
    logins = pd.to_numeric(f.LoginAttempts, errors="coerce")
    f["logins"] = logins.where((logins == logins.round()) & logins.between(-32768, 32767))
    return f


def test_approximate_statistics_within_bounds(spark, root):
    t = _fact(root)
    t["month"] = t.date.dt.to_period("M").dt.start_time.dt.date
    exact = t.groupby(["branch_id", "month"], dropna=False).customer_id.nunique()
    got = {(r.branch_id, r.month_start): r.approx_customers
           for r in jobs.approx_distinct_customers_by_branch_month(spark, root).collect()}
    assert len(got) == len(exact)
    for (b, m), n in exact.items():
        key = (None if pd.isna(b) else int(b), None if pd.isna(m) else m)
        assert abs(got[key] - n) <= 0.05 * n + 1e-9

    amounts = t[t.amt.notna()]
    pct = {r.channel_id: r for r in jobs.approx_amount_percentiles_by_channel(spark, root).collect()}
    for ch, g in amounts.groupby("channel_id", dropna=False):
        vals = np.sort(g.amt.to_numpy())
        r = pct[None if pd.isna(ch) else int(ch)]
        for p, got_v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            exact_rank = int(np.ceil(p * len(vals)))
            ranks = np.searchsorted(vals, got_v, side="right")
            assert abs(ranks - exact_rank) <= max(1, 0.005 * len(vals)) or got_v == vals[exact_rank - 1]

    accts = t[t.account_id.notna()].account_id.value_counts() / t.account_id.notna().sum()
    hh = {r.account_id: r.estimated_share for r in jobs.heavy_hitter_accounts(spark, root).collect()}
    assert {int(a) for a in accts[accts > 0.001].index} <= set(hh)
    assert not ({int(a) for a in accts[accts <= 0.0005].index} & set(hh))


def test_fraud_by_type_month_and_channel_rate(spark, root):
    t, f = _fact(root), _labels(root)
    j = f[f.confirmed].merge(t[["transaction_id", "date", "amt"]], on="transaction_id")
    j["month"] = j.date.dt.to_period("M").dt.start_time.dt.date
    g = j.groupby(["month", "fraud_type"], dropna=False)
    want = [(m, ft, len(x), x.amt.sum(), x.score.mean()) for (m, ft), x in g]
    assert_same_rows(jobs.fraud_by_type_month(spark, root).collect(), want)

    ch = _pd(root, "bank_channels").drop_duplicates("channel_id", keep="last")
    ok = t[t.status == "SUCCESS"].merge(ch[["channel_id", "channel_name"]], on="channel_id")
    ok = ok.merge(f[f.confirmed][["transaction_id"]].assign(c=True), on="transaction_id", how="left")
    ok["c"] = ok.c.notna()
    want = [(int(c), n, len(x), int(x.c.sum()), x.c.sum() / len(x), x.amt[x.c].sum())
            for (c, n), x in ok.groupby(["channel_id", "channel_name"])]
    assert_same_rows(jobs.fraud_rate_by_channel(spark, root).collect(), want)


def test_churn_by_credit_activity(spark, root):
    c = _pd(root, "churn_records")
    c = c[c.CustomerId.notna()].drop_duplicates("CustomerId", keep="last").copy()
    c["seg"] = pd.cut(c.CreditScore.astype(float), [-np.inf, 580, 670, 740, 800, np.inf], right=False,
                      labels=["Poor", "Fair", "Good", "Very Good", "Exceptional"]).astype(object)
    c.loc[c.CreditScore.isna(), "seg"] = "Exceptional"
    c["active"] = c.IsActiveMember.map(lambda v: None if pd.isna(v) else bool(v))
    c["exit"] = c.Exited.fillna(0).astype(int) != 0
    c["bal"] = c.Balance.astype(float)
    want = [(s, a, len(x), int(x.exit.sum()), x.exit.sum() / len(x), x.bal.mean())
            for (s, a), x in c.groupby(["seg", "active"], dropna=False)]
    assert_same_rows(jobs.churn_by_credit_activity(spark, root).collect(), want)


def test_feed_reports_use_the_first_row_per_id(spark, root):
    f = _feed(root)
    d = f[f.DeviceID.notna() & f.AccountID.notna()]
    g = d.groupby("DeviceID")
    dev = [(k, x.AccountID.nunique(), len(x), x.date.min(), x.date.max()) for k, x in g if x.AccountID.nunique() >= 3]
    assert_same_rows(jobs.feed_device_sharing(spark, root).collect(),
                     [tuple(None if pd.isna(v) else v for v in r) for r in dev])

    risky = f.logins > 3
    rows = []
    for acct, x in f.groupby("AccountID", dropna=False):
        r = x[x.logins > 3]
        if len(r):
            rows.append((None if pd.isna(acct) else acct, len(r), len(x), int(x.logins.max()), r.amount.sum()))
    assert risky.any()
    assert_same_rows(jobs.feed_login_risk(spark, root).collect(), rows)

    f["fd"] = f.date.dt.date
    daily = [(None if pd.isna(k[0]) else k[0], k[1], k[2], len(x),
              x.amount.sum() if x.amount.notna().any() else None, int(x.amount.isna().sum()))
             for k, x in f.groupby(["fd", "Channel", "TransactionType"], dropna=False)]
    assert_same_rows(jobs.feed_daily_totals(spark, root).collect(), daily)


def test_branch_digital_adoption_adds_up(spark, root):
    rows = jobs.branch_digital_adoption(spark, root).collect()
    per_branch = {}
    for r in rows:
        assert 0 <= r.digital_volume <= r.transaction_volume
        per_branch[r.branch_id] = per_branch.get(r.branch_id, 0) + r.transaction_volume
    perf = {r.branch_id: r.transaction_volume for r in jobs.branch_performance(spark, root).collect()}
    assert per_branch == perf
    s = jobs.star(spark, root)
    want = (s.fact.join(s.branches.select("branch_id"), "branch_id")
            .join(s.channels.where("is_digital").select("channel_id"), "channel_id").count())
    assert sum(r.digital_volume for r in rows) == want


def test_device_account_clusters_match_union_find(spark, root):
    f = _feed(root)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col, tag in (("DeviceID", "d:"), ("IPAddress", "i:")):
        for acct, tok in f[f.AccountID.notna() & f[col].notna()][["AccountID", col]].itertuples(index=False):
            a, b = find(("a", acct)), find(("t", tag + tok))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "a":
            groups.setdefault(find(node), []).append(node[1])
    want = []
    for members in groups.values():
        if len(members) >= 2:
            want += [(m, min(members), len(members)) for m in members]
    assert_same_rows(jobs.device_account_clusters(spark, root).collect(), want)


def test_account_branch_mismatch(spark, root):
    a = _pd(root, "bank_accounts")
    a = a[a.account_id.notna()].drop_duplicates("account_id", keep="last")
    c = _pd(root, "bank_customers")
    c = c[c.customer_id.notna()].drop_duplicates("customer_id", keep="last")
    b = _pd(root, "bank_branches").drop_duplicates("branch_id", keep="last")[["branch_id", "region"]]
    j = a.merge(c[c.branch_id.notna()][["customer_id", "branch_id"]], on="customer_id", suffixes=("", "_home"))
    j = j.merge(b, on="branch_id", how="left")
    j["diff"] = j.branch_id != j.branch_id_home
    want = [(None if pd.isna(r) else r, len(x), int(x["diff"].sum()), x["diff"].sum() / len(x))
            for r, x in j.groupby("region", dropna=False)]
    assert_same_rows(jobs.account_branch_mismatch(spark, root).collect(), want)
