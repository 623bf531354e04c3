"""Ledger checks, history features and row versions against plain Python over the same rows."""

from __future__ import annotations

import math
from calendar import monthrange
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from kasira import jobs
from kasira.plans.history import RowHistory
from kasira.sources.extracts import FILE_ORDER, Extracts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    if not (data_dir / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_dir / request.param)


def latest(spark, root: str, table: str, key: str) -> dict:
    """Each key's last row in file order, read in plain Python."""
    rows = Extracts(spark, root)(table).orderBy(*FILE_ORDER).collect()
    return {r[key]: r for r in rows if r[key] is not None}


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def postings_by_account(spark, root: str, *needed: str) -> dict:
    accounts = defaultdict(list)
    for r in latest(spark, root, "bank_ledger", "posting_id").values():
        if all(r[c] is not None for c in ("account_id", *needed)):
            accounts[r.account_id].append(r)
    return {a: sorted(rows, key=lambda r: (r.posted_at, r.posting_id)) for a, rows in accounts.items()}


def test_balance_continuity(spark, root):
    want = set()
    for rows in postings_by_account(spark, root).values():
        for before, r in zip(rows, rows[1:]):
            a, b = money(before.balance_after), money(r.balance_before)
            if None not in (a, b) and a != b:
                want.add((r.posting_id, r.account_id, before.posting_id, a, b, b - a))
    got = [(r.posting_id, r.account_id, r.previous_posting_id, r.previous_balance_after, r.balance_before, r.difference)
           for r in jobs.balance_continuity(spark, root).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_monthly_account_balance(spark, root):
    want = {}
    for account, rows in postings_by_account(spark, root, "balance_after").items():
        closing = {r.posted_at[:10]: money(r.balance_after) for r in rows}
        day, balance, months = date.fromisoformat(rows[0].posted_at[:10]), None, defaultdict(list)
        while day < date(2026, 1, 1):
            balance = closing.get(day.isoformat(), balance)
            months[day.replace(day=1)].append(balance)
            day += timedelta(days=1)
        for month, balances in months.items():
            n = sum(r.posted_at.startswith(month.strftime("%Y-%m")) for r in rows)
            want[account, month] = (n, balances[-1], float(sum(balances)) / len(balances))
    got = {(r.account_id, r.month_start): r for r in jobs.monthly_account_balance(spark, root).collect()}
    assert want and set(got) == set(want)
    for key, (n, closing, average) in want.items():
        assert (got[key].postings, got[key].closing_balance) == (n, closing)
        assert math.isclose(got[key].average_balance, average, rel_tol=1e-12)


def test_quiet_months_carry_the_balance(spark):
    from kasira.plans.ledger import monthly_account_balance

    rows = [(1, 7, datetime(2025, 4, 30, 12), Decimal(100)), (2, 8, datetime(2025, 12, 31, 23, 59), Decimal(5))]
    made = spark.createDataFrame(
        rows, "posting_id long, account_id long, posted_at timestamp_ntz, balance_after decimal(18,2)")
    got = sorted(map(tuple, monthly_account_balance(made).collect()))
    assert got == [(7, date(2025, m, 1), int(m == 4), Decimal(100), 100.0) for m in range(4, 13)] + [
        (8, date(2025, 12, 1), 1, Decimal(5), 5.0)]
    assert monthrange(2025, 12)[1] == 31


def test_ledger_reconciliation(spark, root):
    paid = {k: r for k, r in latest(spark, root, "bank_txns", "transaction_id").items() if r.status == "SUCCESS"}
    posted = defaultdict(list)
    for r in latest(spark, root, "bank_ledger", "posting_id").values():
        if r.transaction_id is not None:
            posted[r.transaction_id].append(r)
    want = set()
    for k in {*paid, *posted}:
        rows, txn = posted[k], paid.get(k)
        amounts = [money(r.amount) for r in rows if r.amount is not None]
        issue = ("unknown" if txn is None else "missing" if not rows else "repeated" if len(rows) > 1
                 else "amount" if money(rows[0].amount) != money(txn.amount)
                 else "account" if rows[0].account_id != txn.account_id else None)
        if issue:
            want.add((k, issue, len(rows), money(txn.amount) if txn else None, sum(amounts) if amounts else None))
    got = [tuple(r) for r in jobs.ledger_reconciliation(spark, root).collect()]
    assert {w[1] for w in want} >= {"missing", "amount"}
    assert set(got) == want and len(got) == len(want)


def test_transaction_history_features(spark, root):
    known = {}
    for r in Extracts(spark, root)("fraud_flags").collect():
        if r.transaction_id is not None and r.is_fraud is not None and r.is_fraud.lower() == "true":
            flagged = datetime.fromisoformat(r.flagged_at)
            known[r.transaction_id] = min(known.get(r.transaction_id, flagged), flagged)
    accounts = defaultdict(list)
    for r in latest(spark, root, "bank_txns", "transaction_id").values():
        if r.account_id is not None:
            accounts[r.account_id].append((datetime.fromisoformat(r.transaction_at), r))
    got = {r.transaction_id: r for r in jobs.transaction_history_features(spark, root).collect()}
    assert len(got) == sum(map(len, accounts.values()))
    for rows in accounts.values():
        for at, r in rows:
            past = [(t, p) for t, p in rows if t < at]
            row = got[r.transaction_id]
            amounts = [float(p.amount) for _, p in past if p.amount is not None]
            mean = sum(amounts) / len(amounts) if amounts else 0
            assert row.account_id == r.account_id and row.prior_count == len(past)
            assert row.prior_count_24h == sum(t >= at - timedelta(hours=24) for t, _ in past)
            since = int((at - max(t for t, _ in past)).total_seconds()) if past else None
            assert row.seconds_since_previous == since
            assert row.new_channel == all(p.channel_id != r.channel_id for _, p in past)
            assert row.known_frauds == sum(known.get(p.transaction_id, at) < at for _, p in past)
            if mean and r.amount is not None:
                assert math.isclose(row.amount_ratio, float(r.amount) / mean, rel_tol=1e-9)
            else:
                assert row.amount_ratio is None


def test_issue_account_numbers(spark, root):
    accounts = latest(spark, root, "bank_accounts", "account_id")
    kept, want = {}, set()
    for k in sorted(accounts):
        kept.setdefault(accounts[k].account_no, k)
    kept.pop(None, None)
    for k, r in accounts.items():
        if kept.get(r.account_no) != k:
            number = f"000{k:08d}"
            want.add((k, r.account_no, number, number in kept))
    assert want and {tuple(r) for r in jobs.issue_account_numbers(spark, root).collect()} == want


def test_a_taken_number_is_marked(spark):
    from kasira.plans.quality import issue_account_numbers

    made = spark.createDataFrame([(1, "00000000003"), (2, "00000000003"), (3, None), (123456789, None)],
                                 "account_id long, account_no string")
    assert sorted(tuple(r) for r in issue_account_numbers(made).collect()) == [
        (2, "00000000003", "00000000002", False), (3, None, "00000000003", True),
        (123456789, None, "000123456789", False)]


def test_row_history(spark, scratch):
    def delivery(*rows):
        return spark.createDataFrame(rows, "id long, phone string, score int")

    history = RowHistory(spark, scratch, "id")
    days = [date(2026, m, 1) for m in (1, 2, 3)]
    first, second = delivery((1, "a", None), (2, "b", 2), (3, None, 3)), delivery((1, "a", None), (2, None, 2), (4, "d", 4))
    history.take_in(first, days[0])
    history.take_in(second, days[1])
    want = [(1, "a", None, days[0], None, True), (2, "b", 2, days[0], days[1], False), (2, None, 2, days[1], None, True),
            (3, None, 3, days[0], days[1], False), (4, "d", 4, days[1], None, True)]
    got = [tuple(r) for r in history.versions().collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    history.take_in(second, days[1])
    assert history.versions().count() == len(want)
    with pytest.raises(ValueError, match="before"):
        history.take_in(first, days[0])
    history.take_in(first, days[2])   # customer 3 comes back, with a gap between its versions
    back = [tuple(r)[3:] for r in history.versions().where("id = 3").orderBy("valid_from").collect()]
    assert back == [(days[0], days[1], False), (days[2], None, True)]
