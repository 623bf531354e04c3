"""Deliveries with bad rows: what is refused and why, and what readers find afterwards."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest

from kasira.plans import delivery, loads
from kasira.sources.extracts import Extracts
from kasira.sources.schemas import FOREIGN_KEYS, STAR_KEYS, STAR_ORDER, WIDTHS

KEYS = {"bank_branches": "branch_id", "bank_channels": "channel_id", "bank_customers": "customer_id",
        "bank_accounts": "account_id", "bank_txns": "transaction_id", "fraud_flags": "transaction_id"}
TARGETS = {"bank_branches": "dim_branches", "bank_channels": "dim_channels", "bank_customers": "dim_customers",
           "bank_accounts": "dim_accounts", "bank_txns": "fact_transactions", "fraud_flags": "dim_frauds"}
FORMATS = {"date": ["open_date", "close_date", "birth_date", "registration_date", "transaction_date"],
           "time": ["transaction_at", "flagged_at"], "money": ["amount", "balance_before", "balance_after"]}


def converts(column: str, text: str) -> bool:
    """Whether a database would take the text for the column's type."""
    try:
        if column in FORMATS["date"]:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text)) and bool(datetime.strptime(text, "%Y-%m-%d"))
        if column in FORMATS["time"]:
            return bool(re.fullmatch(r"[-\d]{10} [:\d]{8}(\.\d{1,6})?", text)) and bool(
                datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S"))
        if column in FORMATS["money"]:
            number = Decimal(text)
            return number.as_tuple().exponent >= -2 and abs(number) < 10**16
    except (ValueError, InvalidOperation):
        return False
    return column != "fraud_score" or abs(round(Decimal(text), 4)) < 10


def refused_keys(x: Extracts) -> set[tuple[str, int, str]]:
    """Judge the last row of every key in plain Python."""
    loaded = {"dim_dates": {int(r.full_date.replace("-", "")) for r in x("bank_calendar").collect()
                            if r.full_date is not None and converts("open_date", r.full_date)}}
    found = set()
    for source, key in KEYS.items():
        rows = {r[key]: r.asDict() for r in x(source).orderBy("_src_file", "_src_row").collect() if r[key] is not None}
        numbers: dict[str, int] = {}
        for k in sorted(rows) if source == "bank_accounts" else ():
            numbers.setdefault(rows[k]["account_no"], k)
        for k, row in rows.items():
            if source == "bank_txns":
                day = row["transaction_date"]
                row["transaction_date_id"] = int(day.replace("-", "")) if converts("open_date", day) else None
            reasons = {
                "width": any(len(row[c] or "") > w for c, w in WIDTHS.get(source, {}).items()),
                "cast": any(not converts(c, v) for c, v in row.items() if isinstance(v, str)),
                "account_no": source == "bank_accounts" and row["account_no"] is not None
                and numbers[row["account_no"]] < k,
                "parent": any(row[c] is not None and row[c] not in loaded[parent]
                              for child, c, parent, _ in FOREIGN_KEYS if child == TARGETS[source]),
            }
            found |= {(TARGETS[source], k, reason) for reason, applies in reasons.items() if applies}
        loaded[TARGETS[source]] = set(rows) - {k for t, k, _ in found if t == TARGETS[source]}
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def delivered(request, spark, data_dir, tmp_path_factory):
    root = data_dir / request.param
    if not root.exists():
        pytest.skip(f"no {request.param} tables")
    x = Extracts(spark, str(root))
    return x, delivery.load_delivery(x, str(tmp_path_factory.mktemp("delivery")))


def test_refused_rows_equal_plain_judgement(delivered):
    x, star = delivered
    want = refused_keys(x)
    got = [tuple(r) for r in star.refused.collect()]
    assert set(got) == want and len(got) == len(want)
    assert {reason for _, _, reason in want} >= {"width", "account_no", "parent"}


def test_accepted_rows_are_those_of_the_load_jobs(delivered):
    x, star = delivered
    refused = star.refused
    built = loads.Star(x)
    for name in STAR_ORDER:
        key = STAR_KEYS[name]
        gone = refused.where(refused.target_table == name).select(refused.key_value.alias(key)).distinct()
        every = built.table(name)
        want = every.join(gone, key, "left_anti").select(*every.columns).collect()
        assert sorted(want, key=str) == sorted(star.table(name).collect(), key=str), name
        assert len({row[key] for row in want}) == len(want)
    for child, column, parent, key in FOREIGN_KEYS:
        keys = star.table(parent).select(key)
        rows = star.table(child).dropna(subset=[column])
        assert rows.join(keys, rows[column] == keys[key], "left_anti").count() == 0


class Broken(Extracts):
    """Extracts of which the labels, the last table, cannot be read."""

    def __call__(self, table, text_nulls=None):
        if table == "fraud_flags":
            raise OSError("made to fail")
        return super().__call__(table, text_nulls).where("false")


def test_failed_delivery_leaves_the_previous_one(spark, sf001, scratch):
    first = delivery.load_delivery(Extracts(spark, sf001), scratch, loaded_at=datetime(2026, 1, 1))
    counts = {name: first.table(name).count() for name in STAR_ORDER}
    with pytest.raises(OSError, match="made to fail"):
        delivery.load_delivery(Broken(spark, sf001), scratch, loaded_at=datetime(2026, 2, 1))
    found = delivery.DeliveredStar(spark, scratch)
    assert {name: found.table(name).count() for name in STAR_ORDER} == counts
    with pytest.raises(ValueError, match="newer"):
        delivery.load_delivery(Extracts(spark, sf001), scratch, loaded_at=datetime(2025, 1, 1))


def test_reader_keeps_its_delivery_until_it_looks_again(spark, sf001, scratch):
    x = Extracts(spark, sf001)
    old = delivery.load_delivery(x, scratch, loaded_at=datetime(2026, 1, 1))
    new = delivery.load_delivery(x, scratch, loaded_at=datetime(2026, 2, 1))
    stamps = [s.customers.select("etl_loaded_at").distinct().collect() for s in (old, new)]
    assert [r[0][0].month for r in stamps] == [1, 2]
    assert delivery.load_delivery(x, scratch, loaded_at=datetime(2026, 2, 1)).version == new.version
