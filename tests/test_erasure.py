"""Erasing customers from stored tables: no file keeps their data, and old extracts do not bring it back."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kasira.plans.erasure import CustomerStore
from kasira.plans.history import RowHistory

# Customers made up for the test; the last one lacks everything but the id.
FIRST = [(1, "Ana Invented", "a@example.org", "gold"), (2, "Ben Invented", None, "basic"), (3, None, None, None)]
SECOND = [(1, "Ana Renamed", "a@example.org", "gold"), (2, "Ben Invented", None, "gold"), (3, None, None, None)]
JANUARY, FEBRUARY, MARCH = date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)


def rows(spark, values):
    return spark.createDataFrame(values, "customer_id long, full_name string, email string, segment string")


@pytest.fixture()
def store(spark, scratch):
    store = CustomerStore(spark, scratch)
    store.load(rows(spark, SECOND), datetime(2026, 2, 1))
    store.take_in(rows(spark, FIRST), JANUARY)
    store.take_in(rows(spark, SECOND), FEBRUARY)
    return store


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "customer_id long")


def stored_values(folder: str) -> set:
    tables = [pq.ParquetFile(f).read().to_pylist() for f in Path(folder).rglob("*.parquet")]
    return {v for table in tables for row in table for v in row.values()}


def dimension(store) -> dict:
    return {r.customer_id: tuple(r)[1:] for r in store.customers().collect()}


def versions(store) -> set:
    return {tuple(r) for r in store.history.versions(["customer_id", "full_name", "segment"]).collect()}


def test_erased_everywhere_and_for_good(spark, store, scratch):
    before = versions(store)
    assert "Ana Invented" in stored_values(scratch)
    store.erase(ids(spark, 1, 1, None, 99))
    want = {1: (None, None, "gold", True), 2: ("Ben Invented", None, "gold", False), 3: (None, None, None, False)}
    assert dimension(store) == want
    assert versions(store) == {(i, None if i == 1 else name, *rest) for i, name, *rest in before}
    assert not {"Ana Invented", "Ana Renamed", "a@example.org"} & stored_values(scratch)
    assert store.superseded_folders() == []

    erased = versions(store)
    store.erase(ids(spark, 1))
    store.load(rows(spark, SECOND), datetime(2026, 3, 1))
    store.take_in(rows(spark, SECOND), MARCH)
    assert dimension(store) == want and versions(store) == erased
    assert "Ana Renamed" not in stored_values(scratch)


def test_failed_run_leaves_tables_readable(spark, store, scratch, monkeypatch):
    before = dimension(store), versions(store)

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(RowHistory, "copy_to", fail)
        with pytest.raises(OSError):
            store.erase(ids(spark, 1))
    assert (dimension(store), versions(store)) == before
    store.erase(ids(spark, 1))
    assert not {"Ana Invented", "Ana Renamed"} & stored_values(scratch)


def test_folders_of_earlier_runs_are_named_not_deleted(spark, store, scratch):
    later = CustomerStore(spark, scratch)
    later.erase(ids(spark, 1))
    (left,) = later.superseded_folders()
    old = set(Path(left.removeprefix("file:")).rglob("*.parquet"))
    kept = set(Path(scratch).rglob("*.parquet")) - old
    assert old
    assert not {"Ana Invented", "Ana Renamed"} & {
        v for f in kept for row in pq.ParquetFile(f).read().to_pylist() for v in row.values()}


def test_empty_store(spark, scratch):
    store = CustomerStore(spark, scratch)
    store.erase(ids(spark, 5))
    store.load(rows(spark, [(5, "Eve Invented", None, "basic")]), datetime(2026, 1, 1))
    assert dimension(store) == {5: (None, None, "basic", True)}
