"""CSV and JDBC round trips, atomic publishing and warehouse refresh recovery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kasira.plans import warehouse
from kasira.sources.tables import VersionedTable
from tests.helpers import assert_same_rows

SCHEMA = ("id bigint, code string, name string, amount decimal(18,2), d date, ts timestamp_ntz, flag boolean")

# Made-up rows for the test: names with commas, quotes, accents, full-width letters and edge spaces.
ROWS = [
    (1, "00000000001", 'Sari, "Ayu"', Decimal("125000.00"), dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 9, 5, 7), True),
    (2, "0042", "  Édith  Ｆｕｌｌ ", Decimal("-1.50"), None, None, False),
    (3, None, "", None, dt.date(2023, 1, 1), dt.datetime(2025, 12, 31, 23, 59, 59), None),
]


def test_failed_version_keeps_previous_table_readable(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/tbl")
    table.write(spark.range(3), "0001")
    table.publish("0001")
    with pytest.raises(Exception):
        table.write(spark.range(5).select((F.col("id") / F.lit(0)).cast("int").alias("id"))
                    .select(F.assert_true(F.col("id") > 100).alias("id")), "0002")
    assert table.current_version() == "0001"
    assert table.read().count() == 3


class Stop(Exception):
    pass


def test_interrupted_refresh_resumes_to_the_same_end_state(spark, sf001, scratch):
    whole = warehouse.build_warehouse(spark, sf001, f"{scratch}/a").collect()

    def stop_after_customers(name):
        if name == "dim_customers" or name == "dim_dates":
            raise Stop(name)

    with pytest.raises(Stop):
        warehouse.build_warehouse(spark, sf001, f"{scratch}/b", on_published=stop_after_customers)
    resumed = warehouse.build_warehouse(spark, sf001, f"{scratch}/b").collect()
    assert_same_rows(resumed, whole)
    for row in whole:
        a, b = VersionedTable(spark, f"{scratch}/a/{row.table_name}"), VersionedTable(spark, f"{scratch}/b/{row.table_name}")
        assert a.current_version() == b.current_version()
        if row.published:
            assert_same_rows(b.read().collect(), a.read().collect(), row.table_name)
    published = {r.table_name for r in whole if r.published}
    assert {"dim_branches", "dim_channels", "dim_dates"} <= published
    # A table with orphan keys is not published and keeps no version.
    for r in whole:
        if r.orphan_rows:
            assert not r.published


def test_multi_file_extract_keeps_file_order(spark, sf001, scratch):
    import os

    import pyarrow.parquet as pq

    from kasira.sources.extracts import read_extract

    os.makedirs(f"{scratch}/bank_txns.parquet")
    table = pq.read_table(f"{sf001}/bank_txns.parquet")
    for i in range(3):
        pq.write_table(table.slice(i * 7000, 7000), f"{scratch}/bank_txns.parquet/part-{i}.parquet")
    rows = read_extract(spark, scratch, "bank_txns").select("transaction_id", "_src_file", "_src_row").collect()
    ordered = [r.transaction_id for r in sorted(rows, key=lambda r: (r._src_file, r._src_row))]
    assert ordered == table.column("transaction_id").to_pylist()


def test_ensure_table_creates_an_empty_published_version_once(spark, scratch):
    from kasira.sources.tables import ensure_table

    table = ensure_table(spark, f"{scratch}/e", spark.range(1).schema)
    assert table.read().count() == 0
    table.write(spark.range(2), "20260101T000000")
    table.publish("20260101T000000")
    assert ensure_table(spark, f"{scratch}/e", spark.range(1).schema).read().count() == 2


def test_published_star_serves_the_built_tables(spark, sf001, scratch):
    from kasira.plans import loads
    from kasira.sources.extracts import Extracts

    summary = {r.table_name: r for r in warehouse.build_warehouse(spark, sf001, f"{scratch}/w").collect()}
    published = warehouse.PublishedStar(spark, f"{scratch}/w")
    built = loads.Star(Extracts(spark, sf001))
    for name, row in summary.items():
        if row.published:
            assert_same_rows(published.table(name).collect(), built.table(name).collect(), name)
        else:
            with pytest.raises(FileNotFoundError):
                published.table(name)


def test_rerun_of_a_published_table_does_not_rewrite_it(spark, sf001, scratch):
    import os

    written, row = warehouse.refresh_table(spark, sf001, f"{scratch}/s", "dim_dates")
    assert row["published"]
    folder = f"{scratch}/s/dim_dates/_v/{warehouse.version_name(warehouse.loads.DEFAULT_LOADED_AT)}"
    before = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    again, row2 = warehouse.refresh_table(spark, sf001, f"{scratch}/s", "dim_dates")
    after = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    assert before == after and row2["published"]
    assert_same_rows(again.collect(), written.collect())
