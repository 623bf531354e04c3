"""Report semantics on small hand-built star tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kasira import jobs
from kasira.functions import calendar as cal
from kasira.plans import reports

FACT = ("transaction_id bigint, customer_id bigint, account_id bigint, branch_id bigint, channel_id bigint, "
        "transaction_date date, amount decimal(18,2), balance_after decimal(18,2)")


def _fact(spark, rows):
    df = spark.createDataFrame(rows, FACT)
    return df.withColumn("transaction_date_id", cal.date_key(F.col("transaction_date")))


def _dates(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    return df.select(*cal.calendar_columns(F.col("d")))


def test_monthly_growth_skips_months_without_rows(spark):
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5), dt.date(2024, 4, 5), dt.date(2024, 5, 5)]
    fact = _fact(spark, [
        (1, 1, 1, 1, 1, days[0], Decimal(100), None),
        (2, 1, 1, 1, 1, days[1], Decimal(150), None),
        (3, 1, 1, 1, 1, days[3], Decimal(0), None),
        (4, 1, 1, 1, 1, days[4], Decimal(10), None),
        (5, 1, 1, 1, 1, None, Decimal(7), None),  # no date key: not in any month
    ])
    out = reports.monthly_growth(fact, _dates(spark, days)).collect()
    assert [r.month for r in out] == [1, 2, 4, 5]
    assert [r.growth_percentage for r in out] == [None, 50.0, -100.0, None]
    assert out[2].previous_month_value == Decimal("150.00")
    assert out[0].month_name == "Januari"


def test_weekly_keys_calendar_year_or_iso_year(spark):
    days = [dt.date(2024, 1, 2), dt.date(2024, 12, 30)]
    fact = _fact(spark, [(1, 1, 1, 1, 1, days[0], Decimal(1), None), (2, 1, 1, 1, 1, days[1], Decimal(2), None)])
    plain = reports.weekly_transactions(fact, _dates(spark, days)).collect()
    iso = reports.weekly_transactions(fact, _dates(spark, days), iso_year=True).collect()
    assert [(r.year, r.week_of_year, r.transaction_volume) for r in plain] == [(2024, 1, 2)]
    assert [(r.iso_year, r.iso_week) for r in iso] == [(2024, 1), (2025, 1)]


def test_segment_without_transactions_sorts_first(spark):
    customers = spark.createDataFrame([(1, "RETAIL"), (2, "VIP"), (3, "Retail")], "customer_id bigint, segment string")
    fact = _fact(spark, [(1, 1, 1, 1, 1, dt.date(2024, 1, 1), Decimal(5), None),
                         (2, 2, 1, 1, 1, dt.date(2024, 1, 1), None, None),
                         (3, 99, 1, 1, 1, dt.date(2024, 1, 1), Decimal(50), None)])
    out = reports.segment_distribution(fact, customers).collect()
    assert [(r.segment, r.total_customer, r.transaction_volume, r.transaction_value) for r in out] == [
        ("Retail", 1, 0, None), ("VIP", 1, 1, None), ("RETAIL", 1, 1, Decimal("5.00"))]


def test_product_average_is_per_transaction(spark):
    accounts = spark.createDataFrame([(1, "Tabungan A", "TABUNGAN"), (2, "Tabungan A", "TABUNGAN")],
                                     "account_id bigint, product_name string, account_type string")
    fact = _fact(spark, [(1, 1, 1, 1, 1, dt.date(2024, 1, 1), Decimal(1), Decimal(10)),
                         (2, 1, 1, 1, 1, dt.date(2024, 1, 1), Decimal(1), Decimal(20)),
                         (3, 1, 2, 1, 1, dt.date(2024, 1, 1), Decimal(1), Decimal(60)),
                         (4, 1, 2, 1, 1, dt.date(2024, 1, 1), Decimal(1), None)])
    row = reports.product_performance(fact, accounts).collect()[0]
    assert (row.transaction_volume, row.average_balance) == (4, 30.0)


def test_top_customers_ranks_null_value_first_and_limits(spark):
    customers = spark.createDataFrame([(i, f"n{i}", "RETAIL") for i in range(1, 5)],
                                      "customer_id bigint, full_name string, segment string")
    fact = _fact(spark, [(1, 1, 1, 1, 1, None, Decimal(5), None), (2, 2, 1, 1, 1, None, None, None),
                         (3, 3, 1, 1, 1, None, Decimal(9), None), (4, 4, 1, 1, 1, None, Decimal(9), None),
                         (5, None, 1, 1, 1, None, Decimal(100), None)])
    out = reports.top_customers(fact, customers).collect()
    assert [r.customer_id for r in out] == [2, 3, 4, 1]
    assert [r.customer_id for r in reports.top_customers(fact, customers, limit=2).collect()] == [2, 3]


def test_date_spine_includes_both_ends(spark):
    from kasira.plans.enrich import date_spine

    rows = date_spine(spark, dt.date(2023, 12, 30), dt.date(2024, 1, 2)).orderBy("full_date").collect()
    assert [r.date_id for r in rows] == [20231230, 20231231, 20240101, 20240102]
    assert [r.day_name for r in rows] == ["Sabtu", "Minggu", "Senin", "Selasa"]
    assert date_spine(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0


def test_date_spine_fills_gaps_and_marks_holidays(spark, sf001):
    rows = jobs.date_spine(spark, sf001).collect()
    marked = spark.read.parquet(f"{sf001}/bank_calendar.parquet").where("lower(is_holiday) = 'true'")
    holidays = {str(r.full_date)[:10] for r in marked.collect()}
    assert len({r.full_date for r in rows}) == len(rows) == 1096
    assert {str(r.full_date) for r in rows if r.is_holiday} == {h for h in holidays if "2023" <= h < "2026"}
    first = min(rows)
    assert (first.date_id, first.week_of_year, first.day_of_week, first.is_weekend) == (20230101, 52, 7, True)
