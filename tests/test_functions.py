"""Edge cases of the column functions: bands, flags, classifications, calendar and parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kasira.functions import calendar as cal
from kasira.functions import classify as cls
from kasira.functions import codes
from kasira.functions import parse


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_credit_score_bands(spark):
    got = _apply(spark, [579, 580, 669, 670, 739, 740, 799, 800, None], cls.credit_score_segment, "int")
    assert got == ["Poor", "Fair", "Fair", "Good", "Good", "Very Good", "Very Good", "Exceptional", "Exceptional"]


def test_salary_bands(spark):
    vals = [Decimal("4999999.99"), Decimal("5000000"), Decimal("15000000"), Decimal("30000000"),
            Decimal("50000000"), None]
    got = _apply(spark, vals, cls.salary_segment, "decimal(18,2)")
    assert got == ["Low", "Lower Middle", "Middle", "Upper Middle", "High", "High"]


def test_age_groups(spark):
    got = _apply(spark, [29, 30, 45, 46, 60, 61, None], cls.age_group, "int")
    assert got == ["Young", "Middle", "Middle", "Senior", "Senior", "Elder", "Elder"]


def test_balance_segments(spark):
    vals = [Decimal(-1), Decimal(0), Decimal("0.01"), Decimal(50000), Decimal(100000), Decimal(150000), None]
    got = _apply(spark, vals, cls.balance_segment, "decimal(18,2)")
    assert got == ["Low", "Zero", "Low", "Medium", "High", "Very High", "Very High"]


def test_fraud_level_uses_unrounded_score(spark):
    texts = ["0.7499", "0.75", "0.89996", "0.90", None]
    levels = _apply(spark, texts, lambda c: cls.fraud_level(parse.parse_unrounded(c)))
    stored = _apply(spark, texts, lambda c: parse.parse_rounded_decimal(c, 5, 4))
    assert levels == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW"]
    assert stored[2] == Decimal("0.9000")


def test_account_and_branch_types(spark):
    assert _apply(spark, ["Giro Tabungan", "giro", None, "Deposito Valas"], cls.account_type) == [
        "TABUNGAN", "NULL", "NULL", "DEPOSITO"]
    assert _apply(spark, ["KCP-KK1", "KCU-1", "X", None], cls.branch_type) == ["KK", "KCU", "NULL", "NULL"]


def test_channel_rules_read_staged_columns(spark):
    from kasira.plans.loads import build_dim_channels

    rows = [(6, "CS", "Call Center / IVR", "DIGITAL", "FALSE", "d"),
            (1, "MB", "ATM", "PHYSICAL", "true", "d")]
    df = spark.createDataFrame(rows, "channel_id bigint, channel_code string, channel_name string, "
                                     "channel_category string, is_digital string, description string")
    df = df.withColumn("_src_file", F.lit("f")).withColumn("_src_row", F.monotonically_increasing_id())
    out = {r.channel_id: r for r in build_dim_channels(df).collect()}
    assert (out[6].channel_code, out[6].channel_category, out[6].is_digital) == ("NULL", "DIGITAL", True)
    assert (out[1].channel_code, out[1].channel_category, out[1].is_digital) == ("ATM", "DIGITAL", False)


def test_text_and_int_flags(spark):
    assert _apply(spark, ["True", "TRUE", "1", "t", None, " true"], cls.text_flag) == [
        True, True, False, False, False, False]
    assert _apply(spark, [0, 1, 2, None], cls.int_flag, "int") == [False, True, True, None]


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2025, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2025, 3, 1))], "b date, a date")
    assert [r[0] for r in df.select(cal.age_years(F.col("b"), F.col("a"))).collect()] == [24, 25]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(*cal.calendar_columns(F.col("d")), cal.iso_year(F.col("d")).alias("iso")).collect()
    first, second = rows
    assert (first.date_id, first.week_of_year, first.day_of_week, first.day_name, first.is_weekend,
            first.is_holiday, first.month_name) == (20230101, 52, 7, "Minggu", True, False, "Januari")
    assert (first.iso, second.week_of_year, second.iso, second.year) == (2022, 1, 2025, 2024)


def test_strict_and_lenient_parsing(spark):
    assert _apply(spark, ["2024-02-30", "2024-1-5", "2024", "2024-02-29"], parse.parse_date) == [
        None, None, None, dt.date(2024, 2, 29)]
    assert _apply(spark, ["abc", "125000", "125000.00", " 12.5 ", "1.234,50"], parse.parse_decimal) == [
        None, Decimal("125000.00"), Decimal("125000.00"), Decimal("12.50"), None]
    assert _apply(spark, ["1.234", "1.23", "12345678901234567.00", "x", "125000.000", "1234567890123456.5",
                          "0001.5", " 7 "],
                  lambda c: parse.is_valid_decimal(c, 18, 2)) == [False, True, False, False, False, True, True, True]
    assert _apply(spark, ["25", "25.0", "25.5", "99999", "abc"], parse.parse_smallint) == [25, 25, None, None, None]
    assert _apply(spark, ["2024-02-29 10:00:00", "2024-02-30 10:00:00", "31/12/2024 09:00", "yesterday"],
                  parse.parse_timestamp) == [dt.datetime(2024, 2, 29, 10), None, None, None]
    assert _apply(spark, ["2025-11-05 14:19:52.000000", "2025-11-05 14:19:52.5"],
                  lambda c: parse.parse_timestamp(c, fraction=True)) == [
        dt.datetime(2025, 11, 5, 14, 19, 52), dt.datetime(2025, 11, 5, 14, 19, 52, 500000)]


def test_business_codes_and_signed_amounts(spark):
    df = spark.createDataFrame([(7, dt.date(2024, 1, 2), "DEBIT", Decimal("10.00")),
                                (1234567890123, dt.date(2024, 1, 2), "KREDIT", Decimal("5.00"))],
                               "id bigint, d date, t string, a decimal(18,2)")
    rows = df.select(codes.customer_code(F.col("id")), codes.transaction_code(F.col("id")),
                     codes.reference_no(F.col("d"), F.col("id")),
                     codes.signed_amount(F.col("a"), F.col("t"))).collect()
    assert tuple(rows[0]) == ("CST000007", "TRX0000000007", "REF2024010200000007", Decimal("-10.00"))
    assert tuple(rows[1])[:3] == ("CST1234567890123", "TRX1234567890123", "REF2024010267890123")
    assert rows[1][3] == Decimal("5.00")


def test_md5_bucket_matches_python(spark):
    import hashlib

    ids = [1, 42, 999999, 123456789]
    got = _apply(spark, ids, lambda c: codes.md5_bucket(42, c), "bigint")
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in ids]
    assert got == want


def test_dates_and_times_are_cast_not_matched_with_a_pattern(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-29\n",), (" 2024-02-29",), ("today",)], "t string")
    typed = df.select(parse.parse_date(F.col("t")).alias("d"), parse.parse_timestamp(F.col("t"), fraction=True).alias("at"))
    assert "gettimestamp" not in typed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [r.d for r in typed.collect()] == [dt.date(2024, 2, 29), None, None, None]
    assert _apply(spark, ["2024-01-01 24:00:00", "2024-01-01 23:59:59.1234567", "2024-01-01 10:00:00Z"],
                  lambda c: parse.parse_timestamp(c, fraction=True)) == [None, None, None]
    assert _apply(spark, [".", ".5", "5.", "+0012.30", "1e5", None], lambda c: parse.is_valid_decimal(c, 4, 2)) == [
        False, True, True, True, False, None]
