"""Calendar attributes of a date, with Indonesian month and day names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December.
MONTH_NAMES = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
]

# Day names, Monday to Sunday.
DAY_NAMES = ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]


def date_key(d: Column) -> Column:
    """The date as the integer ``yyyyMMdd``."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("smallint")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(d).cast("int")


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def month_name(month: Column) -> Column:
    """Indonesian month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def day_name(iso_day: Column) -> Column:
    """Indonesian day name of an ISO weekday 1-7."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), iso_day.cast("int"))


def is_weekend(d: Column) -> Column:
    """TRUE on Saturday and Sunday."""
    return iso_weekday(d) >= 6


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp without time zone (no zone shifts)."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def age_years(birth: Column, as_of: Column) -> Column:
    """Completed years from ``birth`` to ``as_of`` (a 29 February birthday counts from 1 March)."""
    return F.timestamp_diff("YEAR", birth, as_of).cast("smallint")


def calendar_columns(d: Column) -> list[Column]:
    """The twelve calendar-dimension columns derived from a date column."""
    dow = iso_weekday(d)
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        month_name(F.month(d)).alias("month_name"),
        iso_week(d).alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        day_name(dow).alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]
