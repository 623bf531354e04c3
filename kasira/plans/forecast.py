"""Daily transactions per branch, forecast for a month to plan staff and cash.

A branch's forecast is its recent daily mean, carried on by the growth of the whole
bank and shaped by the branch's own week. Branches with few transactions borrow the
week of the bank. What is joined is one row per branch and day, never transactions.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_DAYS = 364  # whole weeks, so that every weekday occurs equally often
RECENT_DAYS = 84
BANK_WEIGHT = 50  # transactions by which the bank's week counts in that of a branch


def daily_volumes(transactions: DataFrame) -> DataFrame:
    """``(branch_id, day, volume)`` for days with transactions."""
    known = F.col("branch_id").isNotNull() & F.col("transaction_date").isNotNull()
    return transactions.where(known).groupBy("branch_id", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("volume"))


def _growth(past: DataFrame, month: date, recent_days: int) -> Column:
    """Factor from the bank's recent daily mean to its volume on ``day``, on a straight line through its weeks."""
    week = F.floor(F.date_diff("day", F.lit(month)) / 7).alias("week")
    line = past.groupBy(week).agg(F.sum("volume").alias("volume")).agg(
        F.regr_slope("volume", "week").alias("slope"), F.regr_intercept("volume", "week").alias("level")).first()
    if line.slope is None:
        return F.lit(1.0)
    middle = line.level - line.slope * (recent_days / 14 + 0.5)
    if middle <= 0:
        return F.lit(1.0)
    ahead = F.date_diff("day", F.lit(month)) / 7 - 0.5
    return F.greatest(F.lit(0.0), (F.lit(line.level) + F.lit(line.slope) * ahead) / middle)


def forecast_branch_volume(daily: DataFrame, branches: DataFrame, month: date) -> DataFrame:
    """``(branch_id, day, predicted_volume)`` for every branch and day of the month that starts on ``month``.

    Only days before the month are used. A branch without transactions in the last
    twelve weeks is forecast to have none.
    """
    day = F.col("day")
    past = daily.where((day < month) & (day >= month - timedelta(HISTORY_DAYS)))
    recent = F.when(day >= month - timedelta(RECENT_DAYS), F.col("volume"))
    weekday = F.weekday("day")
    own_week = F.map_from_entries(F.collect_list(F.struct("weekday", "volume")))
    by_weekday = past.groupBy("branch_id", weekday.alias("weekday")).agg(
        F.sum("volume").alias("volume"), F.sum(recent).alias("recent"))
    own = by_weekday.groupBy("branch_id").agg(
        own_week.alias("week"), F.sum("volume").alias("total"), F.sum("recent").alias("recent"))
    bank = {r.weekday: r.volume for r in by_weekday.groupBy("weekday").agg(F.sum("volume").alias("volume")).collect()}
    bank_total = max(sum(bank.values()), 1)
    bank_share = F.element_at(F.array(*(F.lit(bank.get(d, 0) / bank_total) for d in range(7))), weekday + 1)

    last = month.replace(day=monthrange(month.year, month.month)[1])
    days = branches.select("branch_id").distinct().select(
        "branch_id", F.explode(F.sequence(F.lit(month), F.lit(last))).alias("day"))
    share = (F.coalesce(F.col("week")[weekday], F.lit(0)) + BANK_WEIGHT * bank_share) / (F.col("total") + BANK_WEIGHT)
    predicted = F.col("recent") / RECENT_DAYS * 7 * share * _growth(past, month, RECENT_DAYS)
    return days.join(own, "branch_id", "left").select(
        "branch_id", "day", F.coalesce(predicted, F.lit(0.0)).alias("predicted_volume"))


def with_actual_volume(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """The forecast with the volume that came about, 0 on days without transactions."""
    return forecast.join(daily.withColumnRenamed("volume", "actual_volume"), ["branch_id", "day"], "left").withColumn(
        "actual_volume", F.coalesce("actual_volume", F.lit(0).cast("long")))


def forecast_error(scored: DataFrame, daily: DataFrame, month: date) -> DataFrame:
    """One row: root mean squared error of the forecast, and of repeating the last week before the month."""
    repeated = F.date_add(F.lit(month - timedelta(7)), F.date_diff("day", F.lit(month)) % 7)
    before = daily.select("branch_id", F.col("day").alias("repeated"), F.col("volume").alias("repeated_volume"))

    def error(predicted: Column) -> Column:
        return F.sqrt(F.avg(F.pow(predicted - F.col("actual_volume"), F.lit(2))))

    return scored.withColumn("repeated", repeated).join(before, ["branch_id", "repeated"], "left").agg(
        error(F.col("predicted_volume")).alias("error"),
        error(F.coalesce("repeated_volume", F.lit(0))).alias("error_of_repeating"))
