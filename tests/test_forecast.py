"""Branch forecasts: whole grid, true volumes, nothing used from the month itself, better than repeating a week."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from kasira import jobs
from kasira.plans.forecast import daily_volumes, forecast_branch_volume, forecast_error
from kasira.sources.extracts import FILE_ORDER, Extracts

MONTH = date(2025, 12, 1)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_forecast_of_the_extracts(spark, data_dir, data):
    root = str(data_dir / data)
    x = Extracts(spark, root)
    latest = {r.transaction_id: r for r in x("bank_txns").orderBy(*FILE_ORDER).collect() if r.transaction_id is not None}
    volumes = Counter((r.branch_id, r.transaction_date) for r in latest.values())
    branches = {r.branch_id for r in x("bank_branches").collect()}
    got = jobs.forecast_branch_volume(spark, root, MONTH).collect()
    days = [MONTH + timedelta(d) for d in range(31)]
    assert len(got) == len(branches) * 31 and {(r.branch_id, r.day) for r in got} == {(b, d) for b in branches for d in days}
    assert all(r.actual_volume == volumes[r.branch_id, str(r.day)] and r.predicted_volume >= 0 for r in got)

    def error(predicted) -> float:
        return sum((predicted(r) - r.actual_volume) ** 2 for r in got)

    repeated = error(lambda r: volumes[r.branch_id, str(MONTH - timedelta(7 - (r.day - MONTH).days % 7))])
    assert error(lambda r: r.predicted_volume) <= 0.95 ** 2 * repeated


def daily(spark, volumes: dict):
    return spark.createDataFrame([(b, d, v) for (b, d), v in volumes.items()], "branch_id long, day date, volume long")


def test_week_of_a_branch_and_no_look_ahead(spark):
    past = [MONTH - timedelta(d) for d in range(1, 365)]
    volumes = {(1, d): 100 for d in past if d.weekday() != 6} | {(2, d): 10 for d in past}
    branches = spark.createDataFrame([(1,), (2,), (2,), (3,)], "branch_id long")

    def forecast(rows: dict) -> dict:
        return {(r.branch_id, r.day): r.predicted_volume
                for r in forecast_branch_volume(daily(spark, rows), branches, MONTH).collect()}

    got = forecast(volumes)
    assert len(got) == 93
    for (branch, day), predicted in got.items():
        want = {1: 0 if day.weekday() == 6 else 100, 2: 10, 3: 0}[branch]
        assert predicted == pytest.approx(want, abs=1)
    assert forecast(volumes | {(1, MONTH): 10_000, (3, MONTH): 5}) == got


def test_no_transactions_and_error(spark):
    branches = spark.createDataFrame([(1,)], "branch_id long")
    nothing = daily_volumes(spark.createDataFrame([(None, MONTH), (1, None)], "branch_id long, transaction_date date"))
    assert {r.predicted_volume for r in forecast_branch_volume(nothing, branches, MONTH).collect()} == {0.0}
    scored = spark.createDataFrame([(1, MONTH, 3.0, 1), (1, MONTH + timedelta(7), 1.0, 1)],
                                   "branch_id long, day date, predicted_volume double, actual_volume long")
    error = forecast_error(scored, daily(spark, {(1, MONTH - timedelta(7)): 4}), MONTH).first()
    assert error.error == pytest.approx(2 ** 0.5) and error.error_of_repeating == pytest.approx(3)
