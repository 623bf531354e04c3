"""Reports published together, and a fact of which single months are replaced."""

from __future__ import annotations

from datetime import date, datetime

from kasira.plans.delivery import load_delivery
from kasira.plans.monthly_fact import MonthlyFact
from kasira.plans.report_set import REPORTS, publish_reports
from kasira.sources.extracts import Extracts
from kasira.sources.tables import TableSet


def test_reports_agree_and_are_published_once(spark, data_dir, tmp_path):
    star = load_delivery(Extracts(spark, str(data_dir / "sf0.001")), f"{tmp_path}/star")
    got = {r.report_name: r for r in publish_reports(star, f"{tmp_path}/reports").collect()}
    assert set(got) == set(REPORTS)
    totals = {(got[n].total_volume, got[n].total_value) for n in ("daily_transactions", "weekly_transactions",
                                                                  "monthly_growth")}
    assert len(totals) == 1 and totals == {(star.fact.count(), star.fact.groupBy().sum("amount").first()[0])}
    assert got["branch_performance"].total_value == got["region_performance"].total_value
    assert (got["fraud_watchlist"].total_volume, got["fraud_watchlist"].total_value) == (None, None)
    tables = TableSet(spark, f"{tmp_path}/reports")
    assert tables.current_version() == star.version
    for name, (build, _, _) in REPORTS.items():
        stored = tables.read_table(name, star.version)
        assert sorted(map(str, stored.collect())) == sorted(map(str, build(star).collect()))
        assert got[name].report_rows == stored.count()
    assert publish_reports(star, f"{tmp_path}/reports").count() == len(REPORTS)


def test_replaced_month(spark, tmp_path):
    def rows(*made):
        return spark.createDataFrame([(i, date.fromisoformat(d), s) for i, d, s in made],
                                     "transaction_id long, transaction_date date, status string")

    fact = MonthlyFact(spark, str(tmp_path))
    fact.store(rows((1, "2025-05-03", "a"), (2, "2025-05-04", "a"), (3, "2025-06-01", "a"), (4, "2025-06-02", "a"),
                    (5, "2025-07-01", "a")), datetime(2026, 1, 1))
    june = rows((2, "2025-06-09", "b"), (3, "2025-06-01", "b"), (9, "2025-06-30", "b"))
    for _ in range(2):   # the second time changes nothing
        fact.replace_month(june, date(2025, 6, 1), datetime(2026, 2, 1))
        got = sorted((r.transaction_id, r.transaction_date.month, r.status) for r in fact.read().collect())
        assert got == [(1, 5, "a"), (2, 6, "b"), (3, 6, "b"), (5, 7, "a"), (9, 6, "b")]
    assert fact.folders() == {"2025-05": "20260201T000000", "2025-06": "20260201T000000", "2025-07": "20260101T000000"}
    assert [r.transaction_id for r in fact.read({"2025-07"}).collect()] == [5]
    fact.replace_month(june.where("false"), date(2025, 6, 1), datetime(2026, 3, 1))
    assert sorted(r.transaction_id for r in fact.read().collect()) == [1, 5]
    fact.store(june.where("false"), datetime(2026, 4, 1))
    assert fact.read().count() == 0 and fact.read().columns == june.columns
