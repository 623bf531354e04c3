"""All standard reports of one delivery, built in one run and published together so that their figures agree."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.operators.checks import union_all
from kasira.plans import reports
from kasira.plans.delivery import DeliveredStar
from kasira.sources.tables import TableSet

log = logging.getLogger(__name__)

# Report -> how it is built, its column of volumes and its column of values.
REPORTS: dict[str, tuple[Callable[[DeliveredStar], DataFrame], str | None, str | None]] = {
    "daily_transactions": (lambda s: reports.daily_transactions(s.fact, s.dates),
                           "transaction_volume", "total_transaction_value"),
    "weekly_transactions": (lambda s: reports.weekly_transactions(s.fact, s.dates),
                            "transaction_volume", "total_transaction_value"),
    "monthly_growth": (lambda s: reports.monthly_growth(s.fact, s.dates), "transaction_volume", "total_value"),
    "top_customers": (lambda s: reports.top_customers(s.fact, s.customers),
                      "transaction_frequency", "total_transaction_value"),
    "segment_distribution": (lambda s: reports.segment_distribution(s.fact, s.customers),
                             "transaction_volume", "transaction_value"),
    "branch_performance": (lambda s: reports.branch_performance(s.fact, s.branches),
                           "transaction_volume", "total_transaction_value"),
    "region_performance": (lambda s: reports.region_performance(s.fact, s.branches),
                           "transaction_volume", "total_value"),
    "channel_usage": (lambda s: reports.channel_usage(s.fact, s.channels), "transaction_volume", "transaction_value"),
    "digital_migration": (lambda s: reports.digital_migration(s.fact, s.dates, s.channels),
                          "transaction_volume", "transaction_value"),
    "product_performance": (lambda s: reports.product_performance(s.fact, s.accounts),
                            "transaction_volume", "total_transaction_value"),
    "fraud_watchlist": (lambda s: reports.fraud_watchlist(s.frauds), None, None),
}


def publish_reports(star: DeliveredStar, out_root: str) -> DataFrame:
    """Publish every report of a delivery under ``out_root``; return their sizes and totals, one row per report.

    The reports read the stored star, so nothing is deduplicated again. They carry
    the version of the delivery: publishing the same one twice changes nothing.
    """
    tables = TableSet(star.spark, out_root)
    if not tables.is_published(star.version):
        for name, (build, _, _) in REPORTS.items():
            tables.write_table(build(star), star.version, name)
        tables.publish(star.version)
        log.info("reports of delivery %s published under %s", star.version, out_root)
    return union_all([_totals(tables.read_table(name, star.version), name, volume, value)
                      for name, (_, volume, value) in REPORTS.items()])


def _totals(report: DataFrame, name: str, volume: str | None, value: str | None) -> DataFrame:
    volumes = F.coalesce(F.sum(volume), F.lit(0)) if volume else F.lit(None)
    return report.agg(
        F.count(F.lit(1)).alias("report_rows"), volumes.cast("long").alias("total_volume"),
        (F.sum(value) if value else F.lit(None)).cast("decimal(28,2)").alias("total_value"),
    ).select(F.lit(name).alias("report_name"), "report_rows", "total_volume", "total_value")
