"""The transaction fact stored month by month, so that one month can be replaced without the others.

Every version lists which folder holds each month. A version that replaces a
month writes only the months in which rows change and takes over the folders of
all others, and it becomes current as a whole.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.plans.warehouse import version_name
from kasira.sources.tables import TableSet

MONTH = "_month"
UNDATED = "undated"


def month_of(day: str) -> Column:
    """The month of a date column as ``yyyy-MM``."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


class MonthlyFact:
    """A fact with the columns ``transaction_id`` and ``transaction_date``, among others."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = TableSet(spark, path)

    def folders(self) -> dict[str, str]:
        """Month -> the version whose folder holds its rows; there is one entry per stored month."""
        version = self.tables.current_version()
        return {} if version is None else {
            r.month: r.version for r in self.tables.read_table("months", version).collect()}

    def read(self, months: set[str] | None = None) -> DataFrame:
        """The current rows, of all months or of some (``yyyy-MM``)."""
        columns = self.tables.read_table("columns", self.tables.current_version())
        paths = [f"{self.tables.table_path(version, 'rows')}/{MONTH}={month}"
                 for month, version in sorted(self.folders().items()) if months is None or month in months]
        return self.spark.read.schema(columns.schema).parquet(*paths) if paths else columns

    def _publish(self, rows: DataFrame, version: str, replaced: set[str]) -> None:
        """Store ``rows`` as all that there is of the ``replaced`` months, and keep the other months."""
        kept = [(month, held) for month, held in self.folders().items() if month not in replaced]
        monthly = rows.withColumn(MONTH, month_of("transaction_date"))
        monthly.repartitionByRange(MONTH, "transaction_id").write.mode("overwrite").partitionBy(MONTH).parquet(
            self.tables.table_path(version, "rows"))
        self.tables.write_table(rows.limit(0), version, "columns")
        written = monthly.select(MONTH).distinct().collect()
        self.tables.write_table(self.spark.createDataFrame(
            [*kept, *((r[0], version) for r in written)], "month string, version string").coalesce(1), version, "months")
        self.tables.publish(version)

    def store(self, rows: DataFrame, loaded_at: datetime) -> None:
        """Replace the whole fact; storing the same load again changes nothing."""
        if not self._has(loaded_at):
            self._publish(rows, version_name(loaded_at), set(self.folders()))

    def replace_month(self, rows: DataFrame, month: date, loaded_at: datetime) -> None:
        """Put ``rows``, one per transaction, in place of a month.

        Stored rows of the month that ``rows`` lacks are gone, and a transaction that
        has moved into the month leaves its old one. Replacing with the same load
        again changes nothing.
        """
        if self._has(loaded_at):
            return
        name = month.strftime("%Y-%m")
        ids = rows.select("transaction_id")
        others = set(self.folders()) - {name}
        moved = self.read(others).select("transaction_id", month_of("transaction_date").alias(MONTH)).join(
            ids, "transaction_id", "left_semi").select(MONTH).distinct().collect()
        left = {r[0] for r in moved}
        rest = self.read(left).join(ids, "transaction_id", "left_anti") if left else rows.where("false")
        self._publish(rows.unionByName(rest), version_name(loaded_at), left | {name})

    def _has(self, loaded_at: datetime) -> bool:
        current = self.tables.current_version()
        if current is not None and current > version_name(loaded_at):
            raise ValueError(f"the load of {current} is newer than {loaded_at}")
        return current == version_name(loaded_at)
