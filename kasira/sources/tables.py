"""Versioned Parquet tables with atomic publishing.

A table folder holds one sub-folder per version under ``_v/`` and an
append-only marker dataset ``_published/`` naming each version that passed its
checks. Readers see the greatest published version. A new version is written
in full, checked, and only then marked, so a run that fails part-way leaves the
previous version readable, and a rerun with the same version name rewrites the
same folder instead of adding rows. Nothing is ever overwritten in place, which
also lets a new version be computed from the current one.

Version names must sort in publishing order (zero-padded numbers or
``yyyyMMddTHHmmss`` stamps).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    """A table folder of immutable versions, the greatest published one being current."""
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version_path(self, version: str) -> str:
        return f"{self.path}/_v/{version}"

    @property
    def marker_path(self) -> str:
        return f"{self.path}/_published"

    def published_versions(self) -> list[str]:
        try:
            rows = self.spark.read.text(self.marker_path).distinct().collect()
        except AnalysisException:
            return []
        return sorted(r[0] for r in rows)

    def current_version(self) -> str | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def is_published(self, version: str) -> bool:
        return version in self.published_versions()

    def write(self, df: DataFrame, version: str, partition_by: Sequence[str] = ()) -> str:
        """Write (or rewrite) one unpublished version in full."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.version_path(version)
        writer.parquet(path)
        return path

    def publish(self, version: str) -> None:
        """Make ``version`` the current one; idempotent."""
        if self.is_published(version):
            return
        self.spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("append").text(
            self.marker_path
        )

    def read(self, version: str | None = None) -> DataFrame | None:
        version = version or self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))


class TableSet(VersionedTable):
    """Several tables that are published together, so readers never mix two versions.

    A version is a folder with one sub-folder per table. Its single marker makes
    all of them current at once.
    """

    def table_path(self, version: str, name: str) -> str:
        return f"{self.version_path(version)}/{name}"

    def write_table(self, df: DataFrame, version: str, name: str) -> DataFrame:
        """Write one table of an unpublished version and return it as stored."""
        df.write.mode("overwrite").parquet(self.table_path(version, name))
        return self.read_table(name, version)

    def read_table(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(version, name))


EMPTY_VERSION = "00000000T000000"


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> VersionedTable:
    """Create the table with an empty first version if it has no published version yet."""
    table = VersionedTable(spark, path)
    if table.current_version() is None:
        table.write(spark.createDataFrame([], schema), EMPTY_VERSION, partition_by)
        table.publish(EMPTY_VERSION)
    return table


def read_published(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of a published table, optionally projected to ``columns``."""
    df = VersionedTable(spark, path).read()
    if df is None:
        raise FileNotFoundError(f"no published version under {path}")
    return df.select(*columns) if columns else df


def month_partition(df: DataFrame, date_col: str, out: str = "txn_month") -> DataFrame:
    """Add a ``yyyy-MM`` column to partition a fact by month."""
    return df.withColumn(out, F.date_format(F.col(date_col), "yyyy-MM"))
