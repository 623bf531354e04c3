"""Load the warehouse from delivered CSV files, and refuse files whose headers are not known.

Columns bind by header, so their order does not matter and a missing one is NULL.
A header that no declared column answers to means that the delivery has changed:
such a file is refused as a whole and its table stays as it was.

Text is parsed once: an accepted file's rows are stored by column, and both the
figures and the target table are made from these.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kasira.plans import feed, loads
from kasira.plans.warehouse import version_name
from kasira.session import job_dir
from kasira.sources.extracts import Extracts
from kasira.sources.files import CsvExtracts
from kasira.sources.schemas import STAGING, STAR_SOURCES
from kasira.sources.tables import VersionedTable

TARGETS = {source: target for target, source in STAR_SOURCES.items()} | {
    "churn_records": "churn_clean", "trx_feed": "trx_sample"}
REPORT = ("file_name string, accepted boolean, unknown_headers array<string>, rows_read long, null_fields long, "
          "text_characters long, rows_loaded long")


def _measured(rows: DataFrame, table: str) -> tuple[int, int, int]:
    """Rows, NULL fields and characters of text in the declared columns, in one pass."""
    fields = STAGING[table].fields
    nulls = sum((F.col(f.name).isNull().cast("long") for f in fields), F.lit(0))
    texts = sum((F.coalesce(F.char_length(f.name), F.lit(0)) for f in fields if isinstance(f.dataType, StringType)),
                F.lit(0))
    return tuple(v or 0 for v in rows.agg(F.count(F.lit(1)), F.sum(nulls), F.sum(texts)).first())


class StoredRows(Extracts):
    """Delivered rows of one table, stored with their file order; missing-value tokens are NULL already."""

    def __init__(self, delivered: CsvExtracts, table: str, folder: str):
        super().__init__(delivered.spark, folder)
        self.table = table
        delivered(table).write.parquet(f"{folder}/{table}")

    def __call__(self, table: str, text_nulls: bool | None = None) -> DataFrame:
        if table != self.table:
            raise KeyError(table)
        return self.spark.read.parquet(f"{self.root}/{table}")


def load_csv_files(spark: SparkSession, files: dict[str, tuple[str, str]], out_root: str,
                   as_of: date | None = loads.DEFAULT_AS_OF,
                   loaded_at: datetime = loads.DEFAULT_LOADED_AT) -> DataFrame:
    """Publish the target table of every accepted file under ``out_root``; return one row per file.

    ``files`` maps a file's name to ``(table, path)``. Each target is the one that the
    table's load job builds; a target that this load time has published already is kept.
    """
    version, report = version_name(loaded_at), []
    for name, (table, path) in files.items():
        x = CsvExtracts(spark, {table: path})
        unknown = x.unknown_headers(table)
        if unknown:
            report.append((name, False, unknown, 0, 0, 0, 0))
            continue
        rows = StoredRows(x, table, job_dir(spark, "csv_rows"))
        target = VersionedTable(spark, f"{out_root.rstrip('/')}/{TARGETS[table]}")
        if not target.is_published(version):
            target.write(_built(rows, table, as_of, loaded_at), version)
            target.publish(version)
        report.append((name, True, [], *_measured(rows(table), table), target.read(version).count()))
    return spark.createDataFrame(report, REPORT)


def _built(x: Extracts, table: str, as_of: date | None, loaded_at: datetime) -> DataFrame:
    if table == "trx_feed":
        return feed.clean_transaction_feed(x(table), loaded_at)
    star = loads.Star(x, as_of, loaded_at)
    return star.churn if table == "churn_records" else star.table(TARGETS[table])
