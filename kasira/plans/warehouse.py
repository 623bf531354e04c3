"""Daily full refresh of the star: build in key order, check, then publish atomically.

For each table, parents before children (branches, channels, dates, customers,
accounts, fact, frauds):

1. build it from its raw extract and write it as a new, unpublished version
   (the fact partitioned by month);
2. check the written files: NULL or repeated keys (and repeated account numbers),
   orphan foreign keys against the just-built parents, over-wide text in the
   source, and values a strict load could not convert;
3. write the check reports next to the table;
4. publish the version only when keys, orphans and widths are clean, so a table
   that fails keeps serving its previous version.

The version name is derived from ``loaded_at``, so rerunning a refresh that
stopped part-way rewrites the same version folders and skips tables already
published: the end state equals one uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from kasira.operators import checks
from kasira.plans import loads, quality
from kasira.sources.extracts import Extracts
from kasira.sources.schemas import FOREIGN_KEYS, STAR_KEYS, STAR_ORDER, STAR_SOURCES, WIDTHS
from kasira.sources.tables import VersionedTable, month_partition

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
    StructField("key_violations", LongType()),
    StructField("orphan_rows", LongType()),
    StructField("too_long_rows", LongType()),
    StructField("published", BooleanType()),
])

FACT_PARTITION = "txn_month"


def version_name(loaded_at: datetime) -> str:
    """Version folder name of a load time, sortable as text."""
    return loaded_at.strftime("%Y%m%dT%H%M%S")


def _write_fact(table: VersionedTable, df: DataFrame, version: str) -> None:
    """Write the fact partitioned by month, clustered so each task writes one or two months.

    Without clustering every task writes a file into every month it holds
    (tasks x months small files); range-partitioning on (month, id) gives each
    task a contiguous slice, so the file count stays near tasks + months.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    monthly = month_partition(df, "transaction_date", FACT_PARTITION)
    table.write(monthly.repartitionByRange(parts, FACT_PARTITION, "transaction_id"), version, [FACT_PARTITION])


def _too_long_rows(raw: DataFrame, widths: dict[str, int]) -> int:
    cond = None
    for col, width in widths.items():
        c = F.coalesce(F.char_length(F.col(col)) > width, F.lit(False))
        cond = c if cond is None else cond | c
    return raw.where(cond).count() if cond is not None else 0


def _read_version(table: VersionedTable, name: str, version: str) -> DataFrame:
    df = table.read(version)
    return df.drop(FACT_PARTITION) if name == "fact_transactions" else df


def _summary_path(out_root: str, name: str, version: str) -> str:
    return f"{out_root}/_reports/{name}/{version}/summary"


def _save_summary(spark: SparkSession, out_root: str, name: str, version: str, row: dict) -> None:
    spark.createDataFrame([row], SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").json(
        _summary_path(out_root, name, version)
    )


def _saved_summary(spark: SparkSession, out_root: str, name: str, version: str) -> dict | None:
    try:
        rows = spark.read.json(_summary_path(out_root, name, version)).collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def build_warehouse(
    spark: SparkSession,
    extract_root: str,
    out_root: str,
    as_of: date | None = loads.DEFAULT_AS_OF,
    loaded_at: datetime = loads.DEFAULT_LOADED_AT,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Refresh the star under ``out_root`` and return one summary row per table."""
    x = Extracts(spark, extract_root)
    star = loads.Star(x, as_of, loaded_at)
    version = version_name(loaded_at)
    built: dict[str, DataFrame] = {}
    summary: list[dict] = []
    for name in STAR_ORDER:
        table = VersionedTable(spark, f"{out_root}/{name}")
        saved = _saved_summary(spark, out_root, name, version)
        if table.is_published(version) or (saved is not None and not saved["published"]):
            # Finished in an earlier run with the same arguments: a published version is never
            # rewritten; its summary is reused, or recomputed from its files if it is missing.
            built[name] = _read_version(table, name, version)
            if saved is None:
                saved = _check_table(spark, x, name, built[name], built, out_root, version)
                _save_summary(spark, out_root, name, version, saved)
            summary.append({f.name: saved[f.name] for f in SUMMARY_SCHEMA.fields})
            continue
        df = star.table(name)
        if name == "fact_transactions":
            _write_fact(table, df, version)
        else:
            table.write(df, version)
        written = _read_version(table, name, version)
        built[name] = written
        row = _check_table(spark, x, name, written, built, out_root, version)
        # The summary is saved before publishing, so a stop in between is resumed by publishing.
        _save_summary(spark, out_root, name, version, row)
        if row["published"]:
            table.publish(version)
        summary.append(row)
        if row["published"] and on_published is not None:
            on_published(name)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def refresh_table(
    spark: SparkSession,
    extract_root: str,
    out_root: str,
    name: str,
    as_of: date | None = loads.DEFAULT_AS_OF,
    loaded_at: datetime = loads.DEFAULT_LOADED_AT,
) -> tuple[DataFrame, dict]:
    """Build, check and publish one star table on its own; return its written rows and its summary.

    Foreign keys are checked against parents built in the same run (not written).
    The written version is returned whether or not it passed, together with the
    summary row saying whether it was published.
    """
    x = Extracts(spark, extract_root)
    star = loads.Star(x, as_of, loaded_at)
    version = version_name(loaded_at)
    table = VersionedTable(spark, f"{out_root}/{name}")
    saved = _saved_summary(spark, out_root, name, version)
    if table.is_published(version):
        # Published by an earlier run with the same load time: never rewrite a live version.
        written = _read_version(table, name, version)
        if saved is None:
            return written, {"table_name": name, "published": True}
        return written, {f.name: saved[f.name] for f in SUMMARY_SCHEMA.fields}
    df = star.table(name)
    if name == "fact_transactions":
        _write_fact(table, df, version)
    else:
        table.write(df, version)
    written = _read_version(table, name, version)
    parents = {parent: star.table(parent) for child, _, parent, _ in FOREIGN_KEYS if child == name}
    row = _check_table(spark, x, name, written, {**parents, name: written}, out_root, version)
    _save_summary(spark, out_root, name, version, row)
    if row["published"]:
        table.publish(version)
    log.info("refresh of %s: %s", name, row)
    return written, row


def publish_checked(spark: SparkSession, df: DataFrame, key: str, out_root: str, name: str,
                    version: str) -> tuple[DataFrame, bool]:
    """Write ``df`` as a new version, publish it when its key is unique and not NULL; return the rows."""
    table = VersionedTable(spark, f"{out_root}/{name}")
    if table.is_published(version):
        return table.read(version), True
    table.write(df, version)
    written = table.read(version)
    reports = f"{out_root}/_reports/{name}/{version}"
    checks.repeated_or_null_keys(written, key).write.mode("overwrite").parquet(f"{reports}/key_violations")
    clean = spark.read.parquet(f"{reports}/key_violations").count() == 0
    if clean:
        table.publish(version)
    log.info("refresh of %s: published=%s", name, clean)
    return written, clean


def _check_table(spark: SparkSession, x: Extracts, name: str, written: DataFrame,
                 built: dict[str, DataFrame], out_root: str, version: str) -> dict:
    reports = f"{out_root}/_reports/{name}/{version}"
    keys = checks.repeated_or_null_keys(written, STAR_KEYS[name])
    if name == "dim_accounts":
        dup_no = checks.duplicate_values(written, "account_no", "account_id").select(
            F.col("account_no").alias("key_value"), F.col("owner_count").alias("row_count")
        )
        keys = keys.unionByName(dup_no)
    keys.write.mode("overwrite").parquet(f"{reports}/key_violations")
    key_violations = spark.read.parquet(f"{reports}/key_violations").count()

    relations = [(f"{child}.{col}", col, built[parent], key)
                 for child, col, parent, key in FOREIGN_KEYS if child == name]
    orphan_rows = 0
    if relations:
        checks.stacked_orphans(written, relations).write.mode("overwrite").parquet(f"{reports}/orphans")
        total = spark.read.parquet(f"{reports}/orphans").agg(F.sum("child_rows")).first()[0]
        orphan_rows = int(total or 0)

    source = STAR_SOURCES[name]
    raw = x(source)
    too_long = 0
    if source in WIDTHS:
        checks.too_long_values(raw, WIDTHS[source]).write.mode("overwrite").parquet(f"{reports}/widths")
        too_long = _too_long_rows(raw, WIDTHS[source])
    rules = quality.cast_rules().get(source)
    if rules:
        checks.failed_values(raw, rules).write.mode("overwrite").parquet(f"{reports}/casts")

    row_count = written.count()
    published = key_violations == 0 and orphan_rows == 0 and too_long == 0
    return {
        "table_name": name, "row_count": row_count, "key_violations": key_violations,
        "orphan_rows": orphan_rows, "too_long_rows": too_long, "published": published,
    }


class PublishedStar:
    """The star as last published table by table, with the same tables as ``loads.Star``.

    Reports given these tables read the published Parquet files directly (the fact
    is month-partitioned, so month filters prune files) and need no rebuild.
    """

    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.out_root = out_root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        df = VersionedTable(self.spark, f"{self.out_root}/{name}").read()
        if df is None:
            raise FileNotFoundError(f"{name} has no published version under {self.out_root}")
        return df.drop(FACT_PARTITION) if name == "fact_transactions" else df

    @property
    def branches(self) -> DataFrame:
        return self.table("dim_branches")

    @property
    def channels(self) -> DataFrame:
        return self.table("dim_channels")

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_dates")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("dim_accounts")

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_transactions")

    @property
    def frauds(self) -> DataFrame:
        return self.table("dim_frauds")
