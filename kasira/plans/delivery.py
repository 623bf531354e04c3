"""Load a delivery of extracts into the star although some of its rows are bad.

A database with declared keys refuses single rows, not whole tables. Here every
key's latest row is judged before it is loaded:

* ``width``: a text is longer than its column;
* ``cast``: a text does not convert to its column's type;
* ``account_no``: an account with a smaller id has the same number;
* ``parent``: a foreign key names a row that was not loaded, so a refused customer
  takes its accounts and their transactions along.

Parents are loaded before their children. The seven tables and the refused rows
with their reasons form one version, which a single marker makes current: readers
find the tables of one delivery, never a mixture, and a run that fails leaves the
previous delivery in place.

Each extract is reduced to one row per key once and stored; judging its foreign
keys counts distinct keys in one pass, and only the broken ones, few as a rule,
are joined back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.operators import checks
from kasira.plans import loads, quality
from kasira.plans.warehouse import PublishedStar, version_name
from kasira.session import job_dir
from kasira.sources.extracts import Extracts
from kasira.sources.schemas import FOREIGN_KEYS, RAW_KEYS, STAR_KEYS, STAR_ORDER, STAR_SOURCES, WIDTHS
from kasira.sources.tables import TableSet

log = logging.getLogger(__name__)

REFUSED = "refused_rows"
_REASONS = "_reasons"


class DeliveredStar(PublishedStar):
    """The star of the delivery that is current when this is created; later ones do not change it."""

    def __init__(self, spark: SparkSession, out_root: str):
        super().__init__(spark, out_root)
        self.tables = TableSet(spark, out_root)
        self.version = self.tables.current_version()
        if self.version is None:
            raise FileNotFoundError(f"no delivery has been published under {out_root}")

    def table(self, name: str) -> DataFrame:
        return self.tables.read_table(name, self.version)

    @property
    def refused(self) -> DataFrame:
        """``(target_table, key_value, reason)``, one row per refused key and reason."""
        return self.table(REFUSED)


def _own_reasons(source: str, rules: dict[str, Column]) -> Column:
    """Reasons to refuse a staged row that the row itself gives."""
    long = [F.char_length(c) > width for c, width in WIDTHS.get(source, {}).items()]
    failed = [F.col(c).isNotNull() & ~valid for c, valid in rules.items()]
    tests = {"width": long, "cast": failed}
    found = [F.when(F.greatest(*(F.coalesce(t, F.lit(False)) for t in (*parts, F.lit(False), F.lit(False)))), reason)
             for reason, parts in tests.items()]
    return F.array_compact(F.array(*found)).alias(_REASONS)


def _add_reason(rows: DataFrame, reason: str, applies: Column) -> DataFrame:
    return rows.withColumn(_REASONS, F.when(applies, F.array_append(_REASONS, F.lit(reason))).otherwise(F.col(_REASONS)))


def _typed(x: Extracts, name: str, rules: dict[str, Column], as_of: date | None,
           loaded_at: datetime | None) -> DataFrame:
    """The latest row of every key, typed, with its own reasons."""
    source = STAR_SOURCES[name]
    rows = loads.latest_rows(x(source), RAW_KEYS[source])
    columns = {
        "dim_branches": lambda: loads.branch_columns(loaded_at),
        "dim_channels": loads.channel_columns,
        "dim_customers": lambda: loads.customer_columns(as_of, loaded_at),
        "dim_accounts": loads.account_columns,
        "fact_transactions": lambda: loads.fact_columns(rows, loaded_at),
        "dim_frauds": lambda: loads.fraud_columns(loaded_at),
    }[name]()
    return rows.select(*columns, _own_reasons(source, rules))


def _judge_numbers(accounts: DataFrame) -> DataFrame:
    """Refuse accounts whose number an account with a smaller id has."""
    holders = checks.first_holders(accounts, "account_no", "account_id")
    judged = accounts.join(holders, "account_no", "left")
    return _add_reason(judged, "account_no", F.col("account_id") > F.col("first_holder")).select(*accounts.columns)


def _judge_parents(rows: DataFrame, name: str, loaded: dict[str, DataFrame], folder: str) -> DataFrame:
    """Refuse rows with a foreign key that is not among the loaded parents."""
    relations = [(column, column, loaded[parent], key) for child, column, parent, key in FOREIGN_KEYS if child == name]
    if not relations:
        return rows
    broken = _stored(checks.stacked_orphans(rows, relations), f"{folder}/{name}_orphans")
    judged, found = rows, F.lit(False)
    for column, *_ in relations:
        keys = broken.where(F.col("relation") == column).select(F.col("key_value").alias(f"_no_{column}"))
        judged = judged.join(keys, F.col(column) == F.col(f"_no_{column}"), "left")
        found = found | F.col(f"_no_{column}").isNotNull()
    return _add_reason(judged, "parent", found).select(*rows.columns)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_delivery(x: Extracts, out_root: str, as_of: date | None = loads.DEFAULT_AS_OF,
                  loaded_at: datetime = loads.DEFAULT_LOADED_AT) -> DeliveredStar:
    """Replace the star under ``out_root`` by the acceptable rows of a delivery.

    ``loaded_at`` names the delivery: loading the same one again changes nothing,
    and one older than the current delivery is an error.
    """
    spark = x.spark
    tables, version = TableSet(spark, out_root), version_name(loaded_at)
    current = tables.current_version()
    if current is not None and current > version:
        raise ValueError(f"the delivery of {current} is newer than {version}")
    if current == version:
        return DeliveredStar(spark, out_root)
    folder = job_dir(spark, "delivery")
    rules = quality.cast_rules()
    loaded: dict[str, DataFrame] = {}
    refused: list[DataFrame] = []
    for name in STAR_ORDER:
        if name == "dim_dates":
            loaded[name] = tables.write_table(loads.build_dim_dates(x(STAR_SOURCES[name])), version, name)
            continue
        rows = _stored(_typed(x, name, rules.get(STAR_SOURCES[name], {}), as_of, loaded_at), f"{folder}/{name}")
        if name == "dim_accounts":
            rows = _judge_numbers(rows)
        if name == "dim_frauds":
            rows = loads.number_frauds(rows)
        judged = _judge_parents(rows, name, loaded, folder)
        accepted = judged.where(F.size(_REASONS) == 0).drop(_REASONS)
        if name == "fact_transactions":
            # Every file holds a few neighbouring days, so a filter on the date skips the others.
            accepted = accepted.repartitionByRange("transaction_date", "transaction_id").sortWithinPartitions(
                "transaction_date")
        loaded[name] = tables.write_table(accepted, version, name)
        refused.append(judged.where(F.size(_REASONS) > 0).select(
            F.lit(name).alias("target_table"), F.col(STAR_KEYS[name]).alias("key_value"),
            F.explode(_REASONS).alias("reason")))
    tables.write_table(checks.union_all(refused), version, REFUSED)
    tables.publish(version)
    log.info("delivery %s published under %s", version, out_root)
    return DeliveredStar(spark, out_root)


def customer_holdings(star: PublishedStar) -> DataFrame:
    """Age and load time of every customer, with the numbers of their accounts and transactions."""
    def counted(table: DataFrame, out: str) -> DataFrame:
        return table.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias(out))

    held = star.customers.select("customer_id", "age", "etl_loaded_at").join(
        counted(star.accounts, "accounts"), "customer_id", "left").join(
        counted(star.fact, "transactions"), "customer_id", "left")
    return held.select("customer_id", "age", *(F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                               for c in ("accounts", "transactions")), "etl_loaded_at")
