"""Customers stored with their history, so that personal data can be erased from both for good.

The tables lie in generations. Loads add to the current generation. Erasing writes
the next one without the personal data, makes it current as a whole and then
empties the old one, so a run that fails leaves the tables readable. The ids stay
in a register that every later load is held against: old extracts do not bring
erased data back.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.plans.history import RowHistory
from kasira.plans.warehouse import version_name
from kasira.sources.tables import TableSet, VersionedTable

log = logging.getLogger(__name__)

# Age is personal data too, as it follows from the date of birth.
PERSONAL = ("full_name", "birth_date", "email", "phone", "age")
KEY = "customer_id"
REGISTER = "erased"


def without_personal_data(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """``customers`` with NULL in the personal columns of those whose id is in ``erased``, one row per id."""
    marks = erased.select(F.col(KEY).alias("_erased"))
    marked = customers.join(marks, F.col(KEY) == F.col("_erased"), "left")
    return marked.select(*(F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                           for c in customers.columns))


class CustomerStore:
    """The customer dimension and all versions of the customers under one folder, written by one job at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = TableSet(spark, path)
        self._made: list[str] = []
        self.generation = self.tables.current_version()
        if self.generation is None:
            self.generation = self._begin(0, spark.createDataFrame([], f"{KEY} long"))
            self.tables.publish(self.generation)

    def _begin(self, number: int, erased: DataFrame) -> str:
        generation = f"{number:08d}-{uuid.uuid4().hex}"
        self._made.append(generation)
        self.tables.write_table(erased, generation, REGISTER)
        return generation

    def _dimension(self, generation: str) -> VersionedTable:
        return VersionedTable(self.spark, self.tables.table_path(generation, "customers"))

    @property
    def erased(self) -> DataFrame:
        """The ids of all customers that were to be erased."""
        return self.tables.read_table(REGISTER, self.generation)

    @property
    def history(self) -> RowHistory:
        return RowHistory(self.spark, self.tables.table_path(self.generation, "history"), KEY)

    def customers(self) -> DataFrame:
        """The customer dimension with ``is_erased``."""
        marks = self.erased.select(KEY, F.lit(True).alias("is_erased"))
        return self._dimension(self.generation).read().join(marks, KEY, "left").withColumn(
            "is_erased", F.coalesce("is_erased", F.lit(False)))

    def load(self, customers: DataFrame, loaded_at: datetime) -> None:
        """Replace the customer dimension; loading with the same time again changes nothing."""
        table, version = self._dimension(self.generation), version_name(loaded_at)
        if not table.is_published(version):
            table.write(without_personal_data(customers, self.erased), version)
            table.publish(version)

    def take_in(self, customers: DataFrame, delivered: date) -> None:
        """Add a delivery to the history of the customers."""
        self.history.take_in(without_personal_data(customers, self.erased), delivered)

    def erase(self, ids: DataFrame) -> None:
        """Erase the personal data of the customers in ``ids`` from the dimension and from every version.

        Accounts and transactions refer to customers by id only and stay as they are.
        Generations of this run are emptied. Files of earlier runs are never deleted
        here: ``superseded_folders`` names them, and erasure is complete once they are gone.
        """
        asked = ids.select(F.col(KEY).cast("long")).where(F.col(KEY).isNotNull())
        if not asked.join(self.erased, KEY, "left_anti").isEmpty():
            number = int(self.generation.split("-")[0]) + 1
            following = self._begin(number, self.erased.unionByName(asked).distinct())
            erased = self.tables.read_table(REGISTER, following)
            old, new = self._dimension(self.generation), self._dimension(following)
            version = old.current_version()
            if version is not None:
                new.write(without_personal_data(old.read(version), erased), version)
                new.publish(version)
            self.history.copy_to(self.tables.table_path(following, "history"),
                                 lambda rows: without_personal_data(rows, erased))
            self.tables.publish(following)
            self.generation = following
        self._empty_old_generations()

    def _empty_old_generations(self) -> None:
        nothing = self.spark.createDataFrame([], f"{KEY} long")
        for generation in [g for g in self._made if g != self.generation]:
            nothing.write.mode("overwrite").parquet(self.tables.version_path(generation))
            self._made.remove(generation)
            log.info("emptied generation %s of the customers", generation)

    def superseded_folders(self) -> list[str]:
        """Folders of generations, finished or not, that are not current and still hold tables."""
        registers = self.spark.read.format("binaryFile").load(
            f"{self.tables.version_path('*')}/{REGISTER}/*.parquet")
        folders = registers.select(F.regexp_extract("path", f"^(.*)/{REGISTER}/", 1)).distinct().collect()
        return sorted(r[0] for r in folders if not r[0].endswith(f"/{self.generation}"))
