"""Reading raw extracts by column name, with their position in file order.

An extract is a Parquet file (or a folder of them) named ``<table>.parquet``
under an extract root. Columns bind by name and are cast to the declared
staging types. Two hidden columns record each row's place in the source:
``_src_file`` and ``_src_row`` (the row index inside the file), which together
give file order without any global sort or single-task numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kasira.sources.schemas import STAGING

SRC_FILE = "_src_file"
SRC_ROW = "_src_row"
FILE_ORDER = (SRC_FILE, SRC_ROW)

# Text read as missing in delivered text files: empty, NA, N/A, NULL, NaN, nan, null, None.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "null", "None")


def null_if_token(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens, else the text."""
    return F.when(~col.isin(*tokens), col)


# Spellings of a header that some deliveries use instead of the declared name.
HEADER_ALIASES = {"IP Address": "IPAddress"}


def extract_path(root: str, table: str) -> str:
    """Path of an extract under its root folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns by name, cast to the declared types, keep extras."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[F.col(c) for c in keep])


# Largest (path, ordinal) table that is broadcast: at about 100 bytes per path, 10 MB.
BROADCAST_FILES = 100_000


def _normal_path(path: str) -> str:
    return "file:/" + path[len("file:///"):] if path.startswith("file:///") else path


def with_file_order(df: DataFrame, files: list[str] | None = None, rows: Column | None = None) -> DataFrame:
    """Attach each row's source file and row index from a file scan.

    ``rows`` replaces the row index, which only Parquet scans have.

    With the scan's file list, the file becomes its ordinal in sorted path order:
    a constant for one file, otherwise looked up in the (path, ordinal) table,
    which is broadcast while it is small. Streams have no list and keep the path.
    """
    rows = F.col("_metadata.row_index") if rows is None else rows
    if files is None:
        return df.withColumn(SRC_FILE, F.col("_metadata.file_path")).withColumn(SRC_ROW, rows)
    ordered = sorted({_normal_path(p) for p in files})
    if len(ordered) <= 1:
        return df.withColumn(SRC_FILE, F.lit(0)).withColumn(SRC_ROW, rows)
    table = df.sparkSession.createDataFrame(list(enumerate(ordered)), "_ordinal int, _path string")
    keyed = df.withColumn("_scan_path", F.col("_metadata.file_path")).withColumn(SRC_ROW, rows)
    if len(ordered) <= BROADCAST_FILES:
        table = F.broadcast(table)
    joined = keyed.join(table, F.col("_scan_path") == F.col("_path"), "left")
    missing = F.raise_error(F.lit("file missing from the extract's file list")).cast("int")
    return joined.withColumn(SRC_FILE, F.coalesce(F.col("_ordinal"), missing)).drop(
        "_scan_path", "_path", "_ordinal"
    )


def read_extract(spark: SparkSession, root: str, table: str, text_nulls: bool | None = None) -> DataFrame:
    """Read one raw extract into its staging schema, with file-order columns.

    ``text_nulls`` maps the missing-value tokens to NULL in text columns; it is on
    by default for the all-text transaction feed and off for the typed extracts,
    whose text passes through exactly as delivered.
    """
    schema = STAGING[table]
    scan = spark.read.parquet(extract_path(root, table))
    raw = with_file_order(scan, scan.inputFiles()).withColumnsRenamed(HEADER_ALIASES)
    df = conform(raw, schema, keep=FILE_ORDER)
    if text_nulls is None:
        text_nulls = table == "trx_feed"
    if text_nulls:
        df = df.select(
            *[
                null_if_token(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType)
                else F.col(f.name)
                for f in schema.fields
            ],
            *FILE_ORDER,
        )
    return df


class Extracts:
    """The raw extracts under one root folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, table: str, text_nulls: bool | None = None) -> DataFrame:
        return read_extract(self.spark, self.root, table, text_nulls)

    def plain(self, table: str) -> DataFrame:
        """The extract in its staging schema, without the file-order columns."""
        return self(table).drop(*FILE_ORDER)
