"""Incremental loads with Structured Streaming.

Sources are extract files read as a file stream; each row keeps its file and row
index, so "latest" always means latest in file order, and later micro-batches
come after earlier ones.

State lives in a ``KeyedDeltaLog``: every micro-batch writes one delta folder
``batch=<id>`` holding, per key, the batch's last row. Writing a batch replaces
its own folder, so when Spark replays a batch after a failure (same id, same
rows, recorded in the query checkpoint) the log ends up exactly as if it had run
once. The current table keeps each key's row from the greatest batch, which does
not depend on how the input was split into batches.

Derived tables (per-day totals, velocity alerts) are versioned tables updated
per batch: only the days or accounts a batch touches are recomputed from the
current rows, and the result is published as the batch's version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kasira.operators.dedupe import keep_last
from kasira.sources.extracts import FILE_ORDER, with_file_order
from kasira.sources.tables import VersionedTable

BATCH = "batch"


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet file or folder, with file-order columns.

    Files count however late they are delivered: Spark would by default skip those
    a week older than the newest one it has seen.
    """
    schema = spark.read.parquet(path).schema
    source = path.rstrip("/")
    if source.endswith(".parquet"):
        # A single file: a one-file glob lets the file source list it.
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_file_order(reader.parquet(source))


class KeyedDeltaLog:
    """Append-only per-batch deltas of keyed rows; the current table is each key's last row in file order.

    How files were dealt to batches makes no difference.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch's last row per key (file order) as the batch's delta; replay-safe."""
        latest = keep_last(rows, self.keys)
        latest.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id:012d}")

    @property
    def snapshots(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}_snapshots")

    def versions(self) -> DataFrame | None:
        """The latest snapshot (as one batch) plus every delta written after it."""
        try:
            deltas = self.spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            deltas = None
        snap_version = self.snapshots.current_version()
        if snap_version is None:
            return deltas
        upto = int(snap_version)
        snap = self.snapshots.read(snap_version).withColumn(BATCH, F.lit(upto))
        if deltas is None:
            return snap
        newer = deltas.where(F.col(BATCH) > upto)  # older delta folders are pruned, not read
        return snap.unionByName(newer.select(*snap.columns))

    def compact(self, upto_batch: int) -> None:
        """Fold all deltas up to ``upto_batch`` into one snapshot; later reads skip those folders.

        The snapshot is a new published version, so a failed compaction leaves the
        log as it was, and deltas are never rewritten or removed.
        """
        version = f"{upto_batch:012d}"
        if self.snapshots.is_published(version):
            return
        versions = self.versions()
        if versions is None:
            return
        current = keep_last(versions.where(F.col(BATCH) <= upto_batch), self.keys)
        self.snapshots.write(current.drop(BATCH), version)
        self.snapshots.publish(version)

    def current(self, versions: DataFrame | None = None) -> DataFrame | None:
        versions = self.versions() if versions is None else versions
        if versions is None:
            return None
        return keep_last(versions, self.keys).drop(BATCH, *FILE_ORDER)

    def current_matching(self, values: DataFrame, keys: dict[str, Column]) -> DataFrame | None:
        """Current rows whose ``keys`` expressions equal some row of ``values`` (NULL equals NULL).

        ``keys`` maps each column of ``values`` to an expression over the log's rows.
        Keys with any version matching are found first, then only their versions are
        deduplicated, so the result is exact even when a key's latest version moved
        to another group.
        """
        versions = self.versions()
        if versions is None:
            return None
        wanted = values.select(*[F.col(n).alias(f"_w_{n}") for n in keys]).distinct()

        def matching(df: DataFrame) -> DataFrame:
            tagged = df.select("*", *[expr.alias(f"_m_{n}") for n, expr in keys.items()])
            cond = None
            for n in keys:
                c = tagged[f"_m_{n}"].eqNullSafe(wanted[f"_w_{n}"])
                cond = c if cond is None else cond & c
            return tagged.join(wanted, cond, "left_semi").drop(*[f"_m_{n}" for n in keys])

        candidates = matching(versions).select(*self.keys).distinct()
        return matching(self.current(versions.join(candidates, self.keys, "left_semi")))

    def current_where(self, column: str, values: DataFrame) -> DataFrame | None:
        """Current rows whose ``column`` is in ``values(column)``."""
        return self.current_matching(values.select(column), {column: F.col(column)})

    def previous_versions(self, keys_df: DataFrame, before_batch: int) -> DataFrame | None:
        """The latest version before ``before_batch`` of each key in ``keys_df``."""
        versions = self.versions()
        if versions is None:
            return None
        older = versions.where(F.col(BATCH) < before_batch).join(keys_df.select(*self.keys), self.keys, "left_semi")
        return self.current(older)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop; restartable from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def replace_groups(table: VersionedTable, batch_id: int, column: str, touched: DataFrame,
                   recomputed: DataFrame) -> None:
    """New version of a derived table: rows of untouched groups kept, touched groups replaced."""
    replace_matching(table, batch_id, touched.select(column), {column: F.col(column)}, recomputed)


def replace_matching(table: VersionedTable, batch_id: int, touched: DataFrame, keys: dict[str, Column],
                     recomputed: DataFrame) -> None:
    """New version of a derived table whose rows matching ``touched`` (by ``keys``) are replaced."""
    version = f"{batch_id:012d}"
    if table.is_published(version):
        return
    current = table.read()
    if current is None:
        new = recomputed
    else:
        gone = touched.select(*[F.col(n).alias(f"_g_{n}") for n in keys]).distinct()
        tagged = current.select("*", *[expr.alias(f"_k_{n}") for n, expr in keys.items()])
        cond = None
        for n in keys:
            c = tagged[f"_k_{n}"].eqNullSafe(gone[f"_g_{n}"])
            cond = c if cond is None else cond & c
        kept = tagged.join(gone, cond, "left_anti").drop(*[f"_k_{n}" for n in keys])
        new = kept.unionByName(recomputed)
    table.write(new, version)
    table.publish(version)
