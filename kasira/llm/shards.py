"""Balanced shards by vector bin packing.

A shard should hold its share of bytes, of tokens and of rows at once. Tokens are
estimated without a vocabulary, see ``token_estimate``. Equal
texts form a group and stay together unless a group alone would fill a good part
of a shard. Packing needs only totals: light groups are gathered into a fixed
number of cells by hash, heavy ones stand alone, and these few thousand vectors
are placed, largest first, on the shard whose remaining capacity points most in
their direction (the highest dot product). Documents then follow their cell with
one join against the plan and get their place from a count per cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasira.llm.tables import unused
from kasira.session import shared_root

CELLS = 4096   # light groups share this many cells; at most three times as many groups can be heavy
WHOLE = 4      # groups up to this fraction (one quarter) of a shard are not split

# Scripts written without spaces between words, and what Unicode counts as white space.
_UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿"
_PIECE = rf"[{_UNSPACED}]|[^\s\x85\xA0  -     　{_UNSPACED}]{{1,16}}"


def token_estimate(text: Column) -> Column:
    """Words between any white space; long ones count once for every 16 characters begun.

    In scripts without spaces between words every character counts.
    """
    return F.regexp_count(text, F.lit(_PIECE)).cast("long")


def place(demands: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every demand vector; columns are shares of the total."""
    wanted = demands * shards
    room = np.ones((shards, demands.shape[1]))
    chosen = np.zeros(len(wanted), np.int64)
    for i in np.argsort(-wanted.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(room @ wanted[i])
        room[chosen[i]] -= wanted[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` with one row per input row.

    ``size`` is the text's length in bytes plus one, ``slot`` numbers a shard's
    rows from 0 without gaps. Null texts count as empty ones; ids may be null or
    repeat; other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), token_estimate(text).alias("tokens"),
        F.xxhash64(text).alias("group")).checkpoint()
    measures = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = sized.agg(*measures).first()
    sums = {m: max(total[m] or 0, 1) for m in ("size", "tokens", "rows")}
    share = F.greatest(*(F.col(m) / n for m, n in sums.items()))
    heavy = sized.groupBy("group").agg(*measures).withColumn("share", share).where(
        F.col("share") * CELLS > 1).select("group", "share")
    # At most 3 * CELLS groups can exceed that share of one of three totals, so this is small at any size.
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("share") * CELLS))
    celled = sized.join(F.broadcast(heavy), "group", "left").withColumn(
        "cell", F.when(F.col("share").isNull(), F.concat(F.lit("c"), F.pmod("group", F.lit(CELLS)))).otherwise(
            F.concat_ws(":", "group", part))).withColumn(
        "unit", F.when(F.col("share") * shards * WHOLE <= 1, F.col("group").cast("string")).otherwise(F.col("cell")))
    cells = celled.groupBy("unit", "cell").agg(*measures).orderBy("unit", "cell").toPandas()
    demand = cells.groupby("unit", sort=True)[list(sums)].sum() / list(sums.values())
    cells["shard"] = cells["unit"].map(dict(zip(demand.index, place(demand.to_numpy(float), shards), strict=True)))
    cells["before"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    plan = spark.createDataFrame(
        [(str(c), int(s), int(b)) for c, s, b in zip(cells["cell"], cells["shard"], cells["before"], strict=True)],
        "cell string, shard int, before long")
    within = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32"))
    return celled.join(F.broadcast(plan), "cell").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + within - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder per shard; ids must be unique.

    The number of the shard takes the place of a column named ``shard``.
    """
    key = unused(docs, "_id")
    plan = assign_shards(docs, shards, id_col).select(F.col("doc_id").alias(key), "shard")
    rows = docs.drop("shard")
    rows.join(plan, F.col(id_col).eqNullSafe(F.col(key))).drop(key).write.partitionBy("shard").parquet(path)


def document_shards(spark, root: str) -> DataFrame:
    """All ``documents`` in 16 shards of near equal size."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
