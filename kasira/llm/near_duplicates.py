"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

A document is the set of its distinct word shingles. Two documents are linked
when the Jaccard similarity of their full sets reaches a threshold; a group is
everything reachable over links.

1. *Signatures.* SuperMinHash gives each shingle a random permutation of the
   registers and offers rank j of it with a value in [j, j+1). The correlated
   ranks spread a document's shingles evenly over the registers, and a document
   is finished as soon as no later rank can lower any register.
2. *Banding.* Documents equal in four neighbouring registers share a bucket.
   With 24 bands a pair at similarity 0.8 misses every bucket three times in a
   million, one at 0.85 twice in a hundred million.
3. *Verification.* The members of a bucket are compared on their full sets inside
   tasks; buckets with the same members count once, and large ones are cut into
   blocks of bounded size that meet pair by pair. A block hands on one link per
   member that it connects, never all pairs, and no link between groups is lost.
4. *Grouping.* Links are united into components by the distributed union-find
   of ``kasira.operators.graph``.

Equal texts are one node from the start, so a text copied into a third of all
rows costs no more than a single one. Empty and null texts have no shingles and
are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.llm import words as W
from kasira.llm.tables import small, unused
from kasira.operators.graph import component_labels
from kasira.session import shared_root

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
BLOCK = 512      # members of each of the two blocks that are compared at once
COLUMNS = 8192   # shingles per step of a comparison
_RANK = np.uint64(40)  # a register holds the rank above this bit and the random part below


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, row)`` of the distinct shingles of every text, sorted by row, then hash.

    Letters A-Z are folded; a text with fewer words than ``size`` is one shingle.
    """
    folded = W.LOWER[data]
    start, end, row = W.spans(~W.SPACE[data], bounds)
    h = W.hash_spans(folded, start, end)
    found, first = W.shingles(h, row, size)
    hashes, rows = [found], [row[first]]
    n_words = np.bincount(row, minlength=len(bounds) - 1)
    for few in range(1, size):
        found, first = W.shingles(h, row, few)
        whole = n_words[row[first]] == few
        hashes.append(found[whole])
        rows.append(row[first][whole])
    h, row = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return h[new], row[new]


def super_minhash(h: np.ndarray, row: np.ndarray, n_rows: int, m: int = REGISTERS) -> np.ndarray:
    """Signatures ``(n_rows, m)`` of the sets given as ``(hash, row)``; rows without elements stay at the maximum."""
    registers = np.full(n_rows * m, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for rank in range(m):
        draw = W.mix(h + np.uint64((rank + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
        swap = rank + (((draw >> np.uint64(32)) * np.uint64(m - rank)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = swap
        else:
            each = np.arange(len(h))
            slot = order[each, swap]
            order[each, swap] = order[:, rank]
        value = (np.uint64(rank) << _RANK) | (W.mix(draw) >> (np.uint64(64) - _RANK))
        np.minimum.at(registers, row * m + slot, value)
        open_rows = registers.reshape(n_rows, m).max(axis=1) >= np.uint64(rank + 1) << _RANK
        going = open_rows[row]
        if not going.any():
            break
        h, row = h[going], row[going]
        if order is None:
            order = np.tile(np.arange(m, dtype=np.uint8), (len(h), 1))
            order[np.arange(len(h)), slot[going]] = 0
        else:
            order = order[going]
    return registers.reshape(n_rows, m)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per row and band."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(signatures), 1), np.uint64)
    for i in range(ROWS):
        key = W.mix(key * np.uint64(31) + parts[:, :, i])
    return key.view(np.int64)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))


def _signed(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            h, row = shingle_sets(data, bounds, size)
            n = np.bincount(row, minlength=len(rows))
            keys = band_keys(super_minhash(h, row, len(rows)))[n > 0]
            offsets = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(n, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                ["doc_id", "node", "n_shingles", "bands"])

    return docs.mapInArrow(sign, "doc_id long, node binary, n_shingles long, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            h, row = shingle_sets(data, bounds, size)
            cuts = np.searchsorted(row, np.arange(len(rows) + 1))
            sets = [h[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    return docs.select("node", "text").mapInArrow(collect, "node binary, shingles binary")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of the first one that it is connected to by links among these sets."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = found[element] > 1
    root = np.arange(len(sets))
    # A set that shares too little with all others together has no link at all.
    able = np.flatnonzero(100 * np.bincount(owner[met], minlength=len(sets)) >= percent * sizes)
    if len(able) < 2:
        return root
    place = np.full(len(sets), -1)
    place[able] = np.arange(len(able))
    used = met & (place[owner] >= 0)
    row, (columns, column) = place[owner[used]], np.unique(element[used], return_inverse=True)
    common = np.zeros((len(able), len(able)), np.float32)
    for first in range(0, len(columns), COLUMNS):
        part = (column >= first) & (column < first + COLUMNS)
        has = np.zeros((len(able), min(COLUMNS, len(columns) - first)), np.float32)
        has[row[part], column[part] - first] = 1
        common += has @ has.T
    total = sizes[able][:, None] + sizes[able][None, :]
    linked = (100 + percent) * common.astype(np.int64) >= percent * total
    np.fill_diagonal(linked, True)
    label = np.arange(len(able))
    while True:
        least = np.where(linked, label[None, :], len(able)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    root[able] = able[label]
    return root


def _links(blocks: DataFrame, percent: int) -> DataFrame:
    """``(node, token)``: connected members of every block, each with the member that stands for them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, sets = None, [], []

        def close() -> pa.RecordBatch:
            root = similar(sets, percent)
            each = np.flatnonzero((root != np.arange(len(root))) | (np.bincount(root, minlength=len(root)) > 1))
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in each], pa.binary()), pa.array([nodes[i] for i in root[each]], pa.binary())],
                ["node", "token"])

        for batch in batches:
            for key, node, shingles in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key != block and len(nodes) > 1:
                    yield close()
                if key != block:
                    block, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, np.uint64))
        if len(nodes) > 1:
            yield close()

    return blocks.repartition("block").sortWithinPartitions("block").select("block", "node", "shingles").mapInArrow(
        compare, "node binary, token binary")


def _linked(signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, component)`` for every text that has a link to another text."""
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.first("bands").alias("bands"))
    rows = nodes.select("node", F.explode("bands").alias("band"))
    buckets = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("members > 1").groupBy("members", "x", "y").agg(
        F.min("band").alias("band")).select("band", "members")
    shared = rows.join(buckets, "band").withColumn(
        "parts", F.when(F.col("members") <= 2 * BLOCK, 1).otherwise(F.ceil(F.col("members") / BLOCK))).withColumn(
        "own", F.pmod(F.xxhash64("node", "band"), "parts")).checkpoint()
    # A member of block i meets those of every other block j in the pair (i, j).
    pairs = F.expr("""if(parts = 1, array(0L), transform(filter(sequence(0L, parts - 1), j -> j != own),
                                                         j -> least(own, j) * parts + greatest(own, j)))""")
    wanted = small(shared.select("node").distinct())
    sets = _sets(docs.join(wanted, "node", "left_semi"), size).dropDuplicates(["node"])
    blocks = shared.select("node", "band", F.explode(pairs).alias("pair")).select(
        "node", F.struct("band", "pair").alias("key")).join(sets, "node").select(
        F.concat_ws(":", "key.band", "key.pair").alias("block"), "node", "shingles")
    return component_labels(_links(blocks, percent).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, node)`` with one row per input row.

    Documents are linked from ``percent`` hundredths of Jaccard similarity over
    shingles of ``size`` words. ``component_id`` is the smallest id of the group,
    ``kept`` marks the row that carries it, and ``node`` is the MD5 of the text.
    Ids may be null: such a row joins its group but is kept only if no member has
    an id. An empty or null text is a group of its own. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    keyed = _keyed(docs, id_col, text_col)
    signed = _signed(keyed, size).checkpoint()
    labels = _linked(signed, keyed, size, percent)
    member = signed.select("doc_id", "node", "n_shingles").join(labels, "node", "left").withColumn(
        "group", F.coalesce("component", "node")).drop("component")
    least = member.where("n_shingles > 0").groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.min(F.when(F.col("doc_id").isNull(), F.col("node"))).alias("spare"))
    return member.join(least, "group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") == 0, True).when(
            F.col("component_id").isNull(), F.col("node") == F.col("spare")).otherwise(
            F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
        "node")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns.

    Rows that agree in id and text count as one document. Null, empty and other texts without words all stay.
    """
    found = near_duplicates(docs, id_col, text_col, size, percent).select(
        F.col("doc_id").alias("_id"), F.col("node").alias("_text"), "kept")
    dropped = small(found.where(~F.col("kept")).drop("kept").distinct())
    repeated = small(found.where("kept").groupBy("_id", "_text").count().where("count > 1").drop("count"))
    node = unused(docs, "_node")
    keyed = docs.withColumn(node, F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))))

    def matched(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        same = (rows[node] == keys["_text"]) & rows[id_col].cast("long").eqNullSafe(keys["_id"])
        return rows.join(keys, same, how)

    rest = matched(keyed, dropped, "left_anti")
    if not repeated.isEmpty():
        once = matched(rest, repeated, "left_semi").dropDuplicates([id_col, node])
        rest = matched(rest, repeated, "left_anti").union(once)
    return rest.select(*docs.columns)


def document_groups(spark, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, 85 % similarity."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=85).drop("node")
