"""Repeated passages: remove every long byte string that occurs more than once in a corpus.

A suffix array of a whole corpus fits no machine, but two equal strings can be
brought together by their content. Every string of ``length`` bytes is filed
under the smallest hash among its short grams. Neighbouring strings mostly share
that gram, so a text falls into runs of about half the length, and only grams
met in two places are looked at again. Their runs are grouped by gram, and groups
small enough for arrays in memory are ordered there:

* suffixes are ordered by their first bytes, then by ranks of longer and longer
  prefixes, as deep as ``length``; those that agree with no other drop out early;
* texts are taken in order of document and place. A suffix whose longest previous
  factor reaches ``length`` is a later copy, and that is so exactly if an equal
  one stands before it in suffix order, ties by position. How far a match reaches
  beyond ``length`` is not computed, as overlapping matches cover the rest.

A gram of a passage that very many texts share, each with other words around it,
has more runs than one task can hold. Their strings are counted by digest instead,
which spreads such a group over all tasks and finds the same matches.

By default all occurrences are removed; ``keep_first`` removes the later ones
only. Copies of a whole text are settled by its digest and take part once.
Texts are not shuffled while the table of findings is small enough to broadcast,
which is checked; beyond that the same joins shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasira.llm import words as W
from kasira.llm.tables import small, stored
from kasira.session import shared_root

LENGTH = 400
GRAM = 64
BUFFER = 1 << 20           # bytes of runs that are ordered together; larger groups are counted by digest
BROADCAST_BYTES = 32 << 20

RANGES = "array<struct<start: long, end: long>>"


def gram_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, gram, twice)``: runs of neighbouring strings with the same smallest gram.

    ``twice`` tells whether a run holds its gram in two places, as periodic texts do.
    """
    span, n = length - GRAM + 1, len(data) - GRAM + 1
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    at = np.arange(n)
    hashes = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, np.uint64)
    hashes[:n] = W.hash_spans(data, at, at + GRAM)
    blocks = hashes.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - length + 1)
    least = np.minimum(behind[starts], ahead[starts + span - 1])
    row = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + length <= bounds[row + 1]
    starts, least, row = starts[inside], least[inside], row[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    windows, gram = np.diff([*first, len(starts)]), least[first]
    twice = [np.count_nonzero(hashes[a:a + n - 1 + span] == g) > 1 for a, n, g in zip(
        starts[first].tolist(), windows.tolist(), gram, strict=True)]
    return row[first], starts[first] - bounds[row[first]], windows, gram, np.array(twice, bool)


def repeated_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position, class)`` of all strings of ``length`` bytes that occur twice, by position."""
    n = len(data)
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = data
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    places, depth, rank = np.arange(n), 8, np.empty(n, np.int64)
    bits = n.bit_length()
    while True:
        _, found, count = np.unique(key, return_inverse=True, return_counts=True)
        shared = count[found] > 1
        places, found = places[shared], found[shared]
        if depth == length:
            return places, found
        rank.fill(-1)
        rank[places] = found
        # As many ranks as fit into one key make the next, deeper one.
        reach = min(depth * (63 // bits), length)
        places = places[places + reach <= n]
        key = rank[places]
        for shift in range(depth, reach, depth):
            later = rank[places + min(shift, reach - depth)]
            places, key = places[later >= 0], (key << bits | later)[later >= 0]
        depth = reach


def _ranges(mask: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the strings that begin at the true places."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [(int(a), int(b) - 1 + length) for a, b in zip(edge[::2], edge[1::2], strict=True)]


def compare_runs(runs: list[bytes], several: list[bool], length: int) -> list[tuple[list, list]]:
    """For each run the ranges that occur elsewhere, and those that occur earlier.

    Runs are given in order of their first occurrence; ``several`` marks runs that occur more than once.
    """
    sizes = np.array([len(r) for r in runs])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(runs), np.uint8)
    at, string = repeated_strings(data, length)
    whole = at + length <= ends[np.searchsorted(ends, at, "right")]
    at, string = at[whole], string[whole]
    first = np.zeros(len(data), np.int64)
    first[string[::-1]] = at[::-1]
    other, earlier = np.zeros(len(data), bool), np.zeros(len(data), bool)
    other[at[np.bincount(string)[string] > 1]] = True
    earlier[at[first[string] < at]] = True
    found = []
    for start, size, twice in zip((ends - sizes).tolist(), sizes.tolist(), several, strict=True):
        strings = slice(start, start + size - length + 1)
        other[strings] |= twice
        found.append((_ranges(other[strings], length), _ranges(earlier[strings], length)))
    return found


def _small(table: DataFrame, size: str) -> DataFrame:
    """A checkpointed table, marked for broadcast if it takes few bytes."""
    table = table.checkpoint()
    total = table.agg(F.sum(F.expr(size)) + 64 * F.count(F.lit(1))).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_BYTES else table


def _run_table(keyed: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            row, start, windows, gram, twice = gram_runs(data, bounds, length)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(start), pa.array(windows), pa.array(gram.view(np.int64)),
                 pa.array(twice)], ["node", "start", "windows", "gram", "twice"])

    return keyed.select("node", "text").mapInArrow(cut, "node binary, start long, windows long, gram long, twice boolean")


def _occurrences(keyed: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """``(gram, run, node, doc_id, start)``: runs whose gram occurs in two places, once per distinct text.

    The second table has the grams whose runs take more than ``BUFFER`` bytes together.
    """
    runs = stored(_run_table(keyed, length))
    place = F.xxhash64("node", "start")
    repeated = runs.groupBy("gram").agg(
        F.min(place).alias("a"), F.max(place).alias("b"), F.bool_or("twice").alias("twice")).where(
        "a < b or twice").select("gram")
    lists = _small(runs.join(repeated, "gram", "left_semi").groupBy("node").agg(
        F.collect_set(F.struct("start", "windows", "gram")).alias("runs")).join(
        keyed.groupBy("node").agg(F.min("doc_id").alias("first_id")), "node"), "24 * size(runs)")
    crowded = small(lists.select(F.explode("runs").alias("r")).groupBy("r.gram").agg(
        F.sum(F.col("r.windows") + (length - 1)).alias("bytes")).where(F.col("bytes") > BUFFER).select("gram"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = batch.column(2)[i].as_py().encode()
                found = batch.column(3)[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["gram"] for r in found], pa.int64()),
                     pa.array([text[r["start"]:r["start"] + r["windows"] - 1 + length] for r in found], pa.binary()),
                     pa.array([batch.column(0)[i].as_py()] * len(found), pa.binary()),
                     pa.array([batch.column(1)[i].as_py()] * len(found), pa.int64()),
                     pa.array([r["start"] for r in found], pa.int64())],
                    ["gram", "run", "node", "doc_id", "start"])

    one_row = keyed.join(lists, "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    return one_row.select("node", "doc_id", "text", "runs").mapInArrow(
        read, "gram long, run binary, node binary, doc_id long, start long"), crowded


def _distinct(occurrences: DataFrame) -> DataFrame:
    """``(gram, run, n, doc_id, start)``: every different run with its number and its first place."""
    return occurrences.groupBy("gram", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).select(
        "gram", "run", "n", "first.doc_id", "first.start")


def _joined(places: str, length: int) -> Column:
    """Byte ranges covered by the strings that begin at the given places, an array in any order."""
    return F.expr(f"""
        transform(array(array_sort({places})), a -> zip_with(
            filter(a, (x, i) -> i = 0 or get(a, i - 1) < x - 1),
            filter(a, (x, i) -> i = size(a) - 1 or get(a, i + 1) > x + 1),
            (s, e) -> named_struct('start', s, 'end', e + {length})))[0]""").cast(RANGES)


def _counted_findings(occurrences: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The findings of ``_findings`` for groups of any size; ``earlier`` is filled for ``keep_first`` only."""
    runs = _distinct(occurrences).withColumn("digest", F.unhex(F.md5("run"))).checkpoint()
    strings = runs.select("digest", "doc_id", "start", "n", F.posexplode(F.expr(
        f"transform(sequence(0, octet_length(run) - {length}), i -> unhex(md5(substring(run, i + 1, {length}))))"
    )).alias("at", "string"))
    place = F.struct("doc_id", "start", "digest", "at")
    first = [F.min(place).alias("first")] if keep_first else []
    # A run that occurs n times brings each of its strings n times.
    repeated = _small(strings.groupBy("string").agg(F.sum("n").alias("times"), *first).where("times > 1"), "32")
    later = place > F.col("first") if keep_first else F.lit(False)
    return strings.join(repeated, "string").groupBy("digest", "doc_id", "start").agg(
        F.collect_list(F.col("at").cast("long")).alias("elsewhere"),
        F.collect_list(F.when(later, F.col("at").cast("long"))).alias("earlier")).select(
        "digest", "doc_id", "start", _joined("elsewhere", length).alias("elsewhere"),
        _joined("earlier", length).alias("earlier"))


def _findings(occurrences: DataFrame, length: int) -> DataFrame:
    """``(digest, doc_id, start, elsewhere, earlier)`` for every distinct run with a repeated string."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, gram = 0, None

        def close() -> pa.RecordBatch:
            found = compare_runs([h[0] for h in held], [h[1] > 1 for h in held], length)
            kept = [(hashlib.md5(run).digest(), doc, start, [dict(zip(("start", "end"), r, strict=True)) for r in a],
                     [dict(zip(("start", "end"), r, strict=True)) for r in b])
                    for (run, _, doc, start), (a, b) in zip(held, found, strict=True) if a]
            kinds = [pa.binary(), pa.int64(), pa.int64(), *[pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64())]))] * 2]
            return pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in kept], t) for i, t in enumerate(kinds)],
                ["digest", "doc_id", "start", "elsewhere", "earlier"])

        for batch in batches:
            for key, *run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != gram and size > BUFFER:
                    yield close()
                    held, size = [], 0
                gram = key
                held.append(tuple(run))
                size += len(run[0])
        if held:
            yield close()

    return _distinct(occurrences).repartition("gram").sortWithinPartitions(
        "gram", "doc_id", "start").mapInArrow(
        order, f"digest binary, doc_id long, start long, elsewhere {RANGES}, earlier {RANGES}")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                    keep_first: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept binary)`` with one row per input row.

    Removes each byte covered by a string of ``length`` bytes that also begins
    anywhere else, in the same document or another; with ``keep_first`` the
    occurrence in the smallest id, at the smallest place, stays. Strings are judged
    on the input and never cross documents. ``kept`` holds the remaining bytes, which
    may begin or end inside a character. Null texts count as empty; ids should be
    unique, as rows that repeat id and text count as copies. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("node"),
                        text.alias("text"))
    occurrences, crowded = _occurrences(keyed, length)
    if crowded.isEmpty():
        found = _findings(occurrences, length)
    else:
        found = _findings(occurrences.join(crowded, "gram", "left_anti"), length).unionByName(
            _counted_findings(occurrences.join(crowded, "gram", "left_semi"), length, keep_first))
    found = found.withColumnsRenamed({"doc_id": "first_id", "start": "first_start"})
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("start") == F.col("first_start"))
    ranges = F.when(is_first, F.col("earlier")).otherwise(F.col("elsewhere")) if keep_first else F.col("elsewhere")
    spans = occurrences.select("node", "doc_id", "start", F.unhex(F.md5("run")).alias("digest")).join(
        found, "digest").select("node", "start", F.explode(ranges).alias("r")).groupBy("node").agg(
        F.collect_list(F.struct((F.col("start") + F.col("r.start")).alias("start"),
                                (F.col("start") + F.col("r.end")).alias("end"))).alias("spans"))
    copies = keyed.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least_id")).where(
        "copies > 1")
    known = _small(spans.join(copies, "node", "full"), "16 * greatest(size(spans), 1)")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans, whole in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                raw = value.as_py().encode()
                ranges = [(0, len(raw))] if whole.as_py() and len(raw) >= length else sorted(
                    (s["start"], s["end"]) for s in spans.as_py() or ())
                kept, done, runs = [], 0, 0
                for start, end in ranges:
                    if start > done or runs == 0:
                        kept.append(raw[done:start])
                        runs += 1
                    done = max(done, end)
                kept = b"".join([*kept, raw[done:]])
                out.append((len(raw), len(raw) - len(kept), runs, kept))
            columns = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(
                    columns, [pa.int64()] * 3 + [pa.binary()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    whole = F.col("copies").isNotNull()
    if keep_first:
        whole &= ~F.col("doc_id").eqNullSafe(F.col("least_id"))
    return keyed.join(known, "node", "left").select("doc_id", "text", "spans", whole.alias("whole")).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_passages(spark, root: str) -> DataFrame:
    """What remains of all ``documents`` without strings of 400 bytes that occur twice."""
    rest = remove_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
