"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period q is a longest stretch in which words q apart are identical. It
is reported from ``MIN_WORDS`` words and two periods on, with its smallest period.
Runs are found by seeds on diagonals, where a diagonal is a pair of positions a
fixed lag apart:

1. *Seeds.* A run of period q matches itself at lag q over at least six words,
   and over at least q. So lags below 12 are seeded by equal 6-grams, lags from 12
   by 12-grams, from 24 by 24-grams and so on. Grams are classes of exactly equal
   word sequences, each level built from pairs of the one before; only positions
   whose gram occurs again go on to the next level.
2. *Pairs.* Inside a periodic stretch a gram recurs at every period. There one of
   the two occurrences at the left end of a match always opens its stretch, so
   only pairs with such an opener are formed, never all pairs of occurrences.
3. *Extension.* A diagonal is covered from the leftmost seed of a match to its
   end. Seeds whose preceding words match too lie in covered ground and are not
   extended again. The others jump right by the longest gram that still agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.llm import words as W

MIN_WORDS = 12
SEED = MIN_WORDS // 2   # least overlap of a run with itself
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def _numbered(key: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all positions, equal where keys are, and those of ``places`` that share one.

    All other positions have a negative number of their own.
    """
    numbers = -1 - np.arange(n + 1)
    _, found, count = np.unique(key, return_inverse=True, return_counts=True)
    shared = count[found] > 1
    numbers[places[shared]] = found[shared]
    return numbers, places[shared]


def _joined(left: np.ndarray, right: np.ndarray, shift: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the grams made of a left gram and the right gram ``shift`` words on."""
    n = len(left) - 1
    places = places[places + shift < n]
    places = places[right[places + shift] >= 0]
    return _numbered(left[places] * (n + 1) + right[places + shift], places, n)


def _seeds(gram: np.ndarray, places: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal grams at a lag from ``low`` up to ``high``, one of the two opening a periodic stretch."""
    span = len(gram) + high
    key = np.sort(gram[places] * span + places)
    opens = np.ones(len(key), bool)
    opens[1:] = (key[1:] - key[:-1]) * 2 > size
    first, second = [], []
    for mine, others in ((key[opens], key), (key[~opens], key[opens])):
        begin, end = np.searchsorted(others, mine + low), np.searchsorted(others, mine + high)
        count = end - begin
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first.append(np.repeat(mine % span, count))
        second.append(others[np.repeat(begin, count) + step] % span)
    return np.concatenate(first), np.concatenate(second)


def find_runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs in a sequence of words, by start, then period.

    ``key`` holds a number for every word. Texts may follow each other if they
    share no numbers. The work grows as n log n with the number of words.
    """
    n = len(key)
    word, places = _numbered(key, np.arange(n), n)
    two, places = _joined(word, word, 1, places)
    three, places = _joined(two, word, 2, places)
    gram, places = _joined(three, three, 3, places)
    levels, first, second = [(1, word), (1, word), (3, three)], [], []
    size = SEED
    while len(places):
        levels.append((size, gram))
        a, b = _seeds(gram, places, size, 1 if size == SEED else size, 2 * size)
        leftmost = (a == 0) | (word[a - 1] != word[b - 1])
        first.append(a[leftmost])
        second.append(b[leftmost])
        gram, places = _joined(gram, gram, size, places)
        size *= 2
    if not first:
        return (np.empty(0, np.int64),) * 3
    start, other = np.concatenate(first), np.concatenate(second)
    period, reached = other - start, other.copy()
    for size, gram in reversed(levels):
        reached += np.where(gram[reached - period] == gram[np.minimum(reached, n)], size, 0)
    length = reached - start
    long_enough = length >= np.maximum(MIN_WORDS, 2 * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    # Multiples of a period cover the same stretch: the smallest one stays.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.lexsort((period[new], start[new]))
    return start[new][order], length[new][order], period[new][order]


def _collapsed(data: np.ndarray, bounds: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray,
               kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    text, edge = data.copy(), np.zeros(len(data) + 1, np.int8)
    start, end, row = start[kept], end[kept], row[kept]
    edge[start] += 1
    edge[end] -= 1
    shown = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    spaced = end[:-1][row[1:] == row[:-1]]
    text[spaced] = 0x20
    shown[spaced] = True
    offsets = np.concatenate([[0], np.cumsum(W.row_sums(shown, bounds))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(text[shown]))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` with one row per input row.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of
    every periodic run, by start, then period. ``collapsed`` is the text with only
    the first period of each run left, its words joined by one space. Null and
    empty texts have no runs and collapse to an empty text. Ids may be null or
    repeat; other columns are ignored. Memory grows with the longest text, about
    a hundred bytes for each of its words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            start, end, row = W.spans(~W.SPACE[data], bounds)
            key = W.mix(W.hash_spans(data, start, end) ^ W.mix(row.astype(np.uint64) + np.uint64(1)))
            first, length, period = find_runs(key)
            edge = np.zeros(len(start) + 1, np.int64)
            np.add.at(edge, first + period, 1)
            np.add.at(edge, first + length, -1)
            kept = np.cumsum(edge[:-1]) == 0
            opening = np.searchsorted(row, np.arange(len(rows)))
            runs = pa.StructArray.from_arrays(
                [pa.array(first - opening[row[first]]), pa.array(length), pa.array(period)],
                ["start", "length", "period"])
            cuts = np.searchsorted(row[first], np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(cuts), runs),
                 _collapsed(data, bounds, start, end, row, kept)], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id long, runs {RUNS_TYPE}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The number of runs, the longest one and digests of the runs and the collapsed text, per document.

    Of runs of equal length the one with the smallest start, then period, counts as longest.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapsed.select("doc_id", "runs", "collapsed", longest.alias("longest"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
