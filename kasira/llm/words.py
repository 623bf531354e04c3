"""Vectorised text tables: words, lines and their hashes for a whole Arrow batch at once.

Operators that work on words run inside ``mapInArrow``. Instead of looping over
documents, they view the batch's text column as one byte buffer with document
bounds and compute word positions, 64-bit hashes and per-document sums with
numpy. Batches are cut into slices of bounded size first, so memory stays flat;
a slice is larger only when one text is.

A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13  # odd and 3 modulo 8: swapped bytes keep distinct hashes
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i below ``n``."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(_BASE_INVERSE, SLICE_BYTES)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_array(column: pa.Array) -> pa.Array:
    """The column as plain strings with empty texts for nulls."""
    if not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    return pc.fill_null(column, "")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, bounds)``: consecutive rows whose texts take about ``limit`` bytes.

    ``data`` holds the UTF-8 bytes of all texts of the slice and ``bounds[i]:bounds[i+1]``
    those of row i.
    """
    for batch in batches:
        texts = text_array(batch.column(batch.schema.get_field_index(column)))
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, int(offsets[first]) + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            bounds = offsets[first:last + 1].astype(np.int64)
            yield batch.slice(first, last - first), data[bounds[0]:bounds[-1]], bounds - bounds[0]
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, row)`` of the maximal runs of true bytes, which never cross rows."""
    n = len(inside)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < n]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(bounds, start, "right") - 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range, from running sums over the whole buffer.

    Powers are tabled for one slice; a longer text is summed in blocks of that length.
    """
    n = len(data)
    running = np.zeros(n + 1, np.uint64)
    blocks = n // SLICE_BYTES + 1
    up, down = (_powers(pow(base, SLICE_BYTES, 1 << 64), blocks) for base in (_BASE, _BASE_INVERSE))
    for i in range(blocks):
        first, last = i * SLICE_BYTES, min(n, (i + 1) * SLICE_BYTES)
        sums = running[first + 1:last + 1]
        np.cumsum(_BYTE_CODES[data[first:last]] * _UP[:last - first], out=sums)
        if i:
            sums *= up[i]
            sums += running[first]
    scale = _DOWN[start] if blocks == 1 else _DOWN[start % SLICE_BYTES] * down[start // SLICE_BYTES]
    return mix((running[end] - running[start]) * scale + (end - start).astype(np.uint64))


def shingles(h: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words of a row, and the index of each first word."""
    if len(h) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(h) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + h[i:i + n])
    first = np.flatnonzero(row[:n] == row[size - 1:])
    return out[first], first


def totals_before(values: np.ndarray) -> np.ndarray:
    """Sum of the items before each place, the end included; a slice holds fewer than 2 ** 31 bytes."""
    running = np.zeros(len(values) + 1, np.int32 if values.dtype == bool else np.int64)
    np.cumsum(values, out=running[1:])
    return running


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of a per-byte (or per-item) array for each row's range."""
    running = totals_before(values)
    return (running[bounds[1:]] - running[bounds[:-1]]).astype(np.int64)


def repeats(h: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over hashed items: found twice or more in its row, and not the first of its kind there."""
    key = mix(h ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    same = np.zeros(len(h) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    twice, later = np.zeros(len(h), bool), np.zeros(len(h), bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later
