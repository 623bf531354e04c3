"""Quality scores from document statistics: random Fourier features, ridge and isotonic calibration.

Each text is reduced to a few ratios (symbols, capitals, repetition, word
lengths and so on). Cosines of random projections turn them into features whose
products approximate a Gaussian kernel, so a linear fit draws curved borders.
The fit needs only sums: each task adds up its part of the normal equations, and
a fixed number of parts is added on the driver, whatever the number of rows.
Raw predictions are calibrated to probabilities by isotonic regression on a
histogram of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.llm import words as W
from kasira.llm.labels import TRAIN_ROWS, remainder, training_rows
from kasira.llm.quality_rules import measure
from kasira.session import shared_root

FEATURES = 256
PARTS = 16
BINS = 400
RIDGE = 1e-3
WIDTH = 3.0   # of the Gaussian kernel, in standard deviations of the statistics

STATISTICS = ("length", "word_length", "symbols", "capitals", "repeated_lines", "repeated_words",
              "distinct_words", "digits", "marks", "words_per_line")
_DIGIT, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_MARK[[ord(c) for c in "!?;:\"'()[]{}/\\~^_=+-@"]] = True


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text of a slice; texts without words give zeros and their length."""
    m = {k: v.astype(float) for k, v in measure(data, bounds).items()}
    start, end, row = W.spans(~W.SPACE[data], bounds)
    _, later = W.repeats(W.hash_spans(W.LOWER[data], start, end), row)
    repeated = np.bincount(row[later], minlength=len(bounds) - 1)
    per_word, per_char = 1 / np.maximum(m["n_words"], 1), 1 / np.maximum(m["word_chars"], 1)
    return np.column_stack([
        np.log1p(m["n_words"]), m["word_chars"] * per_word, np.minimum(m["n_symbols"] * per_word, 3),
        m["n_capitals"] * per_char, m["n_dup_lines"] / np.maximum(m["n_lines"], 1), m["n_repeat_words"] * per_word,
        repeated * per_word, W.row_sums(_DIGIT[data], bounds) * per_char,
        np.minimum(W.row_sums(_MARK[data], bounds) * per_word, 3),
        np.log1p(m["n_words"] / np.maximum(m["n_lines"], 1))])


@dataclass
class QualityModel:
    """Everything that turns statistics into a score; a few thousand numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def expand(self, x: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(7)
        directions = draw.normal(size=(x.shape[1], FEATURES)) / WIDTH
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ directions + draw.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.expand(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability; a hundredth of the raw value keeps order within a step."""
        raw = self.raw(x)
        return 0.99 * np.interp(raw, *self.steps) + 0.01 * raw


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted non-decreasing least-squares fit by pooling adjacent violators."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, x array<double>)`` with one row per input row; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            x = statistics(data, bounds)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["doc_id", "x"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


def fit(train: DataFrame) -> QualityModel:
    """Fit a model to ``train(x, y)``; without rows, or with one label only, every score is the share of ones."""
    moments = train.agg(*(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))),
                        F.avg("y")).first()
    if moments[0] is None:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), np.zeros(FEATURES + 1))
    k = len(STATISTICS)
    spread = np.array(moments[k:2 * k])
    blank = QualityModel(np.array(moments[:k]), np.where(spread > 1e-9, spread, 1), np.zeros(FEATURES + 1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = blank.expand(_matrix(batch.column(0))), batch.column(1).to_numpy()
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = train.select("x", "y").repartition(PARTS).mapInArrow(add_up, "sums binary").collect()
    total = sum(np.frombuffer(p[0]).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    gram, target = total[:, :-1], total[:, -1]
    ridge = RIDGE * max(gram[-1, -1], 1) / FEATURES * np.eye(FEATURES + 1)
    model = QualityModel(blank.mean, blank.scale, np.linalg.solve(gram + ridge, target))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.minimum(model.raw(_matrix(batch.column(0))) * BINS, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], ["bin", "y"])

    counts = train.select("x", "y").mapInArrow(predict, "bin long, y double").groupBy("bin").agg(
        F.avg("y"), F.count(F.lit(1))).orderBy("bin").collect()
    bins, means, n = (np.array(c, float) for c in zip(*counts, strict=True))
    model.steps = ((bins + 0.5) / BINS, isotonic(means, n))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                   limit: int = TRAIN_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` with one row per document row.

    Labels ``labels(doc_id, quality)`` are learnt only from documents outside the
    held-out fold, at most about ``limit`` of them. Scores depend on the text alone.
    """
    shared_root(docs.sparkSession)
    rows = document_statistics(docs).checkpoint()
    model = fit(training_rows(rows, labels, "quality", remainder("doc_id", folds) != held_out, limit))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_matrix(batch.column(1))) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return rows.mapInArrow(judge, "doc_id long, score double").select(
        "doc_id", (remainder("doc_id", folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scored_documents(spark, root: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/labels.parquet"))
