"""Toxicity scores from a small convolutional network, trained and run in numpy.

Words are hashed into a table of embeddings. Filters that look at one, two and
three words in a row slide over the text, and each keeps its highest response,
so one insult in a long document is not averaged away. Before training, one
filter is given the hashed words' smoothed log-odds of occurring in toxic
documents; gradient descent refines all of it from there.

A filter's response is a sum of table entries, one per word it covers, so
scoring a document takes look-ups only. Decision thresholds are calibrated for
each language, which is told from the letters of the text and never read from a
column; the score is shifted so that 0.5 is the threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.llm import words as W
from kasira.llm.labels import remainder, training_rows, within_bytes

BUCKETS = 1 << 17
SIZE = 8             # numbers per embedding
FILTERS = 8          # per width
WIDTHS = (1, 2, 3)
EPOCHS = 2
BATCH = 64
RATE = 0.05
TRAIN_DOCS = 20_000  # labelled documents learnt from, at most about this many
TRAIN_BYTES = 256 << 20  # and at most about this much text

_LETTER = np.zeros(256, bool)
_LETTER[ord("0"):ord("9") + 1] = _LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True

# Second UTF-8 bytes of accented letters that tell languages apart (after 0xC3).
LANGUAGE_LETTERS = {"german": "äöüßÄÖÜ", "french": "éèêçàÉÈÊÇÀ", "spanish": "ñóíáúÑÓÍÁÚ"}
LANGUAGES = ("plain", *LANGUAGE_LETTERS, "other")


def languages(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index into ``LANGUAGES`` for each text: the accented letters it has most, if any."""
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    votes = [np.full(len(bounds) - 1, 0.5)]
    for letters in LANGUAGE_LETTERS.values():
        votes.append(W.row_sums(after & np.isin(data, [c.encode()[1] for c in letters]), bounds))
    votes.append(W.row_sums(data >= 0xE0, bounds))
    return np.argmax(np.column_stack(votes), axis=1)


def word_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, row)`` of every word; A-Z are folded and punctuation separates words."""
    start, end, row = W.spans(_LETTER[data], bounds)
    return (W.hash_spans(W.LOWER[data], start, end) % np.uint64(BUCKETS)).astype(np.int64), row


@dataclass
class ToxicityModel:
    embeddings: np.ndarray                 # (BUCKETS, SIZE)
    filters: list[np.ndarray]              # per width: (width, SIZE, FILTERS)
    bias: np.ndarray                       # one per filter of all widths
    out: np.ndarray
    intercept: float
    thresholds: np.ndarray                 # log-odds per language

    def tables(self) -> list[list[np.ndarray]]:
        """Responses of every bucket at each place of each filter."""
        return [[self.embeddings @ k for k in kernels] for kernels in self.filters]

    def pool(self, words: np.ndarray, row: np.ndarray, n_rows: int, tables: list[list[np.ndarray]],
             where: bool = False) -> tuple[np.ndarray, list]:
        """Highest response per row and filter and, if asked, the places it comes from."""
        pooled, places = np.zeros((n_rows, len(self.bias)), np.float32), []
        for i, parts in enumerate(tables):
            n = len(words) - len(parts) + 1
            first = np.flatnonzero(row[:n] == row[len(parts) - 1:]) if n > 0 else np.empty(0, np.int64)
            if not len(first):
                continue
            response = sum(t[words[first + o]] for o, t in enumerate(parts))
            present, starts = np.unique(row[first], return_index=True)
            best = np.maximum.reduceat(response, starts, axis=0)
            pooled[present, i * FILTERS:(i + 1) * FILTERS] = best
            if where:
                at, f = np.nonzero(response == np.repeat(best, np.diff([*starts, len(first)]), axis=0))
                _, once = np.unique(row[first[at]] * FILTERS + f, return_index=True)
                places.append((i, first[at[once]], f[once]))
        return np.maximum(pooled + self.bias, 0), places

    def logits(self, words: np.ndarray, row: np.ndarray, n_rows: int, tables: list) -> np.ndarray:
        return self.pool(words, row, n_rows, tables)[0] @ self.out + self.intercept


def _start(texts: list[np.ndarray], y: np.ndarray) -> ToxicityModel:
    draw = np.random.default_rng(11)
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, y, strict=True):
        seen[int(label), np.unique(words)] += 1
    n = np.array([max((y == 0).sum(), 1), max((y == 1).sum(), 1)])
    odds = np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5) / (n[0] + 1))
    # Words seen a few times prove little: their odds are shrunk towards none.
    odds *= seen.sum(axis=0) / (seen.sum(axis=0) + 10)
    embeddings = draw.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = odds
    filters = [draw.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    filters[0][0, :, 0] = np.eye(SIZE)[0]
    out = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    out[0] = 2
    return ToxicityModel(embeddings, filters, np.zeros(len(out), np.float32), out, -4.0, np.zeros(len(LANGUAGES)))


def train(texts: list[np.ndarray], y: np.ndarray, language: np.ndarray) -> ToxicityModel:
    """Fit a model to documents given as arrays of word buckets; without both labels it stays as it starts."""
    model = _start(texts, y)
    if len(np.unique(y)) < 2:
        return model
    draw = np.random.default_rng(13)
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            words = np.concatenate([texts[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch])
            used, local = np.unique(words, return_inverse=True)
            small = model.embeddings[used]
            pooled, places = model.pool(local, row, len(batch), [[small @ k for k in f] for f in model.filters], True)
            error = (1 / (1 + np.exp(-(pooled @ model.out + model.intercept))) - y[batch]).astype(np.float32)
            back = error[:, None] * model.out * (pooled > 0)
            step = RATE / len(batch)
            model.out -= step * (pooled.T @ error)
            model.intercept -= step * error.sum()
            model.bias -= step * back.sum(axis=0)
            for i, first, f in places:
                g = back[row[first], i * FILTERS + f][:, None]
                for o in range(WIDTHS[i]):
                    kernel, word = model.filters[i][o], words[first + o]
                    change = np.zeros((FILTERS, SIZE), np.float32)
                    np.add.at(change, f, g * model.embeddings[word])
                    np.add.at(model.embeddings, word, -RATE * g * kernel[:, f].T)
                    model.filters[i][o] = kernel - step * change.T
    tables = model.tables()
    z = np.array([model.logits(t, np.zeros(len(t), np.int64), 1, tables)[0] for t in texts])
    for k in range(len(LANGUAGES)):
        model.thresholds[k] = threshold(z[language == k], y[language == k])
    return model


def threshold(z: np.ndarray, y: np.ndarray) -> float:
    """The middle of the gap between log-odds at which fewest documents are judged wrongly; 0 without evidence."""
    if len(np.unique(y)) < 2:
        return 0.0
    order = np.argsort(z)
    z, y = z[order], y[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + (y == 0).sum() - np.concatenate([[0], np.cumsum(y == 0)])
    best = int(np.flatnonzero(wrong == wrong.min())[0])
    return float(z[0] - 1 if best == 0 else z[-1] + 1 if best == len(z) else (z[best - 1] + z[best]) / 2)


def _encoded(docs: DataFrame) -> DataFrame:
    """``(doc_id, y, language, words)``: the words of each labelled document as packed buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_slices(batches):
            words, row = word_buckets(data, bounds)
            cuts = np.searchsorted(row, np.arange(len(rows) + 1))
            packed = words.astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(languages(data, bounds), pa.int64()),
                 pa.array([packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                ["doc_id", "y", "language", "words"])

    return docs.select("doc_id", "text", "y").mapInArrow(run, "doc_id long, y double, language long, words binary")


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                    limit: int = TRAIN_DOCS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` with one row per document row.

    The network learns ``labels(doc_id, toxic)`` from whole texts outside the
    held-out fold, at most about ``limit`` of them and ``TRAIN_BYTES`` of text,
    gathered as word numbers.
    Scores depend on the text alone; null and empty texts are scored as wordless.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = training_rows(texts, labels, "toxic", remainder("doc_id", folds) != held_out, limit)
    known = _encoded(within_bytes(rows, TRAIN_BYTES)).orderBy("doc_id").toPandas()
    model = train([np.frombuffer(w, "<i4").astype(np.int64) for w in known["words"]],
                  known["y"].to_numpy(float), known["language"].to_numpy(int))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.tables()
        for rows, data, bounds in W.text_slices(batches):
            z = net.logits(*word_buckets(data, bounds), len(rows), tables) - net.thresholds[languages(data, bounds)]
            score = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(score.astype(float))], ["doc_id", "score"])

    return texts.mapInArrow(judge, "doc_id long, score double").select(
        "doc_id", (remainder("doc_id", folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scored_documents(spark, root: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learnt from ``labels``."""
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"))
