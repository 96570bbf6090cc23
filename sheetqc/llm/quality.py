"""Quality classifier: regularised quadratic discriminant over document statistics.

A text becomes a dozen statistics that hold for any language: sizes, kinds of characters, repeated
words and lines. Each class is a normal distribution whose covariance is shrunk towards its
diagonal; the score compares their log densities, from Cholesky factors taken once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sheetqc.llm.labels import in_fold, training_texts
from sheetqc.llm.words import hash_words, text_buffers

TRAINING_ROWS = 20_000
SHRINKAGE = 0.1
FLOOR = 1e-3  # variance that every statistic has at least
HELD_OUT = (3, 1)
SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of distinct values in each run."""
    return np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], float)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of transformed statistics for each text ``data[offsets[i]:offsets[i + 1]]``."""
    words = hash_words(data, offsets)
    size, count = np.diff(offsets), np.diff(words.bounds)
    upper, digit = data - np.uint8(65) < 26, data - np.uint8(48) < 10
    letter = upper | (data - np.uint8(97) < 26) | (data > 127)
    solid = data > 32
    mark = solid & ~letter & ~digit

    def per(flags: np.ndarray, at: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[at]) / np.maximum(total, 1)

    again = mark.copy()  # a mark right after the same mark
    again[1:] &= data[1:] == data[:-1]
    length = words.ends - words.starts
    line_ends = np.flatnonzero(data == 10)
    breaks = np.unique(np.concatenate([[0], np.searchsorted(words.starts, line_ends), words.bounds]))
    lines = np.add.reduceat(words.hashes, breaks[:-1]) if len(words.hashes) else words.hashes
    line_bounds = np.searchsorted(breaks, words.bounds)
    n_lines = np.maximum(np.diff(line_bounds), 1)
    root = np.sqrt
    return np.column_stack([
        np.log1p(size), np.log1p(count), np.log1p(per(length, words.bounds, count)),
        root(per(upper, offsets, size)), root(per(digit, offsets, size)), root(per(mark, offsets, size)), root(per(again, offsets, size)),
        root(per(length == 1, words.bounds, count)), root(per(length > 20, words.bounds, count)),
        np.log((_distinct(words.hashes, words.bounds) + 1) / (count + 1)),
        np.log((_distinct(lines, line_bounds) + 1) / (n_lines + 1)), np.log1p(count / n_lines),
    ])


class Discriminant:
    """Two normal distributions with shrunk covariances."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = []
        for label in (0, 1):
            own = rows[labels == label]
            if len(own) < 2:
                continue
            cov = np.cov(own, rowvar=False)
            cov = (1 - SHRINKAGE) * cov + np.diag(SHRINKAGE * np.diag(cov) + FLOOR)
            factor = np.linalg.cholesky(cov)
            prior = np.log(len(own) / len(rows)) - np.log(np.diag(factor)).sum()
            self.classes.append((label, own.mean(axis=0), np.linalg.inv(factor), prior))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1: the only label if there is one, 0.5 without any."""
        if len(self.classes) < 2:
            return np.full(len(rows), float(self.classes[0][0]) if self.classes else 0.5)
        low, high = (p - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for _, m, f, p in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_buffers(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(list(text_statistics(data, offsets)))], ["label", "values"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: more likely good) and ``predicted`` (1
    from 0.5) for each row of ``docs``, from its whole text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``; others are not
    read. The classes are fitted on about ``TRAINING_ROWS`` labelled documents outside the held-out
    third. Null and empty texts are scored by the statistics of an empty text. With fewer than two
    examples of a label, all get the other; without any, 0.5.
    """
    texts = training_texts(docs, labels, "quality", HELD_OUT, TRAINING_ROWS)
    seen = texts.mapInArrow(_statistics, "label int, values array<double>").toPandas()
    model = Discriminant(np.array(seen["values"].tolist()), seen["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_buffers(batch.column(2)):
                scores = model.score(text_statistics(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), "text").mapInArrow(score, SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
