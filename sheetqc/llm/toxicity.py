"""Toxicity classifier: logistic regression over hashed words, word pairs and skipped pairs.

FTRL-proximal learning gives each feature its own rate and keeps weights at exactly zero until
there is evidence for them. What remains is a few thousand weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.labels import in_fold, training_texts
from sheetqc.llm.words import Words, hash_words, mix, text_buffers

SLOTS = 1 << 20
GAPS = (1, 2, 3)  # distance of the two words of a pair
TRAINING_ROWS = 10_000
PASSES = 2
LEAST_TEXTS = 3  # a feature of fewer training texts would end below L1
ALPHA, BETA, L1, L2 = 4.0, 1.0, 6.0, 1.0  # with PASSES, the best in cross-validation on training rows
HELD_OUT = (5, 0)
SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


def feature_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features in a run of texts, and the text that each belongs to."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    slots, owners = [words.hashes % np.uint64(SLOTS)], [text]
    for gap in GAPS:
        pair = text[gap:] == text[:-gap]
        both = mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + words.hashes[gap:])
        slots.append((both % np.uint64(SLOTS))[pair])
        owners.append(text[gap:][pair])
    return np.concatenate(slots).astype(np.int64), np.concatenate(owners)


class FollowTheLeader:
    """FTRL-proximal logistic regression over sets of features numbered from 0; the last one is
    the intercept, which every text has."""

    def __init__(self, features: int):
        self.z, self.n = np.zeros(features), np.zeros(features)
        self.l1 = np.full(features, L1)
        self.l1[-1] = 0

    def weights(self, used: np.ndarray) -> np.ndarray:
        """Weights of some features; zero where the evidence stays below ``L1``."""
        z = self.z[used]
        pull = np.sign(z) * np.maximum(np.abs(z) - self.l1[used], 0)
        return -pull / ((BETA + np.sqrt(self.n[used])) / ALPHA + L2)

    def learn(self, used: np.ndarray, label: int) -> None:
        """One step on a text with the distinct features ``used``."""
        w = self.weights(used)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[used]
        self.z[used] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[used] = n + gradient**2


def balanced_intercept(sums: np.ndarray, toxic: np.ndarray) -> float:
    """The intercept that fits the texts' weight sums best if both classes count alike.

    Online learning leaves the intercept where the last few texts pushed it; this one depends on all of them.
    """
    low, high = -sums.max() - 40, 40 - sums.min()
    for _ in range(60):
        middle = (low + high) / 2
        chances = 1 / (1 + np.exp(-np.clip(sums + middle, -500, 500)))
        if chances[toxic].mean() + chances[~toxic].mean() > 1:
            high = middle
        else:
            low = middle
    return (low + high) / 2


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_buffers(batch.column(1)):
            slots, owners = feature_slots(hash_words(data, offsets))
            keys = np.unique(owners * SLOTS + slots)
            bounds = np.searchsorted(keys, np.arange(end - row + 1) * SLOTS)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((keys % SLOTS).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], ["label", "slots"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, sets = [], []
    for batch in batches:
        labels += batch.column(0).to_pylist()
        sets += [s.values.to_numpy() for s in batch.column(1)]
    texts = np.bincount(np.concatenate([*sets, np.zeros(0, np.int32)]), minlength=SLOTS)
    slots = np.append(np.flatnonzero(texts >= LEAST_TEXTS), SLOTS)
    number = np.full(SLOTS + 1, -1)
    number[slots] = np.arange(len(slots))
    sets = [np.append(n[n >= 0], len(slots) - 1) for n in (number[s] for s in sets)]
    model = FollowTheLeader(len(slots))
    for _ in range(PASSES):
        for label, used in zip(labels, sets):
            model.learn(used, label)
    w = model.weights(np.arange(len(slots)))
    if 0 < sum(labels) < len(labels):
        w[-1] = balanced_intercept(np.array([w[used[:-1]].sum() for used in sets]), np.array(labels) == 1)
    yield pa.RecordBatch.from_arrays([pa.array(slots[w != 0]), pa.array(w[w != 0])], ["slot", "weight"])


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights learned from about ``TRAINING_ROWS`` labelled documents, in one task."""
    texts = training_texts(docs, labels, "toxic", HELD_OUT, TRAINING_ROWS)
    features = texts.mapInArrow(_features, "label int, slots array<int>")
    mixed = features.repartition(1).sortWithinPartitions(F.xxhash64("slots"))
    found = mixed.mapInArrow(_train, "slot long, weight double").toPandas()
    return found["slot"].to_numpy(), found["weight"].to_numpy()


def toxicity_judge(docs: DataFrame, labels: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Learns from labelled documents; returns a function that scores text columns."""
    slots, weights = toxicity_weights(docs, labels)

    def judge(column: pa.Array) -> np.ndarray:
        table, total = np.zeros(SLOTS + 1), np.zeros(len(column))
        table[slots] = weights
        for row, end, data, offsets in text_buffers(column):
            found, owners = feature_slots(hash_words(data, offsets))
            used = table[found] != 0
            keys = np.unique(owners[used] * SLOTS + found[used])
            total[row:end] = np.bincount(keys // SLOTS, table[keys % SLOTS], minlength=end - row)
        return 1 / (1 + np.exp(-np.clip(total + table[SLOTS], -500, 500)))

    return judge


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: more likely toxic) and ``predicted``
    (1 from 0.5) for each row of ``docs``, from its whole text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``; others are not
    read, and the held-out fifth of the labels is never learned from. Null and empty texts get the
    score of a text without features. Without labels every score is 0.5.
    """
    judge = toxicity_judge(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = judge(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), "text").mapInArrow(score, SCHEMA)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is at most ``threshold``; without
    any labels all rows."""
    judge = toxicity_judge(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column("text")) <= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
