"""Held-out folds and bounded training samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(parts: int, fold: int, doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the held-out fold; false without a ``doc_id``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], rows: int) -> DataFrame:
    """(``label``, ``text``) of about ``rows`` labelled documents outside the held-out fold.

    The sample is drawn from the labels by hash, so it is small enough to broadcast and no text is
    shuffled. It is the same for any partitioning.
    """
    known = labels.where(F.col(label).isNotNull() & ~in_fold(*held_out)).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
