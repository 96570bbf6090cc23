"""Shows how text filters overlap: what each would remove in every order of applying them.

Each document is reduced to a mask of the filters that it fails; exact copies come from ``text_tries``.
Few masks exist, so after counting them for each part of the documents, all orders are worked out
from the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.text_tries import flag_copies

WORDS = r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')"
# Letter -> when a text fails, as SQL over ``text``, ``words`` and ``n_words``.
FILTERS = {
    "A": "n_words < 200",
    "B": "100L * size(array_distinct(words)) < 50L * n_words",
    "C": "100L * length(regexp_replace(text, '[^A-Z]+', '')) > 2L * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPIES = "E"  # letter of the filter that removes exact copies
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, str] = FILTERS, copies: str = COPIES) -> DataFrame:
    """One row for each value of the column ``part``, each order of the filters and each step in it.

    ``filters`` maps a letter to the SQL condition under which a text fails; the letter ``copies`` removes
    documents whose text one with a smaller ``doc_id`` has too, wherever that one is and whether or not it
    was removed. Counts within the part: ``kept`` after the step; ``removed`` by it, of these
    ``good_lost`` (``quality`` 1 in ``labels``) and ``toxic_lost`` (``toxic`` 1); ``redundant``, failing its
    filter but gone before; ``unique_fails``, failing no other filter; and ``shapley``, what its filter
    removes in all orders together.

    A null text is empty, a null ``part`` an empty string. Repeated rows count each; rows without
    ``doc_id`` are no copies and have no labels. A document with several labels has any of them. Without
    documents there are no rows. Other columns are not read.
    """
    letters = sorted([*filters, copies])
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.expr(WORDS)).withColumn("n_words", F.size("words"))
    mask = " + ".join(f"if({condition}, {bit[letter]}, 0)" for letter, condition in filters.items())
    masks = flag_copies(texts.select("doc_id", "text", "part", F.expr(mask).alias("mask")), "doc_id", "text")

    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = F.col("mask") + F.when(F.col("copied"), bit[copies]).otherwise(0)
    counts = masks.select("doc_id", "part", failed.alias("mask")).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return by_part.mapInArrow(every_order(letters), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def every_order(letters: list[str]):
    """Works out all orders from the counts of each mask (at most two to the number of filters)."""

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [order for order in permutations(range(len(letters)))]
        own = np.array(orders).ravel()
        before = np.array([[sum(1 << f for f in order[:step]) for step in range(len(order))] for order in orders]).ravel()
        masks = np.arange(1 << len(letters))
        fails, gone = masks >> own[:, None] & 1 == 1, masks & before[:, None] != 0
        names = np.repeat(["".join(letters[f] for f in order) for order in orders], len(letters))
        steps = np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(orders))
        for batch in batches:
            for part, found in zip(*(c.to_pylist() for c in batch.columns)):
                n, good, toxic = (np.zeros(len(masks), np.int64) for _ in range(3))
                for x in found:
                    n[x["mask"]], good[x["mask"]], toxic[x["mask"]] = x["n"], x["good"], x["toxic"]
                removed = (fails & ~gone) @ n
                shapley = np.array([removed[own == f].sum() for f in range(len(letters))])[own]
                columns = [(~fails & ~gone) @ n, removed, (fails & gone) @ n, n[1 << own], (fails & ~gone) @ good, (fails & ~gone) @ toxic, shapley]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(own)), pa.array(names), pa.array(steps), *map(pa.array, columns)], ["part", "filter_order", "step", *COUNTS])

    return work_out


def source_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the filters overlap in each source of the documents."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"), "source")
