"""Finds the ids that a mistyped one may stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hashes of a text and of all that is left of it when one character is deleted. Two texts are within one
# insertion, deletion or replacement only if they have one of these in common.
_SHORTENED = """array_distinct(transform(concat(array({0}), transform(sequence(1, length({0})), i -> concat(substring({0}, 1, i - 1), substring({0}, i + 1)))),
    x -> xxhash64(x)))"""


def ids_within_one_edit(unknown: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """(``key``, ``edits``, ``candidates``) for the ``unknown`` ids that are at most one edit from an id.

    Both tables list distinct texts that are not null. An edit inserts, deletes or replaces a character; case does
    not count. ``candidates`` are all ids at the smallest number of edits, in order. Texts meet through
    what is left of them without one of their characters, so none is compared with all others.
    """
    def shortened(df: DataFrame, name: str) -> DataFrame:
        lower = df.select(F.col(key).alias(name), F.lower(key).alias(f"{name}_lower"))
        return lower.withColumn("rest", F.explode(F.expr(_SHORTENED.format(f"{name}_lower"))))

    # Spark takes a table for as large as before its rows are multiplied, and would send it to all tasks.
    met = shortened(unknown, "wrong").join(shortened(ids, "right").hint("merge"), "rest").withColumn("edits", F.levenshtein("wrong_lower", "right_lower"))
    near = met.where("edits <= 1").groupBy("wrong").agg(F.min("edits").alias("edits"), F.collect_set(F.struct("edits", "right")).alias("found"))
    nearest = F.expr("array_sort(transform(filter(found, x -> x.edits = edits), x -> x.right))")
    return near.select(F.col("wrong").alias(key), "edits", nearest.alias("candidates"))


def suggest_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """The ``children`` whose normalised ``key`` no parent has, but one within one edit; with ``edits`` and ``candidates``."""
    ids = parents.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = children.select(key).where(F.col(key).isNotNull()).distinct().join(ids, key, "left_anti")
    return children.join(ids_within_one_edit(unknown, ids, key), key)
