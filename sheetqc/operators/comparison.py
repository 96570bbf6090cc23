"""Differences between two tables of findings, repeats counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_both(before: DataFrame, after: DataFrame, by: list[str], *values: str) -> DataFrame:
    """``by``, ``values``, ``n_before`` and ``n_after``: how often rows equal in ``by`` occur in two tables.

    Nulls are equal to one another. ``values`` are taken from any of the rows.
    """
    sides = [df.select(*by, *values, F.lit(x).alias("_before"), F.lit(1 - x).alias("_after")) for df, x in ((before, 1), (after, 0))]
    return sides[0].unionByName(sides[1]).groupBy(*by).agg(
        *[F.max(v).alias(v) for v in values], F.sum("_before").alias("n_before"), F.sum("_after").alias("n_after"))


def compare_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each finding of two runs how many of it are still open, gone and new.

    Findings on one cell with the same diagnosis are the same, whatever their message.
    """
    n = count_both(before, after, ["diagnosis", "table", "column", "row"], "value")
    still = F.least("n_before", "n_after")
    return n.select("diagnosis", "table", "column", "row", "value", still.alias("n_open"),
                    (F.col("n_before") - still).alias("n_gone"), (F.col("n_after") - still).alias("n_new"))
