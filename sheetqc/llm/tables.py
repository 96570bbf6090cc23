"""Intermediate tables and links between rows, shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetqc.session import run_dir


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps neither repeat its work nor depend on the executors that did it. Spark also knows
    nothing of how the rows are dealt out, so it shuffles both sides of a join with them and can
    split a key that holds many of the rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node in ``links``; component is the smallest node reachable.

    Alternates two steps until only stars are left: every node hands its larger neighbours the smallest
    one, then its smaller neighbours likewise. Paths shrink to stars in a few rounds, and no step
    gathers the neighbours of a node.
    """
    edges = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = settled(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")), "lowest")
        edges = settled(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        low = settled(edges.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        moved = edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(moved.union(low).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node ``u`` has a single ``v``, which is no ``u`` itself."""
    ends = edges.select("u", F.lit(1).alias("n")).union(edges.select("v", F.lit(0)).distinct())
    return ends.groupBy("u").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).where("n > 0 and rows > 1").isEmpty()


def add_up(columns: list) -> F.Column:
    """The sum of some columns."""
    return reduce(lambda x, y: x + y, columns)
