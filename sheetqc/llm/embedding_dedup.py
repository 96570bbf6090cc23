"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by the ``NEAREST`` of ``PIVOTS`` reference points closest to it, in order.
Each of these points has an inverted list of its vectors, and two vectors that share enough of
their points are compared exactly. Equal vectors are settled by one of them.

A list may hold a large part of all vectors. It is therefore cut into blocks, and each pair of
blocks is a group of bounded size. A group reports how many links each vector has and which
vectors hang together, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.tables import connected_components, settled

COSINE = 0.93
PIVOTS, NEAREST, SHARED = 128, 10, 3
PIVOT_SAMPLE = 4096  # vectors from which the pivots are chosen
BLOCK = 1000  # vectors of a list that are compared with one another at a time

USABLE = """vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = vectors.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the vectors, each the farthest from those before it."""
    rows = unit_rows(sample)
    chosen, nearest = [0], rows @ rows[0]
    while len(chosen) < min(PIVOTS, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def components_within(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` points reaches over the links (a, b)."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors of the same label with at least this ``cosine``),
    ``component_id`` (smallest ``vec_id`` reachable over links, its own included) and ``kept``
    (whether that is its own) for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    A vector that is null, empty or zero, holds a null or non-finite component, or has no label or
    ``vec_id`` links with nothing; ``kept`` is then true. Vectors of different lengths never link.
    Rows that repeat a ``vec_id`` are vectors of their own, but share one component.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    usable = F.coalesce(F.expr(USABLE), F.lit(False))
    sound = settled(vectors.where(usable).withColumn("key", F.xxhash64("embedding")), "vectors")
    distinct = settled(sound.groupBy("label", "key", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors")
    widths = [r[0] for r in distinct.groupBy(F.size("embedding").alias("w")).count().orderBy(F.desc("count"), "w").select("w").collect()]
    total = distinct.count()

    pivots = {}
    for width in widths:
        own = distinct.where(F.size("embedding") == width)
        drawn = own.where(F.pmod("key", F.lit(1 << 30)) < int(min(1.0, PIVOT_SAMPLE / total) * (1 << 30)))
        rows = drawn.select("embedding").orderBy("embedding").limit(2 * PIVOT_SAMPLE).collect() or own.select("embedding").limit(1).collect()
        pivots[width] = choose_pivots(np.array([r[0] for r in rows]))

    def describe(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            nearest = np.empty(len(sizes), object)
            for width in np.unique(sizes):
                own = np.flatnonzero(sizes == width)
                rows = unit_rows(lists.take(pa.array(own)).flatten().to_numpy().reshape(-1, width))
                order = np.argsort(-(rows @ pivots[int(width)].T), axis=1, kind="stable")[:, :NEAREST]
                nearest[own] = list(order.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.list_(pa.int32()))], schema_names)

    schema_names = ["rep", "embedding", "label", "copies", "nearest"]
    described = distinct.select("rep", "embedding", "label", "copies").mapInArrow(describe, "rep long, embedding array<double>, label string, copies long, nearest array<int>")
    described = settled(described.withColumn("width", F.size("embedding")), "pivot-permutations")
    listed = ["label", "width", "pivot"]
    posted = described.select("*", F.explode("nearest").alias("pivot"))
    lengths = settled(posted.groupBy(*listed).agg((F.floor(F.count("*") / BLOCK) + 1).alias("blocks")), "inverted-lists")
    block = F.pmod(F.xxhash64("rep", "embedding"), F.col("blocks"))
    posted = posted.join(lengths, listed).withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    posted = posted.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pivot, low, high = (k.as_py() for k in key[2:])
        rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        side = table["block"].to_numpy() == low
        rows = unit_rows(table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rep), -1))
        nearest = table["nearest"].combine_chunks()
        has = np.zeros((len(rep), PIVOTS), np.float32)
        has[np.repeat(np.arange(len(rep)), np.diff(nearest.offsets.to_numpy())), nearest.flatten().to_numpy()] = 1
        one, two = (np.flatnonzero(side), np.flatnonzero(~side)) if low != high else (np.arange(len(rep)),) * 2
        # Each pair is compared in the list of its first common pivot.
        need = min(SHARED, int(has.sum(axis=1).min())) if len(rep) else 0
        met = (has[one] @ has[two].T >= need) & (has[one][:, :pivot] @ has[two][:, :pivot].T == 0)
        a, b = np.nonzero(met & (rows[one] @ rows[two].T >= cosine))
        a, b = one[a], two[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))
        order = np.argsort(rep, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        root = rep[order][components_within(len(rep), rank[a], rank[b])[rank]]
        used = links > 0
        return pa.table({"rep": rep[used], "n": links[used].astype(np.int64), "root": root[used], "label": table["label"].filter(pa.array(used)), "embedding": table["embedding"].filter(pa.array(used))})

    found = posted.groupBy(*listed, "low", "high").applyInArrow(compare, "rep long, n long, root long, label string, embedding array<double>")
    found = settled(found.select("rep", "label", F.xxhash64("embedding").alias("key"), "n", "root"), "linked-vectors")
    degrees = settled(found.groupBy("rep", "label", "key").agg(F.sum("n").alias("n")), "links")
    members = settled(sound.select("vec_id", "label", "key").join(distinct.select("label", "key", "rep", "copies"), ["label", "key"]), "members")
    members = settled(members.join(degrees, ["rep", "label", "key"], "left").select("vec_id", "rep", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "member-links")
    several = members.groupBy("vec_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b")
    same = members.join(several.select("vec_id", "a"), "vec_id").select("a", F.col("rep").alias("b"))
    groups = settled(connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")).union(same), "a", "b"), "components")
    linked = members.join(groups, F.col("rep") == F.col("node"), "left").select("vec_id", "n_links", F.coalesce("component", "rep").alias("component_id"))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
