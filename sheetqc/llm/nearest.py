"""Nearest vectors by cosine, found in a few random projections with kd-trees.

Vectors of length 1 are projected on ``PROJECTED`` normal directions. A squared distance there, over
the true one, follows a chi-square distribution. So a search takes projected neighbours in order of
their distance, verifies each with its whole vector, and stops once a vector nearer than the worst one
kept would, with probability ``SURE``, have come up already.

The projected space is cut into cells by an upper tree, fitted to a sample. Every cell has a tree of
all its vectors. A query first searches its own cell; what it finds there tells which other cells can
hold anything nearer before the test ends the search. Equal vectors stand in the index once, with the
smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetqc.llm.embedding_dedup import unit_rows
from sheetqc.llm.tables import settled
from sheetqc.session import broadcast_if_small

NEAREST = 5
PROJECTED = 8  # even, as the formula of the test needs it
SURE = 0.95
CELL_ROWS, BUCKET = 4096, 128  # distinct vectors in a cell, about, and in a leaf of its tree
MOST_LEVELS = 14  # of the upper tree; larger cells are cut into blocks
FIT_SAMPLE = 1 << 14  # vectors that the upper tree is fitted to
QUERY_ROWS = 1 << 14  # queries that search a block together

USABLE = """vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def chi_square_quantile(probability: float, freedom: int = PROJECTED) -> float:
    """The value below which a chi-square variable of even ``freedom`` lies with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        term = total = exp(-middle / 2)
        for i in range(1, freedom // 2):
            term *= middle / 2 / i
            total += term
        low, high = (middle, high) if 1 - total < probability else (low, middle)
    return high


REACH = chi_square_quantile(SURE)  # squared projected distance, for a true one of 1, at which a search stops


def project(rows: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in the projected space; the directions depend on nothing but the length."""
    return rows @ np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1], PROJECTED))


class UpperTree:
    """Cuts the projected space into ``2 ** levels`` cells by medians of a sample."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.at = np.zeros(2**levels - 1, np.int64), np.zeros(2**levels - 1)
        self.low, self.high = (np.full((2 ** (levels + 1) - 1, PROJECTED), x) for x in (-np.inf, np.inf))
        own = {0: sample}
        for node in range(2**levels - 1):
            points = own.pop(node)
            axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            self.axis[node], self.at[node] = axis, cut
            for child, side in ((2 * node + 1, points[:, axis] <= cut), (2 * node + 2, points[:, axis] > cut)):
                own[child], self.low[child], self.high[child] = points[side], self.low[node], self.high[node]
            self.high[2 * node + 1, axis] = self.low[2 * node + 2, axis] = cut

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - (2**self.levels - 1)

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """The cells whose squared distance from ``point`` is below ``reach``."""
        first = 2**self.levels - 1
        gaps = np.maximum(0, np.maximum(self.low[first:] - point, point - self.high[first:]))
        return np.flatnonzero((gaps**2).sum(axis=1) < reach)


class CellTree:
    """A kd-tree over the projected vectors of a cell; leaves hold up to ``BUCKET`` of them."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.points = rows, project(rows)
        self.leaves, left = [], [np.arange(len(rows))]
        while left:
            own = left.pop()
            if len(own) <= BUCKET:
                self.leaves.append(own)
                continue
            axis = int(np.ptp(self.points[own], axis=0).argmax())
            order = own[np.argpartition(self.points[own, axis], len(own) // 2)]
            left += [order[: len(own) // 2], order[len(own) // 2 :]]
        self.low, self.high = (np.array([f(self.points[own], axis=0) for own in self.leaves]) for f in (np.min, np.max))

    def search(self, row: np.ndarray, point: np.ndarray, k: int, worst: float) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` vectors nearest to ``row`` and their cosines; only those of ``worst`` or more count."""
        gaps = np.maximum(0, np.maximum(self.low - point, point - self.high))
        gaps = (gaps**2).sum(axis=1)
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(gaps):
            reach = REACH * (2 - 2 * worst)  # the squared distance of unit vectors is 2 - 2 cos
            if gaps[leaf] > reach:
                break
            own = self.leaves[leaf]
            own = own[((self.points[own] - point) ** 2).sum(axis=1) <= reach]
            cosine = self.rows[own] @ row
            near = cosine >= worst
            found, cosines = np.append(found, own[near]), np.append(cosines, cosine[near])
            if len(found) > k:
                best = np.lexsort((found, -cosines))[:k]
                found, cosines = found[best], cosines[best]
            if len(found) == k:
                worst = max(worst, float(cosines.min()))
        return found, cosines


def _search_cells(k: int) -> Callable:
    """Searches a block of vectors for all queries that came to it."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        asked, ids, cosines = [], [], []
        if len(vectors) and len(queries):
            order = np.argsort(vectors["first"].to_numpy(), kind="stable")  # so that ties go to the smallest id
            own = vectors["ids"].combine_chunks().take(pa.array(order))
            tree, many = (unit_rows(t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (vectors.take(pa.array(order)), queries))
            tree = CellTree(tree)
            worst = queries["worst"].to_numpy()
            for i, (row, point) in enumerate(zip(many, project(many))):
                found, near = tree.search(row, point, k, worst[i])
                asked.append(np.full(len(found), i))
                ids.append(found)
                cosines.append(near)
            found = own.take(pa.array(np.concatenate(ids)))
            asked, near = np.concatenate(asked), np.concatenate(cosines)
            return pa.table({"query": queries["query"].take(pa.array(asked)), "ids": found, "score": near})
        return pa.table({"query": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})

    return search


def _in_cells(df: DataFrame, trees: dict[int, UpperTree]) -> DataFrame:
    """``df`` with the ``cell`` of its ``embedding``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, sizes = batch.column("embedding"), batch.column("width").to_numpy()
            cell = np.zeros(len(sizes), np.int64)
            for width in np.unique(sizes):
                own = np.flatnonzero(sizes == width)
                if int(width) in trees:
                    cell[own] = trees[int(width)].cells(project(unit_rows(lists.take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return df.mapInArrow(place, ", ".join(f"{c} {t}" for c, t in df.dtypes) + ", cell long")


def _other_cells(queries: DataFrame, trees: dict[int, UpperTree]) -> DataFrame:
    """The queries once for each other cell that can hold something nearer than their ``worst``."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = [], []
            for i, (width, home, worst, embedding) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("width", "cell", "worst", "embedding")))):
                if width not in trees:
                    continue
                point = project(unit_rows(np.array([embedding])))[0]
                others = trees[width].within(point, REACH * (2 - 2 * worst) if np.isfinite(worst) else np.inf)
                others = others[others != home]
                rows.append(np.full(len(others), i))
                cells.append(others)
                if sum(map(len, rows)) > 10_000:
                    yield _visits(batch, rows, cells)
                    rows, cells = [], []
            if rows:
                yield _visits(batch, rows, cells)

    return queries.mapInArrow(visit, queries.schema)


def _visits(batch: pa.RecordBatch, rows: list[np.ndarray], cells: list[np.ndarray]) -> pa.RecordBatch:
    out = batch.take(pa.array(np.concatenate(rows)))
    return out.set_column(batch.schema.get_field_index("cell"), "cell", pa.array(np.concatenate(cells)))


def _searched(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query, ids, score) of what the queries find in their cells.

    Cells are cut into blocks of bounded size, and so are the queries that come to a cell; every block of
    one meets every block of the other.
    """
    cell = ["width", "cell"]
    blocks = vectors.groupBy(*cell).agg((1 + F.floor(F.count("*") / (2 * CELL_ROWS))).alias("blocks"))
    turns = queries.groupBy(*cell).agg((1 + F.floor(F.count("*") / QUERY_ROWS)).alias("turns"))
    sizes = broadcast_if_small(settled(blocks.join(turns, cell), "cells"))
    own = vectors.join(sizes, cell).withColumn("block", F.pmod(F.xxhash64("embedding"), "blocks")).withColumn("turn", F.explode(F.expr("sequence(0L, turns - 1)")))
    come = queries.join(sizes, cell).withColumn("turn", F.pmod(F.xxhash64("query"), "turns")).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    groups = [*cell, "block", "turn"]
    own, come = own.select(*groups, "first", "ids", "embedding"), come.select(*groups, "query", "worst", "embedding")
    return own.groupBy(*groups).cogroup(come.groupBy(*groups)).applyInArrow(_search_cells(k), "query long, ids array<long>, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best (score, vec_id) of each query, in order."""
    ranked = F.expr("array_sort(collect_list(struct(-score as far, vec_id)))")
    return found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query").agg(F.slice(ranked, 1, k).alias("best"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the largest cosine, nearest first, ties by smaller ``vec_id``.

    Both have ``vec_id`` and ``embedding``; a query never finds its own ``vec_id``. Vectors that are null,
    empty or zero, hold a null or non-finite component, or have no ``vec_id`` take no part, and vectors of
    different lengths never meet. With fewer than ``k`` others a query finds all of them. Rows that repeat
    a ``vec_id`` and its vector count once as something to find; as queries, each of them is answered. Other columns are
    not read.
    """
    def sound(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(USABLE)
        return df.select("vec_id", "embedding", F.xxhash64("embedding").alias("key"), F.size("embedding").alias("width"))

    # No query needs more than k + 1 copies of a vector, its own included.
    place = F.dense_rank().over(Window.partitionBy("key", "embedding").orderBy("vec_id"))
    copies = sound(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = copies.groupBy("key", "embedding", "width").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    distinct = settled(distinct.withColumn("first", F.col("ids")[0]), "distinct-vectors")

    trees = {}
    for width, n in distinct.groupBy("width").count().collect():
        share = int(min(1.0, FIT_SAMPLE / n) * (1 << 30))
        drawn = distinct.where((F.col("width") == width) & (F.pmod("key", F.lit(1 << 30)) < share)).select("embedding").limit(2 * FIT_SAMPLE).toArrow()["embedding"]
        sample = drawn.combine_chunks().flatten().to_numpy().reshape(-1, width)
        levels = min(MOST_LEVELS, max(0, round(np.log2(n / CELL_ROWS))))
        trees[width] = UpperTree(project(unit_rows(sample)), levels)
    index = settled(_in_cells(distinct.select("first", "ids", "embedding", "width"), trees), "cells-of-vectors")

    asked = settled(sound(queries), "queries")
    single = asked.groupBy("key", "embedding", "width").agg(F.min("vec_id").alias("query"))
    # Two vectors under one id are two queries.
    single = settled(single.withColumn("query", F.xxhash64("query", "embedding")), "distinct-queries")
    at_home = settled(_in_cells(single.select("query", "embedding", "width"), trees).withColumn("worst", F.lit(float("-inf"))), "queries-at-home")
    near = settled(_searched(index, at_home, k + 1), "found-at-home")
    worst = _best(near, k + 1).where(F.size("best") == k + 1).select("query", (-F.element_at("best", -1)["far"]).alias("known"))
    bounded = at_home.join(worst, "query", "left").withColumn("worst", F.coalesce("known", "worst")).drop("known")
    far = settled(_searched(index, settled(_other_cells(bounded, trees), "visits"), k + 1), "found-elsewhere")
    best = settled(_best(near.union(far), k + 1), "nearest")

    answers = asked.join(single, ["key", "embedding", "width"]).select("vec_id", "query").join(best, "query")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)
    ranked = answers.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest others of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
