"""Compresses vectors to short codes: each part of a vector becomes the number of a codebook entry.

The codebooks are fitted to all vectors by Lloyd's rounds in whole numbers, so the result does not
depend on how the rows are dealt out. Parts live with their entry: they are dealt out by position,
entry and salt, and an owner's new entry is the mean of the members that live with it. A round writes
the members that stay where they are; only parts that change their entry go through the next shuffle.
The salt spreads an entry that holds many of the parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.tables import settled
from sheetqc.session import broadcast_if_small, run_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
SALTS = 64  # at least; more where there are many vectors
SALT_ROWS = 1 << 22  # vectors for each further salt

WHOLE = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
MEMBERS = "width int, position int, entry int, salt int, cells array<int>"
Books = dict[int, list[np.ndarray]]  # length of a vector -> the entries (rows) of each position


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the vectors of each length, and their components in whole steps of 1 / ``SCALE``.
    Components too large for exact distances in 64 bits count as the largest that is not."""
    sizes = np.diff(column.offsets.to_numpy())
    for width in np.unique(sizes):
        own = np.flatnonzero(sizes == width)
        flat = column.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(float)
        most = isqrt((1 << 59) // max(1, int(width)))
        with np.errstate(over="ignore"):
            yield own, np.clip(np.floor(flat * SCALE), -most, most).astype(np.int64).reshape(len(own), width)


def cut(width: int) -> list[slice]:
    """The ``PARTS`` consecutive parts of a vector, equal where the length allows it."""
    return [slice(width * i // PARTS, width * (i + 1) // PARTS) for i in range(PARTS)]


def nearest_entries(cells: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest entry, the first of several, and its squared distance."""
    most = max(int(np.abs(x).max(initial=0)) for x in (cells, entries))
    if 4 * cells.shape[1] * most**2 < 1 << 53:  # doubles hold all sums exactly
        a, b = cells.astype(float), entries.astype(float)
        far = (b * b).sum(axis=1) - 2 * a @ b.T
        at = far.argmin(axis=1)
        return at, (far[np.arange(len(a)), at] + (a * a).sum(axis=1)).astype(np.int64)
    at, least = np.zeros(len(cells), np.int64), np.full(len(cells), np.iinfo(np.int64).max)
    for i, entry in enumerate(entries):
        far = ((cells - entry) ** 2).sum(axis=1)
        at[far < least] = i
        least = np.minimum(least, far)
    return at, least


def first_books(vectors: DataFrame) -> Books:
    """For each length of vector the parts of the ``ENTRIES`` smallest ids."""
    books = {}
    for (width,) in vectors.select(F.size("embedding")).distinct().collect():
        own = vectors.where(F.size("embedding") == width)
        first = own.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").toArrow()["embedding"]
        _, cells = next(whole_vectors(first.combine_chunks()))
        books[width] = [cells[:, part] for part in cut(width)]
    return books


def _members(width: int, position: int, entry: np.ndarray, salt: np.ndarray, cells: np.ndarray) -> list[pa.Array]:
    bounds = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
    return [pa.array(np.full(len(cells), x, np.int32)) for x in (width, position)] + [
        pa.array(entry.astype(np.int32)), pa.array(salt.astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(cells.astype(np.int32).ravel()))]


def settle_parts(books: Books, salts: int) -> Callable:
    """Cuts vectors and gives each part the nearest entry to live with."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            for own, cells in whole_vectors(batch.column(0)):
                for position, part in enumerate(cut(cells.shape[1])):
                    at, _ = nearest_entries(cells[:, part], books[cells.shape[1]][position])
                    yield pa.RecordBatch.from_arrays(_members(cells.shape[1], position, at, (own + done) % salts, cells[:, part]), ["width", "position", "entry", "salt", "cells"])
            done += batch.num_rows

    return settle


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(length of vector, position, rows, cells) of the members in a batch."""
    widths, positions = (batch.column(i).to_numpy() for i in range(2))
    for width, position in np.unique(np.stack([widths, positions], axis=1), axis=0):
        own = np.flatnonzero((widths == width) & (positions == position))
        yield width, position, own, batch.column("cells").take(pa.array(own)).flatten().to_numpy().astype(np.int64).reshape(len(own), cut(width)[position].stop - cut(width)[position].start)


def reassign(books: Books) -> Callable:
    """Members with their nearest entry of today, and whether that is another one than before."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = batch.column("entry").to_numpy().copy()
            before = entry.copy()
            for width, position, own, cells in _groups(batch):
                entry[own], _ = nearest_entries(cells, books[width][position])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(entry), *batch.columns[3:5], pa.array(entry != before)], [*batch.schema.names[:5], "moved"])

    return assign


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(width, position, entry, place, total, n): sums over the members that live in a task."""
    totals: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        entry = batch.column("entry").to_numpy()
        for width, position, own, cells in _groups(batch):
            total, n = totals.setdefault((width, position), (np.zeros((ENTRIES, cells.shape[1]), np.int64), np.zeros(ENTRIES, np.int64)))
            np.add.at(total, entry[own], cells)
            n += np.bincount(entry[own], minlength=ENTRIES)
    for (width, position), (total, n) in totals.items():
        entries, places = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
        same = [np.full(len(entries), x) for x in (width, position)]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (*same, entries, places, total[entries, places], n[entries])], ["width", "position", "entry", "place", "total", "n"])


def new_books(books: Books, residents: DataFrame) -> Books:
    """Every entry becomes the mean, rounded down, of its members; an entry without any stays."""
    sums = residents.mapInArrow(_sums, "width long, position long, entry long, place long, total long, n long")
    # One row for each component of each codebook, however many vectors there are.
    means = sums.groupBy("width", "position", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).toArrow()
    books = {width: [b.copy() for b in parts] for width, parts in books.items()}
    for width, position, entry, place, total, n in zip(*(c.to_pylist() for c in means.columns)):
        books[width][position][entry, place] = int(total) // n
    return books


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> Books:
    """Codebooks for the ``embedding`` of all ``vectors``, after some rounds."""
    books = first_books(vectors)
    salts = SALTS + vectors.count() // SALT_ROWS
    owner = ["width", "position", "entry", "salt"]
    placed = vectors.select("embedding").mapInArrow(settle_parts(books, salts), MEMBERS)
    residents = settled(placed.repartition(*owner), "members")
    for done in range(1, rounds + 1):
        books = new_books(books, residents)
        if done < rounds:
            path = run_dir(vectors.sparkSession, "members")
            residents.mapInArrow(reassign(books), f"{MEMBERS}, moved boolean").write.partitionBy("moved").parquet(path)
            members = vectors.sparkSession.read.schema(f"{MEMBERS}, moved boolean").parquet(path)
            arrived = settled(members.where("moved").drop("moved").repartition(*owner), "arrivals")
            residents = members.where("not moved").drop("moved").union(arrived)
    return books


def digest(parts: list[np.ndarray]) -> str:
    """SHA-256 of all components of some codebooks in order, in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(x) for part in parts for x in part.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared distance from what the
    code stands for, in steps of 1 / ``SCALE``), ``label_error`` (that of all vectors of the same
    ``label``) and ``codebooks_sha256`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors that are null or hold a null or non-finite component are left out. Zero vectors are like
    others. Vectors of each length have codebooks of their own; a length that ``PARTS`` does not divide
    gives parts that differ by one. Rows that repeat a ``vec_id`` count each; those without one come
    last where ids are ordered. Rows without ``label`` count as one label. Sums beyond 64 bits are null.
    Other columns are not read.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").where(WHOLE)
    books = fit_codebooks(vectors, rounds)
    digests = {width: digest(parts) for width, parts in books.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, cells in whole_vectors(batch.column(1)):
                width = cells.shape[1]
                found = [nearest_entries(cells[:, part], entries) for part, entries in zip(cut(width), books[width])]
                codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                rows = batch.take(pa.array(own))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(2), pa.array([codes[i : i + 2 * PARTS] for i in range(0, len(codes), 2 * PARTS)], pa.string()),
                    pa.array(sum(far for _, far in found)), pa.array([digests[width]] * len(own), pa.string())], ["vec_id", "label", "code", "error", "codebooks_sha256"])

    kinds = dict(vectors.dtypes)
    coded = vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long, codebooks_sha256 string")
    coded = settled(coded, "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
