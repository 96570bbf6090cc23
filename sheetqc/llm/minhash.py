"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct 5-word shingles. One pass over the texts takes ``HASHES``
minima of each set. Runs of ``ROWS`` minima are the bands under which documents meet, and of every
minimum only two bits are kept: comparing those packed bits gives, corrected for chance agreement,
an estimate of the Jaccard similarity that rules out most pairs. The others are decided on their
full sets.

Equal sets are settled by one representative. Documents that meet under a band are compared with
the smallest of them first, so a group of thousands of near copies gives thousands of pairs rather
than millions; pairs of the same band are compared only where this has left them unconnected. Such a
pair is taken from the first of the bands it shares, not from each. A group may hold many members just
below the threshold, so their pairs pass a sharper estimate, of ``FINE_HASHES`` minima, before full sets
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.tables import add_up, connected_components, settled
from sheetqc.llm.words import hash_words, mix, shingles, text_buffers

WIDTH = 5
THRESHOLD = 75  # per cent of the union that two linked sets share
ROWS, BANDS = 5, 38  # two sets that share 75 % miss each other under every band once in 30,000 times
HASHES = 512  # more than the bands need: they make the estimate sharper, so fewer pairs are compared in full
BITS = 2
SKETCH = [f"s{i}" for i in range(HASHES * BITS // 64)]
FINE_HASHES = 2048
FINE_SKETCH = [f"f{i}" for i in range(FINE_HASHES * BITS // 64)]
# Two sets that share 75 % are estimated this much lower once in 100,000 times.
MARGIN = 0.1
FINE_MARGIN = 0.05


def distinct_shingles(column: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, sorted distinct shingle hashes of each text in a row, bounds)."""
    for row, _, data, offsets in text_buffers(column, 1 << 20):
        hashes, bounds = shingles(hash_words(data, offsets), width)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield row, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def minima(values: np.ndarray, starts: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """``hashes`` minima (rows) of each run of ``values`` that begins at ``starts`` (columns)."""
    seeds = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64)).astype(np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((hashes, len(starts)), np.uint32)
    hashed = np.empty_like(short)
    for k in range(hashes):
        np.multiply(short, seeds[2 * k] | np.uint32(1), out=hashed)
        hashed += seeds[2 * k + 1]
        out[k] = np.minimum.reduceat(hashed, starts)
    return out


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band (columns) of each set (rows)."""
    bands = low[: ROWS * BANDS].astype(np.uint64).reshape(BANDS, ROWS, -1)
    keys = np.zeros((BANDS, low.shape[1]), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
    for r in range(ROWS):
        keys = mix(keys + bands[:, r] + np.uint64(1))
    return np.ascontiguousarray(keys.T).view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed into 64-bit words (rows) for each set (columns)."""
    bits = ((low * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.uint64)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)[None, :, None]
    return (bits.reshape(-1, 64 // BITS, low.shape[1]) << shifts).sum(axis=1, dtype=np.uint64).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values, bounds in distinct_shingles(batch.column(1)):
            sizes, n = np.diff(bounds), len(bounds) - 1
            full = np.flatnonzero(sizes)
            key = np.zeros((2, n), np.int64)
            sketch = np.zeros((len(SKETCH), n), np.int64)
            keys = np.zeros((0, BANDS), np.int64)
            if len(full):
                starts = bounds[:-1][full]
                for i, salt in enumerate((0, 0x5851F42D4C957F2D)):
                    key[i, full] = np.add.reduceat(mix(values ^ np.uint64(salt)), starts).view(np.int64)
                low = minima(values, starts)
                sketch[:, full], keys = packed_bits(low), band_keys(low)
            bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]), pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.array(sizes, pa.int64()), *map(pa.array, key), bands, *map(pa.array, sketch)],
                ["doc_id", "n_shingles", "k1", "k2", "bands", *SKETCH])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values, bounds in distinct_shingles(batch.column(1)):
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(bounds) - 1), sets], ["doc_id", "shingles"])


def _fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values, bounds in distinct_shingles(batch.column(1)):
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                sketch = packed_bits(minima(values, bounds[:-1][full], FINE_HASHES))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(full + row)), *map(pa.array, sketch)], ["doc_id", *FINE_SKETCH])


def estimated_similarity(a: str, b: str, sketch: list[str] = SKETCH) -> F.Column:
    """Jaccard similarity from the packed bits of the frames ``a`` and ``b``: the share of equal
    two-bit groups, less the quarter that agree by chance."""
    odd = "bit_count(({x} | shiftrightunsigned({x}, 1)) & 6148914691236517205L)"
    differ = add_up([F.expr(odd.format(x=f"({a}.{s} ^ {b}.{s})")) for s in sketch])
    return 1 - differ / (len(sketch) * 64 // BITS) / (1 - 2.0 ** -BITS)


def texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents that stand in any of the pairs (a, b)."""
    wanted = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct())
    # The ids grow with the corpus, so they are never broadcast.
    return docs.join(wanted.hint("merge"), "doc_id", "left_semi").select("doc_id", "text")


def still_plausible(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) that may reach the threshold by the sharper estimate."""
    columns = "doc_id long, " + ", ".join(f"{s} long" for s in FINE_SKETCH)
    # Rows that repeat a doc_id may hold other texts; a pair stays if any of them is near enough.
    sketches = settled(texts_of(pairs, docs).mapInArrow(_fine_sketches, columns), "fine-sketches")
    both = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
    near = both.where(estimated_similarity("x", "y", FINE_SKETCH) >= threshold / 100 - FINE_MARGIN)
    return settled(near.select("a", "b").distinct(), "near-pairs")


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``threshold`` per cent of their union."""
    texts = texts_of(pairs, docs)
    sets = settled(texts.mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("n"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(F.expr(f"100L * n >= {threshold}L * (total - n)")).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, the size of its set;
    ``component_id``, the smallest ``doc_id`` that it reaches over links, its own included; and
    ``kept``, whether that is its own.

    Texts that are null or hold no words have an empty set and link with nothing. A text of fewer
    than five words is one shingle. Rows that repeat a ``doc_id`` count as one document, linked
    with whatever any of them links with. A row without ``doc_id`` is compared with nothing; its
    ``component_id`` is null and it is kept. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    columns = "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>, " + ", ".join(f"{s} long" for s in SKETCH)
    rows = settled(docs.mapInArrow(_describe, columns), "signatures")
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    texts = settled(filled.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", *SKETCH)]), "distinct-sets")

    met = texts.select("rep", F.explode("bands").alias("band"))
    shared = settled(met.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last"), "bands")
    members = settled(met.join(shared, "band").select("band", "first", "rep"), "band-members")
    sketches = texts.select("rep", "n_shingles", *SKETCH)
    sizes = F.expr(f"100L * least(x.n_shingles, y.n_shingles) >= {threshold}L * greatest(x.n_shingles, y.n_shingles)")
    plausible = sizes & (estimated_similarity("x", "y") >= threshold / 100 - MARGIN)

    tried = settled(members.where("first < rep").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct(), "first-pairs")
    pairs = tried.join(sketches.alias("x"), F.col("a") == F.col("x.rep")).join(sketches.alias("y"), (F.col("b") == F.col("y.rep")) & plausible)
    links = settled(confirmed(settled(pairs.select("a", "b"), "pairs"), docs, threshold), "links")

    # Members of a band that are still in different components: every such pair counts.
    groups = connected_components(links, "a", "b")
    placed = members.join(groups, F.col("rep") == F.col("node"), "left").select("band", "rep", F.coalesce("component", "rep").alias("component"))
    placed = settled(placed, "placed")
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    apart = settled(placed.join(settled(split, "split-bands"), "band").join(texts.select("rep", "n_shingles", "bands", *SKETCH), "rep"), "apart")
    x, y = apart.alias("x"), apart.alias("y")
    # Two components make a band a split one, so all bands that such a pair shares are here.
    once = F.expr("x.band = array_min(array_intersect(x.bands, y.bands))")
    rest = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.rep") < F.col("y.rep")) & (F.col("x.component") != F.col("y.component")) & plausible & once)
    rest = settled(rest.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"), "pairs")

    placed = settled(filled.select("doc_id", "k1", "k2").join(texts.select("k1", "k2", "rep"), ["k1", "k2"]).select("doc_id", "rep"), "representatives")
    several = placed.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).where("a < b")
    same = placed.join(several.select("doc_id", "a"), "doc_id").select("a", F.col("rep").alias("b")).where("a < b")
    groups = settled(connected_components(links.union(confirmed(still_plausible(rest, docs, threshold), docs, threshold)).union(same), "a", "b"), "components")

    found = placed.join(groups, F.col("rep") == F.col("node"), "left").select("doc_id", F.coalesce("component", "rep").alias("component_id"))
    found = settled(found.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "decisions")
    out = rows.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    own = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, less all but one document of each group. Of rows that
    repeat a ``doc_id`` one stays; rows without ``doc_id`` all stay."""
    found = settled(near_duplicates(docs, threshold).where("doc_id is not null"), "groups")
    single = docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = settled(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if not repeated.isEmpty():
        again = single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        single = single.join(repeated, "doc_id", "left_anti").unionByName(again)
    return single.select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
