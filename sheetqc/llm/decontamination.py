"""Benchmark decontamination: finds documents that hold a benchmark item, whole or lightly edited.

Every item has a SimHash fingerprint of its 5-word shingles. A window as long as the item slides
over each document, and its fingerprint is looked up among the items of that size. The lookup cuts
fingerprints into bytes: two that differ in at most ``RADIUS`` bits have at least one byte that
differs in ``RADIUS // 8`` or fewer, so an index of near bytes finds all of them. The windows found
are then compared with the item exactly, by the shared weight of their shingles.

An item of fewer words than a shingle is looked for as it is.

A window without a single shingle of any item has similarity zero and is not fingerprinted.
Benchmark items go to the tasks in blocks of at most ``BLOCK_ITEMS``; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.words import Words, hash_words, mix, shingles, spans, text_buffers

WIDTH = 5
SIMILARITY = 0.75
RADIUS = 23  # windows that share 75 % of their weight differ in 11 bits on average, 3 bits standard deviation
BLOCK_ITEMS = 20_000
STRETCH = 4096  # shingles fingerprinted at a time
SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long, differing_bits int"


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the signs that each shingle gives to the 64 bits of a fingerprint."""
    bits = np.unpackbits(mix(hashes)[:, None].view(np.uint8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits.astype(np.int32) * 2 - 1, axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the windows of ``size`` shingles at ``starts``."""
    return np.packbits(sums[starts + size] > sums[starts], axis=1, bitorder="little").view(np.uint64)[:, 0]


def weighted_similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Shared weight over total weight of two bags of shingles, weighed by their counts."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def bag(hashes: np.ndarray) -> dict[int, int]:
    """Counts of the shingles."""
    values, counts = np.unique(hashes, return_counts=True)
    return dict(zip(values.tolist(), counts.tolist()))


class NearFingerprints:
    """Finds all fingerprints of one size within ``RADIUS`` bits."""

    def __init__(self, members: list[int], prints: np.ndarray):
        self.members, self.prints = np.array(members), prints
        values = np.arange(256, dtype=np.uint8)
        owned = prints[:, None].view(np.uint8)  # items x 8 bytes
        near = np.bitwise_count(owned.T[:, None, :] ^ values[None, :, None]) <= RADIUS // 8
        key, self.at = np.nonzero(near.reshape(8 * 256, -1))
        self.bounds = np.searchsorted(key, np.arange(8 * 256 + 1))

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index in ``prints``, item, differing bits) of all pairs within the radius."""
        keys = prints[:, None].view(np.uint8).astype(np.int64) + 256 * np.arange(8)
        first, counts = self.bounds[keys].ravel(), (self.bounds[keys + 1] - self.bounds[keys]).ravel()
        pairs = np.unique(np.repeat(np.arange(len(prints)).repeat(8), counts) * len(self.members) + self.at[spans(first, counts)])
        which, item = np.divmod(pairs, len(self.members))
        apart = np.bitwise_count(prints[which] ^ self.prints[item])
        close = apart <= RADIUS
        return which[close], self.members[item[close]], apart[close]


class ItemIndex:
    """A block of benchmark items, indexed by size and fingerprint."""

    def __init__(self, items: list[Row]):
        self.ids, self.bags, by_size = [], [], defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = {}  # number of words -> hash of the item -> items
        for item in items:
            data = np.frombuffer(item.text.encode(), np.uint8)
            words = hash_words(data, np.array([0, len(data)]))
            hashes, _ = shingles(words, WIDTH)
            if len(words.hashes) >= WIDTH:
                by_size[len(hashes)].append((len(self.ids), fingerprints(bit_sums(hashes), np.array([0]), len(hashes))[0]))
                self.ids.append(item.item_id)
                self.bags.append(bag(hashes))
            elif len(words.hashes):
                whole = int(shingles(words, len(words.hashes))[0][0])
                self.short.setdefault(len(words.hashes), {}).setdefault(whole, []).append(item.item_id)
        self.sizes = {k: NearFingerprints([i for i, _ in v], np.array([p for _, p in v])) for k, v in sorted(by_size.items())}
        self.known = np.array(sorted({s for b in self.bags for s in b}), np.uint64)
        self.mask = np.uint64((1 << max(16, 4 + len(self.known).bit_length())) - 1)
        self.seen = np.zeros(int(self.mask) + 1, bool)
        self.seen[self.known & self.mask] = True

    def touched(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of shingles which some item has."""
        maybe = np.flatnonzero(self.seen[hashes & self.mask])
        return maybe[np.isin(hashes[maybe], self.known)]

    def matches(self, hashes: np.ndarray, touched: np.ndarray) -> dict[int, tuple]:
        """For each item found in a text its best window: (similarity, first word, words, bits)."""
        best: dict[int, tuple] = {}
        longest = max(self.sizes)
        for begin in range(0, len(hashes), STRETCH):
            part = hashes[begin : begin + STRETCH + longest - 1]
            inside = touched[(touched >= begin) & (touched < begin + len(part))] - begin
            if not len(inside):
                continue
            sums = bit_sums(part)
            held = np.concatenate([[0], np.cumsum(np.bincount(inside, minlength=len(part)))])
            for size, index in self.sizes.items():
                if len(hashes) < SIMILARITY * size:
                    break
                length = min(size, len(hashes))  # a text shorter than the item is one window
                starts = np.arange(min(STRETCH, len(part) - length + 1))
                starts = starts[held[starts + length] > held[starts]]
                if not len(starts):
                    continue
                which, items, apart = index.find(fingerprints(sums, starts, length))
                for at, item, bits in zip(starts[which].tolist(), items.tolist(), apart.tolist()):
                    found = weighted_similarity(self.bags[item], bag(part[at : at + length]))
                    if found >= SIMILARITY and (found, -begin - at) > best.get(item, (0, 0))[:2]:
                        best[item] = (found, -begin - at, length + WIDTH - 1, bits)
        return best

    def short_items(self, words: Words) -> Iterator[tuple[int, int, tuple]]:
        """(text, item, first place) for each item of few words that stands in a text."""
        for size, items in self.short.items():
            runs, bounds = shingles(words, size)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            text = np.searchsorted(bounds, at, side="right") - 1
            _, first = np.unique(np.stack([text.astype(np.uint64), runs[at]]), axis=1, return_index=True)
            for i in first.tolist():
                for item in items[int(runs[at[i]])]:
                    yield int(text[i]), item, (1.0, int(bounds[text[i]] - at[i]), size, 0)

    def scan(self, column: pa.Array) -> Iterator[tuple[int, int, tuple]]:
        """(row, item, best window) for each text of a column and item found in it."""
        for row, _, data, offsets in text_buffers(column) if self.ids or self.short else ():
            words = hash_words(data, offsets)
            yield from ((row + i, item, window) for i, item, window in self.short_items(words))
            hashes, bounds = shingles(words, WIDTH)
            touched = self.touched(hashes)
            for i in np.unique(np.searchsorted(bounds, touched, side="right") - 1).tolist():
                a, b = bounds[i], bounds[i + 1]
                own = touched[np.searchsorted(touched, a) : np.searchsorted(touched, b)] - a
                for item, window in self.matches(hashes[a:b], own).items():
                    yield row + i, self.ids[item], window


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all ``items``, of at most about ``BLOCK_ITEMS`` each."""
    items = items.select("item_id", "text").where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return (ItemIndex(items.where(block == b).collect()) for b in range(blocks))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds: the best ``similarity`` of a window
    (0.75 or more), where it begins (``first_word``, from 0), its ``n_words`` and by how many bits
    its fingerprint differs.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; others are not
    read. Words are parted by white space, A-Z count as a-z. Null and empty texts hold nothing and
    match nothing. Items of fewer than five words are found where all their words stand in a row.
    Repeated rows are reported each.
    """
    docs = docs.select("doc_id", "text")

    def scan(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(batch.column(0)[row].as_py(), item, found, -at, words, bits) for row, item, (found, at, words, bits) in index.scan(batch.column(1))]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int32()]
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])

        return docs.mapInArrow(find, SCHEMA)

    return reduce(DataFrame.union, map(scan, item_blocks(items)))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold none of the benchmark ``items``."""

    def without(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in index.scan(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(keep, docs.schema)

    return reduce(without, item_blocks(items), docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
