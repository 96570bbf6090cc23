"""Finds exact copies of whole texts with radix tries over ranges of texts.

Each task first puts its own texts into a trie, so a text that many rows share leaves the task about
once. The others are dealt out by prefix: a prefix with too much text is made longer until its texts
differ, so ranges of texts stay small wherever they begin alike. The trie of a range holds the smallest
id at the end of each text; walking through it tells which rows copy one with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetqc.llm.tables import settled
from sheetqc.session import broadcast_if_small

RANGE_BYTES = 1 << 25  # of text in a task, about
FIRST_PREFIX, LONGER = 4, 4  # characters; a prefix grows by this factor
END = -1  # key of a node's terminal, beside the first bytes of its edges


def shared_bytes(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``text`` from ``at`` has in common with ``label``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie: an edge carries as many bytes as all texts below it share. A node maps the
    first byte of an edge to its bytes and the node below, and ``END`` to [number, smallest id] of the
    text that ends there."""

    def __init__(self):
        self.root: dict = {}
        self.texts = self.size = 0

    def insert(self, text: bytes, row_id: int) -> tuple[int, bool]:
        """The number of ``text``, and whether a smaller id has it already."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.get(text[at])
            if edge is None:
                edge = node[text[at]] = [text[at:], {}]
                self.size += len(text) - at
            label, below = edge
            if not text.startswith(label, at):
                same = shared_bytes(label, text, at)
                below = {label[same]: [label[same:], below]}
                edge[:] = label[:same], below
                label = edge[0]
            node, at = below, at + len(label)
        terminal = node.get(END)
        if terminal is None:
            node[END] = [self.texts, row_id]
            self.texts += 1
            return self.texts - 1, False
        lowest = terminal[1]
        terminal[1] = min(lowest, row_id)
        return terminal[0], lowest < row_id

    def smallest_ids(self) -> np.ndarray:
        """The smallest id of each text by its number."""
        out, left = np.zeros(self.texts, np.int64), [self.root]
        while left:
            for key, value in left.pop().items():
                if key == END:
                    out[value[0]] = value[1]
                else:
                    left.append(value[1])
        return out


def _copies_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, ...) with ``copied``: true where the task has the text under a smaller id; the
    text is then no longer needed. Without id it is false at once; for the rest it stays null."""
    trie = TextTrie()
    for batch in batches:
        ids, texts, copied = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), []
        for row_id, text in zip(ids, texts):
            if row_id is None:
                copied.append(False)
                continue
            copied.append(trie.insert(text, row_id)[1] or None)
            if trie.size > RANGE_BYTES:
                trie = TextTrie()
        copied = pa.array(copied, pa.bool_())
        left = pc.if_else(copied.is_null(), batch.column(1), pa.scalar(None, batch.column(1).type))
        yield pa.RecordBatch.from_arrays([batch.column(0), left, *batch.columns[2:], copied], [*batch.schema.names, "copied"])


def _copies_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows without their text, and ``copied`` for all of them."""
    trie, kept, numbers = TextTrie(), [], []
    for batch in batches:
        numbers += [trie.insert(text, row_id)[0] for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())]
        kept.append(batch.select([n for n in batch.schema.names if n not in ("text", "copied")]))
    lowest, done = trie.smallest_ids(), 0
    for batch in kept:
        own = np.array(numbers[done : done + batch.num_rows], np.int64)
        done += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(batch.column(0).to_numpy() > lowest[own])], [*batch.schema.names, "copied"])


def with_prefixes(texts: DataFrame, most: int) -> DataFrame:
    """``texts`` with the ``prefix`` of each text, as long as it takes for the texts of one prefix to
    hold at most ``most`` bytes, unless they are all the same."""
    length = FIRST_PREFIX
    texts = texts.withColumn("prefix", F.substring("text", 1, length))
    while True:
        full = texts.groupBy("prefix").agg(F.sum(F.octet_length("text")).alias("bytes"), F.max(F.length("text")).alias("longest"))
        full = settled(full.where((F.col("bytes") > most) & (F.col("longest") > length)).select("prefix", F.lit(True).alias("full")), "full-prefixes")
        if full.isEmpty():
            return texts
        length *= LONGER
        longer = F.when(F.col("full"), F.substring("text", 1, length)).otherwise(F.col("prefix"))
        texts = texts.join(broadcast_if_small(full), "prefix", "left").withColumn("prefix", longer).drop("full")


def flag_copies(docs: DataFrame, row_id: str, text: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``docs`` without its text column and with ``copied``: whether a row with a smaller ``row_id``
    has exactly the same text.

    Texts are compared whole, null as empty. Rows with the same id never copy each other; a row
    without id neither copies another nor is copied.
    """
    rest = [c for c in docs.columns if c not in (row_id, text)]
    kinds = dict(docs.dtypes)
    others = "".join(f", `{c}` {kinds[c]}" for c in rest)
    rows = docs.select(F.col(row_id).cast("long").alias("row_id"), F.coalesce(text, F.lit("")).alias("text"), *rest)
    first = settled(rows.mapInArrow(_copies_in_task, f"row_id long, text string{others}, copied boolean"), "texts")
    open_rows = first.where("copied is null")
    size = open_rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = with_prefixes(open_rows, range_bytes // 8).repartition(1 + size // range_bytes, "prefix").drop("prefix")
    found = dealt.mapInArrow(_copies_in_range, f"row_id long{others}, copied boolean")
    return found.union(first.where("copied is not null").drop("text")).withColumnRenamed("row_id", row_id)
