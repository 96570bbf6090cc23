"""Packing of tokenized documents into training windows of several context sizes.

Every document is cut into full windows of the longest size, and its rest is routed to the
smallest context size that holds it. The sizes are packed from the longest down: what a window
leaves free is filled with whole pieces from shorter sizes, and only if none fits with a cut one.
Windows of one size then form step groups of equal token counts, so that no training step mixes
sizes or waits for a longer neighbour.

Each task packs the documents it reads. Nothing is shuffled, and between two Arrow batches a task
keeps less than one open window. What is open at the end of a task is cut at powers of two, so
no window holds padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sheetqc.llm.tokens import TextEncoder

SIZES = (256, 512, 1024, 2048)
STEP_TOKENS = 32 * 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens long, step_id long")

# A piece: document id, first token within the document, tokens of the document, ids.
Piece = tuple[int | None, int, int, np.ndarray]


class WindowPacker:
    """Packs pieces into windows whose lengths are among ``sizes`` (powers of two, ascending)."""

    def __init__(self, sizes: tuple[int, ...], step_tokens: int, first_id: int):
        self.sizes, self.step_tokens, self.next_id, self.first_id = sizes, step_tokens, first_id, first_id
        self.pools: dict[int, list[Piece]] = {s: [] for s in sizes}
        self.made: dict[int, int] = {}
        self.steps: dict[int, int] = {}
        self.next_step = first_id
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Close the document's full windows of the longest size and route the rest."""
        full = len(ids) // self.sizes[-1] * self.sizes[-1]
        for start in range(0, full, self.sizes[-1]):
            self._close([(doc_id, start, len(ids), ids[start : start + self.sizes[-1]])])
        if full < len(ids):
            self._route((doc_id, full, len(ids), ids[full:].copy()))

    def _route(self, piece: Piece) -> None:
        self.pools[next(s for s in self.sizes if len(piece[3]) <= s)].append(piece)

    def _filler(self, size: int, gap: int) -> Piece | None:
        """A piece of at most ``gap`` tokens: the longest kind that surely fits, else a cut one."""
        for s in reversed(self.sizes):
            if s <= gap and self.pools[s]:
                return self.pools[s].pop()
        for s in self.sizes:
            if s <= size and self.pools[s]:
                doc_id, start, total, ids = self.pools[s].pop()
                if len(ids) > gap:
                    self._route((doc_id, start + gap, total, ids[gap:]))
                return doc_id, start, total, ids[:gap]
        return None

    def pack(self) -> None:
        """Close as many windows as the routed pieces fill; the pieces of the last stay."""
        for size in reversed(self.sizes):
            while self.pools[size]:
                window = [self.pools[size].pop()]
                gap = size - len(window[0][3])
                while gap and (piece := self._filler(size, gap)):
                    window.append(piece)
                    gap -= len(piece[3])
                if gap:  # every pool is empty now
                    for piece in window:
                        self._route(piece)
                    return
                self._close(window)

    def finish(self) -> None:
        """Pack everything that is left, in windows which are powers of two."""
        self.pack()
        rest = [p for s in self.sizes for p in self.pools[s]]
        self.pools = {s: [] for s in self.sizes}
        left = sum(len(p[3]) for p in rest)
        while left:
            size = gap = 1 << (left.bit_length() - 1)
            window = []
            while gap:
                doc_id, start, total, ids = rest.pop()
                if len(ids) > gap:
                    rest.append((doc_id, start + gap, total, ids[gap:]))
                    ids = ids[:gap]
                window.append((doc_id, start, total, ids))
                gap -= len(ids)
            self._close(window)
            left -= size

    def _close(self, window: list[Piece]) -> None:
        size = sum(len(p[3]) for p in window)
        if self.made.get(size, 0) % max(1, self.step_tokens // size) == 0:
            self.steps[size], self.next_step = self.next_step, self.next_step + 1
        self.made[size] = self.made.get(size, 0) + 1
        offset = 0
        for doc_id, start, total, ids in window:
            crc = zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
            self.rows.append((doc_id, start, len(ids), crc, total, self.next_id, offset, size, self.steps[size]))
            offset += len(ids)
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        """The pieces of the windows closed since the last call."""
        columns = list(zip(*self.rows)) or [()] * 9
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def pack_documents(docs: DataFrame, tokenizer_file: str, sizes: tuple[int, ...] = SIZES,
                   step_tokens: int = STEP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: the tokens ``start`` to ``start + length`` of document
    ``doc_id`` (``doc_tokens`` in all, with ``end_id`` after its last) stand in window
    ``sequence_id`` from ``offset``; ``sequence_tokens`` is the window's size and ``step_id`` its
    training step. ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit words.

    ``docs`` needs the columns ``doc_id`` and ``text``; others are not read. A null or empty text
    is a document of one token, ``end_id``. Rows that repeat a ``doc_id``, or have none, are packed
    like any other. No rows give no pieces. ``sizes`` must be ascending powers of two.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        packer = WindowPacker(sizes, step_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, ids, bounds in encoder.encode(batch.column(1)):
                for i in range(len(bounds) - 1):
                    packer.add(doc_ids[row + i], np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)))
                packer.pack()
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of up to 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
