"""Word hashes of whole Arrow text columns, computed with numpy on the raw UTF-8 bytes.

A word is a run of bytes other than the space and the ASCII controls tab to carriage return;
A-Z count as a-z. Texts are read in slices of about ``SLICE`` bytes, so the memory a task needs
does not depend on how long its texts are, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 17
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def solid_bytes(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a word."""
    return (data - np.uint8(9) > 4) & (data != 32)  # below 9 the difference wraps round


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64 for i below ``n``."""
    if n in _powers:
        return _powers[n]
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    _powers[n] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[n]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i]`` to ``starts[i] + lengths[i]`` of all i in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Words:
    """Words of a run of texts: byte ranges in ``data``, hashes, and ``bounds`` (text i has
    the words ``bounds[i]`` to ``bounds[i + 1]``)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _hash_slice(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges and hashes of the words in ``data``; a text begins at each of ``cuts``."""
    solid = solid_bytes(data)
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[cuts] = solid[cuts]
    before = cuts[cuts > 0] - 1
    last[before] = solid[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(1 << max(18, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    values = lower_bytes(data).astype(np.uint64)
    values += np.uint64(1)  # so that a leading zero byte counts
    values *= up[: len(data)]
    np.cumsum(values, out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * down[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    parts, at, end = [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(end, at + SLICE)
        while stop < end:  # go on to the next white space, so that no word is cut
            gap = np.flatnonzero(~solid_bytes(data[stop : stop + 4096]))
            if len(gap):
                stop += int(gap[0])
                break
            stop = min(end, stop + 4096)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop)]
        starts, ends, hashes = _hash_slice(data[at:stop], inside - at)
        parts.append((starts + at, ends + at, hashes))
        at = stop
    if not parts:
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def text_buffers(column: pa.Array, slice_bytes: int = 32 * SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a text column as (first row, end row, bytes, offsets), about
    ``slice_bytes`` of text in each; a longer text is a run of its own. Nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and their bounds by text. A text
    with fewer words, but at least one, has its whole sequence as one shingle."""
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    n = len(words.hashes)
    step = np.array([pow(BASE, k + 1, 1 << 64) for k in range(width)], np.uint64)
    sums = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width):
        sums += words.hashes[k : k + len(sums)] * step[k]
    full = counts >= width
    keep = np.zeros(n + 1, np.int32)  # +1 where a text's first full shingle starts, -1 after its last
    np.add.at(keep, words.bounds[:-1][full], 1)
    np.add.at(keep, words.bounds[1:][full] - width + 1, -1)
    runs = np.cumsum(keep[:-1])[: len(sums)] > 0
    out = np.zeros(bounds[-1], np.uint64)
    is_full = np.repeat(full, sizes)
    out[is_full] = sums[runs]
    for i in np.flatnonzero((counts > 0) & ~full):
        h = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        out[bounds[i]] = (h * step[: len(h)]).sum(dtype=np.uint64) + np.uint64(len(h))
    return mix(out), bounds
