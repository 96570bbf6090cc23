"""A language model of bytes that mixes the predictions of several contexts bit by bit.

A text is its bytes, A-Z as a-z, and an end. Every bit of a byte is predicted from the bits of that
byte so far under the last one, two, three, four and six bytes, whatever words they belong to.
Logistic mixing joins the predictions with weights that depend on how much is known of the long
contexts, and a map refines the outcome.

What a byte costs depends on it and the six before it: a run of seven bytes, which fits in an integer.
Runs are counted under their full bytes, so contexts never share a count, and each is priced once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sheetqc.llm.words import lower_bytes, mix

ORDERS = (1, 2, 3, 4, 6)
SHORT = 2  # contexts up to this length are so few that every task gets them all
LONGEST = ORDERS[-1]
END = 255  # in no UTF-8 text; also stands before its first byte
PIECE = 1 << 20
PART_RUNS = 1 << 17  # runs whose contexts are counted at once, about
PRIOR = 0.05  # count added to both bits of every context
GATES, STEPS = 64, 33
FIRST_WEIGHT, HOLD = 0.3, 10.0  # HOLD keeps weights near the first where little is known
TOGETHER = 1 << 15  # runs that are mixed at once
STEP_RUNS = 1 << 12  # runs that are read between two moves of the weights
TABLE_BITS = 22
Counts = dict[int, tuple[np.ndarray, np.ndarray]]


def runs_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The runs that end at each byte, and at the end, of the texts ``data[offsets[i]:offsets[i + 1]]``,
    in pieces with the number of runs before. The preceding bytes come first, the latest on top."""
    gaps = (offsets + LONGEST * np.arange(len(offsets)))[:, None] + np.arange(LONGEST)
    counted = np.ones(len(data) + gaps.size, bool)
    counted[gaps] = False
    text = np.full(len(counted), END, np.uint8)
    text[counted] = lower_bytes(data)
    counted[gaps[1:, 0]] = True
    done = 0
    for a in range(LONGEST, len(text), PIECE):
        near = text[a - LONGEST : a + PIECE].astype(np.uint64)
        runs = near[LONGEST:].copy()
        for back in range(1, LONGEST + 1):
            runs |= near[LONGEST - back : len(near) - back] << np.uint64(8 * (LONGEST + 1 - back))
        runs = runs[counted[a : a + PIECE]]
        yield runs, done
        done += len(runs)


def add_counts(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs in order, and the sum of the counts of each."""
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[: len(runs)])
    return runs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def shortened(runs: np.ndarray, order: int, longest: int = LONGEST) -> np.ndarray:
    """Runs with only the last ``order`` of their ``longest`` preceding bytes."""
    return runs >> np.uint64(8 * (longest + 1 - order)) << np.uint64(8) | runs & np.uint64(255)


def parts_of(runs: np.ndarray, parts: int) -> np.ndarray:
    """The part, of ``parts``, that each run belongs to; those with the same last three bytes before
    share one, so a part knows all counts of its contexts of three bytes and more."""
    return (mix(runs >> np.uint64(8 * (LONGEST - SHORT))) % np.uint64(parts)).astype(np.int64)


def path_counts(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the distinct, ordered ``runs`` how often its context was followed by a byte that
    begins with the same 0 to 8 bits (rows)."""
    out = np.empty((9, len(runs)), np.float32)
    for bits in range(9):
        same = runs >> np.uint64(8 - bits)
        first = np.flatnonzero(np.append(True, same[1:] != same[:-1])[: len(same)])
        out[bits] = np.repeat(np.add.reduceat(counts, first), np.diff(np.append(first, len(same)))) if len(first) else 0
    return out


def short_counts(runs: np.ndarray, counts: np.ndarray) -> Counts:
    """Tables of the short contexts, from runs with ``SHORT`` preceding bytes and their counts."""
    tables = {}
    for order in range(1, SHORT + 1):
        own, n = add_counts(shortened(runs, order, SHORT), counts)
        tables[order] = own, path_counts(own, n)
    return tables


def by_context(runs: np.ndarray, most: int = PART_RUNS) -> Iterator[slice]:
    """Slices of about ``most`` of a part's ordered runs that never divide those with the same last three bytes before."""
    context = runs >> np.uint64(8 * (LONGEST - SHORT))
    start = 0
    while start < len(runs):
        stop = start + most
        stop = len(runs) if stop >= len(runs) else int(np.searchsorted(context, context[stop - 1], side="right"))
        yield slice(start, stop)
        start = stop


def all_counts(runs: np.ndarray, counts: np.ndarray, short: Counts) -> Counts:
    """Tables of all contexts of a part's distinct, ordered runs."""
    tables = dict(short)
    for order in ORDERS:
        if order not in short:
            own, n = add_counts(shortened(runs, order), counts)
            tables[order] = own, path_counts(own, n)
    return tables


def context_counts(runs: np.ndarray, tables: Counts) -> np.ndarray:
    """``path_counts`` (orders, 9, runs) of some runs under every context."""
    wanted = [(tables[order], shortened(runs, order)) for order in ORDERS]
    return np.stack([paths[:, np.searchsorted(own, some)] for (own, paths), some in wanted])


def squash(x: np.ndarray) -> np.ndarray:
    """Probability from log odds."""
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def evidence(paths: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds (orders, runs) that the contexts give the actual bit 0 to 7, and the gates."""
    same, both = paths[:, bit + 1], paths[:, bit]
    known = np.minimum(np.log2(1 + both[-2:]), 7).astype(np.int64)
    return np.log((same + PRIOR) / (both - same + PRIOR)), known[0] * 8 + known[1]


def steps_of(odds: np.ndarray) -> np.ndarray:
    """Where log odds stand in the map; opposite odds stand at opposite places."""
    return np.clip(np.rint(odds * 2), -(STEPS // 2), STEPS // 2).astype(np.int64) + STEPS // 2


class OnlineWeights:
    """Learns the mixing weights while reading training runs, each of them once.

    Runs come in groups of about ``STEP_RUNS``. A group is first predicted with the weights so far, which
    tells the map how such predictions turn out, and then moves the weights. Steps get smaller with all that
    a gate has seen, in the directions in which it has seen it.
    """

    def __init__(self):
        self.weights = np.full((GATES, len(ORDERS)), FIRST_WEIGHT)
        self.seen = np.tile(HOLD * np.eye(len(ORDERS)), (GATES, 1, 1))
        self.bits, self.hits = np.zeros(GATES), np.zeros((GATES, STEPS))

    def read(self, runs: np.ndarray, counts: np.ndarray, tables: Counts) -> None:
        """Learn from the distinct runs with ``counts`` above zero. Every occurrence is predicted from the others, and counts."""
        runs, counts = runs[counts > 0], counts[counts > 0]
        groups = -(-len(runs) // STEP_RUNS)
        for group in range(groups):
            paths = context_counts(runs[group::groups], tables) - 1
            inputs, gates = zip(*(evidence(paths, bit) for bit in range(8)))
            gate = np.concatenate(gates)
            order = np.argsort(gate.astype(np.uint8), kind="stable")
            x, n = np.concatenate(inputs, axis=1).T[order].astype(float), np.tile(counts[group::groups].astype(float), 8)[order]
            bounds = np.searchsorted(gate[order], np.arange(GATES + 1))
            for g in np.flatnonzero(np.diff(bounds)):
                self._move(g, x[bounds[g] : bounds[g + 1]], n[bounds[g] : bounds[g + 1]])

    def _move(self, gate: int, odds: np.ndarray, n: np.ndarray) -> None:
        mixed = odds @ self.weights[gate]
        p = squash(mixed)
        self.hits[gate] += np.bincount(steps_of(mixed), n, STEPS)
        self.bits[gate] += n.sum()
        self.seen[gate] += (odds.T * (n * p * (1 - p))) @ odds
        self.weights[gate] += np.clip(np.linalg.solve(self.seen[gate], (n * (1 - p)) @ odds), -0.5, 0.5)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights (gates, orders) times the bits seen at each gate, these bits, and how often the actual
        bit stood at each place of the map."""
        return self.weights * self.bits[:, None], self.bits, self.hits


class ContextMixer:
    """Prices runs with what ``OnlineWeights`` found."""

    def __init__(self, weights: np.ndarray, bits: np.ndarray, hits: np.ndarray):
        self.weights = np.where(bits[:, None] > 0, weights / np.maximum(bits, 1)[:, None], FIRST_WEIGHT)
        usual = squash(np.arange(-(STEPS // 2), STEPS // 2 + 1) / 2)
        self.map = (hits + 200 * usual) / (hits + hits[:, ::-1] + 200)

    def log10_probability(self, runs: np.ndarray, tables: Counts) -> np.ndarray:
        """log10 of the probability of the last byte of each run after the others."""
        total = np.zeros(len(runs), np.float32)
        for a in range(0, len(runs), TOGETHER):
            paths = context_counts(runs[a : a + TOGETHER], tables)
            for bit in range(8):
                inputs, gate = evidence(paths, bit)
                odds = (self.weights[gate].T * inputs).sum(axis=0)
                total[a : a + TOGETHER] += np.log10(np.clip((squash(odds) + self.map[gate, steps_of(odds)]) / 2, 1e-6, 1 - 1e-6))
        return total


class PriceList:
    """Looks up the values of distinct, ordered runs."""

    def __init__(self, runs: np.ndarray, values: np.ndarray):
        self.runs, self.values = runs, values
        slots = self._slots(runs)
        self.table = np.full(1 << TABLE_BITS, np.nan, np.float32)
        self.table[slots] = values
        self.table[np.bincount(slots, minlength=1 << TABLE_BITS) > 1] = np.nan

    @staticmethod
    def _slots(runs: np.ndarray) -> np.ndarray:
        return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).view(np.int64)

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        found = self.table[self._slots(runs)]
        shared = np.flatnonzero(np.isnan(found))
        found[shared] = self.values[np.searchsorted(self.runs, runs[shared])]
        return found


def to_planes(values: np.ndarray) -> bytes:
    """The bytes of numbers, all first ones first: they compress better so."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``to_planes`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
