"""Language identification with a bidirectional gated recurrent network over bytes.

Two small networks read each word of a text, one forwards and one backwards; together they label
every byte, and a document's probabilities are the mean over the bytes of all its words. Words of
more than ``STRETCH`` bytes, as in scripts without spaces, are read in stretches. As labels depend
on the word alone, a task computes them once for each distinct word. The network is trained with
numpy by backpropagation through time, on a bounded sample of excerpts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm.labels import in_fold
from sheetqc.llm.words import hash_words, lower_bytes, spans, text_buffers
from sheetqc.session import broadcast_if_small

UNDETERMINED = "und"
LEAST_SCORE = 1 / 3  # below it no language stands out
STRETCH = 32
PADDING = 4  # stretches are filled with spaces to a multiple of this length
HIDDEN = 8
TOGETHER = 2048  # stretches that go through the network at once
CACHED_WORDS = 1_000_000
EXCERPTS, EXCERPT = 600, 2048  # for each language about so many excerpts of so many characters
ALL_EXCERPTS = 40_000  # about; where there are very many languages, each has fewer
STEPS, BATCH, RATE = 500, 512, 0.02
HELD_OUT = (3, 1)
SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double"


def bend(x: np.ndarray) -> np.ndarray:
    """A smooth step from -1 to 1 that needs no exponentials."""
    return x / (1 + np.abs(x))


def slope(y: np.ndarray) -> np.ndarray:
    """The derivative of ``bend`` where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


class Reader:
    """A gated recurrent network that reads stretches of bytes in one direction."""

    def __init__(self, rng: np.random.Generator):
        self.inputs = (rng.normal(size=(3 * HIDDEN, 256)) * 0.5).astype(np.float32)
        self.states = (rng.normal(size=(3 * HIDDEN, HIDDEN)) / HIDDEN**0.5).astype(np.float32)

    def read(self, data: np.ndarray, trace: list | None = None) -> list[np.ndarray]:
        """States after each byte of ``data`` (bytes, stretches), each (units, stretches)."""
        h, out = np.zeros((HIDDEN, data.shape[1]), np.float32), []
        for now in data:
            x, u = np.take(self.inputs, now, axis=1), self.states @ h
            gates = bend(x[: 2 * HIDDEN] + u[: 2 * HIDDEN])
            keep, reset = (gates[:HIDDEN] + 1) * np.float32(0.5), (gates[HIDDEN:] + 1) * np.float32(0.5)
            new = bend(x[2 * HIDDEN :] + reset * u[2 * HIDDEN :])
            if trace is not None:
                trace.append((h, gates, keep, reset, new, u[2 * HIDDEN :]))
            h = new + keep * (h - new)
            out.append(h)
        return out

    def gradients(self, data: np.ndarray, trace: list, wanted: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of the parameters, from those of the states, back through time."""
        states, back, every = np.zeros_like(self.states), np.zeros_like(wanted[0]), []
        for (h, gates, keep, reset, new, u), dh in zip(reversed(trace), reversed(wanted)):
            dh = dh + back
            dnew = dh * (1 - keep) * slope(new)
            dgates = np.concatenate([dh * (h - new), dnew * u]) * slope(gates) * np.float32(0.5)
            du = np.concatenate([dgates, dnew * reset])
            states += du @ h.T
            back = dh * keep + self.states.T @ du
            every.append(np.concatenate([dgates, dnew]))
        read, dx = data[::-1].ravel(), np.concatenate(every, axis=1)
        inputs = np.stack([np.bincount(read, row, minlength=256) for row in dx]).astype(np.float32)
        return [inputs, states]


class LanguageNetwork:
    """Labels every byte with the probabilities of ``classes`` languages."""

    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.readers = [Reader(rng), Reader(rng)]
        self.out = (rng.normal(size=(classes, 2 * HIDDEN)) * 0.1).astype(np.float32)
        self.bias = np.zeros((classes, 1), np.float32)

    def _read(self, data: np.ndarray, traces: tuple) -> np.ndarray:
        ahead, behind = (r.read(d, t) for r, d, t in zip(self.readers, (data, data[::-1]), traces))
        return np.stack([np.concatenate(both) for both in zip(ahead, behind[::-1])])

    def label(self, data: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (bytes, classes, stretches) for ``data`` (bytes, stretches), and states."""
        states = self._read(data.astype(np.intp), traces)
        p = np.exp(np.clip(self.out @ states + self.bias, -30, 30))
        return p / p.sum(axis=1, keepdims=True), states

    def train(self, groups: list[tuple[np.ndarray, np.ndarray]], seed: int = 1) -> None:
        """Fit to groups of equally long stretches and their languages, with Adam."""
        rng = np.random.default_rng(seed)
        parameters = [p for r in self.readers for p in (r.inputs, r.states)] + [self.out, self.bias]
        mean, power = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        share = np.array([rows.size for rows, _ in groups], float)
        for step in range(1, STEPS + 1):
            rows, labels = groups[rng.choice(len(groups), p=share / share.sum())]
            drawn = rng.integers(len(rows), size=BATCH)
            data, traces = rows[drawn].T.astype(np.intp), ([], [])
            error, states = self.label(data, traces)
            error[:, labels[drawn], np.arange(BATCH)] -= 1
            error /= data.size
            wanted = self.out.T @ error
            found = [*self.readers[0].gradients(data, traces[0], list(wanted[:, :HIDDEN])),
                     *self.readers[1].gradients(data[::-1], traces[1], list(wanted[::-1, HIDDEN:])),
                     np.tensordot(error, states, axes=([0, 2], [0, 2])), error.sum(axis=(0, 2))[:, None]]
            rate = RATE * (1 - step / (STEPS + 1))
            for p, g, m, v in zip(parameters, found, mean, power):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def stretches_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words ``data[starts[i]:ends[i]]`` in stretches: for each padded length the stretches as
    rows of bytes, the word of each and its own length. Padding is spaces."""
    counts = -(-(ends - starts) // STRETCH)
    owner = np.repeat(np.arange(len(starts)), counts)
    begin = starts[owner] + STRETCH * spans(np.zeros_like(counts), counts)
    lengths = np.minimum(STRETCH, ends[owner] - begin)
    padded = np.concatenate([lower_bytes(data), np.full(STRETCH, 32, np.uint8)])
    for size in range(PADDING, STRETCH + 1, PADDING):
        own = np.flatnonzero((lengths > size - PADDING) & (lengths <= size))
        for part in np.split(own, range(TOGETHER, len(own), TOGETHER)):
            rows = padded[begin[part][:, None] + np.arange(size)]
            yield np.where(np.arange(size) < lengths[part][:, None], rows, np.uint8(32)), owner[part], lengths[part]


class DocumentLabeller:
    """Mean probabilities of texts; keeps the labels of up to ``CACHED_WORDS`` distinct words."""

    def __init__(self, network: LanguageNetwork):
        self.network, self.classes = network, len(network.bias)
        self.known, self.sums = np.zeros(0, np.uint64), np.zeros((0, self.classes))

    def _word_sums(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probabilities summed over the bytes of each word."""
        total = np.zeros((len(starts), self.classes))
        for rows, owner, lengths in stretches_of(data, starts, ends):
            if len(rows):
                labels, _ = self.network.label(rows.T)
                labels *= (np.arange(rows.shape[1])[:, None] < lengths)[:, None]
                np.add.at(total, owner, labels.sum(axis=0).T)
        return total

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over the bytes of all words of each text; zero without words."""
        words = hash_words(data, offsets)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self.known, self.sums = self.known[:0], self.sums[:0]
        new = ~np.isin(hashes, self.known, assume_unique=True)
        known = np.concatenate([self.known, hashes[new]])
        order = np.argsort(known)
        sums = self._word_sums(data, words.starts[first[new]], words.ends[first[new]])
        self.known, self.sums = known[order], np.concatenate([self.sums, sums])[order]
        each = self.sums[np.searchsorted(self.known, hashes)]
        running = [np.concatenate([[0], np.cumsum(column[which])])[words.bounds] for column in each.T]
        total = np.diff(np.stack(running, axis=1), axis=0)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train_network(docs: DataFrame) -> tuple[list[str], LanguageNetwork | None]:
    """All languages present, and the network, learned from excerpts of documents outside the held-out fold."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~in_fold(*HELD_OUT))
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return [], None
    each = max(5, min(EXCERPTS, ALL_EXCERPTS // len(sizes)))
    shares = docs.sparkSession.createDataFrame([(r["lang"], min(1.0, each / r["count"])) for r in sizes], "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    excerpt = F.expr(f"substr(text, 1 + pmod(xxhash64(doc_id), greatest(length(text) - {EXCERPT}, 1)), {EXCERPT})")
    rows = sorted(map(tuple, known.join(broadcast_if_small(shares), "lang").where(drawn).select("lang", excerpt).collect()))
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return [], None
    texts = [text.encode() for _, text in rows]
    words = hash_words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    labels = np.repeat([languages.index(lang) for lang, _ in rows], np.diff(words.bounds))
    counts = np.bincount(labels, minlength=len(languages))
    order = np.argsort(labels, kind="stable")
    parts = [np.resize(part, counts.max()) for part in np.split(order, np.cumsum(counts)[:-1]) if len(part)]
    if not parts:
        return [], None
    even = np.concatenate(parts)  # every language equally often
    groups: dict[int, list] = {}
    for stretches, owner, _ in stretches_of(words.data, words.starts[even], words.ends[even]):
        if len(stretches):
            groups.setdefault(stretches.shape[1], []).append((stretches, labels[even][owner]))
    network = LanguageNetwork(len(languages))
    network.train([(np.concatenate([r for r, _ in g]), np.concatenate([o for _, o in g])) for g in groups.values()])
    return languages, network


def language_judge(docs: DataFrame) -> Callable[[], Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]]:
    """Learns from ``docs``; returns what makes a task's judge of text columns: languages, scores."""
    languages, network = train_network(docs)
    names = [*languages, UNDETERMINED]

    def make() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        labeller = DocumentLabeller(network) if network else None

        def judge(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            best, score = np.full(len(column), -1), np.zeros(len(column))
            for row, end, data, offsets in text_buffers(column) if labeller else ():
                p = labeller.probabilities(data, offsets)
                best[row:end], score[row:end] = p.argmax(axis=1), np.minimum(p.max(axis=1), 1)
            lettered = pc.match_substring_regex(column.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            return np.array(names, object)[np.where(lettered, best, -1)], np.where(lettered, score, 0.0)

        return judge

    return make


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1, its mean probability) for each
    row of ``docs``, from its whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, from which the network learns outside the
    held-out third; others are not read. Texts that are null or have no letter are ``und`` with
    score 0; so are all texts if no language is known.
    """
    make = language_judge(docs)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make()
        for batch in batches:
            best, score = judge(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), "text").mapInArrow(identify, SCHEMA)


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in a known language: not ``und``, and
    scored ``least_score`` or more."""
    make = language_judge(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make()
        for batch in batches:
            best, score = judge(batch.column("text"))
            yield batch.filter(pa.array((best != UNDETERMINED) & (score >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
