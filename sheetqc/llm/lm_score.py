"""Scores documents by a language model that mixes contexts bit by bit.

The model (``context_mixing``) reads whole texts, so a word's probability depends on what stands
before it. Texts are dealt out in chunks. Each chunk sends its distinct runs of bytes, with their counts,
to the parts that hold all runs of the same contexts. A part learns its mixing weights as it reads, prices its
runs and sends the prices back. Counts come from all training documents, and no table of them has
to fit into one task.

The base score prices words by their counts alone. Words so frequent that few can exist are
broadcast; the others are looked up by a join, in which no key has many rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.llm import context_mixing as cm
from sheetqc.llm.labels import in_fold
from sheetqc.llm.tables import settled
from sheetqc.llm.words import hash_words, text_buffers

HELD_OUT = (10, 0)
CHUNK_BYTES = 8 << 20  # of text, about
FREQUENT = 1 << 19  # a word with this share of all tokens or more is frequent, so there are no more of them
BUFFERED_WORDS = 1_000_000
SLICE_BYTES, BUFFERED_RUNS = 1 << 20, 1 << 20  # of text read at once, and runs held apart
UNSEEN = 0.1  # count added to every token in the base score


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, occurrences, occurrences in training) of the distinct words of a task."""
    known, counts = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), *map(pa.array, np.ascontiguousarray(counts.T))], ["hash", "n", "c"])

    for batch in batches:
        for row, end, data, offsets in text_buffers(batch.column(1)):
            words = hash_words(data, offsets)
            held = np.repeat(batch.column(0).slice(row, end - row).to_numpy(zero_copy_only=False), np.diff(words.bounds))
            hashes, which = np.unique(words.hashes, return_inverse=True)
            n = np.stack([np.bincount(which, minlength=len(hashes)), np.bincount(which[~held.astype(bool)], minlength=len(hashes))], axis=1)
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            old = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            counts[at[old]] += n[old]
            known = np.concatenate([known, hashes[~old]])
            order = np.argsort(known)
            known, counts = known[order], np.concatenate([counts, n[~old]])[order]
            if len(known) > BUFFERED_WORDS:
                yield found()
                known, counts = known[:0], counts[:0]
    yield found()


def _chunk_runs(texts: pa.ChunkedArray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of some texts in order, and how often each occurs in training."""
    runs, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, end, data, offsets in text_buffers(texts, SLICE_BYTES):
        out = np.repeat(held[row:end], np.diff(offsets) + 1)
        for own, done in cm.runs_of(data, offsets):
            kept = ~out[done : done + len(own)]
            for some, weight in ((own[kept], 1), (own[~kept], 0)):
                distinct, n = np.unique(some, return_counts=True)
                runs.append(distinct)
                counts.append((n * weight).astype(np.int64))
            if sum(map(len, runs[1:])) > BUFFERED_RUNS:  # what comes again is added up early, so that little is held
                merged = cm.add_counts(np.concatenate(runs), np.concatenate(counts))
                runs, counts = [merged[0]], [merged[1]]
    return cm.add_counts(np.concatenate(runs), np.concatenate(counts))


def _piece(runs: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The runs that a chunk sent to a part, in order, and their counts."""
    return np.cumsum(cm.from_planes(runs.as_py(), np.uint64), dtype=np.uint64), cm.from_planes(counts.as_py(), np.uint32).astype(np.int64)


def _short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, n) of the runs with short contexts, added up for each batch of pieces."""
    for batch in batches:
        found = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for piece in zip(*batch.columns):
            runs, counts = _piece(*piece)
            found = cm.add_counts(*(np.concatenate(x) for x in zip(found, cm.add_counts(cm.shortened(runs, cm.SHORT), counts))))
        yield pa.RecordBatch.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1])], ["run", "n"])


def run_prices(docs: DataFrame, chunks: int) -> DataFrame:
    """(chunk, part, prices): log10 probabilities of the distinct runs of each chunk of ``docs``
    (``chunk``, ``held_out``, ``text``), in order within each of the parts they belong to."""
    parts = chunks + 32

    def send(table: pa.Table) -> pa.Table:
        runs, counts = _chunk_runs(table["text"], table["held_out"].to_numpy().astype(bool))
        part = cm.parts_of(runs, parts)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        own = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        filled = [i for i in range(parts) if len(own[i])]
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(filled), pa.int64()), "part": pa.array(filled, pa.int64()),
            "runs": pa.array([cm.to_planes(np.diff(runs[own[i]], prepend=np.uint64(0))) for i in filled], pa.binary()),
            "counts": pa.array([cm.to_planes(counts[own[i]].astype(np.uint32)) for i in filled], pa.binary())})

    sent = docs.groupBy("chunk").applyInArrow(send, "chunk long, part long, runs binary, counts binary")
    held = settled(sent, "byte-runs")
    table = held.select("runs", "counts").mapInArrow(_short_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow().sort_by("run")
    short = cm.short_counts(table["run"].to_numpy().view(np.uint64), table["n"].to_numpy())

    def price(table: pa.Table) -> pa.Table:
        pieces = [_piece(*piece) for piece in zip(table["runs"], table["counts"])]
        runs, counts = cm.add_counts(*(np.concatenate(x) for x in zip(*pieces)))
        reader, prices = cm.OnlineWeights(), []
        for own in cm.by_context(runs):
            reader.read(runs[own], counts[own], cm.all_counts(runs[own], counts[own], short))
        mixer = cm.ContextMixer(*reader.found())
        for own in cm.by_context(runs):
            prices.append(mixer.log10_probability(runs[own], cm.all_counts(runs[own], counts[own], short)))
        prices = np.concatenate(prices)
        return pa.table({"chunk": table["chunk"], "part": table["part"], "prices": pa.array([cm.to_planes(prices[np.searchsorted(runs, own)]) for own, _ in pieces], pa.binary())})

    return held.groupBy("part").applyInArrow(price, "chunk long, part long, prices binary")


def score_documents(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``held_out``; ``n_tokens``, its words and
    end; ``n_known`` of them seen in training; ``train_tokens``; ``base_score``, the log10
    probability by smoothed token counts; ``score``, that of its bytes and end by the
    context-mixing model; and ``bits_per_byte`` of the latter.

    Null and empty texts are one end. Rows that repeat a ``doc_id``, or have none, are scored each;
    those without one belong to training. Other columns are not read.
    """
    docs = docs.select("doc_id", in_fold(*HELD_OUT).alias("held_out"), "text")
    words = docs.select("held_out", "text").mapInArrow(_count_words, "hash long, n long, c long")
    words = settled(words.groupBy("hash").agg(F.sum("n").alias("n"), F.sum("c").alias("c")), "words")
    texts, size = docs.agg(F.count(F.when(~F.col("held_out"), 1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    every, tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    space = tokens + UNSEEN * (distinct + 1)
    priced = words.select("hash", "n", (F.col("c") > 0).cast("long").alias("known"), F.log10((F.col("c") + UNSEEN) / F.lit(float(space))).alias("base"))
    frequent = priced.where(F.col("n") >= max(1, every / FREQUENT)).drop("n").toArrow().sort_by("hash")
    common, values = frequent["hash"].to_numpy(), np.stack([frequent[c].to_numpy() for c in ("known", "base")]).astype(float)

    chunks = 1 + size // CHUNK_BYTES
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    prices = run_prices(docs.select("chunk", "held_out", "text"), chunks)

    def score(table: pa.Table, prices: pa.Table) -> pa.Table:
        runs, _ = _chunk_runs(table["text"], np.zeros(len(table), bool))
        order = np.argsort(cm.parts_of(runs, chunks + 32), kind="stable")
        own = np.empty(len(runs), np.float32)
        own[order] = np.concatenate([cm.from_planes(p.as_py(), np.float32) for p in prices.sort_by("part")["prices"]])
        price, out, first = cm.PriceList(runs, own), [], table["chunk"][0].as_py() << 40
        for row, end, data, offsets in text_buffers(table["text"], SLICE_BYTES):
            costs = np.concatenate([price(some) for some, _ in cm.runs_of(data, offsets)])
            cost = np.add.reduceat(costs, offsets[:-1] + np.arange(end - row), dtype=float)
            found = hash_words(data, offsets)
            hashes = found.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
            hit = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
            owner = np.repeat(np.arange(end - row), np.diff(found.bounds))
            known, base = (np.bincount(owner[hit], v[at[hit]], end - row) for v in values)
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~hit)])[found.bounds], pa.int32()), pa.array(hashes[~hit]))
            rows = table.slice(row, end - row)
            out.append(pa.table({
                "row": np.arange(first + row, first + end), "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_words": np.diff(found.bounds),
                "n_bytes": np.diff(offsets), "known": known.astype(np.int64), "base": base, "score": cost, "rest": rest}))
        return pa.concat_tables(out)

    columns = "row long, doc_id long, held_out boolean, n_words long, n_bytes long, known long, base double, score double, rest array<long>"
    rows = settled(docs.groupBy("chunk").cogroup(prices.groupBy("chunk")).applyInArrow(score, columns), "document-words")
    rare = rows.select("row", F.explode("rest").alias("hash")).join(priced.drop("n"), "hash")
    rare = rare.groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base")])
    full = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base")}
    return rows.drop("rest").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (full["known"] + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (full["base"] + float(np.log10((texts + UNSEEN) / space))).alias("base_score"),
        "score", (-F.col("score") / np.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
