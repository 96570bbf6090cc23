"""Operators on documents, against plain versions and round trips. All texts are made up."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sheetqc.llm.context_mixing import SHORT, ContextMixer, OnlineWeights, add_counts, all_counts, by_context, runs_of, short_counts, shortened
from sheetqc.llm.decontamination import contaminated_documents, drop_contaminated
from sheetqc.llm.language_id import identify_languages, keep_identified, train_network
from sheetqc.llm.lm_score import score_documents
from sheetqc.llm.minhash import drop_near_duplicates, near_duplicates
from sheetqc.llm.packing import TOKENIZER_FILE, pack_documents
from sheetqc.llm.quality import score_quality
from sheetqc.llm.tokens import TextEncoder
from sheetqc.llm.toxicity import drop_toxic, score_toxicity

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("ra", "ne", "ti", "lo", "su")]
SCHEMA = "doc_id long, text string, lang string, score double, rep long, label string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 0.5, 7, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 80).split()
    near = [*base[:40], "other", *base[41:]]
    return [(9, " ".join(base)), (3, " ".join(near)), (12, " ".join(base).upper()), (4, None), (5, ""), (6, " \n\t"), (7, "two words"),
            (8, "Two\nWords"), (10, prose(2, 30_000)), (11, prose(3, 60)), (11, prose(3, 60)), (None, " ".join(base))]


def test_near_duplicates_of_odd_rows(spark, odd_texts):
    docs = frame(spark, odd_texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found == {9: (76, 3, False), 3: (76, 3, True), 12: (76, 3, False), 4: (0, 4, True), 5: (0, 5, True), 6: (0, 6, True), 7: (1, 7, True),
                     8: (1, 7, False), 10: (29996, 10, True), 11: (56, 11, True), None: (76, None, True)}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r[0] or 0) for r in left.select("doc_id").collect()) == [0, 3, 4, 5, 6, 7, 10, 11]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_whole_and_edited(spark):
    item = prose(5, 40).split()
    edited = [*item[:1], "changed", *item[2:]]
    noise = prose(6, 300)
    docs = frame(spark, [(1, f"{noise} {' '.join(item)} {noise}"), (2, f"{noise} {' '.join(edited)}"), (3, noise), (4, None), (5, " ".join(item[:34])), (6, " ".join(item[:20]))])
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = contaminated_documents(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (5, 1)]
    assert next(r for r in found if r["doc_id"] == 1)["first_word"] == 300
    assert sorted(r[0] for r in drop_contaminated(docs, items).select("doc_id").collect()) == [3, 4, 6]
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_they_are(spark):
    docs = frame(spark, [(1, "One two\nTHREE one two three"), (2, "one two four three"), (3, "one two"), (4, None), (5, f"{prose(6, 400)} one two three {prose(7, 9)}")])
    items = spark.createDataFrame([(7, "one two three"), (8, "one TWO three"), (9, "four")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["similarity"], r["first_word"], r["n_words"]) for r in contaminated_documents(docs, items).collect()}
    assert found == {(1, 7, 1.0, 0, 3), (1, 8, 1.0, 0, 3), (2, 9, 1.0, 2, 1), (5, 7, 1.0, 400, 3), (5, 8, 1.0, 400, 3)}


def test_windows_equal_brute_force(spark):
    rng = random.Random(12)
    items = [(i, prose(100 + i, rng.randint(5, 60))) for i in range(12)]
    texts = []
    for i in range(60):
        own = items[i % 12][1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            own[rng.randrange(len(own))] = "edited"
        texts.append((i, f"{prose(500 + i, rng.randint(0, 80))} {' '.join(own)} {prose(900 + i, rng.randint(0, 80))}"))
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}

    def bag_of(some):
        return Counter(tuple(some[k : k + 5]) for k in range(len(some) - 4))

    expected = set()
    for doc_id, text in texts:
        own = words(text)
        for item_id, item in items:
            wanted, size = bag_of(words(item)), len(words(item))
            windows = (bag_of(own[k : k + size]) for k in range(len(own) - size + 1))
            if any(sum((w & wanted).values()) >= 0.75 * sum((w | wanted).values()) for w in windows):
                expected.add((doc_id, item_id))
    assert found <= expected and len(found) >= 0.95 * len(expected) > 0


def test_packed_pieces_cover_every_token_once(spark, odd_texts):
    texts = [(i, t) for i, t in odd_texts if i not in (11, None)] + [(20 + i, prose(i, 150 * i)) for i in range(1, 12)]
    rows = pack_documents(frame(spark, texts).repartition(3), TOKENIZER).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in texts:
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())


def test_word_ids_equal_those_of_the_tokenizer():
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCÉèßñüΣσİ0123456789'!?.,-_$%́ ​中文가😀\x00\x1f"
    texts = ["".join(rng.choices(letters + " \n", k=rng.randint(1, 60))) for _ in range(3000)] + ["it's a <|endoftext|> b", "don't we'll"]
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    plain, found = Tokenizer.from_str(definition), []
    for _, ids, bounds in TextEncoder(definition).encode(pa.array(texts)):
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_base_scores_equal_plain_counts(spark, odd_texts):
    texts = [(i, t) for i, t in odd_texts if i not in (10, 11, None)] + [(20 + i, prose(i, 50)) for i in range(40)]
    tokens = {i: [*words(t), None] for i, t in texts}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total = sum(counts.values())
    for r in score_documents(frame(spark, texts)).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert r["score"] < 0


def test_scores_depend_on_the_order_of_words(spark):
    phrase = prose(7, 12).split()
    texts = [(i, " ".join(phrase)) for i in range(1, 60)] + [(100 + i, prose(i, 40)) for i in range(60)]
    rows = score_documents(frame(spark, [*texts, (900, " ".join(phrase)), (901, " ".join(reversed(phrase))), (902, None)])).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) + 3
    assert found[900]["base_score"] == pytest.approx(found[901]["base_score"])
    assert found[900]["score"] > found[901]["score"] + 5
    assert score_documents(frame(spark, texts).limit(0)).count() == 0


def test_contexts_are_counted_apart_and_priced_as_a_distribution():
    texts = [prose(i, 2000).encode() for i in range(3)]
    runs = np.concatenate([r for r, _ in runs_of(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))])
    plain = Counter(t[max(0, i - 6) : i + 1].rjust(7, b"\xff") for text in texts for t in [text + b"\xff"] for i in range(len(t)))
    distinct, counts = add_counts(runs, np.ones(len(runs), np.int64))
    assert len(distinct) == len(plain) and sorted(counts) == sorted(plain.values())
    context = distinct[:1] >> np.uint64(8) << np.uint64(8)
    every = np.concatenate([distinct, context + np.arange(256, dtype=np.uint64)])
    every, counts = add_counts(every, np.concatenate([counts, np.zeros(256, np.int64)]))
    short = short_counts(*add_counts(shortened(every, SHORT), counts))
    tables = all_counts(every, counts, short)
    reader = OnlineWeights()
    reader.read(every, counts, tables)
    mixer = ContextMixer(*reader.found())
    prices = mixer.log10_probability(every, tables)
    # Priced slice by slice, the same runs cost the same.
    slices = list(by_context(every, 500))
    apart = [mixer.log10_probability(every[own], all_counts(every[own], counts[own], short)) for own in slices]
    assert len(slices) > 3 and np.allclose(np.concatenate(apart), prices)
    assert (10 ** prices[every >> np.uint64(8) == context >> np.uint64(8)]).sum() == pytest.approx(1, abs=1e-3)


def test_classifiers_on_held_out_documents(spark):
    toxic = lambda i: i % 4 == 0
    texts = [(i, prose(i, 60) + (" slurword badword" if toxic(i) else "") + ("!! !!" * 30 if i % 3 == 0 else "")) for i in range(400)]
    docs = frame(spark, [*texts, (1000, None), (1001, ""), (None, "x")])
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(toxic(i))) for i, _ in texts] + [(1000, None, None)], "doc_id long, quality int, toxic int")
    for score, right in ((score_toxicity, toxic), (score_quality, lambda i: i % 3 != 0)):
        rows = score(docs, labels).collect()
        assert len(rows) == 403 and all(0 <= r["score"] <= 1 for r in rows)
        held = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
        assert sum(r["predicted"] == right(r["doc_id"]) for r in held) > 0.95 * len(held) > 0
        assert score(docs, labels.limit(0)).where("score != 0.5").count() == 0
    assert drop_toxic(docs, labels).columns == docs.columns


def test_every_language_is_learned(spark):
    rows = [(i, f"{chr(0x4E00 + i % 201)} text", f"l{i % 201}", 0.5, 7, "x") for i in range(201 * 6)]
    languages, network = train_network(spark.createDataFrame(rows, SCHEMA))
    assert set(languages) == {lang for i, _, lang, *_ in rows if zlib.crc32(str(i).encode()) % 3 != 1} and len(network.bias) == len(languages) >= 200


def test_languages_of_held_out_documents(spark):
    kinds = {"aa": ["kra", "plo", "stri", "vek"], "bb": ["ñao", "éui", "aió", "oue"]}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(kinds[lang], k=3)) for k in range(30)), lang, 0.5, 7, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "aa", 0.5, 7, "x"), (501, "12 34 !", None, 0.5, 7, "x")], SCHEMA)
    found = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, *_ in rows)
    assert found[500]["lang_pred"] == found[501]["lang_pred"] == "und"
    assert keep_identified(docs).count() == len(rows)
