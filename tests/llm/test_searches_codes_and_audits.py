"""Nearest vectors, vector codes and filter audits against plain versions. All rows are made up."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from sheetqc.llm import nearest, text_tries
from sheetqc.llm.filter_audit import audit_filters
from sheetqc.llm.nearest import CellTree, UpperTree, chi_square_quantile, nearest_vectors, project
from sheetqc.llm.text_tries import TextTrie, flag_copies, with_prefixes
from sheetqc.llm.vector_codes import ENTRIES, PARTS, compress_vectors, nearest_entries

VECTORS = "vec_id long, embedding array<float>, label int, score double, code string"


def frame(spark, rows):
    """Vectors with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, 0.5, "x") for i, v, label in rows], VECTORS)


def odd_vectors(width):
    nan, inf = float("nan"), float("inf")
    return [(9000, None, 1), (9001, [0.0] * width, 1), (9002, [nan] * width, 1), (9003, [None] * width, None), (9004, [], 1), (9005, [inf] * width, 1)]


def brute_force(rows, queries, k):
    ids = np.array([i for i, *_ in rows])
    unit = np.array([v for _, v, _ in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for q in queries:
        cosine = unit @ unit[list(ids).index(q)]
        others = [(round(-c, 12), i) for c, i in zip(cosine, ids) if i != q]
        out[q] = sorted(others)[:k]
    return out


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 128)  # so that a small table has several cells
    monkeypatch.setattr(nearest, "QUERY_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.4).tolist(), 1) for i in range(1500)]
    rows += [(3000 + i, rows[50][1], 1) for i in range(300)]  # many copies of a vector that is asked for
    table = frame(spark, [*rows, *odd_vectors(16), (9050, None, 1), (9100, [1.0, 2.0], 1)])
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (round(-r["score"], 12), r["vec_id"])
    expected = brute_force(rows, [i for i, *_ in rows if i % 50 == 0], 5)
    assert set(found) == set(expected) and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    hits = sum(len({i for _, i in found[q].values()} & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)
    assert [found[50][r] for r in range(1, 6)] == expected[50]  # its copies, smallest ids first
    assert nearest_vectors(table.limit(0), table).count() == 0 and nearest_vectors(table, table.limit(0)).count() == 0


def test_few_vectors_are_all_found(spark):
    table = frame(spark, [(0, [1.0, 0.0], 1), (7, [0.0, 1.0], 1), (3, [-1.0, 0.0], 1), (None, [1.0, 1.0], 1), (4, [2.0, 0.0], 1)])
    rows = nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in rows] == [(0, 1, 4, 1.0), (0, 2, 7, 0.0), (0, 3, 3, -1.0)]


def test_search_stops_by_the_chi_square_test():
    assert chi_square_quantile(0.95, 2) == pytest.approx(-2 * np.log(0.05))
    rows = np.random.default_rng(1).normal(size=(4000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tree, points = CellTree(rows), project(rows)
    assert sorted(np.concatenate(tree.leaves)) == list(range(4000))
    found, cosines = tree.search(rows[7], points[7], 3, -np.inf)
    assert found[0] == 7 and list(cosines) == sorted(cosines, reverse=True)
    upper = UpperTree(points, 4)
    cells = upper.cells(points)
    assert np.bincount(cells, minlength=16).min() > 100
    near = ((points - points[7]) ** 2).sum(axis=1) < 5
    assert set(cells[near]) <= set(upper.within(points[7], 5))


def plain_codes(rows, rounds=4):
    """The same rounds written out with Python's whole numbers."""
    rows = sorted((i, [int(np.floor(1024 * np.float64(np.float32(x)))) for x in v], label) for i, v, label in rows)
    size = len(rows[0][1]) // 4
    parts = [[tuple(v[p * size : (p + 1) * size]) for _, v, _ in rows] for p in range(4)]
    books = [part[:256] for part in parts]

    def nearest_of(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            at = [nearest_of(x, books[p])[1] for x in parts[p]]
            members = {e: [x for x, a in zip(parts[p], at) if a == e] for e in set(at)}
            books[p] = [tuple(sum(c) // len(members[e]) for c in zip(*members[e])) if e in members else old for e, old in enumerate(books[p])]
    found = [[nearest_of(parts[p][i], books[p]) for p in range(4)] for i in range(len(rows))]
    sha = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = [sum(far for far, _ in f) for f in found]
    by_label = {label: sum(e for e, (*_, own) in zip(errors, rows) if own == label) for _, _, label in rows}
    return {i: ("".join(f"{at:02x}" for _, at in f), e, by_label[label], sha) for f, e, (i, _, label) in zip(found, errors, rows)}


@pytest.mark.parametrize("n", [40, 420])
def test_vector_codes_equal_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    rows = [(int(i), (rng.normal(size=8) * (1 + i % 3)).tolist(), None if i % 7 == 0 else int(i % 4)) for i in rng.permutation(n)]
    rows += [(1000 + i, rows[0][1], 2) for i in range(n // 3)]  # a vector on a quarter of all rows
    found = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in compress_vectors(frame(spark, rows).repartition(5)).collect()}
    assert found == plain_codes(rows)


def test_vector_codes_of_odd_rows(spark):
    big = [3e38] * 8
    rows = [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (None, [0.25] * 8, None), (2, big, 1), (3, [1.0] * 6, 1), *odd_vectors(8)]
    found = compress_vectors(frame(spark, rows)).collect()
    assert sorted((r["vec_id"] or 0) for r in found) == [0, 1, 1, 2, 3, 9001, 9004]
    assert len({r["codebooks_sha256"] for r in found}) == 3 and all(len(r["code"]) == 2 * PARTS for r in found)
    assert compress_vectors(frame(spark, rows).limit(0)).count() == 0


def test_nearest_entries_of_large_numbers():
    rng = np.random.default_rng(2)
    small, entries = rng.integers(-3000, 3000, (50, 4)), rng.integers(-3000, 3000, (ENTRIES, 4))
    at, far = nearest_entries(small, entries)
    wide, wide_far = nearest_entries(small << 15, entries << 15)
    assert (at == wide).all() and (far << 30 == wide_far).all()


def test_trie_holds_the_smallest_id_of_each_text():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 7))).encode() for _ in range(600)]
    trie, lowest = TextTrie(), {}
    ids = rng.sample(range(10_000), len(texts))
    numbers = []
    for text, i in zip(texts, ids):
        number, copied = trie.insert(text, i)
        assert copied == (text in lowest and lowest[text] < i)
        lowest[text] = min(i, lowest.get(text, i))
        numbers.append(number)
    assert len(set(zip(numbers, texts))) == len(set(texts)) == trie.texts
    assert all(trie.smallest_ids()[n] == lowest[t] for n, t in zip(numbers, texts))


def test_prefixes_grow_where_texts_begin_alike(spark):
    same = "the same long beginning of many texts, "
    texts = [f"{same}{i}" for i in range(200)] + ["x" * 9000] * 3 + ["", "other"]
    rows = with_prefixes(spark.createDataFrame([(t,) for t in texts], "text string"), 2000).collect()
    assert len(rows) == len(texts) and all(r["text"].startswith(r["prefix"]) for r in rows)
    by_prefix = {}
    for r in rows:
        by_prefix.setdefault(r["prefix"], set()).add(r["text"])
    assert all(len(t) == 1 or sum(map(len, t)) <= 2000 for t in by_prefix.values())


def plain_audit(docs, labels):
    """Every order applied filter by filter."""
    lowest = {}
    for i, text, _ in docs:
        if i is not None:
            lowest[text or ""] = min(i, lowest.get(text or "", i))

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and lowest[text] < i}

    rows = [(source or "", fails(i, text), labels.get(i, (None, None))) for i, text, source in docs]
    out, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if r[1][letter]]
                left = [r for r in left if not r[1][letter]]
                alone = sum(r[1][letter] and sum(r[1].values()) == 1 for r in rows if r[0] == part)
                out[part, "".join(order), step] = [len(left), len(removed), sum(r[1][letter] for r in gone), alone, sum(r[2][0] == 1 for r in removed), sum(r[2][1] == 1 for r in removed)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(removed)
                gone += removed
    return {(*key, *values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_filter_audit_equals_every_order_applied(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "RANGE_BYTES", 20_000)
    rng = random.Random(8)
    words = [f"word{i}" for i in range(400)]
    kinds = [lambda: " ".join(rng.choices(words, k=250)), lambda: " ".join(rng.choices(words[:9], k=250)), lambda: " ".join(rng.choices(words, k=20)).upper(),
             lambda: "a\tb  c $ é", lambda: " ".join(rng.choices(words, k=230)) + " #", lambda: None, lambda: ""]
    docs = [(i, rng.choice(kinds)(), rng.choice(["web", "web", "books", None, ""])) for i in range(300)]
    docs += [(rng.randint(301, 900), docs[3][1], "web") for _ in range(150)] + [(1000, "y " * 60_000, "books"), (None, docs[3][1], "web"), (None, None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 900, 2)}
    table = spark.createDataFrame([(i, t, s, 1, "x", 2) for i, t, s in docs], "doc_id long, text string, source string, mask int, part string, good int").repartition(6)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in audit_filters(table, marks, "source").collect()}
    assert found == plain_audit(docs, labels)
    assert audit_filters(table.limit(0), marks, "source").count() == 0
    assert flag_copies(table.select("doc_id", "text"), "doc_id", "text", 5000).where("copied").count() == sum(
        i is not None and i > min(j for j, u, _ in docs if j is not None and (u or "") == (t or "")) for i, t, _ in docs)
