"""Mistyped ids, drafted catalogues and resubmissions against brute force. All rows are made up here."""

import random

import pytest

from sheetqc.operators.cleaning import clean
from sheetqc.operators.profile import column_counts, proposed_columns
from sheetqc.operators.resubmissions import similar_rows
from sheetqc.operators.typing_errors import ids_within_one_edit, suggest_parents
from sheetqc.plans.checks import propose_catalogue

from .helpers import one_column, sheet


def edits(a, b):
    """Insertions, deletions and replacements between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_no_id_within_one_edit_is_overlooked(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abAé_1", k=rng.randint(1, 5))) for _ in range(300)]
    parents, children = texts[:120] + [None], texts[120:] + ["far away", "", None, texts[0], texts[125]]
    found = suggest_parents(one_column(spark, [c or None for c in children], "id"), one_column(spark, parents, "id"), "id")
    got = {r["_row"]: (r["edits"], r["candidates"]) for r in found.collect()}
    expected = {}
    for row, child in enumerate(children, 1):
        if child and child not in parents:
            by_edits = sorted((edits(child.lower(), p.lower()), p) for p in set(parents) - {None})
            if by_edits[0][0] <= 1:
                expected[row] = (by_edits[0][0], sorted(p for n, p in by_edits if n == by_edits[0][0]))
    assert got == expected and {e for e, _ in got.values()} == {0, 1}


def test_drafted_types_and_requirements(spark):
    columns = {
        "flag": ["1", "0", "true", "no"] + ["1"] * 36, "count": ["12", "+3"] * 18 + ["x"] * 4, "ph": ["7.1", "8"] * 20, "day": ["2021-01-01"] * 35 + [None] * 5,
        "few": ["2021-01-01"] * 36 + ["NA"] * 4, "span": ["1-2"] * 40, "page": ["https://x.org/a"] * 37 + ["token"] * 3, "terms": ["a; b"] * 4 + ["a"] * 36,
        "words": ["a, b"] * 40, "mixed": ["12"] * 35 + ["x"] * 5, "none": [None] * 40}
    raw = sheet(spark, list(columns), list(zip(*columns.values())))
    got = {r["column"]: (r["data_type"], r["nullable"]) for r in proposed_columns(column_counts(clean(raw))).collect()}
    assert got == {"flag": ("xsd:boolean", False), "count": ("xsd:integer", False), "ph": ("xsd:float", False), "day": ("xsd:date", True), "few": ("xsd:date", False),
                   "span": ("range", False), "page": ("xsd:anyuri", False), "terms": ("xsd:list", False), "words": ("xsd:string", False), "mixed": ("xsd:string", False), "none": (None, True)}
    assert {(r["data_type"], r["nullable"]) for r in proposed_columns(column_counts(clean(raw.limit(0)))).collect()} == {(None, False)}


def test_drafts_recover_the_declared_types(spark, data_root):
    drafts = propose_catalogue(spark, f"{data_root}/sf0.01").where("declared_type is not null and data_type is not null").collect()
    typed = [r for r in drafts if r["declared_type"] in ("xsd:date", "xsd:datetime", "range")]
    assert typed and sum(r["data_type"] == r["declared_type"] for r in typed) >= 0.7 * len(typed)


@pytest.mark.parametrize("percent", [80, 90])
def test_no_similar_row_is_overlooked(spark, percent):
    rng = random.Random(percent)
    names = [f"c{i}" for i in range(12)]
    rows = []
    for _ in range(60):
        base = [rng.choice([None, "x", "y", str(rng.randint(0, 9))]) for _ in names]
        for _ in range(4):
            rows.append((rng.choice(["a", "b", "c", None]), *[rng.choice([None, "new"]) if rng.random() < 0.06 else c for c in base]))
    rows += [("a", "x", *[None] * 11), ("b", "x", *[None] * 11), ("b", *[None] * 12), ("a", "x", "y", *[None] * 10), (None, "x", "y", *[None] * 10)]
    found = {tuple(r) for r in similar_rows(sheet(spark, ["id", *names], rows), "id", percent).select("row_a", "row_b", "n_shared", "n_cells").collect()}
    expected = set()
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[i + 1 :], i + 1):
            one, two = ({(c, v) for c, v in enumerate(r[1:]) if v is not None} for r in (a, b))
            if a[0] != b[0] and one & two and 100 * len(one & two) >= percent * len(one | two):
                expected.add((i + 1, j + 1, len(one & two), len(one | two)))
    assert found == expected and len(found) > 50


def test_a_threshold_that_rows_could_slip_under_is_refused(spark):
    with pytest.raises(ValueError, match="percent"):
        similar_rows(sheet(spark, ["id", "x"], [("a", "1")]), "id", 75)


def test_multiplied_rows_are_never_sent_to_all_tasks(spark):
    ids = one_column(spark, ["sample_1", "sample_2"], "id").select("id")
    rows = sheet(spark, ["id", "x", "y"], [("a", "1", "2"), ("b", "1", "2")])
    for found in (ids_within_one_edit(ids, ids, "id"), similar_rows(rows, "id")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
