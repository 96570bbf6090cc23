import glob
import gzip

from pyspark.sql import functions as F

from sheetqc.operators.repairs import apply_repairs, changed_cells
from sheetqc.plans.exchange import round_trip_differences
from sheetqc.plans.upsert import CuratedTable, changed_cell_count
from sheetqc.sources.csv import gather_sites, ingest_sheet, write_sheet_csv

from .helpers import sheet

V_SCHEMA = ("diagnosis string, table string, column string, row long, value string, extended_diagnosis string, "
            "repair string, _site string, rule_seq int")


def _violations(spark, rows):
    return spark.createDataFrame([("d", t, c, r, None, None, rep, "S1", seq) for t, c, r, rep, seq in rows], V_SCHEMA)


def test_latest_rule_wins_and_shape_is_kept(spark):
    df = sheet(spark, ["a", "b"], [("x", "y"), ("p", "q")])
    v = _violations(spark, [
        ("ws", "a", 1, "first", 1), ("ws", "a", 1, "later", 5), ("ws", "a", 1, None, 9),
        ("ws", "b", 2, "B", 0), ("ws", "zz", 1, "absent column", 3), ("ws", "a", 7, "absent row", 3),
        ("wm", "a", 1, "other table", 3),
    ])
    out = {r["_row"]: (r["a"], r["b"]) for r in apply_repairs(df, v, "ws").collect()}
    assert out == {1: ("later", "y"), 2: ("p", "B")}
    assert sorted(apply_repairs(df, v, "ws").columns) == sorted(df.columns)
    cells = sorted((r["_row"], r["column"], r["old_value"], r["new_value"]) for r in changed_cells(df, v, "ws").collect())
    assert cells == [(1, "a", "x", "later"), (2, "b", "q", "B")]


def test_repairs_stay_in_their_site(spark):
    df = sheet(spark, ["a"], [("x",)]).unionByName(sheet(spark, ["a"], [("y",)], site="S2"))
    v = _violations(spark, [("ws", "a", 1, "mended", 1)])
    assert sorted((r["_site"], r["a"]) for r in apply_repairs(df, v, "ws").collect()) == [("S1", "mended"), ("S2", "y")]
    assert [r["old_value"] for r in changed_cells(df, v, "ws").collect()] == ["x"]


def test_merges_stay_in_their_site(spark, out_dir):
    table = CuratedTable(spark, f"{out_dir}/sites")
    table.merge(sheet(spark, ["a"], [("x",)]).unionByName(sheet(spark, ["a"], [("y",)], site="S2")))
    table.merge(sheet(spark, ["a"], [("z",)], site="S2"))
    assert sorted((r["_site"], r["a"]) for r in table.current().collect()) == [("S1", "x"), ("S2", "z")]


def test_csv_round_trip_keeps_cells_and_order(spark, out_dir):
    # Awkward cells made up for the test: quotes, separators, newlines, edge spaces, empty and null.
    rows = [('say "hi", twice', "a\nb"), ("  padded ", ""), (None, "x,y;z"), ("tab\there", '"')]
    df = sheet(spark, ["c1", "c2"], rows * 30)
    got = round_trip_differences(df, f"{out_dir}/rt").first()
    assert (got["rows"], got["differing_rows"]) == (120, 0)


def test_landing_numbers_records_per_file(spark, out_dir):
    cols = ["c", "d"]
    df = sheet(spark, cols, [("a", "1"), ("", ""), ("multi\nline", None)], site="S1").unionByName(
        sheet(spark, cols, [("b", "2")], site="S2", start=10))
    write_sheet_csv(df, f"{out_dir}/csv", cols, one_file_per_site=True)
    landed = sorted((r["_site"], r["_row"], r["c"], r["d"]) for r in ingest_sheet(spark, f"{out_dir}/csv", cols).collect())
    assert landed == [("S1", 1, "a", "1"), ("S1", 2, "", ""), ("S1", 3, "multi\nline", ""), ("S2", 1, "b", "2")]


def test_rows_of_a_site_are_gathered_whole(spark):
    # Cells and sites made up for the test, some of them null.
    rows = [(None if i % 7 == 0 else f"S{i % 7}", i, None if i % 5 == 0 else f"multi\nline {i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "_site string, _row long, c string").repartition(5)
    gathered = gather_sites(df)
    assert gathered.schema == df.schema
    found = gathered.withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r["_row"], r["_site"], r["c"]) for r in found) == sorted((i, s, c) for s, i, c in rows)
    assert len({(r["_site"], r["part"]) for r in found}) == 7


def test_a_site_is_one_gzipped_file_in_row_order(spark, out_dir):
    df = sheet(spark, ["c"], [(f"cell {i}",) for i in range(300)]).repartition(6, "c")
    write_sheet_csv(df, f"{out_dir}/csv", ["c"], one_file_per_site=True)
    [file] = glob.glob(f"{out_dir}/csv/_site=S1/*.csv*")
    with gzip.open(file, "rt") as lines:
        assert lines.read().splitlines() == ["c", *(f"cell {i}" for i in range(300))]


def test_upsert_replaces_inserts_and_is_idempotent(spark, out_dir):
    table = CuratedTable(spark, f"{out_dir}/curated")
    table.merge(sheet(spark, ["c"], [("a",), ("b",)]))
    batch = sheet(spark, ["c"], [("B",), ("c",)], start=2)
    table.merge(batch)
    once = sorted((r["_row"], r["c"]) for r in table.current().collect())
    table.merge(batch)
    twice = sorted((r["_row"], r["c"]) for r in table.current().collect())
    assert once == twice == [(1, "a"), (2, "B"), (3, "c")]
    counts = changed_cell_count(sheet(spark, ["c"], [("a",), ("b",), ("c",)]), table.current()).first()
    assert (counts["rows"], counts["changed_cells"]) == (3, 1)


def test_merges_replace_only_files_with_addressed_rows(spark, out_dir):
    table = CuratedTable(spark, f"{out_dir}/by_file")
    table.merge(sheet(spark, ["c"], [("a",), ("b",)]).coalesce(1))
    first = set(table.files())
    late = sheet(spark, ["c"], [("x",), ("y",)], start=10).coalesce(1)
    table.merge(late)
    second = set(table.files()) - first
    table.merge(late)
    assert first <= set(table.files()) and not second & set(table.files())
    table.merge(sheet(spark, ["c", "d"], [("B", "new")], start=2))
    assert not first & set(table.files())
    assert sorted((r["_row"], r["c"], r["d"]) for r in table.current().collect()) == [
        (1, "a", None), (2, "B", "new"), (10, "x", None), (11, "y", None)]


def test_changed_cells_are_counted_where_rows_or_cells_are_missing(spark):
    before = sheet(spark, ["c", "d", "e"], [("a", None, "1"), ("b", "q", "1")])
    after = sheet(spark, ["c", "d", "e"], [("a", "p", "1"), ("b", None, "1"), ("new", None, "1")])
    counts = changed_cell_count(before, after).first()
    assert (counts["rows"], counts["changed_cells"]) == (3, 4)
    assert tuple(changed_cell_count(after, after).first()) == (3, 0)


def test_repair_in_place_equals_join_based_repairs(spark, data_root):
    import os

    from sheetqc.operators.cleaning import clean
    from sheetqc.operators.validate import repair_in_place
    from sheetqc.plans.checks import all_violations
    from sheetqc.plans.rulepack import logsheet_rules
    from sheetqc.plans.workspace import open_workspace

    ws = open_workspace(spark, os.path.join(data_root, "sf0.001"))
    v = all_violations(ws).cache()
    rules = logsheet_rules("all")
    for a in ("ws", "wo", "ss"):
        raw = ws.sheets[a]
        joined = apply_repairs(clean(raw), v, a)
        fused = repair_in_place(a, raw, rules, ws.specs, ws.contexts())
        assert fused.exceptAll(joined).count() == 0
        assert joined.exceptAll(fused).count() == 0


def test_changed_cells_in_place_equal_join_based(spark, data_root):
    import os

    from sheetqc.operators.cleaning import clean
    from sheetqc.operators.validate import changed_cells_in_place
    from sheetqc.plans.checks import all_violations
    from sheetqc.plans.rulepack import logsheet_rules
    from sheetqc.plans.workspace import open_workspace

    ws = open_workspace(spark, os.path.join(data_root, "sf0.001"))
    v = all_violations(ws).cache()
    for a in ws.sheets:
        joined = changed_cells(clean(ws.sheets[a]), v, a)
        fused = changed_cells_in_place(a, ws.sheets[a], logsheet_rules("all"), ws.specs, ws.contexts())
        assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, joined.collect()))


def test_exported_rows_are_compared_by_digests(spark, out_dir):
    raw = sheet(spark, ["a", "b"], [("1", 'say "x"'), ("", None), (" 2 ", "two\nlines")])
    found = round_trip_differences(raw, f"{out_dir}/digests")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 2
    assert tuple(found.first()) == (3, 0)
