"""Expressions that run on every cell name their text once, and wide rows are not moved without need."""

from sheetqc.functions import text


def test_stripping_names_its_text_once_and_knows_all_white_space():
    assert text.strip_sql("cell").count("cell") == 1
    assert set(text.SPACES) == {c for c in map(chr, range(0x110000)) if c.isspace()}


def test_lists_and_ranges_are_split_once():
    from sheetqc.functions import sql
    from sheetqc.operators.repairs import term_list_repair

    assert term_list_repair("cell", "[ENVO", "x").count("split(") == 1
    assert sql.range_ok("cell").count("split(") == 1


def test_repairs_of_a_cell_are_evaluated_once(spark):
    from sheetqc.operators.validate import winning_repairs
    from sheetqc.plans.rulepack import logsheet_rules
    from tests.helpers import sheet

    observatory = sheet(spark, ["organization_edmoid"], [("1;2",)])
    _, winners = winning_repairs("wo", observatory, logsheet_rules("water"), None, None)
    assert winners["organization_edmoid"].count("array_join") == 1


def test_bad_rows_and_clean_rows_are_told_apart_in_one_join(spark):
    from sheetqc.plans.quality_control import clean_or_quarantined
    from tests.helpers import sheet

    bad = spark.createDataFrame([("S1", 2, 1, ["date error"])], "_site string, _row long, n_findings long, reasons array<string>")
    split = clean_or_quarantined(sheet(spark, ["a"], [("x",), ("y",)]), bad)
    assert sorted((r["a"], r["rows"], r["reasons"]) for r in split.collect()) == [("x", "clean", None), ("y", "quarantine", ["date error"])]
