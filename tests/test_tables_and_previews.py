"""Declared tables, repeated ids, competing labels and the job from CSV to CSV on rows made up here."""

import pytest
from pyspark.sql import functions as F

from sheetqc.operators.authority import competing_labels, taxon_labels
from sheetqc.operators.cleaning import clean
from sheetqc.operators.declared import Declared, check_declared
from sheetqc.operators.resubmissions import repeated_ids
from sheetqc.plans.exchange import csv_quality_control, records
from sheetqc.plans.quality_control import repair_logsheets, repair_preview_by_site
from sheetqc.plans.rulepack import ENVO_PREFIX
from sheetqc.plans.workspace import Workspace
from sheetqc.sources.csv import write_sheet_csv

from .helpers import sheet


def test_declared_columns_of_any_table(spark):
    df = spark.createDataFrame([(7, 1, " red ", "x"), (8, None, "Red", "x"), (9, 3, "NA", None)], "id long, `a.b` int, colour string, other string")
    columns = [Declared("a.b", "xsd:integer", required=True), Declared("colour", "shade")]
    found = check_declared(df, "paints", columns, types={"shade": lambda c: c.isin("red", "blue")})
    assert sorted(tuple(r)[:5] for r in found.collect()) == [
        ("required error", "paints", "a.b", 8, None), ("shade error", "paints", "colour", 8, "Red")]
    assert check_declared(df.limit(0), "paints", columns, types={"shade": lambda c: c == "red"}).count() == 0


def test_a_type_without_a_test_is_refused(spark):
    with pytest.raises(ValueError, match="colour"):
        check_declared(spark.createDataFrame([(1, "red")], "id long, colour string"), "paints", [Declared("colour", "shade")])


def test_repeated_ids(spark):
    raw = sheet(spark, ["id", "x", "y"], [
        ("a", "1", None), ("a", " 1", "NA"), ("b", "1", None), ("b", None, None), ("b", "1", "2"),
        ("once", "1", "1"), (None, "1", "1"), (None, "1", "1")])
    raw = raw.withColumn("_loaded_at", F.when(F.col("_row") == 3, F.lit("2024-05-02")).otherwise(F.lit("2024-05-01")).cast("timestamp"))
    got = {r["id"]: tuple(r)[1:] for r in repeated_ids(clean(raw), "id").collect()}
    assert got == {"a": (2, 1, [], 2), "b": (3, 3, ["x", "y"], 3)}


def test_competing_labels(spark):
    def page(name):
        return f"<title>Taxonomy browser ({name})</title>"

    pages = spark.createDataFrame(
        [("1", page("Zea")), ("1", page("Abies")), ("1", page("Zea")), ("2", page("Zea")), ("2", page("Zea")), ("3", "no title")],
        "key string, html string")
    assert [tuple(r) for r in competing_labels(taxon_labels(pages)).collect()] == [("1", ["Abies", "Zea"])]


def test_preview_equals_the_repairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    preview = repair_preview_by_site(spark, folder)
    assert preview.where("_site is null").isEmpty()
    repairs = repair_logsheets(spark, folder)
    preview = preview.select(repairs.columns)
    assert preview.exceptAll(repairs).isEmpty() and repairs.exceptAll(preview).isEmpty()


def test_csv_repairs_stay_within_their_site(spark, out_dir):
    columns = ["source_mat_id", "collection_date", "env_material"]
    one = sheet(spark, columns, [("a", "2021-01-01", "sea [ENVO:00002149]"), ("", None, "NA"), ("b", "2021-01-01", 'a "quoted"\nline')], "S1")
    two = sheet(spark, columns, [("c", "2021-01-01", "kept, as it is"), ("late", "2024-01-01", "sea [ENVO:00002149]")], "S2")
    write_sheet_csv(one.union(two), f"{out_dir}/csv/water_sampling", columns, one_file_per_site=True)
    site = sheet(spark, ["wa_id"], [("Bay",)])
    write_sheet_csv(site, f"{out_dir}/csv/water_observatory", ["wa_id"], one_file_per_site=True)
    catalogue = spark.createDataFrame(
        [("water", "sampling", c, "xsd:string", "optional", None, i) for i, c in enumerate(columns)],
        "LogsheetType string, LogsheetTab string, LogsheetColumnTitle string, DataTypeOut string, Requirement string, BaseURI string, position long")
    ws = Workspace(spark, {}, lambda: catalogue, lambda: spark.createDataFrame([], "key string, html string"),
                   lambda: spark.createDataFrame([], "key string, status int, body string"))
    repaired = csv_quality_control(ws, f"{out_dir}/csv", {"ws": columns, "wo": ["wa_id"]}, f"{out_dir}/run")
    assert sorted(tuple(r) for r in records(repaired).where("table = 'ws'").collect()) == [
        ("ws", "S1", 1, ["a", "2021-01-01", f"{ENVO_PREFIX}00002149"]),
        ("ws", "S1", 2, ["b", "2021-01-01", 'a "quoted"\nline']),
        ("ws", "S2", 1, ["c", "2021-01-01", "kept, as it is"]),
    ]
