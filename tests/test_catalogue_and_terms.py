"""Catalogue fields, term lists, required cells, lookups and the report on rows made up here."""

from sheetqc.functions import sql
from sheetqc.operators.cleaning import mask_from_date
from sheetqc.operators.repairs import term_list_repair
from sheetqc.operators.schema import resolve_schema
from sheetqc.plans.rulepack import ENVO_MARKER, logsheet_rules
from sheetqc.sources.sinks import FEWEST_ROWS, rows_per_file, write_table

from .helpers import evaluate_sql, sheet

CATALOGUE = "LogsheetType string, LogsheetTab string, LogsheetColumnTitle string, DataTypeOut string, Requirement string, BaseURI string, position long"


def test_empty_catalogue_fields_read_as_nan(spark):
    rows = [("water", "sampling", "a", "xsd:string", "optional", "", 1), ("water", "sampling", "b", "xsd:string", None, None, 2), ("water", "sampling", "c", "xsd:string", "", " \t", 3),
            ("water", "sampling", "", "xsd:string", "optional", "X:", 4), ("water", "sampling", "d", "", "optional", None, 5)]
    got = {r["column"]: (r["nullable"], r["base_uri"]) for r in resolve_schema(spark.createDataFrame(rows, CATALOGUE)).collect()}
    assert got == {"a": (True, "nan"), "b": (False, "nan"), "c": (False, ""), "nan": (True, "x:")}


def test_a_line_break_is_no_part_of_a_term(spark):
    cells = ["sea [ENVO:0001]", "sea [ENVO:0001\n]", "sea [ENVO:\n0001]", "a [ENVO:1];b [ENVO:2\n]"]
    assert evaluate_sql(spark, cells, term_list_repair("c", ENVO_MARKER, "x:")) == ["x:0001", None, None, None]
    assert evaluate_sql(spark, ["1\n"], sql.rlike("c", r"\A[0-9]+\z")) == [False]


def test_headers_with_dots_are_masked(spark):
    masked = mask_from_date(sheet(spark, ["collection_date", "size.up"], [("2024-05-01", "3"), ("2021-05-01", "4")]), "collection_date", "2024-01-01")
    assert [r["size.up"] for r in masked.orderBy("_row").collect()] == ["", "4"]


def test_written_tables_are_cut_into_files(spark, out_dir):
    table = spark.range(0, 3 * FEWEST_ROWS, 1, 1)
    write_table(table, f"{out_dir}/t", file_rows=rows_per_file(table))
    back = spark.read.parquet(f"{out_dir}/t")
    assert back.count() == 3 * FEWEST_ROWS and len(back.inputFiles()) == 3
