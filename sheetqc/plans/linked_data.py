"""Turns the repaired sheets into linked data: one statement for each value, URIs as links."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.operators.relations import latest_by_key
from sheetqc.operators.schema import ColumnSpec, type_check
from sheetqc.operators.validate import winning_repairs
from sheetqc.operators.violations import union_all
from sheetqc.plans.quality_control import BLANKED, DEFAULT_THRESHOLD, run_filter
from sheetqc.plans.rulepack import logsheet_rules
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.session import run_dir
from sheetqc.sources.sinks import write_table
from sheetqc.sources.tables import SHEETS, alias, sheet_columns

KEY = "source_mat_id"
ROW, COLUMN, SAMPLE = "urn:row:", "urn:column:", "urn:sample"
# Declared types that a literal keeps when its text fits them; other literals are strings.
LITERAL_TYPES = ("xsd:integer", "xsd:float", "xsd:double", "xsd:date")
XSD = "http://www.w3.org/2001/XMLSchema#"
# Characters that a URI in an N-Triples file may only hold as \uXXXX.
UNSAFE_IN_URI = r'[\x00-\x20<>"{}|^`\\]'


def cell_statements(column: str, spec: ColumnSpec | None, list_repair: str | None, uri_repair: str | None) -> str:
    """SQL array of (predicate, object, datatype) for one cell; empty for a missing one.

    ``list_repair`` is the cell's repaired list of URIs joined by ';' and ``uri_repair`` its repair by the
    declared base URI. Links have no datatype.
    """
    c = sql.name(column)

    def one(value: str, datatype: str = sql.NULL) -> str:
        return f"named_struct('predicate', {sql.lit(COLUMN + column)}, 'object', {value}, 'datatype', CAST({datatype} AS STRING))"

    check = type_check(spec, c) if spec else None
    cases, datatype = [], "'xsd:string'"
    if list_repair:
        cases.append(f"WHEN {list_repair} IS NOT NULL THEN transform(array_distinct(split({list_repair}, ';', -1)), u -> {one('u')})")
    if check and spec.data_type == "xsd:anyuri":
        cases.append(f"WHEN {check[0]} THEN array({one(c)})")
        if uri_repair:
            cases.append(f"WHEN {uri_repair} IS NOT NULL THEN array({one(uri_repair)})")
    elif check and spec.data_type in LITERAL_TYPES:
        datatype = f"CASE WHEN {check[0]} THEN {sql.lit(spec.data_type)} ELSE 'xsd:string' END"
    return f"CASE WHEN {c} IS NULL THEN array() {' '.join(cases)} ELSE array({one(c, datatype)}) END"


def statements(sheets: Mapping[str, DataFrame], ws: Workspace) -> DataFrame:
    """(subject, predicate, object, datatype) of every present cell of the filtered ``sheets`` after repair.

    Measured rows also link to their sample: the sampling row with the same id; of several, the one that
    landed last, then the one with the highest number. Every row is a subject of its own, and a list that
    repeats a URI states it once, so no statement occurs twice and nothing needs to be compared across rows.
    """
    rules, contexts = logsheet_rules("all"), ws.contexts()
    parts, keys = [], {}
    for a, raw in sheets.items():
        base, lists = winning_repairs(a, raw, rules, None, contexts)
        _, uris = winning_repairs(a, raw, [], ws.specs, contexts)
        specs = {s.column: s for s in ws.specs.get(a, [])}
        cells = [cell_statements(c, specs.get(c), lists.get(c), uris.get(c)) for c in sheet_columns(raw)]
        subject = f"concat({sql.lit(f'{ROW}{a}:')}, CAST(_row AS BIGINT))"
        parts.append(base.selectExpr(f"{subject} AS subject", f"inline(concat({', '.join(cells)}))"))
        if KEY in raw.columns:
            fix = lists.get(KEY) or uris.get(KEY) or sql.NULL
            keys[a] = base.selectExpr(f"{subject} AS subject", f"coalesce({fix}, {KEY}) AS {KEY}", "_loaded_at", "_row").where(f"{KEY} IS NOT NULL")
    for a, rows in keys.items():
        s = alias(SHEETS[a].habitat, "sampling")
        if SHEETS[a].tab == "measured" and s in keys:
            samples = latest_by_key(keys[s], KEY, ["subject"]).withColumnRenamed("subject", "object")
            parts.append(rows.join(samples, KEY).select(
                "subject", F.lit(SAMPLE).alias("predicate"), "object", F.lit(None).cast("string").alias("datatype")))
    return union_all(parts, ws.spark)


def n_triples(found: DataFrame) -> DataFrame:
    """Each statement as a line of an N-Triples file."""
    def uri(x: str) -> str:
        coded = sql.concat(sql.lit("\\u"), "lpad(hex(ascii(ch)), 4, '0')")
        safe = f"array_join(transform(split({x}, ''), ch -> CASE WHEN {sql.rlike('ch', UNSAFE_IN_URI)} THEN {coded} ELSE ch END), '')"
        return f"concat('<', CASE WHEN {sql.rlike(x, UNSAFE_IN_URI)} THEN {safe} ELSE {x} END, '>')"

    text = "object"
    for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        text = f"replace({text}, {sql.lit(plain)}, {sql.lit(escaped)})"
    literal = f"""concat('"', {text}, '"^^<{XSD}', substring(datatype, 5), '>')"""
    return found.selectExpr(
        f"concat({uri('subject')}, ' ', {uri('predicate')}, ' ', CASE WHEN datatype IS NULL THEN {uri('object')} ELSE {literal} END, ' .') AS value")


def uplift_to_triples(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Filter and repair the workspace's sheets and write them as statements, also as gzipped N-Triples files."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "uplift_to_triples")
    filtered = {a: df.drop(BLANKED) for a, df in run_filter(ws, threshold, f"{out}/filtered").items()}
    write_table(statements(filtered, ws), f"{out}/statements")
    found = spark.read.parquet(f"{out}/statements")
    n_triples(found).write.option("compression", "gzip").text(f"{out}/n-triples")
    return found
