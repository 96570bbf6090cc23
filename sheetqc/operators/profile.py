"""Drafts a column catalogue from the cells of a sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetqc.functions.text import sql_name, sql_string
from sheetqc.operators.schema import ColumnSpec, type_check
from sheetqc.sources.tables import sheet_columns

# Types in the order in which they are tried.
TRIED_TYPES = ("xsd:boolean", "xsd:integer", "xsd:float", "xsd:date", "xsd:datetime", "range", "xsd:anyuri")
COUNTS = ["rows", "present", *TRIED_TYPES, "without_comma", "with_semicolon"]


def column_counts(df: DataFrame) -> DataFrame:
    """For each sheet column of a normalised sheet, how many cells there are and pass each type's test.

    All columns are counted in one scan. Counts of several tables, or of parts of one, can be added up.
    """
    names = sheet_columns(df)
    cells = ", ".join(f"named_struct('column', {sql_string(c)}, 'cell', {sql_name(c)})" for c in names)
    passes = {t: type_check(ColumnSpec("", "", t, True, "", None, 0), "cell")[0] for t in TRIED_TYPES}
    tests = {"present": "cell IS NOT NULL", **passes, "without_comma": "NOT contains(cell, ',')", "with_semicolon": "contains(cell, ';')"}
    # Short texts repeat, so each different cell is tested once for every task that has it.
    texts = df.selectExpr(f"inline(array({cells}))").groupBy("column", "cell").agg(F.count("*").alias("n"))
    counted = texts.groupBy("column").agg(
        F.sum("n").alias("rows"), *[F.sum(F.when(F.expr(t), F.col("n")).otherwise(0)).alias(name) for name, t in tests.items()])
    every = df.sparkSession.createDataFrame([(c,) for c in names], "column string")
    return every.join(counted, "column", "left").select("column", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias(c) for c in COUNTS])


def proposed_columns(counts: DataFrame, tenths: int = 9) -> DataFrame:
    """(column, data_type, nullable) from ``column_counts``.

    The type is the first that at least ``tenths`` tenths of the present cells pass; failing that, a list if
    as many have no comma and a tenth a semicolon; else a text. Without any cell it is null. A column is
    nullable if fewer than ``tenths`` tenths of its cells are present.
    """
    def most(name: str) -> Column:
        return 10 * F.col(f"`{name}`") >= tenths * F.col("present")

    kind = F.when(F.col("present") == 0, F.lit(None).cast("string"))
    for t in TRIED_TYPES:
        kind = kind.when(most(t), t)
    kind = kind.when(most("without_comma") & (10 * F.col("with_semicolon") >= F.col("present")), "xsd:list").otherwise("xsd:string")
    return counts.select("column", kind.alias("data_type"), (10 * F.col("present") < tenths * F.col("rows")).alias("nullable"))
