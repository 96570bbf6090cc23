"""Checks of any table against a schema that the user declares, with types of the user's own."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetqc.functions.columns import qcol
from sheetqc.functions.text import normalized
from sheetqc.operators.schema import ColumnSpec, type_check

TypeTest = Callable[[Column], Column]


@dataclass(frozen=True)
class Declared:
    """A column, the name of its type, and whether its cells may be missing."""

    column: str
    data_type: str
    required: bool = False


def _passes(declared: Declared, types: Mapping[str, TypeTest]) -> Column:
    if declared.data_type in types:
        return types[declared.data_type](qcol(declared.column))
    spec = ColumnSpec("", declared.column, declared.data_type.lower(), not declared.required, None, None, 0)
    known = type_check(spec, f"`{declared.column}`")
    if known is None:
        raise ValueError(f"column {declared.column!r} has type {declared.data_type!r}, for which there is no test")
    return F.expr(known[0])


def check_declared(df: DataFrame, table: str, columns: list[Declared], row: str | None = None,
                   types: Mapping[str, TypeTest] | None = None) -> DataFrame:
    """Findings on the declared columns of ``df``; only these and ``row`` are read.

    ``row`` is the column that numbers the rows (the first one if not given). ``types`` maps the name
    of a type to its test, which gets the whole normalised text of a cell; other types are the
    built-in ones of the column catalogue. A missing cell is a finding where it is required, a
    present one where it fails its test.
    """
    names = [d.column for d in columns]
    cells = df.select(qcol(row or df.columns[0]).cast("long").alias("_address"), *[qcol(c).cast("string").alias(c) for c in names])
    cells = cells.select("_address", *[normalized(c).alias(c) for c in names])
    findings = []
    for d in columns:
        name, cell = d.data_type.removeprefix("xsd:"), qcol(d.column)

        def finding(diagnosis: str, message: str) -> Column:
            return F.struct(F.lit(diagnosis).alias("diagnosis"), F.lit(d.column).alias("column"), cell.alias("value"),
                            F.lit(message).alias("extended_diagnosis"))

        failed = F.when(cell.isNotNull() & ~F.coalesce(_passes(d, types or {}), F.lit(False)), finding(f"{name} error", f"value is no valid {name}"))
        if d.required:
            failed = failed.when(cell.isNull(), finding("required error", "a value is required"))
        findings.append(failed)
    found = cells.select("_address", F.inline(F.array_compact(F.array(*findings))))
    return found.select("diagnosis", F.lit(table).alias("table"), "column", F.col("_address").alias("row"), "value",
                        "extended_diagnosis", F.lit(None).cast("string").alias("repair"))
