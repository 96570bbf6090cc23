"""List repairs and the application of repairs to sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.operators.rules import Sheet
from sheetqc.operators.violations import Finding
from sheetqc.sources.tables import sheet_columns


# ASCII digits and nothing else, not even a line break at the end.
WHOLE_NUMBER = r"\A[0-9]+\z"


def _items(c: str) -> str:
    return f"split({c}, ';', -1)"


def canonical_integer(x: str) -> str:
    """SQL text of an optionally signed ASCII integer as Python's int() prints it."""
    digits = f"regexp_replace(regexp_replace({x}, '^[+-]', ''), '^0+(?=[0-9])', '')"
    return f"concat(CASE WHEN startswith({x}, '-') AND {digits} != '0' THEN '-' ELSE '' END, {digits})"


def id_list_repair(c: str, prefix: str) -> str:
    """URI list for a ';' list of integers, or NULL when any item is not an integer."""
    items = f"transform({_items(c)}, i -> {sql.strip('i')})"
    ok = f"forall({items}, i -> i RLIKE '^[+-]?[0-9]+$')"
    joined = f"array_join(transform({items}, i -> concat({sql.lit(prefix)}, {canonical_integer('i')})), ';')"
    return f"CASE WHEN {ok} THEN {joined} END"


def term_accession(item: str, marker: str) -> str:
    """Text after the last ``marker`` of a stripped term, less its first and last character."""
    s = sql.strip(item)
    after = f"substring_index({s}, {sql.lit(marker)}, -1)"
    return f"CASE WHEN contains({item}, {sql.lit(marker)}) THEN substring({after}, 2, greatest(length({after}) - 2, 0)) END"


def term_list_repair(c: str, marker: str, prefix: str) -> str:
    """URI list for a ';' list of ``label [MARKER:digits]`` terms, or NULL if any item fails."""
    accessions = f"transform({_items(c)}, i -> {term_accession('i', marker)})"
    ok = f"forall(terms, a -> a IS NOT NULL AND {sql.rlike('a', WHOLE_NUMBER)})"
    joined = f"array_join(transform(terms, a -> concat({sql.lit(prefix)}, a)), ';')"
    return sql.with_value(accessions, "terms", f"CASE WHEN {ok} THEN {joined} END")


def _already_canonical(c: str, prefix: str) -> str:
    return f"forall({_items(c)}, i -> startswith({sql.strip('i')}, {sql.lit(prefix)}))"


def id_list_check(sheet: Sheet, column: str, prefix: str, diagnosis: str, message: str,
                  accept_canonical: bool = False) -> list[Finding]:
    """Flag every filled cell of an id list and propose its URI list when all items parse."""
    c = sheet.col(column)
    failed = f"({c} IS NOT NULL)"
    if accept_canonical:
        failed = f"({failed} AND NOT {_already_canonical(c, prefix)})"
    return [Finding(column, failed, diagnosis, c, sql.lit(message), id_list_repair(c, prefix))]


def term_list_check(sheet: Sheet, column: str, marker: str, prefix: str, diagnosis: str, message: str,
                    accept_canonical: bool = False) -> list[Finding]:
    """Flag every filled cell of a term list and propose its URI list when all items parse."""
    c = sheet.col(column)
    failed = f"({c} IS NOT NULL)"
    if accept_canonical:
        failed = f"({failed} AND NOT {_already_canonical(c, prefix)})"
    return [Finding(column, failed, diagnosis, c, sql.lit(message), term_list_repair(c, marker, prefix))]


_LATEST = (
    "map_from_entries(transform(array_distinct(transform(_r, x -> x.column)), "
    "n -> named_struct('column', n, 'repair', "
    "array_max(transform(filter(_r, x -> x.column = n), x -> named_struct('s', x.rule_seq, 'r', x.repair))).r)))"
)


def latest_repairs(violations: DataFrame, table: str) -> DataFrame:
    """One row per addressed row of ``table``: a map column -> repair of the latest rule.

    A row is addressed by its site and its number there. Repairs are grouped once per row (the group is bounded by the number of
    columns times the number of rules); the winner per column is the one with
    the highest ``rule_seq``.
    """
    v = violations.where((F.col("table") == table) & F.col("repair").isNotNull())
    per_row = v.groupBy("_site", F.col("row").alias("_row")).agg(
        F.collect_list(F.struct("column", "rule_seq", "repair")).alias("_r")
    )
    return per_row.selectExpr("_site", "_row", f"{_LATEST} AS _repairs")


def apply_repairs(df: DataFrame, violations: DataFrame, table: str) -> DataFrame:
    """Overwrite each addressed cell of ``df`` with its winning repair.

    One left join per table, however many columns are repaired. Cells without
    a repair keep their value; repairs to absent rows or columns are ignored,
    so the table keeps its shape.
    """
    repairs = latest_repairs(violations, table)
    joined = df.join(repairs, ["_site", "_row"], "left")
    cols = set(sheet_columns(df))
    out = [
        f"coalesce(try_element_at(_repairs, {sql.lit(c)}), {sql.name(c)}) AS {sql.name(c)}"
        if c in cols else sql.name(c)
        for c in df.columns
    ]
    return joined.selectExpr(*out)


def changed_cells(df: DataFrame, violations: DataFrame, table: str) -> DataFrame:
    """(_site, table, _row, column, old_value, new_value) for each cell a repair changes."""
    repairs = latest_repairs(violations, table)
    joined = df.join(repairs, ["_site", "_row"], "inner")
    entries = []
    for c in sheet_columns(df):
        new = f"try_element_at(_repairs, {sql.lit(c)})"
        old = sql.name(c)
        entries.append(
            f"CASE WHEN {new} IS NOT NULL AND NOT ({new} <=> {old}) THEN named_struct("
            f"'column', {sql.lit(c)}, 'old_value', {old}, 'new_value', {new}) END"
        )
    if not entries:
        return df.sparkSession.createDataFrame(
            [], "_site string, table string, _row bigint, column string, old_value string, new_value string"
        )
    return joined.selectExpr(
        "_site", f"{sql.lit(table)} AS table", "CAST(_row AS BIGINT) AS _row",
        "inline(array_compact(array(" + ", ".join(entries) + ")))",
    )
