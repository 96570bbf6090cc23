"""Row rules: each builder returns :class:`Finding` descriptions for one table.

Builders take a :class:`Sheet`, which resolves column names against the
table's columns (an absent column reads as all missing) and exposes the site
context when it was attached. Cells are normalised text, NULL when missing;
conditions and texts are Spark SQL expressions.
"""

from __future__ import annotations

from sheetqc.functions import sql
from sheetqc.operators.violations import Finding

# Context columns attached to a sheet by the site-context join.
CONTEXT_SITE_ID = "_ctx_site_id"
CONTEXT_DEPTH = "_ctx_tot_depth"


class Sheet:
    """Column access for one table, tolerant of absent columns."""

    def __init__(self, alias: str, columns: list[str]):
        self.alias = alias
        self.columns = set(columns)

    def has(self, name: str) -> bool:
        return name in self.columns

    def col(self, name: str) -> str:
        return sql.name(name) if name in self.columns else sql.NULL


def regex_check(sheet: Sheet, column: str, pattern: str, diagnosis: str, message: str | None = None) -> list[Finding]:
    """A present cell must match an anchored ``pattern`` as a whole."""
    c = sheet.col(column)
    return [Finding(column, f"({c} IS NOT NULL AND NOT {sql.rlike(c, pattern)})", diagnosis, c,
                    sql.lit(message or f"{column} should match {pattern}"))]


def membership_check(sheet: Sheet, column: str, allowed: tuple[str, ...], diagnosis: str) -> list[Finding]:
    """A present cell must be one of ``allowed`` (exact, case-sensitive)."""
    c = sheet.col(column)
    values = ", ".join(sql.lit(a) for a in allowed)
    msg = f"{column} should be one of " + ", ".join(allowed)
    return [Finding(column, f"({c} IS NOT NULL AND NOT {c} IN ({values}))", diagnosis, c, sql.lit(msg))]


def after_check(sheet: Sheet, x: str, y: str, diagnosis: str, strict: bool = False) -> list[Finding]:
    """Date ``x`` must not come before date ``y`` of the same row.

    Both cells must be whole-text YYYY-MM-DD dates, else there is no finding.
    Equal dates pass unless ``strict``.
    """
    cx, cy = sheet.col(x), sheet.col(y)
    op = "<=" if strict else "<"
    bad = f"({sql.strict_date(cx)} {op} {sql.strict_date(cy)})"
    msg = sql.concat(sql.lit(f"{x} ("), cx, sql.lit(f") should not be before {y} ("), cy, sql.lit(")"))
    return [Finding(x, bad, diagnosis, cx, msg)]


def paired_check(sheet: Sheet, a: str, b: str, diagnosis: str, message: str | None = None,
                 both_ways: bool = False) -> list[Finding]:
    """If ``a`` is filled, ``b`` must be; with ``both_ways`` also the reverse."""
    ca, cb = sheet.col(a), sheet.col(b)
    out = [Finding(a, f"({ca} IS NOT NULL AND {cb} IS NULL)", diagnosis, ca,
                   sql.lit(message or f"{a} is given without {b}"))]
    if both_ways:
        out.append(Finding(b, f"({cb} IS NOT NULL AND {ca} IS NULL)", diagnosis, cb,
                           sql.lit(message or f"{b} is given without {a}")))
    return out


def upper_bound_check(sheet: Sheet, column: str, bound: str, bound_name: str, diagnosis: str,
                      compare: str = "number") -> list[Finding]:
    """A value must not exceed the row's bound.

    By default both texts must be decimal numbers (otherwise no finding) and
    compare numerically; ``compare="text"`` compares the texts themselves.
    """
    c = sheet.col(column)
    if compare == "text":
        bad = f"({c} > {bound})"
    elif compare == "number":
        bad = f"({sql.decimal_value(c)} > {sql.decimal_value(bound)})"
    else:
        raise ValueError("compare must be 'number' or 'text'")
    msg = sql.concat(sql.lit(f"{column} must be less than or equal to {bound_name} ("), bound, sql.lit(")"))
    return [Finding(column, bad, diagnosis, c, msg)]


def derived_id_check(sheet: Sheet, column: str, expected: str, diagnosis: str, regex: bool = False) -> list[Finding]:
    """The id must be present and equal the id built from other cells.

    With ``regex`` the built id is used as an unescaped pattern instead of
    being compared literally.
    """
    c = sheet.col(column)
    pattern = sql.concat("'^'", expected, "'$'")
    differs = f"NOT ({c} RLIKE {pattern})" if regex else f"({c} != {expected})"
    return [
        Finding(column, f"({c} IS NOT NULL AND {differs})", diagnosis, c,
                sql.concat(sql.lit(f"{column} should match "), pattern)),
        Finding(column, f"({c} IS NULL)", diagnosis, sql.NULL, sql.lit(f"{column} is missing"), on_missing=True),
    ]


def membership_violations(df, table: str, column: str, vocabulary, diagnosis: str, term: str = "term"):
    """Findings for present cells of ``column`` absent from a vocabulary table.

    For vocabularies too large for an IN list: the normalised cells are
    anti-joined to the distinct terms, which are broadcast only when a bounded
    count shows them small.
    """
    from pyspark.sql import functions as F

    from sheetqc.functions.text import normalized
    from sheetqc.session import broadcast_if_small

    terms = broadcast_if_small(vocabulary.select(F.col(term).alias("_v")).distinct())
    cells = df.select(F.col("_row").cast("long").alias("row"), "_site", normalized(column).alias("value"))
    missing = cells.where(F.col("value").isNotNull()).join(terms, F.col("value") == F.col("_v"), "left_anti")
    return missing.select(
        F.lit(diagnosis).alias("diagnosis"), F.lit(table).alias("table"), F.lit(column).alias("column"), "row",
        "value", F.concat(F.lit(f"{column} "), F.col("value"), F.lit(" is not in the vocabulary")).alias("extended_diagnosis"),
        F.lit(None).cast("string").alias("repair"), "_site", F.lit(0).cast("int").alias("rule_seq"),
    )
