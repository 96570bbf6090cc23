"""SQL-text builders for check expressions.

Checks over wide sheets are many small expressions. Building them as SQL text
and handing each sheet's whole check projection to Spark in one expression
keeps the planning cost flat: the expressions are parsed and analysed in the
JVM instead of being assembled call by call from Python.
"""

from __future__ import annotations

from sheetqc.functions import parse
from sheetqc.functions.text import normalized_sql, sql_name, sql_string, strip_sql

NULL = "CAST(NULL AS STRING)"
# Spark datetime pattern of the date-and-minute head of an ISO date-time.
DATETIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def name(n: str) -> str:
    return sql_name(n)


def lit(s: str) -> str:
    return sql_string(s)


def strip(x: str) -> str:
    return strip_sql(x)


def normalized(n: str) -> str:
    return normalized_sql(n)


def with_value(x: str, n: str, result: str) -> str:
    """SQL of ``result``, in which ``n`` stands for the value of ``x``; ``x`` is evaluated once."""
    return f"element_at(transform(array({x}), {n} -> {result}), 1)"


def rlike(x: str, pattern: str) -> str:
    return f"({x} RLIKE {lit(pattern)})"


def strict_date(x: str) -> str:
    return f"CASE WHEN {rlike(x, parse.DATE_PATTERN)} THEN try_cast({x} AS DATE) END"


def decimal_value(x: str) -> str:
    return f"CASE WHEN {rlike(x, parse.DECIMAL_PATTERN)} THEN try_cast({x} AS DOUBLE) END"


def is_datetime(x: str) -> str:
    head = f"try_to_timestamp(substring({x}, 1, 16), {lit(DATETIME_FORMAT)})"
    return f"({rlike(x, parse.DATETIME_PATTERN)} AND {head} IS NOT NULL)"


def is_boolean(x: str) -> str:
    tokens = ", ".join(lit(t) for t in parse.BOOLEAN_TOKENS)
    return f"(lower({x}) IN ({tokens}))"


def range_ok(x: str) -> str:
    parts = f"transform(split({x}, '-', -1), i -> {strip('i')})"
    lo, hi = "try_element_at(p, 1)", "try_element_at(p, 2)"
    pattern = parse.RANGE_PART_PATTERN
    return with_value(parts, "p", (
        f"(size(p) = 2 AND {rlike(lo, pattern)} AND {rlike(hi, pattern)} "
        f"AND try_cast({lo} AS DOUBLE) < try_cast({hi} AS DOUBLE))"
    ))


def concat(*parts: str) -> str:
    return "concat(" + ", ".join(parts) + ")"


def part(x: str) -> str:
    """An id part: the text, or '' when missing."""
    return f"coalesce({x}, '')"
