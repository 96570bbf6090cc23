"""Whitespace stripping and missing-value handling for sheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space as Python's str.strip sees it: the Unicode
# White_Space set plus the information separators U+001C..U+001F.
EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# The characters of that set.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A run of white space anywhere in a text.
SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Texts that stand for a missing cell after stripping (case-sensitive):
# empty, "nan", Latin "NA" and Greek "ΝΑ" (U+039D U+0391).
MISSING_TOKENS = ("", "nan", "NA", "ΝΑ")


def sql_string(s: str) -> str:
    """A Spark SQL string literal holding ``s`` exactly."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join(sql_string(t) for t in MISSING_TOKENS)


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space, tabs and no-break spaces included."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def strip_sql(x: str) -> str:
    """SQL text stripping ``x``, which it names once, so nested uses stay short."""
    return f"trim(BOTH {sql_string(SPACES)} FROM {x})"


def normalized_sql(name: str) -> str:
    """SQL text of :func:`normalize_value` for the column called ``name``."""
    return missing_to_null_sql(strip_sql(sql_name(name)))


def missing_to_null_sql(s: str) -> str:
    """SQL text turning a stripped text ``s`` that is a missing token into NULL."""
    return f"CASE WHEN {s} IN ({_TOKENS_SQL}) THEN CAST(NULL AS STRING) ELSE {s} END"


def normalized(name: str) -> Column:
    """The normalised value of the column called ``name`` (one expression)."""
    return F.expr(normalized_sql(name))


def normalize_value(c: Column) -> Column:
    """Stripped text, or NULL when the cell is null or a missing-value token."""
    s = ustrip(c)
    return F.when(s.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(s)


def blank_if_null(c: Column) -> Column:
    """Raw key text with NULL read as the empty string."""
    return F.coalesce(c, F.lit(""))
