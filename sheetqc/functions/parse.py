"""Strict text parsers.

Spark's casts are too lenient to validate hand-typed text (``1d`` casts to a
double, ``2021`` to a date), so every parser here is a regular-expression guard
followed by a ``try_`` conversion that yields NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a leading '.'), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign followed by ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Four-digit year, two-digit month and day; year 0000 does not exist.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date, 'T', hour and minute, then at most one UTC offset +HH:MM or +HHMM.
DATETIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]"
    r"([+-]([01][0-9]|2[0-3]):?[0-5][0-9])?$"
)
# A float part of a range: decimal or infinity, no sign other than '+'
# (ranges are split on '-').
RANGE_PART_PATTERN = r"^(?i)\+?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e\+?[0-9]+)?|inf|infinity)$"
# Values that Spark's boolean check accepts, compared in lower case.
BOOLEAN_TOKENS = ("true", "false", "1", "0")


def strict_date(c: Column) -> Column:
    """DATE for a whole-text YYYY-MM-DD real calendar date, else NULL."""
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def leading_date(c: Column) -> Column:
    """DATE from the first ten characters when they form YYYY-MM-DD, else NULL."""
    return strict_date(F.substring(c, 1, 10))


def is_date(c: Column) -> Column:
    return strict_date(c).isNotNull()


def is_datetime(c: Column) -> Column:
    """YYYY-MM-DDTHH:MM as a real date and time, optionally with one offset."""
    head = F.try_to_timestamp(F.substring(c, 1, 16), F.lit("yyyy-MM-dd'T'HH:mm"))
    return c.rlike(DATETIME_PATTERN) & head.isNotNull()


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def decimal_value(c: Column) -> Column:
    """DOUBLE for text that is a decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_boolean(c: Column) -> Column:
    return F.lower(c).isin(*BOOLEAN_TOKENS)
