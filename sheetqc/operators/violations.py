"""The violations table and the fused evaluation of row checks.

Every check yields rows of one schema: a finding about one cell, addressed by
``(table, row, column)``, with the offending text, a message and an optional
repair. Two internal columns travel with each finding until it is published:
``_site`` (scope) and ``rule_seq`` (the rule's position, used to decide which
repair wins when several address one cell).

A row check is described as data (:class:`Finding`): the flagged column, a
boolean failure condition and the texts to report. All findings of one table
are evaluated in a single projection that builds an array of the failing ones
and inlines it, so the table is scanned once however many checks run on it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sheetqc.functions import sql
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

VIOLATION_COLUMNS = ["diagnosis", "table", "column", "row", "value", "extended_diagnosis", "repair"]
INTERNAL_COLUMNS = ["_site", "rule_seq"]

VIOLATION_SCHEMA = StructType(
    [
        StructField("diagnosis", StringType()),
        StructField("table", StringType()),
        StructField("column", StringType()),
        StructField("row", LongType()),
        StructField("value", StringType()),
        StructField("extended_diagnosis", StringType()),
        StructField("repair", StringType()),
        StructField("_site", StringType()),
        StructField("rule_seq", IntegerType()),
    ]
)

@dataclass(frozen=True)
class Finding:
    """One potential finding per row, reported when ``failed`` holds.

    ``failed``, ``value``, ``message`` and ``repair`` are Spark SQL expressions
    over the sheet's (normalised) columns. ``on_missing`` marks findings that
    can hold on a row whose other cells are all missing.
    """

    column: str
    failed: str
    diagnosis: str
    value: str
    message: str | None = None
    repair: str | None = None
    seq: int = 0
    on_missing: bool = False


def _finding_sql(f: Finding) -> str:
    fields = ", ".join(
        [
            f"'diagnosis', {sql.lit(f.diagnosis)}",
            f"'column', {sql.lit(f.column)}",
            f"'value', CAST({f.value} AS STRING)",
            f"'extended_diagnosis', CAST({f.message or sql.NULL} AS STRING)",
            f"'repair', CAST({f.repair or sql.NULL} AS STRING)",
            f"'rule_seq', CAST({int(f.seq)} AS INT)",
        ]
    )
    return f"CASE WHEN coalesce({f.failed}, false) THEN named_struct({fields}) END"


def evaluate(df: DataFrame, table: str, findings: list[Finding], keep: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate ``findings`` over ``df`` (one row per sheet row) in one projection.

    Each finding also carries the columns ``keep`` of its row.
    """
    if not findings:
        return empty_violations(df.sparkSession)
    array = "array(" + ", ".join(_finding_sql(f) for f in findings) + ")"
    exploded = df.selectExpr("CAST(_row AS BIGINT) AS row", "_site", *keep, f"inline(array_compact({array}))")
    return exploded.selectExpr(
        "diagnosis",
        f"{sql.lit(table)} AS table",
        "column",
        "row",
        "value",
        "extended_diagnosis",
        "repair",
        "_site",
        "rule_seq",
        *keep,
    )


def empty_violations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def union_all(frames: list[DataFrame], spark: SparkSession) -> DataFrame:
    """UNION ALL of violation frames (repeats kept)."""
    frames = [f for f in frames if f is not None]
    if not frames:
        return empty_violations(spark)
    return reduce(lambda a, b: a.unionByName(b), frames)


def public(v: DataFrame) -> DataFrame:
    """The published seven columns of a violations frame."""
    return v.select(*VIOLATION_COLUMNS)
