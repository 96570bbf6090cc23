"""Writing sheets, violations and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sheetqc.sources.tables import SHEETS

# CSV options that keep cells verbatim: no trimming, '' as an empty field,
# RFC 4180 quoting (a quote inside a quoted field is doubled). Files are gzipped,
# which takes about a third of the space.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
    "compression": "gzip",
}


# Rows of a written file. Small sheets get smaller files, so that all cores can read them again.
FEWEST_ROWS, MOST_ROWS = 1 << 12, 1 << 20


def rows_per_file(source: DataFrame) -> int:
    """Rows for each file of a table with as many rows as ``source``: a file for each core, within bounds."""
    cores = source.sparkSession.sparkContext.defaultParallelism
    return min(MOST_ROWS, max(FEWEST_ROWS, -(-source.count() // cores)))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, file_rows: int = 0) -> None:
    """Write a table as Parquet to a new ``path`` (an existing path is an error, never replaced).

    With ``file_rows`` a task begins another file after so many rows. Zstandard takes half the space of Spark's default.
    """
    w = df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_sheets(sheets: Mapping[str, DataFrame], path: str, drop: tuple[str, ...] = (),
                 sources: Mapping[str, DataFrame] | None = None) -> dict[str, str]:
    """Write each sheet under ``path/<habitat>_<tab>``; returns alias -> location.

    ``sources`` are tables with about as many rows that are quick to count; they decide the size of files.
    """
    out = {}
    for alias, df in sheets.items():
        loc = f"{path}/{SHEETS[alias].name}"
        write_table(df.drop(*[c for c in drop if c in df.columns]), loc, file_rows=rows_per_file(sources[alias]) if sources else 0)
        out[alias] = loc
    return out


def read_sheets(spark: SparkSession, locations: Mapping[str, str]) -> dict[str, DataFrame]:
    return {a: spark.read.parquet(loc) for a, loc in locations.items()}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV (a folder of part files) with cells kept verbatim to a new ``path``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
