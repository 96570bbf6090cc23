"""Headed CSV sheets: writing them in row order and landing them with row numbers.

CSV carries no row number, so landing a sheet numbers its records by position
in their file: with ``multiLine`` a file is read whole by one task, so the
records of a file arrive in order and contiguous, and the position is the
record's scan id less the smallest scan id of its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheetqc.session import broadcast_if_small
from sheetqc.sources.sinks import CSV_OPTIONS
from sheetqc.sources.tables import sheet_columns

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _site_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        site = pc.fill_null(batch["_site"].dictionary_encode().indices, -1)
        for code in pc.unique(site):
            rows = batch.filter(pc.equal(site, code))
            block = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_batches([rows]), block, compression="zstd")
            yield pa.RecordBatch.from_pydict({"_site": rows["_site"][:1], "rows": pa.array([block.getvalue().to_pybytes()], pa.binary())})


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["rows"]:
            yield from pq.read_table(pa.BufferReader(block.as_buffer())).to_batches()


def gather_sites(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out so that all rows of a ``_site`` are in one partition.

    Rows of a site travel together as Parquet, as the cells of a column are much alike: this moves about a
    third of the bytes that single rows take.
    """
    blocks = rows.mapInArrow(_site_blocks, "_site string, rows binary")
    return blocks.repartition("_site").mapInArrow(_block_rows, rows.schema)


def write_sheet_csv(df: DataFrame, path: str, columns: list[str] | None = None,
                    one_file_per_site: bool = False, partitions: int | None = None) -> None:
    """Write ``df`` as headed CSV under ``path/_site=<site>/``, rows in ``_row`` order, no index.

    By default rows are range-partitioned on (_site, _row), so a large site
    spreads over several files whose part numbers follow row order. With
    ``one_file_per_site`` each site's rows go to one task and one file.
    """
    cols = columns or sheet_columns(df)
    out = df.select("_site", "_row", *cols)
    if one_file_per_site:
        out = gather_sites(out)
    else:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, "_site", "_row")
    out = out.sortWithinPartitions("_site", "_row").drop("_row")
    out.write.mode("errorifexists").partitionBy("_site").options(**CSV_OPTIONS).csv(path)


def read_sheet_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV sheets under ``path`` as text with a declared all-string schema.

    Adds ``_site`` (from the ``_site=`` folder), ``_file`` and ``_pos``, the
    1-based position of each record in its file. Empty cells read as ''.
    """
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField("_site", StringType())])
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    scanned = raw.select(
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns],
        "_site",
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_scan_id"),
    )
    firsts = scanned.groupBy("_file").agg(F.min("_scan_id").alias("_first"))
    return (
        scanned.join(broadcast_if_small(firsts), "_file")
        .withColumn("_pos", (F.col("_scan_id") - F.col("_first") + 1).cast("long"))
        .drop("_scan_id", "_first")
    )


def part_number(file_col: str = "_file") -> F.Column:
    """The task number in a part file name (part-00012-... -> 12)."""
    return F.regexp_extract(F.col(file_col), r"part-([0-9]+)", 1).cast("long")


def sheet_positions(landed: DataFrame) -> DataFrame:
    """Add ``_sheet_pos``: position within the site's whole sheet across its part files.

    Files of a site are ordered by part number; each file's records are shifted
    by the record count of the site's earlier files (a table with one row per file).
    """
    from pyspark.sql import Window

    files = landed.groupBy("_site", "_file").agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", part_number())
    earlier = Window.partitionBy("_site").orderBy("_part", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        landed.join(broadcast_if_small(offsets), "_file")
        .withColumn("_sheet_pos", F.col("_offset") + F.col("_pos"))
        .drop("_offset")
    )


def ingest_sheet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Land one sheet's CSV files: all-text cells, ``_site`` and ``_row`` = position in its file."""
    landed = read_sheet_csv(spark, path, columns)
    return landed.withColumnRenamed("_pos", "_row").drop("_file").select("_row", "_site", *columns)
