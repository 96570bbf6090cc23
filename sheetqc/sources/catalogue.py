"""The column catalogue and positions of records in their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetqc.session import broadcast_if_small
from sheetqc.sources.tables import load_table

CATALOGUE_FIELDS = ("LogsheetType", "LogsheetTab", "LogsheetColumnTitle", "DataTypeOut", "Requirement", "BaseURI")


def with_file_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add the 1-based position of each record in file order (Parquet scans only).

    The position is the record's index in its file plus the record count of
    the files before it; the per-file count table has one row per file.
    """
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    files = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        meta.join(broadcast_if_small(offsets), "_file")
        .withColumn(name, (F.col("_offset") + F.col("_index") + 1).cast("long"))
        .drop("_file", "_index", "_offset")
    )


def load_catalogue(spark: SparkSession, data_dir: str, name: str = "logsheet_catalogue") -> DataFrame:
    """The catalogue with each record's 1-based position in file order."""
    return with_file_position(load_table(spark, data_dir, name))
