"""Keyed merge of newly repaired rows into a curated table.

The curated table of a sheet is a list of files. A merge replaces stored rows
that the batch addresses by key, inserts the others and keeps stored rows the
batch does not mention. Only files that hold addressed rows are replaced, and
only what such a file keeps is written again; all others stay as they are. The
new list is committed last, so a failed merge leaves the table as it was.
Merging the same batch again gives the same content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.sources.commits import CommitLog
from sheetqc.sources.sinks import write_table
from sheetqc.sources.tables import sheet_columns

ROW = ["_site", "_row"]  # rows are numbered within their site


def merge_rows(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows not addressed by ``batch``, plus every batch row."""
    if stored is None:
        return batch
    kept = stored.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


class CuratedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys or ROW
        # Tables written before files were listed have the folder of their last snapshot.
        self.log = CommitLog(spark, f"{self.path}/_commits", "rows long, snapshot string, files array<string>")

    def files(self) -> list[str]:
        """The table's files, each as its folder and name under the table's path."""
        last = self.log.last()
        if last is None:
            return []
        return last[1]["files"] or self._written(last[1]["snapshot"])

    def _written(self, loc: str) -> list[str]:
        return sorted("/".join(f.split("/")[-2:]) for f in self.spark.read.parquet(loc).inputFiles())

    def _read(self, files: list[str]) -> DataFrame | None:
        return self.spark.read.option("mergeSchema", "true").parquet(*[f"{self.path}/{f}" for f in files]) if files else None

    def current(self) -> DataFrame | None:
        return self._read(self.files())

    def addressed(self, files: list[str], batch: DataFrame) -> dict[str, bool]:
        """The files with rows that ``batch`` addresses, and whether it addresses all of their rows.

        Only keys and file names are compared, and one count for each file is collected.
        """
        if not files:
            return {}
        place = F.substring_index(F.col("_metadata.file_path"), "/", -2).alias("_file")
        hits = batch.select(*self.keys).distinct().withColumn("_hit", F.lit(1))
        found = self._read(files).select(*self.keys, place).join(hits, self.keys, "left").groupBy("_file").agg(
            F.count("_hit").alias("hits"), F.count(F.lit(1)).alias("rows"))
        return {r["_file"]: r["hits"] == r["rows"] for r in found.where("hits > 0").collect()}

    def merge(self, batch: DataFrame) -> int:
        last = self.log.last()
        seq = (last[0] if last else 0) + 1
        files = self.files()
        touched = self.addressed(files, batch)
        loc = f"{self.path}/merge-{seq}-{uuid.uuid4().hex}"
        write_table(merge_rows(self._read([f for f, whole in touched.items() if not whole]), batch, self.keys), loc)
        files = [f for f in files if f not in touched] + self._written(loc)
        self.log.commit(seq, {"rows": self._read(files).count(), "snapshot": None, "files": files})
        return seq


def differing_columns(before: DataFrame, after: DataFrame, columns: list[str]) -> list[str]:
    """Those of ``columns`` whose cells are not the same in both tables.

    Each table adds up a digest of every present cell with its site and row, so no row is moved.
    """
    if not columns:
        return []
    sums = [f"sum(CAST(CASE WHEN {c} IS NOT NULL THEN xxhash64(_site, CAST(_row AS BIGINT), {c}) END AS DECIMAL(20, 0))) AS s{i}"
            for i, c in enumerate(map(sql.name, columns))]
    b, a = (df.selectExpr(*sums).first() for df in (before, after))
    return [c for c, x, y in zip(columns, b, a) if x != y]


def changed_cell_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the rows of ``after`` and how many of its sheet cells differ from ``before`` (same site and row).

    Only the columns that differ anywhere are joined.
    """
    cols = differing_columns(before, after, [c for c in sheet_columns(after) if c in set(before.columns)])
    b = before.select(*ROW, *[F.col(sql.name(c)).alias(f"b_{i}") for i, c in enumerate(cols)])
    a = after.select(*ROW, *[F.col(sql.name(c)).alias(f"a_{i}") for i, c in enumerate(cols)])
    diff = sum((~F.col(f"a_{i}").eqNullSafe(F.col(f"b_{i}"))).cast("long") for i in range(len(cols))) if cols else F.lit(0)
    return a.join(b, ROW, "left").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum(diff), F.lit(0)).cast("long").alias("changed_cells"),
    )
