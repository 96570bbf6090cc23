"""CSV exchange of sheets: export for people, and landing of hand-filled CSV sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions.columns import qcol
from sheetqc.operators.cleaning import number_rows
from sheetqc.operators.violations import union_all
from sheetqc.plans.quality_control import BLANKED, DEFAULT_THRESHOLD, check_threshold, run_quality_control
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.session import run_dir
from sheetqc.sources.csv import ingest_sheet, read_sheet_csv, sheet_positions, write_sheet_csv
from sheetqc.sources.sinks import read_sheets, write_table
from sheetqc.sources.tables import SHEETS, sheet_columns


def round_trip_differences(source: DataFrame, path: str) -> DataFrame:
    """Write ``source`` as CSV under ``path``, read it back and compare row by row.

    Returns (rows, differing_rows): a row differs when any cell differs (NULL
    read as '') or when it is missing on one side.
    """
    spark = source.sparkSession
    cols = sheet_columns(source)
    # Rows meet by their place in the sheet, and only a digest of their cells travels there.
    cells = F.sha2(F.to_json(F.array(*[F.coalesce(qcol(c), F.lit("")) for c in cols])), 256)
    write_sheet_csv(source, path, cols)
    read = read_sheet_csv(spark, path, cols)
    back = sheet_positions(read.select("_site", "_file", "_pos", cells.alias("_back")))
    a = number_rows(source.select("_row", "_site", cells.alias("_src")), name="_sheet_pos")
    j = a.join(back, ["_site", "_sheet_pos"], "full")
    differs = ~F.col("_src").eqNullSafe(F.col("_back"))
    return j.agg(F.count_if(F.col("_src").isNotNull()).alias("rows"), F.count_if(differs).alias("differing_rows"))


def export_sheet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every sheet as headed CSV in row order and check that it reads back identically."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "export_sheet_csv")
    parts = []
    for a, df in ws.sheets.items():
        d = round_trip_differences(df, f"{out}/{SHEETS[a].name}")
        parts.append(d.select(F.lit(a).alias("table"), F.col("rows").cast("long"), F.col("differing_rows").cast("long")))
    return union_all(parts, spark)


def ingest_logsheets(spark: SparkSession, csv_root: str, columns: Mapping[str, list[str]], out_dir: str) -> dict[str, DataFrame]:
    """Land CSV sheets found under ``csv_root/<habitat>_<tab>/_site=<site>/`` as Parquet tables.

    ``columns`` gives each alias's sheet columns (the declared all-string schema).
    Returns alias -> landed table as read back.
    """
    landed = {}
    for a, cols in columns.items():
        loc = f"{out_dir}/{SHEETS[a].name}"
        write_table(ingest_sheet(spark, f"{csv_root}/{SHEETS[a].name}", cols), loc)
        landed[a] = spark.read.parquet(loc)
    return landed


def csv_quality_control(ws: Workspace, csv_root: str, columns: Mapping[str, list[str]], out_dir: str,
                        threshold: str = DEFAULT_THRESHOLD) -> dict[str, DataFrame]:
    """The whole job from CSV to CSV.

    Lands the sheets under ``csv_root`` (see :func:`ingest_logsheets`) and checks and repairs them with
    the catalogue and lookup tables of ``ws``. Besides the outputs of the whole job, ``out_dir`` gets the
    filtered sheets (``filtered_csv/``) and the repaired ones (``repaired_csv/``) as gzipped headed CSV, a
    file for each table and site. Returns alias -> repaired sheet as read back from its files, ``_row`` being
    the position of a record in its file.
    """
    check_threshold(threshold)
    landed = ingest_logsheets(ws.spark, csv_root, columns, f"{out_dir}/landed")
    job = Workspace(ws.spark, landed, lambda: ws.catalogue, lambda: ws.taxon_pages, lambda: ws.person_responses)
    run_quality_control(job, out_dir, threshold)
    repaired = {}
    for a, cols in columns.items():
        name = SHEETS[a].name
        stages = read_sheets(ws.spark, {s: f"{out_dir}/{s}/{name}" for s in ("filtered", "transformed")})
        write_sheet_csv(stages["filtered"].drop(BLANKED), f"{out_dir}/filtered_csv/{name}", cols, one_file_per_site=True)
        write_sheet_csv(stages["transformed"], f"{out_dir}/repaired_csv/{name}", cols, one_file_per_site=True)
        repaired[a] = ingest_sheet(ws.spark, f"{out_dir}/repaired_csv/{name}", cols)
    return repaired


def records(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """One row per record of the sheets: table, site, record number and its cells in header order."""
    return union_all([
        df.select(F.lit(a).alias("table"), "_site", F.col("_row").cast("long").alias("record"),
                  F.array(*[F.coalesce(qcol(c), F.lit("")) for c in sheet_columns(df)]).alias("cells"))
        for a, df in sheets.items()
    ], next(iter(sheets.values())).sparkSession)


def landing_counts(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and site: rows landed and the largest row number."""
    return union_all([
        df.groupBy("_site").agg(F.count(F.lit(1)).cast("long").alias("rows"), F.max("_row").cast("long").alias("max_row"))
        .select(F.lit(a).alias("table"), "_site", "rows", "max_row")
        for a, df in landed.items()
    ], next(iter(landed.values())).sparkSession)
