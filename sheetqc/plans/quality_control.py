"""The whole quality-control job and the jobs built on its stages.

Stages: cut the sampling sheets off at a date and cascade the cut to the
measured sheets (filter), normalise and check everything (validate), report
the findings without a repair, and write repaired copies of the sheets. Each
stage's output is written once and read back by the next, so no stage is
recomputed by its consumers.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions.parse import leading_date
from sheetqc.functions.text import blank_if_null, normalized, ustrip
from sheetqc.operators.cleaning import clean, mask_from_date, number_rows as rank_rows
from sheetqc.operators.cleaning import normalize_cells as normalize
from sheetqc.operators.relations import mask_orphans as cascade, orphan_flags
from sheetqc.operators.repairs import apply_repairs as repair, changed_cells
from sheetqc.operators.report import annotate_violations as annotate
from sheetqc.operators.report import violation_report as report
from sheetqc.operators.resubmissions import repeated_ids
from sheetqc.operators.validate import Rule, changed_cells_in_place, repair_in_place
from sheetqc.operators.violations import VIOLATION_COLUMNS, union_all
from sheetqc.plans.checks import all_violations
from sheetqc.plans.rulepack import DEFAULT_ID_PREFIX, logsheet_rules as rule_pack
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.session import broadcast_if_small, run_dir
from sheetqc.sources.sinks import read_sheets, write_csv, write_sheets, write_table
from sheetqc.sources.tables import SHEETS, alias, habitats_for, sheet_columns

DEFAULT_THRESHOLD = "2024-01-01"
BLANKED = "_blanked"
ANNOTATED_COLUMNS = VIOLATION_COLUMNS + ["file_path", "data_type", "nullable"]


def check_threshold(threshold: str) -> str:
    """Accept only a real calendar date written YYYY-MM-DD."""
    if not isinstance(threshold, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", threshold):
        raise ValueError(f"the cut-off must be a calendar date like 2024-01-31, not {threshold!r}")
    try:
        datetime.date.fromisoformat(threshold)
    except ValueError as e:
        raise ValueError(f"the cut-off must be a calendar date like 2024-01-31, not {threshold!r}") from e
    return threshold


def site_thresholds(thresholds: DataFrame) -> DataFrame:
    """(_site, _threshold DATE) from a table of per-site YYYY-MM-DD thresholds; bad dates are rejected."""
    t = thresholds.select("_site", F.col("threshold").cast("string").alias("threshold"))
    bad = t.where(leading_date(F.col("threshold")).isNull() | (F.length("threshold") != 10)).limit(1).collect()
    if bad:
        raise ValueError(f"threshold {bad[0]['threshold']!r} of site {bad[0]['_site']!r} is not a YYYY-MM-DD date")
    return t.select("_site", F.to_date("threshold", "yyyy-MM-dd").alias("_threshold"))


def filter_sheets(sheets: Mapping[str, DataFrame], threshold: str | DataFrame) -> dict[str, DataFrame]:
    """Cut-off and cascade: the filtered sheets, each row flagged in ``_blanked``.

    Sampling rows dated on or after ``threshold`` are blanked; measured rows
    whose raw sample key is absent from the blanked sampling sheet of the same
    habitat are blanked; observatory sheets pass unchanged. Row counts and
    metadata are unchanged. ``threshold`` is one YYYY-MM-DD date, or a table
    ``(_site, threshold)`` giving each site its own date (sites missing from
    it are not cut).
    """
    per_site = None
    if isinstance(threshold, str):
        check_threshold(threshold)
    else:
        per_site = broadcast_if_small(site_thresholds(threshold))
    out: dict[str, DataFrame] = {}
    for h in habitats_for("all"):
        s, m, o = alias(h, "sampling"), alias(h, "measured"), alias(h, "observatory")
        if s in sheets:
            if per_site is None:
                out[s] = mask_from_date(sheets[s], "collection_date", threshold, BLANKED)
            else:
                joined = sheets[s].join(per_site, "_site", "left")
                out[s] = mask_from_date(joined, "collection_date", F.col("_threshold"), BLANKED).drop("_threshold")
        if m in sheets:
            if s not in out:
                raise ValueError(f"the cascade to {m} needs the sampling sheet {s}")
            out[m] = cascade(sheets[m], out[s], "source_mat_id", BLANKED)
        if o in sheets:
            out[o] = sheets[o]
    return out


def measured_flags(filtered: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(a).alias("table"), F.col("_row").cast("long"), F.col(BLANKED).alias("blanked"))
        for a, df in filtered.items() if SHEETS[a].tab == "measured"
    ]
    return union_all(parts, next(iter(filtered.values())).sparkSession)


def run_filter(ws: Workspace, threshold: str | DataFrame, out_dir: str, habitat: str = "all") -> dict[str, DataFrame]:
    """Write the filtered sheets under ``out_dir`` and return them as read back."""
    sheets = ws.select(habitat=habitat)
    return read_sheets(ws.spark, write_sheets(filter_sheets(sheets, threshold), out_dir, sources=sheets))


def run_validate(ws: Workspace, filtered: Mapping[str, DataFrame], out_dir: str, habitat: str = "all",
                 id_prefix: str = DEFAULT_ID_PREFIX, more_rules: Sequence[Rule] = ()) -> DataFrame:
    """Write the annotated violations table (partitioned by table) and return it as read back."""
    sheets = {a: df.drop(BLANKED) if BLANKED in df.columns else df for a, df in filtered.items()}
    v = annotate(all_violations(ws, sheets, habitat, id_prefix, more_rules), ws.resolved)
    write_table(v, out_dir, ["table"])
    return ws.spark.read.parquet(out_dir)


def run_repair(filtered: Mapping[str, DataFrame], violations: DataFrame, out_dir: str) -> dict[str, str]:
    """Write repaired sheets: normalised, empty rows dropped, the violations' repairs applied."""
    repaired = {a: repair(clean(df.drop(BLANKED) if BLANKED in df.columns else df), violations, a)
                for a, df in filtered.items()}
    return write_sheets(repaired, out_dir)


def run_repair_in_place(ws: Workspace, filtered: Mapping[str, DataFrame], out_dir: str,
                        habitat: str = "all", id_prefix: str = DEFAULT_ID_PREFIX,
                        more_rules: Sequence[Rule] = ()) -> dict[str, str]:
    """Write repaired sheets with each row's repairs chosen while the row is checked (no join)."""
    sheets = {a: df.drop(BLANKED) if BLANKED in df.columns else df for a, df in filtered.items()}
    rules = [*rule_pack(habitat, id_prefix), *more_rules]
    contexts = ws.contexts(sheets)
    repaired = {a: repair_in_place(a, df, rules, ws.specs, contexts) for a, df in sheets.items()}
    return write_sheets(repaired, out_dir)


def run_quality_control(ws: Workspace, out_dir: str, threshold: str | DataFrame = DEFAULT_THRESHOLD,
                        habitat: str = "all", id_prefix: str = DEFAULT_ID_PREFIX,
                        more_rules: Sequence[Rule] = ()) -> DataFrame:
    """The whole job; writes filtered/, violations/, report/ and transformed/ under ``out_dir``.

    ``threshold`` is one date or a per-site table (see :func:`filter_sheets`);
    ``id_prefix`` is the network prefix of sample ids. ``more_rules`` run after
    the shipped ones, so their repairs win; the shipped rules' findings stay as
    they are. Returns the report rows.
    """
    if isinstance(threshold, str):
        check_threshold(threshold)
    habitats_for(habitat)
    filtered = run_filter(ws, threshold, f"{out_dir}/filtered", habitat)
    violations = run_validate(ws, filtered, f"{out_dir}/violations", habitat, id_prefix, more_rules)
    rep = report(violations)
    write_csv(rep, f"{out_dir}/report")
    run_repair_in_place(ws, filtered, f"{out_dir}/transformed", habitat, id_prefix, more_rules)
    return rep


# Jobs over a workspace folder -------------------------------------------------


def filter_logsheets(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Write the filtered sheets; return each measured row with its blanked flag."""
    ws = open_workspace(spark, data_dir)
    filtered = run_filter(ws, threshold, run_dir(spark, "filter_logsheets"))
    return measured_flags(filtered)


def mask_from_date_job(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Sampling rows with their blanked flag and collection_date after masking."""
    ws = open_workspace(spark, data_dir)
    parts = []
    for a, df in ws.select(("sampling",)).items():
        m = mask_from_date(df, "collection_date", check_threshold(threshold), BLANKED)
        parts.append(m.select(F.lit(a).alias("table"), F.col("_row").cast("long"),
                              F.col(BLANKED).alias("blanked"), "collection_date"))
    return union_all(parts, spark)


def mask_orphans_job(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Measured rows with a flag telling whether the cascade blanked them."""
    ws = open_workspace(spark, data_dir)
    filtered = filter_sheets(ws.select(("sampling", "measured")), threshold)
    return measured_flags(filtered).withColumnRenamed("blanked", "orphan")


def orphan_measurements(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Measured rows blanked by the cascade, their raw key, and whether a trimmed key would match."""
    ws = open_workspace(spark, data_dir)
    parts = []
    for h in habitats_for("all"):
        s, m = alias(h, "sampling"), alias(h, "measured")
        sampling = mask_from_date(ws.sheets[s], "collection_date", threshold, BLANKED)
        flagged = orphan_flags(ws.sheets[m].select("_row", "source_mat_id"), sampling, "source_mat_id")
        orphans = flagged.where("orphan").select(
            "_row", blank_if_null(F.col("source_mat_id")).alias("source_mat_id")
        )
        trimmed = (
            sampling.where(~F.col(BLANKED))
            .select(ustrip(blank_if_null(F.col("source_mat_id"))).alias("_trimmed"))
            .distinct()
            .withColumn("has_trimmed_match", F.lit(True))
        )
        joined = orphans.withColumn("_trimmed", ustrip(F.col("source_mat_id"))).join(trimmed, "_trimmed", "left")
        parts.append(joined.select(
            F.lit(m).alias("table"), F.col("_row").cast("long"), "source_mat_id",
            F.coalesce(F.col("has_trimmed_match"), F.lit(False)).alias("has_trimmed_match"),
        ))
    return union_all(parts, spark)


def cutoff_audit(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Per habitat and site: sampling rows and those the cut-off blanked, measured rows and those the cascade blanked."""
    ws = open_workspace(spark, data_dir)
    filtered = filter_sheets(ws.select(("sampling", "measured")), threshold)
    parts = []
    for h in habitats_for("all"):
        s, m = alias(h, "sampling"), alias(h, "measured")
        sc = filtered[s].groupBy("_site").agg(
            F.count(F.lit(1)).alias("sampling_rows"), F.count_if(F.col(BLANKED)).alias("sampling_blanked"))
        mc = filtered[m].groupBy("_site").agg(
            F.count(F.lit(1)).alias("measured_rows"), F.count_if(F.col(BLANKED)).alias("measured_blanked"))
        j = sc.join(mc, "_site", "full")
        parts.append(j.select(
            F.lit(h).alias("habitat"), "_site",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("sampling_rows", "sampling_blanked", "measured_rows", "measured_blanked")],
        ))
    return union_all(parts, spark)


def validate_logsheets(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD,
                       habitat: str = "all") -> DataFrame:
    """The violations table of the filtered sheets, annotated, written once."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "validate_logsheets")
    filtered = run_filter(ws, threshold, f"{out}/filtered", habitat)
    return run_validate(ws, filtered, f"{out}/violations", habitat).select(*ANNOTATED_COLUMNS)


def create_report(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """The people-facing report of the filtered sheets, written as headed CSV."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "create_report")
    filtered = run_filter(ws, threshold, f"{out}/filtered")
    rep = report(run_validate(ws, filtered, f"{out}/violations"))
    write_csv(rep, f"{out}/report")
    return rep


def run_quality_control_job(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD,
                            habitat: str = "all") -> DataFrame:
    """The whole job over a workspace folder; outputs go to a new run folder."""
    ws = open_workspace(spark, data_dir)
    return run_quality_control(ws, run_dir(spark, "run_quality_control"), threshold, habitat)


def repair_logsheets(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Write repaired sheets; return each changed cell with its old and new value."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "repair_logsheets")
    filtered = run_filter(ws, threshold, f"{out}/filtered")
    run_validate(ws, filtered, f"{out}/violations")
    run_repair_in_place(ws, filtered, f"{out}/transformed")
    return changed_by_repairs(ws, {a: df.drop(BLANKED) for a, df in filtered.items()}).drop("_site")


def changed_by_repairs(ws: Workspace, sheets: Mapping[str, DataFrame]) -> DataFrame:
    """The cells of ``sheets`` that the repairs of the shipped rules and the schema change."""
    rules, contexts = rule_pack("all"), ws.contexts(sheets)
    return union_all([changed_cells_in_place(a, df, rules, ws.specs, contexts) for a, df in sheets.items()], ws.spark)


def _raw_repairs(ws: Workspace, job: str) -> tuple[DataFrame, list[DataFrame]]:
    """Violations of the raw sheets (written once, since every sheet reads them) and the changed cells."""
    out = run_dir(ws.spark, job)
    write_table(all_violations(ws), f"{out}/violations", ["table"])
    v = ws.spark.read.parquet(f"{out}/violations")
    return v, [changed_cells(clean(df), v, a) for a, df in ws.sheets.items()]


def apply_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the normalised sheets that the winning repairs change, with their new value.

    Repairs come only from findings on the row itself, so the winner of each
    cell is chosen in the projection that checks the row (no violations table
    round trip and no join).
    """
    ws = open_workspace(spark, data_dir)
    return changed_by_repairs(ws, ws.sheets).select("table", "_row", "column", "new_value")


def repair_preview_by_site(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """The cells that a run would repair, with their site, old and new value. Nothing is written."""
    ws = open_workspace(spark, data_dir)
    filtered = {a: df.drop(BLANKED) for a, df in filter_sheets(ws.sheets, threshold).items()}
    return changed_by_repairs(ws, filtered)


def repeated_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ids on several sampling rows, with the columns in which those rows disagree."""
    ws = open_workspace(spark, data_dir)
    return union_all([
        repeated_ids(clean(df), "source_mat_id").select(F.lit(a).alias("table"), "*")
        for a, df in ws.select(("sampling",)).items()
    ], spark)


def repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis: findings, those with a repair, and cells the repairs change."""
    ws = open_workspace(spark, data_dir)
    v, parts = _raw_repairs(ws, "repair_coverage")
    changed = union_all(parts, spark).select(
        "table", "_site", F.col("_row").alias("row"), "column", F.lit(True).alias("_changed"))
    address = ["table", "_site", "row", "column"]
    cells = v.select("diagnosis", *address).distinct().join(changed, address, "left")
    changed_per = cells.groupBy("diagnosis").agg(F.count_if(F.col("_changed").isNotNull()).alias("cells_changed"))
    counts = v.groupBy("diagnosis").agg(
        F.count(F.lit(1)).alias("n"), F.count("repair").alias("n_repairable"))
    return counts.join(changed_per, "diagnosis", "left").select(
        "diagnosis", F.col("n").cast("long"), F.col("n_repairable").cast("long"),
        F.coalesce(F.col("cells_changed"), F.lit(0)).cast("long").alias("cells_changed"),
        (F.col("n_repairable") / F.col("n")).cast("double").alias("share"),
    )


def violation_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings per site, table, column and diagnosis, with how many carry a repair."""
    v = all_violations(open_workspace(spark, data_dir))
    return v.groupBy("_site", "table", "column", "diagnosis").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.count("repair").cast("long").alias("n_repairable"))


def violation_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings on sampling sheets per collection month and diagnosis."""
    ws = open_workspace(spark, data_dir)
    sampling = ws.select(("sampling",))
    v = all_violations(ws).where(F.col("table").isin(*list(sampling)))
    dates = union_all([
        df.select(F.lit(a).alias("table"), "_site", F.col("_row").cast("long").alias("row"),
                  normalized("collection_date").alias("_date"))
        for a, df in sampling.items()
    ], spark)
    month = F.when(leading_date(F.col("_date")).isNotNull(), F.substring("_date", 1, 7))
    joined = v.join(dates, ["table", "_site", "row"], "left").withColumn("month", month)
    return joined.groupBy("table", "month", "diagnosis").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.count_distinct("_site", "row").cast("long").alias("n_rows"))


def clean_or_quarantined(rows: DataFrame, bad: DataFrame) -> DataFrame:
    """``rows`` with the findings that ``bad`` has for them, and ``rows`` telling which table they go to.

    The short side is hashed, so the wide rows are moved once and neither sorted nor spilled.
    """
    joined = rows.join(bad.hint("shuffle_hash"), ["_site", "_row"], "left")
    return joined.withColumn("rows", F.when(F.col("n_findings").isNull(), "clean").otherwise("quarantine"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows with at least one unrepairable finding, with their reasons.

    Each sheet is written in two tables, ``split/<sheet>/rows=quarantine`` and ``split/<sheet>/rows=clean``.
    """
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "quarantine_bad_rows")
    filtered = run_filter(ws, threshold, f"{out}/filtered")
    v = run_validate(ws, filtered, f"{out}/violations")
    bad = v.where(F.col("repair").isNull()).groupBy("table", "_site", F.col("row").alias("_row")).agg(
        F.count(F.lit(1)).cast("long").alias("n_findings"),
        F.array_sort(F.collect_set("diagnosis")).alias("reasons"),
    )
    write_table(bad, f"{out}/reasons")
    bad = spark.read.parquet(f"{out}/reasons")
    for a, df in filtered.items():
        rows = clean(df.drop(BLANKED))
        mine = bad.where(F.col("table") == a).drop("table")
        write_table(clean_or_quarantined(rows, mine), f"{out}/split/{SHEETS[a].name}", ["rows"])
    return bad.select("table", F.col("_row").cast("long"), "n_findings", "reasons")


def revalidate_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema checks and rules run again on the repaired sheets."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "revalidate_repaired")
    v = all_violations(ws)
    write_table(v, f"{out}/violations", ["table"])
    v = spark.read.parquet(f"{out}/violations")
    repaired = {a: repair(clean(df), v, a) for a, df in ws.sheets.items()}
    again = read_sheets(spark, write_sheets(repaired, f"{out}/transformed"))
    return all_violations(ws, again).select(*VIOLATION_COLUMNS)


def normalize_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet cell, addressed by table, row and column, after normalisation."""
    ws = open_workspace(spark, data_dir)
    parts = []
    for a, df in ws.sheets.items():
        cols = sheet_columns(df)
        n = normalize(df.select("_row", *cols))
        parts.append(
            n.unpivot("_row", cols, "column", "out").select(
                F.lit(a).alias("table"), F.col("_row").cast("long"), "column", "out")
        )
    return union_all(parts, spark)


def drop_empty_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that keep at least one value after normalisation, with their unchanged numbers."""
    ws = open_workspace(spark, data_dir)
    return union_all([
        clean(df).select(F.lit(a).alias("table"), F.col("_row").cast("long"), "_site")
        for a, df in ws.sheets.items()
    ], spark)


def number_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sampling row's 1-based position within its site's sheet."""
    ws = open_workspace(spark, data_dir)
    return union_all([
        rank_rows(df.select("_row", "_site")).select(
            F.lit(a).alias("table"), "_site", F.col("_row").cast("long"), "pos")
        for a, df in ws.select(("sampling",)).items()
    ], spark)
