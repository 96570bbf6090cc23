"""Runs as of a past day, and the comparison of two runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.operators.authority import orcid_labels, single_label, taxon_labels
from sheetqc.operators.comparison import compare_findings
from sheetqc.operators.relations import site_context_at
from sheetqc.operators.validate import context_columns, validate
from sheetqc.plans.quality_control import BLANKED, filter_sheets
from sheetqc.plans.rulepack import DEFAULT_ID_PREFIX, logsheet_rules
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.session import run_dir
from sheetqc.sources.sinks import read_sheets, write_sheets, write_table
from sheetqc.sources.tables import HABITATS, SHEETS, load_table


def findings_as_of(ws: Workspace, day: str, landings: Mapping[str, DataFrame], refetches: Mapping[str, DataFrame],
                   out_dir: str, id_prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """The violations that a run at the start of ``day`` (UTC), cut off at that day, would have found; written to ``out_dir``.

    Only sampling and measured rows that had landed count. ``landings`` (habitat -> context rows as they
    landed) give each site its context of the time; observatory sheets are checked as they stand. Answers in
    ``refetches`` ('taxon', 'orcid') stored before the day rank like the workspace's own.
    """
    def then(df: DataFrame) -> DataFrame:
        return df.where(F.col("_loaded_at") < F.lit(f"{day} 00:00:00+00:00").cast("timestamp"))

    landed = {a: df if SHEETS[a].tab == "observatory" else then(df) for a, df in ws.sheets.items()}
    filtered = read_sheets(ws.spark, write_sheets(filter_sheets(landed, day), f"{out_dir}/filtered", (BLANKED,)))
    contexts = {h: site_context_at(then(df), context_columns(h)) for h, df in landings.items()}
    taxa = taxon_labels(ws.taxon_pages).unionByName(taxon_labels(then(refetches["taxon"])))
    persons = orcid_labels(ws.person_responses).unionByName(orcid_labels(then(refetches["orcid"])))
    authorities = {"taxon": single_label(taxa), "orcid": single_label(persons)}
    write_table(validate(filtered, logsheet_rules("all", id_prefix), ws.specs, contexts, authorities), f"{out_dir}/violations", ["table"])
    return ws.spark.read.parquet(f"{out_dir}/violations")


def compare_runs(spark: SparkSession, data_dir: str, first: str = "2023-01-01", second: str = "2024-01-01") -> DataFrame:
    """Which findings a run as of one day and a run as of another have in common, and which only one of them has."""
    ws = open_workspace(spark, data_dir)
    landings = {h: load_table(spark, data_dir, f"{h}_observatory_landings") for h in HABITATS}
    refetches = {"taxon": load_table(spark, data_dir, "taxon_refetches"), "orcid": load_table(spark, data_dir, "person_refetches")}
    out = run_dir(spark, "compare_runs")
    return compare_findings(*[findings_as_of(ws, day, landings, refetches, f"{out}/{day}") for day in (first, second)])
