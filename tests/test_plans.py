"""Plan shape: one scan per sheet for the fused checks, no Python UDF on sheet data."""

import os

from sheetqc.operators.validate import validate
from sheetqc.plans.checks import check_biomass
from sheetqc.plans.rulepack import logsheet_rules, select_rules
from sheetqc.plans.workspace import open_workspace


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_schema_and_local_rules_scan_each_sheet_once(spark, data_root):
    ws = open_workspace(spark, os.path.join(data_root, "sf0.001"))
    names = {r.name for r in logsheet_rules("all")}
    rules = select_rules(logsheet_rules("all"), names, local_only=True)
    sheets = ws.select(("sampling",))
    plan = _plan(validate(sheets, rules, ws.specs, ws.contexts()))
    assert plan.count("water_sampling.parquet") == 1
    assert plan.count("sediment_sampling.parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_lookups_read_only_key_and_label_columns(spark, data_root):
    ws = open_workspace(spark, os.path.join(data_root, "sf0.001"))
    rules = select_rules(logsheet_rules("all"), {"sampl_person_orcid"}, lookup_only=True)
    df = validate(ws.select(("sampling",), habitat="water"), rules, None, None, ws.authorities)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "water_sampling.parquet" in line][0]
    assert "samp_description" not in scan and "sampl_person_orcid" in scan


def test_a_check_on_one_column_reads_only_that_column(spark, data_root):
    df = check_biomass(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "water_measured.parquet" in line]
    assert scans and all("biomass" in line and "meas_notes" not in line for line in scans)
    assert "RoundRobinPartitioning" not in _plan(df)
