"""How findings that depend on the site context changed while the context was landed again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions.text import normalized
from sheetqc.operators.cleaning import clean
from sheetqc.operators.relations import value_periods
from sheetqc.operators.rules import CONTEXT_DEPTH, CONTEXT_SITE_ID
from sheetqc.operators.validate import DEPTH_COLUMN, SITE_ID_COLUMN, columns_read, local_findings
from sheetqc.operators.violations import VIOLATION_COLUMNS, evaluate, union_all
from sheetqc.plans.rulepack import logsheet_rules, select_rules
from sheetqc.plans.workspace import open_workspace
from sheetqc.session import broadcast_if_small
from sheetqc.sources.tables import SHEETS, load_table


def findings_over_time(sampling: DataFrame, table: str, landings: DataFrame, rule: str, context: str, value: Column, before: Column) -> DataFrame:
    """The findings of a ``rule`` on a sampling sheet, with the period ``since`` - ``until`` in which each stood.

    The rule sees the site's ``value`` as the column ``context``: at any time that of the latest of the
    site's ``landings``, ``before`` until the first. A row's findings begin when the row landed. One that does
    not depend on the context stands from then on. ``value`` must be so chosen that different values
    give different messages.
    """
    findings, _ = local_findings(table, sampling, select_rules(logsheet_rules("all"), {rule}), None)
    rows = clean(columns_read(sampling, findings))
    lasting = [f for f in findings if context not in f"{f.failed} {f.message}"]
    changing = [f for f in findings if f not in lasting]

    periods = value_periods(landings, value, before).withColumnRenamed("value", context)
    # A site without any landing has no periods: its rows have no context for good.
    met = rows.join(broadcast_if_small(periods), "_site", "left").where("until is null or until > _loaded_at")
    met = met.withColumn("since", F.greatest("since", "_loaded_at"))
    always = rows.withColumns({context: F.lit(None).cast("string"), "since": F.col("_loaded_at"), "until": F.lit(None).cast("timestamp")})
    return union_all([evaluate(df, table, own, ("since", "until")) for df, own in ((met, changing), (always, lasting)) if own], sampling.sparkSession)


def replay_context_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each finding on depths and sample ids stood, given what was known of the site at the time."""
    ws = open_workspace(spark, data_dir)
    parts = []
    for a, df in ws.select(("sampling",)).items():
        habitat = SHEETS[a].habitat
        landings = load_table(spark, data_dir, f"{habitat}_observatory_landings")
        site = F.replace(F.coalesce(normalized(SITE_ID_COLUMN[habitat]), F.lit("")), F.lit(" "), F.lit("_"))  # as it stands in sample ids
        parts.append(findings_over_time(df, a, landings, "depth", CONTEXT_DEPTH, normalized(DEPTH_COLUMN), F.lit(None)))
        parts.append(findings_over_time(df, a, landings, "source_mat_id", CONTEXT_SITE_ID, site, F.lit("")))
    return union_all(parts, spark).select(*[c for c in VIOLATION_COLUMNS if c != "repair"], "since", "until")
