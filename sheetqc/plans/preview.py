"""How much data a run would admit, and how many findings it would report, for each possible cut-off date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions.parse import leading_date
from sheetqc.functions.text import blank_if_null
from sheetqc.operators.violations import union_all
from sheetqc.plans.checks import all_violations
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.sources.tables import SHEETS, alias

FIRST, LAST = "2018-02-01", "2025-07-01"
COUNTS = ["sampling_rows", "measured_rows", "findings", "report_rows"]


def next_month(day: Column) -> Column:
    """The first cut-off date that lies after ``day``; cut-off dates are first days of a month."""
    return F.add_months(F.trunc(day, "month"), 1)


def admitted_periods(ws: Workspace) -> DataFrame:
    """(table, _site, row, since, until) of every sheet row that some cut-off date admits.

    A run admits the row if its cut-off date is ``since`` or later and, unless ``until`` is null, before
    ``until``. Sampling rows enter once the cut-off date has passed their own; measured rows enter with
    the first sample of their id. Rows without an id match any sample without one, and blanked samples
    have none, so they can also leave: when no sample is blanked any more.
    """
    parts = []
    always, never = F.lit("0001-01-01").cast("date"), F.lit(None).cast("date")

    def add(a: str, rows: DataFrame, since: Column, until: Column = never) -> None:
        parts.append(rows.select(F.lit(a).alias("table"), "_site", F.col("_row").cast("long").alias("row"),
                                 since.alias("since"), until.alias("until")))

    key = blank_if_null(F.col("source_mat_id")).alias("_key")
    for a, df in ws.select(("observatory",)).items():
        add(a, df, always)
    for a, df in ws.select(("sampling",)).items():
        day = leading_date(F.col("collection_date"))
        since = F.coalesce(next_month(day), always)
        add(a, df, since)
        m = alias(SHEETS[a].habitat, "measured")
        if m not in ws.sheets:
            continue
        measured = ws.sheets[m].select("_site", "_row", key)
        samples = df.select(key, since.alias("_since")).where("_key != ''").groupBy("_key").agg(F.min("_since").alias("_since"))
        add(m, measured.join(samples, "_key"), F.col("_since"))
        without = df.select(key, day.alias("_day")).agg(F.coalesce(F.bool_or(F.col("_key") == ""), F.lit(False)), F.max("_day")).first()
        if without[0]:
            add(m, measured.where("_key = ''"), always)
        elif without[1] is not None:
            add(m, measured.where("_key = ''"), always, next_month(F.lit(without[1])))
    return union_all(parts, ws.spark)


def count_by_threshold(ws: Workspace, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Per cut-off date (first days of the months ``first`` to ``last``) and site: rows admitted, findings, rows reported.

    A row's findings do not depend on the cut-off date, only whether the row is admitted does. So the sheets
    are checked once, each row adds its counts where it enters and takes them back where it leaves, and
    running sums over the months of a site give the counts of every date.
    """
    found = all_violations(ws).groupBy("table", "_site", "row").agg(
        F.count(F.lit(1)).alias("findings"), F.count_if(F.col("repair").isNull()).alias("report_rows"))
    rows = admitted_periods(ws).join(found, ["table", "_site", "row"], "left")
    tab = {t: F.col("table").isin(*[a for a, s in SHEETS.items() if s.tab == t]) for t in ("sampling", "measured")}
    periods = rows.groupBy("_site", "since", "until").agg(
        F.count_if(tab["sampling"]).alias("sampling_rows"), F.count_if(tab["measured"]).alias("measured_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("findings", "report_rows")])
    start, end = (F.lit(d).cast("date") for d in (first, last))
    enter = periods.select("_site", F.greatest("since", start).alias("threshold"), *COUNTS)
    leave = periods.where("until IS NOT NULL").select(
        "_site", F.greatest("until", start).alias("threshold"), *[(-F.col(c)).alias(c) for c in COUNTS])
    sites = union_all([df.select("_site") for df in ws.sheets.values()], ws.spark).distinct()
    grid = sites.select("_site", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("threshold"),
                        *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    changes = union_all([enter, leave, grid], ws.spark).where(F.col("threshold") <= end)
    monthly = changes.groupBy("_site", "threshold").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return monthly.selectExpr("threshold", "_site", *[
        f"CAST(sum({c}) OVER (PARTITION BY _site ORDER BY threshold) AS BIGINT) AS {c}" for c in COUNTS])


def preview_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What runs over a workspace folder would admit and report, for each cut-off date and site. Nothing is written."""
    return count_by_threshold(open_workspace(spark, data_dir))
