"""Publishes the quality-controlled measurements, each with its sample and site, in typed columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.functions.parse import INTEGER_PATTERN
from sheetqc.operators.relations import attach_context, latest_by_key
from sheetqc.operators.rules import CONTEXT_SITE_ID
from sheetqc.operators.validate import winning_repairs
from sheetqc.operators.violations import union_all
from sheetqc.plans.quality_control import BLANKED, DEFAULT_THRESHOLD, run_filter
from sheetqc.plans.rulepack import DEFAULT_ID_PREFIX, logsheet_rules
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.session import run_dir
from sheetqc.sources.sinks import write_table
from sheetqc.sources.tables import SHEETS, alias

KEY = "source_mat_id"
# Rows without a sample id are dealt out over so many parts where they meet the samples.
EMPTY_KEY_PARTS = 256


def finite_double(x: str) -> str:
    """SQL of a decimal text as DOUBLE; NULL for other texts and for numbers beyond its range."""
    return f"nullif(nullif({sql.decimal_value(x)}, double('infinity')), double('-infinity'))"


def whole_number(x: str) -> str:
    """SQL of an integer text as BIGINT; NULL for other texts and for numbers beyond its range."""
    return f"CASE WHEN {sql.rlike(x, INTEGER_PATTERN)} THEN try_cast({x} AS BIGINT) END"


# Published column -> its type, by tab.
SAMPLE_COLUMNS = {"collection_date": sql.strict_date, "depth": finite_double, "scientific_name": str}
MEASURED_COLUMNS = {c: finite_double for c in ("ph", "temp", "salinity", "chlorophyll")} | {"nitrate_count": whole_number}


def published_measurements(sheets: Mapping[str, DataFrame], habitat: str, ws: Workspace,
                           id_prefix: str = DEFAULT_ID_PREFIX) -> DataFrame:
    """Every measured row of the filtered ``sheets`` of a habitat that is not empty, repaired and typed.

    Its sample is the sampling row with the same id; of several, the one that landed last, then the one
    with the highest number. A row without id or sample stays, with the sample's columns null. A cell that
    does not fit its column's type is null, and so is a number beyond the type's range. ``env_material``
    holds the term URIs of a repaired cell in order, null if the cell had no repair.
    """
    rules, contexts = logsheet_rules(habitat, id_prefix), ws.contexts()

    def repaired(tab: str, columns: dict, *more: str) -> DataFrame:
        a = alias(habitat, tab)
        base, repairs = winning_repairs(a, sheets[a], rules, ws.specs, contexts)
        present = set(base.columns)

        def cell(c: str) -> str:
            own = sql.name(c) if c in present else sql.NULL
            return f"coalesce({repairs[c]}, {own})" if c in repairs else own

        # Each repaired cell becomes an attribute before it is converted, so it is worked out once.
        texts = base.selectExpr("_row", "_site", *more, *[f"{cell(c)} AS {c}" for c in (KEY, *columns)],
                                f"split({repairs.get('env_material', sql.NULL)}, ';', -1) AS env_material")
        return texts.selectExpr("_row", "_site", *more, KEY, "env_material", *[f"{kind(c)} AS {c}" for c, kind in columns.items()])

    samples = latest_by_key(repaired("sampling", SAMPLE_COLUMNS, "_loaded_at"), KEY, [*SAMPLE_COLUMNS, "env_material"])
    measured = repaired("measured", MEASURED_COLUMNS).drop("env_material")
    part = F.when(F.col(KEY).isNull(), 1 + F.pmod(F.xxhash64("_row"), F.lit(EMPTY_KEY_PARTS))).otherwise(F.lit(0).cast("long"))
    joined = measured.withColumn("_part", part).join(samples.withColumn("_part", F.lit(0).cast("long")), [KEY, "_part"], "left")
    return attach_context(joined, contexts[habitat]).select(
        F.lit(alias(habitat, "measured")).alias("table"), F.col("_row").cast("long"), "_site", KEY,
        F.col(CONTEXT_SITE_ID).alias("site_id"), *SAMPLE_COLUMNS, "env_material", *MEASURED_COLUMNS)


def publish_measurements(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """Filter and repair the workspace's sheets and write its measurements for analysis."""
    ws = open_workspace(spark, data_dir)
    out = run_dir(spark, "publish_measurements")
    filtered = {a: df.drop(BLANKED) for a, df in run_filter(ws, threshold, f"{out}/filtered").items()}
    habitats = [SHEETS[a].habitat for a in filtered if SHEETS[a].tab == "measured"]
    write_table(union_all([published_measurements(filtered, h, ws) for h in habitats], spark), f"{out}/measurements", ["table"])
    columns = ["table", "_row", "_site", KEY, "site_id", *SAMPLE_COLUMNS, "env_material", *MEASURED_COLUMNS]
    return spark.read.parquet(f"{out}/measurements").select(*columns)
