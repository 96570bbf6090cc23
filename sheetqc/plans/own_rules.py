"""The whole job with rules of one's own: two that propose repairs, and one that looks into another sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.operators.rules import Sheet
from sheetqc.operators.validate import Reference, Rule
from sheetqc.operators.violations import VIOLATION_COLUMNS, Finding
from sheetqc.plans.quality_control import DEFAULT_THRESHOLD, run_quality_control
from sheetqc.plans.rulepack import COMM_SAMP_VOCABULARY
from sheetqc.plans.workspace import open_workspace
from sheetqc.session import run_dir
from sheetqc.sources.tables import HABITATS

DECIMAL_COMMA = r"\A[0-9]+,[0-9]+\z"


def decimal_comma(sheet: Sheet, habitat: str) -> list[Finding]:
    """A depth like '1,5', which is meant as 1.5."""
    c = sheet.col("depth")
    return [Finding("depth", sql.rlike(c, DECIMAL_COMMA), "decimal comma", c,
                    sql.lit("depth should have a decimal point"), f"replace({c}, ',', '.')")]


def community_case(sheet: Sheet, habitat: str) -> list[Finding]:
    """A community size that only its capital letters keep out of the vocabulary."""
    c = sheet.col("comm_samp")
    words = ", ".join(sql.lit(w) for w in COMM_SAMP_VOCABULARY)
    return [Finding("comm_samp", f"({c} NOT IN ({words}) AND lower({c}) IN ({words}))", "community case", c,
                    sql.lit("comm_samp should be in lower case"), f"lower({c})")]


OWN_RULES = (
    Rule("decimal comma", "sampling", HABITATS, local=decimal_comma),
    Rule("community case", "sampling", ("sediment",), local=community_case),
    Rule("unmeasured sample", "sampling", HABITATS, reference=Reference(
        "source_mat_id", "measured", "source_mat_id", "unmeasured sample", "no measurement refers to this sample")),
)


def run_with_own_rules(spark: SparkSession, data_dir: str, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """The whole job over a workspace folder with ``OWN_RULES`` beside the shipped ones; returns their findings."""
    out = run_dir(spark, "run_with_own_rules")
    run_quality_control(open_workspace(spark, data_dir), out, threshold, more_rules=OWN_RULES)
    found = spark.read.parquet(f"{out}/violations")
    return found.where(F.col("diagnosis").isin(*[r.name for r in OWN_RULES])).select(*VIOLATION_COLUMNS)
