"""Validate sampling rows as they land.

Each arriving row is checked against the static catalogue and observatory
context with the same fused projection as the batch job, and its findings are
appended to a Parquet table through the exactly-once file sink. The stream
keeps no state, so a row may land at any time. A row delivered more than once
gives the same findings again; :func:`row_findings` counts them once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sheetqc.operators.schema import ColumnSpec
from sheetqc.operators.validate import validate
from sheetqc.operators.violations import VIOLATION_COLUMNS
from sheetqc.plans.rulepack import DATE_ORDER, logsheet_rules, select_rules

# Rules that need nothing but the row and the site context.
LOCAL_RULES = {"depth", "source_mat_id", "comm_samp"} | {f"{x}_after_{y}" for x, y in DATE_ORDER}


def landing_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Rows of a sheet as its files land under ``path``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def row_findings(spark: SparkSession, sink: str) -> DataFrame:
    """The findings stored in ``sink``, once for each row however often it was delivered."""
    return spark.read.parquet(sink).distinct().select(*VIOLATION_COLUMNS)


def start_row_checks(spark: SparkSession, sources: Mapping[str, str], schemas: Mapping[str, StructType],
                     specs: Mapping[str, list[ColumnSpec]], contexts: Mapping[str, DataFrame], sink: str,
                     checkpoint: str, habitat: str = "all", available_now: bool = True,
                     files_per_batch: int = 1) -> StreamingQuery:
    """Start the streaming checks of the sampling sheets ``sources`` (alias -> landing folder).

    The checks are planned anew for every batch, so large deliveries should be read many files at a time.
    """
    rules = select_rules(logsheet_rules(habitat), LOCAL_RULES, local_only=True)
    streams = {a: landing_stream(spark, p, schemas[a], files_per_batch) for a, p in sources.items()}
    findings = validate(streams, rules, specs, contexts)
    writer = (
        findings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
