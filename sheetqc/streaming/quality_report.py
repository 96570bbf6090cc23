"""The people-facing report, kept current while sheets and lookup answers stream in.

What arrives is turned at once into facts that never change: the findings of each row by itself, the
labels it gives for keys, the sample ids that measured rows can refer to, and the labels that stored
answers give. Streams only append facts, so neither the order nor the grouping of arrivals matters and a
stopped stream goes on where it was. Whether a finding stands depends on facts that may come much later: a measured
row counts once its sample is there, a wrong label once its key is answered, and no longer when a second
answer disagrees with the first. That is decided when the report is read, on these narrow tables alone. Each
published report lists what it adds to the one before and what it withdraws.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetqc.functions.text import blank_if_null
from sheetqc.operators.authority import key_label_pairs, orcid_labels, single_label, taxon_labels
from sheetqc.operators.cleaning import clean, mask_from_date
from sheetqc.operators.comparison import count_both
from sheetqc.operators.relations import attach_context, orphan_flags
from sheetqc.operators.report import REPORT_COLUMNS, annotate_violations, violation_report
from sheetqc.operators.validate import columns_read, local_findings, lookup_findings, validate, wanted_lookups
from sheetqc.operators.violations import VIOLATION_COLUMNS, evaluate, union_all
from sheetqc.plans.quality_control import DEFAULT_THRESHOLD, check_threshold
from sheetqc.plans.rulepack import DEFAULT_ID_PREFIX, logsheet_rules
from sheetqc.plans.workspace import Workspace
from sheetqc.sources.commits import CommitLog
from sheetqc.sources.sinks import write_table
from sheetqc.sources.tables import SHEETS, alias, habitats_for

KEY = "source_mat_id"
LABELS = {"taxon": taxon_labels, "orcid": orcid_labels}
FACTS = {
    "findings": "diagnosis string, table string, column string, row long, value string, extended_diagnosis string, repair string, _site string, rule_seq int, _key string",
    "labels": "table string, _row long, _site string, key_column string, label_column string, key string, label string, rule_seq int, authority string",
    "samples": "habitat string, _key string",
    "answers": "authority string, key string, label string",
}


class LiveReport:
    """The report of one workspace under ``state_dir``.

    ``ws`` gives what stands still: the column catalogue and the observatory sheets.
    """

    def __init__(self, ws: Workspace, state_dir: str, threshold: str = DEFAULT_THRESHOLD, id_prefix: str = DEFAULT_ID_PREFIX):
        self.ws, self.state = ws, state_dir.rstrip("/")
        self.threshold = check_threshold(threshold)
        self.rules = logsheet_rules("all", id_prefix)
        self.log = CommitLog(ws.spark, f"{self.state}/published", "folder string")

    def _facts(self, sheets: Mapping[str, DataFrame], answers: Mapping[str, list[DataFrame]]) -> dict[str, DataFrame]:
        contexts = self.ws.contexts()
        findings, labels, samples = [], [], []
        for a, raw in sheets.items():
            info = SHEETS[a]
            if info.tab == "sampling":
                raw = mask_from_date(raw, "collection_date", self.threshold)
                samples.append(raw.select(F.lit(info.habitat).alias("habitat"), blank_if_null(F.col(KEY)).alias("_key")))
            own, need_context = local_findings(a, raw, self.rules, self.ws.specs)
            if own:
                key = blank_if_null(F.col(KEY)) if info.tab == "measured" else F.lit(None).cast("string")
                rows = clean(columns_read(raw.withColumn("_key", key), own))
                findings.append(evaluate(attach_context(rows, contexts[info.habitat]) if need_context else rows, a, own, ("_key",)))
            labels += [key_label_pairs(raw, a, pairs).withColumn("authority", F.lit(name)) for name, pairs in wanted_lookups(a, raw, self.rules).items()]
        answered = [LABELS[name](df).select(F.lit(name).alias("authority"), "key", "label") for name, parts in answers.items() for df in parts]
        facts = {"findings": findings, "labels": labels, "samples": samples, "answers": answered}
        return {name: union_all(parts, self.ws.spark) for name, parts in facts.items() if parts}

    def start(self, sheets: Mapping[str, DataFrame], answers: Mapping[str, list[DataFrame]], available_now: bool = True) -> list[StreamingQuery]:
        """Start the streams: ``sheets`` (alias -> streamed sampling or measured sheet) and ``answers``
        ('taxon' or 'orcid' -> streams of stored answers). With ``available_now`` they end once all that has
        arrived is read; started again, they go on from there."""
        queries = []
        for name, facts in self._facts(sheets, answers).items():
            writer = facts.writeStream.format("parquet").option("checkpointLocation", f"{self.state}/checkpoints/{name}").outputMode("append")
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.start(f"{self.state}/{name}"))
        return queries

    def _known(self, name: str) -> DataFrame:
        """The facts of one kind so far, each once however often its row was delivered."""
        try:
            return self.ws.spark.read.schema(FACTS[name]).parquet(f"{self.state}/{name}").distinct()
        except AnalysisException:  # no stream has begun to write them
            return self.ws.spark.createDataFrame([], FACTS[name])

    def current(self) -> DataFrame:
        """The report over everything that the streams have read. It can be read at any time."""
        answers, labels, samples = (self._known(name) for name in ("answers", "labels", "samples"))
        authorities = {name: single_label(answers.where(F.col("authority") == name)) for name in LABELS}
        found = self._known("findings").withColumnRenamed("row", "_row")
        measured = [alias(h, "measured") for h in habitats_for("all")]
        parts = [found.where(~F.col("table").isin(measured))]
        for h in habitats_for("all"):
            flagged = orphan_flags(found.where(F.col("table") == alias(h, "measured")), samples.where(F.col("habitat") == h), "_key")
            parts.append(flagged.where("not orphan").drop("orphan"))
        parts = [p.withColumnRenamed("_row", "row").select(*VIOLATION_COLUMNS) for p in parts]
        parts += [lookup_findings(labels.where(F.col("authority") == name), name, known, self.rules).select(*VIOLATION_COLUMNS) for name, known in authorities.items()]
        still = self.ws.select(("observatory",))
        if still:
            parts.append(validate(still, self.rules, self.ws.specs, self.ws.contexts(), authorities).select(*VIOLATION_COLUMNS))
        return violation_report(annotate_violations(union_all(parts, self.ws.spark), self.ws.resolved))

    def publish(self) -> tuple[DataFrame, DataFrame]:
        """Write the current report for readers; returns it and its ``changes`` since the one published before.

        ``changes`` has the report's columns and ``n``: how many such rows were added, below zero withdrawn.
        """
        spark, last = self.ws.spark, self.log.last()
        seq = last[0] + 1 if last else 1
        folder = f"{self.state}/reports/{seq}-{uuid.uuid4().hex}"
        write_table(self.current(), f"{folder}/report")
        report = spark.read.parquet(f"{folder}/report")
        before = spark.read.parquet(f"{last[1]['folder']}/report") if last else report.limit(0)
        counts = count_both(before, report, REPORT_COLUMNS).withColumn("n", F.col("n_after") - F.col("n_before"))
        write_table(counts.where("n != 0").select(*REPORT_COLUMNS, "n"), f"{folder}/changes")
        self.log.commit(seq, {"folder": folder})
        return report, spark.read.parquet(f"{folder}/changes")
