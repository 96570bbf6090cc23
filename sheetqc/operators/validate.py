"""Collect the findings of schema checks and rules over many sheets.

Per sheet, the schema checks and every local rule run in one fused projection
over the normalised sheet (joined to its site context when a rule needs it).
Lookup rules run on narrow ``(key, label)`` projections, stacked across all
sheets that use the same authority, so each authority is joined once however
many sheets and column pairs refer to it. The result is the UNION ALL of both
parts, repeats kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetqc.operators.authority import key_label_pairs, lookup_mismatches
from sheetqc.operators.cleaning import clean
from sheetqc.operators.relations import attach_context, site_context
from sheetqc.operators.rules import CONTEXT_DEPTH, CONTEXT_SITE_ID, Sheet
from sheetqc.operators.schema import ColumnSpec, schema_findings
from sheetqc.functions.columns import qcol
from sheetqc.functions.text import normalized, sql_name, sql_string
from sheetqc.operators.violations import Finding, empty_violations, evaluate, union_all
from sheetqc.sources.tables import SHEETS, alias as alias_of, sheet_columns

# Observatory columns that give a site its context, per habitat.
SITE_ID_COLUMN = {"water": "wa_id", "sediment": "so_id"}
DEPTH_COLUMN = "tot_depth_water_col"


@dataclass(frozen=True)
class Lookup:
    """A label that must equal the authority's label for the row's key."""

    authority: str
    key: str
    label: str
    diagnosis: str
    message: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Reference:
    """A value that must also stand in a column of another tab of the same habitat (exact text)."""

    column: str
    other_tab: str
    other_column: str
    diagnosis: str
    message: str


@dataclass(frozen=True)
class Rule:
    """A named rule for one tab of some habitats.

    ``local`` builds row findings from the sheet (and its site context when
    ``needs_context``); ``lookup`` compares a label with an authority;
    ``reference`` looks a value up in another sheet. Only ``local`` findings
    can propose repairs.
    """

    name: str
    tab: str
    habitats: tuple[str, ...]
    local: Callable[[Sheet, str], list[Finding]] | None = None
    lookup: Lookup | None = None
    needs_context: bool = False
    reference: Reference | None = None


def context_columns(habitat: str) -> dict[str, str]:
    """Context column of the rules -> the habitat's observatory column."""
    return {CONTEXT_SITE_ID: SITE_ID_COLUMN[habitat], CONTEXT_DEPTH: DEPTH_COLUMN}


def contexts_from(observatories: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Habitat -> per-site context table from that habitat's observatory sheet."""
    out = {}
    for alias, obs in observatories.items():
        habitat = SHEETS[alias].habitat
        out[habitat] = site_context(obs, context_columns(habitat))
    return out


def local_findings(alias: str, raw: DataFrame, rules: list[Rule], specs: Mapping[str, list[ColumnSpec]] | None,
                   types: tuple[str, ...] | None = None, required: bool = True) -> tuple[list[Finding], bool]:
    """The schema and local-rule findings of one sheet, and whether they need the site context."""
    info = SHEETS[alias]
    cols = sheet_columns(raw)
    sheet = Sheet(alias, cols)
    findings: list[Finding] = []
    if specs is not None:
        findings += schema_findings(cols, specs.get(alias, []), types, required)
    need_context = False
    for seq, rule in enumerate(rules, start=1):
        if rule.tab != info.tab or info.habitat not in rule.habitats or rule.local is None:
            continue
        findings += [replace(f, seq=seq) for f in rule.local(sheet, info.habitat)]
        need_context = need_context or rule.needs_context
    return findings, need_context


def columns_read(raw: DataFrame, findings: list[Finding]) -> DataFrame:
    """The metadata and the columns that ``findings`` name.

    A finding on a missing cell holds only if the row has some other cell, so
    it needs the whole sheet.
    """
    if any(f.on_missing for f in findings):
        return raw
    texts = " ".join(t for f in findings for t in (f.failed, f.value, f.message, f.repair) if t)
    return raw.select(*[qcol(c) for c in raw.columns if c.startswith("_") or sql_name(c) in texts])


def winning_repairs(alias: str, raw: DataFrame, rules: list[Rule], specs: Mapping[str, list[ColumnSpec]] | None,
                    contexts: Mapping[str, DataFrame] | None) -> tuple[DataFrame, dict[str, str]]:
    """The normalised sheet without its empty rows, and column -> SQL of the repair that its cells get, or NULL."""
    findings, need_context = local_findings(alias, raw, rules, specs)
    base = clean(raw)
    if need_context:
        base = attach_context(base, contexts[SHEETS[alias].habitat])
    by_column: dict[str, list[Finding]] = {}
    for f in findings:
        if f.repair is not None and f.column in set(raw.columns) and not f.column.startswith("_"):
            by_column.setdefault(f.column, []).append(f)
    winners = {}
    for c, fs in by_column.items():
        fs = sorted(fs, key=lambda f: -f.seq)
        winners[c] = "coalesce(" + ", ".join(f"CASE WHEN {f.failed} THEN {f.repair} END" for f in fs) + ")"
    return base, winners


def changed_cells_in_place(alias: str, raw: DataFrame, rules: list[Rule], specs: Mapping[str, list[ColumnSpec]] | None,
                           contexts: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """(_site, table, _row, column, old_value, new_value) of each cell the sheet's own repairs change.

    Equal to the changed cells of apply_repairs over the sheet's violations,
    computed in the projection that checks the row.
    """
    base, winners = winning_repairs(alias, raw, rules, specs, contexts)
    if not winners:
        return base.sparkSession.createDataFrame(
            [], "_site string, table string, _row bigint, column string, old_value string, new_value string")
    entries = ", ".join(
        f"named_struct('column', {sql_string(c)}, 'old_value', {sql_name(c)}, 'new_value', {w})" for c, w in winners.items()
    )
    changed = "x -> x.new_value IS NOT NULL AND NOT (x.new_value <=> x.old_value)"
    return base.selectExpr("_site", f"{sql_string(alias)} AS table", "CAST(_row AS BIGINT) AS _row",
                           f"inline(filter(array({entries}), {changed}))")


def repair_in_place(alias: str, raw: DataFrame, rules: list[Rule], specs: Mapping[str, list[ColumnSpec]] | None,
                    contexts: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The normalised sheet (empty rows dropped) with every repairable cell overwritten.

    Repairs only come from findings computed on the row itself, so each cell's
    winner (the failing finding with a repair and the highest rule position)
    is chosen in the same projection that reads the row: no join, no shuffle.
    The result equals applying the sheet's violations with the join-based
    apply_repairs.
    """
    base, winners = winning_repairs(alias, raw, rules, specs, contexts)
    out = [f"coalesce({winners[c]}, {sql_name(c)}) AS {sql_name(c)}" if c in winners else sql_name(c)
           for c in raw.columns]
    return base.selectExpr(*out)


def wanted_lookups(alias: str, raw: DataFrame, rules: list[Rule]) -> dict[str, list[tuple[str, str, int]]]:
    """Authority -> (key column, label column, rule position) of the lookup rules that apply to a sheet."""
    info, columns = SHEETS[alias], set(sheet_columns(raw))
    wanted: dict[str, list[tuple[str, str, int]]] = {}
    for seq, rule in enumerate(rules, start=1):
        if rule.lookup and rule.tab == info.tab and info.habitat in rule.habitats and {rule.lookup.key, rule.lookup.label} <= columns:
            wanted.setdefault(rule.lookup.authority, []).append((rule.lookup.key, rule.lookup.label, seq))
    return wanted


def lookup_findings(pairs: DataFrame, authority: str, labels: DataFrame, rules: list[Rule]) -> DataFrame:
    """Findings for the ``key_label_pairs`` of any sheets whose label is not the one that an authority gives."""
    found = lookup_mismatches(pairs, labels)
    diagnosis = F.lit(None).cast("string")
    message = F.lit(None).cast("string")
    for seq, rule in enumerate(rules, start=1):
        if rule.lookup is None or rule.lookup.authority != authority:
            continue
        hit = F.col("rule_seq") == seq
        diagnosis = F.when(hit, F.lit(rule.lookup.diagnosis)).otherwise(diagnosis)
        message = F.when(hit, rule.lookup.message(F.col("key"), F.col("expected"))).otherwise(message)
    return found.select(
        diagnosis.alias("diagnosis"),
        "table",
        F.col("label_column").alias("column"),
        F.col("_row").alias("row"),
        F.col("label").alias("value"),
        message.alias("extended_diagnosis"),
        F.lit(None).cast("string").alias("repair"),
        "_site",
        F.col("rule_seq").cast("int").alias("rule_seq"),
    )


def reference_findings(alias: str, raw: DataFrame, other: DataFrame, ref: Reference, seq: int) -> DataFrame:
    """Findings for the present cells of ``ref.column`` whose text no row of ``other`` has.

    A sheet without the column has no such cells; without ``ref.other_column`` every present cell is found.
    """
    if ref.column not in raw.columns:
        return empty_violations(raw.sparkSession)
    cells = raw.select(normalized(ref.column).alias("value"), F.col("_row").cast("long").alias("row"), "_site").where("value IS NOT NULL")
    if ref.other_column in other.columns:
        cells = cells.join(other.select(normalized(ref.other_column).alias("value")).distinct(), "value", "left_anti")
    return cells.select(
        F.lit(ref.diagnosis).alias("diagnosis"), F.lit(alias).alias("table"), F.lit(ref.column).alias("column"), "row", "value",
        F.lit(ref.message).alias("extended_diagnosis"), F.lit(None).cast("string").alias("repair"), "_site", F.lit(seq).alias("rule_seq"))


def validate(
    sheets: Mapping[str, DataFrame],
    rules: list[Rule] | None = None,
    specs: Mapping[str, list[ColumnSpec]] | None = None,
    contexts: Mapping[str, DataFrame] | None = None,
    authorities: Mapping[str, DataFrame] | None = None,
    types: tuple[str, ...] | None = None,
    required: bool = True,
) -> DataFrame:
    """Violations (with ``_site`` and ``rule_seq``) of ``rules`` and the schema over ``sheets``.

    ``sheets`` maps aliases to sheets before normalisation. Schema findings
    carry ``rule_seq`` 0 and rule findings the rule's 1-based position, which
    decides the winning repair when several address one cell.
    """
    rules = rules or []
    spark = sheets[next(iter(sheets))].sparkSession
    frames: list[DataFrame] = []
    lookups: dict[str, list[DataFrame]] = {}
    for alias, raw in sheets.items():
        info = SHEETS[alias]
        findings, need_context = local_findings(alias, raw, rules, specs, types, required)
        for authority, pairs in wanted_lookups(alias, raw, rules).items():
            lookups.setdefault(authority, []).append(key_label_pairs(raw, alias, pairs))
        for seq, rule in enumerate(rules, start=1):
            if rule.reference and rule.tab == info.tab and info.habitat in rule.habitats:
                other = alias_of(info.habitat, rule.reference.other_tab)
                if other not in sheets:
                    raise ValueError(f"the rule {rule.name!r} on {alias} needs the sheet {other}")
                frames.append(reference_findings(alias, raw, sheets[other], rule.reference, seq))
        if not findings:
            continue
        base = clean(columns_read(raw, findings))
        if need_context:
            if contexts is None or info.habitat not in contexts:
                raise ValueError(f"rules on {alias} need the {info.habitat} site context")
            base = attach_context(base, contexts[info.habitat])
        frames.append(evaluate(base, alias, findings))
    for authority, parts in lookups.items():
        if authorities is None or authority not in authorities:
            raise ValueError(f"lookup rules need the {authority!r} authority")
        frames.append(lookup_findings(union_all(parts, spark), authority, authorities[authority], rules))
    return union_all(frames, spark)
