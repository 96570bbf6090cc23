"""Jobs that check a workspace's sheets and report single checks or the whole rule set.

Each job takes a session and the folder holding the workspace's tables and
returns a DataFrame. Checks read the raw sheets, normalise them and drop
empty rows before checking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetqc.functions.text import normalized
from sheetqc.operators.authority import (
    competing_labels,
    names_without_key,
    orcid_labels,
    percent_encode,
    suggest_keys,
    taxon_labels,
)
from sheetqc.operators.cleaning import clean
from sheetqc.operators.profile import column_counts, proposed_columns
from sheetqc.operators.report import annotate_violations as annotate
from sheetqc.operators.report import violation_report as report
from sheetqc.operators.schema import catalogue_type_errors as type_errors
from sheetqc.operators.schema import schema_coverage as coverage
from sheetqc.operators.typing_errors import suggest_parents
from sheetqc.operators.validate import Rule, validate
from sheetqc.operators.violations import VIOLATION_COLUMNS, public, union_all
from sheetqc.plans.rulepack import DEFAULT_ID_PREFIX, PERSON_PAIRS, logsheet_rules as rule_pack, select_rules
from sheetqc.plans.workspace import Workspace, open_workspace
from sheetqc.session import broadcast_if_small
from sheetqc.sources.catalogue import with_file_position
from sheetqc.sources.tables import SHEETS, alias, load_table

TAXON_URL = "https://www.ncbi.nlm.nih.gov/Taxonomy/Browser/wwwtax.cgi?id="
ORCID_URL = "https://pub.orcid.org/v3.0/"


def rule_violations(ws: Workspace, names: set[str], sheets: dict[str, DataFrame] | None = None,
                    local_only: bool = False, lookup_only: bool = False) -> DataFrame:
    rules = select_rules(rule_pack("all"), names, local_only, lookup_only)
    return validate(ws.sheets if sheets is None else sheets, rules, None, ws.contexts(), ws.authorities)


def schema_violations(ws: Workspace, types: tuple[str, ...] | None, required: bool,
                      sheets: dict[str, DataFrame] | None = None) -> DataFrame:
    return validate(ws.sheets if sheets is None else sheets, [], ws.specs, None, None, types, required)


def all_violations(ws: Workspace, sheets: dict[str, DataFrame] | None = None, habitat: str = "all",
                   id_prefix: str = DEFAULT_ID_PREFIX, more_rules: Sequence[Rule] = ()) -> DataFrame:
    """Schema checks, the rule pack and ``more_rules`` over ``sheets`` (default: the raw sheets)."""
    sheets = ws.sheets if sheets is None else sheets
    return validate(sheets, [*rule_pack(habitat, id_prefix), *more_rules], ws.specs, ws.contexts(sheets), ws.authorities)


def _rules_job(names: set[str], tabs: tuple[str, ...], local_only=False, lookup_only=False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        ws = open_workspace(spark, data_dir)
        return public(rule_violations(ws, names, ws.select(tabs), local_only, lookup_only))
    return job


def _schema_job(types: tuple[str, ...] | None, required: bool):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return public(schema_violations(open_workspace(spark, data_dir), types, required))
    return job


_ORCID_RULES = {o for pairs in PERSON_PAIRS.values() for o, _ in pairs}

check_biomass = _rules_job({"biomass"}, ("measured",))
check_biomass.__doc__ = "Measured biomass cells that are not a list of label-number items."
check_chem_administration = _rules_job({"chem_administration"}, ("measured",))
check_chem_administration.__doc__ = "chem_administration cells that are not lists of CHEBI:nnnnn date items."
check_comm_samp = _rules_job({"comm_samp"}, ("sampling",))
check_comm_samp.__doc__ = "Sediment comm_samp cells outside micro, meio, macro, blank."
check_ship_date_after_samp_store_date = _rules_job({"ship_date_after_samp_store_date"}, ("sampling",))
check_ship_date_seq_after_ship_date = _rules_job({"ship_date_seq_after_ship_date"}, ("sampling",))
check_arr_date_hq_after_ship_date = _rules_job({"arr_date_hq_after_ship_date"}, ("sampling",))
check_arr_date_seq_after_arr_date_hq = _rules_job({"arr_date_seq_after_arr_date_hq"}, ("sampling",))
check_arr_date_seq_after_ship_date_seq = _rules_job({"arr_date_seq_after_ship_date_seq"}, ("sampling",))
check_depth = _rules_job({"depth"}, ("sampling",))
check_depth.__doc__ = "Sampling depths greater than the site's total water-column depth."
check_source_mat_id = _rules_job({"source_mat_id"}, ("sampling",))
check_source_mat_id.__doc__ = "Sample ids missing or differing from the id built from site, date, fraction and replicate."
check_taxon_pairing = _rules_job({"tax_id_versus_scientific_name"}, ("sampling",), local_only=True)
check_scientific_name = _rules_job({"tax_id_versus_scientific_name"}, ("sampling",), lookup_only=True)
check_person_pairing = _rules_job(_ORCID_RULES, ("sampling", "observatory"), local_only=True)
check_orcid_names = _rules_job(_ORCID_RULES, ("sampling", "observatory"), lookup_only=True)
repair_organization_edmoid = _rules_job({"organization_edmoid"}, ("observatory",))
repair_envo_terms = _rules_job({"env_broad_biome", "env_local", "env_material"}, ("sampling", "observatory"))

check_required = _schema_job((), True)
check_integer = _schema_job(("xsd:integer",), False)
check_float = _schema_job(("xsd:float", "xsd:double"), False)
check_boolean = _schema_job(("xsd:boolean",), False)
check_date = _schema_job(("xsd:date",), False)
check_datetime = _schema_job(("xsd:datetime",), False)
check_uri = _schema_job(("xsd:anyuri",), False)
check_range = _schema_job(("range",), False)
check_list = _schema_job(("xsd:list",), False)
validate_schema = _schema_job(None, True)
validate_schema.__doc__ = "Every schema check on every declared column of every sheet, in one pass per sheet."


def logsheet_rules(spark: SparkSession, data_dir: str, habitat: str = "all") -> DataFrame:
    """The 19-rule pack for 'water', 'sediment' or 'all' habitats."""
    ws = open_workspace(spark, data_dir)
    sheets = ws.select(habitat=habitat)
    return public(validate(sheets, rule_pack(habitat), None, ws.contexts(), ws.authorities))


def collect_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """UNION ALL of the schema checks and the whole rule pack over all sheets."""
    return public(all_violations(open_workspace(spark, data_dir)))


def annotate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations with the sheet's file name and the column's declared type and nullability."""
    ws = open_workspace(spark, data_dir)
    a = annotate(all_violations(ws), ws.resolved)
    return a.select(*VIOLATION_COLUMNS, "file_path", "data_type", "nullable")


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people-facing report: violations without a repair, ten columns."""
    ws = open_workspace(spark, data_dir)
    return report(annotate(all_violations(ws), ws.resolved))


def resolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spec per sheet alias and column: declared type, nullability, base URI."""
    ws = open_workspace(spark, data_dir)
    return ws.resolved.select("table", "column", "data_type", "nullable", "base_uri")


def catalogue_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records with a declared type the engine does not know."""
    return type_errors(open_workspace(spark, data_dir).catalogue)


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-but-absent and present-but-undeclared columns per sheet."""
    ws = open_workspace(spark, data_dir)
    return coverage(spark, ws.resolved, ws.sheets)


def taxon_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon id -> scientific name from the stored taxonomy pages."""
    return open_workspace(spark, data_dir).taxa


def orcid_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORCID -> person name from the stored registry responses."""
    return open_workspace(spark, data_dir).persons


def authority_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored answers, fetched once or again, disagree on the label."""
    sources = {"taxon": (taxon_labels, "taxon_pages", "taxon_refetches"),
               "orcid": (orcid_labels, "person_responses", "person_refetches")}
    parts = []
    for authority, (labels, *tables) in sources.items():
        answers = union_all([labels(load_table(spark, data_dir, t)) for t in tables], spark)
        parts.append(competing_labels(answers).select(F.lit(authority).alias("authority"), "key", "labels"))
    return union_all(parts, spark)


def taxon_keys(ws: Workspace) -> DataFrame:
    """(_site, key) of every sampling row with both tax_id and scientific_name."""
    parts = []
    for a, df in ws.select(("sampling",)).items():
        if "tax_id" in df.columns and "scientific_name" in df.columns:
            k, n = normalized("tax_id"), normalized("scientific_name")
            parts.append(df.where(k.isNotNull() & n.isNotNull()).select("_site", k.alias("key")))
    return union_all(parts, ws.spark) if parts else ws.spark.createDataFrame([], "_site string, key string")


def orcid_keys(ws: Workspace) -> DataFrame:
    """(_site, key) of every person pair with both ORCID and name present."""
    parts = []
    for a, df in ws.sheets.items():
        for orcid, name in PERSON_PAIRS.get(SHEETS[a].tab, []):
            if orcid in df.columns and name in df.columns:
                k, n = normalized(orcid), normalized(name)
                parts.append(df.where(k.isNotNull() & n.isNotNull()).select("_site", k.alias("key")))
    return union_all(parts, ws.spark) if parts else ws.spark.createDataFrame([], "_site string, key string")


def unresolved_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tax ids with no stored page yet, each with its request URL."""
    ws = open_workspace(spark, data_dir)
    keys = taxon_keys(ws).select("key").distinct()
    fetched = ws.taxon_pages.select("key").distinct()
    return keys.join(fetched, "key", "left_anti").select(
        "key", F.concat(F.lit(TAXON_URL), percent_encode(F.col("key"))).alias("url")
    )


def unresolved_orcids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ORCIDs with no successful stored response, each with its request URL."""
    ws = open_workspace(spark, data_dir)
    keys = orcid_keys(ws).select("key").distinct()
    known = ws.person_responses.where(F.col("status") == 200).select("key").distinct()
    return keys.join(known, "key", "left_anti").select(
        "key", F.concat(F.lit(ORCID_URL), percent_encode(F.col("key"))).alias("url")
    )


def suggest_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For sheet rows that name a taxon or person without its id, the ids that the authorities have for the name.

    Several candidates mean that the name is ambiguous; names that no authority knows are left out.
    """
    ws = open_workspace(spark, data_dir)
    taxa = [names_without_key(df, a, [("tax_id", "scientific_name")]) for a, df in ws.select(("sampling",)).items()]
    persons = [names_without_key(df, a, PERSON_PAIRS[SHEETS[a].tab])
               for a, df in ws.select(("sampling", "observatory")).items()]
    return suggest_keys(union_all(taxa, spark), ws.taxa, persons=False).unionByName(
        suggest_keys(union_all(persons, spark), ws.persons, persons=True))


def suggest_parent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For measured rows whose sample id is unknown, the sampling ids that differ from it by one typing error or in case."""
    ws = open_workspace(spark, data_dir)
    parts = []
    for a, df in ws.select(("measured",)).items():
        samples = ws.sheets[alias(SHEETS[a].habitat, "sampling")]
        ids = [sheet.select("_row", normalized("source_mat_id").alias("source_mat_id")) for sheet in (df, samples)]
        parts.append(suggest_parents(*ids, "source_mat_id").select(
            F.lit(a).alias("table"), F.col("_row").cast("long").alias("row"), "source_mat_id", "edits", "candidates"))
    return union_all(parts, spark)


def propose_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draft catalogue of every sheet column, from its cells, beside what the catalogue declares."""
    ws = open_workspace(spark, data_dir)
    drafts = union_all([proposed_columns(column_counts(clean(df))).select(F.lit(a).alias("table"), "*") for a, df in ws.sheets.items()], spark)
    declared = ws.resolved.select("table", "column", F.col("data_type").alias("declared_type"))
    return drafts.join(broadcast_if_small(declared), ["table", "column"], "left")


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORCIDs in use whose stored responses never succeeded: attempts and last status."""
    ws = open_workspace(spark, data_dir)
    keys = orcid_keys(ws).select("key").distinct()
    responses = with_file_position(load_table(spark, data_dir, "person_responses"))
    per_key = responses.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max((F.col("status") == 200).cast("int")).alias("_ok"),
        F.max_by("status", "position").alias("last_status"),
    )
    return (
        per_key.where(F.col("_ok") == 0)
        .join(keys, "key", "left_semi")
        .select("key", F.col("n_attempts").cast("long"), F.col("last_status").cast("int"))
    )


def approx_distinct_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys each lookup needs, per authority and site (HyperLogLog++)."""
    ws = open_workspace(spark, data_dir)
    keys = taxon_keys(ws).withColumn("authority", F.lit("taxon")).unionByName(
        orcid_keys(ws).withColumn("authority", F.lit("orcid"))
    )
    return keys.groupBy("authority", "_site").agg(
        F.approx_count_distinct("key", 0.01).cast("long").alias("approx_keys")
    )


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sampling row with its site's context: site id and total depth (normalised)."""
    from sheetqc.operators.relations import attach_context as attach
    from sheetqc.operators.rules import CONTEXT_DEPTH, CONTEXT_SITE_ID

    ws = open_workspace(spark, data_dir)
    contexts = ws.contexts()
    parts = []
    for a, df in ws.select(("sampling",)).items():
        joined = attach(df.select("_row", "_site"), contexts[SHEETS[a].habitat])
        parts.append(joined.select(
            F.lit(a).alias("table"), F.col("_row").cast("long"),
            F.col(CONTEXT_SITE_ID).alias("site_id"), F.col(CONTEXT_DEPTH).alias("tot_depth"),
        ))
    return union_all(parts, spark)


def context_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose sampling rows lack usable observatory context."""
    from sheetqc.operators.rules import CONTEXT_DEPTH, CONTEXT_SITE_ID

    ws = open_workspace(spark, data_dir)
    contexts = ws.contexts()
    parts = []
    for a, df in ws.select(("sampling",)).items():
        habitat = SHEETS[a].habitat
        counts = df.groupBy("_site").agg(F.count(F.lit(1)).alias("sampling_rows"))
        ctx = contexts[habitat].withColumn("_has", F.lit(True))
        joined = counts.join(ctx, "_site", "left")
        parts.append(joined.select(
            F.lit(habitat).alias("habitat"), "_site",
            F.col("_has").isNull().alias("no_context"),
            F.col(CONTEXT_SITE_ID).isNull().alias("blank_site_id"),
            F.col(CONTEXT_DEPTH).isNull().alias("blank_depth"),
            F.col("sampling_rows").cast("long"),
        ))
    out = union_all(parts, spark)
    return out.where(F.col("no_context") | F.col("blank_site_id") | F.col("blank_depth"))


def date_order_violations(df: DataFrame, table: str, x: str, y: str, diagnosis: str | None = None) -> DataFrame:
    """The date-order check on any table with a ``_row`` address and text columns ``x`` and ``y``.

    A finding on ``x`` when both cells are whole-text YYYY-MM-DD dates and
    ``x`` falls before ``y``; equal dates pass.
    """
    from sheetqc.operators.cleaning import normalize_cells
    from sheetqc.operators.rules import Sheet, after_check
    from sheetqc.operators.violations import evaluate

    site = F.col("_site") if "_site" in df.columns else F.lit(None).cast("string")
    base = normalize_cells(df.select("_row", site.alias("_site"), x, y), [x, y])
    return public(evaluate(base, table, after_check(Sheet(table, [x, y]), x, y, diagnosis or f"{x}_after_{y}")))
