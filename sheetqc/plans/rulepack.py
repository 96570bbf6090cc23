"""The marine logsheet rule pack: 18 rules for both habitats and one for sediment.

Rules are listed in name order, with the sediment-only rule last; that order
is also the precedence of their repairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetqc.functions import sql
from sheetqc.operators.repairs import id_list_check, term_list_check
from sheetqc.operators.rules import (
    CONTEXT_DEPTH,
    CONTEXT_SITE_ID,
    Sheet,
    after_check,
    derived_id_check,
    membership_check,
    paired_check,
    regex_check,
    upper_bound_check,
)
from sheetqc.operators.validate import Lookup, Rule
from sheetqc.operators.violations import Finding
from sheetqc.sources.tables import habitats_for

# Whole-cell patterns of the measured lists (the outer group repeats items).
BIOMASS_PATTERN = r"^(.+\s+\d+\.?\d*E?[-|+]?\d*;?\s*)+$"
CHEM_ADMINISTRATION_PATTERN = r"^(CHEBI:\d{5}\s+\d{4}-\d{2}-\d{2};?\s*)+$"
# One biomass item alone; on a value without newlines it accepts exactly what
# BIOMASS_PATTERN accepts, because '.+' can absorb all earlier items.
BIOMASS_ITEM_PATTERN = r"^.+\s+\d+\.?\d*E?[-|+]?\d*;?\s*$"
# Java flags giving Python's reading: '.' stops only at '\n'; \s and \d are Unicode.
PY_FLAGS = "(?dU)"

# One trailing ".0" of a size fraction, cut before it enters a sample id.
TRAILING_POINT_ZERO = r"\.0\z"
NEWLINE = "\n"

# Sediment community sizes.
COMM_SAMP_VOCABULARY = ("micro", "meio", "macro", "blank")
# URI prefixes of the repaired lists.
EDMO_PREFIX = "https://edmo.seadatanet.org/report/"
ENVO_PREFIX = "http://purl.obolibrary.org/obo/ENVO_"
ENVO_MARKER = "[ENVO"
# Prefix of sample ids: the network's short name.
DEFAULT_ID_PREFIX = "MBN"

# (ORCID column, name column) pairs per tab.
PERSON_PAIRS = {
    "observatory": [("contact_orcid", "contact_name")],
    "sampling": [
        ("other_person_orcid", "other_person"),
        ("sampl_person_orcid", "sampl_person"),
        ("store_person_orcid", "store_person"),
    ],
}

DATE_ORDER = [
    ("arr_date_hq", "ship_date"),
    ("arr_date_seq", "arr_date_hq"),
    ("arr_date_seq", "ship_date_seq"),
    ("ship_date", "samp_store_date"),
    ("ship_date_seq", "ship_date"),
]


def biomass_check(sheet: Sheet, habitat: str) -> list[Finding]:
    c = sheet.col("biomass")
    ok = (
        f"CASE WHEN contains({c}, {sql.lit(NEWLINE)}) THEN {sql.rlike(c, PY_FLAGS + BIOMASS_PATTERN)} "
        f"ELSE {sql.rlike(c, PY_FLAGS + BIOMASS_ITEM_PATTERN)} END"
    )
    return [Finding("biomass", f"({c} IS NOT NULL AND NOT {ok})", "biomass error", c,
                    sql.lit("biomass should be a list of label number items"))]


def expected_sample_id(sheet: Sheet, habitat: str, prefix: str) -> str:
    """SQL of the sample id built from site, collection date, fraction or community, and replicate."""
    site = f"replace({sql.part(sql.name(CONTEXT_SITE_ID))}, ' ', '_')"
    day = f"replace(substring({sql.part(sheet.col('collection_date'))}, 3, 8), '-', '')"
    if habitat == "water":
        size = f"regexp_replace({sql.part(sheet.col('size_frac_up'))}, {sql.lit(TRAILING_POINT_ZERO)}, '')"
        middle = sql.concat(size, "'um'")
    else:
        middle = sql.part(sheet.col("comm_samp"))
    return sql.concat(sql.lit(prefix), "'_'", site, "'_'", day, "'_'", middle, "'_'", sql.part(sheet.col("replicate")))


def _orcid_message(key: Column, expected: Column) -> Column:
    return F.concat(F.lit("orcid "), key, F.lit(" corresponds to person name "), expected)


def _taxon_message(key: Column, expected: Column) -> Column:
    return F.concat(F.lit("scientific_name should be "), expected)


def date_rule(x: str, y: str, habitats: tuple[str, ...]) -> Rule:
    name = f"{x}_after_{y}"
    return Rule(name, "sampling", habitats, local=lambda s, h: after_check(s, x, y, name))


def person_rule(orcid: str, name: str, tab: str, habitats: tuple[str, ...]) -> Rule:
    return Rule(
        orcid,
        tab,
        habitats,
        local=lambda s, h: paired_check(s, orcid, name, "orcid error", "no person name was provided for this orcid"),
        lookup=Lookup("orcid", orcid, name, "orcid error", _orcid_message),
    )


def term_rule(column: str, tab: str, habitats: tuple[str, ...]) -> Rule:
    return Rule(
        column,
        tab,
        habitats,
        local=lambda s, h: term_list_check(s, column, ENVO_MARKER, ENVO_PREFIX, "envo term error",
                                           "envo term should be a list of URIs"),
    )


def logsheet_rules(habitat: str = "all", id_prefix: str = DEFAULT_ID_PREFIX) -> list[Rule]:
    """The rule pack for 'water', 'sediment' or 'all', in precedence order."""
    hs = habitats_for(habitat)
    by_name: dict[str, Rule] = {}
    for x, y in DATE_ORDER:
        r = date_rule(x, y, hs)
        by_name[r.name] = r
    by_name["biomass"] = Rule("biomass", "measured", hs, local=biomass_check)
    by_name["chem_administration"] = Rule(
        "chem_administration", "measured", hs,
        local=lambda s, h: regex_check(s, "chem_administration", PY_FLAGS + CHEM_ADMINISTRATION_PATTERN,
                                       "chem_administration error",
                                       "chem_administration should be a list of CHEBI:nnnnn YYYY-MM-DD items"),
    )
    for tab, pairs in PERSON_PAIRS.items():
        for orcid, name in pairs:
            by_name[orcid] = person_rule(orcid, name, tab, hs)
    by_name["depth"] = Rule(
        "depth", "sampling", hs,
        local=lambda s, h: upper_bound_check(s, "depth", sql.name(CONTEXT_DEPTH), "tot_depth_water_col", "illegal depth"),
        needs_context=True,
    )
    by_name["source_mat_id"] = Rule(
        "source_mat_id", "sampling", hs,
        local=lambda s, h: derived_id_check(s, "source_mat_id", expected_sample_id(s, h, id_prefix),
                                            "source_mat_id error"),
        needs_context=True,
    )
    by_name["tax_id_versus_scientific_name"] = Rule(
        "tax_id_versus_scientific_name", "sampling", hs,
        local=lambda s, h: paired_check(s, "tax_id", "scientific_name", "taxon pairing error",
                                        both_ways=True),
        lookup=Lookup("taxon", "tax_id", "scientific_name", "scientific name error", _taxon_message),
    )
    by_name["organization_edmoid"] = Rule(
        "organization_edmoid", "observatory", hs,
        local=lambda s, h: id_list_check(s, "organization_edmoid", EDMO_PREFIX, "organization edmoid error",
                                         "organization edmoid should be a list of URIs"),
    )
    for column, tab in (("env_broad_biome", "observatory"), ("env_local", "observatory"), ("env_material", "sampling")):
        by_name[column] = term_rule(column, tab, hs)
    rules = [by_name[k] for k in sorted(by_name)]
    if "sediment" in hs:
        rules.append(
            Rule("comm_samp", "sampling", ("sediment",),
                 local=lambda s, h: membership_check(s, "comm_samp", COMM_SAMP_VOCABULARY, "comm_samp error"))
        )
    return rules


def select_rules(rules: list[Rule], names: set[str], local_only: bool = False, lookup_only: bool = False) -> list[Rule]:
    """A sub-pack keeping rule positions (and so repair precedence) unchanged.

    Rules not selected are replaced by inert placeholders so that the
    positions of the others stay as in the full pack.
    """
    out = []
    for r in rules:
        if r.name not in names:
            out.append(Rule(r.name, r.tab, ()))
            continue
        if local_only:
            r = Rule(r.name, r.tab, r.habitats, local=r.local, needs_context=r.needs_context)
        if lookup_only:
            r = Rule(r.name, r.tab, r.habitats, lookup=r.lookup)
        out.append(r)
    return out
