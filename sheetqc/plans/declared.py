"""Persons, orders and pages checked against declared columns, with types of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetqc.operators.declared import Declared, check_declared
from sheetqc.operators.violations import union_all
from sheetqc.session import prepare_session
from sheetqc.sources.tables import load_table

TYPES = {
    "orcid": lambda c: c.rlike(r"\A([0-9]{4}-){3}[0-9]{3}[0-9X]\z"),
    "set_priority": lambda c: c.isin("1-URGENT", "2-HIGH", "3-MEDIUM", "5-LOW"),
    "secure_uri": lambda c: c.rlike(r"(?U)\Ahttps://[^\s\x1c-\x1f]+\z"),
}

_PERSONS = [Declared(c, "orcid") for c in ("sampl_person_orcid", "store_person_orcid", "other_person_orcid")]

TABLES = {
    "water_sampling": _PERSONS,
    "sediment_sampling": _PERSONS,
    "orders": [Declared("o_custkey", "xsd:integer", required=True), Declared("o_orderpriority", "set_priority", required=True)],
    "pages": [Declared("url", "secure_uri", required=True)],
}


def validate_any_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings on tables of any origin, each against its declared columns."""
    prepare_session(spark)
    return union_all([check_declared(load_table(spark, data_dir, t), t, columns, types=TYPES) for t, columns in TABLES.items()], spark)
