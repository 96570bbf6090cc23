"""Schema resolution from the column catalogue and the schema checks.

The catalogue declares, per habitat and tab, each column's type, whether it
is required and an optional base URI. Resolution is a Spark job over the
catalogue; only the resolved specs (one small record per declared column) are
brought to the driver, because they decide the shape of the check projection.
Each table is then checked in one projection: a missing cell of a required
column yields a ``required error``; a present cell that does not fit its type
yields one type finding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetqc.functions import parse, sql
from sheetqc.functions.text import ustrip
from sheetqc.operators.violations import Finding
from sheetqc.sources.tables import SHEETS

# Declared types the engine knows, after strip and lower-case; 'xd:float' is a
# known misspelling of 'xsd:float'.
KNOWN_TYPES = (
    "xsd:string",
    "xsd:float",
    "xd:float",
    "xsd:double",
    "xsd:integer",
    "xsd:datetime",
    "xsd:date",
    "xsd:boolean",
    "range",
    "xsd:list",
    "xsd:anyuri",
)

TYPE_DIAGNOSIS = {
    "xsd:integer": "integer error",
    "xsd:float": "float error",
    "xsd:double": "float error",
    "xsd:boolean": "boolean error",
    "xsd:date": "date error",
    "xsd:datetime": "datetime error",
    "xsd:anyuri": "uri error",
    "range": "range error",
    "xsd:list": "list error",
}
REQUIRED_DIAGNOSIS = "required error"

# Columns that are optional whatever the catalogue says: (alias, column).
FORCED_OPTIONAL = (("wm", "ph"),)


@dataclass(frozen=True)
class ColumnSpec:
    table: str
    column: str
    data_type: str
    nullable: bool
    base_uri: str
    base_uri_declared: str | None
    position: int


def _field(c: str, lower: bool) -> Column:
    """A stripped catalogue field; one that is null or '' reads as 'nan', like an empty cell of a catalogue file."""
    v = F.coalesce(ustrip(F.nullif(F.col(c), F.lit(""))), F.lit("nan"))
    return F.lower(v) if lower else v


def _normalised_catalogue(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        F.col("position"),
        _field("LogsheetType", True).alias("_type_of_sheet"),
        _field("LogsheetTab", True).alias("_tab"),
        _field("LogsheetColumnTitle", False).alias("column"),
        _field("DataTypeOut", True).alias("_declared"),
        _field("Requirement", True).alias("_requirement"),
        _field("BaseURI", True).alias("base_uri"),
        ustrip(F.col("BaseURI")).alias("base_uri_declared"),
        F.col("DataTypeOut").alias("DataTypeOut"),
        F.col("LogsheetColumnTitle").alias("LogsheetColumnTitle"),
    )


def catalogue_type_errors(catalogue: DataFrame) -> DataFrame:
    """Catalogue records whose declared type is unknown (a null or empty type reads as 'nan')."""
    norm = _normalised_catalogue(catalogue)
    return norm.where(~F.col("_declared").isin(*KNOWN_TYPES)).select(
        "position", "LogsheetColumnTitle", "DataTypeOut"
    )


def resolve_schema(catalogue: DataFrame) -> DataFrame:
    """One spec per (table alias, column): declared type, nullability and base URI.

    A catalogue record applies to an alias when the habitat's first letter
    occurs in its sheet type and the tab name occurs in its tab (substring
    tests, so one record can serve several tables). Where several records
    apply to one column the later record wins. Records of unknown type are
    left out. The alias table is a literal array exploded per record, so no
    join is needed.
    """
    norm = _normalised_catalogue(catalogue).where(F.col("_declared").isin(*KNOWN_TYPES))
    targets = F.array(
        *[
            F.struct(F.lit(a).alias("table"), F.lit(s.habitat[0]).alias("letter"), F.lit(s.tab).alias("tab"))
            for a, s in SHEETS.items()
        ]
    )
    applying = F.filter(
        targets,
        lambda t: (F.instr(F.col("_type_of_sheet"), t["letter"]) > 0) & (F.instr(F.col("_tab"), t["tab"]) > 0),
    )
    forced = F.lit(False)
    for a, c in FORCED_OPTIONAL:
        forced = forced | ((F.col("table") == a) & (F.col("column") == c))
    exploded = norm.select("*", F.explode(applying).alias("_t")).select(
        F.col("_t.table").alias("table"),
        "column",
        F.when(F.col("_declared") == "xd:float", "xsd:float").otherwise(F.col("_declared")).alias("data_type"),
        (F.col("_requirement") == "optional").alias("_optional"),
        "base_uri",
        "base_uri_declared",
        "position",
    )
    exploded = exploded.withColumn("nullable", F.col("_optional") | forced).drop("_optional")
    latest = exploded.groupBy("table", "column").agg(
        F.max_by(F.struct("data_type", "nullable", "base_uri", "base_uri_declared", "position"), "position").alias("s")
    )
    return latest.select(
        "table",
        "column",
        "s.data_type",
        "s.nullable",
        "s.base_uri",
        "s.base_uri_declared",
        "s.position",
    )


def collect_specs(resolved: DataFrame) -> dict[str, list[ColumnSpec]]:
    """Bring the resolved specs (one small record per declared column) to the driver."""
    specs: dict[str, list[ColumnSpec]] = {}
    for r in resolved.orderBy("table", "position", "column").collect():
        specs.setdefault(r["table"], []).append(
            ColumnSpec(
                r["table"],
                r["column"],
                r["data_type"],
                bool(r["nullable"]),
                r["base_uri"],
                r["base_uri_declared"],
                int(r["position"]),
            )
        )
    return specs


_SCHEME = r"^[A-Za-z]+:"
_SPACE = r"(?U)\s"


def type_check(spec: ColumnSpec, c: str) -> tuple[str, str | None] | None:
    """(passes, repair) SQL for a present cell ``c`` of ``spec``'s type; None for free text."""
    t = spec.data_type
    if t == "xsd:integer":
        return sql.rlike(c, parse.INTEGER_PATTERN), None
    if t in ("xsd:float", "xsd:double"):
        return sql.rlike(c, parse.DECIMAL_PATTERN), None
    if t == "xsd:boolean":
        return sql.is_boolean(c), None
    if t == "xsd:date":
        return f"({sql.strict_date(c)} IS NOT NULL)", None
    if t == "xsd:datetime":
        return sql.is_datetime(c), None
    if t == "range":
        return sql.range_ok(c), None
    if t == "xsd:list":
        return f"(NOT contains({c}, ','))", None
    if t == "xsd:anyuri":
        spaced = sql.rlike(c, _SPACE)
        ok = f"({sql.rlike(c, _SCHEME)} AND NOT {spaced})"
        repair = None
        if spec.base_uri_declared:
            repair = f"CASE WHEN NOT {spaced} THEN concat({sql.lit(spec.base_uri_declared)}, {c}) END"
        return ok, repair
    return None


_TYPE_MESSAGE = {
    "xsd:integer": "value should be an integer",
    "xsd:float": "value should be a decimal number",
    "xsd:double": "value should be a decimal number",
    "xsd:boolean": "value should be true, false, 1 or 0",
    "xsd:date": "value should be a YYYY-MM-DD date",
    "xsd:datetime": "value should be a YYYY-MM-DDTHH:MM date and time, with an optional offset",
    "xsd:anyuri": "value should be a URI",
    "range": "value should be a range lo-hi with lo < hi",
    "xsd:list": "list items should be separated by ';', not ','",
}


def schema_findings(
    columns: list[str],
    specs: list[ColumnSpec],
    types: tuple[str, ...] | None = None,
    required: bool = True,
) -> list[Finding]:
    """Findings for a table with ``columns`` (normalised, empty rows dropped).

    ``types`` restricts the type checks to some declared types; ``required``
    switches the required-cell check. A column declared but absent counts as
    missing on every row.
    """
    present = set(columns)
    out: list[Finding] = []
    for spec in specs:
        if spec.column not in present:
            if required and not spec.nullable:
                out.append(Finding(spec.column, "true", REQUIRED_DIAGNOSIS, sql.NULL,
                                   sql.lit(f"{spec.column} is required but the column is absent"), on_missing=True))
            continue
        c = sql.name(spec.column)
        if required and not spec.nullable:
            out.append(Finding(spec.column, f"({c} IS NULL)", REQUIRED_DIAGNOSIS, sql.NULL,
                               sql.lit(f"{spec.column} is required"), on_missing=True))
        if types is not None and spec.data_type not in types:
            continue
        check = type_check(spec, c)
        if check is None:
            continue
        ok, repair = check
        out.append(Finding(spec.column, f"({c} IS NOT NULL AND NOT {ok})", TYPE_DIAGNOSIS[spec.data_type], c,
                           sql.lit(_TYPE_MESSAGE[spec.data_type]), repair))
    return out


def schema_coverage(spark, resolved: DataFrame, sheets: dict[str, DataFrame]) -> DataFrame:
    """Columns declared but absent from a sheet, and present but undeclared.

    The present columns come from each sheet's schema (metadata, not data).
    """
    present_rows = [
        (a, c.strip()) for a, df in sheets.items() for c in df.columns if not c.startswith("_")
    ]
    present = spark.createDataFrame(present_rows, "table string, column string").distinct()
    declared = resolved.where(F.col("table").isin(*sheets.keys())).select(
        "table", ustrip(F.col("column")).alias("column")
    ).distinct()
    absent = declared.join(present, ["table", "column"], "left_anti").withColumn("status", F.lit("absent"))
    undeclared = present.join(declared, ["table", "column"], "left_anti").withColumn("status", F.lit("undeclared"))
    return absent.unionByName(undeclared)
