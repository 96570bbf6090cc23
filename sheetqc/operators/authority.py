"""Lookup authorities built from stored responses, and the lookups against them.

Instead of calling a web service per row, the engine works from stored
responses: pages of a taxonomy browser and JSON answers of a person registry.
Authorities are ``(key, label)`` tables with one label per key; a key with two
or more distinct labels is rejected rather than resolved arbitrarily.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetqc.functions.text import SPACE_RUN, normalized_sql, sql_string, ustrip
from sheetqc.session import broadcast_if_small

_TITLE = r"(?is)<title[^>]*>(.*?)</title>"


@F.pandas_udf(StringType())
def unescape_entities(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal and hexadecimal)."""
    return s.map(lambda t: _html.unescape(t) if isinstance(t, str) and "&" in t else t)


def single_label(df: DataFrame) -> DataFrame:
    """Keep keys with exactly one distinct label."""
    grouped = df.groupBy("key").agg(
        F.count_distinct("label").alias("_labels"), F.min("label").alias("label")
    )
    return grouped.where(F.col("_labels") == 1).select("key", "label")


def competing_labels(df: DataFrame) -> DataFrame:
    """Keys with two or more distinct labels, which an authority rejects, and those labels in order."""
    grouped = df.distinct().groupBy("key").agg(F.array_sort(F.collect_list("label")).alias("labels"))
    return grouped.where(F.size("labels") > 1)


def taxon_labels(pages: DataFrame, key: str = "key", page: str = "html") -> DataFrame:
    """(key, label) of every stored taxonomy page that names its taxon.

    The name is the text of the first ``<title>`` (entities decoded), after its
    first '(' and up to the next '(' or the end, less its last character.
    Pages with no title or no '(' give no row.
    """
    title = F.regexp_extract(F.col(page), _TITLE, 1)
    has_title = F.coalesce(F.col(page).rlike(_TITLE), F.lit(False))
    titled = pages.where(has_title).select(F.col(key).alias("key"), unescape_entities(title).alias("_title"))
    pieces = F.split(F.col("_title"), r"\(", -1)
    inner = F.try_element_at(pieces, F.lit(2))
    label = F.substring(inner, F.lit(1), F.greatest(F.length(inner) - 1, F.lit(0)))
    return titled.where(F.size(pieces) >= 2).select("key", label.alias("label"))


def taxon_authority(pages: DataFrame, key: str = "key", page: str = "html") -> DataFrame:
    """Taxon id -> name from stored taxonomy pages, for ids whose pages agree."""
    return single_label(taxon_labels(pages, key, page))


_PERSON_SCHEMA = (
    "person struct<name: struct<`given-names`: struct<value: string>, "
    "`family-name`: struct<value: string>>>"
)


def orcid_labels(responses: DataFrame, key: str = "key", status: str = "status", body: str = "body") -> DataFrame:
    """(key, label) of every stored registry response that names its person.

    Only status-200 responses whose body parses count; the name is the given
    names, a space and the family name, and a response lacking either gives no
    row. Failed calls are ignored even for keys that later succeeded.
    """
    parsed = F.from_json(F.col(body), _PERSON_SCHEMA)
    name = parsed["person"]["name"]
    label = F.concat(name["given-names"]["value"], F.lit(" "), name["family-name"]["value"])
    ok = responses.where(F.col(status) == 200).select(F.col(key).alias("key"), label.alias("label"))
    return ok.where(F.col("label").isNotNull())


def orcid_authority(responses: DataFrame, key: str = "key", status: str = "status", body: str = "body") -> DataFrame:
    """ORCID -> person name from stored registry responses, for ORCIDs whose responses agree."""
    return single_label(orcid_labels(responses, key, status, body))


def key_label_pairs(df: DataFrame, table: str, pairs: list[tuple[str, str, int]]) -> DataFrame | None:
    """Narrow (table, _row, _site, key_column, label_column, key, label, rule_seq) rows.

    ``pairs`` lists (key column, label column, rule position); all pairs of a
    sheet come from one scan of just their columns, and only rows with both
    cells present are kept.
    """
    columns = set(df.columns)
    pairs = [p for p in pairs if p[0] in columns and p[1] in columns]
    if not pairs:
        return None
    structs = ", ".join(
        f"named_struct('key_column', {sql_string(k)}, 'label_column', {sql_string(lab)}, "
        f"'key', {normalized_sql(k)}, 'label', {normalized_sql(lab)}, 'rule_seq', CAST({seq} AS INT))"
        for k, lab, seq in pairs
    )
    stacked = df.selectExpr(f"{sql_string(table)} AS table", "CAST(_row AS BIGINT) AS _row", "_site",
                            f"inline(array({structs}))")
    return stacked.where(F.col("key").isNotNull() & F.col("label").isNotNull())


def lookup_mismatches(pairs: DataFrame, authority: DataFrame) -> DataFrame:
    """Pairs whose label differs from the authority's label for their key.

    Unknown keys give nothing. The authority is broadcast when its size allows;
    otherwise the join shuffles, and AQE splits a hot key.
    """
    auth = broadcast_if_small(authority.select(F.col("key"), F.col("label").alias("expected")))
    return pairs.join(auth, "key", "inner").where(F.col("label") != F.col("expected"))


def percent_encode(c: Column) -> Column:
    """RFC 3986 percent-encoding of a URI-template value (only unreserved kept)."""
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def name_form(c: Column, persons: bool) -> Column:
    """How names are compared: in lower case, every run of white space as one space, none at the ends.

    For ``persons`` a text with exactly one comma, 'Family, Given', reads 'Given Family'.
    """
    if persons:
        parts = F.split(c, ",", -1)
        c = F.when(F.size(parts) == 2, F.concat_ws(" ", parts[1], parts[0])).otherwise(c)
    return ustrip(F.regexp_replace(F.lower(c), SPACE_RUN, " "))


def keys_by_name(authority: DataFrame, persons: bool) -> DataFrame:
    """(name, candidates): the keys of each label, in order, with labels brought to ``name_form``."""
    named = authority.select(name_form(F.col("label"), persons).alias("name"), "key")
    return named.groupBy("name").agg(F.array_sort(F.collect_set("key")).alias("candidates"))


def names_without_key(df: DataFrame, table: str, pairs: list[tuple[str, str]]) -> DataFrame | None:
    """(table, row, column, name) of the cells that give a name while the key beside it is missing.

    ``pairs`` lists (key column, name column). All pairs of a sheet come from one scan of these columns.
    """
    pairs = [p for p in pairs if set(p) <= set(df.columns)]
    if not pairs:
        return None
    structs = ", ".join(
        f"named_struct('column', {sql_string(k)}, 'key', {normalized_sql(k)}, 'name', {normalized_sql(n)})" for k, n in pairs)
    cells = df.selectExpr(f"{sql_string(table)} AS table", "CAST(_row AS BIGINT) AS row", f"inline(array({structs}))")
    return cells.where(F.col("key").isNull() & F.col("name").isNotNull()).drop("key")


def suggest_keys(names: DataFrame, authority: DataFrame, persons: bool) -> DataFrame:
    """``names`` with the ``candidates`` that the authority has for them; names it does not know are left out."""
    index = keys_by_name(authority, persons).withColumnRenamed("name", "_form")
    formed = names.withColumn("_form", name_form(F.col("name"), persons))
    return formed.join(broadcast_if_small(index), "_form").select(*names.columns, "candidates")
