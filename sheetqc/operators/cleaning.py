"""Cell normalisation, empty-row removal, date cut-off and row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetqc.functions.columns import qcol
from sheetqc.functions.parse import leading_date
from sheetqc.functions.text import missing_to_null_sql, sql_name, sql_string, strip_sql
from sheetqc.sources.tables import sheet_columns

# Rows per numbering bucket. `_row` is a unique integer, so a bucket of
# consecutive `_row` values never holds more rows than this.
NUMBERING_BUCKET = 1 << 16


def normalize_cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip every sheet cell and turn the missing-value tokens into NULL.

    Headers and ``_`` metadata are untouched. Idempotent.
    """
    targets = set(sheet_columns(df) if columns is None else columns)
    fields = ", ".join(
        f"{sql_string(c)}, {strip_sql(sql_name(c)) if c in targets else sql_name(c)}" for c in df.columns
    )
    # Inlining a one-element array makes the stripped cells plain attributes:
    # each cell is stripped once, and later filters and checks refer to the
    # attribute instead of repeating (and re-optimising) the expression.
    stripped = df.selectExpr(f"inline(array(named_struct({fields})))")
    return stripped.selectExpr(
        *[f"{missing_to_null_sql(sql_name(c))} AS {sql_name(c)}" if c in targets else sql_name(c) for c in df.columns]
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop normalised rows whose sheet cells are all missing; numbers are kept."""
    cols = sheet_columns(df)
    if not cols:
        return df
    return df.where(F.coalesce(*[qcol(c) for c in cols]).isNotNull())


def clean(df: DataFrame) -> DataFrame:
    """normalize_cells followed by drop_empty_rows."""
    return drop_empty_rows(normalize_cells(df))


def date_cutoff_flag(df: DataFrame, column: str, threshold: str | Column) -> Column:
    """True for rows whose leading YYYY-MM-DD in ``column`` is on or after ``threshold``.

    ``threshold`` is a YYYY-MM-DD text or a DATE column (e.g. a per-site threshold).
    """
    limit = F.lit(threshold).cast("date") if isinstance(threshold, str) else threshold
    return F.coalesce(leading_date(F.col(column)) >= limit, F.lit(False))


def mask_rows(df: DataFrame, flag: Column, flag_name: str | None = None) -> DataFrame:
    """Set every sheet cell of flagged rows to ''; rows keep their place and metadata."""
    cols = set(sheet_columns(df))
    out = [
        F.when(flag, F.lit("")).otherwise(qcol(c)).alias(c) if c in cols else qcol(c)
        for c in df.columns
    ]
    if flag_name:
        out.append(flag.alias(flag_name))
    return df.select(*out)


def mask_from_date(df: DataFrame, column: str, threshold: str | Column, flag_name: str | None = None) -> DataFrame:
    """Blank every sheet cell of rows dated on or after ``threshold`` (YYYY-MM-DD).

    The date is read from the first ten characters of the raw cell; undated or
    unparseable rows are kept unchanged.
    """
    return mask_rows(df, date_cutoff_flag(df, column, threshold), flag_name)


def number_rows(df: DataFrame, partition_by: str = "_site", order_by: str = "_row", name: str = "pos",
                bucket_rows: int = NUMBERING_BUCKET) -> DataFrame:
    """Give each row its 1-based position among rows of the same ``partition_by`` value.

    ``order_by`` must be a unique integer key. Rows are grouped into buckets of
    consecutive key values; each bucket is ranked on its own (bounded work per
    task, even when one site holds most rows) and shifted by the row count of
    the site's earlier buckets, taken from a small per-bucket count table.
    """
    bucket = F.floor(F.col(order_by) / F.lit(bucket_rows)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(partition_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        partition_by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(partition_by, "_bucket").orderBy(order_by)
    ranked = keyed.withColumn("_local", F.row_number().over(local))
    return (
        ranked.join(offsets, [partition_by, "_bucket"], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )
