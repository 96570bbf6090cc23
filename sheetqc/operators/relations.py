"""Cross-sheet operators: the orphan cascade and the site context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetqc.functions.text import blank_if_null, normalized, sql_name
from sheetqc.operators.cleaning import mask_rows
from sheetqc.session import broadcast_if_small

# A key on more than one in so many rows is dealt out over as many parts where it meets its parents.
HOT_KEY_PARTS = 256
# Keys that the sketch of frequent keys follows; it misses none that is on more than one in 1,000 rows.
TRACKED_KEYS = 1 << 13


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct raw keys of an (already masked) parent sheet, NULL read as ''."""
    return parent.select(blank_if_null(F.col(key)).alias("_key")).distinct()


def hot_keys(rows: DataFrame, key: str) -> list[str]:
    """The keys that more than one in ``HOT_KEY_PARTS`` rows have, so fewer than ``HOT_KEY_PARTS`` keys.

    Keys with fewer rows than there are parts are left out. Each task sketches the keys that it reads, and the sketches are merged: one pass over one column.
    The sketch may count a key a little too high, so a few keys just below the bound can be among them.
    """
    found = rows.selectExpr("count(*) AS n", f"approx_top_k({sql_name(key)}, {HOT_KEY_PARTS}, {TRACKED_KEYS}) AS top").first()
    return [t["item"] for t in found["top"] or [] if t["count"] > max(HOT_KEY_PARTS, found["n"] / HOT_KEY_PARTS)]


def orphan_flags(child: DataFrame, parent: DataFrame, key: str, flag_name: str = "orphan") -> DataFrame:
    """``child`` plus a flag telling whether its raw key is absent from ``parent``.

    Keys compare as exact raw text (no trimming, case-sensitive); a row without a key has the key ''.
    Keys on very many rows, such as '', are dealt out over ``HOT_KEY_PARTS`` parts, in each of which the
    parent side repeats them, so that no task gets all rows of a key.
    """
    keyed = child.withColumn("_key", blank_if_null(F.col(key)))
    hot = F.col("_key").isin(hot_keys(keyed.select("_key"), "_key"))
    one = F.lit(0).cast("long")
    part = F.when(hot, F.pmod(F.xxhash64("_row"), F.lit(HOT_KEY_PARTS))).otherwise(one)
    parts = F.when(hot, F.sequence(one, F.lit(HOT_KEY_PARTS - 1).cast("long"))).otherwise(F.array(one))
    keys = parent_keys(parent, key).select("_key", F.explode(parts).alias("_part"), F.lit(True).alias("_matched"))
    joined = keyed.withColumn("_part", part).join(keys, ["_key", "_part"], "left")
    return joined.withColumn(flag_name, F.col("_matched").isNull()).drop("_key", "_part", "_matched")


def mask_orphans(child: DataFrame, parent: DataFrame, key: str, flag_name: str | None = None) -> DataFrame:
    """Blank every sheet cell of child rows whose raw key is absent from the masked parent.

    Reports nothing; the rows keep their place and metadata.
    """
    flagged = orphan_flags(child, parent, key, "_orphan")
    return mask_rows(flagged, F.col("_orphan"), flag_name).drop("_orphan")


def site_context(observatory: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One context row per ``_site``: its observatory row with the lowest ``_row``.

    ``columns`` maps output names to observatory columns. Values are normalised;
    a blank first row gives NULL context values. Missing observatory columns
    give NULL.
    """
    first = observatory.groupBy("_site").agg(F.min_by(_context_cells(observatory, columns), F.col("_row")).alias("_ctx"))
    return first.select("_site", "_ctx.*")


def site_context_at(landings: DataFrame, columns: dict[str, str]) -> DataFrame:
    """As :func:`site_context`, from the row of each site that landed last; of several, the highest ``_row``."""
    last = landings.groupBy("_site").agg(F.max_by(_context_cells(landings, columns), F.struct("_loaded_at", "_row")).alias("_ctx"))
    return last.select("_site", "_ctx.*")


def _context_cells(rows: DataFrame, columns: dict[str, str]) -> Column:
    present = set(rows.columns)
    return F.struct(*[
        (normalized(src) if src in present else F.lit(None).cast("string")).alias(name) for name, src in columns.items()])


def attach_context(df: DataFrame, context: DataFrame) -> DataFrame:
    """Left join each row to its site's context row (broadcast when the context is small)."""
    return df.join(broadcast_if_small(context), "_site", "left")


def latest_by_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of one row for each ``key``: the one that landed last, then that with the highest ``_row``.

    Rows without a key are left out. The choice is made where the rows are read before they meet, so a key
    on very many rows is no burden.
    """
    newest = F.max_by(F.struct(*columns), F.struct("_loaded_at", "_row"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(newest.alias("_latest")).select(key, "_latest.*")


def value_periods(landings: DataFrame, value: Column, before: Column) -> DataFrame:
    """(_site, value, since, until): the unbroken periods in which a site's latest landing gives one ``value``.

    Of landings at the same time the one with the highest ``_row`` counts. Landings that repeat the value
    continue its period. Until its first landing a site has the value ``before``. ``since`` is null for
    the first period and ``until`` for the last.
    """
    at_once = landings.groupBy("_site", F.col("_loaded_at").alias("since")).agg(F.max_by(F.struct(value.alias("value")), "_row")["value"].alias("value"))
    at_once = at_once.unionByName(landings.select("_site").distinct().select("_site", F.lit(None).cast("timestamp").alias("since"), before.cast("string").alias("value")))
    by_time = Window.partitionBy("_site").orderBy("since")
    changes = at_once.withColumn("_before", F.lag(F.struct("value")).over(by_time)).where(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")))
    return changes.select("_site", "value", "since", F.lead("since").over(by_time).alias("until"))
