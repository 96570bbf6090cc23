"""Rows that share an id: plain resubmissions, or records that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetqc.functions.columns import qcol
from sheetqc.sources.tables import sheet_columns


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """Ids of a normalised sheet that stand on two or more rows.

    ``n_versions`` counts their distinct contents, ``differing_columns`` names the columns in which
    the rows don't all agree, and ``latest_row`` is the row that landed last. Rows are first merged
    by id and content, so an id on very many rows is counted where the rows are read; cells are
    compared by 64-bit hashes, contents by SHA-256.
    """
    columns = sorted(sheet_columns(df))
    cells = [F.when(qcol(c).isNotNull(), F.xxhash64(qcol(c))).alias(f"h{i}") for i, c in enumerate(columns)]
    content = F.sha2(F.to_json(F.struct(*[qcol(c).alias(f"c{i}") for i, c in enumerate(columns)])), 256)
    rows = df.where(qcol(key).isNotNull()).select(
        qcol(key).alias("id"), content.alias("content"), F.struct("_loaded_at", F.col("_row").cast("long").alias("_row")).alias("landed"), *cells)
    hashes = [f"h{i}" for i in range(len(columns))]
    # Rows of one content have the same cells.
    versions = rows.groupBy("id", "content").agg(F.count("*").alias("n"), F.max("landed").alias("landed"), *[F.max(h).alias(h) for h in hashes])
    spread = [F.when((F.min(h) != F.max(h)) | F.count(h).between(1, F.count("*") - 1), F.lit(c)) for h, c in zip(hashes, columns)]
    ids = versions.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_versions"),
        F.array_compact(F.array(*spread)).alias("differing_columns"), F.max("landed")["_row"].alias("latest_row"))
    return ids.where("n_rows > 1").withColumnRenamed("id", key)


# Cells that two similar rows must share among the first of their cells. Rows with fewer cells are only
# similar if they are equal, for thresholds above 1 - 1 / (CELLS_TOGETHER + 1).
CELLS_TOGETHER = 3


def similar_rows(df: DataFrame, key: str, percent: int = 80) -> DataFrame:
    """(row_a, row_b, n_shared, n_cells): rows of a normalised sheet under different ids with nearly the same cells.

    A row's cells are its present ones but for ``key``. Two rows are similar if the columns in which they have the
    same text are at least ``percent`` of all different cells of the two; two missing ids are the same id.

    Each row lists its cells column by column, those with most different texts first. If two rows are
    similar, then beginnings of these lists, of a length that follows from the threshold, share
    ``CELLS_TOGETHER`` cells. Rows therefore meet under groups of so many cells, which few others have, and no
    similar pair is missed. Cells are compared by 64-bit hashes.
    """
    if percent * (CELLS_TOGETHER + 1) <= 100 * CELLS_TOGETHER:
        raise ValueError(f"percent must be above {100 * CELLS_TOGETHER / (CELLS_TOGETHER + 1):g}")
    columns = [c for c in sheet_columns(df) if c != key]
    variety = df.agg(*[F.approx_count_distinct(qcol(c)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    columns = [columns[i] for i in sorted(range(len(columns)), key=lambda i: -variety[i])]
    cells = F.array(*[F.when(qcol(c).isNotNull(), F.xxhash64(F.lit(i), qcol(c))) for i, c in enumerate(columns)])
    rows = df.select(F.col("_row").cast("long").alias("_row"), qcol(key).alias("_id"), cells.alias("_cells"))
    rows = rows.withColumn("_own", F.array_compact("_cells")).where("size(_own) > 0")
    first = f"slice(_own, 1, size(_own) - CAST(ceil(size(_own) * {percent} / 100) AS INT) + {CELLS_TOGETHER})"
    groups = "transform({0}, (x, i) -> transform(slice({0}, i + 2, size({0})), (y, j) -> transform(slice({0}, i + j + 3, size({0})), z -> xxhash64(x, y, z))))"
    keys = f"CASE WHEN size(_own) < {CELLS_TOGETHER} THEN array(xxhash64(_own)) ELSE flatten(flatten({groups.format('_first')})) END"
    met = rows.withColumn("_first", F.expr(first)).select("_row", "_id", F.explode(F.expr(keys)).alias("_group"))
    # Spark takes rows with their groups or cells for much smaller than they are, and would send them to all tasks.
    a, b = met.alias("a"), met.alias("b").hint("merge")
    pairs = a.join(b, (F.col("a._group") == F.col("b._group")) & (F.col("a._row") < F.col("b._row")) & ~F.col("a._id").eqNullSafe(F.col("b._id")))
    pairs = pairs.select(F.col("a._row").alias("row_a"), F.col("b._row").alias("row_b")).distinct()
    left, right = (rows.select(F.col("_row").alias(f"row_{x}"), F.col("_cells").alias(f"_{x}")).hint("merge") for x in "ab")
    shared = F.expr("size(filter(zip_with(_a, _b, (x, y) -> x = y), x -> x))")
    sizes = F.size(F.array_compact("_a")) + F.size(F.array_compact("_b"))
    compared = pairs.join(left, "row_a").join(right, "row_b").select("row_a", "row_b", shared.cast("long").alias("n_shared"), sizes.cast("long").alias("_sizes"))
    return compared.withColumn("n_cells", F.col("_sizes") - F.col("n_shared")).where(f"100 * n_shared >= {percent} * n_cells").drop("_sizes")
