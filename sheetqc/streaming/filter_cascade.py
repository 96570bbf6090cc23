"""The cut-off cascade as a stream.

Sampling rows become parent events (their raw key, or '' when the cut-off
blanks them) and measured rows child events. Keys are dealt out over a fixed
number of groups, each of which remembers the parent keys it has seen and looks
up a whole batch of children at once. Rows without a key may be a large share
of the children, so they go to several groups by their row number, and the
parent event '' is sent to all of these. Children are emitted as kept or
blanked when they arrive; when a key's first parent arrives, an ``unblock``
event for the key is emitted. The current result is the children's latest
status: kept if kept on arrival or if the key has been unblocked since.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from sheetqc.functions.text import blank_if_null
from sheetqc.operators.cleaning import date_cutoff_flag
from sheetqc.session import broadcast_if_small
from sheetqc.sources.tables import alias

EVENT_SCHEMA = StructType([
    StructField("habitat", StringType()),
    StructField("key", StringType()),
    StructField("kind", StringType()),
    StructField("table", StringType()),
    StructField("_row", LongType()),
    StructField("kept", BooleanType()),
])
STATE_SCHEMA = StructType([StructField("seen", ArrayType(StringType()))])

# Groups that the keys of a habitat are dealt out over; the number must stay the same for a checkpoint.
KEY_GROUPS = 256


def parent_follower():
    """The per-group state function (built here so that it ships to the workers by value)."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import pandas

        habitat, _group = key
        seen = set(state.get[0]) if state.exists else set()
        before = len(seen)
        for pdf in batches:
            parents = pdf["kind"] == "parent"
            new = [k for k in pdf.loc[parents, "key"].unique().tolist() if k not in seen]
            if new:
                seen.update(new)
                yield pandas.DataFrame({"habitat": habitat, "key": new, "kind": "unblock", "table": None,
                                        "_row": pandas.array([None] * len(new), dtype="Int64"), "kept": True})
            children = pdf[~parents]
            if len(children):
                yield pandas.DataFrame({"habitat": habitat, "key": children["key"].values, "kind": "child",
                                        "table": children["table"].values,
                                        "_row": children["_row"].astype("int64").values,
                                        "kept": children["key"].isin(seen).values})
        if len(seen) > before:
            state.update((list(seen),))

    return follow


def _events(spark: SparkSession, habitat: str, sampling: DataFrame, measured: DataFrame, threshold: str,
            salts: int) -> DataFrame:
    def group(salt: Column) -> Column:
        return F.pmod(F.xxhash64("key") + salt, F.lit(KEY_GROUPS)).cast("int").alias("group")

    blanked = date_cutoff_flag(sampling, "collection_date", threshold)
    keys = sampling.select(F.when(blanked, F.lit("")).otherwise(blank_if_null(F.col("source_mat_id"))).alias("key"))
    parents = keys.select("key", F.explode(F.sequence(F.lit(0), F.when(F.col("key") == "", salts - 1).otherwise(0))).alias("salt")).select(
        F.lit(habitat).alias("habitat"),
        "key",
        group(F.col("salt")),
        F.lit("parent").alias("kind"),
        F.lit(None).cast("string").alias("table"),
        F.lit(None).cast("long").alias("_row"),
    )
    children = measured.select(blank_if_null(F.col("source_mat_id")).alias("key"), "_row").select(
        F.lit(habitat).alias("habitat"),
        "key",
        group(F.when(F.col("key") == "", F.pmod(F.xxhash64("_row"), F.lit(salts))).otherwise(0)),
        F.lit("child").alias("kind"),
        F.lit(alias(habitat, "measured")).alias("table"),
        F.col("_row").cast("long"),
    )
    return parents.unionByName(children)


def start_filter_cascade(spark: SparkSession, sampling: Mapping[str, DataFrame], measured: Mapping[str, DataFrame],
                         threshold: str, sink: str, checkpoint: str, salts: int = 8,
                         available_now: bool = True) -> StreamingQuery:
    """Start the cascade over streaming sheets (habitat -> stream) writing events to ``sink``.

    Rows without a key are dealt out over ``salts`` groups.
    """
    events = None
    for h in sampling:
        e = _events(spark, h, sampling[h], measured[h], threshold, salts)
        events = e if events is None else events.unionByName(e)
    out = events.groupBy("habitat", "group").applyInPandasWithState(
        parent_follower(), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def cascade_status(spark: SparkSession, sink: str) -> DataFrame:
    """Current (table, _row, blanked) of every measured row seen by the stream."""
    events = spark.read.parquet(sink)
    unblocked = events.where(F.col("kind") == "unblock").select("habitat", "key").distinct().withColumn("_u", F.lit(True))
    children = events.where(F.col("kind") == "child")
    joined = children.join(broadcast_if_small(unblocked), ["habitat", "key"], "left")
    kept = F.col("kept") | F.coalesce(F.col("_u"), F.lit(False))
    return joined.groupBy("table", "_row").agg(F.max(kept.cast("int")).alias("_kept")).select(
        "table", F.col("_row").cast("long"), (F.col("_kept") == 0).alias("blanked"))
