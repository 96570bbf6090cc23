"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup or context table may have to be broadcast.
# Beyond it the join falls back to a shuffle join, which AQE may still turn
# into a broadcast at run time from the measured size.
BROADCAST_ROW_LIMIT = 1_000_000

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Wide sheets give plans with many aliases; inferring constraints over
    # them costs more planning time than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
    # Check plans have long expression lists; keep a short history of them.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}


# Runtime SQL settings the jobs need, applied to the session they are given.
JOB_CONF = {
    # Sheets are wide and every check adds aliases; Catalyst's constraint
    # inference over such plans costs far more driver memory and time than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
    # Tables are written in a few folders each (by sheet, or clean and bad rows); with a file open
    # for each folder, rows need not be sorted by folder first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply JOB_CONF to ``spark``."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sheetqc",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for (AQE, skew joins, UTC)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting, a session that runs on this machine alone gets a new
    local folder; on a cluster it is an error, as executors could not share it.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sheetqc-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    The size is checked with a bounded count, so the check never reads more
    than ``limit + 1`` rows. A larger side is left to a shuffle join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
