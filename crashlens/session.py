"""Session-level helpers: where jobs may write intermediate and scratch data.

Everything a job writes besides its declared outputs (checkpoints of
iterative plans, streaming checkpoints, staging folders) goes under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder must be visible to every executor, so a machine-local
temporary folder is never used there.  Only in local mode, when the setting
is missing, do we create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkDirError(RuntimeError):
    """Raised when no shared folder is configured for intermediate data."""


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    if not value:
        value = sc.getCheckpointDir()
    return value or None


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data and make sure RDD/DataFrame
    checkpoints land there too.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode, a fresh folder is created and registered; on a
    cluster an unset value is an error, because a node-local path would be
    invisible to other executors and lost with its node.
    """
    root = _configured_dir(spark)
    sc = spark.sparkContext
    if root is None:
        if not sc.master.startswith("local"):
            raise WorkDirError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="crashlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path under the shared work root that no earlier run has used."""
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{work_root(spark)}/crashlens/{name}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


# Settings for large clusters.  Adaptive execution re-plans joins at run time
# (small sides become broadcasts, skewed sort-merge partitions are split) and
# merges small shuffle partitions; RocksDB keeps streaming state off the JVM
# heap.  Shuffle partitions should be sized to the input, about one per
# 200 MB of shuffled data, and adaptive execution coalesces what is too many.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Join a key's events into runs before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Remove checkpoint files of iterative jobs once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_scale_settings(builder: SparkSession.Builder, shuffle_partitions: int | None = None):
    """Add :data:`SCALE_SETTINGS` (and, if given, the shuffle partition count)
    to a session builder; settings already on the builder are not overridden
    by the caller's later ``config`` calls, so call this first."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
