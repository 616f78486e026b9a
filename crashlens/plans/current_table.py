"""A table holding the current report of every crash, updated batch by batch.

Each upsert merges its batch with the table in one aggregation and writes the result
as a new, complete folder of Parquet files.  Readers take the newest folder that
Spark has marked as finished, so they see all of an upsert or nothing of it, and one
that stops halfway changes nothing and can be run again.

Merging the same batch twice leaves every row as it was: a crash's row is replaced
only by a strictly higher version number.  One upsert may run at a time.  Earlier
folders stay for readers that still use them, until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.timeline import CRASH_COLUMNS, current_reports, merge_current
from crashlens.sources.files import file_system
from crashlens.sources.tables import CRASHES_SCHEMA


def _snapshots(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder) of the table's finished versions, oldest first."""
    fs, root = file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    folders = [(int(name.split("-")[1]), f"{path.rstrip('/')}/{name}") for name in names if name.startswith("version-")]
    return sorted((number, folder) for number, folder in folders if fs.exists(file_system(spark, f"{folder}/_SUCCESS")[1]))


def _write_snapshot(rows: DataFrame, path: str, number: int) -> None:
    # A name of its own, so that what a stopped upsert left behind is never touched.
    rows.select(*CRASH_COLUMNS).write.parquet(f"{path.rstrip('/')}/version-{number}-{uuid.uuid4().hex[:12]}")


def create_current_table(crashes: DataFrame, path: str) -> None:
    """Write the current report of every crash in ``crashes`` as a new table."""
    if _snapshots(crashes.sparkSession, path):
        raise FileExistsError(f"{path} already holds a table")
    _write_snapshot(current_reports(crashes), path, 0)


def ensure_current_table(spark: SparkSession, path: str) -> None:
    """Create an empty table at ``path`` unless one exists."""
    if not _snapshots(spark, path):
        _write_snapshot(spark.createDataFrame([], CRASHES_SCHEMA), path, 0)


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows, as of the newest finished upsert."""
    snapshots = _snapshots(spark, path)
    if not snapshots:
        raise FileNotFoundError(f"no table of current reports at {path}")
    return spark.read.schema(CRASHES_SCHEMA).parquet(snapshots[-1][1]).select(*CRASH_COLUMNS)


def upsert_current_table(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of received report versions into the table at ``path``."""
    if not batch.isEmpty():
        merged = merge_current(read_current_table(spark, path), batch)
        _write_snapshot(merged, path, _snapshots(spark, path)[-1][0] + 1)
