"""The table of current reports: stopped and repeated upserts, and an empty start."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.plans import current_table
from crashlens.sources.tables import CRASHES_SCHEMA

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def _reports(spark, *versions):
    """Made-up report versions (crash id, version)."""
    rows = [(crash, version, NOON, NOON, None, None, "FATAL", None, None, f"v{version}") for crash, version in versions]
    return spark.createDataFrame(rows, CRASHES_SCHEMA)


def _versions(spark, path):
    return sorted((r.CRASH_ID, r.RPT_VERSION_NBR) for r in current_table.read_current_table(spark, path).collect())


def test_upsert_that_stops_before_its_end_loses_nothing(spark, tmp_path):
    table = str(tmp_path / "current")
    current_table.create_current_table(_reports(spark, ("1", 1), ("2", 3), ("2", 2)), table)
    batch = _reports(spark, ("1", 2), ("2", 1), ("3", 1), ("3", 1))
    # What a stopped upsert leaves: files, but no mark that they are all there.
    current_table._write_snapshot(_reports(spark, ("1", 9)), table, 1)
    next(tmp_path.glob("current/version-1-*/_SUCCESS")).unlink()
    assert _versions(spark, table) == [("1", 1), ("2", 3)]
    for _ in range(2):
        current_table.upsert_current_table(spark, batch, table)
        assert _versions(spark, table) == [("1", 2), ("2", 3), ("3", 1)]


def test_table_grows_from_nothing(spark, tmp_path):
    table = str(tmp_path / "current")
    with pytest.raises(FileNotFoundError):
        current_table.read_current_table(spark, table)
    current_table.ensure_current_table(spark, table)
    current_table.ensure_current_table(spark, table)
    assert _versions(spark, table) == []
    current_table.upsert_current_table(spark, _reports(spark), table)
    # More than ten upserts: versions are ordered as numbers.
    for start in range(12):
        current_table.upsert_current_table(spark, _reports(spark, (str(start), 1), (str(start + 1), 2)), table)
    assert _versions(spark, table) == [("0", 1), *sorted((str(n), 2) for n in range(1, 13))]


def test_second_table_in_one_folder_is_refused(spark, tmp_path):
    table = str(tmp_path / "current")
    current_table.create_current_table(_reports(spark, ("1", 1)), table)
    with pytest.raises(FileExistsError):
        current_table.create_current_table(_reports(spark, ("2", 1)), table)
