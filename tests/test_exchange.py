"""The CSV export and its load: every value comes back as it was."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import assert_same_rows, duck, rows_of_spark

from crashlens import jobs
from crashlens.sources import exchange
from crashlens.sources.tables import RECORD_TABLES, read_table, read_tables

#: Made up to look like the marks of a CSV file.
HARD = [
    "NA", "007", " both ends\t", "a,b", '"', '""', 'say "no"', '"quoted"', "\\", '\\"', 'end\\', "two\nlines", "\r", "a\r\nb", "\n",
    '",\n"', ",", "#x", "é 東京 🚗", " ﻿", "'", "null", "x" * 50_000, "\x01\x7f", "\x00", "a\x00\"b", '\n"\n', "tab\there",
]


@pytest.fixture
def hard_tables(spark):
    """Each hard value beside every kind of neighbour, null and empty text included."""
    rows = [(a, b, None if n % 3 else "") for n, a in enumerate(HARD) for b in (a, HARD[n - 1][:50], None)]
    rows += rows[:5]
    return {name: spark.createDataFrame(rows, "CRASH_ID string, `Some NAME, quoted` string, x string") for name in RECORD_TABLES}


def test_hard_values_survive(spark, tmp_path, hard_tables):
    exchange.write_export(hard_tables, f"{tmp_path}/export", rows_per_file=7)
    receipt = exchange.load_export(spark, f"{tmp_path}/export", f"{tmp_path}/tables").collect()
    source = hard_tables["units"].collect()
    want = Counter(tuple(value or None for value in row) for row in source)
    for name in RECORD_TABLES:
        loaded = read_table(spark, f"{tmp_path}/tables", name)
        assert loaded.columns == hard_tables[name].columns
        assert Counter(map(tuple, loaded.collect())) == want
    values = [value for row in source for value in row if value]
    expected = (len(source), 3 * len(source) - len(values), sum(map(len, values)))
    assert {tuple(row) for row in receipt} == {(name, *expected) for name in RECORD_TABLES}


def test_row_with_a_missing_value_is_an_error(spark, tmp_path):
    (tmp_path / "Units_use.csv").write_text('A,B,C\n1,2,3\n"4",5\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        exchange.read_export(spark, f"{tmp_path}/Units_use.csv").collect()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reports_run_on_loaded_tables(spark, tmp_path, request, which):
    folder = request.getfixturevalue(which)
    exchange.write_export(read_tables(spark, folder, RECORD_TABLES), f"{tmp_path}/export", rows_per_file=1000)
    receipt = exchange.load_export(spark, f"{tmp_path}/export", f"{tmp_path}/tables")
    assert_same_rows(receipt, duck(folder), exchange.LOAD_RECEIPT_SQL)
    for report in (jobs.top_speeding_makes, jobs.severe_insured_crashes):
        assert rows_of_spark(report(spark, f"{tmp_path}/tables")) == rows_of_spark(report(spark, folder))


def test_empty_tables_keep_their_columns(spark, tmp_path, sf0001):
    tables = {name: table.limit(0) for name, table in read_tables(spark, sf0001, RECORD_TABLES).items()}
    exchange.write_export(tables, f"{tmp_path}/export")
    receipt = exchange.load_export(spark, f"{tmp_path}/export", f"{tmp_path}/tables")
    assert {tuple(row) for row in receipt.collect()} == {(name, 0, 0, 0) for name in RECORD_TABLES}
    assert read_table(spark, f"{tmp_path}/tables", "units").columns == tables["units"].columns
