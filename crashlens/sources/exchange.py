"""The agency's CSV export: writing it, and loading it into report tables.

Values keep everything they hold: commas, quotes, backslashes, line breaks and
white space at either end.  A quoted value with a line break can't be found from
the middle of a file, so each file is read by one task.  The export therefore
consists of many files of bounded length, which are read in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import CSV_FILE_NAMES, RECORD_TABLES, SCHEMAS, write_table

ROWS_PER_FILE = 200_000
#: How values are written.  Every value is quoted, and quotes in it are doubled.
FORMAT = {
    "header": True, "quoteAll": True, "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_export(tables: Mapping[str, DataFrame], folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write each record table, all columns text, under its export name in ``folder``."""
    for name, table in tables.items():
        writer = table.write.options(**FORMAT).option("maxRecordsPerFile", rows_per_file)
        writer.csv(f"{folder.rstrip('/')}/{CSV_FILE_NAMES[name]}")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """One table of an export, a file or a folder of files: column names from the
    header, every column as text.  Empty text reads as null.  A row with more or
    fewer values than the header is an error, never a row of nulls."""
    return spark.read.options(**FORMAT, multiLine=True, mode="FAILFAST", maxCharsPerColumn=-1).csv(path)


def load_export(spark: SparkSession, export: str, folder: str) -> DataFrame:
    """Load the four files of an export into the Parquet tables ``<folder>/<table>.parquet``,
    which the report jobs read.

    Returns the receipt, a row per table: rows, null_values over all columns, and
    characters (Unicode code points) of all other values.  They are counted while
    the rows are written.
    """
    receipt = []
    for name, file_name in CSV_FILE_NAMES.items():
        table = read_export(spark, f"{export.rstrip('/')}/{file_name}")
        held = Observation(name)
        counts = {"rows": F.count(F.lit(1))}
        for number, column in enumerate(table.columns):
            value = table[column]
            counts[f"nulls{number}"], counts[f"characters{number}"] = F.count_if(value.isNull()), F.sum(F.char_length(value))
        write_table(table.observe(held, *[count.alias(key) for key, count in counts.items()]), f"{folder.rstrip('/')}/{name}.parquet")
        found = held.get
        total = lambda what: sum(value or 0 for key, value in found.items() if key.startswith(what))
        receipt.append((name, found["rows"], total("nulls"), total("characters")))
    return spark.createDataFrame(receipt, "table_name string, rows bigint, null_values bigint, characters bigint")


def _held_sql(table: str, columns: list[str]) -> str:
    texts = [f"nullif({column}, '')" for column in columns]
    nulls = " + ".join(f"count(*) - count({text})" for text in texts)
    characters = " + ".join(f"coalesce(sum(length({text})), 0)" for text in texts)
    return f"SELECT '{table}' AS table_name, count(*) AS rows, {nulls} AS null_values, CAST({characters} AS BIGINT) AS characters FROM {table}"


LOAD_RECEIPT_SQL = " UNION ALL ".join(_held_sql(table, SCHEMAS[table].names) for table in RECORD_TABLES)
