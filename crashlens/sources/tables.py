"""The collision record tables: names, schemas, required columns and readers.

Four record tables arrive as text exactly as an agency's CSV export gives
them (every column a string, keys and counts included), and a fifth,
``crashes``, is the typed feed of crash reports.  Tables are read either from
one Parquet file or folder per table (``<folder>/<name>.parquet``) or from the
CSV export, whose file names are fixed by the export.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_TABLES = ("persons", "units", "charges", "damages")
ALL_TABLES = ("crashes", "units", "persons", "charges", "damages")

# File names of the agency's CSV export, one per record table.
CSV_FILE_NAMES = {
    "persons": "Primary_Person_use.csv",
    "units": "Units_use.csv",
    "charges": "Charges_use.csv",
    "damages": "Damages_use.csv",
}

# Columns of each table, in file order.
UNITS_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_LIC_STATE_ID", "VIN", "VEH_MOD_YEAR",
    "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID",
    "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "TOT_INJRY_CNT", "DEATH_CNT",
)
PERSONS_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE",
    "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DEATH_CNT",
    "TOT_INJRY_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP",
)
CHARGES_COLUMNS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR")
DAMAGES_COLUMNS = ("CRASH_ID", "DAMAGED_PROPERTY")


def text_schema(columns: Iterable[str]) -> T.StructType:
    """All-text schema, as the CSV export delivers every column."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CRASHES_SCHEMA = T.StructType([
    T.StructField("CRASH_ID", T.StringType(), True),
    T.StructField("RPT_VERSION_NBR", T.IntegerType(), True),
    T.StructField("CRASH_TS", T.TimestampType(), True),
    T.StructField("RPT_RCVD_TS", T.TimestampType(), True),
    T.StructField("CNTY_NAME", T.StringType(), True),
    T.StructField("CITY_NAME", T.StringType(), True),
    T.StructField("CRASH_SEV_ID", T.StringType(), True),
    T.StructField("LATITUDE", T.DoubleType(), True),
    T.StructField("LONGITUDE", T.DoubleType(), True),
    T.StructField("NARRATIVE", T.StringType(), True),
])

SCHEMAS = {
    "units": text_schema(UNITS_COLUMNS),
    "persons": text_schema(PERSONS_COLUMNS),
    "charges": text_schema(CHARGES_COLUMNS),
    "damages": text_schema(DAMAGES_COLUMNS),
    "crashes": CRASHES_SCHEMA,
}

# Columns that the eight reports name, per record table.
REQUIRED_COLUMNS = {
    "persons": (
        "CRASH_ID", "UNIT_NBR", "PRSN_GNDR_ID", "DEATH_CNT", "DRVR_LIC_STATE_ID",
        "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID", "DRVR_ZIP", "DRVR_LIC_CLS_ID",
    ),
    "units": (
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID", "DEATH_CNT", "TOT_INJRY_CNT", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
    ),
    "charges": ("CRASH_ID", "UNIT_NBR", "CHARGE"),
    "damages": ("CRASH_ID",),
}


class MissingColumnError(ValueError):
    """A table lacks a column that a report needs."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


def check_columns(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Fail, naming table and column, when ``df`` lacks a required column.

    Names are compared exactly (case-sensitive).  Extra columns are kept: they
    take part in whole-row deduplication.  Only the schema is inspected, so
    this costs no job.
    """
    wanted = REQUIRED_COLUMNS[table] if columns is None else tuple(columns)
    present = set(df.columns)
    for column in wanted:
        if column not in present:
            raise MissingColumnError(table, column)
    return df


def read_table(
    spark: SparkSession, folder: str, name: str, fmt: str = "parquet", multiline: bool = False
) -> DataFrame:
    """Read one table from ``folder``.

    ``fmt='parquet'`` reads ``<folder>/<name>.parquet``.  ``fmt='csv'`` reads the
    export file of a record table with its header and every column as text;
    column names come from the header, so extra columns survive.
    ``multiline`` accepts line breaks inside quoted CSV fields (each file is
    then read by one task).
    """
    folder = folder.rstrip("/")
    if fmt == "parquet":
        return spark.read.parquet(f"{folder}/{name}.parquet")
    if fmt == "csv":
        file_name = CSV_FILE_NAMES.get(name, f"{name}.csv")
        from crashlens.sources.csv import read_text_csv

        return read_text_csv(spark, f"{folder}/{file_name}", multiline=multiline)
    raise ValueError(f"unknown table format '{fmt}'")


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name, fmt) for name in names}


def checked(tables: Mapping[str, DataFrame], names: Iterable[str]) -> dict[str, DataFrame]:
    """Check the named record tables for the report columns and return them."""
    out = {}
    for name in names:
        out[name] = check_columns(tables[name], name)
    return out


def write_table(df: DataFrame, path: str, key: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path``.

    With ``key`` the rows are range-partitioned and sorted on it, so every
    file covers its own key range and Parquet statistics let readers of one
    key skip all other files and row groups.  The partition count follows
    the session's shuffle setting and adaptive execution merges small ones.
    """
    if key is not None:
        df = df.repartitionByRange(key).sortWithinPartitions(key)
    df.write.mode(mode).parquet(path)


def saved(spark: SparkSession, df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Write ``df`` with :func:`write_table` and return the written table."""
    write_table(df, path, key)
    return spark.read.parquet(path)
