"""Data-quality checks over the five tables: schemas, copies, orphans,
column profiles, numeric text and a per-crash summary.

Checks that cover several tables or columns run as one job each: columns are
unpivoted into (table, column, value) rows and aggregated together, so the
cost is one scan per table and one shuffle, not one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.text import has_fraction, read_count, read_number, upper_contains
from crashlens.operators.dedup import copy_counts, distinct_rows, duplicate_summary
from crashlens.operators.joins import UNIT_KEY, absent_from, keys_of
from crashlens.sources.tables import ALL_TABLES, REQUIRED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_required_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per record table and required column, with whether the table
    has a column of exactly that name.  Only schemas are read."""
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        present = set(tables[table].columns)
        rows += [(table, column, column in present) for column in columns]
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def table_row_counts(tables: Mapping[str, DataFrame], names=ALL_TABLES) -> DataFrame:
    """Per table: rows, distinct rows and distinct crash ids.

    One pass per table: rows are first grouped on every column (copies folded
    map-side), and the three measures are read off the grouped rows.
    """
    frames = []
    for name in names:
        grouped = copy_counts(tables[name], "_n")
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct("CRASH_ID").alias("distinct_crash_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)


def duplicate_row_groups(tables: Mapping[str, DataFrame], names=ALL_TABLES) -> DataFrame:
    """Per table: distinct rows occurring more than once, surplus rows and the
    largest number of copies of one row."""
    return _union(
        [duplicate_summary(tables[n]).select(F.lit(n).alias("table_name"), "*") for n in names]
    )


#: Columns of free text, whose values are told apart by digest so that no long text is shuffled.
FREE_TEXT = ("NARRATIVE", "CHARGE", "DAMAGED_PROPERTY")


def _distinguished(df: DataFrame, column: str) -> Column:
    """A text that is equal for equal values only; instants do not depend on the session's time zone."""
    if isinstance(df.schema[column].dataType, T.TimestampType):
        return F.unix_micros(column).cast("string")
    return F.sha2(column, 256) if column in FREE_TEXT else F.col(column).cast("string")


def column_profile(tables: Mapping[str, DataFrame], names=ALL_TABLES) -> DataFrame:
    """Per table and column: rows, nulls, distinct non-null values and the
    longest text (in characters; null for non-text columns).

    Each table is unpivoted to (column, value-as-text) rows; one aggregation
    on (table, column, value) finds the distinct values, map-side combined,
    and a second folds them per column.
    """
    frames = []
    for name in names:
        df = tables[name]
        text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        cells = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        _distinguished(df, c).alias("value"),
                        (F.length(F.col(c)) if c in text_cols else F.lit(None).cast("int")).alias("len"),
                    )
                    for c in df.columns
                ]
            )
        )
        frames.append(df.select(F.lit(name).alias("table_name"), cells))
    cells = _union(frames)
    per_value = cells.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.max("len").alias("_len")
    )
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).cast("bigint").alias("null_values"),
        F.count("value").alias("distinct_values"),
        F.max("_len").cast("int").alias("max_length"),
    )
    # Every column is listed, also for tables without rows; the list of
    # columns is schema metadata, a handful of rows.
    spark = cells.sparkSession
    catalog = spark.createDataFrame(
        [(name, c) for name in names for c in tables[name].columns],
        "table_name string, column_name string",
    )
    return catalog.join(F.broadcast(per_column), ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "max_length",
    )


def orphan_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (copies included) that point at nothing, per check.

    Every check counts rows per key first and anti-joins the key counts, so a
    key holding a large share of rows is a single row in the join.
    """
    units, persons, charges = tables["units"], tables["persons"], tables["charges"]
    damages, crashes = tables["damages"], tables["crashes"]

    def rows_without(df: DataFrame, other: DataFrame, keys) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        missing = absent_from(per_key, other, keys)
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"))

    reports_without_unit = absent_from(keys_of(crashes, ["CRASH_ID"]), units, ["CRASH_ID"]).agg(
        F.count(F.lit(1)).alias("rows")
    )
    checks = [
        ("persons_without_unit", rows_without(persons, units, UNIT_KEY)),
        ("charges_without_unit", rows_without(charges, units, UNIT_KEY)),
        ("damages_without_unit", rows_without(damages, units, ["CRASH_ID"])),
        ("units_without_report", rows_without(units, crashes, ["CRASH_ID"])),
        ("reports_without_unit", reports_without_unit),
    ]
    return _union([df.select(F.lit(name).alias("check_name"), "rows") for name, df in checks])


# Count and number columns held as text, per table.
NUMERIC_TEXT_COLUMNS = {
    "units": ("DEATH_CNT", "TOT_INJRY_CNT", "VEH_MOD_YEAR"),
    "persons": ("DEATH_CNT", "TOT_INJRY_CNT", "PRSN_AGE"),
}


def numeric_count_parsing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and numeric text column: nulls, unreadable values, readable
    values, readable values with a fraction, and the sum of readable values
    truncated toward zero (null when none is readable)."""
    frames = []
    for name, columns in NUMERIC_TEXT_COLUMNS.items():
        df = tables[name]
        cells = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        )
        frames.append(df.select(F.lit(name).alias("table_name"), cells))
    cells = _union(frames)
    number = read_number("value")
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value").isNotNull() & number.isNull(), 1)).alias("unreadable"),
        F.count(number).alias("readable"),
        F.count(F.when(has_fraction("value"), 1)).alias("fractional"),
        F.sum(read_count("value")).cast("bigint").alias("total"),
    )


def crash_summary(tables: Mapping[str, DataFrame], deduplicated: bool = False) -> DataFrame:
    """One row per crash id found in units, persons, charges or damages: rows
    in each table (units and charges as distinct rows), readable deaths over
    its distinct unit rows (null when none is readable) and motorcycle units.

    The four tables are projected to a common shape and unioned, then grouped
    once by CRASH_ID; partial aggregation folds a crash id's rows map-side, so
    the catch-all id costs no more than any other after the first stage.
    """
    units = tables["units"] if deduplicated else distinct_rows(tables["units"])
    charges = tables["charges"] if deduplicated else distinct_rows(tables["charges"])
    zero, one = F.lit(0), F.lit(1)
    nothing = F.lit(None).cast("bigint")

    def shape(df, u, p, c, d, deaths, bike):
        return df.select(
            "CRASH_ID",
            u.alias("_u"), p.alias("_p"), c.alias("_c"), d.alias("_d"),
            deaths.alias("_deaths"), bike.alias("_bike"),
        )

    parts = [
        shape(units, one, zero, zero, zero, read_count("DEATH_CNT"),
              F.when(upper_contains("VEH_BODY_STYL_ID", "MOTORCYCLE"), 1).otherwise(0)),
        shape(tables["persons"], zero, one, zero, zero, nothing, zero),
        shape(charges, zero, zero, one, zero, nothing, zero),
        shape(tables["damages"], zero, zero, zero, one, nothing, zero),
    ]
    return _union(parts).groupBy("CRASH_ID").agg(
        F.sum("_u").cast("bigint").alias("units"),
        F.sum("_p").cast("bigint").alias("persons"),
        F.sum("_c").cast("bigint").alias("charges"),
        F.sum("_d").cast("bigint").alias("damage_rows"),
        F.sum("_deaths").cast("bigint").alias("deaths"),
        F.sum("_bike").cast("bigint").alias("motorcycle_units"),
    )


TABLE_ROW_COUNTS_SQL = """
SELECT 'crashes' AS table_name, (SELECT count(*) FROM crashes) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crashes)) AS distinct_rows,
       (SELECT count(DISTINCT CRASH_ID) FROM crashes) AS distinct_crash_ids
UNION ALL SELECT 'units', (SELECT count(*) FROM units), (SELECT count(*) FROM (SELECT DISTINCT * FROM units)),
       (SELECT count(DISTINCT CRASH_ID) FROM units)
UNION ALL SELECT 'persons', (SELECT count(*) FROM persons), (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)),
       (SELECT count(DISTINCT CRASH_ID) FROM persons)
UNION ALL SELECT 'charges', (SELECT count(*) FROM charges), (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)),
       (SELECT count(DISTINCT CRASH_ID) FROM charges)
UNION ALL SELECT 'damages', (SELECT count(*) FROM damages), (SELECT count(*) FROM (SELECT DISTINCT * FROM damages)),
       (SELECT count(DISTINCT CRASH_ID) FROM damages)
"""


def _dup_sql(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, count(*) FILTER (WHERE n > 1) AS copy_groups,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows, CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM {t} AS r GROUP BY r) g"""


DUPLICATE_ROW_GROUPS_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in ALL_TABLES)


def _profile_sql(t: str, columns_types) -> str:
    parts = []
    for c, is_text in columns_types:
        length = f"max(length({c}))" if is_text else "CAST(NULL AS INTEGER)"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({c}) AS null_values, count(DISTINCT {c}) AS distinct_values, "
            f"CAST({length} AS INTEGER) AS max_length FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_RECORDS_SQL = """
SELECT 'persons_without_unit' AS check_name, count(*) AS rows FROM persons p
 WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
UNION ALL SELECT 'charges_without_unit', count(*) FROM charges c
 WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR)
UNION ALL SELECT 'damages_without_unit', count(*) FROM damages d
 WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = d.CRASH_ID)
UNION ALL SELECT 'units_without_report', count(*) FROM units u
 WHERE NOT EXISTS (SELECT 1 FROM crashes c WHERE c.CRASH_ID = u.CRASH_ID)
UNION ALL SELECT 'reports_without_unit', count(DISTINCT CRASH_ID) FROM crashes c
 WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = c.CRASH_ID)
"""

NUMERIC_COUNT_PARSING_SQL = """
WITH cells AS (
  SELECT 'units' AS table_name, 'DEATH_CNT' AS column_name, DEATH_CNT AS value FROM units
  UNION ALL SELECT 'units', 'TOT_INJRY_CNT', TOT_INJRY_CNT FROM units
  UNION ALL SELECT 'units', 'VEH_MOD_YEAR', VEH_MOD_YEAR FROM units
  UNION ALL SELECT 'persons', 'DEATH_CNT', DEATH_CNT FROM persons
  UNION ALL SELECT 'persons', 'TOT_INJRY_CNT', TOT_INJRY_CNT FROM persons
  UNION ALL SELECT 'persons', 'PRSN_AGE', PRSN_AGE FROM persons),
n AS (SELECT *, TRY_CAST(trim(value) AS DECIMAL(38,9)) AS num FROM cells)
SELECT table_name, column_name,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND num IS NULL) AS unreadable,
       count(num) AS readable,
       count(*) FILTER (WHERE num <> floor(num)) AS fractional,
       CAST(sum(CAST(trunc(num) AS BIGINT)) AS BIGINT) AS total
FROM n GROUP BY table_name, column_name
"""

CRASH_SUMMARY_SQL = """
WITH du AS (SELECT DISTINCT * FROM units), dc AS (SELECT DISTINCT * FROM charges),
ids AS (SELECT CRASH_ID FROM du UNION SELECT CRASH_ID FROM persons UNION SELECT CRASH_ID FROM dc
        UNION SELECT CRASH_ID FROM damages),
u AS (SELECT CRASH_ID, count(*) AS units,
             CAST(sum(CAST(trunc(TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9))) AS BIGINT)) AS BIGINT) AS deaths,
             count(*) FILTER (WHERE upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%') AS motorcycle_units
      FROM du GROUP BY CRASH_ID),
p AS (SELECT CRASH_ID, count(*) AS n FROM persons GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n FROM dc GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS n FROM damages GROUP BY CRASH_ID)
SELECT ids.CRASH_ID, coalesce(u.units, 0) AS units, coalesce(p.n, 0) AS persons, coalesce(c.n, 0) AS charges,
       coalesce(d.n, 0) AS damage_rows, u.deaths, coalesce(u.motorcycle_units, 0) AS motorcycle_units
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
LEFT JOIN d USING (CRASH_ID)
"""


def _column_profile_sql() -> str:
    from crashlens.sources.tables import SCHEMAS

    return "\nUNION ALL\n".join(
        _profile_sql(t, [(f.name, isinstance(f.dataType, T.StringType)) for f in SCHEMAS[t].fields])
        for t in ALL_TABLES
    )


COLUMN_PROFILE_SQL = _column_profile_sql()
