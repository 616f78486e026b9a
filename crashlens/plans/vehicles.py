"""Vehicle (unit) analyses over deduplicated units.

All functions take the raw ``units`` table and reduce it to distinct rows
themselves unless told ``deduplicated=True``.  Results are grouped rows, one
per category value, with null forming a group of its own wherever a column
is grouped as-is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import casualties, first_number, read_count, read_number
from crashlens.operators.dedup import distinct_rows
from crashlens.operators.ranking import competition_rank, count_by, row_numbers


def _distinct(units: DataFrame, deduplicated: bool) -> DataFrame:
    return units if deduplicated else distinct_rows(units)


def dedup_units(units: DataFrame) -> DataFrame:
    """Units with rows equal in every column (null equal to null) reduced to
    one; the cleaning step every unit report applies on load."""
    return distinct_rows(units)


def units_per_make(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct unit rows per make."""
    return count_by(_distinct(units, deduplicated), "VEH_MAKE_ID", "unit_rows")


def units_per_style_colour(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct unit rows per (body style, colour) combination."""
    return count_by(_distinct(units, deduplicated), ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"], "unit_rows")


def casualties_per_make(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Deaths plus injuries per make, with the rows whose figures were readable.

    A row's casualties are null when either count is null or unreadable; the
    total is null when no row of the make is readable.
    """
    cas = casualties("DEATH_CNT", "TOT_INJRY_CNT")
    return _distinct(units, deduplicated).groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.count(cas).alias("valued_rows"),
        F.sum(cas).cast("bigint").alias("casualties"),
    )


def make_count_row_numbers(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every make numbered from most to fewest distinct unit rows; ties are
    ordered by make (code-point order, null last), so numbers never repeat."""
    counts = count_by(_distinct(units, deduplicated), "VEH_MAKE_ID")
    return row_numbers(counts, "metric", "VEH_MAKE_ID").select("VEH_MAKE_ID", "metric", "pos")


def colour_rank_within_style(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Within each body style, colours ranked by distinct unit rows; ties share
    a rank and leave a gap after them."""
    both = _distinct(units, deduplicated).where(
        F.col("VEH_BODY_STYL_ID").isNotNull() & F.col("VEH_COLOR_ID").isNotNull()
    )
    counts = count_by(both, ["VEH_BODY_STYL_ID", "VEH_COLOR_ID"])
    return competition_rank(counts, group=["VEH_BODY_STYL_ID"]).select(
        "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "metric", "pos"
    )


DAMAGE_SCALE_COLUMNS = ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")


def damage_levels(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct unit rows per damage level found in each damage-scale column
    (the first run of digits; null when there is none)."""
    levels = _distinct(units, deduplicated).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), first_number(c).alias("level"))
                    for c in DAMAGE_SCALE_COLUMNS
                ]
            )
        )
    )
    return count_by(levels, ["column_name", "level"], "unit_rows")


def fatality_by_body_style(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per body style: distinct unit rows, rows with a death (truncated death
    count above 0), readable deaths in total and the share of rows with a death."""
    deaths = read_count("DEATH_CNT")
    return (
        _distinct(units, deduplicated)
        .groupBy("VEH_BODY_STYL_ID")
        .agg(
            F.count(F.lit(1)).alias("unit_rows"),
            F.count(F.when(deaths > 0, 1)).alias("fatal_units"),
            F.coalesce(F.sum(deaths), F.lit(0)).cast("bigint").alias("deaths"),
        )
        .withColumn("fatal_share", F.col("fatal_units") / F.col("unit_rows"))
    )


def fatality_by_contributing_factor(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per main contributing factor: distinct unit rows, rows whose death count
    (read as a decimal number) is above 0, and their share."""
    fatal = read_number("DEATH_CNT") > 0
    return (
        _distinct(units, deduplicated)
        .groupBy("CONTRIB_FACTR_1_ID")
        .agg(
            F.count(F.lit(1)).alias("unit_rows"),
            F.count(F.when(fatal, 1)).alias("fatal_units"),
        )
        .withColumn("fatal_share", F.col("fatal_units") / F.col("unit_rows"))
    )


def repeat_vehicle_vins(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """VINs found under two or more distinct crash ids, with their crash count
    and distinct unit rows.  The distinct-crash count is planned as a partial
    aggregation on (VIN, CRASH_ID) first, so a VIN seen in many rows never
    gathers its raw rows in one task."""
    with_vin = _distinct(units, deduplicated).where(F.col("VIN").isNotNull())
    per_vin = with_vin.groupBy("VIN").agg(
        F.count_distinct("CRASH_ID").alias("crashes"),
        F.count(F.lit(1)).alias("unit_rows"),
    )
    return per_vin.where(F.col("crashes") >= 2)


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """Crashes by the number of distinct non-null unit numbers they hold."""
    sizes = units.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").cast("bigint").alias("units_in_crash"))
    return count_by(sizes, "units_in_crash", "crashes")


def conflicting_unit_keys(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Unit keys (crash id, unit number) that carry two or more distinct rows,
    with the sorted names of the columns whose values differ (null counting as
    a value).

    Few keys conflict.  A first pass finds them from row hashes alone, and
    only their rows are compared column by column.
    """
    keyed = units.where(F.col("UNIT_NBR").isNotNull())
    # xxhash64 passes over nulls, so where they stand is hashed as well; two
    # hashes with different beginnings make a chance match of rows negligible.
    row = [*keyed.columns, *[F.isnull(c) for c in keyed.columns]]
    hashed = keyed.select("CRASH_ID", "UNIT_NBR", F.xxhash64(*row).alias("_a"), F.xxhash64(F.lit(1), *row).alias("_b"))
    conflicts = hashed.groupBy("CRASH_ID", "UNIT_NBR").agg(
        *[f(h).alias(f"_{name}{h}") for h in ("_a", "_b") for name, f in (("min", F.min), ("max", F.max))]
    ).where("_min_a != _max_a OR _min_b != _max_b").select("CRASH_ID", "UNIT_NBR")
    distinct_units = _distinct(keyed.join(conflicts, ["CRASH_ID", "UNIT_NBR"], "left_semi"), deduplicated)
    others = sorted(c for c in distinct_units.columns if c not in ("CRASH_ID", "UNIT_NBR"))
    aggs = [F.count(F.lit(1)).alias("variants")]
    for c in others:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_nn_{c}"),
        ]
    grouped = distinct_units.groupBy("CRASH_ID", "UNIT_NBR").agg(*aggs).where(F.col("variants") >= 2)
    flags = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("variants"))),
            F.lit(c),
        )
        for c in others
    ]
    return grouped.select(
        "CRASH_ID", "UNIT_NBR", "variants", F.array_compact(F.array(*flags)).alias("differing_columns")
    )


DEDUP_UNITS_SQL = "SELECT DISTINCT * FROM units"

UNITS_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS unit_rows FROM (SELECT DISTINCT * FROM units) u GROUP BY VEH_MAKE_ID
"""

UNITS_PER_STYLE_COLOUR_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(*) AS unit_rows
FROM (SELECT DISTINCT * FROM units) u GROUP BY VEH_BODY_STYL_ID, VEH_COLOR_ID
"""

CASUALTIES_PER_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS unit_rows, count(cas) AS valued_rows, CAST(sum(cas) AS BIGINT) AS casualties
FROM (SELECT VEH_MAKE_ID,
        CAST(trunc(TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9))
                   + TRY_CAST(trim(TOT_INJRY_CNT) AS DECIMAL(38,9))) AS BIGINT) AS cas
      FROM (SELECT DISTINCT * FROM units) u) t
GROUP BY VEH_MAKE_ID
"""

MAKE_COUNT_ROW_NUMBERS_SQL = """
SELECT VEH_MAKE_ID, metric,
       CAST(row_number() OVER (ORDER BY metric DESC, VEH_MAKE_ID ASC NULLS LAST) AS BIGINT) AS pos
FROM (SELECT VEH_MAKE_ID, count(*) AS metric FROM (SELECT DISTINCT * FROM units) u GROUP BY VEH_MAKE_ID) g
"""

COLOUR_RANK_WITHIN_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, metric,
       CAST(rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY metric DESC) AS BIGINT) AS pos
FROM (SELECT VEH_BODY_STYL_ID, VEH_COLOR_ID, count(*) AS metric FROM (SELECT DISTINCT * FROM units) u
      WHERE VEH_BODY_STYL_ID IS NOT NULL AND VEH_COLOR_ID IS NOT NULL
      GROUP BY VEH_BODY_STYL_ID, VEH_COLOR_ID) g
"""

DAMAGE_LEVELS_SQL = """
WITH du AS (SELECT DISTINCT * FROM units),
levels AS (
  SELECT 'VEH_DMAG_SCL_1_ID' AS column_name,
         TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0), '') AS INTEGER) AS level FROM du
  UNION ALL
  SELECT 'VEH_DMAG_SCL_2_ID',
         TRY_CAST(NULLIF(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0), '') AS INTEGER) FROM du)
SELECT column_name, level, count(*) AS unit_rows FROM levels GROUP BY column_name, level
"""

FATALITY_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS unit_rows, count(*) FILTER (WHERE d > 0) AS fatal_units,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE d > 0) / count(*) AS fatal_share
FROM (SELECT VEH_BODY_STYL_ID, CAST(trunc(TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9))) AS BIGINT) AS d
      FROM (SELECT DISTINCT * FROM units) u) t
GROUP BY VEH_BODY_STYL_ID
"""

FATALITY_BY_CONTRIBUTING_FACTOR_SQL = """
SELECT CONTRIB_FACTR_1_ID, count(*) AS unit_rows,
       count(*) FILTER (WHERE TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9)) > 0) AS fatal_units,
       count(*) FILTER (WHERE TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9)) > 0) / count(*) AS fatal_share
FROM (SELECT DISTINCT * FROM units) u GROUP BY CONTRIB_FACTR_1_ID
"""

REPEAT_VEHICLE_VINS_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes, count(*) AS unit_rows
FROM (SELECT DISTINCT * FROM units) u WHERE VIN IS NOT NULL
GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""

UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT units_in_crash, count(*) AS crashes
FROM (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units_in_crash FROM units GROUP BY CRASH_ID) t
GROUP BY units_in_crash
"""

CONFLICTING_UNIT_KEYS_SQL = """
WITH du AS (SELECT DISTINCT * FROM units WHERE UNIT_NBR IS NOT NULL),
g AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS variants FROM du GROUP BY CRASH_ID, UNIT_NBR HAVING count(*) >= 2),
cols AS (
  SELECT CRASH_ID, UNIT_NBR, c.name, count(DISTINCT coalesce(c.val, chr(0) || 'null')) AS nvals
  FROM du, LATERAL (SELECT unnest(['CONTRIB_FACTR_1_ID', 'DEATH_CNT', 'FIN_RESP_TYPE_ID', 'TOT_INJRY_CNT',
                                   'UNIT_DESC_ID', 'VEH_BODY_STYL_ID', 'VEH_COLOR_ID', 'VEH_DMAG_SCL_1_ID',
                                   'VEH_DMAG_SCL_2_ID', 'VEH_LIC_STATE_ID', 'VEH_MAKE_ID', 'VEH_MOD_ID',
                                   'VEH_MOD_YEAR', 'VIN']) AS name,
                           unnest([CONTRIB_FACTR_1_ID, DEATH_CNT, FIN_RESP_TYPE_ID, TOT_INJRY_CNT,
                                   UNIT_DESC_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID, VEH_DMAG_SCL_1_ID,
                                   VEH_DMAG_SCL_2_ID, VEH_LIC_STATE_ID, VEH_MAKE_ID, VEH_MOD_ID,
                                   VEH_MOD_YEAR, VIN]) AS val) c
  GROUP BY CRASH_ID, UNIT_NBR, c.name)
SELECT g.CRASH_ID, g.UNIT_NBR, g.variants,
       coalesce(list_sort(list(cols.name) FILTER (WHERE cols.nvals > 1)), []) AS differing_columns
FROM g JOIN cols USING (CRASH_ID, UNIT_NBR)
GROUP BY g.CRASH_ID, g.UNIT_NBR, g.variants
"""
