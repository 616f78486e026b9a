"""The eight collision reports.

Each report is a lazy function from record tables to a small result table.
Units and charges hold exact copies from the export, so reports that read
them first reduce them to distinct rows (``deduplicated=True`` tells a report
that its caller already did, as the batch pipeline does once for all
reports).  Persons and damages are never deduplicated: a repeated person row
counts as another person.

Ranked reports return the label columns plus ``metric`` (the measure) and
``pos`` (the position); :data:`OUTPUT_COLUMNS` lists the columns that are
written to each report's output folder.

Scale notes
-----------
* Multiplicative joins (reports 5 and 8) are pre-aggregated: each side is
  first counted per join key, the keys are joined, and the product of the
  counts is summed.  This gives exactly the joined-row counts while every
  hot key collapses to one row per side before the shuffle.
* Report 7 reduces severe, insured units to their distinct crash ids before
  the anti join with damages, so a crash id holding many rows is one row by
  the time it reaches the join on CRASH_ID.
* Top lists of report 8 are at most 10 and 25 rows and are broadcast; nothing
  whose size grows with the data is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import (
    casualties,
    contains_all,
    first_number,
    not_marker,
    number_equals,
    upper_contains,
)
from crashlens.operators.dedup import distinct_rows
from crashlens.operators.joins import UNIT_KEY, absent_from, keep_listed, keys_of, mark_listed
from crashlens.operators.ranking import (
    count_by,
    leaders,
    leaders_per_group,
    rank_band,
    top_k,
)
from crashlens.session import work_root

# Folder name and written columns of each report, by report number.
OUTPUT_FOLDERS = {n: f"ANALYTICS{n}" for n in range(1, 9)}
OUTPUT_COLUMNS = {
    1: ["MALE_KILLED_CRASH_CNT"],
    2: ["TWO_WHEELER_CRASH_CNT"],
    3: ["MOST_FEM_ACCIDENT_STATE"],
    4: ["MOST_INJR_DEATH_VEH_MAKE_ID"],
    5: ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
    6: ["DRVR_ZIP"],
    7: ["SEVERE_CRASHES_COUNT"],
    8: ["VEH_MAKE_ID"],
}

# Marker values that the reports treat as "no value", per column.
LICENCE_STATE_MARKERS = ("NA", "Unknown", "Other")
ETHNICITY_MARKERS = ("NA", "UNKNOWN", "OTHER")
BODY_STYLE_MARKERS = ("NA", "UNKNOWN", "NOT REPORTED")
BODY_STYLE_OTHER_PREFIX = "OTHER"
COLOUR_MARKERS = ("NA",)
PLATE_STATE_MARKERS = ("NA", "UN")
UNLICENSED = "UNLICENSED"
NO_INSURANCE_TERMS = ("NO", "INSURANCE")
SPEED_TERM = "SPEED"
MOTORCYCLE_TERM = "MOTORCYCLE"
SEVERE_DAMAGE_ABOVE = 4


def _units(units: DataFrame, deduplicated: bool) -> DataFrame:
    return units if deduplicated else distinct_rows(units)


def male_fatality_crashes(persons: DataFrame) -> DataFrame:
    """Report 1: distinct crashes in which a person recorded exactly as 'MALE'
    has a death count of exactly one ('1', '01', '1.0')."""
    killed = persons.where(
        (F.col("PRSN_GNDR_ID") == "MALE") & number_equals("DEATH_CNT", 1)
    )
    return killed.select("CRASH_ID").distinct().agg(
        F.count(F.lit(1)).alias("MALE_KILLED_CRASH_CNT")
    )


def two_wheeler_units(units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Report 2: distinct unit rows whose upper-cased body style contains
    'MOTORCYCLE' (police motorcycles and mopeds included)."""
    bikes = _units(units, deduplicated).where(upper_contains("VEH_BODY_STYL_ID", MOTORCYCLE_TERM))
    return bikes.agg(F.count(F.lit(1)).alias("TWO_WHEELER_CRASH_CNT"))


def top_female_licence_state(persons: DataFrame) -> DataFrame:
    """Report 3: licence state(s) with most person rows for 'FEMALE', all tied
    leaders kept.  Markers are matched case-sensitively."""
    women = persons.where(
        (F.col("PRSN_GNDR_ID") == "FEMALE") & not_marker("DRVR_LIC_STATE_ID", LICENCE_STATE_MARKERS)
    )
    counts = count_by(women, "DRVR_LIC_STATE_ID").withColumnRenamed(
        "DRVR_LIC_STATE_ID", "MOST_FEM_ACCIDENT_STATE"
    )
    return leaders(counts).select("MOST_FEM_ACCIDENT_STATE", "metric", "pos")


def casualty_makes_5_to_15(
    units: DataFrame, deduplicated: bool = False, first: int = 5, last: int = 15
) -> DataFrame:
    """Report 4: makes ranked ``first`` to ``last`` by summed deaths plus
    injuries per distinct unit row; a make whose rows are all unreadable has
    a null total and ranks after every make with a number."""
    made = _units(units, deduplicated).where(not_marker("VEH_MAKE_ID", ("NA",)))
    per_make = made.groupBy("VEH_MAKE_ID").agg(
        F.sum(casualties("DEATH_CNT", "TOT_INJRY_CNT")).cast("bigint").alias("metric")
    )
    band = rank_band(
        per_make,
        [F.col("metric").desc_nulls_last(), F.col("VEH_MAKE_ID").asc_nulls_last()],
        first,
        last,
    )
    return band.select(
        F.col("VEH_MAKE_ID").alias("MOST_INJR_DEATH_VEH_MAKE_ID"), "metric", "pos"
    )


def top_ethnicity_by_body_style(
    units: DataFrame, persons: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Report 5: for each body style, the ethnic group(s) most often among the
    primary persons of its units, counting unit-person pairs joined on crash
    and unit number, ties kept."""
    style = F.col("VEH_BODY_STYL_ID")
    styled = _units(units, deduplicated).where(
        not_marker(style, BODY_STYLE_MARKERS) & ~style.startswith(BODY_STYLE_OTHER_PREFIX)
    )
    people = persons.where(not_marker("PRSN_ETHNICITY_ID", ETHNICITY_MARKERS))
    # Count each side per join key first; the pair count per key is the product.
    unit_side = styled.groupBy(*UNIT_KEY, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("_nu"))
    person_side = people.groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_np"))
    pairs = unit_side.join(person_side, list(UNIT_KEY), "inner")
    counts = pairs.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(
        F.sum(F.col("_nu") * F.col("_np")).cast("bigint").alias("metric")
    )
    return leaders_per_group(counts, "VEH_BODY_STYL_ID").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "metric", "pos"
    )


def top_alcohol_zips(persons: DataFrame, k: int = 5) -> DataFrame:
    """Report 6: the ``k`` driver ZIPs with most person rows whose alcohol test
    is exactly 'Positive'; ties go to the smaller ZIP."""
    positive = persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())
    counts = count_by(positive, "DRVR_ZIP")
    return top_k(counts, [F.col("metric").desc(), F.col("DRVR_ZIP").asc()], k).select(
        "DRVR_ZIP", "metric", "pos"
    )


def uninsured_unit_keys(charges: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct unit keys that carry a charge containing both 'NO' and
    'INSURANCE' (case-sensitive, anywhere in the text)."""
    charged = charges if deduplicated else distinct_rows(charges)
    return keys_of(charged.where(contains_all("CHARGE", NO_INSURANCE_TERMS)), UNIT_KEY)


def is_severe() -> F.Column:
    """Damage level above 4 in either damage-scale column."""
    return F.coalesce(first_number("VEH_DMAG_SCL_1_ID") > SEVERE_DAMAGE_ABOVE, F.lit(False)) | (
        F.coalesce(first_number("VEH_DMAG_SCL_2_ID") > SEVERE_DAMAGE_ABOVE, F.lit(False))
    )


def severe_insured_crashes(
    charges: DataFrame, damages: DataFrame, units: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Report 7: distinct crashes without any property-damage row that have a
    unit both insured (no no-insurance charge on its key) and damaged above
    level 4 on either damage scale."""
    severe = _units(units, deduplicated).where(is_severe())
    # Reduced to distinct unit keys and then to distinct crash ids before each
    # absence check, so no check ever sees more than one row per key.
    severe_keys = severe.select(*UNIT_KEY).distinct()
    insured = absent_from(severe_keys, uninsured_unit_keys(charges, deduplicated), UNIT_KEY)
    crashes = insured.select("CRASH_ID").distinct()
    undamaged = absent_from(crashes, damages, ["CRASH_ID"])
    return undamaged.agg(F.count(F.lit(1)).alias("SEVERE_CRASHES_COUNT"))


def top_colours(units: DataFrame, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """The ``k`` colours with most distinct unit rows, 'NA' and null excluded;
    ties go to the smaller colour."""
    coloured = _units(units, deduplicated).where(not_marker("VEH_COLOR_ID", COLOUR_MARKERS))
    return top_k(
        count_by(coloured, "VEH_COLOR_ID"), [F.col("metric").desc(), F.col("VEH_COLOR_ID").asc()], k
    ).select("VEH_COLOR_ID", "metric", "pos")


def top_plate_states(units: DataFrame, k: int = 25, deduplicated: bool = False) -> DataFrame:
    """The ``k`` plate states with most distinct unit rows, 'NA', 'UN' and null
    excluded; ties go to the smaller state."""
    plated = _units(units, deduplicated).where(not_marker("VEH_LIC_STATE_ID", PLATE_STATE_MARKERS))
    return top_k(
        count_by(plated, "VEH_LIC_STATE_ID"),
        [F.col("metric").desc(), F.col("VEH_LIC_STATE_ID").asc()],
        k,
    ).select("VEH_LIC_STATE_ID", "metric", "pos")


def _speeding_shape(units: DataFrame, deduplicated: bool, colours: int, states: int):
    """Distinct units reduced to counts per (unit key, make, colour, plate
    state), with report 8's top colour and top plate-state lists read from
    that much narrower table.  Unless the units are already staged and
    deduplicated, the table is checkpointed to the shared checkpoint folder
    so the whole-row deduplication runs once instead of once per use."""
    shape = _units(units, deduplicated).groupBy(
        *UNIT_KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"
    ).agg(F.count(F.lit(1)).alias("_nu"))
    if not deduplicated:
        work_root(shape.sparkSession)
        shape = shape.checkpoint()
    colour_list = top_k(
        shape.where(not_marker("VEH_COLOR_ID", COLOUR_MARKERS))
        .groupBy("VEH_COLOR_ID")
        .agg(F.sum("_nu").alias("metric")),
        [F.col("metric").desc(), F.col("VEH_COLOR_ID").asc()],
        colours,
    )
    state_list = top_k(
        shape.where(not_marker("VEH_LIC_STATE_ID", PLATE_STATE_MARKERS))
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.sum("_nu").alias("metric")),
        [F.col("metric").desc(), F.col("VEH_LIC_STATE_ID").asc()],
        states,
    )
    return shape, colour_list, state_list


def _speed_measure(shape: DataFrame, distinct_charges: DataFrame, persons: DataFrame, by: list[str]) -> DataFrame:
    """Report 8's measure per ``by`` group of unit rows: summed over unit keys,
    unit rows (``_nu`` counts per unit key) times speed charges times licensed
    persons on that key.  Each side is reduced to one row per unit key (and
    group) before the joins, so no key multiplies raw rows."""
    speed = distinct_charges.where(F.coalesce(F.col("CHARGE").contains(SPEED_TERM), F.lit(False)))
    licensed = persons.where(
        F.col("DRVR_LIC_CLS_ID").isNotNull() & (F.col("DRVR_LIC_CLS_ID") != UNLICENSED)
    )
    unit_side = shape.groupBy(*UNIT_KEY, *by).agg(F.sum("_nu").alias("_nu"))
    charge_side = speed.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_nc"))
    person_side = licensed.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_np"))
    joined = unit_side.join(charge_side, list(UNIT_KEY), "inner").join(
        person_side, list(UNIT_KEY), "inner"
    )
    return joined.groupBy(*by).agg(
        F.sum(F.col("_nu") * F.col("_nc") * F.col("_np")).cast("bigint").alias("metric")
    )


def top_speeding_makes(
    persons: DataFrame,
    charges: DataFrame,
    units: DataFrame,
    deduplicated: bool = False,
    k: int = 5,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Report 8: the ``k`` makes with most speed charges against licensed
    drivers, among units of the top colours and top plate states.

    The measure counts joined rows: for each unit key, units times speed
    charges (text containing upper-case 'SPEED') times licensed persons (any
    non-null licence class but 'UNLICENSED').  Makes are not filtered, so
    'NA' and null compete; ties go to the smaller make, null last.

    Distinct units are reduced once to counts per (unit key, make, colour,
    plate state); both top lists and the kept units are read from that much
    narrower table.  Unless the caller passes already staged, deduplicated
    units, the table is checkpointed to the shared checkpoint folder so the
    whole-row deduplication runs once instead of once per use.
    """
    shape, colour_list, state_list = _speeding_shape(units, deduplicated, colours, states)
    distinct_charges = charges if deduplicated else distinct_rows(charges)
    kept = keep_listed(
        keep_listed(shape, "VEH_COLOR_ID", colour_list, colours), "VEH_LIC_STATE_ID", state_list, states
    )
    per_make = _speed_measure(kept, distinct_charges, persons, ["VEH_MAKE_ID"])
    return top_k(
        per_make, [F.col("metric").desc(), F.col("VEH_MAKE_ID").asc_nulls_last()], k
    ).select("VEH_MAKE_ID", "metric", "pos")


def speeding_makes_by_plate_state(
    persons: DataFrame,
    charges: DataFrame,
    units: DataFrame,
    deduplicated: bool = False,
    colours: int = 10,
    states: int = 25,
) -> DataFrame:
    """Report 8's measure for every plate state, to show what its plate-state
    cut keeps and drops: per (plate state, make) among units of the top
    colours, the measure, whether the state is among the top ``states`` plate
    states, and the make's rank within its state (ties share a rank and
    leave a gap).
    Markers and null are states of their own here.  Summed over the flagged
    states, the measure gives report 8's per-make figures.

    The measure has at most one row per plate state and make before it is
    flagged and ranked; the top-state list is bounded by ``states`` rows and
    joined by broadcast.
    """
    shape, colour_list, state_list = _speeding_shape(units, deduplicated, colours, states)
    distinct_charges = charges if deduplicated else distinct_rows(charges)
    kept = keep_listed(shape, "VEH_COLOR_ID", colour_list, colours)
    per_state_make = _speed_measure(kept, distinct_charges, persons, ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"])
    flagged = mark_listed(per_state_make, "VEH_LIC_STATE_ID", state_list, states, "state_in_top")
    # One row per (state, make) is left, so each state's window holds at most
    # one row per make.
    in_state = Window.partitionBy("VEH_LIC_STATE_ID").orderBy(F.col("metric").desc())
    return flagged.select(
        "VEH_LIC_STATE_ID",
        "VEH_MAKE_ID",
        "metric",
        "state_in_top",
        F.rank().over(in_state).cast("bigint").alias("rank_in_state"),
    )


# SQL of the expected results (DuckDB dialect, tables as views under their own names) that
# states what each report returns; the test suite compares the reports with it.
MALE_FATALITY_CRASHES_SQL = """
SELECT count(*) AS MALE_KILLED_CRASH_CNT FROM (
  SELECT DISTINCT CRASH_ID FROM persons
  WHERE PRSN_GNDR_ID = 'MALE' AND TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9)) = 1) t
"""

TWO_WHEELER_UNITS_SQL = """
SELECT count(*) AS TWO_WHEELER_CRASH_CNT FROM (SELECT DISTINCT * FROM units) u
WHERE upper(VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%'
"""

TOP_FEMALE_LICENCE_STATE_SQL = """
SELECT * FROM (
  SELECT DRVR_LIC_STATE_ID AS MOST_FEM_ACCIDENT_STATE, count(*) AS metric,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS pos
  FROM persons
  WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')
  GROUP BY DRVR_LIC_STATE_ID) t WHERE pos = 1
"""

CASUALTY_MAKES_5_TO_15_SQL = """
SELECT * FROM (
  SELECT VEH_MAKE_ID AS MOST_INJR_DEATH_VEH_MAKE_ID, metric,
         CAST(row_number() OVER (ORDER BY metric DESC NULLS LAST, VEH_MAKE_ID) AS BIGINT) AS pos
  FROM (SELECT VEH_MAKE_ID,
          CAST(sum(CAST(trunc(TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9))
                            + TRY_CAST(trim(TOT_INJRY_CNT) AS DECIMAL(38,9))) AS BIGINT)) AS BIGINT) AS metric
        FROM (SELECT DISTINCT * FROM units) u WHERE VEH_MAKE_ID <> 'NA'
        GROUP BY VEH_MAKE_ID) g) t WHERE pos BETWEEN 5 AND 15
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT * FROM (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS metric,
         CAST(rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS BIGINT) AS pos
  FROM (SELECT DISTINCT * FROM units) u
  JOIN persons p USING (CRASH_ID, UNIT_NBR)
  WHERE PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
    AND VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
    AND NOT starts_with(VEH_BODY_STYL_ID, 'OTHER')
  GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID) t WHERE pos = 1
"""

TOP_ALCOHOL_ZIPS_SQL = """
SELECT DRVR_ZIP, metric,
       CAST(row_number() OVER (ORDER BY metric DESC, DRVR_ZIP) AS BIGINT) AS pos
FROM (SELECT DRVR_ZIP, count(*) AS metric FROM persons
      WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP) g
ORDER BY metric DESC, DRVR_ZIP LIMIT 5
"""

SEVERE_INSURED_CRASHES_SQL = """
SELECT count(DISTINCT u.CRASH_ID) AS SEVERE_CRASHES_COUNT
FROM (SELECT DISTINCT * FROM units) u
WHERE (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) > 4
       OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INTEGER) > 4)
  AND NOT EXISTS (SELECT 1 FROM charges c
                  WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                    AND contains(c.CHARGE, 'NO') AND contains(c.CHARGE, 'INSURANCE'))
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""

TOP_COLOURS_SQL = """
SELECT VEH_COLOR_ID, metric, CAST(row_number() OVER (ORDER BY metric DESC, VEH_COLOR_ID) AS BIGINT) AS pos
FROM (SELECT VEH_COLOR_ID, count(*) AS metric FROM (SELECT DISTINCT * FROM units) u
      WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID) g
ORDER BY metric DESC, VEH_COLOR_ID LIMIT 10
"""

TOP_PLATE_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, metric,
       CAST(row_number() OVER (ORDER BY metric DESC, VEH_LIC_STATE_ID) AS BIGINT) AS pos
FROM (SELECT VEH_LIC_STATE_ID, count(*) AS metric FROM (SELECT DISTINCT * FROM units) u
      WHERE VEH_LIC_STATE_ID NOT IN ('NA', 'UN') GROUP BY VEH_LIC_STATE_ID) g
ORDER BY metric DESC, VEH_LIC_STATE_ID LIMIT 25
"""

TOP_SPEEDING_MAKES_SQL = """
WITH du AS (SELECT DISTINCT * FROM units),
dc AS (SELECT DISTINCT * FROM charges),
colours AS (SELECT VEH_COLOR_ID FROM du WHERE VEH_COLOR_ID <> 'NA'
            GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
states AS (SELECT VEH_LIC_STATE_ID FROM du WHERE VEH_LIC_STATE_ID NOT IN ('NA', 'UN')
           GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25),
g AS (
  SELECT u.VEH_MAKE_ID, count(*) AS metric
  FROM du u
  JOIN dc c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  JOIN persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
    AND contains(c.CHARGE, 'SPEED')
    AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
  GROUP BY u.VEH_MAKE_ID)
SELECT VEH_MAKE_ID, metric,
       CAST(row_number() OVER (ORDER BY metric DESC, VEH_MAKE_ID NULLS LAST) AS BIGINT) AS pos
FROM g ORDER BY metric DESC, VEH_MAKE_ID NULLS LAST LIMIT 5
"""

SPEEDING_MAKES_BY_PLATE_STATE_SQL = """
WITH du AS (SELECT DISTINCT * FROM units),
dc AS (SELECT DISTINCT * FROM charges),
colours AS (SELECT VEH_COLOR_ID FROM du WHERE VEH_COLOR_ID <> 'NA'
            GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
states AS (SELECT VEH_LIC_STATE_ID FROM du WHERE VEH_LIC_STATE_ID NOT IN ('NA', 'UN')
           GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID LIMIT 25),
g AS (
  SELECT u.VEH_LIC_STATE_ID, u.VEH_MAKE_ID, count(*) AS metric
  FROM du u
  JOIN dc c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  JOIN persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND contains(c.CHARGE, 'SPEED')
    AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
  GROUP BY u.VEH_LIC_STATE_ID, u.VEH_MAKE_ID)
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, metric,
       coalesce(VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states), false) AS state_in_top,
       CAST(rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY metric DESC) AS BIGINT) AS rank_in_state
FROM g
"""
