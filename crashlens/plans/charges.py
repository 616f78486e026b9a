"""Charges and property damage: insurance, speeding, charge texts and damage
records.

Charges and units are reduced to distinct rows; damages are used as they
are.  Charge counts are aggregated per unit key before meeting the units, and
damage checks on CRASH_ID run against crash-level aggregates, so no raw-row
join ever lands all rows of one crash id in one task.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import clean_upper, contains_all, upper_contains
from crashlens.operators.dedup import distinct_rows
from crashlens.operators.joins import UNIT_KEY, absent_from
from crashlens.operators.skew import join_to_keyed
from crashlens.plans.reports import NO_INSURANCE_TERMS, SPEED_TERM
from crashlens.session import work_root


#: Of a thousand units, how many must have all charges of a set.
FREQUENT_PER_THOUSAND = 2


def charge_association_rules(charges: DataFrame, per_thousand: int = FREQUENT_PER_THOUSAND) -> DataFrame:
    """Charges often filed together against a unit, as rules: units with all of
    ``antecedent`` have ``consequent`` too with this confidence, ``lift``
    times as often as all units do.  Charge texts are compared in upper case
    with single spaces.  Frequent sets come from Spark's parallel FP-growth.
    """
    named = charges.where(F.col("UNIT_NBR").isNotNull() & F.col("CHARGE").isNotNull())
    per_unit = named.groupBy(*UNIT_KEY).agg(F.collect_set(clean_upper("CHARGE")).alias("items"))
    work_root(charges.sparkSession)
    per_unit = per_unit.select("items").checkpoint()
    units = per_unit.count()
    # The exact limit is a whole number of units; half a unit less keeps
    # rounding from lifting it.
    fewest = max(1, -(-per_thousand * units // 1000))
    support = (fewest - 0.5) / max(1, units)
    rules = FPGrowth(minSupport=support, minConfidence=0.0).fit(per_unit).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * units).cast("bigint").alias("units"), "confidence", "lift",
    )


def dedup_charges(charges: DataFrame) -> DataFrame:
    """Charges with rows equal in every column (null equal to null) reduced to one."""
    return distinct_rows(charges)


def _no_insurance_per_key(charges: DataFrame, deduplicated: bool) -> DataFrame:
    charged = charges if deduplicated else distinct_rows(charges)
    return (
        charged.where(contains_all("CHARGE", NO_INSURANCE_TERMS))
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("no_insurance_charges"))
    )


def uninsured_units(units: DataFrame, charges: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct unit rows with at least one no-insurance charge on their key
    (text containing 'NO' and 'INSURANCE'), with the number of such distinct
    charge rows."""
    per_key = _no_insurance_per_key(charges, deduplicated)

    def prepare(part: DataFrame) -> DataFrame:
        rows = part if deduplicated else distinct_rows(part)
        return rows.select(*UNIT_KEY, "VEH_MAKE_ID")

    # One charge count per unit key: unit keys with very many rows join it by
    # a bounded broadcast.
    return join_to_keyed(units, per_key, UNIT_KEY, "inner", prepare=prepare).select(
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "no_insurance_charges"
    )


def uninsured_share_by_make(units: DataFrame, charges: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per make: distinct unit rows, those with a no-insurance charge, and the share."""
    du = units if deduplicated else distinct_rows(units)
    flagged_keys = _no_insurance_per_key(charges, deduplicated).select(
        *UNIT_KEY, F.lit(True).alias("_uninsured")
    )
    # Distinct unit rows are counted per (key, make) before the join, so a
    # key with many rows is one row in it.
    per_key = du.groupBy(*UNIT_KEY, "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_key.join(flagged_keys, list(UNIT_KEY), "left")
    return (
        flagged.groupBy("VEH_MAKE_ID")
        .agg(
            F.sum("_n").cast("bigint").alias("unit_rows"),
            F.coalesce(F.sum(F.when(F.col("_uninsured"), F.col("_n"))), F.lit(0)).cast("bigint").alias(
                "uninsured_units"
            ),
        )
        .withColumn("uninsured_share", F.col("uninsured_units") / F.col("unit_rows"))
    )


def speeding_charges_by_plate_state(
    units: DataFrame, charges: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Per plate state: unit-charge pairs whose charge mentions 'SPEED' in any
    case, and the distinct unit rows among them."""
    du = units if deduplicated else distinct_rows(units)
    dc = charges if deduplicated else distinct_rows(charges)
    per_key = dc.where(upper_contains("CHARGE", SPEED_TERM)).groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("_nc")
    )
    unit_side = du.groupBy(*UNIT_KEY, "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("_nu"))
    pairs = unit_side.join(per_key, list(UNIT_KEY), "inner")
    return pairs.groupBy("VEH_LIC_STATE_ID").agg(
        F.sum(F.col("_nu") * F.col("_nc")).cast("bigint").alias("speed_charges"),
        F.sum("_nu").cast("bigint").alias("charged_units"),
    )


def charge_text_counts(charges: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct charge rows per normalised text (upper-cased, white space
    trimmed and collapsed), with the distinct unit keys charged."""
    dc = charges if deduplicated else distinct_rows(charges)
    texts = dc.select(clean_upper("CHARGE").alias("charge_text"), *UNIT_KEY)
    return texts.groupBy("charge_text").agg(
        F.count(F.lit(1)).alias("charge_rows"),
        F.count_distinct("CRASH_ID", "UNIT_NBR").alias("units"),
    )


def units_without_damage_record(units: DataFrame, damages: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct unit rows, and their crashes, for crashes with no damages row.

    Units are first counted per crash id, so the anti join with damages sees
    one row per crash however many units a crash id holds.
    """
    du = units if deduplicated else distinct_rows(units)
    per_crash = du.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_n"))
    undamaged = absent_from(per_crash, damages, ["CRASH_ID"])
    return undamaged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("unit_rows"),
        F.count(F.lit(1)).alias("crashes"),
    )


def damaged_crash_keys(damages: DataFrame) -> DataFrame:
    """Each crash id with property damage and its number of damages rows."""
    return damages.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("rows"))


def property_kind(c: str = "DAMAGED_PROPERTY") -> F.Column:
    """Kind of damaged property: upper-cased, trimmed, and stripped of a
    trailing length such as ' 30 FT'."""
    return F.regexp_replace(F.upper(F.trim(F.col(c))), " [0-9]+ FT$", "")


def damaged_property_kinds(damages: DataFrame) -> DataFrame:
    """Damages rows and distinct crashes per kind of property."""
    kinds = damages.select(property_kind().alias("property_kind"), "CRASH_ID")
    return kinds.groupBy("property_kind").agg(
        F.count(F.lit(1)).alias("damage_rows"),
        F.count_distinct("CRASH_ID").alias("crashes"),
    )


DEDUP_CHARGES_SQL = "SELECT DISTINCT * FROM charges"

UNINSURED_UNITS_SQL = """
WITH dc AS (SELECT DISTINCT * FROM charges)
SELECT * FROM (
  SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID,
         (SELECT count(*) FROM dc c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
            AND contains(c.CHARGE, 'NO') AND contains(c.CHARGE, 'INSURANCE')) AS no_insurance_charges
  FROM (SELECT DISTINCT * FROM units) u) t
WHERE no_insurance_charges > 0
"""

UNINSURED_SHARE_BY_MAKE_SQL = """
WITH du AS (SELECT DISTINCT * FROM units),
bad AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM (SELECT DISTINCT * FROM charges) c
        WHERE contains(CHARGE, 'NO') AND contains(CHARGE, 'INSURANCE'))
SELECT VEH_MAKE_ID, count(*) AS unit_rows, count(b.CRASH_ID) AS uninsured_units,
       count(b.CRASH_ID) / count(*) AS uninsured_share
FROM du LEFT JOIN bad b ON b.CRASH_ID = du.CRASH_ID AND b.UNIT_NBR = du.UNIT_NBR
GROUP BY VEH_MAKE_ID
"""

SPEEDING_CHARGES_BY_PLATE_STATE_SQL = """
WITH du AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM units) x)
SELECT du.VEH_LIC_STATE_ID, count(*) AS speed_charges, count(DISTINCT du.rid) AS charged_units
FROM du JOIN (SELECT DISTINCT * FROM charges) c ON c.CRASH_ID = du.CRASH_ID AND c.UNIT_NBR = du.UNIT_NBR
WHERE contains(upper(c.CHARGE), 'SPEED')
GROUP BY du.VEH_LIC_STATE_ID
"""

CHARGE_TEXT_COUNTS_SQL = """
SELECT charge_text, count(*) AS charge_rows,
       count(DISTINCT CASE WHEN UNIT_NBR IS NOT NULL THEN CRASH_ID || chr(0) || UNIT_NBR END) AS units
FROM (SELECT regexp_replace(regexp_replace(upper(CHARGE), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
             AS charge_text, CRASH_ID, UNIT_NBR
      FROM (SELECT DISTINCT * FROM charges) c) t
GROUP BY charge_text
"""

UNITS_WITHOUT_DAMAGE_RECORD_SQL = """
SELECT count(*) AS unit_rows, count(DISTINCT CRASH_ID) AS crashes
FROM (SELECT DISTINCT * FROM units) u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""

DAMAGED_CRASH_KEYS_SQL = "SELECT CRASH_ID, count(*) AS rows FROM damages GROUP BY CRASH_ID"

DAMAGED_PROPERTY_KINDS_SQL = """
SELECT property_kind, count(*) AS damage_rows, count(DISTINCT CRASH_ID) AS crashes
FROM (SELECT regexp_replace(upper(trim(DAMAGED_PROPERTY)), ' [0-9]+ FT$', '') AS property_kind, CRASH_ID
      FROM damages) t
GROUP BY property_kind
"""
