"""Analyses of primary persons, alone or paired with their units.

Persons are never deduplicated: a repeated person row counts as another
person.  Pairings with units are computed from per-key counts on each side
(units per key times persons per key), which equals the joined-row count
without materialising the pairs and keeps hot keys to one row per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import read_count, upper_contains
from crashlens.operators.dedup import distinct_rows
from crashlens.operators.joins import UNIT_KEY
from crashlens.operators.ranking import competition_rank, count_by
from crashlens.operators.skew import join_to_keyed
from crashlens.plans.reports import SPEED_TERM

# Age bands: (label, lowest age, highest age); null or unreadable ages are 'unknown'.
AGE_BANDS = (
    ("under 21", None, 20),
    ("21-34", 21, 34),
    ("35-49", 35, 49),
    ("50-64", 50, 64),
    ("65 and over", 65, None),
)
UNKNOWN_AGE = "unknown"
#: Persons who must share age band, gender, ethnicity and area in public data.
SMALLEST_PUBLIC_GROUP = 5


def zip_count_ranks(persons: DataFrame) -> DataFrame:
    """Every driver ZIP with positive alcohol tests, ranked by their number;
    ties share a rank (1 plus the number of ZIPs with a strictly higher count)."""
    positive = persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())
    return competition_rank(count_by(positive, "DRVR_ZIP")).select("DRVR_ZIP", "metric", "pos")


def age_band(c: str = "PRSN_AGE") -> F.Column:
    age = read_count(c)
    out = F.when(age.isNull(), F.lit(UNKNOWN_AGE))
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        out = out.when(cond, F.lit(label))
    return out


def person_public_release(persons: DataFrame, smallest: int = SMALLEST_PUBLIC_GROUP) -> DataFrame:
    """Persons for open publication: age band, gender, ethnicity, the first
    three digits of the ZIP, injury and alcohol result.

    Where fewer than ``smallest`` persons share the first four values, their
    area is left out; persons in groups that are still smaller are withheld.
    Both rules are settled on the counted groups, so persons are only looked
    up once, and very large groups are not gathered in one task.
    """
    digits = F.col("DRVR_ZIP").rlike(r"\A[0-9]{5}\z")
    traits = ["age_band", "gender", "ethnicity", "zip_area"]
    described = persons.select(
        age_band().alias("age_band"),
        F.upper(F.trim("PRSN_GNDR_ID")).alias("gender"),
        F.upper(F.trim("PRSN_ETHNICITY_ID")).alias("ethnicity"),
        F.when(digits, F.substring("DRVR_ZIP", 1, 3)).alias("zip_area"),
        "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID",
    ).withColumn("_group", F.to_json(F.struct(*traits)))
    groups = described.groupBy("_group", *traits).count().withColumn("_area", F.when(F.col("count") >= smallest, F.col("zip_area")))
    sharing = F.sum("count").over(Window.partitionBy("age_band", "gender", "ethnicity", "_area"))
    public = groups.withColumn("_sharing", sharing).where(F.col("_sharing") >= smallest).select("_group", "_area")
    return join_to_keyed(described, public, ["_group"]).select(
        *traits[:3], F.col("_area").alias("zip_area"), "PRSN_INJRY_SEV_ID", "PRSN_ALC_RSLT_ID"
    )


PERSON_PUBLIC_RELEASE_SQL = """
WITH a AS (SELECT TRY_CAST(trim(PRSN_AGE) AS DECIMAL(38,9)) AS age, upper(trim(PRSN_GNDR_ID)) AS gender,
             upper(trim(PRSN_ETHNICITY_ID)) AS ethnicity,
             CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') THEN left(DRVR_ZIP, 3) END AS zip, PRSN_INJRY_SEV_ID, PRSN_ALC_RSLT_ID
           FROM persons),
b AS (SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 21 THEN 'under 21' WHEN age < 35 THEN '21-34'
             WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65 and over' END AS age_band, a.* FROM a),
c AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY age_band, gender, ethnicity, zip) >= 5 THEN zip END AS zip_area FROM b)
SELECT age_band, gender, ethnicity, zip_area, PRSN_INJRY_SEV_ID, PRSN_ALC_RSLT_ID FROM c
QUALIFY count(*) OVER (PARTITION BY age_band, gender, ethnicity, zip_area) >= 5
"""


def alcohol_positive_by_age_band(persons: DataFrame) -> DataFrame:
    """Per age band: persons, those with a positive or negative alcohol result
    (trimmed, any case), the positives and the positive share of the tested."""
    result = F.upper(F.trim(F.col("PRSN_ALC_RSLT_ID")))
    banded = persons.select(age_band().alias("age_band"), result.alias("_r"))
    return (
        banded.groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count(F.when(F.col("_r").isin("POSITIVE", "NEGATIVE"), 1)).alias("tested"),
            F.count(F.when(F.col("_r") == "POSITIVE", 1)).alias("positive"),
        )
        .withColumn(
            "positive_share",
            F.when(F.col("tested") > 0, F.col("positive") / F.col("tested")),
        )
    )


def helmet_use_motorcycle_deaths(
    units: DataFrame, persons: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """For persons paired with motorcycle units (distinct unit rows whose
    upper-cased body style contains 'MOTORCYCLE'), pairs and killed pairs per
    recorded helmet use."""
    bikes = (units if deduplicated else distinct_rows(units)).where(
        upper_contains("VEH_BODY_STYL_ID", "MOTORCYCLE")
    )
    unit_side = bikes.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_nu"))
    person_side = persons.groupBy(*UNIT_KEY, "PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("_np"),
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1)).alias("_nk"),
    )
    pairs = unit_side.join(person_side, list(UNIT_KEY), "inner")
    return pairs.groupBy("PRSN_HELMET_ID").agg(
        F.sum(F.col("_nu") * F.col("_np")).cast("bigint").alias("persons"),
        F.sum(F.col("_nu") * F.col("_nk")).cast("bigint").alias("killed"),
    )


def unit_person_matches(units: DataFrame, persons: DataFrame, deduplicated: bool = False) -> DataFrame:
    """How many distinct unit rows match 0, 1, 2 ... person rows on (crash id,
    unit number); null keys match nothing."""
    unit_side = (units if deduplicated else distinct_rows(units)).groupBy(*UNIT_KEY).agg(
        F.count(F.lit(1)).alias("_nu")
    )
    person_side = persons.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_np"))
    matched = unit_side.join(person_side, list(UNIT_KEY), "left")
    return matched.groupBy(F.coalesce(F.col("_np"), F.lit(0)).cast("bigint").alias("persons_matched")).agg(
        F.sum("_nu").cast("bigint").alias("unit_rows")
    )


ZIP_COUNT_RANKS_SQL = """
SELECT DRVR_ZIP, metric, CAST(rank() OVER (ORDER BY metric DESC) AS BIGINT) AS pos
FROM (SELECT DRVR_ZIP, count(*) AS metric FROM persons
      WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP) g
"""

ALCOHOL_POSITIVE_BY_AGE_BAND_SQL = """
SELECT age_band, count(*) AS persons,
       count(*) FILTER (WHERE r IN ('POSITIVE', 'NEGATIVE')) AS tested,
       count(*) FILTER (WHERE r = 'POSITIVE') AS positive,
       CASE WHEN count(*) FILTER (WHERE r IN ('POSITIVE', 'NEGATIVE')) > 0
            THEN count(*) FILTER (WHERE r = 'POSITIVE') / count(*) FILTER (WHERE r IN ('POSITIVE', 'NEGATIVE'))
       END AS positive_share
FROM (SELECT upper(trim(PRSN_ALC_RSLT_ID)) AS r,
        CASE WHEN a IS NULL THEN 'unknown' WHEN a <= 20 THEN 'under 21' WHEN a <= 34 THEN '21-34'
             WHEN a <= 49 THEN '35-49' WHEN a <= 64 THEN '50-64' ELSE '65 and over' END AS age_band
      FROM (SELECT *, CAST(trunc(TRY_CAST(trim(PRSN_AGE) AS DECIMAL(38,9))) AS BIGINT) AS a FROM persons) p) t
GROUP BY age_band
"""

HELMET_USE_MOTORCYCLE_DEATHS_SQL = """
SELECT p.PRSN_HELMET_ID, count(*) AS persons, count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS killed
FROM (SELECT DISTINCT * FROM units) u JOIN persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE upper(u.VEH_BODY_STYL_ID) LIKE '%MOTORCYCLE%'
GROUP BY p.PRSN_HELMET_ID
"""

UNIT_PERSON_MATCHES_SQL = """
SELECT persons_matched, count(*) AS unit_rows FROM (
  SELECT u.*, (SELECT count(*) FROM persons p WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR)
         AS persons_matched
  FROM (SELECT DISTINCT * FROM units) u) t
GROUP BY persons_matched
"""


KILLED = "KILLED"


def killed_share_by_age_band(persons: DataFrame) -> DataFrame:
    """Per age band: person rows, persons recorded as killed (injury severity
    'KILLED' after trimming, any case) and the killed share."""
    killed = F.upper(F.trim(F.col("PRSN_INJRY_SEV_ID"))) == KILLED
    return (
        persons.groupBy(age_band().alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count(F.when(killed, 1)).alias("killed"),
        )
        .withColumn("killed_share", F.col("killed") / F.col("persons"))
    )


KILLED_SHARE_BY_AGE_BAND_SQL = """
SELECT age_band, count(*) AS persons, count(*) FILTER (WHERE upper(trim(PRSN_INJRY_SEV_ID)) = 'KILLED') AS killed,
       count(*) FILTER (WHERE upper(trim(PRSN_INJRY_SEV_ID)) = 'KILLED') / count(*) AS killed_share
FROM (SELECT *,
        CASE WHEN a IS NULL THEN 'unknown' WHEN a <= 20 THEN 'under 21' WHEN a <= 34 THEN '21-34'
             WHEN a <= 49 THEN '35-49' WHEN a <= 64 THEN '50-64' ELSE '65 and over' END AS age_band
      FROM (SELECT *, CAST(trunc(TRY_CAST(trim(PRSN_AGE) AS DECIMAL(38,9))) AS BIGINT) AS a FROM persons) p) t
GROUP BY age_band
"""


PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def speeding_persons_by_age_band(persons: DataFrame, charges: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per age band: person rows, those with at least one speed charge on
    their person key (crash, unit, person number; charge text containing
    'SPEED' in any case), the distinct speed charge rows on those keys, and
    the charged share.  Exact copies of a person row count as persons, as in
    the other per-person counts.

    Both sides are counted per person key before the join (persons also per
    age band), so each side holds about one row per key: a key holding very
    many person rows, or the rows with a null key part, become a few counted
    rows and cannot skew the join.
    """
    dc = charges if deduplicated else distinct_rows(charges)
    per_person = dc.where(upper_contains("CHARGE", SPEED_TERM)).groupBy(*PERSON_KEY).agg(
        F.count(F.lit(1)).alias("_nc")
    )
    banded = persons.groupBy(*PERSON_KEY, age_band().alias("age_band")).agg(F.count(F.lit(1)).alias("_np"))
    joined = banded.join(per_person, list(PERSON_KEY), "left")
    return (
        joined.groupBy("age_band")
        .agg(
            F.sum("_np").cast("bigint").alias("persons"),
            F.coalesce(F.sum(F.when(F.col("_nc").isNotNull(), F.col("_np"))), F.lit(0))
            .cast("bigint")
            .alias("charged_persons"),
            F.coalesce(F.sum(F.col("_np") * F.col("_nc")), F.lit(0)).cast("bigint").alias("speed_charges"),
        )
        .withColumn("charged_share", F.col("charged_persons") / F.col("persons"))
    )


SPEEDING_PERSONS_BY_AGE_BAND_SQL = """
SELECT age_band, count(*) AS persons, count(s.n) AS charged_persons, coalesce(sum(s.n), 0) AS speed_charges,
       count(s.n) / count(*) AS charged_share
FROM (SELECT *,
        CASE WHEN a IS NULL THEN 'unknown' WHEN a <= 20 THEN 'under 21' WHEN a <= 34 THEN '21-34'
             WHEN a <= 49 THEN '35-49' WHEN a <= 64 THEN '50-64' ELSE '65 and over' END AS age_band
      FROM (SELECT *, CAST(trunc(TRY_CAST(trim(PRSN_AGE) AS DECIMAL(38,9))) AS BIGINT) AS a FROM persons) p) t
LEFT JOIN (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM charges) c
           WHERE contains(upper(CHARGE), 'SPEED') GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR) s
  ON s.CRASH_ID = t.CRASH_ID AND s.UNIT_NBR = t.UNIT_NBR AND s.PRSN_NBR = t.PRSN_NBR
GROUP BY age_band
"""


def charges_per_charged_person(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charged persons per driver licence class and number of distinct charge
    rows they carry.  A person with several recorded classes counts in each,
    one without any under null."""
    person = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    known = charges.where("UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL")
    charged = distinct_rows(known).groupBy(*person).agg(F.count(F.lit(1)).alias("charges"))
    classes = persons.where("DRVR_LIC_CLS_ID IS NOT NULL").select(*person, "DRVR_LIC_CLS_ID").distinct()
    return charged.join(classes, person, "left").groupBy("DRVR_LIC_CLS_ID", "charges").agg(
        F.count(F.lit(1)).alias("charged_persons")
    )


CHARGES_PER_CHARGED_PERSON_SQL = """
WITH charged AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS charges
    FROM (SELECT DISTINCT * FROM charges) WHERE UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_CLS_ID FROM persons WHERE DRVR_LIC_CLS_ID IS NOT NULL
)
SELECT DRVR_LIC_CLS_ID, charges, count(*) AS charged_persons
FROM charged LEFT JOIN classes USING (CRASH_ID, UNIT_NBR, PRSN_NBR) GROUP BY ALL
"""
