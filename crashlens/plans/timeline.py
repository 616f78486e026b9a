"""Crash reports over time: current versions, merges and calendar counts.

A crash can be reported several times; amendments carry a higher
``RPT_VERSION_NBR`` and may arrive in any order.  The *current* report of a
crash is its row with the highest version number, whatever the arrival
order.  Rows equal in (CRASH_ID, RPT_VERSION_NBR) are exact copies.

Calendar fields are computed in UTC from the instant itself (epoch
arithmetic), so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import read_count
from crashlens.operators.dedup import distinct_rows
from crashlens.operators.skew import join_to_keyed

CRASH_COLUMNS = (
    "CRASH_ID", "RPT_VERSION_NBR", "CRASH_TS", "RPT_RCVD_TS", "CNTY_NAME", "CITY_NAME",
    "CRASH_SEV_ID", "LATITUDE", "LONGITUDE", "NARRATIVE",
)
FATAL = "FATAL"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
LATE_AFTER_HOURS = 720


def utc_date(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def lag_hours(received: str = "RPT_RCVD_TS", happened: str = "CRASH_TS") -> Column:
    """Hours from the crash to the arrival of its report, fractions kept."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(happened))) / F.lit(float(MICROS_PER_HOUR))


def latest_crash_reports(crashes: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per crash id: its row with the highest version number, plus
    (optionally) the number of distinct version numbers seen.

    One aggregation by CRASH_ID with one shuffle; partial results are combined
    before it.
    """
    others = [c for c in crashes.columns if c != "CRASH_ID"]
    aggs = [F.max_by(F.struct(*others), F.col("RPT_VERSION_NBR")).alias("_r")]
    if with_versions:
        aggs.append(F.size(F.collect_set("RPT_VERSION_NBR")).cast("bigint").alias("versions"))
    latest = crashes.groupBy("CRASH_ID").agg(*aggs)
    cols = ["CRASH_ID", *[F.col(f"_r.{c}").alias(c) for c in others]]
    if with_versions:
        cols.append("versions")
    return latest.select(*cols)


def merge_current(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newly received report versions into a table of current reports.

    A crash missing from ``target`` is inserted; a present crash is replaced
    only by a strictly higher version, so equal or lower versions (and a
    repeated batch) leave it unchanged.  Both tables meet in one aggregation.
    """
    others = [c for c in target.columns if c != "CRASH_ID"]
    held, arriving = (rows.select("CRASH_ID", *others, F.lit(kept).alias("_kept")) for rows, kept in ((target, 1), (batch, 0)))
    winner = held.unionByName(arriving).groupBy("CRASH_ID").agg(
        F.max_by(F.struct(*others), F.struct("RPT_VERSION_NBR", "_kept")).alias("_r")
    )
    return winner.select("CRASH_ID", "_r.*").select(*target.columns)


def current_reports(crashes: DataFrame, columns=CRASH_COLUMNS) -> DataFrame:
    return latest_crash_reports(crashes.select(*columns), with_versions=False)


def crash_enriched_units(units: DataFrame, crashes: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each distinct unit row with when, where and how severe its crash was,
    from the crash's current report (null when the crash has no report).
    Crash ids with very many unit rows are joined by broadcast (see
    :mod:`crashlens.operators.skew`)."""
    current = latest_crash_reports(
        crashes.select("CRASH_ID", "RPT_VERSION_NBR", "CRASH_TS", "CNTY_NAME", "CRASH_SEV_ID"),
        with_versions=False,
    ).drop("RPT_VERSION_NBR")

    def prepare(part: DataFrame) -> DataFrame:
        rows = part if deduplicated else distinct_rows(part)
        return rows.select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "DEATH_CNT")

    # The current reports hold one row per crash id, so the units of a crash
    # id holding many rows join them by a bounded broadcast.
    return join_to_keyed(units, current, ["CRASH_ID"], "left", prepare=prepare)


def monthly_fatality_trend(crashes: DataFrame, units: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per UTC month of occurrence: crashes, fatal crashes (current severity
    'FATAL') and deaths recorded on their distinct unit rows.

    Unit deaths are summed per crash id before the join, so every crash id,
    however many units it holds, is one row on each side.
    """
    current = latest_crash_reports(
        crashes.select("CRASH_ID", "RPT_VERSION_NBR", "CRASH_TS", "CRASH_SEV_ID"), with_versions=False
    )
    du = units if deduplicated else distinct_rows(units)
    deaths = du.groupBy("CRASH_ID").agg(F.sum(read_count("DEATH_CNT")).alias("_deaths"))
    joined = current.join(deaths, ["CRASH_ID"], "left")
    return joined.groupBy(F.date_format(utc_date("CRASH_TS"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("CRASH_SEV_ID") == FATAL, 1)).alias("fatal_crashes"),
        F.coalesce(F.sum("_deaths"), F.lit(0)).cast("bigint").alias("unit_deaths"),
    )


def fatal_crashes_by_county(crashes: DataFrame) -> DataFrame:
    """Per county of the current report: crashes, fatal crashes and the share."""
    current = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CNTY_NAME", "CRASH_SEV_ID"))
    return (
        current.groupBy("CNTY_NAME")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count(F.when(F.col("CRASH_SEV_ID") == FATAL, 1)).alias("fatal_crashes"),
        )
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )


def _current_times(crashes: DataFrame) -> DataFrame:
    """(CRASH_ID, CRASH_TS, fatal) of each crash's current report.  Copies of
    a version are equal, so each value can be picked alone; values of fixed
    width let Spark aggregate by hashing, without a sort."""
    version = F.col("RPT_VERSION_NBR")
    return crashes.groupBy("CRASH_ID").agg(
        F.max_by("CRASH_TS", version).alias("CRASH_TS"),
        F.max_by(F.col("CRASH_SEV_ID") == FATAL, version).alias("fatal"),
    )


def daily_crash_counts(crashes: DataFrame) -> DataFrame:
    """Per UTC calendar day of occurrence: crashes and fatal crashes."""
    current = _current_times(crashes)
    return current.groupBy(utc_date("CRASH_TS").alias("crash_date")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("fatal"), 1)).alias("fatal_crashes"),
    )


def crash_hour_of_week(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per UTC weekday (1 = Monday) and hour."""
    current = _current_times(crashes)
    return current.groupBy(
        utc_weekday("CRASH_TS").alias("weekday"), utc_hour("CRASH_TS").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("fatal"), 1)).alias("fatal_crashes"),
    )


def first_reports(crashes: DataFrame, columns=("CRASH_ID", "CRASH_SEV_ID", "CRASH_TS", "RPT_RCVD_TS")) -> DataFrame:
    """First report (version 1) of each crash, exact copies once."""
    return crashes.where(F.col("RPT_VERSION_NBR") == 1).select(*columns).dropDuplicates(["CRASH_ID"])


def report_lag_by_severity(crashes: DataFrame) -> DataFrame:
    """Per reported severity of first reports: reports, mean and longest lag
    in hours, and reports arriving more than 720 hours after the crash."""
    lagged = first_reports(crashes).withColumn("_lag", lag_hours())
    return lagged.groupBy("CRASH_SEV_ID").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("_lag").alias("mean_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_HOURS, 1)).alias("late_reports"),
    )


_CURRENT_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION_NBR DESC) AS rn
                  FROM crashes) x WHERE rn = 1)"""

LATEST_CRASH_REPORTS_SQL = f"""
SELECT c.CRASH_ID, RPT_VERSION_NBR, CRASH_TS, RPT_RCVD_TS, CNTY_NAME, CITY_NAME, CRASH_SEV_ID, LATITUDE,
       LONGITUDE, NARRATIVE, v.versions
FROM {_CURRENT_SQL} c
JOIN (SELECT CRASH_ID, count(DISTINCT RPT_VERSION_NBR) AS versions FROM crashes GROUP BY CRASH_ID) v
  USING (CRASH_ID)
"""

CRASH_ENRICHED_UNITS_SQL = f"""
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID, u.DEATH_CNT, c.CRASH_TS, c.CNTY_NAME,
       c.CRASH_SEV_ID
FROM (SELECT DISTINCT * FROM units) u LEFT JOIN {_CURRENT_SQL} c ON c.CRASH_ID = u.CRASH_ID
"""

MONTHLY_FATALITY_TREND_SQL = f"""
WITH cur AS {_CURRENT_SQL},
d AS (SELECT CRASH_ID, sum(CAST(trunc(TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9))) AS BIGINT)) AS deaths
      FROM (SELECT DISTINCT * FROM units) u GROUP BY CRASH_ID)
SELECT strftime(timezone('UTC', CRASH_TS), '%Y-%m') AS month, count(*) AS crashes,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS fatal_crashes,
       CAST(coalesce(sum(d.deaths), 0) AS BIGINT) AS unit_deaths
FROM cur LEFT JOIN d USING (CRASH_ID)
GROUP BY 1
"""

FATAL_CRASHES_BY_COUNTY_SQL = f"""
SELECT CNTY_NAME, count(*) AS crashes, count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS fatal_crashes,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') / count(*) AS fatal_share
FROM {_CURRENT_SQL} c GROUP BY CNTY_NAME
"""

DAILY_CRASH_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', CRASH_TS) AS DATE) AS crash_date, count(*) AS crashes,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS fatal_crashes
FROM {_CURRENT_SQL} c GROUP BY 1
"""

CRASH_HOUR_OF_WEEK_SQL = f"""
SELECT CAST(isodow(timezone('UTC', CRASH_TS)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', CRASH_TS)) AS INTEGER) AS hour, count(*) AS crashes,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS fatal_crashes
FROM {_CURRENT_SQL} c GROUP BY 1, 2
"""

REPORT_LAG_BY_SEVERITY_SQL = """
SELECT CRASH_SEV_ID, count(*) AS reports, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag > 720) AS late_reports
FROM (SELECT DISTINCT CRASH_ID, CRASH_SEV_ID,
             (epoch_us(RPT_RCVD_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS lag
      FROM crashes WHERE RPT_VERSION_NBR = 1) t
GROUP BY CRASH_SEV_ID
"""

CURRENT_REPORTS_SQL = f"""
SELECT CRASH_ID, RPT_VERSION_NBR, CRASH_TS, RPT_RCVD_TS, CNTY_NAME, CITY_NAME, CRASH_SEV_ID, LATITUDE,
       LONGITUDE, NARRATIVE
FROM {_CURRENT_SQL} c
"""

_FIRST_REPORTS_SQL = """(SELECT DISTINCT CRASH_ID, CRASH_TS, RPT_RCVD_TS,
       time_bucket(INTERVAL 1 HOUR, CRASH_TS) + INTERVAL 1 HOUR AS window_end
  FROM crashes WHERE RPT_VERSION_NBR = 1)"""

HOURLY_FIRST_REPORT_COUNTS_SQL = f"""
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, count(*) AS reports
FROM {_FIRST_REPORTS_SQL} f
WHERE RPT_RCVD_TS <= window_end + INTERVAL 7 DAY
GROUP BY window_end
"""

LATE_FIRST_REPORTS_SQL = f"""
SELECT CRASH_ID, CRASH_TS, RPT_RCVD_TS, (epoch_us(RPT_RCVD_TS) - epoch_us(CRASH_TS)) / 3600000000.0 AS lag_hours
FROM {_FIRST_REPORTS_SQL} f
WHERE RPT_RCVD_TS > window_end + INTERVAL 7 DAY
"""


def contributing_factor_by_severity(units: DataFrame, crashes: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per severity of the current crash report: distinct unit rows by main
    contributing factor (null a factor of its own), ranked within the
    severity with ties sharing a rank.  Units of crashes without a report
    are left out.

    Units are counted per (crash id, factor) before meeting the one-row-per-
    crash current reports, so the join never sees raw unit rows.
    """
    from crashlens.operators.ranking import competition_rank

    du = units if deduplicated else distinct_rows(units)
    per_crash = du.groupBy("CRASH_ID", "CONTRIB_FACTR_1_ID").agg(F.count(F.lit(1)).alias("_n"))
    severity = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CRASH_SEV_ID"))
    counts = (
        per_crash.join(severity, "CRASH_ID")
        .groupBy("CRASH_SEV_ID", "CONTRIB_FACTR_1_ID")
        .agg(F.sum("_n").cast("bigint").alias("unit_rows"))
    )
    return competition_rank(counts, metric="unit_rows", group=["CRASH_SEV_ID"]).select(
        "CRASH_SEV_ID", "CONTRIB_FACTR_1_ID", "unit_rows", "pos"
    )


UNLICENSED_CLASS = "UNLICENSED"


def unlicensed_drivers_by_county(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per county of the current crash report: person rows, those whose
    licence class is 'UNLICENSED' (trimmed, any case) and the share.  Persons
    of crashes without a report are left out; persons are counted per crash
    first, so the join sees one row per crash."""
    unlicensed = F.upper(F.trim(F.col("DRVR_LIC_CLS_ID"))) == UNLICENSED_CLASS
    per_crash = persons.groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("_p"), F.count(F.when(unlicensed, 1)).alias("_u")
    )
    county = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CNTY_NAME"))
    return (
        per_crash.join(county, "CRASH_ID")
        .groupBy("CNTY_NAME")
        .agg(F.sum("_p").cast("bigint").alias("persons"), F.sum("_u").cast("bigint").alias("unlicensed"))
        .withColumn("unlicensed_share", F.col("unlicensed") / F.col("persons"))
    )


CONTRIBUTING_FACTOR_BY_SEVERITY_SQL = f"""
SELECT CRASH_SEV_ID, CONTRIB_FACTR_1_ID, unit_rows,
       CAST(rank() OVER (PARTITION BY CRASH_SEV_ID ORDER BY unit_rows DESC) AS BIGINT) AS pos
FROM (SELECT c.CRASH_SEV_ID, u.CONTRIB_FACTR_1_ID, count(*) AS unit_rows
      FROM (SELECT DISTINCT * FROM units) u JOIN {_CURRENT_SQL} c ON c.CRASH_ID = u.CRASH_ID
      GROUP BY 1, 2) g
"""

UNLICENSED_DRIVERS_BY_COUNTY_SQL = f"""
SELECT c.CNTY_NAME, count(*) AS persons,
       count(*) FILTER (WHERE upper(trim(p.DRVR_LIC_CLS_ID)) = 'UNLICENSED') AS unlicensed,
       count(*) FILTER (WHERE upper(trim(p.DRVR_LIC_CLS_ID)) = 'UNLICENSED') / count(*) AS unlicensed_share
FROM persons p JOIN {_CURRENT_SQL} c ON c.CRASH_ID = p.CRASH_ID
GROUP BY c.CNTY_NAME
"""


def severity_amendments(crashes: DataFrame) -> DataFrame:
    """How reported severity moves from a crash's first report to its current
    one: crashes per (first_severity, current_severity), over crashes that
    have a first report (version 1).  Both sides hold one row per crash id."""
    first = first_reports(crashes, ("CRASH_ID", "CRASH_SEV_ID")).withColumnRenamed(
        "CRASH_SEV_ID", "first_severity"
    )
    current = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CRASH_SEV_ID")).select(
        "CRASH_ID", F.col("CRASH_SEV_ID").alias("current_severity")
    )
    return (
        first.join(current, "CRASH_ID")
        .groupBy("first_severity", "current_severity")
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


PEDESTRIAN = "PEDESTRIAN"


def pedestrian_deaths_by_county(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per county of the current crash report: pedestrian person rows (person
    type 'PEDESTRIAN', trimmed, any case) and those recorded as killed.
    Persons are counted per crash first; persons of crashes without a report
    are left out."""
    is_pedestrian = F.upper(F.trim(F.col("PRSN_TYPE_ID"))) == PEDESTRIAN
    killed = F.upper(F.trim(F.col("PRSN_INJRY_SEV_ID"))) == "KILLED"
    per_crash = (
        persons.where(is_pedestrian)
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("_p"), F.count(F.when(killed, 1)).alias("_k"))
    )
    county = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CNTY_NAME"))
    return (
        per_crash.join(county, "CRASH_ID")
        .groupBy("CNTY_NAME")
        .agg(
            F.sum("_p").cast("bigint").alias("pedestrians"),
            F.sum("_k").cast("bigint").alias("pedestrians_killed"),
        )
    )


SEVERITY_AMENDMENTS_SQL = f"""
SELECT f.CRASH_SEV_ID AS first_severity, c.CRASH_SEV_ID AS current_severity, count(*) AS crashes
FROM (SELECT DISTINCT CRASH_ID, CRASH_SEV_ID FROM crashes WHERE RPT_VERSION_NBR = 1) f
JOIN {_CURRENT_SQL} c ON c.CRASH_ID = f.CRASH_ID
GROUP BY 1, 2
"""

PEDESTRIAN_DEATHS_BY_COUNTY_SQL = f"""
SELECT c.CNTY_NAME, count(*) AS pedestrians,
       count(*) FILTER (WHERE upper(trim(p.PRSN_INJRY_SEV_ID)) = 'KILLED') AS pedestrians_killed
FROM persons p JOIN {_CURRENT_SQL} c ON c.CRASH_ID = p.CRASH_ID
WHERE upper(trim(p.PRSN_TYPE_ID)) = 'PEDESTRIAN'
GROUP BY c.CNTY_NAME
"""


def county_severity_matrix(crashes: DataFrame) -> DataFrame:
    """Crashes per county and current severity, with each cell's share of its
    county's crashes, to compare the severity mix between counties.

    One aggregation by (county, severity) over the current reports; the
    county totals are a window over that result, which holds at most one row
    per county and severity, so the second shuffle moves only those rows.
    """
    current = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CNTY_NAME", "CRASH_SEV_ID"))
    county = Window.partitionBy("CNTY_NAME")
    return (
        current.groupBy("CNTY_NAME", "CRASH_SEV_ID")
        .agg(F.count(F.lit(1)).alias("crashes"))
        .withColumn("county_crashes", F.sum("crashes").over(county).cast("bigint"))
        .withColumn("severity_share", F.col("crashes") / F.col("county_crashes"))
    )


COUNTY_SEVERITY_MATRIX_SQL = f"""
SELECT CNTY_NAME, CRASH_SEV_ID, count(*) AS crashes,
       sum(count(*)) OVER (PARTITION BY CNTY_NAME) AS county_crashes,
       count(*) / sum(count(*)) OVER (PARTITION BY CNTY_NAME) AS severity_share
FROM {_CURRENT_SQL} c
GROUP BY CNTY_NAME, CRASH_SEV_ID
"""


def geocoded_share_by_county(crashes: DataFrame) -> DataFrame:
    """Per county of the current report: current reports, those geocoded
    (both latitude and longitude present) and the geocoded share, to see
    where location data is missing."""
    current = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CNTY_NAME", "LATITUDE", "LONGITUDE"))
    geocoded = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    return (
        current.groupBy("CNTY_NAME")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count(F.when(geocoded, 1)).alias("geocoded"))
        .withColumn("geocoded_share", F.col("geocoded") / F.col("crashes"))
    )


GEOCODED_SHARE_BY_COUNTY_SQL = f"""
SELECT CNTY_NAME, count(*) AS crashes,
       count(*) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS geocoded,
       count(*) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) / count(*) AS geocoded_share
FROM {_CURRENT_SQL} c
GROUP BY CNTY_NAME
"""


def county_fatal_share_by_year(crashes: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and their share per county and UTC year of
    occurrence, with the change from the year just before (null without
    crashes in that year)."""
    current = current_reports(crashes, ("CRASH_ID", "RPT_VERSION_NBR", "CRASH_TS", "CNTY_NAME", "CRASH_SEV_ID"))
    days = F.floor(F.unix_micros("CRASH_TS") / F.lit(MICROS_PER_DAY)).cast("int")
    shares = (
        current.groupBy("CNTY_NAME", F.year(F.date_from_unix_date(days)).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count(F.when(F.col("CRASH_SEV_ID") == FATAL, 1)).alias("fatal_crashes"),
        )
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )
    by_year = Window.partitionBy("CNTY_NAME").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    return shares.withColumn(
        "share_change", F.when(follows, F.col("fatal_share") - F.lag("fatal_share").over(by_year))
    )


COUNTY_FATAL_SHARE_BY_YEAR_SQL = """
WITH latest AS (
    SELECT CRASH_ID, max_by({'c': CNTY_NAME, 's': CRASH_SEV_ID, 't': CRASH_TS}, RPT_VERSION_NBR) AS r
    FROM crashes GROUP BY CRASH_ID
), shares AS (
    SELECT r.c AS CNTY_NAME, year(r.t)::INT AS year, count(*) AS crashes,
           count(*) FILTER (r.s = 'FATAL') AS fatal_crashes, fatal_crashes / crashes AS fatal_share
    FROM latest GROUP BY ALL
)
SELECT a.*, a.fatal_share - b.fatal_share AS share_change
FROM shares a LEFT JOIN shares b ON a.CNTY_NAME IS NOT DISTINCT FROM b.CNTY_NAME AND b.year = a.year - 1
"""
