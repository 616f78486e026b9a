"""How crash reports arrive: their versions over time, the agencies that file
them, and what is still missing from the latest months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.timeline import CRASH_COLUMNS, LATE_AFTER_HOURS, first_reports, lag_hours, utc_date

#: The instant up to which reports count when final crash numbers are estimated.
KNOWN_UNTIL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def crash_report_history(crashes: DataFrame) -> DataFrame:
    """Every report version that was once the valid one, with ``valid_to``, the
    instant a higher version arrived (null for the current one).  The rows
    received by an instant and not yet replaced then are the reports as they
    stood at that instant.

    One shuffle by crash id and one sort serve both the copies of a version
    and the arrival of higher ones.
    """
    newest_first = Window.partitionBy("CRASH_ID").orderBy(F.col("RPT_VERSION_NBR").desc())
    higher = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    dated = crashes.select(
        *CRASH_COLUMNS,
        F.min("RPT_RCVD_TS").over(higher).alias("valid_to"),
        F.lag("RPT_VERSION_NBR").over(newest_first).eqNullSafe(F.col("RPT_VERSION_NBR")).alias("_copy"),
    )
    valid = F.isnull("valid_to") | (F.col("RPT_RCVD_TS") < F.col("valid_to"))
    return dated.where(valid & ~F.col("_copy")).drop("_copy")


def report_lag_by_agency(crashes: DataFrame, filings: DataFrame) -> DataFrame:
    """Per agency: first reports, mean and longest lag in hours, and reports
    arriving more than 720 hours after the crash.  A report filed by several
    agencies counts for each, one without a named agency under null."""
    named = filings.where((F.col("RPT_VERSION_NBR") == 1) & F.col("AGENCY_NAME").isNotNull())
    agencies = named.select("CRASH_ID", "AGENCY_NAME").distinct()
    first = first_reports(crashes, ("CRASH_ID", "CRASH_TS", "RPT_RCVD_TS"))
    lagged = first.select("CRASH_ID", lag_hours().alias("_lag")).join(agencies, "CRASH_ID", "left")
    return lagged.groupBy("AGENCY_NAME").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("_lag").alias("mean_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_HOURS, 1)).alias("late_reports"),
    )


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_crash_nowcast(crashes: DataFrame, until: dt.datetime = KNOWN_UNTIL) -> DataFrame:
    """Per UTC month of occurrence: crashes reported before ``until`` (the
    start of a month) and how many to expect once all reports are in.

    Older months show by which factor counts grow from one month of delay to
    the next (the chain-ladder method); the factors still ahead of a month
    multiply its count.  Crashes are counted per month and delay first, so
    all later steps handle a row per pair of months.
    """
    known = crashes.where((F.col("CRASH_TS") < F.lit(until)) & (F.col("RPT_RCVD_TS") < F.lit(until)))
    first = known.groupBy("CRASH_ID").agg(
        F.min(F.struct("RPT_RCVD_TS", (-F.col("RPT_VERSION_NBR")).alias("newest"), "CRASH_TS")).alias("r")
    )
    month = _month(utc_date(F.col("r.CRASH_TS")))
    counts = first.groupBy(month.alias("m"), (_month(utc_date(F.col("r.RPT_RCVD_TS"))) - month).alias("d")).count()

    age = F.lit(until.year * 12 + until.month - 2) - F.col("m")
    delays = counts.select("m").distinct().select("m", age.alias("age"), F.explode(F.sequence(F.lit(0), age)).alias("d"))
    by_delay = Window.partitionBy("m").orderBy("d")
    grown = delays.join(counts, ["m", "d"], "left").select(
        "m", "age", "d", F.sum(F.coalesce("count", F.lit(0))).over(by_delay).alias("c")
    ).withColumn("later", F.lead("c").over(by_delay))
    sums = grown.where("later IS NOT NULL").groupBy("d").agg(F.sum("later").alias("later"), F.sum("c").alias("c"))
    factor = F.when(F.col("c") == 0, 1.0).otherwise(F.try_divide("later", "c"))
    # One row per month of delay.
    ahead = sums.select(F.col("d").alias("age"), F.product(factor).over(Window.orderBy(F.col("d").desc())).alias("growth"))
    return grown.where("d = age").join(ahead, "age", "left").select(
        F.date_format(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)), "yyyy-MM").alias("month"),
        F.col("c").alias("reported"),
        (F.col("c") * F.coalesce("growth", F.lit(1.0))).alias("expected"),
    )


CRASH_REPORT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (CRASH_ID, RPT_VERSION_NBR) * FROM crashes),
dated AS (SELECT v.*, (SELECT min(h.RPT_RCVD_TS) FROM v h
                       WHERE h.CRASH_ID = v.CRASH_ID AND h.RPT_VERSION_NBR > v.RPT_VERSION_NBR) AS valid_to FROM v)
SELECT * FROM dated WHERE valid_to IS NULL OR RPT_RCVD_TS < valid_to
"""

REPORT_LAG_BY_AGENCY_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID, epoch_us(RPT_RCVD_TS) - epoch_us(CRASH_TS) AS lag
           FROM crashes WHERE RPT_VERSION_NBR = 1),
a AS (SELECT DISTINCT CRASH_ID, AGENCY_NAME FROM filings WHERE RPT_VERSION_NBR = 1 AND AGENCY_NAME IS NOT NULL)
SELECT AGENCY_NAME, count(*) AS reports, avg(lag / 3.6e9) AS mean_lag_hours, max(lag / 3.6e9) AS max_lag_hours,
       count(*) FILTER (lag / 3.6e9 > 720) AS late_reports
FROM f LEFT JOIN a USING (CRASH_ID) GROUP BY AGENCY_NAME
"""

MONTHLY_CRASH_NOWCAST_SQL = """
WITH first AS (
  SELECT * FROM crashes WHERE CRASH_TS < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND RPT_RCVD_TS < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_RCVD_TS, RPT_VERSION_NBR DESC) = 1),
x AS (SELECT year(CRASH_TS) * 12 + month(CRASH_TS) - 1 AS m, year(RPT_RCVD_TS) * 12 + month(RPT_RCVD_TS) - 1 - m AS delay FROM first),
months AS (SELECT DISTINCT m, 2025 * 12 + 11 - m AS age FROM x),
c AS (SELECT m, age, d, (SELECT count(*) FROM x WHERE x.m = months.m AND delay <= d) AS n
      FROM months, range(0, 1200) r(d) WHERE d <= age),
f AS (SELECT a.d, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS factor
      FROM c a JOIN c b ON a.m = b.m AND b.d = a.d + 1 GROUP BY a.d)
SELECT strftime(make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1), '%Y-%m') AS month, n AS reported,
       n * coalesce((SELECT product(factor) FROM f WHERE f.d >= age), 1) AS expected
FROM c WHERE d = age
"""
