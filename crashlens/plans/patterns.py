"""Crashes in their order of time and place: which came before, how many were
still unreported, totals at every level, and lasting changes in a county."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.near_text import one_edit_apart
from crashlens.operators.timed import latest_earlier, most_at_once
from crashlens.plans.timeline import _CURRENT_SQL, first_reports, latest_crash_reports, utc_date

MICROS_PER_HOUR = 3_600_000_000
LEAST_WEEKS = 4
#: What a further period must bring, so that chance alone hardly ever makes one.
PERIOD_COST = 10.0
TIE = 1e-6


def city_previous_crash(crashes: DataFrame) -> DataFrame:
    """Each crash with the latest earlier one in the same city and the hours since."""
    current = latest_crash_reports(crashes.select("CRASH_ID", "RPT_VERSION_NBR", "CITY_NAME", "CRASH_TS"), with_versions=False)
    current = current.select("CRASH_ID", "CITY_NAME", "CRASH_TS")
    since = F.unix_micros("CRASH_TS") - F.unix_micros("previous.at")
    return latest_earlier(current, current, "CITY_NAME", "CRASH_TS", "CRASH_ID", "previous").select(
        "CRASH_ID", "CITY_NAME", "CRASH_TS", F.col("previous.value").alias("previous_crash_id"),
        (since / MICROS_PER_HOUR).alias("hours_since"),
    )


def peak_outstanding_reports(crashes: DataFrame) -> DataFrame:
    """Per county the most crashes that had happened but weren't reported yet, and when.
    A crash counts by its report that arrived first."""
    first = F.struct("RPT_RCVD_TS", (-F.col("RPT_VERSION_NBR")).alias("version"))
    reported = crashes.groupBy("CRASH_ID").agg(F.min_by(F.struct("CNTY_NAME", "CRASH_TS", "RPT_RCVD_TS"), first).alias("report"))
    return most_at_once(reported.select("report.*"), "CNTY_NAME", "CRASH_TS", "RPT_RCVD_TS").withColumnRenamed(
        "most", "most_outstanding"
    )


def mistyped_vins(vehicles: DataFrame) -> DataFrame:
    """Pairs of vehicle numbers one typing error apart, on the same make and model year."""
    pairs = one_edit_apart(vehicles, "VIN", ["VEH_MAKE_ID", "VEH_MOD_YEAR"])
    return pairs.withColumnsRenamed({"one": "vin", "other": "other_vin"})


def crash_subtotals(crashes: DataFrame) -> DataFrame:
    """Crashes by county, year and severity with all subtotals.

    The totals are made from counts, so crashes enter just one sum each.  Flags tell a
    total from a crash that has no county.
    """
    version = F.col("RPT_VERSION_NBR")
    current = crashes.groupBy("CRASH_ID").agg(*[F.max_by(c, version).alias(c) for c in ("CNTY_NAME", "CRASH_TS", "CRASH_SEV_ID")])
    columns = {"CNTY_NAME": "all_counties", "year": "all_years", "CRASH_SEV_ID": "all_severities"}
    counted = current.groupBy("CNTY_NAME", F.year(utc_date("CRASH_TS")).alias("year"), "CRASH_SEV_ID").count()
    over_all = [(F.grouping(column) == 1).alias(flag) for column, flag in columns.items()]
    return counted.cube(*columns).agg(*over_all, F.sum("count").alias("crashes"))


def best_periods(counts: np.ndarray, least: int = LEAST_WEEKS, cost: float = PERIOD_COST) -> list[int]:
    """Where the periods start that explain a series of ``counts`` best.

    A period of n places with r counts scores ``r ln(r / n) - cost``, the likelihood of
    one steady rate; it has ``least`` places or more, unless the whole series is shorter.
    Of equally good divisions (within ``TIE``) the one with the shorter first differing
    period is returned.
    """
    n = len(counts)
    if n < 2 * least:
        return [0] if n else []
    total = np.append(0, np.cumsum(counts))

    def scores(start: int) -> tuple[np.ndarray, np.ndarray]:
        ends = np.arange(start + least, n + 1)
        held = (total[ends] - total[start]).astype(float)
        return ends, held * np.log(np.maximum(held, 1) / (ends - start)) - cost + best[ends]

    best = np.full(n + 1, -np.inf)
    best[n] = 0.0
    for start in range(n - least, -1, -1):
        best[start] = scores(start)[1].max()
    starts, start, slack = [], 0, TIE
    while start < n:
        starts.append(start)
        ends, reached = scores(start)
        chosen = int(np.argmax(reached >= best[start] - slack))
        slack -= best[start] - reached[chosen]
        start = int(ends[chosen])
    return starts


def county_report_level_shifts(crashes: DataFrame) -> DataFrame:
    """Per county the periods between which its weekly number of first reports
    changed lastingly.

    Tasks see a county's weekly counts, never its reports, so even the largest
    county is a short series.
    """
    received = utc_date("RPT_RCVD_TS")
    # 1970-01-05 was a Monday.
    week = F.floor((F.unix_date(received) - 4) / 7).cast("int")
    reports = first_reports(crashes, ("CRASH_ID", "CNTY_NAME", "RPT_RCVD_TS"))
    weekly = reports.groupBy("CNTY_NAME", week.alias("week")).count()
    span = weekly.agg(F.struct(F.min("week").alias("first"), F.max("week").alias("last")))
    kinds = "CNTY_NAME string, first_week date, weeks bigint, reports bigint, weekly_mean double"

    def divide(county: pd.DataFrame) -> pd.DataFrame:
        first, last = county["first"].iloc[0], county["last"].iloc[0]
        series = np.zeros(last - first + 1, np.int64)
        series[county["week"] - first] = county["count"]
        starts = np.array(best_periods(series))
        weeks, held = np.diff(starts, append=len(series)), np.add.reduceat(series, starts)
        mondays = pd.to_datetime((first + starts) * 7 + 4, unit="D").date
        return pd.DataFrame({
            "CNTY_NAME": county["CNTY_NAME"].iloc[0], "first_week": mondays, "weeks": weeks, "reports": held, "weekly_mean": held / weeks,
        })

    return weekly.withColumn("span", span.scalar()).select("CNTY_NAME", "week", "count", "span.*").groupBy("CNTY_NAME").applyInPandas(
        divide, kinds
    )


CITY_PREVIOUS_CRASH_SQL = f"""
WITH c AS {_CURRENT_SQL},
p AS (SELECT c.CRASH_ID, max(e.CRASH_TS) AS previous_ts FROM c JOIN c e ON e.CITY_NAME = c.CITY_NAME AND e.CRASH_TS < c.CRASH_TS GROUP BY 1)
SELECT c.CRASH_ID, c.CITY_NAME, c.CRASH_TS, min(e.CRASH_ID) AS previous_crash_id,
       (epoch_us(c.CRASH_TS) - epoch_us(any_value(previous_ts))) / 3600000000.0 AS hours_since
FROM c LEFT JOIN p USING (CRASH_ID) LEFT JOIN c e ON e.CITY_NAME = c.CITY_NAME AND e.CRASH_TS = previous_ts
GROUP BY c.CRASH_ID, c.CITY_NAME, c.CRASH_TS
"""

PEAK_OUTSTANDING_REPORTS_SQL = """
WITH f AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_RCVD_TS, RPT_VERSION_NBR DESC) = 1),
s AS (SELECT CNTY_NAME, CRASH_TS, RPT_RCVD_TS FROM f WHERE CRASH_TS < RPT_RCVD_TS),
n AS (SELECT a.CNTY_NAME, a.CRASH_TS AS reached_at, count(*) AS outstanding
      FROM (SELECT DISTINCT CNTY_NAME, CRASH_TS FROM s) a JOIN s b
        ON b.CNTY_NAME IS NOT DISTINCT FROM a.CNTY_NAME AND b.CRASH_TS <= a.CRASH_TS AND b.RPT_RCVD_TS > a.CRASH_TS
      GROUP BY ALL)
SELECT CNTY_NAME, outstanding AS most_outstanding, reached_at FROM n
QUALIFY row_number() OVER (PARTITION BY CNTY_NAME ORDER BY outstanding DESC, reached_at) = 1
"""

CRASH_SUBTOTALS_SQL = f"""
SELECT CNTY_NAME, year, CRASH_SEV_ID, grouping(CNTY_NAME) = 1 AS all_counties, grouping(year) = 1 AS all_years,
       grouping(CRASH_SEV_ID) = 1 AS all_severities, count(*) AS crashes
FROM (SELECT CNTY_NAME, CAST(year(timezone('UTC', CRASH_TS)) AS INTEGER) AS year, CRASH_SEV_ID FROM {_CURRENT_SQL} c) t
GROUP BY CUBE (CNTY_NAME, year, CRASH_SEV_ID)
"""
