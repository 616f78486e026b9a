"""Approximate answers in one bounded-memory pass.

These trade a stated error for memory that does not grow with the data:
sketches are built per partition and merged, so no task ever holds more
than one sketch per group.

* distinct crashes per make: HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation.
* top alcohol ZIPs: a frequent-items sketch (``approx_top_k``) tracking up to
  10,000 items, whose per-item error is about 3.5 / 16,384 of the rows.
* report-lag quantiles: ``percentile_approx`` with accuracy 10,000, i.e. a
  rank error of about 1/10,000, returning observed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k
from crashlens.plans.timeline import first_reports, lag_hours

DISTINCT_RSD = 0.01
TOP_ITEMS_TRACKED = 10_000
QUANTILE_ACCURACY = 10_000


def approx_distinct_crashes_per_make(units: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct crash ids per make (null a make of its own); copies
    do not change a distinct count, so units are used as they are."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("bigint").alias("crashes_estimate")
    )


def approx_top_alcohol_zips(
    persons: DataFrame, k: int = 5, tracked: int = TOP_ITEMS_TRACKED
) -> DataFrame:
    """Estimated top ``k`` driver ZIPs by positive alcohol tests, from one
    mergeable frequent-items sketch over the qualifying rows."""
    positive = persons.where(
        (F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull()
    )
    sketch = positive.agg(
        F.expr(f"approx_top_k(DRVR_ZIP, {int(k)}, {int(tracked)})").alias("_top")
    )
    items = sketch.select(F.inline("_top")).select(
        F.col("item").alias("DRVR_ZIP"), F.col("count").cast("bigint").alias("metric_estimate")
    )
    return top_k(items, [F.col("metric_estimate").desc(), F.col("DRVR_ZIP").asc()], k).select(
        "DRVR_ZIP", "metric_estimate", "pos"
    )


def approx_report_lag_quantiles(crashes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile lag (hours) of first
    reports per severity; every value returned is an observed lag."""
    lagged = first_reports(crashes).withColumn("_lag", lag_hours())
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    return lagged.groupBy("CRASH_SEV_ID").agg(q.alias("_q")).select(
        "CRASH_SEV_ID",
        F.col("_q")[0].alias("p50_lag_hours"),
        F.col("_q")[1].alias("p90_lag_hours"),
        F.col("_q")[2].alias("p99_lag_hours"),
    )
