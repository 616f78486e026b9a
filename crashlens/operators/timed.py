"""Matching and counting events along time, per key.

Both operators need the events of a key in order, and a single key may hold a
large part of all.  So each key's time is cut into slots.  Tasks work through a
slot each, and a much smaller table, one row per key and slot, carries over what
a slot needs from those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_HOURS = 6
MICROS_PER_HOUR = 3_600_000_000
_EARLIER = (Window.unboundedPreceding, -1)


def _slot(micros: str, hours: int) -> Column:
    return F.floor(F.col(micros) / (hours * MICROS_PER_HOUR)).alias("_slot")


def latest_earlier(
    rows: DataFrame, events: DataFrame, by: str, at: str, value: str, name: str, slot_hours: int = SLOT_HOURS
) -> DataFrame:
    """``rows`` with ``name``, a struct (at, value) of the latest of ``events`` with the
    same ``by`` and an earlier time ``at``; null if there is none.

    Of events at one instant the smallest ``value`` counts.  Events at a row's own
    instant aren't earlier.  A null key or time matches nothing.
    """
    matchable = F.col(by).isNotNull() & F.col(at).isNotNull()
    event = F.struct(F.col("_at").alias("at"), F.min(value).alias("value"))
    own = F.struct(*[F.col(column) for column in rows.columns])
    instants = events.where(matchable).groupBy(F.col(by).alias("_by"), F.unix_micros(at).alias("_at")).agg(event.alias("_event"))
    asking = rows.where(matchable).select(F.col(by).alias("_by"), F.unix_micros(at).alias("_at"), own.alias("_row"))
    line = instants.unionByName(asking, allowMissingColumns=True).withColumn("_slot", _slot("_at", slot_hours))

    within = Window.partitionBy("_by", "_slot").orderBy("_at").rangeBetween(*_EARLIER)
    across = Window.partitionBy("_by").orderBy("_slot").rowsBetween(*_EARLIER)
    carried = line.groupBy("_by", "_slot").agg(F.max("_event").alias("_event")).select(
        "_by", "_slot", F.last("_event", ignorenulls=True).over(across).alias("_carried")
    )
    found = line.withColumn("_near", F.last("_event", ignorenulls=True).over(within)).where("_row IS NOT NULL")
    best = F.coalesce("_near", "_carried")
    matched = found.join(carried, ["_by", "_slot"]).select(
        "_row.*", F.when(best.isNotNull(), F.struct(F.timestamp_micros(best["at"]).alias("at"), best["value"].alias("value"))).alias(name)
    )
    return matched.unionByName(rows.where(~matchable), allowMissingColumns=True)


def most_at_once(spans: DataFrame, key: str, start: str, end: str, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """(key, most, reached_at): the largest number of a key's ``spans`` that hold one
    instant, and the earliest such instant.

    A span holds its start but not its end.  Spans that end before or as they start, or
    lack either time, hold nothing; keys without others are left out.  Null is a key.
    """
    change = F.array(*[
        F.struct(F.unix_micros(time).alias("_at"), F.lit(by).alias("change")) for time, by in ((start, 1), (end, -1))
    ])
    changes = spans.where(F.col(start) < F.col(end)).select(key, F.inline(change))
    changes = changes.groupBy(key, _slot("_at", slot_hours), "_at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(key, "_slot").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("open", F.sum("change").over(so_far))
    # The largest, and of equal ones the earliest.
    slots = running.groupBy(key, "_slot").agg(
        F.sum("change").alias("change"), F.max(F.struct("open", (-F.col("_at")).alias("before"))).alias("peak")
    )
    carried = F.coalesce(F.sum("change").over(Window.partitionBy(key).orderBy("_slot").rowsBetween(*_EARLIER)), F.lit(0))
    peaks = slots.select(key, F.struct((carried + F.col("peak.open")).alias("open"), "peak.before").alias("peak"))
    return peaks.groupBy(key).agg(F.max("peak").alias("peak")).select(
        key, F.col("peak.open").alias("most"), F.timestamp_micros(-F.col("peak.before")).alias("reached_at")
    )
