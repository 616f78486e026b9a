"""Where crashes happen: map cells with more crashes than chance explains, and
crashes that follow another one closely in time and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 32
HOT_Z_SCORE = 1.96
EARTH_KM = 6371.0
REACH_KM = 5.0
REACH_HOURS = 2
#: Cells for meeting nearby crashes.  Several times the reach, so that the
#: reach of most crashes touches few of them.
CUBE_KM = 20.0
SLOT_HOURS = 4
MICROS_PER_HOUR = 3_600_000_000


def _located(crashes: DataFrame) -> DataFrame:
    """(CRASH_ID, ts, lat, lon) of each crash's current report, if it has valid coordinates."""
    version = F.col("RPT_VERSION_NBR")
    current = crashes.groupBy("CRASH_ID").agg(
        F.max_by(F.unix_micros("CRASH_TS"), version).alias("ts"),
        F.max_by("LATITUDE", version).alias("lat"),
        F.max_by("LONGITUDE", version).alias("lon"),
    )
    return current.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def crash_hotspots(crashes: DataFrame) -> DataFrame:
    """Per map cell of 1/32 degree with a crash: its crashes, those of its
    area (itself and its existing neighbours), the Getis-Ord Gi* z-score of
    the area and whether that marks it as hot.

    Every cell hands its count to the nine cells around it, so the areas take
    one more shuffle of counts and no join.
    """

    def cell(degrees: str) -> Column:
        return F.floor(F.col(degrees) * CELLS_PER_DEGREE)

    cells = _located(crashes).groupBy(cell("lat").alias("lat_cell"), cell("lon").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("n")
    )
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    areas = (
        cells.withColumn("step", F.explode(steps))
        .groupBy((F.col("lat_cell") + F.col("step.a")).alias("lat_cell"), (F.col("lon_cell") + F.col("step.b")).alias("lon_cell"))
        .agg(
            F.max(F.when((F.col("step.a") == 0) & (F.col("step.b") == 0), F.col("n"))).alias("crashes"),
            F.sum("n").alias("area_crashes"),
            F.count(F.lit(1)).cast("double").alias("k"),
        )
        .where("crashes IS NOT NULL")
    )
    total, squares = F.sum("n").cast("decimal(38,0)"), F.sum(F.col("n").cast("decimal(19,0)") * F.col("n"))
    # Whole numbers keep the deviation of equal counts at exactly 0.
    deviation = F.sqrt((F.count(F.lit(1)) * squares.cast("decimal(38,0)") - total * total).cast("double"))
    state = cells.agg(F.struct(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("n").alias("mean"),
        (deviation / F.count(F.lit(1))).alias("deviation"),
    )).scalar()
    n, k = F.col("state.n"), F.col("k")
    spread = F.col("state.deviation") * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    scored = areas.withColumn("state", state).withColumn(
        "z_score", F.try_divide(F.col("area_crashes") - k * F.col("state.mean"), spread)
    )
    return scored.select(
        "lat_cell", "lon_cell", "crashes", "area_crashes", "z_score",
        F.coalesce(F.col("z_score") > HOT_Z_SCORE, F.lit(False)).alias("hot"),
    )


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance by the haversine formula."""
    half_lat, half_lon = (F.radians(F.col(b) - F.col(a)) / 2 for a, b in ((lat1, lat2), (lon1, lon2)))
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def secondary_crashes(crashes: DataFrame) -> DataFrame:
    """Crashes at most 2 hours after and 5 km from another one, with the
    earliest such crash, the time and distance to it, and how many there are.

    Crashes meet in cubes of space and slots of time: a later crash looks only
    into its own, and an earlier one stands in each that its reach touches.
    Positions as points in space make the cubes fit at the poles and across
    the 180th meridian alike.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = _located(crashes).withColumns({
        "x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat),
    })
    slot, reach = SLOT_HOURS * MICROS_PER_HOUR, REACH_HOURS * MICROS_PER_HOUR
    later = placed.select(
        "CRASH_ID", "ts", "lat", "lon", F.floor(F.col("ts") / slot).alias("slot"),
        *[F.floor(F.col(c) / CUBE_KM).alias(f"c{c}") for c in "xyz"],
    )
    earlier = placed.select(
        F.col("CRASH_ID").alias("e_id"), F.col("ts").alias("e_ts"), F.col("lat").alias("e_lat"), F.col("lon").alias("e_lon"),
        "x", "y", "z", F.explode(F.sequence(F.floor(F.col("ts") / slot), F.floor((F.col("ts") + reach) / slot))).alias("slot"),
    )
    margin = REACH_KM + 0.001
    for c in "xyz":
        touched = F.sequence(F.floor((F.col(c) - margin) / CUBE_KM), F.floor((F.col(c) + margin) / CUBE_KM))
        earlier = earlier.withColumn(f"c{c}", F.explode(touched)).drop(c)
    near = later.join(earlier, ["slot", "cx", "cy", "cz"]).where(
        (F.col("e_ts") < F.col("ts")) & (F.col("ts") - F.col("e_ts") <= reach)
    ).withColumn("km", _distance_km("e_lat", "e_lon", "lat", "lon")).where(F.col("km") <= REACH_KM)
    found = near.groupBy("CRASH_ID", "ts").agg(
        F.min(F.struct("e_ts", "e_id", "km")).alias("first"), F.count(F.lit(1)).alias("earlier_crashes")
    )
    return found.select(
        "CRASH_ID", F.col("first.e_id").alias("first_crash_id"),
        ((F.col("ts") - F.col("first.e_ts")) / 60e6).alias("minutes_after"),
        F.col("first.km").alias("distance_km"), "earlier_crashes",
    )


_LOCATED_SQL = """(SELECT * FROM (SELECT * FROM crashes
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION_NBR DESC) = 1) q
  WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180)"""

CRASH_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(LATITUDE * 32) AS BIGINT) AS lat_cell, CAST(floor(LONGITUDE * 32) AS BIGINT) AS lon_cell,
                  count(*) AS crashes FROM {_LOCATED_SQL} l GROUP BY ALL),
s AS (SELECT count(*)::DOUBLE AS n, avg(crashes) AS m, stddev_pop(crashes) AS sd FROM c),
a AS (SELECT c.lat_cell, c.lon_cell, any_value(c.crashes) AS crashes, CAST(sum(o.crashes) AS BIGINT) AS area_crashes, count(*) AS k
      FROM c JOIN c o ON abs(c.lat_cell - o.lat_cell) <= 1 AND abs(c.lon_cell - o.lon_cell) <= 1 GROUP BY 1, 2),
z AS (SELECT a.*, CASE WHEN n > 1 THEN (area_crashes - k * m) / nullif(sd * sqrt((n * k - k * k) / (n - 1)), 0) END AS z_score FROM a, s)
SELECT lat_cell, lon_cell, crashes, area_crashes, z_score, coalesce(z_score > 1.96, false) AS hot FROM z
"""

SECONDARY_CRASHES_SQL = f"""
WITH l AS {_LOCATED_SQL},
p AS (SELECT b.CRASH_ID, a.CRASH_ID AS first_crash_id, a.CRASH_TS AS first_ts,
        (epoch_us(b.CRASH_TS) - epoch_us(a.CRASH_TS)) / 6e7 AS minutes_after,
        2 * 6371 * asin(sqrt(sin(radians(b.LATITUDE - a.LATITUDE) / 2) ** 2
          + cos(radians(a.LATITUDE)) * cos(radians(b.LATITUDE)) * sin(radians(b.LONGITUDE - a.LONGITUDE) / 2) ** 2)) AS distance_km
      FROM l a JOIN l b ON a.CRASH_TS < b.CRASH_TS AND b.CRASH_TS <= a.CRASH_TS + INTERVAL 2 HOURS)
SELECT CRASH_ID, first_crash_id, minutes_after, distance_km, count(*) OVER (PARTITION BY CRASH_ID) AS earlier_crashes
FROM p WHERE distance_km <= 5 QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY first_ts, first_crash_id) = 1
"""
