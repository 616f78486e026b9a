"""A crash id holding a third of all unit, person and charge rows, with
broadcasts disabled and adaptive skew splitting forced, gives the same
answers as the expected-result SQL.  The hot rows are made up for the test
from the sf0.01 tables."""

from __future__ import annotations

import tempfile

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import charges, quality, reports, timeline, vehicles

HOT = "99999999"

CASES = [
    (jobs.crash_summary, quality.CRASH_SUMMARY_SQL),
    (jobs.orphan_records, quality.ORPHAN_RECORDS_SQL),
    (jobs.units_without_damage_record, charges.UNITS_WITHOUT_DAMAGE_RECORD_SQL),
    (jobs.monthly_fatality_trend, timeline.MONTHLY_FATALITY_TREND_SQL),
    (jobs.crash_enriched_units, timeline.CRASH_ENRICHED_UNITS_SQL),
    (jobs.severe_insured_crashes, reports.SEVERE_INSURED_CRASHES_SQL),
    (jobs.top_speeding_makes, reports.TOP_SPEEDING_MAKES_SQL),
    (jobs.top_ethnicity_by_body_style, reports.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (jobs.units_per_crash_histogram, vehicles.UNITS_PER_CRASH_HISTOGRAM_SQL),
    (jobs.repeat_vehicle_vins, vehicles.REPEAT_VEHICLE_VINS_SQL),
    (jobs.charge_text_counts, charges.CHARGE_TEXT_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def hot_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="hot-")
    for table in ("units", "persons", "charges", "damages", "crashes"):
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        if table in ("units", "persons", "charges"):
            idx = F.monotonically_increasing_id()
            df = df.withColumn("_i", idx)
            hot = F.col("_i") % 3 == 0
            df = df.withColumn("CRASH_ID", F.when(hot, F.lit(HOT)).otherwise(F.col("CRASH_ID")))
            df = df.withColumn("UNIT_NBR", F.when(hot, F.concat(F.lit("H"), (F.col("_i") % 5000).cast("string")))
                               .otherwise(F.col("UNIT_NBR"))).drop("_i")
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture()
def forced_skew_handling(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_crash_id(spark, hot_tables, forced_skew_handling, job, sql):
    assert_same_rows(job(spark, hot_tables), duck(hot_tables), sql)
