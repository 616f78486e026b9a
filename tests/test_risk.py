"""The risk of a death per unit: who is scored, and how good the scores are."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import risk
from crashlens.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return jobs.unit_death_risk(spark, sf001).cache()


def test_every_later_unit_is_scored_once(scored, sf001):
    assert_same_rows(scored.drop("risk"), duck(sf001), risk.SCORED_UNITS_SQL)
    assert scored.where("risk IS NULL OR risk < 0 OR risk > 1").count() == 0


def test_killed_units_rank_higher(scored):
    rows = [(r.risk, r.killed) for r in scored.collect()]
    killed, others = ([value for value, dead in rows if dead == which] for which in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in killed for b in others)
    assert pairs >= 0.8 * len(killed) * len(others)


def test_risks_learned_add_up_to_the_deaths_learned_from(spark, sf001):
    properties = risk.unit_properties(*(read_table(spark, sf001, t) for t in ("units", "persons", "crashes"))).cache()
    model = risk.learn_death_risk(properties)
    expected = model.transform(risk._with_features(properties)).select(F.sum(vector_to_array("probability")[1]))
    assert expected.first()[0] == pytest.approx(properties.where("killed").count(), rel=0.02)


def test_later_crashes_do_not_sway_earlier_lessons(spark, odd):
    """Scores stay when later units suddenly are all deadly."""
    units, persons, crashes = (read_table(spark, odd, t) for t in ("units", "persons", "crashes"))
    later = crashes.groupBy("CRASH_ID").agg(F.max_by("CRASH_TS", "RPT_VERSION_NBR").alias("at")).where(
        F.col("at") >= F.lit(risk.SCORED_FROM).cast("timestamp")
    )
    deadly = units.join(later.select("CRASH_ID", F.lit("1").alias("dead")), "CRASH_ID", "left").withColumn(
        "DEATH_CNT", F.coalesce("dead", "DEATH_CNT")
    ).drop("dead")
    before, after = (risk.unit_death_risk(u, persons, crashes) for u in (units, deadly))
    assert after.where("NOT killed").count() == 0
    close = before.join(after, ["CRASH_ID", "UNIT_NBR"]).where(F.abs(before.risk - after.risk) < 1e-6)
    assert close.count() == before.count()


def test_nothing_to_learn_from(spark, sf0001):
    units, persons, crashes = (read_table(spark, sf0001, t) for t in ("units", "persons", "crashes"))
    unhurt = units.withColumn("DEATH_CNT", F.lit("0"))
    assert {r.risk for r in risk.unit_death_risk(unhurt, persons, crashes).collect()} == {0.0}
    assert risk.unit_death_risk(units.limit(0), persons.limit(0), crashes.limit(0)).count() == 0
