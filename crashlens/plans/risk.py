"""How likely a death in a unit is, learned from past crashes.

Deaths are rare, and what tells of them are a few properties with few values
each.  So the units learned from, however many, are first counted by their
combination of properties, and the model is fitted to these counts.  A logistic
model with an intercept expects as many deaths as there were, so its risks add
up to numbers of people and not merely rank units.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import clean_upper, first_number, read_number, upper_contains
from crashlens.operators.joins import UNIT_KEY
from crashlens.operators.skew import join_to_keyed
from crashlens.plans.timeline import latest_crash_reports
from crashlens.session import new_work_dir
from crashlens.sources.tables import saved

SCORED_FROM = "2025-07-01T00:00:00Z"
#: Properties of a unit, each with few values; see :func:`unit_properties`.
PROPERTIES = ("damage", "other_damage", "motorcycle", "kind", "speed", "wrong_way", "persons", "drunk", "bare_head", "old")
WORST_DAMAGE = 7
FEATURES = 1 << 12


def _damage(column: str) -> Column:
    """The level of damage, 0 for none or no statement, never above the worst."""
    return F.least(F.coalesce(first_number(column), F.lit(0)), F.lit(WORST_DAMAGE))


def _any(condition: Column) -> Column:
    return F.coalesce(F.max(condition), F.lit(False))


def unit_properties(units: DataFrame, persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row per (CRASH_ID, UNIT_NBR) of ``units`` whose crash has a report: when it
    happened, whether anybody was killed, and :data:`PROPERTIES`.

    Of a unit's differing rows the worst counts.  Columns that tell of deaths or
    injuries enter ``killed`` alone.  The rows of one crash id may be a large part of
    all: they are counted per unit before they meet anything else.
    """
    when = latest_crash_reports(crashes.select("CRASH_ID", "RPT_VERSION_NBR", "CRASH_TS"), with_versions=False)

    def per_unit(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*UNIT_KEY).agg(
            _any(read_number("DEATH_CNT") >= 1).alias("killed"),
            F.max(_damage("VEH_DMAG_SCL_1_ID")).alias("damage"),
            F.max(_damage("VEH_DMAG_SCL_2_ID")).alias("other_damage"),
            _any(upper_contains("VEH_BODY_STYL_ID", "MOTORCYCLE")).alias("motorcycle"),
            F.max(clean_upper("UNIT_DESC_ID")).alias("kind"),
            _any(upper_contains("CONTRIB_FACTR_1_ID", "SPEED")).alias("speed"),
            _any(upper_contains("CONTRIB_FACTR_1_ID", "WRONG")).alias("wrong_way"),
        )

    dated = join_to_keyed(
        units.where(F.col("UNIT_NBR").isNotNull()), when.drop("RPT_VERSION_NBR"), ["CRASH_ID"], prepare=per_unit
    )
    on_board = persons.where(F.col("UNIT_NBR").isNotNull()).groupBy(*UNIT_KEY).agg(
        F.least(F.count(F.lit(1)), F.lit(3)).alias("persons"),
        _any(clean_upper("PRSN_ALC_RSLT_ID") == "POSITIVE").alias("drunk"),
        _any(clean_upper("PRSN_HELMET_ID") == "NOT WORN").alias("bare_head"),
        _any(read_number("PRSN_AGE") >= 65).alias("old"),
    )
    return dated.join(on_board, list(UNIT_KEY), "left")


def _with_features(properties: DataFrame) -> DataFrame:
    """Every property's value is a feature of its own; so is one that is missing."""
    named = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("none"))) for name in PROPERTIES]
    return HashingTF(inputCol="values", outputCol="features", numFeatures=FEATURES, binary=True).transform(
        properties.withColumn("values", F.array(*named))
    )


def learn_death_risk(properties: DataFrame) -> LogisticRegressionModel | float:
    """A model of ``killed``; where nobody or everybody was killed, or there are no
    units at all, just that share (0 without units)."""
    counted = properties.groupBy("killed", *PROPERTIES).agg(F.count(F.lit(1)).cast("double").alias("units"))
    # One row per combination of properties, read in every step of the fit.
    counted = _with_features(counted).withColumn("label", F.col("killed").cast("double")).coalesce(8).cache()
    units, killed = counted.agg(F.sum("units"), F.sum(F.col("units") * F.col("label"))).first()
    if not killed or killed == units:
        model = 1.0 if killed else 0.0
    else:
        # A little regularisation, the same for any number of units.
        fit = LogisticRegression(weightCol="units", regParam=1.0 / units, standardization=False, maxIter=30)
        model = fit.fit(counted)
    counted.unpersist()
    return model


def unit_death_risk(units: DataFrame, persons: DataFrame, crashes: DataFrame, scored_from: str = SCORED_FROM) -> DataFrame:
    """(CRASH_ID, UNIT_NBR, killed, risk) of every unit in a crash from ``scored_from``
    on.  Units in earlier crashes, all of them, are what the risk is learned from."""
    spark = units.sparkSession
    # Written once: the model learns from one part, and the other is scored.
    properties = saved(spark, unit_properties(units, persons, crashes), new_work_dir(spark, "unit-properties"))
    later = F.col("CRASH_TS") >= F.lit(scored_from).cast("timestamp")
    model = learn_death_risk(properties.where(~later))
    scored = properties.where(later)
    if isinstance(model, float):
        return scored.select(*UNIT_KEY, "killed", F.lit(model).alias("risk"))
    return model.transform(_with_features(scored)).select(
        *UNIT_KEY, "killed", vector_to_array("probability")[1].alias("risk")
    )


#: The scored units and whether anybody in them was killed, without the risk.
SCORED_UNITS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, max(coalesce(TRY_CAST(trim(DEATH_CNT) AS DECIMAL(38,9)), 0)) >= 1 AS killed
FROM units JOIN (SELECT CRASH_ID FROM crashes GROUP BY CRASH_ID
                 HAVING arg_max(CRASH_TS, RPT_VERSION_NBR) >= TIMESTAMPTZ '{SCORED_FROM}') later USING (CRASH_ID)
WHERE UNIT_NBR IS NOT NULL GROUP BY CRASH_ID, UNIT_NBR
"""
