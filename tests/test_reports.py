"""The eight reports and their top lists against SQL of the expected results on the test
tables, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from crashlens import jobs
from crashlens.plans import reports

CASES = [
    (jobs.male_fatality_crashes, reports.MALE_FATALITY_CRASHES_SQL),
    (jobs.two_wheeler_units, reports.TWO_WHEELER_UNITS_SQL),
    (jobs.top_female_licence_state, reports.TOP_FEMALE_LICENCE_STATE_SQL),
    (jobs.casualty_makes_5_to_15, reports.CASUALTY_MAKES_5_TO_15_SQL),
    (jobs.top_ethnicity_by_body_style, reports.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (jobs.top_alcohol_zips, reports.TOP_ALCOHOL_ZIPS_SQL),
    (jobs.severe_insured_crashes, reports.SEVERE_INSURED_CRASHES_SQL),
    (jobs.top_speeding_makes, reports.TOP_SPEEDING_MAKES_SQL),
    (jobs.top_colours, reports.TOP_COLOURS_SQL),
    (jobs.top_plate_states, reports.TOP_PLATE_STATES_SQL),
    (jobs.speeding_makes_by_plate_state, reports.SPEEDING_MAKES_BY_PLATE_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flagged_plate_states_add_up_to_report_8(spark, request, which):
    """Summed over the top plate states, the per-state measure equals report
    8's measure for every make (not only its top five)."""
    from pyspark.sql import functions as F

    from crashlens.sources.tables import read_table

    folder = request.getfixturevalue(which)
    persons, charges, units = (read_table(spark, folder, t) for t in ("persons", "charges", "units"))
    per_state = reports.speeding_makes_by_plate_state(persons, charges, units)
    summed = per_state.where("state_in_top").groupBy("VEH_MAKE_ID").agg(F.sum("metric").alias("metric"))
    every_make = reports.top_speeding_makes(persons, charges, units, k=100_000)
    assert sorted(map(tuple, summed.collect()), key=repr) == sorted(
        ((r.VEH_MAKE_ID, r.metric) for r in every_make.collect()), key=repr
    )
    assert per_state.where("NOT state_in_top").count() > 0
