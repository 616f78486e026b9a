"""Unit, person, charge, quality and timeline analyses against SQL of the expected results
on the regular and the odd test tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from conftest import assert_same_rows, duck

from crashlens import jobs
from crashlens.plans import arrival, charges, narratives, people, places, quality, timeline, vehicles
from crashlens.sources.tables import CRASHES_SCHEMA

CASES = [
    (jobs.crash_report_history, arrival.CRASH_REPORT_HISTORY_SQL),
    (jobs.report_lag_by_agency, arrival.REPORT_LAG_BY_AGENCY_SQL),
    (jobs.monthly_crash_nowcast, arrival.MONTHLY_CRASH_NOWCAST_SQL),
    (jobs.crash_hotspots, places.CRASH_HOTSPOTS_SQL),
    (jobs.secondary_crashes, places.SECONDARY_CRASHES_SQL),
    (jobs.person_public_release, people.PERSON_PUBLIC_RELEASE_SQL),
    (jobs.dedup_units, vehicles.DEDUP_UNITS_SQL),
    (jobs.charges_per_charged_person, people.CHARGES_PER_CHARGED_PERSON_SQL),
    (jobs.county_fatal_share_by_year, timeline.COUNTY_FATAL_SHARE_BY_YEAR_SQL),
    (jobs.dedup_charges, charges.DEDUP_CHARGES_SQL),
    (jobs.units_per_make, vehicles.UNITS_PER_MAKE_SQL),
    (jobs.units_per_style_colour, vehicles.UNITS_PER_STYLE_COLOUR_SQL),
    (jobs.casualties_per_make, vehicles.CASUALTIES_PER_MAKE_SQL),
    (jobs.make_count_row_numbers, vehicles.MAKE_COUNT_ROW_NUMBERS_SQL),
    (jobs.colour_rank_within_style, vehicles.COLOUR_RANK_WITHIN_STYLE_SQL),
    (jobs.damage_levels, vehicles.DAMAGE_LEVELS_SQL),
    (jobs.fatality_by_body_style, vehicles.FATALITY_BY_BODY_STYLE_SQL),
    (jobs.fatality_by_contributing_factor, vehicles.FATALITY_BY_CONTRIBUTING_FACTOR_SQL),
    (jobs.repeat_vehicle_vins, vehicles.REPEAT_VEHICLE_VINS_SQL),
    (jobs.units_per_crash_histogram, vehicles.UNITS_PER_CRASH_HISTOGRAM_SQL),
    (jobs.conflicting_unit_keys, vehicles.CONFLICTING_UNIT_KEYS_SQL),
    (jobs.zip_count_ranks, people.ZIP_COUNT_RANKS_SQL),
    (jobs.alcohol_positive_by_age_band, people.ALCOHOL_POSITIVE_BY_AGE_BAND_SQL),
    (jobs.helmet_use_motorcycle_deaths, people.HELMET_USE_MOTORCYCLE_DEATHS_SQL),
    (jobs.unit_person_matches, people.UNIT_PERSON_MATCHES_SQL),
    (jobs.uninsured_units, charges.UNINSURED_UNITS_SQL),
    (jobs.uninsured_share_by_make, charges.UNINSURED_SHARE_BY_MAKE_SQL),
    (jobs.speeding_charges_by_plate_state, charges.SPEEDING_CHARGES_BY_PLATE_STATE_SQL),
    (jobs.charge_text_counts, charges.CHARGE_TEXT_COUNTS_SQL),
    (jobs.units_without_damage_record, charges.UNITS_WITHOUT_DAMAGE_RECORD_SQL),
    (jobs.damaged_crash_keys, charges.DAMAGED_CRASH_KEYS_SQL),
    (jobs.damaged_property_kinds, charges.DAMAGED_PROPERTY_KINDS_SQL),
    (jobs.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (jobs.duplicate_row_groups, quality.DUPLICATE_ROW_GROUPS_SQL),
    (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    (jobs.orphan_records, quality.ORPHAN_RECORDS_SQL),
    (jobs.numeric_count_parsing, quality.NUMERIC_COUNT_PARSING_SQL),
    (jobs.crash_summary, quality.CRASH_SUMMARY_SQL),
    (jobs.latest_crash_reports, timeline.LATEST_CRASH_REPORTS_SQL),
    (jobs.crash_enriched_units, timeline.CRASH_ENRICHED_UNITS_SQL),
    (jobs.monthly_fatality_trend, timeline.MONTHLY_FATALITY_TREND_SQL),
    (jobs.fatal_crashes_by_county, timeline.FATAL_CRASHES_BY_COUNTY_SQL),
    (jobs.daily_crash_counts, timeline.DAILY_CRASH_COUNTS_SQL),
    (jobs.crash_hour_of_week, timeline.CRASH_HOUR_OF_WEEK_SQL),
    (jobs.report_lag_by_severity, timeline.REPORT_LAG_BY_SEVERITY_SQL),
    (jobs.killed_share_by_age_band, people.KILLED_SHARE_BY_AGE_BAND_SQL),
    (jobs.contributing_factor_by_severity, timeline.CONTRIBUTING_FACTOR_BY_SEVERITY_SQL),
    (jobs.unlicensed_drivers_by_county, timeline.UNLICENSED_DRIVERS_BY_COUNTY_SQL),
    (jobs.severity_amendments, timeline.SEVERITY_AMENDMENTS_SQL),
    (jobs.pedestrian_deaths_by_county, timeline.PEDESTRIAN_DEATHS_BY_COUNTY_SQL),
    (jobs.county_severity_matrix, timeline.COUNTY_SEVERITY_MATRIX_SQL),
    (jobs.narrative_keyword_counts, narratives.NARRATIVE_KEYWORD_COUNTS_SQL),
    (jobs.speeding_persons_by_age_band, people.SPEEDING_PERSONS_BY_AGE_BAND_SQL),
    (jobs.geocoded_share_by_county, timeline.GEOCODED_SHARE_BY_COUNTY_SQL),
    (jobs.narrative_term_monthly_trend, narratives.NARRATIVE_TERM_MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analysis_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_required_columns_all_present(spark, sf001):
    rows = jobs.validate_required_columns(spark, sf001).collect()
    assert len(rows) == 23
    assert all(r.present for r in rows)


def test_speeding_persons_by_age_band_on_odd_rows(spark):
    """Made-up persons and charges: copies of a person count twice, copies of
    a charge once, null key parts match nothing, and 'speeding' matches in
    any case."""
    persons = spark.createDataFrame(
        [
            ("1", "1", "1", "30"),
            ("1", "1", "1", "30"),
            ("1", "2", "1", "70"),
            ("2", None, "1", "19"),
            ("3", "1", None, "abc"),
        ],
        "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, PRSN_AGE string",
    )
    charges = spark.createDataFrame(
        [
            ("1", "1", "1", "Speeding", "A"),
            ("1", "1", "1", "Speeding", "A"),
            ("1", "1", "1", "UNSAFE SPEED", None),
            ("1", "2", "1", "NO INSURANCE", "B"),
            ("2", None, "1", "SPEEDING", "C"),
            ("3", "1", None, "SPEEDING", "D"),
        ],
        "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, CHARGE string, CITATION_NBR string",
    )
    got = {
        r.age_band: (r.persons, r.charged_persons, r.speed_charges)
        for r in people.speeding_persons_by_age_band(persons, charges).collect()
    }
    assert got == {"21-34": (2, 2, 4), "65 and over": (1, 0, 0), "under 21": (1, 0, 0), "unknown": (1, 0, 0)}


def test_conflicting_unit_keys_on_odd_rows(spark):
    """Made-up units: copies don't conflict, a null beside a value does, and
    values that swap columns with a null are seen."""
    units = spark.createDataFrame(
        [
            ("1", "1", "RED", None), ("1", "1", "RED", None),
            ("1", "2", "RED", None), ("1", "2", None, "RED"),
            ("2", "1", "RED", "FORD"), ("2", "1", "BLU", "FORD"), ("2", "1", "BLU", "FORD"),
            ("3", None, "RED", None), ("3", None, "BLU", None),
        ],
        "CRASH_ID string, UNIT_NBR string, VEH_COLOR_ID string, VEH_MAKE_ID string",
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in vehicles.conflicting_unit_keys(units).collect()}
    assert got == {("1", "2"): (2, ["VEH_COLOR_ID", "VEH_MAKE_ID"]), ("2", "1"): (2, ["VEH_COLOR_ID"])}


def test_charge_association_rules_by_counting_sets(spark, sf0001):
    """Every frequent set, counted one by one, gives one rule per member."""
    table = spark.read.parquet(f"{sf0001}/charges.parquet")
    units = {}
    for crash, unit, charge in table.select("CRASH_ID", "UNIT_NBR", "CHARGE").collect():
        if unit is not None and charge is not None:
            units.setdefault((crash, unit), set()).add(" ".join(charge.upper().split()))
    counts = Counter(
        subset for found in units.values() for size in range(1, len(found) + 1) for subset in combinations(sorted(found), size)
    )
    want = {}
    for subset, n in counts.items():
        if len(subset) > 1 and n * 1000 >= 2 * len(units):
            for consequent in subset:
                antecedent = tuple(c for c in subset if c != consequent)
                confidence = n / counts[antecedent]
                want[antecedent, consequent] = (n, confidence, confidence * len(units) / counts[consequent,])
    rules = charges.charge_association_rules(table).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.units, r.confidence, r.lift) for r in rules}
    assert len(got) == len(rules) and got.keys() == want.keys()
    assert all(got[rule] == pytest.approx(want[rule]) for rule in want)


def test_places_at_poles_and_the_180th_meridian(spark):
    """Made-up crashes on both sides of the 180th meridian and around a pole are near each other."""
    spots = [("1", 0, 10.0, 179.99), ("2", 60, 10.0, -179.99), ("3", 120, 10.0, -179.99), ("4", 121, 10.0, -179.99),
             ("5", 0, 89.99, 0.0), ("6", 30, 89.99, 180.0), ("7", 30, 0.0, None), ("8", 31, float("nan"), 0.0)]
    noon = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(c, 1, noon + dt.timedelta(minutes=m), noon, None, None, "FATAL", lat, lon, None) for c, m, lat, lon in spots]
    crashes = spark.createDataFrame(rows, CRASHES_SCHEMA)
    got = {r[0]: (r[1], r[2], r[4]) for r in places.secondary_crashes(crashes).collect()}
    assert got == {"2": ("1", 60, 1), "3": ("1", 120, 2), "4": ("2", 61, 2), "6": ("5", 30, 1)}
    alone = places.crash_hotspots(crashes.limit(1)).collect()
    assert [(r.crashes, r.area_crashes, r.z_score, r.hot) for r in alone] == [(1, 1, None, False)]
