"""Ready-to-run jobs: each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  They check the columns a report names, deduplicate where the
report asks for it, and hand the tables to the library functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import components
from crashlens.plans import charges as charge_plans
from crashlens.plans import estimates, pipeline
from crashlens.plans import arrival, narratives, patterns, people, places, quality, reports, risk, timeline, vehicles
from crashlens.session import new_work_dir, work_root
from crashlens.sources import csv
from crashlens.sources.tables import ALL_TABLES, RECORD_TABLES, check_columns, read_table, read_tables, saved


def _table(spark: SparkSession, folder: str, name: str, check: bool = True, fmt: str = "parquet") -> DataFrame:
    df = read_table(spark, folder, name, fmt)
    return check_columns(df, name) if check and name != "crashes" else df


# The eight reports ---------------------------------------------------------
#
# Each writes its result as one CSV file to the folder ANALYTICS<number> and
# returns its rows.  ``fmt="csv"`` reads the CSV export instead of Parquet.

def _written(
    number: int, result: DataFrame, output_folder: str | None = None, write_mode: str | None = "overwrite"
) -> DataFrame:
    """Write a report's output columns under ``output_folder`` (a new work
    folder by default) in the given mode.  The few result rows are computed
    once and serve both the file and the returned table."""
    spark = result.sparkSession
    work_root(spark)
    output_folder = output_folder or new_work_dir(spark, "reports")
    result = result.checkpoint()
    columns = result.select(*reports.OUTPUT_COLUMNS[number])
    csv.write_single_csv(columns, f"{output_folder.rstrip('/')}/ANALYTICS{number}", write_mode)
    return result


def male_fatality_crashes(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Crashes in which a male person has a death count of exactly one."""
    return _written(1, reports.male_fatality_crashes(_table(spark, folder, "persons", fmt=fmt)), **output)


def two_wheeler_units(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Distinct unit rows whose body style names a motorcycle of any kind."""
    return _written(2, reports.two_wheeler_units(_table(spark, folder, "units", fmt=fmt)), **output)


def top_female_licence_state(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Licence state(s) with most female person rows, ties kept."""
    return _written(3, reports.top_female_licence_state(_table(spark, folder, "persons", fmt=fmt)), **output)


def casualty_makes_5_to_15(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Makes ranked 5th to 15th by deaths plus injuries over distinct units."""
    return _written(4, reports.casualty_makes_5_to_15(_table(spark, folder, "units", fmt=fmt)), **output)


def top_ethnicity_by_body_style(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Most frequent ethnic group(s) of primary persons per body style."""
    return _written(5, reports.top_ethnicity_by_body_style(
        _table(spark, folder, "units", fmt=fmt), _table(spark, folder, "persons", fmt=fmt)
    ), **output)


def top_alcohol_zips(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Five driver ZIPs with most positive alcohol tests."""
    return _written(6, reports.top_alcohol_zips(_table(spark, folder, "persons", fmt=fmt)), **output)


def severe_insured_crashes(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Crashes without property damage having an insured, badly damaged unit."""
    return _written(7, reports.severe_insured_crashes(
        _table(spark, folder, "charges", fmt=fmt), _table(spark, folder, "damages", fmt=fmt), _table(spark, folder, "units", fmt=fmt)
    ), **output)


def top_speeding_makes(spark: SparkSession, folder: str, fmt: str = "parquet", **output) -> DataFrame:
    """Five makes with most speed charges against licensed drivers, among units
    of the top 10 colours and top 25 plate states."""
    return _written(8, reports.top_speeding_makes(
        _table(spark, folder, "persons", fmt=fmt), _table(spark, folder, "charges", fmt=fmt), _table(spark, folder, "units", fmt=fmt)
    ), **output)


def top_colours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten colours with most distinct unit rows (the colour filter of report 8)."""
    return reports.top_colours(_table(spark, folder, "units"))


def top_plate_states(spark: SparkSession, folder: str) -> DataFrame:
    """25 plate states with most distinct unit rows (the state filter of report 8)."""
    return reports.top_plate_states(_table(spark, folder, "units"))


# Units ---------------------------------------------------------------------

def dedup_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units with exact copies removed."""
    return saved(spark, vehicles.dedup_units(read_table(spark, folder, "units")), new_work_dir(spark, "units"))


def dedup_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges with exact copies removed."""
    return saved(spark, charge_plans.dedup_charges(read_table(spark, folder, "charges")),
                 new_work_dir(spark, "charges"))


def units_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit rows per make."""
    return vehicles.units_per_make(read_table(spark, folder, "units"))


def units_per_style_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit rows per (body style, colour) combination."""
    return vehicles.units_per_style_colour(read_table(spark, folder, "units"))


def casualties_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths plus injuries per make, with the rows whose figures were readable."""
    return vehicles.casualties_per_make(read_table(spark, folder, "units"))


def make_count_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every make numbered from most to fewest distinct unit rows; ties are ordered by make (code-point
    order, null last), so numbers never repeat."""
    return vehicles.make_count_row_numbers(read_table(spark, folder, "units"))


def colour_rank_within_style(spark: SparkSession, folder: str) -> DataFrame:
    """Within each body style, colours ranked by distinct unit rows; ties share a rank and leave a gap
    after them."""
    return vehicles.colour_rank_within_style(read_table(spark, folder, "units"))


def damage_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit rows per damage level found in each damage-scale column (the first run of digits;
    null when there is none)."""
    return vehicles.damage_levels(read_table(spark, folder, "units"))


def fatality_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    """Per body style: distinct unit rows, rows with a death (truncated death count above 0), readable
    deaths in total and the share of rows with a death."""
    return vehicles.fatality_by_body_style(read_table(spark, folder, "units"))


def fatality_by_contributing_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per main contributing factor: distinct unit rows, rows whose death count (read as a decimal
    number) is above 0, and their share."""
    return vehicles.fatality_by_contributing_factor(read_table(spark, folder, "units"))


def repeat_vehicle_vins(spark: SparkSession, folder: str) -> DataFrame:
    """VINs found under two or more distinct crash ids, with their crash count and distinct unit rows.
    The distinct-crash count is planned as a partial aggregation on (VIN, CRASH_ID) first, so a VIN
    seen in many rows never gathers its raw rows in one task."""
    return vehicles.repeat_vehicle_vins(read_table(spark, folder, "units"))


def units_per_crash_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes by the number of distinct non-null unit numbers they hold."""
    return vehicles.units_per_crash_histogram(read_table(spark, folder, "units"))


def conflicting_unit_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Unit keys (crash id, unit number) that carry two or more distinct rows, with the sorted names of
    the columns whose values differ (null counting as a value).  Every test is a mergeable aggregate
    (min, max, counts), so a key with many variants is combined map-side before the shuffle."""
    return vehicles.conflicting_unit_keys(read_table(spark, folder, "units"))


# Persons -------------------------------------------------------------------

def zip_count_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver ZIP with positive alcohol tests, ranked by their number; ties share a rank (1 plus
    the number of ZIPs with a strictly higher count)."""
    return people.zip_count_ranks(read_table(spark, folder, "persons"))


def alcohol_positive_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Per age band: persons, those with a positive or negative alcohol result (trimmed, any case), the
    positives and the positive share of the tested."""
    return people.alcohol_positive_by_age_band(read_table(spark, folder, "persons"))


def helmet_use_motorcycle_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """For persons paired with motorcycle units (distinct unit rows whose upper-cased body style
    contains 'MOTORCYCLE'), pairs and killed pairs per recorded helmet use."""
    return people.helmet_use_motorcycle_deaths(
        read_table(spark, folder, "units"), read_table(spark, folder, "persons")
    )


def unit_person_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct unit rows match 0, 1, 2 ... person rows on (crash id, unit number); null keys
    match nothing."""
    return people.unit_person_matches(read_table(spark, folder, "units"), read_table(spark, folder, "persons"))


# Charges and damages -------------------------------------------------------

def uninsured_units(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit rows with at least one no-insurance charge on their key (text containing 'NO' and
    'INSURANCE'), with the number of such distinct charge rows."""
    return charge_plans.uninsured_units(read_table(spark, folder, "units"), read_table(spark, folder, "charges"))


def uninsured_share_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Per make: distinct unit rows, those with a no-insurance charge, and the share."""
    return charge_plans.uninsured_share_by_make(
        read_table(spark, folder, "units"), read_table(spark, folder, "charges")
    )


def speeding_charges_by_plate_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate state: unit-charge pairs whose charge mentions 'SPEED' in any case, and the distinct
    unit rows among them."""
    return charge_plans.speeding_charges_by_plate_state(
        read_table(spark, folder, "units"), read_table(spark, folder, "charges")
    )


def charge_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct charge rows per normalised text (upper-cased, white space trimmed and collapsed), with
    the distinct unit keys charged."""
    return charge_plans.charge_text_counts(read_table(spark, folder, "charges"))


def units_without_damage_record(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unit rows, and their crashes, for crashes with no damages row."""
    return charge_plans.units_without_damage_record(
        read_table(spark, folder, "units"), read_table(spark, folder, "damages")
    )


def damaged_crash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each crash id with property damage and its number of damages rows."""
    return charge_plans.damaged_crash_keys(read_table(spark, folder, "damages"))


def damaged_property_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Damages rows and distinct crashes per kind of property."""
    return charge_plans.damaged_property_kinds(read_table(spark, folder, "damages"))


# Data quality --------------------------------------------------------------

def _all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, ALL_TABLES)


def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record table and required column, with whether the table has a column of exactly
    that name.  Only schemas are read."""
    return quality.validate_required_columns(spark, read_tables(spark, folder, RECORD_TABLES))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows and distinct crash ids."""
    return quality.table_row_counts(_all(spark, folder))


def duplicate_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: distinct rows occurring more than once, surplus rows and the largest number of copies
    of one row."""
    return quality.duplicate_row_groups(_all(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: rows, nulls, distinct non-null values and the longest text (in characters;
    null for non-text columns)."""
    return quality.column_profile(_all(spark, folder))


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (copies included) that point at nothing, per check."""
    return quality.orphan_records(_all(spark, folder))


def numeric_count_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and numeric text column: nulls, unreadable values, readable values, readable values
    with a fraction, and the sum of readable values truncated toward zero (null when none is
    readable)."""
    return quality.numeric_count_parsing(read_tables(spark, folder, ("units", "persons")))


def crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crash id found in units, persons, charges or damages: rows in each table (units and
    charges as distinct rows), readable deaths over its distinct unit rows (null when none is
    readable) and motorcycle units."""
    summary = quality.crash_summary(read_tables(spark, folder, RECORD_TABLES))
    return saved(spark, summary, new_work_dir(spark, "crash-summary"), key="CRASH_ID")


# Crash reports over time ---------------------------------------------------

def latest_crash_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per crash id: its row with the highest version number, plus (optionally) the number of
    distinct version numbers seen."""
    latest = timeline.latest_crash_reports(read_table(spark, folder, "crashes"))
    return saved(spark, latest, new_work_dir(spark, "latest-reports"), key="CRASH_ID")


def crash_enriched_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct unit row with when, where and how severe its crash was, from the crash's current
    report (null when the crash has no report)."""
    enriched = timeline.crash_enriched_units(read_table(spark, folder, "units"), read_table(spark, folder, "crashes"))
    return saved(spark, enriched, new_work_dir(spark, "enriched-units"))


def monthly_fatality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of occurrence: crashes, fatal crashes (current severity 'FATAL') and deaths
    recorded on their distinct unit rows."""
    return timeline.monthly_fatality_trend(
        read_table(spark, folder, "crashes"), read_table(spark, folder, "units")
    )


def fatal_crashes_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Per county of the current report: crashes, fatal crashes and the share."""
    return timeline.fatal_crashes_by_county(read_table(spark, folder, "crashes"))


def daily_crash_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC calendar day of occurrence: crashes and fatal crashes."""
    return timeline.daily_crash_counts(read_table(spark, folder, "crashes"))


def crash_hour_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes and fatal crashes per UTC weekday (1 = Monday) and hour."""
    return timeline.crash_hour_of_week(read_table(spark, folder, "crashes"))


def report_lag_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reported severity of first reports: reports, mean and longest lag in hours, and reports
    arriving more than 720 hours after the crash."""
    return timeline.report_lag_by_severity(read_table(spark, folder, "crashes"))


# Estimates and linked crashes ----------------------------------------------

def approx_distinct_crashes_per_make(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crash ids per make (null a make of its own); copies do not change a distinct
    count, so units are used as they are."""
    return estimates.approx_distinct_crashes_per_make(read_table(spark, folder, "units"))


def approx_top_alcohol_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated top ``k`` driver ZIPs by positive alcohol tests, from one mergeable frequent-items
    sketch over the qualifying rows."""
    return estimates.approx_top_alcohol_zips(read_table(spark, folder, "persons"))


def approx_report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile lag (hours) of first reports per severity; every
    value returned is an observed lag."""
    return estimates.approx_report_lag_quantiles(read_table(spark, folder, "crashes"))


def vin_linked_crash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes linked, directly or through other crashes, by sharing a VIN."""
    work_root(spark)
    return components.vin_linked_crash_groups(read_table(spark, folder, "units"))


# Sources and sinks ---------------------------------------------------------

def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Units written as one CSV file into a new work folder and read back as text."""
    return csv.csv_round_trip(spark, read_table(spark, folder, "units"), new_work_dir(spark, "units-csv"))


def sink_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Damages written twice to one folder per save mode; rows held afterwards."""
    return csv.write_mode_outcomes(spark, read_table(spark, folder, "damages"), new_work_dir(spark, "write-modes"))


def run_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All eight reports over the Parquet tables in ``folder``, written to a new
    output folder under the shared work folder; rows written per report."""
    config = {
        "app_name": "crashlens",
        "source_data_path": folder,
        "output_data_path": new_work_dir(spark, "reports"),
        "write_mode": "overwrite",
        "source_format": "parquet",
    }
    return pipeline.run_reports(spark, config)


# Further analyses ------------------------------------------------------------

def killed_share_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Share of persons recorded as killed, by age band."""
    return people.killed_share_by_age_band(read_table(spark, folder, "persons"))


def contributing_factor_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Main contributing factors of distinct units ranked within each current crash severity."""
    return timeline.contributing_factor_by_severity(
        read_table(spark, folder, "units"), read_table(spark, folder, "crashes")
    )


def unlicensed_drivers_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Share of persons with an 'UNLICENSED' licence class, by county of the current report."""
    return timeline.unlicensed_drivers_by_county(
        read_table(spark, folder, "persons"), read_table(spark, folder, "crashes")
    )


def severity_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per (first reported severity, current severity)."""
    return timeline.severity_amendments(read_table(spark, folder, "crashes"))


def pedestrian_deaths_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Pedestrian person rows and pedestrians killed, by county of the current report."""
    return timeline.pedestrian_deaths_by_county(
        read_table(spark, folder, "persons"), read_table(spark, folder, "crashes")
    )


def county_severity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per county and current severity, with the severity mix per county."""
    return timeline.county_severity_matrix(read_table(spark, folder, "crashes"))


def narrative_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per current severity: crashes whose officer narrative names wet road, curve or intersection."""
    return narratives.narrative_keyword_counts(read_table(spark, folder, "crashes"))


def speeding_makes_by_plate_state(spark: SparkSession, folder: str) -> DataFrame:
    """The speeding-makes measure per plate state and make, among the top 10
    colours, with whether the state is in the top 25 and the make's rank there."""
    return reports.speeding_makes_by_plate_state(
        _table(spark, folder, "persons"), _table(spark, folder, "charges"), _table(spark, folder, "units")
    )


def speeding_persons_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Per age band: person rows, those with a speed charge on their person key, and the share."""
    return people.speeding_persons_by_age_band(_table(spark, folder, "persons"), _table(spark, folder, "charges"))


def geocoded_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Per county of the current report: reports with coordinates and their share."""
    return timeline.geocoded_share_by_county(read_table(spark, folder, "crashes"))


def narrative_term_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of occurrence: crashes whose officer narrative names wet road, curve or intersection."""
    return narratives.narrative_term_monthly_trend(read_table(spark, folder, "crashes"))


def charges_per_charged_person(spark: SparkSession, folder: str) -> DataFrame:
    """Charged persons per licence class and number of distinct charges."""
    return people.charges_per_charged_person(_table(spark, folder, "charges"), _table(spark, folder, "persons"))


def county_fatal_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fatal share of crashes per county and year, with its yearly change."""
    return timeline.county_fatal_share_by_year(_table(spark, folder, "crashes"))


def crash_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every report version with the period in which it was the valid one, written as a table."""
    history = arrival.crash_report_history(read_table(spark, folder, "crashes"))
    return saved(spark, history, new_work_dir(spark, "report-history"), key="CRASH_ID")


def report_lag_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    """How long first reports take to arrive, per agency that filed them."""
    return arrival.report_lag_by_agency(read_table(spark, folder, "crashes"), read_table(spark, folder, "filings"))


def monthly_crash_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes reported per month, and how many to expect once late reports are in."""
    return arrival.monthly_crash_nowcast(read_table(spark, folder, "crashes"))


def crash_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells whose area has more crashes than chance explains."""
    return places.crash_hotspots(read_table(spark, folder, "crashes"))


def secondary_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes that follow another one within 2 hours and 5 km."""
    return places.secondary_crashes(read_table(spark, folder, "crashes"))


def charge_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Charges that tend to be filed together against the same unit."""
    return charge_plans.charge_association_rules(_table(spark, folder, "charges"))


def person_public_release(spark: SparkSession, folder: str) -> DataFrame:
    """Person records in which nobody stands out by age, gender, ethnicity and area, written as a table."""
    released = people.person_public_release(_table(spark, folder, "persons"))
    return saved(spark, released, new_work_dir(spark, "public-persons"))


def unit_death_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of a death in each unit of later crashes, learned from earlier ones."""
    return risk.unit_death_risk(_table(spark, folder, "units"), _table(spark, folder, "persons"), read_table(spark, folder, "crashes"))


def city_previous_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Each crash with the one before it in the same city."""
    return patterns.city_previous_crash(read_table(spark, folder, "crashes"))


def peak_outstanding_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The largest backlog of unreported crashes per county, and when it was reached."""
    return patterns.peak_outstanding_reports(read_table(spark, folder, "crashes"))


def crash_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes by county, year and severity with every subtotal and the grand total."""
    return patterns.crash_subtotals(read_table(spark, folder, "crashes"))


def county_report_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady numbers of crash reports per county."""
    return patterns.county_report_level_shifts(read_table(spark, folder, "crashes"))
