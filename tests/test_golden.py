"""A hand-worked case run from CSV files to CSV folders, and edge cases of
the reports built row by row.  All rows here are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from crashlens.plans import pipeline, reports
from crashlens.sources.csv import read_text_csv
from crashlens.sources.tables import CSV_FILE_NAMES, read_table

PERSONS_CSV = """CRASH_ID,UNIT_NBR,PRSN_GNDR_ID,DEATH_CNT,DRVR_LIC_STATE_ID,PRSN_ETHNICITY_ID,PRSN_ALC_RSLT_ID,DRVR_ZIP,DRVR_LIC_CLS_ID
1,1,MALE,1,Texas,GROUP_A,Positive,01234,CLASS C
1,2,MALE,1,Texas,GROUP_B,Positive,01234,UNLICENSED
2,1,MALE,2,Ohio,GROUP_A,POSITIVE,75001,UNKNOWN
3,1,FEMALE,1,Texas,GROUP_A,Positive,,CLASS C
3,2,FEMALE,0,Texas,GROUP_B,Positive,UNKNOWN,
4,1,FEMALE,0,Ohio,OTHER,Negative,75001,CLASS C
5,1,FEMALE,0,Ohio,GROUP_B,Positive,75001,CLASS C
6,1,MALE,NA,NA,GROUP_A,NA,75002,CLASS C
"""

UNITS_CSV = """CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,DEATH_CNT,TOT_INJRY_CNT,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,EXTRA
1,1,MOTORCYCLE,M1,RED,TX,1,8,DAMAGED 5,NA,a
1,1,MOTORCYCLE,M1,RED,TX,1,8,DAMAGED 5,NA,a
1,2,Police Motorcycle,M2,RED,TX,1,7,NO DAMAGE,DAMAGED 6,b
2,1,"CAR, 4-DOOR",M3,BLU,TX,2,5,DAMAGED 7 HIGHEST,,c
3,1,VAN,M4,BLU,OH,1,5,DAMAGED 4,DAMAGED 2 OF 7,d
3,2,VAN,M5,RED,TX,0,5,NA,NA,e
4,1,VAN,M6,NA,TX,,20,DAMAGED 5,NA,f
5,1,OTHER (SEE NOTE),NA,RED,TX,0,30,DAMAGED 10,NA,g
6,1,UNKNOWN,M7,RED,UN,0,1,NO DAMAGE,NA,h
"""

CHARGES_CSV = """CRASH_ID,UNIT_NBR,CHARGE,EXTRA
1,1,NO INSURANCE,a
1,1,SPEEDING,b
1,1,SPEEDING,b
1,1,SPEEDING,c
1,2,SPEEDING,d
2,1,UNSAFE SPEED,e
3,1,speeding,f
3,2,SPEEDING,g
4,1,INSURANCE NOT SHOWN,h
4,1,SPEEDING,i
5,1,SPEEDING,j
6,1,SPEEDING,k
"""

DAMAGES_CSV = """CRASH_ID,EXTRA
2,NONE
"""

EXPECTED = {
    1: [(1,)],
    2: [(2,)],
    3: [("Ohio", 2, 1), ("Texas", 2, 1)],
    4: [("M5", 5, 5), ("M7", 1, 6), ("M6", None, 7)],
    5: [("CAR, 4-DOOR", "GROUP_A", 1, 1), ("MOTORCYCLE", "GROUP_A", 1, 1),
        ("Police Motorcycle", "GROUP_B", 1, 1), ("VAN", "GROUP_A", 1, 1), ("VAN", "GROUP_B", 1, 1)],
    6: [("01234", 2, 1), ("75001", 1, 2), ("UNKNOWN", 1, 3)],
    7: [(2,)],
    8: [("M1", 2, 1), ("M3", 1, 2), ("NA", 1, 3)],
}


@pytest.fixture()
def export(tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    for table, text in (("persons", PERSONS_CSV), ("units", UNITS_CSV), ("charges", CHARGES_CSV),
                        ("damages", DAMAGES_CSV)):
        (folder / CSV_FILE_NAMES[table]).write_text(text)
    return str(folder)


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", str(request.param).lower())
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _tables(spark, folder):
    return {t: read_table(spark, folder, t, fmt="csv") for t in CSV_FILE_NAMES}


def _detail(n, t):
    u, p, c, d = t["units"], t["persons"], t["charges"], t["damages"]
    return {
        1: lambda: reports.male_fatality_crashes(p),
        2: lambda: reports.two_wheeler_units(u),
        3: lambda: reports.top_female_licence_state(p),
        4: lambda: reports.casualty_makes_5_to_15(u, first=1, last=15).where("pos >= 5"),
        5: lambda: reports.top_ethnicity_by_body_style(u, p),
        6: lambda: reports.top_alcohol_zips(p),
        7: lambda: reports.severe_insured_crashes(c, d, u),
        8: lambda: reports.top_speeding_makes(p, c, u),
    }[n]()


@pytest.mark.parametrize("n", range(1, 9))
def test_golden_detail(spark, export, ansi, n):
    got = sorted(rows_of_spark(_detail(n, _tables(spark, export))), key=str)
    assert got == sorted(EXPECTED[n], key=str)


def test_golden_file_to_file(spark, export, tmp_path):
    conf = tmp_path / "conf"
    conf.mkdir()
    out = str(tmp_path / "out")
    (conf / "config.json").write_text(json.dumps({
        "app_name": "golden", "source_data_path": export, "output_data_path": out, "write_mode": "Overwrite"}))
    config = pipeline.load_config(str(conf))
    summary = {r.report: r.rows_written for r in pipeline.run_reports(spark, config).collect()}
    assert summary == {f"ANALYTICS{n}": len(rows) for n, rows in EXPECTED.items()}
    for n, rows in EXPECTED.items():
        folder = f"{out}/ANALYTICS{n}"
        assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
        width = len(reports.OUTPUT_COLUMNS[n])
        want = sorted((tuple(str(v) for v in r[:width]) for r in rows), key=str)
        got = sorted(rows_of_spark(read_text_csv(spark, folder)), key=str)
        assert got == want, n


UNIT_COLS = "CRASH_ID string, UNIT_NBR string, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, " \
            "VEH_COLOR_ID string, VEH_LIC_STATE_ID string, DEATH_CNT string, TOT_INJRY_CNT string, " \
            "VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string"
PERSON_COLS = "CRASH_ID string, UNIT_NBR string, PRSN_GNDR_ID string, DEATH_CNT string, " \
              "DRVR_LIC_STATE_ID string, PRSN_ETHNICITY_ID string, PRSN_ALC_RSLT_ID string, DRVR_ZIP string, " \
              "DRVR_LIC_CLS_ID string"


def _unit(crash, nbr, make="M", colour="RED", state="TX", deaths="0", injuries="0", style="VAN",
          d1="NA", d2="NA"):
    return (crash, nbr, style, make, colour, state, deaths, injuries, d1, d2)


def _person(crash, nbr, gender="MALE", deaths="0", cls="CLASS C"):
    return (crash, nbr, gender, deaths, "Texas", "GROUP_A", "Negative", "01234", cls)


def test_header_only_inputs(spark, ansi):
    units = spark.createDataFrame([], UNIT_COLS)
    persons = spark.createDataFrame([], PERSON_COLS)
    charges = spark.createDataFrame([], "CRASH_ID string, UNIT_NBR string, CHARGE string")
    damages = spark.createDataFrame([], "CRASH_ID string")
    assert reports.male_fatality_crashes(persons).collect()[0][0] == 0
    assert reports.two_wheeler_units(units).collect()[0][0] == 0
    assert reports.severe_insured_crashes(charges, damages, units).collect()[0][0] == 0
    assert reports.top_female_licence_state(persons).count() == 0
    assert reports.casualty_makes_5_to_15(units).count() == 0
    assert reports.top_speeding_makes(persons, charges, units).count() == 0


def test_death_count_forms_and_null_crash_id(spark, ansi):
    persons = spark.createDataFrame(
        [_person("1", "1", deaths="01"), _person("2", "1", deaths="1.0"), _person("3", "1", deaths="1.5"),
         _person(None, "1", deaths="1"), _person(None, "2", deaths="1"), _person("4", "1", deaths=" 1 "),
         _person("5", "1", gender="Male", deaths="1"), _person("6", "1", deaths="NA")],
        PERSON_COLS,
    )
    # '01', '1.0', ' 1 ' and the null crash id (counted once) qualify; '1.5', 'Male' and 'NA' do not.
    assert reports.male_fatality_crashes(persons).collect()[0][0] == 4


def test_keys_compare_as_text(spark):
    units = spark.createDataFrame([_unit("1", "1", style="VAN")], UNIT_COLS)
    persons = spark.createDataFrame([_person("01", "1"), _person("1", "01")], PERSON_COLS)
    assert reports.top_ethnicity_by_body_style(units, persons).count() == 0


def test_half_counts_add_up_in_casualties(spark, ansi):
    rows = [_unit(str(i), "1", make=f"M{i:02d}", deaths="0", injuries=str(100 - i)) for i in range(4)]
    rows.append(_unit("9", "1", make="HALF", deaths="0.5", injuries="0.5"))
    units = spark.createDataFrame(rows, UNIT_COLS)
    got = rows_of_spark(reports.casualty_makes_5_to_15(units))
    assert got == [("HALF", 1, 5)]
    assert reports.casualty_makes_5_to_15(units.where("VEH_MAKE_ID != 'HALF'")).count() == 0
    sixteen = spark.createDataFrame([_unit(str(i), "1", make=f"M{i:02d}", injuries=str(i)) for i in range(16)],
                                    UNIT_COLS)
    assert reports.casualty_makes_5_to_15(sixteen).count() == 11


def test_colour_tie_at_the_cut_goes_to_smaller_value(spark):
    rows = [_unit(str(i), "1", colour=f"C{i:02d}") for i in range(12)]
    units = spark.createDataFrame(rows, UNIT_COLS)
    for parts in (1, 3, 7):
        got = [r.VEH_COLOR_ID for r in reports.top_colours(units.repartition(parts)).orderBy("pos").collect()]
        assert got == [f"C{i:02d}" for i in range(10)]


def test_speed_charges_multiply_with_persons(spark):
    units = spark.createDataFrame([_unit("1", "1", make="M1")], UNIT_COLS)
    charges = spark.createDataFrame([("1", "1", "SPEEDING", "a"), ("1", "1", "UNSAFE SPEED", "b")],
                                    "CRASH_ID string, UNIT_NBR string, CHARGE string, CITATION_NBR string")
    persons = spark.createDataFrame([_person("1", "1"), _person("1", "1")], PERSON_COLS)
    assert rows_of_spark(reports.top_speeding_makes(persons, charges, units)) == [("M1", 4, 1)]


def test_copies_and_row_order_do_not_change_reports(spark, sf0001):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    persons = spark.read.parquet(f"{sf0001}/persons.parquet")
    charges = spark.read.parquet(f"{sf0001}/charges.parquet")
    damages = spark.read.parquet(f"{sf0001}/damages.parquet")
    doubled_units = units.unionAll(units).orderBy(F.rand(1)).repartition(5)
    doubled_charges = charges.unionAll(charges.sample(0.5, seed=2)).repartition(3)
    doubled_damages = damages.unionAll(damages).repartition(4)
    assert rows_of_spark(reports.severe_insured_crashes(charges, damages, units)) == rows_of_spark(
        reports.severe_insured_crashes(doubled_charges, doubled_damages, doubled_units))
    for report in (
        lambda u, c: reports.two_wheeler_units(u),
        lambda u, c: reports.casualty_makes_5_to_15(u),
        lambda u, c: reports.top_speeding_makes(persons, c, u),
        lambda u, c: reports.top_ethnicity_by_body_style(u, persons),
    ):
        assert rows_of_spark(report(units, charges)) == rows_of_spark(report(doubled_units, doubled_charges)) \
            or sorted(rows_of_spark(report(units, charges)), key=str) == sorted(
                rows_of_spark(report(doubled_units, doubled_charges)), key=str)
