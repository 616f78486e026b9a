"""Sources, sinks and the batch pipeline: CSV round trips, save modes,
column checks, named and combined report runs and resumed runs."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from conftest import rows_of_spark

from crashlens import jobs
from crashlens.plans import pipeline, reports
from crashlens.sources.csv import data_files, read_text_csv, write_large_csv, write_single_csv
from crashlens.sources.tables import MissingColumnError, check_columns


def test_csv_round_trip_keeps_rows(spark, odd):
    back = jobs.csv_round_trip(spark, odd)
    units = spark.read.parquet(f"{odd}/units.parquet")
    assert back.columns == units.columns
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(units))


def test_write_modes(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/damages.parquet").count()
    got = {r.mode: (r.rows_after, r.failed) for r in jobs.sink_write_modes(spark, sf0001).collect()}
    assert got == {
        "overwrite": (n, False),
        "append": (2 * n, False),
        "ignore": (n, False),
        "errorifexists": (n, True),
    }


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([("1", "2")], "CRASH_ID string, UNIT_NBR string")
    with pytest.raises(MissingColumnError, match="'charges'.*'CHARGE'"):
        check_columns(df, "charges")


def test_csv_keeps_padding_commas_and_nulls(spark):
    # Made-up rows with padding, commas, quotes and nulls.
    rows = [(" FEMALE", "PASSENGER CAR, 4-DOOR", None), ("Positive ", 'say "hi"', "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    folder = tempfile.mkdtemp() + "/out"
    write_single_csv(df, folder)
    assert len(data_files(spark, folder)) == 1
    assert Counter(rows_of_spark(read_text_csv(spark, folder))) == Counter(rows)


@pytest.mark.parametrize("columns", [["a", "b, c"], ["a"]])
def test_one_large_file_is_written_by_many_tasks(spark, tmp_path, columns):
    # Made-up rows in 7 partitions, some of them empty.
    rows = spark.range(0, 500, 1, 7).where("id % 100 < 90 AND id > 100")
    rows = rows.selectExpr("if(id % 9 = 0, NULL, concat('é, \"', id, ' '))", "cast(id AS string)").toDF("a", "b, c").select(*[f"`{c}`" for c in columns])
    tracker, before = spark.sparkContext.statusTracker(), "large-csv"
    spark.sparkContext.setJobGroup(before, before)
    write_large_csv(spark, rows, f"file:{tmp_path}/a folder", slice_bytes=1000)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tasks = [tracker.getStageInfo(s).numTasks for job in tracker.getJobIdsForGroup(before) for s in tracker.getJobInfo(job).stageIds if tracker.getStageInfo(s)]
    assert sum(n >= 7 for n in tasks) >= 2  # writing the rows, and putting them in place
    assert len(data_files(spark, f"{tmp_path}/a folder")) == 1
    assert Counter(rows_of_spark(read_text_csv(spark, f"{tmp_path}/a folder"))) == Counter(rows_of_spark(rows))
    write_large_csv(spark, rows.limit(0), f"{tmp_path}/empty")
    empty = read_text_csv(spark, f"{tmp_path}/empty")
    assert (empty.columns, empty.count()) == (columns, 0)


def _config(tmp, source, mode="overwrite"):
    folder = tempfile.mkdtemp(dir=tmp)
    config = {
        "app_name": "test", "source_data_path": source, "output_data_path": f"{folder}/out",
        "write_mode": mode, "source_format": "parquet",
    }
    with open(f"{folder}/config.json", "w") as fh:
        json.dump(config, fh)
    return folder, config


def _folder_rows(spark, folder):
    return Counter(rows_of_spark(read_text_csv(spark, folder)))


def test_named_report_and_unknown_name(spark, sf0001, tmp_path):
    conf_folder, config = _config(str(tmp_path), sf0001)
    row = pipeline.run_named_report(spark, "analytics6", conf_folder).collect()[0]
    assert row.report == "analytics6" and row.folder.endswith("/ANALYTICS6")
    expected = reports.top_alcohol_zips(spark.read.parquet(f"{sf0001}/persons.parquet")).select("DRVR_ZIP")
    assert _folder_rows(spark, row.folder) == Counter(rows_of_spark(expected))
    assert row.rows_written == expected.count()
    with pytest.raises(pipeline.UnknownReportError, match="analytics9"):
        pipeline.run_named_report(spark, "analytics9", conf_folder)
    assert not os.path.exists(f"{config['output_data_path']}/ANALYTICS9")


def test_all_reports_equal_single_runs_and_resume(spark, sf0001, tmp_path):
    conf_all, config_all = _config(str(tmp_path), sf0001)
    summary = {r.report: r.rows_written for r in pipeline.run_reports(spark, config_all).collect()}
    assert set(summary) == {f"ANALYTICS{n}" for n in range(1, 9)}
    assert summary["ANALYTICS1"] == summary["ANALYTICS2"] == summary["ANALYTICS7"] == 1
    conf_one, config_one = _config(str(tmp_path), sf0001)
    for name in pipeline.REPORTS:
        pipeline.run_named_report(spark, name, conf_one)
    for n in range(1, 9):
        a = _folder_rows(spark, f"{config_all['output_data_path']}/ANALYTICS{n}")
        b = _folder_rows(spark, f"{config_one['output_data_path']}/ANALYTICS{n}")
        assert a == b, n

    # A stopped run: some folders finished, one partial with a stray file, the rest missing.
    conf_res, config_res = _config(str(tmp_path), sf0001)
    out = config_res["output_data_path"]
    pipeline.run_reports(spark, config_res, names=["analytics1", "analytics2", "analytics3"], resume=True)
    os.makedirs(f"{out}/ANALYTICS4")
    with open(f"{out}/ANALYTICS4/part-00000-stray.csv", "w") as fh:
        fh.write("MOST_INJR_DEATH_VEH_MAKE_ID\nHALF WRITTEN\n")
    resumed = {r.report: r.rows_written for r in pipeline.run_reports(spark, config_res, resume=True).collect()}
    assert resumed == summary
    listing = {n: sorted(os.listdir(f"{out}/ANALYTICS{n}")) for n in range(1, 9)}
    for n in range(1, 9):
        assert _folder_rows(spark, f"{out}/ANALYTICS{n}") == _folder_rows(
            spark, f"{config_all['output_data_path']}/ANALYTICS{n}")
    again = {r.report: r.rows_written for r in pipeline.run_reports(spark, config_res, resume=True).collect()}
    assert again == summary
    assert listing == {n: sorted(os.listdir(f"{out}/ANALYTICS{n}")) for n in range(1, 9)}


def test_reports_from_csv_export_equal_parquet(spark, odd, tmp_path):
    """The odd tables written as a CSV export (padding, markers, copies and
    nulls included) give the same report folders as the Parquet tables."""
    from crashlens.sources.csv import write_partitioned_csv
    from crashlens.sources.tables import CSV_FILE_NAMES

    export = tmp_path / "export"
    for table, file_name in CSV_FILE_NAMES.items():
        write_partitioned_csv(spark.read.parquet(f"{odd}/{table}.parquet").repartition(3), str(export / file_name))
    conf_csv, config_csv = _config(str(tmp_path), str(export))
    config_csv["source_format"] = "csv"
    conf_pq, config_pq = _config(str(tmp_path), odd)
    a = {r.report: r.rows_written for r in pipeline.run_reports(spark, config_csv).collect()}
    b = {r.report: r.rows_written for r in pipeline.run_reports(spark, config_pq).collect()}
    assert a == b
    for n in range(1, 9):
        assert _folder_rows(spark, f"{config_csv['output_data_path']}/ANALYTICS{n}") == _folder_rows(
            spark, f"{config_pq['output_data_path']}/ANALYTICS{n}"), n
