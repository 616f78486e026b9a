"""Report folders hold exactly their rows, also after stops and for null results."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from crashlens import jobs
from crashlens.plans import pipeline
from crashlens.sources.csv import data_files, read_text_csv, write_single_csv


def test_null_in_a_one_column_result_is_written(spark, tmp_path):
    makes = spark.createDataFrame([("FORD",), (None,), ("KIA",)], "make string")
    write_single_csv(makes, f"{tmp_path}/makes")
    assert {r["make"] for r in read_text_csv(spark, f"{tmp_path}/makes").collect()} == {"FORD", None, "KIA"}


@pytest.mark.parametrize("mode,copies", [("overwrite", 1), ("append", 2)])
def test_report_jobs_write_their_folder(spark, sf0001, tmp_path, mode, copies):
    for _ in range(2):
        rows = jobs.top_alcohol_zips(spark, sf0001, output_folder=str(tmp_path), write_mode=mode).collect()
    written = read_text_csv(spark, f"{tmp_path}/ANALYTICS6")
    assert sorted(r["DRVR_ZIP"] for r in written.collect()) == sorted([r["DRVR_ZIP"] for r in rows] * copies)


def test_resume_rewrites_damaged_folders_only(spark, sf0001, tmp_path, monkeypatch):
    config = {"source_data_path": sf0001, "output_data_path": str(tmp_path), "source_format": "parquet"}
    names = ["analytics2", "analytics3", "analytics6"]
    run = lambda: {r["report"]: r["rows_written"] for r in pipeline.run_reports(spark, config, names, resume=True).collect()}
    first = run()
    kept = data_files(spark, f"{tmp_path}/ANALYTICS2")
    os.remove(f"{tmp_path}/ANALYTICS6/{data_files(spark, f'{tmp_path}/ANALYTICS6')[0]}")
    with open(f"{tmp_path}/ANALYTICS3/stray.csv", "w", encoding="utf-8") as file:
        file.write("made up for this test\n")
    assert run() == first
    assert data_files(spark, f"{tmp_path}/ANALYTICS2") == kept
    assert len(data_files(spark, f"{tmp_path}/ANALYTICS3")) == 1
    assert read_text_csv(spark, f"{tmp_path}/ANALYTICS6").count() == first["ANALYTICS6"]
    monkeypatch.setattr(pipeline, "stage_table", lambda *_: pytest.fail("nothing is left to stage"))
    assert run() == first
