"""Batch pipeline: load the record tables, run reports, write their folders.

A configuration names the application, the folder holding the input tables,
the output folder and the write mode::

    {"app_name": "...", "source_data_path": "...", "output_data_path": "...",
     "write_mode": "overwrite", "source_format": "csv"}

``write_mode`` defaults to overwrite and accepts any case; ``source_format``
is ``csv`` (the agency export's file names) or ``parquet``
(``<table>.parquet``), default ``csv``; ``csv_multiline: true`` reads CSV
fields holding line breaks.  Report *n* writes one CSV file with a
header into ``<output_data_path>/ANALYTICS<n>``.

Running several reports together deduplicates units and charges once and
writes the distinct rows to a staging table in the shared work folder, which
every report then reads; that turns repeated whole-row shuffles of the
largest tables into one, and cuts the lineage so a lost executor does not
redo the deduplication.

Resumable runs: every finished report folder gets a marker file holding a
fingerprint of the report name, configuration and input files.  With
``resume=True`` a folder whose marker matches is left untouched; every other
folder (missing, partial, stale or holding stray files) is overwritten.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.operators.dedup import distinct_rows
from crashlens.plans import reports
from crashlens.session import new_work_dir
from crashlens.sources.csv import data_file_sizes, normalize_write_mode, write_single_csv
from crashlens.sources.files import file_system, read_line, write_text
from crashlens.sources.tables import CSV_FILE_NAMES, RECORD_TABLES, check_columns, read_table

MARKER_FILE = "_REPORT_FINGERPRINT"
SUCCESS_FILE = "_SUCCESS"


@dataclass(frozen=True)
class ReportSpec:
    number: int
    tables: tuple[str, ...]
    compute: Callable[..., DataFrame]

    @property
    def folder(self) -> str:
        return reports.OUTPUT_FOLDERS[self.number]


def _r1(t):
    return reports.male_fatality_crashes(t["persons"])


def _r2(t):
    return reports.two_wheeler_units(t["units"], deduplicated=True)


def _r3(t):
    return reports.top_female_licence_state(t["persons"])


def _r4(t):
    return reports.casualty_makes_5_to_15(t["units"], deduplicated=True)


def _r5(t):
    return reports.top_ethnicity_by_body_style(t["units"], t["persons"], deduplicated=True)


def _r6(t):
    return reports.top_alcohol_zips(t["persons"])


def _r7(t):
    return reports.severe_insured_crashes(t["charges"], t["damages"], t["units"], deduplicated=True)


def _r8(t):
    return reports.top_speeding_makes(t["persons"], t["charges"], t["units"], deduplicated=True)


# Report names accepted by the pipeline, with the tables each one reads.
REPORTS = {
    "analytics1": ReportSpec(1, ("persons",), _r1),
    "analytics2": ReportSpec(2, ("units",), _r2),
    "analytics3": ReportSpec(3, ("persons",), _r3),
    "analytics4": ReportSpec(4, ("units",), _r4),
    "analytics5": ReportSpec(5, ("persons", "units"), _r5),
    "analytics6": ReportSpec(6, ("persons",), _r6),
    "analytics7": ReportSpec(7, ("charges", "damages", "units"), _r7),
    "analytics8": ReportSpec(8, ("persons", "charges", "units"), _r8),
}
DEDUPLICATED_TABLES = ("units", "charges")


class UnknownReportError(KeyError):
    def __init__(self, name: str):
        super().__init__(f"unknown report '{name}'; expected one of {', '.join(REPORTS)}")
        self.name = name


def load_config(config_folder: str) -> dict:
    """Read ``config.json`` from ``config_folder``."""
    with open(f"{config_folder.rstrip('/')}/config.json", encoding="utf-8") as fh:
        config = json.load(fh)
    config["write_mode"] = normalize_write_mode(config.get("write_mode"))
    config.setdefault("source_format", "csv")
    return config


def _spec(name: str) -> ReportSpec:
    spec = REPORTS.get(str(name).strip().lower())
    if spec is None:
        raise UnknownReportError(name)
    return spec


def load_inputs(spark: SparkSession, config: dict, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read and check the record tables the named reports need, and reduce
    units and charges to distinct rows."""
    needed = sorted({t for n in names for t in _spec(n).tables}, key=RECORD_TABLES.index)
    fmt = config.get("source_format", "csv")
    tables = {}
    for t in needed:
        df = check_columns(read_table(spark, config["source_data_path"], t, fmt, config.get("csv_multiline", False)), t)
        tables[t] = distinct_rows(df) if t in DEDUPLICATED_TABLES else df
    return tables


def stage_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` to ``<root>/<name>`` in the shared work folder and read it
    back, so later jobs start from the written table."""
    path = f"{root}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _table_path(config: dict, table: str) -> str:
    folder = config["source_data_path"].rstrip("/")
    if config.get("source_format", "csv") == "csv":
        return f"{folder}/{CSV_FILE_NAMES[table]}"
    return f"{folder}/{table}.parquet"


def input_fingerprint(spark: SparkSession, config: dict, name: str, tables: Iterable[str]) -> str:
    """Hash of the report name, the configuration and the input files' names,
    sizes and modification times, from one recursive listing per table."""
    parts = [str(_spec(name).number), json.dumps({k: config.get(k) for k in sorted(config)}, sort_keys=True)]
    for t in tables:
        fs, jpath = file_system(spark, _table_path(config, t))
        files = fs.listFiles(jpath, True)
        listed = []
        while files.hasNext():
            st = files.next()
            listed.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        parts.extend(sorted(listed))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def _read_marker(spark: SparkSession, folder: str) -> str | None:
    marker = f"{folder}/{MARKER_FILE}"
    for path in (marker, f"{folder}/{SUCCESS_FILE}"):
        fs, jpath = file_system(spark, path)
        if not fs.exists(jpath):
            return None
    return read_line(spark, marker)


def _finished_rows(spark: SparkSession, folder: str, fingerprint: str) -> int | None:
    """The rows of a finished report folder, or None when it must be written
    again: another configuration or input, or data files other than those that
    its marker lists."""
    marker = (_read_marker(spark, folder) or "").split(" ", 2)
    if len(marker) < 3 or marker[0] != fingerprint or json.loads(marker[2]) != data_file_sizes(spark, folder):
        return None
    return int(marker[1])


def run_report(
    spark: SparkSession,
    name: str,
    config: dict,
    tables: dict[str, DataFrame] | None = None,
    resume: bool = False,
) -> tuple[str, str, int]:
    """Run one report and write its folder; returns (name, folder, rows).

    ``tables`` may hold already loaded and deduplicated inputs; otherwise they
    are read from the configured source.  The result is at most a few hundred
    rows, so it is cached to serve both the write and the row count.
    """
    spec = _spec(name)
    folder = f"{config['output_data_path'].rstrip('/')}/{spec.folder}"
    fingerprint = input_fingerprint(spark, config, name, spec.tables) if resume else None
    mode = config.get("write_mode")
    if resume:
        finished = _finished_rows(spark, folder, fingerprint)
        if finished is not None:
            return name, folder, finished
        mode = "overwrite"
    if tables is None:
        tables = load_inputs(spark, config, [name])
    result = spec.compute(tables).cache()
    try:
        rows = result.count()
        write_single_csv(result.select(*reports.OUTPUT_COLUMNS[spec.number]), folder, mode)
    finally:
        result.unpersist()
    if fingerprint is not None:
        marker = f"{fingerprint} {rows} {json.dumps(data_file_sizes(spark, folder))}"
        write_text(spark, f"{folder}/{MARKER_FILE}", marker, overwrite=True)
    return name, folder, rows


RUN_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


def run_named_report(spark: SparkSession, name: str, config_folder: str) -> DataFrame:
    """Run the named report with the configuration in ``config_folder``; one
    row: report (as given), folder and rows_written.  An unknown name fails
    before anything is read or written."""
    _spec(name)
    config = load_config(config_folder)
    row = run_report(spark, name, config)
    return spark.createDataFrame([(name, row[1], row[2])], RUN_SCHEMA)


def run_reports(
    spark: SparkSession,
    config: dict,
    names: Iterable[str] | None = None,
    resume: bool = False,
    stage: bool = True,
    parallel: int = 8,
) -> DataFrame:
    """Run several reports (all eight by default) over one set of inputs.

    All four tables are checked before any report runs.  Units and charges
    are deduplicated once and, with ``stage=True``, written to the shared work
    folder for every report to read.  Returns one row per report: report
    (``ANALYTICS<n>``) and rows_written.  ``parallel`` reports run at a time.
    """
    names = list(names or REPORTS)
    for n in names:
        _spec(n)
    fmt = config.get("source_format", "csv")
    for t in RECORD_TABLES:
        check_columns(read_table(spark, config["source_data_path"], t, fmt, config.get("csv_multiline", False)), t)
    # Finished reports are found first, so nothing is staged for them.
    finished = {}
    if resume:
        for n in names:
            folder = f"{config['output_data_path'].rstrip('/')}/{_spec(n).folder}"
            rows = _finished_rows(spark, folder, input_fingerprint(spark, config, n, _spec(n).tables))
            if rows is not None:
                finished[n] = (n, folder, rows)
    tables = load_inputs(spark, config, [n for n in names if n not in finished])
    root = new_work_dir(spark, "distinct-inputs")
    # Reports are independent: they are submitted from several threads so
    # their small final stages share the cluster.  Deduplicated inputs are
    # staged by the first tasks of the pool; reports that read only persons
    # and damages start at once, the others wait for the tables they need.
    try:
        with ThreadPoolExecutor(max_workers=max(2, min(parallel, len(names) + 2))) as pool:
            staged = {
                t: pool.submit(stage_table, spark, tables[t], root, t)
                for t in DEDUPLICATED_TABLES
                if stage and t in tables
            }

            def run(name: str):
                if name in finished:
                    return finished[name]
                inputs = {
                    t: staged[t].result() if t in staged else tables[t] for t in _spec(name).tables
                }
                return run_report(spark, name, config, inputs, resume=resume)

            done = [f.result() for f in [pool.submit(run, n) for n in names]]
    finally:
        # The staged tables were made by this run and are not needed after it.
        fs, jroot = file_system(spark, root)
        if fs.exists(jroot):
            fs.delete(jroot, True)
    out = [(_spec(n).folder, rows) for n, (_, _, rows) in zip(names, done)]
    return spark.createDataFrame(out, "report string, rows_written bigint")
