"""Physical plans of every job: no Python evaluation, no cartesian product
or nested-loop join, filters pushed into the scans, and no window that
gathers raw records into one task."""

from __future__ import annotations

import inspect
import re

import pytest

from crashlens import jobs
from crashlens.plans import charges, quality, timeline, vehicles
from crashlens.sources.tables import ALL_TABLES, read_tables

# Jobs that write outputs when called; the ones that save a computed table
# have that computation's plan checked below.
WRITING = {"csv_round_trip", "sink_write_modes", "run_all_reports", "dedup_units", "dedup_charges",
           "crash_summary", "latest_crash_reports", "crash_enriched_units"}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SAVED = {
    "dedup_units": lambda t: vehicles.dedup_units(t["units"]),
    "dedup_charges": lambda t: charges.dedup_charges(t["charges"]),
    "crash_summary": lambda t: quality.crash_summary(t),
    "latest_crash_reports": lambda t: timeline.latest_crash_reports(t["crashes"]),
    "crash_enriched_units": lambda t: timeline.crash_enriched_units(t["units"], t["crashes"]),
}


@pytest.fixture(autouse=True)
def unwritten_reports(monkeypatch):
    """Report jobs return their computation, not its stored result."""
    monkeypatch.setattr(jobs, "_written", lambda number, result, **_: result)


def _check(name, plan):
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    # A window without partition keys only ever numbers a bounded, already
    # aggregated or limited input.
    for line in plan.splitlines():
        if re.search(r"Window \[.*\], \[\], \[", line):
            assert re.search(r"row_number\(\)|sum\(_n#", line), line


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    _check(name, plan_of(getattr(jobs, name)(spark, sf0001)))


@pytest.mark.parametrize("name", sorted(SAVED))
def test_saved_table_plan_shape(spark, sf0001, name):
    _check(name, plan_of(SAVED[name](read_tables(spark, sf0001, ALL_TABLES))))


def test_report_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(jobs.top_alcohol_zips(spark, sf0001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert {"IsNotNull(DRVR_ZIP)", "EqualTo(PRSN_ALC_RSLT_ID,Positive)"} <= {p.strip() for p in pushed.split(", ")}
    assert "ReadSchema: struct<PRSN_ALC_RSLT_ID:string,DRVR_ZIP:string>" in plan
