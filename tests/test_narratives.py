"""Narrative term counts, checked against a plain-Python count over small
made-up crash reports."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from crashlens.plans.narratives import narrative_keyword_counts, normalize_term, term_pattern

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
SCHEMA = "CRASH_ID string, RPT_VERSION_NBR int, CRASH_TS timestamp, RPT_RCVD_TS timestamp, CRASH_SEV_ID string, NARRATIVE string"

# Made-up narratives, including odd ones: mixed case, words split by tabs and
# line breaks, a term glued to other letters, null text, a very long text with
# the term only at its end, and a report amended to drop a term.
LONG = "driver " * 3000 + "entered the INTERSECTION"
ROWS = [
    ("1", 1, "FATAL", "Vehicle left the road on a CURVE, wet road surface"),
    ("1", 1, "FATAL", "Vehicle left the road on a CURVE, wet road surface"),
    ("2", 1, "NOT INJURED", "Wet\n\tRoad near the intersection"),
    ("3", 1, "NOT INJURED", "curves ahead; wetroad; intersections"),
    ("4", 1, None, None),
    ("5", 1, "POSSIBLE INJURY", LONG),
    ("6", 1, "NOT INJURED", "stopped at intersection"),
    ("6", 2, "POSSIBLE INJURY", "stopped in lane"),
    ("7", 3, "FATAL", "_curve and curve_ and 2curve"),
    ("7", 2, "NOT INJURED", "curve"),
    ("8", 1, "UNKNOWN", "Ｃurve uses a full-width letter; curvé is another word"),
]


def brute_force(rows, terms):
    current = {}
    for crash, version, severity, text in rows:
        if crash not in current or version > current[crash][0]:
            current[crash] = (version, severity, text)
    out = Counter()
    totals = Counter(sev for _, sev, _ in current.values())
    for _, severity, text in current.values():
        for term in terms:
            words = term.split()
            folded = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            found = text is not None and re.search(
                r"(?:^|[^a-z0-9_])" + r"[ \t\r\n]+".join(words) + r"(?:[^a-z0-9_]|$)", folded
            )
            out[(severity, term)] += 1 if found else 0
    return {(sev, term): (totals[sev], n) for (sev, term), n in out.items()}


def test_term_counts_equal_brute_force(spark):
    df = spark.createDataFrame([(c, v, T0, T0, s, n) for c, v, s, n in ROWS], SCHEMA)
    terms = ("wet road", "Curve", "intersection", "curve")
    got = {
        (r.CRASH_SEV_ID, r.term): (r.crashes, r.mentioning)
        for r in narrative_keyword_counts(df, terms).collect()
    }
    assert got == brute_force(ROWS, ("wet road", "curve", "intersection"))
    assert got[("FATAL", "curve")] == (2, 1)
    assert got[("POSSIBLE INJURY", "intersection")] == (2, 1)


def test_terms_are_plain_words():
    assert normalize_term("  Wet   ROAD ") == "wet road"
    assert term_pattern("wet road") == "(^|[^a-z0-9_])wet[ \t\r\n]+road([^a-z0-9_]|$)"
    for bad in ("", "   ", "wet.road", "a|b", "c++", "\u212aerb", "curvé"):
        with pytest.raises(ValueError):
            normalize_term(bad)


@pytest.mark.parametrize("name", ["narrative_keyword_counts", "narrative_term_monthly_trend"])
def test_narrative_text_never_reaches_a_shuffle(spark, sf0001, name):
    """Only flags enter the aggregations (and so the shuffles) that pick
    current reports and count them; the text is read and folded once."""
    from crashlens import jobs

    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates
    for line in aggregates:
        assert "NARRATIVE" not in line and "_text" not in line, line
    assert plan.count("translate(NARRATIVE") == 1
