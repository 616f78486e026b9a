"""Crashes before others, backlogs, near-equal VINs, subtotals and level shifts.
All rows that the tests build are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import near_text, timed
from crashlens.operators.near_text import one_edit_apart
from crashlens.plans import patterns
from crashlens.sources.tables import CRASHES_SCHEMA

CASES = [
    (jobs.city_previous_crash, patterns.CITY_PREVIOUS_CRASH_SQL),
    (jobs.peak_outstanding_reports, patterns.PEAK_OUTSTANDING_REPORTS_SQL),
    (jobs.crash_subtotals, patterns.CRASH_SUBTOTALS_SQL),
]
NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def moments():
    """(key, hour, id): events of few keys at few hours, some without key or time."""
    chance = random.Random(1)
    return [(chance.choice(["a", "b", "c", None]), chance.choice([None, *range(60)]), f"{n:03}") for n in range(300)]


def _at(hour):
    return None if hour is None else NOON + dt.timedelta(hours=hour)


@pytest.mark.parametrize("slot_hours", [1, 7, 1000])
def test_latest_earlier_event_by_looking_at_all(spark, moments, slot_hours):
    table = lambda rows: spark.createDataFrame([(k, _at(h), i) for k, h, i in rows], "k string, t timestamp, id string")
    rows, events = moments[:200], moments[150:]
    found = timed.latest_earlier(table(rows), table(events), "k", "t", "id", "last", slot_hours).select("id", "last.value")
    want = {}
    for key, hour, own in rows:
        earlier = [(-h, i) for k, h, i in events if key is not None and k == key and None not in (h, hour) and h < hour]
        want[own] = min(earlier)[1] if earlier else None
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


@pytest.mark.parametrize("slot_hours", [1, 7, 1000])
def test_most_at_once_by_counting_each_hour(spark, moments, slot_hours):
    spans = [(k, a, b) for (k, a, _), (_, b, _) in zip(moments, moments[1:])]
    table = spark.createDataFrame([(k, _at(a), _at(b)) for k, a, b in spans], "k string, a timestamp, b timestamp")
    want = []
    for key in ("a", "b", "c", None):
        held = [sum(k == key and None not in (a, b) and a <= hour < b for k, a, b in spans) for hour in range(61)]
        want.append((key, max(held), NOON + dt.timedelta(hours=held.index(max(held)))))
    found = timed.most_at_once(table, "k", "a", "b", slot_hours).select("k", "most", F.unix_seconds("reached_at")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(k, n, int(at.timestamp())) for k, n, at in want], key=repr)


def test_texts_one_edit_apart_by_comparing_all(spark):
    chance = random.Random(2)
    texts = {"".join(chance.choices("aäB🚗 ", k=chance.randint(0, 5))) for _ in range(250)}
    rows = [(text, group) for text in sorted(texts) for group in ("x", "y") if chance.random() < 0.7]

    def apart(one, other):
        if len(one) == len(other):
            return sum(a != b for a, b in zip(one, other)) == 1
        short, long = sorted((one, other), key=len)
        return len(long) == len(short) + 1 and any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    want = sorted((g, *sorted((a, b))) for (a, g), (b, h) in itertools.combinations(rows, 2) if g == h and apart(a, b))
    table = spark.createDataFrame(rows + rows[:9] + [(None, "x"), ("a", None), ("aa", None)], "text string, g string")
    found = sorted(map(tuple, one_edit_apart(table, "text", ["g"]).collect()))
    assert len(want) > 100 and found == want


def test_longer_texts_one_edit_apart_by_comparing_all(spark):
    """Edits at every place of texts of many lengths, with repeated characters."""
    chance = random.Random(7)
    texts = {""}
    for length in range(1, 19):
        for _ in range(3):
            text = "".join(chance.choices("aé😀", k=length))
            place = chance.randrange(length)
            texts |= {text, text[:place] + text[place + 1 :], text[:place] + chance.choice("aé") + text[place:], text[:place] + "b" + text[place + 1 :]}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    want = sorted(("g", a, b) for a in texts for b in texts if a < b and near(a, b))
    table = spark.createDataFrame([("g", text) for text in texts], "g string, text string")
    assert sorted(map(tuple, one_edit_apart(table, "text", ["g"]).collect())) == want


def test_lists_of_near_texts_stay_within_their_task(spark, capsys):
    """Every text stands in many lists, which would fill the disks if they were moved."""
    one_edit_apart(spark.createDataFrame([("g", "text")], "g string, text string"), "text", ["g"]).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("collect_list") < plan.index("Exchange")


def test_texts_are_listed_once_for_each_character_and_once_whole(spark):
    """All that is listed is held for sorting, so more of it means more memory or spilled data."""
    texts = spark.createDataFrame([("g", "abcdef123456"), ("g", "abcdef123457")], "g string, text string")
    known = near_text._almost_equal(texts, "text", ["g"])
    third = known.agg(F.sum(F.col("size") + 1)).first()[0]
    assert third > 0 and near_text._listed(known, "text", ["g"]).count() == third


def _score(counts):
    held = sum(counts)
    return held * np.log(held / len(counts)) - 10 if held else -10.0


def _divisions(n, least):
    """The lengths of all divisions of ``n`` places, those with shorter first periods first."""
    for first in range(least, n - least + 1):
        for rest in _divisions(n - first, least):
            yield [first, *rest]
    yield [n]


def test_best_periods_by_trying_all_divisions():
    chance = np.random.default_rng(3)
    for n in [0, 1, 3, 4, 7, 8, *range(9, 23)]:
        level = np.where(np.arange(n) < n // 2, 3, chance.choice([0, 3, 30]))
        for counts in (chance.poisson(level), np.zeros(n, int), np.full(n, 5)):
            best = max((sum(_score(part) for part in np.split(counts, np.cumsum(sizes)[:-1])) for sizes in _divisions(n, 4)), default=0)
            first = next(
                (sizes for sizes in _divisions(n, 4)
                 if sum(_score(part) for part in np.split(counts, np.cumsum(sizes)[:-1])) >= best - 1e-6), None,
            ) if n else None
            assert patterns.best_periods(counts) == ([0, *np.cumsum(first)[:-1].tolist()] if n else [])


def test_planted_shifts_are_found(spark):
    """One county's weekly reports triple in week 20 and stop in week 40; a steady one and one without name don't change."""
    monday = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for week in range(52):
        for county, count in (("shifting", 8 if week < 20 else 24 if week < 40 else 0), ("steady", 5), (None, 2)):
            for number in range(count):
                at = monday + dt.timedelta(weeks=week, hours=number * 7, microseconds=-1 if number == 0 and week else 0)
                rows.append((f"{county}{week}-{number}", 1, at, at, county, None, "FATAL", None, None, None))
    rows += [(*rows[0][:1], 2, *rows[0][2:]), rows[1]]
    found = patterns.county_report_level_shifts(spark.createDataFrame(rows, CRASHES_SCHEMA))
    got = [(r.CNTY_NAME, r.first_week, r.weeks) for r in found.collect()]
    start = lambda week: (monday + dt.timedelta(weeks=week)).date()
    assert sorted(got, key=repr) == sorted(
        [("shifting", start(0), 20), ("shifting", start(20), 20), ("shifting", start(40), 12), ("steady", start(0), 52), (None, start(0), 52)],
        key=repr,
    )


def test_shifts_cover_all_reports_of_every_county(spark, sf001):
    crashes = spark.read.parquet(f"{sf001}/crashes.parquet")
    found = jobs.county_report_level_shifts(spark, sf001)
    reports = crashes.where("RPT_VERSION_NBR = 1").select("CRASH_ID", "CNTY_NAME").distinct()
    totals = lambda df, total: sorted(map(tuple, df.groupBy("CNTY_NAME").agg(total).collect()), key=repr)
    assert totals(found, F.sum("reports")) == totals(reports, F.count("*"))
    assert found.groupBy("CNTY_NAME").agg(F.sum("weeks").alias("n")).select("n").distinct().count() == 1


def test_no_crashes_at_all(spark):
    none = spark.createDataFrame([], CRASHES_SCHEMA)
    for plan in (patterns.city_previous_crash, patterns.peak_outstanding_reports, patterns.county_report_level_shifts):
        assert plan(none).collect() == []
