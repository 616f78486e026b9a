"""Operators checked against plain-Python versions on generated rows,
including odd text (padding, signs, fractions, markers, long digit runs)."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.functions.text import clean_upper, first_number, number_equals, read_count
from crashlens.operators.ranking import competition_rank, leaders, rank_band, row_numbers

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

number_text = st.one_of(
    st.none(),
    st.sampled_from(["1", "01", "1.0", "1.5", " 2 ", "NA", "", "-3", "+4", "0.5", "1e2", "abc", "10"]),
    st.integers(-1000, 1000).map(str),
    st.decimals(-1000, 1000, places=3, allow_nan=False).map(str),
)
damage_text = st.one_of(
    st.none(),
    st.sampled_from(["DAMAGED 7 HIGHEST", "DAMAGED 10", "damaged 5", "NO DAMAGE", "NA", "INVALID VALUE",
                     "DAMAGED 2 OF 7", "DAMAGED 99999999999999999999"]),
    st.text(alphabet="AB 0123456789", max_size=12),
)


def py_number(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    return value if value.is_finite() else None


def py_count(text):
    value = py_number(text)
    return None if value is None else int(value)


def py_first_number(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text)
    if not m:
        return None
    n = int(m.group(0))
    return n if n < 2 ** 31 else None


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=40))
def test_read_count_and_equals_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", read_count("v").alias("n"), number_equals("v", 1).alias("one")).collect()
    for r in rows:
        assert r.n == py_count(r.v), r.v
        assert r.one == (py_number(r.v) == 1), r.v


@SETTINGS
@given(st.lists(damage_text, min_size=1, max_size=40))
def test_first_number(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", first_number("v").alias("n")).collect():
        assert r.n == py_first_number(r.v), r.v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \t\n", max_size=8)), min_size=1, max_size=30))
def test_clean_upper(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", clean_upper("v").alias("c")).collect():
        want = None if r.v is None else re.sub(r"\s+", " ", r.v.upper().strip(" \t\n"))
        assert r.c == want, repr(r.v)


counts = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f", None]), st.integers(0, 5)),
                  min_size=0, max_size=30)


def _groups(pairs):
    # One row per key, as ranking operators see grouped results.
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


@SETTINGS
@given(counts, st.integers(1, 4))
def test_competition_rank_matches_definition(spark, pairs, parts):
    groups = _groups(pairs)
    df = spark.createDataFrame(list(groups.items()), "k string, metric bigint").repartition(parts)
    got = {r.k: r.pos for r in competition_rank(df).collect()}
    want = {k: 1 + sum(1 for v in groups.values() if v > m) for k, m in groups.items()}
    assert got == want


@SETTINGS
@given(counts, st.integers(1, 4), st.integers(1, 6), st.integers(0, 6))
def test_rank_band_and_row_numbers(spark, pairs, parts, first, width):
    groups = _groups(pairs)
    df = spark.createDataFrame(list(groups.items()), "k string, metric bigint").repartition(parts)
    order = [F.col("metric").desc(), F.col("k").asc_nulls_last()]
    ranked = sorted(groups.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    last = first + width
    got = [(r.k, r.metric, r.pos) for r in rank_band(df, order, first, last).orderBy("pos").collect()]
    want = [(k, m, i + 1) for i, (k, m) in enumerate(ranked) if first <= i + 1 <= last]
    assert got == want
    numbered = sorted((r.pos, r.k) for r in row_numbers(df, "metric", "k").collect())
    assert numbered == [(i + 1, k) for i, (k, _) in enumerate(ranked)]


@SETTINGS
@given(counts, st.integers(1, 4))
def test_leaders_keep_all_ties(spark, pairs, parts):
    groups = _groups(pairs)
    df = spark.createDataFrame(list(groups.items()), "k string, metric bigint").repartition(parts)
    got = Counter(r.k for r in leaders(df).collect())
    best = max(groups.values(), default=None)
    assert got == Counter(k for k, v in groups.items() if v == best)


def test_row_digest_separates_null_empty_and_microseconds(spark):
    import datetime as dt

    from crashlens.operators.dedup import distinct_rows, distinct_rows_by_digest, row_digest

    t = dt.datetime(2025, 3, 1, 8, 0, 0, 1)
    rows = [
        ("a", None, t),
        ("a", None, t),
        ("a", "", t),
        ("a", None, t.replace(microsecond=2)),
        ('a","b', None, t),
        ("a", '","b', t),
        (None, None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "x string, y string, ts timestamp")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert len(set(digests)) == 6
    assert sorted(map(tuple, distinct_rows_by_digest(df).collect()), key=repr) == sorted(
        map(tuple, distinct_rows(df).collect()), key=repr
    )


def test_mark_listed_flags_every_row_and_respects_the_bound(spark):
    from crashlens.operators.joins import keep_listed, mark_listed

    rows = spark.createDataFrame([("TX", 1), ("TX", 2), ("CA", 3), (None, 4), ("NM", 5)], "state string, n int")
    # The list holds three values but only the first two (its bound) count.
    listed = spark.createDataFrame([("TX", 9), ("CA", 8), ("NM", 7)], "state string, metric int").orderBy(
        F.desc("metric")
    )
    flagged = {r.n: r.in_top for r in mark_listed(rows, "state", listed, 2, "in_top").collect()}
    assert flagged == {1: True, 2: True, 3: True, 4: False, 5: False}
    assert sorted(r.n for r in keep_listed(rows, "state", listed, 2).collect()) == [1, 2, 3]


def test_row_numbers_with_most_rows_tied(spark):
    rows = [(1, f"k{n:04d}") for n in range(2000)] + [(5, "top"), (1, None), (0, "last")]
    df = spark.createDataFrame(rows, "metric int, k string").repartition(8)
    got = [r.k for r in row_numbers(df, "metric", "k").orderBy("pos").collect()]
    assert got == ["top", *[f"k{n:04d}" for n in range(2000)], None, "last"]
