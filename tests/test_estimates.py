"""Approximate answers checked against exact counts, and linked-crash groups
checked against a brute-force union-find on the collected pairs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import duck

from crashlens import jobs
from crashlens.operators.components import vin_linked_crash_groups
from crashlens.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_crashes_per_make_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.VEH_MAKE_ID: r.crashes_estimate for r in jobs.approx_distinct_crashes_per_make(spark, folder).collect()}
    exact = dict(duck(folder).sql(
        "SELECT VEH_MAKE_ID, count(DISTINCT CRASH_ID) FROM units GROUP BY VEH_MAKE_ID").fetchall())
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert abs(got[make] - n) <= 0.05 * n + 2, (make, got[make], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_alcohol_zips_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.approx_top_alcohol_zips(spark, folder).collect()
    counts = dict(duck(folder).sql(
        "SELECT DRVR_ZIP, count(*) FROM persons WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL "
        "GROUP BY DRVR_ZIP").fetchall())
    n = sum(counts.values())
    c5 = sorted(counts.values(), reverse=True)[:5][-1]
    assert len(rows) == min(5, len(counts))
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert len({r.DRVR_ZIP for r in rows}) == len(rows)
    for r in rows:
        assert counts[r.DRVR_ZIP] >= c5 - 0.001 * n
        assert abs(r.metric_estimate - counts[r.DRVR_ZIP]) <= 0.001 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_lag_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.approx_report_lag_quantiles(spark, folder).collect()
    lags = defaultdict(list)
    for _, sev, lag in duck(folder).sql(
        "SELECT DISTINCT CRASH_ID, CRASH_SEV_ID, (epoch_us(RPT_RCVD_TS) - epoch_us(CRASH_TS)) / 3600000000.0 "
        "FROM crashes WHERE RPT_VERSION_NBR = 1").fetchall():
        lags[sev].append(lag)
    assert {r.CRASH_SEV_ID for r in rows} == set(lags)
    for r in rows:
        values = lags[r.CRASH_SEV_ID]
        n = len(values)
        for q, v in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours), (0.99, r.p99_lag_hours)):
            assert any(abs(v - x) < 1e-9 for x in values)
            at_most = sum(1 for x in values if x <= v + 1e-9)
            below = sum(1 for x in values if x < v - 1e-9)
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def brute_force_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = defaultdict(list)
    for crash, vin in pairs:
        parent.setdefault(crash, crash)
        by_vin[vin].append(crash)
    for crashes in by_vin.values():
        for c in crashes[1:]:
            a, b = find(crashes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            gid = min(group)
            for c in group:
                out[c] = (gid, len(group))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vin_groups_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    pairs = duck(folder).sql("SELECT DISTINCT CRASH_ID, VIN FROM units WHERE VIN IS NOT NULL").fetchall()
    want = brute_force_groups(pairs)
    got = {r.CRASH_ID: (r.group_id, r.group_size) for r in jobs.vin_linked_crash_groups(spark, folder).collect()}
    assert got == want


def test_vin_groups_chain_through_crashes(spark):
    # Made-up units: crash 1-2 share VIN A, 2-3 share B, 3-4 share C; 9 stands alone.
    rows = [("1", "A"), ("2", "A"), ("2", "B"), ("3", "B"), ("3", "C"), ("4", "C"), ("9", "Z"), ("9", None),
            ("5", "D"), ("5", "D")]
    units = spark.createDataFrame(rows, "CRASH_ID string, VIN string")
    got = {r.CRASH_ID: (r.group_id, r.group_size) for r in vin_linked_crash_groups(units).collect()}
    assert got == {c: ("1", 4) for c in "1234"}
    assert Counter(v[1] for v in got.values()) == {4: 4}


@pytest.mark.parametrize("min_hot_rows", [0, 3])
def test_vin_groups_same_when_keys_count_as_hot(spark, sf0001, min_hot_rows):
    """With a low hot-key threshold, members, links and labels take the
    broadcast path for hot keys; the groups must not change."""
    pairs = duck(sf0001).sql("SELECT DISTINCT CRASH_ID, VIN FROM units WHERE VIN IS NOT NULL").fetchall()
    units = read_table(spark, sf0001, "units")
    got = {
        r.CRASH_ID: (r.group_id, r.group_size)
        for r in vin_linked_crash_groups(units, max_hot_keys=50, min_hot_rows=min_hot_rows).collect()
    }
    assert got == brute_force_groups(pairs)


def test_vin_groups_with_one_hot_vin_and_hot_crash(spark):
    # Made-up units: VIN H links crashes 1-6, crash 7 holds VINs P..T and
    # links to 8 through T; 20-21 share VIN Q2.  H and 7 are the hot keys.
    rows = [(str(c), "H") for c in range(1, 7)] * 3
    rows += [("7", v) for v in "PQRST"] * 2 + [("8", "T"), ("20", "Q2"), ("21", "Q2"), ("30", "Z")]
    units = spark.createDataFrame(rows, "CRASH_ID string, VIN string")
    want = brute_force_groups(set(rows))
    for threshold in (0, 4, 100_000):
        got = {
            r.CRASH_ID: (r.group_id, r.group_size)
            for r in vin_linked_crash_groups(units, max_hot_keys=2, min_hot_rows=threshold).collect()
        }
        assert got == want


def test_vin_groups_leave_no_tables_in_the_catalog(spark):
    """Labelling drops the bucketed pair tables it created from the catalog;
    the result no longer reads them."""
    # Made-up units: crashes 1 and 2 share VIN A.
    units = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "B")], "CRASH_ID string, VIN string")
    before = {t.name for t in spark.catalog.listTables()}
    groups = vin_linked_crash_groups(units)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert sorted(map(tuple, groups.collect())) == [("1", "1", 2), ("2", "1", 2)]
