"""Clustering around centroids, against plain comparison of all distances."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import centroids


def plain_nearest(vectors, middles):
    distances = ((vectors[:, None] - middles[None]) ** 2).sum(-1)
    number = distances.argmin(1)
    return number, distances[np.arange(len(vectors)), number]


@pytest.mark.parametrize("spread", [1, 3, 50])
def test_search_finds_the_nearest_centroid_and_keeps_ties_in_order(spread):
    chance = np.random.default_rng(spread)
    for k in (1, 2, 7, 40):
        vectors, middles = (chance.integers(-spread, spread + 1, (n, 3)) for n in (500, k))
        number, distance = centroids.Orchard(middles).nearest(vectors)
        want = plain_nearest(vectors, middles)
        assert (number == want[0]).all() and (distance == want[1]).all()


def test_clusters_of_odd_vectors(spark):
    good = [(i, [(i * 7 % 11) / 4 - 1, (i * 5 % 13) / 4]) for i in range(60)]
    odd = [(100, None), (101, [1.0]), (102, [1.0, None]), (103, [float("nan"), 1.0]), (104, [1.0, float("inf")]), (105, [])]
    rows = good + [good[3], (None, [0.3, -0.2]), (200, [1e30, -1e30])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    grids = centroids.grid_vectors(vectors, 2, 4.0)
    order = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    first = centroids.first_centroids(grids, 5, order)
    found, last = centroids.cluster(grids, first, 3)

    grid = np.clip(np.floor(np.float32([vector for _, vector in rows]).astype(float) * 4), -(1 << 26), 1 << 26).astype(int)
    # An id that is null comes last.
    by_order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, sha256(str(rows[i][0]).encode()).hexdigest()))
    middles = grid[by_order[:5]]
    assert (first == middles).all()
    for _ in range(3):
        number = plain_nearest(grid, middles)[0]
        middles = np.array([grid[number == n].sum(0) // max(1, (number == n).sum()) if (number == n).any() else middles[n] for n in range(5)])
    assert (last == middles).all()
    number, distance = plain_nearest(grid, middles)
    got = sorted(map(tuple, found.collect()), key=repr)
    assert got == sorted(zip([i for i, _ in rows], number.tolist(), distance.tolist()), key=repr)


def test_fewer_vectors_than_centroids_and_none_at_all(spark):
    for rows in ([(1, [1.0]), (2, [3.0])], []):
        grids = centroids.grid_vectors(spark.createDataFrame(rows, "id long, vector array<float>"), 1, 1.0)
        first = centroids.first_centroids(grids, 16, F.col("id"))
        found, last = centroids.cluster(grids, first, 2)
        assert len(last) == len(rows)
        assert sorted(map(tuple, found.collect())) == [(i, n, 0) for n, (i, _) in enumerate(rows)]
