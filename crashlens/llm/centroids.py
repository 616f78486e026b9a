"""Clustering vectors around centroids, with exact integers throughout.

Every round finds each vector's nearest centroid by Orchard's search.  For each
centroid there is a list of all others, nearest first.  A vector goes down the
list of the nearest centroid it knows.  As soon as it meets a nearer one it
changes to that one's list, passing over those it has measured before.  It stops
when the next on the list is more than twice as far from the list's centroid as
the vector is: nothing from there on can be nearer.

Only sums per centroid and component leave the tasks, so what the driver sees
depends on the number of centroids, never on that of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import stored

#: Components beyond this count as this, so that squared distances of up to 127 components fit 64 bits.
LARGEST = 1 << 26
BLOCK = 8192


def grid_vectors(vectors: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """The rows (id, vector) of ``vectors`` whose vector has just ``dimensions``
    components, none of them null or not finite, as ``grid``: each component
    times ``scale``, rounded down."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size("vector") == dimensions) & finite).select("id", "vector")

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(batch["vector"].flatten().to_numpy().astype(np.float64) * scale)
            grid = np.clip(values, -LARGEST, LARGEST).astype(np.int32)
            offsets = pa.array(np.arange(batch.num_rows + 1) * dimensions, pa.int32())
            yield pa.record_batch([batch["id"], pa.ListArray.from_arrays(offsets, grid)], ["id", "grid"])

    return usable.mapInArrow(scaled, f"id {vectors.schema['id'].dataType.simpleString()}, grid array<int>")


def first_centroids(grids: DataFrame, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors (all, if fewer) that come first by ``order``, one per row."""
    first = grids.orderBy(order.asc_nulls_last(), "grid").limit(k).select("grid").collect()
    return np.array([row.grid for row in first], np.int64).reshape(len(first), -1 if first else 0)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors - centroids) ** 2).sum(-1)


class Orchard:
    """Finds nearest centroids; of equally near ones that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        between = np.stack([_distances(centroid, centroids) for centroid in centroids])
        self.lists = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each vector's nearest centroid.  All
        vectors search at once, each with its own list, place and marks."""
        n, k = len(vectors), len(self.centroids)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = _distances(vectors, self.centroids[0])
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        going = np.arange(n)
        while len(going):
            # Twice the distance is four times its square.
            inside = self.between[best[going], place[going]] <= 4 * distance[going]
            going = going[inside]
            candidate = self.lists[best[going], place[going]]
            place[going] += 1
            new = ~visited[going, candidate]
            asking, candidate = going[new], candidate[new]
            visited[asking, candidate] = True
            found = _distances(vectors[asking], self.centroids[candidate])
            nearer = (found < distance[asking]) | ((found == distance[asking]) & (candidate < best[asking]))
            moved = asking[nearer]
            best[moved], distance[moved], place[moved] = candidate[nearer], found[nearer], 0
            going = going[place[going] < k]
        return best, distance


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(start, BLOCK)
            yield batch, batch["grid"].flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def moved_centroids(grids: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of the vectors nearest to it, each
    component rounded down; one without vectors stays."""
    k, dimensions = centroids.shape
    search = Orchard(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors in _blocks(batches, dimensions):
            cluster = search.nearest(vectors)[0]
            order = np.argsort(cluster, kind="stable")
            number, first, count = np.unique(cluster[order], return_index=True, return_counts=True)
            total = np.add.reduceat(vectors[order], first, axis=0)
            yield pa.record_batch([
                pa.array(np.repeat(number, dimensions)), pa.array(np.tile(np.arange(dimensions), len(number))),
                pa.array(total.ravel()), pa.array(np.repeat(count, dimensions)),
            ], ["cluster", "component", "total", "vectors"])

    parts = grids.mapInArrow(sums, "cluster long, component long, total long, vectors long")
    # One row per centroid and component; decimals hold sums over any number of vectors.
    totals = parts.groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(28,0)")).alias("total"), F.sum("vectors").alias("vectors")
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster, row.component] = int(row.total) // row.vectors
    return moved


def cluster(grids: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) for every row of ``grids`` (id, grid), and the
    final centroids, after moving the given ones ``rounds`` times.

    ``distance`` is squared.  Repeated rows and null ids are assigned like all
    others.  Without centroids, as from an empty table, there are no rows.
    """
    kind = grids.schema["id"].dataType.simpleString()
    schema = f"id {kind}, cluster int, distance long"
    if not len(centroids):
        return grids.sparkSession.createDataFrame([], schema), centroids
    grids = stored(grids, "grid-vectors")
    for _ in range(rounds):
        centroids = moved_centroids(grids, centroids)
    search = Orchard(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _blocks(batches, centroids.shape[1]):
            number, distance = search.nearest(vectors)
            yield pa.record_batch([batch["id"], pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return grids.mapInArrow(assign, schema), centroids
