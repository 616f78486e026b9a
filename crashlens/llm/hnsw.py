"""Nearest neighbours by inner product from small-world graphs, one per shard.

Each shard's vectors form a hierarchical navigable small-world graph.  Its
levels are flat arrays of neighbour places, and both building and searching
move many vectors through the graph at once, so the work is array arithmetic.

In large tables, vectors that point the same way share a shard.  A query visits
the shards around the centres nearest to it, and their results are merged.  A sample
tells how many centres that takes: few where vectors gather in groups, however many
shards there are, but most of them where vectors point anywhere.

Inner products become distances by one more component that brings all vectors
to the same length; queries have zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import stored, wider_schema

SHARD_ROWS = 16_384
LINKS = 16
BUILD_BREADTH = 64
SEARCH_BREADTH = 128
BLOCK = 512
#: Up to so many shards, every query visits all of them.
FEW_SHARDS = 8
#: Centres at most, and vectors sampled to place them.
MOST_CENTRES, SAMPLE = 4096, 65_536
#: The share of near neighbours that should lie around the centres visited.
WITHIN_REACH = 0.97


@dataclass
class Graph:
    """``vectors`` and, per level, ``neighbours[level][place]``: the places it
    links to, filled up with -1.  Level n holds the first ``sizes[n]`` vectors."""

    vectors: np.ndarray
    neighbours: list[np.ndarray]
    sizes: list[int]


def _best(places: np.ndarray, nearness: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest of each row, nearest first."""
    if nearness.shape[1] > most:
        part = np.argpartition(-nearness, most - 1, axis=1)[:, :most]
        places, nearness = np.take_along_axis(places, part, 1), np.take_along_axis(nearness, part, 1)
    order = np.argsort(-nearness, axis=1, kind="stable")
    return np.take_along_axis(places, order, 1), np.take_along_axis(nearness, order, 1)


def _walk(graph: Graph, level: int, queries: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """From the places in ``start`` (one row per query), the ``breadth``
    nearest vectors that a best-first walk over one level finds."""
    rows = np.arange(len(queries))[:, None]
    links, vectors = graph.neighbours[level], graph.vectors
    seen = np.zeros((len(queries), graph.sizes[level] + 1), bool)  # the last column stands for -1
    seen[rows, start] = seen[:, -1] = True
    places = np.full((len(queries), breadth), -1)
    nearness = np.full((len(queries), breadth), -np.inf, np.float32)
    width = min(start.shape[1], breadth)
    near = np.einsum("qd,qkd->qk", queries, vectors[start]).astype(np.float32)
    near[start < 0] = -np.inf
    places[:, :width], nearness[:, :width] = _best(start, near, width)
    done = places < 0
    while not done.all():
        # Two at a time: each query's nearest places whose neighbours are not known yet.
        going = np.flatnonzero(~done.all(1))
        turn = np.argsort(done[going], axis=1, kind="stable")[:, :2]
        chosen = np.where(np.take_along_axis(done[going], turn, 1), -1, np.take_along_axis(places[going], turn, 1))
        done[going[:, None], turn] = True
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(going), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        new = ~seen[going[:, None], found]
        seen[going[:, None], found] = True
        found = np.where(new, found, -1)
        near = np.einsum("qd,qkd->qk", queries[going], vectors[found])
        near[~new] = -np.inf
        known = done[going]
        merged = np.concatenate([places[going] * 2 + known, found * 2 + (found < 0)], axis=1)
        merged, nearness[going] = _best(merged, np.concatenate([nearness[going], near], axis=1), breadth)
        places[going], done[going] = merged >> 1, (merged & 1 == 1) | np.isneginf(nearness[going])
    return places, nearness


def _diverse(vectors: np.ndarray, places: np.ndarray, nearness: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links per row out of candidates sorted by nearness: one
    that is nearer to a link taken before than to the row itself gives way,
    and fills up the list only if room is left."""
    candidates = vectors[places]
    between = np.matmul(candidates, candidates.transpose(0, 2, 1))
    valid = ~np.isneginf(nearness)
    taken = np.zeros(places.shape, bool)
    for column in range(places.shape[1]):
        closer = (taken & (between[:, column] > nearness[:, column, None])).any(1)
        taken[:, column] = valid[:, column] & ~closer & (taken.sum(1) < most)
    order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
    links = np.full((len(places), most), -1)
    links[:, : order.shape[1]] = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(places, order, 1), -1)
    return links


def _link_back(graph: Graph, level: int, new: np.ndarray) -> None:
    """Let the places that ``new`` ones link to link back, keeping the best."""
    links = graph.neighbours[level]
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    touched, first, count = np.unique(target, return_index=True, return_counts=True)
    for start in range(0, len(touched), BLOCK):
        own = touched[start : start + BLOCK]
        width = int(count[start : start + BLOCK].max())
        column = np.arange(width)[None, :]
        offered = np.where(
            column < count[start : start + BLOCK, None],
            source[np.minimum(first[start : start + BLOCK, None] + column, len(source) - 1)], -1,
        )
        every = np.sort(np.concatenate([links[own], offered], axis=1), axis=1)
        every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
        near = np.einsum("qd,qkd->qk", graph.vectors[own], graph.vectors[every])
        near[(every < 0) | (every == own[:, None])] = -np.inf
        every, near = _best(every, near, 3 * links.shape[1])
        links[own] = _diverse(graph.vectors, every, near, links.shape[1])


def build(vectors: np.ndarray) -> Graph:
    """The graph of ``vectors`` (all of one length, in random order).  Each
    upper level holds one in ``LINKS`` of the level below."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    graph = Graph(vectors, [np.full((n, LINKS if level else 2 * LINKS), -1) for level, n in enumerate(sizes)], sizes)
    done = 0
    while done < len(vectors):
        # A block enters together: it meets what stands before it in the graph, and itself directly.
        end = min(len(vectors), done + max(4 * LINKS, min(BLOCK, done)))
        block = np.arange(done, end)
        own = vectors[block] @ vectors[block].T
        np.fill_diagonal(own, -np.inf)
        start = np.zeros((len(block), 1), int)
        for level in reversed(range(len(sizes))):
            entering = block[block < sizes[level]]
            if done:
                breadth = BUILD_BREADTH if len(entering) else 1
                start, near = _walk(graph, level, vectors[block], start, breadth)
            if len(entering):
                n = len(entering)
                places, nearness = np.broadcast_to(entering, (n, n)), own[:n, :n]
                if done:
                    places = np.concatenate([start[:n], places], axis=1)
                    nearness = np.concatenate([near[:n], nearness], axis=1)
                places, nearness = _best(places, nearness, BUILD_BREADTH)
                graph.neighbours[level][entering] = _diverse(vectors, places, nearness, graph.neighbours[level].shape[1])
                _link_back(graph, level, entering)
        done = end
    return graph


def search(graph: Graph, queries: np.ndarray, breadth: int) -> np.ndarray:
    """Places of about the ``breadth`` vectors nearest to each query, nearest first, -1 for none."""
    start = np.zeros((len(queries), 1), int)
    for level in reversed(range(1, len(graph.sizes))):
        start = _walk(graph, level, queries, start, 8)[0]
    return _walk(graph, 0, queries, start, breadth)[0]


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all of them zero; null is not usable."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_shard(batches: Iterator[pa.RecordBatch], k: int, breadth: int) -> Iterator[pa.RecordBatch]:
    """One shard's rows: first its vectors, then all queries."""
    ids, vectors, shard = [], [], None
    for batch in batches:
        rows = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        ids.append(batch["id"].to_numpy()[~is_query])
        vectors.append(rows[~is_query])
        if is_query.any() and shard is None:
            shard = _Shard(np.concatenate(ids), np.concatenate(vectors))
        for start in range(0, int(is_query.sum()), BLOCK):
            own = slice(start, start + BLOCK)
            yield shard.nearest(batch["id"].to_numpy()[is_query][own], rows[is_query][own], k, breadth)


class _Shard:
    """Distinct vectors in a graph, with the ids that share each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        if not len(ids):
            return
        distinct, group = np.unique(self.vectors, axis=0, return_inverse=True)
        chance = np.random.default_rng(len(ids)).permutation(len(distinct))
        place = np.argsort(chance)[group.ravel()]
        self.members = np.argsort(place, kind="stable")
        self.counts = np.bincount(place)
        self.firsts = np.cumsum(self.counts) - self.counts
        distinct = distinct[chance].astype(np.float64)
        squares = (distinct**2).sum(1)
        self.scale = float(np.sqrt(squares.max()))
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.graph = build((np.column_stack([distinct, rest]) / self.scale).astype(np.float32))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, breadth: int) -> pa.RecordBatch:
        found = np.zeros((0, 3))
        if len(self.ids):
            wide = np.column_stack([queries, np.zeros(len(queries))])
            wide /= np.linalg.norm(wide, axis=1, keepdims=True)
            places = search(self.graph, wide.astype(np.float32), max(breadth, k + 1))[:, : 2 * k + 2]
            query, column = np.nonzero(places >= 0)
            place = places[query, column]
            # Of equal vectors the smallest ids come first, and more than k and the query's own are never needed.
            copies = np.minimum(self.counts[place], k + 1)
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            member, query = self.members[np.repeat(self.firsts[place], copies) + nth], np.repeat(query, copies)
            other = self.ids[member] != query_ids[query]
            member, query = member[other], query[other]
            score = np.einsum("nd,nd->n", queries[query].astype(np.float64), self.vectors[member].astype(np.float64))
            order = np.lexsort([self.ids[member], -score, query])
            member, query, score = member[order], query[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            kept = rank < k
            return pa.record_batch({"query_id": query_ids[query[kept]], "vec_id": self.ids[member[kept]], "score": score[kept]})
        return pa.record_batch({"query_id": query_ids[:0], "vec_id": query_ids[:0], "score": found[:, 0]})


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, which brings them all to length 1."""
    vectors = vectors.astype(np.float64) / longest
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(1)))]).astype(np.float32)


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` directions in which the sampled vectors gather."""
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:count]]
    for _ in range(8):
        nearest = np.concatenate([(sample[at : at + 4096] @ centres.T).argmax(1) for at in range(0, len(sample), 4096)])
        order = np.argsort(nearest, kind="stable")
        number, first = np.unique(nearest[order], return_index=True)
        centres[number] = np.add.reduceat(sample[order], first, axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _visits(sample: np.ndarray, level: np.ndarray, centres: np.ndarray) -> int:
    """How many of its nearest centres a query must visit, judged by where the five
    nearest neighbours of some sampled vectors lie.  Neighbours in the whole table
    are nearer still."""
    asked = np.column_stack([sample[:512], np.zeros(len(sample[:512]))]).astype(np.float32)
    near = asked @ level.T
    np.fill_diagonal(near, -np.inf)
    found = np.argpartition(-near, 4, axis=1)[:, :5]
    home = (level[found] @ centres.T).argmax(2)
    to_centres = asked @ centres.T
    nearer = (to_centres[:, None, :] > np.take_along_axis(to_centres, home, 1)[:, :, None]).sum(2)
    return int(np.quantile(nearer, WITHIN_REACH)) + 1


def _with_centres(vectors: DataFrame, centres: np.ndarray, longest: float | None, visits: int) -> DataFrame:
    """``vectors`` with the numbers of their ``visits`` nearest centres; without ``longest`` they are queries."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                rows = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                level = _level(rows, longest) if longest else np.column_stack([rows, np.zeros(len(rows), np.float32)])
                near = level @ centres.T
                found = np.argpartition(-near, visits - 1, axis=1)[:, :visits].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * visits, pa.int32()), found.ravel())
                yield pa.record_batch([batch["id"], batch["vector"], lists], ["id", "vector", "centres"])

    return vectors.mapInArrow(find, wider_schema(vectors, centres="array<int>"))


def _in_shards(vectors: DataFrame, queries: DataFrame, count: int, longest: float, shard_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Both tables with the ``shard`` where each vector is, or where each query
    looks, and the number of shards.  Around crowded centres there are several."""
    wanted = min(MOST_CENTRES, -(-count // shard_rows))
    if wanted <= FEW_SHARDS:
        # Every query would visit them all, so chance may spread the vectors evenly.
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(wanted - 1)))
        anywhere = F.pmod(F.xxhash64("id"), F.lit(wanted)).cast("int")
        return vectors.withColumn("shard", anywhere), queries.withColumn("shard", everywhere), wanted
    drawn = vectors.orderBy(F.xxhash64("id", F.lit(1))).limit(min(SAMPLE, 256 * wanted)).select("vector").collect()
    sample = np.array([row.vector for row in drawn])
    level = _level(sample, longest)
    centres = _centres(level, wanted)
    visits = _visits(sample, level, centres)
    placed = stored(_with_centres(vectors, centres, longest, 1).withColumn("centre", F.col("centres")[0]).drop("centres"), "placed-vectors")
    held = dict(placed.groupBy("centre").count().collect())
    parts = np.array([-(-held.get(centre, 0) // shard_rows) for centre in range(wanted)])
    firsts = np.cumsum(parts) - parts
    # A row per centre.
    table = F.broadcast(vectors.sparkSession.createDataFrame(
        [(centre, int(first), int(n)) for centre, (first, n) in enumerate(zip(firsts, parts)) if n], "centre int, first int, parts int"
    ))
    own = placed.join(table, "centre").withColumn("shard", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = _with_centres(queries, centres, None, visits).select("id", "vector", F.explode("centres").alias("centre")).join(table, "centre")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("parts") - 1)))
    return own.select("id", "vector", "shard"), asked.select("id", "vector", "shard"), int(parts.sum())


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS, breadth: int = SEARCH_BREADTH
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    rows of ``vectors`` with the largest inner product that the graphs find.

    Both tables have an integer ``id``, no two alike, and a ``vector`` of
    floats.  A query never finds its own id.  Equal scores go to the smaller id.
    Vectors that are null, zero or not finite take no part, nor do those whose
    length is not the most common one.  Scores are computed in double precision
    from the given vectors.  Shards hold about ``shard_rows`` vectors.
    """
    columns = [F.col("id").cast("long").alias("id"), "vector"]
    vectors, queries = (t.where(usable("vector")).select(*columns) for t in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    common = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("vectors"), F.max(square).alias("square"))
    common = common.orderBy(F.col("vectors").desc(), "length").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.where(F.size("vector") == common.length) for t in (vectors, queries))
    own, asked, shards = _in_shards(vectors, queries, common.vectors, common.square**0.5, shard_rows)
    together = own.withColumn("is_query", F.lit(False)).unionByName(asked.withColumn("is_query", F.lit(True)))
    together = together.repartitionById(shards, F.col("shard")).sortWithinPartitions("is_query", "id")
    found = together.mapInArrow(
        lambda batches: _search_shard(batches, k, breadth), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
