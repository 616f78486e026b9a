"""Mixing sources to target weights without wearing any source out.

Each source's share of the mix follows its weight, but no source is repeated
more than ``max_epochs`` times: what it cannot give is shared out among the
others by weight until every target is feasible.  Documents then enter as
many whole times as their source needs, and a seeded random part of them once
more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import stored

SLOTS = 1 << 16


def source_targets(sizes: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, weight).

    Every source gets its weight's share of ``total``, at most ``max_epochs``
    times its size.  A weight that is null or not positive gives no share.
    If all sources together cannot reach ``total``, each gives all it may.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    open_sources = sizes.where(weight > 0)
    level = 0.0
    while True:
        # The water level is the target per unit of weight; sources whose limit lies below it are full.
        full = limit <= weight * F.lit(level)
        taken, weights = open_sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        if not weights:
            break
        risen = (total - (taken or 0.0)) / weights
        if risen <= level:
            break
        level = risen
    return sizes.withColumn("target", F.least(limit, weight * F.lit(level)).cast("double"))


def repetitions(items: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, how often each item enters the mix, to ``items``
    (source, size, key), which also get their source's columns of ``targets``
    (source, source_size, target).

    Items of a source are ordered by a seeded hash of ``key``; all enter the
    whole number of times that fits the target, and the first ones once more
    until the rest is reached, to within half an item.  Sources are cut into
    hash slots, so sums run over slots first and no task orders a whole
    source.  Null is a source of its own.
    """
    chance = F.xxhash64("key", F.lit(seed))
    items = items.withColumns({"_chance": chance, "_slot": F.pmod(F.shiftright(chance, 40), F.lit(SLOTS))})
    slots = items.groupBy("source", "_slot").agg(F.sum("size").alias("_held"))
    before = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_below", F.coalesce(F.sum("_held").over(before), F.lit(0)))
    matched = lambda left, right, *keys: [left[k].eqNullSafe(right[k]) for k in keys]
    slots = slots.join(targets, matched(slots, targets, "source")).drop(targets["source"]).drop("_held")
    placed = items.join(slots, matched(items, slots, "source", "_slot")).drop(slots["source"]).drop(slots["_slot"])
    within = Window.partitionBy("source", "_slot").orderBy("_chance", "key", "size")
    until = F.col("_below") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = (epochs - F.floor(epochs)) * F.col("source_size")
    once_more = (until - F.col("size") / 2 < rest).cast("int")
    return placed.withColumn("copies", (F.floor(epochs) + once_more).cast("int")).drop("_chance", "_slot", "_below")


def words_in(text: str):
    """The number of words between white space (space, tab to carriage return); null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(items: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """Mix ``items`` (source, size, key) to ``weights`` (source, weight).

    The mix aims at ``share`` times all items' sizes.  Returns the items with
    source_size, target and copies.  Sources without a weight stay out.
    """
    items = stored(items, "mix-items")
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").drop(weights["source"])
    sizes = stored(sizes, "source-sizes")
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    targets = source_targets(sizes, total, max_epochs).drop("weight")
    return repetitions(items, targets, seed)


def repeating_weights(sources: DataFrame, pattern: list[float]) -> DataFrame:
    """(source, weight): the distinct sources in code-point order, null last,
    take the weights of ``pattern`` in turn.  The order comes from a
    distributed sort: places within a partition and partition sizes."""
    ordered = stored(
        sources.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
        .withColumn("_id", F.monotonically_increasing_id()), "sources",
    )
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    parts = ordered.groupBy(part.alias("_part")).count()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + place
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return ordered.join(parts, part == F.col("_part")).select(
        "source", F.get(weights, F.pmod(number, F.lit(len(pattern))).cast("int")).alias("weight")
    )


def repeated(docs: DataFrame, mixed: DataFrame, by: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` (key, copies) says for
    its value in ``by``.  ``mixed`` has one row per key; columns stay as they are."""
    chosen = mixed.where("copies > 0").select("key", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return docs.join(chosen, docs[by].eqNullSafe(chosen["key"])).select(*[docs[c] for c in docs.columns])
