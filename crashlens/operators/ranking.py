"""Counting and ranking over grouped results.

Rankings here are always applied to *aggregated* rows (one row per group),
never to raw records, and they are arranged so that no step pulls an
unbounded set of rows into one task:

* top-k and rank bands use ``orderBy(...).limit(k)``, which Spark plans as
  ``TakeOrderedAndProject``: every partition keeps its own best ``k`` rows and
  only those are merged.
* leaders with ties are found by joining the groups to their one-row maximum
  (a single row, so broadcasting it is always safe) instead of a global window.
* dense competition ranks (``1 + number of strictly better groups``) are
  computed from the histogram of metric values, whose size is bounded by the
  number of *distinct* metric values, not by the number of groups.
* row numbers come from a distributed sort: the place within a partition plus
  the rows of earlier partitions.
* per-partition leaders use a window partitioned by the partition key, which
  Spark limits per group before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import work_root


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "metric") -> DataFrame:
    """Rows per value (or combination) of ``keys``; null forms a group of its own."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One-row table holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """One-row table with the number of distinct values of ``column``; a null
    value counts as one value, unlike ``count(DISTINCT ...)``."""
    return count_rows(df.select(column).distinct(), name)


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    pos: str = "pos",
) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order on the
    rows), numbered from 1 in column ``pos``."""
    return rank_band(df, order, 1, k, pos)


def rank_band(
    df: DataFrame,
    order: Sequence[Column],
    first: int,
    last: int,
    pos: str = "pos",
) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (inclusive, from 1) in ``order``.

    The limit runs before numbering, so only ``last`` rows per partition ever
    leave their task; the numbering window then sees at most ``last`` rows.
    """
    head = df.orderBy(*order).limit(last)
    numbered = head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(pos) >= first)


def leaders(df: DataFrame, metric: str = "metric", pos: str = "pos") -> DataFrame:
    """Every row whose ``metric`` equals the highest one (all tied leaders).

    The maximum is a one-row aggregate; the equi-join against it is broadcast
    because its size is exactly one row.  No rows in, no rows out; rows with a
    null metric never lead.
    """
    best = df.agg(F.max(metric).alias("_best"))
    return (
        df.join(F.broadcast(best), F.col(metric) == F.col("_best"), "inner")
        .drop("_best")
        .withColumn(pos, F.lit(1).cast("bigint"))
    )


def leaders_per_group(
    df: DataFrame, group: str | Sequence[str], metric: str = "metric", pos: str = "pos"
) -> DataFrame:
    """Within each group, every row tied for the highest ``metric``."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc())
    return (
        df.withColumn(pos, F.rank().over(w).cast("bigint"))
        .where(F.col(pos) == 1)
    )


def competition_rank(
    df: DataFrame, metric: str = "metric", pos: str = "pos", group: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by ``metric`` descending with ties sharing a rank and gaps
    after ties: ``pos = 1 + number of rows (in the same group) with a strictly
    higher metric``.

    Instead of sorting every row in one window, rows are reduced to a
    histogram ``(group, metric) -> rows``; a running sum over that much
    smaller table gives the rank of each metric value, which is joined back.
    """
    group = list(group)
    hist = df.groupBy(*group, metric).agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy(*group)
        .orderBy(F.col(metric).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.select(
        *group,
        metric,
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias(pos),
    )
    keys = [*group, metric]
    ranks = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in keys], pos)
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return df.join(ranks, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def row_numbers(df: DataFrame, metric: str = "metric", key: str = "key", pos: str = "pos") -> DataFrame:
    """Number all rows 1, 2, 3 ... by ``metric`` descending, then ``key``
    ascending with null last (``key`` must be unique, so the order is total).

    The rows are sorted over all tasks.  A row's number is its place within
    its sorted partition plus the rows of all earlier partitions, so neither
    all rows nor those tied at one metric ever meet in one task.
    """
    work_root(df.sparkSession)
    order = [F.col(metric).desc(), F.col(key).asc_nulls_last()]
    # Partition number in the high bits, place within the partition in the low
    # 33 bits; the checkpoint fixes both.
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort.
    earlier = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier")
    )
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(earlier), part == F.col("_part")).withColumn(
        pos, (F.col("_earlier") + place).cast("bigint")
    ).drop("_at", "_part", "_earlier")
