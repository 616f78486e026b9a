"""Joins between record tables.

Units, persons and charges meet on the pair (CRASH_ID, UNIT_NBR), compared as
text; damages meet on CRASH_ID alone.  Null keys never match.  Hash
partitioning on the *pair* spreads the catch-all crash id, whose unit numbers
are distinct, over all partitions.  Joins on CRASH_ID alone are done after
reducing the big side to one row per crash wherever the result allows, so a
crash id holding a large share of rows never lands in one task.

Broadcasting is used only for sides with a proven size bound (a top-k list,
a one-row aggregate); everything else is left to Spark's planner and adaptive
execution, which broadcasts at run time whatever turns out small and splits
skewed partitions of sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")


def keys_of(df: DataFrame, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Distinct non-null key tuples of ``df``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.select(*keys).where(cond).distinct()


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (null never matches)."""
    return df.join(keys_of(other, keys), list(keys), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``other``; rows with a null
    key are kept, since null matches nothing."""
    return df.join(keys_of(other, keys), list(keys), "left_anti")


def keep_listed(df: DataFrame, column: str, listed: DataFrame, bound: int) -> DataFrame:
    """Rows of ``df`` whose ``column`` value appears in ``listed``.

    ``listed`` must hold at most ``bound`` rows (a top-k list); that proven
    bound is what makes the broadcast safe at any data size.
    """
    values = listed.select(F.col(column)).limit(bound)
    return df.join(F.broadcast(values), [column], "left_semi")


def mark_listed(df: DataFrame, column: str, listed: DataFrame, bound: int, flag: str) -> DataFrame:
    """All rows of ``df`` with a boolean ``flag``: whether ``column`` appears
    in ``listed`` (false for null).  Like :func:`keep_listed`, ``listed`` must
    hold at most ``bound`` rows, which bounds the broadcast."""
    values = listed.select(F.col(column)).limit(bound).distinct().withColumn(flag, F.lit(True))
    return df.join(F.broadcast(values), [column], "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def absent_from(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``other`` (null keys are kept).

    Same rows as :func:`anti_join`, written as an outer join plus a null test.
    The optimizer moves anti joins below a preceding aggregation on the same
    keys, back onto raw rows; the outer join stays where it is, so when
    ``df`` is already reduced to one row per key, the join sees one row per
    key on each side and a key holding a large share of the raw rows cannot
    skew it.
    """
    marked = keys_of(other, keys).withColumn("_present", F.lit(True))
    return df.join(marked, list(keys), "left").where(F.col("_present").isNull()).drop("_present")
