"""Whole-row deduplication and copy statistics.

Units and charges carry exact copies from the export.  Copies are rows equal
in *every* column, null equal to null; no key is assumed, so two rows with the
same crash and unit number that differ anywhere both stay.  ``distinct()``
hashes the whole row, so even a crash id holding a third of all rows spreads
over every shuffle partition, and the map side drops copies before the
shuffle (partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column reduced to one."""
    return df.distinct()


def row_digest(df: DataFrame) -> Column:
    """SHA-256 (as hex) of an unambiguous text form of the whole row: rows
    equal in every column (null equal to null) share a digest, and any other
    two rows differ in it but for a SHA-256 collision.

    The text form is the JSON object of the row's columns.  JSON leaves out
    null fields, so null and '' give different text; timestamps enter as
    microseconds since the epoch, since their JSON form keeps milliseconds
    only.  A state store keyed by the digest holds 64 characters per row
    instead of the whole row.
    """
    fields = []
    for f in df.schema.fields:
        c = df[f.name]
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        fields.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def distinct_rows_by_digest(df: DataFrame) -> DataFrame:
    """The rows of :func:`distinct_rows`, found by :func:`row_digest`: for
    streaming deduplication, whose state then keeps digests, not rows."""
    return df.withColumn("_row_digest", row_digest(df)).dropDuplicates(["_row_digest"]).drop("_row_digest")


def copy_counts(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: copy_groups (distinct rows occurring more than once), extra_rows
    (rows minus distinct rows) and max_copies (largest occurrence count; 1
    without copies, 0 for an empty table)."""
    counted = copy_counts(df, "_copies")
    return counted.agg(
        F.count(F.when(F.col("_copies") > 1, 1)).alias("copy_groups"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.coalesce(F.max("_copies"), F.lit(0)).cast("bigint").alias("max_copies"),
    )
