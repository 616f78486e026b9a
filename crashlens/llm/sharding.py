"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets small enough
for one task's memory.  The second shuffles each bucket by Fisher and Yates
and writes it as one file.  A record's shard follows from its id and the
number of shards alone (jump consistent hashing): adding a shard moves records
only into the new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import slices, wider_schema

BUCKET_BYTES = 32 << 20


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach's jump consistent hash)."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    jumping, target = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    while len(jumping):
        shard[jumping] = target
        keys[jumping] = keys[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((keys[jumping] >> np.uint64(33)).astype(np.float64) + 1)
        target = ((target + 1) * step).astype(np.int64)
        jumping, target = jumping[target < shards], target[target < shards]
    return shard


def shard_of(key: str, shards: int) -> Column:
    """The shard of each row by its ``key`` column; null is a key like any other."""

    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return F.pandas_udf(jump, "int")(F.xxhash64(key))


def _shuffled(batches: Iterator[pa.RecordBatch], seed: int, bytes_out: int) -> Iterator[pa.RecordBatch]:
    """One bucket in random order, with each record's ``place``.  Sorting it
    first makes the order independent of how the records arrived."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy().copy()
    if not len(order):
        return
    bucket = table["bucket"][0].as_py()
    np.random.default_rng([seed, bucket]).shuffle(order)
    places = pa.array(np.arange(len(order), dtype=np.int64))
    # Rows are taken a run at a time, so a second whole copy is never held.
    for start in range(0, len(order), 1024):
        run = table.take(order[start : start + 1024]).append_column("place", places[start : start + 1024])
        yield from slices(run.combine_chunks().to_batches(), "text", bytes_out)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write every row of ``docs`` (doc_id, text and any other columns) to
    ``path`` as Parquet files in folders ``shard=0``, ``shard=1`` and so on,
    and return what was written.

    Each file is one shuffled bucket; ``bucket`` and ``place`` say where a
    record stands, and reading a shard's buckets in order gives its shuffled
    sequence.  Input columns of these three names are replaced.  Repeated rows
    are all written; an empty table writes no file.  A shard with more text,
    such as that of all rows without an id, has more buckets.
    """
    placed = docs.drop("shard", "bucket", "place").withColumn("shard", shard_of("doc_id", shards))
    held = dict(placed.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).collect())
    buckets = np.array([-(-held.get(shard, 0) // bucket_bytes) for shard in range(shards)])
    # One entry per shard: its first bucket and how many it has.
    first, count = (F.array(*map(F.lit, map(int, per_shard)))[F.col("shard")] for per_shard in (np.cumsum(buckets) - buckets, buckets))
    within = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), count)
    scattered = placed.withColumn("bucket", (first + within).cast("int"))
    schema = wider_schema(scattered, place="long")
    scattered = scattered.repartitionById(max(1, int(buckets.sum())), F.col("bucket"))
    shuffled = scattered.mapInArrow(partial(_shuffled, seed=seed, bytes_out=8 << 20), schema)
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
