"""Helpers that the operators share for moving rows through Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crashlens.llm.words import text_bytes
from crashlens.session import new_work_dir

SLICE_BYTES = 8 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so later
    steps neither compute it again nor depend on an executor that held it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts fill about ``limit``
    bytes, so memory stays bounded however long the texts are.  A row is
    never cut."""
    for batch in batches:
        starts = text_bytes(batch[text])[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def wider_schema(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` with more columns at its end, given by name and type."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return StructType(df.schema.fields + new.fields)
