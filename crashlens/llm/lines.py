"""Removing lines that many documents share.

Every long enough line becomes a 128-bit hash with its document and position,
without its text.  The hashes are range-partitioned and sorted by hash,
document (latest first) and position, so the first occurrence of each line
comes first and one pass over a partition finds the later ones.  A common
line is spread over several partitions by its documents; what those
partitions leave open is settled from the few lines at their borders.  The
result is a compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import slices, stored, wider_schema

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """(h1, h2, doc_id, text_id, positions): each long line of each text once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            digests, rows, positions = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                found: dict[bytes, list[int]] = {}
                for position, line in enumerate(text.split("\n") if text else ()):
                    if len(line) >= min_chars and len(line := line.strip(BLANKS)) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_digest(line.encode().lower()), []).append(position)
                digests += found
                positions += found.values()
                rows += [row] * len(found)
            hashes = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch({
                "h1": hashes[:, 0], "h2": hashes[:, 1], "doc_id": batch["doc_id"].take(rows),
                "text_id": batch["text_id"].take(rows), "positions": pa.array(positions, pa.list_(pa.int32())),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"h1 long, h2 long, doc_id {kind}, text_id long, positions array<int>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(find, schema)


def _later_ones(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """From one sorted partition, read once from front to end: the occurrences to
    drop, and what other partitions may need of its first and last line (``open``).

    Of the line that a batch ends in, only as many rows are held as it takes to know
    that enough documents have it.  From then on its first occurrence stands for it.
    """

    def marked(table: pa.Table, is_open: bool, documents: int = 1) -> list[pa.RecordBatch]:
        constant = lambda value, kind: pa.array(np.full(table.num_rows, value), kind)
        table = table.append_column("open", constant(is_open, pa.bool_()))
        return table.append_column("documents", constant(documents, pa.int32())).to_batches()

    changes = lambda values: np.concatenate([[True], values[1:] != values[:-1]])
    line, opening, known, held = None, True, None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        h1, h2 = table["h1"].to_numpy(), table["h2"].to_numpy()
        line = line or (h1[0], h2[0])
        if opening or known:
            other = (h1 != line[0]) | (h2 != line[1])
            more = int(other.argmax()) if other.any() else len(other)
            yield from marked(table.slice(0, more), opening)
            table = table.slice(more)
            if not table.num_rows:
                continue
            opening, known = False, None
        table = (pa.concat_tables([held, table]) if held else table).combine_chunks()
        h1, h2 = table["h1"].to_numpy(), table["h2"].to_numpy()
        document = table["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        new_line = changes(h1) | changes(h2)
        # Rows that repeat a document count once.
        distinct = new_line | changes(document) | changes(table["text_id"].to_numpy())
        line = (h1[-1], h2[-1])
        table, starts = table.filter(pa.array(distinct)), np.flatnonzero(new_line[distinct])
        documents = np.diff(np.append(starts, table.num_rows))
        later = np.repeat(documents >= min_documents, documents)
        later[starts] = False
        yield from marked(table.filter(pa.array(later)), False)
        last = table.slice(starts[-1])
        known, held = (last.slice(0, 1), None) if len(last) >= min_documents else (None, last)
    if known:
        yield from marked(known, True, min_documents)
    elif held:
        yield from marked(held, True)


def _bitmap(positions: np.ndarray) -> bytes:
    keep = np.ones(8 * (int(positions.max()) // 8 + 1), np.uint8)
    keep[positions] = 0
    return zlib.compress(np.packbits(keep).tobytes())


def _bitmaps(dropped: pd.Series) -> pd.Series:
    return dropped.map(_bitmap)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, text_id, keep): for every document that loses lines, a
    compressed bitmap with a zero for each lost line, the first line first.
    Lines past its end are kept.

    Lines are compared without blanks at their ends and ignoring ASCII case.
    A line of at least ``min_chars`` characters in at least ``min_documents``
    documents stays only in the one with the largest ``doc_id``.  ``text_id``
    (a hash of the text) tells rows that repeat an id apart; rows equal in id
    and text are one document.  Null and empty texts lose nothing.
    """
    line = ["h1", "h2"]
    latest = [F.col("doc_id").desc_nulls_last(), F.col("text_id").desc()]
    ordered = _occurrences(docs, min_chars).repartitionByRange(*line, *latest).sortWithinPartitions(*line, *latest)
    schema = wider_schema(ordered, open="boolean", documents="int")
    found = stored(ordered.mapInArrow(lambda b: _later_ones(b, min_documents), schema), "repeated-lines")
    undecided = found.where("open").dropDuplicates([*line, "doc_id", "text_id"])
    # At most two lines per partition are open, so their totals are small.
    totals = undecided.groupBy(*line).agg(
        F.sum("documents").alias("_documents"), F.max(F.struct("doc_id", "text_id")).alias("_first")
    )
    settled = undecided.join(F.broadcast(totals), line).where(
        (F.col("_documents") >= min_documents) & ~F.struct("doc_id", "text_id").eqNullSafe(F.col("_first"))
    )
    dropped = found.where("NOT open").select("doc_id", "text_id", "positions").unionByName(
        settled.select("doc_id", "text_id", "positions")
    )
    return dropped.groupBy("doc_id", "text_id").agg(F.flatten(F.collect_list("positions")).alias("dropped")).select(
        "doc_id", "text_id", F.pandas_udf(_bitmaps, "binary")("dropped").alias("keep")
    )


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its lost lines, its lines before, and the lines lost."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    lost = {int(n) for n in np.flatnonzero(bits[: len(lines)] == 0)}
    return "\n".join(line for n, line in enumerate(lines) if n not in lost), len(lines), len(lost)


def without_repeated_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with shortened texts, plus ``n_lines`` (before) and
    ``n_dropped``.  Rows stay as they are otherwise, repeated ones included;
    columns of these two names are replaced."""
    docs = docs.drop("n_lines", "n_dropped")
    columns = docs.columns
    own = docs.select(F.struct(*columns).alias("row"), F.xxhash64("text").alias("_text_id"), "doc_id")
    joined = own.join(
        bitmaps, own["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (own["_text_id"] == bitmaps["text_id"]), "left"
    ).select(*[F.col(f"row.`{c}`").alias(c) for c in columns], F.col("keep").alias("_keep"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, lines, lost = [], [], []
            for text, keep in zip(batch["text"].to_pylist(), batch["_keep"].to_pylist()):
                kept, before, gone = kept_lines(text, keep)
                texts.append(text if keep is None else kept)
                lines.append(before)
                lost.append(gone)
            place = batch.schema.get_field_index("text")
            batch = batch.set_column(place, "text", pa.array(texts, batch["text"].type)).drop_columns(["_keep"])
            yield batch.append_column("n_lines", pa.array(lines, pa.int64())).append_column("n_dropped", pa.array(lost, pa.int64()))

    return joined.mapInArrow(apply, wider_schema(docs, n_lines="long", n_dropped="long"))
