"""Document fingerprints that follow edit distance (Order MinHash).

A text's k-mers are its pairs of neighbouring words, each numbered by how
often it occurred before.  For every slot of the fingerprint a different hash
orders them; the two smallest are taken, put back into their order in the
text, and hashed together.  Two texts agree in a slot with a probability that
falls with the words that an edit adds, removes or moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import slices
from crashlens.llm.words import mixed, word_hashes

SLOTS = 48
SLOT_DIGITS = 4
#: The low bits of a slot's hash value hold the k-mer's place in the text.
_PLACE = np.uint64((1 << 26) - 1)
_NONE = np.uint64((1 << 64) - 1)


def numbered_kmers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each k-mer with its occurrence number, text after text, and
    the k-mers per text: as many as words, the first word standing alone."""
    words, counts = word_hashes(texts)
    before = np.roll(words, 1)
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    kmers = mixed(before * np.uint64(0x9E3779B97F4A7C15) ^ words)
    # Equal k-mers of one text lie together, in text order, after a stable sort.
    keys = mixed(kmers ^ mixed(text + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    starts = np.flatnonzero(new)
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return mixed(kmers + occurrence * np.uint64(0xD6E8FEB86659FD93)), counts


def signatures(texts: pa.Array, slots: int = SLOTS) -> list[str]:
    """The fingerprint of each text: ``SLOT_DIGITS`` hexadecimal digits per
    slot.  Texts without words have all digits f."""
    kmers, counts = numbered_kmers(texts)
    result = np.full((len(counts), slots), 0xFFFF, ">u2")
    filled = np.flatnonzero(counts)
    if len(filled):
        size = counts[filled]
        starts = np.cumsum(size) - size
        place = (np.arange(len(kmers)) - np.repeat(starts, size)).astype(np.uint64) & _PLACE
        for slot in range(slots):
            turn = mixed(np.array([slot + 1], np.uint64))[0]
            value = (kmers * (turn | np.uint64(1))) & ~_PLACE
            value |= place
            smallest = np.minimum.reduceat(value, starts)
            value[starts + (smallest & _PLACE).astype(np.int64)] = _NONE
            second = np.minimum.reduceat(value, starts)
            swap = (second & _PLACE) < (smallest & _PLACE)
            first, last = np.where(swap, second, smallest) & ~_PLACE, np.where(swap, smallest, second) & ~_PLACE
            result[filled, slot] = mixed(first * np.uint64(0x9E3779B97F4A7C15) ^ last) % np.uint64(0xFFFF)
    digits = result.tobytes().hex()
    width = slots * SLOT_DIGITS
    return [digits[start : start + width] for start in range(0, len(digits), width)]


def fingerprint(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column in ``columns`` replaced by its
    fingerprint under the given name.  Null counts as empty; other columns and
    repeated rows stay."""
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(columns))
        for whole in batches:
            for batch in slices([whole], first, 2 << 20):
                found = [pa.array(signatures(batch[text]), pa.string()) for text in columns]
                yield pa.record_batch([*(batch[c] for c in kept), *found], names=[*kept, *columns.values()])

    schema = docs.select(*kept, *[F.lit("").alias(name) for name in columns.values()]).schema
    return docs.select(*kept, *columns).mapInArrow(compute, schema)


def likeness(one: str, other: str, slots: int = SLOTS) -> Column:
    """The share of slots in which two fingerprint columns agree, 0 to 1."""
    part = lambda column, slot: F.substring(column, 1 + slot * SLOT_DIGITS, SLOT_DIGITS)
    return sum((part(one, s) == part(other, s)).cast("int") for s in range(slots)) / F.lit(float(slots))
