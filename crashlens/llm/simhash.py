"""Near-duplicate texts by SimHash and an inverted index over fingerprint bytes.

A fingerprint has eight bytes.  If two differ in at most d bits, at least 8 - d bytes
at the same positions are equal, and so are 4 - d of the four byte pairs.  The index
lists every distinct fingerprint under each choice of so many pairs with the bytes
found there.  Within a list, the equal positional bytes of two fingerprints are
counted, those with 8 - d or more are kept, and these are compared bit by bit.

Where many fingerprints share a list, it is split by further bytes until 8 - d are
fixed.  Such a list holds at most 2 ** (8 d) fingerprints, whatever the number of
texts, and gives links that join its close members rather than all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import smallest_reachable
from crashlens.llm.tables import slices, stored

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
PAIRWISE = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included.  Words lie
    between ASCII blanks; ASCII case is ignored.  Fewer words than a shingle
    make one shingle, none make 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())], np.uint64
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row; the 64 bits are held in a signed
    long.  Null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            found = np.array([fingerprint(text or b"", shingle_words) for text in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def joined_within(values: np.ndarray, free_bytes: tuple[int, ...], max_bits: int, pairwise: int = PAIRWISE) -> np.ndarray:
    """For each of the distinct ``values`` of one index list, the place of the
    first that it reaches in steps of at most ``max_bits`` bits."""
    label = np.arange(len(values))
    if len(values) <= pairwise:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
        step = lambda: np.where(near, label[None, :], len(values)).min(1)
    else:
        # Long lists: look each possible change of the free bits up in the sorted list.
        order = np.argsort(values)
        sorted_values = values[order]
        bits = [np.uint64(1 << (8 * byte + bit)) for byte in free_bytes for bit in range(8)]
        changes = [np.bitwise_or.reduce(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)]

        def step() -> np.ndarray:
            found = label.copy()
            for change in changes:
                wanted = values ^ change
                place = np.minimum(np.searchsorted(sorted_values, wanted), len(values) - 1)
                there = sorted_values[place] == wanted
                found[there] = np.minimum(found[there], found[order[place[there]]])
            return found

    while True:
        found = step()
        found = found[found]
        if (found == label).all():
            return label
        label = found


def _counted(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct ``values`` of a short list, the place of the first that
    it reaches in steps between values with enough equal positional bytes and few enough
    different bits."""
    apart = values[:, None] ^ values[None, :]
    equal_bytes = (apart.view(np.uint8).reshape(len(values), len(values), 8) == 0).sum(2)
    one, other = np.nonzero(equal_bytes >= 8 - max_bits)
    close = np.bitwise_count(apart[one, other]) <= max_bits
    near = np.zeros(apart.shape, bool)
    near[one[close], other[close]] = True
    label = np.arange(len(values))
    while True:
        found = np.where(near, label[None, :], len(values)).min(1)
        found = found[found]
        if (found == label).all():
            return label
        label = found


def _lists(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[bool, int, np.ndarray]]:
    """(whole, choice, values) of the lists in batches sorted by choice and shared bytes.
    Values of a list with more than ``most`` come in parts, as they are read, so memory
    doesn't depend on how long it is."""
    held, own, long = [], None, False
    for batch in batches:
        choice, shared, value = (batch[c].to_numpy() for c in ("choice", "shared", "fingerprint"))
        starts = np.flatnonzero(np.append(True, (np.diff(choice) != 0) | (np.diff(shared) != 0)))[: len(value)]
        ends = np.append(starts[1:], len(value))[: len(starts)]
        # One value alone matters only where its list may go on in another batch.
        matters = ends - starts > 1
        matters[[0, -1][: len(starts)]] = True
        for start, end in zip(starts[matters], ends[matters]):
            key = (choice[start], shared[start])
            if key != own:
                if held:
                    yield not long, own[0], np.concatenate(held)
                held, own, long = [], key, False
            held.append(value[start:end])
            if long or sum(map(len, held)) > most:
                yield False, own[0], np.concatenate(held)
                held, long = [], True
    if held:
        yield not long, own[0], np.concatenate(held)


def _indexed(values: DataFrame, lists: list[tuple[int, ...]], *keys: str) -> DataFrame:
    """``values`` (fingerprint and ``keys``) under every choice of equal byte positions."""
    masks = [np.uint64(sum(0xFF << 8 * byte for byte in equal)).astype(np.int64) for equal in lists]
    entries = F.array(*[
        F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(int(mask))).alias("shared"))
        for n, mask in enumerate(masks)
    ])
    listed = values.select("fingerprint", *keys, F.inline(entries))
    return listed.repartition("choice", "shared").sortWithinPartitions("choice", "shared", "fingerprint")


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, pairwise: int = PAIRWISE) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints of ``distinct``
    (one column, no repeats) which chains of steps of at most ``max_bits``
    (0 to 2) bits connect.  Lists with more than ``pairwise`` members are split."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    pairs = [tuple(byte for pair in chosen for byte in (2 * pair, 2 * pair + 1)) for chosen in combinations(range(4), 4 - max_bits)]
    everywhere = range(8)
    fixed = list(combinations(everywhere, 8 - max_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, _, values in _lists(batches, pairwise):
            if not whole:
                yield pa.record_batch({"a": values, "b": pa.nulls(len(values), pa.int64())})
            elif len(values) > 1:
                first = _counted(values.view(np.uint64), max_bits)
                linked = first != np.arange(len(values))
                if linked.any():
                    yield pa.record_batch({"a": values[linked], "b": values[first[linked]]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, choice, values in _lists(batches, 1 << 8 * max_bits):
            if len(values) > 1:
                free = tuple(byte for byte in everywhere if byte not in fixed[choice])
                first = joined_within(values.view(np.uint64), free, max_bits, pairwise)
                linked = first != np.arange(len(values))
                if linked.any():
                    yield pa.record_batch({"a": values[linked], "b": values[first[linked]]})

    found = stored(_indexed(distinct, pairs).mapInArrow(count, "a long, b long"), "fingerprint-links")
    # Members of long lists have no partner yet.
    crowded = found.where("b IS NULL").select(F.col("a").alias("fingerprint")).distinct()
    return found.where("b IS NOT NULL").unionByName(_indexed(crowded, fixed).mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts
    without words share fingerprint 0 and are linked like any others.  Equal
    fingerprints are compared once, so groups of copies cost no more than one
    text.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = smallest_reachable(close_links(firsts.select("fingerprint"), max_bits))
    labelled = firsts.join(labels, firsts["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    labelled = stored(labelled, "fingerprint-labels")
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    components = labelled.join(smallest, "label").select("fingerprint", "component_id")
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
