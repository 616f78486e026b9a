"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are encoded and cut into pieces no longer than a sequence.  Pieces
meet in random groups of bounded size.  Several islands, each a row that any
task can take, evolve packings of the same group: a child takes whole
well-filled sequences from one parent, the sequences of the other parent that
share a piece with them are dissolved, and their remaining pieces go where
they fit best.  Between epochs each island hands its best packing to the next.
Where plain best fit already reaches the fewest sequences possible, nothing evolves.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import slices, stored
from crashlens.llm.tokens import Encoder

GROUP_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
#: Children in a row without progress that end a search.
PATIENCE = 5
#: The part of a sequence that must be full for it to be handed on whole.
WELL_FILLED = 0.99
TOKENIZE_BYTES = 2 << 20

Packing = list[list[int]]


def cut_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's token ids,
    followed by ``end_id``, in pieces of at most ``capacity`` ids.

    A document that fits stays whole.  A longer one is cut into full pieces
    after a first piece that takes what is left over.  Null text counts as
    empty.  ``ids_crc32`` is over the piece's little-endian 32-bit ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in slices(batches, "text", TOKENIZE_BYTES):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((doc_id, piece, start, end - start, crc32(ids[start:end])))
                    start = end
            kinds = [batch["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class _Sequences:
    """Sequences being filled; finds the one with the least room that is enough."""

    def __init__(self, lengths: list[int], capacity: int, members: Packing):
        self.lengths, self.capacity, self.members = lengths, capacity, members
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0
        for sequence, pieces in enumerate(members):
            self._offer(sequence, capacity - sum(lengths[p] for p in pieces))

    def _offer(self, sequence: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self.rooms |= 1 << room

    def put(self, piece: int) -> None:
        length = self.lengths[piece]
        enough = self.rooms >> length
        if not enough:
            self.members.append([piece])
            self._offer(len(self.members) - 1, self.capacity - length)
            return
        room = length + (enough & -enough).bit_length() - 1
        sequences = self.by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self.rooms ^= 1 << room
        self.members[sequence].append(piece)
        self._offer(sequence, room - length)


def best_fit(pieces: list[int], lengths: list[int], capacity: int, members: Packing) -> Packing:
    """Add ``pieces`` to the sequences in ``members``, longest first, each
    where it leaves the least room, opening new sequences when none has room."""
    filling = _Sequences(lengths, capacity, members)
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        filling.put(piece)
    return filling.members


class _Supply:
    """Pieces waiting for a place, by length."""

    def __init__(self, pieces: list[int], lengths: list[int], capacity: int):
        self.by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
        for piece in pieces:
            self.by_length[lengths[piece]].append(piece)
        self.left = np.array([len(own) for own in self.by_length])
        self._survey()

    def _survey(self) -> None:
        """Which lengths there are, and the longest one up to each length, 0 for none."""
        self.there = np.flatnonzero(self.left[1:]) + 1
        self.up_to = np.zeros(len(self.left), np.int64)
        self.up_to[self.there] = self.there
        self.up_to = np.maximum.accumulate(self.up_to)

    def take(self, length: int) -> int:
        self.left[length] -= 1
        if not self.left[length]:
            self._survey()
        return self.by_length[length].pop()

    def fill(self, sequence: list[int], room: int) -> None:
        """Add the piece or the two that leave the least room, until none fits."""
        while self.up_to[room]:
            one = self.there[: np.searchsorted(self.there, room, "right")]
            two = self.up_to[room - one]
            two = np.where((two == one) & (self.left[one] == 1), self.up_to[one - 1], two)
            best = int(np.argmax(one + two))
            for length in (int(one[best]), int(two[best])):
                if length:
                    sequence.append(self.take(length))
                    room -= length


def tight_fit(pieces: list[int], lengths: list[int], capacity: int, members: Packing) -> Packing:
    """Add ``pieces`` to the sequences in ``members``, and to new ones that start with the
    longest piece left, by what fits each sequence best.  Slower than :func:`best_fit`,
    and better where few pieces fill a sequence."""
    supply = _Supply(pieces, lengths, capacity)
    for sequence in members:
        supply.fill(sequence, capacity - sum(lengths[p] for p in sequence))
    while supply.up_to[capacity]:
        longest = int(supply.up_to[capacity])
        members.append([supply.take(longest)])
        supply.fill(members[-1], capacity - longest)
    # Pieces without length fit anywhere.
    if supply.by_length[0]:
        members = members or [[]]
        members[0] += supply.by_length[0]
    return members


def fitness(packing: Packing, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, fuller ones beside emptier ones."""
    return -len(packing), sum((sum(lengths[p] for p in s) / capacity) ** 2 for s in packing)


def crossover(one: Packing, other: Packing, lengths: list[int], capacity: int, chance: random.Random) -> Packing:
    """A child of two packings: about half of the well-filled sequences of
    ``other`` enter ``one`` whole, sequences that repeat one of their pieces
    are dissolved, and the displaced pieces go where they fit best."""
    held = lambda sequence: sum(lengths[p] for p in sequence)
    filled = [s for s in other if held(s) >= WELL_FILLED * capacity and chance.random() < 0.5]
    brought = {p for s in filled for p in s}
    kept, displaced = [], []
    for sequence in one:
        # Half of the others that leave room are dissolved too, so that their pieces can close gaps.
        if brought.isdisjoint(sequence) and (held(sequence) >= WELL_FILLED * capacity or chance.random() < 0.5):
            kept.append(list(sequence))
        else:
            displaced += [p for p in sequence if p not in brought]
    return tight_fit(displaced, lengths, capacity, kept + [list(s) for s in filled])


def evolve(lengths: list[int], capacity: int, seed: int, elites: list[Packing]) -> Packing:
    """The best packing found from ``elites`` and fresh ones; equal arguments give
    equal packings.

    The search ends when no packing can have fewer sequences, or when ``PATIENCE``
    children in a row were no better than the best before them.
    """
    chance = random.Random(seed)
    every = list(range(len(lengths)))
    fewest = max(1, -(-sum(lengths) // capacity))
    ranked = lambda packing: (fitness(packing, lengths, capacity), packing)
    population = sorted(map(ranked, elites or [best_fit(every, lengths, capacity, [])]), reverse=True)
    fit, waited = tight_fit, 0
    while len(population[0][1]) > fewest and waited < PATIENCE:
        if len(population) < POPULATION:
            # A fresh packing: some pieces, drawn by chance, are placed before all others.
            first = set(chance.sample(every, len(every) // 10 if len(population) > 1 else 0))
            start = best_fit(sorted(first), lengths, capacity, [])
            child = ranked(fit([p for p in every if p not in first], lengths, capacity, start))
            if len(population) == 1 and child < population[0]:
                fit = best_fit
        else:
            (_, one), (_, other) = chance.sample(population, 2)
            child = ranked(crossover(one, other, lengths, capacity, chance))
        waited = 0 if child > population[0] else waited + 1
        population = sorted([*population, child], reverse=True)[:POPULATION]
    return population[0][1]


def _numbered(packing: Packing, size: int) -> list[int]:
    """The sequence number of each piece."""
    numbers = [0] * size
    for number, sequence in enumerate(packing):
        for piece in sequence:
            numbers[piece] = number
    return numbers


def _packing(numbers: list[int]) -> Packing:
    sequences: dict[int, list[int]] = {}
    for piece, number in enumerate(numbers):
        sequences.setdefault(number, []).append(piece)
    return list(sequences.values())


def pack(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``: no two
    overlap, none passes ``capacity``, and each sequence is filled without
    gaps from offset 0.

    ``pieces`` needs an integer ``length`` from 0 to ``capacity`` (null counts
    as 0); other columns are carried along and repeated rows are packed one by
    one.  An empty table gives an empty one.
    """
    columns = pieces.columns
    rows = stored(pieces.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("id")), "pieces")
    groups = -(-rows.count() // GROUP_PIECES)
    if not groups:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).limit(0)
    grouped = stored(
        rows.groupBy(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)).alias("group"))
        .agg(F.array_sort(F.collect_list(F.struct("id", "row"))).alias("rows")),
        "piece-groups",
    )
    lengths = F.transform("rows", lambda r: F.coalesce(r["row"]["length"], F.lit(0)).cast("int"))
    islands = grouped.select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), lengths.alias("lengths"),
        F.array().cast("array<array<int>>").alias("elites"),
    )

    def live(batches: Iterator[pa.RecordBatch], epoch: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = [n for n, length in enumerate(row["lengths"]) if length < capacity]
                if any(length > capacity for length in row["lengths"]):
                    raise ValueError(f"a piece is longer than {capacity}")
                partial = [row["lengths"][n] for n in own]
                start = [_packing([e[n] for n in own]) for e in row["elites"]]
                best = evolve(partial, capacity, hash((seed, row["group"], row["island"], epoch)), start) if own else []
                # Pieces as long as a sequence take one each, after the others.
                numbers = list(range(len(best), len(best) + len(row["lengths"])))
                for n, number in zip(own, _numbered(best, len(own))):
                    numbers[n] = number
                yield pa.RecordBatch.from_pylist([{
                    "group": row["group"], "island": row["island"], "lengths": row["lengths"], "packing": numbers,
                    "sequences": len(set(numbers)),
                }], pa.schema([
                    ("group", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int32())),
                    ("packing", pa.list_(pa.int32())), ("sequences", pa.int64()),
                ]))

    schema = "group long, island int, lengths array<int>, packing array<int>, sequences long"
    for epoch in range(EPOCHS):
        evolved = islands.repartition("group", "island").mapInArrow(lambda b, epoch=epoch: live(b, epoch), schema)
        if epoch < EPOCHS - 1:
            evolved = stored(evolved, "islands")
            guests = evolved.select("group", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("packing").alias("guest"))
            islands = evolved.join(guests, ["group", "island"]).select(
                "group", "island", "lengths", F.array("packing", "guest").alias("elites")
            )
    best = evolved.groupBy("group").agg(F.min_by("packing", F.struct("sequences", "island")).alias("packing"))
    return _placed(grouped.join(best, "group"), columns)


def _placed(packed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per piece again; offsets add up the lengths before a piece in its sequence."""
    packed = packed.select("group", F.explode(F.arrays_zip("packing", "rows")).alias("p"))
    return packed.groupBy("group", F.col("p.packing").alias("number")).agg(
        F.array_sort(F.collect_list("p.rows")).alias("rows")
    ).select(
        (F.col("group") * GROUP_PIECES * 1024 + F.col("number")).alias("sequence_id"), "rows"
    ).select("sequence_id", F.posexplode("rows").alias("place", "item"), "rows").select(
        *[F.col(f"item.row.`{c}`").alias(c) for c in columns],
        "sequence_id",
        F.aggregate(
            F.slice("rows", 1, F.col("place")), F.lit(0).cast("long"),
            lambda total, r: total + F.coalesce(r["row"]["length"], F.lit(0)),
        ).alias("offset"),
    )
