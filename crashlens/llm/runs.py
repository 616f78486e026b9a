"""Finding stretches of words that repeat themselves, and writing them once.

A run is a stretch of consecutive words that has a period (words that far
apart are equal), holds that period several times, and can't grow at either
end.  Each run ends in exactly one square, a passage followed by its copy, that
branches: the word after it breaks the period.  An enhanced suffix array finds
these squares.  In every interval of suffixes that share just their first ``d``
words, the suffixes of all children but the largest look ``d`` words ahead and
``d`` words back; whoever stands there and belongs to another child of the same
interval makes a branching square.  The square then rotates to the left as long
as the period holds, which gives the run.

Suffixes are sorted by doubling for many documents at once.  The ranks of every
doubling are kept, so they also tell whether two passages of any length are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crashlens.llm.tables import slices, wider_schema

MIN_LENGTH = 6
MIN_REPEATS = 4
SLICE_BYTES = 2 << 20
PAIRS_AT_ONCE = 1 << 21
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _grouped(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive groups of these lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class SuffixArray:
    """The sorted suffixes of many texts of words, as far as they matter for runs.

    ``words`` are codes that differ between texts.  Only suffixes that start with
    a word found ``repeats`` times or more are sorted, ``suffixes`` in all.  Every
    other word counts as unlike any word: no run with so many periods holds it.
    ``ranks[k]`` has equal entries where the next 2**k words are equal.
    """

    def __init__(self, words: np.ndarray, repeats: int):
        n = len(words)
        order = np.argsort(words, kind="stable")
        first = np.flatnonzero(np.diff(words[order], prepend=-1))
        size = np.diff(first, append=n)
        often = np.repeat(size >= repeats, size)
        rank = np.empty(n + 1, np.int32)
        rank[n] = -1
        active, size = order[often], size[size >= repeats]
        rank[order[~often]] = np.arange(len(active), n)
        start = np.repeat(np.cumsum(size) - size, size)
        rank[active] = start
        self.suffixes = len(active)
        # How many doublings it takes to tell a suffix from the one before it.
        doublings = np.zeros(self.suffixes, np.int8)
        self.ranks = [rank]
        while len(active):
            step = 1 << (len(self.ranks) - 1)
            before = rank[active].astype(np.int64)
            key = before * (n + 2) + rank[np.minimum(active + step, n)] + 1
            order = np.argsort(key, kind="stable")
            active, key, before = active[order], key[order], before[order]
            new = np.diff(key, prepend=-1) != 0
            starts = np.flatnonzero(new)
            group_start = np.flatnonzero(np.diff(before, prepend=-1))
            place = before + np.arange(len(active)) - np.repeat(group_start, np.diff(group_start, append=len(active)))
            size = np.diff(starts, append=len(active))
            split = starts[place[starts] != before[starts]]
            doublings[place[split]] = len(self.ranks)
            rank = rank.copy()
            rank[active] = np.repeat(place[starts], size)
            self.ranks.append(rank)
            active = active[np.repeat(size > 1, size)]
        self.place = np.where(rank < self.suffixes, rank, -1)
        self.order = np.empty(self.suffixes, np.int64)
        held = np.flatnonzero(self.place[:n] >= 0)
        self.order[self.place[held]] = held
        self.shared = self._shared(doublings)

    def _shared(self, doublings: np.ndarray) -> np.ndarray:
        """How many first words each suffix shares with the one before it."""
        shared = np.where(doublings > 0, 1 << np.maximum(doublings.astype(np.int64) - 1, 0), 0)
        for k in range(int(doublings.max(initial=0)) - 2, -1, -1):
            pair = np.flatnonzero(doublings >= k + 2)
            rank, length = self.ranks[k], shared[pair]
            equal = rank[self.order[pair - 1] + length] == rank[self.order[pair] + length]
            shared[pair[equal]] += 1 << k
        return shared

    def equal(self, one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``one`` on are those from ``other`` on."""
        level = np.frexp(np.maximum(length, 1))[1] - 1
        back, out = length - (1 << level), np.zeros(len(one), bool)
        for k in np.unique(level):
            rank, at = self.ranks[min(k, len(self.ranks) - 1)], np.flatnonzero(level == k)
            a, b = one[at], other[at]
            out[at] = (rank[a] == rank[b]) & (rank[a + back[at]] == rank[b + back[at]])
        return out | (length == 0)

    def intervals(self, repeats: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(depth, low, high, child's low, child's high) of the children, but for
        the largest, of every interval of at least ``repeats`` suffixes."""
        shared = self.shared
        inner = np.flatnonzero(shared)
        if not len(inner):
            return
        depth, low, high = shared[inner], inner.copy(), inner + 1
        # Step over ever smaller blocks whose suffixes all share at least as much.
        blocks, width = [shared], 1
        longest = int(np.diff(np.flatnonzero(np.append(shared, 0) == 0)).max(initial=1))
        while 2 * width <= longest:
            last = blocks[-1]
            blocks.append(np.minimum(last[:-width], last[width:]))
            width *= 2
        for k in range(len(blocks) - 1, -1, -1):
            block, width = blocks[k], 1 << k
            fits = high + width <= len(shared)
            high += width * (fits & (block[np.where(fits, high, 0)] >= depth))
            fits = low >= width
            low -= width * (fits & (block[np.where(fits, low - width, 0)] >= depth))
        low -= 1
        kept = high - low >= repeats
        inner, depth, low, high = inner[kept], depth[kept], low[kept], high[kept]
        if not len(inner):
            return
        order = np.lexsort([inner, depth, low])
        inner, depth, low, high = inner[order], depth[order], low[order], high[order]
        first = (np.diff(low, prepend=-1) != 0) | (np.diff(depth, prepend=-1) != 0)
        group = np.cumsum(first) - 1
        starts, last = np.flatnonzero(first), np.append(first[1:], True)
        child_low, child_high = np.empty((2, len(inner) + len(starts)), np.int64)
        at = np.arange(len(inner)) + group
        child_low[at + 1], child_low[at[first]] = inner, low[first]
        child_high[at], child_high[at[last] + 1] = inner, high[last]
        owner = np.append(np.repeat(starts, np.diff(starts, append=len(inner)) + 1), 0)[:-1]
        size, heads = child_high - child_low, starts + np.arange(len(starts))
        largest = np.repeat(np.maximum.reduceat(size, heads), np.diff(heads, append=len(size)))
        tops = np.flatnonzero(size == largest)
        smaller = np.ones(len(size), bool)
        smaller[tops[np.unique(owner[tops], return_index=True)[1]]] = False
        owner, child_low, child_high, size = owner[smaller], child_low[smaller], child_high[smaller], size[smaller]
        total = np.cumsum(size)
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PAIRS_AT_ONCE), "right")
        for begin, end in zip(cuts, np.append(cuts[1:], len(owner))):
            part = slice(begin, end)
            own = owner[part]
            yield depth[own], low[own], high[own], child_low[part], child_high[part]


def branching_squares(index: SuffixArray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the squares that the next word breaks."""
    found = [np.zeros((2, 0), np.int64)]
    for depth, low, high, child_low, child_high in index.intervals(repeats):
        size = child_high - child_low
        suffix = index.order[np.repeat(child_low, size) + _grouped(size)]
        depth, low, high, child_low, child_high = (
            np.repeat(a, size) for a in (depth, low, high, child_low, child_high)
        )
        outside = len(index.place) - 1
        for step in (depth, -depth):
            other = suffix + step
            place = index.place[np.where((other >= 0) & (other <= outside), other, outside)]
            square = (place >= low) & (place < high) & ((place < child_low) | (place >= child_high))
            found.append(np.stack([np.minimum(suffix, other)[square], depth[square]]))
    place, period = np.concatenate(found, axis=1)
    return place, period


def find_runs(
    words: np.ndarray, counts: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in texts of ``counts`` words each,
    whose word codes stand in ``words`` one text after the other.  A run has at
    least ``min_length`` words and ``min_repeats`` (two or more) of its smallest
    period.  Runs are ordered by start, then period; starts count over all texts.
    """
    if not len(words):
        return tuple(np.zeros((3, 0), np.int64))
    text = np.repeat(np.arange(len(counts)), counts)
    index = SuffixArray(text * (int(words.max()) + 1) + words, min_repeats)
    square, period = branching_squares(index, min_repeats)
    first = (np.cumsum(counts) - counts)[text[square]]
    # The least that the period must reach back for enough repeats.
    least = (min_repeats - 2) * period
    far = square - first >= least
    square, period, first, least = square[far], period[far], first[far], least[far]
    holds = index.equal(square - least, square - least + period, least)
    square, period, first, low = square[holds], period[holds], first[holds], least[holds]
    high = square - first
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = index.equal(square - middle, square - middle + period, middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    start, end = square - low, square + 2 * period
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # A run's longer periods, multiples of its smallest, cover the same words.
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    kept = smallest & (end - start >= min_length)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort([period, start])
    return start[order], (end - start)[order], period[order]


def _collapsed(batch: pa.RecordBatch, min_length: int, min_repeats: int) -> tuple[pa.Array, ...]:
    """Words, runs and the text without repetition, of every row."""
    texts = batch["text"].fill_null("")
    words = pc.ascii_split_whitespace(texts)
    row, word = pc.list_parent_indices(words).to_numpy(), words.flatten()
    filled = pc.not_equal(word, "")
    row, word = row[filled.to_numpy(zero_copy_only=False)], word.filter(filled)
    counts = np.bincount(row, minlength=len(texts))
    codes = word.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, length, period = find_runs(codes, counts, min_length, min_repeats)
    # Words after a run's first period go.
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = lambda sizes: pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    lists = pa.ListArray.from_arrays(
        offsets(np.bincount(row[kept], minlength=len(texts))), word.filter(pa.array(kept))
    )
    firsts = np.cumsum(counts) - counts
    owner = row[start]
    found = pa.StructArray.from_arrays([pa.array(a) for a in (start - firsts[owner], length, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(offsets(np.bincount(owner, minlength=len(texts))), found)
    return pa.array(counts, pa.int64()), runs, pc.binary_join(lists, " ")


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (word number, length and smallest period
    of each, by start, then period) and ``collapsed``: the words of ``text``,
    joined by one space, that no run holds after its first period.

    Words are what ASCII white space separates.  Null and empty texts have no
    words, no runs and an empty ``collapsed``.  Every row stands for itself, so
    repeated rows and null ids all come back.  Columns of ``docs`` that are
    called like the new ones give way to them.  Each text is handled whole by
    one task, several short ones at a time.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    schema = wider_schema(docs, n_words="long", runs=RUNS, collapsed="string")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *_collapsed(batch, min_length, min_repeats)], schema.fieldNames()
            )

    return docs.mapInArrow(work, schema)
