"""Word hashes of whole Arrow text columns, computed with NumPy.

A word is a run of ASCII letters and digits and of bytes outside ASCII, so
accented letters and other scripts belong to words while punctuation and
white space separate them.  ASCII capitals count as small letters.  In scripts
written without spaces, such as Chinese, Japanese and Thai, each character is
a word.  Any other run longer than ``LONGEST`` bytes is taken as several words,
so one endless run costs no more than prose of the same size; it is cut where
its own bytes say so, and an edit changes only the words around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LONGEST = 32
SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
_IN_WORD = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: The first two UTF-8 bytes of characters of scripts written without spaces, from and to:
#: Thai and Lao, Burmese, Khmer, Chinese and Japanese with their signs and wide forms.
_UNSPACED = [
    (0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE),
    (0xF0A0, 0xF0B3),
]
_STEP = np.uint64(0x100000001B3)
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so any of their bits can serve as a hash."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and where each row
    starts in it (one more entry marks the end).  Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, starts


def _lengths(inside: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and how long they are: each ends before the next byte
    outside words or the next beginning."""
    begin = np.flatnonzero(begins)
    breaks = np.flatnonzero(~inside | begins)
    return begin, np.append(breaks, len(inside))[np.searchsorted(breaks, begin, "right")] - begin


def _part_characters(text: np.ndarray, inside: np.ndarray, begins: np.ndarray) -> None:
    """Let a word begin at and after each character of a script without spaces."""
    at = np.flatnonzero(text >= 0xE0)
    if len(at):
        code = text[at].astype(np.int64) << 8 | text[at + 1]
        at = at[np.any([(code >= low) & (code <= high) for low, high in _UNSPACED], axis=0)]
        after = at + np.where(text[at] >= 0xF0, 4, 3)
        after = after[after < len(text)]
        begins[at] = True
        begins[after] |= inside[after]


def _part_long_runs(eights: np.ndarray, begin: np.ndarray, length: np.ndarray, begins: np.ndarray) -> None:
    """Let words begin inside long runs where a hash of the next four bytes says so."""
    begin, length = begin[length > LONGEST], length[length > LONGEST]
    nth = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    place = np.repeat(begin, length) + nth
    chosen = mixed(eights[place] & _FIRST[4]) % np.uint64(16) == 0
    # Not at each of many equal bytes, and by no byte after the run.
    chosen[1:] &= ~chosen[:-1]
    begins[place[chosen & (nth > 0) & (nth + 4 <= np.repeat(length, length))]] = True


def _words_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the rows at ``starts``, and words per row."""
    low = starts[0]
    text = data[low : starts[-1]]
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
    inside = _IN_WORD[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[:-1] - low
    firsts = firsts[firsts < len(text)]
    begins[firsts] = inside[firsts]
    _part_characters(text, inside, begins)
    begin, length = _lengths(inside, begins)
    # Eight bytes of every word at a time: a 64-bit integer starts at each byte.
    lowered = np.concatenate([_LOWER[text], np.zeros(8, np.uint8)])
    eights = np.ndarray(len(text), "<u8", lowered, strides=(1,))
    if len(length) and length.max() > LONGEST:
        _part_long_runs(eights, begin, length, begins)
        begin, length = _lengths(inside, begins)
        parts = (length + LONGEST - 1) // LONGEST
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(begin, parts) + nth * LONGEST
        length = np.minimum(np.repeat(length, parts) - nth * LONGEST, LONGEST)
    hashes = length.astype(np.uint64)
    rows = np.arange(len(begin))
    for place in range(0, int(length.max()) if len(length) else 0, 8):
        if place:
            rows = rows[length[rows] > place]
        part = eights[begin[rows] + place] & _FIRST[np.minimum(length[rows] - place, 8)]
        hashes[rows] = mixed(hashes[rows] ^ part) * _STEP
    ends = np.searchsorted(begin, starts[1:] - low, "left")
    return mixed(hashes), np.diff(ends, prepend=0)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows in order, and the number of words of
    each row.  Null and empty texts have none."""
    data, starts = text_bytes(column)
    hashes, counts, row = [], [], 0
    while row < len(starts) - 1:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1)
        found = _words_of(data, starts[row : end + 1])
        hashes.append(found[0])
        counts.append(found[1])
        row = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(counts)
