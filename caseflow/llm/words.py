"""Whole texts as arrays: word hashes and word shingles of an Arrow batch.

A word is a run of characters other than space and U+0009 to U+000D. All of
these are single bytes in UTF-8, so words are found on the encoded bytes of many
texts at once, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The same definition as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled in chunks of about this many bytes; a longer text is a chunk. Arrays of them take
#: eight times as much, and a Python worker keeps some of the largest memory it ever used.
CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_NEWLINE = 0x0A

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LINE_VALUE = _BYTE_VALUE.copy()
_LINE_VALUE[_NEWLINE] = 0
_BYTE_VALUE[_SPACE] = 0


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = int(_BASE)
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a column as (first row, bytes, offsets), a chunk at a time.

    A null text counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the words of the texts begin."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = ~space[edges]
    return np.flatnonzero(starts)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the bytes of each text are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SPACE[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False
                ) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, position of each text's first word); the second has
    one more entry than there are texts."""
    starts = word_starts(data, offsets)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    up, down = _powers(1 << int(len(data)).bit_length())
    values = _BYTE_VALUE[_LOWER[data] if lower else data]
    values *= up[:len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), firsts


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run [start, end) of words or lines, given the hash of each."""
    up, down = _powers(1 << int(len(hashes) + 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)])])
    return mix((sums[ends] - sums[starts]) * down[starts])


def line_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each line, its number of words, position of each text's first line).

    Lines are separated by U+000A; every text has one more line than separators."""
    breaks = np.flatnonzero(data == _NEWLINE)
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    firsts = np.concatenate([[0], np.cumsum(counts)])
    starts = np.empty(firsts[-1], np.int64)
    at_first = np.zeros(len(starts), bool)
    at_first[firsts[:-1]] = True
    starts[at_first] = offsets[:-1]
    starts[~at_first] = breaks + 1
    up, down = _powers(1 << int(len(data) + 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LINE_VALUE[data] * up[:len(data)])])
    ends = np.append(starts[1:], len(data))
    words = np.diff(np.searchsorted(word_starts(data, offsets), np.append(starts, len(data))))
    return mix((sums[ends] - sums[starts]) * down[starts]), words, firsts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `width` lower-cased words, as sorted hashes.

    A text with fewer words has one shingle of all its words; one without words
    has none."""
    hashes, firsts = word_hashes(data, offsets, lower=True)
    rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolled = mix(rolled * _BASE + hashes[i:i + len(rolled)])
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * _BASE + h)
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
