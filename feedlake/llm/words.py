"""Word and shingle hashes of Arrow text columns, computed with numpy on the raw UTF-8 bytes.

A word is a maximal run of characters other than the space and the ASCII
controls 0x09-0x0D; A-Z count as a-z.  Whole columns are hashed at once, in
pieces of bounded size, so that the cost per row stays small and the memory
does not depend on how many rows a batch has.  Hashes are 64 bits wide and
the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Byte values from 1 on, so that a zero byte changes a hash too; capital letters as small ones.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)
_EXACT_VALUE = np.arange(1, 257, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


def _power_table(factor: int, n: int) -> np.ndarray:
    """factor**0 .. factor**(n-1), modulo 2**64; grows when a longer text needs it."""
    table = _powers.get(factor)
    if table is None or len(table) < n:
        full = np.full(max(n, PIECE_BYTES + 1), np.uint64(factor & (2**64 - 1)))
        full[0] = 1
        table = np.multiply.accumulate(full)
        if n <= 8 * PIECE_BYTES:
            _powers[factor] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, row offsets) of consecutive rows, about PIECE_BYTES at a time.

    A null is an empty text.  A single longer text makes a piece of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (one more at the end)."""
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(at), np.int64)
    word = _IS_WORD[raw]
    before = np.empty_like(word)
    before[0] = False
    before[1:] = word[:-1]
    before[at[:-1][at[:-1] < len(raw)]] = False
    after = np.empty_like(word)
    after[-1] = False
    after[:-1] = word[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A hash of each word, from prefix sums of a polynomial over the bytes; with ``exact``, A-Z differ from a-z."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_EXACT_VALUE if exact else _VALUE)[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(raw) + 1)[starts])


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words (across rows too; the caller keeps those within a row)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * _STEP + words[k : n + k]
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, offsets by row): the distinct shingles of each text, in rising order.

    A text with fewer than ``size`` words has its whole sequence of words as
    its one shingle; a text without words has none.
    """
    for first, last, raw, at in text_pieces(column):
        starts, ends, word_at = word_spans(raw, at)
        words = word_hashes(raw, starts, ends)
        grams = gram_hashes(words, size)
        sets = []
        for a, b in zip(word_at[:-1].tolist(), word_at[1:].tolist()):
            if b - a >= size:
                one = np.sort(grams[a : b - size + 1])
                sets.append(one[np.append(True, one[1:] != one[:-1])] if len(one) > 1 else one)
            elif b > a:
                sets.append(gram_hashes(words[a:b], b - a))
            else:
                sets.append(words[:0])
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        yield first, np.concatenate(sets), offsets
