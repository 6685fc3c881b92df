"""Words of Arrow text columns as numpy arrays, with hashes of any word range.

The operators that look at every word of a corpus run inside ``mapInArrow`` and
``applyInArrow``. Spark deals out the rows; the helpers here turn the text of a few
megabytes of rows at a time into flat arrays, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: Bytes of words that end at a blank: everything but space and 0x09 to 0x0D.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, lower-case letters and all code points above 0x7F.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, a line feed after each row, and the row offsets.
    NULL counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    empty, feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    column = pc.binary_join_element_wise(column, empty, feed)
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(rows, column: str = "text", size: int = SLICE_BYTES) -> Iterator:
    """Consecutive rows of a batch or table holding about ``size`` bytes of text each.
    A row is never split, so one very long text makes a slice of its own."""
    if rows.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(rows.column(column)), 0)
    part = np.cumsum(lengths.to_numpy(zero_copy_only=False)
                     if isinstance(lengths, pa.Array) else lengths.to_numpy()) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), rows.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield rows.slice(a, b - a)


@dataclass
class Words:
    """All words of some rows. ``text`` holds each word followed by one space, so the
    range from the start of one word to the end of a later one is their joined text."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray   # row r has the words first[r] to first[r + 1]
    begins: np.ndarray  # where each word starts in the bytes it came from

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_ends(self) -> np.ndarray:
        """For every word, the number of the word after the last one of its row."""
        return np.repeat(self.first[1:], self.counts)

    def row_starts(self) -> np.ndarray:
        return np.repeat(self.first[:-1], self.counts)

    def windows(self, n: int) -> np.ndarray:
        """The words at which ``n`` consecutive words of one row start."""
        return np.flatnonzero(np.arange(len(self.starts)) + n <= self.row_ends())


def words_of(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_BLANK,
             lower: bool = False) -> Words:
    """The words in the output of ``utf8``; ``lower`` folds A to Z first."""
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    closing = before & ~inside
    kept = inside | before
    text = np.where(inside, data, np.uint8(0x20))[kept]
    ends = np.flatnonzero(~inside[kept])
    starts = np.zeros_like(ends)
    starts[1:] = ends[:-1] + 1
    return Words(text, starts, ends, np.searchsorted(np.flatnonzero(closing), offsets),
                 np.flatnonzero(inside & ~before))


def _powers(factor: int, length: int) -> np.ndarray:
    steps = np.full(length, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, out=steps)


class RangeHash:
    """64-bit hashes of any byte range of a text after one pass over it: a polynomial
    over random byte values. Equal ranges hash alike in every text and process."""

    FACTOR = 0x9E3779B97F4A7C15
    BLOCK = 1 << 14
    VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

    def __init__(self, text: np.ndarray):
        self._inverse = _powers(pow(self.FACTOR, -1, 1 << 64), len(text))
        self._sums = np.zeros(len(text) + 1, np.uint64)
        # The terms are made a block at a time: for the whole text they would take twice
        # the memory that is kept.
        terms, powers = self._sums[1:], _powers(self.FACTOR, self.BLOCK)
        for at in range(0, len(text), self.BLOCK):
            part = terms[at:at + self.BLOCK]
            np.multiply(self.VALUES[text[at:at + self.BLOCK]], powers[:len(part)], out=part)
            part *= np.uint64(pow(self.FACTOR, at, 1 << 64))
        np.cumsum(terms, out=terms)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class HashSet:
    """Membership of many hashes in a sorted set: a bit table turns most away."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.sort(hashes)
        self._shift = np.uint64(64 - min(24, max(10, len(hashes).bit_length() + 4)))
        self._seen = np.zeros(1 << (64 - int(self._shift)), bool)
        self._seen[(self.sorted >> self._shift).astype(np.int64)] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Where in ``hashes`` a member stands."""
        maybe = np.flatnonzero(self._seen[(hashes >> self._shift).astype(np.int64)])
        if not len(maybe):
            return maybe
        at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        return maybe[self.sorted[at] == hashes[maybe]]


def covered(starts: np.ndarray, lengths, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a range that begins at ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def count_in_rows(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many marked words each row has."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]
