"""Find stretches of text that repeat themselves with a fixed period, and cut them short.

A *run* is a stretch of words in which every word equals the one a period before it, and
which no neighbouring word extends. Every run holds a Lyndon word of one period's length,
its root, that is the longest Lyndon word at its place in one of two opposite orders of
the words. Those longest Lyndon words come straight out of the first phase of Baier's
suffix sorter, which groups suffixes by them and never has to sort the suffixes. Each one
is then extended to both sides as far as its period holds, by comparing word ranges.

Texts stay in their rows: nothing is shuffled. Most words are in no run, and cheap tests
on whole batches leave only the stretches that could hold one to the suffix sorter.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlake.llm.text_arrays import RangeHash, Words, covered, mixed, slices, utf8, words_of

LEAST_WORDS = 12


class SequenceHash(RangeHash):
    """Hashes of any range of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, self.FACTOR, np.uint64)
        powers[0] = 1
        self._inverse = np.full(len(values) + 1, pow(self.FACTOR, -1, 1 << 64), np.uint64)
        self._inverse[0] = 1
        np.cumprod(self._inverse, out=self._inverse)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values) * np.cumprod(powers)[:-1], out=self._sums[1:])


def lyndon_lengths(ranks: list[int], symbols: int) -> list[int]:
    """The length of the longest Lyndon word at every place of a sequence of ranks from 0
    to ``symbols`` - 1.

    Suffixes start in groups by their first rank. Groups are taken from the greatest down.
    A suffix of the group at hand is appended to the nearest earlier one that is in a lower
    group: their common start is a longer Lyndon word, so that one moves to a new group
    just above its old one. A group's length is final when its turn comes.
    """
    group = list(ranks)
    members: list[list[int]] = [[] for _ in range(symbols)]
    for i, r in enumerate(ranks):
        members[r].append(i)
    below, above = list(range(-1, symbols - 1)), list(range(1, symbols + 1))
    length, result = [1] * symbols, [1] * len(ranks)
    earlier = list(range(len(ranks) + 1))  # place i + 1 leads to the nearest open one up to i; 0 is none
    current = symbols - 1
    while current >= 0:
        size = length[current]
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            earlier[i + 1] = i
            result[i] = size
        times: dict[int, int] = {}
        for i in own:
            at = i
            while earlier[at] != at:
                earlier[at] = at = earlier[earlier[at]]
            if at:
                times[at - 1] = times.get(at - 1, 0) + 1
        # More repeats of the same word make the greater suffix.
        for (n, old), moved in groupby(sorted(times, key=lambda i: (-times[i], group[i])), lambda i: (times[i], group[i])):
            new, upper = len(length), above[old]
            length.append(length[old] + n * size)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            members.append(list(moved))
            for i in members[new]:
                group[i] = new
        current = below[current]
    return result


def _repeating(ranges: SequenceHash, ends: np.ndarray, size: int) -> np.ndarray:
    """The words in windows of ``size`` words found twice in their segment. ``ends`` has
    the end of each word's segment."""
    at = np.flatnonzero(np.arange(len(ends)) + size <= ends)
    keys = ranges.of(at, at + size) ^ mixed(ends[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return covered(at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at, size, len(ends))


def _segment_ends(inside: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where segments end if they are also cut wherever ``inside`` changes."""
    cuts = np.flatnonzero((inside[1:] != inside[:-1]) | (ends[1:] != ends[:-1])) + 1
    cuts = np.append(cuts, len(ends))
    return cuts[np.searchsorted(cuts, np.arange(len(ends)), "right")]


def _extended(ranges: SequenceHash, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, up to ``room``; backwards, before
    them, if ``step`` is -1."""
    far = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(room.max(initial=0)).bit_length())):
        reach = far + (1 << bit)
        fits = np.flatnonzero(reach <= room)
        x, y, n = a[fits], b[fits], reach[fits]
        low = (x, y) if step > 0 else (x - n, y - n)
        same = fits[ranges.of(low[0], low[0] + n) == ranges.of(low[1], low[1] + n)]
        far[same] = reach[same]
    return far


def runs_of(words: Words, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least ``least`` words and two periods: rows of first word, end and
    period, in this order."""
    none = np.empty((0, 3), np.int64)
    if not len(words.starts):
        return none
    hashes = RangeHash(words.text).of(words.starts, words.ends)
    ranges, ends = SequenceHash(hashes), words.row_ends()
    # Shifted by its period, a run covers itself with windows that stand in it twice.
    for _ in range(2):
        inside = _repeating(ranges, ends, max(least // 2, 1))
        ends = _segment_ends(inside, ends)
    firsts = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]) & inside & (ends - np.arange(len(ends)) >= least))
    found = []
    for first, end in zip(firsts.tolist(), ends[firsts].tolist(), strict=True):
        symbols, ranks = np.unique(hashes[first:end], return_inverse=True)
        for order in (ranks, len(symbols) - 1 - ranks):
            at = np.arange(first, end)
            period = np.array(lyndon_lengths(order.tolist(), len(symbols)))
            # A run of two periods goes on at one end of its root at least.
            right = (at + period < end) & (hashes[at] == hashes[np.minimum(at + period, end - 1)])
            left = (at > first) & (hashes[at - 1] == hashes[at + period - 1])
            root = left | right
            found.append(np.stack([at[root], period[root], np.full(root.sum(), first), np.full(root.sum(), end)]))
    if not found:
        return none
    at, period, first, end = np.concatenate(found, axis=1)
    start = at - _extended(ranges, at, at + period, at - first, -1)
    stop = at + period + _extended(ranges, at, at + period, end - at - period, 1)
    long = stop - start >= np.maximum(2 * period, least)
    return np.unique(np.stack([start, stop, period], axis=1)[long], axis=0)


def _without(words: Words, dropped: np.ndarray) -> pa.Array:
    """The text of each row without some of its words, one space between those left."""
    kept = np.repeat(~dropped, words.ends - words.starts + 1)
    left = np.flatnonzero(~dropped)
    last = left[np.append(np.diff(np.searchsorted(words.first, left, "right")) > 0, True)] if len(left) else left
    kept[words.ends[last]] = False  # no space after a row's last word
    row_bytes = np.append(words.starts, len(words.text))[words.first]
    offsets = np.concatenate([[0], np.cumsum(kept)])[row_bytes]
    return pa.LargeStringArray.from_buffers(
        len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.text[kept])).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` of every row.

    Words end at blanks, are compared unchanged and are numbered from 0. ``runs`` lists
    ``start``, ``length`` and ``period`` (the smallest) of all runs with at least ``least``
    words and two periods, by start and then period. ``text`` keeps only the first period
    of each run, and has one space between words. NULL and empty texts have no words;
    repeated rows and rows without an id are each treated for themselves.
    """
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                words = words_of(*utf8(part.column("text")))
                start, end, period = runs_of(words, least).T
                order = np.lexsort((period, start))
                start, end, period = start[order], end[order], period[order]
                text = _without(words, covered(start + period, end - start - period, len(words.starts)))
                row = np.searchsorted(words.first, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[row]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                each = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32), runs)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), each, text], ["doc_id", "n_words", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
