"""Find the documents that hold passages of a benchmark.

A *window* is ``window`` consecutive words of a benchmark item, or the whole item if it
is shorter. It must occur in a document word for word. As in a prefix-filtered set join,
a document is compared with a window only if it holds the window's necessary prefix. All
words of the window are necessary here, so one is enough, and the word that is rarest
over all documents gives the fewest candidates. Its place within the window then fixes
where the window would have to start. Candidates that would cross the ends of the
document go by that bound; the rest are compared by hash and then byte by byte.

The benchmark is read in blocks of bounded size. A block is sent to the tasks, which scan
all documents for it, so the benchmark may be of any size and no document is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.text_arrays import (
    ALPHANUMERIC,
    HashSet,
    RangeHash,
    count_in_rows,
    covered,
    slices,
    utf8,
    words_of,
)

WINDOW = 10
BLOCK_BYTES = 2 << 20
PIECE = 1 << 20


def _words(column):
    return words_of(*utf8(column), ALPHANUMERIC, lower=True)


class _Block:
    """The distinct windows of some benchmark items and the items that hold each."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        words = _words(pa.array(texts, pa.string()))
        hashes = RangeHash(words.text).of(words.starts, words.ends)
        known: dict[bytes, int] = {}
        self.items: list[set[str]] = []
        self.words: list[np.ndarray] = []
        for item, a, b in zip(item_ids, words.first[:-1], words.first[1:], strict=True):
            length = min(window, b - a)
            for i in range(a, b - length + 1 if length else a):
                text = words.text[words.starts[i]:words.ends[i + length - 1]].tobytes()
                k = known.setdefault(text, len(known))
                if k == len(self.items):
                    self.items.append(set())
                    self.words.append(hashes[i:i + length])
                self.items[k].add(item)
        self.texts = list(known)
        self.vocabulary = np.unique(hashes)

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest word; the first of equals."""
        frequency = np.array([counts.get(int(w), 0) for w in self.vocabulary.view(np.int64)])
        offsets = [int(np.argmin(frequency[np.searchsorted(self.vocabulary, w)])) for w in self.words]
        prefix = np.array([w[o] for w, o in zip(self.words, offsets, strict=True)], np.uint64)
        self.order = np.argsort(prefix, kind="stable")
        self.prefix = prefix[self.order]
        self.offset = np.array(offsets, np.int64)[self.order]
        self.length = np.array([len(w) for w in self.words], np.int64)[self.order]
        ends = np.cumsum([len(t) + 1 for t in self.texts]).astype(np.int64)
        starts = ends - [len(t) + 1 for t in self.texts]
        joined = np.frombuffer(b" ".join([*self.texts, b""]), np.uint8)
        self.hash = RangeHash(joined).of(starts, ends - 1)[self.order] if self.texts else prefix
        self.members = HashSet(self.prefix)
        self.words = []

    def occurrences(self, words) -> tuple[np.ndarray, np.ndarray]:
        """The words at which a window starts, and which window it is."""
        ranges = RangeHash(words.text)
        hashes = ranges.of(words.starts, words.ends)
        at = self.members.positions(hashes)
        low = np.searchsorted(self.prefix, hashes[at], "left")
        n = np.searchsorted(self.prefix, hashes[at], "right") - low
        # A prefix word may be frequent in a text and in many windows, so candidates are
        # made some at a time.
        cuts = np.flatnonzero(np.diff(np.cumsum(n) // PIECE)) + 1
        found = [self._compared(words, ranges, *part) for part in zip(*(np.split(x, cuts) for x in (at, low, n)), strict=True)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _compared(self, words, ranges: RangeHash, at: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``n`` windows from ``low`` on whose prefix stands ``at`` a word that occur there."""
        window = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(at, n)
        row = np.searchsorted(words.first, at, "right") - 1
        start = at - self.offset[window]
        fits = (start >= words.first[row]) & (start + self.length[window] <= words.first[row + 1])
        start, window = start[fits], window[fits]
        same = ranges.of(words.starts[start], words.ends[start + self.length[window] - 1]) == self.hash[window]
        start, window = start[same], window[same]
        exact = np.array([words.text[words.starts[s]:words.ends[s + self.length[k] - 1]].tobytes()
                          == self.texts[self.order[k]] for s, k in zip(start, window, strict=True)], bool)
        return start[exact], window[exact]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often all documents use each word of a block."""
    known = HashSet(vocabulary)

    def count(batches):
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = _words(part.column("text"))
                hashes = RangeHash(words.text).of(words.starts, words.ends)
                found = np.searchsorted(vocabulary, hashes[known.positions(hashes)])
                totals += np.bincount(found, minlength=len(vocabulary))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)[used]), pa.array(totals[used])],
                                         ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n"))
    return dict(counted.toPandas().itertuples(index=False, name=None))


def _scan(block: _Block, last: bool):
    """Add one block's hits to the rows of ``contaminated``."""
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                words = _words(part.column("text"))
                start, window = block.occurrences(words)
                row = np.searchsorted(words.first, start, "right") - 1
                hit = covered(start, block.length[window], len(words.starts))
                items = part.column("item_ids").to_pylist()
                spans = part.column("spans").to_pylist()
                for r, before in enumerate(spans):
                    for a, b in zip(before[::2], before[1::2], strict=True):
                        hit[words.first[r] + a:words.first[r] + b] = True
                for r, k in dict.fromkeys(zip(row.tolist(), window.tolist(), strict=True)):
                    items[r] = block.items[block.order[k]].union(items[r])
                for r in np.flatnonzero(count_in_rows(hit, words.first)):
                    a, b = words.first[r], words.first[r + 1]
                    spans[r] = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]).astype(np.int8))).tolist()
                columns = [part.column("doc_id"), pa.array(words.counts),
                           pa.array(spans, pa.list_(pa.int64())),
                           pa.array([sorted(i) for i in items], pa.list_(pa.string()))]
                names = ["doc_id", "n_words", "spans", "item_ids"]
                if not last:
                    columns, names = [*columns, part.column("text")], [*names, "text"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``spans`` and ``item_ids``.

    ``spans`` lists where runs of hit words begin and end, as word numbers in turn, and
    ``item_ids`` the benchmark items whose windows occur, sorted as text. Words are
    digits, letters and everything above ASCII, with A to Z in lower case. NULL and
    empty texts have no words. Repeated rows are judged each for itself, and repeated
    items count once. An item without words is never found; one whose id is NULL hits
    words under the id ``''``. An empty benchmark hits nothing.
    """
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, spans array<bigint>, item_ids array<string>"
    none = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    found = docs.select("doc_id", "text", none[0].alias("spans"), none[1].alias("item_ids"))
    for number in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).distinct().collect()
        block = _Block([i["item_id"] for i in items], [i["text"] for i in items], window)
        block.order_by_rarity(_word_counts(docs, block.vocabulary))
        last = number == blocks - 1
        found = found.mapInArrow(_scan(block, last), schema if last else f"{schema}, text string")
    return found
