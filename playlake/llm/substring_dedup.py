"""Remove passages that already stand earlier in the corpus.

A passage is repeated if ``WINDOW`` consecutive words of it start earlier too: in a
document with a smaller id, or earlier in the same one. It is found in three steps.

1. *Anchors.* Every document is cut into blocks of ``BLOCK`` words that don't overlap.
   Any repeated window holds one whole block of its earlier occurrence. All blocks are
   indexed, and the windows of ``BLOCK`` words at every word of the corpus probe them.
2. *Extension.* Around every hit, the windows of ``WINDOW`` words are compared. Those
   that match run from one end of the exact repeat to the other.
3. *Removal.* The first occurrence of a window stays, and the words of others go.

Documents are dealt into groups of a few megabytes. A group sends each of its distinct
hashes once, packed by hash range, so neither a passage found in a third of all documents
nor a large family of copies gathers in one task. Windows are compared by 64-bit hashes:
of their ten-word anchor first, then of the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.text_arrays import HashSet, RangeHash, Words, covered, utf8, words_of

WINDOW = 20
BLOCK = WINDOW // 2
GROUP_BYTES = 4 << 20
ROW_BYTES = 600  # the text behind one row sent between large groups

_U = np.uint64
#: Low bits of a sent hash: its group holds it in a block, or more than once.
_IN_BLOCK, _REPEATED = _U(1), _U(2)


def _pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values by byte place: the high bytes are long runs that compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins in sorted ``hashes``."""
    return np.searchsorted(hashes >> _U(32), (np.arange(parts + 1, dtype=np.uint64) << _U(32)) // _U(parts))


class _Group:
    """The documents of one group in the order of their ids."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table.column("doc_id").combine_chunks()
        self.data, self.offsets = utf8(table.column("text"))
        self.words: Words = words_of(self.data, self.offsets)
        self._ranges = RangeHash(self.words.text)

    def hashes(self, size: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words start, and their hashes with free low bits."""
        at = self.words.windows(size) if at is None else at
        return at, self._ranges.of(self.words.starts[at], self.words.ends[at + size - 1]) & ~_U(3)

    def candidates(self, anchors: np.ndarray) -> np.ndarray:
        """The words at which a window around one of the anchors starts."""
        at, hashes = self.hashes(BLOCK)
        hit = np.zeros(len(self.words.starts) + WINDOW, np.int64)
        hit[at[HashSet(anchors).positions(hashes)]] = 1
        sums = np.concatenate([[0], np.cumsum(hit)])
        at = self.words.windows(WINDOW)
        return at[sums[at + WINDOW - BLOCK + 1] > sums[at]]


def _send(number: int, parts: int, values: np.ndarray, ids: np.ndarray | None = None) -> pa.Table:
    """One row for each hash range: the group's hashes in it, and the first id of each."""
    cuts = _ranges(values, parts)
    filled = np.flatnonzero(np.diff(cuts))
    spans = [(cuts[i], cuts[i + 1]) for i in filled]
    columns = {"part": pa.array(filled, pa.int32()), "grp": pa.array([number] * len(filled), pa.int32()),
               "hashes": pa.array([_pack(values[a:b]) for a, b in spans], pa.binary())}
    if ids is not None:
        columns["ids"] = pa.array([_pack(ids[a:b]) for a, b in spans], pa.binary())
    return pa.table(columns)


def _received(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([_unpack(b) for b in table.column(column).to_pylist()] or [np.empty(0, np.uint64)])


def _reply(groups: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """The hashes to tell each group."""
    order = np.argsort(groups, kind="stable")
    groups, hashes = groups[order], hashes[order]
    cuts = np.flatnonzero(np.diff(groups, prepend=-1, append=-1)) if len(groups) else np.zeros(1, np.int64)
    return pa.table({"grp": pa.array(groups[cuts[:-1]], pa.int32()),
                     "hashes": pa.array([_pack(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                                        pa.binary())})


def _senders(table: pa.Table) -> np.ndarray:
    sizes = [len(b) // 8 for b in table.column("hashes").to_pylist()]
    return np.repeat(table.column("grp").to_numpy().astype(np.int64), sizes)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal sorted values begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]]) if len(values) else np.zeros(1, int)


def _probe(parts: int):
    def rows(key, table):
        group = _Group(table)
        at, hashes = group.hashes(BLOCK)
        in_block = (at - group.words.row_starts()[at]) % BLOCK == 0
        hashes = np.sort(hashes | in_block)
        cuts = _runs(hashes >> _U(2))
        distinct = hashes[cuts[1:] - 1]  # the last of equals is in a block if any is
        distinct[np.diff(cuts) > 1] |= _REPEATED
        return _send(key[0].as_py(), parts, distinct)

    return rows


def _match(table: pa.Table) -> pa.Table:
    """Blocks that another window equals, to every group that holds them."""
    hashes, groups = _received(table, "hashes"), _senders(table)
    order = np.argsort(hashes)
    hashes, groups = hashes[order], groups[order]
    cuts = _runs(hashes >> _U(2))
    flags = np.bitwise_or.reduceat(hashes & _U(3), cuts[:-1]) if len(hashes) else hashes
    sizes = np.diff(cuts)
    hit = ((flags & _IN_BLOCK) > 0) & ((sizes > 1) | ((flags & _REPEATED) > 0))
    hit = np.repeat(hit, sizes)
    return _reply(groups[hit], hashes[hit] & ~_U(3))


def _extend(parts: int):
    def rows(key, docs, anchors):
        if not (docs.num_rows and anchors.num_rows):
            return _send(0, parts, np.empty(0, np.uint64), np.empty(0, np.uint64))
        group = _Group(docs)
        at, hashes = group.hashes(WINDOW, group.candidates(_received(anchors, "hashes")))
        order = np.argsort(hashes, kind="stable")
        cuts = _runs(hashes[order])
        distinct = hashes[order][cuts[:-1]]
        distinct[np.diff(cuts) > 1] |= _REPEATED
        row = np.searchsorted(group.words.first, at[order][cuts[:-1]], "right") - 1
        return _send(key[0].as_py(), parts, distinct, _ordinals(group.ids)[row])

    return rows


def _ordinals(ids: pa.Array) -> np.ndarray:
    """Ids as unsigned numbers in the same order, NULL last. Text counts by its first eight
    bytes; of texts alike in them, either may keep a passage that both have."""
    if pa.types.is_integer(ids.type):
        numbers = ids.cast(pa.int64()).fill_null(2 ** 63 - 1).to_numpy(zero_copy_only=False)
        return numbers.view(np.uint64) ^ _U(1 << 63)
    texts = (None if i is None else str(i).encode()[:8].ljust(8, b"\0") for i in ids.to_pylist())
    return np.array([2 ** 64 - 1 if t is None else int.from_bytes(t, "big") for t in texts], np.uint64)


def _first(table: pa.Table) -> pa.Table:
    """Windows found elsewhere: every occurrence goes, but the group that holds the first
    of all (marked ``_REPEATED``) keeps its own first."""
    hashes, groups, ids = _received(table, "hashes"), _senders(table), _received(table, "ids")
    order = np.lexsort((groups, ids, hashes >> _U(2)))
    hashes, groups = hashes[order], groups[order]
    cuts = _runs(hashes >> _U(2))
    owner = np.zeros(len(hashes), bool)
    owner[cuts[:-1]] = True
    told = ~owner | ((hashes & _REPEATED) > 0)
    return _reply(groups[told], ((hashes & ~_U(3)) | (owner * _REPEATED))[told])


def _remove(key, docs, repeats):
    if not docs.num_rows:
        return pa.table({"doc_id": pa.array([], docs.schema.field("doc_id").type), "n_words": pa.array([], pa.int64()),
                         "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    group = _Group(docs)
    words = group.words
    told = np.sort(_received(repeats, "hashes"))
    at, hashes = group.hashes(WINDOW)
    found = HashSet(told & ~_U(3)).positions(hashes)
    at, hashes = at[found], hashes[found]
    keeps_first = (told[np.searchsorted(told & ~_U(3), hashes)] & _REPEATED) > 0 if len(told) else found > 0
    order = np.argsort(hashes, kind="stable")
    first = np.zeros(len(at), bool)
    first[order[_runs(hashes[order])[:-1]]] = True
    gone = covered(at[~(first & keeps_first)], WINDOW, len(words.starts))
    sums = np.concatenate([[0], np.cumsum(gone)])
    removed = sums[words.first[1:]] - sums[words.first[:-1]]

    kept = np.ones(len(group.data), bool)
    kept[group.offsets[1:] - 1] = False  # the line feed after each row
    if gone.any():
        row_end = np.repeat(group.offsets[1:], words.counts)
        until = np.minimum(np.append(words.begins[1:], len(kept)), row_end)
        kept &= ~covered(words.begins[gone], (until - words.begins)[gone], len(kept))
    lengths = np.concatenate([[0], np.cumsum(kept)])[group.offsets]
    text = pa.LargeStringArray.from_buffers(len(group.ids), pa.py_buffer(lengths.astype(np.int64)),
                                            pa.py_buffer(group.data[kept]))
    return pa.table({"doc_id": group.ids, "n_words": pa.array(words.counts), "n_removed": pa.array(removed),
                     "text": text.cast(pa.string())})


def group_count(total: int, shuffle_partitions: int, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups ``total`` bytes of text are dealt into, which is also the number of
    hash ranges. Groups write to each other's ranges, so the rows sent are the square of
    this number. Beyond some 30 GB, groups therefore grow with the root of the corpus, and
    the rows sent only in proportion to it."""
    size = max(group_bytes, int((total * ROW_BYTES) ** 0.5))
    return max(2 * shuffle_partitions, total // size + 1)


def without_repeats(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` of every row.

    Words end at blanks and are compared unchanged. ``text`` lacks each removed word and
    the blanks after it; everything else stays as it was. NULL counts as empty text, and
    a text under 20 words is never changed. Repeated rows are copies: rows with equal
    ids are taken in the order of their texts, and rows without an id come last.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = group_count(total, int(spark.conf.get("spark.sql.shuffle.partitions")), group_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    groups = docs.select(F.pmod(place, F.lit(parts)).cast("int").alias("grp"), "doc_id", "text").groupBy("grp")
    sent, reply = "part int, grp int, hashes binary", "grp int, hashes binary"
    anchors = groups.applyInArrow(_probe(parts), sent).groupBy("part").applyInArrow(_match, reply)
    windows = groups.cogroup(anchors.groupBy("grp")).applyInArrow(_extend(parts), f"{sent}, ids binary")
    repeats = windows.groupBy("part").applyInArrow(_first, reply)
    return groups.cogroup(repeats.groupBy("grp")).applyInArrow(
        _remove, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
