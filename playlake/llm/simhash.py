"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Fingerprints are linked without comparing all pairs. Each is mapped to the number of
set bits in each of its 16 segments of 4 bits. The Manhattan distance of two such
vectors never exceeds the bit distance of the fingerprints, so fingerprints at most two
bits apart meet on the grid of vectors within one step of each: either one steps to the
other, or both step to a point between them. One equi-join on grid cells finds them, 33
cells for each distinct fingerprint, and the exact bit distance decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.components import connected_components
from playlake.llm.text_arrays import Words, slices, utf8, words_of
from playlake.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_U = np.uint64
#: The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (_U(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: For each byte, its bits in bytes of their own, so that sums of up to 255 don't overflow.
_BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _turned(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << _U(bits)) | (h >> _U(64 - bits))


def xxh64(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of byte ranges of a text. Ranges under 32 bytes are hashed together by
    length; longer ones, rare among shingles, one by one."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    four = np.ndarray((len(text) + 1,), "<u4", padded, strides=(1,))
    order = np.argsort(np.minimum(lengths, 32).astype(np.uint8), kind="stable")
    bounds = np.searchsorted(lengths[order].clip(max=32), np.arange(34))
    for n in range(32):
        rows = order[bounds[n]:bounds[n + 1]]
        if not len(rows):
            continue
        at = starts[rows]
        h = np.full(len(rows), (seed + int(_P5) + n) % (1 << 64), np.uint64)
        for _ in range(n // 8):
            h = _turned(h ^ (_turned(eight[at] * _P2, 31) * _P1), 27) * _P1 + _P4
            at = at + 8
        if n % 8 >= 4:
            h = _turned(h ^ (four[at].astype(np.uint64) * _P1), 23) * _P2 + _P3
            at = at + 4
        for _ in range(n % 4):
            h = _turned(h ^ (text[at].astype(np.uint64) * _P5), 11) * _P1
            at = at + 1
        h = (h ^ (h >> _U(33))) * _P2
        h = (h ^ (h >> _U(29))) * _P3
        out[rows] = h ^ (h >> _U(32))
    whole = text.tobytes() if bounds[32] < len(order) else b""
    for i in order[bounds[32]:]:
        out[i] = xxhash.xxh64_intdigest(whole[starts[i]:ends[i]], seed)
    return out


def fingerprints_of(words: Words, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One fingerprint for each row: a bit is set if over half of the row's shingle
    hashes have it. A row with fewer words is one shingle; without words it is zero."""
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), shingles)
    first = np.concatenate([[0], np.cumsum(shingles)])
    place = np.arange(first[-1]) - first[rows]
    begin = words.first[rows] + place
    last = np.minimum(begin + shingle_words, words.first[rows + 1]) - 1
    result = np.zeros(len(counts), np.uint64)
    if not len(rows):
        return result
    hashes = xxh64(words.text, words.starts[begin], words.ends[last])
    cuts = np.flatnonzero(place % 255 == 0)
    blocks = np.searchsorted(cuts, first[:-1][shingles > 0])
    totals = []
    for part in hashes.view(np.uint8).reshape(-1, 8).T:
        lanes = np.add.reduceat(_BIT_LANES[part], cuts).view(np.uint8).reshape(-1, 8)
        totals.append(np.add.reduceat(lanes, blocks, axis=0, dtype=np.int64))
    bits = 2 * np.concatenate(totals, axis=1) > shingles[shingles > 0][:, None]
    result[shingles > 0] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a bigint) of every row."""
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                found = fingerprints_of(words_of(*utf8(part.column("text")), lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint bigint")


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints one or two bits apart, each once.

    ``step`` numbers the 33 cells of a fingerprint: 0 is its own vector, and segment s
    is one bit down or up in steps 2s+1 and 2s+2. Two fingerprints often share several
    cells; the conditions on the steps accept exactly one of them.

    The cells are shuffled: their size is estimated without the 33 copies of each
    fingerprint, so they would be broadcast when they fill the driver's memory.
    """
    x = F.col("fingerprint")
    counts = sum((F.shiftrightunsigned(x, k).bitwiseAND(0x1111111111111111) for k in range(1, 4)),
                 x.bitwiseAND(0x1111111111111111))
    moves = [0]
    for segment in range(16):
        one = 1 << (4 * segment)
        moves += [-one, one]
    cells = distinct.select(x, (counts + 0x1111111111111111).alias("counts")).select(
        "fingerprint", "counts", F.posexplode(F.array(*[F.lit(m).cast("long") for m in moves])).alias("step", "move"))
    cells = cells.select((F.col("counts") + F.col("move")).alias("cell"), "fingerprint", "step")
    a, b = cells.alias("a"), cells.hint("merge").alias("b")
    segment = lambda side: F.floor((F.col(f"{side}.step") - 1) / 2)
    once = (F.col("a.step") == 0) | ((F.col("b.step") > 0) & (
        (segment("a") < segment("b")) | ((segment("a") == segment("b")) & (F.col("a.step") != F.col("b.step")))))
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_DISTANCE
    return a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & once & near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Words are lower-cased (A to Z) and end at blanks. ``component_id`` is the smallest
    ``doc_id`` reached over links of at most two differing bits. Rows without words
    have fingerprint zero and are linked like any other. Repeated rows are kept, NULL
    ids included; a group in which all ids are NULL has the component NULL.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct.select("fingerprint")))
    # A linked fingerprint belongs to the group's smallest id, any other to its own.
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
