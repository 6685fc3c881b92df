"""Link documents whose sets of word shingles nearly coincide, by exact Jaccard similarity.

1. *Parts.* Shingles are dealt by hash into numbered parts, more of them than two similar
   sets of a size band can differ in. So some parts are equal, and the largest equal one is
   among the largest parts of both sets. Only those are hashed to keys and compared.
2. *Tiles.* Sets that share keys form groups, and a group is cut into tiles by size band,
   since sets of very different sizes can't be similar. A large group gives many tiles of
   bounded size; each pair of sets of one band meets in one of them.
3. *Bitmaps.* In a tile, every set has a bitmap with one bit for each hashed shingle. A bit
   that the other set lacks stands for a shingle that it lacks, so counting bits bounds the
   overlap from above. Few pairs pass and have their sorted shingles intersected. Pairs that
   are already connected through others are skipped, so copies never make all pairs.

For sets under 360 shingles step 1 misses nothing. Longer ones compare 64 of their many
parts; with at least 30% of all parts equal, the chance of missing a pair is below 1e-9.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.components import connected_components
from playlake.llm.text_arrays import RangeHash, mixed, slices, utf8, words_of
from playlake.session import cut_lineage

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
MOST_PARTS, MOST_KEYS = 80, 64
TILE_SHINGLES = 1 << 20

#: The smallest set size of each band; every band reaches half as far again.
BANDS = np.unique(np.ceil(1.5 ** np.arange(75)).astype(np.int64))


def _difference(size: int, percent: int) -> int:
    """In how many shingles two similar sets of at most ``size`` can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def shingle_sets(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of some texts, sorted within each, and where each begins.
    A text with fewer words is one shingle; one without words has none."""
    words = words_of(*utf8(column), lower=True)
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), shingles)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    begin = words.first[rows] + place
    last = np.minimum(begin + size, words.first[rows + 1]) - 1
    hashes = RangeHash(words.text).of(words.starts[begin], words.ends[last])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def _bands_of(sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """The band of each size, and the next one where a similar set could be in it (or -1)."""
    own = np.searchsorted(BANDS, sizes, "right") - 1
    return [own, np.where((sizes > 0) & (100 * sizes >= percent * BANDS[own + 1]), own + 1, -1)]


def _keys(hashes: np.ndarray, first: np.ndarray, rows: np.ndarray, band: int, percent: int) -> np.ndarray:
    """For each of some rows, the keys of its largest parts in a band: rows by keys."""
    largest = int(BANDS[band + 1]) - 1
    differ = _difference(largest, percent)
    if differ == 0:  # only equal sets are similar
        return np.empty((len(rows), 0), np.uint64)
    parts = differ + 1 + (differ + 2) // 3
    if parts > MOST_PARTS:
        parts = max(MOST_PARTS, largest // 7)
    used = min(parts, MOST_PARTS)
    sizes = (first[1:] - first[:-1])[rows]
    row = np.repeat(np.arange(len(rows)), sizes)
    own = hashes[np.arange(len(row)) + np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes)]
    part = ((own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    row, own, part = (x[part < used] for x in (row, own, part))
    place = row * used + part
    order = np.argsort(place, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(place[order]) > 0)[:len(place)])
    sums = np.zeros(len(rows) * used, np.uint64)
    if len(starts):
        sums[place[order][starts]] = np.add.reduceat(mixed(own[order]), starts)
    rank = np.bincount(place, minlength=len(sums)).reshape(-1, used) * used + np.arange(used)
    chosen = np.argsort(-rank, axis=1)[:, :min(differ + 1, MOST_KEYS)]
    labels = mixed(np.arange(used, dtype=np.uint64) + np.uint64(band * MOST_PARTS + 1))
    return mixed(np.take_along_axis(sums.reshape(-1, used), chosen, axis=1) + labels[chosen])


def _described(size: int, percent: int):
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, first = shingle_sets(part.column("text"), size)
                counts = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])
                sets = mixed(sums[first[1:]] - sums[first[:-1]] + counts.astype(np.uint64))
                bands = np.stack(_bands_of(counts, percent), axis=1)
                keys: list = [[] for _ in counts]
                for band in np.unique(bands[counts > 0]):
                    chosen = np.flatnonzero((bands == band).any(axis=1) & (counts > 0)) if band >= 0 else []
                    for r, k in zip(chosen, _keys(hashes, first, chosen, band, percent) if len(chosen) else [], strict=True):
                        keys[r].append(k)
                lengths = [sum(map(len, k)) for k in keys]
                values = np.concatenate([x for k in keys for x in k] or [np.empty(0, np.uint64)])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("row"), pa.array(counts.astype(np.int64)),
                    pa.array(sets.view(np.int64), mask=counts == 0),
                    pa.ListArray.from_arrays(np.arange(0, 2 * len(counts) + 1, 2, dtype=np.int32), pa.array(bands.ravel().astype(np.int32))),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values.view(np.int64)))],
                    ["doc_id", "row", "n_shingles", "set_id", "bands", "keys"])

    return rows


def _bitmaps(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bitmap for each set, with room for twice the shingles of the largest."""
    width = max(64, 1 << int(2 * np.diff(first).max(initial=1)).bit_length())
    bits = np.zeros((len(first) - 1, width // 8), np.uint8)
    row, place = np.repeat(np.arange(len(bits)), np.diff(first)), (hashes & np.uint64(width - 1)).astype(np.int64)
    np.bitwise_or.at(bits, (row, place >> 3), np.left_shift(1, place & 7).astype(np.uint8))
    return bits.view(np.uint64)


def similar_in_tile(hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that are connected in the tile."""
    sizes, bits = np.diff(first), _bitmaps(hashes, first)
    group, links = np.arange(len(sizes)), []
    for a in range(len(sizes)):
        later = np.arange(a + 1, len(sizes))
        small, large = np.minimum(sizes[a], sizes[later]), np.maximum(sizes[a], sizes[later])
        later = later[(group[later] != group[a]) & (100 * small >= percent * large)]
        for some in np.array_split(later, len(later) * bits.shape[1] // (1 << 20) + 1):
            lacking = np.bitwise_count(bits[a] & ~bits[some]).sum(axis=1, dtype=np.int64)
            beyond = np.bitwise_count(bits[some] & ~bits[a]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[a] - lacking, sizes[some] - beyond)
            for b in some[100 * most >= percent * (sizes[a] + sizes[some] - most)]:
                if group[a] == group[b]:
                    continue
                both = len(np.intersect1d(hashes[first[a]:first[a + 1]], hashes[first[b]:first[b + 1]], assume_unique=True))
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    group[group == group[b]] = group[a]
                    links.append((a, int(b)))
    return links


def _linked(size: int, percent: int):
    def rows(table):
        sets = table.column("set_id").to_numpy()
        hashes, first = shingle_sets(table.column("text"), size)
        links = np.array(similar_in_tile(hashes, first, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(sets[links[:, 0]]), "b": pa.array(sets[links[:, 1]])})

    return rows


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the sets that share keys. Every key's sets are tied to its
    least one, so a key in very many sets gives no more rows than they have."""
    keys = sets.select(F.explode("keys").alias("key"), "set_id")
    shared = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("key", "a")
    # Shared keys and candidates grow with the corpus, so their joins never count on a broadcast.
    ties = keys.join(cut_lineage(shared, "shared-keys").hint("merge"), "key").where("a < set_id").select("a", F.col("set_id").alias("b"))
    return connected_components(ties)


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                      tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Words end at blanks and are compared with A to Z in lower case. Two documents are
    linked if their sets of shingles have ``percent`` of their union in common, and
    ``component_id`` is the smallest ``doc_id`` reached over links. A text with fewer words
    than a shingle is one shingle. NULL and empty texts have none and are linked with
    nothing. Repeated rows are kept; a group in which all ids are NULL has the component
    NULL.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # A row is known by its id and text, since ids may be NULL or repeated.
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    sets = cut_lineage(keyed.mapInArrow(
        _described(shingle_words, percent),
        f"doc_id {kind}, row bigint, n_shingles bigint, set_id bigint, bands array<int>, keys array<bigint>"), "shingle-sets")

    groups = _candidate_groups(sets)
    members = sets.join(groups, sets.set_id == groups.node).groupBy("set_id", "root", "n_shingles", "bands").agg(F.min("row").alias("row"))
    placed = cut_lineage(members.withColumn("band", F.explode("bands")).where("band >= 0").drop("bands"), "tile-members")
    loads = placed.groupBy("root", "band").agg(F.ceil(F.sum("n_shingles") / tile_shingles).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod("set_id", "blocks")
    tiles = placed.join(loads, ["root", "band"]).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.select("root", "band", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "set_id", "row")
    texts = keyed.select("row", "text").join(placed.select("row").distinct().hint("merge"), "row", "left_semi").dropDuplicates(["row"])
    links = tiles.join(texts, "row").groupBy("root", "band", "i", "j").applyInArrow(_linked(shingle_words, percent), "a bigint, b bigint")

    similar = connected_components(links)
    rooted = sets.join(similar, sets.set_id == similar.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
