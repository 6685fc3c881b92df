"""A linear softmax over averaged subword embeddings, trained in numpy.

A text is the bag of byte n-grams of its words, a space on either side of each. Every
n-gram is hashed to one of ``BUCKETS`` embeddings; their average, weighted up for rare
n-grams, goes through a linear softmax. Embeddings and softmax are trained together by
stochastic gradient descent. A word never seen in training still shares n-grams, and so
embeddings, with the words it resembles.

Both layers are linear, so after training each n-gram needs only its share of the class
scores: scoring a text is one table lookup for each n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.text_arrays import slices, utf8, words_of

BITS = 18
BUCKETS = 1 << BITS
DIMENSIONS = 8
BATCH = 64


def grams(column, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams of some rows, and where each row's begin.
    ``sizes`` are at most 8 bytes."""
    words = words_of(*utf8(column), lower=True)
    text = np.concatenate([np.full(1, 0x20, np.uint8), words.text, np.zeros(8, np.uint8)])
    n = len(words.text) + 1
    eight = np.ndarray((n,), "<u8", text, strides=(1,)).copy()
    spaces = np.append(np.flatnonzero(text[:n] == 0x20), n + 8)
    # For every byte, the next space after it.
    following = spaces[np.cumsum(text[:n] == 0x20)]
    places = np.arange(n)
    row_starts = np.append(words.starts, n)[words.first[:-1]] if len(words.starts) else np.zeros(len(words.counts), int)
    found, at = [], []
    for size in sizes:
        inside = np.flatnonzero(following >= places + size - 1)
        inside = inside[inside + size <= n]
        value = eight[inside] & np.uint64((1 << (8 * size)) - 1)
        found.append(((value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93)
                      >> np.uint64(64 - BITS)).astype(np.int32))
        at.append(np.searchsorted(inside, row_starts))
    return found, at, words.counts


@dataclass
class SubwordModel:
    classes: list
    sizes: tuple[int, ...]
    table: np.ndarray   # class scores of each n-gram
    bias: np.ndarray

    def logits(self, column) -> np.ndarray:
        """Class scores of each row; a row without words has only the bias."""
        found, at, _ = grams(column, self.sizes)
        total = np.zeros((len(column), len(self.bias)), np.float64)
        count = np.zeros(len(column), np.int64)
        for buckets, first in zip(found, at, strict=True):
            ends = np.append(first[1:], len(buckets))
            count += ends - first
            for k in range(len(self.bias)):
                sums = np.concatenate([[0.0], np.cumsum(self.table[k][buckets], dtype=np.float64)])
                total[:, k] += sums[ends] - sums[first]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, column) -> np.ndarray:
        return softmax(self.logits(column))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def marking(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The n-grams that mark a class: in three of its texts at least, and in more of them
    than chance explains (by three standard deviations) if classes didn't matter.

    So an n-gram of few texts counts if they are of one class, however small, and frequent
    ones that are spread evenly over the classes are left out.
    """
    in_texts = lambda rows: np.bincount(np.concatenate([*rows, np.empty(0, np.int32)]), minlength=BUCKETS)
    total, found = in_texts(bags), np.zeros(BUCKETS, bool)
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        inside, share = in_texts([bags[i] for i in own]), len(own) / len(bags)
        chance = total * share
        found |= (inside >= 3) & (inside - chance >= 3 * np.sqrt(chance * (1 - share)))
    return np.flatnonzero(found)


def train(bags: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, classes: list, sizes: tuple[int, ...],
          epochs: int = 12, rate: float = 0.05, decay: float = 1e-3, seed: int = 7) -> SubwordModel:
    """Fit a model to bags: the distinct buckets of each text and how often each occurs.

    Only n-grams that mark a class get embeddings; others could only be learned by heart.
    Steps shrink with the gradients that a parameter has seen.
    """
    rng = np.random.default_rng(seed)
    known = marking(bags, labels)
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    inputs, mean = [], np.zeros(len(known))
    for b, c in zip(bags, counts, strict=True):
        at = place[b]
        inputs.append((at[at >= 0], (c / max(c.sum(), 1))[at >= 0]))
        mean[inputs[-1][0]] += inputs[-1][1] / len(bags)
    scale = 1 / np.sqrt(mean + 1e-6)
    embeddings = rng.normal(0, 0.01, (len(known), DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, len(classes))).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    target = np.eye(len(classes), dtype=np.float32)[labels]
    seen = [np.full_like(p, 1e-6) for p in (embeddings, layer, bias)]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(bags)), len(bags) // BATCH + 1):
            if not len(rows):
                continue
            texts = np.zeros((len(rows), len(known)), np.float32)
            for i, r in enumerate(rows):
                at, share = inputs[r]
                texts[i, at] = share * scale[at]
            average = texts @ embeddings
            error = (softmax(average @ layer + bias) - target[rows]) / len(rows)
            steps = texts.T @ (error @ layer.T) + decay * embeddings, average.T @ error, error.sum(axis=0)
            for value, squares, step in zip((embeddings, layer, bias), seen, steps, strict=True):
                squares += step * step
                value -= rate * step / np.sqrt(squares)
    table = np.zeros((len(classes), BUCKETS), np.float32)
    table[:, known] = (embeddings @ layer * scale[:, None]).T
    return SubwordModel(classes, sizes, table, bias)


def bag(found: list[np.ndarray], at: list[np.ndarray], row: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one row of ``grams`` and their counts."""
    parts = [b[f[row]:f[row + 1] if row + 1 < len(f) else len(b)] for b, f in zip(found, at, strict=True)]
    buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
    return buckets.astype(np.int32), counts.astype(np.int32)


def labelled_sample(labelled: DataFrame, classes: list, per_class: int) -> DataFrame:
    """At most ``per_class`` rows ``(doc_id, label)`` of each class, chosen by a hash of
    the id, so that the choice doesn't depend on the order of the rows."""
    rows = labelled.select("doc_id", "label")
    chosen = rows.limit(0)
    for c in classes:
        chosen = chosen.union(rows.where(F.col("label") == F.lit(c)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
    return chosen


def bags_of(docs: DataFrame, sample: DataFrame, sizes: tuple[int, ...]) -> tuple[list, list, list]:
    """The bags, counts and labels of sampled documents. The sample is bounded, so it is
    broadcast, and only its n-gram counts reach the driver."""
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                found, at, _ = grams(part.column("text"), sizes)
                bags = [bag(found, at, r) for r in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array([b.tobytes() for b, _ in bags], pa.binary()),
                     pa.array([c.tobytes() for _, c in bags], pa.binary())], ["label", "buckets", "counts"])

    kind = sample.schema["label"].dataType.simpleString()
    # A stable order: training visits the rows by their place.
    taken = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(
        rows, f"label {kind}, buckets binary, counts binary").toArrow().sort_by(
        [("label", "ascending"), ("buckets", "ascending")])
    arrays = [[np.frombuffer(b, np.int32) for b in taken.column(c).to_pylist()] for c in ("buckets", "counts")]
    return *arrays, taken.column("label").to_pylist()
