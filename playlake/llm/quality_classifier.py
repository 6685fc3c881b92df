"""Score the quality of documents from statistics of their text.

Random Fourier features turn a linear model over the statistics into an approximate
Gaussian-kernel machine. Its ridge weights solve the normal equations, which every
partition sums over its own rows. Isotonic regression then turns raw outputs into
chances, on labelled rows that the weights were not fitted to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.text_arrays import RangeHash, count_in_rows, slices, utf8, words_of

FEATURES = 200
RIDGE = 1.0
WIDTH = 0.3
BINS = 2000

#: Kinds of bytes whose share of a text is a statistic.
BYTE_KINDS = [b"#*$%&|<>", b"!?", b".,;:", b"\n", b"0123456789", bytes(range(0x41, 0x5B)), bytes(range(0x80, 0x100))]
STATISTICS = len(BYTE_KINDS) + 6


def statistics(column) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text; zeros for one without words."""
    data, offsets = utf8(column)
    words = words_of(data, offsets)
    size, n = np.maximum(np.diff(offsets) - 1, 1), np.maximum(words.counts, 1)
    kinds = np.zeros(256, np.int8)
    for k, chars in enumerate(BYTE_KINDS, 1):
        kinds[list(chars)] = k
    kind = kinds[data]
    found = [np.sqrt(count_in_rows(kind == k, offsets) / size) for k in range(1, len(BYTE_KINDS) + 1)]
    hashes = RangeHash(words.text).of(words.starts, words.ends)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((hashes, row))
    known = np.zeros(len(hashes), bool)
    known[1:] = (hashes[order][1:] == hashes[order][:-1]) & (row[1:] == row[:-1])
    lengths = (words.ends - words.starts).astype(float)
    total = np.concatenate([[0.0], np.cumsum(lengths)])
    squares = np.concatenate([[0.0], np.cumsum(lengths ** 2)])
    mean = (total[words.first[1:]] - total[words.first[:-1]]) / n
    spread = np.sqrt(np.maximum((squares[words.first[1:]] - squares[words.first[:-1]]) / n - mean ** 2, 0))
    found += [count_in_rows(again, words.first) / n, count_in_rows(known, words.first) / n / np.log(n + 2),
              np.log1p(mean), np.log1p(spread), np.log1p(words.counts) / 5, np.sqrt(count_in_rows(lengths <= 3, words.first) / n)]
    return np.column_stack(found) * (words.counts > 0)[:, None]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row; NULL counts as empty text."""
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                values = pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, statistics array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray      # isotonic steps: raw outputs
    chances: np.ndarray  # and the chance at each

    def features(self, values: np.ndarray) -> np.ndarray:
        waves = np.cos((values - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(values))])

    def scores(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.features(values) @ self.weights, self.raw, self.chances)


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(-1, STATISTICS)


def isotonic(values: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``hits / counts``, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for h, c in zip(hits, counts, strict=True):
        blocks.append([h, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.repeat([h / c for h, c, _ in blocks], [int(n) for *_, n in blocks]) if len(values) else values


def fit(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """Fit to all rows of ``doc_id``, ``statistics`` and ``label`` (1 for good); rows with
    a NULL label are left out. A quarter, by a hash of the id, only calibrates. Without
    labelled rows every score is 0.5."""
    rng = np.random.default_rng(seed)
    labelled = labelled.where("label is not null").withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    first = labelled.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    moments = np.array([x or 0.0 for x in first]).reshape(2, -1)
    model = QualityModel(moments[0], np.maximum(moments[1], 1e-3), rng.normal(0, WIDTH, (STATISTICS, FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics")))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = labelled.where("not calibrates").select("statistics", F.col("label").cast("double").alias("label")).mapInArrow(
        equations, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    total.ravel()[sums["cell"].to_numpy(int)] = sums["value"]
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    def raw(batches):
        for batch in batches:
            out = model.features(_matrix(batch.column("statistics"))) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(np.round(out * BINS).astype(int)), batch.column("label")], ["bin", "label"])

    bins = labelled.where("calibrates").select("statistics", F.col("label").cast("double").alias("label")).mapInArrow(
        raw, "bin bigint, label double").groupBy("bin").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    bins = bins.toPandas().sort_values("bin")
    if len(bins):
        model.raw = bins["bin"].to_numpy(float) / BINS
        model.chances = isotonic(model.raw, bins["hits"].to_numpy(float), bins["n"].to_numpy(float))
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for rows of ``document_statistics``."""
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(_matrix(batch.column("statistics"))))], ["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", "statistics").mapInArrow(rows, f"doc_id {kind}, score double")
