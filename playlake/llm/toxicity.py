"""Score how toxic documents are, from the subwords of their words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.subword_model import SubwordModel, bags_of, labelled_sample, train
from playlake.llm.text_arrays import slices

GRAM_BYTES = (4, 5, 6, 7)
PER_CLASS = 2000
LONGEST = 1 << 16


def fit(docs: DataFrame, labelled: DataFrame, per_class: int = PER_CLASS) -> SubwordModel:
    """Train on at most ``per_class`` documents of each label, without those over ``LONGEST``
    bytes, so the sample is bounded in memory too. ``labelled`` has ``doc_id`` and ``label``,
    1 for toxic; rows with a NULL in either are left out. If one of the labels is missing,
    every text gets about the same score."""
    labelled = labelled.select("doc_id", F.col("label").cast("int").alias("label"))
    bags, counts, labels = bags_of(docs.where(F.octet_length("text") <= LONGEST), labelled_sample(labelled, [0, 1], per_class), GRAM_BYTES)
    return train(bags, counts, np.array(labels, int), [0, 1], GRAM_BYTES)


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely it is toxic, from 0 to 1. Only
    the text counts; NULL and empty texts get the score of a text without words."""
    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.probabilities(part.column("text"))[:, 1])], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, score double")
