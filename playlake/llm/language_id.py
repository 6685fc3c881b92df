"""Identify the language of documents, and reject those in none of the learned ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.subword_model import BUCKETS, SubwordModel, bags_of, softmax, train
from playlake.llm.text_arrays import slices

GRAM_BYTES = (2, 4)
PER_CLASS = 600
MAX_LANGUAGES = 200
LONGEST = 1 << 16
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    subwords: SubwordModel
    sharpness: float  # factor on the class scores that makes probabilities honest
    least: float      # documents whose greatest share, before that factor, is lower are rejected


def _scores(model: SubwordModel, bags: list, counts: list) -> np.ndarray:
    return np.array([model.table[:, b] @ (c / max(c.sum(), 1)) + model.bias for b, c in zip(bags, counts, strict=True)])


def _sample(docs: DataFrame, languages: int, per_class: int) -> DataFrame:
    """Some documents ``(doc_id, label)`` of each of the most common languages, chosen by a
    hash of the id in one pass, whatever the number of languages."""
    labelled = docs.where("lang is not null").where(F.octet_length("text") <= LONGEST).select("doc_id", F.col("lang").alias("label"))
    common = labelled.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(languages).select("label")
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return labelled.withColumn("place", place).where(F.col("place") <= per_class).join(common, "label").select("doc_id", "label")


def _threshold(bags: list, counts: list, target: np.ndarray, held: np.ndarray, certain: np.ndarray, rejected_share: float) -> float:
    """A least share that texts in learned languages pass and those in others don't.

    Languages are left out of training in turn, to see how sure a model is of texts in one
    it doesn't know. The threshold lies between most of those and nearly all shares
    ``certain`` of rightly identified texts; if they overlap, the latter decide. Two
    languages are too few for that, and it lies halfway down to pure chance."""
    own = float(np.quantile(certain, rejected_share)) if len(certain) else 0.0
    languages, foreign = int(target.max()) + 1, []
    few = np.flatnonzero(~held & (np.arange(len(bags)) % max(1, len(bags) // (200 * languages)) == 0))
    for turn in range(min(4, languages) if languages > 2 else 0):
        out = target % 4 == turn
        known, place = np.unique(target[few][~out[few]], return_inverse=True)
        if len(known) > 1 and out.any():
            learn = few[~out[few]]
            model = train([bags[i] for i in learn], [counts[i] for i in learn], place, known.tolist(), GRAM_BYTES)
            strange = np.flatnonzero(out & held)
            foreign += softmax(_scores(model, [bags[i] for i in strange], [counts[i] for i in strange])).max(axis=1).tolist() if len(strange) else []
    return min(own, (own + float(np.quantile(foreign, 0.9))) / 2) if foreign else (own + 1 / languages) / 2 if languages > 1 else 0.0


def fit(docs: DataFrame, per_class: int = PER_CLASS, rejected_share: float = 0.001, languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Train on ``doc_id``, ``text`` and ``lang`` of at most ``per_class`` documents of
    each language, none over ``LONGEST`` bytes; rows without a language are left out.

    A fifth of them is kept from training. They calibrate the scores and the rejection of
    texts in other languages, by which at most about ``rejected_share`` of the rightly
    identified ones would go.

    At most ``languages`` are learned, the most common ones; the model grows with them. To
    it, the others are foreign. If no row has a language, it knows none and answers ``und``.
    """
    bags, counts, labels = bags_of(docs, _sample(docs, languages, per_class), GRAM_BYTES)
    classes = sorted(set(labels))
    if not classes:
        return LanguageModel(SubwordModel([], GRAM_BYTES, np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.float32)), 1.0, 0.0)
    place = {c: k for k, c in enumerate(classes)}
    target = np.array([place[x] for x in labels], int)
    held = np.arange(len(bags)) % 5 == 4
    pick = lambda rows, which: [x for x, w in zip(rows, which, strict=True) if w]
    model = train(pick(bags, ~held), pick(counts, ~held), target[~held], classes, GRAM_BYTES)
    if not held.any():
        return LanguageModel(model, 1.0, 0.0)
    scores, right = _scores(model, pick(bags, held), pick(counts, held)), target[held]
    losses = {s: -np.log(softmax(s * scores)[np.arange(len(right)), right] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    certain = softmax(scores).max(axis=1)[scores.argmax(axis=1) == right]
    return LanguageModel(model, float(min(losses, key=losses.get)), _threshold(bags, counts, target, held, certain, rejected_share))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language``, ``score`` and ``rejected`` of every row.

    ``score`` is the calibrated chance that the language is right. A text that is NULL or
    has no letter is ``und`` with score 0 and rejected. Only the text counts. A model that
    knows no language can't tell which texts are foreign: those with letters are ``und``
    with score 0 too, but not rejected.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.subwords.classes:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), (~letters).alias("rejected"))
    names = np.array(model.subwords.classes, dtype=object)

    def rows(batches):
        for batch in batches:
            for part in slices(batch):
                scores = model.subwords.logits(part.column("text"))
                foreign = softmax(scores).max(axis=1) < model.least
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("letters"), pa.array(names[scores.argmax(axis=1)], pa.string()),
                     pa.array(softmax(model.sharpness * scores).max(axis=1)), pa.array(foreign)],
                    ["doc_id", "letters", "language", "score", "foreign"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        rows, f"doc_id {kind}, letters boolean, language string, score double, foreign boolean")
    score = F.when(F.col("letters"), F.col("score")).otherwise(0.0)
    return found.select("doc_id", F.when(F.col("letters"), F.col("language")).otherwise(UNDETERMINED).alias("language"),
                        score.alias("score"), (~F.col("letters") | F.col("foreign")).alias("rejected"))
