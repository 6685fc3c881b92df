"""Clean a table of documents for language-model training, and encode what is left.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before kept.
``run`` stores the result of every stage and reads it back, so a lost executor repeats at
most one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import byte_bpe, decontamination, language_id, simhash, substring_dedup
from playlake.session import cut_lineage


def _kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids are listed; one without an id can't be, and goes."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the corpus's languages."""
    found = language_id.identify(docs, language_id.fit(docs))
    return _kept(docs, found.where("not rejected"))


def _leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of documents that hold a passage of the benchmark. They are dropped late, so
    the stages before don't let text stay in them alone."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("size(spans) > 0").select("doc_id").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal ones: that with the smallest id, or the
    smallest among those without a passage of the benchmark if there are any."""
    leaked = _leaked(spark, docs, folder).withColumn("leaked", F.lit(True))
    best = F.min(F.struct(F.coalesce("leaked", F.lit(False)), "doc_id"))["doc_id"]
    found = simhash.near_duplicates(docs).join(leaked, "doc_id", "left").groupBy("component_id").agg(best.alias("doc_id"))
    return _kept(docs, found).dropDuplicates(["doc_id"])


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus, and drop documents left empty.
    Documents with a passage of the benchmark count as the last ones, so that what they
    share with others stays in the others."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    last, span = F.lit(high), F.lit(None if high is None else high - low + 1)
    leaked = cut_lineage(_leaked(spark, docs, folder), "leaked-documents").withColumn("leaked", F.lit(True))
    place = F.when(F.col("leaked"), F.col("doc_id") + span).otherwise(F.col("doc_id"))
    placed = docs.select("doc_id", "text").join(leaked, "doc_id", "left").select(place.alias("doc_id"), "text")
    found = substring_dedup.without_repeats(placed).where("n_removed < n_words").select(
        F.when(F.col("doc_id") > last, F.col("doc_id") - span).otherwise(F.col("doc_id")).alias("doc_id"),
        F.col("text").alias("_kept_text")).dropDuplicates(["doc_id"])
    text = {"text": F.col("_kept_text"), "n_chars": F.length("_kept_text").cast("long")}
    return docs.drop("text").join(found, "doc_id").select([text[c].alias(c) if c in text else F.col(c) for c in docs.columns])


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return docs.join(_leaked(spark, docs, folder), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as packed token ids, and the text that these decode to."""
    return byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks())


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs
