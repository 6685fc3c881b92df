"""Ready-to-run text jobs: each takes ``(spark, folder)`` and reads one Parquet table
for each name in the folder.

The operators return texts, spans and tokens. These jobs reduce them to counts and
digests, one row for each document, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlake.llm import (
    byte_bpe,
    chat_format,
    conversation_trie,
    decontamination,
    language_id,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    shingle_join,
    simhash,
    substring_dedup,
    toxicity,
)
from playlake.session import cut_lineage, fresh_folder

LIKELY = 0.7
SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ends = F.aggregate(F.transform("spans", lambda s, i: F.when(i % 2 == 1, s).otherwise(-s)),
                       F.lit(0).cast("long"), lambda total, s: total + s)
    return found.select(
        "doc_id", "n_words", ends.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    decoded = byte_bpe.encode_and_decode(table(spark, folder, "documents"), byte_bpe.read_ranks())
    return decoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _joined_words(text: str) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and what is left."""
    found = substring_dedup.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(_joined_words("text"), 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. Fold 1 of 3 is kept from training, so that the
    scores can be judged on it."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(_fold(3) == 1, F.lit(False))
    labelled = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.fit(docs, labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality. Fold 2 of 4 is kept from training."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    stats = cut_lineage(quality_classifier.document_statistics(table(spark, folder, "documents")), "document-statistics")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    labelled = cut_lineage(stats.join(labels, "doc_id"), "labelled-statistics")
    scores = quality_classifier.score(stats, quality_classifier.fit(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. Fold 2 of 4 is kept from training."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(_fold(4) == 2, F.lit(False))
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and whether it stays. Texts under
    20 words or with over 30% of their words in repeated windows fail at once."""
    counts = quality_rules.measured(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = quality_rules.judged(counts, settled=failed)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("broken_rule").isNull()).alias("kept"))


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, by a slot map stored for this run."""
    docs = table(spark, folder, "documents")
    slot_map = sharding.store_map(sharding.balanced_map(sharding.slot_bytes(docs), SHARDS), fresh_folder(spark, "slot-map"), 1)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return sharding.sharded(docs, slot_map).select(
        "doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def training_conversations(conversations: DataFrame) -> DataFrame:
    """Render conversations, one row for each turn, and read them back from the text:
    counts and digests of their turns and of what the loss mask covers.

    Rows with equal turns are turns of their own, in the order of role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", F.row_number().over(order).alias("turn"), F.lit(1).alias("seq"),
                                  F.lit("message").alias("kind"), "role", "text")
    found = chat_format.rendered(chat_format.final_messages(events))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    learned = chat_format.unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), ""))
    read = found.select("conv_id", "formatted", chat_format.parsed(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same shingles that each one belongs to."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """How periodic each text is: its longest run, and digests of all runs and of what is
    left when each is cut to its first period."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    rows = found.select("doc_id", "runs", "text", longest.alias("longest")).withColumn("length", -F.col("longest.less"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of shared beginnings, each node named by its smallest conversation and its
    depth, with a digest of the conversations that end there."""
    paths = cut_lineage(conversation_trie.conversation_paths(turns, conversations), "conversation-paths")
    nodes = conversation_trie.prefix_trie(paths)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, "parent", "left").join(conversation_trie.end_digests(paths), "node", "left")
    return named.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
