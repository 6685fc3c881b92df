"""The tree of shared beginnings of conversations.

A node stands for a sequence of turns with which some conversation begins. The tree is
built from its deepest nodes up. At every depth, the conversations that end there join the
nodes that came up from below, and rows with equal turns become one node. Then the last
turn is taken off, which leaves the parent, and its children are grouped again. So a node
is found and its whole subtree summed up in one grouping, and a beginning that many
conversations share is handled once for each child, not once for each conversation.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from playlake.session import cut_lineage, fresh_folder


def _node(path: Column) -> Column:
    return F.md5(F.array_join(path["turn"], ""))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation: a digest of role and text, and the
    number of words, of each turn in order.

    Turns without a number come first, and those with equal numbers are in the order of
    their digests. NULL role and text are empty. ``conversations`` may list ids that have no
    turns. Rows without an id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    entry = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                     F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    return paths.select("conv_id", F.transform("entries", lambda e: F.struct(e["digest"].alias("turn"), e["words"].alias("words"))).alias("path"))


def _tails(ended: DataFrame) -> DataFrame:
    """The ``path`` of each end that no other one shares from some depth on, and that depth
    as ``top``. Only depths of 8, 16, 32 and so on are looked at."""
    depths = F.filter(F.array(*[F.lit(1 << k) for k in range(3, 31)]), lambda d: d <= F.size("path"))
    passed = ended.select("path", F.explode(depths).alias("top"))
    alone = passed.groupBy("top", _node(F.slice("path", 1, F.col("top"))).alias("node")).agg(
        F.count("*").alias("n"), F.min("path").alias("path")).where("n = 1")
    return alone.groupBy("path").agg(F.min("top").alias("top"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for every node over ``conversation_paths``, the root without turns included:

    - ``node`` and ``parent``: digests of the turns; the root has no parent
    - ``depth``: the number of turns
    - ``conv_id``: the smallest conversation that begins with them, ``n_convs``: how many do
    - ``n_children``; ``n_leaves``: nodes without children in the subtree, itself included
    - ``saved_tokens``: words that need not be read again if every node of the subtree is
      read once for all its conversations

    The deep part of a conversation that no other one shares has no branches. It is taken
    off at once, so one very long conversation doesn't make for very many rounds. Without
    conversations there are no nodes.
    """
    spark, folder = paths.sparkSession, fresh_folder(paths.sparkSession, "trie")
    ended = cut_lineage(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "ended-conversations")
    told = ended.join(_tails(ended), "path", "left").withColumn("depth", F.size("path")).withColumn("top", F.coalesce("top", "depth"))
    told = cut_lineage(told, "conversation-tails")
    words_below = lambda depth: (F.col("n_convs") - 1) * F.aggregate(
        F.slice("path", depth + 1, F.col("depth")), F.lit(0).cast("long"), lambda total, turn: total + turn["words"])
    one = F.lit(1).cast("long")
    below = F.when(F.col("top") < F.col("depth"), one).otherwise(0)
    starts = told.select(F.col("top").alias("depth"), F.slice("path", 1, F.col("top")).alias("path"), "conv_id", "n_convs",
                         below.alias("n_children"), below.alias("n_leaves"), words_below(F.col("top")).alias("saved_tokens"))
    starts = cut_lineage(starts, "trie-starts")

    deepest = starts.agg(F.max("depth")).first()[0]
    rising = starts.drop("depth").limit(0)
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = starts.where(F.col("depth") == depth).drop("depth").unionByName(rising)
        nodes = here.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[
            F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        words = F.coalesce(F.get("path", F.lit(depth - 1))["words"], F.lit(0)) if depth else F.lit(0)
        nodes.withColumns({"n_leaves": F.greatest("n_leaves", one),
                           "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * words}).write.parquet(f"{folder}/depth={depth}")
        level = spark.read.schema(nodes.schema).parquet(f"{folder}/depth={depth}")
        rising = level.withColumns({"path": F.slice("path", 1, max(depth - 1, 0)), "n_children": one})
    if deepest is None:
        rising.withColumn("depth", F.lit(0)).write.partitionBy("depth").parquet(folder)

    sums = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parent = F.when(F.col("depth") > 0, _node(F.slice("path", 1, F.greatest(F.col("depth") - 1, F.lit(0)))))
    shared = spark.read.schema(rising.schema.add("depth", IntegerType())).parquet(folder).select(
        _node(F.col("path")).alias("node"), parent.alias("parent"), "depth", *sums)
    tails = told.where("top < depth").withColumn("at", F.explode(F.sequence(F.col("top") + 1, "depth"))).select(
        _node(F.slice("path", 1, F.col("at"))).alias("node"), _node(F.slice("path", 1, F.col("at") - 1)).alias("parent"),
        F.col("at").alias("depth"), "conv_id", "n_convs", F.when(F.col("at") < F.col("depth"), one).otherwise(0).alias("n_children"),
        one.alias("n_leaves"), words_below(F.col("at") - 1).alias("saved_tokens"))
    return shared.unionByName(tails)


def _digests(batches):
    """Digests of the ids of each node. Rows come sorted, so a node of very many
    conversations passes through in batches and is never held."""
    node, digest = None, None
    for batch in batches:
        done = []
        rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
        for key, group in groupby(rows, lambda r: r[0]):
            ids = ",".join("" if i is None else str(i) for _, i in group).encode()
            if key == node:
                digest.update(b"," + ids)
            else:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = key, hashlib.sha256(ids)
        yield pa.RecordBatch.from_pylist([dict(zip(("node", "ends_sha256"), d, strict=True)) for d in done], _DIGEST)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], _DIGEST)


_DIGEST = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])


def end_digests(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the nodes at which conversations end: the SHA-256 of
    their ids, ascending and separated by commas."""
    ends = paths.select(_node(F.col("path")).alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node string, ends_sha256 string")
