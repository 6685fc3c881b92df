"""Deal documents into shards of nearly equal size through fixed virtual slots.

A document's id hashes to one of ``SLOTS`` slots. A small table says which shard holds
each slot. Balancing looks only at the bytes of the slots, and growing or evening out the
shards edits that table: the documents of a slot move together, and all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SLOTS = 4096
MAP_SCHEMA = "hashed_slot int, slot bigint, shard int"


def record_size() -> Column:
    """Bytes of the text in UTF-8 and one for the record's end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def hashed_slot(slots: int = SLOTS) -> Column:
    """A document's slot; one without an id goes by its text."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")),
                  F.lit(slots)).cast("int")


def slot_bytes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``hashed_slot`` and ``bytes`` of all slots. Those without a document yet have 0 bytes,
    so that later documents find a shard."""
    used = docs.select(hashed_slot(slots).alias("hashed_slot"), record_size().alias("size")).groupBy("hashed_slot").agg(
        F.sum("size").alias("bytes"))
    return docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("hashed_slot")).join(used, "hashed_slot", "left").select(
        "hashed_slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, tolerance: float = 0.02) -> DataFrame:
    """A slot map for the given ``slot_bytes``: ``hashed_slot``, ``slot`` (numbered from
    0 without gaps) and ``shard``.

    Slots are placed from the largest to the smallest. One that ``current`` already holds
    stays in its shard while that keeps within ``tolerance`` of an equal share; any other
    goes to the shard with the fewest bytes so far. Slots without documents are dealt out in
    turn, and numbered after the others.
    """
    held = current.select("hashed_slot", "shard") if current is not None else sizes.select(
        "hashed_slot", F.lit(None).cast("int").alias("shard"))
    # One row with an entry for each slot, of which there are a fixed number.
    slots = sizes.join(held, "hashed_slot", "left").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "hashed_slot", "shard"))).alias("slots"),
        (F.sum("bytes") * (1 + tolerance) / shards).alias("share"))
    placed = slots.select("slots", F.expr(f"""
        aggregate(slots, struct(array_repeat(0L, {shards}) AS loads, cast(array() AS array<int>) AS chosen),
            (done, s) -> transform(array(
                CASE WHEN s.shard < {shards} AND get(done.loads, s.shard) - s.less <= share THEN s.shard
                     WHEN s.less = 0 THEN s.hashed_slot % {shards}
                     ELSE cast(array_position(done.loads, array_min(done.loads)) - 1 AS int) END),
                shard -> struct(transform(done.loads, (bytes, i) -> IF(i = shard, bytes - s.less, bytes)) AS loads,
                                array_append(done.chosen, shard) AS chosen))[0],
            done -> done.chosen)""").alias("shards"))
    rows = placed.select(F.explode(F.arrays_zip("slots", "shards")).alias("s")).select("s.slots.less", "s.slots.hashed_slot", "s.shards")
    number = F.row_number().over(Window.orderBy(F.col("less") == 0, "hashed_slot")) - 1
    return rows.select("hashed_slot", number.cast("long").alias("slot"), F.col("shards").alias("shard"))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a new version of a slot map and read it back. A version is never replaced."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")
    return read_map(slot_map.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(T.StructType.fromDDL(MAP_SCHEMA)).parquet(f"{folder}/version={version}")


def sharded(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``text``, ``size``, ``slot`` and ``shard`` of every row. Repeated rows
    stay together, and documents that came after the map was made have their shard too."""
    placed = docs.select("doc_id", "text", record_size().alias("size"), hashed_slot(slots).alias("hashed_slot"))
    return placed.join(F.broadcast(slot_map), "hashed_slot", "left").drop("hashed_slot")
