"""The live per-track play report kept current by a stateful stream.

The stream keeps one state row per track (count of plays with an id, first and
last play time) across micro-batches, with no watermark, so late plays of any
age still count. Each micro-batch's changed rows are written to a folder keyed
by the batch id; a reader takes every track's latest row and joins the
catalogue. Updates or deletes of stored plays are not part of the stream and
need a rebuild from the batch report.

The change folders grow with every micro-batch, so a long-running stream is
compacted now and then: the latest row of every track up to a batch is stored as
a snapshot, and readers take the newest snapshot plus only the change folders
after it, which the batch partition filter prunes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_COLUMNS = ("batch", "total_plays", "first_played_at", "last_played_at")


def track_state(stream: DataFrame) -> DataFrame:
    return stream.groupBy("track_id").agg(
        F.count("id").alias("total_plays"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )


def run_track_play_stats(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    writer = (
        track_state(stream).writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest(rows: DataFrame) -> DataFrame:
    """Each track's row from its newest batch."""
    return rows.groupBy("track_id").agg(F.max(F.struct(*STATE_COLUMNS)).alias("s")).select(
        "track_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS]
    )


def _last_compaction(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest finished compaction: the batch it covers and its snapshot folder."""
    try:
        marks = spark.read.parquet(f"{root}/compactions")
    except AnalysisException:
        return None
    row = marks.orderBy(F.col("upto").desc()).select("upto", "path").first()
    return None if row is None else (int(row["upto"]), row["path"])


def latest_track_state(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Every track's latest state row (track_id, batch, total_plays, first and last
    play time): the newest snapshot plus the change batches after it, optionally
    only up to batch ``upto``."""
    changes = spark.read.parquet(f"{root}/changes")
    last = _last_compaction(spark, root)
    if last is not None:
        changes = changes.where(F.col("batch") > F.lit(last[0]))
    if upto is not None:
        changes = changes.where(F.col("batch") <= F.lit(upto))
    rows = changes.select("track_id", *STATE_COLUMNS)
    if last is not None:
        rows = spark.read.parquet(last[1]).select("track_id", *STATE_COLUMNS).unionByName(rows)
    return _latest(rows)


def compact_track_play_stats(spark: SparkSession, root: str) -> int | None:
    """Store the latest state of every track up to the newest written batch, so
    readers skip every change folder up to it. Returns the batch covered. The
    snapshot goes to a new folder and its mark is written after it, so a
    compaction stopped half-way is never read; the change folders stay as they are."""
    try:
        upto = spark.read.parquet(f"{root}/changes").agg(F.max("batch")).first()[0]
    except AnalysisException:
        return None
    last = _last_compaction(spark, root)
    if upto is None or (last is not None and last[0] >= upto):
        return None if last is None else last[0]
    path = f"{root}/snapshots/upto={upto}-{uuid.uuid4().hex[:12]}"
    latest_track_state(spark, root, upto).write.parquet(path)
    # The batch covered is carried by the mark's folder name, read back as a column.
    spark.range(1).select(F.lit(path).alias("path")).write.parquet(f"{root}/compactions/upto={upto}")
    return upto


def read_track_play_stats(spark: SparkSession, root: str, db: dict[str, DataFrame]) -> DataFrame:
    """The latest state of every track joined to the catalogue, with the batch
    report's rules: tracks with a known owner and genre, 0 and NULLs if unplayed."""
    latest = latest_track_state(spark, root).drop("batch")
    artists = db["users"].select(F.col("id").alias("user_id"), F.col("display_name").alias("artist_name"))
    genres = db["genres"].select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    tracks = db["tracks"].select(F.col("id").alias("track_id"), F.col("title").alias("track_title"),
                                 "user_id", "genre_id")
    catalogue = tracks.join(artists, "user_id").join(genres, "genre_id")
    return catalogue.join(latest, "track_id", "left").select(
        "track_id", "track_title", "artist_name", "genre_name",
        F.coalesce(F.col("total_plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        "first_played_at", "last_played_at",
    )
