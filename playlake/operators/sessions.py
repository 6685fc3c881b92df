"""Listening sessions: plays that follow each other without a long break.

Plays are first joined into pieces within each hour, so a user with most of the plays is
spread over many tasks. Only the pieces, a few for each hour however many plays they hold,
are then put in order for each user and joined across the hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import cut_lineage


def _opened(time: Column, previous: Column, gap: dt.timedelta) -> Column:
    """The time of a play or piece that begins a new session, NULL for one that goes on."""
    return F.when(previous.isNull() | (time > previous + F.lit(gap)), time)


def listening_sessions(db: dict[str, DataFrame], now: Column, gap: dt.timedelta) -> DataFrame:
    """Every user's sessions of catalogue plays up to now. A play at most ``gap`` after the
    one before it belongs to the same session. Copies of a play (equal ``seq``) count once."""
    tracks = db["tracks"].select(F.col("id").alias("track_id"), "duration_seconds")
    plays = db["play_events"].where(F.col("played_at") <= now).select("user_id", "track_id", "played_at", "seq").distinct()
    hourly = Window.partitionBy("user_id", F.date_trunc("hour", "played_at")).orderBy("played_at", "seq")
    opened = plays.join(tracks, "track_id").withColumn("opened", _opened(F.col("played_at"), F.lag("played_at").over(hourly), gap))
    pieces = cut_lineage(
        opened.withColumn("piece", F.last("opened", ignorenulls=True).over(hourly))
        .groupBy("user_id", "piece", "track_id")
        .agg(F.max("played_at").alias("last"), F.count(F.lit(1)).alias("plays"), F.sum("duration_seconds").alias("seconds")),
        "session-pieces")
    in_order = Window.partitionBy("user_id").orderBy("piece")
    sessions = (
        pieces.groupBy("user_id", "piece").agg(F.max("last").alias("last"))
        .withColumn("opened", _opened(F.col("piece"), F.lag("last").over(in_order), gap))
        .select("user_id", "piece", F.last("opened", ignorenulls=True).over(in_order).alias("started_at"))
    )
    per_track = pieces.join(sessions, ["user_id", "piece"]).groupBy("user_id", "started_at", "track_id").agg(
        F.max("last").alias("last"), F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    return per_track.groupBy("user_id", "started_at").agg(
        F.max("last").alias("last_played_at"), F.sum("plays").alias("plays"), F.count("track_id").alias("unique_tracks"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("total_seconds"))
