"""Rankings over the play history: weekly charts and each user's year.

Copies of a play share their ``seq`` and count once. They are counted out by grouping on
all keys and ``seq``, so a track or user with most plays is spread over all tasks. The
ranking windows keep only the first rows of each group before they shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.text import blank_to_null
from playlake.model import ARTIST_ROLE_NAME, LISTENER_ROLE_NAME


def _counted(plays: DataFrame, *keys: str) -> DataFrame:
    """Plays for each combination of keys, copies once."""
    return plays.select(*keys, "seq").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))


def _first(rows: DataFrame, groups: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank``."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def weekly_track_charts(db: dict[str, DataFrame], now: Column, n: int = 100) -> DataFrame:
    """The ``n`` most played catalogue tracks of every week from Monday on, up to now, and
    each one's rank in the chart of the week before. More listeners, then the smaller
    track id, decide between equal plays."""
    plays = db["play_events"].where(F.col("played_at") <= now).withColumn(
        "week_start", F.date_trunc("week", "played_at").cast("date"))
    totals = _counted(plays, "week_start", "track_id", "user_id").groupBy("week_start", "track_id").agg(
        F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))
    known = totals.join(db["tracks"].select(F.col("id").alias("track_id")), "track_id", "left_semi")
    chart = _first(known, ["week_start"], [F.desc("plays"), F.desc("listeners"), F.asc("track_id")], n)
    earlier = Window.partitionBy("track_id").orderBy("week_start")
    week_before = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    return chart.select("week_start", "rank", "track_id", "plays", "listeners",
                        F.when(week_before, F.lag("rank").over(earlier)).alias("previous_rank"))


def year_in_review(db: dict[str, DataFrame], year: int, n: int = 5) -> DataFrame:
    """The ``n`` tracks, artists and genres that each listener and artist played most in a
    calendar year. The smaller id decides between equal plays."""
    roles = db["roles"].where(F.col("name").isin(LISTENER_ROLE_NAME, ARTIST_ROLE_NAME)).select(F.col("id").alias("role_id"))
    subjects = db["users"].join(roles, "role_id", "left_semi").select(F.col("id").alias("user_id"))
    first, after = (F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp_ntz") for y in (year, year + 1))
    plays = db["play_events"].where((F.col("played_at") >= first) & (F.col("played_at") < after))
    tracks = db["tracks"].select(F.col("id").alias("track_id"), F.col("user_id").alias("artist_id"), "genre_id")
    counted = _counted(plays, "user_id", "track_id").join(subjects, "user_id", "left_semi")
    # Each kind is counted and named by itself: a task holds one row for a user's item, not
    # one for each kind, and the few genres that everybody plays don't gather in a few tasks.
    known = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("rows"))
    by_track = counted.join(known, "track_id").select(
        "user_id", F.col("track_id").alias("item_id"), (F.col("plays") * F.col("rows")).alias("plays"))
    played = counted.join(tracks, "track_id")
    by_artist, by_genre = (played.groupBy("user_id", F.col(item).alias("item_id")).agg(F.sum("plays").alias("plays"))
                           for item in ("artist_id", "genre_id"))
    parts = []
    for kind, totals, table, name in (("track", by_track, "tracks", "title"), ("artist", by_artist, "users", "display_name"),
                                      ("genre", by_genre, "genres", "name")):
        top = _first(totals, ["user_id"], [F.desc("plays"), F.asc("item_id")], n)
        names = db[table].select(F.col("id").alias("item_id"), blank_to_null(F.col(name)).alias("item_name"))
        parts.append(top.join(names, "item_id", "left").select(
            "user_id", F.lit(kind).alias("kind"), "rank", "item_id", "item_name", "plays"))
    return reduce(DataFrame.unionByName, parts)
