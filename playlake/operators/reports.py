"""Catalogue and listening reports.

Every report aggregates the play history before joining it to the catalogue, so
the largest table is shuffled once, already partially aggregated map-side, and
joins see one row per track or per (user, track) rather than one per play.
No join is forced to broadcast: ``spark.sql.autoBroadcastJoinThreshold`` checks
each side's size at planning time and adaptive execution re-checks it at run
time, so small lookups (roles, genres) are broadcast and growing ones are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.model import ARTIST_ROLE_NAME, LISTENER_ROLE_NAME


def users_with_role(db: dict[str, DataFrame], role_name: str) -> DataFrame:
    """Users whose role_id names the given role (exact text)."""
    roles = db["roles"].where(F.col("name") == F.lit(role_name)).select(F.col("id").alias("role_id"))
    return db["users"].join(roles, "role_id", "left_semi")


def track_play_stats(db: dict[str, DataFrame]) -> DataFrame:
    """One row per catalogue track with a known owner and genre: play count
    (rows with an id), first and last play time. Unplayed tracks get 0 and NULLs."""
    plays = (
        db["play_events"]
        .groupBy("track_id")
        .agg(
            F.count("id").alias("total_plays"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )
    artists = db["users"].select(F.col("id").alias("user_id"), F.col("display_name").alias("artist_name"))
    genres = db["genres"].select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    tracks = db["tracks"].select(
        F.col("id").alias("track_id"), F.col("title").alias("track_title"), "user_id", "genre_id"
    )
    catalogue = tracks.join(artists, "user_id").join(genres, "genre_id")
    return catalogue.join(plays, "track_id", "left").select(
        "track_id",
        "track_title",
        "artist_name",
        "genre_name",
        F.coalesce(F.col("total_plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        "first_played_at",
        "last_played_at",
    )


def unplayed_tracks(db: dict[str, DataFrame]) -> DataFrame:
    return (
        track_play_stats(db)
        .where(F.col("total_plays") == 0)
        .select("track_id", "track_title", "artist_name", "genre_name")
    )


def _plays_per_user_track(db: dict[str, DataFrame]) -> DataFrame:
    """Plays counted per (user, track): one shuffle of the history, combined map-side,
    and spread over both keys so neither a hot track nor a hot user lands in one task."""
    return db["play_events"].groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"))


def _listening_by_name(db: dict[str, DataFrame], listens: DataFrame | None = None) -> DataFrame:
    """One linear pipeline over a single scan of the history: per (player, artist id)
    plays and seconds, then per (player, artist known, artist name) the plays, the
    seconds and the number of distinct artist ids. Both the listener summary and the
    favourite artist are rolled up from this, so the history is read once."""
    tracks = db["tracks"].select(
        F.col("id").alias("track_id"), F.col("user_id").alias("artist_id"), "duration_seconds"
    )
    artists = db["users"].select(
        F.col("id").alias("artist_id"),
        F.col("display_name").alias("artist_name"),
        F.lit(True).alias("artist_known"),
    )
    per_artist = (
        (_plays_per_user_track(db) if listens is None else listens)
        .join(tracks, "track_id")
        .groupBy("user_id", "artist_id")
        .agg(
            F.sum("n").alias("plays"),
            F.sum(F.col("n") * F.col("duration_seconds")).alias("seconds"),
        )
    )
    return (
        per_artist.join(artists, "artist_id", "left")
        .groupBy("user_id", F.coalesce(F.col("artist_known"), F.lit(False)).alias("artist_known"), "artist_name")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            F.count("artist_id").alias("artists"),
        )
    )


def _per_player(by_name: DataFrame) -> DataFrame:
    """Roll up per player. The favourite is the greatest (plays, name) among known
    artists: namesakes have pooled already, a tie goes to the greatest name, and
    max(struct) orders a NULL name below every name, so NULL wins only alone."""
    return by_name.groupBy("user_id").agg(
        F.sum("artists").alias("artists_played"),
        F.sum("seconds").alias("total_seconds"),
        F.max(F.when(F.col("artist_known"), F.struct("plays", "artist_name"))).alias("top"),
    )


def favourite_artist(db: dict[str, DataFrame]) -> DataFrame:
    """The favourite artist name of every player with a play of a known track by a
    known artist, whatever the player's role and even if the player is unknown."""
    return (
        _per_player(_listening_by_name(db))
        .where(F.col("top").isNotNull())
        .select(F.col("user_id").alias("listener_id"), F.col("top.artist_name").alias("fav_artist"))
    )


def listener_summary(db: dict[str, DataFrame], listens: DataFrame | None = None) -> DataFrame:
    """Per listener: distinct artists played, total seconds (NULL when nothing is
    summed) and favourite artist. Listeners with no play get 0, NULL, NULL. Plays
    counted already per user and track (``n``) may be given instead of the history."""
    players = _per_player(_listening_by_name(db, listens))
    listeners = users_with_role(db, LISTENER_ROLE_NAME).select(
        F.col("id").alias("user_id"), F.col("display_name").alias("listener_name")
    )
    return (
        listeners.join(players, "user_id", "left")
        .select(
            F.col("user_id").alias("listener_id"),
            "listener_name",
            F.coalesce(F.col("artists_played"), F.lit(0)).cast("bigint").alias("artists_played"),
            F.col("total_seconds").cast("bigint").alias("total_seconds"),
            F.col("top.artist_name").alias("fav_artist"),
        )
    )


def _plays_per_artist(db: dict[str, DataFrame]) -> DataFrame:
    """Distinct play ids, distinct listeners and last play time of every artist with a play."""
    tracks = db["tracks"].select(F.col("id").alias("track_id"), F.col("user_id").alias("artist_id"))
    # One scan of the history feeds both distinct counts: every play yields a
    # (track, "id", play id) and a (track, "user", player) key. Keys are deduplicated
    # per track before the catalogue join, then per artist, so repeated rows and
    # repeat listens collapse map-side and the join sees each key once.
    keyed = db["play_events"].select(
        "track_id",
        "played_at",
        F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), F.col("id").alias("value")),
            F.struct(F.lit(1).alias("kind"), F.col("user_id").alias("value")),
        )).alias("k"),
    ).select("track_id", "played_at", F.col("k.kind").alias("kind"), F.col("k.value").alias("value"))
    per_track = (
        keyed.where((F.col("kind") == 1) | F.col("value").isNotNull())
        .groupBy("track_id", "kind", "value").agg(F.max("played_at").alias("last"))
    )
    return (
        per_track.join(tracks, "track_id")
        .groupBy("artist_id", "kind", "value").agg(F.max("last").alias("last"))
        .groupBy("artist_id")
        .agg(
            F.count(F.when(F.col("kind") == 0, F.lit(1))).alias("total_plays"),
            F.count(F.when(F.col("kind") == 1, F.col("value"))).alias("distinct_listeners"),
            F.max("last").alias("last_played_at"),
        )
    )


def artist_performance(db: dict[str, DataFrame], plays: DataFrame | None = None) -> DataFrame:
    """Per artist: tracks, albums, distinct play ids, distinct listeners and the last
    play time. Tracks, albums and plays are separate aggregates joined on the artist
    id, which avoids the album x play fan-out; the two distinct counts over plays
    share one scan of the history. Plays aggregated already per artist may be given
    instead of the history."""
    tracks = db["tracks"].select(F.col("id").alias("track_id"), F.col("user_id").alias("artist_id"))

    n_tracks = tracks.groupBy("artist_id").agg(F.count_distinct("track_id").alias("total_tracks"))
    n_albums = (
        db["albums"].groupBy(F.col("user_id").alias("artist_id"))
        .agg(F.count_distinct("id").alias("total_albums"))
    )
    plays = _plays_per_artist(db) if plays is None else plays
    artists = users_with_role(db, ARTIST_ROLE_NAME).select(
        F.col("id").alias("artist_id"), F.col("display_name").alias("artist_name")
    )

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return (
        artists.join(n_tracks, "artist_id", "left")
        .join(n_albums, "artist_id", "left")
        .join(plays, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            zero("total_tracks"),
            zero("total_albums"),
            zero("total_plays"),
            zero("distinct_listeners"),
            "last_played_at",
        )
    )


def first_rows(report: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows of a report with the smallest key: a top-k, not a global sort."""
    return report.orderBy(F.col(key).asc()).limit(n)


def listening_history(db: dict[str, DataFrame], user_id: int, start: Column, end: Column) -> DataFrame:
    """All plays of one user in an inclusive time range, as stored. When the history
    is laid out by play date (see cluster_plays), the date predicate prunes folders."""
    plays = db["play_events"]
    cond = (F.col("user_id") == F.lit(user_id)) & F.col("played_at").between(start, end)
    if "play_date" in plays.columns:
        cond = cond & F.col("play_date").between(F.to_date(start), F.to_date(end))
        return plays.where(cond).drop("play_date")
    return plays.where(cond)


def tracks_by_genre(db: dict[str, DataFrame], genre_id: int, explicit_flag: int) -> DataFrame:
    """Tracks of one genre and explicit flag; prunes folders over cluster_tracks."""
    return db["tracks"].where(
        (F.col("genre_id") == F.lit(genre_id)) & (F.col("explicit_flag") == F.lit(explicit_flag))
    )


def playlist_contents(db: dict[str, DataFrame], playlist_id: int) -> DataFrame:
    """A playlist's tracks in position order; unnumbered entries come last."""
    return (
        db["playlist_tracks"]
        .where(F.col("playlist_id") == F.lit(playlist_id))
        .select("track_id", "position")
        .orderBy(F.col("position").asc_nulls_last())
    )
