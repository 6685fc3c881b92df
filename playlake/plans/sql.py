"""The SQL face of the library: reports as named views and two SQL functions.

Views are temporary views over lazy plans, so every read recomputes the report
from the tables as they are now; register them again after a write publishes
new table versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.model import ADMIN_ROLE


def register_view(spark: SparkSession, name: str, df: DataFrame) -> str:
    df.createOrReplaceTempView(name)
    return name


def register_views(spark: SparkSession, db: dict[str, DataFrame]) -> list[str]:
    """Register the live reports under their names."""
    from playlake.operators import reports

    views = {
        "track_play_stats": reports.track_play_stats(db),
        "listener_summary": reports.listener_summary(db),
        "favourite_artist": reports.favourite_artist(db),
        "artist_performance": reports.artist_performance(db),
    }
    for name, df in views.items():
        register_view(spark, name, df)
    return list(views)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view with the number of rows a SQL read of it returns now."""
    parts = [
        spark.sql(f"SELECT '{n}' AS view_name, count(*) AS `rows` FROM {n}") for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("view_name"), F.col("rows").cast("bigint").alias("rows"))


def register_role_of(spark: SparkSession, users: DataFrame, users_view: str = "playlake_role_users",
                     fallback_role: int = ADMIN_ROLE) -> str:
    """SQL function role_of(actor_id): the actor's role_id, or the fallback role when
    the actor is NULL or unknown. Catalyst turns the correlated lookup into a join."""
    users.select("id", "role_id").createOrReplaceTempView(users_view)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION role_of(actor BIGINT)
        RETURNS BIGINT
        RETURN coalesce((SELECT max(u.role_id) FROM {users_view} u WHERE u.id = actor), {int(fallback_role)})
        """
    )
    return "role_of"


def register_listening_stats(spark: SparkSession, plays: DataFrame, tracks: DataFrame,
                             plays_view: str = "playlake_stats_plays",
                             tracks_view: str = "playlake_stats_tracks") -> str:
    """SQL table function listening_stats(user_id, start, end): one row of totals over
    that user's plays of known tracks in the inclusive range; zeros when none."""
    plays.select("user_id", "track_id", "played_at").createOrReplaceTempView(plays_view)
    tracks.select("id", "duration_seconds").createOrReplaceTempView(tracks_view)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION listening_stats(
            p_user BIGINT, p_start TIMESTAMP_NTZ, p_end TIMESTAMP_NTZ)
        RETURNS TABLE (total_plays BIGINT, unique_tracks BIGINT, total_seconds BIGINT)
        RETURN
            SELECT count(*) AS total_plays,
                   count(DISTINCT p.track_id) AS unique_tracks,
                   coalesce(sum(t.duration_seconds), 0) AS total_seconds
            FROM {plays_view} p JOIN {tracks_view} t ON t.id = p.track_id
            WHERE p.user_id = p_user AND p.played_at BETWEEN p_start AND p_end
        """
    )
    return "listening_stats"
