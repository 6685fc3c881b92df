"""Monthly royalty statements, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.ordinals import ordinal_within
from playlake.session import cut_lineage


def royalty_statements(db: dict[str, DataFrame], now: Column, pool: int) -> DataFrame:
    """Each month's pool of cents, divided among the artists by their plays up to now.

    A play counts in the month it arrived, so late ones never change an earlier month, and
    copies (equal ``seq``) count once. Shares are rounded down; the cents left over go one
    each to the artists who lost most by that, the smaller id first. Plays are counted by
    track before they meet the catalogue, and artists are ranked without sorting a whole
    month in one task."""
    plays = db["play_events"].where(F.col("played_at") <= now).select(
        F.trunc("created_at", "month").alias("month"), "track_id", "seq").distinct()
    owners = db["tracks"].select(F.col("id").alias("track_id"), F.col("user_id").alias("artist_id"))
    counts = cut_lineage(
        plays.groupBy("month", "track_id").agg(F.count(F.lit(1)).alias("plays")).join(owners, "track_id")
        .groupBy("month", "artist_id").agg(F.sum("plays").alias("plays")), "artist-plays")
    months = counts.groupBy("month").agg(F.sum("plays").alias("total"))
    # Decimals, as cents times plays may pass 64 bits.
    owed = f"CAST({int(pool)} AS DECIMAL(19, 0)) * CAST(plays AS DECIMAL(19, 0))"
    shares = counts.join(months, "month").selectExpr(
        "month", "artist_id", "plays", f"CAST({owed} div total AS BIGINT) AS amount",
        f"CAST(total - {owed} % total AS BIGINT) AS kept_part")
    left = shares.groupBy("month").agg((F.lit(int(pool)) - F.sum("amount")).alias("cents_left"))
    placed = ordinal_within(shares, "kept_part", ["month"], name="place").join(left, "month")
    extra = (F.col("place") <= F.col("cents_left")).cast("bigint")
    return placed.select("month", "artist_id", "plays", (F.col("amount") + extra).alias("amount"))
