"""Repair playlists whose entries repeat, point nowhere or have gaps in their numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.ordinals import ordinal_by
from playlake.session import cut_lineage


def repair_playlists(db: dict[str, DataFrame], now: Column) -> dict[str, DataFrame]:
    """``playlist_tracks`` and ``playlists`` as they should be stored together.

    Entries of missing playlists or tracks go, and of several with one track only the first in
    playing order stays. The others are numbered from 1 in that order: by position, those
    without one last, then by arrival. Each playlist's counter becomes the number of its
    entries. Only rows that change get a new ``updated_at``, so a second run changes nothing.
    """
    entries, playlists = db["playlist_tracks"], db["playlists"]
    known = entries.join(playlists.select(F.col("id").alias("playlist_id")).distinct(), "playlist_id", "left_semi").join(
        db["tracks"].select(F.col("id").alias("track_id")).distinct(), "track_id", "left_semi")
    order = [F.col("position").isNull().alias("unplaced"), F.col("position"), F.col("seq")]
    others = [c for c in entries.columns if c not in ("playlist_id", "track_id", "position", "seq")]
    first = cut_lineage(known.groupBy("playlist_id", "track_id").agg(F.min(F.struct(*order, *others)).alias("first")).select(
        "playlist_id", "track_id", "first.*"), "first-entries")
    numbered = ordinal_by(first, ["unplaced", "position", "seq"], ["playlist_id"], "number")
    stamp = lambda same, row: F.when(same, F.col(row)).otherwise(now.cast("timestamp_ntz"))
    repaired = cut_lineage(numbered.withColumn("updated_at", stamp(F.col("position").eqNullSafe(F.col("number")), "updated_at")).withColumn(
        "position", F.col("number")).select(*entries.columns), "repaired-entries")

    sizes = repaired.groupBy(F.col("playlist_id").alias("id")).agg(F.count("*").alias("_size"))
    size = F.coalesce("_size", F.lit(0))
    counted = playlists.join(sizes, "id", "left").withColumn("updated_at", stamp(F.col("last_position").eqNullSafe(size), "updated_at"))
    return {"playlist_tracks": repaired, "playlists": counted.withColumn("last_position", size).select(*playlists.columns)}
