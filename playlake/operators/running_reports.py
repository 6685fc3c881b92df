"""Report snapshots kept current from new plays alone.

Recomputing the listener and artist reports reads the whole history. Here a store keeps
what the reports need from all plays so far, in a form to which a batch can be added:

- ``listens``: plays and last play time of each user and track; rows of one pair add up;
- ``play_ids``: every pair of play id and track, to recognise ids that come again;
- ``own_ids``: for each track, how many play ids only it has; rows of one track add up;
- ``shared_ids``: the few ids found on several tracks, which an artist counts once.

Everything is kept by track, so a refresh follows changes of the catalogue. Adding a batch
reads the stored ids only in the range of the batch's ids; as ids grow with time, the files
of earlier batches are skipped. State and reports are published together: a refresh that
fails leaves both as they were. Erased or edited plays need a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators import reports
from playlake.session import cut_lineage
from playlake.sources.store import VersionedStore

MERGE_AT = 50


def _added_listens(plays: DataFrame) -> DataFrame:
    return plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"), F.max("played_at").alias("last_played_at"))


def _merged_listens(listens: DataFrame) -> DataFrame:
    return listens.groupBy("user_id", "track_id").agg(F.sum("n").alias("n"), F.max("last_played_at").alias("last_played_at"))


def _merged_own_ids(own_ids: DataFrame) -> DataFrame:
    return own_ids.groupBy("track_id").agg(F.sum("n").alias("n"))


MERGED = {"listens": _merged_listens, "own_ids": _merged_own_ids}


def _added_ids(plays: DataFrame, stored: DataFrame | None) -> dict[str, DataFrame]:
    """What new plays add to the three tables of ids."""
    ids = plays.where("id IS NOT NULL AND track_id IS NOT NULL").select("id", "track_id", F.lit(0).alias("old"))
    if stored is not None:
        first, last = ids.agg(F.min("id"), F.max("id")).first()
        known = stored.where(F.col("id").between(F.lit(first), F.lit(last)))
        ids = ids.unionByName(known.select("id", "track_id", F.lit(1).alias("old")))
    same_id = Window.partitionBy("id")
    tracks = ids.groupBy("id", "track_id").agg(F.max("old").alias("old")).select(
        "*", F.sum("old").over(same_id).alias("before"), F.count(F.lit(1)).over(same_id).alias("now"))
    placed = cut_lineage(tracks.where("now > before"), "placed-play-ids")
    is_new = F.col("old") == 0
    gained, lost = is_new & (F.col("now") == 1), ~is_new & (F.col("before") == 1)
    own = placed.select("track_id", F.when(gained, 1).when(lost, -1).cast("bigint").alias("n")).where("n IS NOT NULL")
    return {
        "play_ids": placed.where(is_new).select("id", "track_id"),
        "own_ids": _merged_own_ids(own),
        "shared_ids": placed.where((is_new & (F.col("now") > 1)) | lost).select("id", "track_id"),
    }


def plays_per_artist(state: dict[str, DataFrame], tracks: DataFrame) -> DataFrame:
    """Distinct play ids, distinct listeners and last play time of every artist with a play."""
    owners = tracks.select(F.col("id").alias("track_id"), F.col("user_id").alias("artist_id")).distinct()
    own = _merged_own_ids(state["own_ids"]).join(owners, "track_id").select("artist_id", "n")
    shared = state["shared_ids"].join(owners, "track_id").select("artist_id", "id").distinct()
    counted = own.unionByName(shared.select("artist_id", F.lit(1).cast("bigint").alias("n")))
    audience = (
        state["listens"].join(owners, "track_id")
        .groupBy("artist_id", "user_id").agg(F.max("last_played_at").alias("last"))
        .groupBy("artist_id").agg(F.count("user_id").alias("distinct_listeners"), F.max("last").alias("last_played_at"))
    )
    return audience.join(counted.groupBy("artist_id").agg(F.sum("n").alias("total_plays")), "artist_id", "left")


class RunningReports:
    """``listener_summary`` and ``artist_performance`` in a store, refreshed batch by batch."""

    def __init__(self, store: VersionedStore, merge_at: int = MERGE_AT):
        self.store = store
        self.merge_at = merge_at

    def _with(self, table: str, rows: DataFrame) -> list[str]:
        """The folders of a state table with these rows added. Many small folders of rows
        that add up are merged into one."""
        folders = self.store.paths().get(table, [])
        if table in MERGED and len(folders) >= self.merge_at:
            return self.store.write(table, MERGED[table](self.store.read(table).unionByName(rows)))
        return folders + self.store.write(table, rows)

    def refresh(self, batch: str, plays: DataFrame, db: dict[str, DataFrame]) -> bool:
        """Add the plays of a batch and publish both reports over all plays so far and the
        given ``users``, ``roles``, ``tracks`` and ``albums``. A batch whose name was added
        before changes nothing, so a caller may repeat it; returns whether it was added."""
        stored = self.store.paths()
        if "batches" in stored and self.store.read("batches").where(F.col("batch") == batch).head(1):
            return False
        spark = self.store.spark
        added = _added_ids(plays, self.store.read("play_ids") if "play_ids" in stored else None)
        added |= {"listens": _added_listens(plays), "batches": spark.range(1).select(F.lit(batch).alias("batch"))}
        written = {table: self._with(table, rows) for table, rows in added.items()}
        state = {table: spark.read.parquet(*folders) for table, folders in written.items()}
        current = {
            "listener_summary": reports.listener_summary(db, state["listens"]),
            "artist_performance": reports.artist_performance(db, plays_per_artist(state, db["tracks"])),
        }
        self.store.commit(written | {name: self.store.write(name, report) for name, report in current.items()})
        return True

    def read(self, report: str) -> DataFrame:
        return self.store.read(report)
