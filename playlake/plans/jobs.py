"""Ready-to-run jobs: each reads the model tables from a folder and runs one
operator with the service's standing parameters.

Every job takes ``(spark, folder)``, where the folder holds one
``<table>.parquet`` per table, and returns a DataFrame. Jobs that store
something (snapshots, table versions, counters, stream output) write under a
fresh folder below the session's work root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.time import as_timestamp
from playlake.operators import charts, reports, stats
from playlake.sources.tables import load_db, read_requests, table_path

# Standing parameters of the jobs. The statement time sits just after the
# listening year, so plays dated later than it are in the future.
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
HISTORY_USER = 11
HISTORY_START = dt.date(2024, 1, 1)
HISTORY_END = dt.date(2024, 7, 1)
STATS_USER = 11
STATS_START = dt.date(2024, 1, 1)
STATS_END = dt.date(2025, 1, 1)
GENRE_ID = 3
EXPLICIT_FLAG = 1
PLAYLIST_ID = 11
FIRST_ROWS = 5
TRAILING_DAYS = 365
CHART_PLACES = 100
REVIEW_YEAR = 2024
REVIEW_PLACES = 5
VERSION_TIMES = [dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1)]
VERSIONS_KEPT = 2
FILES_PER_BATCH = 1000
RELATED_ARTISTS = 10
SESSION_GAP = dt.timedelta(minutes=30)
ROYALTY_POOL = 100_000_000
RECOMMENDED_TRACKS = 10


def _db(spark: SparkSession, folder: str, *names: str, keep_empty: bool = False) -> dict[str, DataFrame]:
    return load_db(spark, folder, names or None, keep_empty)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_requests(spark, table_path(folder, "stats_requests"))


# ---------------------------------------------------------------- reports


def track_play_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.plans.sql import register_view

    db = _db(spark, folder, "tracks", "users", "genres", "play_events")
    register_view(spark, "track_play_stats", reports.track_play_stats(db))
    return spark.table("track_play_stats")


def unplayed_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unplayed_tracks(_db(spark, folder, "tracks", "users", "genres", "play_events"))


def favourite_artist_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.favourite_artist(_db(spark, folder, "play_events", "tracks", "users"))


def weekly_track_charts_job(spark: SparkSession, folder: str) -> DataFrame:
    return charts.weekly_track_charts(_db(spark, folder, "play_events", "tracks"), as_timestamp(NOW), CHART_PLACES)


def year_in_review_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder, "play_events", "tracks", "users", "roles", "genres")
    return charts.year_in_review(db, REVIEW_YEAR, REVIEW_PLACES)


def related_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every artist, the others who share most of their audience."""
    from playlake.operators.audience import related_artists

    return related_artists(_db(spark, folder, "play_events", "tracks", "users", "roles"), RELATED_ARTISTS)


def listening_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """When, and for how long, users listen in one go."""
    from playlake.operators.sessions import listening_sessions

    return listening_sessions(_db(spark, folder, "play_events", "tracks"), as_timestamp(NOW), SESSION_GAP)


def royalty_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every artist is paid for each month, in cents."""
    from playlake.operators.royalties import royalty_statements

    return royalty_statements(_db(spark, folder, "play_events", "tracks"), as_timestamp(NOW), ROYALTY_POOL)


def recommend_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every listener, new tracks that are close to one they have played."""
    from playlake.operators.recommendations import recommend_tracks

    return recommend_tracks(_db(spark, folder, "play_events", "tracks", "users", "roles"), RECOMMENDED_TRACKS)


def account_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much every account counts in the follower network."""
    from playlake.operators.influence import account_influence

    return account_influence(_db(spark, folder, "users", "follows"))


def listener_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.sources.store import SnapshotStore

    db = _db(spark, folder, "users", "roles", "play_events", "tracks")
    store = SnapshotStore.fresh(spark, "listener_summary")
    return store.refresh("listener_summary", reports.listener_summary(db))


def artist_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.sources.store import SnapshotStore

    db = _db(spark, folder, "users", "roles", "tracks", "albums", "play_events")
    store = SnapshotStore.fresh(spark, "artist_performance")
    return store.refresh("artist_performance", reports.artist_performance(db))


def artist_performance_first_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder, "users", "roles", "tracks", "albums", "play_events")
    return reports.first_rows(reports.artist_performance(db), "artist_id", FIRST_ROWS)


def listening_history_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder, "play_events")
    return reports.listening_history(
        db, HISTORY_USER, as_timestamp(HISTORY_START), as_timestamp(HISTORY_END)
    )


def tracks_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tracks_by_genre(_db(spark, folder, "tracks", keep_empty=True), GENRE_ID, EXPLICIT_FLAG)


def playlist_contents_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.playlist_contents(_db(spark, folder, "playlist_tracks"), PLAYLIST_ID)


# ---------------------------------------------------------------- listening stats


def _stats_db(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _db(spark, folder, "users", "roles", "play_events", "tracks")


def check_stats_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder, "users", "roles")
    return stats.check_stats_requests(db, _requests(spark, folder)).select(
        "request_id", "status", "error_code"
    )


def listening_stats_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.listening_stats_batch(_stats_db(spark, folder), _requests(spark, folder))


def listening_stats_batch_sparse_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.listening_stats_batch(_stats_db(spark, folder), _requests(spark, folder), dense_ids=False)


def listening_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.listening_report_for(_stats_db(spark, folder), _requests(spark, folder))


def listening_history_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.listening_history_batch(_db(spark, folder, "play_events"), _requests(spark, folder))


def single_request(spark: SparkSession, user_id, start, end) -> DataFrame:
    """A one-row request table for the single-user forms of the statistics."""
    return spark.range(1).select(
        F.lit(1).cast("bigint").alias("request_id"),
        F.lit(user_id).cast("bigint").alias("user_id"),
        as_timestamp(start).alias("start_at"),
        as_timestamp(end).alias("end_at"),
    )


def listening_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    req = single_request(spark, STATS_USER, STATS_START, STATS_END)
    return stats.listening_stats(_stats_db(spark, folder), req)


def trailing_listening_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.trailing_listening_stats(_stats_db(spark, folder), as_timestamp(NOW), TRAILING_DAYS)


# ---------------------------------------------------------------- integrity checks


def _write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Store a result under a fresh folder of the work root and read it back."""
    from playlake.session import fresh_folder

    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_not_null(_db(spark, folder))


def check_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_bounds(_db(spark, folder))


def check_values_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_values(_db(spark, folder, "tracks", "playlists", "playlist_tracks", "follows"))


def check_primary_key_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_primary_key(_db(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_unique(_db(spark, folder, "roles", "genres", "users", "playlists", "playlist_tracks"))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_foreign_keys(_db(spark, folder))


def check_future_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    return quality.check_future_plays(_db(spark, folder, "play_events")["play_events"], as_timestamp(NOW))


def validate_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import quality

    violations = quality.validate_tables(_db(spark, folder), as_timestamp(NOW))
    return _write_and_read(spark, violations, "violations")


def load_clean_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivered tables as a database without a fault, all in one version, and the
    other rows in quarantine tables with the rules they broke. Reports the rows of each."""
    from playlake.operators.cleaning import split_tables
    from playlake.sources.layout import cluster_plays
    from playlake.sources.store import VersionedStore

    store = VersionedStore.fresh(spark, "clean-tables", {"play_events": cluster_plays})
    written: dict[str, list[str]] = {}

    def keep(name: str, rows: DataFrame) -> DataFrame:
        written[name] = store.write(name, rows)
        return spark.read.parquet(*written[name])

    found = split_tables(_db(spark, folder, keep_empty=True), _now(), keep)
    for name, rows in found.set_aside.items():
        written[f"set_aside_{name}"] = store.write(f"set_aside_{name}", rows)
    store.commit(written)
    return found.report


# ---------------------------------------------------------------- role verdicts


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.sources.tables import read_changes

    return read_changes(spark, table_path(folder, "change_requests"))


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return _db(spark, folder, "users")["users"]


def resolve_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import policy

    return policy.resolve_roles(_changes(spark, folder), _users(spark, folder)).select(
        "change_id", "role_id", "role_defaulted"
    )


def _authorize(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        from playlake.operators import policy

        return policy.authorize_table(_changes(spark, folder), _users(spark, folder), table)

    job.__name__ = f"authorize_{table}_job"
    job.__doc__ = f"Verdicts on the requested {table} changes of the change log."
    return job


authorize_albums_job = _authorize("albums")
authorize_tracks_job = _authorize("tracks")
authorize_users_job = _authorize("users")
authorize_playlists_job = _authorize("playlists")
authorize_genres_job = _authorize("genres")


def authorize_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import policy

    labelled = policy.authorize_changes(_changes(spark, folder), _users(spark, folder))
    return _write_and_read(spark, labelled, "labelled-changes")


def change_verdict_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import policy

    return policy.change_verdict_summary(policy.authorize_changes(_changes(spark, folder), _users(spark, folder)))


def sql_role_of_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.plans.sql import register_role_of

    register_role_of(spark, _users(spark, folder))
    _changes(spark, folder).createOrReplaceTempView("playlake_change_requests")
    return spark.sql("SELECT change_id, role_of(actor_id) AS role_id FROM playlake_change_requests")


# ---------------------------------------------------------------- table changes

DELETE_DURATION_BELOW = 60
FROM_GENRE, TO_GENRE = 1, 2
BLOCKED_TABLE = "genres"


def _now():
    return as_timestamp(NOW)


def _last_play_id(plays: DataFrame):
    """The play id counter when none is stored yet: the highest stored id."""
    return plays.select(F.coalesce(F.max("id"), F.lit(0))).scalar()


def assign_play_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes
    from playlake.sources.store import VersionedStore

    plays = _db(spark, folder, "play_events")["play_events"]
    last = _last_play_id(plays)
    store = VersionedStore.fresh(spark, "play-ids")
    counter = spark.range(1).select(F.lit("play_events").alias("counter"), changes.next_counter(plays, last).alias("value"))
    store.publish({"play_events": changes.assign_ids(plays, last), "counters": counter})
    return store.read("play_events")


def stamp_play_inserts_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    return changes.stamp_inserts(_db(spark, folder, "play_events")["play_events"], _now())


def assign_playlist_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, "playlist_tracks", "playlists")
    return changes.assign_positions(db["playlist_tracks"], db["playlists"])


def advance_playlist_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, "playlist_tracks", "playlists", keep_empty=True)
    return changes.advance_counters(db["playlists"], db["playlist_tracks"], _now())


def _publish_statement(spark: SparkSession, label: str, result) -> "StatementOutput":
    """Write violations and set-aside rows first, then publish the new table
    versions in one manifest, so a failure leaves the previous version current.
    A failed strict statement publishes nothing."""
    from playlake.sources.store import VersionedStore

    store = VersionedStore.fresh(spark, label)
    result.violations.write.parquet(f"{store.root}/violations")
    for name, rows in result.set_aside.items():
        rows.write.parquet(f"{store.root}/set_aside/{name}")
    if not result.failed:
        store.publish(result.tables)
    return StatementOutput(store, result)


class StatementOutput:
    """What a statement left behind: its store, violations and the tables readers see."""

    def __init__(self, store, result):
        self.store = store
        self.result = result
        self.root = store.root

    @property
    def published(self) -> bool:
        return not self.result.failed

    def read(self, table: str) -> DataFrame:
        """The published version, or the unchanged input when nothing was published."""
        return self.store.read(table) if self.published else self.result.tables[table]


def append_playlist_entries_job(spark: SparkSession, folder: str, mode: str = "strict") -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, "playlist_tracks", "playlists", "tracks", keep_empty=True)
    result = changes.append_playlist_entries(db, _now(), mode)
    return _publish_statement(spark, "append-entries", result).read("playlist_tracks")


def append_playlist_entries_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return append_playlist_entries_job(spark, folder, mode="quarantine")


def repair_playlists_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all playlists with every track once, numbered without gaps, and their counters."""
    from playlake.operators.playlists import repair_playlists
    from playlake.sources.store import VersionedStore

    store = VersionedStore.fresh(spark, "repaired-playlists")
    store.publish(repair_playlists(_db(spark, folder, "playlist_tracks", "playlists", "tracks", keep_empty=True), _now()))
    return store.read("playlist_tracks")


def merge_duplicate_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables with one account for each role and email; report what was moved."""
    from playlake.operators.accounts import merge_duplicate_accounts
    from playlake.sources.store import VersionedStore

    db = _db(spark, folder, "users", "albums", "tracks", "playlists", "play_events", "likes", "follows", keep_empty=True)
    merged = merge_duplicate_accounts(db, _now())
    VersionedStore.fresh(spark, "merged-accounts").publish(merged.tables)
    return merged.report


def update_track_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, "tracks", "genres", keep_empty=True)
    result = changes.update_rows(db, "tracks", F.col("genre_id") == F.lit(FROM_GENRE),
                                 {"genre_id": F.lit(TO_GENRE)}, _now())
    return _publish_statement(spark, "update-genre", result).read("tracks")


RENUMBER_OFFSET = 1_000_000


def update_rows_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """UPDATE users SET id = id + 1000000 WHERE deleted_at IS NOT NULL, as one strict
    statement: the child rows it would leave pointing at a user id that no longer
    exists, over the seven edges into users. These rows block such an update; they
    are what to move or remove first."""
    from playlake.operators import changes

    db = _db(spark, folder, "users", "albums", "tracks", "playlists", "play_events", "likes", "follows")
    result = changes.update_rows(db, "users", F.col("deleted_at").isNotNull(),
                                 {"id": F.col("id") + F.lit(RENUMBER_OFFSET)}, _now())
    return result.violations.where(F.col("rule").startswith("orphan:"))


def _soft_deleted(df: DataFrame) -> DataFrame:
    """Rows flagged with deleted_at: the ones an operator purges for real."""
    return df.where(F.col("deleted_at").isNotNull()).select("id")


def publish_delete(store, plan) -> int:
    """Publish what a delete leaves, all tables in one version. Of a table that the store
    keeps in several folders, only those that lose rows are written."""
    published = store.paths()
    return store.commit({
        t: store.write_without(t, plan.ties(t)) if t in published and t in store.layouts and t not in plan.detached
        else store.write(t, rows) for t, rows in plan.kept.items()})


def _delete_report(spark: SparkSession, db: dict[str, DataFrame], plan, tables: list[str], label: str,
                   with_detached: bool = True) -> DataFrame:
    """Publish the kept tables together and report per table the rows removed
    (copies counted) and detached, counted from the written versions. The counts
    are one lazy plan, so they run as a single job when the report is read."""
    from playlake.sources.store import VersionedStore

    store = VersionedStore.fresh(spark, label)
    publish_delete(store, plan)
    parts = []
    for t in tables:
        before = db[t].select(F.lit(t).alias("table_name"), F.lit(1).alias("_before"), F.lit(0).alias("_after"),
                              F.lit(0).alias("_detached"))
        parts.append(before)
        if t in plan.kept:
            parts.append(store.read(t).select(F.lit(t).alias("table_name"), F.lit(0).alias("_before"),
                                              F.lit(1).alias("_after"), F.lit(0).alias("_detached")))
        else:
            parts.append(db[t].select(F.lit(t).alias("table_name"), F.lit(0).alias("_before"),
                                      F.lit(1).alias("_after"), F.lit(0).alias("_detached")))
        if t in plan.detached:
            parts.append(plan.detached[t].select(F.lit(t).alias("table_name"), F.lit(0).alias("_before"),
                                                 F.lit(0).alias("_after"), F.lit(1).alias("_detached")))
    # One row of zeros for each table, so that an empty one is reported too.
    rows = spark.range(1).select(F.explode(F.array(*map(F.lit, tables))).alias("table_name"), F.lit(0).alias("_before"),
                                 F.lit(0).alias("_after"), F.lit(0).alias("_detached"))
    for p in parts:
        rows = rows.unionByName(p)
    out = rows.groupBy("table_name").agg(
        (F.sum("_before") - F.sum("_after")).cast("bigint").alias("removed"),
        F.sum("_detached").cast("bigint").alias("detached"),
    )
    return out if with_detached else out.drop("detached")


def _materializer(spark: SparkSession, label: str):
    """Store each removed-key set in the shared work folder to cut lineage."""
    from playlake.session import fresh_folder

    root = fresh_folder(spark, label)
    counter = {"n": 0}

    def materialize(df: DataFrame) -> DataFrame:
        counter["n"] += 1
        path = f"{root}/keys-{counter['n']}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return materialize


CASCADE_TABLES = ["users", "albums", "tracks", "playlists", "playlist_tracks", "play_events", "likes", "follows"]


def cascade_delete_users_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, *CASCADE_TABLES, keep_empty=True)
    keys = _soft_deleted(db["users"])
    plan = changes.plan_cascade_delete(db, "users", keys, _now(), _materializer(spark, "cascade-keys"))
    return _delete_report(spark, db, plan, CASCADE_TABLES, "cascade-users")


def delete_albums_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes
    from playlake.sources.store import VersionedStore

    db = _db(spark, folder, "albums", "tracks", keep_empty=True)
    plan = changes.plan_cascade_delete(db, "albums", _soft_deleted(db["albums"]), _now())
    store = VersionedStore.fresh(spark, "delete-albums")
    store.publish({"albums": plan.kept["albums"], "tracks": plan.kept["tracks"]})
    return store.read("tracks")


def delete_tracks_where_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    tables = ["tracks", "playlist_tracks", "play_events", "likes"]
    db = _db(spark, folder, *tables, keep_empty=True)
    keys = changes.delete_where(db, "tracks", F.col("duration_seconds") < F.lit(DELETE_DURATION_BELOW))
    plan = changes.plan_cascade_delete(db, "tracks", keys, _now(), _materializer(spark, "delete-track-keys"))
    return _delete_report(spark, db, plan, tables, "delete-tracks", with_detached=False)


def detach_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, "albums", "tracks")
    return changes.detach_tracks(db["tracks"], _soft_deleted(db["albums"]), _now())


def blocked_deletes_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.operators import changes

    db = _db(spark, folder, "roles", "genres", "users", "tracks")
    return changes.blocked_deletes(db, BLOCKED_TABLE, db[BLOCKED_TABLE].select("id"))


# ---------------------------------------------------------------- storage and SQL


def read_users_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.sources.tables import read_users

    return read_users(spark, table_path(folder, "users"))


def cluster_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.session import fresh_folder
    from playlake.sources.layout import cluster_plays

    plays = _db(spark, folder, "play_events")["play_events"]
    return cluster_plays(plays, fresh_folder(spark, "clustered-plays"))


def cluster_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.session import fresh_folder
    from playlake.sources.layout import cluster_tracks

    tracks = _db(spark, folder, "tracks", keep_empty=True)["tracks"]
    return cluster_tracks(tracks, fresh_folder(spark, "clustered-tracks"))


def refresh_report_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.sources.store import SnapshotStore

    db = _db(spark, folder, "users", "roles", "tracks", "albums", "play_events")
    store = SnapshotStore.fresh(spark, "report-snapshots")
    stored = store.refresh_all({
        "listener_summary": reports.listener_summary(db),
        "artist_performance": reports.artist_performance(db),
    })
    parts = [df.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")) for name, df in stored.items()]
    return parts[0].unionByName(parts[1])


def refresh_reports_incrementally_job(spark: SparkSession, folder: str) -> DataFrame:
    """The artist report after the history was added in the batches in which it arrived,
    each refresh reading only its own plays."""
    from playlake.operators.running_reports import RunningReports
    from playlake.sources.store import VersionedStore

    db = _db(spark, folder, "users", "roles", "tracks", "albums", "play_events")
    running = RunningReports(VersionedStore.fresh(spark, "running-reports"))
    arrival = F.col("created_at")
    for start, end in zip([None, *VERSION_TIMES], [*VERSION_TIMES, None]):
        after = F.lit(True) if start is None else arrival >= as_timestamp(start)
        before = F.lit(True) if end is None else arrival < as_timestamp(end)
        running.refresh(f"until {end}", db["play_events"].where(after & before), db)
    return running.read("artist_performance")


def register_report_views_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.plans.sql import register_views, view_row_counts

    db = _db(spark, folder, "tracks", "users", "genres", "roles", "albums", "play_events")
    return view_row_counts(spark, register_views(spark, db))


def erase_listening_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the plays in the ranges that users ask for, date by date."""
    from playlake.session import fresh_folder
    from playlake.sources.history import PlayHistory

    history = PlayHistory(spark, fresh_folder(spark, "erased-history"))
    history.append(_db(spark, folder, "play_events")["play_events"])
    return history.erase(_requests(spark, folder))


def expire_table_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history as it stood at several times, expire all but the newest
    versions, and count the plays of those that remain."""
    from playlake.session import fresh_folder
    from playlake.sources.history import PlayHistory, plays_between

    plays = _db(spark, folder, "play_events")["play_events"]
    history = PlayHistory(spark, fresh_folder(spark, "history-versions"))
    for start, end in zip([None, *VERSION_TIMES], VERSION_TIMES):
        history.append(plays_between(plays, start, end), as_of=end)
    history.expire(VERSIONS_KEPT)
    counts = None
    for version, as_of in history.versions().items():
        part = history.read(version).agg(F.count(F.lit(1)).alias("play_rows")).select(
            F.lit(version).cast("bigint").alias("version"), as_timestamp(as_of).alias("as_of"), "play_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def sql_listening_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.plans.sql import register_listening_stats

    db = _db(spark, folder, "play_events", "tracks")
    register_listening_stats(spark, db["play_events"], db["tracks"])
    return spark.sql(
        f"SELECT * FROM listening_stats({STATS_USER}, TIMESTAMP_NTZ '{STATS_START} 00:00:00', "
        f"TIMESTAMP_NTZ '{STATS_END} 00:00:00')"
    )


# ---------------------------------------------------------------- streams


def _ingest(spark: SparkSession, folder: str):
    from playlake.session import fresh_folder
    from playlake.streaming.ingest import PlayIngest, run_play_ingest
    from playlake.streaming.sources import play_stream

    root = fresh_folder(spark, "play-ingest")
    last_id = _db(spark, folder, "play_events")["play_events"].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    ingest = PlayIngest(spark, root, lambda: tuple(_db(spark, folder, "users", "tracks").values()), _now(), int(last_id))
    stream = play_stream(spark, folder, "play_events.parquet", FILES_PER_BATCH)
    query = run_play_ingest(stream, ingest, f"{root}/checkpoint")
    query.awaitTermination()
    return ingest


def stream_play_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).accepted()


def stream_play_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).rejected()


def stream_track_play_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    from playlake.session import fresh_folder
    from playlake.streaming.sources import play_stream
    from playlake.streaming.track_stats import read_track_play_stats, run_track_play_stats

    root = fresh_folder(spark, "track-stats-stream")
    query = run_track_play_stats(play_stream(spark, folder, "play_events.parquet", FILES_PER_BATCH), root, f"{root}/checkpoint")
    query.awaitTermination()
    return read_track_play_stats(spark, root, _db(spark, folder, "tracks", "users", "genres"))


# ---------------------------------------------------------------- generic statements


def _count(df: DataFrame) -> DataFrame:
    return df.select(F.count(F.lit(1)).cast("bigint"))


def insert_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pending playlist entries inserted through the generic insert statement in
    quarantine mode: defaults, numbering, counters, stamps and every check. One row
    per changed table with the batch size, the rows stored and set aside, and the
    violations found."""
    from playlake.operators import changes

    db = _db(spark, folder, "playlist_tracks", "playlists", "tracks", keep_empty=True)
    stored = db["playlist_tracks"].where(F.col("position").isNotNull())
    batch = db["playlist_tracks"].where(F.col("position").isNull())
    result = changes.insert_rows({**db, "playlist_tracks": stored}, "playlist_tracks", batch, _now(),
                                 mode=changes.QUARANTINE)
    store = _publish_statement(spark, "insert-rows", result)
    violations = spark.read.parquet(f"{store.root}/violations")
    aside = spark.read.parquet(f"{store.root}/set_aside/playlist_tracks")
    return spark.range(1).select(
        F.lit("playlist_tracks").alias("table_name"),
        _count(batch).scalar().alias("batch_rows"),
        _count(store.read("playlist_tracks")).scalar().alias("stored_rows"),
        _count(aside).scalar().alias("set_aside_rows"),
        _count(violations).scalar().alias("violations"),
    )


def insert_rows_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered play history inserted into an empty play table: good rows are
    stored, the others are set aside with the rules they broke."""
    from playlake.operators import changes

    db = _db(spark, folder, "play_events", "users", "tracks")
    batch = db["play_events"]
    result = changes.insert_rows({**db, "play_events": batch.limit(0)}, "play_events", batch, _now(), last_id=0,
                                 mode=changes.QUARANTINE)
    return _publish_statement(spark, "insert-plays", result).read("play_events")


def insert_report(spark: SparkSession, db: dict[str, DataFrame], table: str, batch: DataFrame, now) -> DataFrame:
    """Insert a batch with ``seq`` and ``actor_id`` in quarantine mode, publish it, and
    say for each submitted row which id it got, who refused it and whether it is stored."""
    from playlake.operators import changes

    result = changes.insert_rows(db, table, batch, now, mode=changes.QUARANTINE)
    store = _publish_statement(spark, f"insert-{table}", result)
    refused = spark.read.parquet(f"{store.root}/violations").where("rule LIKE 'verdict:%'").select(
        F.col("row_key").cast("bigint").alias("id"), F.substring_index("rule", ":", -1).cast("int").alias("error_code"))
    stored = store.read(table).select("id", F.lit(True).alias("stored")).distinct()
    rows = result.submitted.select(F.col("seq").alias("source_id"), "id", "user_id")
    return rows.join(refused, "id", "left").join(stored, "id", "left").select(
        "source_id", "id", "user_id", "error_code", F.coalesce("stored", F.lit(False)).alias("stored"))


def delete_genres_guarded_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete all genres that no track uses, and report those still in use."""
    from playlake.operators import changes

    db = _db(spark, folder, "genres", "tracks", keep_empty=True)
    store = _publish_statement(spark, "delete-genres", changes.delete_rows(db, "genres", F.lit(True), _now(), changes.QUARANTINE))
    used = db["tracks"].groupBy(F.col("genre_id").alias("id")).agg(F.count(F.lit(1)).alias("track_rows"))
    left = store.read("genres").select("id", F.lit(False).alias("deleted")).distinct()
    return db["genres"].join(used, "id", "left").join(left, "id", "left").select(
        "id", "name", F.coalesce("track_rows", F.lit(0)).cast("bigint").alias("track_rows"),
        F.coalesce("deleted", F.lit(True)).alias("deleted"))


def update_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """UPDATE tracks SET explicit_flag = 0 WHERE the flag is missing or not 0/1, as
    one strict statement with stamps and checks. Reports the rows changed, the
    violations, and whether the new version was published."""
    from playlake.operators import changes

    db = _db(spark, folder, "tracks", "users", "albums", "genres", "playlist_tracks", "play_events", "likes", keep_empty=True)
    where = F.col("explicit_flag").isNull() | ~F.col("explicit_flag").isin(0, 1)
    result = changes.update_rows(db, "tracks", where, {"explicit_flag": F.lit(0)}, _now())
    store = _publish_statement(spark, "update-rows", result)
    violations = spark.read.parquet(f"{store.root}/violations")
    return spark.range(1).select(
        F.lit("tracks").alias("table_name"),
        _count(db["tracks"].where(F.coalesce(where, F.lit(False)))).scalar().alias("changed_rows"),
        _count(violations).scalar().alias("violations"),
        F.lit(store.published).alias("published"),
    )


def publish_table_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Version 1 is the tables as given; version 2 is the purge of the users flagged
    with deleted_at, published as one manifest across all eight tables. Plays are stored
    by date, and both versions share the dates that lose none. One row per table and
    version with its row count, read through the manifest."""
    from playlake.operators import changes
    from playlake.sources.layout import cluster_plays
    from playlake.sources.store import VersionedStore

    db = _db(spark, folder, *CASCADE_TABLES, keep_empty=True)
    store = VersionedStore.fresh(spark, "table-versions", {"play_events": cluster_plays})
    first = store.publish(db)
    current = {t: store.read(t, first) for t in CASCADE_TABLES}
    plan = changes.plan_cascade_delete(current, "users", _soft_deleted(current["users"]), _now(),
                                       _materializer(spark, "version-keys"))
    second = publish_delete(store, plan)
    parts = [
        store.read(t, v).select(F.lit(t).alias("table_name"), F.lit(v).cast("int").alias("version"),
                                F.count(F.lit(1)).alias("rows"))
        for v in (first, second) for t in CASCADE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
