"""Versioned storage: snapshots stay as written until refreshed, and a statement's
tables become visible together."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from playlake.operators import reports
from playlake.plans.sql import register_views, view_row_counts
from playlake.sources.store import SnapshotStore, VersionedStore
from playlake.sources.tables import load_db, read_users, table_path

from .conftest import data_dir


def test_snapshot_is_stale_until_refreshed(spark):
    folder = data_dir("sf0.001")
    db = load_db(spark, folder, ["users", "roles", "play_events", "tracks"])
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapshots-"))
    first = store.refresh("listener_summary", reports.listener_summary(db))
    before = sorted(map(tuple, first.collect()))
    fewer = {**db, "play_events": db["play_events"].where(F.col("user_id") % 2 == 0)}
    live = reports.listener_summary(fewer)
    assert sorted(map(tuple, store.read("listener_summary").collect())) == before
    store.refresh("listener_summary", live)
    assert store.current_version() == 2
    assert sorted(map(tuple, store.read("listener_summary").collect())) == sorted(map(tuple, live.collect()))
    assert sorted(map(tuple, store.read("listener_summary", version=1).collect())) == before


def test_manifest_carries_unchanged_tables(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="versions-"))
    a = spark.range(3).withColumnRenamed("id", "a")
    b = spark.range(5).withColumnRenamed("id", "b")
    assert store.publish({"a": a, "b": b}) == 1
    assert store.publish({"a": a.where("a > 0")}) == 2
    assert store.read("a").count() == 2 and store.read("b").count() == 5
    assert store.read("a", version=1).count() == 3


def test_views_recompute_on_every_read(spark):
    folder = data_dir("sf0.001")
    db = load_db(spark, folder, ["tracks", "users", "genres", "roles", "albums", "play_events"])
    names = register_views(spark, db)
    counts = {r["view_name"]: r["rows"] for r in view_row_counts(spark, names).collect()}
    assert counts["track_play_stats"] == reports.track_play_stats(db).count()
    assert counts["favourite_artist"] == reports.favourite_artist(db).count()


def test_read_users_keeps_rows_and_white_space(spark):
    users = read_users(spark, table_path(data_dir("odd"), "users"))
    raw = spark.read.parquet(table_path(data_dir("odd"), "users"))
    assert users.count() == raw.count()
    assert users.where(F.col("display_name") == "").count() == 0
    padded = raw.where(F.col("display_name") != F.trim(F.col("display_name"))).count()
    assert users.where(F.col("display_name") != F.trim(F.col("display_name"))).count() == padded
