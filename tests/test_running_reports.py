"""Reports refreshed batch by batch equal those computed from the whole history."""

from __future__ import annotations

import datetime as dt

import pytest

from playlake.operators import reports
from playlake.operators.running_reports import RunningReports, _added_ids
from playlake.sources.store import VersionedStore
from playlake.sources.tables import load_db

from .conftest import data_dir, rows_of
from .helpers import empty, play, roles, table, track, user

AT = dt.datetime(2024, 5, 1)
REPORTS = {"listener_summary": reports.listener_summary, "artist_performance": reports.artist_performance}


def same_as_full(running, db):
    return all(rows_of(running.read(name)) == rows_of(full(db)) for name, full in REPORTS.items())


@pytest.mark.parametrize("merge_at", [1, 50])
def test_batches_add_up_to_a_full_refresh(spark, merge_at):
    """Play ids come again on the same track, on another of the artist, and on another artist's."""
    db = {"roles": roles(spark), "users": table(spark, "users", [user(1, 2), user(2, 2), user(3, 1), user(4, 1)]),
          "tracks": table(spark, "tracks", [track(10, 1), track(11, 1), track(20, 2)]), "albums": empty(spark, "albums")}
    batches = [
        [play(1, 3, 10, AT), play(2, 3, 10, AT), play(3, 3, 20, AT, None)],
        [play(4, 4, 10, AT, 1), play(5, 4, 11, AT, 2), play(6, 3, 20, None), play(7, 3, 99, AT, 6)],
        [],
        [play(8, 3, 20, AT, 2), play(9, 4, 20, AT, 1), play(10, 3, 11, AT + dt.timedelta(1), 2), play(11, 4, 11, AT, 12)],
    ]
    running, rows = RunningReports(VersionedStore.fresh(spark, "running"), merge_at), []
    for i, batch in enumerate(batches):
        rows += batch
        assert running.refresh(str(i), table(spark, "play_events", batch), db)
        assert same_as_full(running, db | {"play_events": table(spark, "play_events", rows)})
    version = running.store.current_version()
    assert not running.refresh("1", table(spark, "play_events", batches[1]), db)
    assert running.store.current_version() == version


def test_later_batches_follow_the_catalogue(spark):
    db = load_db(spark, data_dir("sf0.001"), ["users", "roles", "tracks", "albums", "play_events"])
    plays = db["play_events"]
    running = RunningReports(VersionedStore.fresh(spark, "running"))
    running.refresh("even", plays.where("seq % 2 = 0"), db)
    moved = db | {"tracks": db["tracks"].selectExpr("* EXCEPT (user_id)", "IF(id % 5 = 0, 7, user_id) AS user_id")}
    running.refresh("odd", plays.where("seq % 2 = 1"), moved)
    assert same_as_full(running, moved)


def test_new_ids_are_told_from_stored_ones_in_one_step(spark):
    """Plays come as delivered: with copies, without an id, and with ids that are stored already."""
    stored = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (3, 20)], "id bigint, track_id bigint")
    pairs = [(None, 10), (1, 10), (2, 20), (3, 30), (4, 30), (4, 30), (5, 40), (5, 50)]
    plays = table(spark, "play_events", [play(seq, 3, track_id, AT, play_id) for seq, (play_id, track_id) in enumerate(pairs)])
    added = {name: sorted(tuple(r) for r in rows.collect()) for name, rows in _added_ids(plays, stored).items()}
    assert added == {
        "play_ids": [(2, 20), (3, 30), (4, 30), (5, 40), (5, 50)],
        "own_ids": [(10, -1), (30, 1)],
        "shared_ids": [(2, 10), (2, 20), (3, 30), (5, 40), (5, 50)],
    }
