"""Write rules: counters, numbering, verdicts, statements and deletes."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake.functions.time import as_timestamp
from playlake.operators import changes, policy, quality
from playlake.operators.ordinals import ordinal_within

from .helpers import T0, empty, genres, play, roles, table, track, user

NOW = dt.datetime(2025, 1, 1)
AT = dt.datetime(2024, 6, 1, 12, 0)


def test_explicit_ids_do_not_move_the_counter(spark):
    plays = table(spark, "play_events", [play(1, 1, 1, AT, None), play(2, 1, 1, AT, 999), play(3, 1, 1, AT, None)])
    got = sorted((r["seq"], r["id"]) for r in changes.assign_ids(plays, 40).collect())
    assert got == [(1, 41), (2, 999), (3, 42)]
    assert spark.range(1).select(changes.next_counter(plays, 40)).first()[0] == 42


def test_copies_get_consecutive_ids(spark):
    rows = [play(5, 1, 1, AT, None)] * 2 + [play(4, 1, 1, AT, None)]
    got = sorted((r["seq"], r["id"]) for r in changes.assign_ids(table(spark, "play_events", rows), 0).collect())
    assert got == [(4, 1), (5, 2), (5, 3)]


def _entries(spark, rows):
    return table(spark, "playlist_tracks", [
        {"playlist_id": p, "track_id": t, "position": pos, "added_at": AT, "seq": s} for p, t, pos, s in rows
    ])


def _playlists(spark, counters, owner: int = 1):
    return table(spark, "playlists", [
        {"id": i, "user_id": owner, "name": f"p{i}", "is_private": 1, "last_position": c} for i, c in counters
    ])


def test_positions_continue_the_counter(spark):
    entries = _entries(spark, [(1, 10, None, 1), (1, 11, 7, 2), (1, 12, None, 3), (9, 13, None, 4)])
    pls = _playlists(spark, [(1, 0)])
    got = sorted((r["track_id"], r["position"]) for r in changes.assign_positions(entries, pls).collect())
    assert got == [(10, 1), (11, 7), (12, 2), (13, None)]
    counters = changes.advance_counters(pls, entries, as_timestamp(NOW)).first()
    assert counters["last_position"] == 2 and counters["updated_at"] == NOW


def test_append_collides_with_stored_position(spark):
    db = {
        "playlist_tracks": _entries(spark, [(1, 10, 1, 1), (1, 11, None, 2), (1, 12, None, 3)]),
        "playlists": _playlists(spark, [(1, 0)]),
        "tracks": table(spark, "tracks", [track(10, 2), track(11, 2), track(12, 2)]),
    }
    strict = changes.append_playlist_entries(db, as_timestamp(NOW))
    assert {r["rule"] for r in strict.violations.collect()} == {"unique:playlist_id+position"}
    assert strict.tables["playlist_tracks"].count() == 1
    assert strict.tables["playlists"].first()["last_position"] == 0
    quarantine = changes.append_playlist_entries(db, as_timestamp(NOW), mode="quarantine")
    kept = sorted((r["track_id"], r["position"]) for r in quarantine.tables["playlist_tracks"].collect())
    assert kept == [(10, 1), (12, 2)]
    assert quarantine.tables["playlists"].first()["last_position"] == 2


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id bigint, actor_id bigint, table_name string, op string, "
                                       "old_owner_id bigint, new_owner_id bigint")


def test_role_lookup_fails_open(spark):
    users = table(spark, "users", [user(1, 1)])
    ch = _changes(spark, [(1, None, "albums", "insert", None, 5), (2, 77, "albums", "insert", None, 5),
                          (3, 1, "albums", "insert", None, 5)])
    got = {r["change_id"]: (r["role_id"], r["role_defaulted"]) for r in policy.resolve_roles(ch, users).collect()}
    assert got == {1: (3, True), 2: (3, True), 3: (1, False)}
    closed = {r["change_id"]: (r["allowed"], r["error_code"])
              for r in policy.authorize_changes(ch, users, fallback_role=None).collect()}
    assert closed == {1: (False, None), 2: (False, None), 3: (False, -20020)}


def test_what_the_guards_let_through(spark):
    users = table(spark, "users", [user(1, 1), user(2, 2), user(4, 4), user(3, 3)])
    ch = _changes(spark, [
        (1, 1, "albums", "delete", 2, None),       # listener deletes an album
        (2, 2, "albums", "update", 2, 9),          # artist gives an album away
        (3, 4, "tracks", "insert", None, 9),       # role 4 inserts a track
        (4, 2, "tracks", "update", 9, 2),          # artist edits another's track
        (5, 2, "tracks", "insert", None, None),    # owner unknown: passes
        (6, 1, "playlists", "update", 9, 9),       # listener edits anyone's playlist
        (7, 2, "playlists", "insert", None, 2),    # artist creates a playlist
        (8, 2, "users", "update", 2, 2),           # artist edits own account
        (9, 4, "genres", "insert", None, None),    # role 4 adds a genre
        (10, 1, "likes", "insert", None, None),    # no guard
        (11, 3, "genres", "update", None, None),   # admin
    ])
    got = {r["change_id"]: r["error_code"] for r in policy.authorize_changes(ch, users).collect()}
    assert got == {1: None, 2: None, 3: None, 4: -20026, 5: None, 6: None, 7: -20027, 8: -20023,
                   9: -20028, 10: None, 11: None}


def test_artist_appending_without_position_meets_the_playlist_guard(spark):
    db = {
        "users": table(spark, "users", [user(2, 2)]),
        "playlist_tracks": empty(spark, "playlist_tracks"),
        "playlists": _playlists(spark, [(1, 0)]),
        "tracks": table(spark, "tracks", [track(10, 2), track(11, 2)]),
    }
    batch = spark.createDataFrame([(1, 10, None, 1, 2), (1, 11, 5, 2, 2)],
                                  "playlist_id bigint, track_id bigint, position bigint, seq bigint, actor_id bigint")
    res = changes.insert_rows(db, "playlist_tracks", batch, as_timestamp(NOW), mode="quarantine")
    assert [(r["rule"], r["row_key"]) for r in res.violations.collect()] == [("verdict:-20027", "1:10")]
    assert [r["track_id"] for r in res.tables["playlist_tracks"].collect()] == [11]


def test_statement_is_all_or_nothing(spark):
    db = {"users": table(spark, "users", [user(1, 1)]), "tracks": table(spark, "tracks", [track(10, 1)]),
          "play_events": empty(spark, "play_events")}
    # One play by a user who does not exist.
    batch = table(spark, "play_events", [play(1, 1, 10, AT, None), play(2, 5, 10, AT, None), play(3, 1, 10, AT, None)])
    strict = changes.insert_rows(db, "play_events", batch.drop("created_at", "updated_at"), as_timestamp(NOW), 0)
    assert strict.tables["play_events"].count() == 0
    quarantine = changes.insert_rows(db, "play_events", batch, as_timestamp(NOW), 0, mode="quarantine")
    kept = sorted((r["seq"], r["id"], r["created_at"]) for r in quarantine.tables["play_events"].collect())
    assert kept == [(1, 1, NOW), (3, 3, NOW)]  # the set-aside row's id is a gap


def test_defaults_fill_only_omitted_columns(spark):
    from playlake.model import TABLES

    batch = spark.createDataFrame([(1, 1, 1, "t", 100, None)],
                                  "id bigint, user_id bigint, genre_id bigint, title string, "
                                  "duration_seconds bigint, explicit_flag int")
    filled = changes.apply_defaults(batch.drop("explicit_flag"), TABLES["tracks"], as_timestamp(NOW)).first()
    assert filled["explicit_flag"] == 0 and filled["created_at"] == NOW
    kept = changes.apply_defaults(batch, TABLES["tracks"], as_timestamp(NOW))
    assert kept.first()["explicit_flag"] is None
    assert [r["rule"] for r in quality.check_not_null({"tracks": kept})
            .where("rule = 'not_null:explicit_flag'").collect()] == ["not_null:explicit_flag"]


def test_value_checks_and_future_plays(spark):
    follows = table(spark, "follows", [{"follower_id": 1, "followed_id": 1, "created_at": AT},
                                       {"follower_id": 1, "followed_id": 2, "created_at": AT}])
    assert [r["row_key"] for r in quality.check_values({"follows": follows}).collect()] == ["1:1"]
    plays = table(spark, "play_events", [play(1, 1, 1, NOW), play(2, 1, 1, NOW + dt.timedelta(microseconds=1)),
                                         play(3, 1, 1, None)])
    got = [(r["seq"], r["error_code"]) for r in quality.check_future_plays(plays, as_timestamp(NOW)).collect()]
    assert got == [(2, -20010)]


def test_cascade_diamonds_and_detached_tracks(spark):
    db = {
        "users": table(spark, "users", [user(1, 2), user(2, 2), user(3, 1)]),
        "albums": table(spark, "albums", [{"id": 1, "user_id": 1, "title": "a", "release_date": AT}]),
        "tracks": table(spark, "tracks", [track(10, 1, album=1), track(20, 2, album=1)]),
        "playlists": _playlists(spark, [(1, 0)], owner=3),
        "playlist_tracks": _entries(spark, [(1, 10, 1, 1), (1, 20, 2, 2)]),
        "play_events": table(spark, "play_events", [play(1, 1, 10, AT), play(2, 3, 10, AT), play(3, 3, 20, AT)]),
        "likes": table(spark, "likes", [{"user_id": 1, "track_id": 10, "liked_at": AT}]),
        "follows": table(spark, "follows", [{"follower_id": 1, "followed_id": 2, "created_at": AT},
                                            {"follower_id": 3, "followed_id": 1, "created_at": AT}]),
    }
    keys = spark.createDataFrame([(1,)], "id bigint")
    plan = changes.plan_cascade_delete(db, "users", keys, as_timestamp(NOW))
    counts = {t: db[t].count() - plan.kept[t].count() for t in plan.kept}
    assert counts == {"users": 1, "albums": 1, "tracks": 1, "playlists": 0, "playlist_tracks": 1,
                      "play_events": 2, "likes": 1, "follows": 2}
    survivor = plan.kept["tracks"].first()
    assert (survivor["id"], survivor["album_id"], survivor["updated_at"]) == (20, None, NOW)
    assert plan.detached["tracks"].count() == 1


def test_blocked_deletes(spark):
    db = {"genres": genres(spark), "roles": roles(spark), "users": table(spark, "users", [user(1, 1)]),
          "tracks": table(spark, "tracks", [track(10, 1, genre=1), track(11, 1, genre=1)])}
    keys = spark.createDataFrame([(1,), (2,)], "id bigint")
    got = [tuple(r) for r in changes.blocked_deletes(db, "genres", keys).collect()]
    assert got == [(1, "tracks", 2)]


def test_update_reports_orphans_and_keeps_created_at(spark):
    db = {"genres": genres(spark), "tracks": table(spark, "tracks", [track(10, 1, genre=2)])}
    res = changes.update_rows(db, "genres", F.col("id") == 2, {"id": F.lit(7)}, as_timestamp(NOW))
    assert [(r["table_name"], r["rule"], r["row_key"]) for r in res.violations.collect()] == [
        ("tracks", "orphan:genre_id", "10")]
    ok = changes.update_rows(db, "tracks", F.col("id") == 10, {"genre_id": F.lit(1)}, as_timestamp(NOW))
    row = ok.tables["tracks"].first()
    assert (row["genre_id"], row["created_at"], row["updated_at"]) == (1, dt.datetime(2024, 2, 1), NOW)
    bad = changes.update_rows(db, "tracks", F.col("id") == 10, {"genre_id": F.lit(9)}, as_timestamp(NOW))
    assert bad.failed and not ok.failed
    assert bad.tables["tracks"].first()["genre_id"] == 2
    assert [r["rule"] for r in bad.violations.collect()] == ["fk:genre_id"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 60)), min_size=1, max_size=40),
       st.sampled_from([1, 4, 16, 1 << 20]), st.sampled_from([1, 2, 1 << 16]), st.integers(1, 6))
def test_ordinals_match_a_brute_force_rank(spark, rows, width, chunk, copies):
    # Every row appears `copies` times: copies must get consecutive numbers, also
    # when they are expanded in chunks.
    data = [r for r in rows for _ in range(copies)]
    df = spark.createDataFrame(data, "g int, s bigint")
    got = sorted((r["g"], r["s"], r["o"]) for r in ordinal_within(df, "s", ["g"], "o", width, chunk).collect())
    want = []
    for g in sorted({g for g, _ in data}):
        for i, s in enumerate(sorted(s for gg, s in data if gg == g), start=1):
            want.append((g, s, i))
    assert got == sorted(want)


def test_reference_checks_on_a_table_with_three_edges(spark):
    db = {
        "roles": roles(spark),
        "genres": genres(spark),
        "users": table(spark, "users", [user(1, 2), user(2, 2)]),
        "albums": table(spark, "albums", [{"id": 5, "user_id": 1, "title": "A", "release_date": T0}]),
        "tracks": table(spark, "tracks", [
            track(10, 1, album=5),  # clean
            track(11, 9, album=5),  # unknown owner
            track(12, 2, album=6, genre=7),  # unknown album and genre
            track(13, 2, album=None),  # no album: a NULL reference is not checked
            track(14, 9, album=6, genre=7),  # every reference broken
            track(14, 9, album=6, genre=7),  # an exact copy of the row above
        ]),
    }
    got = sorted(tuple(r) for r in quality.check_foreign_keys(db, ["tracks"]).collect())
    assert got == sorted([
        ("tracks", "fk:user_id", "11"),
        ("tracks", "fk:album_id", "12"), ("tracks", "fk:genre_id", "12"),
        ("tracks", "fk:user_id", "14"), ("tracks", "fk:album_id", "14"), ("tracks", "fk:genre_id", "14"),
    ])
