"""Merged accounts, repaired playlists, track recommendations and standing among followers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from playlake.functions.time import as_timestamp
from playlake.operators.accounts import merge_duplicate_accounts
from playlake.operators.influence import account_influence
from playlake.operators.ordinals import ordinal_by
from playlake.operators.playlists import repair_playlists

from .helpers import T0, play, table, track, user

NOW = dt.datetime(2025, 1, 1)


def _entry(playlist: int, track_id: int, position: int | None, seq: int) -> dict:
    return {"playlist_id": playlist, "track_id": track_id, "position": position, "added_at": T0, "seq": seq}


def test_a_merge_moves_everything_and_leaves_nothing_twice(spark):
    at = dt.datetime(2024, 3, 1)
    mail = lambda i, role, email: user(i, role) | {"email": email}
    long_name = "é" * 75
    lists = [(1, 1, "Run"), (2, 4, "Run"), (3, 5, "Run"), (4, 4, "Run (3)"), (5, 4, long_name), (6, 5, long_name), (7, 9, "Run")]
    likes = [(1, 1), (4, 1), (5, 1), (4, 2), (4, 2), (5, 2), (9, 1), (9, 1)]
    follows = [(1, 4), (4, 4), (4, 9), (1, 9), (9, 5), (9, 4), (9, 2)]
    db = {
        "users": table(spark, "users", [mail(1, 1, "a@example.com"), mail(4, 1, " A@example.com\t"), mail(5, 1, "a@EXAMPLE.com"),
                                        mail(2, 2, "a@example.com"), mail(6, 1, " "), mail(7, 1, "\t"), mail(9, 1, "b@example.com")]),
        "albums": table(spark, "albums", [{"id": 1, "user_id": 5, "title": "A"}]),
        "tracks": table(spark, "tracks", [track(1, 4), track(2, 2)]),
        "playlists": table(spark, "playlists", [{"id": i, "user_id": u, "name": name} for i, u, name in lists]),
        "play_events": table(spark, "play_events", [play(1, 4, 1, at), play(1, 4, 1, at), play(2, 9, 1, at)]),
        "likes": table(spark, "likes", [{"user_id": u, "track_id": t} for u, t in likes]),
        "follows": table(spark, "follows", [{"follower_id": a, "followed_id": b} for a, b in follows]),
    }
    merged = merge_duplicate_accounts(db, as_timestamp(NOW))
    assert sorted(map(tuple, merged.report.collect())) == [(4, 1, 0, 1, 3, 2, 3, 4), (5, 1, 1, 0, 2, 0, 2, 1)]
    rows = {name: df.collect() for name, df in merged.tables.items()}
    assert sorted(r.id for r in rows["users"]) == [1, 2, 6, 7, 9]
    assert [(r.user_id, r.updated_at) for r in rows["albums"]] == [(1, NOW)]
    assert sorted((r.id, r.user_id, r.updated_at) for r in rows["tracks"]) == [(1, 1, NOW), (2, 2, T0)]
    assert sorted((r.user_id, r.updated_at) for r in rows["play_events"]) == [(1, NOW), (1, NOW), (9, T0)]
    # Likes and follows that were repeated before the merge are not its business.
    assert sorted((r.user_id, r.track_id) for r in rows["likes"]) == [(1, 1), (1, 2), (1, 2), (9, 1), (9, 1)]
    assert sorted((r.follower_id, r.followed_id) for r in rows["follows"]) == [(1, 1), (1, 9), (9, 1), (9, 2)]
    names = {r.id: r.name for r in rows["playlists"]}
    assert (names[1], names[2], names[7]) == ("Run", "Run (2)", "Run") and names[4] == "Run (3)" and names[3] == "Run (3-2)"
    assert names[5] == long_name and names[6] == "é" * 73 + " (6)"
    assert merge_duplicate_accounts(db | merged.tables, as_timestamp(NOW)).report.isEmpty()


def test_repaired_playlists_have_every_track_once_without_gaps(spark):
    entries = [_entry(1, 1, None, 1), _entry(1, 2, 5, 2), _entry(1, 2, 5, 2), _entry(1, 3, 1, 3), _entry(1, 1, 5, 4), _entry(1, 4, None, 5),
               _entry(1, 99, 2, 6), _entry(9, 1, 1, 7), _entry(2, 1, 1, 8)]
    lists = [{"id": 1, "user_id": 1, "name": "A", "last_position": 9}, {"id": 2, "user_id": 1, "name": "B", "last_position": 1},
             {"id": 3, "user_id": 1, "name": "C", "last_position": 4}]
    db = {"playlist_tracks": table(spark, "playlist_tracks", entries), "playlists": table(spark, "playlists", lists),
          "tracks": table(spark, "tracks", [track(i, 7) for i in range(1, 5)])}
    done = repair_playlists(db, as_timestamp(NOW))
    assert sorted((r.playlist_id, r.position, r.track_id, r.seq, r.updated_at) for r in done["playlist_tracks"].collect()) == [
        (1, 1, 3, 3, T0), (1, 2, 2, 2, NOW), (1, 3, 1, 4, NOW), (1, 4, 4, 5, NOW), (2, 1, 1, 8, T0)]
    assert sorted((r.id, r.last_position, r.updated_at) for r in done["playlists"].collect()) == [(1, 4, NOW), (2, 1, T0), (3, 0, NOW)]
    later = repair_playlists(db | done, as_timestamp(dt.datetime(2026, 1, 1)))
    for name, df in done.items():
        assert sorted(map(str, later[name].collect())) == sorted(map(str, df.collect()))


def test_a_group_is_numbered_in_order_across_ranges(spark):
    rows = spark.range(5000).selectExpr("id % 3 = 0 AS a", "(id * 7919) % 5000 AS b", "IF(id % 10 = 0, 1, 0) AS g").repartition(5)
    found = ordinal_by(rows, ["a", "b"], ["g"], "n").collect()
    for g in (0, 1):
        assert [r.n for r in sorted((r for r in found if r.g == g), key=lambda r: (r.a, r.b))] == list(range(1, (500 if g else 4500) + 1))


def test_influence_solves_its_equations(spark):
    draw = random.Random(3)
    n = 60
    follows = [(draw.randint(1, n), min(draw.randint(1, n), draw.randint(1, n))) for _ in range(200)]
    follows = [(a, b) for a, b in follows if a % 7] + [(1, 2), (2, 1), (2, 1), (3, 3), (5, 999), (999, 5)]
    db = {"users": table(spark, "users", [user(i, 1) for i in range(1, n + 1)]),
          "follows": table(spark, "follows", [{"follower_id": a, "followed_id": b} for a, b in follows])}
    edges = {(a, b) for a, b in follows if a != b and max(a, b) <= n}
    passed = np.zeros((n, n))
    for a, b in edges:
        passed[b - 1, a - 1] = 1
    followers = passed.sum(axis=1)
    passed[:, passed.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed / passed.sum(axis=0), np.full(n, 0.15 / n))
    found = sorted(account_influence(db).collect())
    assert [r.followers for r in found] == list(followers)
    assert np.allclose([r.influence for r in found], exact, rtol=0.001, atol=0)


def test_influence_without_follows_or_accounts(spark):
    none = table(spark, "follows", [])
    assert [r.influence for r in account_influence({"users": table(spark, "users", [user(1, 1), user(2, 1)]), "follows": none}).collect()] == [0.5, 0.5]
    assert account_influence({"users": table(spark, "users", []), "follows": none}).isEmpty()
