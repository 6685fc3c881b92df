"""Report rules that the generated tables exercise only weakly."""

from __future__ import annotations

import datetime as dt

from playlake.functions.time import as_timestamp
from playlake.operators import reports, stats

from .helpers import empty, genres, play, roles, table, track, user

AT = dt.datetime(2024, 11, 20, 9, 0)


def _db(spark, users, tracks, plays, albums=()):
    return {
        "roles": roles(spark),
        "genres": genres(spark),
        "users": table(spark, "users", users),
        "tracks": table(spark, "tracks", tracks),
        "albums": table(spark, "albums", list(albums)) if albums else empty(spark, "albums"),
        "play_events": table(spark, "play_events", plays),
    }


def _fav(spark, artists, plays_per_artist, listener=100):
    users = [user(listener, 1)] + [user(i, 2, name) for i, name in artists]
    tracks = [track(i, i) for i, _ in artists]
    plays, seq = [], 0
    for artist_id, n in plays_per_artist:
        for _ in range(n):
            seq += 1
            plays.append(play(seq, listener, artist_id, AT))
    db = _db(spark, users, tracks, plays)
    return {r["listener_id"]: r["fav_artist"] for r in reports.favourite_artist(db).collect()}, db


def test_tie_goes_to_greatest_name(spark):
    fav, _ = _fav(spark, [(1, "Artist 9"), (2, "Artist 10")], [(1, 2), (2, 2)])
    assert fav == {100: "Artist 9"}


def test_namesakes_pool_but_count_apart(spark):
    fav, db = _fav(spark, [(1, "X"), (2, "X"), (3, "Y")], [(1, 2), (2, 2), (3, 3)])
    assert fav == {100: "X"}
    row = reports.listener_summary(db).where("listener_id = 100").first()
    assert row["artists_played"] == 3 and row["fav_artist"] == "X"


def test_null_name_wins_alone_and_loses_ties(spark):
    fav, _ = _fav(spark, [(1, None), (2, "C")], [(1, 3), (2, 2)])
    assert fav == {100: None}
    # An empty name is a NULL name.
    fav, _ = _fav(spark, [(1, ""), (2, "C")], [(1, 2), (2, 2)])
    assert fav == {100: "C"}


def test_idle_listener_unplayed_track_and_idle_artist(spark):
    db = _db(spark, [user(1, 1), user(2, 2)], [track(10, 2)], [])
    summary = reports.listener_summary(db).collect()
    assert [(r["artists_played"], r["total_seconds"], r["fav_artist"]) for r in summary] == [(0, None, None)]
    stats_row = reports.track_play_stats(db).first()
    assert (stats_row["total_plays"], stats_row["first_played_at"], stats_row["last_played_at"]) == (0, None, None)
    perf = reports.artist_performance(db).first()
    assert (perf["total_tracks"], perf["total_albums"], perf["total_plays"], perf["distinct_listeners"],
            perf["last_played_at"]) == (1, 0, 0, 0, None)


def test_deleted_rows_still_count(spark):
    t = track(10, 2)
    t["deleted_at"] = AT
    db = _db(spark, [user(1, 1), user(2, 2)], [t], [play(1, 1, 10, AT)])
    assert reports.track_play_stats(db).first()["total_plays"] == 1


def test_artist_counts_distinct_play_ids_and_listeners(spark):
    plays = [play(1, 1, 10, AT, 7), play(1, 1, 10, AT, 7), play(2, 3, 10, AT, None), play(3, 1, 11, AT, 8)]
    db = _db(spark, [user(1, 1), user(2, 2), user(3, 3)], [track(10, 2), track(11, 2)], plays)
    perf = reports.artist_performance(db).first()
    assert (perf["total_plays"], perf["distinct_listeners"]) == (2, 2)


def _request(spark, rid, uid, start, end):
    return spark.createDataFrame(
        [(rid, uid, start, end)], "request_id bigint, user_id bigint, start_at timestamp_ntz, end_at timestamp_ntz"
    )


def test_range_ends_are_inclusive_instants(spark):
    start, end = dt.datetime(2024, 11, 20), dt.datetime(2024, 11, 21)
    plays = [play(1, 1, 10, start), play(2, 1, 10, end), play(3, 1, 10, end + dt.timedelta(microseconds=1))]
    db = _db(spark, [user(1, 1), user(2, 2)], [track(10, 2, seconds=630)], plays)
    row = stats.listening_stats_batch(db, _request(spark, 1, 1, start, end)).first()
    assert (row["status"], row["total_plays"], row["unique_tracks"], row["total_seconds"]) == ("ok", 2, 1, 1260)
    assert row["total_minutes"] == 21.0


def test_request_checks_in_order(spark):
    users = [user(1, 1), user(2, 3), user(5, 1)]
    db = _db(spark, users, [], [])
    cases = [
        (1, 1, None, AT, "error", -20009),
        (2, 0, AT, AT, "error", -20001),
        (3, 5, AT, AT, "error", -20002),  # 5 is above the 3 users: the dense-id check
        (4, 3, AT, AT, "no_data", None),
        (5, 2, AT, AT, "error", -20013),
        (6, 1, AT, AT - dt.timedelta(days=1), "error", -20012),
        (7, 1, AT, AT, "ok", None),
    ]
    req = spark.createDataFrame([c[:4] for c in cases],
                                "request_id bigint, user_id bigint, start_at timestamp_ntz, end_at timestamp_ntz")
    got = {r["request_id"]: (r["status"], r["error_code"]) for r in stats.check_stats_requests(db, req).collect()}
    assert got == {c[0]: (c[4], c[5]) for c in cases}
    sparse = {r["request_id"]: r["status"] for r in stats.check_stats_requests(db, req, dense_ids=False).collect()}
    assert sparse[3] == "ok"


def test_report_text_prints_plain_numbers(spark):
    db = _db(spark, [user(1, 1), user(2, 2)], [track(10, 2, seconds=630)], [play(1, 1, 10, AT)])
    req = _request(spark, 1, 1, dt.datetime(2024, 11, 20), dt.datetime(2024, 11, 21))
    text = stats.listening_report_for(db, req).first()["report"]
    assert text.split("\n") == [
        "===== Listening stats =====",
        "User ID        : 1",
        "From           : 2024-11-20",
        "To             : 2024-11-21",
        "Total plays    : 1",
        "Unique tracks  : 1",
        "Total seconds  : 630",
        "Total minutes  : 10.5",
    ]
    none = stats.listening_report_for(db, _request(spark, 2, 9, AT, AT)).collect()
    assert none == []  # user 9 is above the user count: an error, so no text


def test_plain_number(spark):
    from pyspark.sql import functions as F

    from playlake.functions.text import plain_number

    df = spark.createDataFrame([(630,), (420,), (30,), (-30,), (0,), (613,)], "s bigint")
    out = [r[0] for r in df.select(plain_number(F.round(F.col("s").cast("decimal(38,0)") / 60, 2))).collect()]
    assert out == ["10.5", "7", ".5", "-.5", "0", "10.22"]


def test_single_user_stats_raise_coded_errors(spark):
    import pytest

    from playlake.plans.jobs import single_request

    db = _db(spark, [user(1, 1), user(2, 3)], [], [])
    with pytest.raises(stats.ListeningStatsError) as err:
        stats.listening_stats(db, single_request(spark, 2, "2024-01-01", "2024-02-01"))
    assert err.value.code == -20013
    assert stats.listening_stats(db, single_request(spark, 1, "2024-01-01", "2024-02-01")).collect()[0][0] == 0


def test_trailing_range_keeps_time_of_day(spark):
    now = dt.datetime(2025, 1, 1, 12, 0)
    plays = [play(1, 1, 10, dt.datetime(2024, 1, 2, 12, 0)), play(2, 1, 10, dt.datetime(2024, 1, 2, 11, 59))]
    db = _db(spark, [user(1, 1), user(2, 2), user(3, 3)], [track(10, 2)], plays)
    rows = {r["user_id"]: r["total_plays"] for r in stats.trailing_listening_stats(db, as_timestamp(now)).collect()}
    assert rows == {1: 1, 2: 0}


def _brute_history(requests, plays):
    """Request-by-request scan of every play: the definition of the batch lookup."""
    out = []
    for rid, uid, start, end in requests:
        for p in plays:
            if uid is not None and start is not None and end is not None and p["user_id"] == uid \
                    and start <= p["played_at"] <= end:
                out.append((rid, p["id"], p["seq"]))
    return sorted(out, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))


def test_history_batch_matches_a_scan_per_request(spark):
    from playlake.model import REQUESTS_SCHEMA

    day = dt.timedelta(days=1)
    plays = [play(i, 7, 1, AT + i * day) for i in range(1, 41)]  # one busy user
    plays += [play(100 + i, 8, 1, AT + i * day) for i in range(1, 4)]
    plays.append(play(200, 8, 1, AT + 2 * day))  # a copy of seq 102's time under another seq
    plays.append(play(300, 7, 1, AT + 5 * day, play_id=None))  # a play without an id
    requests = [
        (1, 7, AT, AT + 10 * day),  # both ends inclusive
        (2, 7, AT + 5 * day, AT + 5 * day),  # a single instant, overlapping request 1
        (3, 8, AT, AT + 100 * day),
        (4, 7, AT + 10 * day, AT),  # start after end: nothing
        (5, None, AT, AT + 10 * day),  # no user: nothing
        (6, 7, None, AT + 10 * day),  # no start: nothing
        (7, 9, AT, AT + 10 * day),  # a user without plays: nothing
    ]
    db = {"play_events": table(spark, "play_events", plays)}
    got = stats.listening_history_batch(db, spark.createDataFrame(requests, REQUESTS_SCHEMA))
    rows = sorted(((r["request_id"], r["id"], r["seq"]) for r in got.collect()),
                  key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))
    assert rows == _brute_history(requests, plays)
    assert got.columns == ["request_id", "id", "user_id", "track_id", "played_at", "created_at", "updated_at", "seq"]


def test_history_batch_without_usable_ranges_is_empty(spark):
    from playlake.model import REQUESTS_SCHEMA

    db = {"play_events": table(spark, "play_events", [play(1, 7, 1, AT)])}
    requests = spark.createDataFrame([(1, 7, None, None)], REQUESTS_SCHEMA)
    assert stats.listening_history_batch(db, requests).count() == 0
    assert stats.listening_history_batch(db, requests.limit(0)).count() == 0
