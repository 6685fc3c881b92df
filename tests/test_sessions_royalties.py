"""Sessions across hours and midnight, and statements whose cents don't divide evenly."""

from __future__ import annotations

import datetime as dt

from playlake.functions.time import as_timestamp
from playlake.operators.royalties import royalty_statements
from playlake.operators.sessions import listening_sessions

from .helpers import play, table, track

NOW = dt.datetime(2025, 1, 1)


def test_sessions_join_across_hours_up_to_the_gap(spark):
    at = lambda h, m, s=0: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h, minutes=m, seconds=s)
    times = [at(22, 50), at(23, 20), at(23, 20), at(23, 50), at(24, 20), at(24, 50, 1), at(27, 0)]
    plays = [play(i, 5, 1 + i % 2, t) for i, t in enumerate(times)]
    plays += [plays[0], play(90, 5, 99, at(26, 45)), play(91, 5, 1, None), play(92, 5, 1, dt.datetime(2026, 1, 1))]
    db = {"play_events": table(spark, "play_events", plays),
          "tracks": table(spark, "tracks", [track(1, 7, seconds=10), track(2, 7, seconds=None)])}
    found = sorted(tuple(r) for r in listening_sessions(db, as_timestamp(NOW), dt.timedelta(minutes=30)).collect())
    assert found == [(5, at(22, 50), at(24, 20), 5, 2, 30), (5, at(24, 50, 1), at(24, 50, 1), 1, 1, 0), (5, at(27, 0), at(27, 0), 1, 1, 10)]


def test_left_over_cents_go_to_the_largest_remainders(spark):
    at = dt.datetime(2024, 3, 1)
    plays = [play(i, 5, t, at) for i, t in enumerate([1, 2, 3, 3, 3, 3, 3])]
    db = {"play_events": table(spark, "play_events", plays + plays[:1]),
          "tracks": table(spark, "tracks", [track(1, 11), track(2, 12), track(3, 13)])}
    paid = lambda pool: [r.amount for r in sorted(royalty_statements(db, as_timestamp(NOW), pool).collect(), key=lambda r: r.artist_id)]
    assert paid(100) == [14, 14, 72]  # 14.29, 14.29 and 71.43
    assert paid(101) == [15, 14, 72]  # 14.43, 14.43 and 72.14
    assert paid(0) == [0, 0, 0]
    assert sum(paid(10**18)) == 10**18
