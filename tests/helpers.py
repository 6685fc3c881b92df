"""Small tables built in the test, under the model's schemas."""

from __future__ import annotations

import datetime as dt

from playlake.model import TABLES
from playlake.sources.tables import conform

T0 = dt.datetime(2024, 2, 1)


def table(spark, name: str, rows: list[dict]):
    """A model table from dicts; omitted columns are NULL, audit columns default to T0."""
    spec = TABLES[name]
    schema = spec.schema()
    filled = []
    for r in rows:
        r = dict(r)
        for audit in ("created_at", "updated_at"):
            if audit in schema.fieldNames() and audit not in r:
                r[audit] = T0
        filled.append(tuple(r.get(f.name) for f in schema.fields))
    return conform(spark.createDataFrame(filled, schema), spec)


def roles(spark):
    return table(spark, "roles", [{"id": 1, "name": "Listener"}, {"id": 2, "name": "Artist"},
                                  {"id": 3, "name": "Admin"}])


def genres(spark):
    return table(spark, "genres", [{"id": 1, "name": "Pop"}, {"id": 2, "name": "Rock"}])


_DEFAULT = object()


def user(i: int, role: int, name=_DEFAULT) -> dict:
    """A user; pass name=None for a user without a display name."""
    return {"id": i, "role_id": role, "password_hash": f"h{i}",
            "display_name": f"User {i}" if name is _DEFAULT else name, "email": f"u{i}@example.com"}


def track(i: int, artist: int, album: int | None = None, seconds: int = 100, genre: int = 1) -> dict:
    return {"id": i, "user_id": artist, "album_id": album, "genre_id": genre, "title": f"Track {i}",
            "duration_seconds": seconds, "explicit_flag": 0}


def play(seq: int, user_id: int, track_id: int, at: dt.datetime, play_id=_DEFAULT) -> dict:
    """A play whose id defaults to its seq; pass play_id=None for a play without an id."""
    return {"id": seq if play_id is _DEFAULT else play_id, "user_id": user_id, "track_id": track_id,
            "played_at": at, "seq": seq}


def empty(spark, name: str):
    return table(spark, name, [])
