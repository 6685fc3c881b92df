"""Rows that depend on a faulty one are set aside with it, and what is left has no fault."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from playlake.functions.time import as_timestamp
from playlake.model import TABLES
from playlake.operators import quality
from playlake.operators.cleaning import split_tables
from playlake.plans import jobs
from playlake.session import cut_lineage
from playlake.sources.tables import load_db

from .conftest import data_dir
from .helpers import T0, genres, play, roles, table, track, user

def now():
    return as_timestamp(dt.datetime(2025, 1, 1))


def split(db):
    return split_tables(db, now(), lambda name, rows: cut_lineage(rows, name))


def test_a_faulty_user_takes_everything_along(spark):
    users = [user(1, 1), user(2, 2), user(3, 2) | {"email": ""}, user(4, 9), user(5, 1) | {"email": "u1@example.com"}, user(6, 1)]
    plays = [play(1, 6, 20, T0), play(1, 6, 20, T0), play(2, 6, 30, T0), play(3, 6, 20, T0, None), play(4, 4, 20, T0),
             play(5, 6, 20, dt.datetime(2026, 1, 1)), play(6, 6, 20, T0, 9), play(7, 6, 20, T0, 9), play(8, 1, 20, T0)]
    db = {"roles": roles(spark), "genres": genres(spark), "users": table(spark, "users", users),
          "albums": table(spark, "albums", [{"id": 8, "user_id": 3, "title": "Gone", "release_date": T0}]),
          "tracks": table(spark, "tracks", [track(20, 2), track(30, 3), track(40, 2, album=8)]),
          "play_events": table(spark, "play_events", plays),
          "likes": table(spark, "likes", [{"user_id": 6, "track_id": t, "liked_at": T0} for t in (20, 30, 40, 20)])}
    found = split(db)
    kept = {name: sorted(r[TABLES[name].primary_key[-1]] for r in rows.collect()) for name, rows in found.stored.items()}
    assert kept == {"roles": [1, 2, 3], "genres": [1, 2], "users": [2, 6], "albums": [], "tracks": [20], "play_events": [1], "likes": [20]}
    broken = {r.id: r.broken_rules for r in found.set_aside["users"].collect()}
    assert broken == {1: ["unique:email"], 3: ["not_null:email"], 4: ["fk:role_id"], 5: ["unique:email"]}
    assert {r.seq: r.broken_rules for r in found.set_aside["play_events"].collect()} == {
        2: ["fk:track_id"], 3: ["not_null:id"], 4: ["fk:user_id"], 5: ["future_play"], 6: ["primary_key"], 7: ["primary_key"], 8: ["fk:user_id"]}
    report = {r.table_name: tuple(r)[1:] for r in found.report.collect()}
    assert report["play_events"] == (9, 1, 7, 1) and report["likes"] == (4, 1, 2, 1) and report["albums"] == (1, 0, 1, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_tables_have_no_fault(spark, folder):
    db = load_db(spark, data_dir(folder), keep_empty=True)
    found = split(db)
    assert quality.validate_tables(found.stored, now()).count() == 0
    for r in found.report.collect():
        assert r.delivered == db[r.table_name].count() == r.copies + r.set_aside + r.stored
        assert r.stored > 0 or folder == "odd"
        # Nothing is repaired: each stored row was delivered just so.
        assert found.stored[r.table_name].exceptAll(db[r.table_name]).count() == 0
        # Every row set aside names a reason.
        assert found.set_aside[r.table_name].where(F.size("broken_rules") == 0).count() == 0


def test_clean_tables_are_published_together(spark):
    report = {r.table_name: r.stored for r in jobs.load_clean_tables_job(spark, data_dir("sf0.001")).collect()}
    assert set(report) == set(TABLES)
