"""Statements respect roles and references, keep id counters, and take any date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playlake.functions.time import as_timestamp
from playlake.model import CHANGES_SCHEMA
from playlake.operators import changes, policy, stats
from playlake.plans import jobs
from playlake.sources.layout import cluster_plays
from playlake.sources.store import VersionedStore

from .helpers import empty, genres, play, roles, table, track, user


def now():
    return as_timestamp(dt.datetime(2025, 1, 1))


def test_refused_insert_is_set_aside_and_ids_are_not_reused(spark):
    db = {"users": table(spark, "users", [user(1, 1), user(2, 2)]), "albums": empty(spark, "albums")}
    batch = spark.createDataFrame([(1, "listener's", 1, 1), (2, "artist's", 2, 2), (2, "newest", 2, 3)],
                                  "user_id bigint, title string, actor_id bigint, seq bigint").withColumn("release_date", now())
    result = changes.insert_rows(db, "albums", batch, now(), mode="quarantine")
    assert {r.id: r.title for r in result.tables["albums"].collect()} == {2: "artist's", 3: "newest"}
    assert [r.title for r in result.set_aside["albums"].collect()] == ["listener's"]
    db |= result.tables
    db["albums"] = db["albums"].where("id < 3")
    again = changes.insert_rows(db, "albums", batch.where("seq = 2"), now(), mode="quarantine")
    assert {r.id for r in again.tables["albums"].collect()} == {2, 4}


def test_genre_in_use_blocks_its_delete(spark):
    db = {"genres": genres(spark), "tracks": table(spark, "tracks", [track(1, 2, genre=1)])}
    strict = changes.delete_rows(db, "genres", F.lit(True), now())
    assert strict.failed and strict.tables["genres"].count() == 2
    kept = changes.delete_rows(db, "genres", F.lit(True), now(), "quarantine")
    assert [r.id for r in kept.tables["genres"].collect()] == [1]
    assert [(r.rule, r.row_key) for r in kept.violations.collect()] == [("in_use:tracks", "1")]


def test_renumbering_in_quarantine_mode_leaves_no_orphan(spark):
    db = {"genres": genres(spark), "tracks": table(spark, "tracks", [track(1, 2, genre=1)])}
    result = changes.update_rows(db, "genres", F.lit(True), {"id": F.col("id") + 10}, now(), "quarantine")
    assert sorted(r.id for r in result.tables["genres"].collect()) == [1, 12]


def test_shifted_keys_in_use_keep_their_children(spark):
    names = table(spark, "genres", [{"id": i, "name": f"Genre {i}"} for i in (1, 2, 3, 7, 8)])
    db = {"genres": names, "tracks": table(spark, "tracks", [track(1, 2, genre=2), track(2, 2, genre=3)])}
    result = changes.update_rows(db, "genres", F.col("id") >= 2, {"id": F.col("id") + 1}, now(), "quarantine")
    # Genre 2 stays for its track, so 3 can't count on it and stays too; 7 and 8 may move.
    assert {r.name: r.id for r in result.tables["genres"].collect()} == {"Genre 1": 1, "Genre 2": 2, "Genre 3": 3, "Genre 7": 8, "Genre 8": 9}
    assert result.set_aside["genres"].count() == 2


def test_long_chains_of_shifted_keys_end_with_the_old_ones(spark):
    names = table(spark, "genres", [{"id": i, "name": f"Genre {i}"} for i in range(1, 15)])
    db = {"genres": names, "tracks": table(spark, "tracks", [track(i, 2, genre=i) for i in range(1, 15)])}
    result = changes.update_rows(db, "genres", F.lit(True), {"id": F.col("id") + 1}, now(), "quarantine")
    assert sorted(r.id for r in result.tables["genres"].collect()) == list(range(1, 15))


def test_a_taken_key_is_not_given_back_twice(spark):
    names = table(spark, "genres", [{"id": i, "name": f"Genre {i}"} for i in (1, 2, 3)])
    moved = F.when(F.col("id") == 1, 2).otherwise(3)
    result = changes.update_rows({"genres": names}, "genres", F.col("id") < 3, {"id": moved}, now(), "quarantine")
    assert sorted(r.id for r in result.tables["genres"].collect()) == [1, 2, 3]


def test_explicit_ids_leave_the_counter_alone(spark):
    db = {"genres": genres(spark), "id_counters": spark.createDataFrame([("genres", 2)], "table_name string, last_id bigint")}
    batch = spark.createDataFrame([(999, "Jazz", 1), (None, "Folk", 2)], "id bigint, name string, seq bigint")
    db |= changes.insert_rows(db, "genres", batch, now()).tables
    assert {r.name: r.id for r in db["genres"].collect()} == {"Pop": 1, "Rock": 2, "Jazz": 999, "Folk": 3}
    again = changes.insert_rows(db, "genres", batch.where("id is null").withColumn("name", F.lit("Soul")), now())
    assert again.tables["genres"].where("name = 'Soul'").first().id == 4


def test_required_text_may_not_be_empty(spark):
    db = {"genres": genres(spark)}
    batch = spark.createDataFrame([("", 1), ("Folk", 2), ("", 3)], "name string, seq bigint")
    result = changes.insert_rows(db, "genres", batch, now(), mode="quarantine")
    assert {r.name for r in result.tables["genres"].collect()} == {"Pop", "Rock", "Folk"}
    assert {r.rule for r in result.violations.collect()} == {"not_null:name"}


def test_a_delete_writes_only_the_dates_that_lose_plays(spark):
    day = lambda d: dt.datetime(2024, 3, d, 12)
    db = {"users": table(spark, "users", [user(1, 1), user(2, 2), user(3, 1)]), "tracks": table(spark, "tracks", [track(5, 2) | {"title": ""}]),
          "play_events": table(spark, "play_events", [play(1, 1, 5, day(1)), play(2, 3, 5, day(2)), play(3, 1, 5, day(2)), play(4, 1, 5, None), play(5, 3, 5, day(4))])}
    store = VersionedStore.fresh(spark, "dated-plays", {"play_events": cluster_plays})
    first = store.publish(db)
    current = {t: store.read(t) for t in db}
    plan = changes.plan_cascade_delete(current, "users", current["users"].where("id = 3").select("id"), now())
    second = jobs.publish_delete(store, plan)
    before, after = (set(store.paths(v)["play_events"]) for v in (first, second))
    assert len(before & after) == 2 and len(after - before) == 1
    assert sorted(r.seq for r in store.read("play_events").collect()) == [1, 3, 4]
    assert store.read("play_events", first).count() == 5 and store.read("play_events").columns == db["play_events"].columns
    assert VersionedStore(spark, store.root).paths() == store.paths()
    gone = changes.plan_cascade_delete({t: store.read(t) for t in db}, "users", current["users"].select("id"), now())
    jobs.publish_delete(store, gone)
    assert store.read("play_events").count() == 0


def test_requests_may_span_all_years(spark):
    db = {"users": table(spark, "users", [user(1, 1)]), "roles": roles(spark), "tracks": table(spark, "tracks", [track(5, 2)]),
          "play_events": table(spark, "play_events", [play(1, 1, 5, dt.datetime(2024, 3, 1))])}
    requests = spark.sql("""SELECT 1L AS request_id, 1L AS user_id, TIMESTAMP_NTZ '0001-01-01 00:00:00' AS start_at,
                            TIMESTAMP_NTZ '+10000-01-01 00:00:00' AS end_at""")
    assert stats.listening_stats_batch(db, requests).first().total_plays == 1


def test_a_second_reader_sees_new_versions(spark):
    store = VersionedStore.fresh(spark, "readers")
    store.publish({"genres": genres(spark)})
    reader = VersionedStore(spark, store.root)
    assert reader.current_version() == 1
    store.publish({"genres": genres(spark).limit(1)})
    assert reader.read("genres").count() == 1


def test_empty_text_is_kept_and_empty_tables_are_reported(spark, tmp_path):
    for name in jobs.CASCADE_TABLES:
        rows = [track(1, 2, genre=jobs.GENRE_ID) | {"title": "", "explicit_flag": 1}] if name == "tracks" else []
        table(spark, name, rows).na.fill("").write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.tracks_by_genre_job(spark, str(tmp_path)).first().title == ""
    assert jobs.cluster_tracks_job(spark, str(tmp_path)).first().title == ""
    report = {r.table_name: r.removed for r in jobs.cascade_delete_users_job(spark, str(tmp_path)).collect()}
    assert report == dict.fromkeys(jobs.CASCADE_TABLES, 0)


def test_a_promotion_changes_no_earlier_verdict(spark):
    day = lambda d: dt.datetime(2024, 5, d)
    users = table(spark, "users", [user(1, 3), user(2, 1)])
    history = spark.createDataFrame([(1, 1, None), (1, 2, day(5)), (1, 3, day(9)), (2, 1, None)], "user_id bigint, role_id bigint, since timestamp_ntz")
    asked = [(1, 1, day(4)), (2, 1, day(5)), (3, 1, day(8)), (4, 1, day(9)), (5, 2, day(9)), (6, None, day(1)), (7, 77, day(1)), (8, 1, None)]
    changes_log = spark.createDataFrame([(c, a, "albums", "insert", None, 1, at) for c, a, at in asked], CHANGES_SCHEMA)
    found = {r.change_id: (r.role_id, r.role_defaulted, r.allowed, r.error_code, r.current_allowed)
             for r in policy.audit_changes(changes_log, history, users).collect()}
    assert found == {1: (1, False, False, -20020, True), 2: (2, False, True, None, True), 3: (2, False, True, None, True),
                     4: (3, False, True, None, True), 5: (1, False, False, -20020, False), 6: (3, True, True, None, True),
                     7: (3, True, True, None, True), 8: (3, False, True, None, True)}
