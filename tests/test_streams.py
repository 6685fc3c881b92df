"""Streams over several micro-batches: they equal the batch results, survive a
restart from their checkpoint and add nothing when a batch is replayed."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from playlake.functions.time import as_timestamp
from playlake.model import TABLES
from playlake.operators import reports
from playlake.operators.sql import reference_sql
from playlake.plans import jobs
from playlake.sources.tables import load_db
from playlake.streaming.ingest import PlayIngest, run_play_ingest, seen_parts
from playlake.streaming.sources import play_stream
from playlake.streaming.track_stats import compact_track_play_stats, read_track_play_stats, run_track_play_stats

from .conftest import data_dir, duck_for, rows_of, sql_rows
from .helpers import T0, play, table, track, user

PARTS = 3


def _split_plays(folder: str) -> tuple[str, list[str]]:
    """Copy the play history into files cut by seq range, written in seq order."""
    table = pq.read_table(os.path.join(folder, "play_events.parquet"))
    table = table.sort_by("seq")
    out = tempfile.mkdtemp(prefix="plays-stream-")
    n = table.num_rows
    edges = [table["seq"][int(i * n / PARTS)].as_py() for i in range(PARTS)] + [None]
    paths = []
    for i in range(PARTS):
        lo, hi = edges[i], edges[i + 1]
        mask = pc.greater_equal(table["seq"], lo)
        if hi is not None:
            mask = pc.and_(mask, pc.less(table["seq"], hi))
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
        time.sleep(1.1)
    return out, paths


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def staged(folder):
    return _split_plays(folder)


def _ingest(spark, folder, root):
    db = load_db(spark, folder, ["users", "tracks", "play_events"])
    last = db["play_events"].agg({"id": "max"}).first()[0]
    return PlayIngest(spark, root, lambda: (db["users"], db["tracks"]), as_timestamp(jobs.NOW), int(last))


def test_restart_resumes_and_replay_adds_nothing(spark, folder, staged):
    _, paths = staged
    source = tempfile.mkdtemp(prefix="plays-arriving-")
    root = tempfile.mkdtemp(prefix="ingest-restart-")
    ingest = _ingest(spark, folder, root)
    os.link(paths[0], os.path.join(source, "part-0.parquet"))
    stream = play_stream(spark, source, "part-*.parquet", max_files_per_trigger=1)
    run_play_ingest(stream, ingest, f"{root}/checkpoint").awaitTermination()
    first = ingest.accepted().count()
    for i in (1, 2):
        time.sleep(1.1)
        os.link(paths[i], os.path.join(source, f"part-{i}.parquet"))
    stream = play_stream(spark, source, "part-*.parquet", max_files_per_trigger=1)
    run_play_ingest(stream, ingest, f"{root}/checkpoint").awaitTermination()
    assert len(ingest.committed()) == PARTS
    total = ingest.accepted().count()
    assert total > first
    # A micro-batch delivered again after its commit adds nothing.
    ingest.process(spark.read.schema(TABLES["play_events"].schema()).parquet(paths[0]), 0)
    assert ingest.accepted().count() == total
    con = duck_for(folder)
    _, accepted = sql_rows(con, reference_sql("stream_play_ingest"))
    assert rows_of(ingest.accepted()) == accepted


def test_streamed_track_report_equals_the_batch_report(spark, folder, staged):
    _, paths = staged
    source = tempfile.mkdtemp(prefix="plays-report-")
    root = tempfile.mkdtemp(prefix="track-stats-")
    os.link(paths[0], os.path.join(source, "part-0.parquet"))
    stream = play_stream(spark, source, "part-*.parquet", max_files_per_trigger=1)
    run_track_play_stats(stream, root, f"{root}/checkpoint").awaitTermination()
    for i in (1, 2):
        time.sleep(1.1)
        os.link(paths[i], os.path.join(source, f"part-{i}.parquet"))
    stream = play_stream(spark, source, "part-*.parquet", max_files_per_trigger=1)
    run_track_play_stats(stream, root, f"{root}/checkpoint").awaitTermination()
    db = load_db(spark, folder, ["tracks", "users", "genres", "play_events"])
    assert rows_of(read_track_play_stats(spark, root, db)) == rows_of(reports.track_play_stats(db))


def test_plays_stored_as_a_folder_of_files_are_streamed(spark, folder, staged):
    source = tempfile.mkdtemp(prefix="plays-folder-")
    os.makedirs(f"{source}/play_events.parquet")
    for path in staged[1]:
        os.link(path, f"{source}/play_events.parquet/{os.path.basename(path)}")
    for name in ("tracks", "users", "genres"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), f"{source}/{name}.parquet")
    db = load_db(spark, folder, ["tracks", "users", "genres", "play_events"])
    assert rows_of(jobs.stream_track_play_stats_job(spark, source)) == rows_of(reports.track_play_stats(db))


def test_a_batch_that_failed_before_its_commit_mark_is_rewritten(spark, folder):
    root = tempfile.mkdtemp(prefix="ingest-partial-")
    ingest = _ingest(spark, folder, root)
    plays = spark.read.schema(TABLES["play_events"].schema()).parquet(os.path.join(folder, "play_events.parquet"))
    # Left-over output of an attempt that stopped before writing its counter.
    plays.limit(5).write.parquet(f"{ingest.accepted_path}/batch=0")
    assert ingest.committed() == {}
    ingest.process(plays, 0)
    assert list(ingest.committed()) == [0]
    con = duck_for(folder)
    _, accepted = sql_rows(con, reference_sql("stream_play_ingest"))
    assert rows_of(ingest.accepted()) == accepted


def test_compacted_track_report_equals_the_batch_report(spark, folder, staged):
    _, paths = staged
    source = tempfile.mkdtemp(prefix="plays-compact-")
    root = tempfile.mkdtemp(prefix="track-stats-compact-")
    db = load_db(spark, folder, ["tracks", "users", "genres", "play_events"])
    want = rows_of(reports.track_play_stats(db))
    assert compact_track_play_stats(spark, root) is None  # nothing streamed yet
    for i in (0, 1):
        os.link(paths[i], os.path.join(source, f"part-{i}.parquet"))
        time.sleep(1.1)
    stream = play_stream(spark, source, "part-*.parquet", max_files_per_trigger=1)
    run_track_play_stats(stream, root, f"{root}/checkpoint").awaitTermination()
    first = compact_track_play_stats(spark, root)
    assert first == 1
    assert compact_track_play_stats(spark, root) == first  # nothing new: no second snapshot
    os.link(paths[2], os.path.join(source, "part-2.parquet"))
    stream = play_stream(spark, source, "part-*.parquet", max_files_per_trigger=1)
    run_track_play_stats(stream, root, f"{root}/checkpoint").awaitTermination()
    # The snapshot plus the one later batch give the report of all three batches.
    assert rows_of(read_track_play_stats(spark, root, db)) == want
    assert compact_track_play_stats(spark, root) == 2
    assert rows_of(read_track_play_stats(spark, root, db)) == want


def test_a_track_added_after_the_start_is_known(spark):
    known = [track(1, 1)]
    parents = lambda: (table(spark, "users", [user(1, 2)]), table(spark, "tracks", known))
    ingest = PlayIngest(spark, tempfile.mkdtemp(prefix="ingest-new-track-"), parents, as_timestamp(jobs.NOW), 0)
    ingest.process(table(spark, "play_events", [play(1, 1, 1, T0), play(2, 1, 2, T0)]), 0)
    known.append(track(2, 1))
    ingest.process(table(spark, "play_events", [play(3, 1, 2, T0)]), 1)
    assert sorted(r["seq"] for r in ingest.accepted().collect()) == [1, 3]
    assert [(r["seq"], r["rule"]) for r in ingest.rejected().collect()] == [(2, "fk:track_id")]


def test_unreadable_commit_marks_stop_a_batch(spark):
    root = tempfile.mkdtemp(prefix="ingest-unreadable-")
    parents = lambda: (table(spark, "users", [user(1, 2)]), table(spark, "tracks", [track(1, 1)]))
    ingest = PlayIngest(spark, root, parents, as_timestamp(jobs.NOW), 0)
    os.makedirs(f"{ingest.counters_path}/batch=0")
    # Deliberately not Parquet: the test's stand-in for a damaged mark.
    with open(f"{ingest.counters_path}/batch=0/part-0.parquet", "w") as file:
        file.write("damaged")
    with pytest.raises(Exception):
        ingest.process(table(spark, "play_events", [play(1, 1, 1, T0)]), 1)
    assert not os.path.exists(ingest.accepted_path)


def test_parts_of_the_index_cover_every_earlier_batch_once():
    for batches in (0, 1, 2, 3, 8, 9, 26, 27, 100, 728):
        covered = [b for level, part in seen_parts(batches, 3) for b in range(part * 3**level, (part + 1) * 3**level)]
        assert sorted(covered) == list(range(batches))
        assert len(seen_parts(batches, 3)) <= 12


def test_a_long_stream_knows_old_plays_without_reading_earlier_output(spark, monkeypatch):
    parents = lambda: (table(spark, "users", [user(1, 1)]), table(spark, "tracks", [track(1, 1)]))
    ingest = PlayIngest(spark, tempfile.mkdtemp(prefix="ingest-long-"), parents, as_timestamp(jobs.NOW), 100, fan=2)
    monkeypatch.setattr(PlayIngest, "_read", lambda self, path: pytest.fail(f"listed {path}"))
    for i in range(5):
        # A new play, one without an id, one that was refused before, and the last batch's again.
        rows = [play(10 * i, 1, 1, T0), play(10 * i + 1, 1, 1, T0, None), play(5, 1, 9, T0, 900), play(10 * i - 10, 1, 1, T0)]
        ingest.process(table(spark, "play_events", rows[:3 if i == 0 else 4]), i)
    ingest.process(table(spark, "play_events", [play(77, 1, 1, T0, 10), play(78, 1, 1, T0, 101), play(79, 1, 1, T0, 900)]), 5)
    monkeypatch.undo()
    assert sorted((r.seq, r.id) for r in ingest.accepted().collect()) == sorted(
        [(10 * i, 10 * i) for i in range(5)] + [(10 * i + 1, 101 + i) for i in range(5)] + [(79, 900)])
    assert sorted((r.seq, r.rule) for r in ingest.rejected().collect()) == [(5, "fk:track_id"), (77, "primary_key"), (78, "primary_key")]
    with pytest.raises(RuntimeError, match="batch 8"):
        ingest.process(table(spark, "play_events", []), 9)
