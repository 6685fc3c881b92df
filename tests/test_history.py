"""The dated play history: an erasure touches only its dates, and expiry harms no
remaining version."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from playlake.sources.history import PlayHistory

from .conftest import rows_of
from .helpers import play, table

DAY = dt.datetime(2024, 3, 1, 12)
NEXT = DAY + dt.timedelta(days=1)
RANGES = "user_id bigint, start_at timestamp_ntz, end_at timestamp_ntz"


def _files(history: PlayHistory) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{history.root}/data/*/*/*.parquet")}


def _seqs(history: PlayHistory, version: int | None = None) -> list[int]:
    return sorted(r["seq"] for r in history.read(version).collect())


@pytest.fixture
def history(spark):
    plays = [play(1, 1, 7, DAY), play(2, 2, 7, DAY), play(3, 1, 7, NEXT), play(3, 1, 7, NEXT), play(4, 1, 7, None)]
    stored = PlayHistory(spark, tempfile.mkdtemp(prefix="history-"))
    stored.append(table(spark, "play_events", plays))
    return stored


def test_erasure_rewrites_only_its_dates(spark, history):
    before = _files(history)
    ranges = spark.createDataFrame([(1, DAY, DAY), (1, DAY, DAY), (2, None, NEXT), (2, NEXT, DAY), (None, DAY, NEXT)], RANGES)
    assert rows_of(history.erase(ranges)) == [(DAY.date(), 1, 1)]
    assert _seqs(history) == [2, 3, 3, 4]
    assert _seqs(history, 1) == [1, 2, 3, 3, 4]
    after = _files(history)
    assert before.items() <= after.items()
    assert {f.split("play_date=")[1][:10] for f in after.keys() - before.keys()} == {"2024-03-01"}
    assert history.erase(ranges).isEmpty()
    assert list(history.versions()) == [1, 2]


def test_a_date_that_loses_all_its_plays(spark, history):
    assert rows_of(history.erase(spark.createDataFrame([(1, NEXT, NEXT)], RANGES))) == [(NEXT.date(), 2, 0)]
    assert _seqs(history) == [1, 2, 4]


def test_no_ranges_and_no_plays(spark, history):
    none = spark.createDataFrame([], RANGES)
    assert history.erase(none).isEmpty()
    empty = PlayHistory(spark, tempfile.mkdtemp(prefix="history-"))
    empty.append(table(spark, "play_events", []))
    assert empty.read().isEmpty()
    assert empty.erase(spark.createDataFrame([(1, DAY, NEXT)], RANGES)).isEmpty()


def test_expiry_frees_only_what_no_version_needs(spark, history):
    history.erase(spark.createDataFrame([(1, DAY, DAY)], RANGES))
    files = _files(history)
    history.expire(keep=2)
    assert _files(history) == files
    history.expire(keep=1)
    assert _seqs(history) == [2, 3, 3, 4]
    assert len(_files(history)) < len(files)
    with pytest.raises(KeyError):
        history.read(1)
    # Another reader sees the same, and an expiry by it deletes no file of this run.
    other = PlayHistory(spark, history.root)
    assert _seqs(other) == [2, 3, 3, 4]
    other.erase(spark.createDataFrame([(2, DAY, DAY)], RANGES))
    files = _files(history)
    other.expire(keep=1)
    assert _files(history) == files


def test_changes_between_versions_rebuild_the_newer_one(spark, history):
    edited, new = play(3, 1, 7, DAY), play(9, 2, 8, NEXT)
    dated = play(4, 1, 7, NEXT)
    assert history.merge(table(spark, "play_events", [edited, edited, new, dated])) == 2
    before = _files(history)
    history.erase(spark.createDataFrame([(2, NEXT, NEXT)], RANGES))
    history.erase(spark.createDataFrame([(2, DAY, DAY)], RANGES))
    assert before.items() <= _files(history).items()
    newest = max(history.versions())
    rows = [(r.change, r.seq, r.played_at) for r in history.changes(1, newest).collect()]
    assert sorted(rows, key=str) == sorted([
        ("delete", 2, DAY), ("update_before", 3, NEXT), ("update_before", 3, NEXT), ("update_after", 3, DAY), ("update_after", 3, DAY),
        ("update_before", 4, None), ("update_after", 4, NEXT)], key=str)
    assert [(r.change, r.seq) for r in history.changes(2, newest).collect() if r.seq == 9] == [("delete", 9)]
    assert history.changes(newest, newest).isEmpty()
    shared = set(history.folders(1)) & set(history.folders(2))
    assert not shared or all("play_date" in f for f in shared)


def test_merging_leaves_other_dates_alone(spark, history):
    folders = set(history.folders())
    history.merge(table(spark, "play_events", [play(1, 5, 5, DAY)]))
    assert {f.rpartition("=")[2] for f in folders - set(history.folders())} == {"2024-03-01"}
    assert _seqs(history) == [1, 2, 3, 3, 4]


def test_rare_dates_share_the_folder_of_their_year(spark):
    # Made up: nearly all plays on one day, and one play on each of 60 wrong dates in two years.
    days = [DAY] * 20_000 + [dt.datetime(1970 + i % 2, 1 + i // 20, 1 + i % 20, 5) for i in range(60)] + [None]
    stored = PlayHistory(spark, tempfile.mkdtemp(prefix="history-"))
    stored.append(table(spark, "play_events", [play(i, 1, 7, day) for i, day in enumerate(days)]))
    names = {f.rpartition("=")[2] for f in stored.folders()}
    assert names == {"2024-03-01", "1970", "1971", "__HIVE_DEFAULT_PARTITION__"}
    assert sorted((r.seq, r.play_date) for r in stored.read().collect()) == [
        (i, day and day.date()) for i, day in enumerate(days)]
    wrong = days[20_003]
    before = set(stored.folders())
    assert rows_of(stored.erase(spark.createDataFrame([(1, wrong, wrong)], RANGES))) == [(wrong.date(), 1, 0)]
    assert {f.rpartition("=")[2] for f in before - set(stored.folders())} == {"1971"}
    assert stored.merge(table(spark, "play_events", [play(20_004, 1, 7, DAY)])) == 3
    assert _seqs(stored) == [i for i in range(len(days)) if i != 20_003]
    stored.expire(keep=1)
    assert stored.read().where("play_date = DATE '2024-03-01'").count() == 20_001
