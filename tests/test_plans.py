"""Physical plans: no Python in the hot path, no Cartesian products, pruning and
pushdown where the layouts promise them."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from playlake.functions.time import as_timestamp
from playlake.operators import reports
from playlake.operators.sql import available
from playlake.plans import jobs
from playlake.sources.layout import cluster_plays, cluster_tracks
from playlake.sources.tables import load_db

from .conftest import data_dir

# Jobs that run a stream or write as part of building their result are covered
# by their own tests; the rest are planned here.
PLANNED = [n for n in available() if not n.startswith("stream_") and n not in {
    "listening_stats", "cluster_plays", "cluster_tracks", "refresh_report_snapshots", "listener_summary",
    "artist_performance", "validate_tables", "authorize_changes", "assign_play_ids", "append_playlist_entries",
    "append_playlist_entries_quarantine", "update_track_genre", "cascade_delete_users", "delete_albums",
    "delete_tracks_where",
}]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_product(spark, folder, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "PythonUDF"):
        assert bad not in text, f"{name} plans {bad}"


def test_artist_report_has_no_expand(spark, folder):
    db = load_db(spark, folder)
    assert "Expand" not in plan_text(reports.artist_performance(db))


def test_yearly_summary_does_not_triple_its_rows(spark, folder):
    assert "Generate" not in plan_text(jobs.year_in_review_job(spark, folder))


def test_report_scans_read_only_needed_columns(spark, folder):
    db = load_db(spark, folder, ["tracks", "users", "genres", "play_events"])
    text = plan_text(reports.track_play_stats(db))
    assert "ReadSchema: struct<id:bigint,track_id:bigint,played_at:timestamp_ntz>" in text


def test_history_lookup_prunes_dates_over_the_layout(spark, folder):
    plays = load_db(spark, folder, ["play_events"])["play_events"]
    clustered = cluster_plays(plays, tempfile.mkdtemp(prefix="plays-layout-") + "/plays")
    df = reports.listening_history({"play_events": clustered}, 11, as_timestamp("2024-03-01"),
                                   as_timestamp("2024-03-31"))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(play_date" in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(played_at), EqualTo(user_id,11)" in text
    direct = reports.listening_history({"play_events": plays}, 11, as_timestamp("2024-03-01"),
                                       as_timestamp("2024-03-31"))
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, direct.collect()))


def test_genre_lookup_reads_one_folder_over_the_layout(spark, folder):
    tracks = load_db(spark, folder, ["tracks"])["tracks"]
    clustered = cluster_tracks(tracks, tempfile.mkdtemp(prefix="tracks-layout-") + "/tracks")
    df = reports.tracks_by_genre({"tracks": clustered}, 3, 1)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(genre_id" in text and "(explicit_flag" in text
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, reports.tracks_by_genre({"tracks": tracks}, 3, 1)
                                                          .collect()))


def test_numbering_never_windows_a_whole_batch(spark, folder):
    import re

    from playlake.operators import changes

    db = load_db(spark, folder, ["play_events", "playlist_tracks", "playlists"])
    cases = ((changes.assign_ids(db["play_events"], 0), {"_bucket"}),
             (changes.assign_positions(db["playlist_tracks"], db["playlists"]), {"playlist_id", "_bucket"}))
    for df, keys in cases:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        # Rows are ranked per bucket of arrival order (and per playlist), never in
        # one partition holding the whole batch.
        specs = re.findall(r"Window \[sum\(_m#\d+L\) .*?\], \[(.*?)\], \[", out.getvalue())
        assert specs
        for spec in specs:
            assert {re.sub(r"#\d+L?", "", part.strip()) for part in spec.split(",")} == keys


def test_range_join_reads_only_the_span_of_the_requests(spark, folder):
    from playlake.model import REQUESTS_SCHEMA
    from playlake.operators import stats
    from playlake.functions.time import to_python_datetime

    plays = load_db(spark, folder, ["play_events"])["play_events"]
    requests = spark.createDataFrame(
        [(1, 11, to_python_datetime("2024-03-01"), to_python_datetime("2024-03-31")),
         (2, 12, to_python_datetime("2024-05-01"), to_python_datetime("2024-05-02"))],
        REQUESTS_SCHEMA,
    )
    text = plan_text(stats.listening_history_batch({"play_events": plays}, requests))
    assert "GreaterThanOrEqual(played_at,2024-03-01T00:00)" in text
    assert "LessThanOrEqual(played_at,2024-05-02T00:00)" in text


def test_layout_keeps_every_copy_of_built_rows(spark):
    import datetime as dt

    from .helpers import play, table

    at = dt.datetime(2024, 3, 1, 8, 0)
    # Fifty copies of one play, plus two other plays; built rows have no file to position them by.
    rows = [play(1, 11, 1, at)] * 50 + [play(2, 11, 2, at), play(3, 12, 1, at + dt.timedelta(days=1))]
    plays = table(spark, "play_events", rows)
    out = cluster_plays(plays, tempfile.mkdtemp(prefix="plays-layout-") + "/plays", partitions=4)
    got = sorted(tuple(r) for r in out.drop("play_date").collect())
    assert got == sorted(tuple(r) for r in plays.collect())


def test_range_join_prunes_dates_over_the_layout(spark, folder):
    from playlake.functions.time import to_python_datetime
    from playlake.model import REQUESTS_SCHEMA
    from playlake.operators import stats

    plays = load_db(spark, folder, ["play_events"])["play_events"]
    clustered = cluster_plays(plays, tempfile.mkdtemp(prefix="plays-layout-") + "/plays")
    requests = spark.createDataFrame(
        [(1, 11, to_python_datetime("2024-03-01"), to_python_datetime("2024-03-31 12:00:00"))], REQUESTS_SCHEMA
    )
    df = stats.listening_history_batch({"play_events": clustered}, requests)
    assert "PartitionFilters: [isnotnull(play_date" in plan_text(df)
    direct = stats.listening_history_batch({"play_events": plays}, requests)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, direct.collect()))


@contextlib.contextmanager
def forced_skew_handling(spark):
    """Force shuffled joins and tiny skew thresholds, so one busy key's partition
    counts as skewed at test size; the settings are restored afterwards."""
    forced = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in forced}
    try:
        for k, v in forced.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_a_user_with_most_plays_is_split_across_join_tasks(spark):
    import datetime as dt

    from playlake.model import REQUESTS_SCHEMA
    from playlake.operators import stats

    from .helpers import play, table

    with forced_skew_handling(spark):
        at = dt.datetime(2024, 1, 1)
        rows = [play(i, 7, 1 + i % 5, at + dt.timedelta(minutes=i)) for i in range(1, 3001)]
        rows += [play(10000 + i, 8 + i % 20, 1, at + dt.timedelta(minutes=i)) for i in range(60)]
        plays = table(spark, "play_events", rows).repartition(4)
        ranges = [(1, 7, at, at + dt.timedelta(days=1)), (2, 9, at, at + dt.timedelta(days=3))]
        df = stats.listening_history_batch({"play_events": plays},
                                           spark.createDataFrame(ranges, REQUESTS_SCHEMA))
        got = sorted((r["request_id"], r["seq"]) for r in df.collect())
        want = sorted((rid, p["seq"]) for rid, uid, lo, hi in ranges for p in rows
                      if p["user_id"] == uid and lo <= p["played_at"] <= hi)
        assert got == want
        assert "SortMergeJoin(skew=true)" in plan_text(df)


def test_deleting_a_track_in_most_plays_splits_the_anti_join(spark):
    import datetime as dt

    from playlake.operators import changes

    from .helpers import genres, play, roles, table, track, user

    with forced_skew_handling(spark):
        at = dt.datetime(2024, 1, 1)
        rows = [play(i, 1 + i % 3, 1 if i <= 2500 else 2 + i % 7, at) for i in range(1, 3001)]
        db = {
            "roles": roles(spark),
            "genres": genres(spark),
            "users": table(spark, "users", [user(i, 1) for i in range(1, 4)]),
            "tracks": table(spark, "tracks", [track(i, 1) for i in range(1, 10)]),
            "play_events": table(spark, "play_events", rows).repartition(4),
        }
        keys = db["tracks"].where("id IN (1, 3)").select("id")
        kept = changes.plan_cascade_delete(db, "tracks", keys, as_timestamp(at)).kept["play_events"]
        assert sorted(r["seq"] for r in kept.collect()) == sorted(p["seq"] for p in rows if p["track_id"] not in (1, 3))
        assert "SortMergeJoin(skew=true)" in plan_text(kept)


def _plays_of_a_lost_track(spark):
    """Most plays refer to track 99, which doesn't exist."""
    import datetime as dt

    from .helpers import genres, play, roles, table, track, user

    at = dt.datetime(2024, 1, 1)
    rows = [play(i, 1 + i % 3, 99 if i <= 2500 else 1 + i % 7, at) for i in range(1, 3001)]
    folder = tempfile.mkdtemp(prefix="lost-track-")
    table(spark, "play_events", rows).repartition(4).write.parquet(f"{folder}/plays")
    return {
        "roles": roles(spark), "genres": genres(spark),
        "users": table(spark, "users", [user(i, 1) for i in range(1, 4)]),
        "albums": table(spark, "albums", []),
        "tracks": table(spark, "tracks", [track(i, 1) for i in range(1, 8)]),
        "play_events": spark.read.parquet(f"{folder}/plays"),
    }


def test_few_orphan_values_are_found_without_shuffling_the_plays(spark):
    from playlake.operators import quality

    db = _plays_of_a_lost_track(spark)
    found = quality.check_foreign_keys(db, ["play_events"])
    assert sorted(int(r["row_key"]) for r in found.collect()) == list(range(1, 2501))
    assert "SortMergeJoin" not in plan_text(found)
    whole = plan_text(quality.validate_tables(db, as_timestamp("2025-01-01")))
    # The scans for the primary key and for all row rules; the orphan values took two more.
    assert whole.count("/plays]") == 2


def test_rows_of_a_hot_orphan_value_are_split_across_join_tasks(spark):
    from playlake.operators import quality

    with forced_skew_handling(spark):
        found = quality.check_foreign_keys(_plays_of_a_lost_track(spark), ["play_events"])
        assert found.count() == 2500
        found.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(found)


def test_references_need_their_parent_tables(spark):
    from playlake.operators import quality

    db = _plays_of_a_lost_track(spark)
    with pytest.raises(ValueError, match="play_events.track_id"):
        quality.check_foreign_keys({k: db[k] for k in ("users", "play_events")}, ["play_events"])


def test_influence_sends_no_table_through_the_driver(spark, monkeypatch):
    from playlake.operators import influence

    from .helpers import table, user

    plans, store = [], influence.cut_lineage
    monkeypatch.setattr(influence, "cut_lineage", lambda df, label: (plans.append(plan_text(df)), store(df, label))[1])
    follows = [{"follower_id": a, "followed_id": b} for a, b in ((1, 2), (2, 3), (3, 1), (4, 1))]
    influence.account_influence({"users": table(spark, "users", [user(i, 1) for i in range(1, 6)]),
                                 "follows": table(spark, "follows", follows)}, damping=0.1)
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
