"""Per-user listening statistics over inclusive time ranges.

A request table (request_id, user_id, start_at, end_at) is validated in one plan,
then joined to the play history on user_id with the range as a residual
condition: every request is answered by the same distributed join, whether there
are ten requests or one per user for a year-end summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import labelled_line, plain_number
from playlake.functions.time import as_timestamp, days_before, iso_date
from playlake.model import ARTIST_ROLE_NAME, LISTENER_ROLE_NAME
from playlake.session import cut_lineage

ERR_NULL_DATES = -20009
ERR_BAD_USER_ID = -20001
ERR_USER_ID_TOO_HIGH = -20002
ERR_ROLE_NOT_ALLOWED = -20013
ERR_START_AFTER_END = -20012

MEASURES = ("total_plays", "unique_tracks", "total_seconds", "total_minutes")


class ListeningStatsError(ValueError):
    """A listening-stats request failed a check; ``code`` is the model's error code."""

    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


ERROR_MESSAGES = {
    ERR_NULL_DATES: "start and end must both be given",
    ERR_BAD_USER_ID: "user id must be a positive number",
    ERR_USER_ID_TOO_HIGH: "user id is above the number of users",
    ERR_ROLE_NOT_ALLOWED: "statistics are kept for listeners and artists only",
    ERR_START_AFTER_END: "start is after end",
}


def check_stats_requests(db: dict[str, DataFrame], requests: DataFrame, dense_ids: bool = True) -> DataFrame:
    """Status and error code per request; the first failing check wins.

    With ``dense_ids`` the model's check that a user id may not exceed the number
    of users applies; tables whose ids have gaps can switch it off.
    """
    users = db["users"].select(F.col("id").alias("user_id"), F.col("role_id"))
    roles = db["roles"].select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
    subject = users.join(roles, "role_id").select("user_id", "role_name")
    r = requests.join(subject, "user_id", "left")
    user_count = db["users"].select(F.count(F.lit(1))).scalar()

    uid = F.col("user_id")
    code = F.when(F.col("start_at").isNull() | F.col("end_at").isNull(), F.lit(ERR_NULL_DATES)).when(
        uid.isNull() | (uid <= 0), F.lit(ERR_BAD_USER_ID)
    )
    if dense_ids:
        code = code.when(uid > user_count, F.lit(ERR_USER_ID_TOO_HIGH))
    code = (
        code.when(F.col("role_name").isNull(), F.lit(None))
        .when(~F.col("role_name").isin(LISTENER_ROLE_NAME, ARTIST_ROLE_NAME), F.lit(ERR_ROLE_NOT_ALLOWED))
        .when(F.col("start_at") > F.col("end_at"), F.lit(ERR_START_AFTER_END))
    )
    failed = code.isNotNull()
    no_user = F.col("role_name").isNull()
    return r.select(
        "request_id",
        F.when(failed, F.lit("error")).when(no_user, F.lit("no_data")).otherwise(F.lit("ok")).alias("status"),
        code.cast("int").alias("error_code"),
        "user_id",
        "start_at",
        "end_at",
    )


def _minutes(seconds: Column) -> Column:
    return F.round(seconds.cast("decimal(38,0)") / F.lit(60), 2)


def history_span(ranges: DataFrame) -> tuple[Column, Column]:
    """The earliest start and the latest end over all range rows, as literals.

    One small aggregate over the ranges; the literals let the history be cut to
    that span by a filter that reaches the Parquet scan, so row groups (and date
    folders of the clustered layout) outside every range are never read. With no
    usable range both bounds are NULL and the cut keeps nothing.
    """
    # As text: a Python datetime can't hold years after 9999.
    bounds = ranges.agg(F.min("start_at").cast("string"), F.max("end_at").cast("string")).first()
    return tuple(F.lit(bound).cast("timestamp_ntz") for bound in bounds)


def plays_in_ranges(plays: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Every play paired with every range row (key, user_id, start_at, end_at) of
    its user whose inclusive range holds its time; the play's columns plus ``key``.

    The history is first cut to the span of all ranges, then equi-joined on the
    user with the range as a residual condition. A user holding a large share of
    the history makes a large join partition on the play side, which adaptive
    execution splits while copying that user's few ranges to each piece.
    """
    lo, hi = history_span(ranges)
    within = plays.where(F.col("played_at").between(lo, hi))
    if "play_date" in plays.columns:
        within = within.where(F.col("play_date").between(F.to_date(lo), F.to_date(hi)))
    r = ranges.select(
        key, F.col("user_id").alias("_ruid"), F.col("start_at").alias("_start"), F.col("end_at").alias("_end")
    )
    cond = (within["user_id"] == r["_ruid"]) & within["played_at"].between(r["_start"], r["_end"])
    return within.join(r, cond).drop("_ruid", "_start", "_end")


def totals_for_ranges(db: dict[str, DataFrame], ranges: DataFrame, key: str) -> DataFrame:
    """Totals per range row (key, user_id, start_at, end_at) over plays of known tracks.

    Plays are matched by plays_in_ranges; counts per (range, track) are taken before
    the tracks join, so the catalogue is joined once per distinct track of a range,
    not once per play.
    """
    matched = plays_in_ranges(db["play_events"], ranges, key)
    per_track = matched.groupBy(key, "track_id").agg(F.count(F.lit(1)).alias("n"))
    tracks = db["tracks"].select(F.col("id").alias("track_id"), "duration_seconds")
    return (
        per_track.join(tracks, "track_id")
        .groupBy(key)
        .agg(
            F.sum("n").alias("total_plays"),
            F.count(F.lit(1)).alias("unique_tracks"),
            F.sum(F.col("n") * F.col("duration_seconds")).alias("total_seconds"),
        )
    )


def listening_history_batch(db: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Every request answered with its user's plays in its inclusive range, as
    stored: the batch form of the history lookup. Requests are not checked; one
    with a missing user or bound matches nothing, and a request whose ranges
    overlap another's shares those plays with it."""
    plays = db["play_events"]
    cols = [c for c in plays.columns if c != "play_date"]
    return plays_in_ranges(plays, requests, "request_id").select("request_id", *cols)


def _with_zero_measures(df: DataFrame, present: Column) -> list[Column]:
    secs = F.coalesce(F.col("total_seconds"), F.lit(0)).cast("bigint")
    return [
        F.when(present, F.coalesce(F.col("total_plays"), F.lit(0))).cast("bigint").alias("total_plays"),
        F.when(present, F.coalesce(F.col("unique_tracks"), F.lit(0))).cast("bigint").alias("unique_tracks"),
        F.when(present, secs).alias("total_seconds"),
        F.when(present, _minutes(secs)).cast("double").alias("total_minutes"),
    ]


def listening_stats_batch(db: dict[str, DataFrame], requests: DataFrame, dense_ids: bool = True) -> DataFrame:
    """Validate every request, then total the ok ones; others get NULL measures.

    The checked requests are stored first. They are then read, not checked again, by
    the history span, the range join and the result, and the range join shuffles them
    plainly, so adaptive execution can split a user with most plays."""
    return _totalled(db, cut_lineage(check_stats_requests(db, requests, dense_ids=dense_ids), "checked-requests"))


def _totalled(db: dict[str, DataFrame], checked: DataFrame) -> DataFrame:
    ok = checked.where(F.col("status") == "ok")
    totals = totals_for_ranges(db, ok, "request_id")
    out = checked.join(totals, "request_id", "left")
    return out.select(
        "request_id", "status", "error_code", *_with_zero_measures(out, F.col("status") == "ok")
    )


def listening_stats(db: dict[str, DataFrame], requests_of_one: DataFrame, dense_ids: bool = True) -> DataFrame:
    """One user's totals; raises ListeningStatsError with the model's code when the
    arguments fail a check. A user that does not exist gives no row."""
    checked = cut_lineage(check_stats_requests(db, requests_of_one, dense_ids=dense_ids), "checked-requests")
    verdict = checked.select("status", "error_code").first()
    if verdict is not None and verdict["status"] == "error":
        code = int(verdict["error_code"])
        raise ListeningStatsError(code, ERROR_MESSAGES.get(code, "bad request"))
    return _totalled(db, checked.where(F.col("status") == "ok")).select(*MEASURES)


def listening_report(stats: DataFrame) -> DataFrame:
    """The printable text per request: eight lines for ok, one line for no_data,
    nothing for errors. ``stats`` is listening_stats_batch joined with its requests."""
    ok = F.concat_ws(
        "\n",
        F.lit("===== Listening stats ====="),
        labelled_line("User ID", F.col("user_id")),
        labelled_line("From", iso_date(F.col("start_at"))),
        labelled_line("To", iso_date(F.col("end_at"))),
        labelled_line("Total plays", F.col("total_plays")),
        labelled_line("Unique tracks", F.col("unique_tracks")),
        labelled_line("Total seconds", F.col("total_seconds")),
        labelled_line("Total minutes", plain_number(_minutes(F.col("total_seconds")))),
    )
    none = F.concat(
        F.lit("No listening data found for user "),
        F.coalesce(F.col("user_id").cast("string"), F.lit("")),
        F.lit(" in this period."),
    )
    return stats.where(F.col("status").isin("ok", "no_data")).select(
        "request_id", F.when(F.col("status") == "ok", ok).otherwise(none).alias("report")
    )


def listening_report_for(db: dict[str, DataFrame], requests: DataFrame, dense_ids: bool = True) -> DataFrame:
    stats = listening_stats_batch(db, requests, dense_ids=dense_ids)
    return listening_report(stats.join(requests.select("request_id", "user_id", "start_at", "end_at"), "request_id"))


def trailing_listening_stats(db: dict[str, DataFrame], now: Column, days: int = 365) -> DataFrame:
    """Totals of every listener and artist over the n days up to now, both ends
    included, with no request checks: a yearly summary for everyone.

    All subjects share one range, so the range is a plain filter that reaches the
    Parquet scan, and the history is aggregated per (user, track) before the
    catalogue join instead of being range-joined per user.
    """
    roles = db["roles"].where(F.col("name").isin(LISTENER_ROLE_NAME, ARTIST_ROLE_NAME)).select(
        F.col("id").alias("role_id")
    )
    subjects = db["users"].join(roles, "role_id", "left_semi").select(F.col("id").alias("user_id"))
    start = days_before(now, days)
    plays = db["play_events"].where(F.col("played_at").between(start, now))
    if "play_date" in plays.columns:
        plays = plays.where(F.col("play_date").between(F.to_date(start), F.to_date(now)))
    per_track = plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"))
    tracks = db["tracks"].select(F.col("id").alias("track_id"), "duration_seconds")
    totals = (
        per_track.join(tracks, "track_id")
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("total_plays"),
            F.count(F.lit(1)).alias("unique_tracks"),
            F.sum(F.col("n") * F.col("duration_seconds")).alias("total_seconds"),
        )
    )
    out = subjects.join(totals, "user_id", "left")
    return out.select("user_id", *_with_zero_measures(out, F.lit(True)))
