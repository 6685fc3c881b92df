"""Merge accounts that one person registered more than once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import trim_space
from playlake.model import TABLES
from playlake.session import cut_lineage

OWNED = ("albums", "tracks", "playlists", "play_events", "likes")


@dataclass
class MergedAccounts:
    """``tables`` after the merge, and per merged account what it had (``report``)."""

    tables: dict[str, DataFrame]
    report: DataFrame


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``user_id`` and ``kept_id`` of accounts that share role and email with one of smaller id.
    White space around an email and its case make no difference; an empty one matches none."""
    named = users.select("id", "role_id", F.lower(trim_space("email")).alias("email")).where("email <> ''")
    first = named.groupBy("role_id", "email").agg(F.min("id").alias("kept_id"), F.max("id").alias("last_id")).where("kept_id < last_id")
    return named.join(first, ["role_id", "email"]).where("id > kept_id").select(F.col("id").alias("user_id"), "kept_id")


def _moved(rows: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """Rows that name the kept account, with the id that they named before in ``_old_<column>``."""
    kept = merged.select(F.col("user_id").alias(column), F.col("kept_id").alias("_kept"))
    return rows.join(kept, column, "left").withColumn(f"_old_{column}", F.col(column)).withColumn(
        column, F.coalesce("_kept", column)).drop("_kept")


def _without_new_repeats(rows: DataFrame, key: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Of rows whose keys became equal, those with the smallest old key: the kept account's, if
    it had any. Rows that shared a key before the merge stay as they were."""
    old = F.struct(*[F.col(f"_old_{c}" if f"_old_{c}" in rows.columns else c) for c in key]).alias("_old")
    clashes = rows.groupBy(*key).agg(F.min(old).alias("_first"), F.max(old).alias("_last")).where("_first < _last").select(*key, "_first")
    return rows.select("*", old).join(clashes, list(key), "left").where("_first IS NULL OR _old = _first").select(*columns)


def _with_own_names(playlists: DataFrame, room: int) -> DataFrame:
    """Add its id to the name of every moved playlist whose owner has another one of that name.
    Names stay within ``room`` bytes. A name made so may be taken too; then the next is tried."""
    moved = F.col("_old_user_id") != F.col("user_id")
    playlists = playlists.withColumn("_given", F.col("name"))
    attempt = 1
    while True:
        names = playlists.where("name <> ''").join(playlists.where(moved).select("user_id", "name").distinct(), ["user_id", "name"], "left_semi")
        place = F.struct(moved.alias("moved"), (F.col("name") != F.col("_given")).alias("renamed"), F.col("id"))
        taken = cut_lineage(names.groupBy("user_id", "name").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where(
            "_first < _last").select("user_id", "name", F.col("_first.id").alias("_first_id")), "taken-names")
        if taken.isEmpty():
            return playlists
        suffix = F.concat(F.lit(" ("), F.col("id").cast("string"), F.lit(")" if attempt == 1 else f"-{attempt})"))
        start = F.make_valid_utf8(F.substring(F.col("_given").cast("binary"), F.lit(1), F.lit(room) - F.length(suffix)).cast("string"))
        renamed = F.concat(F.regexp_replace(start, "�+$", ""), suffix)
        playlists = cut_lineage(playlists.join(taken, ["user_id", "name"], "left").withColumn(
            "name", F.when(moved & (F.col("id") != F.col("_first_id")), renamed).otherwise(F.col("name"))).select(*playlists.columns), "renamed-playlists")
        attempt += 1


def merge_duplicate_accounts(db: dict[str, DataFrame], now: Column) -> MergedAccounts:
    """Keep the smallest id of each group of equal accounts and move everything to it.

    Moved albums, tracks, playlists and plays get the stamp of an update. Likes and follows
    that would repeat a key go, and so do follows that would become self-follows. Faults that
    the tables had before stay, for the checks to report.
    """
    merged = cut_lineage(duplicate_accounts(db["users"]), "merged-accounts")
    tables = {"users": db["users"].join(merged.select(F.col("user_id").alias("id")), "id", "left_anti").select(*db["users"].columns)}
    for name in ("albums", "tracks", "playlists", "play_events"):
        rows = _moved(db[name], merged, "user_id")
        if name == "playlists":
            rows = _with_own_names(cut_lineage(rows, "moved-playlists"), TABLES[name].col("name").max_bytes)
        stamp = F.when(F.col("_old_user_id") != F.col("user_id"), now.cast("timestamp_ntz")).otherwise(F.col("updated_at"))
        tables[name] = rows.withColumn("updated_at", stamp).select(*db[name].columns)
    tables["likes"] = _without_new_repeats(_moved(db["likes"], merged, "user_id"), ("user_id", "track_id"), db["likes"].columns)
    follows = _moved(_moved(db["follows"], merged, "follower_id"), merged, "followed_id").where(
        "follower_id <> followed_id OR _old_follower_id = _old_followed_id")
    tables["follows"] = _without_new_repeats(follows, ("follower_id", "followed_id"), db["follows"].columns)

    named = {name: db[name].select("user_id") for name in OWNED} | {"follows": db["follows"].select(
        F.explode(F.array_distinct(F.array("follower_id", "followed_id"))).alias("user_id"))}
    counts = [rows.groupBy("user_id").agg(F.count("*").alias(name)) for name, rows in named.items()]
    report = reduce(lambda left, right: left.join(right, "user_id", "left"), counts, merged)
    return MergedAccounts(tables, report.select("user_id", "kept_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in named]))
