"""Role-based verdicts on requested changes.

A change log ``(change_id, actor_id, table_name, op, old_owner_id, new_owner_id)``
is labelled in one pass: the actor's role comes from one join with users, and
each guarded table's rule is a chain of ``when`` expressions. Deletes are never
guarded, and tables without a guard pass everything. This classifies requests;
it does not secure the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.model import ADMIN_ROLE

LISTENER, ARTIST, ADMIN = 1, 2, ADMIN_ROLE

# Error codes of the guards, per table: (listener refused, artist on another's row).
ERR_ALBUM_LISTENER, ERR_ALBUM_NOT_OWNER = -20020, -20025
ERR_TRACK_LISTENER, ERR_TRACK_NOT_OWNER = -20021, -20026
ERR_USERS_NOT_ADMIN = -20023
ERR_PLAYLIST_ARTIST = -20027
ERR_GENRES_NOT_ADMIN = -20028

GUARDED_TABLES = ("albums", "tracks", "users", "playlists", "genres")


def resolve_roles(changes: DataFrame, users: DataFrame, fallback_role: int | None = ADMIN) -> DataFrame:
    """Adds role_id and role_defaulted. An actor that is NULL or matches no user gets
    the fallback role (an admin by default); with fallback None the role stays NULL."""
    actors = users.select(F.col("id").alias("actor_id"), F.col("role_id").alias("_role"),
                          F.lit(True).alias("_found"))
    joined = changes.join(actors, "actor_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    fallback = F.lit(fallback_role).cast("bigint")
    return joined.withColumns({
        "role_id": F.when(found, F.col("_role")).otherwise(fallback).cast("bigint"),
        "role_defaulted": ~found,
    }).drop("_role", "_found")


def _guarded_write() -> Column:
    return F.col("op").isin("insert", "update")


def _owner_tested() -> Column:
    return F.when(F.col("op") == "insert", F.col("new_owner_id")).otherwise(F.col("old_owner_id"))


def _owner_differs() -> Column:
    # A NULL owner does not differ, so it passes.
    return F.coalesce(_owner_tested() != F.col("actor_id"), F.lit(False))


def _ownership_rule(listener_code: int, owner_code: int) -> Column:
    role = F.col("role_id")
    return (
        F.when(_guarded_write() & (role == LISTENER), F.lit(listener_code))
        .when(_guarded_write() & (role == ARTIST) & _owner_differs(), F.lit(owner_code))
    )


def album_rule() -> Column:
    return _ownership_rule(ERR_ALBUM_LISTENER, ERR_ALBUM_NOT_OWNER)


def track_rule() -> Column:
    return _ownership_rule(ERR_TRACK_LISTENER, ERR_TRACK_NOT_OWNER)


def users_rule() -> Column:
    return F.when(_guarded_write() & F.coalesce(F.col("role_id") != ADMIN, F.lit(False)),
                  F.lit(ERR_USERS_NOT_ADMIN))


def playlist_rule() -> Column:
    return F.when(_guarded_write() & (F.col("role_id") == ARTIST), F.lit(ERR_PLAYLIST_ARTIST))


def genres_rule() -> Column:
    return F.when(_guarded_write() & F.coalesce(F.col("role_id") != ADMIN, F.lit(False)),
                  F.lit(ERR_GENRES_NOT_ADMIN))


RULES = {
    "albums": album_rule,
    "tracks": track_rule,
    "users": users_rule,
    "playlists": playlist_rule,
    "genres": genres_rule,
}


def error_code() -> Column:
    """The guard's code for a resolved change row, by its table name (exact text)."""
    expr = None
    for table, rule in RULES.items():
        cond = F.col("table_name") == F.lit(table)
        expr = F.when(cond, rule()) if expr is None else expr.when(cond, rule())
    return expr.cast("int")


def _verdict(resolved: DataFrame, code: Column) -> DataFrame:
    unknown = F.col("role_id").isNull()
    return resolved.withColumns({
        "error_code": F.when(unknown, F.lit(None).cast("int")).otherwise(code).cast("int"),
        "allowed": F.when(unknown, F.lit(False)).otherwise(code.isNull()),
    })


def authorize_table(changes: DataFrame, users: DataFrame, table: str,
                    fallback_role: int | None = ADMIN) -> DataFrame:
    """Verdicts for the change rows of one guarded table."""
    resolved = resolve_roles(changes.where(F.col("table_name") == F.lit(table)), users, fallback_role)
    out = _verdict(resolved, RULES[table]().cast("int"))
    return out.select("change_id", "role_id", "allowed", "error_code")


def authorize_changes(changes: DataFrame, users: DataFrame, fallback_role: int | None = ADMIN) -> DataFrame:
    """Every change labelled allowed or refused with its code, across all tables."""
    resolved = resolve_roles(changes, users, fallback_role)
    out = _verdict(resolved, error_code())
    return out.select("change_id", "table_name", "op", "role_id", "role_defaulted", "allowed", "error_code")


def resolve_roles_at(changes: DataFrame, history: DataFrame, fallback_role: int | None = ADMIN) -> DataFrame:
    """As ``resolve_roles``, by the role that the actor held at ``requested_at``.

    ``history`` has ``user_id``, ``role_id`` and ``since``, the time from which the user held
    the role, NULL for the first one. Each role ends where the next begins, so a request
    meets exactly one of its actor's roles, and the join needs only the actor as its key. Of
    roles with the same beginning the greatest counts; a request without a time is judged by
    the last role."""
    later = Window.partitionBy("actor_id").orderBy(F.asc_nulls_first("_since"), "_role")
    spans = history.select(F.col("user_id").alias("actor_id"), F.col("role_id").alias("_role"), F.col("since").alias("_since")).distinct()
    spans = spans.withColumns({"_until": F.lead("_since").over(later), "_last": F.lead(F.lit(1)).over(later).isNull()})
    c, s = changes.alias("c"), spans.alias("s")
    begun = F.col("s._since").isNull() | (F.col("c.requested_at") >= F.col("s._since"))
    held = F.when(F.col("c.requested_at").isNull(), F.col("s._last")).otherwise(
        begun & (F.col("s._last") | (F.col("c.requested_at") < F.col("s._until"))))
    joined = c.join(s, (F.col("c.actor_id") == F.col("s.actor_id")) & held, "left")
    found = F.col("s.actor_id").isNotNull()
    role = F.when(found, F.col("s._role")).otherwise(F.lit(fallback_role)).cast("bigint")
    return joined.select("c.*", role.alias("role_id"), (~found).alias("role_defaulted"))


def audit_changes(changes: DataFrame, history: DataFrame, users: DataFrame) -> DataFrame:
    """Every change judged by the role its actor held when asking, and beside it
    ``current_allowed``, the verdict by the role stored now."""
    now = _verdict(resolve_roles(changes, users), error_code()).withColumnRenamed("allowed", "current_allowed")
    then = _verdict(resolve_roles_at(now.drop("role_id", "role_defaulted", "error_code"), history), error_code())
    return then.select("change_id", "role_id", "role_defaulted", "allowed", "error_code", "current_allowed")


def change_verdict_summary(verdicts: DataFrame) -> DataFrame:
    """Counts of changes per table, operation, role and verdict (NULLs group together)."""
    return verdicts.groupBy("table_name", "op", "role_id", "allowed", "error_code").agg(
        F.count(F.lit(1)).alias("changes")
    )
