"""The music catalogue model: schemas, keys, foreign keys, checks and defaults.

Everything rule-driven in the library (readers, integrity checks, id and stamp
operators, cascading deletes) reads these specs, so the operators work on any
table described the same way. The music service is one set of specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOW = "now"  # marker for a default that takes the statement time

ADMIN_ROLE = 3
LISTENER_ROLE_NAME = "Listener"
ARTIST_ROLE_NAME = "Artist"


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_bytes: int | None = None  # declared text size in UTF-8 bytes
    max_digits: int | None = None  # declared number of decimal digits
    default: object = None  # literal or NOW; used only when the column is omitted


@dataclass(frozen=True)
class Check:
    rule: str  # e.g. "check:duration_seconds"
    column_names: tuple[str, ...]
    passes: object  # callable: () -> Column, true when the row passes; NULL passes


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    id_column: str | None = None  # filled from a counter when NULL on insert
    audited: bool = False  # created_at / updated_at maintained on write
    checks: tuple[Check, ...] = ()
    extra_columns: tuple[Col, ...] = field(default_factory=tuple)  # carried, not modelled

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if isinstance(c.dtype, T.StringType)]

    def schema(self, with_extra: bool = True) -> T.StructType:
        cols = list(self.columns) + (list(self.extra_columns) if with_extra else [])
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in cols])


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    on_delete: str  # "cascade", "set_null" or "block"
    parent_column: str = "id"


LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TS = T.TimestampNTZType()


def _id(name: str = "id") -> Col:
    return Col(name, LONG, max_digits=10)


def _audit() -> tuple[Col, Col]:
    return (Col("created_at", TS, default=NOW), Col("updated_at", TS, default=NOW))


def _deleted() -> Col:
    return Col("deleted_at", TS, nullable=True)


SEQ = Col("seq", LONG, nullable=True)

TABLES: dict[str, TableSpec] = {
    "roles": TableSpec(
        "roles",
        (_id(), Col("name", TEXT, max_bytes=50), *_audit()),
        primary_key=("id",),
        unique=(("name",),),
        id_column="id",
        audited=True,
    ),
    "genres": TableSpec(
        "genres",
        (_id(), Col("name", TEXT, max_bytes=50), *_audit()),
        primary_key=("id",),
        unique=(("name",),),
        id_column="id",
        audited=True,
    ),
    "users": TableSpec(
        "users",
        (
            _id(),
            Col("role_id", LONG, max_digits=10),
            Col("password_hash", TEXT, max_bytes=255),
            Col("display_name", TEXT, nullable=True, max_bytes=100),
            Col("email", TEXT, max_bytes=255),
            *_audit(),
            _deleted(),
        ),
        primary_key=("id",),
        unique=(("email",),),
        id_column="id",
        audited=True,
    ),
    "albums": TableSpec(
        "albums",
        (
            _id(),
            Col("user_id", LONG, max_digits=10),
            Col("title", TEXT, max_bytes=255),
            Col("release_date", TS),
            Col("cover_art_url", TEXT, nullable=True, max_bytes=255),
            *_audit(),
            _deleted(),
        ),
        primary_key=("id",),
        id_column="id",
        audited=True,
    ),
    "tracks": TableSpec(
        "tracks",
        (
            _id(),
            Col("user_id", LONG, max_digits=10),
            Col("album_id", LONG, nullable=True, max_digits=10),
            Col("genre_id", LONG, max_digits=10),
            Col("title", TEXT, max_bytes=255),
            Col("duration_seconds", LONG, max_digits=10),
            Col("explicit_flag", INT, max_digits=1, default=0),
            *_audit(),
            _deleted(),
        ),
        primary_key=("id",),
        id_column="id",
        audited=True,
        checks=(
            Check("check:duration_seconds", ("duration_seconds",),
                  lambda: F.col("duration_seconds") > 0),
            Check("check:explicit_flag", ("explicit_flag",),
                  lambda: F.col("explicit_flag").isin(0, 1)),
        ),
    ),
    "playlists": TableSpec(
        "playlists",
        (
            _id(),
            Col("user_id", LONG, max_digits=10),
            Col("name", TEXT, max_bytes=150),
            Col("is_private", INT, max_digits=1, default=1),
            Col("last_position", LONG, max_digits=10, default=0),
            *_audit(),
            _deleted(),
        ),
        primary_key=("id",),
        unique=(("user_id", "name"),),
        id_column="id",
        audited=True,
        checks=(
            Check("check:is_private", ("is_private",),
                  lambda: F.col("is_private").isin(0, 1)),
        ),
    ),
    "playlist_tracks": TableSpec(
        "playlist_tracks",
        (
            Col("playlist_id", LONG, max_digits=10),
            Col("track_id", LONG, max_digits=10),
            Col("position", LONG, max_digits=10),
            Col("added_at", TS, default=NOW),
            *_audit(),
        ),
        primary_key=("playlist_id", "track_id"),
        unique=(("playlist_id", "position"),),
        audited=True,
        checks=(
            Check("check:position", ("position",), lambda: F.col("position") >= 1),
        ),
        extra_columns=(SEQ,),
    ),
    "play_events": TableSpec(
        "play_events",
        (
            _id(),
            Col("user_id", LONG, max_digits=10),
            Col("track_id", LONG, max_digits=10),
            Col("played_at", TS, default=NOW),
            *_audit(),
        ),
        primary_key=("id",),
        id_column="id",
        audited=True,
        extra_columns=(SEQ,),
    ),
    "likes": TableSpec(
        "likes",
        (
            Col("user_id", LONG, max_digits=10),
            Col("track_id", LONG, max_digits=10),
            Col("liked_at", TS, default=NOW),
        ),
        primary_key=("user_id", "track_id"),
    ),
    "follows": TableSpec(
        "follows",
        (
            Col("follower_id", LONG, max_digits=10),
            Col("followed_id", LONG, max_digits=10),
            Col("created_at", TS, default=NOW),
        ),
        primary_key=("follower_id", "followed_id"),
        checks=(
            Check("check:self_follow", ("follower_id", "followed_id"),
                  lambda: F.col("follower_id") != F.col("followed_id")),
        ),
    ),
}

MODEL_TABLES: tuple[str, ...] = tuple(TABLES)

# The fourteen reference edges of the model and what a parent delete does to them.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("users", "role_id", "roles", "block"),
    ForeignKey("albums", "user_id", "users", "cascade"),
    ForeignKey("tracks", "user_id", "users", "cascade"),
    ForeignKey("tracks", "album_id", "albums", "set_null"),
    ForeignKey("tracks", "genre_id", "genres", "block"),
    ForeignKey("playlists", "user_id", "users", "cascade"),
    ForeignKey("playlist_tracks", "playlist_id", "playlists", "cascade"),
    ForeignKey("playlist_tracks", "track_id", "tracks", "cascade"),
    ForeignKey("play_events", "user_id", "users", "cascade"),
    ForeignKey("play_events", "track_id", "tracks", "cascade"),
    ForeignKey("likes", "user_id", "users", "cascade"),
    ForeignKey("likes", "track_id", "tracks", "cascade"),
    ForeignKey("follows", "follower_id", "users", "cascade"),
    ForeignKey("follows", "followed_id", "users", "cascade"),
)

# Parent-first order: every table comes after the tables it references.
PARENT_FIRST: tuple[str, ...] = (
    "roles", "genres", "users", "albums", "tracks", "playlists",
    "playlist_tracks", "play_events", "likes", "follows",
)

# Extra input tables of the service: listening-stats requests and the change log.
REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", LONG, True),
    T.StructField("user_id", LONG, True),
    T.StructField("start_at", TS, True),
    T.StructField("end_at", TS, True),
])

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", LONG, True),
    T.StructField("actor_id", LONG, True),
    T.StructField("table_name", TEXT, True),
    T.StructField("op", TEXT, True),
    T.StructField("old_owner_id", LONG, True),
    T.StructField("new_owner_id", LONG, True),
    T.StructField("requested_at", TS, True),
])


def edges_into(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def edges_from(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def required_columns(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.columns if not c.nullable]


def row_key(spec: TableSpec) -> Column:
    """The primary key as text: decimal parts joined by ':', a NULL part written NULL."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in spec.primary_key]
    return parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)
