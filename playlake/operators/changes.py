"""Table changes as set-based statements over batches.

A statement (insert, update or delete) takes the tables as they stood before it
and returns new DataFrames plus a violations table; nothing is mutated. Column
defaults, id counters, audit stamps, playlist numbering and delete propagation
are applied to the whole batch at once. ``mode="strict"`` publishes nothing
when any violation exists; ``mode="quarantine"`` sets violating rows aside.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.model import NOW, PARENT_FIRST, TABLES, TableSpec, edges_from, edges_into, row_key
from playlake.operators import quality
from playlake.operators.ordinals import ordinal_within
from playlake.session import cut_lineage

STRICT, QUARANTINE = "strict", "quarantine"


@dataclass
class StatementResult:
    """New table DataFrames, the violations, and rows set aside in quarantine mode.
    ``submitted`` is an insert's whole batch as numbered, with the columns it carried."""

    tables: dict[str, DataFrame]
    violations: DataFrame
    set_aside: dict[str, DataFrame] = field(default_factory=dict)
    counters: dict[str, Column] = field(default_factory=dict)
    failed: bool = False  # a strict statement with violations: nothing may be published
    submitted: DataFrame | None = None


# ---------------------------------------------------------------- defaults, ids, stamps


def apply_defaults(batch: DataFrame, spec: TableSpec, now: Column) -> DataFrame:
    """Fill omitted columns with their declared defaults (NULL where none is
    declared). An explicit NULL is kept for the checks to report."""
    present = set(batch.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default is NOW:
            cols.append(now.cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    extra = [x for x in batch.columns if x not in spec.column_names]
    return batch.select(*cols, *extra)


def assign_ids(batch: DataFrame, last_id: Column | int, id_col: str = "id", order_col: str = "seq") -> DataFrame:
    """Rows with a NULL id get last_id + 1, + 2, ... in ascending arrival order.
    Explicit ids stay, even if they collide, and do not move the counter."""
    last = last_id if isinstance(last_id, Column) else F.lit(last_id)
    missing = batch.where(F.col(id_col).isNull())
    given = batch.where(F.col(id_col).isNotNull())
    numbered = ordinal_within(missing, order_col, name="_ordinal").withColumn(
        id_col, (last.cast("bigint") + F.col("_ordinal")).cast("bigint")
    ).drop("_ordinal")
    return given.unionByName(numbered.select(*batch.columns))


def next_counter(batch: DataFrame, last_id: Column | int, id_col: str = "id") -> Column:
    """The counter after assign_ids: last_id plus the number of NULL-id rows."""
    last = last_id if isinstance(last_id, Column) else F.lit(last_id)
    missing = batch.where(F.col(id_col).isNull()).select(F.count(F.lit(1))).scalar()
    return (last.cast("bigint") + missing).cast("bigint")


def stamp_inserts(batch: DataFrame, now: Column) -> DataFrame:
    """Both audit columns become the statement time, whatever was supplied."""
    return batch.withColumns({"created_at": now.cast("timestamp_ntz"), "updated_at": now.cast("timestamp_ntz")})


def stamp_updates(old: DataFrame, new: DataFrame, key: Iterable[str], now: Column) -> DataFrame:
    """New images keep the stored created_at and get updated_at = now, also when
    nothing changed."""
    key = list(key)
    stored = old.select(*key, F.col("created_at").alias("_stored_created_at"))
    return (
        new.join(stored, key, "left")
        .withColumn("created_at", F.coalesce(F.col("_stored_created_at"), F.col("created_at")))
        .withColumn("updated_at", now.cast("timestamp_ntz"))
        .select(*new.columns)
    )


# ---------------------------------------------------------------- playlist numbering


def assign_positions(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Entries without a position get last_position + 1, + 2, ... per playlist in
    ascending seq. Explicit positions stay; entries of unknown playlists keep NULL."""
    counters = playlists.select(F.col("id").alias("playlist_id"), F.col("last_position").alias("_last"))
    pending = entries.where(F.col("position").isNull())
    placed = entries.where(F.col("position").isNotNull())
    known = pending.join(counters, "playlist_id", "inner")
    numbered = ordinal_within(known, "seq", ["playlist_id"], name="_ordinal").withColumn(
        "position", (F.col("_last") + F.col("_ordinal")).cast("bigint")
    )
    orphans = pending.join(counters, "playlist_id", "left_anti")
    cols = entries.columns
    return placed.unionByName(numbered.select(*cols)).unionByName(orphans.select(*cols))


def advance_counters(playlists: DataFrame, entries: DataFrame, now: Column) -> DataFrame:
    """last_position moves past the automatically numbered entries (NULL position,
    copies counted) and those playlists are stamped; the others are unchanged."""
    k = entries.where(F.col("position").isNull()).groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_k"))
    joined = playlists.join(k.withColumnRenamed("playlist_id", "id"), "id", "left")
    moved = F.coalesce(F.col("_k"), F.lit(0)) > 0
    return joined.withColumns({
        "last_position": F.when(moved, F.col("last_position") + F.col("_k")).otherwise(F.col("last_position")),
        "updated_at": F.when(moved, now.cast("timestamp_ntz")).otherwise(F.col("updated_at")),
    }).select(*playlists.columns)


def append_playlist_entries(db: dict[str, DataFrame], now: Column, mode: str = STRICT) -> StatementResult:
    """Insert the pending entries (NULL position) as one statement: number them,
    stamp them, check them against the stored entries and each other, and either
    publish them with the advanced counters or reject the batch."""
    entries = db["playlist_tracks"]
    stored = entries.where(F.col("position").isNotNull())
    pending = entries.where(F.col("position").isNull())
    numbered = cut_lineage(stamp_inserts(assign_positions(pending, db["playlists"]), now))
    spec = TABLES["playlist_tracks"]
    violations = _batch_violations(numbered, spec, stored, db, rules=("primary_key", "unique", "fk", "values"))
    playlists = advance_counters(db["playlists"], pending, now)
    return _finish(db, "playlist_tracks", stored, numbered, violations, mode,
                   extra_tables={"playlists": playlists})


# ---------------------------------------------------------------- checks and publishing


def _batch_violations(batch: DataFrame, spec: TableSpec, stored: DataFrame | None,
                      db: dict[str, DataFrame], rules: Iterable[str] = ("row", "primary_key", "unique", "fk"),
                      now: Column | None = None) -> DataFrame:
    rules = set(rules)
    parts = []
    spark = batch.sparkSession
    if "row" in rules:
        parts.append(quality.check_row_rules({spec.name: batch}, [spec.name]))
    if "values" in rules and "row" not in rules:
        parts.append(quality.check_values({spec.name: batch}, [spec.name]))
    if "primary_key" in rules:
        parts.append(quality.primary_key_violations(batch, spec, stored))
    if "unique" in rules and spec.unique:
        parts.append(quality.unique_violations(batch, spec, stored))
    if "fk" in rules:
        parents = {k: v for k, v in db.items() if k != spec.name}
        if stored is not None:
            parents[spec.name] = stored.unionByName(batch)
        parts.append(quality.check_foreign_keys({spec.name: batch}, [spec.name], parents))
    if now is not None and spec.name == "play_events":
        parts.append(quality.future_play_violations(batch, now))
    if not parts:
        return spark.createDataFrame([], quality.VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _finish(db: dict[str, DataFrame], table: str, stored: DataFrame, batch: DataFrame, violations: DataFrame,
            mode: str, extra_tables: dict[str, DataFrame] | None = None) -> StatementResult:
    """Strict: the statement fails as a whole on any violation. Quarantine: rows
    whose key appears in a violation are set aside, with every batch row sharing it and
    the ``broken_rules`` of that key."""
    spec = TABLES[table]
    extra_tables = dict(extra_tables or {})
    violations = cut_lineage(violations, "violations")
    if mode == QUARANTINE:
        bad_keys = violations.where(F.col("table_name") == table).groupBy(F.col("row_key").alias("_row_key")).agg(
            F.sort_array(F.collect_set("rule")).alias("broken_rules"))
        keyed = batch.withColumn("_row_key", row_key(spec))
        aside = keyed.join(bad_keys, "_row_key").drop("_row_key")
        kept = keyed.join(bad_keys, "_row_key", "left_anti").drop("_row_key")
        return StatementResult({table: stored.unionByName(kept), **extra_tables}, violations, {table: aside})
    if mode != STRICT:
        raise ValueError(f"mode must be {STRICT!r} or {QUARANTINE!r}")
    if violations.isEmpty():
        return StatementResult({table: stored.unionByName(batch), **extra_tables}, violations)
    unchanged = {name: db[name] for name in extra_tables}
    return StatementResult({table: stored, **unchanged}, violations, {table: batch}, failed=True)


# ---------------------------------------------------------------- insert and update statements


def insert_rows(db: dict[str, DataFrame], table: str, batch: DataFrame, now: Column,
                last_id: Column | int | None = None, mode: str = STRICT,
                check_roles: bool = True) -> StatementResult:
    """INSERT of a batch (any of the table's columns, plus ``seq`` and optionally
    ``actor_id``) into a model table: defaults, role verdicts, ids, stamps,
    playlist numbering and counters, then every check against the stored table.

    Without ``last_id``, ids continue from the table's row in ``id_counters``, if ``db``
    has it, or from the highest stored id. The new tables hold the advanced counter, so
    the id of a row that is deleted later is never given again."""
    spec = TABLES[table]
    stored = db[table]
    work = apply_defaults(batch, spec, now)
    counters: dict[str, Column] = {}
    parts = []
    judged = check_roles and "actor_id" in batch.columns
    if judged and "users" not in db:
        raise ValueError("role verdicts need the users table")
    if spec.id_column:
        if last_id is None:
            last_id = _last_id(db, table, spec.id_column)
        counters[table] = next_counter(work, last_id, spec.id_column)
        work = assign_ids(work, last_id, spec.id_column)
    if spec.audited:
        work = stamp_inserts(work, now)
    extra: dict[str, DataFrame] = {}
    if table == "playlist_tracks":
        extra["playlists"] = advance_counters(db["playlists"], work.where(F.col("position").isNull()), now)
        work = assign_positions(work.withColumn("_numbered", F.col("position").isNull()), db["playlists"])
    keep = stored.columns
    # Verdicts come after the ids: a refused row is known by the key it would have had.
    submitted = cut_lineage(work.select(*[
        F.col(c) if c in work.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in keep
    ], *[c for c in work.columns if c not in keep]))
    if judged:
        parts.append(_verdict_violations(submitted, table, "insert", db["users"], spec))
        if table == "playlist_tracks":
            # Numbering updates the playlist, so the playlist guard applies to it.
            parts.append(_verdict_violations(submitted.where("_numbered"), "playlists", "update", db["users"], spec,
                                             owner_col=None))
    work = submitted.select(*keep)
    parts.append(_batch_violations(work, spec, stored, db, now=now if table == "play_events" else None))
    violations = parts[0]
    for p in parts[1:]:
        violations = violations.unionByName(p)
    result = _finish(db, table, stored, work, violations.distinct(), mode, extra)
    result.submitted = submitted
    if not result.failed and counters:
        result.counters = counters
        advanced = stored.sparkSession.range(1).select(F.lit(table).alias("table_name"), counters[table].alias("last_id"))
        others = db["id_counters"].where(F.col("table_name") != table) if "id_counters" in db else advanced.limit(0)
        result.tables["id_counters"] = others.select("table_name", "last_id").unionByName(advanced)
    return result


def _last_id(db: dict[str, DataFrame], table: str, id_column: str) -> int:
    """The last id given in a table: its stored counter, or the highest id if none is stored."""
    if "id_counters" in db:
        stored = db["id_counters"].where(F.col("table_name") == table).agg(F.max("last_id")).first()[0]
        if stored is not None:
            return stored
    return db[table].agg(F.max(id_column)).first()[0] or 0


def _verdict_violations(batch: DataFrame, table: str, op: str, users: DataFrame, spec: TableSpec,
                        owner_col: str | None = "user_id") -> DataFrame:
    from playlake.operators import policy

    if table not in policy.RULES:
        return batch.sparkSession.createDataFrame([], quality.VIOLATION_SCHEMA)
    owner = F.col(owner_col) if owner_col and owner_col in batch.columns else F.lit(None).cast("bigint")
    changes = batch.select(
        row_key(spec).alias("row_key"),
        F.col("actor_id").cast("bigint").alias("actor_id"),
        F.lit(table).alias("table_name"),
        F.lit(op).alias("op"),
        (owner if op == "update" else F.lit(None).cast("bigint")).alias("old_owner_id"),
        (owner if op == "insert" else F.lit(None).cast("bigint")).alias("new_owner_id"),
    )
    resolved = policy.resolve_roles(changes, users)
    coded = resolved.withColumn("_code", policy.RULES[table]())
    return coded.where(F.col("_code").isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        F.concat(F.lit("verdict:"), F.col("_code").cast("string")).alias("rule"),
        "row_key",
    )


#: Rounds in which single rows get their old image back before all changed rows do.
SETTLING_ROUNDS = 8


def _image(staged: DataFrame, columns: list[str]) -> DataFrame:
    """The table as it stands: new values, and old ones where a row was reverted."""
    return staged.select(*[F.when(F.col("_reverted"), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def _settled(staged: DataFrame, db: dict[str, DataFrame], spec: TableSpec, assigned: set[str]) -> DataFrame:
    """Revert changed rows until references hold and keys are unique.

    A reverted row gives up its new key, which others may refer to, and takes back its old
    one, which another row may have taken. So both are tested again after every round. Long
    chains of such rows end after ``SETTLING_ROUNDS`` with all changed rows reverted; the
    old keys fit together."""
    columns = [c for c in staged.columns if f"_old_{c}" in staged.columns]
    edges = [fk for fk in edges_into(spec.name) if fk.parent_column in assigned and fk.child in db]
    keys = [(rule, cols) for rule, cols in quality.keys_of(spec) if assigned & set(cols)]
    if not edges and not keys:
        return staged
    used = {}
    for fk in edges:
        values = db[fk.child].select(F.col(fk.column).alias("_value")).where("_value IS NOT NULL")
        used[fk.parent_column] = used[fk.parent_column].union(values) if fk.parent_column in used else values
    # Only keys that the statement moves away can be missed.
    used = {key: cut_lineage(values.join(staged.where("_hit").select(F.col(f"_old_{key}").alias("_value")), "_value", "left_semi").distinct(),
                             "keys-in-use") for key, values in used.items()}
    for _ in range(SETTLING_ROUNDS):
        staged = cut_lineage(staged, "settling")
        now = _image(staged, columns)
        marked = staged.withColumn("_again", F.lit(False))
        for key, values in used.items():
            missed = values.join(now.select(F.col(key).alias("_value")), "_value", "left_anti").select(F.col("_value").alias("_missed"))
            marked = marked.join(missed, F.col(f"_old_{key}") == F.col("_missed"), "left").withColumn(
                "_again", F.col("_again") | F.col("_missed").isNotNull()).drop("_missed")
        if keys:
            repeated = quality.repeated_keys({spec.name: now}, {spec.name: [rule for rule, _ in keys]})
            marked, clashes = quality.with_repeats(marked, spec, repeated, [rule for rule, _ in keys])
            marked = marked.withColumn("_again", reduce(Column.__or__, [clash for _, clash in clashes], F.col("_again")))
        marked = cut_lineage(marked.withColumn("_again", F.col("_again") & F.col("_hit") & ~F.col("_reverted")), "settling")
        if marked.where("_again").isEmpty():
            return staged
        staged = marked.select(*[F.col("_reverted") | F.col("_again") if c == "_reverted" else F.col(c) for c in staged.columns]).toDF(*staged.columns)
    return staged.withColumn("_reverted", F.col("_hit"))


def update_rows(db: dict[str, DataFrame], table: str, where: Column, values: dict[str, Column], now: Column,
                mode: str = STRICT, actor_id: int | None = None) -> StatementResult:
    """UPDATE table SET values WHERE where. Every SET expression sees the old row.
    Changed rows keep created_at and get updated_at = now; they are checked, and
    children left pointing at a changed key are reported as orphans. In quarantine
    mode a changed row with a violation keeps its old image, as does every row that must
    for all references to hold and no key to clash."""
    spec = TABLES[table]
    old = db[table]
    sets = {c: values[c].cast(old.schema[c].dataType) for c in values}
    if spec.audited:
        sets["updated_at"] = now.cast("timestamp_ntz")
        sets.pop("created_at", None)
    hit = F.coalesce(where, F.lit(False))
    # One projection: new values, the old image and the hit flag all read the old row.
    staged = old.select(
        *[F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in old.columns],
        *[F.col(c).alias(f"_old_{c}") for c in old.columns],
        hit.alias("_hit"),
    )
    new = staged.select(*old.columns)
    changed = staged.where(F.col("_hit")).select(*old.columns)

    # Only rules on the assigned columns can be broken by the statement; rows that
    # were already dirty do not block it.
    assigned = set(values)
    parts = [quality.row_rule_violations(changed, spec, quality.row_failures(spec, assigned))]
    parents = {k: v for k, v in db.items() if k != table}
    parents[table] = new
    if any(fk.column in assigned for fk in edges_from(table)):
        parts.append(quality.check_foreign_keys({table: changed}, [table], parents, assigned))
    changed_keys = changed.select(row_key(spec).alias("row_key")).distinct()
    if assigned & set(spec.primary_key):
        parts.append(quality.primary_key_violations(new, spec).join(changed_keys, "row_key", "left_semi"))
    if any(assigned & set(u) for u in spec.unique):
        parts.append(quality.unique_violations(new, spec).join(changed_keys, "row_key", "left_semi"))
    if table == "play_events" and "played_at" in assigned:
        parts.append(quality.future_play_violations(changed, now))
    if actor_id is not None and table in ("albums", "tracks", "users", "playlists", "genres"):
        old_rows = staged.where(F.col("_hit")).select(
            *[F.col(f"_old_{c}").alias(c) for c in old.columns]
        ).withColumn("actor_id", F.lit(actor_id))
        owner = "user_id" if "user_id" in old.columns else None
        parts.append(_verdict_violations(old_rows, table, "update", db["users"], spec, owner_col=owner))
    vanished: dict[str, DataFrame] = {}
    for fk in edges_into(table):
        if fk.parent_column in values and fk.child in db:
            key = fk.parent_column
            if key not in vanished:
                # Stored once for all child tables; a busy key's children can then be split.
                vanished[key] = cut_lineage(
                    staged.where(F.col("_hit")).select(F.col(f"_old_{key}").alias("_gone"))
                    .join(new.select(F.col(key).alias("_gone")), "_gone", "left_anti").distinct(), "vanished-keys")
            gone = vanished[key].withColumnRenamed("_gone", fk.column)
            orphans = db[fk.child].join(gone, fk.column, "left_semi")
            parts.append(orphans.select(F.lit(fk.child).alias("table_name"),
                                        F.lit(f"orphan:{fk.column}").alias("rule"),
                                        row_key(TABLES[fk.child]).alias("row_key")))
    violations = parts[0]
    for p in parts[1:]:
        violations = violations.unionByName(p)
    violations = violations.distinct()
    if mode == QUARANTINE:
        bad = violations.where((F.col("table_name") == table) & ~F.col("rule").startswith("orphan:"))
        bad = bad.select(F.col("row_key").alias("_rk"), F.lit(True).alias("_bad")).distinct()
        flagged = staged.withColumn("_rk", row_key(spec)).join(bad, "_rk", "left").drop("_rk")
        flagged = flagged.withColumn("_reverted", F.col("_hit") & F.coalesce("_bad", F.lit(False))).drop("_bad")
        flagged = _settled(flagged, db, spec, assigned)
        out = _image(flagged, old.columns)
        return StatementResult({table: out}, violations, {table: flagged.where("_reverted").select(*old.columns)})
    if mode != STRICT:
        raise ValueError(f"mode must be {STRICT!r} or {QUARANTINE!r}")
    if not violations.isEmpty():
        return StatementResult({table: old}, violations, {table: changed}, failed=True)
    return StatementResult({table: new}, violations)


# ---------------------------------------------------------------- deletes


def detach_tracks(tracks: DataFrame, album_keys: DataFrame, now: Column) -> DataFrame:
    """Tracks of deleted albums: id, album_id NULL and the update stamp."""
    keys = album_keys.select(F.col("id").alias("album_id")).distinct()
    return tracks.join(keys, "album_id", "left_semi").select(
        "id", F.lit(None).cast("bigint").alias("album_id"), now.cast("timestamp_ntz").alias("updated_at")
    )


def blocked_deletes(db: dict[str, DataFrame], table: str, keys: DataFrame) -> DataFrame:
    """Roles or genres still referenced by a blocking edge, with the number of
    referencing rows. Keys with no child may be deleted."""
    parts = []
    for fk in edges_into(table):
        if fk.on_delete != "block":
            continue
        counts = db[fk.child].groupBy(F.col(fk.column).alias("key")).agg(F.count(F.lit(1)).alias("child_rows"))
        hit = counts.join(keys.select(F.col("id").alias("key")).distinct(), "key", "left_semi")
        parts.append(hit.select("key", F.lit(fk.child).alias("child_table"),
                                F.col("child_rows").cast("bigint").alias("child_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class DeletePlan:
    """What a delete removes and detaches, per table, before anything is written."""

    kept: dict[str, DataFrame]
    removed_keys: dict[str, DataFrame]
    detached: dict[str, DataFrame]
    blocked: DataFrame | None

    def ties(self, table: str) -> list[tuple[str, DataFrame]]:
        """The columns of a table whose rows go if they hold one of the keys beside them."""
        own = [("id", self.removed_keys[table])] if table in self.removed_keys else []
        return own or [(fk.column, self.removed_keys[fk.parent]) for fk in edges_from(table)
                       if fk.on_delete == "cascade" and fk.parent in self.removed_keys]


def plan_cascade_delete(db: dict[str, DataFrame], table: str, keys: DataFrame, now: Column,
                        materialize=None) -> DeletePlan:
    """Remove the keyed rows of ``table`` and, parent-first, every row that a
    cascading edge ties to a removed row; set-NULL edges detach instead. Rows
    reached by several paths are removed once. ``materialize`` (DataFrame ->
    DataFrame) stores each removed-key set; by default under the session's work
    folder. Stored key sets cut lineage between levels, and a child's anti-join
    then reads two plain shuffles, which adaptive execution can split when one
    key (a track in a tenth of all plays, say) makes a partition skewed."""
    materialize = materialize or (lambda df: cut_lineage(df, "removed-keys"))
    removed: dict[str, DataFrame] = {
        table: materialize(keys.select(F.col("id")).where(F.col("id").isNotNull()).distinct())
    }
    kept: dict[str, DataFrame] = {table: db[table].join(removed[table], "id", "left_anti")}
    detached: dict[str, DataFrame] = {}
    blocked = []
    order = [t for t in PARENT_FIRST if t in db]
    for child in order[order.index(table) + 1:] if table in order else order:
        edges = [fk for parent in removed for fk in edges_into(parent) if fk.child == child]
        if not edges:
            continue
        rows = db[child]
        cascade = [fk for fk in edges if fk.on_delete == "cascade"]
        for fk in edges:
            if fk.on_delete == "block":
                hit = rows.join(removed[fk.parent].select(F.col("id").alias(fk.column)), fk.column, "left_semi")
                blocked.append(hit.select(F.lit(fk.child).alias("child_table"), F.col(fk.column).alias("key")))
        if not cascade and not [fk for fk in edges if fk.on_delete == "set_null"]:
            continue
        survivors = rows
        for fk in cascade:
            survivors = survivors.join(removed[fk.parent].select(F.col("id").alias(fk.column)), fk.column, "left_anti")
        if "id" in TABLES[child].primary_key and cascade and edges_into(child):
            gone = rows.select("id").join(survivors.select("id"), "id", "left_anti").distinct()
            removed[child] = materialize(gone)
        for fk in edges:
            if fk.on_delete != "set_null":
                continue
            gone_parent = removed[fk.parent].select(F.col("id").alias("_gone"), F.lit(True).alias("_detach"))
            flagged = survivors.join(gone_parent, survivors[fk.column] == gone_parent["_gone"], "left")
            hit = F.coalesce(F.col("_detach"), F.lit(False))
            detached[child] = flagged.where(hit).select(*rows.columns)
            sets = {fk.column: F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col(fk.column))}
            if TABLES[child].audited:
                sets["updated_at"] = F.when(hit, now.cast("timestamp_ntz")).otherwise(F.col("updated_at"))
            survivors = flagged.withColumns(sets).select(*rows.columns)
        kept[child] = survivors
    blocked_df = None
    if blocked:
        blocked_df = blocked[0]
        for b in blocked[1:]:
            blocked_df = blocked_df.unionByName(b)
    return DeletePlan(kept, removed, detached, blocked_df)


def delete_where(db: dict[str, DataFrame], table: str, where: Column) -> DataFrame:
    """The keys a DELETE ... WHERE removes: rows where the predicate is NULL stay."""
    return db[table].where(F.coalesce(where, F.lit(False))).select("id")


def delete_rows(db: dict[str, DataFrame], table: str, where: Column, now: Column,
                mode: str = STRICT) -> StatementResult:
    """DELETE FROM table WHERE where, with its cascades. A row that a blocking edge still
    refers to is a violation: it fails a strict statement, and stays in quarantine mode
    while the others go."""
    if mode not in (STRICT, QUARANTINE):
        raise ValueError(f"mode must be {STRICT!r} or {QUARANTINE!r}")
    keys = cut_lineage(delete_where(db, table, where), "deleted-keys")
    violations = keys.sparkSession.createDataFrame([], quality.VIOLATION_SCHEMA)
    if any(fk.on_delete == "block" for fk in edges_into(table)):
        blocked = cut_lineage(blocked_deletes(db, table, keys), "blocked-keys")
        violations = blocked.select(F.lit(table).alias("table_name"), F.concat(F.lit("in_use:"), "child_table").alias("rule"),
                                    F.col("key").cast("string").alias("row_key"))
        if mode == STRICT and not blocked.isEmpty():
            return StatementResult({table: db[table]}, violations, failed=True)
        keys = keys.join(blocked.select(F.col("key").alias("id")), "id", "left_anti")
    return StatementResult(dict(plan_cascade_delete(db, table, keys, now).kept), violations)
