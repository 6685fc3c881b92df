"""Integrity checks over whole tables or batches: the model's keys, references,
sizes and value rules, reported as rows ``(table_name, rule, row_key)``.

Per-row rules (required values, sizes, value checks) run in one scan per table:
each row yields the array of rules it breaks, exploded into violations. Key rules
aggregate on the key (combined map-side, so a hot key costs one row per task) and
join the offending keys back; reference rules find the orphan values of all edges
first and then look for them in the rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.model import MODEL_TABLES, TABLES, ForeignKey, TableSpec, edges_from, required_columns, row_key
from playlake.session import cut_lineage

ERR_FUTURE_PLAY = -20010

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("row_key", T.StringType(), False),
])


def _bound_failures(spec: TableSpec) -> list[tuple[str, Column]]:
    out = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.max_bytes is not None:
            out.append((f"bounds:{c.name}", F.octet_length(col) > F.lit(c.max_bytes)))
        if c.max_digits is not None:
            limit = F.lit(10 ** c.max_digits).cast("bigint")
            out.append((f"bounds:{c.name}", (col >= limit) | (col <= -limit)))
    return out


def _missing(spec: TableSpec, column: str) -> Column:
    """The model takes empty text for NULL, also where a table is read with its text as stored."""
    return F.col(column).isNull() | (F.col(column) == "") if column in spec.text_columns else F.col(column).isNull()


def _not_null_failures(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", _missing(spec, c)) for c in required_columns(spec)]


def _value_failures(spec: TableSpec) -> list[tuple[str, Column]]:
    # A check on a NULL value passes: only a definite false fails.
    return [(chk.rule, F.coalesce(~chk.passes(), F.lit(False))) for chk in spec.checks]


def row_failures(spec: TableSpec, columns: set[str] | None = None) -> list[tuple[str, Column]]:
    """Required-value, size and value rules of a table, optionally only those on
    the given columns."""
    failures = _not_null_failures(spec) + _bound_failures(spec)
    out = [(r, c) for r, c in failures if columns is None or r.split(":", 1)[1] in columns]
    for chk in spec.checks:
        if columns is None or set(chk.column_names) & columns:
            out.append((chk.rule, F.coalesce(~chk.passes(), F.lit(False))))
    return out


def row_rule_violations(df: DataFrame, spec: TableSpec, failures: list[tuple[str, Column]]) -> DataFrame:
    """One scan: every row yields the rules it breaks; NULL conditions never fire."""
    if not failures:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    rules = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in failures]),
        lambda x: x.isNotNull(),
    )
    flagged = df.select(row_key(spec).alias("row_key"), rules.alias("rules")).where(F.size("rules") > 0)
    return flagged.select(
        F.lit(spec.name).alias("table_name"), F.explode("rules").alias("rule"), "row_key"
    )


def _tables(db: dict[str, DataFrame], tables: Iterable[str] | None) -> list[str]:
    return [t for t in (tables or MODEL_TABLES) if t in db]


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _spark(db: dict[str, DataFrame]):
    return next(iter(db.values())).sparkSession


def check_not_null(db: dict[str, DataFrame], tables: Iterable[str] | None = None) -> DataFrame:
    parts = [row_rule_violations(db[t], TABLES[t], _not_null_failures(TABLES[t])) for t in _tables(db, tables)]
    return _union(parts, _spark(db)).distinct()


def check_bounds(db: dict[str, DataFrame], tables: Iterable[str] | None = None) -> DataFrame:
    parts = [row_rule_violations(db[t], TABLES[t], _bound_failures(TABLES[t])) for t in _tables(db, tables)]
    return _union(parts, _spark(db)).distinct()


def check_values(db: dict[str, DataFrame], tables: Iterable[str] | None = None) -> DataFrame:
    parts = [
        row_rule_violations(db[t], TABLES[t], _value_failures(TABLES[t]))
        for t in _tables(db, tables) if TABLES[t].checks
    ]
    return _union(parts, _spark(db)).distinct()


def check_row_rules(db: dict[str, DataFrame], tables: Iterable[str] | None = None) -> DataFrame:
    """Required values, sizes and value checks together, one scan per table."""
    parts = []
    for t in _tables(db, tables):
        spec = TABLES[t]
        failures = _not_null_failures(spec) + _bound_failures(spec) + _value_failures(spec)
        parts.append(row_rule_violations(db[t], spec, failures))
    return _union(parts, _spark(db))


def keys_of(spec: TableSpec) -> list[tuple[str, list[str]]]:
    """The rule and the columns of the primary key and of every unique key."""
    return [("primary_key", list(spec.primary_key)), *((f"unique:{'+'.join(u)}", list(u)) for u in spec.unique)]


def _unique_rules(spec: TableSpec) -> list[str]:
    return [rule for rule, _ in keys_of(spec)[1:]]


def _key_given(spec: TableSpec, cols: Iterable[str]) -> Column:
    return ~reduce(Column.__or__, [_missing(spec, c) for c in cols])


def _key_text(cols: Iterable[str]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in cols])


def repeated_keys(db: dict[str, DataFrame], rules: dict[str, list[str]]) -> DataFrame:
    """The values of some keys of each table that two or more rows hold, as ``(key, value)``.
    Keys with a missing part are left out.

    Like the orphan values, they are counted map-side and stored. Their size is then known,
    so the rows that hold one are found without a shuffle while they are few, and by a join
    that adaptive execution can split when one value is in very many rows."""
    parts = []
    for name, cols, key in ((t, cols, f"{t}.{rule}") for t in rules for rule, cols in keys_of(TABLES[t]) if rule in rules[t]):
        given = db[name].where(_key_given(TABLES[name], cols))
        repeated = given.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(repeated.select(F.lit(key).alias("key"), _key_text(cols).alias("value")))
    return cut_lineage(reduce(DataFrame.unionByName, parts), "repeated-keys")


def with_repeats(df: DataFrame, spec: TableSpec, repeated: DataFrame, rules: Iterable[str]) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Mark the repeated keys of each row, and the rules that read the marks."""
    failures = []
    for k, (rule, cols) in enumerate(keys_of(spec)):
        if rule in rules:
            value = repeated.where(F.col("key") == f"{spec.name}.{rule}").select(F.col("value").alias(f"_repeated_{k}"))
            df = df.join(value, _key_text(cols) == F.col(f"_repeated_{k}"), "left")
            failures.append((rule, F.col(f"_repeated_{k}").isNotNull()))
    return df, failures


def primary_key_violations(df: DataFrame, spec: TableSpec, existing: DataFrame | None = None) -> DataFrame:
    """Key values held by two or more rows (copies included); with ``existing``,
    also batch keys already stored. Keys with a NULL part are left to not-null."""
    pk = list(spec.primary_key)
    keyed = df.select(*pk).where(_key_given(spec, pk))
    dup = keyed.groupBy(*pk).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*pk)
    if existing is not None:
        stored = keyed.join(existing.select(*pk).distinct(), pk, "left_semi")
        dup = dup.unionByName(stored)
    return dup.select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                      row_key(spec).alias("row_key"))


def unique_violations(df: DataFrame, spec: TableSpec, existing: DataFrame | None = None) -> DataFrame:
    """Rows whose unique value another row shares, reported by their own primary key.
    Text compares exactly; rows with a missing part are skipped."""
    rules = _unique_rules(spec)
    if not rules:
        return _union([], df.sparkSession)
    rows, failures = with_repeats(df, spec, repeated_keys({spec.name: df}, {spec.name: rules}), rules)
    parts = [row_rule_violations(rows, spec, failures)]
    for cols in spec.unique if existing is not None else ():
        stored = existing.where(_key_given(spec, cols)).select(*cols).distinct()
        hit = df.where(_key_given(spec, cols)).join(stored, list(cols), "left_semi")
        parts.append(hit.select(F.lit(spec.name).alias("table_name"), F.lit("unique:" + "+".join(cols)).alias("rule"),
                                row_key(spec).alias("row_key")))
    return _union(parts, df.sparkSession)


def _primary_key_rows(db: dict[str, DataFrame], tables: Iterable[str] | None,
                      existing: dict[str, DataFrame] | None) -> DataFrame:
    parts = [
        primary_key_violations(db[t], TABLES[t], (existing or {}).get(t)) for t in _tables(db, tables)
    ]
    return _union(parts, _spark(db))


def check_primary_key(db: dict[str, DataFrame], tables: Iterable[str] | None = None,
                      existing: dict[str, DataFrame] | None = None) -> DataFrame:
    return _primary_key_rows(db, tables, existing).distinct()


def check_unique(db: dict[str, DataFrame], tables: Iterable[str] | None = None) -> DataFrame:
    rules = {t: _unique_rules(TABLES[t]) for t in _tables(db, tables) if TABLES[t].unique}
    repeated = repeated_keys(db, rules) if rules else None
    parts = []
    for t in rules:
        rows, failures = with_repeats(db[t], TABLES[t], repeated, rules[t])
        parts.append(row_rule_violations(rows, TABLES[t], failures))
    return _union(parts, _spark(db)).distinct()


def orphan_values(db: dict[str, DataFrame], parents: dict[str, DataFrame], edges: list[ForeignKey]) -> DataFrame:
    """The distinct references that no parent row has, over all edges, as ``(edge, value)``.

    Values are combined map-side before they are shuffled. The result is stored: its size
    is then known, so the rows that hold an orphan value are found without a shuffle while
    the values are few, and by a join that adaptive execution can split when they aren't."""
    parts = []
    for fk in edges:
        if fk.parent not in parents:
            raise ValueError(f"the references of {fk.child}.{fk.column} need the table {fk.parent}")
        values = db[fk.child].select(F.col(fk.column).alias("value")).where("value IS NOT NULL").distinct()
        keys = parents[fk.parent].select(F.col(fk.parent_column).alias("value"))
        parts.append(values.join(keys, "value", "left_anti").select(F.lit(_edge(fk)).alias("edge"), "value"))
    return cut_lineage(reduce(DataFrame.unionByName, parts), "orphan-values")


def _edge(fk: ForeignKey) -> str:
    return f"{fk.child}.{fk.column}"


def with_orphans(child: DataFrame, edges: list[ForeignKey], orphans: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Mark the orphan references of each row, and the rules that read the marks."""
    failures = []
    for fk in edges:
        mark = f"_orphan_{fk.column}"
        lost = orphans.where(F.col("edge") == _edge(fk)).select(F.col("value").alias(mark))
        child = child.join(lost, F.col(fk.column) == F.col(mark), "left")
        failures.append((f"fk:{fk.column}", F.col(mark).isNotNull()))
    return child, failures


def check_foreign_keys(db: dict[str, DataFrame], tables: Iterable[str] | None = None,
                       parents: dict[str, DataFrame] | None = None, columns: set[str] | None = None) -> DataFrame:
    """Non-NULL references with no parent row, over the fourteen model edges or those of
    some ``columns``. ``parents`` may supply the parent tables when ``db`` holds only a
    batch; a missing one is an error."""
    edges = [fk for t in _tables(db, tables) for fk in edges_from(t) if columns is None or fk.column in columns]
    if not edges:
        return _union([], _spark(db))
    orphans = orphan_values(db, {**db, **(parents or {})}, edges)
    parts = []
    for t in dict.fromkeys(fk.child for fk in edges):
        rows, failures = with_orphans(db[t], [fk for fk in edges if fk.child == t], orphans)
        parts.append(row_rule_violations(rows, TABLES[t], failures))
    return _union(parts, _spark(db)).distinct()


def check_future_plays(plays: DataFrame, now: Column) -> DataFrame:
    """Plays dated after now (a play exactly at now passes, NULL passes): one row per
    distinct seq, with error -20010."""
    return (
        plays.where(F.col("played_at") > now)
        .select("seq", "id", "played_at", F.lit(ERR_FUTURE_PLAY).cast("int").alias("error_code"))
        .dropDuplicates(["seq"])
    )


def future_play_violations(plays: DataFrame, now: Column) -> DataFrame:
    spec = TABLES["play_events"]
    return plays.where(F.col("played_at") > now).select(
        F.lit("play_events").alias("table_name"), F.lit("future_play").alias("rule"),
        row_key(spec).alias("row_key"),
    )


def validate_tables(db: dict[str, DataFrame], now: Column | None = None) -> DataFrame:
    """Every key, reference and value rule over the model tables, plus future plays
    for a statement time: one row per distinct (table_name, rule, row_key).

    One scan of each table tests its row rules, references and unique keys together. The
    parts are not deduplicated one by one: a single distinct over their union is the only
    shuffle of the violations."""
    tables = _tables(db, None)
    edges = [fk for t in tables for fk in edges_from(t)]
    orphans = orphan_values(db, db, edges) if edges else None
    unique = {t: _unique_rules(TABLES[t]) for t in tables if TABLES[t].unique}
    repeated = repeated_keys(db, unique) if unique else None
    parts = [_primary_key_rows(db, None, None)]
    for t in tables:
        rows, failures = with_orphans(db[t], edges_from(t), orphans)
        rows, clashes = with_repeats(rows, TABLES[t], repeated, unique.get(t, []))
        if now is not None and t == "play_events":
            failures.append(("future_play", F.col("played_at") > now))
        parts.append(row_rule_violations(rows, TABLES[t], row_failures(TABLES[t]) + failures + clashes))
    return _union(parts, _spark(db)).distinct()
