"""Split delivered tables into a database that satisfies the whole model and a quarantine.

A row that refers to a row set aside must be set aside too, and so on down to the plays.
References point one way, so the tables are taken parents first: by the time a table is
judged, the rows that it may refer to are already stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.model import PARENT_FIRST, TABLES, edges_from
from playlake.operators import quality
from playlake.session import cut_lineage


@dataclass
class CleanTables:
    """The clean rows and the rows set aside, with their ``broken_rules``, of each table, and
    ``report``: for each table, the rows ``delivered`` and what became of them."""

    stored: dict[str, DataFrame]
    set_aside: dict[str, DataFrame]
    report: DataFrame


def split_tables(db: dict[str, DataFrame], now: Column, store: Callable[[str, DataFrame], DataFrame]) -> CleanTables:
    """Judge every row of every table by all rules of ``quality`` at once.

    Rows equal in all columns count as one, and the others are ``copies``. Different rows
    that share a primary or unique key are all set aside, whichever of them is right, and so
    is a row with a reference to no stored row. Nothing is repaired. ``store`` writes the
    clean rows of a table and returns them as stored; it is called parents first.
    """
    stored: dict[str, DataFrame] = {}
    set_aside, counts = {}, []
    for name in (t for t in PARENT_FIRST if t in db):
        spec, columns = TABLES[name], db[name].columns
        rows = cut_lineage(db[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), f"distinct-{name}")
        failures = quality.row_failures(spec)
        if name == "play_events":
            failures.append(("future_play", F.col("played_at") > now))
        keys = [rule for rule, _ in quality.keys_of(spec)]
        judged, clashes = quality.with_repeats(rows, spec, quality.repeated_keys({name: rows}, {name: keys}), keys)
        edges = edges_from(name)
        if edges:
            judged, lost = quality.with_orphans(judged, edges, quality.orphan_values({name: rows}, stored, edges))
            clashes += lost
        broken = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for rule, failed in failures + clashes]))
        judged = judged.select(*columns, "_copies", broken.alias("broken_rules"))
        stored[name] = store(name, judged.where(F.size("broken_rules") == 0).select(*columns))
        set_aside[name] = cut_lineage(judged.where(F.size("broken_rules") > 0).drop("_copies"), f"set-aside-{name}")
        total = lambda df, value: df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint")).scalar()
        counts.append(rows.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), total(rows, F.col("_copies")).alias("delivered"), total(rows, F.col("_copies") - 1).alias("copies"),
            total(set_aside[name], F.lit(1)).alias("set_aside"), total(stored[name], F.lit(1)).alias("stored")))
    return CleanTables(stored, set_aside, reduce(DataFrame.union, counts))
