"""A versioned play history in folders by date.

A version is a list of date folders, published by one small manifest. Adding or
erasing plays writes new folders for the dates concerned and carries all others over,
so versions share files and a small change never copies the whole history. Dates with
very few of the plays written share the folder of their year: the number of folders
follows the dates in regular use, not every wrong date ever sent. One writer per store is
assumed.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.session import cut_lineage
from playlake.sources.layout import PLAYS_WITH_DATE, cluster_plays, with_play_date

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of NULL dates

_VERSION_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampNTZType(), True),
    T.StructField("folders", T.ArrayType(T.StringType(), False), False),
])


def _is_year(folder: str) -> bool:
    return re.fullmatch(r"[+-]?\d+", folder.rpartition("play_date=")[2]) is not None


def _holding(folders: list[str], days: Iterable[str]) -> list[str]:
    """The folders that can hold plays of some dates: their own and those of their years."""
    names = {name for day in days for name in (day, day[:-6])}
    return [f for f in folders if f.rpartition("play_date=")[2] in names]


class PlayHistory:
    """The history stored under ``root``. Expiry deletes only folders that this object
    has written; those of earlier runs become unreadable but stay on disk."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- reading
    def _parquet(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            # Nothing published yet. Any other failure must not look like an empty store.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self) -> dict[int, dt.datetime | None]:
        """The versions that can be read, oldest first, and the time each stands for."""
        published, expired = self._parquet("versions"), self._parquet("expired")
        if published is None:
            return {}
        last = 0 if expired is None else expired.agg(F.max("up_to")).first()[0]
        rows = published.where(F.col("version") > last).select("version", "as_of").orderBy("version").collect()
        return {int(r["version"]): r["as_of"] for r in rows}

    def folders(self, version: int | None = None) -> list[str]:
        """The date folders of a version, by default the newest, below ``data``."""
        known = self.versions()
        if version is None and not known:
            return []
        version = max(known) if version is None else version
        if version not in known:
            raise KeyError(f"version {version} of the play history was never published or has expired")
        return self._parquet("versions").where(F.col("version") == version).first()["folders"]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], PLAYS_WITH_DATE)
        data = f"{self.root}/data"
        parts = []
        for years in (False, True):
            paths = [f"{data}/{f}" for f in folders if _is_year(f) == years]
            if paths:
                plays = self.spark.read.schema(PLAYS_WITH_DATE).option("basePath", data).parquet(*paths)
                parts.append((with_play_date(plays) if years else plays).select(*PLAYS_WITH_DATE.names))
        return reduce(DataFrame.union, parts)

    def read(self, version: int | None = None) -> DataFrame:
        """The plays of a version with their ``play_date``."""
        return self._read_folders(self.folders(version))

    # -- writing
    def _write(self, plays: DataFrame) -> list[str]:
        """Store plays by date, rare dates by year; returns their new folders."""
        part = f"part=p{uuid.uuid4().hex}"
        stored = cluster_plays(plays, f"{self.root}/data/{part}", rare_dates_by_year=True)
        dates = {posixpath.basename(posixpath.dirname(file)) for file in stored.inputFiles()}
        folders = [f"{part}/{date}" for date in sorted(dates)]
        self._written.update(folders)
        return folders

    def _publish(self, folders: list[str], as_of: dt.datetime | None) -> int:
        published = self._parquet("versions")
        version = 1 if published is None else int(published.agg(F.max("version")).first()[0]) + 1
        row = self.spark.createDataFrame([(as_of, sorted(folders))], _VERSION_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/versions/version={version}")
        return version

    def append(self, plays: DataFrame, as_of: dt.datetime | None = None) -> int:
        """Publish the newest version with more plays; returns the new version's number."""
        return self._publish([*self.folders(), *self._write(plays)], as_of)

    def merge(self, plays: DataFrame, as_of: dt.datetime | None = None) -> int:
        """Publish the newest version with some plays added or edited: each replaces the
        stored rows of the same ``seq``. Only the folders of dates that hold those are written
        anew. Returns the new version's number."""
        folders = self.folders()
        plays = cut_lineage(plays, "merged-plays")
        seqs = plays.select("seq").distinct()
        day = F.coalesce(F.col("play_date").cast("string"), F.lit(_NO_DATE))
        held = self._read_folders(folders).join(seqs, "seq", "left_semi").select(day.alias("day")).distinct()
        days = {r["day"] for r in held.collect()}
        touched = _holding(folders, days)
        rest = self._read_folders(touched).join(seqs, "seq", "left_anti").drop("play_date")
        return self._publish([*(set(folders) - set(touched)), *self._write(rest.unionByName(plays))], as_of)

    def changes(self, old: int, new: int) -> DataFrame:
        """What turns one version into another: the plays added (``insert``), removed
        (``delete``) and edited, before (``update_before``) and after (``update_after``).

        A play is known by its ``seq``, and each copy is a row of its own. Folders that both
        versions share can't differ and are not read."""
        before, after = set(self.folders(old)), set(self.folders(new))
        sides = [self._read_folders(sorted(folders)).drop("play_date").withColumn("_n", F.lit(n))
                 for folders, n in ((before - after, -1), (after - before, 1))]
        columns = sides[0].drop("_n").columns
        differing = cut_lineage(sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0"), "changed-plays")
        edited = differing.groupBy("seq").agg(((F.min("_n") < 0) & (F.max("_n") > 0)).alias("_edited"))
        added = F.col("_n") > 0
        change = F.when(F.col("_edited"), F.when(added, "update_after").otherwise("update_before")).otherwise(
            F.when(added, "insert").otherwise("delete"))
        copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n")))
        return differing.join(edited, "seq").select(change.alias("change"), *columns, copies.alias("_copy")).drop("_copy")

    def erase(self, ranges: DataFrame) -> DataFrame:
        """Remove every play that a range ``(user_id, start_at, end_at)`` covers, ends
        included, and publish the rest as one new version. A range with a NULL, or with
        reversed ends, covers nothing. Only the folders of dates that lose plays are
        written anew. Returns ``play_date``, ``removed`` and ``kept`` for those dates;
        if there are none, no version is published."""
        folders = self.folders()
        plays = self._read_folders(folders)
        asked = ranges.where("start_at <= end_at").select(
            F.col("user_id").alias("_user"), F.col("start_at").alias("_start"), F.col("end_at").alias("_end")).distinct()
        span = asked.agg(F.min("_start").cast("date").cast("string"), F.max("_end").cast("date").cast("string")).first()
        covered = (F.col("user_id") == F.col("_user")) & F.col("played_at").between(F.col("_start"), F.col("_end"))
        within = plays.where(F.col("play_date").between(*[F.lit(day).cast("date") for day in span]))
        # One row for each date: as text, since Python's dates end with the year 9999.
        lost = {r["day"]: r["removed"] for r in within.join(asked, covered, "left_semi").groupBy(
            F.col("play_date").cast("string").alias("day")).agg(F.count(F.lit(1)).alias("removed")).collect()}
        touched = _holding(folders, lost)
        kept = []
        if lost:
            rest = self._read_folders(touched).join(asked, covered, "left_anti").drop("play_date")
            kept = self._write(rest)
            self._publish([*(set(folders) - set(touched)), *kept], None)
        removed = self.spark.createDataFrame(list(lost.items()), "day string, removed bigint").select(
            F.col("day").cast("date").alias("play_date"), "removed")
        left = self._read_folders(kept).groupBy("play_date").agg(F.count(F.lit(1)).alias("kept"))
        return removed.join(left, "play_date", "left").select(
            "play_date", "removed", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))

    def expire(self, keep: int) -> None:
        """Make all but the newest ``keep`` versions unreadable, then delete the folders
        that no remaining version needs. The newest version always remains."""
        known = list(self.versions())
        gone = known[:-max(keep, 1)]
        if not gone:
            return
        unused = set().union(*(self.folders(v) for v in gone)) - set().union(*(self.folders(v) for v in known[len(gone):]))
        self.spark.range(1).select(F.lit(gone[-1]).cast("bigint").alias("up_to")).write.mode("append").parquet(
            f"{self.root}/expired")
        for folder in sorted(unused & self._written):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data/{folder}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(folder)


def plays_between(plays: DataFrame, start: dt.datetime | None, end: dt.datetime) -> DataFrame:
    """Plays created from ``start`` on, or at any time before, and before ``end``."""
    created = F.col("created_at") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    if start is not None:
        created = created & (F.col("created_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    return plays.where(created)
