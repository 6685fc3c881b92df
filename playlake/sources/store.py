"""Versioned table storage on plain Parquet folders.

Parquet folders cannot be updated in place, so every change is written as a new
folder and published by a manifest: one small table listing, for every stored
table, the folder of its current version. A statement that changes several
tables writes all of them first and then commits one manifest, so readers see
all of its changes or none. A folder that a plan reads is never overwritten.
One writer per store is assumed.

A large table may be stored in several folders, such as one for each date. A delete
then writes only the folders that lose rows, and versions share all others.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.session import fresh_folder

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])


class VersionedStore:
    """The tables stored under ``root``. ``layouts`` may hold, for a table, a function that
    writes rows to a folder in subfolders, as ``cluster_plays`` does by date."""

    def __init__(self, spark: SparkSession, root: str, layouts: dict[str, Callable[[DataFrame, str], DataFrame]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layouts = layouts or {}
        self._versions: dict[int, dict[str, list[str]]] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, layouts: dict[str, Callable[[DataFrame, str], DataFrame]] | None = None) -> "VersionedStore":
        store = cls(spark, fresh_folder(spark, label), layouts)
        store._versions = {}
        return store

    # -- reading
    def _load(self) -> dict[int, dict[str, list[str]]]:
        """Every committed manifest: a row for each folder and version. The writer that made
        the store keeps them; any other reader reads them anew and sees new versions."""
        if self._versions is not None:
            return self._versions
        versions: dict[int, dict[str, list[str]]] = {}
        try:
            rows = self.spark.read.parquet(f"{self.root}/manifest").select("version", "table_name", "path").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        for r in rows:
            versions.setdefault(int(r["version"]), {}).setdefault(r["table_name"], []).append(r["path"])
        return versions

    def current_version(self) -> int | None:
        versions = self._load()
        return max(versions) if versions else None

    def paths(self, version: int | None = None) -> dict[str, list[str]]:
        """table -> folders of the given (default: current) version."""
        versions = self._load()
        version = self.current_version() if version is None else version
        return dict(versions.get(version, {}))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        paths = self.paths(version).get(table)
        if paths is None:
            raise KeyError(f"no published version of {table}")
        return self.spark.read.parquet(*paths)

    # -- writing
    def write(self, table: str, rows: DataFrame) -> list[str]:
        """Store rows in new folders that no reader sees until they are committed."""
        path = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        if table in self.layouts:
            files = self.layouts[table](rows, path).inputFiles()
            folders = sorted({posixpath.basename(posixpath.dirname(file)) for file in files})
            if folders:
                return [f"{path}/{folder}" for folder in folders]
            rows, path = rows.limit(0), f"{path}-empty"
        rows.write.mode("errorifexists").parquet(path)
        return [path]

    def commit(self, written: dict[str, list[str]]) -> int:
        """Publish one manifest naming the folders of the changed tables, together with the
        unchanged tables of the previous version."""
        current = self.current_version()
        mapping = (self.paths(current) if current is not None else {}) | written
        version = 1 if current is None else current + 1
        rows = [(table, path) for table, paths in sorted(mapping.items()) for path in paths]
        self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/manifest/version={version}")
        if self._versions is not None:
            self._versions[version] = mapping
        return version

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write every table to new folders, then commit them together."""
        return self.commit({name: self.write(name, rows) for name, rows in tables.items()})

    def write_without(self, table: str, tied: list[tuple[str, DataFrame]]) -> list[str]:
        """Store what is left of a published table without the rows whose column holds one
        of the keys (one column each). Folders that lose no row are carried over; returns
        all folders of what is left."""
        folders = self.paths()[table]
        ties = [(column, keys.toDF(column)) for column, keys in tied]
        rows = self.read(table).select("*", F.substring_index(F.col("_metadata.file_path"), "/", -3).alias("_file"))
        hit = reduce(DataFrame.union, [rows.join(keys, column, "left_semi").select("_file") for column, keys in ties]).distinct()
        # The last parts of a path are alike however the rest is written.
        lost = {posixpath.dirname(r["_file"]) for r in hit.collect()}
        touched = [f for f in folders if "/".join(f.split("/")[-2:]) in lost]
        if not touched:
            return folders
        left = self.spark.read.parquet(*touched)
        for column, keys in ties:
            left = left.join(keys, column, "left_anti")
        return [f for f in folders if f not in touched] + self.write(table, left.select(*rows.drop("_file").columns))


class SnapshotStore(VersionedStore):
    """Stored reports: a refresh recomputes the report in full and publishes it;
    readers keep seeing the previous snapshot until the refresh commits."""

    def refresh(self, name: str, report: DataFrame) -> DataFrame:
        self.publish({name: report})
        return self.read(name)

    def refresh_all(self, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
        self.publish(reports)
        return {name: self.read(name) for name in reports}
