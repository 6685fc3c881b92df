"""Streaming reads of the play history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.model import TABLES
from playlake.sources.tables import conform


def play_stream(spark: SparkSession, folder: str, file_glob: str = "play_events*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Plays arriving as Parquet files in a folder, under the declared schema. A name that
    matches may also be a folder, whose files are then read.
    Late plays of any age are kept: no watermark is set."""
    spec = TABLES["play_events"]
    reader = spark.readStream.schema(spec.schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces even a plain name is a pattern: only for patterns may the path be a single file.
    return conform(reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}"), spec)
