"""File layouts that make the two common lookups read little.

The history is written in folders by play date and, inside each file, sorted by
user and time, so a user-and-range lookup prunes whole dates and skips row
groups by their user min/max statistics. The catalogue is written in folders by
genre and explicit flag, so a genre lookup reads only its folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.model import TABLES
from playlake.session import cut_lineage

PLAYS_WITH_DATE = T.StructType(
    list(TABLES["play_events"].schema().fields) + [T.StructField("play_date", T.DateType(), True)]
)


# A date with less than this part of the plays of one write counts as rare.
RARE_DATE = 1 / 5000


def with_play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", F.to_date(F.col("played_at")))


def _with_file_position(plays: DataFrame) -> DataFrame:
    """The rows with a position that a retried task reproduces exactly: a hash of
    the Parquet file they come from and their index in it. Input that does not
    scan files directly (a join's output, say) is stored once first, so its row
    positions are fixed before anything depends on them."""
    def positioned(df: DataFrame) -> DataFrame:
        return df.withColumns({
            "_file": F.xxhash64(F.col("_metadata.file_path")),
            "_row": F.col("_metadata.row_index"),
        })

    try:
        out = positioned(plays)
        out.schema  # resolves the file metadata, or raises when there is none
        return out
    except AnalysisException:
        return positioned(cut_lineage(plays, "plays-input"))


def _date_or_year(plays: DataFrame) -> Column:
    """The date of a play as text, or only its year if the date is rare among the plays."""
    day = F.to_date("played_at").cast("string")
    days = plays.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    common = days.where(F.col("n") >= days.agg(F.sum("n") * RARE_DATE).scalar()).where("day IS NOT NULL")
    return F.when(day.isin([r["day"] for r in common.select("day").collect()]), day).otherwise(F.left(day, F.length(day) - 6))


def cluster_plays(plays: DataFrame, path: str, partitions: int | None = None,
                  max_records_per_file: int = 5_000_000, rare_dates_by_year: bool = False) -> DataFrame:
    """Write the history by play_date, sorted by (user_id, played_at) in each file,
    and return the copy read back. Range partitioning on the full sort key spreads
    a busy day, or a busy user, over several tasks instead of one; the row's file
    position as the last range key also splits a heavy group of identical rows,
    and is the same when a lost task is recomputed.

    With ``rare_dates_by_year`` the rare dates of a year share one folder, named by the
    year, so a few plays with wrong dates do not make a folder each. Their ``play_date``
    must then be taken from ``played_at``, not from the folder."""
    spark = plays.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = _with_file_position(plays)
    keyed = positioned.withColumn("play_date", _date_or_year(positioned)) if rare_dates_by_year else with_play_date(positioned)
    (
        keyed.repartitionByRange(n, "play_date", "user_id", "played_at", "_file", "_row")
        .sortWithinPartitions("play_date", "user_id", "played_at")
        .drop("_file", "_row")
        .write.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("play_date")
        .parquet(path)
    )
    return read_clustered_plays(spark, path)


def read_clustered_plays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLAYS_WITH_DATE).parquet(path)


def cluster_tracks(tracks: DataFrame, path: str) -> DataFrame:
    """Write the catalogue by (genre_id, explicit_flag); NULLs get their own folder.
    Range partitioning on (genre_id, explicit_flag, id) keeps each task to a few
    folders while a large genre still spreads over many tasks."""
    spark = tracks.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        tracks.repartitionByRange(n, "genre_id", "explicit_flag", "id")
        .write.partitionBy("genre_id", "explicit_flag")
        .parquet(path)
    )
    return read_clustered_tracks(spark, path)


def read_clustered_tracks(spark: SparkSession, path: str) -> DataFrame:
    spec = TABLES["tracks"]
    schema = spec.schema(with_extra=False)
    stored = [f for f in schema.fields if f.name not in ("genre_id", "explicit_flag")]
    parts = [schema["genre_id"], schema["explicit_flag"]]
    df = spark.read.schema(T.StructType(stored + parts)).parquet(path)
    return df.select(*spec.column_names)
