"""Ingest arriving plays: fill ids and stamps, check them, keep the good ones and
quarantine the rest, one micro-batch at a time.

Each micro-batch is judged in ascending ``seq`` against everything committed
before it. Its outputs go to folders keyed by the batch id, and the id counter
written last is the batch's commit mark: a replayed batch whose mark exists is
skipped, and one that failed half-way is rewritten in full. Restarting the query
from its checkpoint therefore neither loses nor repeats rows.

What earlier batches have seen is kept beside the output, as an index of ``seq`` and id.
Every ``FAN`` batches their parts are merged into one, every ``FAN`` of those into a larger
one, and so on. The batch id alone tells which parts hold everything before it. A micro-batch
therefore opens few folders and lists no output, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.ordinals import ordinal_within
from playlake.operators.quality import ERR_FUTURE_PLAY

FAN = 16
PLAY_COLUMNS = ["id", "user_id", "track_id", "played_at", "created_at", "updated_at", "seq"]


def seen_parts(batches: int, fan: int = FAN) -> list[tuple[int, int]]:
    """``(level, number)`` of the index parts that hold the first ``batches`` batches. A part
    of level n covers ``fan ** n`` of them."""
    parts, level, start = [], 0, batches
    while start:
        start, single = divmod(start, fan)
        parts += [(level, start * fan + i) for i in range(single)]
        level += 1
    return parts


@dataclass
class PlayIngest:
    """``parents`` reads the users and the tracks. It is called for every micro-batch, so
    plays of tracks that were added after the stream began are accepted."""

    spark: SparkSession
    root: str
    parents: Callable[[], tuple[DataFrame, DataFrame]]
    now: Column
    last_id: int
    fan: int = FAN
    _held: list = field(default_factory=list, repr=False)

    @property
    def accepted_path(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/rejected"

    @property
    def counters_path(self) -> str:
        return f"{self.root}/counters"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as e:
            # Nothing written yet. Any other failure must stop the batch.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self) -> dict[int, int]:
        """batch id -> id counter after that batch, for every committed batch; for
        inspection, since it brings one row per batch to the driver."""
        counters = self._read(self.counters_path)
        if counters is None:
            return {}
        return {int(r["batch"]): int(r["value"]) for r in counters.select("batch", "value").collect()}

    def _counter(self, batch_id: int) -> int | None:
        """The id counter after one batch, or None if the batch isn't committed."""
        try:
            mark = self.spark.read.schema("value bigint").parquet(f"{self.counters_path}/batch={batch_id}").first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if mark is None else int(mark["value"])

    def _seen_path(self, level: int, number: int) -> str:
        return f"{self.root}/seen/level={level}/part={number}"

    def _seen(self, parts: list[tuple[int, int]]) -> DataFrame:
        """``seq`` of all plays in some parts of the index, with the id of the accepted ones."""
        return self.spark.read.schema("seq bigint, id bigint").parquet(*[self._seen_path(*part) for part in parts])

    def _remember(self, batch_id: int) -> None:
        """Add a written batch to the index, and merge the parts that it completes."""
        stored = lambda path: self.spark.read.schema("seq bigint, id bigint").parquet(f"{path}/batch={batch_id}")
        seen = stored(self.accepted_path).unionByName(stored(self.rejected_path).withColumn("id", F.lit(None).cast("bigint")))
        seen.sortWithinPartitions("seq").write.mode("overwrite").parquet(self._seen_path(0, batch_id))
        level, number = 0, batch_id
        while (number + 1) % self.fan == 0:
            parts = [(level, i) for i in range(number + 1 - self.fan, number + 1)]
            level, number = level + 1, number // self.fan
            # Files of narrow ranges let the bounds of a later batch skip most of them.
            self._seen(parts).repartitionByRange("seq").sortWithinPartitions("seq").write.mode("overwrite").parquet(
                self._seen_path(level, number))

    def _committed_rows(self, path: str) -> DataFrame | None:
        """Stored rows of committed batches. A semi-join on the commit marks, rather than a
        list of batch ids, keeps output of an unfinished batch out."""
        df = self._read(path)
        marks = self._read(self.counters_path)
        return None if df is None or marks is None else df.join(marks.select("batch"), "batch", "left_semi").drop("batch")

    def accepted(self) -> DataFrame:
        rows = self._committed_rows(self.accepted_path)
        if rows is None:
            return self.spark.createDataFrame([], "id bigint, user_id bigint, track_id bigint, "
                                                  "played_at timestamp_ntz, created_at timestamp_ntz, "
                                                  "updated_at timestamp_ntz, seq bigint")
        return rows.select(*PLAY_COLUMNS)

    def rejected(self) -> DataFrame:
        rows = self._committed_rows(self.rejected_path)
        if rows is None:
            return self.spark.createDataFrame([], "seq bigint, id bigint, rule string, error_code int")
        return rows.select("seq", "id", "rule", "error_code")

    def judge(self, batch: DataFrame, last_id: int, seen: DataFrame | None) -> tuple[DataFrame, DataFrame, Column]:
        """Split one micro-batch into accepted and rejected rows; returns them and
        the counter after the batch. ``seen`` has the ``seq`` of earlier plays, and the
        ``id`` of those accepted."""
        fresh = batch.dropDuplicates(["seq"])
        if seen is not None:
            fresh = fresh.join(seen.select("seq"), "seq", "left_anti")

        users, tracks = self.parents()
        users = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user_ok")).distinct()
        tracks = tracks.select(F.col("id").alias("track_id"), F.lit(True).alias("_track_ok")).distinct()
        checked = fresh.join(users, "user_id", "left").join(tracks, "track_id", "left")
        rule = (
            F.when(F.col("user_id").isNull() | F.col("track_id").isNull() | F.col("played_at").isNull(),
                   F.lit("not_null"))
            .when(F.col("_user_ok").isNull(), F.lit("fk:user_id"))
            .when(F.col("_track_ok").isNull(), F.lit("fk:track_id"))
            .when(F.col("played_at") > self.now, F.lit("future_play"))
        )
        # Judged once and kept for the micro-batch: every output below reads it.
        judged = checked.withColumn("_rule", rule).drop("_user_ok", "_track_ok").persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(judged)
        passing = judged.where(F.col("_rule").isNull()).drop("_rule")

        missing = passing.where(F.col("id").isNull())
        assigned = ordinal_within(missing, "seq", name="_ordinal").withColumn(
            "id", (F.lit(last_id) + F.col("_ordinal")).cast("bigint")
        ).drop("_ordinal")
        explicit = passing.where(F.col("id").isNotNull())
        # The first claimant of an id, in seq order, keeps it; ids stored by earlier
        # batches are taken already.
        claims = explicit.select("id", "seq").unionByName(assigned.select("id", "seq"))
        first = claims.groupBy("id").agg(F.min("seq").alias("_first"))
        taken = explicit.join(first, "id").withColumn("_dup", F.col("seq") != F.col("_first"))
        if seen is not None:
            stored = seen.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_stored", F.lit(True))
            taken = taken.join(stored, "id", "left").withColumn(
                "_dup", F.col("_dup") | F.coalesce(F.col("_stored"), F.lit(False))
            ).drop("_stored")
        # The passing rows resolved once and kept for the micro-batch: the accepted
        # rows and the primary-key rejects are both read from here, so numbering and
        # claims run once although two outputs are written.
        resolved = (
            taken.select(*PLAY_COLUMNS, F.when(F.col("_dup"), F.lit("primary_key")).alias("_rule"))
            .unionByName(assigned.select(*PLAY_COLUMNS, F.lit(None).cast("string").alias("_rule")))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._held.append(resolved)
        pk_rejects = resolved.where(F.col("_rule").isNotNull()).select("seq", "id", "_rule")

        accepted = (
            resolved.where(F.col("_rule").isNull()).select(*PLAY_COLUMNS)
            .withColumns({"created_at": self.now.cast("timestamp_ntz"),
                          "updated_at": self.now.cast("timestamp_ntz")})
        )
        rejected = (
            judged.where(F.col("_rule").isNotNull()).select("seq", "id", "_rule").unionByName(pk_rejects)
            .select("seq", "id", F.col("_rule").alias("rule"),
                    F.when(F.col("_rule") == "future_play", F.lit(ERR_FUTURE_PLAY)).cast("int").alias("error_code"))
        )
        counter = (F.lit(last_id) + missing.select(F.count(F.lit(1))).scalar()).cast("bigint")
        return accepted, rejected, counter

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: judge, write both outputs and their index, then commit the counter.

        Earlier batches are looked up only within this batch's seq and id bounds. The index
        is sorted by seq, so those filters skip whole files and row groups by their Parquet
        statistics instead of scanning all of it."""
        if self._counter(batch_id) is not None:
            return  # replay of a committed micro-batch: it adds nothing
        last_id = self._counter(batch_id - 1) if batch_id else self.last_id
        if last_id is None:
            raise RuntimeError(f"batch {batch_id - 1} isn't stored under {self.root}: the checkpoint belongs to another folder")
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bounds = batch.agg(F.min("seq"), F.max("seq"), F.min("id"), F.max("id")).first()
            seen = None
            if batch_id and bounds[0] is not None:
                in_ids = F.col("id").between(bounds[2], bounds[3]) if bounds[2] is not None else F.lit(False)
                seen = self._seen(seen_parts(batch_id, self.fan)).where(F.col("seq").between(bounds[0], bounds[1]) | in_ids)
            accepted, rejected, counter = self.judge(batch, last_id, seen)
            accepted.sortWithinPartitions("seq").write.mode("overwrite").parquet(
                f"{self.accepted_path}/batch={batch_id}")
            rejected.sortWithinPartitions("seq").write.mode("overwrite").parquet(
                f"{self.rejected_path}/batch={batch_id}")
            self._remember(batch_id)
            mark = self.spark.range(1).select(counter.alias("value"))
            mark.write.mode("overwrite").parquet(f"{self.counters_path}/batch={batch_id}")
        finally:
            for held in self._held:
                held.unpersist()
            self._held.clear()
            batch.unpersist()


def run_play_ingest(stream: DataFrame, ingest: PlayIngest, checkpoint: str, available_now: bool = True):
    """Start the ingest query; with ``available_now`` it processes what has arrived
    and stops. Returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(ingest.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
