"""Dense 1-based ordinals in arrival order, without a global window.

A global ``row_number`` runs in a single task and ``monotonically_increasing_id``
is neither dense nor stable. Instead:

1. exact copies collapse into one row with a multiplicity (combined map-side, so
   a heavy group of copies costs one row per task);
2. rows are cut into buckets of the order column's value space; each
   (group, bucket) holds at most one distinct row per order value and gets a
   running total of multiplicities, and the running total of earlier buckets,
   a table of one row per bucket, supplies the offset;
3. each distinct row expands back to its copies with consecutive numbers, in
   chunks spread over tasks when a multiplicity is large.

No task sorts more than one bucket or expands more than one chunk, whatever the
size of a group or of a group of copies, and the result does not depend on how
the input happens to be partitioned, so a recomputed task gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import cut_lineage

DEFAULT_BUCKET_WIDTH = 1 << 20
DEFAULT_CHUNK = 1 << 16


def ordinal_within(df: DataFrame, order_col: str, group_cols: Sequence[str] = (),
                   name: str = "ordinal", bucket_width: int = DEFAULT_BUCKET_WIDTH,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``name``: 1, 2, ... per group in ascending ``order_col``. Rows that tie
    on the order column are ordered by their other values; exact copies get
    consecutive numbers. The order column must not be NULL."""
    group_cols = list(group_cols)
    cols = df.columns
    others = [c for c in cols if c != order_col and c not in group_cols]
    distinct = (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
        .withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint"))
    )
    counts = distinct.groupBy(*group_cols, "_bucket").agg(F.sum("_m").alias("_n"))
    earlier_buckets = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(earlier_buckets), F.lit(0)).alias("_offset")
    )
    earlier_rows = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(order_col, *others)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        distinct.withColumn("_before", F.coalesce(F.sum("_m").over(earlier_rows), F.lit(0)))
        .join(offsets, [*group_cols, "_bucket"], "inner")
        .withColumn("_first", F.col("_offset") + F.col("_before") + 1)
    )
    small = placed.where(F.col("_m") <= chunk)
    large = placed.where(F.col("_m") > chunk)
    # Large groups of copies: one row per chunk, shuffled so chunks expand in parallel.
    chunks = (
        large.withColumn("_k", F.explode(F.sequence(
            F.lit(0).cast("bigint"), F.floor((F.col("_m") - 1) / chunk).cast("bigint"))))
        .withColumn("_first", F.col("_first") + F.col("_k") * chunk)
        .withColumn("_m", F.least(F.lit(chunk).cast("bigint"), F.col("_m") - F.col("_k") * chunk))
        .repartition("_first")
        .drop("_k")
    )
    expanded = small.unionByName(chunks).withColumn(
        name, F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_m") - 1))
    )
    return expanded.select(*cols, F.col(name).cast("bigint").alias(name))


def ordinal_by(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Adds ``name``: 1, 2, ... per group in ascending order of several columns, which may be
    NULL (first) and should tell the rows of a group apart. Rows are sorted into ranges of about
    equal size, so a large group is numbered by many tasks. The range of each row is stored,
    since a plan run again might draw other borders."""
    ranged = cut_lineage(df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*order_cols))
    return ranged.withColumn("_place", place).join(offsets, [*group_cols, "_range"]).select(
        *df.columns, (F.col("_offset") + F.col("_place")).alias(name))
