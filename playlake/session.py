"""Session settings and the shared work folder.

Jobs that store results (snapshots, table versions, counters, stream state)
write under one shared folder. On a cluster that is the folder named by
``spark.playlake.workDir`` or, failing that, ``spark.checkpoint.dir``: both
must be on storage every executor and the driver can reach. Only a local
session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.playlake.workDir"

# Adaptive execution re-plans every shuffle at run time: it coalesces small
# partitions, splits skewed join partitions, and re-checks broadcast sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# On a cluster, coalescing aims at the advisory size rather than at keeping every
# core busy, so a shared cluster is not flooded with tiny tasks. The shuffle
# partition count is then an upper bound: set it from the largest shuffle (about
# its bytes / 256 MB) and let coalescing trim the rest. On one machine, keeping
# every core busy is faster, so these are left out.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "playlake", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings. ``shuffle_partitions`` defaults to
    8 on a local master; on a cluster it is left to the deployment's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if not master.startswith("local"):
        conf.update(CLUSTER_CONF)
    elif shuffle_partitions is None:
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under, read from the session."""
    root = _conf(spark, WORK_DIR_CONF) or _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="playlake-")
        spark.conf.set(WORK_DIR_CONF, root)
        return root
    raise RuntimeError(
        f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder on shared storage"
    )


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the work root for one run of a job."""
    return f"{work_root(spark)}/playlake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, label: str = "stage"):
    """Write a DataFrame once as Parquet under the shared work folder and continue
    from the stored copy: later actions read it (with column pruning and filter
    pushdown) instead of recomputing its plan, and a lost executor costs a re-read,
    not a recomputation. The folder is new for every call."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
