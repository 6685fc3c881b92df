"""Reading the model tables under their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.text import blank_to_null
from playlake.model import CHANGES_SCHEMA, REQUESTS_SCHEMA, TABLES, TableSpec


def conform(df: DataFrame, spec: TableSpec, keep_empty: bool = False) -> DataFrame:
    """Cast to the declared types, keep declared and carried columns in order, and
    turn empty text into NULL, as the model requires; with ``keep_empty`` all text
    stays as it is stored. Rows are never dropped."""
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            value = F.col(c.name).cast(c.dtype)
        else:
            value = F.lit(None).cast(c.dtype)
        if c.name in spec.text_columns and not keep_empty:
            value = blank_to_null(value)
        cols.append(value.alias(c.name))
    for c in spec.extra_columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec, keep_empty: bool = False) -> DataFrame:
    """Scan one model table. Column pruning and filters still reach the Parquet
    scan, since the conforming projection is plain Catalyst expressions."""
    return conform(spark.read.parquet(path), spec, keep_empty)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TABLES["users"])


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUESTS_SCHEMA])


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CHANGES_SCHEMA])


def load_db(spark: SparkSession, folder: str, names: Iterable[str] | None = None,
            keep_empty: bool = False) -> dict[str, DataFrame]:
    """The model tables of a folder holding one `<table>.parquet` per table."""
    names = list(names) if names is not None else list(TABLES)
    return {n: read_table(spark, table_path(folder, n), TABLES[n], keep_empty) for n in names}
