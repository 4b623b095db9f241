"""Partitioned Parquet tables with key upserts.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions the
batch touches: the touched partitions' current rows are merged with the batch,
staged in a new folder, and then written over those partitions with dynamic
partition overwrite.  Only partitions between the batch's least and greatest are
read, and untouched ones are never written.  A
failure before the final overwrite leaves the table as it was; one writer per
table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.session import fresh_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder was ever completed; a stopped first write doesn't count."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _mark_written(spark: SparkSession, path: str) -> None:
    """Leave the marker that Spark omits when it overwrites single partitions."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      mode: str = "overwrite", sort_cols: list[str] | None = None) -> None:
    """Write a table, clustering rows by partition so each partition gets few files.

    Rebalancing splits a large partition over several tasks and joins small ones.

    With ``sort_cols`` the rows of each file are in that order, which keeps
    Parquet min/max statistics tight for range filters on those columns.
    """
    clustered = df.hint("rebalance", *partition_cols)
    if sort_cols:
        clustered = clustered.sortWithinPartitions(*partition_cols, *sort_cols)
    # Set on the writer: a session's default mode would delete all other partitions.
    (clustered.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    _mark_written(df.sparkSession, path)


def _between_bounds(current: DataFrame, batch: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows whose partition values lie in the batch's range, so the scan skips other folders."""
    ends = batch.agg(*[f(c) for c in partition_cols for f in (F.min, F.max)]).first()
    for c, low, high in zip(partition_cols, ends[::2], ends[1::2]):
        if low is not None:
            current = current.where(F.col(c).isNull() | F.col(c).between(low, high))
    return current


def upsert_partitions(spark: SparkSession, path: str, batch: DataFrame, partition_cols: list[str],
                      merge: Callable[[DataFrame, DataFrame], DataFrame] | None,
                      empty: DataFrame | None = None, schema=None,
                      sort_cols: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, rewriting only touched partitions.

    ``merge(current_rows_of_touched_partitions, batch)`` returns the new rows
    of those partitions, including the partition columns; without it the batch
    replaces them.  Returns the staged rows that now make up the touched partitions.
    """
    merged = batch
    if merge is not None:
        if path_exists(spark, path):
            reader = spark.read.schema(schema) if schema is not None else spark.read
            current = _between_bounds(reader.parquet(path), batch, partition_cols)
        else:
            current = empty if empty is not None else batch.limit(0)
        touched = batch.select(*partition_cols).distinct()
        merged = merge(current.join(touched, partition_cols, "left_semi"), batch)
    staging = fresh_dir(spark, "staging")
    merged.write.parquet(staging)
    staged = (spark.read.schema(schema) if schema is not None else spark.read).parquet(staging)
    write_partitioned(staged, path, partition_cols, sort_cols=sort_cols)
    return staged
